"""Sets of word shingles and their SuperMinHash signatures, for a batch of texts inside a task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termshift.llm import arrays
from termshift.llm.words import GOLDEN_GAMMA, Words

_EMPTY_SLOT = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)
_LOWER_HALF_MASK = np.uint64(0xFFFF_FFFF)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, flattened into one array, with the count per text.

    A shingle is ``width`` consecutive words, ASCII-lowercased. A shorter text yields one shingle,
    and a text without words yields none.
    """

    elements: np.ndarray
    sizes: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as 64-bit hashes that are consistent across tasks."""
        words = Words.of(pc.ascii_lower(texts)).padded(width)
        starts, counts = words.windows(width)
        return cls._distinct(words.window_hashes(starts, width), counts)

    @classmethod
    def numbered(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as collision-free integer codes, valid only within this batch."""
        words = Words.of(pc.ascii_lower(texts)).padded(width)
        starts, counts = words.windows(width)
        shingles = np.column_stack(
            [words.codes[starts + offset] for offset in range(width)]
        )
        return cls._distinct(
            arrays.factorize_rows(shingles)[0].astype(np.int64), counts
        )

    @classmethod
    def _distinct(cls, elements: np.ndarray, counts: np.ndarray) -> "ShingleSets":
        for start, end in pairwise(arrays.counts_to_offsets(counts)):
            elements[start:end].sort()
        text_indices = arrays.owners(counts)
        run_starts = arrays.find_run_starts(text_indices, elements)
        return cls(
            elements[run_starts],
            np.bincount(text_indices[run_starts], minlength=len(counts)),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each element belongs to."""
        return arrays.owners(self.sizes)


def superminhash(sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Compute one signature row per hashed set (Ertl, "SuperMinHash", 2017).

    Each element draws its own random permutation of the slots and generates a value between j and
    j + 1 for the j-th slot; each slot keeps the minimum. Since one element is unlikely to be the
    minimum in many slots, the fraction of equal slots estimates Jaccard similarity with lower
    variance than MinHash.

    Each Fisher-Yates step is vectorized over all elements. A set stops early once all its slots
    are filled, because later values are larger: a large set needs only the first step.
    """
    signatures = np.full((len(sets.sizes), num_slots), _EMPTY_SLOT)

    def draw_step(elements: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
        random_bits = arrays.splitmix64(
            elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64)
        )
        offsets = (
            (random_bits >> _HALF_BITS) * np.uint64(num_slots - rank) >> _HALF_BITS
        ).view(np.int64)
        return rank + offsets, np.uint64(rank << 32) | random_bits & _LOWER_HALF_MASK

    def has_empty_slots(text_indices: np.ndarray) -> np.ndarray:
        return (signatures == _EMPTY_SLOT).any(axis=1)[text_indices]

    elements, text_indices = sets.elements, sets.owners()
    swap_indices, values = draw_step(elements, 0)
    np.minimum.at(signatures.ravel(), text_indices * num_slots + swap_indices, values)

    active = has_empty_slots(text_indices)
    elements, text_indices, row_offsets = (
        elements[active],
        text_indices[active],
        np.arange(active.sum()) * num_slots,
    )
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(row_offsets)
    )
    permutations[row_offsets + swap_indices[active]] = 0
    for rank in range(1, num_slots):
        if not len(elements):
            break
        swap_indices, values = draw_step(elements, rank)
        np.minimum.at(
            signatures.ravel(),
            text_indices * num_slots + permutations[row_offsets + swap_indices],
            values,
        )
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        active = has_empty_slots(text_indices)
        elements, text_indices, row_offsets = (
            elements[active],
            text_indices[active],
            row_offsets[active],
        )
    return signatures


def rows_per_band(threshold: float, num_slots: int, miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate of at most ``miss_rate``.

    The rate is evaluated for a pair whose similarity equals ``threshold``.
    """
    for band_size in range(num_slots, 0, -1):
        if (1 - threshold**band_size) ** (num_slots // band_size) <= miss_rate:
            return band_size
    raise ValueError(f"{num_slots} slots are too few for a threshold of {threshold}")


def bucket_keys(sets: ShingleSets, num_slots: int, band_size: int) -> np.ndarray:
    """Return each hashed set's LSH keys: one per band, plus one shared only by identical sets."""
    num_bands = num_slots // band_size
    signatures = superminhash(sets, num_slots)[:, : num_bands * band_size].reshape(
        -1, num_bands, band_size
    )
    band_keys = arrays.splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        band_keys = arrays.splitmix64(band_keys ^ signatures[:, :, row])
    set_hashes = np.zeros(len(sets.sizes), np.uint64)
    np.add.at(set_hashes, sets.owners(), sets.elements)
    return np.column_stack([band_keys, set_hashes]).view(np.int64)
