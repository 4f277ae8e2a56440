"""Word tokenization and hashing. Words are delimited by spaces, tabs and ASCII line breaks."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    translate,
    trim,
    when,
)

from termshift.llm.arrays import (
    counts_to_offsets,
    to_contiguous_array,
    positions_within_runs,
    splitmix64,
)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, uppercase, uppercase.lower())
    return when(is_ascii & is_valid_utf8(text), lower(text)).otherwise(translated)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh3_64_intdigest, byte_strings, repeat(seed))
    return np.fromiter(hashes, np.uint64, len(byte_strings))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, encoded as ``codes`` into a per-batch vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        trimmed = pc.ascii_trim_whitespace(to_contiguous_array(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary, seed)[self.codes]

    def padded(self, width: int) -> "Words":
        """Right-pad each non-empty text with empty strings to at least ``width`` words."""
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        pad_offsets = np.repeat(counts_to_offsets(self.counts)[1:], pad_counts)
        return Words(
            pa.concat_arrays([self.vocabulary, pa.array([""], self.vocabulary.type)]),
            np.insert(self.codes, pad_offsets, len(self.vocabulary)),
            self.counts + pad_counts,
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of each text's ``width``-word n-grams and the count per text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return (
            np.repeat(counts_to_offsets(self.counts)[:-1], window_counts)
            + positions_within_runs(window_counts),
            window_counts,
        )

    def window_hashes(
        self, starts: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word n-gram at each start offset.

        Different seeds give independent hashes.
        """
        word_hashes = self.hashes(seed)
        num_windows = max(len(word_hashes) - width + 1, 0)
        state = word_hashes[:num_windows].copy()
        for offset in range(1, width):
            state ^= state >> np.uint64(29)
            state *= GOLDEN_GAMMA
            state += word_hashes[offset : offset + num_windows]
        return splitmix64(state[starts])
