"""NumPy and Arrow steps for use inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A row counts as this many bytes besides its text, so that masses of short rows are bounded too.
ROW_BYTES = 128

# Many small fixed-width entries cross a shuffle as one row for each sender and receiver.
PACKED_SCHEMA = "target bigint, origin bigint, entries binary"


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str] = ("text",),
    size: int = 1 << 20,
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices with about ``size`` bytes in the given columns."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        starts = find_run_starts(np.cumsum(lengths + ROW_BYTES) // size)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column of a batch or a table as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long lists, one to a row."""
    return to_contiguous_array(column).flatten().to_numpy().reshape(len(column), width)


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(ends, values.ravel())


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets that bound each."""
    wide = strings.cast(pa.large_binary())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    content = np.frombuffer(wide.buffers()[2] or b"", np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """For consecutive runs of the given lengths, the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """For consecutive runs of the given lengths, the place of each element within its run."""
    starts = counts_to_offsets(counts)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], counts)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of elements begins that are equal in all keys."""
    begins = np.ones(len(keys[0]), bool)
    begins[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(begins)


def factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the distinct rows of a matrix from 0. Returns each row's number, and their count."""
    kind = pa.binary(rows.shape[1] * rows.itemsize)
    buffer = pa.py_buffer(np.ascontiguousarray(rows).ravel())
    encoded = pa.Array.from_buffers(kind, len(rows), [None, buffer]).dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def min_by_group(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """The smallest of the integers in each of ``count`` groups."""
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, groups, values.astype(np.int64))
    return least


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map under which related numbers look unrelated."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _iter_byte_positions(counts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """In parcels of so many entries each: where all entries have their first byte, their second...

    This takes no step per parcel, because in a huge corpus a parcel holds only an entry or two.
    """
    place = np.repeat(counts_to_offsets(counts)[:-1] * width, counts)
    stride = np.repeat(counts, counts)
    place += positions_within_runs(counts)
    for _ in range(width):
        yield place
        place = place + stride


def pack(entries: np.ndarray, targets: np.ndarray, origin: int) -> pa.Table:
    """Rows of ``PARCELS`` that carry each entry to its target, in the entries' order.

    A parcel holds the first bytes of all its entries, then the second bytes, and so on. The high
    bytes of ids and of sorted keys then form runs, which the shuffle's compression removes.
    """
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    rows = entries[order].view(np.uint8).reshape(len(entries), entries.itemsize)
    targets = targets[order].astype(np.int64)
    starts = find_run_starts(targets)
    counts = np.diff(starts, append=len(targets))
    content = np.empty(rows.size, np.uint8)
    for byte, place in enumerate(_iter_byte_positions(counts, entries.itemsize)):
        content[place] = rows[:, byte]
    buffers = map(pa.py_buffer, (counts_to_offsets(counts) * entries.itemsize, content))
    contents = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    return pa.table(
        {
            "target": targets[starts],
            "origin": np.full(len(starts), origin, np.int64),
            "entries": contents.cast(pa.binary()),
        }
    )


def unpack(parcels: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The entries in rows of ``PARCELS``, and where each came from."""
    content, offsets = get_string_buffers(to_contiguous_array(parcels["entries"]))
    counts = np.diff(offsets) // dtype.itemsize
    rows = np.empty((counts.sum(), dtype.itemsize), np.uint8)
    for byte, place in enumerate(_iter_byte_positions(counts, dtype.itemsize)):
        rows[:, byte] = content[place]
    return rows.ravel().view(dtype), np.repeat(parcels["origin"].to_numpy(), counts)
