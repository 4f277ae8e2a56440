"""Substring deduplication: a count-min sketch selects candidate windows for exact grouping.

A sketch that distinguishes repeated windows from unique ones needs a few counters per window in the
corpus, far too many to broadcast. It is sharded by hash instead, and documents are split into blocks:

1. Each block builds a sparse sketch of its windows and partitions it by shard.
2. Each shard merges the partial sketches and returns to each block its windows with an estimated
   count of two or more. Counters only overestimate, so there are no false negatives.
3. Each block sends the full fingerprints of those candidates to their shards.
4. Each shard groups by fingerprint and flags windows that also occur under a smaller document id.
5. Each block removes the flagged windows from its texts.

Blocks and shards are bounded in size, and their number scales with the input. A block emits each
window for one document only, so a passage found in every document does not become a hot key.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from termshift.llm import arrays
from termshift.llm.frames import compute_num_groups, select_with_id, text_or_empty
from termshift.llm.words import Words

# A sparse sketch entry: a key that selects the counters, with the count minus one in bit 0.
_CELL_DTYPE = np.dtype("<u4")
_KEY_MASK = 0xFFFF_FFFE
# A window is identified by the index of its first word in the block, with documents sorted by id.
_START_DTYPE = np.dtype("<u4")
_OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "<u8", 2), ("doc_id", "<i8"), ("start", _START_DTYPE)]
)

_SKETCH_DEPTH = 3
_COUNTERS_PER_KEY = 6

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)


def count_min_estimates(keys: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Build a count-min sketch from the counts and return the estimate for each key."""
    # ``add.at`` is fast only for NumPy's built-in dtype objects, not copies unpickled with a task.
    counts = counts.astype(np.uint32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for row in range(_SKETCH_DEPTH):
        hashes = arrays.splitmix64(keys.astype(np.uint64) | np.uint64(row << 32))
        buckets = (hashes % np.uint64(width)).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _sort_by_id(block: pa.Table) -> pa.Table:
    """Sort a block so word indices are the same in every pass, regardless of input row order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    return np.append(np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text))


@dataclass(frozen=True)
class _DedupPasses:
    """The per-block and per-shard passes. Each block has a dedicated target, ``shards + block_id``."""

    window: int
    shards: int

    def _windows(self, block: pa.Table):
        block = _sort_by_id(block)
        words = Words.of(block["text"])
        starts, window_counts = words.windows(self.window)
        doc_ids = np.repeat(block["doc_id"].to_numpy(), window_counts)
        return words, starts, doc_ids, words.window_hashes(starts, self.window)

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each window's shard id into the high 32 bits and its sketch key into the low 32."""
        shard_ids = (hashes >> np.uint64(32)) % np.uint64(self.shards)
        return ((shard_ids << np.uint64(32)) | (hashes & np.uint64(_KEY_MASK))).view(
            np.int64
        )

    def sketch(self, block: pa.Table) -> pa.Table:
        """Count the documents containing each window, capped at two, which is enough to flag it."""
        _, _, doc_ids, hashes = self._windows(block)
        addresses = self._addresses(hashes)
        order = np.argsort(addresses)
        addresses = addresses[order]
        doc_ids = doc_ids[order]
        run_starts = arrays.find_run_starts(addresses)
        in_multiple_docs = np.minimum.reduceat(
            doc_ids, run_starts
        ) != np.maximum.reduceat(doc_ids, run_starts)
        cells = addresses[run_starts].astype(_CELL_DTYPE) | in_multiple_docs
        return arrays.pack(
            cells, addresses[run_starts] >> 32, block["block"][0].as_py()
        )

    def merge(self, parcels: pa.Table) -> pa.Table:
        cells, block_ids = arrays.unpack(parcels, _CELL_DTYPE)
        keys = cells & np.uint32(_KEY_MASK)
        counts = (cells & np.uint32(1)) + np.uint32(1)
        is_candidate = (
            count_min_estimates(keys, counts, _COUNTERS_PER_KEY * len(keys)) >= 2
        )
        return arrays.pack(
            keys[is_candidate], block_ids[is_candidate], parcels["target"][0].as_py()
        )

    def claim(self, block: pa.Table, candidates: pa.Table) -> pa.Table:
        """Emit each candidate for its first document in the block; mark the rest as duplicates."""
        if not len(candidates):
            return candidates
        block_id = block["block"][0].as_py()
        words, starts, doc_ids, hashes = self._windows(block)
        keys, shard_ids = arrays.unpack(candidates, _CELL_DTYPE)
        addresses = self._addresses(hashes)
        is_candidate = pc.is_in(addresses, pa.array(shard_ids << 32 | keys)).to_numpy(
            zero_copy_only=False
        )

        occurrences = np.empty(is_candidate.sum(), _OCCURRENCE_DTYPE)
        occurrences["fingerprint"][:, 0] = hashes[is_candidate]
        occurrences["fingerprint"][:, 1] = words.window_hashes(
            starts[is_candidate], self.window, seed=1
        )
        occurrences["doc_id"], occurrences["start"] = (
            doc_ids[is_candidate],
            starts[is_candidate],
        )
        is_duplicate = _occurs_in_earlier_doc(occurrences)
        block_targets = np.full(is_duplicate.sum(), self.shards + block_id)
        return pa.concat_tables(
            [
                arrays.pack(
                    occurrences[~is_duplicate],
                    addresses[is_candidate][~is_duplicate] >> 32,
                    block_id,
                ),
                arrays.pack(
                    occurrences["start"][is_duplicate], block_targets, block_id
                ),
            ]
        )

    def settle(self, parcels: pa.Table) -> pa.Table:
        target = parcels["target"][0].as_py()
        if target >= self.shards:
            return arrays.pack(*arrays.unpack(parcels, _START_DTYPE), target)
        occurrences, block_ids = arrays.unpack(parcels, _OCCURRENCE_DTYPE)
        is_duplicate = _occurs_in_earlier_doc(occurrences)
        return arrays.pack(
            occurrences["start"][is_duplicate], block_ids[is_duplicate], target
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = _sort_by_id(block)
        duplicate_starts = np.sort(arrays.unpack(duplicates, _START_DTYPE)[0]).astype(
            np.int64
        )
        texts = []
        word_counts = []
        spans = []
        doc_start = 0
        for text in block["text"].cast(pa.binary()).to_pylist():
            offsets = _word_offsets(text)
            num_words = len(offsets) - 1
            low, high = np.searchsorted(
                duplicate_starts, [doc_start, doc_start + num_words]
            )
            spans.append(self._spans(duplicate_starts[low:high] - doc_start))
            boundaries = [
                0,
                *(offsets[word_index] for span in spans[-1] for word_index in span),
                len(text),
            ]
            texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
            word_counts.append(num_words)
            doc_start += num_words
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": word_counts,
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "removed_spans": pa.array(spans, _SPANS_TYPE),
            }
        )

    def _spans(self, starts: np.ndarray) -> list[tuple[int, int]]:
        """Merge overlapping or adjacent windows into word ranges. ``starts`` must be ascending."""
        if not len(starts):
            return []
        runs = np.split(starts, np.flatnonzero(np.diff(starts) > self.window) + 1)
        return [(int(run[0]), int(run[-1]) + self.window) for run in runs]


def _occurs_in_earlier_doc(occurrences: np.ndarray) -> np.ndarray:
    group_ids, num_groups = arrays.factorize_rows(occurrences["fingerprint"])
    return (
        occurrences["doc_id"]
        > arrays.min_by_group(occurrences["doc_id"], group_ids, num_groups)[group_ids]
    )


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 12 << 20,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed_spans``
    (zero-based, end-exclusive word ranges). Words are removed with their trailing whitespace; all
    other text is unchanged. Windows are matched on the original input by 128-bit fingerprint. Each
    block holds about ``block_bytes`` of text, and there is one shard per ``shard_bytes``.

    Null or empty texts and those shorter than ``window`` have nothing removed; null becomes empty.
    Repeats within a document are kept. Duplicate rows are not deduplicated against each other, and
    each is returned. Rows with a null id are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    texts = select_with_id(docs, id_col, "doc_id", text=text_or_empty(text_col))
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + arrays.ROW_BYTES)).first()[0] or 0
    )
    passes = _DedupPasses(window, compute_num_groups(spark, total_bytes, shard_bytes))
    block_id = pmod(
        xxhash64("doc_id"), lit(compute_num_groups(spark, total_bytes, block_bytes))
    )
    # All three passes over the texts reuse this shuffle.
    blocks = texts.withColumn("block", block_id).repartition("block").groupBy("block")

    def apply_per_shard(parcels: DataFrame, func) -> DataFrame:
        return parcels.groupBy("target").applyInArrow(
            lambda shard: func(shard), arrays.PACKED_SCHEMA
        )

    def apply_per_block(parcels: DataFrame, func, schema: str) -> DataFrame:
        cogrouped = blocks.cogroup(parcels.groupBy("target"))
        return cogrouped.applyInArrow(
            lambda block, shard_results: func(block, shard_results), schema
        )

    sketches = blocks.applyInArrow(
        lambda block: passes.sketch(block), arrays.PACKED_SCHEMA
    )
    occurrences = apply_per_block(
        apply_per_shard(sketches, passes.merge), passes.claim, arrays.PACKED_SCHEMA
    )
    return apply_per_block(
        apply_per_shard(occurrences, passes.settle), passes.cut, _RESULT_SCHEMA
    )
