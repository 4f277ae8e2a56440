"""Best-fit packing of token pieces into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, and so are sequences with equal free space. Planning on
their counts gives the same packing as best-fit-decreasing over all pieces of the corpus, at a cost
that depends only on the capacity.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termshift.llm.frames import (
    broadcast_if_small,
    create_local_df,
    with_exclusive_cumsum,
)
from termshift.sources.scratch import materialize

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


class SlotRange(NamedTuple):
    """Slots for ``per_sequence`` pieces of one length, from ``offset``, in consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int

    @property
    def last_rank(self) -> int:
        return self.first_rank + self.sequences * self.per_sequence - 1


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit-decreasing packing: longest first, into the fullest sequence that fits."""
    plan, num_sequences = [], 0
    # Runs of sequences with equal free space, as (free space, first sequence, count), ascending.
    free_ranges: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            remaining = count - rank
            best_fit_index = bisect_left(free_ranges, (length,))
            if best_fit_index < len(free_ranges):
                free_space, first_sequence, available = free_ranges.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = num_sequences
                available = -(-remaining // (capacity // length))
                num_sequences += available
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    first_sequence,
                    used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += used * per_sequence
            if used < available:
                insort(
                    free_ranges, (free_space, first_sequence + used, available - used)
                )
            if free_space > per_sequence * length:
                insort(
                    free_ranges,
                    (free_space - per_sequence * length, first_sequence, used),
                )
    return plan


def bucket_slots_by_rank(
    plan: Sequence[SlotRange],
) -> tuple[dict[int, int], list[tuple[int, SlotRange]]]:
    """Split each length's ranks into equal-width buckets, as many as it has plan entries.

    Returns the bucket size per length, and a (bucket, entry) pair for every bucket that an entry
    overlaps. Short pieces fill thousands of different gaps, but with the bucket (the ``run``
    column) in the join key, each piece matches only about two entries.
    """
    entry_counts = Counter(slots.length for slots in plan)
    bucket_sizes = {
        slots.length: slots.last_rank // entry_counts[slots.length] + 1
        for slots in plan
    }

    def get_buckets(slots: SlotRange) -> range:
        bucket_size = bucket_sizes[slots.length]
        return range(
            slots.first_rank // bucket_size, slots.last_rank // bucket_size + 1
        )

    return bucket_sizes, [
        (bucket, slots) for slots in plan for bucket in get_buckets(slots)
    ]


def find_coprime_stride(count: int) -> int:
    """Return a stride that permutes ``count`` ranks and maps consecutive ones far apart."""
    stride = round(count * _GOLDEN_SECTION)
    while math.gcd(stride, count) > 1:
        stride += 1
    return stride


def _assign_slots(
    ordered: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each ``row`` a planned slot from ``preceding``, its position within its ``length``.

    Duplicate pieces are adjacent in any deterministic order, and consecutive ranks share a
    sequence. Ranks are therefore strided to keep a model from seeing a text twice in one context.
    """
    spark = ordered.sparkSession
    bucket_sizes, bucketed_slots = bucket_slots_by_rank(plan_slots(histogram, capacity))
    lengths_df = create_local_df(
        spark,
        [
            (length, n, find_coprime_stride(n), bucket_sizes[length])
            for length, n in histogram.items()
        ],
        "length bigint, pieces bigint, stride bigint, run_ranks bigint",
    )
    schema = ", ".join(f"{name} bigint" for name in ("run", *SlotRange._fields))
    slots_df = create_local_df(
        spark, [(bucket, *slots) for bucket, slots in bucketed_slots], schema
    )

    rank = col("preceding").cast("decimal(38)") * col("stride") % col("pieces")
    slot = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    return (
        ordered.join(broadcast_if_small(lengths_df), "length")
        .withColumn("rank", rank.cast("bigint"))
        .withColumn("run", call_function("div", col("rank"), col("run_ranks")))
        .join(broadcast_if_small(slots_df), ["length", "run"])
        .filter((slot >= 0) & (slot < col("sequences") * per_sequence))
        .select(
            "row.*",
            (col("first_sequence") + call_function("div", slot, per_sequence)).alias(
                "sequence_id"
            ),
            (col("offset") + slot % per_sequence * col("length")).alias("offset"),
        )
    )


def pack_pieces(pieces: DataFrame, *, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Assign each piece a ``sequence_id`` (0-based) and an ``offset`` within it, without gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, as returned by ``token_pieces``. Pieces of
    equal length are ranked in a pseudo-random order set by ``seed``, and each takes the planned
    slot for its rank.

    All columns are kept, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows each get a slot. They go to different sequences if pieces of that length fill
    several times as many sequences as there are duplicates. Raises ValueError if a length is null
    or outside 1 to ``capacity``. Empty input gives an empty result.
    """
    row = struct("*").alias("row")
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(row, col("length").cast("bigint"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    key_cols = [col("row.doc_id"), col("row.piece")]
    hashed = materialized.select(
        "row", "length", xxhash64(*key_cols, lit(seed)).alias("lot")
    )
    ordered = with_exclusive_cumsum(
        hashed, "length", histogram, lit(1), [col("lot"), *key_cols]
    )
    return _assign_slots(ordered, histogram, capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, ready for training.

    Returns ``sequence_id``, ``token_ids``, and the ``doc_ids`` and ``offsets`` of the pieces, which
    can be used to build attention masks.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
