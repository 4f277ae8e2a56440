"""Join and union helpers that account for data size and skew."""

import re
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from termshift.sources import files

MAX_RANGES = 32


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes (negative if broadcasting is disabled)."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** " kmgtp".index(unit or " ")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input file size is within the session's broadcast threshold."""
    return files.input_size_within(df, _broadcast_limit(df.sparkSession))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup table if its input files fit the session's broadcast threshold.

    Use only for DataFrames with no more rows than their inputs, such as a filtered subset of the
    package catalog. Catalyst estimates such a join as the product of its input sizes, and would
    shuffle the large side before the actual size is known. Above the threshold, no hint is added
    and Spark falls back to a shuffle join.
    """
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def coarse_range_filter(value: Column, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a cheap join prefilter that covers all ``ranges`` but may allow false positives.

    Overlapping and adjacent ranges are merged, then the closest ones until at most ``MAX_RANGES``
    remain.
    """
    merged: list[list[int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    if not merged:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    bounds = pairwise([0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(merged)])
    return reduce(
        or_,
        (value.between(merged[start][0], merged[end - 1][1]) for start, end in bounds),
    )


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance a DataFrame with one row per key before joining it to one with hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which is not the case for an aggregate already partitioned by the join key.
    """
    return lookup.hint("rebalance")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(totals)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
