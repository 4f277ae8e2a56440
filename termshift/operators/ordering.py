"""Skew-resistant row numbering, lag/lead and running totals.

A standard window processes each group, or the whole table, in a single task. These operators
range-partition large inputs, process each partition independently, and combine the results using
one summary row per partition.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    from_json,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from termshift.sources.scratch import materialize

# Groups with more rows than this are treated as skewed and range-partitioned.
HOT_GROUP_ROWS = 100_000

# Rows that need more copies than this are replicated across multiple tasks.
_COPIES_PER_CHUNK = 1000


def replicate_rows(counted: DataFrame, copies: Column) -> DataFrame:
    """Replicate each row ``copies`` times (at least once), numbering the copies in ``_copy``."""
    num_partitions = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_start = col("_first")
    unchunked = counted.filter(copies <= _COPIES_PER_CHUNK).withColumn("_first", lit(1))
    chunked = (
        counted.filter(copies > _COPIES_PER_CHUNK)
        .withColumn("_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_CHUNK))))
        .repartition(num_partitions, *counted.columns, chunk_start)
    )
    copy_numbers = sequence(
        chunk_start, least(chunk_start + _COPIES_PER_CHUNK - 1, copies)
    )
    return unchunked.unionByName(chunked).select(
        *counted.columns, explode(copy_numbers).alias("_copy")
    )


def _slice(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding a partition id (``_slice``) and a row id (``_row``).

    Both increase with ``order_by``, and ``_row`` is consecutive within a partition. The result is
    materialized because range boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def numbered(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    *,
    copies: Column | None = None,
    restart: bool = False,
) -> DataFrame:
    """Add unique, consecutive row numbers from ``start`` as ``output_col``, sorting nulls first.

    Duplicate rows are pre-aggregated and then replicated with a copy number, so even heavily
    duplicated rows spread across partitions. For input that is already aggregated, pass the count
    as ``copies``. With ``restart``, numbering restarts for each value of the first ``order_by``
    column, which must have low cardinality.
    """
    columns = df.columns
    if copies is None:
        df = df.groupBy(*columns).agg(count("*").alias("_copies"))
        copies = col("_copies")
    partitioned = _slice(replicate_rows(df, copies), [*order_by, "_copy"])

    group_key = (col(order_by[0]) if restart else lit("")).cast("string")
    partition_stats = (
        partitioned.groupBy("_slice", group_key)
        .agg(F.min("_row"), count("*"))
        .collect()
    )
    partition_offsets = {}
    group_offsets = {}
    preceding_rows = 0
    for partition_id, group_value, first_row_id, row_count in sorted(
        partition_stats, key=lambda row: row[2]
    ):
        partition_offsets.setdefault(partition_id, preceding_rows - first_row_id)
        group_offsets.setdefault(group_value, start - preceding_rows)
        preceding_rows += row_count
    offsets = [
        partition_offsets.get(partition_id)
        for partition_id in range(max(partition_offsets, default=0) + 1)
    ]
    row_number = (
        col("_row")
        + from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_slice")]
        + from_json(lit(json.dumps(group_offsets)), "map<string, bigint>")[group_key]
    )
    return partitioned.select(row_number.alias(output_col), *columns)


def add_sequence_columns(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    counted: Column | None = None,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add lag, lead and running total columns within each group, sorted by ``order_by``.

    ``previous`` and ``following`` hold the adjacent rows as structs (null at group boundaries), and
    ``position`` is the running sum of ``counted`` (1 per row by default). Rows are deduplicated on
    ``partition_by`` and ``order_by``. The ``partition_by`` columns must not contain nulls.
    """
    row_struct = struct(*df.columns)
    weight = (lit(True) if counted is None else counted).cast("bigint")

    def apply_window(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return subset_df.withColumns(
            {
                "previous": lag(row_struct).over(window),
                "following": lead(row_struct).over(window),
                "position": F.sum(weight).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )

    def process_small_groups(subset_df: DataFrame) -> DataFrame:
        return apply_window(
            subset_df.repartition(*partition_by).dropDuplicates(
                [*partition_by, *order_by]
            ),
            *partition_by,
        )

    hot_keys = (
        df.groupBy(*partition_by)
        .count()
        .filter(col("count") > hot_group_rows)
        .select(*partition_by)
    )
    if hot_keys.count() == 0:
        return process_small_groups(df)

    hot_keys = materialize(hot_keys)
    hot_rows = df.join(hot_keys, list(partition_by), "left_semi").dropDuplicates(
        [*partition_by, *order_by]
    )
    partitioned = _slice(hot_rows, [*partition_by, *order_by])
    boundary_window = Window.partitionBy(*partition_by).orderBy("_slice")
    boundaries = (
        partitioned.groupBy(*partition_by, "_slice")
        .agg(
            min_by(row_struct, "_row").alias("first"),
            max_by(row_struct, "_row").alias("last"),
            F.sum(weight).alias("weight"),
        )
        .select(
            *partition_by,
            "_slice",
            lag("last").over(boundary_window).alias("_before"),
            lead("first").over(boundary_window).alias("_after"),
            (F.sum("weight").over(boundary_window) - col("weight")).alias("_earlier"),
        )
    )
    hot_result = (
        apply_window(partitioned, *partition_by, "_slice")
        .join(boundaries, [*partition_by, "_slice"])
        .select(
            *df.columns,
            coalesce("previous", "_before").alias("previous"),
            coalesce("following", "_after").alias("following"),
            (col("position") + col("_earlier")).alias("position"),
        )
    )
    return hot_result.unionByName(
        process_small_groups(df.join(hot_keys, list(partition_by), "left_anti"))
    )
