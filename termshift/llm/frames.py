"""Shared DataFrame helpers for the corpus operators, designed to handle large and skewed data."""

import math
import pickle
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from termshift.session import apply_default_settings
from termshift.sources.scratch import materialize

# Always optimize skewed joins. Keep the Arrow batches sent to Python small: each is copied
# several times outside the executor heap, and tasks process a few megabytes at a time.
SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}

# Row limit for broadcasting a DataFrame of a few numeric columns (tens of megabytes).
BROADCAST_ROWS = 1_000_000

# Row count above which a key is hot. Raised for large inputs to keep the hot keys broadcastable.
HOT_KEY_ROWS = 500

_MIN_BUCKETS = 1024
_MAX_BUCKET_ROWS = 200_000


def select_with_id(
    rows: DataFrame, id_col: str, name: str, /, **columns: Column
) -> DataFrame:
    """Drop rows with a null id, then select the id as the bigint ``name`` plus the given columns.

    Every operator calls this first, so it also applies any ``SETTINGS`` that are not already set.
    """
    apply_default_settings(rows.sparkSession, SETTINGS)
    return rows.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("bigint").alias(name),
        *(column.alias(alias) for alias, column in columns.items()),
    )


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def text_dedup_order(text_col: str) -> Column:
    """Return the sort key for deduplicating by id: longest text wins, with CRC32 as tiebreaker."""
    text = text_or_empty(text_col).cast("binary")
    return shiftleft(octet_length(text).cast("bigint"), 32) + crc32(text)


def broadcast_if_small(lookup: DataFrame, row_weight: int = 1) -> DataFrame:
    """Count a materialized DataFrame and add a broadcast hint if it is small enough.

    ``row_weight`` scales the count for wider rows, relative to a row of a few numeric columns.
    """
    return (
        broadcast(lookup) if lookup.count() * row_weight <= BROADCAST_ROWS else lookup
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], id_col: str
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table, salting hot values of the first join key.

    Spark detects join skew by compressed size. That works for narrow rows, but misses duplicate
    texts, which compress to almost nothing, and id-only rows that gain a text column in the join.
    """
    rows_per_salt = max(HOT_KEY_ROWS, math.ceil(rows.count() / BROADCAST_ROWS))
    key_hash = xxhash64(on[0])
    salt_counts = rows.groupBy(key_hash.alias("hot_key")).agg(
        ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = broadcast(salt_counts.filter(col("salts") > 1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = (
            df.withColumn("hot_key", key_hash)
            .join(hot_keys, "hot_key", "left")
            .fillna(1, "salts")
        )
        return with_salt_counts.select(*df.columns, salt.alias("salt"))

    salted_rows = add_salt(rows, pmod(xxhash64(id_col), col("salts")))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), col("salts") - 1)))
    return salted_rows.join(replicated_lookup, [*on, "salt"]).drop("salt")


def exclude_by_id(docs: DataFrame, id_col: str, excluded: DataFrame) -> DataFrame:
    """Drop rows whose id is null or matches a ``doc_id`` in the materialized ``excluded``."""
    excluded_ids = broadcast_if_small(
        excluded.select(col("doc_id").alias("dropped_id"))
    )
    docs_with_id = docs.filter(col(id_col).isNotNull())
    return docs_with_id.join(
        excluded_ids, docs_with_id[id_col] == excluded_ids["dropped_id"], "left_anti"
    )


def deduplicate_by_id(
    docs: DataFrame, id_col: str, duplicate_ids: DataFrame, *order: Column
) -> DataFrame:
    """Keep the last row by ``order`` for each ``doc_id`` in the materialized ``duplicate_ids``.

    A full-row hash breaks ties, so task retries are deterministic. Other ids skip the aggregation.
    """
    if duplicate_ids.count() == 0:
        return docs
    row = struct("*")
    sort_key = struct(*order, xxhash64(row.cast("string")))
    deduplicated = (
        select_with_id(docs, id_col, "doc_id", row=row, place=sort_key)
        .join(broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", "place").alias("row"))
    )
    return exclude_by_id(docs, id_col, duplicate_ids).union(
        deduplicated.select("row.*")
    )


def filter_kept_documents(
    docs: DataFrame, id_col: str, text_col: str, decisions: DataFrame
) -> DataFrame:
    """Return one row per ``kept`` document. ``decisions`` also needs the row count in ``rows``."""
    dropped_or_duplicated = materialize(
        decisions.filter(~col("kept") | (col("rows") > 1)).select("doc_id", "kept")
    )
    remaining = exclude_by_id(docs, id_col, dropped_or_duplicated.filter(~col("kept")))
    return deduplicate_by_id(
        remaining,
        id_col,
        dropped_or_duplicated.filter("kept"),
        text_dedup_order(text_col),
    )


def compute_num_groups(spark: SparkSession, total: int, per_group: int) -> int:
    """Return the number of hash groups needed to bound group size and use every core."""
    return max(math.ceil(total / per_group), 4 * spark.sparkContext.defaultParallelism)


def draw(id_col: str, seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the id and the seed."""
    return shiftrightunsigned(xxhash64(id_col, lit(seed)), 11) / float(1 << 53)


def collect_sample(
    rows: DataFrame, id_col: str, total: int, limit: int, seed: int
) -> pa.Table:
    """Collect a deterministic sample of up to ``limit`` of ``total`` rows, filtering before the sort."""
    fraction = (1.1 * limit + 100) / max(total, 1)
    sample_key = draw(id_col, seed)
    return (
        rows.filter(sample_key < fraction)
        .orderBy(sample_key, id_col)
        .limit(limit)
        .toArrow()
    )


def with_exclusive_cumsum(
    rows: DataFrame,
    group_col: str,
    group_counts: Mapping[int, int],
    weight: Column,
    order: Sequence[Column],
) -> DataFrame:
    """Add ``preceding``: the total weight of earlier rows in the group, in a deterministic order.

    ``group_counts`` maps each value of ``group_col`` to its row count, and ``order`` must start
    with a hash. That hash splits each group into buckets of bounded size, which are summed
    separately and then offset, so even a heavily skewed group is spread across tasks.
    """
    rows_per_bucket = min(
        sum(group_counts.values()) // _MIN_BUCKETS + 1, _MAX_BUCKET_ROWS
    )
    bucket_counts = create_local_df(
        rows.sparkSession,
        [
            (group, math.ceil(count / rows_per_bucket))
            for group, count in group_counts.items()
        ],
        f"{group_col} bigint, lanes bigint",
    )
    bucketed = rows.join(broadcast(bucket_counts), group_col).withColumn(
        "lane", pmod(order[0], col("lanes"))
    )

    def exclusive_cumsum(amount: Column, window) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    bucket_offset = exclusive_cumsum(
        col("weight"), Window.partitionBy(group_col).orderBy("lane")
    )
    offsets = (
        bucketed.groupBy(group_col, "lane")
        .agg(F.sum(weight).alias("weight"))
        .select(group_col, "lane", bucket_offset.alias("lane_start"))
    )
    bucket_cumsum = exclusive_cumsum(
        weight, Window.partitionBy(group_col, "lane").orderBy(*order)
    )
    return bucketed.join(offsets, [group_col, "lane"]).select(
        *rows.columns, (col("lane_start") + bucket_cumsum).alias("preceding")
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid running Python tasks."""
    names = [field.split()[0] for field in schema.split(",")]
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


class _PortablePickle:
    """Wrapper that unpickles as its value, even where the value's class cannot be imported."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PortablePickle(model))
