"""Range-partitioned ordering matches the results of a plain window function."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    input_file_name,
    lag,
    lead,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from termshift.operators.ordering import replicate_rows, add_sequence_columns, numbered
from tests.support import to_multiset, index_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_consecutive_and_unique_with_duplicates(spark):
    value = when(col("id") % 3 == 0, 50).when(col("id") % 7 > 0, col("id") * 37 % 101)
    df = spark.range(900, numPartitions=6).select(value.alias("value"))
    sorted_values = sorted(
        (value for (value,) in df.collect()), key=lambda v: (v is not None, v)
    )
    result = index_by_key(
        numbered(df, ["value"], "position", start=11), "position", "value"
    )
    assert result == dict(enumerate(sorted_values, start=11))


def test_numbering_distributes_skewed_duplicates_across_tasks(spark):
    value = when(col("id") % 2 == 0, 777).otherwise(col("id"))
    skewed_df = spark.range(80_000).select(value.alias("value")).repartition(8, "value")
    result = numbered(skewed_df, ["value"], "position").withColumn(
        "task", input_file_name()
    )
    result_pdf = result.toArrow().to_pandas().sort_values("position")
    assert result_pdf["position"].tolist() == list(range(1, 80_001))
    assert result_pdf["value"].is_monotonic_increasing
    assert result_pdf["task"].value_counts().max() < 2 * 80_000 / 8


def test_replicate_rows_distributes_copies_across_tasks(spark):
    replicated_df = replicate_rows(spark.range(1), lit(200_001)).withColumn(
        "task", spark_partition_id()
    )
    replicated_pdf = replicated_df.toArrow().to_pandas()
    assert sorted(replicated_pdf["_copy"]) == list(range(1, 200_002))
    assert replicated_pdf["task"].value_counts().max() < 2 * 200_000 / 8


def test_numbering_restarts_for_each_group(spark):
    df = spark.range(300).select((col("id") % 3).alias("listing"), "id")
    result = numbered(df, ["listing", "id"], "position", copies=lit(2), restart=True)
    assert to_multiset(result) == {
        (n // 3 * 2 + copy, n % 3, n): 1 for n in range(300) for copy in (1, 2)
    }


def test_numbering_handles_empty_input(spark):
    assert numbered(spark.range(0), ["id"], "position").collect() == []


@pytest.mark.parametrize("hot_group_rows", [0, 100, 10_000])
def test_sequence_columns_match_window_across_partition_boundaries(
    spark, hot_group_rows
):
    group_key = when(col("id") % 3 < 2, col("id") % 3).otherwise(col("id") % 50)
    df = spark.range(1200).select(
        group_key.alias("key"), nullif("id", lit(3)).alias("step")
    )
    count_condition = coalesce(col("step") % 4 == 0, lit(True))
    window = Window.partitionBy("key").orderBy("step")
    expected = df.select(
        "*",
        lag("step").over(window).alias("before"),
        lead("step").over(window).alias("after"),
        count_if(count_condition).over(window).alias("position"),
    )
    with_duplicates_df = df.unionByName(df.where("step % 5 = 0"))
    actual = add_sequence_columns(
        with_duplicates_df, ["key"], ["step"], count_condition, hot_group_rows
    ).select(
        "key",
        "step",
        col("previous.step").alias("before"),
        col("following.step").alias("after"),
        "position",
    )
    assert to_multiset(actual) == to_multiset(expected)
