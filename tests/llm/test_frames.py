"""Tests for the shared helpers that handle large inputs and data skew."""

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from termshift.llm import arrays, frames
from termshift.llm.frames import broadcast_if_small, collect_sample, salted_join


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_spreads_hot_key_across_partitions(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(80_000).withColumn("key", col("id") % 2 * col("id"))
    lookup_df = spark.range(80_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id").withColumn(
        "task", spark_partition_id()
    )
    result = joined_df.toArrow().to_pandas()
    assert (
        sorted(result["id"]) == list(range(80_000))
        and (result["value"] == -result["key"]).all()
    )
    assert result["task"].value_counts().max() < 2 * 80_000 / 8


@pytest.mark.parametrize(("rows", "broadcasts"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_limit(
    spark, set_conf, monkeypatch, capsys, rows, broadcasts
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    spark.range(99).join(broadcast_if_small(spark.range(rows)), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcasts


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_sample(spark.range(0, 9000, 1, n), "id", 9000, 50, 3) for n in (1, 7)
    )
    assert len(sample_a) == 50 and sample_a == sample_b


@pytest.mark.parametrize("receivers", [7, 8_000_000])
@pytest.mark.parametrize("count", [0, 1, 500])
def test_pack_groups_entries_by_target_and_round_trips(count, receivers):
    entries = np.zeros(count, [("key", "<u8"), ("flag", "?")])
    entries["key"], entries["flag"] = (
        np.arange(count) * 99_991,
        np.arange(count) % 3 == 0,
    )
    targets = entries["key"] % np.uint64(receivers)
    packed = arrays.pack(entries, targets, origin=4)
    unpacked, origins = arrays.unpack(packed, entries.dtype)
    assert packed["target"].to_pylist() == sorted(set(targets.tolist()))
    assert unpacked.tolist() == entries[np.argsort(targets, kind="stable")].tolist()
    assert origins.tolist() == [4] * count
