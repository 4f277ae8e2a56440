"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from termshift.cli import commands
from termshift.operators.joins import MAX_RANGES, coarse_range_filter
from termshift.operators.renewals import apply_dates
from termshift.operators.requests import (
    match_compensation_services,
    get_request_targets,
)
from termshift.operators.scope import get_services_in_scope, get_keyword_offers
from termshift.reports.eligibility import eligible_summary, spot_check_sample
from termshift.reports.unpaid import unpaid_renewals
from termshift.sources.scratch import materialize
from termshift.sources.warehouse import open_tables
from termshift.specs import load_spec_sql
from tests.support import to_multiset, run_sql

REPORTS = [
    name
    for name, f in commands().items()
    if f.__module__.startswith("termshift.reports")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_no_cross_join_or_row_wise_python_udf(spark, odd_dir, plan_of, name):
    plan = plan_of(commands()[name](spark, odd_dir))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def test_scope_filter_uses_broadcast_join_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(get_services_in_scope(open_tables(spark, sample_dir), "SLC"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("threshold", ["-1", "1KB"])
def test_catalog_above_broadcast_threshold_is_shuffled(
    spark, sample_dir, plan_of, set_conf, threshold
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": threshold})
    summary_df = eligible_summary(spark, sample_dir)
    assert "Broadcast" not in plan_of(summary_df)
    assert to_multiset(summary_df) == to_multiset(
        run_sql(sample_dir, load_spec_sql("eligible_summary"))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(unpaid_renewals(spark, sample_dir))
    assert "EqualTo(type,renewal)" in plan and plan.count("EqualTo(status,active)") == 2
    assert "date_" not in plan


def test_sample_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(spot_check_sample(spark, sample_dir))


def get_pre_shuffle_steps(df, table: str, capsys) -> list[str | None]:
    """Return the plan steps from each scan of `table` to its first shuffle, or None if unshuffled."""
    df.explain()
    ancestors, steps_per_scan = [], []
    for line in capsys.readouterr().out.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = [(level, step) for level, step in ancestors if level < depth] + [
            (depth, line)
        ]
        if f"/{table}.parquet" in line:
            steps = "\n".join(step for _, step in ancestors)
            _, exchange, pre_shuffle_steps = steps.rpartition(
                "Exchange hashpartitioning"
            )
            steps_per_scan.append(pre_shuffle_steps if exchange else None)
    return steps_per_scan


@pytest.fixture
def large_tables(spark, large_dir, set_conf):
    """Open tables where only the catalog and request queue are small enough to broadcast."""
    limits = {"autoBroadcastJoinThreshold": "64KB", "maxMetadataStringLength": "1000"}
    set_conf({f"spark.sql.{key}": value for key, value in limits.items()})
    return open_tables(spark, large_dir)


def test_requests_filter_fields_and_services_before_shuffle(large_tables, capsys):
    targets_df = materialize(
        get_request_targets(large_tables["campaign_requests"], large_tables)
    )
    matched_df = match_compensation_services(targets_df, large_tables)
    (field_steps,) = get_pre_shuffle_steps(matched_df, "service_fields", capsys)
    (service_steps,) = get_pre_shuffle_steps(matched_df, "services", capsys)
    assert re.search(r"Filter .*value.* <= [0-9.]+", field_steps)
    assert re.search(r"BroadcastHashJoin \[pricing_id.*LeftSemi", service_steps)


def test_apply_dates_skips_shuffle_for_out_of_scope_services(large_tables, capsys):
    dates_df = get_services_in_scope(large_tables, "SLC").select(
        "service_id", "date_renews", "date_added"
    )
    updates_df = materialize(dates_df.toDF("service_id", "before_date", "after_date"))
    services_df = large_tables["services"]
    result = apply_dates(
        services_df, updates_df, get_keyword_offers(large_tables, "SLC")
    )
    in_scope_steps, out_of_scope_steps = get_pre_shuffle_steps(
        result, "services", capsys
    )
    assert (
        "BroadcastHashJoin [pricing_id" in in_scope_steps and out_of_scope_steps is None
    )
    assert to_multiset(result) == to_multiset(apply_dates(services_df, updates_df))


def test_excess_ranges_are_merged_across_smallest_gaps(spark):
    ranges = [(10 * n, 10 * n + 1) for n in range(MAX_RANGES)] + [(3, 4), (11, 12)]
    filtered_df = spark.range(-5, 1000).filter(coarse_range_filter(col("id"), ranges))
    assert to_multiset(filtered_df).keys() == {
        (n,) for low, high in [*ranges, (2, 2)] for n in (low, high)
    }
