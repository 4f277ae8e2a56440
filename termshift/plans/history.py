"""Run a schedule of campaigns and summarize the resulting run history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    lower,
    substring_index,
    when,
)

from termshift.campaigns import Compensation, Extension
from termshift.defaults import FEED_END
from termshift.errors import InvalidCampaign
from termshift.operators.images import RESET_KINDS, find_duplicate_shifts
from termshift.operators.logs import parse_events
from termshift.plans.compensate import run_compensation
from termshift.plans.extend import run_extension
from termshift.plans.steps import next_history_id
from termshift.sources.tables import Tables
from termshift.sources.warehouse import Run, Warehouse, open_warehouse


def run_schedule(
    warehouse: Warehouse,
    schedule: Sequence[tuple[datetime, Extension | Compensation]],
    run_id: str | None = None,
) -> list[Run]:
    """Run each campaign as of its scheduled time, using the previous run's output as input.

    The scheduled time is the cancellation cutoff and the timestamp for the run's credits,
    before-images and log lines. Pass the same ``run_id`` to resume an interrupted schedule.
    """
    run_times = [run_at for run_at, _ in schedule]
    if not all(isinstance(run_at, datetime) for run_at in run_times) or any(
        a > b for a, b in pairwise(run_times)
    ):
        raise InvalidCampaign(
            "every run of a schedule needs its time, and none before the last"
        )
    runs = []
    for run_no, (run_at, campaign) in enumerate(schedule, start=1):
        job = run_extension if isinstance(campaign, Extension) else run_compensation
        runs.append(
            job(
                warehouse,
                replace(campaign, as_of=run_at),
                run_id and f"{run_id}.{run_no}",
            )
        )
    return runs


def _summarize_history(tables: Tables, history_ids: Sequence[int | None]) -> DataFrame:
    """Summarize the run history by run, kind and service.

    ``run_no`` is the run's 1-based position in ``history_ids``.
    """
    is_selected_run = col("run_id").isin(*history_ids)
    # Each run has only one kind of shift, so the join key only needs to distinguish reset kinds.
    step = (
        when(col("kind").isin(*RESET_KINDS), col("kind"))
        .otherwise("shift")
        .alias("step")
    )
    image_counts = (
        tables["before_images"]
        .filter(is_selected_run)
        .groupBy("run_id", "service_id", "kind", step, "before_date")
        .agg(count("*").alias("images"))
    )
    log_stats = (
        parse_events(tables["run_logs"].filter(is_selected_run))
        .withColumn("kind", lower(substring_index("event", "_", 1)))
        .groupBy("run_id", "service_id", step)
        .agg(count("*").alias("log_lines"), F.max("after_date").alias("logged_date"))
    )
    duplicate_shifts = find_duplicate_shifts(tables["before_images"]).filter(
        is_selected_run
    )
    run_no = array_position(lit(list(history_ids)).cast("array<bigint>"), col("run_id"))
    return (
        image_counts.join(log_stats, ["run_id", "service_id", "step"], "left")
        .join(duplicate_shifts, ["run_id", "service_id", "kind"], "left")
        .select(
            run_no.cast("int").alias("run_no"),
            "kind",
            "service_id",
            "run_id",
            "images",
            "before_date",
            coalesce("log_lines", lit(0)).alias("log_lines"),
            "logged_date",
            "stacked",
        )
    )


def record_campaign_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    first_at: datetime = FEED_END,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run an extension and two compensations an hour apart, and summarize their audit trail.

    Returns the recorded before-image and log line counts per run, change kind and service, with
    the ``stacked`` flag from the duplicate shift audit.
    """
    campaigns = (Extension(), Compensation(), Compensation())
    schedule = [
        (first_at + timedelta(hours=n), campaign)
        for n, campaign in enumerate(campaigns)
    ]
    runs = run_schedule(open_warehouse(spark, data_dir, out_dir), schedule, run_id)
    history_ids = [
        next_history_id(run.tables) if "run_logs" in run.steps else None for run in runs
    ]
    return _summarize_history(runs[-1].result, history_ids)
