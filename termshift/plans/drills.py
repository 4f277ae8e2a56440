"""Disaster recovery drills: restart an interrupted run and roll back a published run.

Each drill uses an isolated warehouse, so it is safe to run against production data.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from termshift.campaigns import Extension
from termshift.errors import RunStopped, TermshiftError
from termshift.operators.comparison import campaign_differences
from termshift.plans.backup import restore_tables
from termshift.plans.extend import STANDING, run_extension
from termshift.sources.warehouse import Warehouse, open_warehouse

_RUN_ID = "drill"


def _require_version(warehouse: Warehouse, expected_version: int, phase: str) -> None:
    if warehouse.current_version() != expected_version:
        raise TermshiftError(
            f"readers should see version {expected_version} after {phase}"
        )


def extend_campaign_restart(
    spark: SparkSession,
    data_dir: str,
    campaign: Extension = STANDING,
    *,
    stop_after: str = "credits",
) -> DataFrame:
    """Interrupt an extension after the given step, resume it, then rerun it to check idempotency.

    Returns the diff between the input and published tables, which shows that no refund or
    extension was applied twice.
    """
    warehouse = open_warehouse(spark, data_dir)
    with suppress(RunStopped):
        run_extension(warehouse, campaign, _RUN_ID, stop_after)
    _require_version(warehouse, 0, "the stop")
    for phase in ("the restart", "starting the finished run again"):
        run_extension(Warehouse(spark, warehouse.folder), campaign, _RUN_ID)
        _require_version(warehouse, 1, phase)
    return campaign_differences(warehouse.tables(0), warehouse.tables())


def restore_from_backup(
    spark: SparkSession, data_dir: str, campaign: Extension = STANDING
) -> DataFrame:
    """Publish an extension, restore its backup and return the rolled-back changes per table."""
    warehouse = open_warehouse(spark, data_dir)
    run_extension(warehouse, campaign, _RUN_ID)
    return restore_tables(spark, warehouse.folder, backup_of=_RUN_ID)
