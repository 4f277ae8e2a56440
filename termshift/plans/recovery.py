"""Recovery jobs that complete or roll back earlier runs using their before-images."""

from pyspark.sql import DataFrame, SparkSession

from termshift.operators.recovery import plan_finish, plan_undo
from termshift.operators.renewals import apply_dates
from termshift.sources.warehouse import Run, Warehouse, open_warehouse


def _publish_dates(run: Run, plan: DataFrame) -> DataFrame:
    run.step("services", apply_dates(run.tables["services"], plan))
    run.publish(replace=["services"])
    return plan


def finish_stopped_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Shift only the services that a crashed run left unprocessed.

    Returns the outcome for each service whose latest shift belongs to an incomplete run.
    """
    run = open_warehouse(spark, data_dir, out_dir).start("finish_shifts", run_id)
    inputs = [run.tables[name] for name in ("before_images", "run_logs", "services")]
    return _publish_dates(run, run.step("plan", plan_finish(*inputs))).drop(
        "before_date"
    )


def undo_recorded_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Roll back recorded shifts, latest first, preserving subsequent renewals and edits.

    Returns the number of shifts undone and the resulting date for each service with a before-image.
    """
    run = open_warehouse(spark, data_dir, out_dir).start("undo_shifts", run_id)
    inputs = [run.tables[name] for name in ("before_images", "services")]
    return _publish_dates(run, run.step("plan", plan_undo(*inputs)))


def undo_run_shift(
    spark: SparkSession, data_dir: str, *, of_run: str, run_id: str | None = None
) -> DataFrame:
    """Roll back only the date shifts of a single run in the warehouse at ``data_dir``.

    Unlike a restore, this preserves the run's cleanups and skips dates modified since the run.
    """
    warehouse = Warehouse(spark, data_dir)
    images = warehouse.step_output(of_run, "before_images")
    run = warehouse.start("undo_run_shift", run_id, {"of_run": of_run})
    return _publish_dates(
        run, run.step("plan", plan_undo(images, run.tables["services"]))
    )
