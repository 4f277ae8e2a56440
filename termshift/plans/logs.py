"""Load historical text logs into tables and format the audit logs of new runs as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termshift.operators.joins import union_by_name
from termshift.operators.logs import format_log_lines, parse_events
from termshift.sources.warehouse import Run, Warehouse, open_warehouse

_LOG_TABLES = ("log_events", "log_quarantine")


def load_logs(run: Run, logs: DataFrame) -> DataFrame:
    """Incrementally load new event lines and return all lines loaded so far.

    Well-formed lines are appended to ``log_events``. Malformed lines are appended to
    ``log_quarantine`` with their raw text.
    """
    new_lines = logs.distinct()
    for name in _LOG_TABLES:
        new_lines = run.tables.not_yet_in(name, new_lines, "run_id", "line_no")
    parsed = run.step("parsed", parse_events(new_lines))
    run.parallel_steps(
        log_events=parsed.filter("well_formed").drop("line"),
        log_quarantine=parsed.filter(~col("well_formed")),
    )
    published = run.publish(append={name: name for name in _LOG_TABLES})
    return union_by_name(published[name] for name in _LOG_TABLES)


def parse_run_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Parse run logs into a typed audit table and quarantine malformed lines.

    Returns every event line, with typed fields populated for ``well_formed`` rows.
    """
    run = open_warehouse(spark, data_dir, out_dir).start("load_logs", run_id)
    return load_logs(run, run.tables["run_logs"]).drop("logged_at", "line")


def run_log_text(spark: SparkSession, data_dir: str, *, of_run: str) -> DataFrame:
    """Return a run's audit log from the warehouse at ``data_dir`` as numbered text lines."""
    audit_log = Warehouse(spark, data_dir).step_output(of_run, "audit_log")
    return format_log_lines(audit_log).drop("run_id").orderBy("line_no")
