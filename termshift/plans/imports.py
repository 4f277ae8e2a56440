"""Load billing tables from tab-separated exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from termshift.operators.joins import union_by_name
from termshift.operators.renewals import renewal_dates
from termshift.sources.schemas import BILLING_TABLES, SCHEMAS
from termshift.sources.stored import StoredTable
from termshift.sources.tab_separated import read_export
from termshift.sources.tables import Tables
from termshift.sources.warehouse import Run, open_warehouse


def import_exports(
    run: Run, export_dir: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Load the valid rows of each ``<export_dir>/<name>`` and publish all tables in one version.

    Malformed lines are written to the run's ``quarantine`` with the error in ``problem``. Returns
    the valid rows of each table, including their source ``line``.
    """
    read_steps = {
        f"{name}_lines": read_export(run.spark, f"{export_dir}/{name}", SCHEMAS[name])
        for name in table_names
    }
    parsed_dfs = dict(zip(table_names, run.parallel_steps(**read_steps).values()))
    malformed_dfs = (
        df.dropna(subset="problem").select(
            lit(name).alias("table_name"), "line", "problem"
        )
        for name, df in parsed_dfs.items()
    )
    all_valid = run.step("quarantine", union_by_name(malformed_dfs)).isEmpty()

    valid_dfs = {name: df.filter(isnull("problem")) for name, df in parsed_dfs.items()}
    imported_tables = {}
    for name in table_names:
        # If every line is valid, reuse the parsed output to avoid a second write.
        if not all_valid:
            run.step(name, valid_dfs[name].drop("line", "problem"))
        step_output = run.steps[f"{name}_lines" if all_valid else name]
        imported_tables[name] = StoredTable(step_output.paths, SCHEMAS[name])
    run.publish_tables(
        Tables(run.spark, run.tables.source, run.tables.published | imported_tables)
    )
    return {name: df.drop("problem") for name, df in valid_dfs.items()}


def import_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = BILLING_TABLES,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Import the text exports in ``data_dir`` into a warehouse for running campaigns.

    Returns the quarantined lines that failed to parse.
    """
    run = open_warehouse(spark, data_dir, out_dir).start(
        "import", run_id, {"tables": tables}
    )
    import_exports(run, data_dir, tables)
    return run.output("quarantine")


def import_service_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Import the ``services`` and ``service_fields`` text exports from ``data_dir``.

    Returns each valid service field with its source line and the service's renewal date.
    """
    run = open_warehouse(spark, data_dir, out_dir).start(
        "import_service_fields", run_id
    )
    valid_dfs = import_exports(run, data_dir, ["services", "service_fields"])
    fields = valid_dfs["service_fields"]
    dates = renewal_dates(valid_dfs["services"], "date_renews")
    return fields.join(dates, "service_id", "left").select(
        *fields.columns, "date_renews"
    )
