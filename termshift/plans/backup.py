"""Back up and restore the billing tables."""

from pyspark.sql import DataFrame, SparkSession

from termshift.operators.comparison import compare_restore, profile_columns
from termshift.operators.joins import union_by_name
from termshift.sources.backups import read_backup, take_backup
from termshift.sources.schemas import BILLING_TABLES, MUTABLE_TABLES
from termshift.sources.warehouse import Warehouse, open_warehouse


def backup_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Back up all billing tables under a run id, which must not already have a backup.

    Returns row, null and distinct counts for every column in the backup.
    """
    run = open_warehouse(spark, data_dir, out_dir).start("backup", run_id)
    take_backup(run, BILLING_TABLES)
    backup = read_backup(run.warehouse, run.id)
    return union_by_name(profile_columns(name, backup[name]) for name in BILLING_TABLES)


def restore_tables(
    spark: SparkSession, data_dir: str, *, backup_of: str, run_id: str | None = None
) -> DataFrame:
    """Restore the warehouse in ``data_dir`` from the backup taken by run ``backup_of``.

    A backup that fails checksum validation is rejected before anything is published. The new
    version references the backup's files, so the restore is atomic and copies no data.
    Returns, per mutable table, the reverted changes and the number of restored rows that differ
    from the backed-up version (zero for a valid backup).
    """
    warehouse = Warehouse(spark, data_dir)
    backup = read_backup(warehouse, backup_of)
    run = warehouse.start("restore", run_id, {"backup_of": backup_of})
    restored = run.publish_tables(backup)
    original = warehouse.tables(warehouse.base_version(backup_of))
    return union_by_name(
        compare_restore(name, run.tables[name], restored[name], original[name])
        for name in MUTABLE_TABLES
    )
