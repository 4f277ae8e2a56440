"""Tests for warehouse schema validation, versioning and backups."""

from pathlib import Path
from struct import pack
from types import SimpleNamespace
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from termshift.errors import (
    BackupError,
    InvalidCampaign,
    RunConflict,
    SchemaError,
    TermshiftError,
)
from termshift.plans.backup import backup_tables, restore_tables
from termshift.plans.compensate import compensate_campaign
from termshift.reports.integrity import load_billing_tables
from termshift.sources import scratch, stored
from termshift.sources.schemas import BILLING_TABLES, SCHEMAS
from termshift.sources.warehouse import Warehouse, open_tables, open_warehouse
from tests.support import (
    to_multiset,
    index_by_key,
    day,
    make_server_field,
    read_rows,
    make_service,
)


def rewrite_table(data_dir: str, table: str, transform) -> None:
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


def test_schema_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table 'package_names' is missing"):
        load_billing_tables(spark, str(tmp_path))


def test_schema_error_reports_missing_column_and_type_mismatch(spark, make_tables):
    data_dir = make_tables()
    floats = pa.array([], pa.float64())
    rewrite_table(
        data_dir,
        "invoices",
        lambda t: t.drop(["paid", "total"]).append_column("paid", floats),
    )
    with pytest.raises(
        SchemaError, match="'total' is missing; column 'paid' is double, not dec"
    ):
        load_billing_tables(spark, data_dir)


def test_campaign_preserves_undeclared_columns(spark, make_tables, out_dir):
    data_dir = make_tables(
        services=[make_service(1)], service_fields=[make_server_field(1, "7")]
    )
    rewrite_table(
        data_dir, "services", lambda t: t.append_column("coupon", pa.array(["spring"]))
    )
    compensate_campaign(spark, data_dir, out_dir=out_dir)
    services_df = open_tables(spark, out_dir)["services"]
    assert index_by_key(services_df, "id", "date_renews", "coupon") == {
        1: (day(17), "spring")
    }


def test_versions_increment_and_remain_readable(spark, empty_dir, out_dir):
    warehouse = open_warehouse(spark, empty_dir, out_dir)
    for version in range(1, 6):
        run = warehouse.start("count")
        run.step("row", spark.range(1))
        run.publish(append={"tally": "row"})
        assert warehouse.current_version() == version
    assert [warehouse.tables(n)["tally"].count() for n in (2, 5)] == [2, 5]


def test_concurrent_runs_conflict_on_second_publish(spark, empty_dir, out_dir):
    warehouse = open_warehouse(spark, empty_dir, out_dir)
    slow_run = warehouse.start("job", "slow")
    fast_run = warehouse.start("job", "fast")
    fast_run.publish()
    with pytest.raises(RunConflict, match="'fast' published version 1"):
        slow_run.publish()


def test_failed_step_is_recomputed(spark, empty_dir, out_dir):
    run = open_warehouse(spark, empty_dir, out_dir).start("job")
    with pytest.raises(PySparkException):
        run.step("rows", spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert run.step("rows", spark.range(3)).count() == 3


def test_run_id_with_path_traversal_is_rejected(spark, empty_dir, out_dir):
    with pytest.raises(InvalidCampaign):
        open_warehouse(spark, empty_dir, out_dir).start("job", "../elsewhere")


def test_warehouse_rejects_different_source(spark, empty_dir, odd_dir, out_dir):
    open_warehouse(spark, empty_dir, out_dir)
    with pytest.raises(RunConflict, match="holds versions of"):
        open_warehouse(spark, odd_dir, out_dir)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_step_deletes_only_its_own_materialized_data(spark, empty_dir, out_dir):
    materialized_dfs = [scratch.materialize(spark.range(3, numPartitions=1))]

    def build_rows():
        materialized_dfs.append(scratch.materialize(materialized_dfs[0]))
        return materialized_dfs[1]

    assert (
        open_warehouse(spark, empty_dir, out_dir)
        .start("job")
        .step("rows", build_rows)
        .count()
        == 3
    )
    files = [Path(df.inputFiles()[0].removeprefix("file:")) for df in materialized_dfs]
    assert [file.exists() for file in files] == [True, False]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TermshiftError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_backup_profile_matches_input(spark, any_dir):
    expected = {}
    for table in BILLING_TABLES:
        rows = read_rows(any_dir, table)
        for column in SCHEMAS[table].names:
            values = [row[column] for row in rows]
            expected[
                table, column, len(rows), values.count(None), len({*values} - {None})
            ] = 1
    assert to_multiset(backup_tables(spark, any_dir)) == expected


def test_backup_is_never_overwritten(spark, empty_dir, out_dir):
    backup_tables(spark, empty_dir, out_dir=out_dir, run_id="monday")
    with pytest.raises(BackupError, match="already has a backup"):
        backup_tables(spark, empty_dir, out_dir=out_dir, run_id="monday")


def test_interrupted_backup_is_not_restored(spark, odd_dir, out_dir, monkeypatch):
    original_write = stored.write

    def fail_on_invoices(df, path, **options):
        if "/invoices/" in path:
            raise OSError("disk full")
        return original_write(df, path, **options)

    monkeypatch.setattr(stored, "write", fail_on_invoices)
    with pytest.raises(OSError):
        backup_tables(spark, odd_dir, out_dir=out_dir, run_id="monday")
    with pytest.raises(BackupError, match="no complete backup"):
        restore_tables(spark, out_dir, backup_of="monday")


def test_backup_with_missing_rows_is_not_restored(spark, odd_dir, out_dir):
    backup_tables(spark, odd_dir, out_dir=out_dir, run_id="monday")
    (backup_file,) = Path(out_dir).glob("runs/monday/backup/services/*/*.parquet")
    backup_file.unlink()
    with pytest.raises(BackupError, match="services"):
        restore_tables(spark, out_dir, backup_of="monday")


@pytest.mark.parametrize("damage", ["other value", "unreadable"])
def test_corrupt_backup_with_unchanged_size_is_not_published(
    spark, make_tables, out_dir, damage
):
    client_id = 0x1122334455667788
    data_dir = make_tables(services=[make_service(1, client_id=client_id)])
    backup_tables(spark, data_dir, out_dir=out_dir, run_id="monday")
    (backup_file,) = Path(out_dir).glob("runs/monday/backup/services/*/*.parquet")
    # Simulate corruption and rewrite the CRC file so the file system's checksum still passes.
    content = backup_file.read_bytes()
    checksum_file = backup_file.with_name(f".{backup_file.name}.crc")
    corrupted_content = content.replace(
        *(n.to_bytes(8, "little") for n in (client_id, client_id + 1))
    )
    backup_file.write_bytes(
        corrupted_content if damage == "other value" else bytes(len(content))
    )
    blocks = (
        backup_file.read_bytes()[offset : offset + 512]
        for offset in range(0, len(content), 512)
    )
    checksum_file.write_bytes(
        checksum_file.read_bytes()[:8] + b"".join(pack(">I", crc32(b)) for b in blocks)
    )

    with pytest.raises(BackupError, match="services") as exc_info:
        restore_tables(spark, out_dir, backup_of="monday")
    assert (exc_info.value.__cause__ is None) == (damage == "other value")
    assert Warehouse(spark, out_dir).current_version() == 0


def test_restore_reads_from_backup_not_source(spark, make_tables, out_dir):
    data_dir = make_tables(
        services=[make_service(1)], service_fields=[make_server_field(1, "7")]
    )
    compensate_campaign(spark, data_dir, out_dir=out_dir, run_id="outage")
    rewrite_table(data_dir, "services", lambda table: table.slice(0, 0))
    restore_tables(spark, out_dir, backup_of="outage")
    assert index_by_key(
        open_tables(spark, out_dir)["services"], "id", "date_renews"
    ) == {1: day(10)}
