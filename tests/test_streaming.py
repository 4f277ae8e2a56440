"""Streams resume after a stop or a crash without data loss or duplicates."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from termshift.cli import commands
from termshift.errors import RunConflict
from termshift.sources.schemas import LEDGER_TABLE, SCHEMAS
from termshift.sources.warehouse import Run, Warehouse, open_tables, open_warehouse
from termshift.specs import load_spec_sql
from termshift.streaming.billing import (
    PENDING_LINKS_TABLE,
    stream_credit_totals,
    stream_unpaid_watch,
)
from termshift.streaming.changes import (
    stream_change_bursts,
    stream_eligible_summary,
    stream_service_mirror,
)
from termshift.streaming.requests import stream_compensation_requests
from termshift.streaming.tables import StreamTable, with_batch_column, upsert
from tests.support import (
    to_multiset,
    index_by_key,
    make_change,
    day,
    invoice,
    links,
    make_server_field,
    read_rows,
    request,
    run_sql,
    make_service,
    write_rows,
)

FEEDS = {
    "stream_service_mirror": ["service_changes"],
    "stream_eligible_summary": ["service_changes"],
    "stream_abnormal_alerts": ["service_changes"],
    "stream_change_bursts": ["service_changes"],
    "stream_unpaid_watch": ["invoices", "service_invoices"],
    "stream_credit_totals": ["client_transactions"],
    "stream_log_reconcile": ["run_logs"],
    "stream_compensation_requests": ["campaign_requests"],
}


@pytest.fixture
def folders(tmp_path, out_dir) -> dict[str, str]:
    return {"feed_dir": str(tmp_path / "feed"), "out_dir": out_dir}


def write_feed_file(folders: dict[str, str], table: str, rows: list[dict]) -> None:
    table_dir = Path(folders["feed_dir"], table)
    write_rows(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)


def delete_last_commit(out_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = Path(out_dir).glob("streams/*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", FEEDS)
def test_stream_resumes_and_replays_uncommitted_batch(
    spark, odd_dir, make_tables, folders, name
):
    rows_by_table = {table: read_rows(odd_dir, table) for table in SCHEMAS}
    data_dir = make_tables(
        **rows_by_table | {table: rows_by_table[table][::2] for table in FEEDS[name]}
    )
    run_stream = commands()[name]
    run_stream(spark, data_dir, **folders)

    delete_last_commit(folders["out_dir"])
    for table in FEEDS[name]:
        write_feed_file(folders, table, rows_by_table[table][1::2])
    assert to_multiset(run_stream(spark, data_dir, **folders)) == to_multiset(
        run_sql(odd_dir, load_spec_sql(name))
    )


def test_stored_table_is_replayed_in_several_batches(spark, odd_dir, out_dir):
    stream_credit_totals(spark, odd_dir, out_dir=out_dir)
    assert Warehouse(spark, out_dir).current_version() == 3


def test_multi_file_table_is_replayed_in_place(spark, odd_dir, tmp_path, out_dir):
    rows = read_rows(odd_dir, LEDGER_TABLE)
    for n in range(6):
        write_rows(
            tmp_path / f"{LEDGER_TABLE}.parquet" / f"{n}.parquet",
            LEDGER_TABLE,
            rows[n::6],
        )
    totals_df = stream_credit_totals(spark, str(tmp_path), out_dir=out_dir)
    assert to_multiset(totals_df) == to_multiset(
        run_sql(odd_dir, load_spec_sql("stream_credit_totals"))
    )
    assert not Path(out_dir, "replays").exists()


def test_stream_ingests_old_feed_files_after_backfill(spark, make_tables, folders):
    data_dir = make_tables(
        service_changes=[make_change(1, 1), make_change(2, 1), make_change(3, 2)]
    )
    stream_service_mirror(spark, data_dir, out_dir=folders["out_dir"])
    write_feed_file(folders, "service_changes", [make_change(4, 1)])
    stream_service_mirror(spark, data_dir, **folders)

    write_feed_file(
        folders, "service_changes", [make_change(2, 1), make_change(5, 2, "delete")]
    )
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        Path(folders["feed_dir"], "service_changes", "1.parquet"),
        (one_year_ago, one_year_ago),
    )
    mirror_df = stream_service_mirror(spark, data_dir, **folders)
    assert index_by_key(mirror_df, "service_id", "changes", "deleted") == {
        1: (3, False),
        2: (2, True),
    }


def test_late_arriving_change_merges_two_bursts(spark, empty_dir, folders):
    def make_change_at(minute: int) -> dict:
        return make_change(minute, 1, changed_at=day(minute / 1440))

    write_feed_file(
        folders,
        "service_changes",
        [make_change_at(n) for n in (0, 10, 20, 80, 90, 100)],
    )
    bursts_df = stream_change_bursts(spark, empty_dir, **folders)
    assert index_by_key(bursts_df, "first_at", "changes") == {
        day(0): 3,
        day(80 / 1440): 3,
    }
    write_feed_file(
        folders, "service_changes", [make_change_at(50), make_change_at(10)]
    )
    bursts_df = stream_change_bursts(spark, empty_dir, **folders)
    assert index_by_key(bursts_df, "first_at", "changes") == {day(0): 7}


def test_request_is_granted_exactly_once_despite_crash_concurrent_run_and_redelivery(
    spark, make_tables, folders, monkeypatch
):
    data_dir = make_tables(
        services=[make_service(1)], service_fields=[make_server_field(1, "7")]
    )
    requests = [request(1, "2", "5"), request(2, "2", "0")]
    write_feed_file(folders, "campaign_requests", requests)

    def fail_publish(run, tables):
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "publish_tables", fail_publish)
        stream_compensation_requests(spark, data_dir, **folders)
    Warehouse(spark, folders["out_dir"]).start("rival").publish()
    write_feed_file(folders, "campaign_requests", requests)

    ledger_df = stream_compensation_requests(spark, data_dir, **folders)
    assert to_multiset(ledger_df) == {(1, 1, 5, day(15)): 1}
    quarantine_df = open_tables(spark, folders["out_dir"])["request_quarantine"]
    assert index_by_key(quarantine_df, "request_id", "verdict") == {2: "bad_days"}


def test_batch_without_grants_does_not_publish_services(spark, make_tables, folders):
    data_dir = make_tables(
        services=[make_service(1)], service_fields=[make_server_field(1, "7")]
    )
    write_feed_file(
        folders,
        "campaign_requests",
        [request(1, "2", "0"), request(2, "2", "5", sid_max="3")],
    )
    assert stream_compensation_requests(spark, data_dir, **folders).count() == 0
    assert "services" not in open_tables(spark, folders["out_dir"]).published


def test_backlog_is_processed_in_requested_number_of_batches(spark, empty_dir, folders):
    for n in range(20):
        write_feed_file(folders, "service_changes", [make_change(n, 1)])
    bursts_df = stream_change_bursts(spark, empty_dir, **folders, batches=2)
    assert index_by_key(bursts_df, "service_id", "changes") == {1: 20}
    assert Warehouse(spark, folders["out_dir"]).current_version() == 2


def test_link_is_pending_only_until_its_invoice_arrives(spark, make_tables, folders):
    data_dir = make_tables(
        services=[make_service(1)], service_invoices=links((1, 5), (1, 6), (1, 7))
    )
    stream_unpaid_watch(spark, data_dir, **folders, batches=1)
    write_feed_file(folders, "invoices", [invoice(5, paid=4), invoice(6, paid=30)])
    assert to_multiset(stream_unpaid_watch(spark, data_dir, **folders)) == {
        (1, 101, 1, 1, None): 1
    }
    assert to_multiset(open_tables(spark, folders["out_dir"])[PENDING_LINKS_TABLE]) == {
        (1, 7): 1
    }


def test_summary_retracts_services_without_rereading_source(
    spark, make_tables, folders
):
    services = [
        make_service(1, date_renews=day(2)),
        make_service(2),
        make_service(3, pricing_id=30),
    ]
    data_dir = make_tables(services=services)
    stream_eligible_summary(spark, data_dir, **folders)
    write_rows(Path(data_dir, "services.parquet"), "services", [])
    write_feed_file(
        folders,
        "service_changes",
        [make_change(1, 1, "delete"), make_change(2, 3, date_renews=day(12))],
    )
    assert to_multiset(stream_eligible_summary(spark, data_dir, **folders)) == {
        (1, 2, day(10), day(12)): 1
    }
    with pytest.raises(RunConflict):
        stream_eligible_summary(spark, data_dir, keyword="oxu", **folders)


@pytest.mark.parametrize(("key", "rows"), [(("key",), 2), ((), 5)])
def test_compaction_preserves_table_contents(spark, empty_dir, out_dir, key, rows):
    table = StreamTable("latest", key, max_pieces=2)
    warehouse = open_warehouse(spark, empty_dir, out_dir)
    for value in range(5):
        run = warehouse.start("upsert")
        batch_df = spark.range(1).select(
            lit(value % 2 or None).cast("bigint"), lit(value)
        )
        run.step("row", with_batch_column(run, batch_df.toDF("key", "value")))
        upsert(run, {table: "row"})
    assert len(warehouse.tables().locate("latest").paths) <= 2
    current_rows = to_multiset(table.read(warehouse.tables()))
    assert current_rows.total() == rows and {(None, 4), (1, 3)} <= current_rows.keys()
