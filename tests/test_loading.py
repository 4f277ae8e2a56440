"""Test that change merges, log loads and run recovery are idempotent and safe to run in batches."""

from pyspark.sql.functions import col

from termshift.plans.changes import merge_changes, publish_with_conflict_check
from termshift.plans.logs import load_logs
from termshift.plans.recovery import finish_stopped_shifts, undo_recorded_shifts
from termshift.sources.warehouse import Warehouse, open_tables, open_warehouse
from termshift.specs import load_spec_sql
from tests.support import (
    to_multiset,
    index_by_key,
    make_change,
    day,
    run_sql,
    make_service,
)


def read_published_dates(spark, warehouse_dir) -> dict:
    return index_by_key(
        open_tables(spark, warehouse_dir)["services"], "id", "date_renews"
    )


def image(run_id: int, service_id: int, before_date) -> dict:
    shift = {
        "run_id": run_id,
        "kind": "extend",
        "taken_at": day(run_id - 30),
        "shift_days": 7,
    }
    return shift | {"service_id": service_id, "before_date": before_date}


def test_merge_handles_out_of_order_and_overlapping_batches(spark, odd_dir, out_dir):
    warehouse = open_warehouse(spark, odd_dir, out_dir)
    change_feed = warehouse.tables()["service_changes"]
    for batch_filter in (
        "change_id >= 200",
        "change_id < 100",
        "change_id between 50 and 250",
    ):
        merged = merge_changes(
            warehouse.start("merge"), change_feed.filter(batch_filter)
        )
    assert to_multiset(merged) == to_multiset(
        run_sql(odd_dir, load_spec_sql("merge_service_changes"))
    )


def test_conflict_checked_extension_preserves_concurrent_writes(
    spark, make_tables, out_dir
):
    data_dir = make_tables(
        services=[make_service(n) for n in range(1, 5)],
        service_changes=[
            make_change(1, 1, client_id=7),
            make_change(2, 2, date_renews=day(40)),
            make_change(3, 3, "delete"),
            make_change(4, 4, status="suspended"),
            make_change(5, 5, "insert"),
        ],
    )
    publish_with_conflict_check(spark, data_dir, out_dir=out_dir, run_id="late")
    assert read_published_dates(spark, out_dir) == {
        1: day(17),
        2: day(40),
        4: day(10),
        5: day(10),
    }
    assert (
        index_by_key(open_tables(spark, out_dir)["services"], "id", "client_id")[1] == 7
    )
    conflicts = Warehouse(spark, out_dir).step_output("late", "held_back")
    outcomes = index_by_key(conflicts, "service_id", "outcome")
    assert outcomes == {2: "date_moved", 3: "deleted", 4: "ineligible"}


def test_load_logs_is_idempotent(spark, odd_dir, out_dir):
    warehouse = open_warehouse(spark, odd_dir, out_dir)
    logs = warehouse.tables()["run_logs"]
    for batch in (logs.filter("line_no < 40"), logs, logs):
        loaded = load_logs(warehouse.start("load"), batch)
    expected = run_sql(odd_dir, load_spec_sql("parse_run_logs"))
    assert to_multiset(loaded.drop("logged_at", "line")) == to_multiset(expected)
    quarantine = warehouse.tables()["log_quarantine"]
    assert quarantine.count() == loaded.filter(~col("well_formed")).count() > 0
    assert to_multiset(quarantine.select(*logs.columns)) <= to_multiset(logs)


def test_finish_stopped_shifts_updates_only_pending_services_once(
    spark, make_tables, out_dir
):
    data_dir = make_tables(
        services=[make_service(1), make_service(2), make_service(3)],
        before_images=[image(1, 1, day(10)), image(1, 2, day(3)), image(1, 3, day(5))],
    )
    for expected_outcome in ("finished", "already_done"):
        result = finish_stopped_shifts(spark, data_dir, out_dir=out_dir)
        outcomes = index_by_key(result, "service_id", "outcome")
        assert outcomes == {1: expected_outcome, 2: "already_done", 3: "conflict"}
        assert read_published_dates(spark, out_dir) == {
            1: day(17),
            2: day(10),
            3: day(10),
        }


def test_undo_stops_at_an_edit_between_two_shifts(spark, make_tables, out_dir):
    data_dir = make_tables(
        services=[make_service(1), make_service(2)],
        before_images=[
            image(1, 1, day(-30)),
            image(2, 1, day(-4)),
            image(3, 1, day(3)),
        ],
    )
    result = undo_recorded_shifts(spark, data_dir, out_dir=out_dir)
    assert index_by_key(result, "service_id", "images", "undone") == {1: (3, 2)}
    assert read_published_dates(spark, out_dir) == {1: day(-4), 2: day(10)}
