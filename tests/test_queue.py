"""Tests for processing the campaign request queue."""

from termshift.plans.queue import (
    batch_compensation,
    replay_request_queue,
    validate_campaign_requests,
)
from termshift.sources.warehouse import Warehouse, open_tables
from tests import brute_force
from tests.support import (
    to_multiset,
    index_by_key,
    day,
    invoice,
    links,
    make_server_field,
    request,
    make_service,
)

OUTCOME_COLUMNS = ("before_date", "after_date", "shifts", "resets", "credits")


def test_replay_matches_sequential_execution(spark, any_dir):
    result = replay_request_queue(spark, any_dir)
    assert index_by_key(
        result, "service_id", *OUTCOME_COLUMNS
    ) == brute_force.replay_sequentially(any_dir)


def test_voided_invoice_is_excluded_from_later_requests(spark, make_tables, out_dir):
    data_dir = make_tables(
        services=[make_service(1), make_service(2, pricing_id=20)],
        invoices=[invoice(5, paid=4)],
        service_invoices=links((1, 5), (2, 5)),
        campaign_requests=[
            request(1, "1", "7", requested_at=day(2)),
            request(2, "1", "1", keyword="oxu", requested_at=day(1)),
        ],
    )
    result = replay_request_queue(spark, data_dir, out_dir=out_dir)
    assert index_by_key(result, "service_id", *OUTCOME_COLUMNS) == {
        1: (day(10), day(17), 1, 0, 0),
        2: (day(10), day(-19), 1, 1, 1),
    }

    rerun_result = replay_request_queue(spark, data_dir, out_dir=out_dir)
    assert index_by_key(rerun_result, "service_id", "shifts") == {1: 0, 2: 0}
    tables = open_tables(spark, out_dir)
    assert index_by_key(tables["services"], "id", "date_renews") == {
        1: day(17),
        2: day(-19),
    }
    assert index_by_key(tables["invoices"], "id", "status") == {5: "void"}
    assert index_by_key(tables["client_transactions"], "client_id", "date_added") == {
        102: day(1)
    }


def test_batch_compensation_logs_grants_and_is_idempotent(spark, make_tables, out_dir):
    data_dir = make_tables(
        services=[make_service(1), make_service(2)],
        service_fields=[
            make_server_field(1, "3"),
            make_server_field(1, "4"),
            make_server_field(2, "11"),
        ],
        campaign_requests=[request(1, "2", "5"), request(2, "2", "-5", sid_max="9")],
    )
    result = batch_compensation(spark, data_dir, out_dir=out_dir)
    assert index_by_key(result, "service_id", "after_date") == {1: day(10), 2: day(15)}
    assert batch_compensation(spark, data_dir, out_dir=out_dir).count() == 0
    grants_df = Warehouse(spark, out_dir).audit_log().filter("event = 'GRANT'")
    assert to_multiset(grants_df.select("request_id", "service_id")) == {
        (1, 1): 1,
        (1, 2): 1,
        (2, 1): 1,
    }


def test_invalid_requests_are_quarantined_with_raw_values(spark, make_tables, out_dir):
    # Synthetic SQL injection attempt.
    keyword = "'; DROP TABLE services; --"
    requests = [
        request(1, "1", "7"),
        request(2, "1", "7", keyword=keyword),
        request(3, "1", "+7"),
    ]
    data_dir = make_tables(campaign_requests=requests)
    validate_campaign_requests(spark, data_dir, out_dir=out_dir, run_id="check")
    quarantine_df = Warehouse(spark, out_dir).step_output("check", "quarantine")
    assert index_by_key(
        quarantine_df, "request_id", "verdict", "keyword", "shift_days"
    ) == {
        2: ("no_packages", keyword, "7"),
        3: ("bad_days", None, "+7"),
    }
