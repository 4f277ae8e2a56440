"""Test that new runs are recorded in the audit history and can be rolled back from it."""

from collections import Counter

import pytest

from termshift.campaigns import Compensation
from termshift.errors import InvalidCampaign
from termshift.plans.changes import (
    merge_service_changes,
    publish_with_conflict_check,
    renewal_date_history,
)
from termshift.plans.compensate import compensate_campaign
from termshift.plans.history import run_schedule
from termshift.plans.logs import parse_run_logs
from termshift.plans.queue import batch_compensation, replay_request_queue
from termshift.plans.recovery import undo_recorded_shifts, undo_run_shift
from termshift.plans.reversal import revoke_applied_requests, revoke_requests
from termshift.reports.requests import request_overlaps, request_reach
from termshift.reports.runs import reconcile_shift, repeated_shifts, run_log_status
from termshift.sources.warehouse import open_tables, open_warehouse
from tests import brute_force
from tests.support import (
    to_multiset,
    index_by_key,
    make_change,
    day,
    image,
    make_run_log,
    make_server_field,
    request,
    make_service,
)


@pytest.fixture
def dates(spark, out_dir):
    return lambda: index_by_key(
        open_tables(spark, out_dir)["services"], "id", "date_renews"
    )


def test_duplicate_compensation_run_is_audited_and_undone(
    spark, make_tables, out_dir, dates
):
    data_dir = make_tables(
        services=[make_service(1)],
        service_fields=[make_server_field(1, "7"), make_server_field(1, "7")],
        before_images=[image(40, 2)],
        run_logs=make_run_log(41, "days: 1"),
    )
    for _ in range(2):
        compensate_campaign(spark, data_dir, out_dir=out_dir)

    assert to_multiset(repeated_shifts(spark, out_dir)) == {
        (1, 43, "compensate", 42, 7, True): 1
    }
    status_df = run_log_status(spark, out_dir)
    status_by_run = index_by_key(
        status_df, "run_id", "after_lines", "shift_days", "outcome"
    )
    assert (
        status_by_run[42] == status_by_run[43] == (2, 7, "finished")
        and len(status_by_run) == 3
    )
    assert index_by_key(reconcile_shift(spark, out_dir), "run_id", "matched") == {
        40: None,
        42: 0,
        43: 2,
    }
    assert to_multiset(parse_run_logs(spark, out_dir).select("well_formed")) == {
        (True,): 8
    }
    undo_recorded_shifts(spark, data_dir, out_dir=out_dir)
    assert dates() == {1: day(10)}


@pytest.mark.parametrize("times", [[None], [day(2), day(1)]])
def test_schedule_rejects_null_or_out_of_order_timestamps(spark, empty_dir, times):
    with pytest.raises(InvalidCampaign, match="time"):
        run_schedule(
            open_warehouse(spark, empty_dir),
            [(run_at, Compensation()) for run_at in times],
        )


@pytest.mark.parametrize(
    ("job", "days"),
    [(replay_request_queue, [7, 2]), (publish_with_conflict_check, [7])],
)
def test_queue_replay_and_conflict_checked_extension_can_be_undone(
    spark, make_tables, out_dir, dates, job, days
):
    data_dir = make_tables(
        services=[make_service(1)],
        service_fields=[make_server_field(1, "7")],
        campaign_requests=[request(8, "1", "7"), request(9, "2", "2")],
    )
    job(spark, data_dir, out_dir=out_dir, run_id="mistake")
    assert dates() == {1: day(10 + sum(days))}
    status_by_run = index_by_key(
        run_log_status(spark, out_dir), "run_id", "lines", "shift_days", "outcome"
    )
    assert status_by_run == {
        n: (5, shift_days, "finished") for n, shift_days in enumerate(days, start=1)
    }
    undo_run_shift(spark, out_dir, of_run="mistake")
    assert dates() == {1: day(10)}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_revocation_matches_sequential_reference(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    result = revoke_applied_requests(spark, data_dir)
    assert to_multiset(result) == Counter(brute_force.revoke_sequentially(data_dir))


def test_applied_request_is_excluded_from_previews_and_revoked_once(
    spark, make_tables, out_dir, dates
):
    data_dir = make_tables(
        services=[make_service(1), make_service(2, date_renews=None)],
        service_fields=[make_server_field(1, "7"), make_server_field(2, "7")],
        campaign_requests=[
            request(1, "2", "5"),
            request(2, "2", "-2"),
            request(3, "1", "7"),
        ],
    )
    batch_compensation(spark, data_dir, out_dir=out_dir)
    assert index_by_key(request_reach(spark, out_dir), "request_id", "services") == {
        3: 1
    }
    assert request_overlaps(spark, out_dir).count() == 0

    assert to_multiset(
        revoke_requests(spark, out_dir, request_ids=[2, 3], as_of=day(1))
    ) == {
        (2, 1, -2, day(15), "revoked", day(15)): 1,
        (2, 2, -2, None, "no_date", None): 1,
    }
    assert revoke_requests(spark, out_dir, request_ids=[2], as_of=day(2)).count() == 0
    assert batch_compensation(spark, data_dir, out_dir=out_dir).count() == 0
    assert dates() == {1: day(15), 2: None}


def test_date_history_is_unchanged_after_merge(spark, make_tables, out_dir):
    data_dir = make_tables(
        services=[make_service(1)],
        service_changes=[make_change(1, 1, date_renews=None)],
    )
    before = to_multiset(renewal_date_history(spark, data_dir, out_dir=out_dir))
    merge_service_changes(spark, data_dir, out_dir=out_dir)
    assert len(before) == 2
    assert to_multiset(renewal_date_history(spark, data_dir, out_dir=out_dir)) == before
    assert to_multiset(renewal_date_history(spark, out_dir)) == before
