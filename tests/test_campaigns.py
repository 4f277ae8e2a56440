"""Tests for the outputs, validation and recovery of the extend and compensate jobs."""

import json
from pathlib import Path

import pytest

from termshift.campaigns import Compensation, Extension
from termshift.defaults import AS_OF
from termshift.errors import InvalidCampaign
from termshift.plans.compensate import run_compensation
from termshift.plans.recovery import undo_run_shift
from termshift.sources.warehouse import open_warehouse
from tests.support import (
    CATALOG,
    index_by_key,
    day,
    to_dicts,
    invoice,
    links,
    make_server_field,
    make_service,
    write_tables,
)

(
    PLAIN,
    UNPAID,
    NEVER_RENEWED,
    UNDATED,
    RUNAWAY,
    AT_LIMIT,
    CANCELED,
    OTHER_SITE,
    UNLISTED,
) = range(9)

ROWS = {
    "services": [
        make_service(PLAIN),
        make_service(UNPAID),
        make_service(NEVER_RENEWED, date_last_renewed=None),
        make_service(UNDATED, date_renews=None),
        make_service(RUNAWAY, date_renews=day(41)),
        make_service(AT_LIMIT, date_renews=day(40)),
        make_service(CANCELED, date_canceled=AS_OF),
        make_service(OTHER_SITE, pricing_id=20),
        make_service(UNLISTED, pricing_id=30),
    ],
    "invoices": [invoice(1, paid=30), invoice(2, paid=12), invoice(3), invoice(4)],
    "service_invoices": links(
        (PLAIN, 1),
        (UNPAID, 2),
        (NEVER_RENEWED, 2),
        (UNDATED, 3),
        (OTHER_SITE, 3),
        (OTHER_SITE, 4),
    ),
    "service_fields": [
        make_server_field(PLAIN, "7"),
        make_server_field(PLAIN, "12abc"),
        make_server_field(UNPAID, "13"),
        make_server_field(UNDATED, "n/a"),
        make_server_field(CANCELED, "1"),
        make_server_field(OTHER_SITE, "7"),
    ],
    "client_transactions": [{"id": 70, "client_id": 1, "date_added": day(-5)}],
}
INPUT_DATES = {row["id"]: row["date_renews"] for row in ROWS["services"]}
EXTENDED_DATES = {
    PLAIN: day(17),
    UNPAID: day(-13),
    NEVER_RENEWED: day(17),
    UNDATED: day(-13),
    RUNAWAY: day(-13),
    AT_LIMIT: day(47),
    CANCELED: day(10),
    OTHER_SITE: day(10),
    UNLISTED: day(17),
}


def dates(tables) -> dict:
    return index_by_key(tables["services"], "id", "date_renews")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("campaign"), **CATALOG, **ROWS)


@pytest.fixture
def warehouse(spark, data_dir, out_dir):
    return open_warehouse(spark, data_dir, out_dir)


def test_compensation_shifts_each_matched_service_once(warehouse):
    run = run_compensation(warehouse, Compensation())
    assert dates(warehouse.tables()) == INPUT_DATES | {
        PLAIN: day(17),
        CANCELED: day(17),
    }
    assert to_dicts(run.output("summary")) == [
        {
            "packages": 2,
            "updated": 4,
            "distinct_services": 3,
            "matched": 3,
            "mismatched": 0,
        }
    ]


def test_shift_can_be_undone_after_a_later_run(spark, warehouse):
    run_compensation(warehouse, Compensation(), "mistake")
    run_compensation(warehouse, Compensation(sid_min=1, sid_max=1, days=2))
    undo_run_shift(spark, warehouse.folder, of_run="mistake")
    assert dates(warehouse.tables()) == INPUT_DATES | {CANCELED: day(19)}


def test_compensation_without_matches_is_logged_but_publishes_nothing(warehouse):
    run = run_compensation(warehouse, Compensation(sid_min=500, sid_max=600))
    assert warehouse.current_version() == 0
    assert run.output("audit_log").filter("event = 'END'").count() == 1


@pytest.mark.parametrize(
    ("job", "campaign"),
    [
        (run_compensation, Compensation(keyword="' OR ''='")),
    ],
)
def test_campaign_without_matching_packages_raises(warehouse, job, campaign):
    with pytest.raises(InvalidCampaign, match="no package"):
        job(warehouse, campaign)
    assert warehouse.current_version() == 0


@pytest.mark.parametrize("days", [0, 1.5, "7", True, 10_000])
@pytest.mark.parametrize("kind", [Extension, Compensation])
def test_invalid_days_are_rejected(kind, days):
    with pytest.raises(InvalidCampaign, match="days"):
        kind(days=days)


@pytest.mark.parametrize(("low", "high"), [(9, 3), (-1, 3), ("1", 3), (1, None)])
def test_invalid_server_ranges_are_rejected(low, high):
    with pytest.raises(InvalidCampaign, match="range"):
        Compensation(sid_min=low, sid_max=high)
