"""Boundary-value tests for each rule, with manually computed expected results."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from termshift.cli import commands
from termshift.defaults import AS_OF
from tests.support import (
    CATALOG,
    to_multiset,
    make_change,
    make_credit,
    day,
    image,
    invoice,
    links,
    make_run_log,
    make_server_field,
    request,
    make_service,
)

ONE_MICROSECOND = timedelta(microseconds=1)
ONE_HOUR = timedelta(hours=1)


@pytest.fixture
def check(spark, make_tables):
    """Assert that a command returns exactly the expected rows for the given input tables."""

    def assert_command_output(
        name: str, expected: list[tuple], options: dict | None = None, **tables
    ) -> None:
        result = commands()[name](spark, make_tables(**tables), **options or {})
        assert to_multiset(result) == Counter(expected)

    return assert_command_output


def names(*packages: tuple[int, str | None]) -> list[dict]:
    return [
        {"package_id": package_id, "lang": "en_us", "name": name}
        for package_id, name in packages
    ]


@pytest.mark.parametrize(
    ("dates", "bills"),
    [
        ({"date_canceled": day(5)}, []),
        ({"date_canceled": day(41)}, [(7, 1, 1)]),
        ({"date_canceled": day(41) + ONE_MICROSECOND}, [(7, 1, 1), (8, 1, 0)]),
        ({"date_renews": day(-1)}, [(7, 2, 1), (8, 1, 1), (9, 1, 1)]),
        ({"date_renews": day(27)}, [(7, 1, 0), (8, 1, 1), (9, 1, 1)]),
        ({"date_renews": datetime(2026, 1, 31), "date_canceled": day(28)}, [(7, 7, 6)]),
    ],
)
def test_forecast_bills_overdue_cycles_immediately_and_stops_at_cancellation(
    check, dates, bills
):
    expected = [
        (date(2026, month, 1), "USD", 30 * old, 30 * new) for month, old, new in bills
    ]
    check(
        "billing_forecast", expected, {"months": 3}, services=[make_service(1, **dates)]
    )


def test_credit_matches_one_voided_invoice_billed_at_or_before_it(check):
    offsets_by_amount = {
        1: [-10],
        2: [-10],
        3: [-12, -10],
        4: [-200],
        5: [-200, -10],
        6: [-200],
        7: [-100],
    }
    voids = [
        (paid, day(offset))
        for paid, offsets in offsets_by_amount.items()
        for offset in offsets
    ]
    credit_times = {
        9: day(-100),
        1: day(-10),
        2: day(-10) - ONE_MICROSECOND,
        3: day(-5),
        5: day(-5),
        6: day(-5),
    }
    unrefunded = {
        2: (1, 2, 0),
        3: (2, 3, 0),
        4: (1, 0, 4),
        5: (2, 0, 5),
        7: (1, 7, 0),
        8: (1, 0, 8),
    }
    check(
        "unrefunded_voids",
        [(9, "USD", paid, *totals) for paid, totals in unrefunded.items()],
        invoices=[
            invoice(n, paid, status="void", date_billed=billed_at)
            for n, (paid, billed_at) in enumerate([*voids, (8, None)])
        ],
        client_transactions=[
            make_credit(amount, ts, amount) for amount, ts in credit_times.items()
        ],
    )


def test_eligible_services_include_null_dates_filled_by_reset(check):
    check(
        "eligible_services",
        [(1, 101, 1, None, day(-13), False), (4, 104, 4, day(10), day(17), True)],
        services=[
            make_service(1, date_renews=None),
            make_service(2, date_renews=None),
            make_service(3, date_canceled=AS_OF),
            make_service(4, pricing_id=30, date_canceled=AS_OF + ONE_MICROSECOND),
        ],
        invoices=[invoice(5)],
        service_invoices=links((1, 5)),
    )


def test_paid_cycle_counts_only_if_it_would_be_rebilled(check):
    services = [
        make_service(1),
        make_service(2, date_canceled=AS_OF + ONE_MICROSECOND),
        make_service(3, date_canceled=AS_OF),
        make_service(4, date_renews=day(-20)),
        make_service(5, date_renews=day(-13)),
        make_service(6, date_last_renewed=day(-2), date_canceled=day(5)),
        make_service(7),
    ]
    check(
        "paid_cycles_reset",
        [(n, 100 + n, "unpaid", 6, "USD", 30) for n in (1, 2)],
        services=services,
        invoices=[
            invoice(5, date_billed=day(-50)),
            invoice(6, 30, date_billed=day(-20)),
        ],
        service_invoices=links(
            *((n, invoice_id) for n in range(1, 7) for invoice_id in (5, 6)), (7, 5)
        ),
    )


def test_overshoot_begins_one_day_beyond_the_limit(check):
    check(
        "extension_overshoot",
        [(34, 134, day(41), 6, 61), (40, 140, day(47), 0, 67)],
        services=[make_service(n, date_renews=day(n)) for n in (33, 34, 40, 41)],
    )


def test_exclusions_match_exact_package_ids(check):
    packages = names(
        (3, "slc"), (8, "SLC"), (34, "Slc"), (100, "xSLCx"), (5, "SL C"), (6, None)
    )
    check("exclude_packages", [(4, 2, "34,100")], package_names=packages)
    check("exclude_packages", [(2, 0, "")], package_names=packages[:2])


def test_service_listing_has_one_row_per_english_name_with_nulls_first(check):
    expected_rows = [
        (n, name, day(n % 3)) for n in (3, 1) for name in (None, "SLC", "SLC")
    ]
    check(
        "service_listing",
        [(position, *row) for position, row in enumerate(expected_rows, start=1)],
        package_names=[
            *names((1, "SLC"), (1, None), (1, "SLC")),
            CATALOG["package_names"][2],
        ],
        services=[
            make_service(1, date_renews=day(1)),
            make_service(2, date_canceled=AS_OF),
            make_service(3, date_renews=day(0), date_canceled=AS_OF + ONE_MICROSECOND),
            make_service(4, pricing_id=30),
        ],
    )


def test_server_listings_sort_numerically_and_use_inclusive_bounds(check):
    tables = {
        "services": [make_service(1), make_service(2, pricing_id=30, date_renews=None)],
        "service_fields": [
            *(
                make_server_field(1, raw_id)
                for raw_id in ("12", "12.5", "9", "9", "n/a", "-1", None)
            ),
            make_server_field(2, "1e1"),
        ],
    }
    before = [
        (n, 1, server_id, "SLC Basic", day(10))
        for n, server_id in enumerate(["n/a", "9", "9", "12"], 1)
    ]
    after = [(1, 1, "n/a"), (2, 1, "9"), (3, 1, "9"), (4, 2, "1e1"), (5, 1, "12")]
    after_events = [
        ("AFTER", *row, None, day(17) if row[1] == 1 else None) for row in after
    ]
    check("server_listing", before, **tables)
    check(
        "compensate_campaign_audit_log",
        [("BEFORE", *row) for row in before] + after_events,
        **tables
    )


def test_date_fixes_match_to_the_microsecond_and_unknown_services_return_null(check):
    resets = [(1, day(10)), (1, day(10)), (2, day(10) + ONE_MICROSECOND), (3, None)]
    check(
        "verify_date_fixes",
        [(1, "unpaid", 4, 3, 3, 2), (2, "abnormal", 1, 1, 1, None)],
        services=[make_service(1), make_service(2), make_service(3, date_renews=None)],
        before_images=[
            *(
                image(1, n, "unpaid", date_last_renewed=reset_date)
                for n, reset_date in resets
            ),
            image(2, 99, "abnormal", date_last_renewed=day(10)),
            image(3, 1),
        ],
    )


def test_eligibility_reports_first_matching_reason(check):
    canceled_no_date = {"date_renews": None, "date_canceled": AS_OF}
    cases = [
        (
            canceled_no_date | {"status": None, "pricing_id": 99},
            None,
            "unknown_pricing",
        ),
        (canceled_no_date | {"status": None, "pricing_id": 20}, 2, "other_package"),
        (canceled_no_date | {"status": None}, 1, "not_active"),
        (canceled_no_date, 1, "no_renewal_date"),
        ({"pricing_id": 30, "date_canceled": AS_OF}, 4, "canceled"),
        ({"pricing_id": 30}, 4, "eligible_unlisted"),
        ({"date_canceled": AS_OF + ONE_MICROSECOND}, 1, "eligible"),
    ]
    check(
        "eligibility_reasons",
        [(n, *case[1:]) for n, case in enumerate(cases)],
        services=[make_service(n, **case[0]) for n, case in enumerate(cases)],
    )


def test_refund_exposure_requires_multiple_links_and_partial_payment(check):
    cent = Decimal("0.01")
    check(
        "duplicate_refund_exposure",
        [(5, "USD", 2, 1, 1, cent, 2 * cent, cent), (6, None, 3, 3, 2, 4, 12, 8)],
        services=[
            make_service(1),
            make_service(2),
            make_service(3, client_id=101),
            make_service(4, pricing_id=20),
        ],
        invoices=[
            invoice(5, "0.01"),
            invoice(6, 4, currency=None),
            *(invoice(n, paid) for n, paid in ((7, 0), (8, 30), (9, 4))),
        ],
        service_invoices=links(
            *[(1, 5), (1, 7), (1, 8)] * 2, (1, 6), (2, 6), (3, 6), (1, 9), (4, 9)
        ),
    )


def test_void_side_effects_report_first_matching_reason(check):
    never_renewed = {"date_last_renewed": None}
    reasons = {2: "not_active", 3: "other_package", 4: "never_renewed"}
    check(
        "void_side_effects",
        [(5, n, 100 + n, reason, day(10)) for n, reason in reasons.items()],
        services=[
            make_service(1),
            make_service(2, status=None, pricing_id=20, **never_renewed),
            make_service(3, pricing_id=99, **never_renewed),
            make_service(4, **never_renewed),
        ],
        invoices=[invoice(5), invoice(6)],
        service_invoices=links(*((n, 5) for n in (1, 2, 3, 3, 4, 77)), (3, 6)),
    )


def test_newly_overdue_boundary_is_the_exact_run_time(check):
    week = timedelta(days=7)
    check(
        "client_impact_notices",
        [(1, 4, 3, 2, 2, 2, 7 + 7 - 90 - 110, day(-20))],
        services=[
            make_service(1, client_id=1),
            make_service(2, client_id=1, date_renews=AS_OF - week),
            make_service(
                3, client_id=1, date_renews=day(90), date_last_renewed=AS_OF - week
            ),
            make_service(4, client_id=1, date_renews=day(90), date_canceled=AS_OF),
            make_service(5, date_canceled=AS_OF),
        ],
    )


def test_extension_cost_excludes_plans_without_billing_cycle(check):
    monthly = CATALOG["pricings"][1]
    check(
        "extension_cost",
        [(1, "USD", 3, 1, 14.0), (1, None, 1, 1, 0.0)],
        package_pricing=[
            {"id": n, "package_id": 1, "pricing_id": n} for n in (20, 21, 22)
        ],
        pricings=[monthly, monthly | {"id": 21, "term": 0}],
        services=[
            make_service(n, pricing_id=pricing_id)
            for n, pricing_id in enumerate([20, 20, 21, 22])
        ],
    )


def test_sweep_flags_only_gaps_exceeding_tolerance(check):
    flagged = {
        0: (3, 152),
        7: (2, 121),
        15: (2, 121),
        30: (1, 61),
        60: (0, 0),
        90: (0, 0),
    }
    check(
        "abnormal_tolerance_sweep",
        [("month", tolerance, 4, *counts) for tolerance, counts in flagged.items()],
        services=[
            make_service(gap, date_renews=day(gap - 20)) for gap in (30, 31, 60, 61)
        ],
    )


def test_unpaid_aging_buckets_by_calendar_days(check):
    ages = (0, 1, 30, 31, 60, 61, 90, 91)
    bucket_counts = {
        "not_due": 1,
        "1-30": 2,
        "31-60": 2,
        "61-90": 2,
        "over_90": 1,
        "unknown": 1,
    }
    check(
        "unpaid_aging",
        [
            ("USD", bucket, count, 1, 4 * count, 26 * count)
            for bucket, count in bucket_counts.items()
        ],
        services=[make_service(1)],
        invoices=[
            invoice(99, 4),
            *(invoice(age, 4, date_due=day(-age)) for age in ages),
        ],
        service_invoices=links(*((1, n) for n in (*ages, 99, 99))),
    )


def test_server_id_audit_reports_first_matching_issue(check):
    raw_ids = {
        2: [None],
        3: ["n/a", "7"],
        4: ["", "0x"],
        5: ["7", " 7"],
        6: ["7", "007"],
        7: ["7"],
    }
    check(
        "server_id_audit",
        [
            (1, "missing", 0, None, None),
            (2, "missing", 1, None, None),
            (3, "conflicting", 2, 0.0, 7.0),
            (4, "not_numeric", 2, 0.0, 0.0),
            (5, "untidy", 2, 7.0, 7.0),
            (6, "repeated", 2, 7.0, 7.0),
        ],
        services=[make_service(n) for n in range(1, 8)],
        service_fields=[
            make_server_field(n, value)
            for n, values in raw_ids.items()
            for value in values
        ],
    )


def test_requests_use_inclusive_ranges_and_their_own_timestamps(check):
    tables = {
        "services": [
            make_service(1, date_canceled=day(0)),
            make_service(2, date_canceled=day(0) + ONE_MICROSECOND, date_renews=day(3)),
            make_service(3, client_id=102),
        ],
        "service_fields": [
            make_server_field(1, "4"),
            make_server_field(2, "6"),
            make_server_field(3, "6.5"),
        ],
        "campaign_requests": [
            request(1, "1", "5"),
            request(2, "2", "-5", sid_min="4", sid_max="6"),
            request(3, "2", "1", sid_min="7", sid_max="9"),
            request(4, "1", "0"),
        ],
    }
    expected_reach = [
        (1, 1, 2, 1, day(3), day(10)),
        (2, 2, 2, 2, day(3), day(10)),
        (3, 2, 0, 0, None, None),
    ]
    check("request_reach", expected_reach, **tables)
    check("request_overlaps", [(1, 2, 1, 0.3333333333, 0)], **tables)


def test_finished_status_requires_exact_end_marker(check):
    check(
        "run_log_status",
        [
            (1, day(1), day(4), 4, 0, 0, -3, "finished"),
            (2, day(1), day(2), 2, 0, 1, None, "stopped_after_update"),
            (3, day(1), day(2), 2, 1, 0, None, "stopped_unconfirmed"),
        ],
        run_logs=[
            *make_run_log(1, "days: 12345", "days: -3", "days: 7", "=== END ===") * 2,
            *make_run_log(2, "  AFTER sid=", "=== END =="),
            *make_run_log(3, "  BEFORE sid=1", " AFTER sid=1"),
        ],
    )


def test_unlogged_shifts_report_first_matching_cause(check):
    causes = [
        (1, 2, 1, "line_lost"),
        (1, 3, 4, "no_english_name"),
        (1, 4, None, "unknown_package"),
    ]
    check(
        "unlogged_shifts",
        [*causes, (2, 4, None, "no_log")],
        services=[make_service(1), make_service(2), make_service(3, pricing_id=30)],
        before_images=[
            *(image(1, n) for n in (1, 2, 2, 3, 4)),
            image(2, 4),
            image(2, 1, "unpaid"),
        ],
        run_logs=make_run_log(
            1, "  BEFORE sid=001 da", "  BEFORE sid=2", "  AFTER sid=2 date_renews=NULL"
        ),
    )


def test_repeated_shifts_use_inclusive_one_day_window(check):
    check(
        "repeated_shifts",
        [(1, 2, "extend", 1, 7, True), (1, 4, "extend", 3, 7, False)],
        before_images=[
            image(1, 1),
            *[image(2, 1, taken_at=day(-8), before_date=day(10))] * 2,
            image(3, 1, taken_at=day(-7) + ONE_MICROSECOND, before_date=None),
            image(4, 1, taken_at=day(-7) + ONE_MICROSECOND),
            image(5, 1, shift_days=3),
            image(6, 1, "compensate"),
        ],
    )


def test_duplicate_credits_are_grouped_when_at_most_one_hour_apart(check):
    start = day(-3)
    timestamps = [
        start,
        start + ONE_HOUR,
        start + 2 * ONE_HOUR,
        start + 3 * ONE_HOUR + ONE_MICROSECOND,
    ]
    ignored_credits = [
        make_credit(7, start, status="void"),
        make_credit(8, start, 0),
        make_credit(9, start, 0),
    ]
    check(
        "double_posted_credits",
        [(4, 9, 12, "USD", start, start + 2 * ONE_HOUR, 3, 24)],
        client_transactions=[
            *(make_credit(4 - n, ts) for n, ts in enumerate(timestamps)),
            *ignored_credits,
        ],
    )


def test_history_version_closes_only_on_date_change_or_delete(check):
    versions = [
        (day(10), AS_OF, day(2)),
        (day(10), day(3), day(3)),
        (None, day(3), None),
    ]
    check(
        "renewal_date_history",
        [(1, number, *version) for number, version in enumerate(versions, start=1)],
        services=[make_service(1)],
        service_changes=[
            make_change(1, 1, status="suspended"),
            make_change(2, 1, "delete", changed_at=day(2)),
            make_change(3, 1, "insert", changed_at=day(3)),
            *(
                make_change(n, 1, changed_at=day(n - 1), date_renews=None)
                for n in (4, 4, 5)
            ),
        ],
    )
