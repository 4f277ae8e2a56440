"""Edge-case tests for the column expressions."""

import itertools
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from termshift.functions import dates, rules, text
from tests import brute_force
from tests.odd_rows import DST_GAP_TIMESTAMP
from tests.support import to_dicts


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a constant column expression."""
    return lambda expression: to_dicts(
        spark.range(1).select(expression.alias("value"))
    )[0]["value"]


@pytest.mark.parametrize(
    ("typed", "number"),
    [
        ("12abc", 12),
        (" 7", 7),
        ("7e", 7),
        ("7,9", 7),
        ("007", 7),
        ("1e2z", 100),
        (".5", 0.5),
        ("-3x", -3),
        ("+4", 4),
        ("", 0),
        ("node-7", 0),
        ("0x1F", 0),
        ("７", 0),
        ("1" + "0" * 24, 1e24),
        (None, None),
    ],
)
def test_server_number_parses_numeric_prefix(evaluate, typed, number):
    assert evaluate(rules.server_number(lit(typed).cast("string"))) == number


@pytest.mark.parametrize(
    ("name", "keyword", "matches"),
    [
        ("Dslcove", "SLC", True),
        ("S🚀C big 16G", "s_c%16g", True),
        ("SC", "s_c", False),
        ("édition", "ÉDITION", True),
        ("edition", "ÉDITION", False),
        ("ＳＬＣ", "SLC", False),
        ("SLC 1G", "SLC.*", False),
        ("a\\b", "\\", True),
        ("50%", "\\%", False),
        ("d'été", "D'", True),
    ],
)
def test_keywords_support_like_wildcards_without_escaping(
    evaluate, name, keyword, matches
):
    assert evaluate(text.contains_keyword(lit(name), lit(keyword))) is matches


def test_parse_id_list_skips_invalid_ids(evaluate):
    assert evaluate(text.parse_id_list(lit(f"3, 8,,x,\t08 ,1.5,-2,{'9' * 19}"))) == [
        3,
        8,
        8,
    ]


@pytest.mark.parametrize(
    ("term", "period", "limit"),
    [
        (1, "month", 60),
        (2, "week", 44),
        (90, "day", 120),
        (2**31 - 1, "year", (2**31 - 1) * 365 + 30),
        (None, "week", None),
        (0, "onetime", 60),
        (None, None, 60),
    ],
)
def test_limit_is_cycle_length_plus_tolerance(spark, term, period, limit):
    plan_df = spark.range(1).select(
        lit(term).cast("int").alias("term"), lit(period).cast("string").alias("period")
    )
    assert plan_df.select(rules.limit_days()).first()[0] == limit


def test_timestamp_functions_ignore_session_time_zone(evaluate):
    dst_gap_ts = dates.timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    assert evaluate(dates.add_days(dst_gap_ts, -3)) == datetime(2026, 3, 5, 2, 30)
    assert evaluate(dates.hour_start(dst_gap_ts)) == datetime(2026, 3, 8, 2)
    assert (
        evaluate(dates.parse_time(dates.format_time(dst_gap_ts))) == DST_GAP_TIMESTAMP
    )


def test_days_between_counts_calendar_days(evaluate):
    start = datetime(2024, 1, 31, 23, 59, 59)
    end = datetime(2024, 2, 1, 0, 0, 1)
    assert (
        evaluate(
            dates.days_between(
                dates.timestamp_ntz_literal(start), dates.timestamp_ntz_literal(end)
            )
        )
        == 1
    )


@pytest.mark.parametrize("now", [datetime(2026, 7, 1), datetime(2028, 2, 29, 12)])
@pytest.mark.parametrize(
    ("period", "catch_up"),
    [("day", dates.catch_up_by_days), ("month", dates.catch_up_by_months)],
)
def test_catch_up_matches_iterative_reference(spark, now, period, catch_up):
    due_dates = [
        now,
        datetime(2026, 1, 31, 8),
        datetime(2025, 8, 31),
        datetime(2024, 1, 30, 12),
        datetime(2020, 2, 29, 12, 0, 0, 1),
        datetime(1896, 2, 29),
        datetime(2026, 6, 1),
        datetime(2026, 6, 1, 0, 0, 0, 1),
    ]
    cases = [
        {"due": d, "term": t}
        for d, t in itertools.product(due_dates, [1, 2, 5, 6, 12, 30, 48])
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(cases), "due timestamp_ntz, term bigint"
    )
    result = catch_up(col("due"), col("term"), dates.timestamp_ntz_literal(now)).alias(
        "result"
    )
    for row in to_dicts(df.select("*", result)):
        expected = brute_force.catch_up(row["due"], row["term"], period, now)
        assert tuple(row["result"].values()) == expected, row
