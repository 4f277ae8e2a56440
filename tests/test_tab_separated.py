"""Tests for exact TSV round trips and malformed line handling."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from termshift.plans.imports import import_tables
from termshift.sources.schemas import SCHEMAS
from termshift.sources.tab_separated import read_export, write_export
from termshift.sources.warehouse import open_tables
from tests.support import to_multiset, index_by_key, read_rows


def as_exported(value):
    if isinstance(value, datetime):
        return value.replace(microsecond=0)
    return None if value == "NULL" else value


@pytest.mark.parametrize(
    "table", ["service_fields", "package_names", "services", "invoices"]
)
def test_round_trip(spark, odd_dir, tmp_path, table):
    write_export(open_tables(spark, odd_dir)[table], str(tmp_path / table))
    parsed_df = read_export(spark, str(tmp_path / table), SCHEMAS[table])
    assert parsed_df.filter("problem is not null").count() == 0
    expected = [
        tuple(map(as_exported, row.values())) for row in read_rows(odd_dir, table)
    ]
    assert to_multiset(parsed_df.drop("line", "problem")) == Counter(expected)


def test_malformed_lines_are_quarantined(spark, tmp_path, out_dir):
    # Synthetic lines, deliberately malformed.
    errors_by_line = {
        "2\t9\tactive": "wrong field count",
        "": "wrong field count",
        "3x\t9\tactive\tUSD\t1\t0\tNULL\tNULL": "unreadable id",
        f"4\t{'9' * 20}\tactive\tUSD\t1\t0\tNULL\tNULL": "unreadable client_id",
        "5\t9\tactive\tUSD\t1.005\t0\tNULL\tNULL": "unreadable total",
        "6\t9\tactive\tUSD\t1\t0\t0000-00-00 00:00:00\tNULL": "unreadable date_billed",
    }
    valid_line = "1\t9\ta\\\\t\\tb\t\t12.5000\tNULL\t2026-07-01 10:00:00\tNULL"
    (tmp_path / "invoices").write_text("\n".join([valid_line, *errors_by_line]) + "\n")
    quarantine_df = import_tables(
        spark, str(tmp_path), tables=["invoices"], out_dir=out_dir
    )

    assert index_by_key(quarantine_df, "line", "problem") == errors_by_line
    assert to_multiset(open_tables(spark, out_dir)["invoices"]) == {
        (1, 9, "a\\t\tb", "", Decimal("12.50"), None, datetime(2026, 7, 1, 10), None): 1
    }
