"""Tests for the standalone refund and invoice voiding jobs."""

from collections import Counter

import pytest

from termshift.defaults import AS_OF
from termshift.plans.clean_up import (
    partial_refunds,
    refund_once_per_invoice,
    void_invoices,
)
from termshift.sources.warehouse import open_tables
from tests import brute_force
from tests.support import to_multiset, index_by_key, read_rows


def test_partial_refunds_credit_every_partially_paid_invoice_link(spark, any_dir):
    expected = Counter(
        (
            link["client_id"],
            link["paid"],
            link["currency"],
            "other",
            4,
            "approved",
            AS_OF,
        )
        for link in brute_force.query(any_dir, "FROM unpaid WHERE paid > 0")
    )
    assert to_multiset(partial_refunds(spark, any_dir).drop("id")) == expected


@pytest.mark.parametrize("job", [partial_refunds, refund_once_per_invoice])
def test_credits_are_appended_once_with_new_ids(spark, odd_dir, out_dir, job):
    for _ in range(2):
        credit_count = job(spark, odd_dir, out_dir=out_dir, run_id="refund").count()
    original_ids = [row["id"] for row in read_rows(odd_dir, "client_transactions")]
    ledger = open_tables(spark, out_dir)["client_transactions"]
    assert credit_count > 0
    assert len(index_by_key(ledger, "id", "amount")) == len(original_ids) + credit_count
    original_ledger = open_tables(spark, odd_dir)["client_transactions"]
    assert to_multiset(ledger.filter(ledger["id"] <= max(original_ids))) == to_multiset(
        original_ledger
    )


def test_void_invoices_is_idempotent(spark, odd_dir, out_dir):
    first, second = (void_invoices(spark, odd_dir, out_dir=out_dir) for _ in range(2))
    assert first.filter("voided_now").count() > 0
    assert second.filter("voided_now").count() == 0
    before, after = (
        open_tables(spark, path)["invoices"] for path in (odd_dir, out_dir)
    )
    assert to_multiset(after.drop("status")) == to_multiset(before.drop("status"))
