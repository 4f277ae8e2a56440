"""Test sketches and samples against their error bounds, and keyword matches against brute force."""

import random
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from termshift.reports.cycles import approx_renewal_gap_quantiles
from termshift.reports.eligibility import spot_check_sample
from termshift.reports.packages import keyword_match_review
from termshift.reports.servers import approx_clients_per_server_range
from termshift.reports.unpaid import approx_frequent_debtors
from tests.brute_force import query
from tests.support import (
    to_multiset,
    index_by_key,
    to_dicts,
    invoice,
    read_rows,
    make_service,
)


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_clients_per_server_range(spark, data_dir):
    services = defaultdict(set)
    clients = defaultdict(set)
    for row in query(data_dir, "FROM active JOIN server_fields USING (service_id)"):
        server_number = row["server_number"]
        if (
            server_number is not None
            and 0 <= server_number < 1e9
            and server_number.is_integer()
        ):
            services[int(server_number)].add(row["service_id"])
            clients[int(server_number)].add(row["client_id"])
    result = approx_clients_per_server_range(spark, data_dir)
    estimates = index_by_key(
        result, "server_number", "services", "server_clients", "range_clients"
    )
    assert estimates.keys() == services.keys()
    for server_number, (
        service_count,
        server_estimate,
        range_estimate,
    ) in estimates.items():
        range_clients = set().union(
            *(clients[server_number + offset] for offset in range(13))
        )
        assert service_count == len(services[server_number])
        assert server_estimate == pytest.approx(
            len(clients[server_number]), rel=0.05, abs=2
        )
        assert range_estimate == pytest.approx(len(range_clients), rel=0.05, abs=2)


def test_gap_quantiles(spark, data_dir):
    gaps = defaultdict(list)
    for row in query(data_dir, "FROM active WHERE has_plan AND gap_days IS NOT NULL"):
        gaps[row["period"], row["term"]].append(row["gap_days"])
    rows = to_dicts(approx_renewal_gap_quantiles(spark, data_dir))
    assert len(rows) == len(gaps)
    for row in rows:
        sorted_gaps = sorted(gaps[row["period"], row["term"]])
        assert row["services"] == len(sorted_gaps)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(sorted_gaps, row[name]) + 1
            max_rank = bisect_right(sorted_gaps, row[name])
            tolerance = 0.002 * len(sorted_gaps) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_gaps)
                <= max_rank + tolerance
            )


def check_frequent_debtors(spark, data_dir):
    open_invoices = query(
        data_dir, "FROM invoices WHERE status = 'active' AND paid < total"
    )
    counts = Counter(row["client_id"] for row in open_invoices)
    total = len(open_invoices)
    result = approx_frequent_debtors(spark, data_dir)
    reported = index_by_key(result, "client_id", "open_invoices", "all_open")
    assert {
        client for client, count in counts.items() if count * 1000 >= total
    } <= reported.keys()
    for client, (estimate, reported_total) in reported.items():
        assert reported_total == total
        assert abs(estimate - counts[client]) <= 0.0005 * total <= counts[client]


def test_frequent_debtors(spark, data_dir):
    check_frequent_debtors(spark, data_dir)


def test_frequent_debtors_when_cardinality_exceeds_sketch_capacity(spark, make_tables):
    clients = [0] * 30_000 + [1] * 100 + [2] * 99 + [3] * 49
    clients += range(10, 10 + 100_000 - len(clients))
    random.Random(3).shuffle(clients)
    invoices = [invoice(n, client_id=client) for n, client in enumerate(clients)]
    check_frequent_debtors(spark, make_tables(invoices=invoices))


def test_sample_draws_five_per_package_without_bias(spark, large_dir):
    populations = defaultdict(list)
    for row in query(large_dir, "FROM eligible"):
        populations[row["package_id"]].append(row["service_id"])
    sample = to_dicts(spot_check_sample(spark, large_dir))
    expected_sizes = {
        package: min(len(services), 5) for package, services in populations.items()
    }
    assert Counter(row["package_id"] for row in sample) == expected_sizes
    percentile_ranks = []
    for row in sample:
        population = sorted(populations[row["package_id"]])
        assert row["population"] == len(population)
        assert row["expected_date"] == row["date_renews"] + timedelta(days=7)
        percentile_ranks.append(
            (population.index(row["service_id"]) + 0.5) / len(population)
        )
    assert 0.42 <= mean(percentile_ranks) <= 0.58


def test_sample_depends_on_the_seed_but_not_on_row_order(spark, make_tables):
    services = [make_service(n) for n in range(200)]
    original_dir = make_tables(services=services)
    reversed_dir = make_tables(services=services[::-1])
    sample = to_multiset(spot_check_sample(spark, original_dir))
    assert sample == to_multiset(spot_check_sample(spark, reversed_dir))
    assert sample != to_multiset(spot_check_sample(spark, original_dir, seed=43))


def test_keyword_match_review(spark, data_dir):
    match_types = defaultdict(set)
    for row in read_rows(data_dir, "package_names"):
        name = row["name"] or ""
        normalized = re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFKC", name))
        if re.search("(?<![A-Za-z])[sS][lL][cC](?![A-Za-z])", name):
            match_types[row["package_id"]].add((1, "word"))
        elif re.search("[sS][lL][cC]", name):
            match_types[row["package_id"]].add((2, "inside_word"))
        elif "slc" in normalized.lower():
            match_types[row["package_id"]].add((3, "near_miss"))
    clients = defaultdict(list)
    for row in query(data_dir, "FROM active"):
        clients[row["package_id"]].append(row["client_id"])
    assert to_multiset(keyword_match_review(spark, data_dir)) == {
        (package, min(matches)[1], len(clients[package]), len(set(clients[package]))): 1
        for package, matches in match_types.items()
    }
