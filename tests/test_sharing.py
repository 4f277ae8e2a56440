"""Check connected components of services and void cascades against brute-force references."""

import random
from collections import defaultdict

import pytest

from termshift.operators.graph import find_nearest_seeds, find_connected_services
from termshift.reports.sharing import shared_invoice_groups, void_cascade
from tests import brute_force
from tests.support import index_by_key, read_rows

LINKS_SCHEMA = "service_id bigint, invoice_id bigint"


def make_chain_links(
    service_ids: list[int], first_invoice_id: int
) -> list[tuple[int, int]]:
    """Build links that connect each service to the next through a shared invoice."""
    adjacent_pairs = enumerate(
        zip(service_ids, service_ids[1:]), start=first_invoice_id
    )
    return [(service, invoice) for invoice, pair in adjacent_pairs for service in pair]


def search(spark, links, seeds, task_links) -> dict[int, tuple[int, int]]:
    seeds_df = spark.createDataFrame([(seed,) for seed in seeds], "service_id bigint")
    result = find_nearest_seeds(
        spark.createDataFrame(links, LINKS_SCHEMA), seeds_df, task_links
    )
    return index_by_key(result, "service_id", "wave", "origin_id")


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_handle_long_chains_and_high_degree_invoice(spark):
    shuffled_ids = random.Random(5).sample(range(-1000, 1000), 2000)
    links = [
        *make_chain_links(shuffled_ids, 0),
        *make_chain_links(list(range(5000, 6000)), 5000),
        *((service, -1) for service in range(10_000, 11_500)),
    ]
    components = defaultdict(set)
    for service, label in find_connected_services(
        spark.createDataFrame([*links, (7000, -2)], LINKS_SCHEMA)
    ).collect():
        components[label].add(service)
    expected = brute_force.groups({service for service, _ in links}, links)
    assert set(map(frozenset, components.values())) == set(expected.values())


@pytest.mark.parametrize("task_links", [8, 10_000])
def test_in_memory_and_distributed_bfs_match_brute_force(spark, task_links):
    rng = random.Random(2)
    random_links = {(rng.randrange(60), rng.randrange(50)) for _ in range(110)}
    links = [
        *random_links,
        *make_chain_links([103, 101, 100], 100),
        *make_chain_links([110, 111], 110),
        (120, 120),
    ]
    seeds = {service for service, _ in random_links if service % 20 == 3} | {
        100,
        103,
        120,
    }
    assert search(spark, links, seeds, task_links) == brute_force.breadth_first_search(
        links, seeds
    )


def test_bfs_fully_traverses_long_chain_after_high_degree_invoice(spark):
    seed = 2**62 + 1
    seed_neighbours = [0, *range(-9000, 0)]
    links = [
        *make_chain_links(list(range(3000)), 0),
        *((service, -1) for service in [seed, *seed_neighbours]),
    ]
    distances = (
        {seed: 0} | dict.fromkeys(seed_neighbours, 1) | {n: n + 1 for n in range(3000)}
    )
    expected = {service: (distance, seed) for service, distance in distances.items()}
    assert search(spark, links, {seed}, task_links=8000) == expected


def test_shared_invoice_groups(spark, any_dir):
    client_by_service = {
        row["id"]: row["client_id"] for row in read_rows(any_dir, "services")
    }
    links = brute_force.query(any_dir, "FROM service_invoices WHERE type = 'renewal'")
    groups = brute_force.groups(
        set(client_by_service), [(r["service_id"], r["invoice_id"]) for r in links]
    )
    result = shared_invoice_groups(spark, any_dir)
    assert index_by_key(
        result, "service_id", "group_id", "group_size", "group_clients"
    ) == {
        service: (
            min(group),
            len(group),
            len({client_by_service[member] for member in group}),
        )
        for service, group in groups.items()
    }


def test_void_cascade(spark, any_dir):
    rows = brute_force.query(any_dir, "FROM open_links")
    links = list({(row["service_id"], row["invoice_id"]) for row in rows})
    reachable = brute_force.breadth_first_search(
        links, {row["service_id"] for row in rows if row["has_keyword"]}
    )
    result = void_cascade(spark, any_dir)
    assert index_by_key(result, "service_id", "wave", "origin_id", "open_invoices") == {
        service: (
            *distance_and_origin,
            sum(linked_service == service for linked_service, _ in links),
        )
        for service, distance_and_origin in reachable.items()
    }
