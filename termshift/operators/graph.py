"""Connected components and shortest-path distances for services that share invoices.

Both operators take bipartite links (``service_id``, ``invoice_id``) and avoid generating all pairs
of services on an invoice. An invoice's cost is linear in its links, even if it bills a third of
all services.
"""

import math
import sys
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from termshift.operators.joins import prepare_for_skew_join, union_by_name
from termshift.sources.scratch import materialize

# Maximum component size, in links, that a single task searches in memory.
LINKS_PER_TASK = 200_000

# Pickle the two pandas UDFs by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_connected_services(links: DataFrame) -> DataFrame:
    """Return ``service_id`` and component ``label`` for each service that shares an invoice.

    Two services have the same label if and only if a path of shared invoices connects them. The
    label is the id of one service in the component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration ranks nodes with
    a new hash and merges every node into its lowest-ranked neighbour, removing a constant fraction
    of the nodes. The iteration count is logarithmic in graph size, regardless of diameter.
    Each iteration materializes only its star edges and derives the label mapping from them.
    """
    invoice_hubs = (
        links.groupBy("invoice_id")
        .agg(F.min("service_id").alias("a"), F.max("service_id").alias("highest"))
        .where(col("a") != col("highest"))
    )
    edges = links.join(prepare_for_skew_join(invoice_hubs), "invoice_id").select(
        "a", col("service_id").alias("b")
    )
    mappings = []
    while True:
        edges = materialize(
            _contract_to_stars(
                edges.where(col("a") != col("b")).distinct(), seed=len(mappings)
            )
        )
        if edges.isEmpty():
            break
        mappings.append(_find_min_rank_neighbours(edges, seed=len(mappings)))
        for endpoint in ("a", "b"):
            edges = edges.join(
                prepare_for_skew_join(mappings[-1]).toDF(endpoint, "merged"), endpoint
            )
            edges = edges.withColumn(endpoint, col("merged")).drop("merged")

    labels = mappings.pop() if mappings else edges.toDF("service_id", "label")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("label", "later"), "label", "left")
        labels = materialize(
            joined.select("service_id", coalesce("later", "label").alias("label"))
        )
    return labels


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each partition-local component with a star centred on its lowest-ranked node.

    This preserves connectivity and lets the next merge contract each star in one step.
    """
    rank_cols = {
        f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    ranked = edges.repartitionByRange("a", "b").withColumns(rank_cols)
    return ranked.mapInPandas(_contract_partition, "a bigint, b bigint")


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract a partition in chunks of about ``LINKS_PER_TASK`` edges to bound memory use."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield _union_find(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _union_find(pd.concat(buffer))


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    # Hashing a single bigint is collision-free, so a rank uniquely identifies a node.
    ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
    _, first_indices, endpoint_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
    a, b = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    star_edges = pd.DataFrame({"a": nodes[root], "b": nodes})
    return star_edges[star_edges["a"] != star_edges["b"]]


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbours."""
    a_is_lower = xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("service_id"),
        when(a_is_lower, col("a")).otherwise(col("b")).alias("label"),
    )
    min_rank_label = min_by("label", xxhash64(lit(seed), "label"))
    return candidates.groupBy("service_id").agg(min_rank_label.alias("label"))


def find_nearest_seeds(
    links: DataFrame, seeds: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``service_id``, ``wave`` and ``origin_id`` for each service reachable from ``seeds``.

    ``wave`` is the distance to the nearest seed, measured in shared invoices. ``origin_id`` is that
    seed, with ties broken by the smallest id. Both inputs must be deduplicated.

    Breadth-first search (BFS) with one Spark job per level is slow on long paths, so components of
    up to ``links_per_task`` links are searched in memory, several per task. Larger components are
    expanded one level at a time. Removing visited invoices quickly splits them, so components are
    recomputed after 1, 2, 4, ... levels.
    """
    frontier = seeds.select("service_id", col("service_id").alias("origin_id"))
    depth = 0
    results = [frontier.withColumn("wave", lit(depth))]
    while True:
        component_links = _filter_reachable_components(links, frontier)
        fits_in_task = col("group_links") <= links_per_task
        distances = _search_small_components(
            component_links.where(fits_in_task), links_per_task
        )
        results.append(distances.withColumn("wave", col("wave") + depth))
        links = component_links.where(~fits_in_task).select("service_id", "invoice_id")
        for _ in range(depth + 1):
            if links.isEmpty():
                return union_by_name(results).select("service_id", "wave", "origin_id")
            frontier, links = _expand_frontier(links, frontier)
            depth += 1
            results.append(frontier.withColumn("wave", lit(depth)))


def _filter_reachable_components(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the links of components reachable from the frontier.

    ``origin_id`` is set only on the links of frontier services.
    """
    connected_links = links.join(find_connected_services(links), "service_id")
    labelled = materialize(
        connected_links.join(prepare_for_skew_join(frontier), "service_id", "left")
    )
    reachable_components = (
        labelled.groupBy("label")
        .agg(
            count("*").alias("group_links"), count("origin_id").alias("frontier_links")
        )
        .where(col("frontier_links") > 0)
    )
    return materialize(labelled.join(materialize(reachable_components), "label"))


def _expand_frontier(
    links: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run one BFS step and return the next frontier and the links of unvisited invoices."""
    min_origin = F.min("origin_id").alias("origin_id")
    invoices = materialize(
        links.join(prepare_for_skew_join(frontier), "service_id")
        .groupBy("invoice_id")
        .agg(min_origin)
    )
    neighbours = (
        links.join(invoices, "invoice_id").groupBy("service_id").agg(min_origin)
    )
    return (
        materialize(neighbours.join(frontier, "service_id", "left_anti")),
        materialize(links.join(invoices, "invoice_id", "left_anti")),
    )


def _search_small_components(
    component_links: DataFrame, links_per_task: int
) -> DataFrame:
    parallelism = component_links.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(component_links.count() / links_per_task), parallelism)
    return (
        component_links.withColumn("on_frontier", col("origin_id").isNotNull())
        # Fill nulls so that pandas does not cast the ids to float.
        .fillna(0, ["origin_id"])
        .groupBy(pmod(xxhash64("label"), lit(num_buckets)))
        .applyInPandas(
            _search_in_memory, "service_id bigint, wave int, origin_id bigint"
        )
    )


def _search_in_memory(links: pd.DataFrame) -> pd.DataFrame:
    """Run a multi-source BFS, enqueuing by ``origin_id`` so that ties go to the smallest origin."""
    invoices_by_service = defaultdict(list)
    services_by_invoice = defaultdict(list)
    for service, invoice in zip(
        links["service_id"].tolist(), links["invoice_id"].tolist()
    ):
        invoices_by_service[service].append(invoice)
        services_by_invoice[invoice].append(service)
    frontier = (
        links[links["on_frontier"]]
        .drop_duplicates("service_id")
        .sort_values("origin_id")
    )
    visited = set(frontier["service_id"])
    queue = deque((row.service_id, 0, row.origin_id) for row in frontier.itertuples())
    results = []
    while queue:
        service, depth, origin = queue.popleft()
        for invoice in invoices_by_service[service]:
            for neighbour in services_by_invoice.pop(invoice, ()):
                if neighbour not in visited:
                    visited.add(neighbour)
                    results.append((neighbour, depth + 1, origin))
                    queue.append(results[-1])
    return pd.DataFrame(
        results, columns=["service_id", "wave", "origin_id"], dtype="int64"
    )
