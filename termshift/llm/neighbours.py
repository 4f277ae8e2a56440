"""Approximate nearest neighbours by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to one of its leaves. A query
probes leaves in best-bin-first order. The number of probes is calibrated against brute force.

For the search, adjacent leaves are grouped into shards of bounded size (the ``shelf`` column), and
an oversized leaf is split across several. A task compares one shard with one bounded block of the
queries routed to it.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from termshift.llm import arrays
from termshift.llm.frames import (
    collect_sample,
    select_with_id,
    create_local_df,
    broadcast_model,
)
from termshift.llm.kmeans_tree import KMeansTree
from termshift.sources.scratch import materialize

_MIN_LEAF_POINTS = 8
_MIN_SHARDS = 32
_QUERIES_PER_BLOCK = 10_000
_QUERIES_PER_CHUNK = 256
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"

_log = logging.getLogger(__name__)


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for finite, non-zero vectors with no null components."""
    vectors = select_with_id(
        df, id_col, "vec_id", vector=col(vector_col).cast("array<double>")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(is_finite & exists("vector", lambda value: value != 0))


def _find_nearest(
    k: int, width: int, candidates: pa.Table, queries: pa.Table
) -> pa.Table:
    """Find each query's ``k`` nearest candidates, limited to its ``leaves`` if that column exists.

    A matrix product selects a shortlist, with a tolerance for rounding error. Exact distances and
    tie-breaks are then computed from the differences of the original vectors.
    """
    ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    points = arrays.to_matrix(candidates["vector"], width)
    squared_norms = np.einsum("ij,ij->i", points, points)
    unique_leaves, leaf_indices = np.unique(leaves, return_inverse=True)
    match_query_ids = []
    match_indices = []
    scores = []
    for start in range(0, len(queries) if len(ids) else 0, _QUERIES_PER_CHUNK):
        chunk = queries.slice(start, _QUERIES_PER_CHUNK)
        query_ids = chunk["vec_id"].to_numpy()
        query_vectors = arrays.to_matrix(chunk["vector"], width)
        eligible = query_ids[:, None] != ids
        if "leaves" in chunk.column_names:
            eligible &= _build_probe_mask(
                arrays.to_contiguous_array(chunk["leaves"]), unique_leaves
            )[:, leaf_indices]
        approx_scores = np.where(
            eligible, squared_norms - 2 * query_vectors @ points.T, np.inf
        )
        kth = min(k, len(ids)) - 1
        tolerance = 1e-10 * (
            squared_norms.max() + np.einsum("ij,ij->i", query_vectors, query_vectors)
        )
        pruned = (
            approx_scores
            > (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
        for query_id, query_vector, shortlist_mask in zip(
            query_ids, query_vectors, eligible & ~pruned
        ):
            shortlist = np.flatnonzero(shortlist_mask)
            distances = np.sqrt(((points[shortlist] - query_vector) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[shortlist], distances))[:k]
            match_query_ids += [query_id] * len(top_k)
            match_indices += shortlist[top_k].tolist()
            scores += distances[top_k].tolist()
    return pa.table(
        {
            "query_id": np.array(match_query_ids, np.int64),
            "vec_id": ids[match_indices],
            "score": np.array(scores, np.float64),
            "leaf": leaves[match_indices],
        }
    )


def _build_probe_mask(
    query_leaves: pa.ListArray, candidate_leaves: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the candidate leaves that each query probes."""
    columns = (
        pc.index_in(query_leaves.flatten(), pa.array(candidate_leaves))
        .fill_null(-1)
        .to_numpy()
    )
    mask = np.zeros((len(query_leaves), len(candidate_leaves) + 1), bool)
    mask[arrays.owners(pc.list_value_length(query_leaves).to_numpy()), columns] = True
    return mask


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return matches.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _Directory:
    """Routing table: the tree, plus the row count and shard range of each non-empty leaf."""

    tree: KMeansTree
    sizes: dict[int, int]
    shelves: dict[int, range]

    @classmethod
    def of(
        cls, tree: KMeansTree, leaf_sizes: dict[int, int], shard_rows: int
    ) -> "_Directory":
        shards_by_leaf, num_shards, free_rows = {}, 0, 0
        for leaf, size in sorted(leaf_sizes.items()):
            shards_needed = 1
            if size > free_rows:
                shards_needed = math.ceil(size / shard_rows)
                num_shards = num_shards + shards_needed
                free_rows = shard_rows
            shards_by_leaf[leaf] = range(num_shards - shards_needed, num_shards)
            free_rows -= size
        return cls(tree, leaf_sizes, shards_by_leaf)

    def visiting_order(self, query: np.ndarray) -> Iterator[int]:
        """Return non-empty leaves in probe order: the query's own leaf, then best bin first."""
        query_leaf = int(self.tree.leaves_of(query[None])[0])
        other_leaves = (
            leaf for leaf in self.tree.best_bins(query) if leaf != query_leaf
        )
        return (
            leaf for leaf in chain([query_leaf], other_leaves) if leaf in self.sizes
        )

    def route(self, query: np.ndarray, visits: int, k: int) -> list[dict]:
        """Return the leaves to probe, grouped by shard range.

        Takes the first ``visits`` leaves, then adds more until they hold more than ``k`` rows.
        """
        leaves_by_shards, num_rows = defaultdict(list), 0
        for num_probed, leaf in enumerate(self.visiting_order(query)):
            if num_probed >= visits and num_rows > k:
                break
            leaves_by_shards[self.shelves[leaf]].append(leaf)
            num_rows += self.sizes[leaf]
        return [
            {"first": shards[0], "last": shards[-1], "leaves": leaves}
            for shards, leaves in leaves_by_shards.items()
        ]


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the recall measured at that setting."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """Index of materialized ``rows``: ``vec_id``, ``vector`` (dimension ``width``) and ``leaf``."""

    rows: DataFrame
    width: int
    directory: _Directory
    seed: int

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, max_queries: int = 500
    ) -> Calibration:
        """Find the smallest probe count that reaches ``target_recall`` on a sample of the queries.

        Unless the sample covers all queries, recall must exceed the target by two standard errors.
        """
        num_queries = queries.count()
        sample = collect_sample(queries, "vec_id", num_queries, max_queries, self.seed)
        width = self.width

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest(k, width, pa.table(batch), sample).to_batches()

        true_leaves = defaultdict(list)
        for row in _select_top_k(
            self.rows.mapInArrow(brute_force_search, _MATCH_SCHEMA), k
        ).collect():
            true_leaves[row["query_id"]].append(row["leaf"])
        probes_needed = []
        vectors = arrays.to_matrix(sample["vector"], width)
        for query_id, query in zip(sample["vec_id"].to_pylist(), vectors):
            probe_rank = {
                leaf: n
                for n, leaf in enumerate(self.directory.visiting_order(query), 1)
            }
            probes_needed += [probe_rank[leaf] for leaf in true_leaves[query_id]]
        if not probes_needed:
            return Calibration(visits=1, recall=1.0)

        variance = (
            target_recall
            * (1 - target_recall)
            / len(probes_needed)
            * (1 - len(sample) / num_queries)
        )
        required_recall = target_recall + 2 * math.sqrt(variance)
        recall_by_probes = np.cumsum(np.bincount(probes_needed)) / len(probes_needed)
        num_probes = int(np.searchsorted(recall_by_probes, min(required_recall, 1.0)))
        return Calibration(num_probes, float(recall_by_probes[num_probes]))

    def deal(
        self, queries: DataFrame, k: int, visits: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the indexed rows and the queries, keyed by ``shelf`` and ``block`` for a cogroup.

        Each shard is replicated once per block of its queries. Shards with no queries are skipped.
        """
        spark = queries.sparkSession
        routed = queries.mapInArrow(
            partial(
                _route_queries,
                broadcast_model(spark, self.directory),
                self.width,
                visits,
                k,
            ),
            "vec_id bigint, vector array<double>, "
            "stops array<struct<first: bigint, last: bigint, leaves: array<bigint>>>",
        )
        routes = materialize(routed).select("vec_id", "vector", inline("stops"))
        # All shards of a large leaf get the same queries, so this collects at most one row per leaf.
        query_counts = routes.groupBy("first").count().collect()
        block_counts = {
            first_shard: math.ceil(count / _QUERIES_PER_BLOCK)
            for first_shard, count in query_counts
        }

        block_counts_df = create_local_df(
            spark, list(block_counts.items()), "first bigint, blocks bigint"
        )
        sharded_queries = routes.join(broadcast(block_counts_df), "first").select(
            explode(sequence("first", "last")).alias("shelf"),
            pmod(xxhash64("vec_id"), col("blocks")).alias("block"),
            "vec_id",
            "vector",
            col("leaves").cast("array<int>"),
        )
        leaf_shards_df = create_local_df(
            spark,
            [
                (leaf, shards.start, len(shards), block_counts[shards.start])
                for leaf, shards in self.directory.shelves.items()
                if shards.start in block_counts
            ],
            "leaf int, first bigint, shelves bigint, blocks bigint",
        )
        sharded_rows = self.rows.join(broadcast(leaf_shards_df), "leaf").select(
            (col("first") + pmod(xxhash64("vec_id"), col("shelves"))).alias("shelf"),
            explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
            "vec_id",
            "vector",
            "leaf",
        )
        return sharded_rows, sharded_queries

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within the probed leaves.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.
        """
        width = self.width
        sharded_rows, sharded_queries = self.deal(queries, k, visits)
        matches = (
            sharded_rows.groupBy("shelf", "block")
            .cogroup(sharded_queries.groupBy("shelf", "block"))
            .applyInArrow(
                lambda shard, query_block: _find_nearest(k, width, shard, query_block),
                _MATCH_SCHEMA,
            )
        )
        return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _route_queries(directory: Broadcast, width: int, visits: int, k: int, batches):
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_CHUNK):
            chunk = batch.slice(start, _QUERIES_PER_CHUNK)
            queries = arrays.to_matrix(chunk["vector"], width)
            routes = [directory.value.route(query, visits, k) for query in queries]
            yield chunk.append_column("stops", pa.array(routes))


def _assign_leaves(tree: Broadcast, width: int, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        leaves = tree.value.leaves_of(arrays.to_matrix(batch["vector"], width))
        yield batch.append_column("leaf", pa.array(leaves))


def _deduplicate_vectors(vectors: DataFrame, width: int) -> DataFrame:
    valid_vectors = vectors.filter(F.size("vector") == width)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(
    vectors: DataFrame,
    *,
    leaf_rows: int = 64,
    branching: int = 16,
    sample_values: int = 2_000_000,
    shard_rows: int = 8192,
    seed: int = 0,
) -> TreeIndex | None:
    """Index the rows from ``filter_valid_vectors`` that have the most common dimension.

    The tree is fitted on a sample of at most ``sample_values`` values (31,250 vectors of dimension
    64), with about ``leaf_rows`` rows per leaf if the sample is large enough. Returns None for
    empty input.
    """
    spark = vectors.sparkSession
    width_counts = vectors.groupBy(F.size("vector").alias("width")).count()
    most_common = width_counts.orderBy(desc("count"), "width").first()
    if most_common is None:
        return None
    width = most_common["width"]
    deduplicated = materialize(_deduplicate_vectors(vectors, width))
    num_vectors = deduplicated.count()
    sample = collect_sample(
        deduplicated, "vec_id", num_vectors, max(sample_values // width, 1), seed
    )
    leaf_points = max(round(leaf_rows * len(sample) / num_vectors), _MIN_LEAF_POINTS)
    tree = KMeansTree.fit(
        arrays.to_matrix(sample["vector"], width), leaf_points, branching, seed
    )
    indexed_rows = materialize(
        deduplicated.mapInArrow(
            partial(_assign_leaves, broadcast_model(spark, tree), width),
            "vec_id bigint, vector array<double>, leaf int",
        )
    )
    leaf_sizes = dict(indexed_rows.groupBy("leaf").count().collect())
    shard_rows = min(shard_rows, math.ceil(num_vectors / _MIN_SHARDS))
    return TreeIndex(
        indexed_rows, width, _Directory.of(tree, leaf_sizes, shard_rows), seed
    )


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    target_recall: float = 0.95,
    **index_options,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates, excluding the candidate with the same id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id``, the exact distance ``score``, and the
    ``calibrated_recall`` measured against brute force. ``index_options`` are passed to
    ``build_index``.

    Ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned. A vector
    is skipped if it has no id, is null or zero, has a null or non-finite component, or does not
    have the most common candidate dimension. Rows are deduplicated and other columns are ignored.
    The result is empty if either input is empty.
    """
    index = build_index(
        filter_valid_vectors(candidates, id_col, vector_col), **index_options
    )
    if index is None:
        schema = "query_id bigint, rank int, vec_id bigint, score double, calibrated_recall double"
        return create_local_df(candidates.sparkSession, [], schema)
    valid_queries = materialize(
        _deduplicate_vectors(
            filter_valid_vectors(queries, id_col, vector_col), index.width
        )
    )
    calibration = index.calibrate(valid_queries, k, target_recall)
    _log.info("%s, of %d leaves", calibration, len(index.directory.sizes))
    matches = index.search(valid_queries, k, calibration.visits)
    return matches.withColumn("calibrated_recall", lit(calibration.recall))
