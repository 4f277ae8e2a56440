"""Exact Jaccard similarity on full shingle sets, for candidate pairs and across components."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from termshift.llm import arrays
from termshift.llm.components import connected_components, union_find
from termshift.llm.frames import broadcast_if_small, compute_num_groups, salted_join
from termshift.llm.shingles import ShingleSets
from termshift.sources.scratch import materialize

LINK_SCHEMA = "left bigint, right bigint"

# Per-shingle statistics: the minimum component id, the document frequency, and whether the
# shingle occurs in more than one component.
_SHINGLE_STATS_DTYPE = np.dtype(
    [("shingle", "<u8"), ("component", "<i8"), ("docs", "<u4"), ("mixed", "?")]
)

# Fixed overhead added to each document's shingle count, to bound the number of documents per tile.
_DOC_WEIGHT = 200
_SHINGLES_PER_CHUNK = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard ``threshold`` for linking two texts, and the shingle ``width`` in words."""

    threshold: Fraction
    width: int

    def holds(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the set pairs that meet the threshold, using integer arithmetic."""
        return (overlap > 0) & (
            overlap >= self.least_overlap(left_sizes + right_sizes - overlap)
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size needs to meet the threshold."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)


def _verify_pair_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
):
    for chunk in arrays.iter_chunks(batches, ("left_text", "right_text")):
        texts = pa.concat_arrays([chunk["left_text"], chunk["right_text"]])
        sets = ShingleSets.numbered(texts, similarity.width)
        pair_shingle_keys = np.sort(sets.owners() % len(chunk) << 32 | sets.elements)
        common_keys = pair_shingle_keys[1:][
            pair_shingle_keys[1:] == pair_shingle_keys[:-1]
        ]
        overlap = np.bincount(common_keys >> 32, minlength=len(chunk))
        is_similar = similarity.holds(overlap, *np.split(sets.sizes, 2))
        yield chunk.select(["left", "right"]).filter(is_similar)


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized id pairs to those with similar ``texts``. ``right`` may be a hot key."""
    with_right_text = salted_join(
        pairs, texts.toDF("right", "right_text"), ["right"], "left"
    )
    with_both_texts = with_right_text.join(texts.toDF("left", "left_text"), "left")
    return with_both_texts.mapInArrow(
        partial(_verify_pair_batches, similarity), LINK_SCHEMA
    )


def _merge_shingle_stats(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate stats by shingle. Return the merged rows and each input row's group index."""
    group_ids, num_groups = arrays.factorize_rows(stats["shingle"][:, None])
    merged = np.zeros(num_groups, _SHINGLE_STATS_DTYPE)
    merged["shingle"][group_ids] = stats["shingle"]
    merged["component"] = arrays.min_by_group(stats["component"], group_ids, num_groups)
    merged["docs"] = np.minimum(
        np.bincount(group_ids, stats["docs"], num_groups), 2**32 - 1
    )
    is_cross_component = stats["mixed"] | (
        stats["component"] != merged["component"][group_ids]
    )
    merged["mixed"][group_ids[is_cross_component]] = True
    return merged, group_ids


def _aggregate_block_shingles(
    similarity: SimilarityConfig, num_shards: int, block: pa.Table
) -> pa.Table:
    sets = ShingleSets.hashed(block["text"], similarity.width)
    stats = np.zeros(len(sets.elements), _SHINGLE_STATS_DTYPE)
    stats["shingle"], stats["docs"] = sets.elements, 1
    stats["component"] = np.repeat(block["component"].to_numpy(), sets.sizes)
    merged, _ = _merge_shingle_stats(stats)
    return arrays.pack(
        merged, merged["shingle"] % np.uint64(num_shards), block["block"][0].as_py()
    )


def _aggregate_shard_shingles(parcels: pa.Table) -> pa.Table:
    stats, block_ids = arrays.unpack(parcels, _SHINGLE_STATS_DTYPE)
    merged, group_ids = _merge_shingle_stats(stats)
    is_cross_component = merged["mixed"][group_ids]
    return arrays.pack(
        merged[group_ids[is_cross_component]],
        block_ids[is_cross_component],
        parcels["target"][0].as_py(),
    )


def _find_block_candidates(
    similarity: SimilarityConfig, block: pa.Table, parcels: pa.Table
) -> pa.Table:
    stats, _ = arrays.unpack(parcels, _SHINGLE_STATS_DTYPE)
    stats = stats[np.lexsort((stats["shingle"], stats["docs"]))]
    sets = ShingleSets.hashed(block["text"], similarity.width)
    freq_ranks = (
        pc.index_in(sets.elements, pa.array(stats["shingle"])).fill_null(-1).to_numpy()
    )
    doc_indices = sets.owners()[freq_ranks >= 0]
    freq_ranks = freq_ranks[freq_ranks >= 0]
    sorted_ranks = freq_ranks[np.lexsort((freq_ranks, doc_indices))]
    counts = np.bincount(doc_indices, minlength=len(block))
    in_prefix = (
        arrays.positions_within_runs(counts)
        <= (counts - similarity.least_overlap(sets.sizes))[doc_indices]
    )
    doc_indices = doc_indices[in_prefix]
    candidates = pa.table(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "component": block["component"].take(doc_indices),
            "weight": sets.sizes[doc_indices] + _DOC_WEIGHT,
            "lead": stats["component"][sorted_ranks[in_prefix]],
        }
    )
    return candidates.group_by(candidates.column_names, use_threads=False).aggregate([])


def _find_cross_component_candidates(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Use prefix filtering to find documents that could match outside their own component.

    A candidate must share at least the threshold fraction of its shingles with other components,
    which excludes documents that only share a passage. Two similar documents also have one of their
    rarest shingles in common, so both get the same ``lead``: that shingle's minimum component id.
    """
    total_bytes = (
        docs.agg(F.sum(octet_length("text") + arrays.ROW_BYTES)).first()[0] or 0
    )
    num_groups = compute_num_groups(docs.sparkSession, total_bytes, block_bytes)
    block_id = pmod(xxhash64("doc_id"), lit(num_groups))
    blocks = docs.withColumn("block", block_id).repartition("block").groupBy("block")
    block_stats = blocks.applyInArrow(
        lambda block: _aggregate_block_shingles(similarity, num_groups, block),
        arrays.PACKED_SCHEMA,
    )
    cross_component_stats = block_stats.groupBy("target").applyInArrow(
        _aggregate_shard_shingles, arrays.PACKED_SCHEMA
    )
    return blocks.cogroup(cross_component_stats.groupBy("target")).applyInArrow(
        lambda block, parcels: _find_block_candidates(similarity, block, parcels),
        "doc_id bigint, component bigint, weight bigint, lead bigint",
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each family into blocks and assign members to tiles (pairs of blocks).

    A family's largest component by weight gets dedicated blocks, numbered last. These are never
    paired with each other, so its already linked documents are only compared with other components.
    """
    component_weights = members.groupBy("family", "component").agg(
        F.sum("weight").alias("weight")
    )
    layout = materialize(
        component_weights.groupBy("family").agg(
            max_by("component", struct("weight", "component")).alias("heaviest"),
            ceil(F.max("weight") / block_shingles).alias("heavy"),
            ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("light"),
        )
    )
    num_light_blocks = col("light")
    num_heavy_blocks = col("heavy")
    doc_hash = xxhash64("doc_id")
    is_heavy = col("component") == col("heaviest")
    block_id = when(
        is_heavy, num_light_blocks + pmod(doc_hash, num_heavy_blocks)
    ).otherwise(pmod(doc_hash, num_light_blocks))
    num_tiles = when(is_heavy, num_light_blocks).otherwise(
        num_light_blocks + num_heavy_blocks
    )
    return members.join(
        broadcast_if_small(layout.filter(num_light_blocks > 0)), "family"
    ).select(
        "doc_id",
        "component",
        "family",
        block_id.alias("block"),
        num_tiles.alias("partners"),
    )


def _intersection_sizes(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the ``left`` and ``right`` shingle sets."""
    is_shared = np.bincount(sets.elements) > 1
    element_mask = is_shared[sets.elements]
    rows = sets.owners()[element_mask]
    columns = (np.cumsum(is_shared) - 1)[sets.elements[element_mask]]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), _SHINGLES_PER_CHUNK):
        width = min(is_shared.sum() - start, _SHINGLES_PER_CHUNK)
        in_chunk = (columns >= start) & (columns < start + width)
        incidence_matrix = np.zeros((len(sets.sizes), width), np.float32)
        incidence_matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (incidence_matrix[left] @ incidence_matrix[right].T).astype(np.int64)
    return overlap


def _link_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a minimal set of links between components with similar documents in the two blocks."""
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    sets = ShingleSets.numbered(tile["text"], similarity.width)
    overlap = _intersection_sizes(sets, left, right)
    rows, columns = np.nonzero(
        similarity.holds(overlap, sets.sizes[left, None], sets.sizes[right])
    )
    component_ids, codes = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = component_ids[
        union_find(codes[left[rows]], codes[right[columns]], len(component_ids))
    ]
    return pa.table(
        {
            "left": component_ids[component_ids != roots],
            "right": roots[component_ids != roots],
        }
    )


def find_cross_component_links(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int = 2 << 20,
    block_shingles: int = 200_000,
) -> DataFrame:
    """Return links connecting components with similar documents, without enumerating all pairs.

    ``docs`` is a materialized DataFrame of ``doc_id``, ``component`` and ``text``. Shingle
    frequencies prune most documents and partition the rest into families, groups that no link can
    cross. Within a family, blocks of bounded size are compared exhaustively.
    """
    candidates = materialize(
        _find_cross_component_candidates(docs, similarity, block_bytes)
    )
    candidate_links = candidates.select(
        col("component").alias("left"), col("lead").alias("right")
    )
    if candidates.count() == 0:
        return candidate_links

    families = connected_components(candidate_links).toDF("component", "family")
    members = materialize(
        candidates.drop("lead")
        .distinct()
        .join(broadcast_if_small(families), "component")
    )
    assigned_docs = docs.drop("component").join(
        _assign_tiles(members, block_shingles), "doc_id"
    )
    return (
        assigned_docs.withColumn(
            "partner", explode(sequence(lit(0), col("partners") - 1))
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("family", "low", "high")
        .applyInArrow(lambda tile: _link_tile(similarity, tile), LINK_SCHEMA)
    )
