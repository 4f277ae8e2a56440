"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents whose signatures match in a band share a bucket. A bucket may hold most of the corpus,
so its pairs are never enumerated:

1. Each member is verified against the bucket's smallest id, and the resulting edges are merged
   into connected components. This resolves nearly every bucket in linear time.
2. If a bucket still spans several components, two of its other members might be similar. An exact
   search over these documents finds cross-component edges, so that none are missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, max_by

from termshift.llm import arrays
from termshift.llm.components import connected_components
from termshift.llm.frames import (
    broadcast_if_small,
    select_with_id,
    filter_kept_documents,
    text_dedup_order,
    text_or_empty,
)
from termshift.llm.shingles import ShingleSets, bucket_keys, rows_per_band
from termshift.llm.similarity import (
    SimilarityConfig,
    verify_candidate_pairs,
    find_cross_component_links,
)
from termshift.sources.scratch import materialize

_SKETCH_SCHEMA = (
    "doc_id bigint, version bigint, n_shingles bigint, buckets array<bigint>"
)


def _compute_sketches(
    width: int, slots: int, rows: int, batches: Iterator[pa.RecordBatch]
):
    for chunk in arrays.iter_chunks(batches):
        shingle_sets = ShingleSets.hashed(chunk["text"], width)
        buckets = arrays.to_list_array(bucket_keys(shingle_sets, slots, rows))
        with_counts = chunk.drop_columns("text").append_column(
            "n_shingles", pa.array(shingle_sets.sizes)
        )
        yield with_counts.append_column("buckets", buckets)


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Pair each bucket member (``left``) with the bucket's smallest id (``right``).

    ``crowded`` flags pairs that come from a bucket with more than two members.
    """
    members = sketches.filter(col("n_shingles") > 0).select(
        col("doc_id").alias("left"), explode("buckets").alias("bucket")
    )
    representatives = materialize(
        members.groupBy("bucket")
        .agg(F.min("left").alias("right"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return (
        members.join(broadcast_if_small(representatives, row_weight=2), "bucket")
        .filter(col("left") != col("right"))
        .groupBy("left", "right")
        .agg((F.max("size") > 2).alias("crowded"))
    )


def _with_component(
    rows: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add each node's component id, defaulting to the node's own id if it has no edges."""
    labelled = rows.join(components.toDF(node_col, output_col), node_col, "left")
    return labelled.withColumn(output_col, coalesce(output_col, node_col))


def _find_unresolved_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Find members of buckets that have over two documents and still span several components."""
    lookup = broadcast_if_small(components)
    members = _with_component(star_edges.filter("crowded"), lookup, "left", "component")
    representatives = materialize(
        _with_component(members, lookup, "right", "first_component")
        .filter(col("component") != col("first_component"))
        .select("right")
        .distinct()
    )
    unresolved = members.join(broadcast_if_small(representatives), "right", "left_semi")
    return unresolved.select(col("left").alias("doc_id"), "component").distinct()


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    slots: int = 192,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents that are connected by a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles after ASCII lowercasing), ``component_id``
    (the cluster's smallest id), ``kept`` (whether that is the document's own id) and ``rows`` (the
    document's input row count). Every edge is verified against the words of both full texts. The
    ``slots`` signature values are split into bands sized so that the false negative rate for a pair
    exactly at the threshold is at most ``miss_rate``.

    A text with fewer than ``shingle_words`` words is a single shingle. Null, empty and blank texts
    have no shingles and never match. Rows are deduplicated by id, keeping the longest text. Rows
    with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    config = SimilarityConfig(
        Fraction(threshold).limit_denominator(1_000_000), shingle_words
    )
    sketch_fn = partial(
        _compute_sketches,
        shingle_words,
        slots,
        rows_per_band(threshold, slots, miss_rate),
    )
    texts = select_with_id(
        docs,
        id_col,
        "doc_id",
        text=text_or_empty(text_col),
        version=text_dedup_order(text_col),
    )

    sketches = materialize(texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA))
    star_edges = materialize(_build_star_edges(sketches))
    candidate_ids = materialize(
        star_edges.select(explode(array("left", "right")).alias("doc_id")).distinct()
    )
    candidates = materialize(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("text", "version").alias("text"))
    )
    verified_edges = materialize(
        verify_candidate_pairs(star_edges.select("left", "right"), candidates, config)
    )

    initial_components = connected_components(verified_edges)
    unresolved = materialize(
        candidates.join(
            _find_unresolved_members(star_edges, initial_components), "doc_id"
        )
    )
    cross_edges = materialize(find_cross_component_links(unresolved, config))
    components = connected_components(
        initial_components.toDF("left", "right").union(cross_edges)
    )

    doc_stats = sketches.groupBy("doc_id").agg(
        max_by("n_shingles", "version").alias("n_shingles"), count("*").alias("rows")
    )
    return _with_component(doc_stats, components, "doc_id", "component_id").select(
        "doc_id",
        "n_shingles",
        "component_id",
        (col("doc_id") == col("component_id")).alias("kept"),
        "rows",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by ``near_duplicates``."""
    decisions = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    return filter_kept_documents(docs, id_col, text_col, decisions)
