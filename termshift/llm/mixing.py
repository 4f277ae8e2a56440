"""Mix sources to match target weights, where a document may belong to several sources.

Word counts are aggregated by membership pattern, the set of sources a document belongs to. A
min-cost flow over these totals allocates words from each pattern to each source. Each pattern's
documents are then arranged in a seeded order, repeating if needed, and each source is assigned a
contiguous range of word offsets. A whole document goes to the range that contains its midpoint.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    call_function,
    col,
    count,
    inline,
    lit,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from termshift.llm.flow import allocate_capped_targets, min_cost_flow
from termshift.llm.frames import (
    broadcast_if_small,
    select_with_id,
    create_local_df,
    deduplicate_by_id,
    text_dedup_order,
    text_or_empty,
    with_exclusive_cumsum,
)
from termshift.llm.words import word_count
from termshift.sources.scratch import materialize

Source = str | None
# A mapping from source to weight, or a function that builds one from the list of all sources.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def cyclic_weights(*cycle: float) -> Weights:
    """Assign these weights round-robin to the sources, ordered by code point with null last."""
    return lambda sources: {
        name: cycle[i % len(cycle)] for i, name in enumerate(sources)
    }


@dataclass(frozen=True)
class _MembershipPattern:
    key: str
    sources: list[Source]
    size: int
    documents: int


def _membership_key(docs: DataFrame, source_col: str) -> Column:
    """Return a document's sorted, distinct sources as JSON, or ``[null]`` if it has none."""
    sources = col(source_col)
    if not isinstance(docs.select(sources).schema[0].dataType, ArrayType):
        sources = array(sources)
    names = array_sort(array_distinct(sources.cast("array<string>")))
    return when(F.size(names) > 0, to_json(names)).otherwise("[null]")


def _collect_patterns(
    doc_sizes: DataFrame, max_patterns: int
) -> list[_MembershipPattern]:
    totals = doc_sizes.groupBy("key").agg(F.sum("size"), count("*"))
    rows = totals.orderBy("key").limit(max_patterns + 1).collect()
    if len(rows) > max_patterns:
        raise ValueError(
            f"more than {max_patterns} combinations of sources: use coarser sources"
        )
    return [
        _MembershipPattern(key, json.loads(key), size, num_docs)
        for key, size, num_docs in rows
    ]


def _plan_source_ranges(
    patterns: Sequence[_MembershipPattern],
    weights: Weights,
    budget_share: float,
    max_repeats: int,
) -> list[tuple]:
    """Return the source size, source target and word offset range for each pattern and source."""
    source_sizes: dict[Source, int] = {}
    for pattern in patterns:
        for source in pattern.sources:
            source_sizes[source] = source_sizes.get(source, 0) + pattern.size
    if callable(weights):
        weights = weights(sorted(source_sizes, key=lambda name: (name is None, name)))
    budget = round(budget_share * sum(pattern.size for pattern in patterns))
    targets = allocate_capped_targets(source_sizes, weights, budget, max_repeats)
    flows = min_cost_flow(
        [(pattern.sources, pattern.size) for pattern in patterns],
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )
    return [
        (
            pattern_id,
            source,
            source_sizes[source],
            float(targets[source]),
            end - num_words,
            end,
        )
        for pattern_id, flow in enumerate(flows)
        for (source, num_words), end in zip(flow.items(), accumulate(flow.values()))
    ]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget_share: float = 1.0,
    max_repeats: int = 3,
    max_patterns: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Compute how often to sample each document so that source word counts match the weights.

    ``source_col`` holds one source or an array of sources. Returns a row per document and source:
    ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the source's ``target``, and the
    ``copies`` and words ``taken`` for that source. The targets sum to ``budget_share`` of all
    words, but no document is sampled more than ``max_repeats`` times in total. A source misses its
    target by at most one document per pattern, unless other sources exhaust the documents it
    shares. Raises ``ValueError`` if there are more than ``max_patterns`` source combinations.

    Null is treated as its own source, and sources without a weight are not sampled. Texts without
    words have size 0 and are never sampled. Rows are deduplicated by id, keeping the longest text;
    ``rows`` holds the input row count. Rows with a null id are dropped, other columns are ignored,
    and empty input produces empty output. The result is deterministic for a given input and seed.
    """
    spark = docs.sparkSession
    size = word_count(text_or_empty(text_col))
    key = _membership_key(docs, source_col)
    doc_sizes = materialize(
        select_with_id(
            docs,
            id_col,
            "doc_id",
            version=text_dedup_order(text_col),
            key=key,
            size=size,
        )
        .groupBy("doc_id")
        .agg(
            F.max(struct("version", "key", "size")).alias("chosen"),
            count("*").alias("rows"),
        )
        .select("doc_id", "chosen.key", "chosen.size", "rows")
    )
    patterns = _collect_patterns(doc_sizes, max_patterns)
    source_ranges = create_local_df(
        spark,
        _plan_source_ranges(patterns, weights, budget_share, max_repeats),
        "pattern long, source string, source_size long, target double, start long, end long",
    )
    pattern_lookup = create_local_df(
        spark,
        [
            (pattern.key, pattern_id, pattern.size)
            for pattern_id, pattern in enumerate(patterns)
        ],
        "key string, pattern bigint, pattern_size bigint",
    )
    doc_offsets = with_exclusive_cumsum(
        doc_sizes.join(broadcast(pattern_lookup), "key").drop("key"),
        "pattern",
        {pattern_id: pattern.documents for pattern_id, pattern in enumerate(patterns)},
        col("size"),
        [xxhash64("doc_id", lit(seed)), col("doc_id")],
    )

    def count_copies_before(offset_col: str) -> Column:
        """Count the repetitions of the document whose midpoint falls before the given offset."""
        midpoint = col("preceding") + shiftright("size", 1)
        numerator = col(offset_col) - midpoint + col("pattern_size") - 1
        return call_function("div", numerator, col("pattern_size"))

    copies = when(
        col("size") > 0, count_copies_before("end") - count_copies_before("start")
    )
    return (
        doc_offsets.join(broadcast(source_ranges), "pattern")
        .withColumn("copies", copies.otherwise(0))
        .select("doc_id", "source", "size", "source_size", "target", "rows", "copies")
        .withColumn("taken", col("copies") * col("size"))
    )


def mixed_documents(
    docs: DataFrame,
    weights: Weights,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """Return the rows sampled by ``mix_sources`` with all their columns, one row per copy."""
    columns = {"id_col": id_col, "text_col": text_col, "source_col": source_col}
    mix = mix_sources(docs, weights, **columns, **options).filter(col("copies") > 0)
    copy_counts = materialize(
        mix.groupBy("doc_id", "rows").agg(F.sum("copies").cast("int").alias("copies"))
    )
    order = text_dedup_order(text_col), _membership_key(docs, source_col)
    deduplicated = deduplicate_by_id(
        docs, id_col, copy_counts.filter(col("rows") > 1), *order
    )
    return (
        select_with_id(deduplicated, id_col, "doc_id", row=struct("*"))
        .join(broadcast_if_small(copy_counts), "doc_id")
        .select(inline(array_repeat("row", col("copies"))))
    )
