"""Tests for source mixing: target allocation, min-cost flow and document sampling."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from termshift.llm.flow import allocate_capped_targets, min_cost_flow
from termshift.llm.mixing import mix_sources, mixed_documents, cyclic_weights
from termshift.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table, words
from tests.support import to_multiset, index_by_key, to_dicts

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_all_targets_are_within_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 7}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert allocate_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_maximizes_flow_then_minimizes_cost(seed):
    rng = random.Random(seed)
    patterns = [(rng.sample("abc", rng.randint(1, 2)), 8) for _ in range(3)]
    quotas = {source: rng.randrange(20) for source in "abc"}

    def is_feasible(loads) -> bool:
        """Check that no subset of patterns has a load above its sources' combined quota."""
        subsets = (
            subset for size in (1, 2, 3) for subset in combinations(range(3), size)
        )
        return all(
            sum(loads[n] for n in subset)
            <= sum(
                quotas[source] for source in {s for n in subset for s in patterns[n][0]}
            )
            for subset in subsets
        )

    def compute_objective(loads) -> tuple[int, int]:
        return sum(loads), -sum(load**2 for load in loads)

    flows = min_cost_flow(patterns, quotas, max_repeats=2)
    optimum = max(
        map(compute_objective, filter(is_feasible, product(range(17), repeat=3)))
    )
    assert compute_objective([sum(flow.values()) for flow in flows]) == optimum
    assert all(
        sum(flow.get(source, 0) for flow in flows) <= quotas[source]
        for source in quotas
    )
    assert min(amount for flow in flows for amount in flow.values()) >= 0


def test_sample_mix_is_within_half_a_document_of_each_target(spark, sample_dir):
    mix = source_mix(spark, sample_dir).toArrow().to_pandas()
    sources = mix.groupby("source").agg(
        {"size": "max", "taken": "sum", "target": "first"}
    )
    assert mix["doc_id"].is_unique and (mix["taken"] <= 3 * mix["size"]).all()
    assert sources["target"].sum() == pytest.approx(mix["size"].sum())
    assert (
        (sources["taken"] - sources["target"]).abs() <= sources["size"] / 2 + 1
    ).all()


def test_mix_of_overlapping_sources_is_balanced_and_deterministic(spark):
    memberships = [["web"], ["web", "books"], ["books", "web", "web"], ["books"]]
    rows = [(n, generate_text(n, 10), memberships[n % 4]) for n in range(160)]
    docs = table(spark, rows, "doc_id bigint, text string, source array<string>")
    weights = {"web": 1, "books": 3}
    mix = mix_sources(docs, weights, budget_share=1.5).toArrow()

    words_by_source = Counter()
    copies_by_doc = Counter()
    for row in to_dicts(mix):
        words_by_source[row["source"]] += row["taken"]
        copies_by_doc[row["doc_id"]] += row["copies"]
    assert words_by_source == {"web": 600, "books": 1800}
    assert Counter(copies_by_doc.values()) == {1: 80, 2: 80}
    assert to_multiset(
        mix_sources(docs.repartition(5), weights, budget_share=1.5)
    ) == to_multiset(mix)
    assert to_multiset(
        mix_sources(docs, weights, budget_share=1.5, seed=1)
    ) != to_multiset(mix)


def test_handles_edge_case_texts_and_sources(spark):
    rows = [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, "b b", "Z"),
        (21, "", "é"),
        *[(22, "n n n", None)] * 2,
        (None, "x", "0"),
    ]
    mix = mix_sources(table(spark, rows, DOCS_SCHEMA), cyclic_weights(5, 2, 1))
    result = index_by_key(mix, "doc_id", "size", "source_size", "target", "taken")
    assert [result[n] for n in (20, 21, 22)] == [
        (2, 2, 6, 6),
        (0, 0, 0, 0),
        (3, 3, 9, 9),
    ]
    sizes = [len(words(text)) for text in EDGE_CASE_TEXTS]
    assert [result[n][:3] for n in range(16)] == [
        (s, sum(sizes), sum(sizes) - 10) for s in sizes
    ]


def test_mixed_documents_upsamples_full_rows(spark):
    docs = table(
        spark,
        [*[(1, "a b", "x")] * 2, (2, "c d e f", "y"), (3, None, "x")],
        DOCS_SCHEMA,
    )
    result = mixed_documents(docs, {"x": 1})
    assert result.columns == docs.columns
    assert to_multiset(result.select("doc_id", "text", "copies")) == {
        (1, "a b", "extra"): 3
    }


def test_raises_when_max_patterns_is_exceeded(spark):
    with pytest.raises(ValueError, match="combinations"):
        mix_sources(
            table(spark, [(1, "a", "x"), (2, "a", "y")], DOCS_SCHEMA),
            {},
            max_patterns=1,
        )
