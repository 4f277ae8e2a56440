"""Tests for substring deduplication, which removes passages repeated across documents."""

import random

import numpy as np
import pytest

from termshift.llm import substring_dedup
from termshift.llm.substring_dedup import count_min_estimates, remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import to_multiset, index_by_key


def brute_force_substring_dedup(texts, window):
    first_seen, result = {}, {}
    for doc_id, tokens in enumerate(map(words, texts)):
        removed = set()
        for start in range(len(tokens) - window + 1):
            if (
                first_seen.setdefault(tuple(tokens[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        result[doc_id] = (
            len(tokens),
            len(removed),
            [w for n, w in enumerate(tokens) if n not in removed],
        )
    return result


def outcome(result):
    rows = index_by_key(result, "doc_id", "n_words", "n_removed", "text")
    return {
        doc_id: (n_words, n_removed, words(text))
        for doc_id, (n_words, n_removed, text) in rows.items()
    }


@pytest.mark.parametrize("width", [1, 500, 30_000])
def test_count_min_sketch_never_underestimates(width):
    keys = np.random.default_rng(0).integers(0, 20_000, 5000).astype(np.uint32)
    estimates = count_min_estimates(keys, np.ones(5000, np.uint32), width)
    overcounts = estimates - np.bincount(keys)[keys]
    assert overcounts.min() >= 0
    assert width < 30_000 or (overcounts > 0).mean() < 0.01


def test_matches_brute_force_on_edge_cases_and_frequent_passage(spark):
    passage = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 12),
        generate_text(1, 13),
        generate_text(1, 13).upper(),
        EDGE_CASE_TEXTS[9],
    ]
    texts += [
        f"{generate_text(n, 9)}\n{passage * (n % 3 == 0)} {generate_text(n + 999, 9)}"
        for n in range(9, 309)
    ]
    assert outcome(
        remove_repeated_passages(documents(spark, texts))
    ) == brute_force_substring_dedup(texts, 13)


def test_matches_brute_force_with_saturated_sketch_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_COUNTERS_PER_KEY", 1)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghijklmn", k=rng.randrange(30))) for _ in range(200)
    ]
    result = remove_repeated_passages(
        documents(spark, texts), window=3, block_bytes=500, shard_bytes=100
    )
    assert outcome(result) == brute_force_substring_dedup(texts, 3)


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    docs = documents(spark, ["a b c", " keep\n\na  b\tc this\ttoo a b c"])
    result = index_by_key(
        remove_repeated_passages(docs, window=3), "doc_id", "text", "removed_spans"
    )
    spans = [{"start": 1, "end": 4}, {"start": 6, "end": 9}]
    assert result == {0: ("a b c", []), 1: (" keep\n\nthis\ttoo ", spans)}


def test_rows_with_same_id_are_not_deduplicated_against_each_other(spark):
    docs = documents(spark, ["a b", "a b"], (0, "a b"), (1, "a b"), (None, "a b"))
    result = remove_repeated_passages(docs, window=2)
    assert to_multiset(result.select("doc_id", "text")) == {(0, "a b"): 2, (1, ""): 2}


def test_texts_are_shuffled_once(spark, capsys):
    result = remove_repeated_passages(documents(spark, [generate_text(0, 20)] * 2))
    result.collect()
    result.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2
