"""Tests for exact deduplication."""

import hashlib

import pytest

from termshift.llm import frames
from termshift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, documents, lower_ascii
from tests.support import to_multiset, index_by_key


def brute_force_exact_dedup(texts, select_keep_id):
    ids_by_text = {
        text: [n for n, other in enumerate(texts) if other == text] for text in texts
    }
    return {
        n: (
            select_keep_id(ids_by_text[text]),
            len(ids_by_text[text]),
            hashlib.sha256(text.encode()).digest(),
        )
        for n, text in enumerate(texts)
    }


def test_case_insensitive_dedup_keeps_largest_id_for_edge_case_texts(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, (3, "one"), (None, "one"))
    result = find_exact_duplicates(docs, keep="largest", fold_case=True).toArrow()
    expected = brute_force_exact_dedup(
        [lower_ascii(text) for text in EDGE_CASE_TEXTS], max
    )
    assert index_by_key(result, "doc_id", "keep_id", "group_size", "sha256") == expected
    assert index_by_key(result, "doc_id", "kept", "rows")[3] == (False, 2)


def test_hash_collisions_do_not_merge_groups_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 50)
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", 20)
    texts = ["hot" if n % 3 == 0 else f"Text {n % 400}" for n in range(900)] + ["HOT"]
    result = find_exact_duplicates(documents(spark, texts), hash_bytes=1)
    assert index_by_key(
        result, "doc_id", "keep_id", "group_size", "sha256"
    ) == brute_force_exact_dedup(texts, min)


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(spark, ["a", "b", "a", None, ""], (1, "b"), (None, "c"))
    docs = docs.withColumnsRenamed({"doc_id": "id", "text": "body"})
    result = drop_exact_duplicates(docs, id_col="id", text_col="body")
    assert result.columns == docs.columns
    expected = {(0, "a", "extra"): 1, (1, "b", "extra"): 1, (3, None, "extra"): 1}
    assert to_multiset(result.select("id", "body", "kept")) == expected


def test_rejects_unknown_keep_option(spark):
    with pytest.raises(KeyError):
        find_exact_duplicates(documents(spark, []), keep="newest")
