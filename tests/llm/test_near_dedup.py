"""Tests for SuperMinHash signatures and near-duplicate clustering."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from termshift.llm import frames
from termshift.llm.arrays import splitmix64
from termshift.llm.near_dedup import drop_near_duplicates, near_duplicates
from termshift.llm.shingles import ShingleSets, rows_per_band, superminhash
from termshift.llm.similarity import SimilarityConfig, find_cross_component_links
from termshift.llm.words import GOLDEN_GAMMA
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_words,
    generate_text,
    shingles,
    brute_force_similarity_clusters,
)
from tests.support import to_multiset, index_by_key


def generate_near_threshold_texts(num_texts: int) -> list[str]:
    """Generate variants of one text with pairwise similarity just above or below the threshold."""
    rng = random.Random(3)
    text = generate_text(7, 104)
    return [
        replace_words(text, *rng.sample(range(5, 100, 5), rng.randint(3, 4)))
        for _ in range(num_texts)
    ]


def signature_without_early_stop(elements, num_hashes):
    signature = [2**64] * num_hashes
    for element in elements.tolist():
        permutation = list(range(num_hashes))
        for rank in range(num_hashes):
            state = (element + (rank + 1) * int(GOLDEN_GAMMA)) % 2**64
            high, low = divmod(int(splitmix64(np.array([state], np.uint64))[0]), 2**32)
            swap_index = rank + (high * (num_hashes - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 32) + low
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    shingle_sets = ShingleSets.hashed(
        pa.array([generate_text(n, n) for n in (1, 6, 9, 30, 200)]), 5
    )
    elements_by_doc = [
        shingle_sets.elements[shingle_sets.owners() == n] for n in range(5)
    ]
    expected = [
        signature_without_early_stop(elements, 16) for elements in elements_by_doc
    ]
    assert superminhash(shingle_sets, 16).tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**63, (600, 40)).astype(np.uint64)
    left, right = (
        superminhash(ShingleSets(subset.ravel(), np.full(600, 30)), 128)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_lsh_band_size_meets_false_negative_rate():
    assert [rows_per_band(threshold, 192, 1e-6) for threshold in (0.8, 0.85, 1)] == [
        5,
        6,
        192,
    ]
    with pytest.raises(ValueError, match="too few"):
        rows_per_band(0.1, 8, 1e-6)


def test_clusters_match_brute_force(spark):
    base_text = generate_text(5, 104)
    passage = generate_text(6, 70)
    at_and_below_threshold = [
        base_text,
        generate_text(5, 89),
        generate_text(8, 104),
        generate_text(8, 88),
    ]
    chain = [
        " ".join(generate_text(9, 200).split()[start : start + 100])
        for start in range(0, 100, 5)
    ]
    overlapping = [f"{generate_text(n, 20)} {passage}" for n in range(100, 180)]
    texts = [
        *EDGE_CASE_TEXTS,
        *at_and_below_threshold,
        *chain,
        *overlapping,
        *generate_near_threshold_texts(80),
        *[overlapping[9]] * 90,
    ]
    docs = documents(spark, texts, (3, "one"), (None, base_text))

    result = near_duplicates(docs, threshold=0.85).toArrow()
    components = index_by_key(result, "doc_id", "component_id")
    assert components == brute_force_similarity_clusters(texts, "0.85")
    assert [
        components[len(EDGE_CASE_TEXTS) + n] - len(EDGE_CASE_TEXTS) for n in range(4)
    ] == [0, 0, 2, 3]
    assert index_by_key(result, "doc_id", "n_shingles") == dict(
        enumerate(map(len, map(shingles, texts)))
    )


def test_splitting_large_candidate_group_into_blocks_preserves_clusters(spark):
    texts = [
        *[replace_words(generate_text(7, 104), 5, 10, 15)] * 30,
        *generate_near_threshold_texts(120),
    ]
    rows = [(n, 0 if n < 30 else n, text) for n, text in enumerate(texts)]
    docs = frames.create_local_df(
        spark, rows, "doc_id long, component long, text string"
    )
    edges = find_cross_component_links(
        docs, SimilarityConfig(Fraction("0.85"), 5), block_shingles=4000
    )
    components = brute_force_components(
        range(len(texts)), [*to_multiset(edges), *((0, n) for n in range(30))]
    )
    assert components == brute_force_similarity_clusters(texts, "0.85")
    assert 10 < len(set(components.values())) < 115


def test_drop_near_duplicates_keeps_one_full_row_per_cluster_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [text, replace_words(text, 50), generate_text(2, 100), None, None],
        (0, text),
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert index_by_key(result, "doc_id", "component") == dict.fromkeys(
        [0, 2, 3, 4], "extra"
    )
