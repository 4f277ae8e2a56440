"""Tests for language identification, using synthetic languages with different alphabets."""

import numpy as np
import pytest

from termshift.llm.language_id import (
    build_codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import to_multiset, index_by_key

ALPHABETS = {
    "aa": "etaoin",
    "bb": "etaürß",
    "cc": "aoinçé",
    "dd": "жщыдло",
    "ee": "語文字本",
    "ff": "kzwyat",
    "gg": "αβγδεο",
}
LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 40)
    ]
    invalid_rows = [
        (900, None, "zz"),
        (901, "12 34", "zz"),
        (902, "words", None),
        (None, "words", "zz"),
    ]
    return train_language_model(
        table(spark, [*rows, rows[0], *invalid_rows], LABELLED_DOCS_SCHEMA)
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 13), (100, 20)]
)
def test_codewords_have_min_hamming_distance_and_no_constant_bits(languages, distance):
    codewords = build_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)
    assert hamming_distances[np.triu_indices(languages, 1)].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors(model):
    margins = 4 * model.code
    margins[:, :5] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(len(ALPHABETS)))


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == tuple(ALPHABETS)
    labels = [*ALPHABETS] * 10
    texts = [
        generate_text(1000 + n, 40, ALPHABETS[lang]) for n, lang in enumerate(labels)
    ]
    result = identify_languages(documents(spark, texts), model)
    expected = {n: (lang, False) for n, lang in enumerate(labels)}
    assert index_by_key(result, "doc_id", "lang_pred", "ambiguous") == expected


def test_uses_full_text_and_flags_mixed_languages_as_ambiguous(spark, model):
    prefixed_text = f"{generate_text(1, 300, ALPHABETS['dd'])} {generate_text(2, 30_000, ALPHABETS['gg'])}"
    mixed_text = f"{generate_text(1, 30, ALPHABETS['dd'])} {generate_text(1, 30, ALPHABETS['gg'])}"
    result = identify_languages(documents(spark, [prefixed_text, mixed_text]), model)
    rows = index_by_key(result, "doc_id", "lang_pred", "runner_up", "ambiguous")
    assert (rows[0][0], rows[0][2]) == ("gg", False)
    assert set(rows[1]) == {"dd", "gg", True}


def test_handles_edge_case_texts_and_duplicate_or_null_ids(spark, model):
    result = identify_languages(
        documents(spark, EDGE_CASE_TEXTS, (3, "one"), (None, "one")), model
    )
    rows = to_multiset(result.select("doc_id", "lang_pred", "score"))
    assert rows.total() == len(EDGE_CASE_TEXTS) + 1 == len(rows) + 1
    assert {n for n, lang, _ in rows if lang == "und"} == {0, 1, 2, 10, 15}
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1 for _, lang, score in rows
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0, True)),
        ([(1, "some words", "aa")], ("aa", 1.0, False)),
        ([(1, "same", "bb"), (2, "same", "aa")], ("aa", 0.5, True)),
    ],
)
def test_handles_empty_training_set_single_language_and_ties(spark, rows, expected):
    model = train_language_model(table(spark, rows, LABELLED_DOCS_SCHEMA))
    result = identify_languages(documents(spark, ["same"]), model)
    assert index_by_key(result, "doc_id", "lang_pred", "score", "ambiguous") == {
        0: expected
    }
