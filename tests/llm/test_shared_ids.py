"""Tests that when distinct rows share a doc_id, the row that is evaluated is the one retained."""

import pytest
from pyspark.sql.functions import col, create_map, lit, size, split

from termshift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from termshift.llm.mixing import mix_sources, mixed_documents
from termshift.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.support import generate_text, table
from tests.support import to_multiset, index_by_key

DOCS_SCHEMA = "doc_id bigint, text string, source string"
SHORT = "z " + generate_text(1, 19)
LONG = "a " + generate_text(2, 39)
OTHER = generate_text(3, 30)
ROWS = [
    (1, SHORT, "web"),
    (2, SHORT, "books"),
    (2, LONG, "web"),
    (2, None, None),
    (3, LONG, "web"),
    (4, OTHER, "web"),
    (4, OTHER, "books"),
    (5, "as long", "web"),
    (5, "as wide", "web"),
]


def test_exact_dedup_uses_longest_text_per_id(spark):
    result = find_exact_duplicates(table(spark, ROWS, DOCS_SCHEMA))
    expected = {1: (1, 1, 1), 2: (2, 2, 3), 3: (2, 2, 1), 4: (4, 1, 2), 5: (5, 1, 2)}
    assert index_by_key(result, "doc_id", "keep_id", "group_size", "rows") == expected


def test_near_dedup_uses_longest_text_per_id(spark):
    result = near_duplicates(table(spark, ROWS, DOCS_SCHEMA))
    expected = {1: (1, 16), 2: (2, 36), 3: (2, 36), 4: (4, 26), 5: (5, 1)}
    assert index_by_key(result, "doc_id", "component_id", "n_shingles") == expected


def test_mixed_documents_match_counted_rows(spark):
    docs = table(spark, ROWS, DOCS_SCHEMA)
    weights = {"web": 1}
    allocations = index_by_key(mix_sources(docs, weights), "doc_id", "source", "taken")
    mixed = mixed_documents(docs, weights).withColumn("words", size(split("text", " ")))
    assert index_by_key(mixed, "doc_id", "source", "words") == allocations
    assert allocations[2] == ("web", 40)


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_dedup_is_independent_of_input_order(spark, drop):
    def deduplicate(rows):
        docs = table(spark, rows, DOCS_SCHEMA).withColumn(
            "tags", create_map(lit("from"), "source")
        )
        return to_multiset(drop(docs).select("doc_id", "text", col("tags")["from"]))

    result = deduplicate(ROWS)
    assert sorted(doc_id for doc_id, _, _ in result.elements()) == [1, 2, 4, 5]
    assert (2, LONG, "web") in result and deduplicate(ROWS[::-1]) == result
