"""Tests that the corpus queries match their reference SQL and pipeline stages apply in order."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termshift.errors import NotFound
from termshift.llm import queries, statements
from termshift.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, replace_words, generate_text, table
from tests.support import to_multiset, index_by_key, to_dicts, get_file_stats

TABLES = ("documents", "labels", "embeddings", "pages")
REFERENCE_SQL = {
    queries.exact_copies: statements.EXACT_DUPLICATES_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.near_copies: statements.NEAR_DUPLICATES_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
}
OTHER_QUERIES = [
    queries.document_languages,
    queries.document_quality,
    queries.embedding_neighbours,
    queries.packed_documents,
    queries.source_mix,
    queries.url_verdicts,
]


def write_corpus_tables(sample_dir: str, folder, **rows: list[dict]) -> str:
    """Write every corpus table with the sample's schema, empty unless rows are given."""
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_matches_reference_sql(spark, query, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(REFERENCE_SQL[query]).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_reference_sql(spark, query, sample_dir)


def test_revisit_records_match_reference_sql(spark, sample_dir, tmp_path):
    htmls = [
        None,
        "",
        "é" * 50,
        "x" * 99,
        generate_text(1, 90),
        generate_text(1, 90),
    ] * 50
    pages = [{"page_id": 1000 - n, "html": html} for n, html in enumerate(htmls)]
    data_dir = write_corpus_tables(sample_dir, tmp_path, pages=pages)
    assert_matches_reference_sql(spark, queries.archived_pages, data_dir)


def test_language_identification_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predicted = queries.document_languages(spark, sample_dir)
    result = predicted.join(docs, "doc_id").toArrow().to_pandas()
    held_out = result[result["held_out"]]
    assert (
        0.2 < len(held_out) / len(result) < 0.3 and result["score"].between(0, 1).all()
    )
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.99


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    data_dir = write_corpus_tables(sample_dir, tmp_path)
    all_queries = [corpus_pipeline.run, *REFERENCE_SQL, *OTHER_QUERIES]
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(
            pool.map(lambda query: query(spark, data_dir).collect(), all_queries)
        )
    assert results == [[]] * len(all_queries)


@pytest.fixture(scope="module")
def finished(spark, data_root, tmp_path_factory) -> tuple[str, str, pa.Table]:
    """Run the pipeline once and return its input directory, output directory and manifest."""
    data_dir = str(data_root / "sf0.001")
    out_dir = str(tmp_path_factory.mktemp("prepared"))
    return data_dir, out_dir, corpus_pipeline.run(spark, data_dir, out_dir).toArrow()


def test_pipeline_rerun_writes_nothing(spark, finished):
    data_dir, out_dir, manifest = finished
    pieces = to_multiset(manifest)
    stats_before = get_file_stats(out_dir)
    assert (
        pieces and to_multiset(corpus_pipeline.run(spark, data_dir, out_dir)) == pieces
    )
    assert get_file_stats(out_dir) == stats_before


def test_exported_sequences_match_manifest_offsets(spark, finished, tmp_path):
    _, out_dir, manifest = finished
    export_dir = str(tmp_path / "sequences")
    with pytest.raises(NotFound):
        corpus_pipeline.export_sequences(spark, str(tmp_path), export_dir)
    corpus_pipeline.export_sequences(spark, out_dir, export_dir)

    tokens = index_by_key(spark.read.parquet(export_dir), "sequence_id", "token_ids")
    pieces = to_dicts(manifest)
    assert sum(map(len, tokens.values())) == 4 * sum(
        piece["length"] for piece in pieces
    )
    for piece in pieces:
        piece_bytes = tokens[piece["sequence_id"]][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        assert zlib.crc32(piece_bytes) == piece["ids_crc32"]


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    clean = {100 + n: generate_text(50 + n, 100) for n in range(30)}
    low_quality = {
        200 + n: generate_text(n, 50).upper().replace(" ", "!! ") for n in range(10)
    }
    duplicates = {
        300: clean[100],
        301: clean[101].capitalize(),
        302: replace_words(clean[102], 50),
    }
    texts = [
        *clean.items(),
        *low_quality.items(),
        *duplicates.items(),
        *enumerate(EDGE_CASE_TEXTS[:3]),
    ]
    rows = [
        (n, text, None, "small" if n in (100, 101) else None, None) for n, text in texts
    ]
    rows += [
        rows[0],
        (None, generate_text(9, 100), "en", "a", 1),
        (400, generate_text(2, 9000), "en", "a", 1),
    ]
    docs = table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    labels = [
        {"doc_id": n, "quality": int(n < 200)} for n in [*clean, *low_quality][::2]
    ]
    data_dir = write_corpus_tables(sample_dir, tmp_path, labels=labels)

    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids[name] = Counter(row["doc_id"] for row in docs.select("doc_id").collect())
    assert ids["quality"] == Counter([*clean, *duplicates, 100, 400])
    assert ids["exact_dedup"] == Counter([*clean, 302, 400])
    assert ids["near_dedup"] == Counter([*clean, 400])
    assert [ids["mixing"][n] for n in (100, 101, 400)] == [3, 3, 1] and len(
        ids["mixing"]
    ) < 31
    assert (ids["packing"] - ids["mixing"]).keys() == {400} and ids["packing"] > ids[
        "mixing"
    ]
