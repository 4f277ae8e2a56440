"""Queries that run each corpus operator with preset parameters on the tables in one directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lower, octet_length, sha2

from termshift.llm.exact_dedup import find_exact_duplicates
from termshift.llm.language_id import identify_languages, train_language_model
from termshift.llm.mixing import mix_sources, cyclic_weights
from termshift.llm.near_dedup import near_duplicates
from termshift.llm.neighbours import nearest_neighbours
from termshift.llm.packing import assemble_sequences, pack_pieces
from termshift.llm.quality import score_quality
from termshift.llm.substring_dedup import remove_repeated_passages
from termshift.llm.tokens import token_pieces
from termshift.llm.url_filter import Rule, filter_urls
from termshift.llm.warc import (
    PAGE_ID_HEADER,
    quarantine_gaps,
    scan_archives,
    with_originals,
    write_archives,
)
from termshift.llm.words import normalize_whitespace
from termshift.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the quarter excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the kept text's digest."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=13
    )
    digest = sha2(normalize_whitespace(col("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id per group as kept."""
    docs = read_table(spark, sf_dir, "documents")
    return find_exact_duplicates(docs, keep="largest", fold_case=True).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quality score and ``keep`` flag for every document."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(docs, read_table(spark, sf_dir, "labels"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_pieces(docs, tokenizer_path, capacity=SEQUENCE_TOKENS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    checksummed = _tokenize_documents(docs, tokenizer_dir).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return pack_pieces(checksummed.drop("token_ids"), capacity=SEQUENCE_TOKENS)


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the token sequences that ``build_packing_manifest`` describes for the same documents."""
    return assemble_sequences(
        pack_pieces(_tokenize_documents(docs, tokenizer_dir), capacity=SEQUENCE_TOKENS)
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the packing manifest for all documents."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), threshold=0.85).drop(
        "rows"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with cyclic source weights 5, 2 and 1."""
    mix = mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, directly or through an alias."""
    rules = [Rule.parse(line) for line in URL_RULES]
    return filter_urls(read_table(spark, sf_dir, "pages"), rules).drop("url")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    scratch_dir = create_scratch_folder(spark)
    write_archives(read_table(spark, sf_dir, "pages"), f"{scratch_dir}/archives")
    derived_cols = {
        "page_id": col("headers")[PAGE_ID_HEADER.lower()].cast("bigint"),
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    scanned = scan_archives(spark, f"{scratch_dir}/archives").withColumns(derived_cols)
    projected = scanned.drop("url", "headers", "http_status", "http_headers", "payload")
    valid_records = quarantine_gaps(projected, f"{scratch_dir}/quarantine")
    return with_originals(
        valid_records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )
