"""Exact deduplication: group by a 128-bit hash, then verify byte for byte."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    substring,
    unhex,
)

from termshift.llm.frames import (
    broadcast_if_small,
    select_with_id,
    filter_kept_documents,
    text_dedup_order,
    salted_join,
    text_or_empty,
)
from termshift.llm.words import lower_ascii
from termshift.sources.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = False,
    hash_bytes: int = 16,
) -> DataFrame:
    """Group documents with identical text and select the id to keep from each group.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (number of documents), ``kept``, ``sha256``
    (digest of the compared text) and ``rows`` (number of input rows for the document).
    ``fold_case`` lowercases ASCII letters before comparing.

    Documents are grouped by the first ``hash_bytes`` bytes of their digest. Texts are compared only
    within a hash group, and the group is split if they differ, so a hash collision never drops a
    document. Groups are partially aggregated before the shuffle and large ones are salted for the
    comparison, which handles skew even when one text makes up most of the corpus.

    Null and empty texts form one group. Rows with the same id count as one document, using the
    longest text, and produce one output row. Rows with a null id are dropped, other columns are
    ignored, and empty input produces an empty result.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    texts = select_with_id(
        docs,
        id_col,
        "doc_id",
        text=text_or_empty(text_col),
        version=text_dedup_order(text_col),
    )
    content = (lower_ascii(col("text")) if fold_case else col("text")).cast("binary")

    digests = materialize(
        texts.select("doc_id", "version", unhex(sha2(content, 256)).alias("sha256"))
        .groupBy("doc_id")
        .agg(
            F.max("version").alias("version"),
            max_by("sha256", "version").alias("sha256"),
            count("*").alias("rows"),
        )
    )
    hashed = digests.select(
        "doc_id", "version", substring("sha256", 1, hash_bytes).alias("hash")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = materialize(hashed.join(duplicate_hashes, "hash", "left_semi"))

    candidate_texts = materialize(
        texts.join(
            broadcast_if_small(candidates, row_weight=2), ["doc_id", "version"]
        ).select("doc_id", "hash", content.alias("content"))
    )
    content_groups = materialize(
        candidate_texts.groupBy("hash", "content").agg(
            keep_agg("doc_id").alias("keep_id")
        )
    )
    verified = materialize(
        salted_join(candidate_texts, content_groups, ["hash", "content"], "doc_id")
        .groupBy("doc_id")
        .agg(keep_agg("keep_id").alias("keep_id"))
    )
    group_sizes = materialize(
        verified.groupBy("keep_id").agg(count("*").alias("group_size"))
    )

    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(verified.join(group_sizes, "keep_id"), "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "sha256",
        "rows",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_exact_duplicates``."""
    dedup_results = find_exact_duplicates(
        docs, id_col=id_col, text_col=text_col, **options
    )
    return filter_kept_documents(docs, id_col, text_col, dedup_results)
