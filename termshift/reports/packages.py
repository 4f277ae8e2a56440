"""Reports on the packages a keyword matches, for operator review before a campaign."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    pandas_udf,
    regexp_replace,
    sort_array,
    when,
)

from termshift.defaults import KEYWORD, LISTED_KEYWORDS, RAW_EXCLUDE_IDS
from termshift.functions.rules import holds
from termshift.operators.packages import is_excluded, match_packages, name_matches
from termshift.operators.scope import active_services, get_offers, with_offer
from termshift.sources.scratch import materialize
from termshift.sources.warehouse import open_tables


def package_listing(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = LISTED_KEYWORDS
) -> DataFrame:
    """List the packages matching each keyword, with the matching name that sorts first."""
    matched_keywords = array(
        *(when(name_matches(keyword), keyword) for keyword in keywords)
    )
    return (
        open_tables(spark, data_dir)["package_names"]
        .withColumn("keyword", explode(array_compact(matched_keywords)))
        .groupBy("keyword", "package_id")
        .agg(F.min("name").alias("name"))
    )


def exclude_packages(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    exclude_ids: str = RAW_EXCLUDE_IDS,
) -> DataFrame:
    """Count the packages matching a keyword and list those remaining after exclusions."""
    packages = match_packages(open_tables(spark, data_dir)["package_names"], keyword)
    remaining_id = when(~is_excluded(exclude_ids), col("package_id"))
    sorted_ids = sort_array(collect_list(remaining_id)).cast("array<string>")
    return packages.agg(
        count("*").alias("matched"),
        count(remaining_id).alias("remaining"),
        array_join(sorted_ids, ",").alias("package_ids"),
    )


def _normalize_name(name: Column) -> Column:
    """Apply NFKC normalization (e.g. to full-width characters) and keep only ASCII letters and
    digits. Uses a pandas UDF because Spark has no built-in Unicode normalization."""

    @pandas_udf("string")
    def normalize_nfkc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC")

    return regexp_replace(normalize_nfkc(name), "[^A-Za-z0-9]", "")


def keyword_match_review(
    spark: SparkSession, data_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Classify a literal keyword's package matches as whole word, substring or near miss.

    Includes active service and client counts to help the operator choose exclusions.
    """
    tables = open_tables(spark, data_dir)
    name = col("name")
    escaped_keyword = "".join(rf"\x{{{ord(character):x}}}" for character in keyword)
    match_conditions = {
        "word": name.rlike(f"(?i)(?<![a-z]){escaped_keyword}(?![a-z])"),
        "inside_word": name_matches(keyword),
        "near_miss": _normalize_name(name).rlike(f"(?i){escaped_keyword}"),
    }
    match_kind = coalesce(
        *(when(holds(bool_or(kind)), kind) for kind in match_conditions)
    )
    packages = materialize(
        tables["package_names"]
        .dropna(subset="name")
        .withColumns(match_conditions)
        .groupBy("package_id")
        .agg(match_kind.alias("match_kind"))
        .dropna()
    )
    matched_offers = get_offers(tables).join(packages, "package_id", "left_semi")
    usage = (
        with_offer(active_services(tables), matched_offers)
        .groupBy("package_id")
        .agg(
            count("*").alias("active_services"),
            count_distinct("client_id").alias("active_clients"),
        )
    )
    return packages.join(usage, "package_id", "left").fillna(0)
