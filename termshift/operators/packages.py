"""Select packages by keyword."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from termshift import defaults
from termshift.errors import InvalidCampaign
from termshift.functions.text import (
    regexp_extract_or_null,
    contains_keyword,
    parse_id_list,
)
from termshift.operators.joins import broadcast_if_small

LISTING_LANGUAGE = "en_us"

_ANCHOR_SIZES = (3, 2, 1)


def name_matches(keyword: str) -> Column:
    """Check whether a name in any language contains the keyword (or the default, if empty)."""
    return contains_keyword(col("name"), lit(keyword or defaults.KEYWORD))


def is_excluded(exclude_ids: str) -> Column:
    """Check whether ``package_id`` is in a comma-separated list of ids."""
    if not exclude_ids:
        return lit(False)
    return array_contains(parse_id_list(lit(exclude_ids)), col("package_id"))


def filter_matching_names(
    package_names: DataFrame, keyword: str, exclude_ids: str = ""
) -> DataFrame:
    """Return the matching names of non-excluded packages. A package may appear more than once."""
    return package_names.filter(name_matches(keyword) & ~is_excluded(exclude_ids))


def match_packages(
    package_names: DataFrame, keyword: str, exclude_ids: str = ""
) -> DataFrame:
    """Return the ``package_id`` and minimum matching ``name`` of each matching package."""
    names = filter_matching_names(package_names, keyword, exclude_ids)
    return names.groupBy("package_id").agg(F.min("name").alias("name"))


def count_packages(
    package_names: DataFrame, keyword: str, exclude_ids: str = ""
) -> DataFrame:
    """Return a single row with the number of matching ``packages``."""
    packages = match_packages(package_names, keyword, exclude_ids)
    return packages.agg(count("*").alias("packages"))


def require_packages(
    package_names: DataFrame, keyword: str, exclude_ids: str = ""
) -> None:
    """Raise ``InvalidCampaign`` if no package matches, which usually indicates a typo."""
    if filter_matching_names(package_names, keyword, exclude_ids).isEmpty():
        exclusion_suffix = f" once {exclude_ids!r} are excluded" if exclude_ids else ""
        raise InvalidCampaign(f"no package matches {keyword!r}{exclusion_suffix}")


def match_keywords(keywords: DataFrame, package_names: DataFrame) -> DataFrame:
    """Return the distinct (``keyword``, ``package_id``) matches for a table of keywords.

    A name can match only if it contains the keyword's anchor: its longest run of literal
    characters, capped at three. The anchor acts as a blocking key in an equi-join with each name's
    n-grams. Only wildcard-only keywords are compared with every name, and they match all names
    that are long enough.
    """
    anchors = (
        regexp_extract_or_null(lower("keyword"), f"[^%_]{{{size}}}", 0)
        for size in _ANCHOR_SIZES
    )
    keyword_anchors = keywords.select(
        "keyword", coalesce(*anchors, lit("")).alias("anchor")
    )
    patterns = (lit(f"(?s)(?=(.{{{size}}})).") for size in _ANCHOR_SIZES)
    ngrams = concat(
        *(regexp_extract_all(lower("name"), pattern, 1) for pattern in patterns)
    )
    ngram_index = package_names.select(
        "package_id",
        "name",
        explode(array_distinct(array_append(ngrams, ""))).alias("anchor"),
    )
    matches = ngram_index.join(keyword_anchors.distinct(), "anchor").filter(
        contains_keyword(col("name"), col("keyword"))
    )
    return matches.select("keyword", "package_id").distinct()


def get_listing_names(package_names: DataFrame) -> DataFrame:
    """Return ``package_id`` and ``package_name`` for every name in ``LISTING_LANGUAGE``."""
    listing_names = package_names.filter(col("lang") == LISTING_LANGUAGE)
    return listing_names.select("package_id", col("name").alias("package_name"))


def with_listing_name(df: DataFrame, package_names: DataFrame) -> DataFrame:
    """Inner join to listing names, dropping rows with none and repeating rows with several."""
    return df.join(broadcast_if_small(get_listing_names(package_names)), "package_id")


def with_listed_flag(df: DataFrame, package_names: DataFrame) -> DataFrame:
    """Add ``is_listed``: whether the row's package has a listing name."""
    listed_packages = get_listing_names(package_names).select(
        "package_id", lit(True).alias("is_listed")
    )
    flagged = df.join(
        broadcast_if_small(listed_packages.distinct()), "package_id", "left"
    )
    return flagged.fillna(False, ["is_listed"])
