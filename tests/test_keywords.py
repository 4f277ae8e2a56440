"""Test keyword matching on package names against a brute-force pairwise comparison."""

import re
from collections import Counter

from termshift.operators.packages import match_keywords
from tests.support import to_multiset

NAMES = ["SLC Basic", "s.l.c", "Größe 😀x", "a\\b", "two\nlines", "x", "", None]
KEYWORDS = [
    "slc",
    "SL",
    "x",
    "s_l",
    "s%sic",
    "ß_ 😀",
    "😀",
    "\\",
    "o\nl",
    "q",
    "%",
    "_",
    "__%_",
    "",
]


def keyword_matches_name(keyword: str, name: str | None) -> bool:
    pattern = "".join(
        {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in keyword.lower()
    )
    return name is not None and bool(re.search(pattern, name.lower(), re.DOTALL))


def test_keywords_with_few_or_no_literal_characters(spark):
    names = spark.createDataFrame(
        list(enumerate(NAMES)), "package_id bigint, name string"
    )
    keywords = spark.createDataFrame(
        [(keyword,) for keyword in [*KEYWORDS, "x", None]], "keyword string"
    )
    assert to_multiset(match_keywords(keywords, names)) == Counter(
        (keyword, n)
        for keyword in KEYWORDS
        for n, name in enumerate(NAMES)
        if keyword_matches_name(keyword, name)
    )
