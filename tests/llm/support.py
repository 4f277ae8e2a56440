"""Synthetic documents and brute-force reference implementations for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termshift.llm.frames import create_local_df

# Names of the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "block bucket component content copies hash keep kept key label lane language left length lot "
    "offset pattern preceding rank right row rows score size target vector weight"
).split()
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate random words. Different seeds produce texts with no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the word at each of the given positions with a new word."""
    return " ".join(
        f"new{n}" if n in positions else word for n, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two  three\nfour",
    "One two three four",
    "Été ẞ İ \u212a",
    "été ẞ İ k",
    "no\u00a0break\u2003wide\x1fspace\x85next " * 14,
    "123 456 !!! \x00 😀",
    "echo " * 60,
    "echo " * 14,
    "x" * 200_000,
    generate_text(1, 40_000),
    None,
]


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, schema)
    extra_columns = {
        name: lit("extra") for name in COLLIDING_COLUMNS if name not in df.columns
    }
    return df.coalesce(3).withColumns(extra_columns)


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Create a DataFrame of texts with IDs 0, 1, ..., followed by extra ``(id, text)`` rows."""
    return table(spark, [*enumerate(texts), *extra_rows], "doc_id bigint, text string")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(lower_ascii(text))
    return (
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_similarity_clusters(
    texts: Sequence[str | None], threshold: str
) -> dict[int, int]:
    """Cluster texts into connected components using all-pairs Jaccard similarity."""
    shingle_sets = dict(enumerate(map(shingles, texts)))
    return brute_force_components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if (overlap := len(shingle_sets[a] & shingle_sets[b]))
            and overlap
            >= Fraction(threshold)
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ),
    )
