"""URL filtering that propagates block rules through redirects and canonical links.

A blocked site can still be reachable at other URLs. URLs connected by redirects or canonical links
form one connected component of aliases. Blocking any of them blocks the whole component, except
for URLs that a rule explicitly allows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from html.parser import HTMLParser
from typing import Literal
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from termshift.llm.components import connected_components
from termshift.llm.frames import (
    broadcast_if_small,
    select_with_id,
    create_local_df,
    text_or_empty,
)
from termshift.llm.words import lower_ascii
from termshift.sources.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)(=|$)"
# Also match comments and scripts, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:base|link|meta)\s[^<>]*>)"
)
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_EDGE_SCHEMA = "url string, target string"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and all its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block") or not self.host:
            raise ValueError(f"a rule needs allow or block, and a host: {self}")

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a rule such as ``block example.org/ads/``."""
        verdict, address = line.split()
        host, slash, path = address.partition("/")
        return cls(verdict, host, slash + path)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_index), lit(""))


def _normalize_url(url: Column) -> Column:
    """Strip the URL parts that servers commonly normalize by redirect; return null if no host.

    Removes the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment.
    """
    host = regexp_replace(
        lower_ascii(_extract_url_part(url, 1)), r"^www\.|:(80|443)$", ""
    )
    path = regexp_replace(_extract_url_part(url, 2), "/$", "")
    params = split(_extract_url_part(url, 3), "&")
    query = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    return when(host != "", concat(host, path, lit("?"), array_join(query, "&")))


class _AliasTagParser(HTMLParser):
    """Collects canonical link and meta refresh targets, and the base URLs used to resolve them."""

    def __init__(self):
        super().__init__()
        self.targets: list[str] = []
        self.bases: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in attrs}
        if tag == "base" and "href" in attributes:
            self.bases.append(attributes["href"])
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            target = attributes.get("content", "").partition(";")[2]
            key, _, refresh_url = target.partition("=")
            self.targets.append(
                (refresh_url if key.strip().lower() == "url" else target).strip(" '\"")
            )


def _resolve_urls(base: str, targets: Iterable[str]) -> Iterator[str]:
    for target in filter(None, targets):
        try:
            yield urljoin(base, target)
        except ValueError:
            continue


def _extract_alias_targets(url: str, tags: Iterable[str]) -> Iterator[str]:
    parser = _AliasTagParser()
    for tag in tags:
        # Reset the parser so that an unclosed quote cannot consume the next tag.
        parser.reset()
        parser.feed(tag)
    return _resolve_urls(
        next(_resolve_urls(url, parser.bases[:1]), url), parser.targets
    )


def _extract_edges(
    targets: Callable[[str, list[str]], Iterator[str]],
    batches: Iterator[pa.RecordBatch],
):
    """Apply ``targets`` to each (URL, list of strings) row and emit one edge per target."""
    schema = pa.schema([("url", pa.string()), ("target", pa.string())])
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        edges = [
            {"url": url, "target": target}
            for url, values in rows
            for target in targets(url, values)
        ]
        yield pa.RecordBatch.from_pylist(edges, schema)


def alias_edges(pages: DataFrame) -> DataFrame:
    """Return ``url`` and absolute ``target`` for each canonical link and meta refresh in ``html``."""
    tags = regexp_extract_all("html", lit(_HEAD_TAG_PATTERN), 1)
    alias_tags = F.filter(tags, lambda tag: tag.rlike("(?i)^<base|canonical|refresh"))
    page_tags = pages.filter(col("url").isNotNull()).select(
        "url", alias_tags.alias("tags")
    )
    return page_tags.filter(size("tags") > 0).mapInArrow(
        partial(_extract_edges, _extract_alias_targets), _EDGE_SCHEMA
    )


def redirect_edges(records: DataFrame) -> DataFrame:
    """Return ``url`` and absolute ``target`` for each HTTP redirect in ``scan_archives`` output."""
    location = col("http_headers")["location"]
    redirects = records.filter(
        col("http_status").isin(*_REDIRECT_STATUSES) & col("url").isNotNull()
    )
    return redirects.select("url", array(location).alias("locations")).mapInArrow(
        partial(_extract_edges, _resolve_urls), _EDGE_SCHEMA
    )


def _match_rules(urls: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return the host, path, normalized URL and best rule per distinct ``page_id`` and ``url``."""
    rule_rows = [
        (rule.host.lower(), rule.path, rule.verdict == "allow") for rule in rules
    ]
    schema = "domain string, prefix string, allows boolean"
    rules_df = create_local_df(urls.sparkSession, rule_rows, schema)
    depths = sorted({host.count(".") + 1 for host, _, _ in rule_rows}) or [1]
    domains = array_distinct(array(*(substring_index("host", ".", -n) for n in depths)))
    rule = concat("domain", "prefix")
    rule_match = struct(length(rule), "allows", rule.alias("rule"))
    url = col("url")
    return (
        urls.withColumns(
            {
                "host": lower_ascii(_extract_url_part(url, 1)),
                "path": _extract_url_part(url, 2),
            }
        )
        .withColumn("domain", explode(domains))
        .join(broadcast_if_small(rules_df, row_weight=4), "domain", "left")
        .groupBy("page_id", "url", "host", "path")
        .agg(F.max(when(startswith("path", "prefix"), rule_match)).alias("fit"))
        .select("page_id", "url", "host", "path", "fit.rule", "fit.allows")
        .withColumn("node", _normalize_url(url))
    )


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    redirects: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Allow or block each page based on its own URL, falling back to its aliases.

    Aliases come from the pages' HTML and from ``redirects``, a DataFrame of ``url`` and ``target``
    as returned by ``redirect_edges``. A target need not have been crawled. The longest matching rule
    takes precedence, with ties resolved to allow. A page with no matching rule is blocked if any
    alias is blocked, and allowed otherwise. Linking to an allowed site never unblocks a page.

    Returns ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` or null, ``verdict``,
    ``alias_of`` (the smallest normalized URL among its aliases) and ``inherited_rule`` (the block
    rule inherited from an alias, or null).

    A URL that is null or has no ``://`` has an empty host and path, no aliases, and is allowed.
    Invalid UTF-8 is replaced with U+FFFD. Null HTML and malformed links produce no aliases, and
    cycles are handled safely. Duplicate rows are deduplicated. Rows with a null id are dropped,
    other columns are ignored, and empty input produces empty output.
    """
    url = make_valid_utf8(col(url_col).cast("string"))
    crawled_pages = select_with_id(
        pages, id_col, "page_id", url=url, html=text_or_empty(html_col)
    )
    edges = alias_edges(crawled_pages)
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    edges = materialize(edges)

    edge_urls = edges.select(
        lit(None).alias("page_id"), explode(array("url", "target"))
    )
    with_rules = materialize(
        _match_rules(crawled_pages.select("page_id", "url").union(edge_urls), rules)
    )
    links = edges.select(
        _normalize_url(col("url")), _normalize_url(col("target"))
    ).toDF("left", "right")
    components = connected_components(
        materialize(links.filter(col("left") != col("right")).distinct())
    )

    with_components = with_rules.join(components, "node", "left").withColumn(
        "alias_of", coalesce("component", "node")
    )
    blocked_components = materialize(
        with_components.filter(~col("allows"))
        .groupBy("alias_of")
        .agg(F.min("rule").alias("alias_rule"))
    )
    inherited_rule = when(col("rule").isNull(), col("alias_rule"))
    is_allowed = coalesce("allows", col("alias_rule").isNull())
    return (
        with_components.filter(col("page_id").isNotNull())
        .join(blocked_components, "alias_of", "left")
        .select(
            "page_id",
            "url",
            "host",
            "path",
            "rule",
            when(is_allowed, "allow").otherwise("block").alias("verdict"),
            "alias_of",
            inherited_rule.alias("inherited_rule"),
        )
    )
