"""Tests for URL filter rules and their propagation to aliases. All URLs and pages are synthetic."""

import pytest

from termshift.llm.queries import URL_RULES
from termshift.llm.url_filter import Rule, alias_edges, filter_urls, redirect_edges
from termshift.llm.warc import scan_archives
from termshift.llm.warc_format import encode_record
from tests.llm.support import table
from tests.support import to_multiset, index_by_key

PAGES_SCHEMA = "page_id bigint, url string, html string"


def canonical(target: str) -> str:
    return f"<head><LINK href='{target}' rel=Canonical></head>"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?x=/es/": ("example.org", "", None, "allow"),
        "x://com/de/\nä://b.org/": ("com", "/de/\nä://b.org/", "com/de/", "block"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "http://É.com/fr/#/de/": ("É.com", "/fr/", "com/fr/", "allow"),
        f"http://{'a.' * 50_000}com/de/": (
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        "http:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, None) for n, url in enumerate(cases)]
    pages = table(spark, [*rows, rows[0], (None, "http://a.com/de/", "")], PAGES_SCHEMA)
    result = filter_urls(pages, map(Rule.parse, URL_RULES))
    actual = index_by_key(result, "page_id", "host", "path", "rule", "verdict")
    assert actual == dict(enumerate(cases.values()))


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    bad_url = "http://bad.test/a"
    blocked = ("block", "bad.test")
    allowed = ("allow", None)
    meta_refresh = '<meta content="0; URL=\'../mirror\'" http-equiv="Refresh">'
    cases = [
        (bad_url, canonical("http://good.test/"), ("block", None)),
        ("http://good.test/", "", allowed),
        ("http://one.test/mirror", "x" * 500_000 + canonical(bad_url), blocked),
        ("http://one.test/old/page", meta_refresh, blocked),
        ("https://WWW.one.test:443/mirror/?utm_source=feed#top", None, blocked),
        ("http://one.test/mirror?page=2", None, allowed),
        ("http://short.test/1", None, blocked),
        (
            "http://two.test/",
            canonical("//sub.bad.test/never-crawled?a=1&amp;b=2"),
            blocked,
        ),
        (
            "http://three.test/",
            f"<!-- {canonical(bad_url)} --><script>{canonical(bad_url)}",
            allowed,
        ),
        (
            "http://four.test/",
            f'<a href="{bad_url}">' + canonical("http://[broken"),
            allowed,
        ),
        ("http://loop.test/1", canonical("2"), allowed),
        ("http://loop.test/2", canonical("1"), allowed),
        ("http://tie.test/", None, allowed),
    ]
    redirects = [
        ("http://short.test/1", "http://hop.test/"),
        ("http://hop.test", bad_url),
        (None, bad_url),
    ]
    rules = ["block bad.test", "allow good.test/", "block tie.test/", "allow tie.test/"]
    result = filter_urls(
        table(
            spark,
            [(n, url, html) for n, (url, html, _) in enumerate(cases)],
            PAGES_SCHEMA,
        ),
        map(Rule.parse, rules),
        table(spark, redirects, "url string, target string"),
    )
    actual = index_by_key(result, "page_id", "verdict", "inherited_rule")
    assert actual == {n: expected for n, (*_, expected) in enumerate(cases)}


def test_relative_links_resolve_against_first_base_tag(spark):
    base_tags = '<base target=_top><BASE href="//bad.test/dir/"><base href="/other/">'
    htmls = [
        canonical("page") + base_tags,
        base_tags,
        "<link rel='canonical>" + canonical("page"),
    ]
    pages = table(
        spark,
        [(n, f"http://{n}.test/", html) for n, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    assert to_multiset(alias_edges(pages)) == {
        ("http://0.test/", "http://bad.test/dir/page"): 1,
        ("http://2.test/", "http://2.test/page"): 1,
    }


def test_blocks_propagate_through_archived_redirects(spark, tmp_path):
    def make_response(url: str, status: int, location: str) -> bytes:
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": url,
            "WARC-Target-URI": url,
        }
        block = f"HTTP/1.1 {status}\r\nLocation: {location}\r\n\r\n".encode()
        return encode_record(headers | {"Content-Type": "application/http"}, block)

    responses = [
        make_response("<http://0.test/>", 301, "/hop"),
        make_response("http://0.test/hop", 307, "//bad.test/"),
        make_response("http://1.test/", 200, "//bad.test/"),
        make_response("http://2.test/", 302, ""),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"junk".join(responses))
    redirects = redirect_edges(scan_archives(spark, str(tmp_path)))
    pages = table(
        spark, [(n, f"http://{n}.test/", None) for n in range(3)], PAGES_SCHEMA
    )
    result = filter_urls(pages, [Rule("block", "bad.test")], redirects)
    assert index_by_key(result, "page_id", "verdict") == {
        0: "block",
        1: "allow",
        2: "allow",
    }


def test_detects_aliases_despite_invalid_utf8(spark):
    row = (
        1,
        b"http://one.test/caf\xe9",
        b"\xff" + canonical("http://bad.test/").encode(),
    )
    pages = table(spark, [row], "page_id bigint, url binary, html binary")
    result = filter_urls(pages, [Rule("block", "bad.test")])
    assert index_by_key(result, "page_id", "path", "verdict") == {
        1: ("/caf\ufffd", "block")
    }


def test_allows_all_urls_without_rules(spark):
    result = filter_urls(table(spark, [(1, "http://a.test/", None)], PAGES_SCHEMA), [])
    assert index_by_key(result, "page_id", "rule", "verdict") == {1: (None, "allow")}


@pytest.mark.parametrize("line", ["deny a.test", "block /path", "block"])
def test_rejects_malformed_rule(line):
    with pytest.raises(ValueError):
        Rule.parse(line)
