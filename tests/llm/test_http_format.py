"""Tests for parsing recorded HTTP messages. All test messages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termshift.llm.http_format import parse_message

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"


@pytest.mark.parametrize(
    ("block", "expected"),
    [
        (
            b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\nx\r\n\r\ny",
            (200, {"a": "1"}, b"x\r\n\r\ny"),
        ),
        (b"HTTP/1.0 404\nA: 1\n\tmore\na: 2\njunk\n\nx", (404, {"a": "1 more"}, b"x")),
        (b"HTTP/2 301\r\nLocation: /caf\xe9", (301, {"location": "/caf\ufffd"}, b"")),
        (
            b"GET / HTTP/1.1\r\nHost: a.test:80\r\n\r\n",
            (None, {"host": "a.test:80"}, b""),
        ),
        (b"", (None, {}, b"")),
    ],
)
def test_parses_status_headers_and_body(block, expected):
    assert parse_message(block) == expected


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            b"2;note=1\r\nab\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n",
            b"ab0123456789",
        ),
        (b"2\r\nab\r\nff\r\ncut off", b"abcut off"),
        (b"<p>already joined</p>", b"<p>already joined</p>"),
        (b"1\n2\nand so on", b"1\n2\nand so on"),
    ],
)
def test_chunked_decoding_is_best_effort(body, expected):
    assert parse_message(CHUNKED_RESPONSE_HEADERS + body).body == expected


@settings(deadline=None, database=None)
@given(st.lists(st.binary(min_size=1)))
def test_chunked_encoding_round_trips(chunks):
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    assert parse_message(CHUNKED_RESPONSE_HEADERS + body).body == b"".join(chunks)
