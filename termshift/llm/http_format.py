"""Lenient, browser-style parsing of HTTP messages recorded by a crawler."""

import re
from typing import NamedTuple

_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


class HttpMessage(NamedTuple):
    """A parsed response: ``status``, ``headers`` keyed by lowercase name, and the dechunked body."""

    status: int | None
    headers: dict[str, str] | None
    body: bytes


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it as is if malformed: some crawlers already dechunk it."""
    chunks, position, size = [], 0, None
    while position < len(body) and size != 0:
        chunk_header = _CHUNK_HEADER.match(body, position)
        if not chunk_header:
            return body
        size = int(chunk_header[1], 16)
        position = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : position])
    return b"".join(chunks)


def parse_message(raw: bytes) -> HttpMessage:
    """Parse arbitrary bytes as an HTTP message, keeping the first value of a duplicate header."""
    header_end = _HEADER_END.search(raw)
    header_text = raw[: header_end.start()].decode(errors="replace")
    body = raw[header_end.end() :]
    status_line, *header_lines = _FOLDED_LINE.sub(" ", header_text).split("\n")
    headers = {}
    for name, colon, value in (line.partition(":") for line in header_lines):
        if colon:
            headers.setdefault(name.strip().lower(), value.strip())
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    status_match = _STATUS_LINE.match(status_line)
    return HttpMessage(int(status_match[1]) if status_match else None, headers, body)
