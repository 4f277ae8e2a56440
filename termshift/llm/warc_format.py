"""Encode WARC records and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from termshift.llm.http_format import HttpMessage, parse_message

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_POSSIBLE_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_LONGEST_START = len(b"WARC/0.18\r\n")
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_STEP = 1 << 14


class Record(NamedTuple):
    """A valid record spanning byte offsets ``start`` to ``end``. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record. ``reason`` is the first validation failure."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """A record failed validation."""


class _TruncatedRecordError(_CorruptRecordError):
    """The buffer ended mid-record; parsing may succeed once more data is read."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the given headers."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, RECORD_END])


def gzip_member(content: bytes, level: int) -> bytes:
    """Compress ``content`` into a gzip member with no timestamp."""
    compressor = zlib.compressobj(level, wbits=_GZIP)
    return compressor.compress(content) + compressor.flush()


def extract_http_message(record: Record) -> HttpMessage:
    """Parse a record's HTTP message. For non-HTTP records, the whole block is the body."""
    if record.headers.get("content-type", "").lower().startswith("application/http"):
        return parse_message(record.block)
    return HttpMessage(None, None, record.block)


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Verify a base16, base32 or base64 digest. Unknown algorithms are accepted unverified."""
    label, _, expected = digest_header.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    encodings = (
        encode(digest)
        for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
    )
    return any(
        expected.rstrip("=").lower() == encoded.decode().rstrip("=").lower()
        for encoded in encodings
    )


def _parse_record(data: bytes, start: int, max_bytes: int) -> Record:
    def make_error(reason: str, required_end: int) -> _CorruptRecordError:
        return (
            _TruncatedRecordError(reason)
            if required_end > len(data)
            else _CorruptRecordError(reason)
        )

    version = _VERSION_LINE.match(data, start)
    if not version:
        raise make_error("no version line", start + _LONGEST_START)
    header_end = data.find(RECORD_END, start, start + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise make_error("header does not end", start + _MAX_HEADER_BYTES)
    header = data[version.end() : header_end + 2]
    if _VERSION_LINE.search(header):
        raise _CorruptRecordError("header runs into another record")
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[:-1]
    fields = [line.partition(":") for line in lines]
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    is_well_formed = headers.keys() >= {"warc-type", "warc-record-id"} and all(
        f[1] for f in fields
    )
    if not is_well_formed or not re.fullmatch("[0-9]{1,18}", length):
        raise _CorruptRecordError("malformed header")
    if int(length) > max_bytes:
        raise _CorruptRecordError("block is too large")

    block_start = header_end + len(RECORD_END)
    block_end = block_start + int(length)
    if not data.startswith(RECORD_END, block_end):
        raise make_error(
            "block does not end at its length", block_end + len(RECORD_END)
        )
    block = data[block_start:block_end]
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block digest differs")
    return Record(start, block_end + len(RECORD_END), headers, block)


class _BufferedStream:
    """A sliding buffer over byte chunks. Offsets are absolute; consumed bytes are discarded."""

    def __init__(self, chunks: Iterable[bytes]):
        self.parts = filter(None, chunks)
        self.data = b""
        self.forgotten = 0

    @property
    def end(self) -> int:
        return self.forgotten + len(self.data)

    def _read_more(self, keep_from: int) -> bool:
        """Double the retained buffer to avoid repeatedly copying a large record."""
        chunks, bytes_needed = [], self.end - keep_from
        while bytes_needed >= 0 and (chunk := next(self.parts, None)):
            chunks.append(chunk)
            bytes_needed -= len(chunk)
        if chunks:
            self.data = self.data[keep_from - self.forgotten :] + b"".join(chunks)
            self.forgotten = keep_from
        return bool(chunks)

    def read(self, start: int, size: int, keep_from: int) -> bytes:
        """Read ``size`` bytes from ``start``, or fewer at the end of the stream."""
        while self.end < start + size and self._read_more(keep_from):
            pass
        return self.data[start - self.forgotten : start - self.forgotten + size]

    def record_at(self, start: int, max_bytes: int) -> Record | Gap:
        """Parse the uncompressed record at ``start``, or return a gap if it is invalid."""
        while True:
            try:
                record = _parse_record(self.data, start - self.forgotten, max_bytes)
                return record._replace(start=start, end=self.forgotten + record.end)
            except _CorruptRecordError as error:
                if not (
                    isinstance(error, _TruncatedRecordError) and self._read_more(start)
                ):
                    return self.gap_at(start, str(error))

    def gap_at(self, start: int, reason: str) -> Gap:
        """Return the gap from ``start`` to the next gzip member, version line or end of stream."""
        position = start + 1
        while not (
            match := _POSSIBLE_START.search(self.data, position - self.forgotten)
        ):
            # Rescan the last few bytes, since a start marker may span a chunk boundary.
            position = max(position, self.end - _LONGEST_START)
            if not self._read_more(position):
                return Gap(start, self.end, reason)
        return Gap(start, self.forgotten + match.start(), reason)


class _InflateStep(NamedTuple):
    """A compressed byte range of a gzip member and the cumulative decompressed size at its end."""

    start: int
    end: int
    inflated: int


class _GzipMember:
    """A gzip member, decompressed incrementally so it can contain any number of records."""

    def __init__(self, stream: _BufferedStream, start: int, max_bytes: int):
        self.stream, self.max_bytes = stream, max_bytes
        self.start = self.end = start
        # Track the step that completed the last accepted record, plus any read-ahead steps.
        self.accepted = _InflateStep(start, start, 0)
        self.steps = deque()
        self.damage: str | None = None

    def _content(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP)
        inflated_bytes = 0
        while not (decompressor.eof or self.damage):
            compressed = self.stream.read(self.end, _INFLATE_STEP, self.accepted.start)
            try:
                content = decompressor.decompress(compressed)
            except zlib.error:
                self.damage = "gzip member is corrupt"
                return
            inflated_bytes += len(content)
            start, self.end = self.end, self.end + len(compressed) - len(
                decompressor.unused_data
            )
            self.steps.append(_InflateStep(start, self.end, inflated_bytes))
            pending_bytes = max(
                inflated_bytes - self.accepted.inflated, self.end - self.accepted.end
            )
            if not compressed:
                self.damage = "gzip member is cut off"
            elif pending_bytes > 2 * self.max_bytes:
                self.damage = "gzip member is too large"
            yield content

    def items(self) -> Iterator[Record | Gap]:
        """Yield the member's records and gaps. Afterwards, ``end`` is the offset to resume from.

        A single record is accepted only if the member's CRC passes. If there are several, each is
        validated as in an uncompressed archive, so only records after the corruption are lost.
        """
        pending, record_count = [], 0
        for item in recover_records(self._content(), self.max_bytes, inflate=False):
            while self.steps[0].inflated < item.end:
                self.steps.popleft()
            pending.append(
                item._replace(start=self.accepted.start, end=self.steps[0].end)
            )
            record_count += isinstance(item, Record)
            if isinstance(item, Record) and record_count > 1:
                yield from pending
                pending, self.accepted = [], self.steps[0]
        if self.damage:
            pending = [self.stream.gap_at(self.accepted.start, self.damage)]
            self.end = pending[0].end
        yield from (item._replace(end=self.end) for item in pending)


def _iter_records_and_gaps(
    stream: _BufferedStream, max_bytes: int, inflate: bool
) -> Iterator[Record | Gap]:
    position = 0
    while magic := stream.read(position, len(_GZIP_MAGIC), position):
        if inflate and magic == _GZIP_MAGIC:
            entry = _GzipMember(stream, position, max_bytes)
            yield from entry.items()
        else:
            entry = stream.record_at(position, max_bytes)
            yield entry
        position = entry.end


def recover_records(
    chunks: Iterable[bytes], max_bytes: int, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield the records of a plain or gzipped archive and the gaps between them.

    After a validation failure, reading resumes at the next gzip member or version line that passes
    all checks. Items inside a member report that member's byte range, or the relevant subrange of
    a large member. ``chunks`` may be any size, and only those around the current record are
    buffered. A block larger than ``max_bytes`` is reported as a gap, as is the rest of a member
    that exceeds twice that size without an accepted record.
    """
    gap = None
    for item in _iter_records_and_gaps(_BufferedStream(chunks), max_bytes, inflate):
        if gap and isinstance(item, Gap) and item.start == gap.end:
            item = gap._replace(end=item.end)
        elif gap:
            yield gap
        gap = item if isinstance(item, Gap) else None
        if not gap:
            yield item
    if gap:
        yield gap
