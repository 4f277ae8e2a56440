"""Write pages to WARC archives and read archives back, tolerating corruption."""

import logging
import re
import string
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from termshift.llm import arrays, warc_format
from termshift.llm.frames import broadcast_if_small, select_with_id, text_or_empty
from termshift.sources import files
from termshift.sources.scratch import materialize

PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 3
_BATCH_BYTES = 4 << 20
# Spark caps output files by row count, so records are packed into lines of roughly equal size.
_LINES_PER_FILE = 32
_MAX_CONCURRENT_RENAMES = 16
_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "reason": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_log = logging.getLogger(__name__)


def _make_record_id(page_id: int, digest: str) -> str:
    """Build a deterministic record ID, so revisits can derive it and task retries reproduce it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}')}>"


def _encode_page_record(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    payload = page["payload"]
    original_id = page["original"]
    digest = page["digest"].hex()
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page_id}", safe=string.punctuation
        ),
        PAGE_ID_HEADER: str(page_id),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return warc_format.encode_record(
            headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id, digest),
    }
    return warc_format.encode_record(headers, _HTTP_HEADER_TEMPLATE % len(payload))


def _encode_batches(
    date: str, compress: bool, line_bytes: int, batches: Iterator[pa.RecordBatch]
):
    """Pack records into lines of about ``line_bytes``, minus the separator the text writer adds."""

    def to_line_batch(records: bytes) -> pa.RecordBatch:
        if compress and records[-1]:
            # A gzip member ends with the high byte of its size. If that is nonzero, append an
            # empty member so the line still ends with the NUL separator.
            records += warc_format.gzip_member(b"", _GZIP_LEVEL)
        line = records.removesuffix(_line_separator(compress))
        return pa.record_batch({"line": pa.array([line], pa.binary())})

    buffer = bytearray()
    for chunk in arrays.iter_chunks(batches, ["payload"]):
        for page in chunk.to_pylist():
            record = _encode_page_record(page, date)
            buffer += (
                warc_format.gzip_member(record, _GZIP_LEVEL) if compress else record
            )
            if len(buffer) >= line_bytes:
                yield to_line_batch(bytes(buffer))
                buffer.clear()
    if buffer:
        yield to_line_batch(bytes(buffer))


def _line_separator(compress: bool) -> bytes:
    return b"\0" if compress else warc_format.RECORD_END


def _rename_part_files(spark: SparkSession, folder: str, suffix: str) -> None:
    """Rename ``.txt`` part files to ``suffix``, concurrently since each rename is a remote call."""

    def rename(name: str) -> None:
        files.rename(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}{suffix}"
        )

    part_files = [
        name for name in files.children(spark, folder) if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, part_files))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find duplicate pages by ``digest``, with the lowest matching ``page_id`` as ``original``."""
    digests = materialize(
        pages.where(octet_length("payload") >= min_bytes).select("page_id", "digest")
    )
    originals = materialize(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where(col("original") < col("last"))
    )
    duplicates = digests.join(originals, "digest").where(
        col("page_id") > col("original")
    )
    return duplicates.select("page_id", "digest", "original").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    file_bytes: int = 64 << 20,
) -> None:
    """Write one WARC 1.1 record per page to a new folder, by default as one gzip member each.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page ID is written as a
    response and the rest as revisits with no payload. ``captured_at`` defaults to now. Output goes
    through Spark's file writer, so any file system is supported and task retries are safe. Archives
    roll over at about ``file_bytes``, or later if single records are large relative to that size.

    Null HTML becomes an empty payload. A null URL becomes ``urn:page:<id>``, and spaces, line
    breaks and other invalid URL characters are percent-encoded. Rows with the same ID each get a
    record based on their own payload. Rows with a null ID are dropped, other columns are ignored,
    and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    url = col(url_col).cast("string").cast("binary")
    payload = text_or_empty(html_col).cast("binary")
    digest = unhex(sha2(payload, 256))
    captures = select_with_id(
        pages, id_col, "page_id", url=url, payload=payload, digest=digest
    )
    revisits = materialize(_find_revisits(captures, min_revisit_bytes))
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    (
        captures.join(
            broadcast_if_small(revisits, row_weight=3), ["page_id", "digest"], "left"
        )
        .mapInArrow(
            partial(_encode_batches, date, compress, file_bytes // _LINES_PER_FILE),
            "line binary",
        )
        .select(col("line").cast("string"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", _LINES_PER_FILE)
        .text(folder, "none", lineSep=_line_separator(compress).decode())
    )
    _rename_part_files(spark, folder, ".warc.gz" if compress else ".warc")


def _to_scan_row(file: str, item: warc_format.Record | warc_format.Gap) -> dict:
    row = {"file": file, "start": item.start, "end": item.end}
    if isinstance(item, warc_format.Gap):
        return row | {"reason": item.reason}
    message = warc_format.extract_http_message(item)
    url = item.headers.get("warc-target-uri")
    return row | {
        "record_type": item.headers["warc-type"],
        "record_id": item.headers["warc-record-id"],
        "refers_to": item.headers.get("warc-refers-to"),
        # WARC 1.0 allowed angle brackets around the URI.
        "url": url and re.sub("^<(.*)>$", r"\1", url),
        "headers": item.headers,
        "http_status": message.status,
        "http_headers": message.headers,
        "payload": message.body,
    }


def _iter_archive_chunks(file: str, content: bytes | None) -> Iterator[bytes]:
    """Yield ``content`` if Spark already loaded it, otherwise stream the file in chunks."""
    if content is not None:
        yield content
        return
    filesystem, path = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, _BATCH_BYTES), b"")


def _scan(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            for item in warc_format.recover_records(
                _iter_archive_chunks(file, content.as_py()), max_record_bytes
            ):
                rows.append(_to_scan_row(file, item))
                buffered_bytes += (
                    len(rows[-1].get("payload", b"")) + 8 * arrays.ROW_BYTES
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def scan_archives(
    spark: SparkSession,
    path: str,
    *,
    max_record_bytes: int = 256 << 20,
    whole_file_bytes: int = 128 << 20,
) -> DataFrame:
    """Recover all valid records from plain or gzipped archives and report other bytes as gaps.

    A record is valid if its gzip member, version line, header, length and block digest all pass
    validation and it does not exceed ``max_record_bytes``. After corrupt data, reading resumes at
    the next valid record. An archive gzipped as a single member may be any size and is read up to
    the first corruption.

    Every row has ``file``, ``start`` and ``end``. Gap rows have a ``reason``. Record rows have
    ``record_type``, ``record_id``, ``refers_to``, ``url``, ``headers`` (keyed by lowercase name)
    and ``payload``. For HTTP messages, the payload is the body, still content-encoded, and
    ``http_status`` and ``http_headers`` are also set. An empty file or folder produces no rows, and
    a non-WARC file produces a single gap.

    Spark loads archives up to ``whole_file_bytes`` in full, from any file system. Larger ones are
    streamed through PyArrow's file systems, so they cannot exhaust a task's memory.
    """
    files_df = spark.read.format("binaryFile").load(path)
    file = col("_metadata.file_path").alias("file")
    is_small = col("length") <= whole_file_bytes
    small_files = files_df.where(is_small).select(file, "content")
    large_files = files_df.where(~is_small)
    archives = small_files.unionByName(
        large_files.select(file), allowMissingColumns=True
    )
    return archives.mapInArrow(
        partial(_scan, max_record_bytes), from_arrow_schema(_SCAN_SCHEMA)
    )


def quarantine_gaps(scan_df: DataFrame, log_folder: str) -> DataFrame:
    """Write a scan's gaps to a new folder, log a warning if there are any, and return the records.

    The scan is materialized so that archives are read only once. Drop unneeded columns first.
    """
    materialized_df = materialize(scan_df)
    is_gap = col("reason").isNotNull()
    gaps = materialized_df.where(is_gap).select("file", "start", "end", "reason")
    gaps.write.mode("errorifexists").parquet(log_folder)
    gap_count, gap_bytes = gaps.agg(
        count("*"), F.sum(col("end") - col("start"))
    ).first()
    if gap_count:
        _log.warning(
            "%d bytes in %d gaps hold no sound record; see %s",
            gap_bytes,
            gap_count,
            log_folder,
        )
    return materialized_df.where(~is_gap).drop("reason")


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct containing the given columns of the referenced record.

    The struct is null if a record has no reference or the referenced record is missing.
    """
    originals = materialize(
        records.where(col("refers_to").isNull())
        .select(col("record_id").alias("refers_to"), struct(*columns).alias("original"))
        .join(records.select("refers_to").dropna().distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    referring_records = records.where(col("refers_to").isNotNull()).join(
        originals, "refers_to", "left"
    )
    return records.where(col("refers_to").isNull()).unionByName(referring_records, True)
