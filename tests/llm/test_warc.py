"""Tests for writing WARC archives and recovering corrupt ones. All test data is synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

from termshift.llm.warc import (
    quarantine_gaps,
    scan_archives,
    with_originals,
    write_archives,
)
from termshift.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    gzip_member,
    recover_records,
)
from tests.llm.support import generate_text, table
from tests.support import to_multiset, to_dicts

PAGES_SCHEMA = "page_id bigint, url string, html string"
LIMIT = 1 << 20


def record(number: int, block: bytes | None = None) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Record-ID": str(number)}
    return encode_record(
        headers, generate_text(number, 40).encode() if block is None else block
    )


def found(data: bytes) -> list[int | str]:
    """Return the ID of each recovered record and the reason for each gap, in archive order."""
    return [
        item.reason if isinstance(item, Gap) else int(item.headers["warc-record-id"])
        for item in recover_records([data], LIMIT)
    ]


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("damage", ["flip", "cut head", "cut tail", "insert"])
def test_gap_covers_exactly_the_corrupt_record(compress, damage):
    rng = random.Random(0)
    for _ in range(60):
        parts = [gzip_member(record(n), 6) if compress else record(n) for n in range(5)]
        corrupt_idx = rng.randrange(5)
        part = parts[corrupt_idx]
        pos = (
            rng.randrange(1, len(part))
            if "cut" in damage
            else len(part) - rng.randrange(12, 99)
        )
        parts[corrupt_idx] = {
            "flip": part[:pos] + bytes([part[pos] ^ 0x55]) + part[pos + 1 :],
            "cut head": part[pos:],
            "cut tail": part[:pos],
            "insert": part[:pos] + b"\x1f\x8b\x08WARC/1.0\r\n" + part[pos:],
        }[damage]
        data, chunk_size = b"".join(parts), rng.choice([1, 2, 7, 100, 5000])
        items = list(
            recover_records(
                (data[n : n + chunk_size] for n in range(0, len(data), chunk_size)),
                LIMIT,
            )
        )
        assert items == list(recover_records([data], LIMIT))
        assert [isinstance(item, Record) for item in items] == [
            n != corrupt_idx for n in range(5)
        ]
        assert [item.end - item.start for item in items] == list(map(len, parts))


def test_each_validation_failure_reports_its_gap_reason():
    wrong_length = record(1).replace(b"Content-Length: ", b"Content-Length: 9")
    gzip_bomb = gzip_member(record(2, bytes(2 * LIMIT)), 6)
    invalid_parts = [
        b"junk",
        wrong_length,
        record(3).replace(b"WARC-Type", b"X"),
        gzip_bomb,
        b"WARC/1.1\r\nA",
    ]
    assert found(record(0).join(invalid_parts))[::2] == [
        "no version line",
        "block does not end at its length",
        "malformed header",
        "gzip member is too large",
        "header does not end",
    ]


def test_handles_nested_archive_and_multi_record_gzip_member():
    assert found(record(1, record(2) + gzip_member(record(3), 6))) == [1]
    assert found(gzip.compress(record(1) + b"??" + record(2))) == [
        1,
        "no version line",
        2,
    ]
    assert found(b"") == []


@pytest.fixture(scope="module")
def long_member() -> bytes:
    """Return a single-member gzip archive that expands to several times the record size limit."""
    return gzip_member(b"".join(map(record, range(10_000))), 6)


def test_single_member_archive_is_streamed(long_member):
    chunks = (long_member[n : n + 5000] for n in range(0, len(long_member), 5000))
    items = recover_records(chunks, LIMIT)
    assert next(items).end < 20_000 and len(b"".join(chunks)) > 0.9 * len(long_member)
    assert found(long_member + gzip_member(record(7), 6)) == [*range(10_000), 7]


@pytest.mark.parametrize("later", [[], [20_000, 20_001]])
def test_recovers_records_before_truncation_in_long_member(long_member, later):
    cutoff = len(long_member) // 2
    data = long_member[:cutoff] + b"".join(gzip_member(record(n), 6) for n in later)
    items = list(
        recover_records((data[n : n + 777] for n in range(0, len(data), 777)), LIMIT)
    )
    (gap,) = (item for item in items if isinstance(item, Gap))
    assert gap.end == cutoff and cutoff - gap.start < 40_000 and items.index(gap) > 4800
    assert found(data) == [*range(items.index(gap)), gap.reason, *later]


def test_parses_warc_1_0_with_folded_header_and_base32_digest():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n\t7\r\nContent-Length: 2\r\n"
    data = header + b"WARC-Block-Digest: sha1:" + digest + b"\r\n\r\nhi\r\n\r\n"
    assert found(data + data.replace(b"\nhi", b"\nho")) == [7, "block digest differs"]


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    embedded_warc = "é\x00\r\n\r\n" + record(1).decode()
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        embedded_warc,
        embedded_warc,
        "long " * 3_400_000,
    ]
    urls = [
        None,
        "",
        "http://a.test/ü b\r\nWARC-Type: forged",
        *["http://a.test/?q=%20"] * 6,
    ]
    rows = list(zip(range(9), urls, htmls))
    folder = str(tmp_path / "archives")
    pages = table(spark, [*rows, rows[2], (None, "http://a.test/", "")], PAGES_SCHEMA)
    write_archives(pages, folder, compress=compress, file_bytes=32_000)

    quarantine_dir = str(tmp_path / "quarantine")
    records = to_dicts(
        with_originals(
            quarantine_gaps(scan_archives(spark, folder), quarantine_dir), "payload"
        )
    )
    assert spark.read.parquet(quarantine_dir).count() == 0
    records.sort(key=lambda row: int(dict(row["headers"])["page-id"]))
    assert records.pop(2)["url"] == "http://a.test/%C3%BC%20b%0D%0AWARC-Type:%20forged"
    payloads = [(row["original"] or row)["payload"].decode() for row in records]
    assert payloads == [html or "" for html in htmls]
    assert [n for n, row in enumerate(records) if row["record_type"] == "revisit"] == [
        3,
        7,
    ]
    assert [records[0]["url"], records[3]["url"]] == ["urn:page:0", urls[3]]

    archive_paths = Path(folder).glob("*.warc.gz" if compress else "*.warc")
    content = b"".join(path.read_bytes() for path in archive_paths)
    assert (gzip.decompress(content) if compress else content).count(
        b"\r\nPage-ID: "
    ) == 10


def test_pages_with_duplicate_ids_keep_their_payloads(spark, tmp_path):
    first, second, unique = (generate_text(n, 90) for n in range(3))
    htmls = [
        (1, first),
        (2, second),
        (3, first),
        (3, second),
        (3, unique),
        (3, "short"),
    ]
    folder = str(tmp_path / "archives")
    write_archives(
        table(spark, [(n, None, html) for n, html in htmls], PAGES_SCHEMA), folder
    )
    records = to_dicts(with_originals(scan_archives(spark, folder), "payload"))
    payloads = [(row["original"] or row)["payload"].decode() for row in records]
    assert Counter(payloads) == Counter(html for _, html in htmls)
    assert Counter(row["record_type"] for row in records) == {
        "response": 4,
        "revisit": 2,
    }


@pytest.mark.parametrize("compress", [False, True])
def test_archives_roll_over_by_size_regardless_of_record_count(
    spark, tmp_path, compress
):
    rows = [(n, None, generate_text(n, 150 if n < 600 else 2)) for n in range(3000)]
    pages = table(spark, rows, PAGES_SCHEMA).coalesce(1)
    folder = tmp_path / "archives"
    write_archives(pages, str(folder), compress=compress, file_bytes=256_000)
    sizes = [path.stat().st_size for path in folder.glob("part-*.warc*")]
    assert len(sizes) > 4 and max(sizes) < 1.25 * 256_000
    records = scan_archives(spark, str(folder)).select("reason", "payload")
    assert to_multiset(records) == Counter((None, html.encode()) for _, _, html in rows)


@pytest.mark.parametrize("whole_file_bytes", [0, LIMIT])
def test_gaps_are_written_to_quarantine_log(spark, tmp_path, caplog, whole_file_bytes):
    folder = tmp_path / "in"
    quarantine_dir = str(tmp_path / "quarantine")
    folder.mkdir()
    (folder / "bad 1%.warc").write_bytes(record(1) + b"junk" + record(2))
    (folder / "empty.warc").touch()
    scanned = scan_archives(spark, str(folder), whole_file_bytes=whole_file_bytes)
    records = quarantine_gaps(scanned, quarantine_dir)
    start = len(record(1))
    assert to_multiset(records.select("record_id")) == {("1",): 1, ("2",): 1}
    gap = (f"file:{folder}/bad%201%25.warc", start, start + 4, "no version line")
    assert to_multiset(spark.read.parquet(quarantine_dir)) == {gap: 1}
    assert "4 bytes in 1 gaps" in caplog.text
