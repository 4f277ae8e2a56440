"""Tests for tokenization and histogram-based sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from termshift.llm.frames import with_exclusive_cumsum
from termshift.llm.packing import (
    assemble_sequences,
    bucket_slots_by_rank,
    pack_pieces,
    plan_slots,
    find_coprime_stride,
)
from termshift.llm.queries import TOKENIZER_FILE, packed_documents
from termshift.llm.tokens import token_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support import to_multiset, to_dicts, read_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length int"


def get_tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def build_reference_pieces(rows, tokenizer_file: str, capacity: int):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), piece_ids.tobytes()


def get_contiguous_bin_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def gapless_loads(packed: list[dict]) -> list[int]:
    loads = defaultdict(int)
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
    return sorted(loads.values())


@pytest.mark.parametrize("seed", range(40))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 33), rng.randint(1, 12)), k=seed * 7)
    loads = Counter()
    for slots in plan_slots(Counter(lengths), 32):
        for sequence in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert loads[sequence] == slots.offset
            loads[sequence] += slots.per_sequence * slots.length
    assert sorted(loads.values()) == get_contiguous_bin_loads(lengths, 32)


def test_plan_stays_small_for_a_trillion_pieces():
    plan = plan_slots(
        {length: 10**12 // (length + 99) for length in range(1, 2049)}, 2048
    )
    assert len(plan) < 100_000


def test_rank_bucketing_bounds_join_fanout_when_one_length_fills_many_gaps():
    histogram = dict.fromkeys(range(1025, 2048), 10**6) | {1: 6 * 10**11}
    plan = plan_slots(histogram, 2048)
    bucket_sizes, bucketed = bucket_slots_by_rank(plan)
    assert sum(slots.length == 1 for slots in plan) > 1000 and len(bucketed) < 2 * len(
        plan
    )
    assert (
        sum(bucket_sizes[1] for _, slots in bucketed if slots.length == 1)
        <= 2 * histogram[1]
    )


def test_short_pieces_fill_gaps_of_every_size(spark):
    lengths = [*range(33, 64)] * 3 + [1] * 1201 + [3] * 100
    pieces = table(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed = to_dicts(pack_pieces(pieces, capacity=64))
    assert gapless_loads(packed) == get_contiguous_bin_loads(lengths, 64)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_full_text_encoding(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> <|startoftext|>b",
        "ΟΔΟΣ e\u0301 \u0301x it 's",
        "\u00a0",
    ]
    texts.append("The END. Then, mIxEd, so., it'S. <|ENDOFTEXT|> a.b Été.")
    docs = documents(spark, texts, (3, "one"), (None, "one"))
    expected = Counter(
        build_reference_pieces([*enumerate(texts), (3, "one")], name, 61)
    )
    assert (
        to_multiset(token_pieces(docs, get_tokenizer_path(name), capacity=61))
        == expected
    )


def test_sample_table_packing_matches_best_fit_decreasing(spark, sample_dir):
    texts = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in build_reference_pieces(texts, TOKENIZER_FILE, 2048)
    ]
    packed = to_dicts(packed_documents(spark, sample_dir))
    assert sorted(tuple(row.values())[:5] for row in packed) == sorted(expected)
    assert gapless_loads(packed) == get_contiguous_bin_loads(
        [piece[3] for piece in expected], 2048
    )


def test_packing_handles_skewed_lengths_duplicates_and_extra_columns(spark):
    rows = [(n // 2, 0, 7 if n < 3000 else n // 2 % 16 + 1) for n in range(4000)]
    packed = to_dicts(pack_pieces(table(spark, rows, PIECES_SCHEMA), capacity=16))
    assert gapless_loads(packed) == get_contiguous_bin_loads(
        [row[2] for row in rows], 16
    )
    assert {(row["lane"], row["row"], row["preceding"]) for row in packed} == {
        ("extra",) * 3
    }


def test_coprime_stride_visits_every_rank_once():
    for count in range(1, 300):
        assert (
            len({n * find_coprime_stride(count) % count for n in range(count)}) == count
        )


def test_duplicate_pieces_are_packed_into_different_sequences(spark):
    rows = [(n, 0, (4, 5, 16)[n % 3]) for n in range(300)] * 3
    packed = to_dicts(pack_pieces(table(spark, rows, PIECES_SCHEMA), capacity=32))
    assert len({(row["doc_id"], row["sequence_id"]) for row in packed}) == len(rows)
    assert gapless_loads(packed) == get_contiguous_bin_loads(
        [row[2] for row in rows], 32
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_group_is_ranked_across_partitions(spark):
    df = spark.range(20_000).withColumn("length", lit(5))
    ranked = with_exclusive_cumsum(df, "length", {5: 20_000}, lit(1), [xxhash64("id")])
    result = (
        ranked.select("preceding", spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    assert sorted(result["preceding"]) == list(range(20_000))
    assert result["task"].value_counts().max() < 2 * 20_000 / 8


def test_assembled_sequences_preserve_token_order(spark):
    rows = [(1, 0, 2, b"aaaabbbb"), (2, 0, 1, b"cccc"), (3, 0, 3, b"ddddeeeeffff")]
    packed = pack_pieces(
        table(spark, rows, f"{PIECES_SCHEMA}, token_ids binary"), capacity=3
    )
    assert sorted(
        tuple(row.values()) for row in to_dicts(assemble_sequences(packed))
    ) == [
        (0, b"ddddeeeeffff", [3], [0]),
        (1, b"aaaabbbbcccc", [1, 2], [0, 2]),
    ]


def test_rejects_pieces_with_invalid_lengths(spark):
    pieces = table(
        spark, [(1, 0, 0), (2, 0, 9), (3, 0, None), (4, 0, 8)], PIECES_SCHEMA
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces, capacity=8)
