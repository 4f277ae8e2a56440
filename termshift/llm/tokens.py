"""Turning documents into token ids, cut into pieces that fit a training sequence."""

import os
import re
import string
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from termshift.llm import arrays
from termshift.llm.frames import select_with_id, broadcast_model, text_or_empty
from termshift.llm.words import Words, hash_strings

TOKEN_DTYPE = np.dtype("<u4")

_WORD_CACHE_BYTES = 40 << 20
_ENCODE_BATCH_SIZE = 64
_CHUNK_BYTES = 4 << 20
# Words among all kinds of white space, to find out whether a tokenizer sees any of it.
_SPACING_PROBE = " It's 42,  of the\tÉté.\r\n\x0bin a\x0c(test) \n"
_LETTER_PROBES = (*string.ascii_lowercase, "the", string.ascii_lowercase * 9)


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """The packed ids of each text, put together from those of the distinct words."""
    words = Words.of(texts)
    content, offsets = arrays.get_string_buffers(
        encode(words.vocabulary).take(words.codes)
    )
    buffers = map(
        pa.py_buffer, (offsets[arrays.counts_to_offsets(words.counts)], content)
    )
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, *buffers])


class _WordCache:
    """The ids of the first words that a Python worker meets, which include the frequent ones.

    Flat arrays with a sorted index of hashes take far less memory than a dictionary.
    """

    def __init__(self):
        self.words = pa.array([""])
        self.ids = pa.array([b""])
        self.hashes = np.array([2**64 - 1], np.uint64)
        self.rows = np.zeros(1, np.int32)

    def recall(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """The packed ids of each word, or null."""
        rows = self.rows[np.searchsorted(self.hashes, hashes)]
        return self.ids.take(
            pc.if_else(pc.equal(self.words.take(rows), words), rows, None)
        )

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        held = (self.words, self.ids, self.hashes, self.rows, words, ids)
        if sum(part.nbytes for part in held) > _WORD_CACHE_BYTES:
            return
        order = np.argsort(hashes)
        places = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, places, hashes[order])
        self.rows = np.insert(self.rows, places, len(self.words) + order)
        self.words = pa.concat_arrays([self.words, words.cast(self.words.type)])
        self.ids = pa.concat_arrays([self.ids, ids])


class _Encoder:
    """A tokenizer that gives packed ids, with two short cuts where probing shows that they hold.

    If it drops white space, each distinct word is encoded once. If it also does nothing to a run of
    A-Z and a-z but lower its case and part it from a stop or comma, that is done here for all words
    at once, and the runs go straight to its model.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.known = _WordCache()

        def encode(text: str) -> bytes:
            return _pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)

        word_by_word = b"".join(map(encode, _SPACING_PROBE.split()))
        self.drops_white_space = encode(_SPACING_PROBE) == word_by_word
        added = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.passes_letters = not any(
            map(re.compile(r"[\w.,]+").fullmatch, added)
        ) and all(
            encode(f"{variant}{mark}") == self._by_model([letters])[0] + encode(mark)
            for letters in _LETTER_PROBES
            for variant in (letters, letters.upper())
            for mark in ("", ".", ",")
        )

    def _by_model(self, words: Sequence[str]) -> list[bytes]:
        tokenize = self.tokenizer.model.tokenize
        return [
            _pack_token_ids([token.id for token in tokenize(word)]) for word in words
        ]

    def _in_full(self, texts: list[str]) -> list[bytes]:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        portions = (
            texts[at : at + _ENCODE_BATCH_SIZE]
            for at in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        return [
            _pack_token_ids(encoding.ids)
            for portion in portions
            for encoding in encode(portion)
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        hashes = hash_strings(words)
        ids = self.known.recall(words, hashes)
        new = ids.is_null()
        letters = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        plain = pc.and_(new, pc.and_(letters, self.passes_letters))
        for chosen, encode in (
            (plain, self._by_model),
            (pc.and_not(new, plain), self._in_full),
        ):
            encoded = encode(
                words.filter(chosen).to_numpy(zero_copy_only=False).tolist()
            )
            ids = pc.replace_with_mask(ids, chosen, pa.array(encoded, ids.type))
        self.known.add(words.filter(new), hashes[np.asarray(new)], ids.filter(new))
        return ids

    def _encode_by_parts(self, vocabulary: pa.Array) -> pa.Array:
        parted = pc.ascii_lower(vocabulary)
        for mark in ".,":
            parted = pc.replace_substring(parted, mark, f" {mark}")
        plain = pc.match_substring_regex(vocabulary, "^[A-Za-z]+[.,]?$")
        return _encode_by_word(
            pc.if_else(plain, parted, vocabulary), self._encode_words
        )

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        if not self.drops_white_space:
            return self._in_full(texts.to_pylist())
        encode = self._encode_by_parts if self.passes_letters else self._encode_words
        return _encode_by_word(texts, encode).to_pylist()


def _tokenize_and_split(
    shared, capacity: int, separator: int, batches: Iterator[pa.RecordBatch]
):
    ending = _pack_token_ids([separator])
    step = capacity * TOKEN_DTYPE.itemsize
    for chunk in arrays.iter_chunks(batches, size=_CHUNK_BYTES):
        documents = [ids + ending for ids in shared.value.encode_all(chunk["text"])]
        pa.default_memory_pool().release_unused()
        counts = np.array([-(-len(ids) // step) for ids in documents])
        pieces = [
            ids[at : at + step] for ids in documents for at in range(0, len(ids), step)
        ]
        numbers = arrays.positions_within_runs(counts)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(chunk["doc_id"].to_numpy(), counts),
                "piece": numbers.astype(np.int32),
                "start": numbers * capacity,
                "length": [len(piece) // TOKEN_DTYPE.itemsize for piece in pieces],
                "token_ids": pa.array(pieces, pa.binary()),
            }
        )


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    separator: int = 0,
) -> DataFrame:
    """Tokenize each whole text, end it with ``separator``, and cut it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before the piece),
    ``length`` and ``token_ids`` (little-endian unsigned 32-bit numbers). The file, in the format of
    the ``tokenizers`` library, is read where the job is submitted and sent to the executors.

    A null or empty text is one piece with just the separator. Repeated rows each give their
    pieces. Rows without an id are left out, other columns are ignored, and no rows give no rows.
    """
    encoder = broadcast_model(
        docs.sparkSession, _Encoder(Tokenizer.from_file(str(tokenizer_file)))
    )
    texts = select_with_id(
        docs, id_col, "doc_id", text=make_valid_utf8(text_or_empty(text_col))
    )
    return texts.mapInArrow(
        partial(_tokenize_and_split, encoder, capacity, separator),
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )
