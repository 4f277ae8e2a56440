"""Feature extraction for the quality classifier's two views: text and metadata."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, pmod, signum, xxhash64
from pyspark.sql.types import NumericType

from termshift.llm import arrays
from termshift.llm.words import Words

METADATA_BUCKETS = 128

_WORD_BUCKETS = 64
_LONG_WORD = 20
# Bytes are counted by class. All other bytes, such as those of accented letters, share one class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    *string.punctuation,
)
# Smoothing terms added to the word, byte and line denominators, so that very short texts do not
# produce extreme ratios.
_SPARE_WORDS = 10
_SPARE_BYTES = 60
_SPARE_LINES = 2
# Scale up the ratio features so that regularization favours them over bag-of-words features.
_SHARE_SCALE = 10.0

_BYTE_SHARES = len(_BYTE_CLASSES) + 1
_WORD_SHARES = 7
_LINE_SHARES = 1
TEXT_FEATURES = _BYTE_SHARES + _WORD_SHARES + _LINE_SHARES + _WORD_BUCKETS


def _histograms(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        row_indices * num_bins + values, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_index, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_index
    content, offsets = arrays.get_string_buffers(texts)
    sizes = np.diff(offsets)
    counts = _histograms(
        arrays.owners(sizes), byte_to_class[content], len(sizes), _BYTE_SHARES
    )
    return counts / (sizes[:, None] + _SPARE_BYTES)


def _count_repeats(
    text_indices: np.ndarray, codes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats (occurrences after the first) per text: the total and the maximum per item."""
    keys = np.sort(text_indices << 32 | codes)
    run_starts = arrays.find_run_starts(keys)
    repeats = np.diff(run_starts, append=len(keys)) - 1
    run_text_indices = keys[run_starts] >> 32
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, run_text_indices, repeats)
    return np.bincount(run_text_indices, repeats, num_texts), max_repeats


def _repeated_line_ratio(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    non_empty = pc.not_equal(lines, "").to_numpy(zero_copy_only=False)
    text_indices = arrays.owners(pc.list_value_length(lines_by_text).to_numpy())[
        non_empty
    ]
    codes = lines.dictionary_encode().indices.to_numpy()[non_empty]
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return _count_repeats(text_indices, codes, len(texts))[0] / (
        line_counts + _SPARE_LINES
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``TEXT_FEATURES`` character, repetition and word features over each full text."""
    words, num_texts = Words.of(texts), len(texts)
    text_indices = arrays.owners(words.counts)

    def count_matching_words(vocab_mask: pa.Array) -> np.ndarray:
        return np.bincount(
            text_indices,
            vocab_mask.to_numpy(zero_copy_only=False)[words.codes],
            num_texts,
        )

    consecutive_repeats = words.counts - np.bincount(
        text_indices[arrays.find_run_starts(text_indices, words.codes)],
        minlength=num_texts,
    )
    starts, trigram_counts = words.windows(3)
    trigram_codes = (words.window_hashes(starts, 3) >> np.uint64(32)).view(np.int64)
    word_counts = [
        *_count_repeats(text_indices, words.codes, num_texts),
        _count_repeats(arrays.owners(trigram_counts), trigram_codes, num_texts)[0],
        consecutive_repeats,
        count_matching_words(pc.utf8_is_upper(words.vocabulary)),
        count_matching_words(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
        count_matching_words(pc.greater(pc.utf8_length(words.vocabulary), _LONG_WORD)),
    ]
    smoothed_totals = words.counts[:, None] + _SPARE_WORDS
    buckets = (words.hashes() % np.uint64(_WORD_BUCKETS)).view(np.int64)
    return np.column_stack(
        [
            _SHARE_SCALE * np.sqrt(_byte_class_ratios(texts)),
            _SHARE_SCALE * np.column_stack(word_counts) / smoothed_totals,
            _SHARE_SCALE * _repeated_line_ratio(texts),
            np.sqrt(
                _histograms(text_indices, buckets, num_texts, _WORD_BUCKETS)
                / smoothed_totals
            ),
        ]
    ).astype(np.float32)


def metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket. Numeric values are first binned on a log2 scale."""

    def hash_to_bucket(name: str) -> Column:
        value = col(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = floor(log2(F.abs(value.cast("double")) + 1)) * signum(value)
        return pmod(xxhash64(lit(name), value), lit(METADATA_BUCKETS))

    return array(*map(hash_to_bucket, columns)).cast("array<int>")


def metadata_features(buckets: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode each document's buckets as a count vector of length ``METADATA_BUCKETS``."""
    buckets = arrays.to_contiguous_array(buckets)
    doc_indices = arrays.owners(pc.list_value_length(buckets).to_numpy())
    return _histograms(
        doc_indices, buckets.flatten().to_numpy(), len(buckets), METADATA_BUCKETS
    )
