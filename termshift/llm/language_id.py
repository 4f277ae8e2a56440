"""Language identification using error-correcting output codes.

Each language is assigned a codeword. Each bit splits the languages into two classes and is
predicted by a binary n-gram classifier. A text is labelled with the language whose codeword is
nearest to the predictions, which tolerates errors in individual classifiers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8

from termshift.llm import arrays
from termshift.llm.frames import (
    draw,
    select_with_id,
    create_local_df,
    broadcast_model,
    text_or_empty,
)
from termshift.llm.logistic import calibrate
from termshift.llm.words import GOLDEN_GAMMA, Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 5
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Additive smoothing: the mass spread uniformly over all n-grams, seen or not, in each bit class.
_SMOOTHING = 0.05


def build_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Build the code matrix, with one row of +1 and -1 values per language.

    Up to six languages use an exhaustive code. Beyond that, use the best separated of many random
    codes with ``ceil(10 * log2(num_languages))`` bits.
    """
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(seed)
    balanced_column = np.resize([1.0, -1.0], num_languages)[:, None]
    columns = np.repeat(
        balanced_column, math.ceil(10 * math.log2(num_languages)), axis=1
    )
    candidates = (rng.permuted(columns, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket and word index of every n-gram, for each length from 2 bytes up.

    Words are lowercased and padded with spaces. Words without letters produce no n-grams.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    normalized = pc.if_else(pc.match_substring_regex(vocabulary, r"\pL"), padded, "")
    content, offsets = arrays.get_string_buffers(normalized)
    word_indices = arrays.owners(np.diff(offsets))
    ngrams = content.astype(np.uint64)
    for shift in range(1, _LONGEST_NGRAM):
        ngrams = ngrams[:-1] << np.uint64(8) | content[shift:]
        within_word = word_indices[:-shift] == word_indices[shift:]
        buckets = ngrams[within_word] * GOLDEN_GAMMA >> np.uint64(64 - _BUCKET_BITS)
        yield buckets.view(np.int64), word_indices[shift:][within_word]


@dataclass(frozen=True)
class LanguageModel:
    """The code matrix, one linear classifier per bit, and the decoder weights.

    ``trust`` holds the per-bit accuracy for each language, normalized so that each row sums to 1.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    slopes: np.ndarray
    offsets: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-bit log-odds for each text, and whether the text contains a letter."""
        words = Words.of(texts)
        vocab_size = len(words.vocabulary)
        text_indices = arrays.owners(words.counts)
        word_sums = np.zeros((len(self.weights) + 1, vocab_size))
        for buckets, word_indices in _hash_ngrams(words.vocabulary):
            word_sums[-1] += np.bincount(word_indices, minlength=vocab_size)
            for bit, weights in enumerate(self.weights):
                word_sums[bit] += np.bincount(
                    word_indices, weights[buckets], vocab_size
                )
        text_sums = np.column_stack(
            [
                np.bincount(text_indices, row[words.codes], len(texts))
                for row in word_sums
            ]
        )
        # Adjacent n-grams are highly correlated, so normalize by the square root of their count.
        scores = text_sums[:, :-1] / np.sqrt(np.maximum(text_sums[:, -1:], 1))
        return scores * self.slopes + self.offsets, text_sums[:, -1] > 0

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using loss-weighted decoding."""
        distances = np.logaddexp(0.0, -margins) @ (self.trust * (self.code > 0)).T
        distances += np.logaddexp(0.0, margins) @ (self.trust * (self.code < 0)).T
        # Scale by 2: codewords differ in about half their bits, each estimating the same odds.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[int, np.ndarray] = {}
    for chunk in arrays.iter_chunks(batches):
        for language in pc.unique(chunk["language"]).to_pylist():
            words = Words.of(
                chunk["text"].filter(pc.equal(chunk["language"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            counts = counts_by_language.setdefault(language, np.zeros(_BUCKETS))
            for buckets, word_indices in _hash_ngrams(words.vocabulary):
                counts += np.bincount(buckets, word_counts[word_indices], _BUCKETS)
    for language, counts in counts_by_language.items():
        seen_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(seen_buckets), language),
                "bucket": seen_buckets,
                "uses": counts[seen_buckets],
            }
        )


def _fit_bit_classifiers(examples: DataFrame, code: np.ndarray) -> np.ndarray:
    """Fit naive Bayes weights for each bit, weighting languages equally within each class."""
    counts = (
        examples.mapInArrow(
            _count_ngrams, "language bigint, bucket bigint, uses double"
        )
        .groupBy((col("language") * _BUCKETS + col("bucket")).cast("int").alias("cell"))
        .agg(F.sum("uses").cast("float").alias("uses"))
        .toArrow()
    )
    frequencies = np.zeros((len(code), _BUCKETS), np.float32)
    frequencies.ravel()[counts["cell"].to_numpy()] = counts["uses"].to_numpy()
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)

    def compute_log_likelihoods(class_mask: np.ndarray) -> np.ndarray:
        language_weights = (class_mask / class_mask.sum(axis=0)).T.astype(np.float32)
        return np.log(
            language_weights @ frequencies + np.float32(_SMOOTHING / _BUCKETS)
        )

    return compute_log_likelihoods(code > 0) - compute_log_likelihoods(code < 0)


def _calibrate_model(
    model: LanguageModel, sample: DataFrame, limit: int, seed: int
) -> LanguageModel:
    """Calibrate each bit to log-odds and weight it by its accuracy for each language."""
    model_broadcast = broadcast_model(sample.sparkSession, model)

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            margins, has_letters = model_broadcast.value.margins(chunk["text"])
            scored_batch = chunk.drop_columns("text").append_column(
                "margins", arrays.to_list_array(margins)
            )
            yield scored_batch.filter(has_letters)

    scored = sample.mapInArrow(
        compute_margins, "doc_id bigint, language bigint, margins array<double>"
    )
    rows = scored.orderBy(draw("doc_id", seed + 1)).limit(limit).toArrow()
    languages = rows["language"].to_numpy()
    margins = arrays.to_matrix(rows["margins"], len(model.weights))
    labels = model.code[languages] > 0
    slopes, offsets = np.array(
        [calibrate(*bit_data) for bit_data in zip(margins.T, labels.T * 1.0)]
    ).T
    num_correct = np.ones_like(model.code)
    np.add.at(num_correct, languages, (margins * slopes + offsets > 0) == labels)
    return replace(
        model,
        slopes=slopes,
        offsets=offsets,
        trust=num_correct / num_correct.sum(1, keepdims=True),
    )


def train_language_model(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    calibration_rows: int = 20_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model for the languages in ``lang_col`` from the n-gram counts of all their texts.

    Bit calibration and decoder weights are fitted on at most ``calibration_rows`` rows, split
    evenly across languages. More than ``MAX_LANGUAGES`` languages raise ``ValueError``, which keeps
    the model under 50 MB. Rows with a null id, a null language or no letters are ignored, and rows
    are not deduplicated. If there are no usable rows, the model has no languages.
    """
    text = make_valid_utf8(text_or_empty(text_col))
    labelled = select_with_id(
        docs, id_col, "doc_id", text=text, lang=col(lang_col).cast("string")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} names more than {MAX_LANGUAGES} languages")

    code = build_codewords(len(lang_counts), seed)
    num_bits = code.shape[1]
    untrained = LanguageModel(
        languages=tuple(lang for lang, _ in lang_counts),
        code=code,
        weights=np.zeros((num_bits, _BUCKETS), np.float32),
        slopes=np.ones(num_bits),
        offsets=np.zeros(num_bits),
        trust=np.ones_like(code),
    )
    if not num_bits:
        return untrained

    rows_per_lang = calibration_rows / len(lang_counts)
    lang_lookup = create_local_df(
        docs.sparkSession,
        [
            (lang, lang_id, rows_per_lang / count)
            for lang_id, (lang, count) in enumerate(lang_counts)
        ],
        "lang string, language bigint, sampled double",
    )
    examples = labelled.join(broadcast(lang_lookup), "lang")
    weights = _fit_bit_classifiers(examples.select("language", "text"), code)
    sample = examples.filter(draw("doc_id", seed) < col("sampled"))
    sample = sample.select("doc_id", "language", "text")
    return _calibrate_model(
        replace(untrained, weights=weights), sample, calibration_rows, seed
    )


def _predict(shared, min_lead: float, batches: Iterator[pa.RecordBatch]):
    model = shared.value
    labels = np.array([*model.languages, None, None], object)
    for chunk in arrays.iter_chunks(batches):
        margins, has_letters = model.margins(chunk["text"])
        can_predict = has_letters & bool(model.languages)
        probs = np.zeros((len(chunk), len(labels)))
        if can_predict.any():
            probs[can_predict, :-2] = model.decode(margins[can_predict])
        top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        top_prob, second_prob = np.take_along_axis(probs, top_indices, axis=1).T
        top_label, second_label = labels[top_indices].T
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": pa.array(
                    np.where(can_predict, top_label, UNDETERMINED), pa.string()
                ),
                "score": top_prob,
                "runner_up": pa.array(
                    np.where(can_predict, second_label, None), pa.string()
                ),
                "ambiguous": top_prob - second_prob < min_lead,
            }
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lead: float = 0.8,
) -> DataFrame:
    """Predict each document's language from its full text alone, without a shuffle.

    Returns ``doc_id``, ``lang_pred``, its probability ``score``, ``runner_up``, and ``ambiguous``
    (whether the top two probabilities differ by less than ``min_lead``). Ties go to the language
    that sorts first.

    Null texts and texts without letters are labelled ``und`` with score 0 and marked ambiguous, as
    are all texts if the model has no languages. Rows are not deduplicated. Rows with a null id are
    dropped, other columns are ignored, and empty input produces empty output.
    """
    texts = select_with_id(
        docs, id_col, "doc_id", text=make_valid_utf8(text_or_empty(text_col))
    )
    return texts.mapInArrow(
        partial(_predict, broadcast_model(docs.sparkSession, model), min_lead),
        "doc_id bigint, lang_pred string, score double, runner_up string, ambiguous boolean",
    )
