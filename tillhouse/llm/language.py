"""Span-level language identification.

A word's script determines its candidate languages, and its character n-grams provide a score for each
candidate. The Viterbi algorithm then finds the best label sequence, applying a penalty to every language
switch so that a foreign sentence starts a new span but a name or loanword does not.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import expand_struct
from tillhouse.llm.words import to_list_array, slice_by_bytes, to_struct_array, text_udf

UNDETERMINED = "und"
# Unicode blocks of the supported scripts. Letters outside these ranges are grouped into one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
# A language is a candidate for a script if at least this fraction of its letters are in that script.
MIN_SCRIPT_SHARE = 0.02

_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_LETTER_CODE_POINT_LIMIT = 0x34000
_GRAM_BITS = 17
_N_GRAMS = 1 << _GRAM_BITS
_GRAM_ORDERS = 3
# Weight of the pooled all-language distribution when smoothing each language's n-gram frequencies.
_SMOOTHING_WEIGHT = 0.01
_EXCLUDED_LANGUAGE_SCORE = -1e4
# Each Viterbi step processes one word from every text in a batch, so large batches are more efficient.
_VITERBI_BATCH_BUDGET = 1 << 24
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string, score: double>>"


class LanguageModel(NamedTuple):
    """Per-language scores for hashed n-grams (512 KB per language), and the candidate languages for each script."""

    languages: list[str]
    gram_scores: np.ndarray
    candidates: np.ndarray
    script_of: np.ndarray


class _LetterFeatures(NamedTuple):
    """Per-letter features for a batch: position in the concatenated texts, script and n-grams of each order."""

    places: np.ndarray
    scripts: np.ndarray
    grams: list[np.ndarray]
    origins: np.ndarray


def train_language_model(
    examples: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the letter and n-gram counts of ``text``, grouped by ``lang``.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time. Every task
    holds the model in memory, so more than ``max_languages`` labels raise a ``ValueError``.
    """
    script_of = _build_script_table()
    labelled = examples.where(F.isnotnull("lang")).select("lang", "text")
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages")
    feature_counts = (
        labelled.mapInArrow(
            partial(_count_features, script_of=script_of),
            "lang string, feature bigint, n bigint",
        )
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(feature_counts["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _N_GRAMS + _N_SCRIPTS), np.float32)
    language_ids = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_ids, feature_counts["feature"].to_numpy()] = feature_counts[
        "n"
    ].to_numpy()

    gram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True) for part in np.hsplit(counts, [_N_GRAMS])
    )
    pooled_freqs = gram_freqs.sum(axis=0) / max(len(languages), 1)
    lift = np.divide(
        gram_freqs, pooled_freqs, out=np.ones_like(gram_freqs), where=pooled_freqs > 0
    )
    candidates = (script_freqs >= MIN_SCRIPT_SHARE).T
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(
        languages,
        np.log((1 - _SMOOTHING_WEIGHT) * lift + _SMOOTHING_WEIGHT) / _GRAM_ORDERS,
        candidates,
        script_of,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Add ``spans``, ``lang_pred`` and ``score`` columns, based only on each row's full ``text``.

    Each span covers code points ``start`` to ``end`` (exclusive) and has a ``lang`` and its probability.
    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by name. ``score`` is its
    fraction of the letters, weighted by span probability. ``switch_penalty`` is in natural log units.

    A text that is null or has no letters is labelled ``und`` with score 0 and no spans, as is every text if the
    model is empty. If no language uses a script, all languages are candidates for it.
    """
    label_batch = partial(_label_texts, model=model, penalty=switch_penalty)
    slice_bytes = _VITERBI_BATCH_BUDGET // max(len(model.languages), 4)
    return expand_struct(
        docs, text_udf(label_batch, _RESULT_SCHEMA, slice_bytes)("text")
    )


def viterbi_decode(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's label on the best path through its text. ``rows`` holds each word's text index, ascending.

    Words are ordered by position, then by text length descending. The words at each position are contiguous
    and align with the leading words of the previous position, so each step is vectorized across all texts.
    """
    lengths = np.bincount(rows)
    positions = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    widths = np.bincount(positions)
    offsets = np.cumsum(widths) - widths
    packed_indices = offsets[positions] + np.argsort(np.argsort(-lengths))[rows]
    path_scores = np.empty(scores.shape)
    path_scores[packed_indices] = scores
    steps = list(
        zip(
            offsets[:-1].tolist(),
            offsets[1:].tolist(),
            widths[1:].tolist(),
            strict=True,
        )
    )

    for prev_offset, offset, width in steps:
        prev_scores = path_scores[prev_offset : prev_offset + width]
        path_scores[offset : offset + width] += np.maximum(
            prev_scores, prev_scores.max(axis=1, keepdims=True) - penalty
        )
    labels = path_scores.argmax(axis=1)
    indices = np.arange(len(rows))
    prefers_same_label = path_scores >= path_scores[indices, labels][:, None] - penalty
    for prev_offset, offset, width in reversed(steps):
        next_labels = labels[offset : offset + width]
        keep_label = prefers_same_label[
            indices[prev_offset : prev_offset + width], next_labels
        ]
        np.copyto(
            labels[prev_offset : prev_offset + width], next_labels, where=keep_label
        )
    return labels[packed_indices]


def _build_script_table() -> np.ndarray:
    """Map each code point to its script id, or to 0 if it is neither a letter nor a combining mark."""
    table = np.full(_LETTER_CODE_POINT_LIMIT, _N_SCRIPTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.array(
        [
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(_LETTER_CODE_POINT_LIMIT)
        ]
    )


def _extract_letter_features(texts: pa.Array, script_of: np.ndarray) -> _LetterFeatures:
    lowercased = (
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), "")
        .fill_null("")
        .to_pylist()
    )
    code_points = np.frombuffer(
        " ".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
    )
    scripts = script_of.take(code_points, mode="clip")
    is_letter = scripts > 0
    code_points = code_points * is_letter
    positions = np.flatnonzero(is_letter)
    grams, gram = [], np.uint32(0)
    for offset in (0, -1, 1):
        gram = ((gram ^ gram >> 15) + code_points.take(positions + offset)) * np.uint32(
            0x9E3779B1
        )
        grams.append((gram >> 32 - _GRAM_BITS).astype(np.intp))
    return _LetterFeatures(
        positions,
        scripts[positions],
        grams,
        np.cumsum([1, *(len(text) + 1 for text in lowercased)]),
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], script_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = np.zeros(_N_GRAMS + _N_SCRIPTS, np.int64)
            for chunk in slice_by_bytes(texts):
                features = _extract_letter_features(texts[chunk], script_of)
                counts[:_N_GRAMS] += sum(
                    np.bincount(grams, minlength=_N_GRAMS) for grams in features.grams
                )
                counts[_N_GRAMS:] += np.bincount(features.scripts, minlength=_N_SCRIPTS)
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(feature_ids)),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )


def _score_words(
    texts: pa.Array, row_offset: int, model: LanguageModel
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, length and per-language scores of each run of letters in the same script."""
    positions, scripts, grams, text_offsets = _extract_letter_features(
        texts, model.script_of
    )
    word_starts = np.flatnonzero(
        (np.diff(positions, prepend=-1) > 1) | (scripts != np.roll(scripts, 1))
    )
    is_candidate = model.candidates[scripts[word_starts]]
    scores = np.zeros(is_candidate.shape, np.float32)
    for language_id in np.flatnonzero(is_candidate.any(axis=0)):
        scores[:, language_id] = np.add.reduceat(
            sum(model.gram_scores[language_id].take(gram) for gram in grams),
            word_starts,
        )
    rows = np.searchsorted(text_offsets, positions[word_starts], "right") - 1
    lengths = np.diff(word_starts, append=len(positions))
    return (
        row_offset + rows,
        positions[word_starts] - text_offsets[rows],
        lengths,
        np.where(is_candidate, scores, _EXCLUDED_LANGUAGE_SCORE),
    )


def _label_texts(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    if not model.languages:
        texts = pa.nulls(len(texts), texts.type)
        model = model._replace(
            languages=[UNDETERMINED], candidates=np.ones((_N_SCRIPTS, 1), bool)
        )
    scored_chunks = zip(
        *(
            _score_words(texts[chunk], chunk.start, model)
            for chunk in slice_by_bytes(texts)
        ),
        strict=True,
    )
    rows, starts, lengths, scores = map(np.concatenate, scored_chunks)
    labels = viterbi_decode(scores, rows, penalty)

    first_words = np.flatnonzero(
        np.diff(rows * len(model.languages) + labels, prepend=-1)
    )
    last_words = first_words + np.diff(first_words, append=len(rows)) - 1
    span_rows = rows[first_words]
    span_labels = labels[first_words]
    span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
    exp_scores = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    span_probs = exp_scores[np.arange(len(first_words)), span_labels] / exp_scores.sum(
        axis=1
    )

    span_letter_counts = np.add.reduceat(lengths, first_words)
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_counts, (span_rows, span_labels), span_letter_counts)
    np.add.at(
        weighted_counts, (span_rows, span_labels), span_letter_counts * span_probs
    )
    predicted_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)

    languages = pa.array(model.languages)
    spans = to_struct_array(
        start=starts[first_words],
        end=starts[last_words] + lengths[last_words],
        lang=languages.take(span_labels),
        score=span_probs,
    )
    return to_struct_array(
        lang_pred=pc.if_else(
            total_letters > 0, languages.take(predicted_labels), UNDETERMINED
        ),
        score=weighted_counts[np.arange(len(texts)), predicted_labels]
        / np.maximum(total_letters, 1),
        spans=to_list_array(spans, span_rows, len(texts)),
    )
