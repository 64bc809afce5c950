"""Deduplicate passages across the corpus using seed-and-extend matching.

Each sliding window of the minimum length selects one n-gram as its anchor by winnowing. The selection depends
only on the window's words, so identical windows select the same anchor at the same offset.

1. Seed: join the documents on their anchors, keeping anchors that occur more than once.
2. Extend: compare each later occurrence with the anchor's first occurrence, word by word in both directions.
3. Group the few windows that contain a mismatch by content, since they may still duplicate each other.
4. Merge matches of at least the minimum length into maximal repeats and remove them.

Each occurrence is compared only with its anchor's first occurrence, so the cost is linear in corpus size rather
than quadratic in a passage's frequency. Anchors are compared by 64-bit hash and their context words as text.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let
from tillhouse.llm.corpus import document_key, enrich_from_lookup, words_of
from tillhouse.llm.steps import StepWorkspace
from tillhouse.llm.words import (
    TokenizedTexts,
    gram_hashes,
    to_list_array,
    split_words,
    to_struct_array,
    text_udf,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

_SEEDS_SCHEMA = """array<struct<anchor: bigint, position: int, may_be_first: boolean,
    n_before: int, before: string, n_after: int, after: string>>"""
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: bigint, stop: bigint>>"


class _MatchLengths(NamedTuple):
    """Window and anchor lengths, in words."""

    window: int
    anchor: int


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that has an earlier occurrence.

    An occurrence is earlier if it is in an earlier document or starts earlier in the same one. Matching uses the
    original input and ignores whitespace differences. ``anchor_words`` affects only performance. Adds ``n_words``,
    ``n_removed`` and ``repeats``, the maximal repeated spans as ``[start, stop)`` word offsets.

    All rows are returned, and whitespace between the remaining words is preserved. Null, empty and short texts
    are unchanged. Duplicate rows count as a single document, not as repeats of each other.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("Passages and anchors have at least one word")
    spark = docs.sparkSession
    lengths = _MatchLengths(min_words, min(anchor_words, min_words))
    texts = docs.select(document_key().alias("doc"), "text")
    with StepWorkspace(spark) as workspace:
        with StepWorkspace(spark) as seed_workspace:
            hashes = text_udf(
                partial(_anchor_hashes, lengths=lengths), "array<bigint>"
            )("text")
            repeated_anchors = workspace.keep(
                _find_repeated_anchors(
                    seed_workspace.keep(texts.select("doc.id", hashes.alias("anchors")))
                )
            )
        with StepWorkspace(spark) as extend_workspace:
            seeds = extend_workspace.keep(
                _build_seeds(texts, repeated_anchors, lengths)
            )
            matches = workspace.keep(
                _extend_seeds(
                    seeds, extend_workspace.keep(_first_occurrences(seeds)), lengths
                )
            )
        spans = matches.where(F.col("stop") - F.col("start") >= min_words).select(
            "doc", "start", "stop"
        )
        spans = spans.union(_find_unmatched_repeats(matches, lengths))
        spans_by_doc = materialize(
            spans.groupBy("doc").agg(
                F.collect_set(F.struct("start", "stop")).alias("spans")
            )
        )
    return enrich_from_lookup(
        docs,
        document_key(),
        spans_by_doc,
        lambda row: text_udf(_remove_spans, _RESULT_SCHEMA)("text", row["spans"]),
    )


def _find_repeated_anchors(doc_anchors: DataFrame) -> DataFrame:
    """Return each document id's repeated anchors (``shares``) and those that first occur in it (``opens``)."""
    anchors = doc_anchors.select("id", F.explode("anchors").alias("anchor"))
    repeated = (
        anchors.groupBy("anchor")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    first_seen_anchor = F.when(F.col("id") == F.col("first_id"), F.col("anchor"))
    by_document = lookup(anchors, repeated.drop("n"), "anchor", "inner").groupBy("id")
    return by_document.agg(
        F.collect_set("anchor").alias("shares"),
        F.collect_set(first_seen_anchor).alias("opens"),
    )


def _build_seeds(
    texts: DataFrame, repeated_anchors: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    """Return each occurrence of a repeated anchor, with the context covered by the windows that selected it."""
    seeds = text_udf(partial(_extract_seeds, lengths=lengths), _SEEDS_SCHEMA)(
        "text", "shares", "opens"
    )
    return lookup(
        texts.withColumn("id", F.col("doc.id")), repeated_anchors, "id", "inner"
    ).select("doc", F.inline(seeds))


def _first_occurrences(seeds: DataFrame) -> DataFrame:
    first = F.min(
        F.struct(F.struct("doc", "position").alias("place"), "before", "after")
    )
    return seeds.where("may_be_first").groupBy("anchor").agg(first.alias("first"))


def _extend_seeds(
    seeds: DataFrame, first_occurrences: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    """Extend each later seed against its first occurrence, returning the matched span and any unmatched windows."""

    def count_matching_words(side: str) -> Column:
        orient = F.reverse if side == "before" else lambda words: words
        context = F.col(side)
        first_context = F.col("first")[side]
        is_equal = F.zip_with(
            orient(words_of(context)),
            orient(words_of(first_context)),
            lambda a, b: a.eqNullSafe(b),
        )
        match_length = (
            F.array_position(F.array_append(is_equal, False), False).cast("int") - 1
        )
        return F.when(context == first_context, F.col(f"n_{side}")).otherwise(
            match_length
        )

    position, left, right, n_before, n_after = map(
        F.col, ("position", "left", "right", "n_before", "n_after")
    )
    context_length = lengths.window - lengths.anchor

    def find_unmatched_windows(words: Column) -> Column:
        def hash_window(offset: Column) -> Column:
            content = F.concat_ws(
                " ",
                "anchor",
                offset,
                F.slice(words, n_before - offset + 1, context_length),
            )
            return F.struct(
                (position - offset).alias("start"),
                F.unhex(F.md5(content)).alias("content"),
            )

        anchor_offsets = F.sequence(context_length - n_after, n_before)
        return F.transform(
            F.filter(
                anchor_offsets,
                lambda offset: (offset > left) | (context_length - offset > right),
            ),
            hash_window,
        )

    unmatched = let(
        F.concat(words_of("before"), words_of("after")), find_unmatched_windows
    )
    return (
        seeds.join(first_occurrences, "anchor")
        .where(F.struct("doc", "position") != F.col("first.place"))
        .withColumns(
            {
                "left": count_matching_words("before"),
                "right": count_matching_words("after"),
            }
        )
        .select(
            "doc",
            (position - left).alias("start"),
            (position + lengths.anchor + right).alias("stop"),
            F.when((left < n_before) | (right < n_after), unmatched).alias("unmatched"),
        )
    )


def _find_unmatched_repeats(matches: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Find duplicates among windows that differ from their anchor's first occurrence and can only match each other."""
    windows = matches.select("doc", F.inline("unmatched"))
    location = F.struct("doc", "start")
    first_occurrences = (
        windows.groupBy("content")
        .agg(F.min(location).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = lookup(windows, first_occurrences, "content", "inner").where(
        location != F.col("first")
    )
    return duplicates.select(
        "doc", "start", (F.col("start") + lengths.window).alias("stop")
    )


def _winnow(words: TokenizedTexts, lengths: _MatchLengths) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash and word position, and the starts of the first and last windows that select it."""
    ngram_hashes = gram_hashes(words.hashes, lengths.anchor).view(np.int64)
    # Pack a descending position into the low bits, so the minimum both breaks ties and encodes its own position.
    position_mask = 2**31 - 1
    ngrams_per_window = lengths.window - lengths.anchor + 1
    minima = (ngram_hashes | position_mask) - np.arange(len(ngram_hashes))
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    windows = words.run_starts(lengths.window)
    positions = position_mask - (minima[windows] & position_mask)
    first_idx = np.flatnonzero(np.diff(positions, prepend=-1))
    last_idx = np.flatnonzero(np.diff(positions, append=-1))
    return (
        ngram_hashes[positions[first_idx]],
        positions[first_idx],
        windows[first_idx],
        windows[last_idx],
    )


def _anchor_hashes(texts: pa.Array, lengths: _MatchLengths) -> pa.Array:
    words = split_words(texts)
    hashes, positions, _, _ = _winnow(words, lengths)
    return to_list_array(pa.array(hashes), words.rows()[positions], len(texts))


def _extract_seeds(
    texts: pa.Array, shares: pa.Array, opens: pa.Array, lengths: _MatchLengths
) -> pa.Array:
    words = split_words(texts)
    anchors = _winnow(words, lengths)
    is_repeated = pc.is_in(anchors[0], shares.flatten()).to_numpy(zero_copy_only=False)
    hashes, positions, first_windows, last_windows = (
        values[is_repeated] for values in anchors
    )
    rows = words.rows()[positions]
    anchor_stops = positions + lengths.anchor
    stops = last_windows + lengths.window

    def slice_text(begins: np.ndarray, ends: np.ndarray) -> pa.Array:
        byte_ranges = zip(begins.tolist(), ends.tolist(), strict=True)
        return pa.array(
            [words.data[begin:end] for begin, end in byte_ranges], pa.binary()
        ).cast(pa.string())

    seeds = to_struct_array(
        anchor=hashes,
        position=(positions - words.bounds[rows]).astype(np.int32),
        may_be_first=pc.is_in(hashes, opens.flatten()),
        n_before=(positions - first_windows).astype(np.int32),
        before=slice_text(words.starts[first_windows], words.starts[positions]),
        n_after=(stops - anchor_stops).astype(np.int32),
        after=slice_text(words.ends[anchor_stops - 1], words.ends[stops - 1]),
    )
    return to_list_array(seeds, rows, len(texts))


def _merge_repeat_spans(
    words: TokenizedTexts, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans, returning their row indices and ``[start, stop)`` word offsets."""
    # Pad each text with one unused position so spans cannot merge across texts.
    row_offsets = words.bounds + np.arange(len(words.bounds))
    shifts = np.repeat(row_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    start_counts, stop_counts = (
        np.bincount(shifts + field.to_numpy(), minlength=row_offsets[-1])
        for field in spans.flatten().flatten()
    )
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - stop_counts) > 0, prepend=False)
    )
    rows = np.searchsorted(row_offsets, boundaries[0::2], "right") - 1
    return (
        rows,
        boundaries[0::2] - row_offsets[rows],
        boundaries[1::2] - row_offsets[rows],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    rows, starts, stops = _merge_repeat_spans(words, spans)
    text_ends = words.origins[1:] - 1
    byte_starts = words.starts[words.bounds[rows] + starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[words.bounds[rows] + stops],
        text_ends[rows],
    )
    retained_ranges = np.sort(
        np.concatenate([words.origins[:-1], text_ends, byte_starts, byte_ends])
    ).reshape(-1, 2)
    retained_bytes = b"".join(
        words.data[begin:end] for begin, end in retained_ranges.tolist()
    )
    sizes = (
        text_ends
        - words.origins[:-1]
        - np.bincount(rows, byte_ends - byte_starts, len(texts))
    )
    offsets = np.cumsum(np.append(0, sizes)).astype(np.int32)
    cleaned_texts = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(retained_bytes)
    )
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_words=np.diff(words.bounds),
        n_removed=np.bincount(rows, stops - starts, len(texts)).astype(np.int64),
        repeats=to_list_array(
            to_struct_array(start=starts, stop=stops), rows, len(texts)
        ),
    )
