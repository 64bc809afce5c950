"""Detect benchmark items in documents, including lightly edited copies.

Each text is represented as a vector of the benchmark's word shingles, weighted by inverse document frequency
(IDF) to downweight phrases common to all questions. A sliding window of each item's length is fingerprinted
with SimHash. A Hamming index retrieves candidate items, which are then verified by exact similarity.

Windows with too little weight to reach the threshold skip fingerprinting. In clean text, all windows do.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    document_key,
    generate_temp_column_name,
    enrich_from_lookup,
)
from tillhouse.llm.simhash import (
    HammingIndex,
    compute_fingerprints,
    cumulative_bit_votes,
)
from tillhouse.llm.words import (
    gram_hashes,
    to_list_array,
    split_normalized_words,
    to_struct_array,
    text_udf,
)
from tillhouse.operators.joins import lookup, union_all
from tillhouse.sources.scratch import Workspace, materialize
from tillhouse.sources.tables import create_empty_df

_MATCH_TYPE = (
    "struct<similarity: double, item_id: bigint, first_word: bigint, n_words: bigint>"
)
_MATCH_ARRAY_TYPE = f"array<{_MATCH_TYPE}>"
# Scale factor for log IDF weights, which are rounded to integers to keep sums exact.
_WEIGHT_UNIT = 4
_SHINGLES_PER_ITEM = 256
_WINDOW_BATCH_SIZE = 1 << 15


class SearchConfig(NamedTuple):
    """Settings for the contamination search.

    The similarity between a window and an item of the same length is the fraction of the item's shingle weight
    found in the window, ignoring case and punctuation. Every window within Hamming distance ``radius`` of an
    item is verified. A verbatim copy has distance 0. At a similarity of 0.8, the distance averages 9 and
    exceeds 19 in 1 of 2,000 cases.

    Tasks hold an index of at most 16 KB per item, so the corpus is scanned once per block of roughly
    ``block_items`` items. An item counts toward this limit once per 256 shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 19
    block_items: int = 8192


class _ItemBlock(NamedTuple):
    """An indexed block of items. ``shingles[bounds[i]:bounds[i + 1]]`` holds the vocabulary indices of item ``i``."""

    ids: pa.Array
    vocabulary: pd.Index
    weights: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray
    lightest_by_length: dict[int, int]
    by_fingerprint: HammingIndex


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a ``benchmark`` with ``item_id`` and ``text`` columns.

    ``matches`` lists the matched items, most similar first: the ``similarity`` of the best window, the
    ``item_id``, and the ``first_word`` and ``n_words`` of the matched span. Ties go to the earliest window.

    Null, empty and short texts are clean. Items shorter than a shingle are too short to be evidence and never
    match. Duplicate items count once, and an item without an id is reported with a null id. If the benchmark
    is empty, all documents are clean.
    """

    def build_result(lookup_value: Column) -> Column:
        matches = F.coalesce(lookup_value["matches"], F.array().cast(_MATCH_ARRAY_TYPE))
        return F.struct(
            lookup_value.isNotNull().alias("contaminated"), matches.alias("matches")
        )

    return enrich_from_lookup(
        docs, document_key(), _find_matches(docs, benchmark, search), build_result
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    key_col = generate_temp_column_name()
    contaminated_keys = _find_matches(docs, benchmark, search).select(
        F.col("doc").alias(key_col)
    )
    return lookup(
        docs.withColumn(key_col, document_key()),
        contaminated_keys,
        key_col,
        "left_anti",
    ).drop(key_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the key and matches of each contaminated document."""
    if not 0 < search.threshold <= 1 or search.shingle_words < 1 or search.radius < 0:
        raise ValueError(
            "The threshold lies above 0 and up to 1, a shingle has a word, and the radius isn't negative"
        )
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("doc"), "text")
    match_dfs = [
        create_empty_df(
            spark, f"doc struct<id: bigint, version: bigint>, match {_MATCH_TYPE}"
        )
    ]
    with Workspace(spark) as workspace:
        items = workspace.keep(
            _compute_shingle_weights(benchmark, search.shingle_words, workspace)
        )
        (n_effective_items,) = items.agg(
            F.sum(F.ceil(F.size("shingles") / _SHINGLES_PER_ITEM))
        ).first()
        n_blocks = -(-(n_effective_items or 0) // search.block_items)
        for block_id in range(n_blocks):
            block = items.where(
                F.pmod(F.xxhash64("item_id", "version"), F.lit(n_blocks)) == block_id
            ).toArrow()
            if len(block):
                scan_udf = text_udf(
                    partial(
                        _scan_texts,
                        items=_index_items(block, search.radius),
                        search=search,
                    ),
                    _MATCH_ARRAY_TYPE,
                )
                match_dfs.append(
                    workspace.keep(
                        texts.select("doc", F.explode(scan_udf("text")).alias("match"))
                    )
                )
        sorted_matches = F.sort_array(F.collect_set("match"), asc=False)
        return materialize(
            union_all(match_dfs).groupBy("doc").agg(sorted_matches.alias("matches"))
        )


def _compute_shingle_weights(
    benchmark: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Return each item's ``shingles`` as structs of a ``hash`` and its IDF ``weight`` across the benchmark."""

    def compute_hashes(texts: pa.Array) -> pa.Array:
        rows, _, hashes = _hash_shingles(texts, shingle_words)
        return to_list_array(pa.array(hashes.view(np.int64)), rows, len(texts))

    distinct_items = benchmark.select(
        F.col("item_id").cast("bigint"), "text"
    ).distinct()
    hashes = text_udf(compute_hashes, "array<bigint>")("text")
    items = workspace.keep(
        distinct_items.select(
            "item_id", F.xxhash64("text").alias("version"), hashes.alias("hashes")
        )
    )
    weight = F.ceil(_WEIGHT_UNIT * F.log1p(items.count() / F.count("*"))).alias(
        "weight"
    )
    weights = (
        items.select(F.explode(F.array_distinct("hashes")).alias("hash"))
        .groupBy("hash")
        .agg(weight)
    )
    weighted = lookup(
        items.select("item_id", "version", F.explode("hashes").alias("hash")),
        weights,
        "hash",
    )
    return weighted.groupBy("item_id", "version").agg(
        F.collect_list(F.struct("hash", "weight")).alias("shingles")
    )


def _index_items(block: pa.Table, radius: int) -> _ItemBlock:
    ids = block["item_id"].combine_chunks()
    shingle_lists = block["shingles"].combine_chunks()
    hashes, weights = (field.to_numpy() for field in shingle_lists.flatten().flatten())
    hashes, lengths = hashes.view(
        np.uint64
    ), shingle_lists.value_lengths().to_numpy().astype(np.int64)
    bounds = np.append(0, np.cumsum(lengths))
    vocabulary, first_indices, shingle_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    fingerprints = [
        compute_fingerprints(
            cumulative_bit_votes(hashes[start:stop], weights[start:stop]),
            [0],
            [stop - start],
        )
        for start, stop in pairwise(bounds)
    ]
    min_weight_by_length = (
        pd.Series(np.add.reduceat(weights, bounds[:-1]))
        .groupby(lengths)
        .min()
        .to_dict()
    )
    index = HammingIndex.of(np.concatenate(fingerprints), lengths, radius)
    return _ItemBlock(
        ids,
        pd.Index(vocabulary),
        weights[first_indices],
        shingle_ids,
        bounds,
        min_weight_by_length,
        index,
    )


def _hash_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word position and hash of every shingle."""
    words = split_normalized_words(texts)
    starts = words.run_starts(width)
    rows = words.rows()[starts]
    return rows, starts - words.bounds[rows], gram_hashes(words.hashes, width)[starts]


def _scan_texts(texts: pa.Array, items: _ItemBlock, search: SearchConfig) -> pa.Array:
    rows, positions, hashes = _hash_shingles(texts, search.shingle_words)
    shingle_ids = items.vocabulary.get_indexer(hashes)
    in_vocabulary = np.flatnonzero(shingle_ids >= 0)
    rows = rows[in_vocabulary]
    positions = positions[in_vocabulary]
    shingle_ids = shingle_ids[in_vocabulary]

    best_matches: dict[tuple[int, int], tuple[float, int, int]] = {}
    for start, stop, item_idx in _iter_candidate_windows(
        rows << 32 | positions, shingle_ids, items, search.threshold
    ):
        best_similarity = best_matches.get((rows[start], item_idx), (0.0,))[0]
        if (
            best_similarity < 1
            and (
                similarity := _weighted_containment(
                    shingle_ids[start:stop], item_idx, items
                )
            )
            > best_similarity
        ):
            n_words = positions[stop - 1] - positions[start] + search.shingle_words
            best_matches[rows[start], item_idx] = similarity, positions[start], n_words

    verified = [
        (*key, *match)
        for key, match in sorted(best_matches.items())
        if match[0] >= search.threshold
    ]
    verified = np.array(
        verified,
        [
            ("row", "i8"),
            ("item", "i8"),
            ("similarity", "f8"),
            ("first", "i8"),
            ("length", "i8"),
        ],
    )
    matches = to_struct_array(
        similarity=verified["similarity"],
        item_id=items.ids.take(verified["item"]),
        first_word=verified["first"],
        n_words=verified["length"],
    )
    return to_list_array(matches, verified["row"], len(texts))


def _iter_candidate_windows(
    positions: np.ndarray, shingle_ids: np.ndarray, items: _ItemBlock, threshold: float
) -> Iterator[tuple[int, ...]]:
    """Yield ``(start, stop, item_idx)`` for each window and item whose fingerprints are within the search radius.

    ``start`` and ``stop`` index the in-vocabulary shingles. Only windows that start at one of these are checked,
    since any other window can be shifted forward to the next one without losing a matching shingle.
    """
    max_length = max(items.lightest_by_length)
    for offset in range(0, len(positions), _WINDOW_BATCH_SIZE):
        batch = slice(offset, offset + _WINDOW_BATCH_SIZE + max_length)
        weights = items.weights[shingle_ids[batch]]
        votes = cumulative_bit_votes(
            items.vocabulary.values[shingle_ids[batch]], weights
        )
        cumulative_weights = np.append(0, np.cumsum(weights))
        for length, min_weight in items.lightest_by_length.items():
            stops = np.searchsorted(
                positions[batch], positions[batch][:_WINDOW_BATCH_SIZE] + length
            )
            starts = np.flatnonzero(
                (cumulative_weights[stops] - cumulative_weights[: len(stops)])
                / min_weight
                >= threshold
            )
            if len(starts):
                windows, item_indices = items.by_fingerprint.near(
                    compute_fingerprints(votes, starts, stops[starts]), length
                )
                yield from zip(
                    offset + starts[windows],
                    offset + stops[starts[windows]],
                    item_indices,
                    strict=True,
                )


def _weighted_containment(
    window: np.ndarray, item_idx: int, items: _ItemBlock
) -> float:
    """Return the fraction of the item's shingle weight contained in the window, using multiset intersection."""
    item_shingles = items.shingles[items.bounds[item_idx] : items.bounds[item_idx + 1]]
    shared = Counter(item_shingles.tolist()) & Counter(window.tolist())
    return (
        items.weights[list(shared.elements())].sum()
        / items.weights[item_shingles].sum()
    )
