"""Exact Jaccard similarity self-join on word shingle sets, using prefix trees.

1. Deduplicate identical sets, and prune sets with too many unique shingles to be similar to any other.
2. Count shingle frequencies in the remaining sets and sort each set in a global order, rarest first. Merge
   equivalent sets, which differ only in shingles no other set has. This is typical of pages from one template.
3. Apply prefix filtering: two similar sets must share a prefix shingle. Each such shingle is assigned a bucket
   (``home``) that receives all sets with it in their prefix. Near-duplicates usually have a single bucket,
   so sets are rarely replicated.
4. Join the sets in each bucket by building and traversing a prefix tree. Large buckets are split into tiles
   of bounded size. A tile returns a link count and a local component per set, never the pairs themselves.
5. Merge the per-tile results with connected components.

Shingles are compared by 59 bits of their hashes.
"""

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    document_key,
    get_shuffle_partitions,
    generate_temp_column_name,
)
from tillhouse.llm.steps import StepWorkspace
from tillhouse.llm.trie import TokenSets, find_similar_sets
from tillhouse.llm.words import (
    ASCII_LOWER,
    gram_hashes,
    split_words,
    to_struct_array,
    text_udf,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# A token's remaining high bits store its log frequency, so that tokens sort rarest first.
_HASH_BITS = 59
# Extends the standard prefix during screening, to distinguish near-duplicates from sets that share a phrase.
_SCREENING_MARGIN = Fraction(1, 20)
# Tile sizing: the per-set overhead in tokens, and the minimum number of sets that justifies a separate block.
_SET_OVERHEAD = 256
_MIN_BLOCK_SETS = 64


def cluster_by_similarity(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles`` (the set size), ``component_id`` (the smallest id
    in its connected component) and ``n_links`` (the number of directly linked documents).
    Words are split on whitespace, and A-Z is lowercased. ``block_tokens`` bounds task memory and
    doesn't affect the result.

    A text with fewer than ``shingle_words`` words forms one shingle. A null or wordless text has no shingles
    and no links. Duplicate rows produce one output row. A null id is linked like any other, but is used as
    the ``component_id`` only if the component has no other id. Empty input produces an empty result.
    """
    clusters = _cluster_documents(docs, threshold, shingle_words, block_tokens)
    return clusters.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Keep one row, with all its columns, for the first document in each ``cluster_by_similarity`` cluster."""
    key_col = generate_temp_column_name()
    representatives = _cluster_documents(
        docs, threshold, shingle_words, block_tokens
    ).where("doc = first.doc")
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        representatives.select(F.col("doc").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def _cluster_documents(
    docs: DataFrame, threshold: float, shingle_words: int, block_tokens: int
) -> DataFrame:
    """Return each document with its link count and the ``first`` document of its component."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold lies above 0 and up to 1, and a shingle has at least one word"
        )
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(document_key().alias("doc"), "doc_id", "text")
    with StepWorkspace(spark) as workspace:
        with StepWorkspace(spark) as screening_workspace:
            profiles = screening_workspace.keep(
                _profile_shingle_sets(texts, ratio, shingle_words)
            )
            members = workspace.keep(profiles.drop("prefix").distinct())
            candidate_sets = workspace.keep(
                _find_candidate_sets(members, profiles, ratio)
            )
        with StepWorkspace(spark) as counting_workspace:
            shingled = counting_workspace.keep(
                _shingle_candidates(texts, candidate_sets, shingle_words)
            )
            sorted_sets = workspace.keep(
                _order_by_rarity(shingled, ratio, counting_workspace)
            )
        set_to_group = sorted_sets.select("set_no", "kind")
        groups = workspace.keep(_merge_equivalent_sets(sorted_sets))
        bucket_assignments = workspace.keep(
            _assign_prefix_buckets(groups, ratio, workspace)
        )
        links = workspace.keep(
            _join_tiles(_assign_tiles(groups, bucket_assignments, block_tokens), ratio)
        )
        clusters = lookup(
            members,
            _assign_components(
                candidate_sets,
                set_to_group,
                _aggregate_group_links(groups, links, ratio),
            ),
            "digest",
        ).select(
            "doc",
            "doc_id",
            "n_shingles",
            F.coalesce("first", F.struct("doc", "doc_id")).alias("first"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return materialize(clusters)


def _multiply_ceil(count_sql: str, ratio: Fraction) -> Column:
    """Multiply an integer SQL expression by ``ratio`` and round up, using exact integer arithmetic."""
    return F.expr(
        f"(CAST({count_sql} AS BIGINT) * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )


def _profile_shingle_sets(
    texts: DataFrame, ratio: Fraction, shingle_words: int
) -> DataFrame:
    """Compute the size, ``digest`` and ``prefix`` (smallest hashes) of each document's shingle set."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        shingle_sets = _compute_shingle_sets(texts, shingle_words)
        prefix_fraction = float(1 - ratio + _SCREENING_MARGIN)
        prefixes = _to_list_array(
            [
                tokens[: int(prefix_fraction * len(tokens)) + 2]
                for tokens in shingle_sets
            ]
        )
        digests = (
            hashlib.blake2b(tokens, digest_size=16).digest() if len(tokens) else None
            for tokens in shingle_sets
        )
        return to_struct_array(
            n_shingles=[len(tokens) for tokens in shingle_sets],
            digest=pa.array(digests, pa.binary()),
            n_prefix=prefixes.value_lengths(),
            prefix=prefixes,
        )

    profile = text_udf(
        compute_profiles,
        "n_shingles bigint, digest binary, n_prefix int, prefix array<bigint>",
    )("text")
    return texts.select("doc", "doc_id", profile.alias("profile")).select(
        "doc", "doc_id", "profile.*"
    )


def _find_candidate_sets(
    members: DataFrame, profiles: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return each distinct candidate set with an id, its ``first`` document and its number of ``copies``.

    A similar set is missing at most ``1 - ratio`` of a set's shingles. The set's prefix therefore contains their
    smallest common shingles, at least ``_SCREENING_MARGIN`` of its size, and the other set's prefix contains at
    least ``ratio`` times as many. A document that shares fewer with all other prefixes has no links and is pruned.
    """
    prefix_tokens = profiles.select(
        "doc.id", "doc.version", F.explode("prefix").alias("token")
    )
    token_counts = prefix_tokens.groupBy("token").agg(
        F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("id", "version"))
    )
    unique_counts = (
        token_counts.where("n = 1")
        .groupBy("id", "version")
        .agg(F.count("*").alias("n_own"))
    )
    n_shared = F.col("n_prefix") - F.coalesce("n_own", F.lit(0))
    return (
        members.join(
            unique_counts.select(F.struct("id", "version").alias("doc"), "n_own"),
            "doc",
            "left",
        )
        .where(
            (F.col("n_shingles") > 0)
            & (n_shared >= _multiply_ceil("n_shingles", ratio * _SCREENING_MARGIN))
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc", "doc_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("set_no", F.monotonically_increasing_id())
    )


def _shingle_candidates(
    texts: DataFrame, candidate_sets: DataFrame, shingle_words: int
) -> DataFrame:
    representatives = candidate_sets.select(
        F.col("first.doc").alias("doc"), "set_no", "copies"
    )
    candidate_texts = lookup(
        texts.drop("doc_id"), representatives.hint("merge"), "doc", "inner"
    ).dropDuplicates(["set_no"])
    tokens = text_udf(
        lambda texts: _to_list_array(_compute_shingle_sets(texts, shingle_words)),
        "array<bigint>",
    )("text")
    return candidate_texts.select(
        "set_no", "copies", tokens.alias("tokens")
    ).withColumn("size", F.size("tokens"))


def _order_by_rarity(
    shingled: DataFrame, ratio: Fraction, workspace: StepWorkspace
) -> DataFrame:
    """Sort each set's shared ``tokens`` rarest first, dropping sets that share too few to reach the threshold."""
    set_tokens = shingled.select("set_no", F.explode("tokens").alias("token"))
    token_counts = set_tokens.groupBy("token").count().where("count > 1")
    n_levels = 1 << 64 - _HASH_BITS
    rarity = (
        F.least(F.floor(F.log2("count")), F.lit(n_levels - 1)) - n_levels // 2
    ).cast("tinyint")
    ranked_token = F.shiftleft(F.col("rarity").cast("bigint"), _HASH_BITS).bitwiseOR(
        F.col("token")
    )
    return (
        set_tokens.join(
            workspace.keep(token_counts.select("token", rarity.alias("rarity"))),
            "token",
        )
        .groupBy("set_no")
        .agg(
            F.sort_array(F.collect_list(ranked_token)).alias("tokens"),
            F.count("*").alias("n_tokens"),
        )
        .join(shingled.drop("tokens"), "set_no")
        .where(F.col("n_tokens") >= _multiply_ceil("size", ratio))
        .withColumn("kind", F.array(F.xxhash64("tokens"), F.xxhash64("size", "tokens")))
    )


def _merge_equivalent_sets(sorted_sets: DataFrame) -> DataFrame:
    """Merge sets with the same size and shared tokens into one group (``kind``), as they link to the same sets."""
    common_cols = (F.first(name).alias(name) for name in ("size", "n_tokens", "tokens"))
    return sorted_sets.groupBy("kind").agg(
        F.min("set_no").alias("set_no"), F.sum("copies").alias("copies"), *common_cols
    )


def _assign_prefix_buckets(
    sorted_sets: DataFrame, ratio: Fraction, workspace: StepWorkspace
) -> DataFrame:
    """Return one row per set and bucket (``home``), with the set's prefix tokens in that bucket (``leads``).

    The first common token of two similar sets is in both prefixes. A token's ``host`` is the lowest-numbered
    set with that token in its prefix, and its bucket is the lowest ``host`` among that set's prefix tokens.
    """
    prefix_len = (F.col("n_tokens") - _multiply_ceil("size", ratio) + 1).cast("int")
    prefix_tokens = sorted_sets.select(
        "set_no", "n_tokens", F.explode(F.slice("tokens", 1, prefix_len)).alias("token")
    )
    token_to_host = (
        prefix_tokens.groupBy("token")
        .agg(F.min("set_no").alias("host"), F.count("*").alias("n"))
        .where("n > 1")
    )
    tokens_by_host = lookup(
        prefix_tokens, token_to_host.drop("n"), "token", "inner"
    ).groupBy("set_no", "n_tokens", "host")
    tokens_by_host = workspace.keep(
        tokens_by_host.agg(F.collect_list("token").alias("leads"))
    )
    host_to_bucket = (
        tokens_by_host.groupBy("set_no")
        .agg(F.min("host").alias("home"))
        .withColumnRenamed("set_no", "host")
    )
    tokens_by_bucket = lookup(tokens_by_host, host_to_bucket, "host", "inner").groupBy(
        "set_no", "n_tokens", "home"
    )
    return tokens_by_bucket.agg(F.flatten(F.collect_list("leads")).alias("leads"))


def _assign_tiles(
    sorted_sets: DataFrame, bucket_assignments: DataFrame, block_tokens: int
) -> DataFrame:
    """Hash-partition each bucket into blocks, and replicate each block to every tile (block pair) that includes it.

    A bucket gets enough blocks for each to fit in task memory and, given enough sets, to keep all tasks busy.
    """
    blocks_for_memory = F.ceil(
        F.sum(F.least(F.col("n_tokens") + _SET_OVERHEAD, F.lit(block_tokens)))
        / block_tokens
    )
    blocks_for_parallelism = F.least(
        F.floor(F.count("*") / _MIN_BLOCK_SETS),
        F.lit(2 * math.isqrt(get_shuffle_partitions(bucket_assignments))),
    )
    block_counts = bucket_assignments.groupBy("home").agg(
        F.greatest(blocks_for_memory, blocks_for_parallelism).alias("n_blocks")
    )
    return (
        lookup(bucket_assignments.drop("n_tokens"), block_counts, "home", "inner")
        .join(sorted_sets, "set_no")
        .withColumn("block", F.pmod(F.xxhash64("set_no"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            "home",
            "low",
            "high",
            "block",
            "set_no",
            "copies",
            "size",
            "tokens",
            "leads",
        )
    )


def _join_tiles(tiles: DataFrame, ratio: Fraction) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        return _link_sets_in_tile(tile, ratio)

    return tiles.groupBy("home", "low", "high").applyInArrow(
        join_tile, "set_no bigint, root bigint, n_links bigint"
    )


def _link_sets_in_tile(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Return each linked set in a tile with its linked document count and the lowest set id in its local component."""
    set_no, copies, block = (
        tile[name].to_numpy() for name in ("set_no", "copies", "block")
    )
    sizes = tile["size"].to_numpy().astype(np.int64)
    token_lists = tile["tokens"].combine_chunks()
    vocabulary, token_ids = np.unique(
        token_lists.flatten().to_numpy(), return_inverse=True
    )
    paths = np.split(token_ids, np.cumsum(token_lists.value_lengths().to_numpy())[:-1])
    is_prefix_token = np.zeros(len(vocabulary), bool)
    is_prefix_token[
        np.searchsorted(vocabulary, tile["leads"].combine_chunks().flatten().to_numpy())
    ] = True

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    build_rows = np.flatnonzero(block == low)
    probe_rows = np.flatnonzero(block == high)
    join_sides = [
        TokenSets([paths[row] for row in rows], sizes[rows])
        for rows in (build_rows, probe_rows)
    ]
    roots = set_no.copy()
    n_links = np.zeros_like(set_no)
    for build_idx, probe_indices in (
        find_similar_sets(*join_sides, is_prefix_token, ratio)
        if len(build_rows)
        else ()
    ):
        row, neighbours = build_rows[build_idx], probe_rows[probe_indices]
        if low == high:
            neighbours = neighbours[neighbours > row]
        n_links[row] += copies[neighbours].sum()
        n_links[neighbours] += copies[row]
        if (roots[neighbours] != roots[row]).any():
            roots_to_merge = np.append(roots[neighbours], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_links = n_links > 0
    return pa.table(
        {
            "set_no": set_no[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }
    )


def _aggregate_group_links(
    groups: DataFrame, links: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return each linked group with its component ``root`` and counts of similar documents outside and within it."""
    roots = connected_components(links.select("set_no", "root")).withColumnRenamed(
        "node", "set_no"
    )
    members_are_similar = F.col("n_tokens") >= _multiply_ceil(
        "2 * size - n_tokens", ratio
    )
    return (
        groups.join(
            links.groupBy("set_no").agg(F.sum("n_links").alias("in_others")),
            "set_no",
            "left",
        )
        .join(roots, "set_no", "left")
        .withColumns(
            {
                "root": F.coalesce("root", "set_no"),
                "in_own": F.when(members_are_similar, F.col("copies")),
            }
        )
        .where("in_others IS NOT NULL OR in_own IS NOT NULL")
        .select("kind", "root", "in_others", "in_own")
    )


def _assign_components(
    candidate_sets: DataFrame, set_to_group: DataFrame, linked_groups: DataFrame
) -> DataFrame:
    set_components = (
        candidate_sets.join(
            lookup(set_to_group, linked_groups, "kind", "inner"), "set_no", "left"
        )
        .withColumn("root", F.coalesce("root", "set_no"))
        .withColumn(
            "n_links",
            F.coalesce("in_others", F.lit(0)) + F.coalesce("in_own", "copies") - 1,
        )
    )
    representatives = set_components.groupBy("root").agg(F.min("first").alias("first"))
    return lookup(set_components.drop("first"), representatives, "root").select(
        "digest", "first", "n_links"
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(texts, ASCII_LOWER)
    grams = gram_hashes(words.hashes, width)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        is_short = stop - start < width
        hashes = (
            gram_hashes(words.hashes[start:stop], stop - start)
            if is_short
            else grams[start : stop - width + 1]
        )
        hashes = np.sort(hashes >> 64 - _HASH_BITS).view(np.int64)
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
