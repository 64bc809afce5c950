"""Mix sources according to target weights, as a sequence of blocks with a fixed word count.

Each slot in the sequence has a van der Corput point, which the cumulative weights map to a source. These
points cover the unit interval evenly at any sequence length, so every contiguous range of slots matches the
target proportions to within a few blocks. Each source's documents are shuffled, concatenated and split into
blocks, and its n-th block is assigned to its n-th slot.
"""

import json
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import count_below, let
from tillhouse.llm.corpus import (
    SPACE,
    WORD,
    document_key,
    generate_temp_column_name,
    expand_struct,
    words_of,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.json_text import compute_once
from tillhouse.sources.scratch import materialize

type Source = str | None

# Shuffle each epoch into 2 ** _GROUP_BITS groups, so no task computes a running total over an entire source.
_GROUP_BITS = 12


class Mixture(NamedTuple):
    """A sampling plan that contains metadata only, without document text.

    ``documents`` has one row per document: its ``size`` in words, the ``source_size`` and ``target`` of its
    source, and the number of words ``taken`` from it. ``pieces`` has one row per document span within a
    block: ``n_words`` words starting at ``first_word`` are placed at ``position`` in block ``slot``, during
    the given ``epoch`` of their source. All indices are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mixture(
    docs: DataFrame,
    weights: Mapping[Source, float],
    size_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``size_ratio`` times the corpus word count, allocated to sources by ``weights``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed among the others.
    Targets are rounded to the nearest word, so a source's last block may be short and end mid-document.
    Slot numbers increase but have a few gaps near the end. The plan depends only on the rows and ``seed``.
    Only one total per weight is collected to the driver.

    Null is treated as a regular source. Unweighted sources and texts that are null or have no words are not
    sampled. Duplicate rows within a source count once. An empty input produces an empty plan.
    """
    if block_words < 1 or min(size_ratio, max_epochs, *weights.values()) < 0:
        raise ValueError(
            "Blocks need at least one word, and weights, share and repeats can't be negative"
        )
    spark = docs.sparkSession
    size = F.size(words_of("text")).cast("bigint").alias("size")
    sources = list(weights)
    source_ids = _create_source_table(
        spark, source=pa.array(sources, pa.string())
    ).select(_source_key(), "source_no")
    doc_sizes = docs.select(
        document_key("source").alias("doc"), "doc_id", "source", size
    ).distinct()
    doc_sizes = materialize(
        lookup(doc_sizes.select("*", _source_key()), source_ids, "source_key")
    )

    totals = dict(doc_sizes.groupBy("source_no").sum("size").collect())
    capacities = [max_epochs * totals.get(index, 0) for index in range(len(sources))]
    targets = allocate_capped_shares(
        Fraction(size_ratio) * sum(totals.values()), list(weights.values()), capacities
    )
    quotas = [round(target) for target in targets]
    source_plan = _create_source_table(
        spark,
        target=pa.array(map(float, targets), pa.float64()),
        quota=pa.array(quotas, pa.int64()),
        epochs=pa.array(
            (
                quota and -(-quota // totals[index])
                for index, quota in enumerate(quotas)
            ),
            pa.int32(),
        ),
    )
    planned_docs = lookup(doc_sizes, source_plan, "source_no")

    slots = build_source_schedule(spark, [-(-quota // block_words) for quota in quotas])
    pieces = _split_into_blocks(
        _assign_word_offsets(planned_docs, seed), block_words
    ).join(slots, ["source_no", "rank"])
    pieces = pieces.select(
        "doc", "doc_id", "source", "slot", "position", "epoch", "first_word", "n_words"
    )
    return Mixture(_summarize_document_usage(planned_docs, pieces), pieces)


def materialize_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row of ``docs`` per piece in ``mixture``, with ``text`` replaced by that piece's text.

    Sort by ``slot`` and ``position`` to get the training sequence. Whitespace is preserved.
    """
    join_key = generate_temp_column_name()
    pieces_col = generate_temp_column_name()
    piece_col = generate_temp_column_name()
    doc_pieces = mixture.pieces.groupBy(F.col("doc").alias(join_key)).agg(
        F.collect_list(
            F.struct("slot", "position", "epoch", "first_word", "n_words")
        ).alias(pieces_col)
    )

    def extract_pieces(words: Column) -> Column:
        def slice_text(piece: Column) -> Column:
            return F.array_join(
                F.slice(
                    words, (piece.first_word + 1).cast("int"), piece.n_words.cast("int")
                ),
                "",
            )

        return F.transform(
            pieces_col, lambda piece: piece.withField("text", slice_text(piece))
        )

    joined = (
        docs.withColumn(join_key, document_key("source"))
        .dropDuplicates([join_key])
        .join(doc_pieces, join_key)
    )
    exploded = joined.withColumn(
        piece_col,
        F.explode(
            let(words_of("text", rf"(?:\A{SPACE}+)?{WORD}{SPACE}*"), extract_pieces)
        ),
    )
    return expand_struct(exploded, F.col(piece_col)).drop(
        join_key, pieces_col, piece_col
    )


def allocate_capped_shares(
    total: Fraction, weights: list[float], capacities: list[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess until every share is within its capacity."""
    shares = [Fraction(0)] * len(weights)
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: capacities[index] / nonzero_weights[index]
    ):
        shares[index] = min(
            Fraction(capacities[index]),
            total * nonzero_weights[index] / remaining_weight,
        )
        total -= shares[index]
        remaining_weight -= nonzero_weights[index]
    return shares


def build_source_schedule(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Assign exactly ``block_counts[i]`` slots to source ``i``, each with its ``rank`` within that source.

    A slot's point is its bit-reversed index. The preceding slots form one run per set bit, and each run's
    points are evenly spaced. The rank is therefore a short sum, which avoids sorting each source's slots.
    """
    total = sum(block_counts)
    n_bits = max(total - 1, 1).bit_length()
    bounds = _long_array(
        [
            (offset << n_bits) // max(total, 1)
            for offset in accumulate(block_counts, initial=0)
        ]
    )
    point = F.col("point")
    source_no = F.col("source_no")

    def get_slot_bit(bit: int) -> Column:
        return F.shiftright("slot", bit).bitwiseAND(1)

    def count_source_slots_in_run(bit: int) -> Column:
        run_offset = point % (1 << n_bits - bit - 1) + 1
        low, high = (
            F.shiftright(F.col(bound) - run_offset, n_bits - bit)
            for bound in ("low", "high")
        )
        return high - low

    return (
        spark.range(1 << n_bits if total else 0)
        .toDF("slot")
        .withColumn(
            "point",
            sum(
                F.shiftleft(get_slot_bit(bit), n_bits - 1 - bit)
                for bit in range(n_bits)
            ),
        )
        .withColumn(
            "source_no", count_below(bounds, len(block_counts) + 1, point + 1) - 1
        )
        .withColumns({"low": bounds[source_no], "high": bounds[source_no + 1]})
        .transform(
            compute_once,
            rank=sum(
                get_slot_bit(bit) * count_source_slots_in_run(bit)
                for bit in range(n_bits)
            ),
        )
        .where(F.col("rank") < _long_array(block_counts)[source_no])
        .select("slot", "source_no", "rank")
    )


def _long_array(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _create_source_table(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    """Create a DataFrame with one row per source weight, indexed by ``source_no``."""
    table = pa.table(columns)
    return spark.createDataFrame(
        table.append_column("source_no", pa.array(range(len(table)), pa.int32()))
    )


def _source_key() -> Column:
    """Return a null-safe join key for the source."""
    return F.struct("source").alias("source_key")


def _assign_word_offsets(planned_docs: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and epoch, with its word offset in the shuffled source as ``start``."""
    group_cols = ["source_no", "epoch", "group_no"]
    doc_epochs = (
        planned_docs.where("size > 0 AND quota > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc"))
        .withColumn("group_no", F.shiftright("draw", 64 - _GROUP_BITS))
    )

    def word_offset(partition_cols: list[str], *order_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(partition_cols).orderBy(*order_cols)
        ) - F.col("size")

    groups = doc_epochs.groupBy(group_cols).agg(F.sum("size").alias("size"))
    groups = groups.select(
        *group_cols,
        word_offset(["source_no"], "epoch", "group_no").alias("group_start"),
    )
    return doc_epochs.join(groups, group_cols).withColumn(
        "start", F.col("group_start") + word_offset(group_cols, "draw", "doc")
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    ranks = F.expr(f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})")
    block_start = F.col("rank") * block_words
    start = F.greatest("start", block_start)
    stop = F.least("stop", block_start + block_words)
    return (
        doc_offsets.where("start < quota")
        .withColumn("stop", F.least(F.col("start") + F.col("size"), "quota"))
        .withColumn("rank", F.explode(ranks))
        .withColumns(
            {
                "position": start - block_start,
                "first_word": start - F.col("start"),
                "n_words": stop - start,
            }
        )
    )


def _summarize_document_usage(planned_docs: DataFrame, pieces: DataFrame) -> DataFrame:
    source_sizes = planned_docs.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sampled_counts = pieces.groupBy("doc").agg(F.sum("n_words").alias("taken"))
    return (
        lookup(
            planned_docs.join(sampled_counts, "doc", "left"), source_sizes, "source_key"
        )
        .select("doc_id", "source", "size", "source_size", "target", "taken")
        .fillna(0, ["target", "taken"])
    )
