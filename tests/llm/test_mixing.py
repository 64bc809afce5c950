import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    table,
    text,
    with_conflicting_columns,
    words_in,
)
from tests.support import assert_same_rows
from tillhouse.llm.mixing import (
    allocate_capped_shares,
    materialize_mixture,
    plan_mixture,
    build_source_schedule,
)
from tillhouse.llm.queries import source_mix, assign_source_weights


def test_redistributes_excess_from_capped_sources():
    assert allocate_capped_shares(Fraction(100), [5, 2, 1, 0], [12, 50, 300, 9]) == [
        12,
        50,
        38,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), [1, 1], [0, 30]) == [0, 30]


@pytest.mark.parametrize("blocks", [[500, 0, 200, 1, 99], [1], [3, 5], [0]])
def test_schedule_ranks_are_sequential_and_every_prefix_is_proportional(spark, blocks):
    seen = Counter()
    for n_slots, (_, source, rank) in enumerate(
        sorted(build_source_schedule(spark, blocks).collect()), start=1
    ):
        assert rank == seen[source]
        seen[source] += 1
        assert all(
            abs(seen[i] - n_slots * count / sum(blocks)) < 5
            for i, count in enumerate(blocks)
        )
    assert [seen[source] for source in range(len(blocks))] == blocks


def test_schedule_scales_to_trillions_of_words_with_proportional_prefix(spark):
    schedule_df = (
        build_source_schedule(spark, [3 * 10**10, 10**10])
        .where("slot < 400")
        .limit(400)
    )
    assert Counter(source for _, source, _ in schedule_df.collect()) == {0: 300, 1: 100}


def test_pieces_fill_fixed_size_blocks_and_reconstruct_documents(spark):
    rng = random.Random(1)
    sources = ["big"] * 70 + ["small"] * 2 + [None] * 8 + ["unweighted"] * 5
    rows = [
        (n, f" {text(n, rng.randrange(1, 90))}\n\tend ", "en", source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "no id", None, "small"),
        (100, None, None, "small"),
        (101, " ", None, "big"),
        rows[70],
    ]
    docs = with_conflicting_columns(
        table(
            spark, "documents", [*rows, *edge_cases, (102, text(0, 3000), None, "big")]
        ),
        "slot",
    )
    weights = {"big": 1, "small": 5, None: 0.1, "absent": 9}
    mixture = plan_mixture(docs, weights, block_words=50)
    allocations = mixture.documents.collect()
    pieces = materialize_mixture(docs, mixture).collect()
    assert len(allocations) == len(rows) + 4 and preserves_conflicting_columns(pieces)

    targets = {row.source: row.target for row in allocations}
    assert (
        sum(targets.values()) == pytest.approx(sum(row.size for row in allocations))
        and targets["unweighted"] == 0
    )
    for source, target in targets.items():
        source_rows = [row for row in allocations if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target) and source_rows[
            0
        ].source_size == sum(row.size for row in source_rows)
    assert all(
        row.taken == 3 * row.size for row in allocations if row.source == "small"
    )

    words_per_slot = Counter()
    originals = dict(docs.select("doc_id", "text").collect())
    for piece in sorted(pieces, key=lambda piece: (piece.slot, piece.position)):
        assert (
            piece.position == words_per_slot[piece.slot]
            and len(words_in(piece.text)) == piece.n_words
        )
        words_per_slot[piece.slot] += piece.n_words
    assert (
        sum(n_words != 50 for n_words in words_per_slot.values()) <= 3
        and max(words_per_slot.values()) == 50
    )
    for row in allocations:
        doc_pieces = sorted(
            (piece.slot, piece.position, piece.text)
            for piece in pieces
            if piece.doc_id == row.doc_id
        )
        assert ((originals[row.doc_id] or "") * 3).startswith(
            "".join(piece for *_, piece in doc_pieces)
        )
        assert sum(len(words_in(piece)) for *_, piece in doc_pieces) == row.taken

    repartitioned_mixture = plan_mixture(docs.repartition(5), weights, block_words=50)
    assert_same_rows(
        repartitioned_mixture.pieces.drop("doc"), mixture.pieces.drop("doc")
    )


def test_input_without_words_produces_empty_mixture(spark):
    for texts in ([], [None, ""]):
        docs = documents(spark, texts)
        mixture = plan_mixture(docs, assign_source_weights(docs))
        assert_same_rows(
            mixture.documents.drop("doc_id", "source"), [(0, 0, 0.0, 0)] * len(texts)
        )
        assert materialize_mixture(docs, mixture).count() == 0


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        "documents",
        [(1, "", "", source) for source in ("b", None, "a", "Z", "é", "a")],
    )
    assert list(assign_source_weights(docs).items()) == [
        ("Z", 5),
        ("a", 2),
        ("b", 1),
        ("é", 5),
        (None, 2),
    ]


def test_sample_data_mixture_meets_source_targets(spark, sample_dir):
    mix_pdf = source_mix(spark, sample_dir).toPandas()
    sources_pdf = mix_pdf.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert len(mix_pdf) == 200 and (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    assert (sources_pdf.taken - sources_pdf.target).abs().max() <= 0.5
    assert sources_pdf.target.sum() == pytest.approx(mix_pdf["size"].sum())
