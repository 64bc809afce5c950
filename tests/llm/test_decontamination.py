import random

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_words,
    table,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows
from tillhouse.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.llm.simhash import HammingIndex


def max_window_overlap(item_words: list[str], doc_words: list[str]) -> float:
    """Return the maximum fraction of an item's shingles matched in any sliding window of the item's length."""
    item_shingles = {tuple(item_words[i : i + 5]) for i in range(len(item_words) - 4)}
    hits = [tuple(doc_words[i : i + 5]) in item_shingles for i in range(len(doc_words))]
    return max(
        sum(hits[i : i + len(item_shingles)]) for i in range(len(doc_words))
    ) / len(item_shingles)


@pytest.mark.parametrize("radius", [0, 3, 8, 15, 19])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 60, np.uint64)
    classes = np.arange(60) % 2
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % (radius + 3)])
        for n in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(
        (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (classes == 1)
    )
    assert np.array_equal(
        HammingIndex.of(fingerprints, classes, radius).near(queries, 1), expected
    )


@pytest.mark.parametrize("block_items", [8192, 25])
def test_edited_item_detection_matches_brute_force(spark, block_items):
    rng = random.Random(1)
    items = [generate_words(f"item {n}", 10 + 3 * n) for n in range(40)]
    corpus = []
    for n in range(400):
        edited_item = list(items[n % 40])
        for _ in range(rng.randrange(5)):
            edited_item[rng.randrange(len(edited_item))] = "edit"
        corpus.append(
            generate_words(n, n % 30) + edited_item + generate_words(-n, n % 7)
        )
    benchmark = table(
        spark, "benchmark", [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    docs = documents(spark, [", ".join(words).upper() for words in corpus])
    rows = find_contamination(
        docs, benchmark, SearchConfig(block_items=block_items)
    ).collect()

    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in rows
        for match in row.matches
    }
    overlaps = {
        (n, n % 40): max_window_overlap(items[n % 40], words)
        for n, words in enumerate(corpus)
    }
    expected = {pair for pair, overlap in overlaps.items() if overlap >= 0.8}
    assert len(expected) > 200 and actual == pytest.approx(
        {pair: overlaps[pair] for pair in expected}
    )


def test_shared_template_alone_is_not_contamination(spark):
    template = text("template", 45)
    benchmark = table(
        spark, "benchmark", [(n, f"{template} {text(n, 8)}") for n in range(50)]
    )
    result_df = find_contamination(
        documents(spark, [template, f"a b {template} {text(7, 8)} c"]), benchmark
    )
    assert_same_rows(
        result_df.select("doc_id", "matches"), [(0, []), (1, [(1.0, 7, 2, 53)])]
    )


def test_handles_edge_case_rows(spark):
    item, other_item = text(1, 20), text(2, 20)
    benchmark = table(
        spark,
        "benchmark",
        [
            (1, item),
            (1, item),
            (None, other_item),
            (3, None),
            (4, ""),
            (5, "too short"),
        ],
    )
    split_item_rows = [
        (4, " ".join(item.split()[:10])),
        (5, " ".join(item.split()[10:])),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        *split_item_rows,
        (6, "shares its id"),
    ]
    contaminated_rows = [
        (6, item),
        (6, item),
        (None, other_item),
        (7, f"{text(3, 200_000)} {item}"),
        (8, f"{other_item} " * 3000 + item),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", clean_rows + contaminated_rows), "matches"
    )
    rows = find_contamination(docs, benchmark).collect()
    assert_same_rows([row[:2] for row in rows if row.contaminated], contaminated_rows)
    assert sorted(len(row.matches) for row in rows) == [0] * 6 + [1] * 4 + [
        2
    ] and preserves_conflicting_columns(rows)
    assert_same_rows(drop_contaminated(docs, benchmark), docs.limit(len(clean_rows)))


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, "benchmark", [(1, text(1, 9))])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [text(1, 9)]), table(spark, "benchmark", [])
        ).count()
        == 1
    )


def test_flags_exact_matches_in_sample_with_few_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = [item["text"] for item in read_rows(data_dir, "benchmark")]
    exact_match_ids = {
        doc["doc_id"]
        for doc in read_rows(data_dir, "documents")
        if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= 2
    )
