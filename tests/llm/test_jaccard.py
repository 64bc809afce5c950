import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_words,
    run_sql_on_documents,
    table,
    text,
    with_conflicting_columns,
    words_in,
)
from tests.support import assert_same_rows
from tillhouse.llm import queries, queries_sql, trie
from tillhouse.llm.jaccard import drop_near_duplicates, cluster_by_similarity


def brute_force_similarity_clusters(
    texts: list[str], threshold: Fraction, width: int
) -> list[tuple]:
    sequences = [words_in(content.encode().lower().decode()) for content in texts]
    shingles = [
        {tuple(seq[i : i + width]) for i in range(max(len(seq) - width + 1, 1))} - {()}
        for seq in sequences
    ]
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingles[i] and len(shingles[i] & shingles[j]) >= threshold * len(
            shingles[i] | shingles[j]
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(itertools.count(), map(len, shingles), components, degrees))


def test_sets_with_common_prefix_share_trie_branch():
    paths = [np.array(path) for path in ([1, 2, 5], [1, 2], [1, 2, 3, 4])]
    root = trie.build_trie(trie.TokenSets(paths, np.array([9, 2, 4])))
    assert (list(root.edge), root.ending, root.most_left, root.smallest) == (
        [1, 2],
        [1],
        2,
        2,
    )
    assert sorted((list(child.edge), child.ending) for child in root.children) == [
        ([3, 4], [2]),
        ([5], [0]),
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_trie_search_finds_similar_pairs_with_eligible_first_shared_token(
    monkeypatch, threshold
):
    monkeypatch.setattr(trie, "_MAX_CELLS", 500)
    rng = np.random.default_rng(1)
    paths = [np.flatnonzero(np.append(rng.random(8) < 0.7, True)) for _ in range(150)]
    sets = trie.TokenSets(
        paths, np.array([len(path) + rng.integers(2) for path in paths])
    )
    eligible = np.arange(9) != 1
    expected = [
        (i, j)
        for i, j in itertools.product(range(150), repeat=2)
        for shared in [set(paths[i]) & set(paths[j])]
        if eligible[min(shared)]
        and len(shared) >= threshold * int(sets.sizes[i] + sets.sizes[j] - len(shared))
    ]
    matches = trie.find_similar_sets(sets, sets, eligible, threshold)
    assert (
        sorted(
            (set_id, match_id)
            for set_id, match_ids in matches
            for match_id in match_ids
        )
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "width", "block_tokens"), [(0.8, 5, 1 << 20), (0.55, 2, 4000)]
)
def test_degrees_and_components_match_brute_force(
    spark, threshold, width, block_tokens
):
    rng = random.Random(width)
    chain = [generate_words("chain", 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster = [
        apply_random_edits(rng, generate_words("crowd", 80), rng.randrange(4))
        for _ in range(260)
    ]
    prefixed = [generate_words("quote", 30) + generate_words(n, n) for n in range(40)]
    # Documents from one template that match directly, connect only through the bare template, or don't match at all.
    templated = [
        generate_words("form", 100) + generate_words(f"entry {n}", (0, 3, 22)[n % 3])
        for n in range(30)
    ]
    templated += [
        generate_words("other form", 100) + generate_words(f"other entry {n}", 22)
        for n in range(5)
    ]
    repetitive = [
        generate_words(f"babble {n}", n % 12, vocabulary=2) for n in range(80)
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words)
        for words in chain + cluster + prefixed + templated + repetitive
    ]
    texts += ["É a b c d", "é A B C D", "é a b c d"]
    rng.shuffle(texts)
    clusters_df = cluster_by_similarity(
        documents(spark, texts), threshold, width, block_tokens
    )
    assert_same_rows(
        clusters_df,
        brute_force_similarity_clusters(texts, Fraction(str(threshold)), width),
    )


def test_handles_edge_case_rows(spark):
    long_text = text(1, 200_000)
    base_text = text(2, 8)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "twice"),
        (4, "twice"),
        (None, "twice"),
        (None, "no id"),
        (4, "other"),
    ]
    rows += [
        (6, long_text),
        (5, f"{long_text} more"),
        (7, base_text),
        (8, f"{base_text} nine"),
        (9, f"{base_text} ten eleven"),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows), "component_id")
    expected = [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 1),
        (None, 1, 4, 1),
        (None, 1, None, 0),
    ]
    expected += [
        (4, 1, 4, 0),
        (6, 199_996, 5, 1),
        (5, 199_997, 5, 1),
        (7, 4, 7, 1),
        (8, 5, 7, 1),
        (9, 6, 9, 0),
    ]
    assert_same_rows(cluster_by_similarity(docs), expected)
    deduplicated = drop_near_duplicates(docs).collect()
    assert_same_rows(
        [row[:1] for row in deduplicated],
        [(doc_id,) for doc_id in (1, 2, 3, 4, 4, None, 5, 7, 9)],
    )
    assert preserves_conflicting_columns(deduplicated) and len(deduplicated[0]) == len(
        docs.columns
    )


def test_handles_empty_input(spark):
    assert cluster_by_similarity(documents(spark, [])).count() == 0


def test_sample_data_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql_on_documents(queries_sql.NEAR_DUPLICATE_CLASSES, data_dir)
    assert_same_rows(queries.near_duplicate_classes(spark, data_dir), expected)
