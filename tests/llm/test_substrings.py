import itertools
import random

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
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.substrings import remove_repeated_passages


def brute_force_substring_dedup(texts: list[str], length: int) -> list[tuple]:
    seen, results = set(), []
    for words in map(words_in, texts):
        removed = [False] * len(words)
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            if window in seen:
                removed[start : start + length] = [True] * length
            seen.add(window)
        runs = (
            list(run)
            for is_removed, run in itertools.groupby(
                range(len(words)), removed.__getitem__
            )
            if is_removed
        )
        retained_words = [
            word
            for word, is_removed in zip(words, removed, strict=True)
            if not is_removed
        ]
        results.append(
            (
                retained_words,
                len(words),
                sum(removed),
                [(run[0], run[-1] + 1) for run in runs],
            )
        )
    return results


@pytest.mark.parametrize(("length", "anchor"), [(20, 8), (9, 2), (3, 8)])
def test_substring_dedup_matches_brute_force(spark, length, anchor):
    rng = random.Random(length)
    passage = generate_words("passage", 70)
    corpus = [
        generate_words(n, n % 9)
        + apply_random_edits(rng, passage[rng.randrange(30) :], rng.randrange(4))
        for n in range(120)
    ]
    corpus += [generate_words(f"babble {n}", 3 * n, vocabulary=2) for n in range(60)]
    corpus += [
        ["la"] * length,
        ["la"] * 50,
        ["é", "B"] * 30,
        generate_words("own", 25) * 3,
    ]
    rng.shuffle(corpus)
    texts = [
        "".join(word + rng.choice([" "] * 9 + ["\n", " \t "]) for word in words)
        for words in corpus
    ]
    rows = (
        remove_repeated_passages(documents(spark, texts), length, anchor)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (words_in(row.text), row.n_words, row.n_removed, row.repeats) for row in rows
    ]
    assert actual == brute_force_substring_dedup(texts, length)


def test_handles_edge_case_rows(spark):
    passage, long_text = text(1, 20), text(2, 150_000)
    unchanged = [
        (1, None),
        (2, ""),
        (3, " short\n"),
        (4, " short\n"),
        (5, passage),
        (5, passage),
        (7, long_text),
    ]
    unchanged += [(6, text(3, 40))]
    changed = [(6, f" a\tb {passage}\nc\n"), (None, passage), (8, f"{long_text} end")]
    docs = with_conflicting_columns(
        table(spark, "documents", changed + unchanged), "n_words"
    )
    actual = remove_repeated_passages(docs).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [*unchanged, (6, " a\tb c\n"), (None, ""), (8, "end")],
    )
    assert sum(
        row.n_removed for row in actual
    ) == 150_040 and preserves_conflicting_columns(actual)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_sample_data_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql_on_documents(queries_sql.DEDUPLICATED_PASSAGES, data_dir)
    assert_same_rows(queries.deduplicated_passages(spark, data_dir), expected)
