import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_words,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import (
    drop_repeated_chunks,
    line_chunks,
    remove_repeated_chunks,
)
from tillhouse.llm.queries import deduplicated_lines


def collect_chunks(spark, texts: list[str]) -> list[list[tuple[str, ...]]]:
    rows = (
        documents(spark, texts)
        .select(F.split("text", "\n"), line_chunks(F.col("text")))
        .collect()
    )
    return [
        [tuple(lines[start : start + count]) for start, count, _ in chunks]
        for lines, chunks in rows
    ]


def generate_overlapping_texts() -> list[str]:
    rng = random.Random(1)
    passages = [generate_words(seed, 12) for seed in range(5)]
    return [
        "\n".join(
            generate_words(f"own {n}", n % 4) + sum(rng.choices(passages, k=2), [])
        )
        for n in range(30)
    ]


def collect_cleaned_texts(spark, texts: list[str]) -> list[str]:
    return [
        row.text
        for row in remove_repeated_chunks(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def brute_force_duplicate_lines(texts: list[str], keep_first: bool) -> list[set[int]]:
    """Return the line indices to remove from each text by enumerating every run of two or more lines."""
    occurrences_by_run = defaultdict(list)
    removed = [set() for _ in texts]
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        for start in range(len(lines)):
            for stop in range(start + 2, len(lines) + 1):
                occurrences_by_run[tuple(lines[start:stop])].append(
                    (doc_id, range(start, stop))
                )
    for occurrences in occurrences_by_run.values():
        for doc_id, line_indices in (
            occurrences[1:] if keep_first or len(occurrences) == 1 else occurrences
        ):
            removed[doc_id].update(line_indices)
    return removed


def test_chunks_cover_text_and_are_shift_invariant(spark):
    passage = generate_words(1, 200)
    texts = [
        "\n".join(generate_words(f"lead {shift}", shift) + passage)
        for shift in range(4)
    ] + ["same\n" * 30 + "same"]
    chunked = collect_chunks(spark, texts)
    assert ["\n".join(sum(chunks, ())) for chunks in chunked] == texts
    assert all(2 <= len(chunk) <= 9 for chunks in chunked for chunk in chunks)
    assert all(
        chunks[-len(chunked[0]) + 1 :] == chunked[0][1:] for chunks in chunked[:4]
    )


@pytest.mark.parametrize(
    "collide", [(), ("line_chunks",), ("line_chunks", "line_pairs")]
)
@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_only_exact_duplicates_despite_hash_collisions(
    spark, monkeypatch, keep_first, collide
):
    texts = generate_overlapping_texts() + [
        "\n".join(generate_words(f"few words {n}", n % 9 + 2, 8)) for n in range(20)
    ]
    expected = []
    for chunks, removed in zip(
        collect_chunks(spark, texts),
        brute_force_duplicate_lines(texts, keep_first),
        strict=True,
    ):
        retained_lines = [
            line for i, line in enumerate(sum(chunks, ())) if i not in removed
        ]
        chunk_boundaries = set(accumulate(map(len, chunks)))
        n_removed_chunks = sum(
            i in chunk_boundaries or i - 1 not in removed for i in removed
        )
        expected.append(("\n".join(retained_lines), n_removed_chunks, len(removed)))

    def with_constant_hash(chunk_fn):
        return lambda *args: F.transform(
            chunk_fn(*args), lambda chunk: chunk.withField("hash", F.lit(7))
        )

    for name in collide:
        monkeypatch.setattr(
            line_dedup, name, with_constant_hash(getattr(line_dedup, name))
        )
    cleaned_df = remove_repeated_chunks(documents(spark, texts), keep_first).orderBy(
        "doc_id"
    )
    assert (
        cleaned_df.select("text", "n_removed_chunks", "n_removed_lines").collect()
        == expected
    )
    assert sum(n_removed_lines for *_, n_removed_lines in expected) > 400


def test_removes_entire_duplicate_run_regardless_of_length_or_context(spark):
    runs = ["\n".join(generate_words(length, length)) for length in range(2, 14)]
    originals = [f"above {n}\n{run}\nbelow {n}" for n, run in enumerate(runs)]
    overlapping = [f"before {n}\n{run}\nafter {n}" for n, run in enumerate(runs)]
    assert collect_cleaned_texts(spark, originals + overlapping) == originals + [
        f"before {n}\nafter {n}" for n in range(len(runs))
    ]


def test_blank_lines_affect_matching_only_inside_a_run(spark):
    cases = {
        "a\nb": "a\nb",
        "a\nb\n \nc": "c",
        "\n\na\nb\n": "",
        "\n\nd\na\nb": "\n\nd",
        "\n\nd": "\n\nd",
        "a\n\nb": "a\n\nb",
        "a\r\nb\r\ne": "a\r\nb\r\ne",
        "a\r\nb": "",
    }
    assert collect_cleaned_texts(spark, list(cases)) == list(cases.values())
    deduplicated_df = drop_repeated_chunks(documents(spark, list(cases))).orderBy(
        "doc_id"
    )
    assert [row.text for row in deduplicated_df.collect()] == list(
        filter(None, cases.values())
    )


def test_handles_edge_case_rows(spark):
    spaced = "one\r\n\n  \ntwo\n"
    long_text = "\n".join(generate_words(1, 60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "alone"),
        (4, "alone"),
        (5, "\n\n\n"),
        (6, "\n\n\n"),
        (7, spaced),
        (7, spaced),
    ]
    rows += [(7, "other\ntext"), (8, long_text)]
    docs = with_conflicting_columns(
        table(spark, "documents", [(None, spaced), (9, long_text), *rows]),
        "n_removed_lines",
    )
    cleaned = remove_repeated_chunks(docs).collect()
    assert Counter(row[:2] for row in cleaned) == Counter([*rows, (None, ""), (9, "")])
    assert sum(
        row.n_removed_lines for row in cleaned
    ) == 60_002 and preserves_conflicting_columns(cleaned)
    deduplicated_df = drop_repeated_chunks(docs)
    assert deduplicated_df.columns == docs.columns and Counter(
        row[:2] for row in deduplicated_df.collect()
    ) == Counter(rows)


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0


def test_deduplicates_sample_data_without_python_udfs(spark, sample_dir):
    cleaned_df = deduplicated_lines(spark, sample_dir)
    rows = cleaned_df.collect()
    assert (
        len(rows) == 200
        and 0 < sum(row.n_removed_lines > 0 for row in rows) < 100
        and not uses_python_udf(cleaned_df)
    )
