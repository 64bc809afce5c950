import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_words,
    uses_python_udf,
    table,
    text,
    with_conflicting_columns,
)
from tests.support import get_final_plan
from tillhouse.llm.arrays import rolling_hashes
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.winnowing import (
    format_fingerprint,
    fingerprint_similarity,
    shared_grams,
    window_minima,
    winnow,
    with_fingerprints,
)


def test_rolling_hash_is_derived_from_previous_ngram_hash(spark):
    rng, modulus = random.Random(1), 2**64
    values = [rng.randrange(-(2**63), 2**63) for _ in range(30)]
    (hashes,) = spark.range(1).select(rolling_hashes(F.lit(values), 5)).first()
    expected = [
        ((gram_hash ^ values[i] << 4) << 1 ^ values[i + 5]) % modulus
        for i, gram_hash in enumerate(hashes[:-1])
    ]
    assert len(hashes) == 26 and expected == [
        gram_hash % modulus for gram_hash in hashes[1:]
    ]


@pytest.mark.parametrize("window", [1, 4, 7])
def test_selects_rightmost_minimum_in_each_window(spark, window):
    rng = random.Random(window)
    cases = [
        ([rng.randrange(-2, 3) << 40 for _ in range(length)],) for length in range(40)
    ]
    df = spark.createDataFrame(cases, "hashes array<bigint>").select(
        "hashes", window_minima(F.col("hashes"), window)
    )
    for hashes, minima in df.collect():
        windows = [
            range(len(hashes))[start : start + window]
            for start in range(max(len(hashes) - window + 1, 1))
        ]
        positions = {
            min(reversed(indices), key=hashes.__getitem__)
            for indices in windows
            if indices
        }
        assert minima == [
            (hashes[position], position) for position in sorted(positions)
        ]


def test_detects_every_shared_twelve_word_passage_at_correct_offset(spark):
    cases = []
    for n in range(200):
        passage = generate_words(n, 12)
        left = (
            generate_words(f"a{n}", n % 17) + passage + generate_words(f"b{n}", n % 5)
        )
        right = generate_words(f"c{n}", n % 7) + passage
        cases.append((" ".join(left), "\n".join(right).upper(), n % 17 - n % 7))
    pairs_df = spark.createDataFrame(cases, "own string, other string, shift int")
    pairs_df = pairs_df.withColumns({"own": winnow("own"), "other": winnow("other")})
    for shift, shared in pairs_df.select(
        "shift", shared_grams("own", "other")
    ).collect():
        assert shared and all(
            gram.position - gram.other_position == shift for gram in shared
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "two words"),
        (None, "two words"),
        (3, "la " * 20),
        (4, text(1, 100_000)),
    ]
    docs = with_fingerprints(
        with_conflicting_columns(table(spark, "documents", rows), "fingerprint")
    )
    derived_columns = {
        "self": fingerprint_similarity("fingerprint", "fingerprint"),
        "shown": format_fingerprint("fingerprint"),
    }
    actual = docs.withColumns(derived_columns).collect()
    null_text, blank, short, duplicate, repetitive, long = actual
    assert null_text.fingerprint == blank.fingerprint == [] and null_text.shown == ""
    assert short.shown == duplicate.shown == f"{short.fingerprint[0].hash % 2**64:X}@0"
    assert [gram.position for gram in repetitive.fingerprint] == list(range(7, 16))
    assert (
        len(long.fingerprint) == pytest.approx(100_000 * 2 / 9, rel=0.03)
        and long.fingerprint[-1].position > 99_980
    )
    assert all(row.self == 1 for row in actual) and preserves_conflicting_columns(
        actual
    )
    assert with_fingerprints(documents(spark, [])).count() == 0


def test_fingerprinting_avoids_python_udfs_and_shuffles(spark, sample_dir):
    docs = with_fingerprints(read_corpus_table(spark, sample_dir, "documents"))
    assert not uses_python_udf(docs) and "Exchange" not in get_final_plan(docs)
