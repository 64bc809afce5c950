import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import words_in
from tests.support import assert_same_rows, get_final_plan
from tillhouse.llm.alignment import longest_common_subsequence
from tillhouse.llm.neighbours import with_previous
from tillhouse.llm.steps import StepWorkspace
from tillhouse.llm.words import (
    ASCII_LOWER,
    split_normalized_words,
    slice_by_bytes,
    split_words,
)
from tillhouse.session import map_concurrently

TEXTS = st.lists(
    st.none() | st.text("aAé\0 \t\n\x0b\x1f\xa0" + "b" * 30, max_size=90),
    min_size=1,
    max_size=6,
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_split_words_tokenizes_and_hashes_without_collisions(texts):
    words = split_words(pa.array(texts, pa.string()))
    tokens = [
        words.data[start:end].decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert [
        tokens[start:stop] for start, stop in itertools.pairwise(words.bounds)
    ] == list(map(words_in, texts))
    assert (
        len(set(zip(tokens, words.hashes, strict=True)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (69 - i) for i in range(70)]
    assert len(set(split_words(pa.array([" ".join(variants)])).hashes)) == 70


def test_normalization_modes_merge_only_expected_variants():
    texts = pa.array(["Straße É", "straße É", "STRASSE, “é”"])
    verbatim = split_words(texts)
    lowercased = split_words(texts, ASCII_LOWER)
    normalized = split_normalized_words(texts)
    assert [len(set(words.hashes)) for words in (verbatim, lowercased, normalized)] == [
        5,
        4,
        2,
    ]


def test_slices_cover_all_texts_and_exceed_limit_by_at_most_one_text():
    texts = pa.array(["x" * length for length in (3, 0, 50, 4, 4, 4, 0, 9)] + [None])
    batches = list(slice_by_bytes(texts, limit=10))
    assert [
        text for batch in batches for text in texts[batch].to_pylist()
    ] == texts.to_pylist()
    assert all(
        sum(len(text or "") for text in texts[batch].to_pylist()[1:]) <= 10
        for batch in batches
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_longest_common_subsequence_is_valid_and_optimal(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in itertools.product(range(len(left)), range(len(right))):
        lengths[i + 1, j + 1] = max(
            lengths[i, j + 1], lengths[i + 1, j], lengths[i, j] + (left[i] == right[j])
        )
    positions = longest_common_subsequence(np.array(left), np.array(right))
    remaining = iter(right)
    assert len(positions) == lengths[-1, -1] and positions == sorted(set(positions))
    assert all(left[position] in remaining for position in positions)


def test_with_previous_adds_previous_row_in_one_distributed_shuffle(spark):
    keys = sorted(random.Random(1).sample(range(-(10**15), 10**15), 900))
    keys_df = spark.createDataFrame(pa.table({"key": keys}))
    lagged_df = with_previous(
        keys_df, "key", ["negated"], lambda df: df.withColumn("negated", -F.col("key"))
    )
    lagged_df = lagged_df.select("key", "previous.negated")
    assert_same_rows(
        lagged_df, zip(keys, [None, *(-key for key in keys)], strict=False)
    )
    plan = get_final_plan(lagged_df)
    assert (
        plan.count("Exchange") == 1
        and "SinglePartition" not in plan
        and "from_json" not in plan
    )


def test_step_workspace_cleans_up_shuffle_files_and_restores_config(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*")
        }

    conf_before = spark.conf.getAll
    files_before = list_shuffle_files()
    with StepWorkspace(spark) as workspace:
        dfs = map_concurrently(
            spark,
            lambda size: workspace.keep(spark.range(size).repartition(3)),
            [10, 20],
        )
        assert [df.rdd.count() for df in dfs] == [10, 20]
    assert spark.conf.getAll == conf_before and list_shuffle_files() <= files_before
