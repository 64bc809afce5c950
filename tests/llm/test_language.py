import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tillhouse.llm.queries import document_languages

SYLLABLES = {
    "aa": "ka ki ku ta ti na",
    "bb": "bre sto schu ong elm örf",
    "cc": "ка ки ку та ти на",
}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (seed, generate_text(lang, 60, seed), lang)
        for seed in range(1, 6)
        for lang in SYLLABLES
    ]
    invalid_examples = [(7, None, "aa"), (8, "123", "dd"), (9, "unlabelled", None)]
    return train_language_model(table(spark, "documents", examples + invalid_examples))


def test_viterbi_decode_finds_optimal_label_sequence():
    rng = np.random.default_rng(1)
    lengths = [4, 0, 7, 1, 7, 2]
    penalty = 1.2
    row_ids = np.repeat(np.arange(len(lengths)), lengths)

    def score_path(scores: np.ndarray, labels: tuple[int, ...]) -> float:
        return scores[range(len(labels)), labels].sum() - penalty * np.count_nonzero(
            np.diff(labels)
        )

    for scores in rng.normal(size=(5, len(row_ids), 3)):
        labels = viterbi_decode(scores, row_ids, penalty)
        for row_id in set(row_ids):
            row_scores = scores[row_ids == row_id]
            best = max(
                score_path(row_scores, path)
                for path in itertools.product(range(3), repeat=len(row_scores))
            )
            assert score_path(
                row_scores, tuple(labels[row_ids == row_id])
            ) == pytest.approx(best)


def test_creates_span_for_foreign_sentence_but_not_loanword(spark, model):
    parts = [
        generate_text("aa", 30).upper(),
        generate_text("bb", 9),
        generate_text("cc", 1),
    ]
    texts = [
        "😀 " + ". ".join(parts),
        f"{generate_text('aa', 10)} sto {generate_text('aa', 10)}",
    ]
    mixed, loanword = identify_languages(documents(spark, texts), model).collect()
    assert [
        (span.lang, mixed.text[span.start : span.end]) for span in mixed.spans
    ] == list(zip(SYLLABLES, parts))
    assert mixed.lang_pred == "aa" and 0.5 < mixed.score < 0.8
    assert [span.lang for span in loanword.spans] == [
        "aa"
    ] and loanword.score == pytest.approx(1)


def test_falls_back_to_unicode_script_for_unseen_letters(spark, model):
    cyrillic, greek = identify_languages(
        documents(spark, ["жщ", "λόγος"]), model
    ).collect()
    assert (cyrillic.lang_pred, cyrillic.score) == ("cc", 1)
    assert (greek.lang_pred, greek.score) == ("aa", pytest.approx(1 / 3))


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(SYLLABLES)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \u0301 ?!"),
        (None, "kaki"),
        (None, "kaki"),
        (4, generate_text("bb", 120_000)),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", [*rows, (5, "кики")]), "score"
    )
    actual = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
        "cc",
    ]
    assert [(row.score, row.spans) for row in actual[:3]] == [
        (0, [])
    ] * 3 and preserves_conflicting_columns(actual)


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["kaki"]), empty_model).first().lang_pred
        == "und"
    )


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            table(spark, "documents", [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    n_held_out, n_correct = (
        predictions_df.where("held_out")
        .agg(F.count("*"), F.count_if(F.expr("lang = lang_pred")))
        .first()
    )
    assert 150 < n_held_out < 250 and n_correct >= 0.98 * n_held_out
