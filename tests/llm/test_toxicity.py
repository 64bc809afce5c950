import random

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_words,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from tillhouse.llm.toxicity import drop_toxic, grade_toxicity, train_toxicity_model

# Synthetic insults keyed by toxicity grade. Grade 3 is intentionally omitted.
TOXIC_WORDS_BY_GRADE = {
    0: [],
    1: ["grumbler", "Sourpuss"],
    2: ["mudbrain!", "fogwit"],
    4: ["blightspawn", "rotmonger"],
}


def generate_comment(seed: int, grade: int) -> str:
    return " ".join(
        generate_words(seed, 30, 200)
        + random.Random(seed).sample(TOXIC_WORDS_BY_GRADE[grade], min(grade, 1))
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = list(enumerate(list(TOXIC_WORDS_BY_GRADE) * 60))
    edge_cases = [(None, 4), (0, None), (3, 0), (9999, 4)]
    docs = table(
        spark,
        "documents",
        [(doc_id, generate_comment(doc_id, grade)) for doc_id, grade in grades],
    )
    return train_toxicity_model(
        docs, spark.createDataFrame(grades + edge_cases, "doc_id long, grade int")
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-0.5, 0.5, 2.0])
    dense = (rng.random((20_000, 3)) < 0.4) * 1.0
    grades = (
        rng.random((len(dense), 1))
        < exceedance_probabilities(dense @ weights, thresholds)
    ).sum(axis=1)
    fitted = fit_ordinal(
        SparseRows(*np.nonzero(dense), dense[dense > 0], dense.shape), grades, lasso=1.0
    )
    assert fitted[0] == pytest.approx(weights, abs=0.1) and fitted[1] == pytest.approx(
        thresholds, abs=0.1
    )


def test_predicts_grade_and_severity_for_unseen_texts(spark, model):
    grades = list(TOXIC_WORDS_BY_GRADE) * 10
    graded_df = grade_toxicity(
        documents(
            spark, [generate_comment(1000 + n, grade) for n, grade in enumerate(grades)]
        ),
        model,
    )
    rows = graded_df.collect()
    assert list(model.grades) == list(TOXIC_WORDS_BY_GRADE) and all(
        np.diff(model.thresholds) > 0
    )
    assert [(row.grade, row.toxic) for row in rows] == [
        (grade, grade > 0) for grade in grades
    ]
    assert [row.severity for row in rows] == pytest.approx(grades, abs=0.3)


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(generate_words(1, 150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "FOGWIT"),
        (None, "FOGWIT"),
        (4, f"{long_text} rotmonger"),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows), "grade")
    graded = grade_toxicity(docs, model).collect()
    assert [row.toxic for row in graded] == [False] * 3 + [
        True
    ] * 3 and preserves_conflicting_columns(graded)
    assert [(row.severity, row.grade) for row in graded[:3]] == [(0, 0)] * 3
    assert drop_toxic(docs, model).collect() == docs.take(3)


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(0, 1, 0)], 0), ([(0, 1, 2)], 2)]
)
def test_predicts_constant_when_trained_on_fewer_than_two_grades(spark, labels, grade):
    docs = documents(spark, ["some words"])
    model = train_toxicity_model(docs, table(spark, "labels", labels), "toxic")
    assert grade_toxicity(docs, model).select("severity", "grade").first() == (
        grade,
        grade,
    )
    assert grade_toxicity(documents(spark, []), model).count() == 0


def test_predicts_held_out_labels(spark, data_root):
    docs, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels_df.where("doc_id % 5 != 0"), "toxic")
    held_out_df = docs.join(
        labels_df.where("doc_id % 5 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    graded_pdf = grade_toxicity(held_out_df, model).select("toxic", "truth").toPandas()
    assert (
        graded_pdf.toxic[graded_pdf.truth].mean() > 0.9
        and graded_pdf.toxic[~graded_pdf.truth].mean() < 0.01
    )
