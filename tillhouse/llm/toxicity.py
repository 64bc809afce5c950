"""Grade text toxicity using ordinal regression on bag-of-words features.

Terms are words, ignoring case and punctuation, plus their first few bytes as stems, so the model generalizes
across word forms. Features are ``log(1 + count)`` for each term and for the total word count. They are not
normalized by length, so abusive content is not diluted in a long, otherwise clean text.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import expand_struct
from tillhouse.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from tillhouse.llm.steps import StepWorkspace
from tillhouse.llm.words import (
    TokenizedTexts,
    to_list_array,
    split_normalized_words,
    to_struct_array,
    text_udf,
)

STEM_BYTES = 5
# Number of hash bits that identify a term. The remaining bits hold the row index during sorting.
_TERM_BITS = 43


class ToxicityModel(NamedTuple):
    """Ordinal model with a weight per hashed term, a final length weight, and thresholds between adjacent grades."""

    vocabulary: pd.Index
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    max_examples: int = 50_000,
    vocabulary_size: int = 2_000,
    l1_penalty: float = 0.1,
) -> ToxicityModel:
    """Train a model on documents with an integer ``grade`` in ``labels``: 0 is clean, higher is more toxic.

    Training uses at most ``max_examples`` labels, sampled by a hash of ``doc_id``. Spark ranks all their terms by
    association with higher grades, and only the counts of the top ``vocabulary_size`` are collected to the driver.

    Labels with a null id or grade are ignored. Examples are deduplicated by id, keeping the highest grade.
    With fewer than two distinct grades, the model always predicts the only grade, or 0 if there is none.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(grade).cast("int").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with StepWorkspace(docs.sparkSession) as workspace:
        examples = workspace.keep(
            labelled_docs.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
        )
        grade_counts = dict(examples.groupBy("grade").count().collect())
        grades = np.array(sorted(grade_counts) or [0], np.int32)
        if len(grades) < 2:
            return ToxicityModel(
                pd.Index([], dtype=np.int64), np.zeros(1), np.zeros(0), grades
            )
        vocabulary = _select_vocabulary(examples, grade_counts, vocabulary_size)
        features, targets = _collect_features(examples, vocabulary)
    weights, thresholds = fit_ordinal(
        features, np.searchsorted(grades, targets), l1_penalty
    )
    is_nonzero = weights[:-1] != 0
    return ToxicityModel(
        vocabulary[is_nonzero], weights[np.append(is_nonzero, True)], thresholds, grades
    )


def grade_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score the full ``text`` of each row and add the prediction columns.

    ``severity`` is the expected grade, ``grade`` is the most probable grade (the lowest on ties), and
    ``toxic_probability`` is the probability of a grade above 0. ``toxic`` is true when that probability is at
    least ``threshold``. Texts that are null or have no words get the model's lowest grade with probability 1.
    """
    return expand_struct(docs, _toxicity_prediction(model)).withColumn(
        "toxic", F.col("toxic_probability") >= threshold
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that ``grade_toxicity`` would flag as toxic, leaving the other rows unchanged."""
    return docs.where(_toxicity_prediction(model)["toxic_probability"] < threshold)


def _toxicity_prediction(model: ToxicityModel) -> Column:
    return text_udf(
        partial(_grade_texts, model=model),
        "severity double, grade int, toxic_probability double",
    )("text")


def _select_vocabulary(
    examples: DataFrame, grade_counts: dict[int, int], max_terms: int
) -> pd.Index:
    """Select the terms most associated with higher grades, ranked by their maximum z-score over grade cutoffs."""

    def compute_z_score(min_grade: int) -> Column:
        base_rate = sum(
            n for grade, n in grade_counts.items() if grade >= min_grade
        ) / sum(grade_counts.values())
        expected = F.count("*") * base_rate
        return (F.count_if(F.col("grade") >= min_grade) - expected) / F.sqrt(
            expected * (1 - base_rate)
        )

    terms = examples.select(
        "grade",
        F.explode(text_udf(_distinct_terms, "array<bigint>")("text")).alias("term"),
    )
    max_z_score = F.array_max(F.array(*map(compute_z_score, sorted(grade_counts)[1:])))
    term_scores = (
        terms.groupBy("term")
        .agg(max_z_score.alias("excess"), F.count("*").alias("n"))
        .where("excess > 0 AND n > 1")
    )
    return pd.Index(
        term_scores.orderBy(F.desc("excess"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _collect_features(
    examples: DataFrame, vocabulary: pd.Index
) -> tuple[SparseRows, np.ndarray]:
    def vectorize(texts: pa.Array) -> pa.Array:
        features = _extract_features(split_normalized_words(texts), vocabulary)
        return to_list_array(
            to_struct_array(column=features.columns, value=features.values),
            features.rows,
            len(texts),
        )

    features_col = text_udf(vectorize, "array<struct<column: bigint, value: double>>")(
        "text"
    )
    table = (
        examples.select("doc_id", "grade", features_col.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    shape = (len(table), len(vocabulary) + 1)
    return (
        SparseRows(vectors.value_parent_indices().to_numpy(), columns, values, shape),
        table["grade"].to_numpy(),
    )


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem."""
    rows, (stemmed, stems) = words.rows(), words.stems(STEM_BYTES)
    return np.append(rows, rows[stemmed]), (
        np.append(words.hashes, stems) >> 64 - _TERM_BITS
    ).view(np.int64)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    rows, terms = _hash_terms(split_normalized_words(texts))
    pairs, _ = np.unique(rows << _TERM_BITS | terms, return_counts=True)
    return to_list_array(
        pa.array(pairs & (1 << _TERM_BITS) - 1), pairs >> _TERM_BITS, len(texts)
    )


def _extract_features(words: TokenizedTexts, vocabulary: pd.Index) -> SparseRows:
    lengths = np.diff(words.bounds)
    n_features = len(vocabulary) + 1
    rows, terms = _hash_terms(words)
    columns = vocabulary.get_indexer(terms)
    in_vocabulary = columns >= 0
    term_indices, counts = np.unique(
        rows[in_vocabulary] * n_features + columns[in_vocabulary], return_counts=True
    )
    length_indices = np.arange(len(lengths)) * n_features + n_features - 1
    rows, columns = np.divmod(np.append(term_indices, length_indices), n_features)
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        rows[order],
        columns[order],
        np.log1p(np.append(counts, lengths))[order],
        (len(lengths), n_features),
    )


def _grade_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    words = split_normalized_words(texts)
    scores = _extract_features(words, model.vocabulary).times(model.weights)
    exceedance = exceedance_probabilities(
        np.where(np.diff(words.bounds) > 0, scores, -np.inf), model.thresholds
    )
    probabilities = np.diff(1 - exceedance, prepend=0, append=1)
    return to_struct_array(
        severity=(probabilities * model.grades).sum(axis=1),
        grade=model.grades[probabilities.argmax(axis=1)],
        toxic_probability=probabilities[:, model.grades > 0].sum(axis=1).clip(0, 1),
    )
