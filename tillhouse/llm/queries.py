"""Queries that run each operator on a directory of corpus tables with production settings."""

from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import SPACE, null_to_empty, read_corpus_table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard import cluster_by_similarity
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.mixing import Source, plan_mixture
from tillhouse.llm.page_diff import extract_main_text
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.toxicity import ToxicityModel, grade_toxicity, train_toxicity_model
from tillhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    {"action": ALLOW, "host": "org", "path": "/"},
    {"action": BLOCK, "host": "example.org", "path": "/es/"},
    {"action": BLOCK, "host": "example.org", "path": "/en/1"},
    {"action": ALLOW, "host": "com", "path": "/fr/"},
    {"action": BLOCK, "host": "com", "path": "/de/"},
)


def assign_source_weights(docs: DataFrame) -> dict[Source, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name with nulls last."""
    names = [name for (name,) in docs.select("source").distinct().collect()]
    return dict(
        zip(sorted(names, key=lambda name: (name is None, name)), cycle(SOURCE_WEIGHTS))
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, using ``toxic`` as the grade column."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels, grade="toxic")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a fifth of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is flagged as toxic."""
    graded = grade_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        build_toxicity_model(spark, data_dir),
    )
    return graded.select("doc_id", "toxic", "severity", "grade", "toxic_probability")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mixture, capped at three epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixture = plan_mixture(docs, assign_source_weights(docs))
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen chunks of lines removed."""
    cleaned = remove_repeated_chunks(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_chunks", "n_removed_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, either directly or through a URL alias."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "blocked_via"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at Jaccard similarity >= 0.8 on 5-word shingles."""
    return cluster_by_similarity(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the best-matching item for each."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("matches", 0)
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        F.size("matches").alias("n_items"),
        best_match["item_id"].alias("item_id"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words and return each document's removed word count and remaining-text hash."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    # Match only whitespace that isn't already a single space.
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), rf"{SPACE}(?:{SPACE}+|(?<! ))", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
