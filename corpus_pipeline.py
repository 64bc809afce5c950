"""Build a training data mixture from a directory of corpus tables: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage consumes the output of the previous stage. All stages except the last preserve the input
columns. Rows with nulls are processed like any other document, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.line_dedup import drop_repeated_chunks
from tillhouse.llm.mixing import materialize_mixture, plan_mixture
from tillhouse.llm.queries import assign_source_weights, build_toxicity_model
from tillhouse.llm.steps import StepWorkspace
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the labels in ``sf_dir``.

    Documents with no words are kept.
    """
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents that become empty.

    Documents whose text was already null or empty are kept. ``n_chars`` is recomputed.
    """
    return _recompute_n_chars(drop_repeated_chunks(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and one copy of each duplicate row.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the source-weighted mixture as document segments with their ``slot`` and ``position``.

    Documents with no words produce no segments.
    """
    return _recompute_n_chars(
        materialize_mixture(docs, plan_mixture(docs, assign_source_weights(docs)))
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, mixing_stage) = STAGES
    with StepWorkspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialize(mixing_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new Parquet folder for the mix, in training order"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).orderBy("slot", "position").write.parquet(
        arguments.output
    )
