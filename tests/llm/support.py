"""Helpers for building small test corpora. All text, hostnames and toxic examples in this directory are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import ARROW_TYPES
from tillhouse.llm.corpus import SCHEMAS, WORD

# Column names that the operators use internally.
INTERNAL_NAMES = (
    "doc",
    "id",
    "version",
    "key",
    "hash",
    "chunks",
    "size",
    "first",
    "previous",
    "node",
    "a.b",
)


def make_corpus_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Omitted trailing columns default to null."""
    columns = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        (column, ARROW_TYPES[data_type]) for column, data_type in columns
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(name, rows), SCHEMAS[name])


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "documents", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*INTERNAL_NAMES, *output_columns))
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_NAMES)


def generate_words(seed: object, n_words: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def text(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions or duplications."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(3)}"], [], [words[index]] * 2]
        )
    return words


def words_in(content: str | None) -> list[str]:
    return re.findall(WORD, content or "")


def run_sql_on_documents(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).fetchall()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
