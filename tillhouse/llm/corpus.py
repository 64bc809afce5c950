"""Corpus table schemas and conventions shared by all operators.

A document is identified by its ``doc_id`` and ``text``. Rows that match on both are the same document and get
the same result. Rows that share only the id are different documents. Where order matters, documents are
sorted by id ascending with nulls last, using a hash of the text as the tiebreaker.

Operators that add columns overwrite input columns of the same name and leave all others unchanged.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.operators.joins import lookup

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
_MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words_of(text: ColumnOrName, word_pattern: str = WORD) -> Column:
    """Tokenize text into words, preserving order. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(word_pattern), 0)


def document_key(*extra_cols: str) -> Column:
    """Build the key that identifies and orders documents: a struct of non-null ``id`` and ``version`` fields."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(doc_id, "text", *extra_cols).alias("version"),
    )


def generate_temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    struct_col = generate_temp_column_name()
    packed = df.withColumn(struct_col, struct)
    return packed.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in packed.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def enrich_from_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Join ``df`` to a lookup table and add the fields of ``derive(value)`` as columns.

    ``lookup_df`` must be unique on its first column. ``value`` is a struct of its remaining columns for the
    row's ``join_key``, or null if there is no match. The lookup table grows with the corpus, so it is never
    broadcast. A skewed key can be split across tasks.
    """
    key_col = generate_temp_column_name()
    value_col = generate_temp_column_name()
    lookup_key, *other_cols = lookup_df.columns
    packed = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*other_cols).alias(value_col)
    )
    joined = lookup(df.withColumn(key_col, join_key), packed.hint("merge"), key_col)
    return expand_struct(joined, derive(F.col(value_col))).drop(key_col, value_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
