"""Helpers for column references and expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column from either a Column or a column name, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name that comes from source data and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(as_column(condition), F.lit(False))


def hash_prefixed_key(*key_columns: str) -> list[ColumnOrName]:
    """Prefix the key columns with their hash, for grouping or partitioning that requires a sort.

    Spark sorts on an 8-byte prefix, which IDs like SO00000017 all share. Hashing makes the prefixes differ.
    """
    return [F.hash(*key_columns), *key_columns]
