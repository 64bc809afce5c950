"""Handle orphan order lines, which have no matching customer or product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_with_missing_flag, union_all

UNKNOWN = "unknown"


def flag_orphans(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the customer's state, the product's category, ``customer_missing`` and ``product_missing``."""
    states = customers.select("customer_id", "customer_state")
    categories = products.select("product_id", "product_category_name")
    flagged_lines = lookup_with_missing_flag(
        lines, states, "customer_id", "customer_missing"
    )
    return lookup_with_missing_flag(
        flagged_lines, categories, "product_id", "product_missing"
    )


def is_orphan() -> Column:
    """Return whether a flagged line is missing its customer or product."""
    return F.col("customer_missing") | F.col("product_missing")


def map_orphans_to_unknown(flagged_lines: DataFrame) -> DataFrame:
    """Map missing customers and products to the dimension's default 'unknown' row, keeping every line."""
    missing_flags = {
        "customer_id": "customer_missing",
        "customer_state": "customer_missing",
        "product_id": "product_missing",
        "product_category_name": "product_missing",
    }
    return flagged_lines.withColumns(
        {
            column: F.when(F.col(flag), UNKNOWN).otherwise(F.col(column))
            for column, flag in missing_flags.items()
        }
    )


def with_unknown_row(dimension: DataFrame, key: str) -> DataFrame:
    """Append a default row with 'unknown' in every string column, unless the dimension already has that key."""
    default_columns = [
        F.lit(UNKNOWN).alias(name)
        for name, data_type in dimension.dtypes
        if data_type == "string"
    ]
    unknown_count_df = dimension.where(F.col(key) == UNKNOWN).agg(
        F.count("*").alias("taken")
    )
    return union_all(
        [
            dimension,
            unknown_count_df.where(F.col("taken") == 0).select(*default_columns),
        ]
    )
