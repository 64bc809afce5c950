"""Registry of the warehouse's data quality tests."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.models import marts
from tillhouse.models.catalog import Models
from tillhouse.quality.expectations import (
    find_orphan_rows,
    find_negative_values,
    find_null_values,
    find_duplicate_keys,
    find_unexpected_values,
    find_out_of_range_values,
)
from tillhouse.settings import ORDER_STATUSES
from tillhouse.sources.schemas import ORDERS


def negative_revenue_days(daily_mart: DataFrame) -> DataFrame:
    """Return days with negative gross revenue, where credits exceed sales."""
    return find_negative_values(daily_mart, "gross_revenue_dollars").select(
        "order_date", "gross_revenue_dollars"
    )


class KeyTest(NamedTuple):
    """A ``unique`` or ``not_null`` test on a dimension column. The uniqueness test ignores nulls."""

    table_name: str
    column_name: str
    test_name: str

    @property
    def name(self) -> str:
        return f"{self.test_name}_{self.table_name}_{self.column_name}"

    def rows(self, models: Models) -> DataFrame:
        """Return the rows under test."""
        return (
            marts.products(models["stg_products"])
            if self.table_name == "mart_products"
            else models[self.table_name]
        )

    def failures(self, models: Models) -> DataFrame:
        if self.test_name == "unique":
            return find_duplicate_keys(
                self.rows(models).dropna(subset=self.column_name), self.column_name
            )
        return find_null_values(self.rows(models), self.column_name)


_DIMENSION_KEYS = {
    "stg_customers": "customer_id",
    "mart_customers": "customer_id",
    "stg_products": "product_id",
    "mart_products": "product_id",
}
KEY_TESTS = (
    *(
        KeyTest(table, key, rule)
        for table, key in _DIMENSION_KEYS.items()
        for rule in ("unique", "not_null")
    ),
    KeyTest("mart_customers", "customer_unique_id", "not_null"),
    # Staging deduplicates all null-key rows into one, so only the raw tables give the true count.
    KeyTest("raw_customers", "customer_id", "not_null"),
    KeyTest("raw_products", "product_id", "not_null"),
)
ORDER_TESTS: dict[str, Callable[[Models], DataFrame]] = {
    "unique_raw_order_line": lambda m: find_duplicate_keys(
        m["raw_orders"], *ORDERS.key
    ),
    "unique_order_line": lambda m: find_duplicate_keys(m["stg_orders"], *ORDERS.key),
    "unique_order_id": lambda m: find_duplicate_keys(
        m["stg_orders"].dropna(subset="order_id"), "order_id"
    ),
    "not_null_order_id": lambda m: find_null_values(m["stg_orders"], "order_id"),
    "not_null_order_item_id": lambda m: find_null_values(
        m["stg_orders"], "order_item_id"
    ),
    "not_null_customer_id": lambda m: find_null_values(m["stg_orders"], "customer_id"),
    "not_null_product_id": lambda m: find_null_values(m["stg_orders"], "product_id"),
    "relationships_customer": lambda m: find_orphan_rows(
        m["stg_orders"], m["stg_customers"], "customer_id"
    ),
    "relationships_product": lambda m: find_orphan_rows(
        m["stg_orders"], m["stg_products"], "product_id"
    ),
    "accepted_status": lambda m: find_unexpected_values(
        m["stg_orders"], "order_status", ORDER_STATUSES
    ),
    "line_revenue_non_negative": lambda m: find_negative_values(
        m["stg_orders"], "price_cents"
    ),
    "revenue_non_negative": lambda m: negative_revenue_days(m["mart_revenue_daily"]),
    "churn_rate_bounds": lambda m: find_out_of_range_values(
        m["mart_customer_churn_monthly"], "churn_rate", 0, 1
    ),
}
DATA_TESTS = ORDER_TESTS | {test.name: test.failures for test in KEY_TESTS}
