"""Star schema with enforced key and not-null constraints.

Validation adds ``broken_constraint`` to each candidate row: null if the row can be published, otherwise
the first constraint it violates. Rejecting a customer cascades to their orders and order lines.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_to_decimal_dollars
from tillhouse.models.lines import MILESTONE_COLUMNS
from tillhouse.operators.joins import lookup_with_missing_flag, union_all
from tillhouse.quality.expectations import (
    find_orphan_rows,
    find_null_values,
    find_duplicate_keys,
)
from tillhouse.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS

# Amounts are published as decimal(10,2).
AMOUNT_PRECISION = 10


@dataclass(frozen=True)
class StarTable:
    """Definition of a published star schema table.

    ``references`` maps foreign keys to parent tables. ``amounts`` maps dollar columns to source columns in cents.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    amounts: Mapping[str, str] = field(default_factory=dict)

    @property
    def not_null(self) -> list[str]:
        """The non-nullable columns: the primary key, required columns and foreign keys."""
        return list(dict.fromkeys([*self.key, *self.required, *self.references]))

    def judge(
        self, candidates: DataFrame, published: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Validate rows and add ``broken_constraint``, checking foreign keys against the published parent tables."""
        checks: dict[str, Column] = {
            f"not_null({column})": F.isnull(column) for column in self.not_null
        }
        df = candidates
        for column, parent in self.references.items():
            df = lookup_with_missing_flag(
                df, published[parent].select(column), column, f"no_{parent}"
            )
            checks[f"foreign_key({column})"] = F.col(f"no_{parent}")
        for column, cents in self.amounts.items():
            max_cents = 10**AMOUNT_PRECISION - 1
            checks[f"range({column})"] = ~F.col(cents).between(-max_cents, max_cents)
        first_violation = F.coalesce(
            *(F.when(is_violated, rule) for rule, is_violated in checks.items())
        )
        return df.select(
            *self.columns,
            *self.amounts.values(),
            first_violation.alias("broken_constraint"),
        )

    def accepted(self, validated_df: DataFrame) -> DataFrame:
        """Return the rows that passed validation, projected to the table's declared columns."""
        amounts = [
            cents_to_decimal_dollars(cents, AMOUNT_PRECISION).alias(name)
            for name, cents in self.amounts.items()
        ]
        return validated_df.where(F.isnull("broken_constraint")).select(
            *self.columns, *amounts
        )

    def violations(self, published: Mapping[str, DataFrame]) -> DataFrame:
        """Return the ``constraint`` name for each violation in the published table. The result should be empty."""
        df = published[self.name]
        checks = {
            "primary_key": find_duplicate_keys(df, *self.key),
            **{
                f"not_null({column})": find_null_values(df, column)
                for column in self.not_null
            },
            **{
                f"foreign_key({fk})": find_orphan_rows(df, published[parent], fk)
                for fk, parent in self.references.items()
            },
        }
        return union_all(
            failures.select(F.lit(f"{self.name}.{rule}").alias("constraint"))
            for rule, failures in checks.items()
        )


CUSTOMER_TABLE = StarTable(
    "customers",
    tuple(CUSTOMERS.columns),
    CUSTOMERS.key,
    required=("customer_unique_id",),
)
PRODUCT_TABLE = StarTable("products", tuple(PRODUCTS.columns), PRODUCTS.key)
ORDER_TABLE = StarTable(
    "orders",
    (
        "order_id",
        "customer_id",
        "order_status",
        *MILESTONE_COLUMNS,
        "line_count",
        "order_total",
        "freight_total",
    ),
    key=("order_id",),
    references={"customer_id": "customers"},
)
LINE_TABLE = StarTable(
    "order_lines",
    ("order_id", "order_item_id", "product_id", "seller_id"),
    key=ORDERS.key,
    references={"order_id": "orders", "product_id": "products"},
    amounts={"price": "price_cents", "freight_value": "freight_value_cents"},
)
STAR_TABLES = (CUSTOMER_TABLE, PRODUCT_TABLE, ORDER_TABLE, LINE_TABLE)
