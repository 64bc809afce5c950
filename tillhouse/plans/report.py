"""Report job: a short, read-only overview of a built warehouse."""

from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.analytics import reports
from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.functions.dates import to_calendar_date
from tillhouse.functions.money import cents_to_dollars, sum_or_zero, dollars_to_cents
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import top_k
from tillhouse.plans.build import MART_SCHEMA
from tillhouse.plans.load import raw_tables
from tillhouse.quality.feeds import row_counts
from tillhouse.sources.warehouse import TableNotFoundError, Snapshot

# Section name -> (heading, quantity unit, amount format).
SECTIONS = {
    "raw_counts": ("Raw tables", "rows", ""),
    "raw_total": ("All raw tables", "rows", ""),
    "mart_counts": ("Marts", "rows", ""),
    "first_days": ("First days of revenue", "orders", "${:,.2f}"),
    "first_days_total": ("Those days together", "", "${:,.2f}"),
    "top_customers": ("Top customers", "orders", "${:,.2f}"),
    "top_categories": ("Top categories", "lines", "${:,.2f}"),
    "recent_churn": ("Recent churn", "", "{:.1f}%"),
}


def build_report_lines(tables: Snapshot, schema: str = MART_SCHEMA) -> DataFrame:
    """Build the report as rows of ``section``, ``place``, ``label``, ``quantity`` and ``amount``."""
    marts = {
        name.removeprefix(f"{schema}."): tables.read(name)
        for name in tables.names(f"{schema}.mart_")
    }
    if not marts:
        raise TableNotFoundError(
            f"There are no marts in {tables.root / schema}; build them first"
        )

    def get_mart(name: str) -> DataFrame:
        return marts[name] if name in marts else tables.read(f"{schema}.{name}")

    raw_counts = _ordered_row_counts(raw_tables(tables)._asdict())
    first_days = reports.get_earliest_revenue_days(get_mart("mart_revenue_daily"), 5)
    customers = reports.get_top_customers(get_mart("mart_customers"), 5)
    categories = reports.get_top_categories(get_mart("mart_order_lines"), 3)
    churn = reports.get_recent_churn(get_mart("mart_customer_churn_monthly"), 3)

    first_rank = F.lit(1).alias("place")
    total_label = F.lit("total")
    null_col = F.lit(None)
    raw_total = raw_counts.agg(first_rank, F.sum("row_count").alias("rows"))
    first_days_total = first_days.agg(
        first_rank,
        sum_or_zero(dollars_to_cents("gross_revenue_dollars")).alias("cents"),
    )
    return union_all(
        [
            _build_section(
                "raw_counts", raw_counts, "table_name", "row_count", null_col
            ),
            _build_section("raw_total", raw_total, total_label, "rows", null_col),
            _build_section(
                "mart_counts",
                _ordered_row_counts(marts),
                "table_name",
                "row_count",
                null_col,
            ),
            _build_section(
                "first_days",
                first_days,
                "order_date",
                "total_orders",
                "gross_revenue_dollars",
            ),
            _build_section(
                "first_days_total",
                first_days_total,
                total_label,
                null_col,
                cents_to_dollars("cents"),
            ),
            _build_section(
                "top_customers",
                customers,
                "customer_id",
                "total_orders",
                "lifetime_total_dollars",
            ),
            _build_section(
                "top_categories",
                categories,
                "product_category_name",
                "total_order_lines",
                "total_revenue",
            ),
            _build_section(
                "recent_churn",
                churn,
                to_calendar_date("cohort_month"),
                null_col,
                F.col("churn_rate") * 100,
            ),
        ]
    )


def render_report(lines: DataFrame) -> str:
    """Collect the output of ``build_report_lines`` (a few dozen rows) and render it as text."""
    rows = sorted(
        lines.collect(), key=lambda row: (list(SECTIONS).index(row.section), row.place)
    )
    sections = groupby(rows, key=lambda row: row.section)
    return "\n\n".join(
        "\n".join([SECTIONS[name][0], *map(_render_line, section_rows)])
        for name, section_rows in sections
    )


def _render_line(row: Row) -> str:
    _, unit, amount_format = SECTIONS[row.section]
    quantity = "" if row.quantity is None else f"{row.quantity:,} {unit}"
    amount = (
        ""
        if row.amount is None
        else amount_format.format(row.amount).replace("$-", "-$")
    )
    return f"  {'(none)' if row.label is None else row.label:<30}{quantity:>18}{amount:>22}".rstrip()


def _ordered_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return top_k(row_counts(tables), len(tables), F.asc("table_name"))


def _build_section(
    name: str,
    df: DataFrame,
    label: ColumnOrName,
    quantity: ColumnOrName,
    amount: ColumnOrName,
) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        "place",
        as_column(label).cast("string").alias("label"),
        as_column(quantity).cast("bigint").alias("quantity"),
        as_column(amount).cast("double").alias("amount"),
    )
