"""Slowly changing dimension (SCD) history for customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.staging import CUSTOMER_STAGING
from tillhouse.operators.timeline import build_version_history

TRACKED_COLUMNS = (
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)


def customer_observations(raw_customers: DataFrame) -> DataFrame:
    """Return one cleaned record per customer and ingestion timestamp."""
    return CUSTOMER_STAGING.states(
        raw_customers.where(F.isnotnull("customer_id")), per=("ingested_at",)
    )


def customer_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new version whenever a tracked attribute's cleaned value changes."""
    versions = build_version_history(
        observations, "customer_id", "ingested_at", TRACKED_COLUMNS
    )
    return versions.withColumn("is_current", F.isnull("valid_to"))
