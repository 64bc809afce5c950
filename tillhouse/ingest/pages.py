"""Parse and deduplicate paginated API responses, extract their records and check completeness.

Two envelope formats are supported: ``{<entity>: [...], total, skip, limit}`` and
``{data: [...], page, limit, total, total_pages, has_next}``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_true
from tillhouse.functions.json_numbers import wrap_numbers
from tillhouse.functions.json_values import boolean_or_null, integer_or_null
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.json_text import (
    JSON_FIELDS_TYPE,
    compute_once,
    with_json_fields,
)
from tillhouse.operators.latest import latest_per_key

BATCH_KEY = ("entity", "batch_id")
PAGE_KEY = (*BATCH_KEY, "page_no")
HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429


def parse_responses(pages: DataFrame, preserve_number_format: bool = True) -> DataFrame:
    """Replace each response body with its parsed ``envelope`` and ``records``.

    A response is successful (``is_good``) if its status is 200 and its body is a single JSON object. Use
    ``to_lossless_json`` to serialize a record again. See ``wrap_numbers`` for ``preserve_number_format``.
    """
    body = F.when(
        F.col("http_status") == HTTP_OK, wrap_numbers("body", preserve_number_format)
    )
    parsed = with_json_fields(
        compute_once(pages, _body=body), F.col("_body"), "envelope"
    ).drop("_body")
    arrays = [
        F.try_element_at("envelope", key).try_cast("array<variant>")
        for key in (F.col("entity"), F.lit("data"))
    ]
    return (
        compute_once(parsed, records=F.coalesce(*arrays))
        .withColumn("is_good", F.isnotnull("envelope"))
        .drop("body")
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep the latest successful response per page, or the latest response if none succeeded."""
    return latest_per_key(responses, PAGE_KEY, ["is_good", "response_id"])


def explode_records(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode responses into one row per ``record`` (a variant), with a 1-based ``record_no``.

    With ``keep_empty``, a response without records is kept as one row with a null ``record_no``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    records = responses.select(
        "*", explode("records").alias("record_no", "record")
    ).drop("envelope", "records")
    return records.withColumn("record_no", F.col("record_no") + 1)


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Return the records from each page's latest successful response."""
    return explode_records(
        deduplicate_responses(parse_responses(pages).where("is_good"))
    )


def record_fields() -> Column:
    """Return the top-level fields of ``record`` as a map, or null if it isn't an object."""
    return F.col("record").try_cast(JSON_FIELDS_TYPE)


def field_count(fields: Column) -> Column:
    """Return the number of entries in the ``fields`` map, or null if the map is null."""
    return F.array_size(F.map_keys(fields)).alias("field_count")


def extract_pagination_metadata(pages: DataFrame) -> DataFrame:
    """Return each page's record count (``records``) and its reported ``total``, ``page_size`` and ``has_next``."""
    envelope = F.col("envelope")
    total = integer_or_null(envelope["total"])
    limit = integer_or_null(envelope["limit"])
    pagination = parse_responses(pages).select(
        *PAGE_KEY,
        "response_id",
        "is_good",
        F.array_size("records").alias("records"),
        F.when(total >= 0, total).alias("total"),
        F.when(limit >= 1, limit).alias("page_size"),
        boolean_or_null(envelope["has_next"]).alias("has_next"),
    )
    return deduplicate_responses(pagination)


def completeness(pages: DataFrame) -> DataFrame:
    """Reconcile each batch's received pages and records against its pagination metadata."""
    page_no = F.when(F.col("is_good"), F.col("page_no"))
    expected_has_next = F.col("page_no").cast("decimal(10,0)") * F.col(
        "page_size"
    ) < F.col("total")
    batches = (
        extract_pagination_metadata(pages)
        .groupBy(*BATCH_KEY)
        .agg(
            F.max("total").alias("declared_total"),
            F.expr("(max(total) - least(max(total), 1)) div max(page_size) + 1").alias(
                "expected_pages"
            ),
            F.count(page_no).alias("pages_found"),
            sum_or_zero("records").alias("records_found"),
            F.count_if(F.col("has_next") != expected_has_next).alias("wrong_has_next"),
            ((F.min(page_no) == 1) & (F.max(page_no) == F.count(page_no))).alias(
                "gapless"
            ),
        )
    )
    is_complete = (
        F.col("gapless")
        & (F.col("pages_found") == F.col("expected_pages"))
        & (F.col("records_found") == F.col("declared_total"))
        & (F.col("wrong_has_next") == 0)
    )
    return batches.withColumn("is_complete", is_true(is_complete)).drop("gapless")


def request_health(pages: DataFrame) -> DataFrame:
    """Summarize request failures by type and retry outcomes, per entity and day.

    Each page is attributed to the date of its first attempt.
    """
    status = F.col("http_status")
    failure_conditions = {
        "timeouts": F.isnull(status),
        "rate_limited": status == HTTP_TOO_MANY_REQUESTS,
        "client_errors": status.between(400, 499) & (status != HTTP_TOO_MANY_REQUESTS),
        "server_errors": status >= 500,
        "broken_bodies": (status == HTTP_OK) & ~F.col("is_good"),
    }
    page_stats = (
        parse_responses(pages)
        .groupBy(*PAGE_KEY)
        .agg(
            F.min("fetched_at").cast("date").alias("fetch_date"),
            F.count("*").alias("attempts"),
            F.count_if("is_good").alias("good"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )
    return page_stats.groupBy("entity", "fetch_date").agg(
        F.count("*").alias("pages"),
        F.sum("attempts").alias("requests"),
        *(F.sum(name).alias(name) for name in failure_conditions),
        F.count_if(F.col("good").between(1, F.col("attempts") - 1)).alias(
            "recovered_pages"
        ),
        F.count_if(F.col("good") == 0).alias("lost_pages"),
    )
