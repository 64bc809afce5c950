"""Fetch paginated REST API responses on the executors, recording each one as a row of ``api_pages``.

No validation or filtering happens here: errors and retries are recorded too, and the extract job decides
which responses to use. A retried task simply requests its pages again.
"""

import sys
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest.pages import (
    BATCH_KEY,
    HTTP_TOO_MANY_REQUESTS,
    PAGE_KEY,
    extract_pagination_metadata,
    parse_responses,
)
from tillhouse.operators.joins import union_all
from tillhouse.sources.schemas import TABLE_SCHEMAS
from tillhouse.sources.scratch import Workspace, materialize
from tillhouse.sources.tables import create_empty_df

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ApiResponse(NamedTuple):
    """An HTTP response. Status and body are None if no response was received."""

    status: int | None
    body: str | None
    retry_after: str | None = None


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> ApiResponse:
    """Send a single GET request. HTTP errors are returned as responses rather than raised."""
    try:
        with urlopen(Request(url, headers=dict(headers)), timeout=timeout) as response:
            return ApiResponse(
                response.status, response.read().decode(errors="replace")
            )
    except HTTPError as error:
        return ApiResponse(
            error.code,
            error.read().decode(errors="replace"),
            error.headers.get("Retry-After"),
        )
    except (OSError, HTTPException):
        return ApiResponse(None, None)


@dataclass(frozen=True)
class PaginatedApi:
    """A paginated API client. ``connections`` limits the number of concurrent requests across the cluster."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    page_size: int = 100
    connections: int = 4
    attempts: int = 5
    backoff_seconds: float = 2.0
    timeout_seconds: float = 30.0
    get: Callable[[str, Mapping[str, str], float], ApiResponse] = http_get

    def ask(self, entity: str, page_no: int) -> Iterator[ApiResponse]:
        """Request a page and yield every response, retrying timeouts, rate limits and server errors with backoff."""
        query = urlencode(
            {
                "page": page_no,
                "skip": (page_no - 1) * self.page_size,
                "limit": self.page_size,
            }
        )
        url = f"{self.base_url.rstrip('/')}/{quote(entity)}?{query}"
        delay = 0.0
        for attempt in range(self.attempts):
            time.sleep(delay)
            response = self.get(url, self.headers, self.timeout_seconds)
            yield response
            if (
                response.status is not None
                and response.status < 500
                and response.status != HTTP_TOO_MANY_REQUESTS
            ):
                return
            has_retry_after = (response.retry_after or "").isdecimal()
            delay = (
                int(response.retry_after)
                if has_retry_after
                else self.backoff_seconds * 2**attempt
            )


def fetch_pages(
    spark: SparkSession, api: PaginatedApi, entities: Sequence[str], first_id: int = 1
) -> DataFrame:
    """Fetch one new batch per entity, with response IDs starting at ``first_id``.

    Each entity's first page provides the page count, and the remaining pages are fetched in parallel. If those
    report further pages, for example because the total has grown during the fetch, these are fetched too.
    """
    first_pages = [(entity, str(uuid.uuid4()), 1) for entity in dict.fromkeys(entities)]
    empty_df = create_empty_df(spark, TABLE_SCHEMAS["api_pages"])
    return _fetch_until_complete(
        api, spark.createDataFrame(first_pages, list(PAGE_KEY)), empty_df, first_id
    )


def retry_failed_pages(api: PaginatedApi, pages: DataFrame) -> DataFrame:
    """Retry the pages that caused their batches to fail, and fetch any further pages they report.

    Returns only the new responses. ``api`` must use the same page size as the original batches.
    """
    page_status = (
        parse_responses(pages)
        .groupBy(*PAGE_KEY)
        .agg(F.bool_or("is_good").alias("answered"))
    )
    failed = materialize(page_status.where("not answered"))
    return _fetch_until_complete(
        api,
        failed,
        pages.join(failed, list(BATCH_KEY), "left_semi"),
        get_next_response_id(pages),
    )


def get_next_response_id(pages: DataFrame) -> int:
    """Return an ID greater than every existing response ID, so that later attempts sort last."""
    return (pages.agg(F.max("response_id")).first()[0] or 0) + 1


def _fetch_until_complete(
    api: PaginatedApi, requests: DataFrame, existing_pages: DataFrame, first_id: int
) -> DataFrame:
    """Fetch the requested pages, then any others reported by the responses or ``existing_pages``, until none remain."""
    responses = []
    pagination = extract_pagination_metadata(existing_pages)
    with Workspace(requests.sparkSession) as workspace:
        while not responses or not requests.isEmpty():
            responses.append(
                _execute_requests(
                    api,
                    requests,
                    get_next_response_id(responses[-1]) if responses else first_id,
                )
            )
            pagination = workspace.keep(
                pagination.union(extract_pagination_metadata(responses[-1]))
            )
            requests = workspace.keep(
                _find_unrequested_pages(pagination, api.page_size)
            )
    return union_all(responses)


def _find_unrequested_pages(pagination: DataFrame, page_size: int) -> DataFrame:
    """Return pages not yet requested. Uses ``page_size`` if none is reported and ignores ``has_next`` on empty pages."""
    last_by_total = F.expr(
        f"(max(total) - 1) div coalesce(max(page_size), {page_size}) + 1"
    )
    last_by_has_next = F.max(
        F.when(F.col("has_next") & (F.col("records") > 0), F.col("page_no") + 1)
    )
    batches = pagination.groupBy(*BATCH_KEY).agg(
        F.greatest(last_by_total, last_by_has_next, F.lit(1)).alias("last_page")
    )
    expected_pages = batches.select(
        *BATCH_KEY, F.explode(F.sequence(F.lit(1), "last_page")).alias("page_no")
    )
    return expected_pages.join(pagination, list(PAGE_KEY), "left_anti")


def _execute_requests(
    api: PaginatedApi, requests: DataFrame, first_id: int
) -> DataFrame:
    """Fetch the requested pages and materialize the responses so that downstream actions don't call the API again."""

    def fetch_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # There is one task per connection, so striding by the connection count keeps IDs unique.
        response_ids = count(
            first_id + TaskContext.get().partitionId(), api.connections
        )
        for chunk in chunks:
            for entity, batch_id, page_no in chunk.itertuples(index=False):
                yield pd.DataFrame(
                    (
                        next(response_ids),
                        entity,
                        batch_id,
                        page_no,
                        datetime.now(UTC).replace(tzinfo=None),
                        status,
                        body,
                    )
                    for status, body, _ in api.ask(entity, page_no)
                )

    partitioned_requests = requests.select(*PAGE_KEY).repartition(api.connections)
    return materialize(
        partitioned_requests.mapInPandas(fetch_partition, TABLE_SCHEMAS["api_pages"])
    )
