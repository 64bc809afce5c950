"""Tests for fetching pages from a mock API. The URL and API key are dummy values."""

import json
from urllib.parse import parse_qsl, urlparse

import pytest

from tests.support import assert_same_rows, make_df, make_page_row
from tillhouse.ingest import api
from tillhouse.ingest.api import (
    ApiResponse,
    PaginatedApi,
    retry_failed_pages,
    fetch_pages,
)
from tillhouse.ingest.pages import completeness


@pytest.mark.parametrize(
    ("answers", "attempts", "waits"),
    [
        ([ApiResponse(200, "{}")], 1, []),
        ([ApiResponse(403, "")], 1, []),
        (
            [ApiResponse(None, None), ApiResponse(503, ""), ApiResponse(200, "{}")],
            3,
            [2, 4],
        ),
        (
            [
                ApiResponse(429, "", "17"),
                ApiResponse(429, "", "soon"),
                ApiResponse(200, "{}"),
            ],
            3,
            [17, 4],
        ),
        ([ApiResponse(500, "")] * 9, 5, [2, 4, 8, 16]),
    ],
)
def test_retries_only_transient_failures(monkeypatch, answers, attempts, waits):
    sleep_calls, responses = [], iter(answers)
    monkeypatch.setattr(api.time, "sleep", sleep_calls.append)
    assert (
        list(
            PaginatedApi("https://shop.invalid", get=lambda *_: next(responses)).ask(
                "orders", 1
            )
        )
        == answers[:attempts]
    )
    assert [seconds for seconds in sleep_calls if seconds] == waits


def test_fetches_all_pages_and_records_every_attempt(spark):
    failed_urls = set()

    def fake_get(url: str, headers: dict, _timeout: float) -> ApiResponse:
        entity = urlparse(url).path.strip("/")
        params = {name: int(n) for name, n in parse_qsl(urlparse(url).query)}
        if entity == "secrets" or headers != {"X-API-Key": "made-up"}:
            return ApiResponse(403, "{}")
        if params["page"] == 2 and url not in failed_urls:
            failed_urls.add(url)
            return ApiResponse(None, None)
        records = [{"id": n} for n in range(25)][params["skip"] :][: params["limit"]]
        return ApiResponse(200, json.dumps({entity: records, "total": 25, **params}))

    client = PaginatedApi(
        "https://shop.invalid/",
        {"X-API-Key": "made-up"},
        page_size=10,
        backoff_seconds=0,
        get=fake_get,
    )
    pages_df = fetch_pages(spark, client, ["orders", "users", "secrets"], first_id=100)
    ids = [row.response_id for row in pages_df.collect()]
    assert len(set(ids)) == len(ids) == 9 and min(ids) >= 100
    assert_same_rows(
        completeness(pages_df).select("entity", "records_found", "is_complete"),
        [("orders", 25, True), ("users", 25, True), ("secrets", 0, False)],
    )


def test_retry_recovers_batch_with_failed_first_page_and_skips_complete_batches(spark):
    def fake_get(url: str, _headers: dict, _timeout: float) -> ApiResponse:
        return ApiResponse(200, json.dumps({"data": [url], "total": 3, "limit": 1}))

    pages_df = make_df(
        spark,
        "api_pages",
        make_page_row(7, "orders", [], http_status=503),
        make_page_row(9, "users", [{}]),
    )
    retried_df = retry_failed_pages(
        PaginatedApi("https://shop.invalid", page_size=1, get=fake_get), pages_df
    )
    assert_same_rows(
        retried_df.select("entity", "batch_id", "page_no"),
        [("orders", "b1", page) for page in (1, 2, 3)],
    )
    ids = {row.response_id for row in retried_df.collect()}
    assert len(ids) == 3 and min(ids) > 9
    assert all(
        batch.is_complete
        for batch in completeness(pages_df.union(retried_df)).collect()
    )


@pytest.mark.parametrize(
    "announces", ["a growing total", "no page size", "only a next page"]
)
def test_paginates_until_api_reports_no_more_pages(spark, announces):
    def fake_get(url: str, _headers: dict, _timeout: float) -> ApiResponse:
        page = int(dict(parse_qsl(urlparse(url).query))["page"])
        pagination = {
            "a growing total": {"total": 200 if page == 1 else 350, "limit": 100},
            "no page size": {"total": 350},
            "only a next page": {"has_next": page < 4},
        }
        return ApiResponse(
            200,
            json.dumps(
                {
                    "data": list(range(350))[100 * (page - 1) : 100 * page],
                    **pagination[announces],
                }
            ),
        )

    pages_df = fetch_pages(
        spark, PaginatedApi("https://shop.invalid", get=fake_get), ["orders"]
    )
    assert_same_rows(
        completeness(pages_df).select("pages_found", "records_found"), [(4, 350)]
    )
    assert pages_df.select("response_id").distinct().count() == 4
