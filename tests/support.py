"""Test helpers for building small tables and comparing results regardless of row order."""

import itertools
import json
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<struct<product_id:string,quantity:int>>": pa.list_(
        pa.struct([("product_id", pa.string()), ("quantity", pa.int32())])
    ),
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns default to null."""
    columns = (column.split(" ") for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in columns)
    )


def make_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, **overrides: list[dict]) -> list[tuple]:
    """Run DuckDB SQL on the tables in ``data_dir``, replacing the rows of any table named in ``overrides``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            table = (
                make_arrow_table(name, overrides[name])
                if name in overrides
                else pq.read_table(path)
            )
            conn.from_arrow(table).create(name)
        return conn.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(r) if isinstance(r, DataFrame) else r, key=_sort_key)
        for r in (actual, expected)
    )
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"\n got {row}\nwant {other}"
    assert len(actual_rows) == len(expected_rows)


def make_order_row(
    order_id: str | None = "o1",
    item_id: int | None = 1,
    seen: str = "2025-01-10",
    **overrides: object,
) -> dict:
    """Build a raw order row ingested at ``seen``, defaulting to a shipped $10 order line."""
    defaults = {
        "order_id": order_id,
        "order_item_id": item_id,
        "customer_id": "c1",
        "product_id": "p1",
        "order_status": "shipped",
        "order_purchase_timestamp": datetime(2025, 1, 5, 12),
        "price_cents": 1000,
        "freight_value_cents": 100,
    }
    return make_raw_row("orders", seen, **defaults | overrides)


def make_raw_row(source: str, seen: str = "2025-01-10", **columns: object) -> dict:
    ingested_at = datetime.fromisoformat(seen)
    return {
        "_source": source,
        "_batch_id": "b",
        "_ingested_at": ingested_at,
        "ingestion_date": ingested_at.date(),
    } | columns


def make_page_row(
    response_id: int,
    entity: str,
    records: list,
    batch_id: str = "b1",
    **overrides: object,
) -> dict:
    """Build an API page row, defaulting to a successful response for the first page of a batch."""
    defaults = {"page_no": 1, "fetched_at": datetime(2025, 7, 1, 8), "http_status": 200}
    body = json.dumps({"data": records, "total": len(records), "limit": 100})
    return (
        {
            "response_id": response_id,
            "entity": entity,
            "batch_id": batch_id,
            "body": body,
        }
        | defaults
        | overrides
    )


def land_file(
    zone_root: object,
    entity: str,
    ingestion_date: date,
    file_name: str,
    lines: Iterable[dict | str],
) -> Path:
    """Write a JSON Lines file to the landing zone, simulating an external producer."""
    path = Path(
        str(zone_root), "raw", entity, f"ingestion_date={ingestion_date}", file_name
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized_lines))
    return path


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    call: int = 1,
    after: bool = False,
) -> None:
    """Patch a function to raise ``Stopped`` on the given call number, before or after the original runs."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(name)

    monkeypatch.setattr(target, name, wrapper)


def get_file_mtimes(folder: object) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(folder)).rglob("*")
        if path.is_file()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return re.split(
        "== Initial Plan ==", df._jdf.queryExecution().executedPlan().toString()
    )[0]


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[tuple[str, set[str]]]]:
    """Record the location and columns of each file scan executed in the block. The list is populated on exit."""
    scans: list[tuple[str, set[str]]] = []
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    yield scans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        final_plan = re.split(r"== Initial Plan ==|\n\n", plan)[0]
        matches = re.findall(
            r"^(\(\d+\)) Scan .*\n(?:.+\n)*?Location: (.*)\n(?:.+\n)*?ReadSchema: (.*)",
            plan,
            re.M,
        )
        scans += [
            (location, set(re.findall(r"(\w+):", schema)))
            for node, location, schema in matches
            if node in final_plan
        ]


def _sort_key(row: tuple) -> list[tuple[bool, str]]:
    return [
        (
            value is None,
            f"{value + 0.0:.9g}" if isinstance(value, float) else str(value),
        )
        for value in row
    ]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-12)
    return value == other
