"""Plain Python reference implementations that compute the expected JSON query results record by record."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cached_property

from tests.support import read_rows, run_sql
from tillhouse.queries import jobs_sql, models_sql, quality_sql
from tillhouse.sources.schemas import LOADED_ENTITIES, Field

FIELDS = {entity.name: entity.record_fields for entity in LOADED_ENTITIES}
REQUIRED = {
    "products": [("id", int), ("title", str), ("price", float)],
    "users": [("id", int), ("firstName", str), ("lastName", str)],
    "carts": [("id", int), ("total", float), ("userId", int)],
}
INTEGER_BIT_WIDTHS = {"smallint": 16, "int": 32, "bigint": 64}


class JsonNumber(Decimal):
    """A JSON number that preserves its source text."""

    def __init__(self, text: str) -> None:
        self.text = text

    @property
    def is_bigint(self) -> bool:
        return bool(re.fullmatch(r"-?\d+", self.text)) and -(2**63) <= self < 2**63


JSON_KINDS = {
    list: "array",
    bool: "boolean",
    JsonNumber: "number",
    dict: "object",
    str: "string",
    type(None): "null",
}


def parse(text: str) -> object:
    return json.loads(
        text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
    )


def parse_object(text: str | None) -> dict | None:
    try:
        value = parse(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_canonical_json(value: object) -> str:
    """Serialize a value to JSON with normalized key order and number representation."""
    return json.dumps(
        value,
        sort_keys=True,
        default=lambda number: ["number", *number.as_integer_ratio()],
    )


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def select_columns(rows: Iterable[dict], *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def matches_type(value: object, expected_type: type) -> bool:
    if expected_type is str:
        return isinstance(value, str)
    if isinstance(value, str) and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", value):
        value = Decimal(value)
    if not isinstance(value, bool | Decimal):
        return False
    return expected_type is float or (
        Decimal(value).is_finite() and value == int(value)
    )


def bad_fields(entity: str, record: object) -> str:
    if not isinstance(record, dict):
        return "*"
    return ",".join(
        name
        for name, dtype in REQUIRED.get(entity, [])
        if not matches_type(record.get(name), dtype)
    )


def cast_value(value: object, field: Field) -> object:
    """Cast a JSON value to the field's type. Raises ``ValueError`` if the cast is invalid."""
    if value is None:
        return None
    if field.data_type == "string" and not isinstance(value, list | dict):
        text = (
            value
            if isinstance(value, str)
            else value.text if isinstance(value, JsonNumber) else json.dumps(value)
        )
        return text[: field.max_length]
    if field.data_type == "timestamp_ntz" and isinstance(value, str):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?",
            value,
        ):
            timestamp = datetime.fromisoformat(value)
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
    if field.data_type in INTEGER_BIT_WIDTHS and (
        isinstance(value, JsonNumber) or re.fullmatch("-?[0-9]+", str(value))
    ):
        number = Decimal(value)
        bound = 2 ** (INTEGER_BIT_WIDTHS[field.data_type] - 1)
        if number == int(number) and -bound <= number < bound:
            return int(number)
    raise ValueError(value)


def fit(value: object, field: Field) -> str:
    try:
        untruncated = cast_value(value, Field(field.name, field.data_type))
    except ValueError:
        return "refused"
    return (
        "missing"
        if untruncated is None
        else "whole" if untruncated == cast_value(value, field) else "cut"
    )


def load(line: dict) -> dict:
    """Return the line with its typed columns, or with ``column_name`` set to the first field that fails to cast."""
    typed_values = {}
    for field in FIELDS[line["entity"]] if line["record"] is not None else ():
        try:
            typed_values[field.name] = cast_value(line["record"].get(field.name), field)
        except ValueError:
            return line | {"accepted": False, "column_name": field.name}
    return (
        line
        | typed_values
        | {"accepted": line["record"] is not None, "column_name": None}
    )


def accepted(lines: Iterable[dict], entity: str) -> list[dict]:
    return [
        row
        for row in (load(line) for line in lines if line["entity"] == entity)
        if row["accepted"]
    ]


def cast(line: dict) -> dict:
    """Cast the line's fields without truncation. Failed casts become null and are listed in ``misfit_fields``."""
    fields = [Field(field.name, field.data_type) for field in FIELDS[line["entity"]]]
    invalid_fields = [
        field.name
        for field in fields
        if fit(line["record"].get(field.name), field) == "refused"
    ]
    sanitized = line["record"] | dict.fromkeys(invalid_fields)
    return (
        line
        | {f.name: cast_value(sanitized.get(f.name), f) for f in fields}
        | {"misfit_fields": ",".join(invalid_fields)}
    )


def walk_json(path: str, value: object) -> Iterator[tuple[str, object]]:
    yield path, value
    if isinstance(value, dict):
        for name, member in value.items():
            yield from walk_json(f"{path}.{name}", member)
    elif isinstance(value, list):
        for element in value:
            yield from walk_json(f"{path}[]", element)


class ExpectedResults:
    """Expected results for the tables in a directory. Each query has a method of the same name."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir

    @cached_property
    def lines(self) -> list[dict]:
        return [
            row | {"record": parse_object(row["json_text"])}
            for row in read_rows(self.data_dir, "landed_lines")
        ]

    @cached_property
    def objects(self) -> list[dict]:
        return [line for line in self.lines if line["record"] is not None]

    @cached_property
    def responses(self) -> list[dict]:
        responses = sorted(
            read_rows(self.data_dir, "api_pages"), key=lambda row: row["response_id"]
        )
        for row in responses:
            envelope = parse_object(row["body"]) if row["http_status"] == 200 else None
            payloads = [(envelope or {}).get(name) for name in (row["entity"], "data")]
            row["records"] = next(
                (payload for payload in payloads if isinstance(payload, list)), []
            )
            row.update(
                good=envelope is not None,
                envelope=envelope,
                fetch_date=row["fetched_at"].date(),
            )
        return responses

    @cached_property
    def counted(self) -> list[dict]:
        successful_responses = (row for row in self.responses if row["good"])
        return [
            attempts[-1]
            for attempts in group_rows(
                successful_responses, "entity", "batch_id", "page_no"
            ).values()
        ]

    @cached_property
    def records(self) -> list[dict]:
        return [
            page
            | {
                "record_no": record_no,
                "record": record,
                "bad_fields": bad_fields(page["entity"], record),
            }
            for page in self.counted
            for record_no, record in enumerate(page["records"], start=1)
        ]

    @cached_property
    def landed(self) -> list[dict]:
        record_groups = group_rows(self.records, "entity", "batch_id", "bad_fields")
        landed = []
        for entity, batch_id, status, *_, day, ingested_at in self.extract_summary():
            metadata = {
                "_source": entity,
                "_batch_id": batch_id,
                "_ingested_at": ingested_at.isoformat() + "+00:00",
            }
            for row in (
                record_groups[entity, batch_id, ""] if status == "success" else ()
            ):
                landed.append(
                    row
                    | {
                        "ingestion_date": day,
                        "stamp": ingested_at,
                        "record": row["record"] | metadata,
                    }
                )
        return landed

    def flatten_pages(self) -> Iterator[tuple]:
        for row in self.records:
            n_fields = len(row["record"]) if isinstance(row["record"], dict) else None
            ids = select_columns(
                [row], "response_id", "record_no", "entity", "batch_id", "page_no"
            )[0]
            yield *ids, n_fields, to_canonical_json(row["record"])

    def validate_records(self) -> list[tuple]:
        results = select_columns(
            self.records, "response_id", "record_no", "entity", "batch_id", "bad_fields"
        )
        return [
            (*ids, not invalid_fields, invalid_fields)
            for *ids, invalid_fields in results
        ]

    def validation_summary(self) -> list[tuple]:
        totals = Counter(row["entity"] for row in self.records)
        counts = Counter(select_columns(self.records, "entity", "bad_fields"))
        return [
            (entity, invalid_fields, n, totals[entity], n / totals[entity])
            for (entity, invalid_fields), n in counts.items()
            if invalid_fields
        ]

    def extract_summary(self) -> Iterator[tuple]:
        records_by_batch = group_rows(self.records, "entity", "batch_id")
        for batch, responses in group_rows(
            self.responses, "entity", "batch_id"
        ).items():
            failed_pages = {row["page_no"] for row in responses} - {
                row["page_no"] for row in responses if row["good"]
            }
            valid_flags = (
                []
                if failed_pages
                else [not row["bad_fields"] for row in records_by_batch[batch]]
            )
            fetch_times = [row["fetched_at"] for row in responses]
            counts = len(responses), valid_flags.count(True), valid_flags.count(False)
            yield *batch, "failed" if failed_pages else "success", *counts, min(
                fetch_times
            ).date(), max(fetch_times)

    def page_completeness(self) -> Iterator[tuple]:
        def get_envelope_int(page: dict, name: str, min_value: int) -> int | None:
            value = page["envelope"].get(name)
            return (
                int(value)
                if isinstance(value, JsonNumber)
                and value.is_bigint
                and value >= min_value
                else None
            )

        pages_by_batch = group_rows(self.counted, "entity", "batch_id")
        for batch in group_rows(self.responses, "entity", "batch_id"):
            pages = [
                (
                    page,
                    get_envelope_int(page, "total", 0),
                    get_envelope_int(page, "limit", 1),
                )
                for page in pages_by_batch[batch]
            ]
            total = max(
                (total for _, total, _ in pages if total is not None), default=None
            )
            limit = max((limit for _, _, limit in pages if limit), default=None)
            expected_pages = (
                max(1, -(-total // limit)) if limit and total is not None else None
            )
            n_records = sum(len(page["records"]) for page in pages_by_batch[batch])
            has_next_errors = sum(
                page["envelope"].get("has_next")
                is (page["page_no"] * page_limit >= page_total)
                for page, page_total, page_limit in pages
                if page_limit and page_total is not None
            )
            has_all_pages = expected_pages and sorted(
                page["page_no"] for page in pages_by_batch[batch]
            ) == [*range(1, expected_pages + 1)]
            yield *batch, total, expected_pages, len(
                pages
            ), n_records, has_next_errors, bool(
                has_all_pages and n_records == total and not has_next_errors
            )

    def api_request_health(self) -> list[tuple]:
        metrics_by_day = defaultdict(list)
        for (entity, *_), attempts in group_rows(
            self.responses, "entity", "batch_id", "page_no"
        ).items():
            failures = [row["http_status"] or 0 for row in attempts if not row["good"]]
            client_errors = sum(
                400 <= status < 500 and status != 429 for status in failures
            )
            server_errors = sum(status >= 500 for status in failures)
            error_counts = (
                failures.count(0),
                failures.count(429),
                client_errors,
                server_errors,
                failures.count(200),
            )
            outcome = 0 < len(failures) < len(attempts), len(failures) == len(attempts)
            metrics_by_day[entity, min(row["fetch_date"] for row in attempts)].append(
                (1, len(attempts), *error_counts, *outcome)
            )
        return [
            (*key, *map(sum, zip(*page_metrics, strict=True)))
            for key, page_metrics in metrics_by_day.items()
        ]

    def stream_validate_pages(self) -> Iterator[tuple]:
        for (entity, day), responses in group_rows(
            self.responses, "entity", "fetch_date"
        ).items():
            valid_flags = [
                not bad_fields(entity, record)
                for row in responses
                for record in row["records"]
            ]
            n_failed = sum(not row["good"] for row in responses)
            yield entity, day, len(responses), n_failed, valid_flags.count(
                True
            ), valid_flags.count(False)

    def extract_land_json(self) -> Iterator[tuple]:
        for row in self.landed:
            record = row["record"]
            ids = [
                record.get(name) for name in ("order_id", "customer_id", "product_id")
            ]
            key = next((value for value in ids if isinstance(value, str)), None)
            metadata = select_columns(
                [row], "entity", "ingestion_date", "entity", "batch_id", "stamp"
            )[0]
            yield *metadata, key, len(record), to_canonical_json(
                record | {"_ingested_at": None}
            )

    def extract_land_parquet(self) -> Iterator[tuple]:
        for partition, rows in group_rows(
            self.landed, "entity", "ingestion_date"
        ).items():
            non_null_counts = Counter(
                name
                for row in rows
                for name, value in row["record"].items()
                if value is not None
            )
            yield from (
                (*partition, name, len(rows), count)
                for name, count in non_null_counts.items()
            )

    def land_typed_parquet(self) -> list[tuple]:
        orders = (cast(row) for row in self.landed if row["entity"] == "orders")
        return select_columns(
            orders,
            "ingestion_date",
            *(field.name for field in FIELDS["orders"]),
            "misfit_fields",
        )

    def load_orders_typed(self) -> list[tuple]:
        return self._typed("orders")

    def load_customers_typed(self) -> list[tuple]:
        return self._typed("customers")

    def load_products_typed(self) -> list[tuple]:
        return self._typed("products")

    def raw_partition_reload(self) -> list[tuple]:
        return [
            row
            for row in self._typed("orders", "ingestion_date")
            if row[2] == date(2025, 7, 14)
        ]

    def load_errors_recent(self) -> list[tuple]:
        loaded = (
            load(line)
            for line in self.lines
            if line["entity"] in FIELDS and line["json_text"].strip()
        )
        errors = (row for row in loaded if not row["accepted"])
        rows = select_columns(
            errors,
            "file_path",
            "line_number",
            "entity",
            "ingestion_date",
            "column_name",
        )
        return sorted(rows, key=lambda row: (-row[3].toordinal(), *row[:2]))[:100]

    def load_dry_run(self) -> Iterator[tuple]:
        for entity, fields in FIELDS.items():
            records = [
                line["record"] for line in self.objects if line["entity"] == entity
            ]
            for field in fields:
                outcomes = Counter(
                    fit(record.get(field.name), field) for record in records
                )
                yield entity, field.name, len(records), outcomes["missing"], outcomes[
                    "refused"
                ], outcomes["cut"]

    def load_raw_append(self) -> Iterator[tuple]:
        return self._appended(
            self.lines, lambda entity: read_rows(self.data_dir, f"raw_{entity}")
        )

    def load_parquet_batches(self) -> Iterator[tuple]:
        return self._appended(self.landed, lambda _: [])

    def load_raw_replace(self) -> Iterator[tuple]:
        for (entity,), rows in group_rows(self.objects, "entity").items():
            records = [
                row["record"] | {"ingestion_date": row["ingestion_date"]}
                for row in rows
            ]
            for name in {name for record in records for name in record}:
                yield entity, name, len(records), sum(
                    record.get(name) is not None for record in records
                )

    def raw_archive_parquet(self) -> Iterator[tuple]:
        for (entity, day), rows in group_rows(
            self.lines, "entity", "ingestion_date"
        ).items():
            file_format = "parquet" if day < date(2025, 7, 1) else "json"
            n_bytes = sum(len(row["json_text"].encode()) for row in rows)
            yield entity, day, file_format, len(group_rows(rows, "file_path")), len(
                rows
            ), n_bytes

    def raw_partition_inventory(self) -> Iterator[tuple]:
        rows_by_file = group_rows(self.lines, "entity", "ingestion_date", "file_path")
        file_counts = Counter(file[:2] for file in rows_by_file)
        for file, rows in rows_by_file.items():
            n_bytes = sum(len(row["json_text"].encode()) for row in rows)
            yield *file, len(rows), sum(
                row["record"] is not None for row in rows
            ), n_bytes, file_counts[file[:2]]

    def raw_schema_drift(self) -> Iterator[tuple]:
        latest_schemas = {}
        for (entity, day), rows in sorted(
            group_rows(self.objects, "entity", "ingestion_date").items()
        ):
            type_counts = Counter(
                (name, JSON_KINDS[type(value)])
                for row in rows
                for name, value in row["record"].items()
            )
            schema = dict(
                sorted(
                    type_counts,
                    key=lambda pair: (pair[1] == "null", -type_counts[pair], pair[1]),
                    reverse=True,
                )
            )
            previous_day, previous_schema = latest_schemas.get(entity, (None, schema))
            for name in schema.keys() | previous_schema.keys():
                old_type = previous_schema.get(name, "absent")
                new_type = schema.get(name, "absent")
                change = (
                    "added"
                    if old_type == "absent"
                    else "removed" if new_type == "absent" else "retyped"
                )
                if change != "retyped" or (
                    old_type != new_type and "null" not in (old_type, new_type)
                ):
                    yield entity, day, name, previous_day, change, old_type, new_type
            latest_schemas[entity] = day, schema

    def raw_nested_schema_inference(self) -> Iterator[tuple]:
        values_by_path = defaultdict(list)
        for row in self.objects:
            for path, value in list(walk_json("", row["record"]))[1:]:
                values_by_path[row["entity"], path[1:]].append(value)
        for key, values in values_by_path.items():
            non_null_values = [value for value in values if value is not None]
            data_type, *other_types = {
                JSON_KINDS[type(value)] for value in non_null_values
            } or ["null"]
            if not other_types and data_type == "number":
                data_type = (
                    "bigint"
                    if all(number.is_bigint for number in non_null_values)
                    else "double"
                )
            inferred_type = (
                "mixed" if other_types else data_type.replace("object", "struct")
            )
            yield *key, inferred_type, len(non_null_values), len(values) - len(
                non_null_values
            )

    def stg_orders_evolved(self) -> Iterator[tuple]:
        def get_recency_key(row: dict) -> list[tuple]:
            sort_columns = ("_ingested_at", "_batch_id", "file_path", "line_number")
            return [(row[name] is not None, row[name]) for name in sort_columns]

        for key, rows in group_rows(
            accepted(self.lines, "orders"), "order_id", "order_item_id"
        ).items():
            row = max(rows, key=get_recency_key)
            freight = row["freight_value_cents"]
            status = row["order_status"]
            channel = (
                raw_channel
                if isinstance(raw_channel := row["record"].get("sales_channel"), str)
                else None
            )
            if freight is None:
                renamed = load(
                    row
                    | {
                        "record": {
                            "freight_value_cents": row["record"].get("freight_cents")
                        }
                    }
                )
                freight = renamed["freight_value_cents"]
            order_values = (
                row["customer_id"],
                status and status.strip(" ").lower(),
                row["order_purchase_timestamp"],
            )
            yield *key, *order_values, row["price_cents"], freight, channel, row[
                "_ingested_at"
            ]

    def stream_ingest_orders(self) -> list[tuple]:
        return run_sql(
            models_sql.STG_ORDERS, self.data_dir, **self._enlarged(self.lines)
        )

    def elt_append_run(self) -> list[tuple]:
        return run_sql(
            models_sql.MART_REVENUE_DAILY, self.data_dir, **self._enlarged(self.landed)
        )

    def elt_resume_after_stop(self) -> Iterator[tuple]:
        for table, rows in self._enlarged(self.landed).items():
            for (batch_id,), batch in group_rows(rows, "_batch_id").items():
                yield table.removeprefix("raw_"), batch_id, len(batch), max(
                    row["_ingested_at"] for row in batch
                )

    def elt_full_refresh(self) -> list[tuple]:
        raw_tables = {
            f"raw_{entity}": accepted(self.lines + self.landed, entity)
            for entity in FIELDS
        }
        extract_failed = any(
            status == "failed" for _, _, status, *_ in self.extract_summary()
        )
        negative_revenue_days = run_sql(
            quality_sql.DAYS_WITH_NEGATIVE_REVENUE, self.data_dir, **raw_tables
        )
        sizes = run_sql(
            f"{jobs_sql.RAW_SIZES} UNION ALL {jobs_sql.MART_SIZES}",
            self.data_dir,
            **raw_tables,
        )
        return [
            (
                *size,
                (
                    "partial_failure"
                    if extract_failed or negative_revenue_days
                    else "success"
                ),
            )
            for size in sizes
        ]

    def elt_inferred_marts(self) -> list[tuple]:
        raw_tables = {
            f"raw_{entity}": [
                cast(line) for line in self.objects if line["entity"] == entity
            ]
            for entity in FIELDS
        }
        return run_sql(models_sql.MART_ORDERS, self.data_dir, **raw_tables)

    def elt_rebuild_from_archive(self) -> Iterator[tuple]:
        raw_tables = {
            f"raw_{entity}": accepted(self.lines, entity) for entity in FIELDS
        }
        for table, rows in raw_tables.items():
            yield from (
                (table, day, len(group), None)
                for (day,), group in group_rows(rows, "ingestion_date").items()
            )
        yield from (
            (mart, None, *size)
            for mart, *size in run_sql(jobs_sql.MART_SIZES, self.data_dir, **raw_tables)
        )

    def mart_user_carts(self) -> Iterator[tuple]:
        def get_recency_key(line: dict) -> tuple:
            ingested_at = cast(line | {"entity": "orders"})["_ingested_at"]
            return (
                ingested_at is not None,
                ingested_at,
                line["file_path"],
                line["line_number"],
            )

        def get_latest_records(entity: str, *id_fields: str) -> dict[int, dict]:
            records = (
                line["record"]
                for line in sorted(self.objects, key=get_recency_key)
                if line["entity"] == entity
            )
            valid = (
                r | {name: int(Decimal(r[name])) for name in id_fields}
                for r in records
                if not bad_fields(entity, r)
            )
            return {
                record["id"]: record
                for record in valid
                if all(-(2**63) <= record[name] < 2**63 for name in id_fields)
            }

        users = get_latest_records("users", "id")
        carts = group_rows(
            get_latest_records("carts", "id", "userId").values(), "userId"
        )
        for user_id in users.keys() | {user_id for (user_id,) in carts}:
            user = users.get(user_id, {})
            totals = [Decimal(cart["total"]) for cart in carts[user_id,]]
            yield user_id, not user, user.get("firstName"), user.get("lastName"), len(
                totals
            ), float(sum(totals))

    def _typed(self, entity: str, *extra_columns: str) -> list[tuple]:
        columns = (field.name for field in FIELDS[entity])
        return select_columns(
            accepted(self.lines, entity),
            "file_path",
            "line_number",
            *extra_columns,
            *columns,
        )

    def _enlarged(self, lines: list[dict]) -> dict[str, list[dict]]:
        return {
            f"raw_{e}": read_rows(self.data_dir, f"raw_{e}") + accepted(lines, e)
            for e in FIELDS
        }

    def _appended(
        self, lines: list[dict], read_existing: Callable[[str], list[dict]]
    ) -> Iterator[tuple]:
        for entity in FIELDS:
            for (day,), rows in group_rows(
                read_existing(entity) + accepted(lines, entity), "ingestion_date"
            ).items():
                n_appended = sum("accepted" in row for row in rows)
                yield entity, day, len(rows) - n_appended, n_appended, len(rows), len(
                    {row["_batch_id"] for row in rows} - {None}
                )
