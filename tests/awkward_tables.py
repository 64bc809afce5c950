"""Generate small input tables that cover the edge cases their schemas allow.

All data is synthetic, including the deliberately malformed JSON. Values are drawn from small
pools so that ties, duplicates, nulls and boundary dates are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

from tillhouse.sources.schemas import LOADED_ENTITIES, TEXT, TIME

CUSTOMER_IDS = [
    *["hot"] * 12,
    *(f"c{n}" for n in range(22)),
    "C1",
    "c1 ",
    "",
    "unknown",
    "é",
    None,
]
PRODUCT_IDS = [*(f"p{n}" for n in range(8)), "P1", None]
STATUSES = [
    *["completed", "shipped"] * 4,
    *[
        " Completed ",
        "SHIPPED",
        "shipped\t",
        "delivered",
        "Cancelled",
        "approved",
        "invoiced",
        "EXPÉDIÉ",
        "",
        None,
    ],
]
INGESTION_DAYS = [
    *[
        date(2024, 1, 1),
        date(2024, 11, 3),
        date(2025, 3, 9),
        date(2025, 3, 31),
        date(2025, 4, 1),
        date(2025, 5, 31),
    ],
    *(date(2025, 6, day) for day in (1, 15, 16, 28, 29, 30)),
    date(2025, 7, 2),
]

# JSON literals to test in every field.
JSON_VALUES = [
    *[
        "null",
        "true",
        "false",
        "[]",
        '["x"]',
        "{}",
        '{"a": {"b": [1, null, {"c": []}]}}',
    ],
    *[
        "0",
        "-0",
        "7",
        "-7",
        "3.0",
        "3.50",
        "1e3",
        "1E+2",
        "25e-1",
        "1e10",
        "0.0",
        "32767",
        "32768",
        "-32768",
    ],
    *["2147483648", "9223372036854775808", "123456789012345678901234567890"],
    *[
        '""',
        '" "',
        '"7"',
        '"-7"',
        '"+7"',
        '"007"',
        '" 7 "',
        '"7\\n"',
        '"3.0"',
        '"3.5"',
        '"3."',
        '"1e3"',
    ],
    *['"1.0E3"', '"٣"', '"true"', '"[1]"', '"{}"', '"Infinity"'],
    *[
        '"n/a"',
        '"say \\"1.0\\" \\\\"',
        '"\\u00e9\\ud83c\\udfe0"',
        json.dumps("🏠é" * 70, ensure_ascii=False),
    ],
]
JSON_TIMES = [
    json.dumps(text)
    for text in (
        *[
            "2025-06-27",
            "2025-06-27T01:02:03",
            "2025-06-27 01:02:03",
            "2025-06-27T01:02:03.5Z",
            "2024-02-29",
        ],
        *[
            "2025-06-27T01:02:03.1234567+05:30",
            "2025-06-30T23:30:00-03:00",
            "2025-03-09T02:30:00",
        ],
        *[
            "2025-02-29",
            "2025-13-01",
            "2025-06-27T24:00:00",
            "2025-06-27T01:02:60",
            "2025-06-27T01:02",
            "2025-6-7",
        ],
        *[
            "2025-06-27Z",
            "2025-06-27T01:02:03+0530",
            "2025-06-27T01:02:03+25:00",
            " 2025-06-27",
            "0000-01-01",
        ],
    )
]
MALFORMED_JSON_TEXTS = [
    *[
        "",
        "  ",
        "\t",
        "null",
        "[]",
        '"{}"',
        "7",
        "upload interrupted",
        '{"order_id": "cut',
        "{'order_id': 'o1'}",
    ],
    *[
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": 1} tail',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
    ],
]
EDGE_CASE_OBJECTS = [
    *[
        "{}",
        ' {"order_id": "padded"} \r',
        '{"order_id": "first", "order_id": "last"}',
        '{"Order_ID": "o1"}',
    ],
    '{"with.dot": 1, "with space": [[1], [2.5]], "back`tick": {"x": null}, "always_null": null, "value": "v"}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_orders": _generate_raw_rows(rng, "orders", 900, _generate_order),
        "raw_customers": _generate_raw_rows(rng, "customers", 160, _generate_customer),
        "raw_products": _generate_raw_rows(rng, "products", 40, _generate_product),
        "raw_prices": _generate_raw_rows(rng, "prices", 30, _generate_price),
        "raw_nested_orders": _generate_raw_rows(
            rng, "nested_orders", 80, _generate_nested_order
        ),
        "landed_lines": _generate_landed_lines(rng),
        "api_pages": _generate_api_pages(rng),
    }


def _generate_raw_rows(
    rng: random.Random, source: str, n_rows: int, make_row
) -> list[dict]:
    rows = []
    for _ in range(n_rows):
        day = rng.choice(INGESTION_DAYS)
        ingested_at = datetime.fromordinal(day.toordinal()) + timedelta(
            minutes=rng.choice([150, 151, 170, 1439, 1450])
        )
        metadata = {
            "_source": source,
            "_batch_id": rng.choice("ab"),
            "_ingested_at": ingested_at,
            "ingestion_date": day,
        }
        row = make_row(rng)
        if purchased_at := row.get("order_purchase_timestamp"):
            row["order_purchase_timestamp"] = min(purchased_at, ingested_at)
        rows.append(row | metadata)
        if rng.random() < 0.3:
            column = rng.choice(list(row))
            rows.append(rows[-1] | {column: make_row(rng)[column]})
    return rows + rng.choices(rows, k=n_rows // 10)


def _generate_order(rng: random.Random) -> dict:
    boundaries = [
        datetime(2025, 3, 31, 23),
        datetime(2025, 4, 1),
        datetime(2025, 4, 2),
        datetime(2025, 7, 2, 1),
    ]
    purchased_at = rng.choice(
        [
            rng.choice(boundaries),
            *(datetime(2023, 12, 20) + timedelta(hours=rng.randrange(13500)),) * 5,
        ]
    )
    event_times = [
        None,
        *(purchased_at + timedelta(days=days) for days in (-1, 3, 3, 9)),
    ]
    return {
        "order_id": rng.choice(
            [
                None,
                "hot",
                *(f"o{rng.randrange(n_orders)}" for n_orders in (150, 150, 9)),
            ]
        ),
        "customer_id": rng.choice([*CUSTOMER_IDS, "stranger"]),
        "order_status": rng.choice(STATUSES),
        "order_purchase_timestamp": rng.choice([purchased_at] * 12 + [None]),
        "order_approved_at": rng.choice(event_times),
        "order_delivered_carrier_date": rng.choice(event_times),
        "order_delivered_customer_date": rng.choice(event_times),
        "order_estimated_delivery_date": rng.choice(event_times),
        "price_cents": rng.choice(
            [None, 0, -350, 1, 10, 1999, 1999, 4550, 9_999_999_999, 10_000_000_000]
        ),
        "freight_value_cents": rng.choice([None, 0, 20, 495]),
        "product_id": rng.choice([*PRODUCT_IDS, "unlisted"]),
        "order_item_id": rng.choice([None, 1, 1, 2, 3, -32768]),
        "seller_id": rng.choice(["s1", "s2", "s3", None]),
    }


def _generate_customer(rng: random.Random) -> dict:
    customer_id = rng.choice([*CUSTOMER_IDS, "browser"])
    return {
        "customer_id": customer_id,
        "customer_unique_id": rng.choice(
            [f"own {customer_id}"] * 8 + [None, f"u{rng.randrange(12)}"]
        ),
        "customer_zip_code_prefix": rng.choice(["01234"] * 6 + ["1234", None]),
        "customer_city": rng.choice(
            ["São Brás", " SÃO BRÁS ", "são brás", "são brás\t", None]
        ),
        "customer_state": rng.choice(["qa", " QA", "QA", "XE", None]),
    }


def _generate_product(rng: random.Random) -> dict:
    return {
        "product_id": rng.choice([*PRODUCT_IDS, "unsold"]),
        "product_category_name": rng.choice(
            ["Café", " café ", "陶器", "unknown", "", None]
        ),
        "product_photos_qty": rng.choice([1, 2, None]),
        "product_weight_g": rng.choice([0, 250, None]),
    }


def _generate_price(rng: random.Random) -> dict:
    prices = [None, Decimal("0.05"), Decimal("12.30"), Decimal("99999999.99")]
    return {"product_id": rng.choice(PRODUCT_IDS), "unit_price": rng.choice(prices)}


def _generate_nested_order(rng: random.Random) -> dict:
    quantities = [None, -1, 0, 2, 2**31 - 1]
    items = [
        {"product_id": rng.choice(PRODUCT_IDS), "quantity": rng.choice(quantities)}
        for _ in range(3)
    ]
    return {
        "order_id": rng.choice([None, *(f"n{n}" for n in range(30))]),
        "customer_id": rng.choice(["c1", None]),
        "order_date": rng.choice([date(2025, 1, 1), None]),
        "status": rng.choice(STATUSES),
        "line_items": rng.choice(
            [None, [], [None], items[:1], items, [*items, None, items[0]]]
        ),
    }


def _generate_json_records(rng: random.Random, entity: str) -> list[str]:
    """Generate JSON records by replacing one field of a valid record, across a range of fields and values."""
    field_types = {
        f.name: f.data_type
        for e in LOADED_ENTITIES
        if e.name == entity
        for f in e.record_fields
    }
    if entity not in ("orders", "customers"):
        field_types |= {
            "id": "id",
            "userId": "user",
            "total": "total",
            "price": "price",
            "title": "title",
            "lastName": TEXT,
        }
    field_by_type = {
        data_type: name
        for name, data_type in rng.sample(sorted(field_types.items()), len(field_types))
    }
    records = list(EDGE_CASE_OBJECTS)
    for data_type, name in field_by_type.items():
        for value in JSON_TIMES + JSON_VALUES[:9] if data_type == TIME else JSON_VALUES:
            record = {
                "orders": _generate_order,
                "customers": _generate_customer,
                "products": _generate_product,
            }.get(entity, lambda _: {})(rng)
            record |= {
                "id": 1,
                "title": "t",
                "price": 1.5,
                "firstName": "f",
                "lastName": "l",
                "total": 2,
                "userId": 3,
            }
            record |= {
                "_batch_id": rng.choice("abc"),
                "_ingested_at": rng.choice([None, "2025-07-01T02:30:00+00:00"]),
            }
            record |= {
                "freight_cents": rng.choice([None, 5, "6", 1.5]),
                "sales_channel": rng.choice([None, "app", 3]),
            }
            records.append(
                json.dumps(record | {name: "?"}, default=datetime.isoformat).replace(
                    '"?"', value
                )
            )
    return records


def _generate_landed_lines(rng: random.Random) -> list[dict]:
    rows = []
    days = [date(2025, 6, 20), date(2025, 6, 30), date(2025, 7, 1), date(2025, 7, 14)]
    lines_by_entity = {
        entity: _generate_json_records(rng, entity) + MALFORMED_JSON_TEXTS
        for entity in ("orders", "customers", "products", "carts")
    }
    undeclared_entities = {
        "Odd name/é*": ["{}", '{"a": 1}', '{"a": "x"}', "{}"],
        "junk": ["", "oops"],
    }
    for entity, lines in (lines_by_entity | undeclared_entities).items():
        line_numbers = count(1)
        for text in lines:
            day = rng.choice(days)
            path = rng.choice(
                [f"raw/{entity}/ingestion_date={day}/a b+c%20.json"] * 3
                + [f"_elsewhere/{entity}.json"]
            )
            rows.append(
                {
                    "file_path": path,
                    "entity": entity,
                    "ingestion_date": day,
                    "json_text": text,
                }
            )
        for row in sorted(
            rows[-len(lines) :],
            key=lambda row: (row["file_path"], row["ingestion_date"]),
        ):
            row["line_number"] = (
                next(line_numbers)
                if rng.random() > 0.02
                else next(line_numbers) + 10**10
            )
    return rows


def _generate_api_pages(rng: random.Random) -> list[dict]:
    rows = []
    for entity in ("orders", "customers", "products", "users", "carts", "Products"):
        records = _generate_json_records(rng, entity) + ["null", "7", "[]"]
        rng.shuffle(records)
        for batch in range(12):
            batch_records = records[batch::8]
            limit = rng.choice([10, 20, 100])
            for page_no in range(1, max(1, -(-len(batch_records) // limit)) + 1):
                retry_scenarios = [
                    ["bad", "good"],
                    ["good", "bad"],
                    ["good", "good"],
                    ["bad"],
                    [],
                ]
                attempts = rng.choice([["good"]] * 9 + retry_scenarios)
                for attempt in attempts:
                    body = _generate_envelope(
                        rng, entity, batch_records, page_no, limit
                    )
                    failures = [
                        (None, None),
                        (200, None),
                        (500, body),
                        (429, "{}"),
                        (404, ""),
                        (200, body[:-1]),
                    ]
                    status, body = (
                        (200, body)
                        if attempt == "good"
                        else rng.choice([*failures, (200, body + " x")])
                    )
                    delay = timedelta(milliseconds=rng.randrange(1200_000))
                    fetched_at = datetime(2025, 7, 1 + batch % 2, 23, 50) + delay
                    page = {
                        "entity": entity,
                        "batch_id": f"batch{batch}",
                        "page_no": page_no,
                        "fetched_at": fetched_at,
                    }
                    rows.append(
                        page
                        | {
                            "response_id": len(rows),
                            "http_status": status,
                            "body": body,
                        }
                    )
    return rng.sample(rows, len(rows))


def _generate_envelope(
    rng: random.Random, entity: str, records: list[str], page_no: int, limit: int
) -> str:
    page_json = f"[{', '.join(records[(page_no - 1) * limit + rng.choice([0] * 9 + [1]) : page_no * limit])}]"
    payloads = [
        f'"data": {page_json}',
        f'"{entity}": {page_json}, "data": [1]',
        f'"{entity}": 5, "data": {page_json}',
    ]
    total = rng.choice(
        [len(records)] * 20 + [len(records) + 1, -1, f"{len(records)}.0", '"9"', "null"]
    )
    has_next = rng.choice(
        [json.dumps(page_no * limit < len(records))] * 12 + ["true", '"no"', "0"]
    )
    pagination = f'"total": {total}, "limit": {rng.choice([limit] * 12 + [0])}, "has_next": {has_next}'
    return f"{{{rng.choice(payloads * 8 + ['"message": "warming up"'])}, {pagination}}}"
