"""Fuzz tests that compare JSON parsing and validation with a pure-Python reference implementation.

All input lines, including the corrupted ones, are synthetic.
"""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.brute_force import REQUIRED, bad_fields, load, parse, parse_object
from tests.support import assert_same_rows, make_df, make_page_row
from tillhouse.functions.json_numbers import to_lossless_json, wrap_numbers
from tillhouse.ingest.pages import extract_page_records, parse_responses
from tillhouse.ingest.typed import type_lines
from tillhouse.ingest.validation import judge_records
from tillhouse.sources.schemas import ORDERS

VALID_JSON_LINE = '{"order_id": "o\\u00e9\\n", "price_cents": -1.5e3, "note": [true, null, {"a": ""}], "order_item_id": "7"}'
NUM_FUZZ_CASES = 4000


def random_number(rng: random.Random) -> str:
    boundary_values = [
        0,
        1,
        3,
        2**15,
        2**31,
        2**53,
        2**63,
        10**17,
        10**38,
        rng.randrange(10 ** rng.randrange(1, 22)),
    ]
    integer_part = abs(rng.choice(boundary_values) + rng.choice([-1, 0, 1]))
    fraction = rng.choice(
        ["", "", "", ".0", ".50", ".000", "." + "0" * 17 + "1", "." + "0" * 40]
    )
    exponent = rng.choice(["", "", "", "", "e0", "E+2", "e-1", "e18", "e400", "e-400"])
    return f"{rng.choice(['', '-'])}{integer_part}{fraction}{exponent}"


def random_time(rng: random.Random) -> str:
    date_part = f"{rng.choice([1582, 1900, 2024, 2025])}-{rng.choice([0, 2, 2, 10, 12, 13]):02}-{rng.randrange(33):02}"
    time_part = f"{rng.choice('TTT t')}{rng.randrange(25):02}:{rng.randrange(61):02}:{rng.randrange(61):02}"
    fraction = rng.choice(["", "", ".", ".5", ".999999", ".9999999", ".1234567891234"])
    tz_suffix = rng.choice(
        [
            "",
            "",
            "Z",
            "z",
            "+00:00",
            "-00:30",
            "+14:00",
            "-23:59",
            "+24:00",
            "+01",
            " UTC",
        ]
    )
    return date_part + rng.choice(["", *[time_part + fraction + tz_suffix] * 5])


def random_value(rng: random.Random) -> str:
    number = random_number(rng)
    quoted_number = json.dumps(rng.choice(["", "", "", " ", "+"]) + number)
    return rng.choice([number, number, quoted_number, json.dumps(random_time(rng))])


def corrupt_text(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos]
        + rng.choice(["", *"{}[],:\"'\\ \t\x00\x0c0-.eE/\ufeff"])
        + text[pos + rng.randrange(3) :]
    )


def assert_load_matches_reference(spark, json_texts: list[str]) -> None:
    file_metadata = {
        "file_path": "a.json",
        "entity": ORDERS.name,
        "ingestion_date": date(2025, 7, 1),
    }
    lines = [
        file_metadata | {"line_number": 1, "json_text": text} for text in json_texts
    ]
    field_names = [field.name for field in ORDERS.record_fields]
    typed_df = type_lines(
        make_df(spark, "landed_lines", *lines).withColumn("sent", F.col("json_text")),
        ORDERS,
    )
    reference_rows = [
        load(line | {"record": parse_object(line["json_text"])}) for line in lines
    ]
    assert_same_rows(
        typed_df.where(F.isnull("error")).select("sent", *field_names),
        [
            (row["json_text"], *(row[name] for name in field_names))
            for row in reference_rows
            if row["accepted"]
        ],
    )


@pytest.mark.parametrize(
    "field", ["order_id", "price_cents", "order_item_id", "order_approved_at"]
)
def test_random_values_are_cast_or_rejected(spark, field):
    rng = random.Random(field)
    assert_load_matches_reference(
        spark, [f'{{"{field}": {random_value(rng)}}}' for _ in range(NUM_FUZZ_CASES)]
    )


def test_corrupted_lines_load_only_if_still_valid_json(spark):
    rng = random.Random(1)
    assert_load_matches_reference(
        spark, [corrupt_text(rng, VALID_JSON_LINE) for _ in range(NUM_FUZZ_CASES)]
    )


def test_random_values_are_validated_and_preserved_verbatim(spark):
    rng, records = random.Random(2), []
    for entity in rng.choices(list(REQUIRED), k=NUM_FUZZ_CASES):
        members = ",".join(
            f'"{name}":{random_value(rng)}' for name, _ in sorted(REQUIRED[entity])
        )
        records.append((entity, f"{{{members}}}"))
    pages = [
        make_page_row(n, entity, [], str(n), body=f'{{"data": [{text}]}}')
        for n, (entity, text) in enumerate(records)
    ]
    assert_same_rows(
        judge_records(extract_page_records(make_df(spark, "api_pages", *pages))).select(
            to_lossless_json("record"), "bad_fields"
        ),
        [(text, bad_fields(entity, parse(text))) for entity, text in records],
    )


def test_variant_round_trip_preserves_numeric_values(spark):
    rng = random.Random(3)
    numbers = [random_number(rng) for _ in range(NUM_FUZZ_CASES)]
    mantissas = [
        f"{rng.random() * 10 ** rng.randrange(7):.{rng.randrange(14)}f}"
        for _ in range(NUM_FUZZ_CASES)
    ]
    numbers += [f"{mantissa}e{rng.randrange(-99, 30)}" for mantissa in mantissas]
    input_df = spark.createDataFrame(
        [(f"[{number}]",) for number in numbers], "sent string"
    )
    round_trip_df = input_df.select(
        "sent",
        to_lossless_json(F.parse_json(wrap_numbers("sent", keep_spelling=False))),
    )
    assert [
        original
        for original, restored in round_trip_df.collect()
        if parse(original) != parse(restored)
    ] == []


def test_wrapping_numbers_does_not_make_malformed_body_valid(spark):
    rng = random.Random(4)
    bodies = [corrupt_text(rng, VALID_JSON_LINE) for _ in range(NUM_FUZZ_CASES)] + [
        "{1e5: 1}",
        '{"a": 01e5}',
        '{"a": 1e5e5}',
    ]
    pages_df = make_df(
        spark,
        "api_pages",
        *(make_page_row(n, "orders", [], body=body) for n, body in enumerate(bodies)),
    )
    expected = [(n, parse_object(body) is not None) for n, body in enumerate(bodies)]
    assert_same_rows(
        parse_responses(pages_df).select("response_id", "is_good"), expected
    )
