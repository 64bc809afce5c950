"""Tests for reading BSON. All documents, including the corrupt ones, are synthetic."""

import json
import random
import struct
from datetime import date, datetime

import pytest

from tests.brute_force import FIELDS, accepted, group_rows, parse, parse_object
from tests.support import assert_same_rows, land_file, read_rows
from tillhouse.ingest.bson import bson_to_lines
from tillhouse.ingest.bson_values import document_to_json
from tillhouse.plans import load
from tillhouse.queries.loading import load_bson_batches
from tillhouse.sources.blocks import BLOCK_SCHEMA
from tillhouse.sources.scratch import Workspace

DAY = date(2025, 7, 1)


def encode_document(*elements: bytes) -> bytes:
    body = b"".join(elements)
    return struct.pack("<i", len(body) + 5) + body + b"\0"


def string(text: str) -> bytes:
    return struct.pack("<i", len(text.encode()) + 1) + text.encode() + b"\0"


def encode_binary(content: bytes) -> bytes:
    return struct.pack("<iB", len(content), 0) + content


def encode_decimal128(coefficient: int, exponent: int) -> bytes:
    return (
        (coefficient < 0) << 127 | exponent + 6176 << 113 | abs(coefficient)
    ).to_bytes(16, "little")


def decode_sequentially(content: bytes) -> list[str | None]:
    """Decode a whole BSON file into JSON strings, with None for each corrupt document."""
    documents, offset = [], 0
    while offset < len(content):
        length = int.from_bytes(content[offset : offset + 4], "little")
        documents.append(document_to_json(content[offset : offset + length]))
        offset += length if 5 <= length < 2**24 else len(content)
    return documents


@pytest.mark.parametrize(
    ("kind", "value", "expected"),
    [
        (0x01, struct.pack("<d", 1.5), "1.5"),
        (0x01, struct.pack("<d", float("-inf")), '{"$numberDouble": "-inf"}'),
        (0x02, string("é\0\n"), json.dumps("é\0\n")),
        (
            0x04,
            encode_document(b"\x080\0\x01", b"\x0a1\0", b"\x032\0" + encode_document()),
            "[true, null, {}]",
        ),
        (0x05, encode_binary(b"abc"), '"YWJj"'),
        (0x06, b"", "null"),
        (0x09, struct.pack("<q", -1), '"1969-12-31T23:59:59.999000+00:00"'),
        (0x09, struct.pack("<q", 2**62), f'{{"$date": {2**62}}}'),
        (0x0B, b"a+\0i\0", '{"$regex": "a+", "$options": "i"}'),
        (0x0C, string("c") + bytes(12), f'{{"$ref": "c", "$id": "{"0" * 24}"}}'),
        (0x0D, string("f()"), '{"$code": "f()"}'),
        (0x0E, string("s"), '"s"'),
        (
            0x0F,
            struct.pack("<i", 15) + string("f") + encode_document(),
            '{"$code": "f", "$scope": {}}',
        ),
        (0x11, struct.pack("<Q", 2**63), f'{{"$timestamp": {2**63}}}'),
        (0x12, struct.pack("<q", 2**53 + 1), str(2**53 + 1)),
        (0x13, encode_decimal128(-1999, -2), "-19.99"),
        (0x13, encode_decimal128(10**34 - 1, 6000), f"{'9' * 34}e6000"),
        (0x13, bytes(15) + b"\x7c", '{"$numberDecimal": "nan"}'),
        (0x7F, b"", '{"$maxKey": 1}'),
        (0xFF, b"", '{"$minKey": 1}'),
    ],
)
def test_decodes_all_bson_types(kind, value, expected):
    text = document_to_json(
        encode_document(bytes([kind]) + b"x\0" + value, b"\x10next\0\x07\0\0\0")
    )
    assert parse(text) == {"x": parse(expected), "next": 7}


@pytest.mark.parametrize(
    "damaged",
    [
        b"",
        encode_document(b"\x7ex\0"),
        encode_document(b"\x02x\0\x02\0\0\0\xff\0"),
        encode_document(b"\x02x\0\x63\0\0\0a\0"),
        b"\5\0\0\0\1",
    ],
)
def test_corrupt_document_returns_none(damaged):
    assert document_to_json(damaged) is None


def test_chunked_read_matches_sequential_read(spark):
    rng = random.Random(1)
    documents = [
        encode_document(b"\x02id\0" + string("x" * rng.randrange(40)))
        for _ in range(40)
    ]
    blob_document = encode_document(
        b"\x05blob\0" + encode_binary(b"".join(documents[:8]))
    )
    complete_file = b"".join(
        [
            *documents[:20],
            blob_document,
            encode_document(b"\x7ex\0"),
            documents[0][:-1] + b"\1",
            *documents[20:],
        ]
    )
    files = {
        "sound": complete_file,
        "cut off": complete_file[:-9],
        "padded": complete_file + bytes(300),
        "empty": b"",
        "tiny": b"\7",
    }
    files["bad length"] = b"".join([*documents[:9], b"\xff\xff\xff\xff", *documents])
    blocks = [
        ("orders", DAY, name, block_no, content[offset : offset + 50], None)
        for name, content in files.items()
        for block_no, offset in enumerate(range(0, len(content) + 1, 50))
    ]
    with Workspace(spark) as workspace:
        lines = bson_to_lines(
            spark.createDataFrame(blocks[::-1], BLOCK_SCHEMA), 3, workspace
        ).collect()
    assert_same_rows(
        [
            (name, line_number, text if parse_object(text) else None)
            for name, line_number, *_, text in lines
        ],
        [
            (name, *line)
            for name, content in files.items()
            for line in enumerate(decode_sequentially(content), start=1)
        ],
    )


def test_landed_files_are_read_in_byte_ranges_and_loaded_idempotently(
    zone, warehouse, configure, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    monkeypatch.setattr(load, "BSON_PIECE_BYTES", 1000)
    valid_document = encode_document(
        b"\x02order_id\0" + string("oé"),
        b"\x10order_item_id\0\x02\0\0\0",
        b"\x12price_cents\0" + struct.pack("<q", -(2**40)),
        b"\x09order_approved_at\0" + struct.pack("<q", 86_400_500),
        b"\x07seller_id\0" + bytes(range(12)),
        b"\x13unused\0" + encode_decimal128(5, -1),
    )
    content = (
        valid_document
        + encode_document(b"\x7ex\0")
        + valid_document * 40
        + valid_document[:-1]
    )
    land_file(zone.root, "orders", DAY, "a.bson", []).write_bytes(content)
    assert (
        max(len(block.content) for block in zone.new_blocks("orders", "bson").collect())
        < 700
    )
    for _ in range(2):
        load.append_bson_files(zone, warehouse)
    expected_values = (
        "oé",
        2,
        -(2**40),
        datetime(1970, 1, 2, 0, 0, 0, 500_000),
        "000102030405060708090a0b",
    )
    columns = (
        "line_number",
        "order_id",
        "order_item_id",
        "price_cents",
        "order_approved_at",
        "seller_id",
    )
    assert_same_rows(
        warehouse.read("raw.orders").select(*columns),
        [(n, *expected_values) for n in (1, *range(3, 43))],
    )
    assert_same_rows(
        warehouse.read("load_errors.orders").select("line_number"), [(2,), (43,)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_block_table_load_matches_whole_file_decoding(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    blocks = sorted(
        read_rows(data_dir, "bson_blocks"), key=lambda block: block["block_no"]
    )
    lines = [
        {"entity": entity, "ingestion_date": day, "record": parse_object(text)}
        for (entity, day, _), file_blocks in group_rows(
            blocks, "entity", "ingestion_date", "file_id"
        ).items()
        for text in decode_sequentially(
            b"".join(block["content"] for block in file_blocks)
        )
    ]
    partitions = group_rows(
        (row for entity in FIELDS for row in accepted(lines, entity)),
        "entity",
        "ingestion_date",
    )
    batch_ids = {
        key: {row["_batch_id"] for row in rows} - {None}
        for key, rows in partitions.items()
    }
    expected = [
        (*key, 0, len(rows), len(rows), len(batch_ids[key]))
        for key, rows in partitions.items()
    ]
    assert_same_rows(load_bson_batches(spark, data_dir), expected)
