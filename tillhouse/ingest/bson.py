"""Convert landed BSON batches to JSON lines without loading a whole file into a single task.

A file is a sequence of length-prefixed documents, so each document's offset depends on all preceding ones. The
file is divided into splits. Each split guesses the offset of its first document and follows the length prefixes
from there. A guess is correct if it matches the preceding splits' exit offset. The few mismatches are rescanned.
"""

import base64
import re
import sys
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.ingest.bson_values import document_to_json
from tillhouse.sources.lines import FILE_KEY
from tillhouse.sources.scratch import Workspace

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# BSON writers keep documents under 16 MB, so a length outside this range indicates corruption.
_VALID_DOCUMENT_LENGTHS = range(5, 2**24)
_LENGTH_PREFIX_BYTES = 4
_LENGTH_PREFIX_PATTERN = re.compile(rb"(?=...\0)", re.DOTALL)
# Sentinel for the next document's offset after an invalid length prefix.
_INVALID_OFFSET = 2**62
_SPLIT_KEY = ["file", "piece_no"]
_PRECEDING_SPLITS_FRAME = (Window.unboundedPreceding, -1)


def bson_to_lines(
    blocks: DataFrame, block_numbers_per_split: int, workspace: Workspace
) -> DataFrame:
    """Return one line per BSON document, given each file's ``content`` as blocks ordered by ``block_no``.

    Each split spans ``block_numbers_per_split`` consecutive block numbers and runs in one task. ``file_size`` may be null.
    A corrupt document becomes a non-JSON line containing its bytes, so the load reports it like any other
    malformed line. After an invalid length prefix, a single such line represents the rest of the file.
    """
    splits = workspace.keep(_build_splits(blocks, block_numbers_per_split))
    offsets = _compute_split_offsets(splits).withColumn(
        "entry", F.when(F.col("start") == 0, F.col("start"))
    )
    scans = _with_expected_entry_offset(
        workspace.keep(_scan_document_boundaries(splits, offsets))
    )
    while not (misaligned := scans.where("is_wrong")).isEmpty():
        entry_offset = F.when(F.col("due") >= F.col("start"), F.col("due"))
        rescans = _scan_document_boundaries(
            splits, misaligned.withColumn("entry", entry_offset)
        )
        scans = _with_expected_entry_offset(
            workspace.keep(
                rescans.union(scans.where("NOT is_wrong").select(*rescans.columns))
            )
        )

    fragments = F.arrow_udf(_extract_fragments, "array<binary>")(
        "content", "peek", F.col("entry") - F.col("start")
    )
    parts = _join_split_content(splits, scans).select(
        *_SPLIT_KEY, "before", F.posexplode(fragments).alias("number", "part")
    )
    documents = (
        parts.where(F.length("part") > 0)
        .groupBy("file", (F.col("before") + F.col("number")).alias("line_number"))
        .agg(F.expr("listagg(part) WITHIN GROUP (ORDER BY piece_no)").alias("document"))
    )
    json_text = F.arrow_udf(_documents_to_lines, "string")("document").alias(
        "json_text"
    )
    return documents.select(
        "file.file_path", "line_number", "file.entity", "file.ingestion_date", json_text
    )


def _build_splits(blocks: DataFrame, block_numbers_per_split: int) -> DataFrame:
    split_no = F.expr(f"block_no DIV {block_numbers_per_split}").alias("piece_no")
    splits = blocks.groupBy(
        F.struct(*FILE_KEY).alias("file"), split_no, "file_size"
    ).agg(F.expr("listagg(content) WITHIN GROUP (ORDER BY block_no)").alias("content"))
    split_metadata = {
        "size": F.length("content"),
        "head": F.substring("content", 1, _LENGTH_PREFIX_BYTES),
    }
    return splits.withColumns(split_metadata).where("size > 0")


def _compute_split_offsets(splits: DataFrame) -> DataFrame:
    """Compute each split's byte range, plus lookahead bytes (``peek``) for a length prefix that crosses its end."""
    file_window = Window.partitionBy("file").orderBy("piece_no")
    end_offset = F.sum("size").over(file_window)
    next_heads = (
        F.lead("head", n).over(file_window) for n in range(1, _LENGTH_PREFIX_BYTES)
    )
    peek = F.concat(*(F.coalesce(head, F.lit(b"")) for head in next_heads))
    return splits.select(
        *_SPLIT_KEY,
        (end_offset - F.col("size")).alias("start"),
        F.least(end_offset, "file_size").alias("stop"),
        peek.alias("peek"),
    )


def _join_split_content(splits: DataFrame, offsets: DataFrame) -> DataFrame:
    trimmed_content = F.substr(
        "content", F.lit(1), (F.col("stop") - F.col("start")).cast("int")
    )
    return (
        splits.select(*_SPLIT_KEY, "content")
        .join(offsets, _SPLIT_KEY)
        .withColumn("content", trimmed_content)
    )


def _scan_document_boundaries(splits: DataFrame, offsets: DataFrame) -> DataFrame:
    """Scan each split from ``entry`` (guessed if null) to count the documents starting in it and find the next offset."""
    scan_udf = F.arrow_udf(_scan_split_batch, "entry bigint, count bigint, exit bigint")
    scans = _join_split_content(splits, offsets).withColumn(
        "walk", scan_udf("content", "peek", F.col("entry") - F.col("start"))
    )
    file_offsets = (
        (F.col("start") + F.col(f"walk.{name}")).alias(name)
        for name in ("entry", "exit")
    )
    return scans.select(
        *_SPLIT_KEY, "start", "stop", "peek", "walk.count", *file_offsets
    )


def _with_expected_entry_offset(scans: DataFrame) -> DataFrame:
    preceding = (
        Window.partitionBy("file")
        .orderBy("piece_no")
        .rowsBetween(*_PRECEDING_SPLITS_FRAME)
    )
    aggs = {
        "due": F.max(F.when(F.col("count") > 0, F.col("exit"))),
        "before": F.sum("count"),
    }
    with_expected = scans.withColumns(
        {name: F.coalesce(agg.over(preceding), F.lit(0)) for name, agg in aggs.items()}
    )
    return with_expected.withColumn("is_wrong", F.col("entry") != F.col("due"))


def _iter_document_offsets(data: bytes, size: int, offset: int) -> Iterator[int]:
    """Yield document start offsets from ``offset`` onward, including the first one at or beyond ``size``."""
    while offset < size:
        yield offset
        length = int.from_bytes(data[offset : offset + _LENGTH_PREFIX_BYTES], "little")
        offset = (
            offset + length if length in _VALID_DOCUMENT_LENGTHS else _INVALID_OFFSET
        )
    yield offset


def _guess_entry_offset(data: bytes, size: int) -> int:
    """Return the first offset from which a chain of length-prefixed, null-terminated documents reaches the split's end."""
    rejected_offsets = {_INVALID_OFFSET}
    for candidate in _LENGTH_PREFIX_PATTERN.finditer(data, 0, size):
        for offset, next_offset in pairwise(
            _iter_document_offsets(data, size, candidate.start())
        ):
            rejected_offsets.add(offset)
            if next_offset in rejected_offsets or (
                data[next_offset - 1]
                if next_offset <= size
                else offset == candidate.start()
            ):
                break
        else:
            return candidate.start()
    return size


def _scan_split_batch(
    contents: pa.Array, peeks: pa.Array, entries: pa.Array
) -> pa.Array:
    scans = []
    for content, peek, entry in zip(
        contents.to_pylist(), peeks.to_pylist(), entries.to_pylist(), strict=True
    ):
        data = content + peek
        entry = _guess_entry_offset(data, len(content)) if entry is None else entry
        offsets = list(_iter_document_offsets(data, len(content), entry))
        scans.append({"entry": entry, "count": len(offsets) - 1, "exit": offsets[-1]})
    return pa.array(
        scans, pa.struct([(name, pa.int64()) for name in ("entry", "count", "exit")])
    )


def _extract_fragments(
    contents: pa.Array, peeks: pa.Array, entries: pa.Array
) -> pa.Array:
    """Slice each split into the remainder of the preceding document, followed by the documents that start in it."""
    fragments = []
    for content, peek, entry in zip(
        contents.to_pylist(), peeks.to_pylist(), entries.to_pylist(), strict=True
    ):
        offsets = (
            [0, *_iter_document_offsets(content + peek, len(content), entry)]
            if entry < _INVALID_OFFSET // 2
            else []
        )
        fragments.append([content[start:stop] for start, stop in pairwise(offsets)])
    return pa.array(fragments, pa.list_(pa.binary()))


def _documents_to_lines(documents: pa.Array) -> pa.Array:
    return pa.array(map(_document_to_line, documents.to_pylist()), pa.string())


def _document_to_line(document: bytes) -> str:
    return (
        document_to_json(document)
        or f"unreadable BSON {base64.b64encode(document).decode()}"
    )
