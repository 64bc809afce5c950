"""Read binary files of any size as blocks of bytes.

Spark's binary file reader loads each file as a single value. The text reader splits a file across tasks and
preserves its bytes, so it is used here to read NUL-delimited segments, which are then concatenated into blocks.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.lines import FILE_KEY, with_file_path

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "entity string, ingestion_date date, file_path string, block_no bigint, content binary, file_size bigint"
NUL_DELIMITED_OPTIONS = {"lineSep": "\0"}


def to_blocks(text_df: DataFrame, entity: str) -> DataFrame:
    """Combine text rows read with ``NUL_DELIMITED_OPTIONS`` into blocks numbered by approximate byte offset.

    Concatenating a file's blocks in that order reconstructs it, possibly with one extra NUL byte past ``file_size``.
    """
    segments = text_df.select(
        "ingestion_date",
        F.col("_metadata.file_name").alias("_file"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").cast("binary").alias("run"),
    )
    schema = "ingestion_date date, _file string, file_size bigint, block_no bigint, content binary"
    blocks = with_file_path(
        segments.mapInArrow(_concat_segments, schema).withColumn(
            "entity", F.lit(entity)
        )
    )
    return blocks.select(*FILE_KEY, "block_no", "content", "file_size")


def _concat_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_split, offset = None, 0
    for batch in batches:
        metadata = batch.drop_columns("run")
        split_changed = np.any(
            [pc.not_equal(column[1:], column[:-1]) for column in metadata.columns],
            axis=0,
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(split_changed) + 1, len(batch)]
        ):
            if (split := metadata.slice(start, 1).to_pylist()[0]) != current_split:
                # For every split after the first, the previous split's reader consumes at least its first byte.
                current_split = split
                offset = split["split_start"] + (split["split_start"] > 0)
            content = b"\0".join([*batch["run"][start:stop].to_pylist(), b""])
            block = metadata.slice(start, 1).drop_columns("split_start")
            yield block.append_column("block_no", pa.array([offset])).append_column(
                "content", pa.array([content])
            )
            offset += len(content)
