"""Deduplicate repeated runs of lines across a corpus, using only built-in Spark functions.

Texts are split with content-defined chunking: boundaries fall at local minima of a rolling hash over the line
hashes. A boundary depends on the two lines on either side of it, so the interior of a long passage is chunked
the same way wherever it appears, but its ends and short runs are not. Every pair of adjacent lines is therefore
also counted, using the same rolling hash: a line is in a repeated run if and only if it is in a repeated pair.

Only chunks and pairs with a duplicate hash are grouped by their exact bytes. Identical chunks are deduplicated
before the pairs within them are compared with all other pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let, rolling_hashes, drop_first
from tillhouse.llm.corpus import (
    document_key,
    generate_temp_column_name,
    enrich_from_lookup,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Workspace, materialize

# Match a newline followed by a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[^\S\n]*\S)"
_BLANK_START = r"\A\s*\n"


def remove_repeated_chunks(
    docs: DataFrame, keep_first: bool = True, split_interval: int = 8
) -> DataFrame:
    """Remove runs of two or more lines from ``text`` that repeat within a document or across the corpus.

    With ``keep_first``, the first occurrence of each run is retained. Blank lines belong to the preceding
    line, or to the first line if they start the text. They are compared within a run, but ignored around it.

    Adds ``n_removed_lines`` and ``n_removed_chunks``, which counts whole chunks and removed segments of
    chunks. Where the hash yields no boundary, such as among identical lines, one is forced after
    ``split_interval`` lines. Chunk boundaries do not affect which lines are removed.

    Every row is returned, with empty text if all its lines are removed. Null, empty and single-line texts have
    no chunks and are unchanged. Duplicate rows count as one document, not as repeats of each other.
    """

    def clean_text(match: Column) -> Column:
        removed = _coalesce_to_empty(match["removed"])
        return F.struct(
            _remove_lines(removed).alias("text"),
            _count_removed_segments(removed, split_interval).alias("n_removed_chunks"),
            F.size(removed).alias("n_removed_lines"),
        )

    return enrich_from_lookup(
        docs,
        document_key(),
        _find_repeated_lines(docs, keep_first, split_interval),
        clean_text,
    )


def drop_repeated_chunks(
    docs: DataFrame, keep_first: bool = True, split_interval: int = 8
) -> DataFrame:
    """Like ``remove_repeated_chunks``, but omit the counts and drop rows whose lines are all removed."""
    is_emptied_col = generate_temp_column_name()

    def clean_text(match: Column) -> Column:
        removed = _coalesce_to_empty(match["removed"])
        all_removed = F.size(removed).eqNullSafe(match["n_lines"])
        return F.struct(
            _remove_lines(removed).alias("text"), all_removed.alias(is_emptied_col)
        )

    cleaned = enrich_from_lookup(
        docs,
        document_key(),
        _find_repeated_lines(docs, keep_first, split_interval),
        clean_text,
    )
    return cleaned.where(~F.col(is_emptied_col)).drop(is_emptied_col)


def line_chunks(text: Column, split_interval: int = 8) -> Column:
    """Split a text into chunks, each with its ``first`` line index, line ``count`` and ``hash``."""

    def find_boundaries(pair_hashes: Column) -> Column:
        def boundary_if_minimum(value: Column, index: Column) -> Column:
            return F.when(
                (value < F.get(pair_hashes, index - 1))
                & (value <= F.get(pair_hashes, index + 1)),
                index + 1,
            )

        return F.array_compact(F.transform(pair_hashes, boundary_if_minimum))

    def build_chunks(hashes: Column) -> Column:
        def split_range(start: Column, stop: Column) -> Column:
            return F.sequence(start, stop - 2, F.lit(split_interval))

        def get_chunk_starts(bounds: Column) -> Column:
            return F.flatten(
                F.zip_with(
                    F.array_prepend(bounds, 0),
                    F.array_append(bounds, F.size(hashes)),
                    split_range,
                )
            )

        def build_chunk(start: Column, stop: Column) -> Column:
            digest = F.xxhash64(F.slice(hashes, start + 1, stop - start))
            return F.struct(
                start.alias("first"),
                (stop - start).alias("count"),
                digest.alias("hash"),
            )

        starts = let(let(rolling_hashes(hashes, 2), find_boundaries), get_chunk_starts)
        chunks = let(
            starts,
            lambda starts: F.zip_with(
                starts,
                F.array_append(drop_first(starts, 1), F.size(hashes)),
                build_chunk,
            ),
        )
        return F.when(F.size(hashes) >= 2, chunks).otherwise(F.array())

    return let(_line_hashes(text), build_chunks)


def line_pairs(text: Column) -> Column:
    """Return every pair of adjacent lines in a text, with the same schema as ``line_chunks``."""

    def build_pair(digest: Column, start: Column) -> Column:
        return F.struct(
            start.alias("first"), F.lit(2).alias("count"), digest.alias("hash")
        )

    def build_pairs(hashes: Column) -> Column:
        return F.when(
            F.size(hashes) >= 2, F.transform(rolling_hashes(hashes, 2), build_pair)
        ).otherwise(F.array())

    return let(_line_hashes(text), build_pairs)


def _find_repeated_lines(
    docs: DataFrame, keep_first: bool, split_interval: int
) -> DataFrame:
    """Return the ``removed`` line indices and total line count for each document with candidate duplicates."""
    if split_interval < 2:
        raise ValueError("A chunk has at least two lines")
    candidates = _find_candidate_runs(docs, split_interval)
    joined = candidates.join(
        _find_retained_pairs(_group_candidate_runs(docs, candidates), keep_first),
        "doc",
        "left",
    )
    duplicate_pairs = F.array_except("pairs", _coalesce_to_empty(F.col("spared")))
    removed = let(
        duplicate_pairs,
        lambda starts: F.array_union(starts, _next_line_numbers(starts)),
    )
    return joined.select("doc", removed.alias("removed"), "n_lines")


def _find_candidate_runs(docs: DataFrame, split_interval: int) -> DataFrame:
    """Find each document's runs with a duplicate hash: ``pairs`` as start indices, and ``chunks`` over two lines."""
    chunks = F.filter(
        line_chunks(F.col("text"), split_interval), lambda chunk: chunk["count"] > 2
    )
    chunked = docs.select(
        document_key().alias("doc"),
        chunks.alias("chunks"),
        line_pairs(F.col("text")).alias("pairs"),
    )
    n_lines = F.size("pairs") + 1
    is_pair = F.col("count") == 2
    with Workspace(docs.sparkSession) as workspace:
        runs = workspace.keep(chunked).select(
            "doc", n_lines.alias("n_lines"), F.inline(F.concat("chunks", "pairs"))
        )
        duplicate_hashes = (
            runs.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
        )
        by_document = lookup(runs, duplicate_hashes, "hash", "left_semi").groupBy(
            "doc", "n_lines"
        )
        candidates = by_document.agg(
            F.collect_set(F.when(is_pair, F.col("first"))).alias("pairs"),
            F.collect_set(F.when(~is_pair, F.struct("first", "count"))).alias("chunks"),
        )
        return materialize(candidates)


def _group_candidate_runs(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group candidate chunks, and candidate pairs outside those chunks, by their exact bytes."""

    def get_pair_starts(chunk: Column) -> Column:
        return F.sequence(chunk["first"], chunk["first"] + chunk["count"] - 2)

    def extract_runs(lines: Column) -> Column:
        def build_run(start: Column, count: Column) -> Column:
            content = F.array_join(F.slice(lines, start + 1, count), "\n").cast(
                "binary"
            )
            return F.struct(start.alias("first"), content.alias("content"))

        uncovered_pairs = F.array_except(
            "pairs", F.flatten(F.transform("chunks", get_pair_starts))
        )
        return F.concat(
            F.transform(
                "chunks", lambda chunk: build_run(chunk["first"], chunk["count"])
            ),
            F.transform(uncovered_pairs, lambda start: build_run(start, F.lit(2))),
        )

    # If the caller also needs only IDs and text, Spark reuses one shuffle for this join and the final one.
    texts = enrich_from_lookup(
        docs.select("doc_id", "text"), document_key(), candidates
    ).where(F.isnotnull("pairs"))
    runs = texts.select(
        document_key().alias("doc"),
        F.inline(let(_split_lines(F.col("text")), extract_runs)),
    )
    position = F.struct("doc", "first")
    return _group_by_content(
        runs.withColumns({"earliest": position, "latest": position})
    )


def _find_retained_pairs(runs: DataFrame, keep_first: bool) -> DataFrame:
    """List the pairs to retain per document: those with unique bytes, plus first occurrences if ``keep_first``."""

    def extract_pairs(lines: Column) -> Column:
        def build_pair(next_line: Column, offset: Column) -> Column:
            content = F.concat_ws(
                "\n", lines[offset], _strip_line_ending(next_line)
            ).cast("binary")
            positions = (
                F.col(name)
                .withField("first", F.col(name)["first"] + offset)
                .alias(name)
                for name in ("earliest", "latest")
            )
            return F.struct(content.alias("content"), *positions)

        return F.transform(drop_first(lines, 1), build_pair)

    groups = _group_by_content(
        runs.select(
            F.inline(let(_split_lines(F.col("content").cast("string")), extract_pairs))
        )
    )
    retained = groups if keep_first else groups.where("earliest = latest")
    return retained.groupBy(F.col("earliest.doc").alias("doc")).agg(
        F.collect_list("earliest.first").alias("spared")
    )


def _group_by_content(runs: DataFrame) -> DataFrame:
    """Return one row per distinct ``content``, with its ``earliest`` and ``latest`` positions."""
    groups = runs.groupBy(F.xxhash64("content"), "content")
    return groups.agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.regexp_replace(text, _BLANK_START, ""), _LINE_BREAK)


def _strip_line_ending(line: Column) -> Column:
    """Strip the line ending and any trailing blank lines."""
    return F.rtrim(F.substring_index(line, "\n", 1), F.lit("\r"))


def _line_hashes(text: Column) -> Column:
    return F.transform(
        _split_lines(text), lambda line: F.xxhash64(_strip_line_ending(line))
    )


def _coalesce_to_empty(indices: Column) -> Column:
    return F.coalesce(indices, F.array().cast("array<int>"))


def _next_line_numbers(indices: Column) -> Column:
    return F.transform(indices, lambda index: index + 1)


def _count_removed_segments(removed: Column, split_interval: int) -> Column:
    """Count contiguous segments of removed lines, starting a new segment at each chunk boundary."""
    chunk_starts = line_chunks(F.col("text"), split_interval)["first"]
    segment_starts = F.array_except(
        removed, F.array_except(_next_line_numbers(removed), chunk_starts)
    )
    return F.when(F.size(removed) > 0, F.size(segment_starts)).otherwise(0)


def _remove_lines(removed: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        prefix = F.when(F.array_contains(removed, 0), "").otherwise(
            F.regexp_extract("text", _BLANK_START, 0)
        )
        return F.concat(
            prefix,
            F.array_join(F.transform(retained, lambda index: lines[index]), "\n"),
        )

    return F.when(
        F.size(removed) > 0, let(_split_lines(F.col("text")), join_retained_lines)
    ).otherwise(F.col("text"))
