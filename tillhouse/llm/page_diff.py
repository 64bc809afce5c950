"""Extract the main text of each page by diffing it against its nearest neighbour by URL.

Adjacent pages in a site's hierarchy use the same template, so lines they share in the same order are treated as
boilerplate. Markup handles two cases that a diff can't. Boilerplate that varies between pages, such as adverts
and comments, is also removed. Text marked as article prose is retained even if neighbours quote it, unless it
appears on most pages of the site or of one of its folders.

Pages are paired and aligned using outlines of 13 bytes per line. Their text is shuffled once, for line removal.
"""

import hashlib
import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.alignment import longest_common_subsequence
from tillhouse.llm.arrays import let
from tillhouse.llm.corpus import generate_temp_column_name, enrich_from_lookup
from tillhouse.llm.neighbours import with_previous
from tillhouse.llm.page_lines import FURNITURE, PROSE, UNMARKED, text_lines
from tillhouse.llm.steps import StepWorkspace
from tillhouse.llm.urls import extract_host, extract_path
from tillhouse.llm.words import to_struct_array, text_udf
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

BLOCK_BREAK = "\n\n"
_OUTLINE_LINE_DTYPE = np.dtype([("hash", "<u8"), ("length", "<u4"), ("kind", "u1")])
_PARSED_PAGE_SCHEMA = "text string, outline binary, digest binary"
_COMPARISON_SCHEMA = (
    "share double, nearness bigint, n_shared_lines bigint, deleted array<int>, "
    "prose array<struct<number: int, hash: bigint>>"
)
_PROSE_LINE_TYPE = pa.struct([("number", pa.int32()), ("hash", pa.int64())])


def extract_main_text(pages: DataFrame, max_overlap: float = 0.9) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, as blocks separated by blank lines.

    Each host's pages are sorted by path, and one of a page's two neighbours is chosen as its reference: the one
    with the longer common path prefix, or the earlier one on a tie. A neighbour containing over half of the
    page's text has lower priority, and one containing over ``max_overlap`` of it is excluded as a near-duplicate.
    Pages with identical lines, including duplicate rows, count as one page at the first of their paths.
    ``n_shared_lines`` is the number of lines aligned with the reference page.

    A line of article prose is removed when three consecutive pages share it and are not near-duplicates. A
    common sentence can match by chance, so this must hold for most pages under one of the page's parent
    folders, including the host's root. Lines that are mostly shared outside such folders are retained.

    Pages without a reference page or a host are cleaned using markup alone. Null or empty HTML produces
    empty text.
    """
    parsed = text_udf(_parse_pages, _PARSED_PAGE_SCHEMA)("html")
    parsed_pages = pages.select(
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        parsed.alias("read"),
    )
    unique_pages = (
        parsed_pages.where("host != ''")
        .groupBy("host", "read.digest")
        .agg(F.min("path").alias("path"), F.first("read.outline").alias("outline"))
        .where(F.length("outline") > 0)
    )
    with StepWorkspace(pages.sparkSession) as workspace:
        outlines = workspace.keep(
            unique_pages.select(
                F.struct("host", "path", "digest").alias("place"), "outline"
            )
        )
        removals = materialize(
            _select_lines_to_remove(
                workspace.keep(_compare_neighbours(outlines)), max_overlap
            )
        )

    text_col = generate_temp_column_name()
    digest_col = generate_temp_column_name()
    with_text = pages.withColumns(
        {text_col: parsed["text"], digest_col: parsed["digest"]}
    )
    join_key = F.struct(
        extract_host("url").alias("host"), F.col(digest_col).alias("digest")
    )
    return enrich_from_lookup(
        with_text, join_key, removals, partial(_remove_boilerplate, F.col(text_col))
    ).drop(text_col, digest_col)


def _compare_neighbours(outlines: DataFrame) -> DataFrame:
    adjacent = with_previous(outlines, "place", outlines.columns).where(
        "previous.place.host = place.host"
    )
    pair = F.struct(*outlines.columns), F.col("previous")
    directed_pairs = (
        F.struct(page.alias("own"), other.alias("other"))
        for page, other in (pair, pair[::-1])
    )
    compare_udf = text_udf(_compare_outlines, _COMPARISON_SCHEMA)
    return adjacent.select(F.inline(F.array(*directed_pairs))).select(
        F.struct("own.place.host", "own.place.digest").alias("page"),
        F.struct("other.place.host", "other.place.digest").alias("neighbour"),
        "own.place.path",
        F.expr("other.place > own.place").alias("is_later"),
        compare_udf(
            "own.outline", "other.outline", "own.place.path", "other.place.path"
        ).alias("found"),
    )


def _select_lines_to_remove(comparisons: DataFrame, max_overlap: float) -> DataFrame:
    overlap = F.col("found.share")
    priority = F.when(
        overlap <= max_overlap,
        F.struct(overlap > 0.5, -F.col("found.nearness"), "is_later"),
    )
    best_matches = comparisons.groupBy("page").agg(
        F.min_by("found", priority).alias("found")
    )
    joined = best_matches.join(
        _find_template_prose(comparisons.where(overlap <= max_overlap)).hint("merge"),
        "page",
        "left",
    )
    deleted = F.concat("found.deleted", F.coalesce("template", F.array()))
    return joined.select(
        "page", "found.n_shared_lines", deleted.alias("deleted")
    ).where("n_shared_lines > 0")


def _find_template_prose(comparisons: DataFrame) -> DataFrame:
    """Return ``template`` for each page: the indices of prose lines shared by most pages in a parent folder."""
    folder_sizes = (
        _explode_parent_folders(comparisons.select("page", "path").distinct())
        .groupBy("folder")
        .agg(F.count("*").alias("n_pages"))
    )
    folder_lines = _explode_parent_folders(_find_aligned_prose(comparisons)).withColumn(
        "line", F.struct("folder", "hash")
    )
    line_counts = folder_lines.groupBy("folder", "line").agg(F.count("*").alias("n"))
    frequent_lines = lookup(line_counts, folder_sizes.hint("merge"), "folder").where(
        "n >= 3 AND 2 * n > n_pages"
    )
    candidates = lookup(
        folder_lines, frequent_lines.select("line").hint("merge"), "line", "left_semi"
    )
    template_lines = _exclude_common_sentences(
        candidates.dropDuplicates(["page", "hash"]), comparisons
    )
    return template_lines.groupBy("page").agg(
        F.flatten(F.collect_list("numbers")).alias("template")
    )


def _exclude_common_sentences(
    candidates: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Exclude sentences that neighbours share across the corpus, which can dominate a small folder by chance."""
    shared_hashes = comparisons.select(
        "page", F.explode("found.prose.hash").alias("hash")
    ).distinct()
    totals = shared_hashes.groupBy("hash").agg(F.count("*").alias("n_pages"))
    counts = (
        candidates.groupBy("hash")
        .agg(F.count("*").alias("n"))
        .join(totals.hint("merge"), "hash")
    )
    return lookup(
        candidates,
        counts.where("2 * n >= n_pages").select("hash").hint("merge"),
        "hash",
        "left_semi",
    )


def _find_aligned_prose(comparisons: DataFrame) -> DataFrame:
    """Return the ``numbers`` of prose lines aligned across three adjacent pages, per page and ``hash``."""
    shared = comparisons.select(
        "page", "path", "neighbour", "is_later", F.inline("found.prose")
    )
    by_middle_page = shared.withColumn(
        "middle", F.explode(F.array("page", "neighbour"))
    ).groupBy("middle", "hash")
    lines = by_middle_page.agg(
        F.collect_set(F.struct(F.col("page") == F.col("middle"), "is_later")).alias(
            "comparisons"
        ),
        F.collect_list(F.struct("page", "path", "number")).alias("places"),
    )
    # Require all four comparisons: the middle page against each neighbour, in both directions.
    aligned_lines = lines.where(F.size("comparisons") == 4).select(
        "hash", F.inline("places")
    )
    return aligned_lines.groupBy("page", "path", "hash").agg(
        F.collect_set("number").alias("numbers")
    )


def _explode_parent_folders(pages: DataFrame) -> DataFrame:
    """Explode each row into one row per ancestor ``folder`` of its page, starting at the host's root."""
    depths = F.sequence(
        F.lit(1), F.greatest(F.regexp_count("path", F.lit("/")), F.lit(1))
    )
    folder = F.xxhash64("page.host", F.expr("substring_index(path, '/', depth)"))
    return (
        pages.withColumn("depth", F.explode(depths))
        .withColumn("folder", folder)
        .drop("depth", "path")
    )


def _remove_boilerplate(text: Column, verdict: Column) -> Column:
    def remove_blocks(blocks: Column) -> Column:
        retained = F.array_except(
            F.sequence(F.lit(0), F.size(blocks) - 1), verdict["deleted"]
        )
        return F.array_join(
            F.transform(retained, lambda index: blocks[index]), BLOCK_BREAK
        )

    cleaned = F.when(
        F.size(verdict["deleted"]) > 0, let(F.split(text, BLOCK_BREAK), remove_blocks)
    ).otherwise(text)
    return F.struct(
        cleaned.alias("text"),
        F.coalesce(verdict["n_shared_lines"], F.lit(0)).alias("n_shared_lines"),
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    """Parse each page into its text without marked boilerplate, an outline of all lines, and the outline's digest."""
    texts, outlines = [], []
    for lines in map(text_lines, pages.to_pylist()):
        texts.append(
            BLOCK_BREAK.join(text for text, kind in lines if kind != FURNITURE)
        )
        outline = [
            (int.from_bytes(_digest(text.encode())[:8]), len(text), kind)
            for text, kind in lines
        ]
        outlines.append(np.array(outline, _OUTLINE_LINE_DTYPE).tobytes())
    return to_struct_array(
        text=texts, outline=outlines, digest=[_digest(outline) for outline in outlines]
    )


def _digest(content: bytes) -> bytes:
    return hashlib.blake2b(content, digest_size=16).digest()


def _compare_outlines(*columns: pa.Array) -> pa.Array:
    comparisons = map(
        _compare_outline_pair, *(column.to_pylist() for column in columns)
    )
    overlap, prefix_len, n_shared, deleted, prose = zip(*comparisons, strict=True)
    deleted = pa.array(deleted, pa.list_(pa.int32()))
    prose = pa.array(prose, pa.list_(_PROSE_LINE_TYPE))
    return to_struct_array(
        share=overlap,
        nearness=prefix_len,
        n_shared_lines=n_shared,
        deleted=deleted,
        prose=prose,
    )


def _compare_outline_pair(
    outline: bytes, other: bytes, path: str, other_path: str
) -> tuple[float, int, int, list[int], list]:
    """Align two outlines, listing shared unmarked and prose lines separately. Indices skip marked boilerplate."""
    lines = np.frombuffer(outline, _OUTLINE_LINE_DTYPE)
    aligned = longest_common_subsequence(
        lines["hash"], np.frombuffer(other, _OUTLINE_LINE_DTYPE)["hash"]
    )
    is_shared = np.zeros(len(lines), bool)
    is_shared[aligned] = True
    is_content = lines["kind"] != FURNITURE
    lines = lines[is_content]
    is_shared = is_shared[is_content]
    overlap = float(lines["length"][is_shared].sum() / max(lines["length"].sum(), 1))
    deleted = np.flatnonzero(is_shared & (lines["kind"] == UNMARKED)).tolist()
    prose_indices = np.flatnonzero(is_shared & (lines["kind"] == PROSE))
    prose = list(
        zip(
            prose_indices.tolist(),
            lines["hash"][prose_indices].astype(np.int64).tolist(),
            strict=True,
        )
    )
    return (
        overlap,
        len(os.path.commonprefix([path, other_path])),
        len(aligned),
        deleted,
        prose,
    )
