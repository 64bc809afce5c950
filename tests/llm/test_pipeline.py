import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    make_corpus_table,
    preserves_conflicting_columns,
    generate_words,
    table,
    text,
    with_conflicting_columns,
    words_in,
)
from tillhouse.sources.scratch import materialize

ITEM = text("item", 25)
STORY = text("story", 300)
LISTING = "\n".join(generate_words("listing", 40))


def write_corpus(output_dir, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            make_corpus_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def corpus_dir(tmp_path) -> str:
    examples = [
        (
            n,
            " ".join(generate_words(n, 30, 50)) + " fogwit" * (n % 2),
            "en",
            "ab"[n % 4 // 2],
        )
        for n in range(80)
    ]
    labels = [(n, 1, n % 2) for n in range(80)]
    return write_corpus(
        tmp_path, documents=examples, labels=labels, benchmark=[(1, ITEM)]
    )


def test_each_stage_drops_its_target_document_and_preserves_edge_case_rows(
    spark, corpus_dir
):
    clean = {
        1: STORY,
        2: LISTING,
        3: None,
        4: "",
        5: f"its own line\n{LISTING}",
        6: text(6, 50_000),
        None: "no id",
    }
    cases = {
        "toxicity": (11, "you fogwit"),
        "line_dedup": (12, LISTING),
        "near_duplicates": (13, f"{STORY} again"),
        "decontamination": (14, f"{text(14, 99)} {ITEM}"),
    }
    docs = with_conflicting_columns(
        table(spark, "documents", [*clean.items(), *cases.values(), (1, STORY)]),
        "toxic",
    )
    columns = docs.columns
    remaining_ids = {*clean, *(doc_id for doc_id, _ in cases.values())}
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
        remaining_ids.remove(cases[name][0])
        assert (
            docs.columns == columns
            and {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
        )

    rows = docs.collect()
    pieces = mix_stage(spark, docs, corpus_dir).collect()
    assert len(rows) == len(clean) and preserves_conflicting_columns(rows + pieces)
    assert {row.doc_id for row in rows if row.text != clean[row.doc_id]} == {5}
    assert all(
        row.n_chars == len(row.text) and row.toxic == "mine"
        for row in rows + pieces
        if row.text is not None
    )
    assert sorted(words_in(" ".join(row.text for row in pieces))) == sorted(
        sum((words_in(r.text) for r in rows), [])
    )


def test_pipeline_mixes_clean_documents_by_source_weight(spark, corpus_dir):
    pieces_pdf = corpus_pipeline.run(spark, corpus_dir).toPandas()
    assert (pieces_pdf.doc_id % 2 == 0).all()
    assert pieces_pdf.groupby("source").n_words.sum().to_dict() == {
        "a": round(1200 * 5 / 7),
        "b": round(1200 * 2 / 7),
    }


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
