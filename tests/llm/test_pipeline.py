"""Tests for the corpus pipeline. The toxic documents use a made-up word in place of a real insult."""

import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platbook.llm import warc
from platbook.llm.bpe import encode_documents
from platbook.llm.fingerprints import sketch_documents
from platbook.llm.licenses import scan_licenses
from platbook.llm.passages import remove_passages
from platbook.llm.vocabulary import Vocabulary
from platbook.storage.scratch import materialize
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

PASSAGE = generate_text(1, 120)
STAGES = dict(corpus_pipeline.STAGES)


def table(spark, rows):
    docs = documents(spark, rows)
    return docs.withColumns(
        {"source": F.expr("string(nullif(doc_id % 7, 0))"), "n_chars": F.length("text")}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Create a data directory with 40 clean documents, 20 toxic ones and one case per downstream stage."""
    rows = [
        (i, generate_text(100 + i, 60) + " quorx" * 3 * (i >= 40)) for i in range(60)
    ]
    rows += [
        (60, "too short"),
        (61, generate_text(2, 300)),
        (62, apply_random_edits(generate_text(2, 300), 3, 1)),
        (63, generate_text(2, 300)),
    ]
    rows += [(64, f"{generate_text(3, 200)} {PASSAGE}"), (65, PASSAGE), (66, None)]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(i, 1, int(i >= 40)) for i in range(5, 55)]
    documents(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def test_pipeline_applies_all_stages(spark, folder):
    token_counts = dict(
        collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "n_tokens")
    )
    assert set(token_counts) == {*range(40), 61, 64}
    assert token_counts[64] < 0.8 * token_counts[61]


def test_filters_preserve_columns_and_evaluate_edge_case_rows_by_text(spark, folder):
    docs = table(spark, make_edge_case_rows())
    assert collect_sorted_rows(
        STAGES["toxicity"](spark, docs, folder)
    ) == collect_sorted_rows(docs)
    expected = docs.filter(
        "length(text) > 100 AND coalesce(doc_id, 0) NOT IN (-9008, 9009)"
    )
    assert collect_sorted_rows(
        STAGES["quality_rules"](spark, docs, folder)
    ) == collect_sorted_rows(expected)


def test_jaccard_dedup_keeps_one_edge_case_row_per_cluster(spark, folder):
    rows = make_edge_case_rows()
    expected = {
        row
        for row in rows
        if row[0] not in (9005, 9011) and row != (None, generate_text(901, 120))
    }
    assert collect_sorted_rows(
        STAGES["jaccard_join"](spark, table(spark, rows), folder)
    ) == collect_sorted_rows(table(spark, expected))


def test_suffix_array_dedup_preserves_valid_utf8_and_drops_emptied_documents(
    spark, folder
):
    rows = [(1, f"1{PASSAGE}é1"), (2, f"2{PASSAGE}è2"), *make_edge_case_rows()]
    affected_rows = {
        row
        for row in rows
        if row[0] in (1, 2, -9008, 9009, 9010, 9011)
        or row[1] == generate_text(901, 120)
    }
    expected = [(1, "11"), (2, "22"), (9011, " end"), *(set(rows) - affected_rows)]
    assert collect_sorted_rows(
        STAGES["suffix_array_dedup"](spark, table(spark, rows), folder)
    ) == collect_sorted_rows(table(spark, expected))


def test_removes_fifty_word_repeats_regardless_of_byte_length(spark, folder):
    passage = generate_text(4, 50)
    too_short = generate_text(5, 49)
    letters = " ".join(string.ascii_letters[:50])
    assert len(passage.encode()) < 400
    rows = [
        (1, f"é {passage} 1"),
        (2, f"2 {'\t'.join(passage.split())}"),
        (3, f"3 {too_short} 3"),
    ]
    rows += [(4, f"4 {too_short} 4"), (5, f"5 {letters} 5"), (None, letters)]
    expected = [(1, "é  1"), (2, "2 "), *rows[2:4], (5, "5  5")]
    assert collect_sorted_rows(
        STAGES["suffix_array_dedup"](spark, table(spark, rows), folder)
    ) == collect_sorted_rows(table(spark, expected))


def test_packing_retains_all_edge_case_rows(spark, folder):
    chunks = (
        STAGES["best_fit_packing"](spark, table(spark, make_edge_case_rows()), folder)
        .filter("token_start = 0")
        .collect()
    )
    assert len(chunks) == len(make_edge_case_rows())
    assert {chunk.doc_id for chunk in chunks if chunk.bin_id is None} == {
        9001,
        9002,
        None,
    }


def test_every_stage_handles_empty_input(spark, folder):
    docs = table(spark, [])
    for stage in STAGES.values():
        assert docs.columns == table(spark, []).columns
        docs = materialize(stage(spark, docs, folder))
        assert docs.isEmpty()


def test_standalone_operators_handle_empty_input(spark, tmp_path):
    docs = documents(
        spark,
        [],
        "doc_id long, text string, path string, page_id long, url string, html string",
    )
    warc.write_archives(docs, str(tmp_path / "archives"))
    pages = warc.list_pages(warc.read_archives(spark, str(tmp_path / "archives")))
    encoded = encode_documents(docs, Vocabulary.load())
    for result in (
        sketch_documents(docs),
        scan_licenses(docs),
        remove_passages(docs),
        encoded,
        pages,
    ):
        assert result.collect() == []
