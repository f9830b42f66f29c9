import base64
import random

import zstandard

import corpus_pipeline
from platbook.llm import quality, queries
from platbook.llm.quality import CompressionBands, fit_bands, evaluate_quality
from platbook.llm.tables import fit_labelled_bands
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_supplied_rows,
)
from tests.support import (
    assert_same_rows,
    initial_plan,
    collect_sorted_rows,
    force_shuffle,
    supplied_data_dir,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def noise(n_bytes: int) -> str:
    """Return base64-encoded random bytes that simulate an encoded file."""
    return base64.encodebytes(random.Random(n_bytes).randbytes(n_bytes)).decode()


def test_metrics_match_brute_force_on_boundary_and_edge_case_rows(spark):
    phrase = "a b c d e f g h i"
    rows = [
        (1, generate_text(1, 19)),
        (2, generate_text(1, 20)),
        (3, f"{phrase} {generate_text(2, 42)} {phrase}"),
    ]
    rows += [
        (4, f"{phrase} {generate_text(2, 41)} {phrase}"),
        (5, "<#>\nx\n \n \nx\r\nx\n\n"),
        *make_edge_case_rows(),
    ]
    actual = collect_sorted_rows(
        evaluate_quality(documents(spark, rows)), *METRIC_COLUMNS
    )
    assert_same_rows(
        actual,
        [(doc_id, *brute_force.base_quality_metrics(text)) for doc_id, text in rows],
    )
    assert [row[-1] for row in actual if row[0] in (1, 2, 3, 4)] == [
        True,
        False,
        False,
        True,
    ]


def test_compression_bands_reject_low_quality_text_that_passes_base_rules(spark):
    repetitive_text = "\n".join(
        f"entry number {i} of the table is unchanged" for i in range(200)
    )
    texts = [
        generate_text(1, 40),
        generate_text(2, 5_000),
        repetitive_text,
        noise(3_000),
        f"{generate_text(3, 2_000)}\n{repetitive_text}",
        None,
    ]
    actual = collect_sorted_rows(
        evaluate_quality(documents(spark, enumerate(texts))),
        "doc_id",
        "kept",
        "reason",
        "compression_ratio",
    )
    reasons = [None, None, "repetitive", "incompressible", "odd_chunks", "too_short"]
    assert [row[1:3] for row in actual] == [
        (reason is None, reason) for reason in reasons
    ]
    compressed = zstandard.ZstdCompressor(level=3, write_content_size=False).compress(
        repetitive_text.encode()
    )
    assert (actual[2][3], actual[5][3]) == (
        len(compressed) / len(repetitive_text),
        None,
    )


def test_compression_ratio_threshold_depends_on_text_length():
    (short_reason, short_ratio, _), (long_reason, long_ratio, _) = (
        CompressionBands().judge([noise(90).encode(), noise(9_000).encode()])
    )
    assert short_ratio > long_ratio
    assert (short_reason, long_reason) == (None, "incompressible")


def test_query_computes_correct_metrics_and_keeps_clean_documents(spark, supplied):
    result = queries.document_quality(spark, supplied)
    expected = [
        (doc_id, *brute_force.base_quality_metrics(text))
        for doc_id, text in load_supplied_rows(spark, supplied)
    ]
    assert_same_rows(collect_sorted_rows(result, *METRIC_COLUMNS), expected)
    clean_docs = result.join(
        spark.read.parquet(f"{supplied}/labels.parquet"), "doc_id"
    ).filter("quality = 1")
    assert clean_docs.filter("kept = base_failed").isEmpty()


def test_fitted_bands_reject_low_quality_and_keep_clean_held_out_documents(spark):
    docs, labels = (
        spark.read.parquet(f"{supplied_data_dir('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_docs = docs.filter("doc_id % 2 = 0")
    test_docs = docs.filter("doc_id % 2 = 1")
    result = evaluate_quality(
        test_docs,
        fit_bands(train_docs, train_docs.join(labels.filter("quality = 1"), "doc_id")),
    )
    predictions = (
        result.filter("NOT base_failed")
        .join(labels, "doc_id")
        .selectExpr("quality", "int(NOT kept) AS lost")
    )
    rejection_rates = dict(
        collect_sorted_rows(predictions.groupBy("quality").avg("lost"))
    )
    assert rejection_rates[0] > 0.7 and rejection_rates[1] < 0.005


def test_query_and_pipeline_reject_most_low_quality_documents_that_pass_base_rules(
    spark, supplied
):
    docs, labels = (
        spark.read.parquet(f"{supplied}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result = queries.document_quality(spark, supplied)
    low_quality_rows = collect_sorted_rows(
        result.join(labels, "doc_id").filter("quality = 0 AND NOT base_failed"), "kept"
    )
    assert low_quality_rows.count((False,)) > len(low_quality_rows) / 2
    filtered_docs = corpus_pipeline.drop_low_quality(spark, docs, supplied)
    assert collect_sorted_rows(filtered_docs, "doc_id") == collect_sorted_rows(
        result.filter("kept"), "doc_id"
    )


def test_label_join_does_not_shuffle_texts(spark, supplied, monkeypatch):
    docs, labels = (
        spark.read.parquet(f"{supplied}/{name}.parquet")
        for name in ("documents", "labels")
    )
    expected = fit_bands(
        docs, docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    )
    plans = []
    original_map_batches = quality.map_batches

    def map_batches_spy(texts, *args):
        plans.append(initial_plan(texts))
        return original_map_batches(texts, *args)

    monkeypatch.setattr(quality, "map_batches", map_batches_spy)
    with force_shuffle(spark, 4):
        assert fit_labelled_bands(docs, supplied) == expected
    assert plans and not any("Exchange" in plan for plan in plans)
