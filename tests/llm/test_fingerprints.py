import pytest

from platbook.llm import fingerprints
from platbook.llm.fingerprints import (
    containment,
    estimate_jaccard,
    sketch,
    sketch_documents,
)
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import final_plan, collect_sorted_rows


def test_sketch_keeps_all_shingle_hashes_below_scale_threshold(spark):
    rows = make_edge_case_rows()
    actual = (
        documents(spark, rows)
        .select("text", sketch("text", scale=1), sketch("text", scale=8))
        .collect()
    )
    assert len(actual) == len(rows)
    for text, all_hashes, sampled_hashes in actual:
        assert len(all_hashes) == len(brute_force.shingles(text))
        assert sampled_hashes == sorted(
            value for value in all_hashes if value + 2**63 < 2**64 // 8
        )


def test_containment_detects_subsets_that_jaccard_misses(spark):
    book = generate_text(1, 40_000)
    chapter = generate_text(2, 800)
    other = generate_text(3, 800)
    rows = [
        (1, chapter, f"{book} {chapter}"),
        (2, f"{chapter} {other}", f"{book} {chapter}"),
        (3, other, book),
    ]
    rows += [(4, None, ""), (5, "", book), (6, chapter, " ".join(chapter.split()))]
    pairs = documents(spark, rows, "id int, a string, b string").withColumns(
        {"a": sketch("a"), "b": sketch("b")}
    )
    _, containments, jaccards = zip(
        *collect_sorted_rows(
            pairs.select("id", containment("a", "b"), estimate_jaccard("a", "b"))
        )
    )
    assert containments == (1.0, pytest.approx(0.5, abs=0.1), 0.0, 1.0, 0.0, 1.0)
    assert max(jaccards[:3]) < 0.03 and jaccards[3:] == (1.0, 0.0, 1.0)


def test_sketches_merge_and_downsample_without_source_text(spark):
    words = generate_text(1, 3_000).split()
    texts = [" ".join(part) for part in (words[:1_504], words[1_500:], words)]
    merged, downsampled, full_sketch, coarse_sketch, hex_sketch = (
        documents(spark, [texts], "a string, b string, c string")
        .select(
            fingerprints.merge(sketch("a"), sketch("b")),
            fingerprints.downsample_sketch(sketch("c"), 50),
            sketch("c"),
            sketch("c", scale=50),
            fingerprints.sketch_to_hex(sketch("c")),
        )
        .first()
    )
    assert (merged, downsampled) == (full_sketch, coarse_sketch)
    assert hex_sketch == "".join(f"{value % 2**64:016X}" for value in full_sketch)


def test_corpus_containment_scores_documents_against_merged_sketch(spark):
    corpus = documents(
        spark, [(doc_id, generate_text(doc_id, 600)) for doc_id in range(20)]
    )
    rows = [
        (1, generate_text(3, 600)),
        (1, generate_text(3, 600)),
        (2, f"{generate_text(4, 600)} {generate_text(77, 600)}"),
        (None, None),
    ]
    scores = collect_sorted_rows(
        fingerprints.compute_corpus_containment(documents(spark, rows), corpus),
        "doc_id",
        "containment",
    )
    assert scores == [(1, 1.0), (2, pytest.approx(0.5, abs=0.12)), (None, None)]


def test_sketch_plan_has_no_python_udf_or_shuffle(spark, supplied):
    plan = final_plan(
        sketch_documents(spark.read.parquet(f"{supplied}/documents.parquet"))
    )
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))
