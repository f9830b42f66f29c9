from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from platbook.llm import queries
from platbook.llm.chaining import align_chain, chain_anchors
from platbook.llm.passages import find_passages, remove_passages
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    load_supplied_rows,
)
from tests.support import collect_sorted_rows


@settings(deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=8)
)
def test_first_chain_is_optimal_and_each_anchor_is_used_once(anchors):
    def is_increasing(chain) -> bool:
        return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(chain))

    def score(chain) -> int:
        return 15 * len(chain) - (sum(chain[-1]) - sum(chain[0]))

    chains = list(chain_anchors(anchors, reward=15))
    candidates = (
        subset
        for size in range(len(anchors))
        for subset in combinations(sorted(anchors), size + 1)
    )
    assert score(chains[0]) == max(map(score, filter(is_increasing, candidates)))
    assert all(map(is_increasing, chains)) and sorted(sum(chains, [])) == sorted(
        anchors
    )


def test_alignment_returns_boundaries_and_edit_count():
    passage = generate_text(1, 80).split()
    edited = [
        *passage[:10],
        "new",
        *passage[10:40],
        "other",
        *passage[41:68],
        *passage[69:],
    ]
    words = ["x"] * 9 + edited + ["x"] * 9
    source = ["y"] * 20 + passage + ["y"] * 20
    assert list(align_chain(words, source, [(30, 40), (60, 70)], 0.8)) == [
        (9, 89, 20, 100, 3)
    ]


def test_alignment_splits_where_texts_diverge():
    first = generate_text(1, 60).split()
    second = generate_text(2, 60).split()
    words = first + ["x"] * 30 + second
    source = first + ["y"] * 30 + second
    alignments = align_chain(
        words, source, [(5, 5), (50, 50), (95, 95), (140, 140)], 0.8
    )
    assert sorted(alignments) == [(0, 60, 0, 60, 0), (90, 150, 90, 150, 0)]


def test_removes_duplicate_passages_from_all_but_first_document(spark):
    passage = generate_text(1, 200)
    at_threshold = generate_text(2, 50)
    too_short = generate_text(3, 49)
    boilerplate = [generate_text(20 + i, 14) for i in range(5)]
    rows = [
        (i, f"{generate_text(30 + i, 40)} {line} {generate_text(40 + i, 40)}")
        for i, line in enumerate(boilerplate)
    ]
    rows += [
        (
            10,
            f"{generate_text(4, 70)} {passage} {generate_text(5, 70)} {at_threshold} {generate_text(6, 70)} {too_short} {generate_text(7, 70)}",
        ),
        (11, f"déjà vu {passage.replace('a', 'A')} again"),
        (12, f"a b c d e f {at_threshold} g h i j k l"),
        (13, f"m n o p q r {too_short} s t u v w x"),
        (14, " ".join(boilerplate)),
        (15, "\n".join(boilerplate)),
        (16, "la " * 700),
        *make_edge_case_rows(),
    ]
    actual = collect_sorted_rows(
        remove_passages(documents(spark, rows)),
        "doc_id",
        "text",
        "source_ids",
        "n_shared",
    )
    by_id = {row[0]: row[1:] for row in actual}
    texts = dict(rows)
    assert len(actual) == len(rows)
    assert by_id[10] == (
        texts[10],
        [],
        len(passage.encode()) + len(at_threshold.encode()),
    )
    assert by_id[11] == ("déjà vu  again", [10], len(passage.encode()))
    assert by_id[12][0] == "a b c d e f  g h i j k l"
    assert (by_id[15][:2], by_id[16][:2], by_id[9011][:2]) == (
        ("", [14]),
        (" ", [-9008]),
        (" end", [9010]),
    )
    assert all(
        by_id[doc_id] == (texts[doc_id], [], 0)
        for doc_id in (0, 4, 13, 9001, 9002, 9003, 9006, 9009)
    )


def test_edited_copies_of_common_passage_align_to_first_occurrence(spark):
    passage = generate_text(1, 150)
    rows = [
        (i, f"{generate_text(100 + i, 30)} {apply_random_edits(passage, min(i, 8), i)}")
        for i in range(120)
    ]
    matches = find_passages(documents(spark, rows)).collect()
    assert len(matches) < 2 * len(rows)
    assert {
        row.key.doc_id
        for row in matches
        if row.source.doc_id == 0 and row.n_words > 130
    } == set(range(1, 120))
    for row in matches[:20]:
        words = rows[row.key.doc_id][1].encode()[row.start : row.end].split()
        source = (
            rows[row.source.doc_id][1]
            .encode()[row.source_start : row.source_end]
            .split()
        )
        assert (
            1 - brute_force.edit_distance(words, source) / max(len(words), len(source))
            >= row.identity
            >= 0.8
        )


def replaced(words: list[str], positions) -> list[str]:
    return [f"changed{i}" if i in positions else word for i, word in enumerate(words)]


def make_row_with_passage(doc_id: int, words: list[str]) -> tuple[int, str]:
    """Return a row that surrounds the passage with filler words unique to this document."""
    filler = [f"filler{doc_id}x{i}" for i in range(40)]
    return doc_id, " ".join([*filler[:20], *words, *filler[20:]])


def test_finds_passage_despite_partial_matches_in_earlier_documents(spark):
    halves = [slice(0, 44), slice(36, 80)]
    cases = [
        (60, [30], [slice(0, 45)]),
        (80, [20, 60], halves),
        (55, [], [slice(0, 48), slice(7, 55)]),
    ] * 8
    cases += [
        (80, [20, 60], halves * 20),
        (55, [], [slice(0, 48), slice(7, 55)] * 20),
        (52, [], [slice(0, 49)] * 40),
    ]
    rows, expected = [], []
    for case, (n_words, edits, fragments) in enumerate(cases):
        words, base_id = generate_text(case, n_words).split(), 100 * case
        rows += [
            make_row_with_passage(base_id + i, words[fragment])
            for i, fragment in enumerate(fragments)
        ]
        rows += [
            make_row_with_passage(base_id + 98, words),
            make_row_with_passage(base_id + 99, replaced(words, edits)),
        ]
        expected.append((base_id + 99, base_id + 98, n_words))
    matches = find_passages(documents(spark, rows)).collect()
    assert (
        sorted((row.key.doc_id, row.source.doc_id, row.n_words) for row in matches)
        == expected
    )


def test_finds_short_passages_down_to_minimum_identity(spark):
    cases = [
        (60, range(6, 55, 6)),
        (50, range(2, 50, 5)),
        (100, range(2, 100, 5)),
        (50, [1, 48]),
    ] * 10
    rows = []
    for case, (n_words, edits) in enumerate(cases):
        words = generate_text(case, n_words).split()
        rows += [
            make_row_with_passage(2 * case, words),
            make_row_with_passage(2 * case + 1, replaced(words, edits)),
        ]
    actual = {
        (row.source.doc_id, row.key.doc_id)
        for row in find_passages(documents(spark, rows)).collect()
    }
    assert actual == {(2 * case, 2 * case + 1) for case in range(len(cases))}


def test_query_deduplicates_shared_passages_and_preserves_other_documents(
    spark, supplied
):
    def find_docs_repeating_earlier_ngrams(n: int) -> set[int]:
        first_seen, duplicate_ids = {}, set()
        for doc_id, text in sorted(load_supplied_rows(spark, supplied)):
            words = text.lower().split()
            hashes = (
                hash(tuple(words[start : start + n]))
                for start in range(len(words) - n + 1)
            )
            duplicate_ids |= {
                doc_id
                for ngram_hash in hashes
                if first_seen.setdefault(ngram_hash, doc_id) != doc_id
            }
        return duplicate_ids

    modified_ids = {
        row.doc_id
        for row in queries.fuzzy_passage_dedup(spark, supplied)
        .filter("n_removed > 0")
        .collect()
    }
    assert (
        find_docs_repeating_earlier_ngrams(50)
        <= modified_ids
        <= find_docs_repeating_earlier_ngrams(12)
    )
