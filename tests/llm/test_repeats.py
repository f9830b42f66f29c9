import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platbook.llm import queries
from platbook.llm.arrays import expand_ranges
from platbook.llm.prefix_free import Parse, argsort_suffixes
from platbook.llm.repeats import remove_repeats, repeated_passages, repeated_spans
from platbook.llm.words import TextBuffer
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_supplied_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows, supplied_data_dir

blocks = st.sampled_from(
    [b"\0", b"\n", b"a", b"b", b"\xff", b"abcabcab", b"\0" * 9, b"the same long phrase"]
)


def removed(spark, rows, *args) -> list[tuple]:
    result = remove_repeats(documents(spark, rows), *args)
    return collect_sorted_rows(
        result.selectExpr("doc_id", "n_bytes", "kept", "size(removed)")
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(blocks, min_size=1, max_size=25).map(b"".join), min_size=1, max_size=6
    ),
    st.integers(1, 9),
)
def test_prefix_free_parsing_sorts_suffixes_lexicographically(texts, phrase_bytes):
    buffer = TextBuffer(texts)
    positions, text_indices = expand_ranges(buffer.starts, buffer.ends - buffer.starts)
    suffixes = [
        buffer.raw[start:end]
        for start, end in zip(positions, buffer.ends[text_indices])
    ]
    assert [
        suffixes[i] for i in argsort_suffixes(buffer, positions, phrase_bytes)
    ] == sorted(suffixes)


def test_repetitive_text_has_a_small_dictionary():
    parse = Parse.of(
        TextBuffer([f"{i} {generate_text(1, 400)}".encode() for i in range(50)])
    )
    assert len(np.unique(parse.ranks)) < len(parse.ranks) / 20


def test_repeat_removal_matches_brute_force_on_boundary_and_edge_case_rows(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=3_000))
    at_threshold = letters[:400]
    too_short = letters[500:899]
    split_text = letters[1_000:1_500]
    rows = [
        (1, f"1{at_threshold}2"),
        (2, f"3{at_threshold}4"),
        (3, f"1{too_short}2"),
        (4, f"3{too_short}4"),
        (5, split_text),
    ]
    rows += [
        (6, "0" + split_text[:250]),
        (7, split_text[250:] + "0"),
        (8, f"<{letters[2_000:2_500]}|{letters[2_000:2_500]}>"),
    ]
    rows += [
        (9, f"{letters[2_600:]}é"),
        (10, f"{letters[2_600:]}è"),
        *make_edge_case_rows(),
    ]
    actual = removed(spark, rows)
    assert_same_rows(actual, brute_force.remove_repeated_spans(rows, 400))
    assert {
        (1, 402, b"12", 1),
        (8, 1_003, b"<|>", 2),
        (9, 402, b"\xa9", 1),
        (9001, 0, b"", 0),
    } <= set(actual)


def test_splitting_high_frequency_cores_does_not_change_result(spark):
    rng = random.Random(2)
    passage = generate_text(7, 30)

    def make_padding() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    fragments = (passage[rng.randrange(9) : rng.randrange(30, 200)] for _ in range(200))
    rows = list(
        enumerate(make_padding() + fragment + make_padding() for fragment in fragments)
    )
    assert_same_rows(
        removed(spark, rows, 70, 4), brute_force.remove_repeated_spans(rows, 70)
    )


def test_repeated_word_spans_match_brute_force(spark):
    rng, min_words = random.Random(3), 9
    rows = [
        (i, "".join(rng.choices(["a ", "é\n", "a  ", "word "], k=i))) for i in range(70)
    ]
    windows = [
        (
            doc_id,
            tuple(word[0] for word in words[start : start + min_words]),
            words[start],
            words[start + min_words - 1],
        )
        for doc_id, words in (
            (doc_id, list(re.finditer(rb"\S+", text.encode()))) for doc_id, text in rows
        )
        for start in range(len(words) - min_words + 1)
    ]
    ngram_counts = Counter(ngram for _, ngram, _, _ in windows)
    expected = [
        (doc_id, first.start(), last.end())
        for doc_id, ngram, first, last in windows
        if ngram_counts[ngram] > 1
    ]
    actual = (
        repeated_spans(documents(spark, rows), min_words=min_words)
        .selectExpr("key.doc_id", "inline(spans)")
        .collect()
    )

    def get_covered_offsets(spans) -> set[tuple[int, int]]:
        return {
            (doc_id, offset)
            for doc_id, start, end in spans
            for offset in range(start, end)
        }

    assert 0 < len(expected) < len(windows) and get_covered_offsets(
        actual
    ) == get_covered_offsets(expected)


def test_query_digests_match_brute_force(spark):
    data_dir = supplied_data_dir("sf0.001")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            n_spans,
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, deduplicated, n_spans in brute_force.remove_repeated_spans(
            load_supplied_rows(spark, data_dir), 400
        )
    ]
    assert_same_rows(
        collect_sorted_rows(queries.exact_repeat_dedup(spark, data_dir)), expected
    )


def test_query_reports_repeated_passages_below_removal_byte_threshold(spark, tmp_path):
    passage = " ".join(f"é{i}" for i in range(50))
    too_short = " ".join(f"b{i}" for i in range(49))
    wrapped = passage.replace(" ", "\r\n")
    long_text = generate_text(5, 200)
    rows = [
        (1, f"one {passage} two {passage}"),
        (2, f"three {wrapped} four"),
        (3, f"five {too_short}"),
        (4, too_short),
    ]
    rows += [(5, long_text), (5, long_text), (6, None), (None, passage)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.exact_repeat_dedup(spark, str(tmp_path))

    passage_size = len(passage.encode())
    long_size = len(long_text.encode())
    expected = [
        (1, 0, 2 * passage_size, 2),
        (2, 0, len(wrapped.encode()), 1),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]
    expected += [
        (5, long_size, long_size, 1),
        (5, long_size, long_size, 1),
        (6, 0, 0, 0),
        (None, 0, passage_size, 1),
    ]
    assert (
        collect_sorted_rows(
            result, "doc_id", "n_removed", "n_passage_bytes", "n_passages"
        )
        == expected
    )


def test_passages_with_high_frequency_cores_match_brute_force(spark):
    rng = random.Random(4)
    rows = [
        (i, "".join(rng.choices(["a ", "é\n", "a  ", "word "], k=i))) for i in range(70)
    ]
    result = repeated_passages(documents(spark, rows), 9, 4).selectExpr(
        "key.doc_id", "inline(spans)"
    )
    assert collect_sorted_rows(result) == brute_force.repeated_passages(rows, 9) != []


def test_rejects_repeat_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least"):
        remove_repeats(documents(spark, []), 3)
