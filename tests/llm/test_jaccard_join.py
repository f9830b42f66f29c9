import random
from fractions import Fraction

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platbook.llm import jaccard_join, queries, sql
from platbook.llm.jaccard_join import (
    SimilarityConfig,
    jaccard_components,
    jaccard_links,
)
from platbook.llm.token_groups import TokenGroup
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

COLUMNS = ("doc_id", "n_shingles", "component_id")

token_sets = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=10)


def make_token_group(sets: list[set]) -> TokenGroup:
    return TokenGroup.of([np.array(sorted(tokens), np.uint64) for tokens in sets])


@settings(deadline=None)
@given(
    token_sets,
    token_sets,
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_token_group_links_and_size_bounds_have_no_false_negatives(
    left_sets, right_sets, threshold
):
    left = make_token_group(left_sets)
    right = make_token_group(right_sets)
    pairs = [
        (i, a, j, b) for i, a in enumerate(left_sets) for j, b in enumerate(right_sets)
    ]
    linked = [
        (i, a, j, b) for i, a, j, b in pairs if len(a & b) >= threshold * len(a | b)
    ]
    assert list(zip(*left.links(right, threshold)[:2])) == [
        (i, j) for i, _, j, _ in linked
    ]

    probe_indices, min_sizes, max_sizes = left.probes(
        np.arange(len(left.tokens)), threshold
    )
    min_size, max_size = right.admitted_sizes(threshold)
    for _, a, _, b in (link for link in linked if len(link[1]) <= len(link[3])):
        probes = zip(left.tokens[probe_indices], min_sizes, max_sizes)
        assert any(token in b and low <= len(a) <= high for token, low, high in probes)
        assert min_size <= len(a) <= max_size


def test_components_match_brute_force_on_clusters_chains_and_edge_cases(spark):
    base = generate_text(1, 150)
    words = generate_text(2, 400).split()
    rows = [(i, apply_random_edits(base, i % 9, i)) for i in range(90)]
    rows += [
        (200 - step, " ".join(words[10 * step : 10 * step + 100])) for step in range(20)
    ]
    rows += [
        (300 + i, f"{generate_text(3, 30)} {generate_text(300 + i, i)}")
        for i in range(25)
    ]
    # A Jaccard similarity of 6/8 meets the threshold; 5/7 does not.
    rows += [(400, "a b c d e f g h i j"), (401, "A B C D E F G H I J k l")]
    rows += [
        (402, "m n o p q r s t u"),
        (403, "m n o p q r s t u v w"),
        *make_edge_case_rows(),
    ]
    actual = collect_sorted_rows(
        jaccard_components(documents(spark, rows), SimilarityConfig(group_members=6)),
        *COLUMNS,
    )
    assert_same_rows(actual, brute_force.components(rows))
    assert {
        (401, 8, 400),
        (403, 7, 403),
        (9005, 1, 9004),
        (9002, 0, 9002),
        (None, 0, None),
    } <= set(actual)


def test_links_are_complete_when_every_token_is_common(spark):
    rng = random.Random(5)
    texts = sorted(
        {
            " ".join(sorted(rng.sample("abcdefghijklmnop", rng.randint(2, 9))))
            for _ in range(150)
        }
    )
    docs = documents(spark, [*enumerate(texts), (999, texts[0])])
    config = SimilarityConfig(1, 0.7, group_members=4)
    links = brute_force.links(
        [brute_force.shingles(text, 1) for text in texts], Fraction(7, 10)
    )
    expected = [(999, 0, 1.0), *((b, a, similarity) for a, b, similarity in links)]
    assert_same_rows(collect_sorted_rows(jaccard_links(docs, config)), expected)
    expected = brute_force.components(
        [*enumerate(texts), (999, texts[0])], 1, Fraction(7, 10)
    )
    assert_same_rows(
        collect_sorted_rows(jaccard_components(docs, config), *COLUMNS), expected
    )


def test_large_cluster_avoids_all_pairs_group_comparison(spark, monkeypatch):
    pair_counts = []
    original_open = jaccard_join._open

    def open_spy(pairs, *args, **kwargs):
        pair_counts.append(pairs.distinct().count())
        return original_open(pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_open", open_spy)
    docs = documents(
        spark,
        [(i, apply_random_edits(generate_text(1, 200), 2, i)) for i in range(1_200)],
    )
    assert set(
        collect_sorted_rows(
            jaccard_components(docs, SimilarityConfig(group_members=8)), "component_id"
        )
    ) == {(0,)}
    n_groups = 1_200 // 8
    assert sum(pair_counts) < 20 * n_groups and pair_counts[-1] == 0


def test_query_matches_reference_sql(spark, supplied):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{supplied}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.NEAR_DUPLICATE_COMPONENTS).fetchall()
    assert_same_rows(
        collect_sorted_rows(queries.near_duplicate_components(spark, supplied)),
        expected,
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
