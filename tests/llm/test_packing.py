import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from platbook.llm import queries
from platbook.llm.packing import CAPACITY, pack_best_fit, pack_documents
from tests.llm.samples import documents, apply_random_edits, generate_text
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"

tags = st.none() | st.integers(0, 4)


def assert_valid_bins(chunks: list, capacity: int) -> int:
    """Assert that no bin has gaps, exceeds capacity or repeats a source or cluster, and return the bin count."""
    bins = defaultdict(list)
    for chunk in sorted(
        (chunk for chunk in chunks if chunk.n_tokens),
        key=lambda chunk: chunk.bin_offset,
    ):
        assert (
            chunk.bin_offset
            == sum(other.n_tokens for other in bins[chunk.bin_id])
            <= capacity - chunk.n_tokens
        )
        for column in ("source", "cluster_id"):
            assert chunk[column] is None or chunk[column] not in [
                other[column] for other in bins[chunk.bin_id]
            ]
        bins[chunk.bin_id].append(chunk)
    return len(bins)


def test_best_fit_skips_tighter_bins_with_conflicts():
    sizes = [8, 7, 6, 5, 2]
    sources = "abcda"
    clusters = [1, 2, 3, 4, 2]
    assert list(pack_best_fit(sizes, sources, clusters, 10)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (2, 6),
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), tags, tags), min_size=1))
def test_best_fit_assigns_each_chunk_to_tightest_compatible_bin(chunks):
    bins = []
    for chunk, (bin_id, offset) in zip(chunks, pack_best_fit(*zip(*chunks), 10)):
        loads = [sum(other[0] for other in bin_chunks) for bin_chunks in bins]
        compatible_bins = [
            i
            for i, bin_chunks in enumerate(bins)
            if loads[i] + chunk[0] <= 10
            and not any(
                chunk[tag] is not None and chunk[tag] == other[tag]
                for other in bin_chunks
                for tag in (1, 2)
            )
        ]
        assert bin_id == max(compatible_bins, key=loads.__getitem__, default=len(bins))
        assert offset == [*loads, 0][bin_id]
        bins = [*bins, []][: max(len(bins), bin_id + 1)]
        bins[bin_id].append(chunk)


def test_skewed_and_edge_case_rows_are_packed_exactly_once_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [
        (n, rng.randrange(1, 260), f"s{rng.randrange(9) * (n % 3)}", n * (n % 4))
        for n in range(600)
    ]
    rows += (
        [(None, 30, None, None)] * 5
        + [(7, 100, "s1", 7)] * 3
        + [(901, None, "s1", 1), (902, 0, None, 2)]
    )
    rows += [(903, 250_001, "s2", 3)]
    packed = pack_documents(documents(spark, rows, SCHEMA), 100, pieces_per_shard=500)
    chunks = packed.collect()
    assert_valid_bins(chunks, 100)
    expected = Counter(
        (doc_id, start, min(100, (n_tokens or 0) - start))
        for doc_id, n_tokens, *_ in rows
        for start in range(0, n_tokens or 1, 100)
    )
    assert (
        Counter((chunk.doc_id, chunk.token_start, chunk.n_tokens) for chunk in chunks)
        == expected
    )
    assert {chunk.doc_id for chunk in chunks if chunk.bin_id is None} == {901, 902}
    assert (
        max(Counter(chunk.bin_id >> 32 for chunk in chunks if chunk.n_tokens).values())
        < 650
    )
    assert collect_sorted_rows(
        pack_documents(documents(spark, rows[::-1], SCHEMA).repartition(5), 100, 500)
    ) == collect_sorted_rows(packed)


def test_query_bin_count_is_close_to_lower_bound(spark, supplied):
    chunks = queries.packed_sequences(spark, supplied).collect()
    n_full_chunks = sum(chunk.n_tokens == CAPACITY for chunk in chunks)
    max_per_source = max(
        Counter(chunk.source for chunk in chunks if chunk.n_tokens < CAPACITY).values()
    )
    lower_bound = max(
        sum(chunk.n_tokens for chunk in chunks) / CAPACITY,
        n_full_chunks + max_per_source,
    )
    assert assert_valid_bins(chunks, CAPACITY) < 1.2 * lower_bound


def test_query_packs_near_duplicates_into_separate_sequences(spark, tmp_path):
    rows = [
        (i, apply_random_edits(generate_text(1, 200), 1, i), f"s{i}") for i in range(3)
    ]
    rows += [(None, generate_text(2, 30), None)] * 2 + [
        (7, " ", None),
        (8, " ", None),
        (9, None, None),
    ]
    documents(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    chunks = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert len(chunks) == len(rows)
    for ids, n_bins in (({0, 1, 2}, 3), ({None}, 2), ({7, 8}, 2)):
        assert len({chunk.bin_id for chunk in chunks if chunk.doc_id in ids}) == n_bins
