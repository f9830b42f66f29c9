import numpy as np
import pytest

from platbook.llm import holders


def make_repetitive_contexts(
    size: int, max_run_length: int, vocab_size: int
) -> np.ndarray:
    """Generate synthetic contexts with a long run of word id 1 between runs of two other words."""
    rng = np.random.default_rng(size)
    contexts = (
        rng.integers(2, vocab_size, (size, 2)).repeat(50, axis=1).astype(np.uint8)
    )
    for row in contexts:
        start = rng.integers(30, 51)
        row[start : start + rng.integers(30, max_run_length)] = 1
    return contexts


def matches(contexts: np.ndarray, max_matches: int) -> list[tuple[int, int]]:
    size = len(contexts)
    return sorted(
        zip(
            *holders._find_matches(
                contexts, np.zeros(size, int), np.arange(size), 0.8, max_matches
            )
        )
    )


def test_repetitive_contexts_avoid_all_pairs_comparison(monkeypatch):
    pair_counts = []
    original_compare = holders._share_neighbours

    def compare_spy(left, right, min_identity):
        pair_counts.append(len(left))
        return original_compare(left, right, min_identity)

    monkeypatch.setattr(holders, "_share_neighbours", compare_spy)
    assert matches(make_repetitive_contexts(300, 50, 256), 2)
    assert sum(pair_counts) < 0.05 * 300 * 299 / 2


@pytest.mark.parametrize("count", [2, 200])
def test_indexed_search_matches_brute_force(count):
    rng = np.random.default_rng(1)
    contexts = make_repetitive_contexts(120, 60, 9)
    edit_mask = rng.random(contexts.shape) < rng.choice([0, 0.15], (120, 1))
    contexts[edit_mask] = rng.integers(2, 256, edit_mask.sum())
    contexts[::7, 85:] = 0
    left, right = np.tril_indices(120, -1)
    may_align = holders._may_align(contexts[left], contexts[right], 0.8)
    expected = [
        (row, candidate)
        for row in range(120)
        for candidate in right[may_align & (left == row)][:count]
    ]
    assert 0 < may_align.mean() < 0.5
    assert (
        matches(contexts, count)
        == matches(contexts.astype(np.uint16) * 257, count)
        == expected
    )


def test_rare_seed_occurrences_are_matched_without_index(monkeypatch):
    indexed_counts = []
    original_index = holders._rare_triples

    def index_spy(contexts, *args):
        indexed_counts.append(len(contexts))
        return original_index(contexts, *args)

    monkeypatch.setattr(holders, "_rare_triples", index_spy)
    contexts = make_repetitive_contexts(200, 60, 9)
    rows = np.arange(200)
    group_starts = np.where((rows >= 40) & (rows < 120), 40, rows - rows % 4)
    left, right = np.nonzero(
        (group_starts[:, None] == group_starts) & (rows[:, None] > rows)
    )
    may_align = holders._may_align(contexts[left], contexts[right], 0.8)
    expected = [
        (row, candidate)
        for row in rows
        for candidate in right[may_align & (left == row)][:2]
    ]
    assert (
        sorted(
            zip(
                *holders._find_matches(
                    contexts, group_starts, rows - group_starts, 0.8, 2
                )
            )
        )
        == expected
    )
    assert indexed_counts == [80]
