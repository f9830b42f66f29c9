"""Collinear chaining of seed matches between two texts, and word-level alignment of the resulting chains.

An *anchor* is a pair of word positions, one in each text, at which the same seed starts.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise, product
from typing import NamedTuple

type Anchor = tuple[int, int]
type Extension = tuple[int, int, int]

# Split an alignment where the gap between two anchors needs more than this many edits.
MAX_GAP_EDITS = 16
# Stop extending after this many edits without a score improvement.
_MAX_STALLED_STEPS = 4
_NO_CHAIN = (float("-inf"), -1)


class Alignment(NamedTuple):
    """Two half-open word ranges and the number of substitutions, insertions and deletions that align them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )

    def extended(self, left: Extension, right: Extension) -> "Alignment":
        start, end, source_start, source_end, edits = self
        edits += left[2] + right[2]
        return Alignment(
            start - left[0],
            end + right[0],
            source_start - left[1],
            source_end + right[1],
            edits,
        )


class MaxFenwickTree:
    """Fenwick tree for exclusive prefix-maximum queries, with O(log n) queries and updates."""

    def __init__(self, size: int):
        self._nodes = [_NO_CHAIN] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        node = position + 1
        nodes = self._nodes
        size = len(self._nodes)
        while node < size and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def below(self, position: int) -> tuple[float, int]:
        best, nodes = _NO_CHAIN, self._nodes
        while position:
            if nodes[position] > best:
                best = nodes[position]
            position &= position - 1
        return best


def chain_anchors(anchors: Iterable[Anchor], reward: float) -> Iterator[list[Anchor]]:
    """Group anchors into chains whose positions increase in both texts, yielding the highest-scoring first.

    A chain scores ``reward`` per anchor, minus 1 for each word it advances in either text. The gap penalty separates
    into one term per endpoint, so the best predecessor is a prefix maximum over positions in the second text.
    """
    sorted_anchors = sorted(dict.fromkeys(anchors))
    if sorted_anchors and all(
        a < c and b < d and c - a + d - b < reward
        for (a, b), (c, d) in pairwise(sorted_anchors)
    ):
        # Fast path, typical of duplicate texts: every anchor improves the score, so they form a single chain.
        yield sorted_anchors
        return
    sorted_anchors.sort(key=lambda anchor: (anchor[0], -anchor[1]))
    source_positions = sorted({source_pos for _, source_pos in sorted_anchors})
    tree = MaxFenwickTree(len(source_positions))
    scores = []
    predecessors = []
    for index, (pos, source_pos) in enumerate(sorted_anchors):
        source_rank = bisect_left(source_positions, source_pos)
        best_score, predecessor = tree.below(source_rank)
        gain = best_score - pos - source_pos
        scores.append(reward + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        tree.offer(source_rank, (scores[-1] + pos + source_pos, index))

    visited = {-1}
    for index in sorted(
        range(len(sorted_anchors)), key=scores.__getitem__, reverse=True
    ):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(sorted_anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: list,
    source: list,
    chain: Sequence[Anchor],
    min_identity: float,
    min_words: int = 0,
) -> Iterator[Alignment]:
    """Align the gaps between a chain's anchors and extend both ends, yielding segments of at least ``min_identity``.

    A segment below the threshold is split at the gap with the most edits, to keep its well-aligned parts. If the
    best extensions leave it under ``min_words``, it is extended to further matching words if that makes it long enough.
    """
    gap_edits = [
        _edit_distance(words[a[0] : b[0]], source[a[1] : b[1]])
        for a, b in pairwise(chain)
    ]
    split_indices = [
        index + 1 for index, edits in enumerate(gap_edits) if edits > MAX_GAP_EDITS
    ]
    segments = list(pairwise([0, *split_indices, len(chain)]))
    edit_cost = 1 / max(1 - min_identity, 1e-9)
    while segments:
        low, high = segments.pop()
        (start, source_start), (end, source_end) = chain[low], chain[high - 1]
        # Extensions can stop at the adjacent anchors, whose own segments cover the words beyond.
        left_bound = chain[low - 1] if low else (0, 0)
        right_bound = chain[high] if high < len(chain) else (len(words), len(source))
        left_flanks = (
            words[left_bound[0] : start][::-1],
            source[left_bound[1] : source_start][::-1],
        )
        right_flanks = words[end : right_bound[0]], source[source_end : right_bound[1]]
        core = Alignment(
            start, end, source_start, source_end, sum(gap_edits[low : high - 1])
        )
        alignment = core.extended(
            _extend_alignment(*left_flanks, edit_cost),
            _extend_alignment(*right_flanks, edit_cost),
        )
        if alignment.end > alignment.start and alignment.identity >= min_identity:
            if alignment.end - alignment.start < min_words:
                edit_budget = int(min_words / max(edit_cost - 1, 1)) - core.edits
                candidates = (
                    core.extended(*extensions)
                    for extensions in product(
                        _candidate_extensions(*left_flanks, edit_budget),
                        _candidate_extensions(*right_flanks, edit_budget),
                    )
                )
                valid_candidates = (
                    c
                    for c in candidates
                    if c.end - c.start >= min_words and c.identity >= min_identity
                )
                alignment = max(
                    valid_candidates, key=lambda c: c.identity, default=alignment
                )
            yield alignment
        elif high - low > 1:
            split_index = max(range(low, high - 1), key=gap_edits.__getitem__) + 1
            segments += [(low, split_index), (split_index, high)]


def _edit_distance(words: list, source: list) -> int:
    """Return the word-level edit distance, capped at ``MAX_GAP_EDITS + 1``."""
    if words == source:
        return 0
    for edits, wavefront in zip(range(MAX_GAP_EDITS + 1), _wavefronts(words, source)):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return MAX_GAP_EDITS + 1


def _extend_alignment(words: list, source: list, edit_cost: float) -> Extension:
    """Return the lengths of the best-aligning prefixes of both sequences, and their edit count."""
    best_score, best_extension = 0.0, (0, 0, 0)
    for edits, wavefront in zip(count(), _wavefronts(words, source)):
        for diagonal, offset in wavefront.items():
            score = offset + max(diagonal, 0) - edit_cost * edits
            if score > best_score:
                best_score = score
                best_extension = (offset, offset + diagonal, edits)
        if edits >= best_extension[2] + _MAX_STALLED_STEPS:
            break
    return best_extension


def _candidate_extensions(
    words: list, source: list, max_edits: int
) -> Iterator[Extension]:
    """Yield the empty extension, then the longest extension ending in a word match for each edit count."""
    yield 0, 0, 0
    for edits, wavefront in zip(range(max_edits + 1), _wavefronts(words, source)):
        endpoints = (
            (offset, offset + diagonal) for diagonal, offset in wavefront.items()
        )
        if matches := [
            (i, j) for i, j in endpoints if i and j and words[i - 1] == source[j - 1]
        ]:
            yield *max(matches), edits


def _wavefronts(words: list, source: list) -> Iterator[dict[int, int]]:
    """Yield the furthest-reaching offset into ``words`` on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: 0}
    size = len(words)
    source_size = len(source)
    while wavefront:
        for diagonal, offset in wavefront.items():
            max_offset = min(size, source_size - diagonal)
            while offset < max_offset and words[offset] == source[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = offset
        yield wavefront
        previous, wavefront = wavefront, {}
        for diagonal, offset in previous.items():
            if size > offset >= wavefront.get(diagonal - 1, -1):
                wavefront[diagonal - 1] = offset + 1
            if offset + diagonal < source_size:
                if size > offset >= wavefront.get(diagonal, -1):
                    wavefront[diagonal] = offset + 1
                if offset > wavefront.get(diagonal + 1, -1):
                    wavefront[diagonal + 1] = offset
