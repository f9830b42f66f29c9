"""Groups of token sets, stored as their union and a membership bitmap."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from platbook.llm.arrays import distinct

PACKED_TYPE = "struct<tokens: binary, bits: binary, sizes: binary>"

_TOKENS_PER_PRODUCT = 1 << 14


@dataclass(frozen=True)
class TokenGroup:
    """Token sets stored as a sorted union (``tokens``), a membership bitmap per token (``bits``) and set ``sizes``."""

    tokens: np.ndarray
    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, token_sets: Sequence[np.ndarray]) -> "TokenGroup":
        tokens = distinct(np.concatenate(token_sets))
        bits = np.zeros((len(tokens), (len(token_sets) + 7) // 8), np.uint8)
        for member, token_set in enumerate(token_sets):
            bits[np.searchsorted(tokens, token_set), member // 8] |= 0x80 >> member % 8
        return cls(
            tokens,
            bits,
            np.array([len(token_set) for token_set in token_sets], np.int64),
        )

    @classmethod
    def unpack(cls, packed: dict[str, bytes]) -> "TokenGroup":
        tokens = np.frombuffer(packed["tokens"], np.uint64)
        sizes = np.frombuffer(packed["sizes"], np.int64)
        return cls(
            tokens,
            np.frombuffer(packed["bits"], np.uint8).reshape(
                len(tokens), (len(sizes) + 7) // 8
            ),
            sizes,
        )

    def pack(self) -> tuple[bytes, bytes, bytes]:
        return self.tokens.tobytes(), self.bits.tobytes(), self.sizes.tobytes()

    def flags(self, rows: np.ndarray) -> np.ndarray:
        """Return the 0/1 membership matrix for the tokens at ``rows``, with one column per member."""
        return np.unpackbits(self.bits[rows], axis=1, count=len(self.sizes))

    def only(self, rows: np.ndarray) -> "TokenGroup":
        """Return the group pruned to the tokens at ``rows`` (ascending), keeping its members and their sizes."""
        return TokenGroup(self.tokens[rows], self.bits[rows], self.sizes)

    def links(
        self, other: "TokenGroup", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return member pairs that meet the threshold, as indices into each group and their Jaccard similarity.

        A member's overlap with the other group's union is an upper bound on its overlap with any set in that
        group. Exact overlaps are computed only for members whose bound meets the threshold.
        """
        _, left_rows, right_rows = np.intersect1d(
            self.tokens, other.tokens, assume_unique=True, return_indices=True
        )
        blocks = [
            slice(start, start + _TOKENS_PER_PRODUCT)
            for start in range(0, len(left_rows), _TOKENS_PER_PRODUCT)
        ]
        upper_bounds = sum(
            self.flags(left_rows[block]).sum(axis=0, dtype=np.int64) for block in blocks
        )
        candidates = np.flatnonzero(
            upper_bounds * threshold.denominator >= self.sizes * threshold.numerator
        )
        overlaps = np.zeros((len(candidates), len(other.sizes)), np.int64)
        for block in blocks if len(candidates) else ():
            left = self.flags(left_rows[block])[:, candidates]
            right = other.flags(right_rows[block])
            overlaps += (left.T.astype(np.float32) @ right.astype(np.float32)).astype(
                np.int64
            )
        union_sizes = self.sizes[candidates, None] + other.sizes - overlaps
        is_match = overlaps * threshold.denominator >= union_sizes * threshold.numerator
        left, right = np.nonzero(is_match)
        return candidates[left], right, overlaps[is_match] / union_sizes[is_match]

    def probes(
        self, rarity_rank: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token rows to probe for prefix filtering, with the min and max size of the members probing each.

        A set must share at least ``2t / (1 + t)`` of its tokens with any match of equal or greater size. Probing
        one more token than a match may lack therefore finds every candidate group. Pruned tokens are assumed to
        occur in no other group, and the rest are probed in ascending order of ``rarity_rank``.
        """
        order = np.argsort(rarity_rank, kind="stable")
        flags = self.flags(order)
        min_overlap = -(
            -2
            * threshold.numerator
            * self.sizes
            // (threshold.numerator + threshold.denominator)
        )
        remaining = np.cumsum(flags[::-1], axis=0, dtype=np.int32)[::-1]
        mask = (flags > 0) & (remaining >= min_overlap)
        probed = mask.any(axis=1)
        mask = mask[probed]
        return (
            order[probed],
            np.where(mask, self.sizes, self.sizes.max()).min(axis=1),
            (mask * self.sizes).max(axis=1),
        )

    def admitted_sizes(
        self, threshold: Fraction
    ) -> tuple[int, int] | tuple[None, None]:
        """Return the size bounds for a set outside the group to match a member of equal or greater size."""
        shared_counts = self.flags(np.arange(len(self.tokens))).sum(
            axis=0, dtype=np.int64
        )
        min_sizes = -(-threshold.numerator * self.sizes // threshold.denominator)
        max_sizes = (
            shared_counts
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - self.sizes
        )
        max_sizes = np.minimum(max_sizes, self.sizes)
        feasible = min_sizes <= max_sizes
        return (
            (int(min_sizes[feasible].min()), int(max_sizes[feasible].max()))
            if feasible.any()
            else (None, None)
        )


def split_into_components(
    token_sets: Sequence[np.ndarray], threshold: Fraction
) -> list[np.ndarray]:
    """Return the set indices in each connected component of the similarity graph. Intended for small inputs."""
    labels = np.arange(len(token_sets))
    if len(token_sets) > 1:
        group = TokenGroup.of(token_sets)
        src, dst, _ = group.links(group, threshold)
        while (labels[src] != labels[dst]).any():
            np.minimum.at(labels, src, labels[dst])
    return [np.flatnonzero(labels == label) for label in distinct(labels)]
