"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A *trigger* is a byte window whose hash is below a threshold. A phrase runs from the start of one trigger to the end
of the next, so repeated text splits into the same phrases wherever it occurs. The distinct phrases form the
dictionary and their sequence forms the parse; for repetitive text, both are much smaller than the input.

No phrase suffix that ends in a trigger is a proper prefix of another. Text suffixes can therefore be sorted by their
phrase suffixes, with ties broken by the remaining parse suffix.
"""

from dataclasses import dataclass

import numpy as np

from platbook.llm.arrays import GOLDEN_RATIO_64, is_run_start
from platbook.llm.words import TextBuffer

TRIGGER_BYTES = 8
PHRASE_BYTES = 24

_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * n_bytes) for n_bytes in range(8)], np.uint64
)
_COUNT_BITS = 4


@dataclass(frozen=True)
class Parse:
    """A prefix-free parse: each phrase's start and end offsets, end-of-text flag and dictionary rank."""

    begins: np.ndarray
    ends: np.ndarray
    is_last: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, buffer: TextBuffer, phrase_bytes: int = PHRASE_BYTES) -> "Parse":
        triggers = np.flatnonzero(
            buffer.octets * GOLDEN_RATIO_64 < np.uint64((2**64 - 1) // phrase_bytes)
        )
        text_ids = np.searchsorted(buffer.starts, triggers, "right") - 1
        is_interior = (triggers > buffer.starts[text_ids]) & (
            triggers + TRIGGER_BYTES <= buffer.ends[text_ids]
        )
        starts = np.sort(np.concatenate([buffer.starts, triggers[is_interior]]))
        text_ids = np.searchsorted(buffer.starts, starts, "right") - 1
        is_last = np.roll(is_run_start(text_ids), -1)
        ends = np.where(
            is_last, buffer.ends[text_ids], np.roll(starts, -1) + TRIGGER_BYTES
        )
        return cls(starts, ends, is_last, rank_strings(buffer, starts, ends))

    def dictionary_entries(self) -> np.ndarray:
        """Return, for each phrase, the index of the canonical occurrence used as its dictionary entry."""
        entries = np.empty(len(self.ranks), np.int64)
        entries[self.ranks] = np.arange(len(self.ranks))
        return entries[self.ranks]

    def ranks_of_rest(self) -> np.ndarray:
        """Rank the parse suffix after each phrase using prefix doubling. The rank is 0 at the end of a text."""
        sentinel = len(self.ranks)
        next_indices = np.append(
            np.where(self.is_last, sentinel, np.arange(1, sentinel + 1)), sentinel
        )
        ranks = np.append(self.ranks + 1, 0)
        jump_pointers = next_indices
        while (jump_pointers != sentinel).any():
            ranks = np.unique(ranks << 32 | ranks[jump_pointers], return_inverse=True)[
                1
            ]
            jump_pointers = jump_pointers[jump_pointers]
        return ranks[next_indices]


def argsort_suffixes(
    buffer: TextBuffer, positions: np.ndarray, phrase_bytes: int = PHRASE_BYTES
) -> np.ndarray:
    """Return the indices that sort the suffixes starting at ``positions``. Each suffix ends with its own text."""
    parse = Parse.of(buffer, phrase_bytes)
    phrase_by_offset = np.repeat(
        np.arange(-1, len(parse.begins)),
        np.diff(parse.begins, prepend=0, append=len(buffer.data)),
    )
    phrase_indices = phrase_by_offset[positions]
    dictionary_positions = (
        positions
        + (parse.begins[parse.dictionary_entries()] - parse.begins)[phrase_indices]
    )

    dictionary_ranks = np.zeros(len(buffer.data), np.int64)
    dictionary_ranks[dictionary_positions] = 1
    suffix_starts = np.flatnonzero(dictionary_ranks)
    dictionary_ranks[suffix_starts] = rank_strings(
        buffer, suffix_starts, parse.ends[phrase_by_offset[suffix_starts]]
    )
    return np.argsort(
        dictionary_ranks[dictionary_positions] << 32
        | parse.ranks_of_rest()[phrase_indices]
    )


def rank_strings(
    buffer: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each substring's lexicographic rank: the number of given substrings that sort before it.

    Uses an MSD radix sort. Each round sorts the strings that are still tied by a 64-bit key made up of the tie group
    id, as many of the next bytes as fit, and the capped number of bytes remaining in the string.
    """
    ranks = np.zeros(len(starts), np.int64)
    tied = slots = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    depth = 0
    while len(tied):
        width = (64 - _COUNT_BITS - int(group_ids[-1]).bit_length()) // 8
        offsets = starts[tied] + depth
        n_remaining = np.minimum(ends[tied] - offsets, width + 1)
        next_bytes = (
            buffer.octets[offsets].byteswap()
            & _HIGH_BYTE_MASKS[np.minimum(n_remaining, width)]
        ) >> 64 - 8 * width
        sort_keys = (
            group_ids << 8 * width | next_bytes
        ) << _COUNT_BITS | n_remaining.astype(np.uint64)
        order = np.argsort(sort_keys)
        tied = tied[order]
        is_group_start = is_run_start(sort_keys[order])
        ranks[tied] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        still_tied = ~(is_group_start & np.roll(is_group_start, -1)) & (
            n_remaining[order] > width
        )
        tied = tied[still_tied]
        slots = slots[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        depth += width
    return ranks
