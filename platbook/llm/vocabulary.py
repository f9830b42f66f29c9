"""A byte-level BPE vocabulary and the merge algorithm for encoding short byte windows."""

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_NO_MERGE = (1 << 30) - 1
_MAX_VECTORIZED_LENGTH = 128


class Vocabulary:
    """BPE tokens indexed by rank. The rank is both the token ID and the merge priority: lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        token_bytes = [
            token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(token or b"") for token in token_bytes])
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)
        self._byte_merges = self._ranks(
            self.byte_ids.repeat(256), np.tile(self.byte_ids, 256)
        )

    @classmethod
    def load(
        cls, filename: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def merge(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each window independently by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

        Returns the positions and IDs of the resulting tokens, in no particular order.
        """
        is_short = ends - starts <= _MAX_VECTORIZED_LENGTH
        results = self._merge_in_step(data, starts[is_short], ends[is_short])
        results += [
            self._merge_by_heap(data, *window)
            for window in zip(starts[~is_short], ends[~is_short])
        ]
        return np.concatenate([positions for positions, _ in results]), np.concatenate(
            [ids for _, ids in results]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_in_step(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple]:
        """Encode windows as a vectorized batch, applying one merge per window in each iteration.

        Each window is a matrix column, added once the longer windows have shrunk to its length.
        """
        window_sizes, offsets, results = ends - starts, starts[:0], []
        max_size = int(window_sizes.max(initial=1))
        ids, ranks = np.empty((max_size, 0), np.int32), np.empty(
            (max_size - 1, 0), np.int32
        )
        for size in range(max_size, 0, -1):
            positions = np.arange(size, dtype=np.uint8)[:, None]
            if len(new_starts := starts[window_sizes == size]):
                new_bytes, offsets = data.take(new_starts + positions).astype(
                    np.intp
                ), np.append(offsets, new_starts)
                ids = np.hstack([ids, self.byte_ids.take(new_bytes)])
                ranks = np.hstack(
                    [ranks, self._byte_merges.take(new_bytes[:-1] << 8 | new_bytes[1:])]
                )
            merged = ranks.min(axis=0, initial=_NO_MERGE)
            done, active = np.flatnonzero(merged == _NO_MERGE), np.flatnonzero(
                merged != _NO_MERGE
            )
            lengths = self.lengths.take(tokens := ids.take(done, axis=1))
            results.append(
                (
                    (offsets[done] + lengths.cumsum(axis=0) - lengths).ravel(),
                    tokens.ravel(),
                )
            )

            offsets, merged, ids, ranks = (
                values.take(active, axis=-1) for values in (offsets, merged, ids, ranks)
            )
            merge_pos = size - ((ranks == merged) * (size - positions[:-1])).max(
                axis=0, initial=0
            )
            shift_mask, merge_pos, cols = (
                positions[:-1] > merge_pos,
                merge_pos.astype(np.intp),
                np.arange(len(active)),
            )
            ids, ranks = (
                rows[:-1] + (rows[1:] - rows[:-1]) * shift_mask[: len(rows) - 1]
                for rows in (ids, ranks)
            )
            ids.put(flat_indices := merge_pos * len(active) + cols, merged)
            left_indices = np.append(
                flat_indices[merge_pos > 0] - len(active),
                flat_indices[merge_pos < size - 2],
            )
            ranks.put(
                left_indices,
                self._ranks(
                    ids.take(left_indices), ids.take(left_indices + len(active))
                ),
            )
        return results

    def _merge_by_heap(
        self, data: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode one long window with a min-heap, avoiding the quadratic cost of the vectorized approach."""
        ids = self.byte_ids[data[start:end]].tolist()
        size = end - start
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        heap = []

        def push_pair(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < size
                and (pair := ids[left] << 32 | ids[next_pos[left]]) in self._pairs
            ):
                heapq.heappush(
                    heap, (int(self._merged[self._pairs.get_loc(pair)]), left, pair)
                )

        for left in range(size):
            push_pair(left)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if right < size and pair == ids[left] << 32 | ids[right]:
                ids[left], ids[right] = rank, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        token_positions = np.flatnonzero(np.array(ids) >= 0)
        return token_positions + start, np.array(ids)[token_positions]
