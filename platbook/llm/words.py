"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from platbook.llm.arrays import GOLDEN_RATIO_64, distinct, mix64, expand_ranges

_PADDING = b"\n" * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer:
    """Concatenated texts, each surrounded by ``gap`` newlines. Text ``i`` is ``data[starts[i]:ends[i]]``."""

    def __init__(self, texts: Sequence[bytes], gap: int = 1):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.raw = (b"\n" * gap).join([b"", *texts, _PADDING])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.ends = np.cumsum(lengths + gap)
        self.starts = self.ends - lengths
        # Sliding view of the eight bytes at each offset as a little-endian uint64.
        self.octets = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash a batch of short byte spans from the buffer, returning one hash per span."""
        sums = self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        sums += lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            counts = (lengths[long_spans] - 1) // 8
            chunk_idx, span_idx = expand_ranges(1, counts)
            offsets = 8 * chunk_idx
            span_idx = long_spans[span_idx]
            chunks = (
                self.octets[starts[span_idx] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
            )
            sums[long_spans] += np.add.reduceat(
                mix64(chunks + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64),
                np.cumsum(counts) - counts,
            )
        return mix64(sums)


class TokenizedTexts:
    """A batch of texts split on whitespace. Text ``i`` has ``counts[i]`` words, starting at index ``firsts[i]``."""

    def __init__(self, texts: Sequence[bytes]):
        self._buffer = buffer = TextBuffer(texts)
        is_whitespace = (buffer.data == 0x20) | (
            buffer.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.firsts = np.searchsorted(self.starts, buffer.starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))
        self.text_starts = buffer.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self._buffer.hash_spans(self.starts, self.ends - self.starts)

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
        return _hash_ngrams(self.hashes, size)

    def grams_by_text(self, size: int) -> list[np.ndarray]:
        """Return the hashes of each text's n-grams of ``size`` words, in text order."""
        hashes = self.gram_hashes(size)
        counts = np.maximum(self.counts - size + 1, 0)
        return [
            hashes[start : start + count]
            for start, count in zip(self.firsts.tolist(), counts.tolist())
        ]


def compute_shingle_sets(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles, after ASCII lowercasing.

    A text shorter than ``size`` words yields a single shingle of all its words. A text with no words yields none.
    """
    tokens = TokenizedTexts([text.lower() for text in texts])
    shingle_sets = [distinct(ngrams) for ngrams in tokens.grams_by_text(size)]
    for text_idx in np.flatnonzero((tokens.counts > 0) & (tokens.counts < size)):
        start = tokens.firsts[text_idx]
        count = tokens.counts[text_idx]
        shingle_sets[text_idx] = _hash_ngrams(
            tokens.hashes[start : start + count], count
        )
    return shingle_sets


def _hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    count = max(len(hashes) - size + 1, 0)
    sums = hashes[:count].copy()
    for offset in range(1, size):
        sums *= GOLDEN_RATIO_64
        sums += hashes[offset : offset + count]
    return mix64(sums)
