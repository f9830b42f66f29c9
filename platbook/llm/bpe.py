"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: the encoding of two concatenated strings can be derived from their individual encodings by
re-encoding around the boundary. Each piece (pre-token) is therefore halved recursively down to single bytes, and
the encoded halves are joined.

A token sequence is a valid encoding of its bytes if and only if every adjacent pair is a valid encoding of its own
(Berglund and van der Merwe, 2023): the first merge across a boundary would also occur in that pair alone. A join
therefore re-encodes a window around the boundary, doubling it until its first and last tokens are unchanged.
Every adjacent pair is then already known to be valid, which proves that no token outside the window can change.

Each task reduces the distinct pieces of its texts together, one tree level at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from platbook.llm.arrays import expand_ranges
from platbook.llm.batches import (
    MEGABYTE,
    as_bytes,
    split_by_size,
    to_binary_array,
    map_column,
)
from platbook.llm.pretokens import character_classes, split_texts
from platbook.llm.vocabulary import Vocabulary

# Larger batches deduplicate better, because a smaller fraction of their pieces is distinct.
_TEXT_BYTES_PER_BATCH = 12 * MEGABYTE
_MERGE_BATCH_SIZE = MEGABYTE // 2
_MAX_CACHE_BYTES = 8 * MEGABYTE
_DECODE_LEAF_SIZE = 4_096
# A split usually falls inside a token, so a window of only the two adjacent tokens would need another pass.
_BOUNDARY_BYTES = 4


class _MergeState:
    """In-progress BPE state. For each byte, ``ids`` and ``firsts`` hold the id and start offset of its token."""

    def __init__(self, data: np.ndarray, vocabulary: Vocabulary):
        self.data, self.vocabulary = data, vocabulary
        self.ids = vocabulary.byte_ids[data]
        self.firsts = np.arange(len(data))

    def reduce(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode each range independently. Ranges with identical bytes are encoded once and the result is copied."""
        is_multibyte = ends - starts > 1
        starts, lengths = starts[is_multibyte], (ends - starts)[is_multibyte]
        if not len(starts):
            return
        positions, range_indices = expand_ranges(starts, lengths)
        dict_array = to_binary_array(
            self.data[positions], np.append(0, np.cumsum(lengths))
        ).dictionary_encode()
        dict_indices = dict_array.indices.to_numpy()
        representatives = np.empty(len(dict_array.dictionary), int)
        representatives[dict_indices] = np.arange(len(dict_indices))

        low = starts[representatives]
        high = starts[representatives] + lengths[representatives]
        splits = (low + high) // 2
        self.reduce(np.concatenate([low, splits]), np.concatenate([splits, high]))
        self.join(low, splits, high)

        shifts = (low[dict_indices] - starts)[range_indices]
        self.ids[positions] = self.ids[positions + shifts]
        self.firsts[positions] = self.firsts[positions + shifts] - shifts

    def join(self, starts: np.ndarray, splits: np.ndarray, ends: np.ndarray) -> None:
        """Combine the encodings on both sides of each split point into the encoding of the whole range."""
        low = np.maximum(splits - _BOUNDARY_BYTES, starts)
        high = np.minimum(splits + _BOUNDARY_BYTES, ends)
        while len(splits):
            low = self.firsts[low]
            high = self.firsts[high - 1] + self.vocabulary.lengths[self.ids[high - 1]]
            first_ids = self.ids[low]
            last_ids = self.ids[high - 1]
            self.place(*self.vocabulary.merge(self.data, low, high))
            grow_left = (low > starts) & (self.ids[low] != first_ids)
            grow_right = (high < ends) & (self.ids[high - 1] != last_ids)
            low = np.where(grow_left, np.maximum(2 * low - splits, starts), low)
            high = np.where(grow_right, np.minimum(2 * high - splits, ends), high)
            starts, splits, ends, low, high = np.array(
                [starts, splits, ends, low, high]
            )[:, grow_left | grow_right]

    def place(self, positions: np.ndarray, ids: np.ndarray) -> None:
        byte_positions, token_indices = expand_ranges(
            positions, self.vocabulary.lengths[ids]
        )
        self.ids[byte_positions], self.firsts[byte_positions] = (
            ids[token_indices],
            positions[token_indices],
        )


def encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each piece. A piece in the vocabulary is one token, even if no merges produce it."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy())])
    vocab_ids = pc.index_in(pieces, vocabulary.spellings).fill_null(-1).to_numpy()
    state = _MergeState(np.frombuffer(_concat_bytes(pieces), np.uint8), vocabulary)
    state.reduce(offsets[:-1][vocab_ids < 0], offsets[1:][vocab_ids < 0])
    state.place(offsets[:-1][vocab_ids >= 0], vocab_ids[vocab_ids >= 0])
    token_starts = np.flatnonzero(state.firsts == np.arange(offsets[-1]))
    return pa.LargeListArray.from_arrays(
        np.searchsorted(token_starts, offsets), state.ids[token_starts].astype(np.int32)
    )


class PieceCache:
    """Cache of piece encodings, so that only unseen pieces need to be encoded.

    When the cached pieces exceed ``max_bytes``, the newer half is evicted, as frequent pieces tend to be seen first.
    """

    def __init__(self, max_bytes: int = _MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._encodings = pa.array([], pa.large_list(pa.int32()))

    def encode(self, pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
        """Encode like :func:`encode_pieces`, with caching. All calls must use the same vocabulary."""
        while len(self._pieces) and self._pieces.nbytes > self._max_bytes:
            self._pieces, self._encodings = (
                cached[: len(cached) // 2] for cached in (self._pieces, self._encodings)
            )
        cache_indices = (
            pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        encoded = [
            encode_pieces(batch, vocabulary)
            for batch in split_by_size([misses], _MERGE_BATCH_SIZE)
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._encodings = pa.concat_arrays([self._encodings, *encoded])
        return self._encodings.take(cache_indices)


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, char_classes: np.ndarray
) -> pa.Array:
    """Return the token ids of each text. Special-token strings are encoded as ordinary text."""
    id_lists = []
    for encodings, dict_indices, offsets in _encode_chunks(
        texts, vocabulary, char_classes, PieceCache()
    ):
        piece_tokens = encodings.take(dict_indices)
        id_lists.append(
            pa.LargeListArray.from_arrays(
                piece_tokens.offsets.take(offsets), piece_tokens.values
            )
        )
    return pa.concat_arrays(id_lists)


def count_tokens(
    texts: pa.Array,
    vocabulary: Vocabulary,
    char_classes: np.ndarray,
    cache: PieceCache | None = None,
) -> np.ndarray:
    """Count the tokens in each text without building the id lists that :func:`encode_texts` returns."""
    counts = []
    for encodings, dict_indices, offsets in _encode_chunks(
        texts, vocabulary, char_classes, cache or PieceCache()
    ):
        cumulative_counts = np.append(
            0, np.cumsum(encodings.value_lengths().take(dict_indices).to_numpy())
        )
        counts.append(np.diff(cumulative_counts[offsets]))
    return np.concatenate(counts)


def _encode_chunks(
    texts: pa.Array, vocabulary: Vocabulary, char_classes: np.ndarray, cache: PieceCache
) -> Iterator[tuple]:
    """Return, per chunk, the encodings of all distinct pieces, each piece's dictionary index, and the text offsets.

    Chunks are dictionary-encoded right after pre-tokenization, so each piece occupies only four bytes while the
    remaining chunks are processed.
    """
    dict_arrays, offsets = [], []
    for chunk in split_by_size([texts], MEGABYTE):
        pieces, counts = split_texts(
            [text.decode(errors="replace").encode() for text in as_bytes(chunk)],
            char_classes,
        )
        dict_arrays.append(pieces.dictionary_encode())
        offsets.append(np.append(0, np.cumsum(counts)))
    dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
    encodings = cache.encode(dict_arrays[0].dictionary, vocabulary)
    return (
        (encodings, chunk.indices, chunk_offsets)
        for chunk, chunk_offsets in zip(dict_arrays, offsets)
    )


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> bytes:
    """Decode token ids to bytes by recursively halving and concatenating. Raises on a null or unknown id."""
    if len(ids) > _DECODE_LEAF_SIZE:
        return decode_ids(ids[: len(ids) // 2], vocabulary) + decode_ids(
            ids[len(ids) // 2 :], vocabulary
        )
    tokens = vocabulary.spellings.take(ids)
    if tokens.null_count:
        raise IndexError("an id is null or not in the vocabulary")
    return _concat_bytes(tokens).to_pybytes()


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Tokenize a text column without truncation or a shuffle. Null or empty text gives an empty array."""
    char_classes = character_classes()
    return map_column(
        lambda texts: encode_texts(texts, vocabulary, char_classes),
        text,
        "array<int>",
        _TEXT_BYTES_PER_BATCH,
    )


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the length of :func:`token_ids` without transferring the ids to Spark."""
    char_classes = character_classes()
    cache = PieceCache()
    return map_column(
        lambda texts: count_tokens(texts, vocabulary, char_classes, cache),
        text,
        "bigint",
        _TEXT_BYTES_PER_BATCH,
    )


def decode_tokens(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token id arrays to bytes. A null or empty array gives empty bytes; an unknown id raises an error."""

    def decode(id_lists: pa.Array) -> list[bytes]:
        return [
            decode_ids(id_list.values, vocabulary) if id_list.is_valid else b""
            for id_list in id_lists
        ]

    return map_column(decode, ids, "binary")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates and rows with a null ``doc_id``."""
    return docs.select("doc_id", token_ids("text", vocabulary).alias("ids"))


def _concat_bytes(strings: pa.LargeBinaryArray) -> pa.Buffer:
    if not len(strings):
        return pa.py_buffer(b"")
    _, offsets, data = strings.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [strings.offset, strings.offset + len(strings)]
    ].tolist()
    return data[start:end]
