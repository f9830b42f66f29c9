"""Feature extraction for the toxicity models: words, symbol sequences, and their prefixes.

Prefixes let a model learn one stem for all of its inflections, in any language and without a stemmer.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platbook.llm.arrays import GOLDEN_RATIO_64, expand_ranges
from platbook.llm.batches import as_bytes
from platbook.llm.words import TextBuffer

SHORTEST_STEM, LONGEST_STEM = 3, 12

_BLANK, _LETTER, _SYMBOL = range(3)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte <= 0x20
        else _LETTER if byte >= 0x80 or chr(byte).isalnum() else _SYMBOL
    )
    for byte in range(256)
)


def count_stems(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return a sparse document-term matrix as feature hashes, row indices, column indices and counts.

    If ``vocabulary`` (feature hashes in ascending order) is given, only those features are counted.
    """
    buffer = TextBuffer(
        [text.decode(errors="replace").lower().encode() for text in as_bytes(texts)]
    )
    starts, lengths = _tokenize(buffer)
    encoded = pa.array(buffer.hash_spans(starts, lengths)).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_hashes = encoded.dictionary.to_numpy()
    word_to_token = np.empty(len(word_hashes), np.int64)
    word_to_token[word_ids] = np.arange(len(word_ids))

    # The first feature of each distinct word is the full word, followed by its prefixes.
    n_features = (
        np.minimum(lengths[word_to_token], LONGEST_STEM).clip(min=SHORTEST_STEM - 1)
        - SHORTEST_STEM
        + 2
    )
    stem_lengths, stem_to_word = expand_ranges(SHORTEST_STEM - 1, n_features)
    hashes = buffer.hash_spans(starts[word_to_token][stem_to_word], stem_lengths)
    hashes[stem_lengths < SHORTEST_STEM] = word_hashes + GOLDEN_RATIO_64
    hashes = hashes.view(np.int64)
    if vocabulary is None:
        vocabulary, feature_ids = np.unique(hashes, return_inverse=True)
    else:
        feature_ids = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        n_features = np.bincount(
            stem_to_word[feature_ids >= 0], minlength=len(word_hashes)
        )
        feature_ids = feature_ids[feature_ids >= 0]

    matched_tokens = np.flatnonzero(n_features[word_ids])
    rows = np.searchsorted(buffer.starts, starts[matched_tokens], "right") - 1
    word_ids = word_ids[matched_tokens]
    positions, token_indices = expand_ranges(
        (np.cumsum(n_features) - n_features)[word_ids], n_features[word_ids]
    )
    packed_coords, counts = np.unique(
        rows[token_indices] << 32 | feature_ids[positions], return_counts=True
    )
    return vocabulary, packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts


def _tokenize(buffer: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    byte_classes = np.frombuffer(
        bytearray(buffer.raw.translate(_BYTE_CLASSES)), np.uint8
    )
    # In UTF-8, Latin-1 punctuation has lead byte C2; typographic quotes, dashes and spaces have lead byte E2.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        byte_classes[
            np.flatnonzero(buffer.data == lead_byte)[:, None] + np.arange(n_bytes)
        ] = _SYMBOL
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    non_blank = np.flatnonzero(byte_classes[boundaries[:-1]] != _BLANK)
    return boundaries[non_blank], np.diff(boundaries)[non_blank]
