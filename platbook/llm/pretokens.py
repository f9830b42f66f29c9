"""Vectorized pre-tokenization: split a batch of texts into the pre-tokens that BPE encodes separately."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken

from platbook.llm.arrays import is_run_start
from platbook.llm.batches import to_binary_array

# This pattern defines the pre-tokens. They are computed from character classes, which is much faster than the regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter, number, whitespace or other.

    Regex engines support different Unicode versions, so this uses tiktoken's, which the rank files target. With a
    vocabulary of only single bytes, tiktoken returns exactly the characters that a pattern matches.
    """
    classes = np.full(0x110000, _OTHER, np.uint8)
    characters = (
        np.arange(len(classes), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(characters)).decode()
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def split_texts(
    texts: Sequence[bytes], classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts, returning a flat array of pre-tokens and the pre-token count of each text."""
    text_offsets = np.cumsum([0, *map(len, texts)])
    raw = b"".join([*texts, b"\0\0\0"])
    data = np.frombuffer(raw, np.uint8)
    byte_classes = np.frombuffer(
        bytearray(raw.translate(classes[:256].tobytes())), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = np.repeat(
        classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )

    is_text_start = np.zeros(len(data), bool)
    is_text_start[text_offsets] = True
    is_boundary = is_run_start(byte_classes) | is_text_start

    # Split off the last whitespace character: a space joins the next pre-token, and any other becomes its own.
    whitespace_ends = (
        np.flatnonzero(
            (byte_classes[:-1] == _SPACE)
            & (byte_classes[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        + 1
    )
    last_bytes = data[whitespace_ends - 1]
    is_boundary[whitespace_ends] = last_bytes != 0x20
    is_boundary[
        whitespace_ends
        - np.where(
            last_bytes < 0x80, 1, np.where(data[whitespace_ends - 2] >= 0xC0, 2, 3)
        )
    ] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary)
    for contraction in _CONTRACTIONS:
        match_starts = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            match_starts = match_starts[
                (data[match_starts + i] == byte) & ~is_text_start[match_starts + i]
            ]
        is_boundary[match_starts + 1], is_boundary[match_starts + len(contraction)] = (
            False,
            True,
        )

    offsets = np.flatnonzero(is_boundary)
    return to_binary_array(raw, offsets), np.diff(
        np.searchsorted(offsets, text_offsets)
    )
