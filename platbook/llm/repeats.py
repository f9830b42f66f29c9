"""Suffix-array deduplication: remove all occurrences of long substrings that appear more than once in the corpus.

A *window* is a substring of the minimum length. Equal windows are adjacent in the suffix order of the corpus, which
is built by prefix-free parsing and sharded so that equal windows are always colocated:

1. Each window selects a content-defined anchor within itself. Adjacent windows with the same anchor at a similar
   offset form a *piece*, and all contain a common substring, its *core*. Equal windows have equal cores.
2. A core that occurs once is a shard without repeats, and is not sorted. Duplicate pieces are sorted once, weighted
   by their count. Up to this point, only hashes and offsets have been shuffled.
3. Pieces are suffix-sorted, many cores per batch, and scanned for runs of equal windows.
4. A skewed core, with too many distinct pieces for one task, is split again into smaller pieces with longer cores.

Windows are compared byte by byte. Duplicate pieces are identified by two 64-bit hashes.

Repeated word sequences are found in the same way, after encoding each word as a 64-bit hash.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from platbook.llm.arrays import distinct, find_minimizers, is_run_start, expand_ranges
from platbook.llm.batches import as_bytes, to_binary_array, expand_rows, map_batches
from platbook.llm.prefix_free import argsort_suffixes
from platbook.llm.spans import SPANS_TYPE, remove_spans, merge_spans
from platbook.llm.stages import KEY_TYPE, keyed_texts, stored_step, join_results
from platbook.llm.words import TextBuffer, TokenizedTexts
from platbook.operators.frames import union_all
from platbook.storage.scratch import materialize

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 50
PIECES_PER_CORE = 2_048

_ANCHOR_BYTES = 8
_WORD_BYTES = 8
_PIECE_TYPE = "struct<core: bigint, digest: bigint>"
_REFINEMENT_FACTOR = 15
_COMPARISON_BATCH_BYTES = 1 << 22

type _Spelling = Callable[[list[bytes]], list[bytes]]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    pieces_per_core: int = PIECES_PER_CORE,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeats and return each row's ``doc_id``, ``n_bytes``, ``kept`` bytes and merged ``removed`` spans.

    ``kept`` may contain partial UTF-8 characters. See :func:`repeated_spans` for the matching rules and edge cases.

    If ``passage_words`` is set, each row also gets the ``passages`` from :func:`repeated_passages`. These include
    duplicates that are not removed because they have too few bytes or differ in whitespace, and never affect ``kept``.
    """
    texts = docs.select("doc_id", "text")
    joined, spans = join_results(
        texts, repeated_spans(docs, min_bytes, pieces_per_core), "spans"
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    extra_cols = {}
    if passage_words is not None:
        joined, passages = join_results(
            joined, repeated_passages(docs, passage_words, pieces_per_core), "spans"
        )
        extra_cols["passages"] = F.coalesce(passages, F.array())
    deduplicated = joined.withColumns(
        {"cut": remove_spans("text", spans), **extra_cols}
    )
    return deduplicated.select("doc_id", n_bytes, "cut.*", *extra_cols)


@stored_step
def repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    pieces_per_core: int = PIECES_PER_CORE,
) -> DataFrame:
    """Return the ``key`` of each text with repeated sequences of ``min_words`` words, and their merged byte ``spans``.

    This applies only the word-level rule of :func:`repeated_spans`, so windows are needed only at word starts.
    """
    if min_words < 1:
        raise ValueError("repeats must be at least one word long")

    def to_byte_spans(
        key: dict, text: bytes, first_words: list[int], last_words: list[int]
    ) -> Iterator[tuple]:
        words = TokenizedTexts([text])
        starts = words.starts[first_words] - words.text_starts
        ends = words.ends[last_words] - words.text_starts
        yield key, merge_spans(zip(starts.tolist(), ends.tolist()))

    texts = keyed_texts(docs).select(
        "key", F.col("text").cast("binary"), F.lit(1).alias("copies")
    )
    length = min_words * _WORD_BYTES
    stride = (min_words + 1) // 2
    runs = _find_repeated_windows(
        texts, length, stride, pieces_per_core, _WORD_BYTES, _word_hashes_as_bytes
    )
    first = F.floor(F.col("start") / _WORD_BYTES)
    last = F.floor((F.col("start") + F.col("windows")) / _WORD_BYTES) + (min_words - 1)
    runs_by_key = runs.groupBy("key").agg(
        F.collect_set(F.struct(first.alias("first"), last.alias("last"))).alias("runs")
    )
    matched_texts = texts.join(runs_by_key.hint("shuffle_hash"), "key").select(
        "key", "text", "runs.first", "runs.last"
    )
    return expand_rows(
        matched_texts, to_byte_spans, f"key {KEY_TYPE}, spans {SPANS_TYPE}"
    ).distinct()


@stored_step
def repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    pieces_per_core: int = PIECES_PER_CORE,
    min_words: int | None = None,
) -> DataFrame:
    """Return the ``key`` of each text with repeats and the byte ``spans`` they cover, which may overlap.

    A repeat is a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position, in the same text or
    another, without crossing a text boundary. All occurrences count, including the first. Each row is a separate text
    regardless of id, so duplicate rows match each other. Null, empty and short texts have no repeats, and long texts
    are not truncated. ``pieces_per_core`` bounds memory use per task and never changes the result.

    If ``min_words`` is set, a sequence of that many words that also occurs at another position is a repeat too,
    regardless of its byte length or the whitespace between its words.
    """
    if min_bytes < _ANCHOR_BYTES:
        raise ValueError(f"repeats must be at least {_ANCHOR_BYTES} bytes long")
    if min_words is not None and min_words < 1:
        raise ValueError("repeats must be at least one word long")
    texts = keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    by_length = {min_bytes: [texts.withColumn("in_words", F.lit(False))]}
    if min_words:
        hashed_texts = map_batches(
            texts, _hash_batch_words, f"key {KEY_TYPE}, text binary"
        )
        by_length.setdefault(min_words * _WORD_BYTES, []).append(
            hashed_texts.withColumn("in_words", F.lit(True))
        )
    spans = union_all(
        _find_repeated_spans(union_all(dfs), length, pieces_per_core)
        for length, dfs in by_length.items()
    )
    if min_words:
        spans = materialize(spans)
        spans = (
            spans.filter("NOT in_words")
            .drop("in_words")
            .union(
                _word_spans_to_byte_spans(spans.filter("in_words"), texts, min_words)
            )
        )
    return spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, pieces_per_core: int
) -> DataFrame:
    """Return the ``start`` and ``end`` offsets of each run of repeated windows, by ``key`` and ``in_words``."""
    texts = texts.filter(F.length("text") >= length).selectExpr(
        "struct(key, in_words) AS key", "text", "1 AS copies"
    )
    runs = _find_repeated_windows(
        texts, length, (length - _ANCHOR_BYTES) // 2 + 1, pieces_per_core
    )
    start = F.col("start").cast("long")
    return runs.select(
        "key.*",
        start.alias("start"),
        (start + F.col("windows") + (length - 1)).alias("end"),
    )


def _hash_batch_words(batch: pa.RecordBatch) -> tuple:
    return batch["key"], _hash_words(as_bytes(batch["text"]))


def _word_hashes_as_bytes(texts: list[bytes]) -> list[bytes]:
    return _hash_words(texts).to_pylist()


def _hash_words(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts)
    return to_binary_array(
        words.hashes.tobytes(), np.append(words.firsts, len(words.hashes)) * _WORD_BYTES
    )


def _word_spans_to_byte_spans(
    spans: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Map word-hash spans that cover at least ``min_words`` whole words to byte offsets in the original texts."""

    def to_byte_spans(batch: pa.RecordBatch) -> tuple:
        words = TokenizedTexts(as_bytes(batch["text"]))
        text_indices = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
        start_word, end_word = (
            words.firsts[text_indices] + field.to_numpy()
            for field in batch["runs"].flatten().flatten()
        )
        text_starts = words.text_starts[text_indices]
        return (
            batch["key"].take(text_indices),
            words.starts[start_word] - text_starts,
            words.ends[end_word - 1] - text_starts,
        )

    start_word = F.ceil(F.col("start") / _WORD_BYTES)
    end_word = F.floor(F.col("end") / _WORD_BYTES)
    runs = F.collect_set(F.struct(start_word, end_word)).alias("runs")
    runs_by_key = (
        spans.filter(end_word - start_word >= min_words).groupBy("key").agg(runs)
    )
    return map_batches(
        texts.join(runs_by_key.hint("shuffle_hash"), "key"),
        to_byte_spans,
        f"key {KEY_TYPE}, start long, end long",
    )


def _find_repeated_windows(
    texts: DataFrame,
    length: int,
    stride: int,
    pieces_per_core: int,
    step: int = 1,
    encode: _Spelling = list,
) -> DataFrame:
    """Find runs of repeated windows. A run's windows begin within the ``windows`` bytes starting at ``start``.

    Each text is weighted by ``copies`` and passed through ``encode`` before searching. A window begins every ``step``
    bytes, and ``stride`` is measured in steps.
    """
    pieces = _find_pieces_with_shared_cores(texts, length, stride, step, encode)
    unique_pieces = _deduplicate_pieces(pieces, texts, length, encode)
    skewed_cores = materialize(
        unique_pieces.groupBy("core")
        .count()
        .filter(F.col("count") > pieces_per_core)
        .select("core")
    )
    if stride == 1 or skewed_cores.isEmpty():
        runs = _find_runs_by_suffix_sort(unique_pieces, length, step)
    else:
        skewed_pieces = materialize(
            unique_pieces.join(skewed_cores, "core", "left_semi")
            .drop("core")
            .distinct()
        )
        runs = _find_runs_by_suffix_sort(
            unique_pieces.join(skewed_cores, "core", "left_anti"), length, step
        )
        runs = runs.union(
            _find_repeated_windows(
                skewed_pieces,
                length,
                max(1, stride // _REFINEMENT_FACTOR),
                pieces_per_core,
                step,
            )
        )
    runs = runs.selectExpr("key.core", "key.digest", "start AS offset", "windows")
    return (
        pieces.drop("windows")
        .join(runs, ["core", "digest"])
        .selectExpr("key", "start + offset AS start", "windows")
    )


@stored_step
def _find_pieces_with_shared_cores(
    texts: DataFrame, length: int, stride: int, step: int, encode: _Spelling
) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> tuple:
        buffer = TextBuffer(encode(as_bytes(batch["text"])), step)
        text_indices, starts, windows, core_starts = _split_into_pieces(
            buffer, length, stride, step
        )
        cores = _hash_ranges(
            buffer, core_starts, core_starts + length - (stride - 1) * step
        )
        digests = _hash_ranges(buffer, starts, starts + windows + length - 1)
        offsets = starts - buffer.starts[text_indices]
        return (
            batch["key"].take(text_indices),
            batch["copies"].take(text_indices),
            offsets,
            windows,
            cores,
            digests,
        )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, copies int, start int, windows int, core long, digest long"
    )
    pieces = materialize(map_batches(texts, split_batch, schema))
    shared_cores = (
        pieces.groupBy("core")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("core")
    )
    return pieces.join(
        materialize(shared_cores).hint("shuffle_hash"), "core", "left_semi"
    )


@stored_step
def _deduplicate_pieces(
    pieces: DataFrame, texts: DataFrame, length: int, encode: _Spelling
) -> DataFrame:
    """Extract each distinct piece as a separate text. ``copies`` is capped at 2, meaning more than one."""

    def extract_pieces(text: bytes, text_pieces: list[dict]) -> Iterator[tuple]:
        [text] = encode([text])
        for piece in text_pieces:
            piece_text = text[
                piece["start"] : piece["start"] + piece["windows"] + length - 1
            ]
            yield (piece["core"], piece["digest"]), piece_text, piece["copies"], piece[
                "core"
            ]

    pieces_by_key = (
        pieces.groupBy("core", "digest", "windows")
        .agg(
            F.least(F.sum("copies"), F.lit(2)).alias("copies"),
            F.min(F.struct("key", "start")).alias("place"),
        )
        .groupBy("place.key")
        .agg(
            F.collect_list(
                F.struct("core", "digest", "copies", "place.start", "windows")
            ).alias("wanted")
        )
    )
    matched_texts = texts.join(pieces_by_key.hint("shuffle_hash"), "key").select(
        "text", "wanted"
    )
    return expand_rows(
        matched_texts,
        extract_pieces,
        f"key {_PIECE_TYPE}, text binary, copies int, core long",
    )


def _find_runs_by_suffix_sort(
    unique_pieces: DataFrame, length: int, step: int
) -> DataFrame:
    def find_runs(batch: pa.RecordBatch) -> tuple:
        keys, texts, copies = batch["pieces"].flatten().flatten()
        buffer = TextBuffer(as_bytes(texts), step)
        positions, piece_indices = expand_ranges(
            buffer.starts // step, (buffer.ends - buffer.starts - length) // step + 1
        )
        positions *= step
        order = argsort_suffixes(buffer, positions)
        group_ids = np.cumsum(~_equals_previous(buffer, positions[order], length))
        occurrences = np.bincount(group_ids, copies.to_numpy()[piece_indices[order]])
        is_repeated = np.zeros(len(positions), bool)
        is_repeated[order] = occurrences[group_ids] > 1

        positions = positions[is_repeated]
        piece_indices = piece_indices[is_repeated]
        first_indices = np.flatnonzero(
            is_run_start(positions - np.arange(0, len(positions) * step, step))
        )
        piece_indices = piece_indices[first_indices]
        counts = np.diff(first_indices, append=len(positions))
        return (
            keys.take(piece_indices),
            positions[first_indices] - buffer.starts[piece_indices],
            (counts - 1) * step + 1,
        )

    shards = unique_pieces.groupBy("core").agg(
        F.collect_list(F.struct("key", "text", "copies")).alias("pieces")
    )
    return map_batches(
        shards.select("pieces"), find_runs, f"key {_PIECE_TYPE}, start int, windows int"
    )


def _split_into_pieces(
    buffer: TextBuffer, length: int, stride: int, step: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's text index, first window offset, bytes spanned by its window starts, and core offset."""
    anchors, first_windows = find_minimizers(
        buffer.octets[::step], (length - _ANCHOR_BYTES) // step + 1
    )
    text_starts = buffer.starts // step
    limits = np.maximum((buffer.ends - length) // step + 1, text_starts)
    boundaries = distinct(
        np.concatenate([first_windows[first_windows > 0], text_starts, limits])
    )
    text_indices = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[text_indices]
    text_indices = text_indices[in_bounds]
    first = boundaries[:-1][in_bounds]
    last = boundaries[1:][in_bounds] - 1
    anchors = anchors[np.searchsorted(first_windows, first, "right") - 1]

    # Split each anchor's windows at multiples of the stride, counting back from the anchor.
    min_strides = (anchors - last) // stride
    strides, runs = expand_ranges(
        min_strides, (anchors - first) // stride - min_strides + 1
    )
    core_starts = anchors[runs] - strides * stride
    starts = np.maximum(first[runs], core_starts - stride + 1)
    return (
        text_indices[runs],
        starts * step,
        (np.minimum(last[runs], core_starts) - starts) * step + 1,
        core_starts * step,
    )


def _hash_ranges(
    buffer: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    substrings = map(buffer.raw.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(starts)).view(
        np.int64
    )


def _equals_previous(
    buffer: TextBuffer, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return whether the window at each entry of ``positions`` equals the window at the previous entry."""
    is_equal = ~is_run_start(buffer.octets[positions + length - 8])
    windows = sliding_window_view(buffer.data, length)
    candidates = np.flatnonzero(is_equal)
    for batch in np.array_split(
        candidates, len(candidates) * length // _COMPARISON_BATCH_BYTES + 1
    ):
        is_equal[batch] = (
            windows[positions[batch]] == windows[positions[batch - 1]]
        ).all(axis=1)
    return is_equal
