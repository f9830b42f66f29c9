"""Substring deduplication by collinear chaining: find exact and near-duplicate passages from earlier documents.

1. Search every word position for seeds, the short word n-grams shared between texts.
2. Join each seed to its first occurrence in the corpus, so a passage in n documents produces n matches per seed
   rather than n * n.
3. Chain the matches for each pair of texts, with a gap penalty.
4. Fetch and align only the words around each chain to find the passage's exact boundaries and edits.
5. Extend each uncovered occurrence against the next earliest texts containing its seed, until none remain. Here a
   single seed is enough if it lies in a span of the minimum passage length that meets the identity threshold.

Every reported passage is verified by word-level alignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.llm.arrays import is_run_start, stable_argsort
from platbook.llm.batches import expand_rows
from platbook.llm.chaining import Anchor, align_chain, chain_anchors
from platbook.llm.holders import next_holders
from platbook.llm.occurrences import (
    BLOCK_SCHEMA,
    keys_to_arrow,
    rank_keys,
    keys_to_numpy,
    text_shard,
    to_blocks,
    unpack_records,
)
from platbook.llm.seeds import find_shared_seeds
from platbook.llm.spans import count_covered_bytes, remove_spans
from platbook.llm.stages import KEY_TYPE, keyed_texts, stored_step, join_results
from platbook.llm.words import TokenizedTexts
from platbook.storage.scratch import scratch_folder, scratch_scope

_MARGIN_WORDS = 64
# Initial number of additional sources to align an occurrence with, and its growth per round while still unresolved.
_INITIAL_SOURCE_LIMIT = 2
_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class PassageRule:
    """Matching thresholds: at least ``min_words`` words, of which a ``min_identity`` fraction must be unedited.

    Matching ignores ASCII case. Every shared run of ``seed_words`` words is found, and a longer match has an anchor
    at least every ``window`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 10

    def __post_init__(self):
        if self.min_words < self.seed_words + 2 * self.window:
            raise ValueError("a passage must be long enough to hold two seeds")
        if self.seed_words < 2:
            raise ValueError("a seed must have at least two words")

    @property
    def min_chain_words(self) -> int:
        """Minimum chain span in words: half the minimum distance between the outermost seeds of an exact match."""
        return (self.min_words - self.seed_words - 2 * (self.window - 1)) // 2


def remove_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Remove passages that also appear in an earlier document, keeping the first occurrence of each.

    Returns each row's ``doc_id``, its remaining ``text``, the merged byte ranges ``removed``, the sorted
    ``source_ids`` of the documents they were found in, and ``n_shared``, the number of bytes covered by any passage,
    including first occurrences. A null text stays null. See :func:`find_passages` for edge cases.
    """
    passages = find_passages(docs, rule)
    duplicate_spans = passages.select(
        "key",
        F.struct("start", "end").alias("span"),
        F.col("source.doc_id").alias("source_id"),
    )
    source_spans = passages.selectExpr(
        "source AS key", "struct(source_start AS start, source_end AS end) AS span"
    )
    all_spans = duplicate_spans.withColumn("cut", F.col("span")).unionByName(
        source_spans, allowMissingColumns=True
    )
    aggregations = (
        F.collect_set(name).alias(name) for name in ("span", "cut", "source_id")
    )
    spans_by_key = all_spans.groupBy("key").agg(F.struct(*aggregations).alias("found"))

    texts, result = join_results(docs.select("doc_id", "text"), spans_by_key, "found")
    has_duplicates = F.size(result["cut"]) > 0
    return texts.withColumn(
        "rest", remove_spans(F.when(has_duplicates, F.col("text")), result["cut"])
    ).select(
        "doc_id",
        F.when(has_duplicates, F.col("rest.kept").cast("string"))
        .otherwise(F.col("text").cast("string"))
        .alias("text"),
        "rest.removed",
        F.coalesce(F.sort_array(result["source_id"]), F.array()).alias("source_ids"),
        count_covered_bytes(result["span"]).alias("n_shared"),
    )


@stored_step
def find_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return one row per passage of the text ``key`` that also appears in the earlier text ``source``.

    ``start``, ``end``, ``source_start`` and ``source_end`` are byte offsets, ``n_words`` is the length in the later
    text, and ``identity`` is the fraction of unedited words.

    Texts are ordered by ``doc_id``, nulls first, then by hash. Rows with the same id and text count as one document.
    Repeats within a single text are ignored. Null, empty and short texts produce no passages, and long texts are
    searched without truncation.
    """
    texts = keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    (passages, seeds, n_shards), source_limit = (
        _match_first_occurrences(texts, rule),
        _INITIAL_SOURCE_LIMIT,
    )
    while not seeds.isEmpty():
        if is_retry := source_limit > _INITIAL_SOURCE_LIMIT:
            texts = _filter_referenced_texts(seeds, texts)
        matches = next_holders(
            seeds,
            texts,
            n_shards,
            rule.min_words,
            rule.min_identity,
            source_limit,
            exacting=is_retry,
        )
        if matches.isEmpty():
            break
        passages = passages.unionByName(
            _filter_new_passages(
                _align_chains(_chain_matches(matches, rule, 0), texts, rule), passages
            )
        )
        seeds = _with_earlier_occurrences(
            _filter_uncovered_occurrences(matches, passages, n_shards, rule),
            seeds,
            n_shards,
        )
        source_limit *= _GROWTH_FACTOR
    return passages.drop("first_word")


def _match_first_occurrences(
    texts: DataFrame, rule: PassageRule
) -> tuple[DataFrame, DataFrame, int]:
    """Return the passages found via first occurrences, the occurrences left to search, and the text shard count.

    The much larger table of all occurrences is freed before the search continues.
    """
    spark = texts.sparkSession
    passages_path, remaining_path = (scratch_folder(spark, "table") for _ in range(2))
    with scratch_scope(spark):
        seeds, n_shards = find_shared_seeds(texts, rule.seed_words, rule.window)
        passages = _align_chains(
            _chain_matches(seeds, rule, rule.min_chain_words), texts, rule
        )
        passages.write.parquet(passages_path)
        _with_earlier_occurrences(
            _filter_uncovered_occurrences(seeds, passages, n_shards, rule),
            seeds,
            n_shards,
        ).write.parquet(remaining_path)
    return (
        spark.read.parquet(passages_path),
        spark.read.parquet(remaining_path),
        n_shards,
    )


@stored_step
def _align_chains(chains: DataFrame, texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Align chains into passages. ``first_word`` is the passage's starting word index in the later text."""
    excerpts = _extract_excerpts(chains, texts)

    def align_excerpts(
        here: dict, there: dict, anchors: bytes, own: dict, other: dict
    ) -> Iterator[tuple]:
        words = own["text"].lower().split()
        source_words = other["text"].lower().split()
        for alignment in align_chain(
            words,
            source_words,
            _unpack_anchors(anchors),
            rule.min_identity,
            rule.min_words,
        ):
            if (n_words := alignment.end - alignment.start) >= rule.min_words:
                spans = (
                    *_excerpt_byte_range(
                        own, alignment.start, len(words) - alignment.end
                    ),
                    *_excerpt_byte_range(
                        other,
                        alignment.source_start,
                        len(source_words) - alignment.source_end,
                    ),
                )
                yield here["key"], there[
                    "key"
                ], *spans, n_words, alignment.identity, here["low"] + alignment.start

    for join_key, alias in (("here", "own"), ("there", "other")):
        chains = chains.join(
            excerpts.selectExpr(
                f"place AS {join_key}", f"struct(offset, text) AS {alias}"
            ),
            join_key,
        )
    schema = f"""key {KEY_TYPE}, source {KEY_TYPE}, start long, end long, source_start long, source_end long,
        n_words long, identity double, first_word long"""
    return expand_rows(
        chains.select("here", "there", "anchors", "own", "other"),
        align_excerpts,
        schema,
    )


@stored_step
def _filter_new_passages(candidates: DataFrame, passages: DataFrame) -> DataFrame:
    """Drop candidates contained in a known passage, and keep the earliest source for each remaining span."""
    known_spans = passages.selectExpr(
        "key AS known_key", "start AS known_start", "end AS known_end"
    )
    new_passages = candidates.join(
        known_spans,
        F.expr("key = known_key AND known_start <= start AND end <= known_end"),
        "left_anti",
    )
    payload = F.struct(*candidates.drop("key", "start", "end").columns)
    return (
        new_passages.groupBy("key", "start", "end")
        .agg(F.min(payload).alias("rest"))
        .select("key", "start", "end", "rest.*")
    )


@stored_step
def _filter_uncovered_occurrences(
    occurrences: DataFrame, passages: DataFrame, n_text_shards: int, rule: PassageRule
) -> DataFrame:
    """Return the ``open`` seed occurrences that are not covered by any passage."""

    def filter_shard(blocks: pa.Table, spans: pa.Table) -> pa.Table:
        records = unpack_records(blocks["occurrences"])
        text_offsets = (
            rank_keys(
                np.concatenate(
                    [records["key"], keys_to_numpy(spans["key"].combine_chunks())]
                )
            )
            << 32
        )
        positions = text_offsets[: len(records)] + records["position"]
        starts = text_offsets[len(records) :] + spans["first_word"].to_numpy()
        order = np.argsort(starts)
        last_seed_starts = starts + spans["n_words"].to_numpy() - rule.seed_words
        max_covered = np.maximum.accumulate(np.append(-1, last_seed_starts[order]))[
            np.searchsorted(starts[order], positions, "right")
        ]
        return to_blocks(
            records.compress(records["open"] & (positions > max_covered)), n_text_shards
        )

    spans = passages.select(
        text_shard("key", n_text_shards), "key", "first_word", "n_words"
    )
    return (
        occurrences.groupBy("text_shard")
        .cogroup(spans.groupBy("text_shard"))
        .applyInArrow(filter_shard, BLOCK_SCHEMA)
    )


@stored_step
def _with_earlier_occurrences(
    pending: DataFrame, seeds: DataFrame, n_text_shards: int
) -> DataFrame:
    """Return the pending occurrences, flagged as ``open``, plus all occurrences of their seeds in earlier texts."""

    def select_occurrences(blocks: pa.Table) -> pa.Table:
        is_pending = blocks["asks"].to_numpy()
        pending_records, records = (
            unpack_records(blocks["occurrences"].filter(mask))
            for mask in (is_pending, ~is_pending)
        )
        size = (records["seed"] + records["rank"]).max() + 1
        rank_limits = np.zeros(size, np.int32)
        is_open = np.zeros(size, bool)
        np.maximum.at(
            rank_limits, pending_records["seed"], pending_records["earlier"].copy()
        )
        is_open[pending_records["seed"] + pending_records["rank"]] = True
        records = records.compress(
            is_open[records["seed"] + records["rank"]]
            | (records["rank"] < rank_limits[records["seed"]])
        )
        records["open"] = is_open[records["seed"] + records["rank"]]
        return to_blocks(records, n_text_shards)

    tagged_blocks = seeds.withColumn("asks", F.lit(False)).union(
        pending.withColumn("asks", F.lit(True))
    )
    return tagged_blocks.groupBy("seed_shard").applyInArrow(
        select_occurrences, BLOCK_SCHEMA
    )


@stored_step
def _filter_referenced_texts(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    def get_distinct_keys(blocks: pa.Table) -> pa.Table:
        keys = unpack_records(blocks["occurrences"])["key"]
        return pa.table(
            [keys_to_arrow(keys[np.unique(rank_keys(keys), return_index=True)[1]])],
            ["key"],
        )

    keys = occurrences.groupBy("text_shard").applyInArrow(
        get_distinct_keys, f"key {KEY_TYPE}"
    )
    return texts.join(keys.hint("shuffle_hash"), "key", "left_semi")


@stored_step
def _chain_matches(matches: DataFrame, rule: PassageRule, min_span: int) -> DataFrame:
    """Build chains of ``anchors``, with positions relative to the enclosing word ranges ``here`` and ``there``."""
    reward = 2 * rule.min_words

    def build_segments(pair_anchors: np.ndarray) -> Iterator[np.ndarray]:
        for chain in chain_anchors(zip(*pair_anchors.T.tolist()), reward):
            if chain[-1][0] - chain[0][0] >= min_span:
                chain = np.array([*zip(*chain)]).T
                split_points = (
                    np.flatnonzero(
                        (chain[1:] - chain[:-1]).max(axis=1) > 2 * _MARGIN_WORDS
                    )
                    + 1
                )
                for start, end in pairwise([0, *split_points.tolist(), len(chain)]):
                    if chain[end - 1, 0] - chain[start, 0] >= min_span:
                        yield chain[start:end]

    def chain_shard(blocks: pa.Table) -> pa.Table:
        records = unpack_records(blocks["occurrences"])
        segments = [
            (row, segment)
            for row, pair_anchors in _anchors_by_pair(records, min_span, reward)
            for segment in build_segments(pair_anchors)
        ]
        pairs = records[[row for row, _ in segments]]
        starts = np.maximum(
            np.array([segment[0] for _, segment in segments], np.int32).reshape(-1, 2)
            - _MARGIN_WORDS,
            0,
        )
        ends = (
            np.array([segment[-1] for _, segment in segments], np.int32).reshape(-1, 2)
            + _MARGIN_WORDS
        )
        sides = zip(
            (keys_to_arrow(pairs["key"]), keys_to_arrow(pairs["source"])),
            starts.T,
            ends.T,
        )
        word_ranges = [
            pa.StructArray.from_arrays(side, ["key", "low", "high"]) for side in sides
        ]
        anchors = [
            (segment - start).astype(">i4").tobytes()
            for (_, segment), start in zip(segments, starts)
        ]
        return pa.table(
            [*word_ranges, pa.array(anchors, pa.binary())], ["here", "there", "anchors"]
        )

    range_type = f"struct<key: {KEY_TYPE}, low: int, high: int>"
    return matches.groupBy("text_shard").applyInArrow(
        chain_shard, f"here {range_type}, there {range_type}, anchors binary"
    )


def _anchors_by_pair(
    occurrences: np.ndarray, min_span: int, reward: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield one row index and all anchors for each text pair that could have a chain spanning ``min_span`` words.

    A chain's first step must cost less than ``reward``, so anchors that are all further apart cannot be chained.
    """
    rows = np.flatnonzero(occurrences["earlier"])
    pair_ids = (rank_keys(occurrences["key"]) << 32 | rank_keys(occurrences["source"]))[
        rows
    ]
    pair_ids = (
        pa.array(pair_ids).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    order = stable_argsort(pair_ids << 32 | occurrences["position"][rows])
    rows, is_pair_start = rows[order], is_run_start(pair_ids[order])
    anchors = np.column_stack(
        [occurrences[name][rows] for name in ("position", "source_position")]
    )
    first_indices, last_indices = np.flatnonzero(is_pair_start), np.flatnonzero(
        np.roll(is_pair_start, -1)
    )
    if min_span > 0:
        gaps = np.diff(anchors[:, 0], prepend=0)
        n_short_gaps = np.cumsum((gaps > 0) & (gaps < reward))
        is_candidate = (
            anchors[last_indices, 0] - anchors[first_indices, 0] >= min_span
        ) & (n_short_gaps[last_indices] > n_short_gaps[first_indices])
        first_indices, last_indices = (
            first_indices[is_candidate],
            last_indices[is_candidate],
        )
    return (
        (rows[first], anchors[first : last + 1])
        for first, last in zip(first_indices.tolist(), last_indices.tolist())
    )


def _unpack_anchors(anchors: bytes) -> list[Anchor]:
    positions = np.frombuffer(anchors, ">i4").tolist()
    return list(zip(positions[0::2], positions[1::2]))


@stored_step
def _extract_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the ``text`` and byte ``offset`` of each word range (``place``), deduplicated across chains."""

    def slice_text(key: dict, text: bytes, wanted: list[dict]) -> Iterator[tuple]:
        words = TokenizedTexts([text])
        starts = words.starts - words.text_starts[0]
        ends = words.ends - words.text_starts[0]
        for low, high in (word_range.values() for word_range in wanted):
            yield (key, low, high), int(starts[low]), text[
                starts[low] : ends[min(high, len(ends)) - 1]
            ]

    word_ranges = chains.select(F.inline(F.array("here", "there")))
    ranges_by_key = word_ranges.groupBy("key").agg(
        F.collect_set(F.struct("low", "high")).alias("wanted")
    )
    range_type = chains.schema["here"].dataType.simpleString()
    return expand_rows(
        texts.join(ranges_by_key.hint("shuffle_hash"), "key"),
        slice_text,
        f"place {range_type}, offset long, text binary",
    )


def _excerpt_byte_range(
    excerpt: dict, words_before: int, words_after: int
) -> tuple[int, int]:
    """Return an excerpt's byte range in the full text, after trimming the given number of words from each end."""
    text, offset = excerpt["text"], excerpt["offset"]
    suffix = text.split(None, words_before)[-1]
    prefix = text.rsplit(None, words_after)[0]
    return offset + len(text) - len(suffix), offset + len(prefix)
