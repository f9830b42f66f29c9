"""Find seeds, the short word sequences shared between texts, by checking every word position of every text.

A *core* is an n-gram one word shorter than a seed. A seed is a core plus either the next word, or a second core that
follows immediately or after a one-word gap. The latter finds passages whose edits are too evenly spread for the former.

Within a long match, only the seeds at its ends and at its minimizers (the ``landmark`` field) are kept. The seeds in
between are redundant because they match the same texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.llm.arrays import (
    GOLDEN_RATIO_64,
    find_minimizers,
    mix64,
    is_run_start,
    expand_ranges,
    run_starts,
    stable_argsort,
    is_singleton,
)
from platbook.llm.batches import MEGABYTE, as_bytes, to_binary_array, map_batches
from platbook.llm.occurrences import (
    BLOCK_SCHEMA,
    KEY_DTYPE,
    OCCURRENCE_DTYPE,
    rank_keys,
    keys_to_numpy,
    to_blocks,
    unpack_records,
)
from platbook.llm.stages import stored_step
from platbook.llm.words import TokenizedTexts
from platbook.operators.frames import union_all
from platbook.session import get_shuffle_partitions

_TEXT_BYTES_PER_SHARD = 2 * MEGABYTE
_BYTES_PER_TEXT_SHARD = 4 * MEGABYTE
# Core records are several times larger than their text, so the shards are shuffled in multiple sequential passes.
_NUM_PASSES = 3
_MIN_PASS_BYTES = 64 * MEGABYTE
_LOOP_WORDS = 50
_SOURCE_DTYPE = np.dtype([("key", KEY_DTYPE), ("count", "<i4")])


def find_shared_seeds(
    texts: DataFrame, seed_words: int, window: int
) -> tuple[DataFrame, int]:
    """Return blocks of all occurrences of seeds shared by multiple binary texts, and the number of text shards.

    Each occurrence is matched with the first occurrence of its seed, and marked ``open`` if that is in an earlier text.
    """
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_shards, n_text_shards = (
        max(n_bytes // size, n_partitions)
        for size in (_TEXT_BYTES_PER_SHARD, _BYTES_PER_TEXT_SHARD)
    )
    n_passes = min(_NUM_PASSES, n_bytes // _MIN_PASS_BYTES + 1)
    shard_ranges = (range(first, n_shards, n_passes) for first in range(n_passes))
    return (
        union_all(
            _search_shards(texts, shards, n_text_shards, seed_words - 1, window)
            for shards in shard_ranges
        ),
        n_text_shards,
    )


@stored_step
def _search_shards(
    texts: DataFrame, shards: range, n_text_shards: int, core_words: int, window: int
) -> DataFrame:
    """Hash-partition cores into ``shards.stop`` shards and find the shared seeds in those listed in ``shards``."""
    # ``around`` holds 16-bit hashes of the word before a core and the words after it, or 0 outside the text.
    core_dtype = np.dtype(
        [
            ("core", "<u8"),
            ("position", "<i4"),
            ("landmark", "?"),
            ("around", "<u2", core_words + 2),
        ]
    )

    def partition_cores(batch: pa.RecordBatch) -> tuple:
        words = TokenizedTexts([text.lower() for text in as_bytes(batch["text"])])
        ngrams = words.gram_hashes(core_words)
        shard_ids = _fast_mod((ngrams >> 32).astype(np.uint32), shards.stop)
        is_selected = np.append(
            _fast_mod(shard_ids, shards.step) == shards.start,
            np.zeros(core_words, bool),
        )
        tail_lengths = np.minimum(words.counts, core_words)
        is_selected[
            expand_ranges(words.firsts + words.counts - tail_lengths, tail_lengths)[0]
        ] = False
        positions = np.flatnonzero(is_selected)
        positions = positions[stable_argsort(shard_ids[positions])]
        text_indices = np.repeat(np.arange(len(batch)), words.counts)[positions]
        shard_ids = shard_ids[positions]

        pad_positions = np.append(0, np.repeat(words.firsts + words.counts, core_words))
        short_hashes = np.insert(
            np.maximum((words.hashes >> 48).astype(np.uint16), 1), pad_positions, 0
        )
        cores = np.empty(len(positions), core_dtype)
        cores["core"], cores["position"] = (
            ngrams[positions],
            positions - words.firsts[text_indices],
        )
        cores["landmark"] = _minimizer_mask(words, ngrams, core_words, window)[
            positions
        ]
        prev_positions = positions + core_words * text_indices
        for column, offset in enumerate(
            (0, *range(core_words + 1, 2 * core_words + 2))
        ):
            cores["around"][:, column] = short_hashes[offset:].take(prev_positions)

        boundaries = np.append(np.flatnonzero(is_run_start(shard_ids)), len(shard_ids))
        run_offsets = np.flatnonzero(
            is_run_start(shard_ids) | is_run_start(text_indices)
        )
        sources = np.empty(len(batch), _SOURCE_DTYPE)
        sources["key"] = keys_to_numpy(batch["key"])
        sources = sources.take(text_indices[run_offsets])
        sources["count"] = np.diff(run_offsets, append=len(shard_ids))
        return (
            shard_ids[boundaries[:-1]].astype(np.int32) // shards.step,
            to_binary_array(
                sources.view(np.uint8),
                np.searchsorted(run_offsets, boundaries) * _SOURCE_DTYPE.itemsize,
            ),
            to_binary_array(cores.view(np.uint8), boundaries * core_dtype.itemsize),
        )

    def match_seeds(shard: pa.Table) -> pa.Table:
        sources = unpack_records(shard["holders"], _SOURCE_DTYPE)
        cores = unpack_records(shard["cores"], core_dtype)
        source_indices = np.repeat(np.arange(len(sources)), sources["count"])
        hashes = cores["core"].copy()
        order = stable_argsort(hashes)
        order = order[~is_singleton(hashes[order])]
        has_shared_core = np.zeros(len(sources), bool)
        has_shared_core[source_indices[order]] = True
        text_ranks = np.zeros(len(sources), np.int64)
        text_ranks[has_shared_core] = rank_keys(
            sources.compress(has_shared_core)["key"]
        )
        sort_keys = text_ranks[source_indices[order]] << 32 | cores["position"][order]
        key_order = stable_argsort(sort_keys)
        key_order = key_order[is_run_start(sort_keys[key_order])]
        cores = cores.take(order[key_order])
        source_indices = source_indices[order[key_order]]
        rows, ranks, n_earlier = map(
            np.concatenate,
            zip(*_select_seed_occurrences(cores, sort_keys[key_order] >> 32)),
        )

        matches = np.empty(len(rows), OCCURRENCE_DTYPE)
        first_indices = np.arange(len(rows)) - ranks
        sources = sources.take(source_indices[rows])
        positions = cores["position"][rows]
        matches["key"], matches["position"] = sources["key"], positions
        matches["source"], matches["source_position"] = (
            sources.take(first_indices)["key"],
            positions[first_indices],
        )
        matches["seed_shard"], matches["seed"] = (
            shards[shard["shard"][0].as_py()],
            first_indices,
        )
        matches["rank"], matches["earlier"], matches["open"] = (
            ranks,
            n_earlier,
            n_earlier > 0,
        )
        return to_blocks(matches, n_text_shards)

    sharded_cores = map_batches(
        texts, partition_cores, "shard int, holders binary, cores binary"
    )
    n_partitions = min(len(shards), get_shuffle_partitions(texts.sparkSession))
    return (
        sharded_cores.repartitionById(max(n_partitions, 1), "shard")
        .groupBy("shard")
        .applyInArrow(match_seeds, BLOCK_SCHEMA)
    )


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is much faster than modulo in NumPy."""
    return values - values // divisor * divisor


def _minimizer_mask(
    words: TokenizedTexts, ngrams: np.ndarray, ngram_size: int, window: int
) -> np.ndarray:
    """Return a mask of the n-grams that are the minimizer of at least one window."""
    minimizers, first_windows = find_minimizers(ngrams, window)
    last_windows = np.append(first_windows, len(ngrams) - window + 1)[1:] - 1
    text_indices = np.searchsorted(words.firsts, minimizers, "right") - 1
    starts = words.firsts[text_indices]
    ends = (words.firsts + words.counts)[text_indices]
    # Ignore windows that cross a text boundary, so that seeds do not depend on adjacent texts in the batch.
    mask = np.zeros(len(ngrams), bool)
    mask[minimizers] = np.maximum(first_windows, starts) <= np.minimum(
        last_windows, ends - ngram_size - window + 1
    )
    return mask


def _select_seed_occurrences(
    cores: np.ndarray, text_ranks: np.ndarray
) -> Iterator[tuple]:
    """Yield the selected occurrences for each seed type. ``cores`` must be sorted by text and position."""
    prev_word, *next_words = cores["around"].T

    def extend_cores(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(words[-1])
        seeds = cores["core"][rows]
        for word in words:
            seeds = seeds * GOLDEN_RATIO_64 + word[rows]
        return rows, mix64(seeds)

    def filter_shared_seeds(
        rows: np.ndarray,
        seeds: np.ndarray,
        context: np.ndarray,
        is_required: np.ndarray,
    ) -> tuple:
        """Keep seeds shared by multiple texts if their ``context`` varies or any occurrence has ``is_required`` set."""
        order = stable_argsort(seeds)
        order = order[~is_singleton(seeds[order])]
        rows, seeds = rows[order], seeds[order]
        # In periodic text, treat the nth repetition of a seed as a distinct seed that matches the nth one elsewhere.
        indices = np.arange(len(rows))
        exceeds_gap = np.diff(cores["position"][rows], prepend=0) > _LOOP_WORDS
        repetitions = indices - run_starts(
            is_run_start(seeds) | is_run_start(text_ranks[rows]) | exceeds_gap
        )
        seeds = seeds + repetitions.astype(np.uint64) * GOLDEN_RATIO_64
        order = stable_argsort(seeds)
        rows, seeds = rows[order], seeds[order]

        first_indices = run_starts(is_run_start(seeds))
        n_earlier = (
            run_starts(is_run_start(seeds) | is_run_start(text_ranks[rows]))
            - first_indices
        )
        is_informative = is_required[rows] | (
            context[rows] != context[rows[first_indices]]
        )
        mask = (
            (np.bincount(first_indices, is_informative) > 0)
            & (np.bincount(first_indices, n_earlier) > 0)
        )[first_indices]
        return rows[mask], (indices - first_indices)[mask], n_earlier[mask]

    at_text_boundary = (prev_word == 0) | (next_words[1] == 0)
    yield filter_shared_seeds(
        *extend_cores(next_words[:1]),
        prev_word.astype(np.uint32) << 16 | next_words[1],
        cores["landmark"] | at_text_boundary
    )
    rows, seeds = map(
        np.concatenate, zip(extend_cores(next_words[:-1]), extend_cores(next_words[1:]))
    )
    order = np.argsort(rows, kind="stable")
    yield filter_shared_seeds(
        rows[order], seeds[order], next_words[0], np.zeros(len(cores), bool)
    )
