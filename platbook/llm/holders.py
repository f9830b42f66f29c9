"""Search all earlier occurrences of a seed for candidates that may be part of a shared passage.

A boilerplate phrase can appear in a tenth of the corpus, so all-pairs alignment is too expensive. Instead, each
occurrence carries a *context*: a one-byte hash of each surrounding word. Candidate pairs come from an inverted index
of word trigrams. A shared passage preserves a known minimum number of trigrams, so only pairs with enough overlap
are aligned. A context whose trigrams are common to all occurrences, such as one repeated word, is looked up by its
rarer words instead. Rare seeds have too few occurrences to justify an index, so all their pairs are compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.llm.arrays import (
    mix64,
    is_run_start,
    expand_ranges,
    run_starts,
    stable_argsort,
)
from platbook.llm.batches import as_bytes, map_batches
from platbook.llm.occurrences import (
    BLOCK_SCHEMA,
    OCCURRENCE_DTYPE,
    keys_to_arrow,
    rank_keys,
    pack_by_group,
    to_blocks,
    unpack_records,
)
from platbook.llm.stages import KEY_TYPE, stored_step
from platbook.llm.words import TokenizedTexts
from platbook.session import get_shuffle_partitions

_OCCURRENCES_PER_SHARD = 10_000
_PAIRS_PER_BATCH = 1 << 18
_PAIRS_PER_CACHE_BLOCK = 2_000
# Requiring several rare trigrams instead of just one filters out chance matches.
_NUM_RARE_TRIGRAMS = 4
# Above this many trigram index hits, it may be cheaper to look up a context by its words.
_INDEX_HITS_THRESHOLD = 200
# Indexing a context costs about as much as comparing this many pairs.
_PAIRS_PER_CONTEXT = 8
# Wildcard index term for all occurrences of a rare seed. It sorts between the word and trigram terms.
_ANY_CONTEXT = 1 << 16
_COPY_BITS = 7
_ROW_MASK = 0xFFFFFFFF


@stored_step
def next_holders(
    seeds: DataFrame,
    texts: DataFrame,
    n_text_shards: int,
    min_words: int,
    min_identity: float,
    count: int,
    exacting: bool = False,
) -> DataFrame:
    """Match each ``open`` occurrence to the first ``count`` earlier occurrences whose contexts align with it.

    Both ``seeds`` and the result are blocks of occurrences. Fewer than ``count`` matches means that all earlier
    occurrences of the seed were checked; otherwise the last match stays ``open``. Setting ``exacting`` uses
    two-byte word hashes so that a large ``count`` is not used up by hash collisions.
    """
    hash_dtype = np.dtype(np.uint16 if exacting else np.uint8)
    low_bits = 8 * (hash_dtype.itemsize - 1)
    record_dtype = np.dtype(
        [("occurrence", OCCURRENCE_DTYPE), ("context", hash_dtype, 2 * min_words)]
    )
    n_partitions = get_shuffle_partitions(seeds.sparkSession)
    n_shards = max(
        (seeds.agg(F.sum("size")).first()[0] or 0) // _OCCURRENCES_PER_SHARD,
        n_partitions,
    )

    def group_by_text(blocks: pa.Table) -> pa.Table:
        occurrences = unpack_records(blocks["occurrences"])
        starts, sizes, packed = pack_by_group(
            rank_keys(occurrences["key"]), occurrences
        )
        return pa.table(
            [keys_to_arrow(occurrences["key"][starts]), sizes, packed],
            ["key", "size", "occurrences"],
        )

    def extract_contexts(batch: pa.RecordBatch) -> tuple:
        words = TokenizedTexts([text.lower() for text in as_bytes(batch["text"])])
        starts = words.firsts + min_words * np.arange(len(batch))
        hashes = np.zeros(len(words.hashes) + min_words * (len(batch) + 1), hash_dtype)
        hashes[expand_ranges(starts + min_words, words.counts)[0]] = np.maximum(
            words.hashes >> 56 - low_bits, 1 << low_bits
        )
        occurrences = unpack_records(batch["occurrences"])
        contexts = np.lib.stride_tricks.sliding_window_view(hashes, 2 * min_words)
        rows = np.empty(len(occurrences), record_dtype)
        rows["occurrence"], rows["context"] = (
            occurrences,
            contexts[np.repeat(starts, batch["size"]) + occurrences["position"]],
        )
        shard_ids = mix64(_global_seed_ids(occurrences)) % n_shards
        starts, _, packed = pack_by_group(shard_ids, rows)
        return shard_ids[starts].astype(np.int32), packed

    def search_shard(shard: pa.Table) -> pa.Table:
        rows = unpack_records(shard["described"], record_dtype)
        # A seed's id is that of its first occurrence, so adding the rank gives a key for sorting and deduplication.
        occurrence_ids = _global_seed_ids(rows["occurrence"]) + rows["occurrence"][
            "rank"
        ].astype(np.uint64)
        rows = rows.take(np.unique(occurrence_ids, return_index=True)[1])
        occurrences = rows["occurrence"]
        seed_starts = run_starts(is_run_start(_global_seed_ids(occurrences)))
        search_limits = occurrences["earlier"].astype(np.int64) * occurrences["open"]
        query_rows, source_rows = _find_matches(
            rows["context"].copy(), seed_starts, search_limits, min_identity, count
        )
        order = np.argsort(query_rows, kind="stable")
        matches = occurrences[query_rows[order]]
        sources = occurrences[source_rows[order]]
        matches["source"], matches["source_position"] = (
            sources["key"],
            sources["position"],
        )
        matches["open"] = (
            np.arange(len(query_rows)) - run_starts(is_run_start(query_rows[order]))
            == count - 1
        )
        return to_blocks(matches, n_text_shards)

    seeds_by_text = seeds.groupBy("text_shard").applyInArrow(
        group_by_text, f"key {KEY_TYPE}, size long, occurrences binary"
    )
    context_blocks = map_batches(
        texts.join(seeds_by_text.hint("shuffle_hash"), "key"),
        extract_contexts,
        "shard int, described binary",
    )
    return (
        context_blocks.repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, BLOCK_SCHEMA)
    )


def _global_seed_ids(occurrences: np.ndarray) -> np.ndarray:
    return occurrences["seed_shard"].astype(np.uint64) << 32 | occurrences[
        "seed"
    ].astype(np.uint64)


def _find_matches(
    contexts: np.ndarray,
    seed_starts: np.ndarray,
    wanted: np.ndarray,
    min_identity: float,
    count: int,
) -> tuple:
    """Pair each row with the first ``count`` rows that align with it.

    The search for row ``i`` covers ``wanted[i]`` rows starting at ``seed_starts[i]``.
    """
    n_rows = len(contexts)
    byte_contexts = (contexts >> 8 * (contexts.itemsize - 1)).astype(np.uint8)
    index, probes, min_overlap = _build_lookups(
        contexts, byte_contexts, seed_starts, wanted, min_identity
    )
    remaining = np.full(n_rows, count)
    matches = [np.empty((2, 0), np.int64)]
    window_size = count
    lower_bounds = (probes & ~_ROW_MASK) + seed_starts[probes & _ROW_MASK]
    limits = wanted[probes & _ROW_MASK]
    query_rows = probes & _ROW_MASK
    cursors = _search_index(index, lower_bounds)
    while len(query_rows):
        upper_bounds = lower_bounds + np.minimum(window_size, limits)
        hits = np.flatnonzero(index[cursors] < upper_bounds)
        rows, starts = query_rows[hits], cursors[hits]
        cursors[hits] = _search_index(index, upper_bounds[hits])
        lengths = cursors[hits] - starts
        batch_ids = (
            np.cumsum(lengths)[run_starts(is_run_start(rows))] // _PAIRS_PER_BATCH
        )
        for batch in np.split(
            np.arange(len(rows)), np.flatnonzero(is_run_start(batch_ids))[1:]
        ):
            positions, range_ids = expand_ranges(starts[batch], lengths[batch])
            pairs, overlap = np.unique(
                rows[batch][range_ids] << 32 | index[positions] & _ROW_MASK,
                return_counts=True,
            )
            pairs = np.array(
                np.divmod(pairs[overlap >= min_overlap[pairs >> 32]], 1 << 32)
            )
            for predicate, hashes in (
                (_share_neighbours, byte_contexts),
                (_passes_word_overlap_filter, contexts),
                (_may_align, contexts),
            ):
                if pairs.size:
                    blocks = np.array_split(
                        pairs, pairs.shape[1] // _PAIRS_PER_CACHE_BLOCK + 1, axis=1
                    )
                    pairs = pairs[
                        :,
                        np.concatenate(
                            [
                                predicate(*hashes[block], min_identity)
                                for block in blocks
                            ]
                        ),
                    ]
            pairs = pairs[
                :,
                np.arange(pairs.shape[1]) - run_starts(is_run_start(pairs[0]))
                < remaining[pairs[0]],
            ]
            remaining -= np.bincount(pairs[0], minlength=n_rows)
            matches.append(pairs)
        active = np.flatnonzero((remaining[query_rows] > 0) & (limits > window_size))
        query_rows = query_rows[active]
        lower_bounds = lower_bounds[active]
        limits = limits[active]
        cursors = cursors[active]
        window_size = 4 * window_size
    return tuple(np.concatenate(matches, axis=1))


def _search_index(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's insertion point in the index, searching in sorted order for CPU cache locality."""
    order = np.argsort(values)
    positions = np.empty(len(values), np.int64)
    positions[order] = np.searchsorted(index, values[order])
    return positions


def _build_lookups(
    contexts: np.ndarray,
    byte_contexts: np.ndarray,
    seed_starts: np.ndarray,
    wanted: np.ndarray,
    min_identity: float,
) -> tuple:
    """Return the inverted index, the probes grouped by row, and how many of a row's probes a candidate must match."""
    n_rows = len(contexts)
    min_words = contexts.shape[1] // 2
    min_intact = _min_intact_ngrams(3, min_words, min_identity)
    min_overlap = min(_NUM_RARE_TRIGRAMS, min_intact)
    is_rare = (
        np.bincount(seed_starts, wanted)
        <= _PAIRS_PER_CONTEXT * np.bincount(seed_starts)
    )[seed_starts]
    rows = np.flatnonzero(~is_rare)
    wildcards = _ANY_CONTEXT << 32 | np.flatnonzero(is_rare)
    index, probes, hit_counts = _rare_triples(
        byte_contexts[rows], rows, seed_starts, wanted, min_intact, min_overlap
    )
    hits_per_row = np.bincount(probes & _ROW_MASK, hit_counts, n_rows)
    index = np.append(wildcards, index)
    probes = np.append(wildcards, probes)
    is_expensive = hits_per_row > _INDEX_HITS_THRESHOLD
    if not is_expensive.any():
        return index, probes, np.where(is_rare, 1, min_overlap)

    rows = np.flatnonzero(np.bincount(seed_starts, is_expensive)[seed_starts])
    word_index, word_probes, hit_counts = _index_rare_words(
        contexts[rows],
        rows,
        seed_starts,
        _min_intact_ngrams(1, min_words, min_identity),
    )
    use_words = is_expensive & (
        np.bincount(word_probes & _ROW_MASK, hit_counts, n_rows) * min_overlap
        < hits_per_row
    )
    probes = np.concatenate(
        [
            word_probes[use_words[word_probes & _ROW_MASK]],
            probes[~use_words[probes & _ROW_MASK]],
        ]
    )
    return (
        np.concatenate([word_index, index]),
        probes,
        np.where(use_words | is_rare, 1, min_overlap),
    )


def _min_intact_ngrams(ngram_size: int, min_words: int, min_identity: float) -> int:
    """Return the minimum number of unedited word n-grams in a shared passage, clamped to at least 1."""
    return max(
        min_words
        - ngram_size
        + 1
        - int(ngram_size * min_words * (1 - min_identity) + 1e-9),
        1,
    )


def _rare_triples(
    contexts: np.ndarray,
    rows: np.ndarray,
    seed_starts: np.ndarray,
    wanted: np.ndarray,
    min_intact: int,
    min_overlap: int,
) -> tuple:
    """Return the sorted trigram index, the probes grouped by row, and each probe's hit count in earlier rows.

    Each entry packs a trigram into the high bits and its row number into the low bits. A row that shares
    ``min_intact`` trigrams with another still shares ``min_overlap`` after its most frequent ones are dropped.
    Duplicate trigrams within a row are numbered because each can align with only one copy in the other row.
    """
    trigrams = (
        contexts[:, :-2].astype(np.int32) << 16
        | contexts[:, 1:-1].astype(np.int32) << 8
        | contexts[:, 2:]
    )
    trigrams *= (contexts[:, :-2] > 0) & (contexts[:, 2:] > 0)
    trigrams <<= _COPY_BITS
    trigrams.sort(axis=1)
    index = (trigrams.astype(np.int64) << 32 | rows[:, None])[trigrams > 0]
    duplicates = np.flatnonzero(~is_run_start(index))
    ordinals = np.arange(len(duplicates))
    index[duplicates] |= (
        np.minimum(
            ordinals - run_starts(is_run_start(duplicates - ordinals)) + 1,
            (1 << _COPY_BITS) - 1,
        )
        << 32
    )
    index.sort()

    rows = index & _ROW_MASK
    shared = np.flatnonzero(~is_run_start(index - rows + seed_starts[rows]))
    rows = rows[shared]
    ordinals = np.arange(len(shared))
    hit_counts = ordinals - run_starts(is_run_start(shared - ordinals)) + 1
    candidates = np.flatnonzero(
        ((np.bincount(rows, minlength=len(seed_starts)) >= min_intact) & (wanted > 0))[
            rows
        ]
    )
    candidates = candidates[
        stable_argsort((rows[candidates] + 1) * len(index) - hit_counts[candidates])
    ]
    rare = candidates[
        np.arange(len(candidates)) - run_starts(is_run_start(rows[candidates]))
        >= min_intact - min_overlap
    ]
    return index, index[shared[rare]], hit_counts[rare]


def _index_rare_words(
    contexts: np.ndarray, rows: np.ndarray, seed_starts: np.ndarray, min_intact: int
) -> tuple:
    """Index the given ``rows`` like :func:`_rare_triples`, but by single word. A candidate must match one probe.

    A row's most frequent words are not probed as long as they are too few, or too close together, to form a passage.
    """
    order = np.argsort(contexts, axis=None, kind="stable")
    index = (contexts.astype(np.int64) << 32 | rows[:, None]).take(order)
    positions = np.empty(contexts.shape, np.int64)
    positions.put(order, np.cumsum(is_new := is_run_start(index)) - 1)
    index = index.compress(is_new)
    entry_rows = index & _ROW_MASK
    hit_counts = (
        np.arange(len(index))
        - run_starts(is_run_start(index - entry_rows + seed_starts[entry_rows]))
    ) * (index > _ROW_MASK)
    word_hits = hit_counts.astype(np.int32).take(positions)
    half_width = contexts.shape[1] // 2
    endpoint_hits = np.minimum(
        np.maximum.accumulate(word_hits[:, : half_width + 1], axis=1),
        word_hits[:, half_width - 1 :],
    )
    max_hits = np.zeros(len(seed_starts), np.int64)
    max_hits[rows] = np.minimum(
        endpoint_hits.max(axis=1), np.sort(word_hits, axis=1)[:, -min_intact]
    )
    rare = np.flatnonzero((hit_counts > 0) & (hit_counts <= max_hits[entry_rows]))
    rare = rare[stable_argsort(entry_rows[rare])]
    return index, index[rare], hit_counts[rare]


def _share_neighbours(
    own: np.ndarray, other: np.ndarray, min_identity: float
) -> np.ndarray:
    """Check whether each context pair shares enough bigrams at nearby positions to contain a shared passage."""
    min_words = own.shape[1] // 2
    own, other = (
        (side[:, :-1].astype(np.uint16) << 8 | side[:, 1:]).T.copy()
        for side in (own, other)
    )
    max_edits = int(min_words * (1 - min_identity) + 1e-9)
    has_match = _has_nearby_match(
        own, other, min(int((max_edits + 1) / max(min_identity, 1e-9)), min_words)
    )
    return has_match.sum(axis=0, dtype=np.int16) >= min_words - 1 - 2 * max_edits


def _passes_word_overlap_filter(
    own: np.ndarray, other: np.ndarray, min_identity: float
) -> np.ndarray:
    """Approximate :func:`_may_align` by counting only words with no nearby match in the other context as edits."""
    half_width = own.shape[1] // 2
    own = own.T.copy()
    other = other.T.copy()
    max_shift = min(int(2 * half_width * (1 - min_identity) + 1e-2), half_width - 1)
    min_matches = (
        np.float32(min_identity)
        * np.arange(1, half_width + 1, dtype=np.float32)[:, None]
    )
    budgets = []
    for side in (slice(half_width - 1, None, -1), slice(half_width, None)):
        has_match = _has_nearby_match(own[side], other[side], max_shift)
        match_counts = has_match.astype(np.int16)
        for position in range(1, half_width):
            match_counts[position] += match_counts[position - 1]
        budgets.append(
            np.pad(
                match_counts - np.int16(2 * half_width) * ~has_match - min_matches,
                ((1, 0), (0, 0)),
            )
        )
    return _is_within_edit_budget(*budgets)


def _has_nearby_match(own: np.ndarray, other: np.ndarray, max_shift: int) -> np.ndarray:
    """Check, for each position and pair, whether ``other`` has the same value within ``max_shift`` positions."""
    has_match = own == other
    for shift in range(1, max_shift + 1):
        has_match[shift:] |= own[shift:] == other[:-shift]
        has_match[:-shift] |= own[:-shift] == other[shift:]
    return has_match & (own > 0)


def _may_align(own: np.ndarray, other: np.ndarray, min_identity: float) -> np.ndarray:
    """Check whether each context pair has an alignment through the midpoints that spans at least half a context."""
    half_width = own.shape[1] // 2
    left_budget = _remaining_edit_budget(
        own[:, half_width - 1 :: -1], other[:, half_width - 1 :: -1], min_identity
    )
    right_budget = _remaining_edit_budget(
        own[:, half_width:], other[:, half_width:], min_identity
    )
    return _is_within_edit_budget(left_budget, right_budget)


def _is_within_edit_budget(
    left_budget: np.ndarray, right_budget: np.ndarray
) -> np.ndarray:
    """Check whether the combined edit budget is non-negative for some lengths totalling at least half a context."""
    for length in range(len(right_budget) - 1, 0, -1):
        np.maximum(
            right_budget[length - 1], right_budget[length], out=right_budget[length - 1]
        )
    return (left_budget + right_budget[::-1]).max(axis=0) >= -1e-3


def _remaining_edit_budget(
    own: np.ndarray, other: np.ndarray, min_identity: float
) -> np.ndarray:
    """Return, for each length and pair, the unused edit budget of the best prefix alignment ending in a word match."""
    own, other = own.T.copy(), other.T.copy()
    n_words = len(own)
    int_type = np.min_scalar_type(-2 * len(own) - 2).type
    columns = np.arange(1, n_words + 1, dtype=np.float32)[:, None]
    # Store each edit distance minus its column index, so skipping words in `other` reduces to a running minimum.
    distances = np.zeros((n_words + 1, own.shape[1]), int_type)
    budget = np.zeros((n_words + 1, own.shape[1]), np.float32)
    for length, word in enumerate(own, 1):
        is_match = ((other == word) & (word > 0)).view(np.int8)
        diagonal = distances[:-1] - is_match
        max_edits = np.float32(1 - min_identity) * np.maximum(columns, length) - columns
        budget[length] = (
            max_edits
            - np.maximum(diagonal, (1 - 2 * is_match) * int_type(2 * n_words + 1))
        ).max(axis=0)
        distances[1:], distances[0] = np.minimum(diagonal, distances[1:] + 1), length
        for step in (1 << power for power in range(n_words.bit_length())):
            distances[step:] = np.minimum(distances[step:], distances[:-step])
    return budget
