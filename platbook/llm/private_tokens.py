"""Count the shingles that are unique to each document.

This is the only step of the Jaccard join that shuffles tokens from the whole corpus, so tokens are sampled and packed
into arrays rather than shuffled one per row. The count is a lower bound, so it is safe to use for pruning.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from platbook.llm.arrays import is_run_start, is_singleton
from platbook.llm.batches import MEGABYTE, split_by_size, to_binary_array, map_batches
from platbook.session import get_shuffle_partitions

_TOKENS_PER_SHARD = 1 << 19
_TEXT_BYTES_PER_BATCH = 8 * MEGABYTE
_MULTIPLE_OWNERS = 0

type SetReader = Callable[[pa.Array], tuple[list[np.ndarray], np.ndarray]]


def count_private_tokens(
    texts: DataFrame, read_sets: SetReader, total_tokens: int, sample_fraction: float
) -> DataFrame:
    """Return ``n_private`` per ``owner``: the number of its tokens guaranteed to be in no other row's set.

    ``read_sets`` converts a slice of the ``text`` column into sorted hash sets and an owner id for each. Only the
    lowest ``sample_fraction`` of the hash space is sampled. A token shared by several rows of a batch is emitted
    once, without an owner, so frequent tokens do not skew their shard.
    """
    n_shards = int(total_tokens * sample_fraction) // _TOKENS_PER_SHARD + 1
    hash_limit = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def partition_tokens(batch: pa.RecordBatch) -> list:
        tokens, owners = [], []
        for chunk in split_by_size([batch["text"]], MEGABYTE):
            token_sets, owner_ids = read_sets(chunk)
            token_sets = [
                token_set[: token_set.searchsorted(hash_limit)]
                for token_set in token_sets
            ]
            tokens.append(np.concatenate(token_sets))
            owners.append(
                np.repeat(owner_ids, [len(token_set) for token_set in token_sets])
            )
        tokens, owners = _resolve_token_owners(
            np.concatenate(tokens), np.concatenate(owners)
        )
        return _pack_by_shard(
            tokens // (hash_limit // np.uint64(n_shards)),
            tokens.astype(np.uint32),
            owners,
        )

    def partition_owners(shard: pa.Table) -> pa.Table:
        _, owners = _resolve_token_owners(
            _unpack_column(shard["tokens"], np.uint32),
            _unpack_column(shard["owners"], np.uint64),
        )
        owners = np.sort(owners[owners != _MULTIPLE_OWNERS])
        return pa.table(
            _pack_by_shard(owners // np.uint64((2**64 - 1) // n_shards), owners),
            ["shard", "owners"],
        )

    def count_by_owner(shard: pa.Table) -> pa.Table:
        owners, counts = np.unique(
            _unpack_column(shard["owners"], np.int64), return_counts=True
        )
        return pa.table({"owner": owners, "n_private": counts})

    tokens = map_batches(
        texts.select("text"),
        partition_tokens,
        "shard int, tokens binary, owners binary",
        _TEXT_BYTES_PER_BATCH,
    )
    owners = _group_by_shard(tokens).applyInArrow(
        partition_owners, "shard int, owners binary"
    )
    return _group_by_shard(owners).applyInArrow(
        count_by_owner, "owner long, n_private long"
    )


def _group_by_shard(df: DataFrame) -> GroupedData:
    """Group by shard, partitioned round-robin. Shards are equal in size, so hash partitioning would only add skew."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "shard").groupBy(
        "shard"
    )


def _resolve_token_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(tokens)
    tokens = tokens[order]
    is_first = is_run_start(tokens)
    return (
        tokens[is_first],
        np.where(is_singleton(tokens), owners[order], _MULTIPLE_OWNERS)[is_first],
    )


def _pack_by_shard(shard_ids: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return one row per run of equal shard ids, with the matching slice of each column packed as bytes."""
    starts = np.flatnonzero(is_run_start(shard_ids))
    boundaries = np.append(starts, len(shard_ids))
    packed = (
        to_binary_array(column, boundaries * column.itemsize).cast(pa.binary())
        for column in columns
    )
    return [pa.array(shard_ids[starts].astype(np.int32)), *packed]


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
