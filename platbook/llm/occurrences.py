"""Seed occurrences, packed into blocks because there are too many for Spark to store and shuffle as individual rows.

A block is a row containing the ``occurrences`` for one ``seed_shard`` and one ``text_shard``, so the same table can
be grouped by seed or by text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from platbook.llm.arrays import GOLDEN_RATIO_64, is_run_start, stable_argsort
from platbook.llm.batches import to_binary_array

KEY_DTYPE = np.dtype([("variant", "<i8"), ("doc_id", "<i8"), ("has_id", "?")])

# ``rank`` is the 0-based index among a seed's occurrences, ordered by key and position; ``seed + rank`` is the index
# within the ``seed_shard``. ``earlier`` counts the seed's occurrences in earlier texts. If nonzero, this occurrence is
# matched to the one at ``source_position`` in the text ``source``. ``open`` means more sources may need to be tried.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", KEY_DTYPE),
        ("source", KEY_DTYPE),
        ("open", "?"),
        *(
            (name, "<i4")
            for name in (
                "seed_shard",
                "seed",
                "source_position",
                "rank",
                "earlier",
                "position",
            )
        ),
    ]
)
BLOCK_SCHEMA = "seed_shard int, text_shard int, size long, occurrences binary"


def keys_to_numpy(keys: pa.StructArray) -> np.ndarray:
    """Convert text keys from an Arrow struct array to a NumPy structured array."""
    doc_ids, variants = keys.flatten()
    records = np.empty(len(keys), KEY_DTYPE)
    records["variant"], records["doc_id"], records["has_id"] = (
        variants,
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
    )
    return records


def keys_to_arrow(keys: np.ndarray) -> pa.StructArray:
    """Convert text keys to an Arrow struct array; the inverse of :func:`keys_to_numpy`."""
    doc_ids = pa.array(keys["doc_id"].copy(), mask=~keys["has_id"])
    return pa.StructArray.from_arrays(
        [doc_ids, pa.array(keys["variant"].copy())], ["doc_id", "variant"]
    )


def rank_keys(keys: np.ndarray) -> np.ndarray:
    """Return the dense rank of each key."""
    hashes = (
        keys["doc_id"].astype(np.uint64) * GOLDEN_RATIO_64
        + keys["variant"].astype(np.uint64)
        + keys["has_id"]
    )
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    ranks = np.empty(len(unique_indices), np.int64)
    ranks[np.lexsort([keys[name][unique_indices] for name in KEY_DTYPE.names])] = (
        np.arange(len(unique_indices))
    )
    return ranks[codes]


def text_shard(key_column: str, n_text_shards: int) -> Column:
    """Compute the ``text_shard`` that stores a text's occurrences from its key."""
    key_hash = F.zeroifnull(f"{key_column}.doc_id").bitwiseXOR(
        F.col(f"{key_column}.variant")
    )
    return F.pmod(key_hash, F.lit(n_text_shards)).cast("int").alias("text_shard")


def pack_by_group(
    group_ids: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the first record index, record count and serialized records of each group."""
    order = stable_argsort(group_ids)
    offsets = np.append(np.flatnonzero(is_run_start(group_ids[order])), len(order))
    packed = to_binary_array(
        records.take(order).view(np.uint8), offsets * records.itemsize
    )
    return order[offsets[:-1]], np.diff(offsets), packed.cast(pa.binary())


def unpack_records(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype = OCCURRENCE_DTYPE
) -> np.ndarray:
    """Concatenate binary values and deserialize them into one array of records."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def to_blocks(occurrences: np.ndarray, n_text_shards: int) -> pa.Table:
    """Pack occurrences into one block per seed shard and text shard."""
    keys = occurrences["key"]
    seed_shard_ids = occurrences["seed_shard"]
    text_shard_ids = (keys["doc_id"] ^ keys["variant"]) % n_text_shards
    first_indices, sizes, packed = pack_by_group(
        seed_shard_ids.astype(np.int64) * n_text_shards + text_shard_ids, occurrences
    )
    columns = [
        seed_shard_ids[first_indices],
        text_shard_ids[first_indices].astype(np.int32),
        sizes,
        packed,
    ]
    return pa.table(columns, ["seed_shard", "text_shard", "size", "occurrences"])
