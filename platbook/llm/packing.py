"""Best-fit packing of documents into training sequences (Ding et al., 2024), with conflict constraints.

A sequence, or *bin*, never contains two chunks from the same source or duplicate cluster, so that a model cannot
copy from its context. Documents are split only if they exceed the bin capacity. Chunks are hash-partitioned into
shards of bounded size, each a representative sample of the corpus regardless of source or cluster skew, and each
shard is packed longest chunk first.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.bpe import token_count
from platbook.llm.jaccard_join import jaccard_components
from platbook.llm.stages import text_key
from platbook.llm.vocabulary import Vocabulary
from platbook.operators.skew import splittable_join
from platbook.storage.scratch import materialize

CAPACITY = 2_048
PIECES_PER_SHARD = 4_096

_BIN_BITS = 32
_COPIES_PER_BATCH = 1 << 16
_PACKED_SCHEMA = "doc_id long, source string, cluster_id long, token_start long, n_tokens long, bin_id long, bin_offset long"
_SORT_COLUMNS = ("doc_id", "token_start", "source", "cluster_id")


@dataclass(slots=True)
class _Bin:
    """Bitmasks of the sources and clusters present in a bin."""

    sources: int = 0
    clusters: int = 0


def pack_best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int
) -> Iterator[tuple[int, int]]:
    """Assign each chunk to the fullest bin with enough space and no conflict, yielding its bin index and offset.

    Open bins are sorted by free space. The search starts at the first bin that fits and continues until the bitmasks
    show no conflict. Ties go to the oldest bin. A source or cluster of None never conflicts.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in zip(
        sizes, _to_bitmasks(sources), _to_bitmasks(clusters)
    ):
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            target_bin = bins[open_bins[i][1]]
            if not (
                target_bin.sources & source_mask or target_bin.clusters & cluster_mask
            ):
                free_space, bin_index = open_bins.pop(i)
                break
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append(target_bin := _Bin())
        target_bin.sources |= source_mask
        target_bin.clusters |= cluster_mask
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
        yield bin_index, capacity - free_space


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack documents into bins, given their ``doc_id``, ``n_tokens``, ``source`` and integer ``cluster_id``.

    Returns these columns for each chunk, plus its ``token_start`` in the document, ``bin_id`` and ``bin_offset``.
    In the output, ``n_tokens`` is the chunk length. No tokens are dropped. Bin ids are unique but not consecutive.

    A document with a zero or null token count produces one empty chunk with no bin. A null source or cluster never
    conflicts. Every row is packed, including duplicates and rows with null ids. Ties are broken by id, so the
    result does not depend on the order or partitioning of the input.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in _SORT_COLUMNS),
            ]
        )
        assignments = pack_best_fit(
            *(shard[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")),
            capacity,
        )
        base_bin_id = shard["shard"][0].as_py() << _BIN_BITS
        bin_ids, offsets = zip(
            *((base_bin_id + bin_index, offset) for bin_index, offset in assignments)
        )
        return (
            shard.drop_columns("shard")
            .append_column("bin_id", [bin_ids])
            .append_column("bin_offset", [offsets])
        )

    # Count duplicate rows so that each copy gets its own index, which spreads the copies across shards.
    doc_sizes = docs.selectExpr(
        "bigint(doc_id)",
        "string(source)",
        "bigint(cluster_id)",
        "greatest(bigint(n_tokens), 0) AS total",
    ).toDF("doc_id", "source", "cluster_id", "total")
    doc_sizes = materialize(doc_sizes.groupBy(*doc_sizes.columns).count())
    n_chunks = (
        doc_sizes.agg(
            F.sum(F.ceil(F.col("total") / capacity) * F.col("count"))
        ).first()[0]
        or 0
    )
    shard_id = F.pmod(
        F.xxhash64(*_SORT_COLUMNS, "total", "copy"),
        F.lit(n_chunks // pieces_per_shard + 1),
    )
    chunks = (
        doc_sizes.withColumn(
            "copy", F.expr(f"explode(sequence(1L, count, {_COPIES_PER_BATCH}))")
        )
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(copy, least(copy + {_COPIES_PER_BATCH - 1}, count)))"
            ),
        )
        .withColumn(
            "token_start",
            F.expr(f"explode(sequence(0L, greatest(total - 1, 0), {capacity}))"),
        )
        .withColumn(
            "n_tokens", F.least(F.col("total") - F.col("token_start"), F.lit(capacity))
        )
        .select(
            "doc_id",
            "source",
            "cluster_id",
            "token_start",
            "n_tokens",
            shard_id.alias("shard"),
        )
    )
    packed = (
        chunks.filter("n_tokens > 0")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PACKED_SCHEMA)
    )
    return packed.unionByName(
        chunks.filter("n_tokens = 0").drop("shard"), allowMissingColumns=True
    )


def pack_texts(
    docs: DataFrame, vocabulary: Vocabulary | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Pack rows of ``doc_id``, ``text`` and ``source`` with :func:`pack_documents`, clustering exact duplicates.

    Tokens are counted with ``vocabulary``, which defaults to the multilingual one. If the input may still contain
    near-duplicates, use :func:`pack_separating_near_duplicates`.
    """
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _n_tokens(vocabulary),
        F.xxhash64("text").alias("cluster_id"),
    )
    return pack_documents(doc_sizes, capacity)


def pack_separating_near_duplicates(
    docs: DataFrame, vocabulary: Vocabulary | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Pack like :func:`pack_texts`, using the connected components from :func:`jaccard_components` as clusters.

    Components with no id and texts with no words use the text hash as their ``cluster_id``.
    """
    cluster_expr = "if(n_shingles > 0 AND component_id IS NOT NULL, component_id, keeper.variant) AS cluster_id"
    clusters = materialize(
        jaccard_components(docs).selectExpr("key", cluster_expr).distinct()
    )
    doc_sizes = docs.select(
        "doc_id", "source", _n_tokens(vocabulary), text_key().alias("key")
    )
    return pack_documents(
        splittable_join(doc_sizes, clusters, ["key"], "left"), capacity
    )


def _n_tokens(vocabulary: Vocabulary | None) -> Column:
    return token_count("text", vocabulary or Vocabulary.load()).alias("n_tokens")


def _to_bitmasks(values: Sequence) -> Iterator[int]:
    bit_positions: dict = {}
    return (
        0 if value is None else 1 << bit_positions.setdefault(value, len(bit_positions))
        for value in values
    )
