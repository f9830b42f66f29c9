"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate the sets, and prune any whose overlap with the union of all others is too small to meet the threshold.
2. Partition the rest into small groups of similar sets, first by minimum shingle hash, then by connected component.
3. Store the union of each group's tokens. Indexed by token, these unions form the token-group matrix.
4. Probe the matrix with each member's rarest tokens to bound its overlap with every other group.
5. Compare members pairwise only for groups whose upper bound meets the threshold.

Buckets are never truncated, so no matching pair is missed. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.llm.batches import as_bytes, expand_rows, map_batches
from platbook.llm.private_tokens import count_private_tokens
from platbook.llm.stages import KEY_TYPE, keyed_texts, stored_step
from platbook.llm.token_groups import PACKED_TYPE, TokenGroup, split_into_components
from platbook.llm.words import compute_shingle_sets
from platbook.operators.components import connected_components
from platbook.operators.skew import splittable_join
from platbook.storage.scratch import materialize

_SET_ID = ["leader", "digest"]
_MEMBERS_TYPE = f"array<struct<key: {KEY_TYPE}, leader: bigint, digest: bigint>>"
_FIRST_KEY_EXPR = "min(struct(key.doc_id IS NULL, key)).key"
_SIZE_FILTER = "smallest <= most AND largest >= least"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. ``group_members`` and ``group_tokens`` are approximate limits on the sets and tokens per group;
    they affect performance only, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    group_members: int = 128
    group_tokens: int = 1 << 18

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must lie above 0 and at most at 1, not at {self.threshold}"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def read_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the shingle set of each text and a digest of each set."""
        sets = compute_shingle_sets(as_bytes(texts), self.shingle_words)
        return sets, np.array(
            [xxhash.xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
        ).view(np.int64)


@stored_step
def jaccard_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``key`` identifies the row's text. ``keeper`` is the key of the component's representative, which is the text with
    the smallest id. A null id is chosen only if the component has no non-null id.

    Every row counts as a document, even if its id is null or duplicated; duplicate rows are treated as copies of each
    other. A text with no words has no shingles and is never linked. Long texts are not truncated.

    The first pass compares each group only with the largest group that contains each of its rare tokens. This connects
    most of a near-duplicate cluster in linear time, and the full search then skips groups that are already connected.
    """
    sets = _summarize_shingle_sets(keyed_texts(docs), config)
    groups = _form_groups(_filter_candidate_sets(sets, docs, config), docs, config)
    index = _index_groups(groups, config)

    hub_pairs = index.select(F.col("group").alias("a"), F.explode("hubs").alias("b"))
    hub_links = _verify_candidate_pairs(hub_pairs, index, config)
    labels = _label_groups(groups, hub_links)
    remaining_links = _verify_candidate_pairs(
        _find_candidate_pairs(index.join(labels, "group")), index, config
    )
    if not remaining_links.isEmpty():
        labels = _label_groups(groups, hub_links.union(remaining_links))

    members = groups.join(labels, "group").select("label", F.inline("members"))
    representatives = members.groupBy("label").agg(
        F.expr(_FIRST_KEY_EXPR).alias("keeper")
    )
    set_representatives = splittable_join(
        members.drop("key"), representatives, ["label"]
    )
    representative = F.coalesce("keeper", "key")
    return sets.join(set_representatives, _SET_ID, "left").select(
        "key.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        "key",
        representative.alias("keeper"),
    )


@stored_step
def jaccard_links(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each linked pair once as ``doc_id``, ``other_id`` and ``jaccard``, with the smaller id in ``other_id``.

    Documents with identical shingle sets are linked to the first such document, which represents them in links to
    other sets. Null ids, duplicate rows and empty texts are handled as in :func:`jaccard_components`. Prefer that
    function for large near-duplicate clusters, where the number of links is quadratic in the cluster size.
    """
    sets = _summarize_shingle_sets(keyed_texts(docs), config)
    groups = _form_groups(_filter_candidate_sets(sets, docs, config), docs, config)
    cross_group_pairs = _find_candidate_pairs(
        _index_groups(groups, config).withColumn("label", F.col("group"))
    )
    links = _open(
        cross_group_pairs.union(groups.select("group", "group")), groups, config
    ).filter("a <> b OR i < j")

    members = groups.select("group", F.posexplode("members")).select(
        "group", "pos", "col.*"
    )
    for group_col, pos_col, key_col in (("a", "i", "one"), ("b", "j", "two")):
        links = links.join(
            members.selectExpr(
                f"group AS {group_col}", f"pos AS {pos_col}", f"key AS {key_col}"
            ),
            [group_col, pos_col],
        )
    duplicates = sets.join(members.withColumnRenamed("key", "two"), _SET_ID).filter(
        "key <> two"
    )
    pairs = links.select("one", "two", "jaccard").union(
        duplicates.select("key", "two", F.lit(1.0)).distinct()
    )
    return pairs.selectExpr(
        "greatest(one, two).doc_id AS doc_id",
        "least(one, two).doc_id AS other_id",
        "jaccard",
    )


def _summarize_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, minimum hash (``leader``) and ``digest`` of each row's shingle set."""

    def summarize_batch(batch: pa.RecordBatch) -> tuple:
        sets, digests = config.read_sets(batch["text"])
        min_hashes = np.array(
            [shingles[0] if len(shingles) else 0 for shingles in sets], np.uint64
        ).view(np.int64)
        return batch["key"], [len(shingles) for shingles in sets], min_hashes, digests

    return materialize(
        map_batches(
            texts,
            summarize_batch,
            f"key {KEY_TYPE}, n_shingles long, leader long, digest long",
        )
    )


@stored_step
def _filter_candidate_sets(
    sets: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct sets that overlap enough with the union of all other rows, each with its first row's key."""
    threshold = config.fraction
    total_tokens = sets.agg(F.sum("n_shingles")).first()[0] or 0
    # Sampling twice the fraction that a linked set may leave unmatched prunes sets with at least half private tokens.
    private_counts = count_private_tokens(
        docs, config.read_sets, total_tokens, float(min(1, 2 * (1 - threshold)) or 0.1)
    )
    max_overlap = F.col("n_shingles") - F.zeroifnull("n_private")
    return (
        sets.filter("n_shingles > 0")
        .groupBy(*_SET_ID, "n_shingles")
        .agg(F.expr(_FIRST_KEY_EXPR).alias("key"))
        .join(private_counts.withColumnRenamed("owner", "digest"), "digest", "left")
        .filter(
            max_overlap * threshold.denominator
            >= F.col("n_shingles") * threshold.numerator
        )
        .drop("n_private")
    )


@stored_step
def _form_groups(
    sets: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Partition the sets into bounded-size groups whose members are connected by links."""

    def split_bucket(min_hash: int, bucket: list[dict]) -> Iterator[tuple]:
        bucket.sort(key=lambda member: member["digest"])
        shingle_sets = compute_shingle_sets(
            [member["text"] for member in bucket], config.shingle_words
        )
        for component in split_into_components(shingle_sets, config.fraction):
            group = TokenGroup.of([shingle_sets[i] for i in component])
            members = [
                (bucket[i]["key"], min_hash, bucket[i]["digest"]) for i in component
            ]
            yield bucket[component[0]]["digest"], members, group.tokens.view(
                np.int64
            ), *group.pack()

    load_factor = F.greatest(
        F.count("*") / config.group_members, F.sum("n_shingles") / config.group_tokens
    )
    salted = splittable_join(
        sets, sets.groupBy("leader").agg(F.ceil(load_factor).alias("salts")), ["leader"]
    )
    buckets = (
        keyed_texts(docs)
        .join(salted.hint("shuffle_hash"), "key")
        .groupBy("leader", F.pmod("digest", "salts"))
        .agg(F.collect_set(F.struct("key", "digest", "text")).alias("bucket"))
        .select(
            "leader",
            F.col("bucket").cast(
                f"array<struct<key: {KEY_TYPE}, digest: bigint, text: binary>>"
            ),
        )
    )
    schema = f"group long, members {_MEMBERS_TYPE}, token_union array<long>, tokens binary, bits binary, sizes binary"
    packed = F.struct("tokens", "bits", "sizes").alias("packed")
    return expand_rows(buckets, split_bucket, schema).select(
        "group", "members", "token_union", packed
    )


@stored_step
def _index_groups(groups: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Prune each group to the tokens it shares with other groups, and compute its probes and size filter bounds."""
    threshold = config.fraction

    def index_batch(batch: pa.RecordBatch) -> Iterator[list]:
        rows = []
        for packed, shared in zip(batch["packed"].to_pylist(), batch["shared"]):
            tokens, frequencies, hubs = (
                field.to_numpy() for field in shared.values.flatten()
            )
            order = np.argsort(tokens.view(np.uint64))
            tokens = tokens[order]
            frequencies = frequencies[order]
            hubs = hubs[order]
            group = TokenGroup.unpack(packed)
            group = group.only(np.searchsorted(group.tokens, tokens.view(np.uint64)))
            probe_indices, min_sizes, max_sizes = group.probes(frequencies, threshold)
            probes = list(
                zip(
                    tokens[probe_indices].tolist(),
                    min_sizes.tolist(),
                    max_sizes.tolist(),
                )
            )
            rows.append(
                (
                    group.pack(),
                    tokens,
                    probes,
                    np.unique(hubs[probe_indices]),
                    *group.admitted_sizes(threshold),
                )
            )
        yield batch["group"]
        yield from map(list, zip(*rows))

    matrix = groups.select(
        "group",
        F.size("members").alias("weight"),
        F.explode("token_union").alias("token"),
    )
    token_stats = matrix.groupBy("token").agg(
        F.count("*").alias("n_groups"), F.max_by("group", "weight").alias("hub")
    )
    shared_tokens = (
        matrix.join(
            materialize(token_stats.filter("n_groups > 1")).hint("shuffle_hash"),
            "token",
        )
        .groupBy("group")
        .agg(F.collect_list(F.struct("token", "n_groups", "hub")).alias("shared"))
    )
    schema = f"""group long, packed {PACKED_TYPE}, tokens array<long>,
        probes array<struct<token: long, smallest: long, largest: long>>, hubs array<long>, least long, most long"""
    return map_batches(
        groups.select("group", "packed").join(shared_tokens, "group"),
        index_batch,
        schema,
    )


def _find_candidate_pairs(index: DataFrame) -> DataFrame:
    """Return pairs of groups with different ``label`` values where ``b`` may contain a match for a member of ``a``.

    The join runs on labels before expanding to groups, so the many groups within one cluster are never paired.
    """
    probes = index.select(
        F.col("group").alias("a"), F.col("label").alias("asking"), F.inline("probes")
    )
    matrix = index.filter("least IS NOT NULL").selectExpr(
        "group AS b", "label AS holding", "least", "most", "explode(tokens) AS token"
    )
    probe_bounds = probes.groupBy("token", "asking").agg(
        F.min("smallest").alias("smallest"), F.max("largest").alias("largest")
    )
    index_bounds = matrix.groupBy("token", "holding").agg(
        F.min("least").alias("least"), F.max("most").alias("most")
    )
    label_pairs = probe_bounds.join(index_bounds, "token").filter(
        f"asking <> holding AND {_SIZE_FILTER}"
    )
    return (
        label_pairs.select("token", "asking", "holding")
        .join(probes, ["token", "asking"])
        .join(matrix, ["token", "holding"])
        .filter(_SIZE_FILTER)
        .select("a", "b")
    )


def _open(
    pairs: DataFrame,
    groups: DataFrame,
    config: SimilarityConfig,
    per_pair: int | None = None,
) -> DataFrame:
    """Return the links between member ``i`` of group ``a`` and member ``j`` of group ``b``.

    If ``per_pair`` is set, return only the first ``per_pair`` links for each pair of groups.
    """
    threshold = config.fraction

    def compare_groups(
        a: int, b: int, packed_a: dict, packed_b: dict
    ) -> Iterator[tuple]:
        links = TokenGroup.unpack(packed_a).links(
            TokenGroup.unpack(packed_b), threshold
        )
        return (
            (a, b, *link)
            for link in zip(*(column[:per_pair].tolist() for column in links))
        )

    pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(
            groups.selectExpr(f"group AS {side}", f"packed AS packed_{side}"), side
        )
    schema = "a long, b long, i int, j int, jaccard double"
    return expand_rows(
        pairs.select("a", "b", "packed_a", "packed_b"), compare_groups, schema
    )


@stored_step
def _verify_candidate_pairs(
    pairs: DataFrame, index: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the group pairs with at least one link. Each group is internally connected, so one link is enough."""
    return _open(pairs.filter("a <> b"), index, config, per_pair=1).select("a", "b")


@stored_step
def _label_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links).withColumnRenamed("node", "group")
    return groups.join(components, "group", "left").selectExpr(
        "group", "coalesce(component, group) AS label"
    )
