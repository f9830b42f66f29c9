"""Exact closest-match search by Levenshtein distance that avoids all-pairs comparison in large blocks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.frames import union_all, union_with_source_label
from platbook.operators.skew import splittable_join
from platbook.operators.versions import filter_by_keys
from platbook.storage.scratch import materialize

# Comparing a string with this many targets costs about as much as shuffling its signatures.
MAX_BRUTE_FORCE_TARGETS = 256


def find_closest_matches(
    probes: DataFrame,
    targets: DataFrame,
    blocking_keys: Sequence[str],
    max_distance: int,
    max_brute_force_targets: int = MAX_BRUTE_FORCE_TARGETS,
) -> DataFrame:
    """For each distinct ``text`` in ``probes``, return every ``match`` in its block at the minimum ``distance``.

    Blocks with at most ``max_brute_force_targets`` distinct targets use brute force. Larger blocks use a signature
    join, which gives the same result. Broadcast joins are avoided because Spark estimates a join side from its
    file size, which does not account for each string exploding into hundreds of signatures.
    """
    keys = [*blocking_keys, "text"]
    probes, targets = probes.select(*keys), materialize(
        targets.select(*keys).distinct()
    )
    large_blocks = materialize(
        targets.groupBy(*blocking_keys)
        .count()
        .filter(f"count > {max_brute_force_targets}")
        .select(*blocking_keys)
    )
    small_block_targets = splittable_join(
        targets, large_blocks, blocking_keys, "left_anti"
    )
    matches = materialize(
        _match_by_brute_force(
            probes.distinct(), small_block_targets, blocking_keys, max_distance
        )
    )
    if large_blocks.isEmpty():
        return matches
    probes, targets = (
        materialize(filter_by_keys(df, large_blocks, *blocking_keys).distinct())
        for df in (probes, targets)
    )
    return matches.unionByName(
        _match_by_signatures(probes, targets, blocking_keys, max_distance)
    )


def _match_by_brute_force(
    probes: DataFrame,
    targets: DataFrame,
    blocking_keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Find the closest matches in blocks whose targets fit in one row, without shuffling or sorting any pairs."""
    targets_by_block = targets.groupBy(*blocking_keys).agg(
        F.collect_list("text").alias("matches")
    )
    candidates_expr = "if(array_contains(matches, text), array(text), matches)"
    scored_match_expr = f"named_struct('match', other, 'distance', levenshtein(text, other, {max_distance}))"
    close_matches_expr = f"filter(transform({candidates_expr}, other -> {scored_match_expr}), one -> one.distance >= 0)"
    return (
        splittable_join(probes, targets_by_block.hint("merge"), blocking_keys)
        .selectExpr(*blocking_keys, "text", f"{close_matches_expr} AS close")
        .selectExpr(
            *blocking_keys,
            "text",
            "inline(filter(close, one -> one.distance = array_min(close.distance)))",
        )
    )


def _match_by_signatures(
    probes: DataFrame,
    targets: DataFrame,
    blocking_keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Find the closest matches for deduplicated strings in blocks of any size.

    Strings are compared only if they share a signature, as every pair within the distance limit must. Deletion
    signatures find exact matches first, then matches one edit apart. Unmatched probes fall back to segment
    signatures. These are few, but not selective in a block of very similar strings, so a block that could have
    more pairs than deletion variants keeps using deletion signatures, whose count grows only linearly.
    """
    keys, results = [*blocking_keys, "text"], []

    def append_best_matches(
        probe_signatures: DataFrame, target_signatures: DataFrame, threshold: int
    ) -> None:
        candidates = target_signatures.withColumnRenamed("text", "match").hint("merge")
        pairs = splittable_join(
            probe_signatures, candidates, [*blocking_keys, "signature"]
        )
        scored_pairs = pairs.select(
            *keys, "match", F.levenshtein("text", "match", threshold).alias("distance")
        )
        ranked = scored_pairs.filter("distance >= 0").withColumn(
            "rank", F.rank().over(Window.partitionBy(*keys).orderBy("distance"))
        )
        results.append(materialize(ranked.filter("rank = 1").drop("rank").distinct()))

    for edits in range(max_distance + 1):
        active_probes = probes
        if edits > 1:
            large_blocks = materialize(
                _find_large_blocks(probes, targets, blocking_keys, edits)
            )
            if large_blocks.isEmpty():
                break
            active_probes = filter_by_keys(probes, large_blocks, *blocking_keys)
        active_targets = (
            filter_by_keys(targets, active_probes, *blocking_keys) if edits else targets
        )
        append_best_matches(
            _generate_deletion_signatures(active_probes, edits),
            _generate_deletion_signatures(active_targets, edits),
            edits,
        )
        resolved_probes = active_probes if edits == max_distance else results[-1]
        probes = materialize(
            probes.join(resolved_probes.hint("merge"), keys, "left_anti")
        )
    if max_distance > 1:
        active_targets = filter_by_keys(targets, probes, *blocking_keys)
        append_best_matches(
            _generate_segment_signatures(probes, max_distance, slack=max_distance),
            _generate_segment_signatures(active_targets, max_distance, 0),
            max_distance,
        )
    return union_all(results)


def _find_large_blocks(
    probes: DataFrame, targets: DataFrame, blocking_keys: Sequence[str], edits: int
) -> DataFrame:
    """Return the blocks with more probe-target pairs than estimated variants from ``edits`` deletions."""
    variant_count_expr = (
        f"sum(pow(length(text) + {edits / 2}, {edits})) / {math.factorial(edits)}"
    )
    is_large = F.expr(
        f"double(count_if(side = 'probe')) * count_if(side = 'target') > {variant_count_expr} AS is_large"
    )
    texts = union_with_source_label({"probe": probes, "target": targets}, "side")
    return texts.groupBy(*blocking_keys).agg(is_large).filter("is_large")


def _generate_deletion_signatures(texts: DataFrame, edits: int) -> DataFrame:
    """Hash every variant of each string with up to ``edits`` characters deleted.

    Two strings within that edit distance always share at least one variant.
    """
    variants = texts.selectExpr("*", "text AS rest", "0 AS place")
    for _ in range(edits):
        positions = variants.selectExpr(
            *texts.columns, "rest", "explode(sequence(place, length(rest))) AS place"
        )
        variants = positions.withColumn(
            "rest", F.expr("left(rest, place) || substr(rest, place + 2)")
        )
    return variants.selectExpr(*texts.columns, "xxhash64(rest) AS signature")


def _generate_segment_signatures(texts: DataFrame, edits: int, slack: int) -> DataFrame:
    """Split each string into ``edits + 1`` hashed segments, so that ``edits`` edits leave at least one unchanged.

    A target emits its own segments. A probe uses ``slack`` to emit the corresponding substrings for every possible
    match length (``size``) and every offset (``shift``) that edits before and after the segment could produce.
    """
    start = f"(part * size DIV {edits + 1})"
    end = f"((part + 1) * size DIV {edits + 1})"
    segment = f"substr(text, {start} + shift + 1, {end} - {start})"
    return (
        texts.selectExpr(
            "*",
            f"explode(sequence(greatest(length(text) - {slack}, 0), length(text) + {slack})) AS size",
        )
        .selectExpr("*", f"explode(sequence(-{slack}, {slack})) AS shift")
        .filter(f"abs(shift) + abs(length(text) - size - shift) <= {slack}")
        .selectExpr("*", f"explode(sequence(0, {edits})) AS part")
        .filter(f"{start} + shift >= 0 AND {end} + shift <= length(text)")
        .selectExpr(*texts.columns, f"xxhash64(size, part, {segment}) AS signature")
    )
