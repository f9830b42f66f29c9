"""Probabilistic record linkage of properties to parcels, with weights learned from already linked properties.

Blocking generates a few candidate parcels per property, and each pair gets a comparison level for parcel number,
address, distance and ZIP. Properties whose parcel id is in the assessment roll provide the labels. A logistic
regression on those pairs maps levels to match odds, and then scores the properties whose id is missing or unknown.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.geo import distance_m, parse_point
from platbook.functions.text import comparison_key, house_number
from platbook.operators.edit_distance import find_closest_matches
from platbook.operators.frames import filter_not_null
from platbook.operators.proximity import Reach, nearest
from platbook.operators.skew import salted_join, splittable_join
from platbook.operators.versions import filter_by_keys, top_n_per_group
from platbook.plans.entities import get_current_parcels
from platbook.records import ADDRESS, PARCEL, PARCEL_NUMBER, Records
from platbook.storage.scratch import materialize

# Each comparison measures a difference. Its level is the number of these thresholds that the difference exceeds,
# with one extra level reserved for a null difference.
COMPARISON_THRESHOLDS = {
    "number": (0, 1, 2),
    "address": (0, 1, 3, 6),
    "distance": (2, 15, 50, 250),
    "zip": (0,),
}

# Number of distinct nearby points to search for candidates, regardless of how many parcels share each point.
NUM_NEAREST_POINTS = 3
CANDIDATE_RADIUS = Reach(150)

# Blocks with more parcels than this are pruned by edit distance on parcel number and address before comparison.
SMALL_BLOCK_SIZE = 4
MAX_EDITS = 3

_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


def link_properties(records: Records) -> DataFrame:
    """Return the most likely parcel for each property whose id is null or not in the roll; null if no candidates."""
    parcels = materialize(
        get_current_parcels(records).select(
            F.col(PARCEL).alias("candidate"), _build_match_attributes()
        )
    )
    roll_ids = parcels.selectExpr(f"candidate AS {PARCEL}", "candidate AS truth").hint(
        "merge"
    )
    properties = records["trans_property"].select(
        "seq", PARCEL, _build_match_attributes()
    )
    properties = materialize(salted_join(properties, roll_ids, [PARCEL], "left"))
    # Deduplicate so that thousands of identical rows (e.g. from a resort) neither add work nor dominate the weights.
    unique_properties = properties.select("description", "truth").distinct()
    unique_properties = materialize(
        unique_properties.withColumn("id", F.monotonically_increasing_id())
    )

    pairs = materialize(
        _compute_comparison_levels(
            _generate_candidates(unique_properties, parcels), unique_properties, parcels
        )
    )
    odds = F.exp(_fit_log_odds(filter_not_null(pairs, "is_match")))
    # At most one candidate is correct, so normalize the odds over all candidates plus the "no match" outcome.
    best_matches = (
        pairs.where("is_match IS NULL")
        .withColumn("odds", odds)
        .groupBy("id")
        .agg(
            F.expr("min_by(candidate, struct(-odds, candidate)) AS matched_parcel_id"),
            F.expr(
                "round(max(odds) / (1 + sum(odds * stands_for)), 6) AS match_probability"
            ),
            F.sum("stands_for").alias("candidate_count"),
        )
    )
    predictions = (
        unique_properties.where("truth IS NULL")
        .join(best_matches.hint("merge"), "id")
        .drop("id", "truth")
        .hint("merge")
    )
    return splittable_join(
        properties.where("truth IS NULL"), predictions, ["description"], "left"
    ).selectExpr(
        "seq",
        PARCEL,
        "matched_parcel_id",
        "match_probability",
        "zeroifnull(candidate_count) AS candidate_count",
    )


def _build_match_attributes() -> Column:
    return F.struct(
        F.col("property_zip").alias("zip"),
        comparison_key(PARCEL_NUMBER).alias("number"),
        comparison_key(ADDRESS).alias("address"),
        parse_point().alias("point"),
    ).alias("description")


def _generate_candidates(properties: DataFrame, parcels: DataFrame) -> DataFrame:
    """Pair each property with the parcels that share a blocking key with it or lie at one of its nearest points.

    Large blocks, such as apartment buildings, keep only the parcels with the closest number or address. If too many
    of those have identical text, one represents them all, weighted by ``stands_for`` when normalizing probabilities.

    ``block`` is the hash of a blocking key. Match attributes are not shuffled with it, and are fetched only for
    large blocks.
    """
    zip_code, number, address, point = (
        F.col(f"description.{field}") for field in ("zip", "number", "address", "point")
    )
    zip_keys = (
        F.concat(key, F.lit("/"), zip_code)
        for key in (number, address, house_number(address))
    )
    blocking_keys = [number, address, *zip_keys]
    location_key = point.cast("string")

    sites = materialize(
        filter_not_null(
            parcels.select(location_key.alias("id"), point), "point"
        ).distinct()
    )
    nearest_sites = nearest(
        filter_not_null(properties.select("id", point), "point"),
        sites,
        CANDIDATE_RADIUS,
        NUM_NEAREST_POINTS,
    )
    location_blocks = nearest_sites.select(
        "id", F.xxhash64(F.lit(len(blocking_keys)), "site.id")
    )
    property_blocks = (
        _assign_blocking_keys(properties, blocking_keys)
        .select("id", "block")
        .union(location_blocks)
    )
    parcel_blocks = _assign_blocking_keys(parcels, [*blocking_keys, location_key])

    # SMALL_BLOCK_SIZE + 1 parcels are enough to detect a large block, which is then collapsed to a single row.
    top_parcels = top_n_per_group(
        parcel_blocks.select("block", "candidate"),
        ["block"],
        ["candidate"],
        SMALL_BLOCK_SIZE + 1,
        "rank",
    )
    top_parcels = top_parcels.withColumn(
        "is_large", F.count("*").over(Window.partitionBy("block")) > SMALL_BLOCK_SIZE
    )
    top_parcels = materialize(
        top_parcels.where("rank = 1 OR NOT is_large").drop("rank")
    )
    large_blocks = materialize(top_parcels.where("is_large").select("block"))
    match_exprs = (
        "if(is_large, NULL, candidate) AS candidate",
        "if(is_large, block, NULL) AS block",
    )
    block_matches = materialize(
        property_blocks.join(top_parcels.hint("merge"), "block").selectExpr(
            "id", *match_exprs
        )
    )

    exploded_text = F.posexplode(F.array(number, address)).alias("field", "text")
    text_keys = ["block", "field", "text"]
    parcel_texts = filter_by_keys(parcel_blocks, large_blocks, "block").select(
        "candidate", "block", exploded_text
    )
    parcel_texts = materialize(filter_not_null(parcel_texts, "text"))
    property_texts = filter_not_null(block_matches.select("id", "block"), "block").join(
        properties.hint("merge"), "id"
    )
    property_texts = materialize(
        filter_not_null(property_texts.select("id", "block", exploded_text), "text")
    )
    closest_texts = find_closest_matches(
        property_texts, parcel_texts, ["block", "field"], MAX_EDITS
    ).drop("distance")
    parcel_texts = _with_group_size(parcel_texts, text_keys).where(
        f"parcels <= {SMALL_BLOCK_SIZE} OR candidate = first"
    )
    closest_parcels = closest_texts.join(
        parcel_texts.withColumnRenamed("text", "match").hint("merge"),
        ["block", "field", "match"],
    )
    large_block_pairs = property_texts.join(closest_parcels.hint("merge"), text_keys)

    candidates = (
        filter_not_null(block_matches, "candidate")
        .selectExpr("id", "candidate", "1L AS stands_for")
        .union(
            large_block_pairs.selectExpr(
                "id", "candidate", f"if(parcels > {SMALL_BLOCK_SIZE}, parcels, 1)"
            )
        )
    )
    # Partition by id so that the pairs need no further shuffle when joined to the property attributes.
    return (
        candidates.repartition("id")
        .groupBy("id", "candidate")
        .agg(F.min("stands_for").alias("stands_for"))
    )


def _assign_blocking_keys(rows: DataFrame, blocking_keys: list[Column]) -> DataFrame:
    exploded = filter_not_null(
        rows.select("*", F.posexplode(F.array(*blocking_keys)).alias("kind", "clue")),
        "clue",
    )
    return exploded.select(*rows.columns, F.xxhash64("kind", "clue").alias("block"))


def _with_group_size(rows: DataFrame, keys: list[str]) -> DataFrame:
    groups = rows.groupBy(*keys).agg(
        F.count("*").alias("parcels"), F.min("candidate").alias("first")
    )
    return splittable_join(rows, groups.hint("merge"), keys)


def _compute_comparison_levels(
    candidates: DataFrame, properties: DataFrame, parcels: DataFrame
) -> DataFrame:
    assessed = parcels.withColumnRenamed("description", "assessed")
    pairs = candidates.join(properties.hint("merge"), "id").join(
        assessed.hint("merge"), "candidate"
    )
    differences = {
        "number": F.levenshtein("description.number", "assessed.number"),
        "address": F.levenshtein("description.address", "assessed.address"),
        "distance": distance_m("description.point", "assessed.point"),
        "zip": F.expr("int(description.zip <> assessed.zip)"),
    }
    level_exprs = [
        f"coalesce({' + '.join(f'int({name} > {threshold})' for threshold in thresholds)}, {len(thresholds) + 1}) AS {name}"
        for name, thresholds in COMPARISON_THRESHOLDS.items()
    ]
    compared_pairs = pairs.withColumns(differences)
    return compared_pairs.selectExpr(
        "id", "candidate", "stands_for", "candidate = truth AS is_match", *level_exprs
    )


def _fit_log_odds(labelled_pairs: DataFrame) -> Column:
    """Fit one weight per comparison level and return the log-odds expression.

    Spark aggregates the pairs into at most a few hundred comparison patterns, which are fitted on the driver.
    """
    patterns = (
        labelled_pairs.groupBy(*COMPARISON_THRESHOLDS, "is_match").count().toPandas()
    )
    if patterns.empty:
        return F.lit(0.0)
    level_counts = [
        len(thresholds) + 2 for thresholds in COMPARISON_THRESHOLDS.values()
    ]
    features = np.hstack(
        [
            np.eye(size)[patterns[name]]
            for name, size in zip(COMPARISON_THRESHOLDS, level_counts)
        ]
    )
    labels = patterns["is_match"].to_numpy(float)
    counts = patterns["count"].to_numpy(float)

    weights = np.zeros(sum(level_counts))
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (labels - probs)) - _RIDGE_PENALTY * weights
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    comparison_weights = np.split(weights.round(6), np.cumsum(level_counts)[:-1])
    return sum(
        F.lit(level_weights.tolist())[F.col(name)]
        for name, level_weights in zip(COMPARISON_THRESHOLDS, comparison_weights)
    )
