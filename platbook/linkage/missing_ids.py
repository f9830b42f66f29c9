"""Rule-based recovery of missing parcel ids for transaction properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.text import comparison_key, house_number, tidy_address
from platbook.functions.values import set_digest
from platbook.operators.edit_distance import find_closest_matches
from platbook.operators.frames import filter_not_null
from platbook.operators.skew import splittable_join
from platbook.operators.versions import filter_by_keys
from platbook.records import ADDRESS, PARCEL, PARCEL_NUMBER
from platbook.storage.scratch import materialize

# Columns that can identify a parcel within its ZIP code, most reliable first.
MATCH_COLUMNS = {"parcel_number": PARCEL_NUMBER, "address": ADDRESS}


def recover_ids(properties: DataFrame, assessments: DataFrame) -> DataFrame:
    """Recover missing parcel ids from a unique match within the ZIP code on parcel number, falling back to address."""
    df = properties.filter(F.isnull(PARCEL))
    for rule, column in MATCH_COLUMNS.items():
        join_key = comparison_key(column).alias("key")
        candidates = (
            filter_not_null(assessments, PARCEL)
            .groupBy("property_zip", join_key)
            .agg(
                F.struct(
                    F.min(PARCEL).alias("first"), F.max(PARCEL).alias("last")
                ).alias(rule)
            )
        )
        df = splittable_join(
            df.select("*", join_key), candidates, ["property_zip", "key"], "left"
        ).drop("key")

    unique_by_rule = {
        rule: F.expr(f"{rule}.first = {rule}.last") for rule in MATCH_COLUMNS
    }
    recovered_id = F.coalesce(
        *(
            F.when(is_unique, F.col(f"{rule}.first"))
            for rule, is_unique in unique_by_rule.items()
        )
    )
    unmatched_reason = F.when(F.coalesce(*MATCH_COLUMNS).isNull(), "none").otherwise(
        "ambiguous"
    )
    matched_by = F.coalesce(
        *(F.when(is_unique, rule) for rule, is_unique in unique_by_rule.items()),
        unmatched_reason,
    )
    return df.select(
        "seq", recovered_id.alias("recovered_parcel_id"), matched_by.alias("matched_by")
    )


def match_closest_addresses(
    properties: DataFrame, assessments: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Match properties to parcels by minimum address edit distance, blocking on ZIP and house number. Count ties."""
    # Addresses compress so well that Spark would underestimate their size and broadcast millions of them.
    block_keys = ["property_zip", "house"]
    unmatched = materialize(
        _split_addresses(properties.filter(F.isnull(PARCEL)), "seq")
    )
    candidates = _split_addresses(filter_not_null(assessments, PARCEL), PARCEL)
    candidates = materialize(
        filter_by_keys(candidates.hint("merge"), unmatched, *block_keys)
    )
    matches = find_closest_matches(unmatched, candidates, block_keys, max_edits)

    # Many misspellings match the same set of addresses. Pick one representative per set, identified by its digest,
    # so that the units of a large building are counted once rather than once per misspelling.
    address_keys = [*block_keys, "text"]
    match_summaries = matches.groupBy(*address_keys).agg(
        F.min("distance").cast("bigint").alias("edit_distance"),
        set_digest("match").alias("tie"),
    )
    representatives = match_summaries.groupBy(*block_keys, "tie").agg(
        F.min("text").alias("text")
    )
    tied_addresses = matches.join(
        representatives.hint("merge"), address_keys
    ).selectExpr(*block_keys, "match AS text", "tie")
    parcels = (
        splittable_join(candidates.hint("merge"), tied_addresses, address_keys)
        .groupBy(*block_keys, "tie")
        .agg(
            F.min(PARCEL).alias("matched_parcel_id"),
            F.count_distinct(PARCEL).alias("tied_parcels"),
        )
    )
    resolved_addresses = splittable_join(
        match_summaries.hint("merge"), parcels, [*block_keys, "tie"]
    )
    links = splittable_join(unmatched.hint("merge"), resolved_addresses, address_keys)
    return links.select("seq", "matched_parcel_id", "edit_distance", "tied_parcels")


def _split_addresses(df: DataFrame, id_column: str) -> DataFrame:
    """Split addresses into ``house`` and the remaining ``text``. A common prefix does not affect edit distance."""
    normalized = df.select(
        id_column, "property_zip", tidy_address(ADDRESS).alias("address")
    )
    with_house_number = filter_not_null(
        normalized.withColumn("house", house_number("address")), "property_zip", "house"
    )
    return with_house_number.selectExpr(
        id_column, "property_zip", "house", "substr(address, length(house) + 1) AS text"
    )
