"""Record linkage checks between recorder properties and assessor parcels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.geo import distance_m, parse_point
from platbook.operators.frames import filter_not_null
from platbook.operators.skew import HotKeys, salted_join, splittable_join
from platbook.plans.panel import PANEL_KEY
from platbook.records import LATITUDE, LONGITUDE, PARCEL, Records
from platbook.sources.worklist import ZIP, ZipSelection

# Checked in order: the first null column determines why a property is excluded from the panel.
_LINK_FAILURE_REASONS = {
    "property_zip": "no_zip",
    "listed": "zip_not_listed",
    "documents": "no_document",
    PARCEL: "no_parcel_id",
    "assessed": "parcel_unknown",
    "parcel_rows": "other_zip",
}


def link_outcomes(records: Records, zips: ZipSelection) -> DataFrame:
    """Label each property row as linked or give its failure reason, and count the sales panel rows it produces."""
    properties_df = records["trans_property"].select("seq", "trans_id", *PANEL_KEY)
    parcels_df = records["asmt_main"]
    document_counts_df = (
        records["trans_main"].groupBy("trans_id").agg(F.count("*").alias("documents"))
    )
    building_counts_df = records["asmt_building"].groupBy("row_id").count()
    parcel_row_counts_df = (
        splittable_join(parcels_df, building_counts_df, ["row_id"], "left")
        .groupBy(*PANEL_KEY)
        .agg(F.expr("sum(coalesce(count, 1)) AS parcel_rows"))
    )
    listed_zips_df = zips.frame.selectExpr(f"{ZIP} AS property_zip", "true AS listed")
    assessed_parcels_df = parcels_df.selectExpr(PARCEL, "true AS assessed").distinct()

    joined_df = splittable_join(properties_df, listed_zips_df, ["property_zip"], "left")
    joined_df = splittable_join(joined_df, document_counts_df, ["trans_id"], "left")
    for lookup_df, join_keys in (
        (assessed_parcels_df, [PARCEL]),
        (parcel_row_counts_df, PANEL_KEY),
    ):
        joined_df = salted_join(
            joined_df,
            lookup_df,
            join_keys,
            "left",
            HotKeys.find(properties_df, join_keys),
        )
    failure_reason = F.coalesce(
        *(
            F.when(F.isnull(column), reason)
            for column, reason in _LINK_FAILURE_REASONS.items()
        )
    )
    return joined_df.withColumn("obstacle", failure_reason).selectExpr(
        "seq",
        "coalesce(obstacle, 'linked') AS outcome",
        "if(obstacle IS NULL, documents * parcel_rows, 0) AS panel_rows",
    )


def coordinate_agreement(records: Records) -> DataFrame:
    """Summarize exact string matches and distances between the coordinates of linked rows, per ZIP.

    Rows are pre-aggregated by parcel and coordinates, so the distance is computed only once per distinct pair.
    """

    def count_by_location(table: str, alias: str) -> DataFrame:
        counts_df = (
            filter_not_null(records[table], *PANEL_KEY)
            .groupBy(*PANEL_KEY, LATITUDE, LONGITUDE)
            .count()
        )
        location = F.struct("count", LATITUDE, LONGITUDE, parse_point().alias("point"))
        return counts_df.select(*PANEL_KEY, location.alias(alias))

    count_conditions = {
        "pair_count": "true",
        "text_matches": f"recorded.{LATITUDE} = assessed.{LATITUDE} AND recorded.{LONGITUDE} = assessed.{LONGITUDE}",
        "located_pairs": "distance IS NOT NULL",
        "within_25_m": "distance <= 25",
        "beyond_1000_m": "distance > 1000",
    }
    return (
        splittable_join(
            count_by_location("trans_property", "recorded"),
            count_by_location("asmt_main", "assessed"),
            PANEL_KEY,
        )
        .withColumn("distance", distance_m("recorded.point", "assessed.point"))
        .withColumn("pairs", F.expr("recorded.count * assessed.count"))
        .groupBy("property_zip")
        .agg(
            *(
                F.expr(f"sum(if({condition}, pairs, 0)) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.expr("floor(max(distance) + 0.5D) AS max_distance_m"),
        )
    )
