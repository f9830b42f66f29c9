"""ZIP code repair and the ZIP-to-census-tract crosswalk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.geo import parse_point
from platbook.functions.text import is_good_zip
from platbook.operators.frames import filter_not_null
from platbook.operators.proximity import Reach, nearest
from platbook.operators.skew import splittable_join
from platbook.storage.scratch import materialize


def repair_zips(assessments: DataFrame, radius_m: int = 250) -> DataFrame:
    """Repair missing or invalid assessment ZIPs by normalizing them, falling back to the nearest neighbour's ZIP."""
    df = assessments.select(
        F.col("seq").alias("id"), "property_zip", parse_point().alias("point")
    )
    without_extension = F.regexp_replace(F.trim("property_zip"), r"-[0-9]{4}\z", "")
    normalized_zip = F.regexp_replace(without_extension, r"\A([0-9]{4})\z", "0$1")
    invalid = df.filter(~is_good_zip("property_zip"))
    invalid = materialize(
        invalid.withColumn(
            "tidied", F.when(is_good_zip(normalized_zip), normalized_zip)
        )
    )

    unresolved = (
        filter_not_null(invalid, "point").filter("tidied IS NULL").select("id", "point")
    )
    valid = filter_not_null(
        materialize(df.filter(is_good_zip("property_zip"))), "point"
    )
    imputed = nearest(unresolved, valid, Reach(radius_m), count=1).selectExpr(
        "id", "site.property_zip AS borrowed"
    )
    return invalid.join(imputed, "id", "left").selectExpr(
        "id AS seq",
        "property_zip",
        "coalesce(tidied, borrowed) AS repaired_zip",
        "nvl2(tidied, 'format', nvl2(borrowed, 'neighbour', 'none')) AS repaired_by",
    )


def build_zip_tract_crosswalk(parcels: DataFrame) -> DataFrame:
    """Count ``parcels`` per ZIP and census tract pair, with each pair's share of the ZIP and tract totals."""
    tract_keys = ["fips", "census_tract"]
    keys = ["property_zip", *tract_keys]
    counts = materialize(
        filter_not_null(parcels, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("parcel_count"))
    )
    zip_totals = counts.groupBy("property_zip").agg(
        F.sum("parcel_count").alias("zip_parcels")
    )
    tract_totals = counts.groupBy(*tract_keys).agg(
        F.sum("parcel_count").alias("tract_parcels"),
        F.expr("min_by(property_zip, struct(-parcel_count, property_zip)) AS main_zip"),
    )
    return splittable_join(
        splittable_join(counts, zip_totals, ["property_zip"]), tract_totals, tract_keys
    ).selectExpr(
        *counts.columns,
        "parcel_count / zip_parcels AS share_of_zip",
        "parcel_count / tract_parcels AS share_of_tract",
        "property_zip = main_zip AS is_main_zip",
    )
