"""Neighbourhood analyses: comparable sales, nearby foreclosure counts and foreclosure clusters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.geo import parse_point, rounded_distance_m
from platbook.operators.density import density_clusters
from platbook.operators.frames import union_all, filter_not_null
from platbook.operators.proximity import (
    HOT_OWNER_THRESHOLD,
    HOT_CELL_THRESHOLD,
    Reach,
    nearby_pairs,
    nearest,
)
from platbook.operators.ring_counts import DENSE_CUBE_THRESHOLD, count_in_rings
from platbook.operators.skew import splittable_join
from platbook.operators.versions import first_row_per_key
from platbook.plans.entities import FORECLOSURE, documents, get_properties_with_ids
from platbook.records import PARCEL, Records
from platbook.storage.scratch import materialize


def find_comparable_sales(
    sales: DataFrame,
    k: int = 5,
    radius_m: int = 500,
    lookback_days: int = 365,
    hot_threshold: int = HOT_CELL_THRESHOLD,
) -> DataFrame:
    """Find the ``k`` nearest earlier sales of other parcels for each geocoded sale. Ties go to the latest sale."""
    geocoded = materialize(_select_geocoded_sales(sales))
    return nearest(
        geocoded, geocoded, Reach(radius_m, lookback_days), k, hot_threshold
    ).selectExpr(
        "id AS trans_id",
        "rank AS comp_rank",
        "site.id AS comp_trans_id",
        "distance_m",
        "site.price AS comp_price",
    )


def count_nearby_foreclosures(
    sales: DataFrame,
    foreclosures: DataFrame,
    radii_m: Sequence[int] = (100, 250),
    lookback_days: int = 365,
    dense: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """For each geocoded sale, count the other parcels foreclosed within each radius during the lookback window.

    A parcel with a single recorded location counts at most once on any day, so these parcels are summed directly,
    per grid cube in dense areas. Only parcels with multiple locations need pairwise comparison.

    Counts are shared by sales with the same location and date. They include the sale's own parcel, which is
    subtracted afterwards. If it has more than ``HOT_OWNER_THRESHOLD`` locations, it is excluded up front instead.
    """
    sites = foreclosures.select(PARCEL, parse_point(), "recorded_on").toDF(
        "owner", "point", "day"
    )
    sites = materialize(filter_not_null(sites, "point").distinct())
    point_counts = materialize(
        sites.groupBy("owner")
        .agg(F.count_distinct("point").alias("points"))
        .filter("points > 1")
    )
    sites = splittable_join(sites, point_counts, ["owner"], "left")
    sale_points = splittable_join(
        _select_geocoded_sales(sales).drop("price"), point_counts, ["owner"], "left"
    )
    join_key_sql = f"struct(point, day, if(points > {HOT_OWNER_THRESHOLD}, owner, NULL) AS owner) AS spot"
    sale_points = materialize(
        sale_points.selectExpr("id", "owner", "point", "day", join_key_sql)
    )

    # A single-location parcel has at most one row per day, which bounds the size of its window partition.
    last_day = F.least(
        F.date_add("day", lookback_days),
        F.lead("day").over(Window.partitionBy("owner").orderBy("day")),
    )
    single_point_sites = materialize(
        sites.filter("points IS NULL").withColumn("last_day", last_day)
    )
    single_point_counts = count_in_rings(
        sale_points.select("point", "day").distinct(),
        single_point_sites,
        radii_m,
        lookback_days,
        dense,
    )

    def flag_within_radii(pairs: DataFrame, *keys: str | Column) -> DataFrame:
        return pairs.groupBy(*keys).agg(
            *(F.expr(f"max(int(distance_m <= {r})) AS within_{r}") for r in radii_m)
        )

    multi_point_pairs = nearby_pairs(
        sale_points.select("spot.*").distinct(),
        sites.filter("points > 1"),
        Reach(max(radii_m), lookback_days),
    )
    multi_point_counts = flag_within_radii(
        multi_point_pairs, F.expr("struct(point, day, owner) AS spot"), "site.owner"
    )
    multi_point_counts = multi_point_counts.groupBy("spot").agg(
        *(F.expr(f"sum(within_{r}) AS within_{r}") for r in radii_m)
    )

    parcel_date_ranges = (
        sites.filter(f"zeroifnull(points) <= {HOT_OWNER_THRESHOLD}")
        .groupBy(
            "owner",
            F.col("point").alias("own_point"),
            F.floor(F.unix_date("day") / lookback_days),
        )
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    self_matches = splittable_join(sale_points, parcel_date_ranges, ["owner"]).filter(
        f"day > first_day AND day <= last_day + {lookback_days}"
    )
    self_match_counts = flag_within_radii(
        self_matches.withColumn("distance_m", rounded_distance_m("point", "own_point")),
        "id",
    )

    partial_counts = [
        splittable_join(sale_points, single_point_counts, ["point", "day"], "left"),
        splittable_join(sale_points, multi_point_counts, ["spot"]),
        self_match_counts.withColumns(
            {f"within_{r}": -F.col(f"within_{r}") for r in radii_m}
        ),
    ]
    totals = (
        F.zeroifnull(F.sum(f"within_{r}")).alias(f"parcels_within_{r}_m")
        for r in radii_m
    )
    return union_all(partial_counts).groupBy(F.col("id").alias("trans_id")).agg(*totals)


def find_foreclosure_hot_spots(
    records: Records, radius_m: int = 100, min_neighbours: int = 4
) -> DataFrame:
    """Cluster foreclosed parcels by density, using each parcel's first geocoded foreclosure in source order."""
    geocoded = filter_not_null(
        get_properties_with_ids(records).withColumn("point", parse_point()), "point"
    )
    foreclosed = splittable_join(
        geocoded, documents(records, FORECLOSURE), ["trans_id"], "left_semi"
    )
    parcels = first_row_per_key(foreclosed, [PARCEL], "seq").selectExpr(
        f"{PARCEL} AS id", "point"
    )
    return density_clusters(parcels, radius_m, min_neighbours).toDF(
        PARCEL, "point_kind", "hot_spot_id"
    )


def _select_geocoded_sales(sales: DataFrame) -> DataFrame:
    return filter_not_null(sales, "point").selectExpr(
        "trans_id AS id", f"{PARCEL} AS owner", "point", "sale_date AS day", "price"
    )
