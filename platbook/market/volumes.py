"""Sales volume, turnover and housing stock aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.values import parse_positive_number, valid_year
from platbook.operators.frames import filter_not_null
from platbook.operators.quantiles import medians
from platbook.operators.skew import splittable_join
from platbook.operators.versions import latest_row_per_key
from platbook.plans.assessments import BUILDING_KEY
from platbook.records import PARCEL, Records
from platbook.storage.scratch import materialize

_AGE_BANDS = {
    "built_to_1959": "year <= 1959",
    "built_1960_1989": "year BETWEEN 1960 AND 1989",
    "built_from_1990": "year >= 1990",
    "year_unknown": "year IS NULL",
}


def sales_volume_rollup(sales: DataFrame) -> DataFrame:
    """Roll up yearly sales by ZIP, county, state and overall. ``geo_level`` distinguishes subtotals from null keys."""
    geo_columns = ["state", "fips", "zip"]
    grouping_sets = [
        ["sale_year", *geo_columns[:depth]] for depth in range(len(geo_columns) + 1)
    ]
    geo_level_expr = """
        CASE WHEN grouping(zip) = 0 THEN 'zip' WHEN grouping(fips) = 0 THEN 'county'
             WHEN grouping(state) = 0 THEN 'state' ELSE 'all' END AS geo_level"""
    return (
        sales.groupingSets(grouping_sets, "sale_year", *geo_columns)
        .agg(
            F.expr(geo_level_expr),
            F.count("*").alias("sale_count"),
            F.count_distinct(PARCEL).alias("parcel_count"),
            F.sum("price").alias("total_price"),
        )
        .select(
            "geo_level",
            "sale_year",
            *geo_columns,
            "sale_count",
            "parcel_count",
            "total_price",
        )
    )


def turnover_rates(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Compute the share of each ZIP's assessed ``parcels`` sold in every year from the first sale to the last."""
    sold_parcels = materialize(sales.select(PARCEL, "sale_year").distinct())
    stock = filter_not_null(parcels, "property_zip").selectExpr(
        PARCEL, "property_zip AS zip"
    )
    years = sold_parcels.selectExpr("sequence(min(sale_year), max(sale_year))").scalar()
    zip_years = (
        stock.groupBy("zip")
        .agg(F.count("*").alias("stock_count"))
        .withColumn("years", years)
        .selectExpr("zip", "explode(years) AS sale_year", "stock_count")
    )
    sold_counts = (
        stock.join(sold_parcels, PARCEL)
        .groupBy("zip", "sale_year")
        .agg(F.count("*").alias("sold_count"))
    )
    return (
        zip_years.join(sold_counts, ["zip", "sale_year"], "left")
        .fillna(0, ["sold_count"])
        .selectExpr("*", "sold_count / stock_count AS turnover")
    )


def housing_stock_profile(records: Records) -> DataFrame:
    """Summarise buildings by ZIP and land use: counts per age band, median area, and garage and pool shares."""
    keys = ["zip", "land_use"]
    buildings = latest_row_per_key(records["asmt_building"], *BUILDING_KEY)
    for amenity in ("garage", "pool"):
        amenity_flags = (
            records[f"asmt_{amenity}"]
            .selectExpr(*BUILDING_KEY, f"true AS {amenity}")
            .distinct()
        )
        buildings = buildings.join(amenity_flags, BUILDING_KEY, "left")
    parcels_with_zip = filter_not_null(
        latest_row_per_key(records["asmt_main"], "row_id"), "property_zip"
    )
    stock = materialize(
        splittable_join(
            buildings,
            parcels_with_zip.selectExpr("row_id", "property_zip AS zip"),
            ["row_id"],
        ).select(
            "zip",
            F.expr("coalesce(property_land_use_stnd_code, 'unknown') AS land_use"),
            valid_year("year_built").alias("year"),
            parse_positive_number("building_area_sq_ft").alias("area"),
            "garage",
            "pool",
        )
    )
    counts = stock.groupBy(*keys).agg(
        F.count("*").alias("building_count"),
        *(
            F.expr(f"count_if({condition}) AS {band}")
            for band, condition in _AGE_BANDS.items()
        ),
        F.expr("count(garage) / count(*) AS garage_share"),
        F.expr("count(pool) / count(*) AS pool_share"),
    )
    return counts.join(
        medians(stock, keys, "area", "median_area"), keys, "left"
    ).select(
        *keys,
        "building_count",
        *_AGE_BANDS,
        "median_area",
        "garage_share",
        "pool_share",
    )
