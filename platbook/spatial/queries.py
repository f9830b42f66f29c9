"""Queries that run the spatial analyses on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from platbook.plans.entities import (
    FORECLOSURE,
    get_current_parcels,
    get_properties_with_dates,
    sales,
)
from platbook.sources.data_folder import DataFolder
from platbook.spatial import neighbourhoods, zips


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale, find the five nearest sales of other parcels within 500 m in the preceding year."""
    return neighbourhoods.find_comparable_sales(sales(DataFolder(spark, data_dir)))


def nearby_foreclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale, count the other parcels foreclosed within 100 m and 250 m in the preceding year."""
    data = DataFolder(spark, data_dir)
    return neighbourhoods.count_nearby_foreclosures(
        sales(data), get_properties_with_dates(data, FORECLOSURE)
    )


def foreclosure_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based clusters of foreclosed parcels. Clusters can have any shape and cross ZIP boundaries."""
    return neighbourhoods.find_foreclosure_hot_spots(DataFolder(spark, data_dir))


def repair_property_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing or malformed ZIP codes of assessed parcels so that filtering by ZIP does not drop them."""
    return zips.repair_zips(DataFolder(spark, data_dir)["asmt_main"])


def zip_tract_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a parcel-weighted crosswalk for mapping data between ZIP codes and census tracts in either direction."""
    return zips.build_zip_tract_crosswalk(
        get_current_parcels(DataFolder(spark, data_dir))
    )
