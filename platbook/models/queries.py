"""Entry points that fit the price indexes and models to a data folder."""

from pyspark.sql import DataFrame, SparkSession

from platbook.models import (
    buildings,
    fixed_effects,
    hedonic,
    repeat_sales,
    spatial_lag,
    valuation,
)
from platbook.plans.entities import sales
from platbook.sources.data_folder import DataFolder


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly constant-quality price index per county from repeat sales of the same parcels."""
    return repeat_sales.repeat_sales_index(sales(DataFolder(spark, data_dir)))


def weighted_repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the county repeat-sales index, weighting each pair by the inverse variance for its holding period."""
    return repeat_sales.repeat_sales_index(
        sales(DataFolder(spark, data_dir)), weighted=True
    ).drop("pair_count")


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price effects of floor area, bedrooms, baths, age and a pool, within county and year."""
    records = DataFolder(spark, data_dir)
    return hedonic.hedonic_price_model(sales(records), records)


def county_hedonic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly price index per county, adjusted for the attributes of the buildings sold."""
    records = DataFolder(spark, data_dir)
    return hedonic.county_hedonic_index(sales(records), records)


def price_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust sale prices for tract and county-year fixed effects."""
    return fixed_effects.price_fixed_effects(sales(DataFolder(spark, data_dir)))


def spatial_lag_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the influence of neighbouring prices and the direct and spillover effects of building attributes."""
    records = DataFolder(spark, data_dir)
    return spatial_lag.spatial_lag_price_model(sales(records), records)


def parcel_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the value of every sold parcel, holding out a fifth of them as a test set."""
    records = DataFolder(spark, data_dir)
    return valuation.predict_parcel_values(sales(records), records)


def score_non_market_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each deed has a non-market price, since many deeds have no price code."""
    return valuation.score_non_market_deeds(DataFolder(spark, data_dir))


def impute_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each building's year built, to impute missing and invalid values."""
    return buildings.impute_year_built(DataFolder(spark, data_dir))


def classify_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each building's land use, so that buildings without one can be included in residential samples."""
    return buildings.classify_land_use(DataFolder(spark, data_dir))


def housing_submarkets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parcels into eight submarkets by building area, age, lot size and tax."""
    return buildings.housing_submarkets(DataFolder(spark, data_dir))
