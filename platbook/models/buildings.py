"""Impute missing building attributes and cluster similar parcels."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.values import parse_positive_number, valid_year
from platbook.models.learning import (
    SEED,
    building_features,
    classify,
    fit_and_predict,
    parcel_features,
    split_name,
    with_out_of_fold_means,
)
from platbook.operators.frames import filter_not_null
from platbook.operators.skew import splittable_join
from platbook.operators.versions import latest_row_per_key
from platbook.plans.entities import get_parcels_with_main_building
from platbook.records import BUILDING_NUMBER, PARCEL, TRACT_AND_BLOCK, Records
from platbook.storage.scratch import materialize

# Buildings whose row_id ends in one of these characters are held out for testing.
TEST_ID_SUFFIXES = "012"


def impute_year_built(records: Records) -> DataFrame:
    """Predict each building's year built from its attributes and the mean known year in its block, tract and ZIP."""
    buildings, base_features = _prepare_building_features(records)
    geo_groups = {
        "block_year": [TRACT_AND_BLOCK],
        "tract_year": ["fips", "census_tract"],
        "zip_year": ["property_zip"],
    }
    passthrough_columns = ["known_year", "split_name"]
    labelled = (
        buildings.withColumn("known_year", valid_year("year_built"))
        .withColumn("split_name", split_name("known_year", "row_id", TEST_ID_SUFFIXES))
        .withColumn("target", F.expr("if(split_name = 'train', known_year, NULL)"))
        .select(
            "seq",
            "row_id",
            *passthrough_columns,
            "target",
            *base_features,
            *(column for keys in geo_groups.values() for column in keys),
        )
    )
    encoded = with_out_of_fold_means(
        labelled,
        "row_id",
        {name: (keys, "target") for name, keys in geo_groups.items()},
    )
    features = [*base_features, *geo_groups, f"coalesce({', '.join(geo_groups)})"]
    forest = RandomForestRegressor(
        numTrees=16,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=SEED,
    )
    predictions = fit_and_predict(
        encoded, "seq", features, F.col("target"), forest, keep=passthrough_columns
    )
    return predictions.selectExpr(
        "seq", *passthrough_columns, "floor(prediction + 0.5D) AS predicted_year"
    )


def classify_land_use(records: Records) -> DataFrame:
    """Predict each building's land use from its size and construction and its parcel's lot, tax and address."""
    buildings, base_features = _prepare_building_features(records)
    passthrough_columns = ["known_use", "split_name"]
    labelled = buildings.withColumnRenamed(
        "property_land_use_stnd_code", "known_use"
    ).withColumn("split_name", split_name("known_use", "row_id", TEST_ID_SUFFIXES))
    label = F.when(F.col("split_name") == "train", F.col("known_use"))
    features = [
        *base_features,
        "ln_area - ln_lot",
        "ln_tax - ln_area",
        "try_divide(exp(ln_area), valid_total_rooms)",
    ]
    forest = RandomForestClassifier(
        numTrees=16, maxDepth=8, featureSubsetStrategy="0.5", seed=SEED
    )
    predictions = classify(
        labelled.select("seq", *passthrough_columns, *base_features),
        "seq",
        features,
        label,
        forest,
        keep=passthrough_columns,
    )
    return predictions.withColumnRenamed("prediction", "predicted_use")


def housing_submarkets(records: Records, num_clusters: int = 8) -> DataFrame:
    """Cluster parcels with k-means on standardised year built, log area, log lot size and log tax."""
    features = {
        "built": valid_year("year_built"),
        "ln_area": F.ln(parse_positive_number("building_area_sq_ft")),
        "ln_lot": F.ln(parse_positive_number("lot_size_acres")),
        "ln_tax": F.ln(parse_positive_number("tax_amount")),
    }
    features_df = (
        get_parcels_with_main_building(records)
        .withColumns(features)
        .select(PARCEL, *features)
    )
    parcels = materialize(filter_not_null(features_df, *features))
    feature_stats = parcels.select(
        [F.struct(F.avg(name), F.stddev_pop(name)) for name in features]
    ).first()
    standardised = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    }
    k_means = KMeans(k=num_clusters, maxIter=100, tol=0.005, seed=SEED)
    clustered = fit_and_predict(
        parcels.withColumns(standardised), PARCEL, list(features), F.lit(0), k_means
    )
    return clustered.selectExpr(PARCEL, "bigint(prediction) AS submarket")


def _prepare_building_features(records: Records) -> tuple[DataFrame, list[str]]:
    """Left join buildings to their parcel's latest row and add features. Return the DataFrame and feature names."""
    parcels = latest_row_per_key(records["asmt_main"], "row_id").drop("seq")
    features = building_features() | parcel_features()
    features_df = splittable_join(
        records["asmt_building"], parcels, ["row_id"], "left"
    ).withColumns(features)
    return features_df, [*features, BUILDING_NUMBER]
