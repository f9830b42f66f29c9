"""Models for property valuation and non-market sale detection."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.values import valid_amount, valid_year
from platbook.models.learning import (
    SEED,
    building_features,
    fit_and_predict,
    parcel_features,
    split_name,
    with_out_of_fold_means,
)
from platbook.operators.frames import union_with_source_label, filter_not_null
from platbook.operators.skew import salted_join, splittable_join
from platbook.plans.entities import (
    DEED,
    MIN_MARKET_PRICE,
    NON_MARKET_CODE,
    get_current_parcels,
    documents,
    find_hot_parcel_keys,
    get_properties_with_ids,
    get_latest_sales,
    get_parcels_with_main_building,
)
from platbook.records import PARCEL, Records

# Parcels and documents whose id ends in one of these digits are held out for testing.
TEST_ID_SUFFIXES = "05"

# Labels are quantised to this step so that floating-point sums are exact and models do not depend on summation order.
_LABEL_STEP = 2**-8


def predict_parcel_values(sales: DataFrame, records: Records) -> DataFrame:
    """Predict the price of each assessed parcel's latest sale from its assessment records and the sale date.

    Features include the parcel's attributes and the mean log price-to-tax and price-to-area ratios for its county
    and sale year. Held-out parcels are excluded from both these means and model training.
    """
    feature_exprs = (
        building_features() | parcel_features() | {"built": valid_year("year_built")}
    )
    amenities = union_with_source_label(
        {kind: records[f"asmt_{kind}"].select("row_id") for kind in ("garage", "pool")},
        "kind",
    )
    amenity_counts = (
        amenities.groupBy("row_id").pivot("kind", ["garage", "pool"]).count()
    )
    parcels = splittable_join(
        get_parcels_with_main_building(records).withColumns(feature_exprs),
        amenity_counts,
        ["row_id"],
        "left",
    )
    base_features = [*feature_exprs, "garage", "pool", "sale_year"]
    sold_parcels = (
        get_latest_sales(sales.drop("fips"))
        .join(parcels, PARCEL)
        .withColumn("is_test", split_name("price", PARCEL, TEST_ID_SUFFIXES) == "test")
        .withColumn(
            "target",
            F.expr(
                f"if(is_test, NULL, rint(ln(price) / {_LABEL_STEP}D) * {_LABEL_STEP}D)"
            ),
        )
        .select(
            PARCEL, "price", "is_test", "target", "fips", "property_zip", *base_features
        )
    )
    encodings = {
        "per_tax_in_county": (["fips", "sale_year"], "target - ln_tax"),
        "per_tax_in_year": (["sale_year"], "target - ln_tax"),
        "per_area_in_county": (["fips", "sale_year"], "target - ln_area"),
        "per_area_in_zip": (["property_zip"], "target - ln_area"),
    }
    estimate_from_tax = "ln_tax + coalesce(per_tax_in_county, per_tax_in_year)"
    estimate_from_area = "ln_area + per_area_in_county"
    features = [
        *base_features,
        *encodings,
        estimate_from_area,
        f"coalesce({estimate_from_tax}, {estimate_from_area})",
    ]
    predictions = fit_and_predict(
        with_out_of_fold_means(sold_parcels, PARCEL, encodings),
        PARCEL,
        features,
        F.col("target"),
        _build_random_forest(),
        keep=["price", "is_test"],
    )
    return predictions.selectExpr(
        PARCEL,
        "price",
        "is_test",
        f"coalesce(exp(prediction), {MIN_MARKET_PRICE}) AS predicted_price",
    )


def score_non_market_deeds(records: Records) -> DataFrame:
    """Estimate the probability that each priced deed is a non-market sale, training on deeds with a price code.

    The key feature is the ratio of the price to the tax bills of the deed's parcels, relative to market deeds in
    the same county and year. If there are no labelled deeds to train on, every score defaults to 0.5.
    """
    properties = get_properties_with_ids(records).select("trans_id", PARCEL)
    taxes = (
        get_current_parcels(records)
        .select(PARCEL, valid_amount("tax_amount").alias("tax"))
        .filter("tax > 0")
    )
    parcel_totals = (
        salted_join(
            properties.distinct(),
            taxes,
            [PARCEL],
            "left",
            find_hot_parcel_keys(records),
        )
        .groupBy("trans_id")
        .agg(F.count("*").alias("parcels"), F.expr("ln(avg(tax) * count(*)) AS ln_tax"))
    )
    passthrough_columns = ["non_market", "split_name"]
    deeds = (
        filter_not_null(documents(records, DEED), "price")
        .join(parcel_totals, "trans_id", "left")
        .withColumn(
            "non_market", F.col("sales_price_amount_stnd_code") == NON_MARKET_CODE
        )
        .withColumn(
            "split_name", split_name("non_market", "trans_id", TEST_ID_SUFFIXES)
        )
        .selectExpr(
            "trans_id",
            *passthrough_columns,
            "fips",
            "year(recorded_on) AS year",
            "price",
            "parcels",
            "ln_tax",
        )
        .selectExpr(
            "*",
            "if(split_name = 'train', non_market, NULL) AS target",
            "ln(price) - ln_tax AS per_tax",
        )
    )
    # A price below the annual tax indicates a fractional interest (e.g. a timeshare), so exclude it from the baseline.
    market_ratio = "if(NOT target AND per_tax > 0, per_tax, NULL)"
    encodings = {
        "in_county": (["fips", "year"], market_ratio),
        "in_year": (["year"], market_ratio),
    }
    market_deviation = "per_tax - coalesce(in_county, in_year)"
    features = [
        "price",
        "price % 1000 = 0",
        "parcels",
        "year",
        "ln_tax",
        "per_tax",
        market_deviation,
    ]
    predictions = fit_and_predict(
        with_out_of_fold_means(deeds, "trans_id", encodings),
        "trans_id",
        features,
        F.col("target"),
        _build_random_forest(),
        keep=passthrough_columns,
    )
    return predictions.selectExpr(
        "trans_id", *passthrough_columns, "coalesce(prediction, 0.5D) AS score"
    )


def _build_random_forest() -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=16,
        maxDepth=7,
        maxBins=128,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=SEED,
    )
