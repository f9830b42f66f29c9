"""Hedonic regressions of log sale prices on building attributes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.values import parse_positive_number, valid_number, valid_year
from platbook.operators.frames import create_literal_df, filter_not_null
from platbook.operators.least_squares import (
    compute_group_moments,
    to_symmetric_matrix,
    invert_if_nonsingular,
)
from platbook.operators.skew import NO_HOT_KEYS, HotKeys, salted_join, splittable_join
from platbook.plans.entities import (
    find_hot_parcel_keys,
    get_latest_sales,
    get_parcels_with_main_building,
)
from platbook.records import PARCEL, Records

COUNTY_YEAR = ["fips", "sale_year"]
BUILDING_TERMS = ["ln_area", "bedrooms", "baths", "year_built"]

_INDEX_TERMS = ["ln_area", "baths", "year_built"]


def get_building_attributes(records: Records) -> DataFrame:
    """Return each parcel's ``row_id`` and its main building's ``BUILDING_TERMS``, with invalid values set to null."""
    return get_parcels_with_main_building(records).select(
        PARCEL,
        "row_id",
        F.ln(parse_positive_number("building_area_sq_ft")).alias("ln_area"),
        valid_number("total_bedrooms").alias("bedrooms"),
        valid_number("total_calculated_bath_count").alias("baths"),
        valid_year("year_built").alias("year_built"),
    )


def join_sales_with_attributes(
    sales: DataFrame,
    attributes: DataFrame,
    terms: list[str],
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join sales to ``attributes`` and add ``ln_price``, dropping rows missing the county or any of the ``terms``."""
    enriched_sales = salted_join(
        filter_not_null(sales, "fips"),
        filter_not_null(attributes, *terms),
        [PARCEL],
        hot=hot_keys,
    )
    return enriched_sales.withColumn("ln_price", F.ln("price"))


def hedonic_price_model(sales: DataFrame, records: Records) -> DataFrame:
    """Fit a pooled model to each parcel's latest sale, with county-year intercepts and classical standard errors.

    The estimates are null if they are not unique or there are no residual degrees of freedom.
    """
    terms = [*BUILDING_TERMS, "pool"]
    pools = records["asmt_pool"].selectExpr("row_id", "1 AS pool").distinct()
    attributes = splittable_join(
        get_building_attributes(records), pools, ["row_id"], "left"
    ).fillna(0, ["pool"])
    moments = compute_group_moments(
        join_sales_with_attributes(get_latest_sales(sales), attributes, terms),
        COUNTY_YEAR,
        [*terms, "ln_price"],
    )
    num_products = (len(terms) + 1) * (len(terms) + 2) // 2
    num_sales, num_intercepts, *cross_products = moments.selectExpr(
        "zeroifnull(sum(size))",
        "count(*)",
        *(f"zeroifnull(sum(products[{i}]))" for i in range(num_products)),
    ).first()

    matrix = to_symmetric_matrix(cross_products)
    residual_dof = num_sales - num_intercepts - len(terms)
    inverse = invert_if_nonsingular(matrix[:-1, :-1])
    estimates = [(None, None)] * len(terms)
    if inverse is not None and residual_dof > 0:
        coefficients = inverse @ matrix[:-1, -1]
        variance = (
            max(matrix[-1, -1] - coefficients @ matrix[:-1, -1], 0.0) / residual_dof
        )
        estimates = zip(
            coefficients.tolist(), np.sqrt(variance * np.diag(inverse)).tolist()
        )
    rows = [(term, *estimate, num_sales) for term, estimate in zip(terms, estimates)]
    schema = "term string, coefficient double, std_error double, sale_count bigint"
    return create_literal_df(sales.sparkSession, rows, schema)


def county_hedonic_index(sales: DataFrame, records: Records) -> DataFrame:
    """Fit one model per county and convert its yearly intercepts to a price index (earliest year = 100)."""
    sales = sales.select("trans_id", PARCEL, *COUNTY_YEAR, "price")
    enriched_sales = join_sales_with_attributes(
        sales,
        get_building_attributes(records),
        _INDEX_TERMS,
        find_hot_parcel_keys(records),
    )
    return (
        compute_group_moments(enriched_sales, COUNTY_YEAR, [*_INDEX_TERMS, "ln_price"])
        .groupBy("fips")
        .applyInPandas(
            _fit_county_index,
            "fips string, index_year bigint, sale_count bigint, index_value double",
        )
    )


def _fit_county_index(years: pd.DataFrame) -> pd.DataFrame:
    """Fit a county's index from one row of moments per year. Return no rows if the fit is not unique."""
    years = years.sort_values("sale_year")
    matrix = to_symmetric_matrix(np.stack(years["products"]).sum(axis=0))
    inverse = invert_if_nonsingular(matrix[:-1, :-1])
    if inverse is None:
        return pd.DataFrame()
    means = np.stack(years["means"])
    intercepts = means[:, -1] - means[:, :-1] @ inverse @ matrix[:-1, -1]
    index = years[["fips", "sale_year", "size"]].rename(
        columns={"sale_year": "index_year", "size": "sale_count"}
    )
    return index.assign(index_value=100 * np.exp(intercepts - intercepts[0]))
