"""Constant-quality price indexes from repeat sales of the same parcels.

The unweighted index follows Bailey, Muth and Nourse (1963); the weighted index follows Case and Shiller (1987).
Both treat sale pairs with the same two years as interchangeable, so Spark aggregates each county to one row per
year pair. A task therefore fits at most 19,900 rows, regardless of the county's sale count.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.market.resales import get_resales
from platbook.operators.frames import filter_not_null

# Variance floor that keeps each pair's inverse-variance weight bounded.
MIN_VARIANCE = 0.01


def repeat_sales_index(sales: DataFrame, weighted: bool = False) -> DataFrame:
    """Compute each county's index (earliest year = 100) for the years connected to that base year by repeat sales."""
    year_pairs = (
        filter_not_null(get_resales(sales), "fips")
        .where("prior.sale_year < sale_year")
        .groupBy(
            "fips",
            F.col("prior.sale_year").alias("bought"),
            F.col("sale_year").alias("sold"),
        )
        .agg(
            F.count("*").alias("pairs"),
            F.expr("avg(ln(price / prior.price)) AS gain"),
            F.expr("var_pop(ln(price / prior.price)) AS scatter"),
        )
    )
    return year_pairs.groupBy("fips").applyInPandas(
        lambda county: _fit_county_index(county, weighted),
        "fips string, index_year bigint, pair_count bigint, index_value double",
    )


def _fit_county_index(county: pd.DataFrame, weighted: bool) -> pd.DataFrame:
    years = np.union1d(county["bought"], county["sold"])
    design = np.equal.outer(county["sold"].to_numpy(), years).astype(float)
    design -= np.equal.outer(county["bought"].to_numpy(), years)
    pair_counts = county["pairs"].to_numpy(float)
    log_returns = county["gain"].to_numpy()

    effects = _fit_weighted_least_squares(design, log_returns, pair_counts)
    if weighted:
        squared_errors = (
            county["scatter"].to_numpy() + (log_returns - design @ effects) ** 2
        )
        variance_design = np.column_stack(
            [np.ones(len(county)), county["sold"] - county["bought"]]
        )
        variance = variance_design @ _fit_weighted_least_squares(
            variance_design, squared_errors, pair_counts
        )
        effects = _fit_weighted_least_squares(
            design, log_returns, pair_counts / np.maximum(variance, MIN_VARIANCE)
        )

    index = pd.DataFrame(
        {
            "fips": county["fips"].iloc[0],
            "index_year": years,
            "pair_count": county["pairs"].to_numpy() @ (design != 0),
            "index_value": 100 * np.exp(effects - effects[0]),
        }
    )
    return index[_connected_to_first(design.T @ design != 0)]


def _fit_weighted_least_squares(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve weighted least squares. Differences between connected years are unique even if the solution is not."""
    sqrt_weights = np.sqrt(weights)
    return np.linalg.lstsq(
        design * sqrt_weights[:, None], target * sqrt_weights, rcond=1e-10
    )[0]


def _connected_to_first(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency[0]
    while (expanded := adjacency[reachable].any(axis=0)).sum() > reachable.sum():
        reachable = expanded
    return reachable
