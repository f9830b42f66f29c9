"""Spatial lag price model: ln price = rho * (mean ln price of the neighbours) + attributes * beta + error.

Each price also affects neighbouring prices, and this endogeneity biases ordinary least squares. The model is
therefore fitted by two-stage least squares, with first- and second-order spatial lags of the attributes as
instruments (Kelejian and Prucha, 1998). Effects are summarised following LeSage and Pace (2009).
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.models.hedonic import (
    BUILDING_TERMS,
    COUNTY_YEAR,
    get_building_attributes,
    join_sales_with_attributes,
)
from platbook.operators.frames import create_literal_df, filter_not_null
from platbook.operators.least_squares import (
    compute_cross_products,
    invert_if_nonsingular,
)
from platbook.operators.proximity import Reach, nearest
from platbook.operators.skew import splittable_join
from platbook.plans.entities import get_latest_sales
from platbook.records import PARCEL, Records
from platbook.storage.scratch import materialize

NEIGHBOUR_TERM = "neighbour_ln_price"

# Error tolerance for a direct effect, relative to the attribute's coefficient.
TOLERANCE = 5e-4

# No effects are reported once |rho| reaches this value, as the process is effectively non-stationary.
MAX_RHO = 0.99

_MIN_PROBES = 4
_STEPS_PER_CHECKPOINT = 4
_SCHEMA = """
    term string, coefficient double, std_error double, direct_effect double, spillover_effect double,
    total_effect double, sale_count bigint"""


def spatial_lag_price_model(
    sales: DataFrame,
    records: Records,
    num_neighbours: int = 5,
    radius_metres: int = 500,
) -> DataFrame:
    """Fit the model to each parcel's latest sale, with all variables demeaned by county and year.

    ``direct_effect`` is the effect of a unit increase in an attribute on the parcel's own log price, including
    feedback from neighbours. ``spillover_effect`` is the effect of that increase summed over all other parcels.
    """
    variables = [*BUILDING_TERMS, "ln_price"]
    enriched_sales = join_sales_with_attributes(
        filter_not_null(get_latest_sales(sales), "point"),
        get_building_attributes(records),
        BUILDING_TERMS,
    )
    sample = materialize(
        enriched_sales.selectExpr(f"{PARCEL} AS id", "point", *COUNTY_YEAR, *variables)
    )
    # A variable that is constant within a group must demean to exactly 0, which rounding in avg() could prevent.
    means = (
        f"if(min({name}) = max({name}), min({name}), avg({name})) AS mean_{name}"
        for name in variables
    )
    means = sample.groupBy(*COUNTY_YEAR).agg(*map(F.expr, means))
    demeaned = splittable_join(sample, means, COUNTY_YEAR).selectExpr(
        "id", *(f"{name} - mean_{name} AS {name}" for name in variables)
    )
    weights = neighbour_weights(
        sample.select("id", "point"), num_neighbours, radius_metres
    )
    return fit_spatial_lag(demeaned, weights, BUILDING_TERMS)


def neighbour_weights(
    points: DataFrame, num_neighbours: int, radius_metres: int
) -> DataFrame:
    """Build k-nearest-neighbour spatial weights. Each ``id``'s neighbours get equal weights that sum to 1."""
    sites = points.withColumn("owner", F.col("id"))
    edges = nearest(sites, sites, Reach(radius_metres), num_neighbours).selectExpr(
        "id", "site.id AS neighbour"
    )
    return materialize(
        edges.withColumn("weight", 1 / F.count("*").over(Window.partitionBy("id")))
    )


def fit_spatial_lag(df: DataFrame, weights: DataFrame, terms: list[str]) -> DataFrame:
    """Regress ``ln_price`` on its spatial lag and the ``terms``. Values that cannot be estimated are null."""
    lag_terms = [f"neighbour_{term}" for term in terms]
    lagged = materialize(
        _with_spatial_lags(materialize(df), weights, [*terms, "ln_price"])
    )
    regressors = [NEIGHBOUR_TERM, *terms, "constant"]
    instruments = [
        "constant",
        *terms,
        *lag_terms,
        *(f"neighbour_{term}" for term in lag_terms),
    ]
    cross_products = compute_cross_products(
        _with_spatial_lags(lagged, weights, lag_terms).withColumn(
            "constant", F.lit(1.0)
        ),
        ["ln_price", NEIGHBOUR_TERM, *instruments],
    )

    report = pd.DataFrame(
        index=regressors[:-1],
        columns=["coefficient", "error", "direct", "spillover", "total"],
    )
    estimates = _two_stage_least_squares(
        cross_products, "ln_price", regressors, instruments
    )
    if estimates is not None:
        report[["coefficient", "error"]] = estimates
        rho = estimates["coefficient"][NEIGHBOUR_TERM]
        beta = estimates["coefficient"][terms]
        if abs(rho) < MAX_RHO:
            direct, total = effect_multipliers(
                weights, rho, cross_products["constant"]["constant"]
            )
            report = report.assign(
                direct=beta * direct,
                spillover=beta * (total - direct),
                total=beta * total,
            )
    report = (
        report.astype(object)
        .where(report.notna(), None)
        .assign(size=int(cross_products["constant"]["constant"]))
    )
    return create_literal_df(df.sparkSession, report.itertuples(), _SCHEMA)


def _with_spatial_lags(
    df: DataFrame, weights: DataFrame, columns: list[str]
) -> DataFrame:
    """Add the spatial lag (neighbour mean) of each column, using 0 for rows without neighbours."""
    lag_columns = [f"neighbour_{column}" for column in columns]
    lags = (
        weights.join(df.selectExpr("id AS neighbour", *columns), "neighbour")
        .groupBy("id")
        .agg(
            *(
                F.expr(f"sum(weight * {column}) AS {lag_column}")
                for column, lag_column in zip(columns, lag_columns)
            )
        )
    )
    return df.join(lags, "id", "left").fillna(0.0, lag_columns)


def _two_stage_least_squares(
    cross_products: pd.DataFrame,
    target: str,
    regressors: list[str],
    instruments: list[str],
) -> pd.DataFrame | None:
    def get_block(rows, columns) -> np.ndarray:
        return cross_products.loc[rows, columns].to_numpy()

    residual_dof = cross_products["constant"]["constant"] - len(regressors)
    projection = get_block(regressors, instruments) @ np.linalg.pinv(
        get_block(instruments, instruments), hermitian=True
    )
    inverse = invert_if_nonsingular(projection @ get_block(instruments, regressors))
    if inverse is None or residual_dof <= 0:
        return None
    coefficients = inverse @ projection @ get_block(instruments, target)
    residual_weights = np.append(-coefficients, 1)
    variables = [*regressors, target]
    variance = (
        max(residual_weights @ get_block(variables, variables) @ residual_weights, 0.0)
        / residual_dof
    )
    return pd.DataFrame(
        {"coefficient": coefficients, "error": np.sqrt(variance * np.diag(inverse))},
        regressors,
    )


def effect_multipliers(
    weights: DataFrame, rho: float, sample_size: float
) -> tuple[float, float]:
    """Return the mean diagonal entry and the mean row sum of the inverse of (I - rho W). The row sum is exact.

    The diagonal uses stochastic trace estimation: each parcel gets a deterministic pseudo-random sign in one probe
    vector, and the Neumann series is applied with one sparse join per step until its remainder is below ``TOLERANCE``.
    Noise arises only between parcels that share a probe, and enough probes are used to keep it equally small.
    """
    num_probes = max(_MIN_PROBES, math.ceil(TOLERANCE**-2 / sample_size))
    num_steps = (
        math.ceil(math.log(TOLERANCE * (1 - abs(rho)), abs(rho))) - 1 if rho else 0
    )
    ids = weights.select("id").distinct()
    probes = ids.selectExpr(
        "id",
        f"pmod(xxhash64(id), {num_probes}) AS probe",
        "pmod(hash(id), 2) * 2 - 1D AS value",
    )
    partial_sum = probes.limit(0)
    for step in range(1, num_steps + 1):
        neighbour_values = weights.join(
            probes.union(partial_sum).withColumnRenamed("id", "neighbour"), "neighbour"
        )
        partial_sum = neighbour_values.groupBy("id", "probe").agg(
            (F.sum(F.expr("weight * value")) * float(rho)).alias("value")
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            partial_sum = materialize(partial_sum)
    trace_terms = partial_sum.join(
        probes.withColumnRenamed("value", "sign"), ["id", "probe"]
    )
    (feedback_trace,) = trace_terms.selectExpr("zeroifnull(sum(sign * value))").first()
    (num_with_neighbours,) = weights.selectExpr("zeroifnull(sum(weight))").first()
    return (
        1 + feedback_trace / sample_size,
        1 + num_with_neighbours / sample_size * rho / (1 - rho),
    )
