"""Least-squares estimation of tract and county-year fixed effects on log prices.

Sales are aggregated into *cells*, one per tract, county and year. Given the county-year effects, each tract effect
is a mean, so only the county-year effects have to be solved for. The solver runs conjugate gradient on Spark with
a block Jacobi preconditioner that solves each county exactly. If every tract lies in a single county, it converges
in one iteration; more are needed only when tracts span counties.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.models.hedonic import COUNTY_YEAR
from platbook.operators.frames import filter_not_null
from platbook.operators.skew import salted_join, splittable_join
from platbook.storage.scratch import materialize

# Convergence threshold on the largest absolute mean residual of any county-year.
TOLERANCE = 1e-10
MAX_STEPS = 1_000

_CELL_KEYS = ["tract", *COUNTY_YEAR]
_SINGULARITY_TOLERANCE = 1e-12


def price_fixed_effects(sales: DataFrame) -> DataFrame:
    """Return the fitted price and actual-to-fitted price ratio for each sale with a tract and a county."""
    sales = materialize(
        filter_not_null(sales, "tract", "fips").select("trans_id", *_CELL_KEYS, "price")
    )
    cells = sales.groupBy(*_CELL_KEYS).agg(
        F.expr("double(count(*)) AS n"), F.avg(F.ln("price")).alias("mean")
    )
    tract_stats = cells.groupBy("tract").agg(
        F.expr("sum(n) AS tract_n"), F.expr("sum(n * mean) / sum(n) AS tract_mean")
    )
    cells = materialize(splittable_join(cells, tract_stats, ["tract"]))
    cell_effects = _demean_by_tract(cells, _solve_county_year_effects(cells), "effect")
    fitted = salted_join(
        sales,
        cell_effects.selectExpr(
            *_CELL_KEYS, "exp(tract_mean + within) AS fitted_price"
        ),
        _CELL_KEYS,
    )
    return fitted.selectExpr(
        "trans_id", "fitted_price", "price / fitted_price AS price_ratio"
    )


def _demean_by_tract(
    cells: DataFrame, county_years: DataFrame, column: str
) -> DataFrame:
    """Add ``within`` to each cell: its county-year's ``column`` minus that column's sales-weighted tract mean."""
    joined = splittable_join(
        cells, county_years.select(*COUNTY_YEAR, column), COUNTY_YEAR
    )
    tract_means = joined.groupBy("tract").agg(
        F.expr(f"sum(n * {column}) / sum(n) AS level")
    )
    return splittable_join(joined, tract_means, ["tract"]).withColumn(
        "within", F.col(column) - F.col("level")
    )


def _solve_county_year_effects(cells: DataFrame) -> DataFrame:
    """Solve for each county-year's ``effect`` using preconditioned conjugate gradient."""
    state = _build_normal_equations(cells).selectExpr(
        "*", "0D AS effect", "0D AS direction", "0D AS correction"
    )
    prev_residual_dot = float("inf")
    for _ in range(MAX_STEPS):
        state = materialize(
            state.groupBy("fips").applyInPandas(_solve_county_correction, state.schema)
        )
        residual_dot, max_residual = state.selectExpr(
            "sum(residual * correction)", "max(abs(residual) / n)"
        ).first()
        if max_residual is None or max_residual <= TOLERANCE:
            return state
        state = state.withColumn(
            "direction",
            F.col("correction") + residual_dot / prev_residual_dot * F.col("direction"),
        )
        grouped_cells = _demean_by_tract(cells, state, "direction").groupBy(
            *COUNTY_YEAR
        )
        state = materialize(
            state.join(
                grouped_cells.agg(F.expr("sum(n * within) AS response")), COUNTY_YEAR
            )
        )
        step_size = (
            residual_dot / state.selectExpr("sum(direction * response)").first()[0]
        )
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("response"),
            }
        ).drop("response")
        prev_residual_dot = residual_dot
    raise RuntimeError(f"the effects did not converge in {MAX_STEPS} steps")


def _build_normal_equations(cells: DataFrame) -> DataFrame:
    """Return each county-year's sale count, residual sum and shared-tract ``overlaps`` with the county's years."""
    tract_years = cells.groupBy("tract", "fips", "tract_n").agg(
        F.expr("collect_list(struct(sale_year, n)) AS years")
    )
    overlaps = (
        tract_years.selectExpr("*", "inline(years)")
        .selectExpr(
            "fips", "sale_year", "n / tract_n AS share", "explode(years) AS other"
        )
        .groupBy(*COUNTY_YEAR, F.col("other.sale_year").alias("other_year"))
        .agg(F.expr("sum(share * other.n) AS overlap"))
        .groupBy(*COUNTY_YEAR)
        .agg(F.expr("collect_list(struct(other_year, overlap)) AS found"))
        .selectExpr(
            *COUNTY_YEAR, "found.other_year AS other_years", "found.overlap AS overlaps"
        )
    )
    totals = cells.groupBy(*COUNTY_YEAR).agg(
        F.expr("sum(n) AS n"), F.expr("sum(n * (mean - tract_mean)) AS residual")
    )
    return totals.join(overlaps, COUNTY_YEAR)


def _solve_county_correction(county: pd.DataFrame) -> pd.DataFrame:
    """Apply the preconditioner: solve for the yearly corrections that zero one county's residuals in isolation."""
    county = county.sort_values("sale_year")
    years = county["sale_year"].to_numpy()
    sale_counts = county["n"].to_numpy()
    matrix = np.diag(sale_counts)
    for row, other_years, overlaps in zip(
        matrix, county["other_years"], county["overlaps"]
    ):
        row[np.searchsorted(years, other_years)] -= overlaps
    scale = np.sqrt(sale_counts)
    # Drop the null space: shifting connected years by the same constant does not change any fitted value.
    eigvals, eigvecs = np.linalg.eigh(matrix / np.outer(scale, scale))
    eigvals, eigvecs = (
        eigvals[eigvals > _SINGULARITY_TOLERANCE],
        eigvecs[:, eigvals > _SINGULARITY_TOLERANCE],
    )
    return county.assign(
        correction=eigvecs
        @ (county["residual"].to_numpy() / scale @ eigvecs / eigvals)
        / scale
    )
