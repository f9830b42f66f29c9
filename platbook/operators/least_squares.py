"""Linear regression from moments. Spark aggregates the rows, leaving only model-sized matrices to solve."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Regressors are treated as collinear if their correlation matrix has an eigenvalue at or below this value.
COLLINEARITY_TOLERANCE = 1e-10


def compute_group_moments(
    df: DataFrame, group_cols: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute each group's ``size``, variable ``means`` and summed centred cross ``products`` (upper triangle).

    Summing the products across groups gives a regression with one intercept per group. A variable that is constant
    within a group gets products of exactly 0, avoiding the floating-point error from merging partitions.
    """
    product_exprs = [
        f"if(min({a}) = max({a}) OR min({b}) = max({b}), 0, covar_pop({a}, {b}) * count(*))"
        for a, b in combinations_with_replacement(variables, 2)
    ]
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.expr(f"array({', '.join(product_exprs)}) AS products"),
    )


def to_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    """Expand the ``products`` from :func:`compute_group_moments` into a full symmetric matrix."""
    num_variables = int(np.sqrt(2 * len(upper_triangle)))
    matrix = np.zeros((num_variables, num_variables))
    matrix[np.triu_indices(num_variables)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def invert_if_nonsingular(products: np.ndarray) -> np.ndarray | None:
    """Invert a cross-product matrix, or return None if a variable is constant or collinear with the others."""
    if not np.all(np.diag(products) > 0):
        return None
    scale = np.sqrt(np.outer(np.diag(products), np.diag(products)))
    correlations = products / scale
    return (
        np.linalg.inv(correlations) / scale
        if np.linalg.eigvalsh(correlations)[0] > COLLINEARITY_TOLERANCE
        else None
    )


def compute_cross_products(df: DataFrame, variables: Sequence[str]) -> pd.DataFrame:
    """Compute the labelled cross-product (Gram) matrix of ``variables``. Suitable for models with many variables."""
    num_variables = len(variables)

    def compute_partition_products(
        batches: Iterable[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        total = np.zeros((num_variables, num_variables))
        for batch in batches:
            values = batch.to_numpy(float)
            total += values.T @ values
        yield pd.DataFrame(
            {"entry": range(num_variables * num_variables), "value": total.ravel()}
        )

    sums = (
        df.select(*variables)
        .mapInPandas(compute_partition_products, "entry int, value double")
        .groupBy("entry")
        .sum("value")
    )
    matrix = np.zeros(num_variables * num_variables)
    for flat_index, value in sums.collect():
        matrix[flat_index] = value
    return pd.DataFrame(
        matrix.reshape(num_variables, num_variables), variables, variables
    )
