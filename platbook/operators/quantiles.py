"""Exact quantiles computed without holding a group's values in memory.

Spark's ``median`` and ``percentile`` collect each group in a single task. This module counts the distinct values,
ranks them with a running total that splits hot groups, and derives quantiles from the ranks with a plain aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.values import as_column
from platbook.operators.ordered import ChunkedGroups, with_running_total
from platbook.storage.scratch import materialize


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value: str | Column, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its frequency and rank.

    ``copies`` is the value's row count (weighted by ``weight``, if given), ``below`` counts the group's rows with
    a smaller value, and ``size`` counts all of the group's rows with a non-null value.
    """
    counts = (
        df.select(
            *keys,
            as_column(value).alias("value"),
            (F.col(weight) if weight else F.lit(1)).alias("copies")
        )
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.sum("copies").alias("copies"))
    )
    ranked = with_running_total(
        ChunkedGroups(materialize(counts), keys, ["value"]),
        F.col("copies"),
        "through",
        total="size",
    )
    return ranked.select(
        *keys, "value", "copies", F.expr("through - copies AS below"), "size"
    )


def quantile(share: float) -> Column:
    """Aggregate the output of :func:`rank_distinct_values` into the interpolated quantile at ``share`` (0 to 1)."""
    position = share * (F.col("size") - 1)
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col("value")))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    output_col: str,
    count: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's exact median as ``output_col``, and optionally its number of values as ``count``.

    Groups with only null values are omitted.
    """
    count_aggs = [F.sum("copies").alias(count)] if count else []
    return (
        rank_distinct_values(df, keys, value, weight)
        .groupBy(*keys)
        .agg(*count_aggs, quantile(0.5).alias(output_col))
    )
