"""Price statistics by geography and period, with confidence intervals and outlier detection."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.frames import filter_not_null
from platbook.operators.ordered import number_rows
from platbook.operators.quantiles import medians, quantile, rank_distinct_values
from platbook.operators.skew import splittable_join
from platbook.storage.scratch import materialize

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def zip_year_prices(sales: DataFrame) -> DataFrame:
    """Compute the sale count, mean price, exact quartiles and year-over-year median ratio per ZIP and year."""
    keys = ["zip", "sale_year"]
    summary = (
        rank_distinct_values(filter_not_null(sales, "zip"), keys, "price")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("sale_count"),
            F.expr("sum(copies * value) / sum(copies) AS mean_price"),
            quantile(0.25).alias("p25_price"),
            quantile(0.5).alias("median_price"),
            quantile(0.75).alias("p75_price"),
        )
    )
    prior_year_window = (
        Window.partitionBy("zip").orderBy("sale_year").rangeBetween(-1, -1)
    )
    return summary.withColumn(
        "median_ratio",
        F.col("median_price") / F.max("median_price").over(prior_year_window),
    )


def trailing_median_prices(sales: DataFrame, months: int = 12) -> DataFrame:
    """Compute the exact median over the trailing ``months`` for each month from a county's first sale to its last."""
    keys = ["fips", "month_start"]
    price_counts = materialize(
        filter_not_null(sales, "fips")
        .groupBy("fips", F.trunc("sale_date", "month").alias("month"), "price")
        .count()
    )
    calendar = (
        price_counts.groupBy("fips")
        .agg(F.expr("sequence(min(month), max(month), INTERVAL 1 MONTH) AS span"))
        .selectExpr("fips", "explode(span) AS month_start")
    )
    # Explode each price into every trailing window that includes its sale month.
    windowed = price_counts.selectExpr(
        "*", f"explode(sequence(0, {months - 1})) AS age"
    ).selectExpr("*", "add_months(month, age) AS month_start")
    trailing_medians = medians(
        windowed, keys, "price", "median_price", count="sale_count", weight="count"
    )
    return calendar.join(trailing_medians, keys, "left").fillna(0, ["sale_count"])


def price_outliers(
    sales: DataFrame, max_z: float = 3.5, min_sales: int = 5
) -> DataFrame:
    """Return sales whose log price has an absolute robust z-score above ``max_z`` within their ZIP and year."""
    keys = ["zip", "sale_year"]
    sales = materialize(
        filter_not_null(sales, "zip").select("trans_id", *keys, "price")
    )
    log_medians = medians(sales, keys, F.ln("price"), "centre", count="size").where(
        F.col("size") >= min_sales
    )
    price_counts = splittable_join(
        sales.groupBy(*keys, "price").count(), log_medians, keys
    )
    mad_stats = medians(
        price_counts,
        [*keys, "centre"],
        F.expr("abs(ln(price) - centre)"),
        "spread",
        weight="count",
    )
    return (
        splittable_join(sales, mad_stats, keys)
        .selectExpr(
            *sales.columns,
            "exp(centre) AS typical_price",
            f"try_divide(ln(price) - centre, {MAD_TO_SIGMA}D * spread) AS robust_z",
        )
        .where(F.abs("robust_z") > max_z)
    )


def approx_price_quantiles(
    deeds: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate price quantiles per county, by year and over ``all`` years, in one pass using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        filter_not_null(deeds, "fips")
        .selectExpr(
            "fips",
            "price",
            "explode(array(string(year(recorded_on)), 'all')) AS period_name",
        )
        .groupBy("fips", "period_name")
        .agg(
            F.count("*").alias("deed_count"),
            F.percentile_approx("price", probabilities, int(1 / relative_error)).alias(
                "price"
            ),
        )
    )
    price_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "price"
    )
    return estimates.select(
        "fips",
        "period_name",
        "deed_count",
        F.explode(price_by_percentile).alias("percent_point", "price"),
    ).select("fips", "period_name", "percent_point", "deed_count", "price")


def bootstrap_price_intervals(
    sales: DataFrame,
    n_resamples: int = 200,
    confidence_level: float = 0.95,
    min_sales: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Compute the median price per county and year with a percentile bootstrap confidence interval.

    A resample's median depends only on its middle ranks, so only those ranks are sampled, from their exact
    distribution, and joined to the ranked prices. This avoids replicating the sales for each resample.
    """
    keys = ["fips", "sale_year"]
    sales = materialize(
        filter_not_null(sales, "fips").select(*keys, "price", "trans_id")
    )
    ranked = number_rows(sales, keys, ["price", "trans_id"], "rank")

    @F.pandas_udf("array<bigint>")
    def sample_ranks_udf(sizes: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            [
                sample_median_ranks(size, n_resamples, group_seed).ravel()
                for size, group_seed in zip(sizes, seeds)
            ]
        )

    sampled_ranks = sample_ranks_udf(
        "sale_count", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)
    )
    observed_ranks = F.expr("array((sale_count + 1) DIV 2, sale_count DIV 2 + 1)")
    median_ranks = (
        sales.groupBy(*keys)
        .agg(F.count("*").alias("sale_count"))
        .where(F.col("sale_count") >= min_sales)
        .select(
            "*",
            F.posexplode(F.concat(observed_ranks, sampled_ranks)).alias(
                "place", "rank"
            ),
        )
    )
    # Sample 0 is the observed data.
    sample_medians = (
        median_ranks.join(ranked, [*keys, "rank"])
        .groupBy(*keys, "sale_count", F.expr("place DIV 2 AS sample"))
        .agg(F.avg("price").alias("median"))
    )
    bootstrap_median = F.expr("if(sample > 0, median, NULL)")
    return sample_medians.groupBy(*keys, "sale_count").agg(
        F.min_by("median", "sample").alias("median_price"),
        F.percentile(bootstrap_median, (1 - confidence_level) / 2).alias("low_price"),
        F.percentile(bootstrap_median, (1 + confidence_level) / 2).alias("high_price"),
    )


def sample_median_ranks(size: int, n_resamples: int, seed: int) -> np.ndarray:
    """Sample the two middle ranks of each resample of ranks 1 to ``size`` (identical when ``size`` is odd).

    Sampling a rank is equivalent to sampling a uniform variate. The k-th order statistic of n uniform variates
    follows Beta(k, n - k + 1), and the next is the minimum of the n - k variates above it.
    """
    rng = np.random.default_rng(seed)
    median_rank = (size + 1) // 2
    lower = rng.beta(median_rank, size - median_rank + 1, n_resamples)
    upper = (
        lower
        if size % 2
        else lower + (1 - lower) * rng.beta(1, size - median_rank, n_resamples)
    )
    return (
        np.ceil(np.column_stack([lower, upper]) * size).clip(1, size).astype(np.int64)
    )
