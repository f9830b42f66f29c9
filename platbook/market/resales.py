"""Repeat-sale metrics: returns, flip rates and holding periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.frames import filter_not_null
from platbook.operators.ordered import with_previous_value
from platbook.operators.quantiles import medians
from platbook.operators.versions import top_n_per_group
from platbook.plans.entities import SALE_ORDER, get_latest_sales
from platbook.records import PARCEL
from platbook.storage.scratch import materialize

DAYS_PER_YEAR = 365.25


def with_prior_sale(sales: DataFrame) -> DataFrame:
    """Add the parcel's ``prior`` sale, the ``holding_days`` since that sale and the annualized log return.

    ``sales`` is read more than once; see :func:`materialize_sales`.
    """
    sale_struct = F.struct("trans_id", "fips", "sale_date", "sale_year", "price")
    return (
        with_previous_value(sales, [PARCEL], SALE_ORDER, sale_struct, "prior")
        .selectExpr("*", "bigint(datediff(sale_date, prior.sale_date)) AS holding_days")
        .selectExpr(
            "*",
            f"try_divide(ln(price / prior.price) * {DAYS_PER_YEAR}D, holding_days) AS annual_log_return",
        )
    )


def materialize_sales(sales: DataFrame) -> DataFrame:
    """Materialize the columns needed for resale analysis to avoid recomputation."""
    return materialize(
        sales.select(
            "trans_id", PARCEL, "zip", "fips", "sale_date", "sale_year", "price"
        )
    )


def get_resales(sales: DataFrame) -> DataFrame:
    """Return sales that have a prior sale, with the columns added by :func:`with_prior_sale`."""
    return filter_not_null(with_prior_sale(materialize_sales(sales)), "prior")


def repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Return one flattened row per resale. ``annual_log_return`` is null for same-day resales."""
    return get_resales(sales).selectExpr(
        "trans_id",
        PARCEL,
        "sale_date",
        "price",
        *(
            f"prior.{column} AS prior_{column}"
            for column in ("trans_id", "sale_date", "price")
        ),
        "holding_days",
        "annual_log_return",
    )


def flip_rates(sales: DataFrame, max_days: int = 365) -> DataFrame:
    """Compute the rate and median price ratio of flips (resales after 1 to ``max_days`` days) per ZIP and year."""
    keys = ["zip", "sale_year"]
    price_ratio = F.when(
        F.col("holding_days").between(1, max_days),
        F.col("price") / F.col("prior.price"),
    )
    ratio_counts = materialize(
        filter_not_null(with_prior_sale(materialize_sales(sales)), "zip")
        .groupBy(*keys, price_ratio.alias("ratio"))
        .count()
    )
    counts = ratio_counts.groupBy(*keys).agg(
        F.expr("sum(count) AS sale_count"),
        F.expr("sum(if(ratio IS NULL, 0, count)) AS flip_count"),
    )
    median_ratios = medians(
        ratio_counts, keys, "ratio", "median_price_ratio", weight="count"
    )
    return counts.selectExpr("*", "flip_count / sale_count AS flip_rate").join(
        median_ratios, keys, "left"
    )


def top_appreciating_zips(
    sales: DataFrame, top_n: int = 5, min_pairs: int = 5, min_days: int = 365
) -> DataFrame:
    """Return each county's ``top_n`` ZIPs by median annualized return on parcels held for at least ``min_days``."""
    resales = filter_not_null(get_resales(sales), "fips", "zip").filter(
        F.col("holding_days") >= min_days
    )
    returns = medians(
        resales,
        ["fips", "zip"],
        "annual_log_return",
        "median_return",
        count="pair_count",
    )
    eligible_zips = returns.filter(F.col("pair_count") >= min_pairs)
    ranked = top_n_per_group(
        eligible_zips, ["fips"], [F.desc("median_return"), "zip"], top_n, "zip_rank"
    )
    return ranked.select("fips", "zip_rank", "zip", "pair_count", "median_return")


def holding_time_survival(sales: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of buyers who have not resold, per county and whole year held.

    Each sale starts a holding period. A parcel's last period is open and is censored at the dataset's last sale date.
    """
    sales = materialize_sales(sales)
    completed = filter_not_null(with_prior_sale(sales), "prior").selectExpr(
        "prior.fips", "holding_days", "true AS ended"
    )
    censor_date = sales.select(F.max("sale_date")).scalar()
    censored = get_latest_sales(sales).select(
        "fips", F.datediff(censor_date, "sale_date"), F.lit(False)
    )
    event_counts = (
        filter_not_null(completed.union(censored), "fips")
        .groupBy("fips", F.expr("holding_days DIV 365 AS years_held"))
        .agg(
            F.expr("count_if(ended) AS resold"),
            F.expr("count_if(NOT ended) AS censored"),
        )
    )
    # Valid dates span two centuries, which bounds the size of each county's window partition.
    county_window = Window.partitionBy("fips")
    at_risk = F.sum(F.expr("resold + censored")).over(
        county_window.orderBy(F.desc("years_held"))
    )
    survival = F.product(F.expr("1 - resold / at_risk")).over(
        county_window.orderBy("years_held")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "fips",
        "years_held",
        "at_risk",
        "resold",
        "censored",
        survival.alias("survival"),
    )
