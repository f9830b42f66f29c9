"""Cash purchase and foreclosure metrics from sales matched to mortgages and foreclosures by parcel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.frames import union_all, filter_not_null
from platbook.operators.skew import splittable_join
from platbook.operators.temporal import flag_nearby_dates
from platbook.records import PARCEL
from platbook.storage.scratch import materialize


def cash_purchase_share(
    sales: DataFrame, mortgages: DataFrame, max_lag_days: int = 14
) -> DataFrame:
    """Compute, per ZIP and year, the share of sales with no mortgage on the parcel 0 to ``max_lag_days`` days later."""
    mortgage_dates = mortgages.selectExpr(PARCEL, "recorded_on AS sale_date")
    flagged = flag_nearby_dates(
        filter_not_null(sales, "zip"),
        mortgage_dates,
        PARCEL,
        "sale_date",
        0,
        max_lag_days,
        "financed",
    )
    return (
        flagged.groupBy("zip", "sale_year")
        .agg(
            F.count("*").alias("sale_count"),
            F.expr("count_if(NOT financed) AS cash_count"),
        )
        .selectExpr("*", "cash_count / sale_count AS cash_share")
    )


def foreclosure_outcomes(sales: DataFrame, foreclosures: DataFrame) -> DataFrame:
    """Match each foreclosed parcel to its last sale on or before the foreclosure date and its first sale after it.

    Events are aggregated to one row per parcel and day before sorting, so window partition size is bounded by
    the date range regardless of how many documents a parcel has.
    """
    keys = [PARCEL, "day"]
    foreclosures = materialize(
        foreclosures.selectExpr("trans_id", PARCEL, "recorded_on AS day").distinct()
    )
    events = union_all(
        [
            sales.selectExpr(
                PARCEL, "sale_date AS day", "struct(sale_date, trans_id, price) AS sale"
            ),
            foreclosures.selectExpr(*keys, "true AS foreclosed"),
        ]
    )
    daily_events = events.groupBy(*keys).agg(
        F.min("sale").alias("opening"),
        F.max("sale").alias("closing"),
        F.max("foreclosed").alias("foreclosed"),
    )
    parcel_window = Window.partitionBy(PARCEL)
    lookback_window = parcel_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lookahead_window = parcel_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    adjacent_sales = daily_events.select(
        *keys,
        "foreclosed",
        F.last("closing", ignorenulls=True).over(lookback_window).alias("prior"),
        F.last("opening", ignorenulls=True).over(lookahead_window).alias("next"),
    ).filter("foreclosed")
    return splittable_join(foreclosures, adjacent_sales, keys).selectExpr(
        "trans_id",
        PARCEL,
        "day AS foreclosure_date",
        "prior.price AS prior_price",
        "next.price AS next_price",
        "bigint(datediff(next.sale_date, day)) AS days_to_sale",
        "next.price / prior.price AS price_ratio",
    )
