"""Date range lookups that avoid a many-to-many range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.skew import splittable_join


def flag_nearby_dates(
    df: DataFrame,
    other: DataFrame,
    key: str,
    date_col: str,
    days_before: int,
    days_after: int,
    flag_col: str,
) -> DataFrame:
    """Flag rows for which ``other`` has a row with the same ``key`` within the given inclusive date range.

    Dates are grouped into buckets as long as the range, so a range covers the end of one bucket and the start of the
    next. Only the first bucket's latest date and the next one's earliest are needed, and one lookup row holds both.
    """
    bucket_days = days_before + days_after + 1
    bucket_bounds = (
        other.selectExpr(key, f"unix_date({date_col}) AS day")
        .selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy(key, F.expr(f"floor(day / {bucket_days}) - ahead AS _period"))
        .agg(
            F.expr("max(if(ahead = 0, day, NULL)) AS _last_day"),
            F.expr("min(if(ahead = 1, day, NULL)) AS _next_day"),
        )
    )
    start_day = F.unix_date(date_col) - days_before
    end_day = F.unix_date(date_col) + days_after
    has_match = F.coalesce(
        (F.col("_last_day") >= start_day) | (F.col("_next_day") <= end_day),
        F.lit(False),
    )
    joined = splittable_join(
        df.withColumn("_period", F.floor(start_day / bucket_days)),
        bucket_bounds,
        [key, "_period"],
        "left",
    )
    return joined.select(*df.columns, has_match.alias(flag_col))
