"""Compare sale prices with assessed values and tax bills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.values import parse_positive_number, valid_year
from platbook.operators.frames import union_all, filter_not_null
from platbook.operators.ordered import number_rows
from platbook.operators.quantiles import medians
from platbook.operators.skew import salted_join, splittable_join
from platbook.operators.versions import latest_row_per_key
from platbook.plans.entities import get_latest_sales
from platbook.records import PARCEL
from platbook.storage.scratch import materialize

_PARCEL_YEAR = [PARCEL, "sale_year"]


def sales_with_assessment_at_sale(
    sales: DataFrame, assessments: DataFrame
) -> DataFrame:
    """As-of join each sale to its parcel's latest yearly assessment in or before the sale year.

    The window runs over a parcel's distinct years (at most 400) rather than its sales, which bounds its size.
    """
    sales = materialize(sales.select("trans_id", *_PARCEL_YEAR, "sale_date", "price"))
    assessment = F.struct(
        "assessment_year", "roll", "tax_amount", "lot_size_acres", "no_of_buildings"
    )
    timeline = union_all(
        [
            assessments.select(
                PARCEL,
                F.col("assessment_year").alias("sale_year"),
                assessment.alias("assessment"),
            ),
            sales.select(*_PARCEL_YEAR).distinct(),
        ]
    )
    effective_assessments = (
        timeline.withColumn(
            "in_force",
            F.max("assessment").over(Window.partitionBy(PARCEL).orderBy("sale_year")),
        )
        .filter("assessment IS NULL")
        .select(*_PARCEL_YEAR, "in_force")
    )
    return salted_join(sales, effective_assessments, _PARCEL_YEAR).select(
        "trans_id", PARCEL, "sale_date", "price", "in_force.*"
    )


def assessment_ratio_study(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the level, uniformity and regressivity of assessment-to-price ratios per county and year.

    ``dispersion`` is the coefficient of dispersion (COD). A ``price_related_differential`` above 1 means that
    low-priced properties are assessed at a higher fraction of their price than high-priced ones.
    """
    keys = ["fips", "sale_year"]
    latest_assessments = latest_row_per_key(
        history.withColumn("sale_year", valid_year("tax_year")), *_PARCEL_YEAR
    )
    assessed_values = filter_not_null(
        latest_assessments.select(
            *_PARCEL_YEAR, parse_positive_number("assessed_value").alias("assessed")
        ),
        "assessed",
    )
    assessed_sales = splittable_join(
        filter_not_null(sales, "fips"), assessed_values, _PARCEL_YEAR
    )
    ratios = materialize(
        assessed_sales.selectExpr(
            *keys, "assessed", "price", "assessed / price AS ratio"
        )
    )
    return (
        salted_join(ratios, medians(ratios, keys, "ratio", "median_ratio"), keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("sale_count"),
            F.max("median_ratio").alias("median_ratio"),
            F.expr(
                "100 * avg(abs(ratio - median_ratio)) / max(median_ratio) AS dispersion"
            ),
            F.expr(
                "avg(ratio) / (sum(assessed) / sum(price)) AS price_related_differential"
            ),
        )
    )


def effective_tax_rates(
    sales: DataFrame, parcels: DataFrame, max_years_before: int = 2
) -> DataFrame:
    """Compute the median ratio of tax bill to recent sale price per county and price quintile (1 is the lowest)."""
    tax_bills = parcels.select(
        PARCEL,
        "fips",
        valid_year("tax_year").alias("year"),
        parse_positive_number("tax_amount").alias("tax"),
    )
    recent_sales = (
        get_latest_sales(sales.drop("fips"), "sale_year")
        .join(filter_not_null(tax_bills, "fips", "tax"), PARCEL)
        .filter(f"year - sale_year BETWEEN 0 AND {max_years_before}")
    )
    rates = materialize(
        get_latest_sales(recent_sales).selectExpr(
            "fips", PARCEL, "price", "tax / price AS rate"
        )
    )
    ranked = number_rows(rates, ["fips"], ["price", PARCEL], "rank", size="parcels")
    quintiles = ranked.withColumn(
        "price_fifth", F.expr("(5 * rank + parcels - 1) DIV parcels")
    )
    return medians(
        quintiles, ["fips", "price_fifth"], "rate", "median_rate", count="parcel_count"
    )
