"""Parcel sale histories and derived datasets for analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.values import (
    parse_positive_number,
    valid_amount,
    valid_date,
    valid_year,
)
from platbook.operators.frames import union_all, filter_not_null
from platbook.operators.skew import salted_join, splittable_join
from platbook.operators.temporal import flag_nearby_dates
from platbook.operators.versions import latest_row_per_key
from platbook.plans.entities import (
    DEED,
    MIN_MARKET_PRICE,
    SALE_ORDER,
    get_current_parcels,
    documents,
    find_hot_parcel_keys,
    get_properties_with_ids,
    get_parcels_with_main_building,
)
from platbook.records import PARCEL, Records
from platbook.storage.scratch import materialize


def extract_assessor_sales(records: Records) -> DataFrame:
    """Extract market-price sales from the assessor's records, deduplicated by parcel, date and price."""
    parcel_lookup = latest_row_per_key(records["asmt_main"], "row_id").select(
        "row_id", PARCEL
    )
    parsed_sales = records["asmt_sale"].select(
        "row_id",
        F.coalesce(valid_date("recording_date"), valid_date("document_date")).alias(
            "sale_date"
        ),
        valid_amount("sales_price_amount").alias("price"),
    )
    valid_sales = filter_not_null(parsed_sales, "sale_date").filter(
        F.col("price") >= MIN_MARKET_PRICE
    )
    sales = filter_not_null(
        splittable_join(valid_sales, parcel_lookup, ["row_id"]), PARCEL
    ).select(PARCEL, "sale_date", "price")
    return sales.distinct().withColumn("price", F.col("price").cast("double"))


def combined_sale_history(
    sales: DataFrame, assessor_sales: DataFrame, tolerance_days: int = 30
) -> DataFrame:
    """Merge recorder and assessor sales. An assessor sale dated near a recorder sale confirms it and adds no row."""
    columns = [PARCEL, "sale_date", "price"]
    sales = materialize(sales.select(*columns, "trans_id"))
    assessor_sales = materialize(assessor_sales)

    def flag_confirmed(df: DataFrame, other_df: DataFrame) -> DataFrame:
        return flag_nearby_dates(
            df,
            other_df,
            PARCEL,
            "sale_date",
            tolerance_days,
            tolerance_days,
            "confirmed",
        )

    recorded = flag_confirmed(sales, assessor_sales).selectExpr(
        *sales.columns, "if(confirmed, 'both', 'recorder') AS origin"
    )
    assessor_only = (
        flag_confirmed(assessor_sales, sales)
        .filter("NOT confirmed")
        .selectExpr(*columns, "'assessor' AS origin")
    )
    return union_all([recorded, assessor_only])


def parcel_year_panel(sales: DataFrame) -> DataFrame:
    """Build a forward-filled parcel-year panel, from each parcel's first sale to the dataset's last sale year."""
    yearly_sales = materialize(
        sales.groupBy(PARCEL, "sale_year").agg(
            F.count("*").alias("sales"),
            F.max(F.struct(*SALE_ORDER, "price")).alias("last"),
        )
    )
    next_sale_year = F.lead("sale_year").over(
        Window.partitionBy(PARCEL).orderBy("sale_year")
    )
    max_sale_year = yearly_sales.select(F.max("sale_year")).scalar()
    return (
        yearly_sales.withColumn("next_sale_year", next_sale_year)
        .withColumn("until", F.coalesce(F.col("next_sale_year") - 1, max_sale_year))
        .selectExpr("*", "explode(sequence(sale_year, until)) AS panel_year")
        .selectExpr(
            PARCEL,
            "panel_year",
            "if(panel_year = sale_year, sales, 0) AS sale_count",
            "last.sale_date AS last_sale_date",
            "last.price AS last_price",
            "panel_year - sale_year AS years_since_sale",
        )
    )


def building_state_at_sale(sales: DataFrame, records: Records) -> DataFrame:
    """Classify each sale by whether it predates the construction or renovation of the parcel's current main building.

    The panel joins current building attributes to every past sale, including vacant lot sales. Such sales bias price
    models and repeat-sales indexes. An effective year later than the year built indicates a major renovation.
    """
    year_columns = [
        valid_year(name).alias(name) for name in ("year_built", "effective_year_built")
    ]
    buildings = get_parcels_with_main_building(records).select(PARCEL, *year_columns)
    state_expr = """
        CASE WHEN year_built IS NULL THEN 'unknown'
             WHEN year_built > sale_year THEN 'not_yet_built'
             WHEN effective_year_built > sale_year THEN 'not_yet_renovated'
             ELSE 'as_described' END AS building_state"""
    sale_columns = ["trans_id", PARCEL, "sale_date", "price"]
    joined = salted_join(
        sales.select(*sale_columns, "sale_year"),
        buildings,
        [PARCEL],
        "left",
        find_hot_parcel_keys(records),
    )
    return joined.selectExpr(*sale_columns, "year_built", state_expr)


def multi_parcel_price_allocation(records: Records) -> DataFrame:
    """Allocate each multi-parcel deed's price pro rata by tax amount, or equally if any tax amount is missing."""
    doc_parcels = get_properties_with_ids(records).select("trans_id", PARCEL)
    multi_parcel_docs = (
        doc_parcels.groupBy("trans_id")
        .agg((F.min(PARCEL) != F.max(PARCEL)).alias("several"))
        .filter("several")
    )
    deeds = (
        documents(records, DEED)
        .filter("price > 0")
        .join(multi_parcel_docs, "trans_id")
        .select("trans_id", "price")
    )
    taxes = get_current_parcels(records).select(
        PARCEL, parse_positive_number("tax_amount").alias("tax")
    )
    deed_parcels = materialize(
        splittable_join(
            splittable_join(doc_parcels, deeds, ["trans_id"]).distinct(),
            taxes,
            [PARCEL],
            "left",
        )
    )
    totals = deed_parcels.groupBy("trans_id").agg(
        F.count("*").alias("parcel_count"),
        F.expr("if(count(tax) = count(*), sum(tax), NULL) AS total_tax"),
    )
    return splittable_join(deed_parcels, totals, ["trans_id"]).selectExpr(
        "trans_id",
        PARCEL,
        "parcel_count",
        "if(total_tax IS NULL, 'equal', 'tax') AS basis",
        "coalesce(price * tax / total_tax, price / parcel_count) AS allocated_price",
    )
