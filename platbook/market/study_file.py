"""Build an analysis-ready home sales dataset from the record tables, with an audit trail for every document."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.values import valid_year
from platbook.linkage.missing_ids import recover_ids
from platbook.market.prices import price_outliers
from platbook.operators.skew import salted_join
from platbook.plans.entities import (
    NON_MARKET_CODE,
    documents,
    get_parcels_with_main_building,
    sales,
)
from platbook.quality.keys import duplicate_recordings
from platbook.records import PARCEL, Records
from platbook.storage.scratch import materialize, scratch_scope
from platbook.storage.table_store import Replace, TableStore

HOME_SALES = "home_sales"
OUTCOMES = "document_outcomes"
ATTRITION = "documents_by_outcome"

# Land use codes for houses, apartments and mobile homes.
RESIDENTIAL_USE_CODES = ("RS10", "RC20", "RM30")

KEPT = "kept"


def build_study_file(records: Records, store: TableStore) -> None:
    """Clean the sales and write three tables in a single commit.

    ``HOME_SALES`` contains the retained sales with their parcel and main building columns. ``OUTCOMES`` records each
    document's first exclusion reason, or ``kept``. ``ATTRITION`` counts those outcomes by county.

    Missing parcel IDs are recovered first so those sales are not dropped. Outlier detection runs last so
    prices are compared only with other home sales.
    """
    with scratch_scope(store.spark):
        records = ChainMap({"trans_property": _with_recovered_ids(records)}, records)
        screened = materialize(_label_sale_outcomes(records))
        outliers = price_outliers(screened.filter("outcome IS NULL")).selectExpr(
            "trans_id", "'outlier' AS flag"
        )
        outcome = F.coalesce("outcome", "flag", F.lit(KEPT))
        labeled = materialize(
            screened.join(outliers, "trans_id", "left")
            .withColumn("outcome", outcome)
            .drop("flag")
        )

        sale_columns = [PARCEL, "zip", "sale_date", "price", "building_seq"]
        all_docs = (
            documents(records)
            .select("trans_id", "fips")
            .join(labeled.drop("fips"), "trans_id", "left")
        )
        outcomes = all_docs.selectExpr(
            "trans_id",
            "fips",
            "coalesce(outcome, 'not_a_sale') AS outcome",
            *sale_columns
        )
        store.commit(
            Replace(
                HOME_SALES, labeled.filter(F.col("outcome") == KEPT).drop("outcome")
            ),
            Replace(OUTCOMES, outcomes),
            Replace(
                ATTRITION,
                outcomes.groupBy("fips", "outcome").agg(
                    F.count("*").alias("documents")
                ),
            ),
        )


def _with_recovered_ids(records: Records) -> DataFrame:
    properties = records["trans_property"]
    recovered = properties.filter(F.isnull(PARCEL)).join(
        recover_ids(properties, records["asmt_main"]), "seq"
    )
    filled = materialize(
        recovered.withColumn(PARCEL, F.col("recovered_parcel_id")).select(
            *properties.columns
        )
    )
    return properties.filter(F.isnotnull(PARCEL)).union(filled)


def _label_sale_outcomes(records: Records) -> DataFrame:
    """Join each sale to its parcel and building, and set ``outcome`` to the first exclusion reason, or null if none."""
    price_codes = documents(records).select("trans_id", "sales_price_amount_stnd_code")
    duplicates = duplicate_recordings(records).selectExpr(
        "trans_id", "trans_id <> kept_trans_id AS is_repeat"
    )
    enriched_sales = materialize(
        sales(records)
        .join(price_codes, "trans_id")
        .join(duplicates, "trans_id", "left")
    )
    buildings = records["asmt_building"].withColumn("building_seq", F.col("seq"))
    parcels = get_parcels_with_main_building(
        ChainMap({"asmt_building": buildings}, records)
    )
    parcels = parcels.withColumnsRenamed({"seq": "parcel_seq", "fips": "parcel_fips"})
    outcome = (
        F.when(F.col("is_repeat"), "duplicate")
        .when(F.col("sales_price_amount_stnd_code") == NON_MARKET_CODE, "non_market")
        .when(F.isnull("building_seq"), "no_building")
        .when(
            ~F.col("property_land_use_stnd_code")
            .isin(*RESIDENTIAL_USE_CODES)
            .eqNullSafe(True),
            "not_a_home",
        )
        .when(valid_year("year_built") > F.col("sale_year"), "built_later")
    )
    return (
        salted_join(enriched_sales, parcels, [PARCEL], "left")
        .withColumn("outcome", outcome)
        .drop("is_repeat")
    )
