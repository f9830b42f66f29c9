"""Queries that build the output tables directly from the record tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from platbook.plans.assessments import build_assessor_table, build_characteristics
from platbook.plans.columns import (
    ASSESSMENT_SALE_COLUMNS,
    CHARACTERISTIC_COLUMNS,
    TRANSACTION_COLUMNS,
)
from platbook.plans.document_panel import build_document_panel
from platbook.plans.panel import build_panel, build_transactions
from platbook.plans.slicing import select_zips
from platbook.sources.data_folder import DataFolder
from platbook.sources.worklist import ALL_LISTED


def sales_panel(
    spark: SparkSession, data_dir: str, zipcode: str = ALL_LISTED
) -> DataFrame:
    """Return each parcel's transactions, numbered by date and joined to its building characteristics."""
    data = DataFolder(spark, data_dir)
    return build_panel(data, data.zips(zipcode))


def sales_panel_per_document(
    spark: SparkSession, data_dir: str, zipcode: str = ALL_LISTED
) -> DataFrame:
    """Return one panel row per document and parcel, with building totals, so that each sale is numbered once."""
    data = DataFolder(spark, data_dir)
    return build_document_panel(data, data.zips(zipcode))


def assessment_sales(
    spark: SparkSession, data_dir: str, zipcode: str = ALL_LISTED
) -> DataFrame:
    """Return the assessor table: parcels joined to their buildings, garages, pools and assessor sale records."""
    data = DataFolder(spark, data_dir)
    records = select_zips(data, data.zips(zipcode))
    return build_assessor_table(records).select(*ASSESSMENT_SALE_COLUMNS)


def transaction_properties(
    spark: SparkSession, data_dir: str, zipcode: str = ALL_LISTED
) -> DataFrame:
    """Return the recorder table: each document joined to the properties it covers."""
    data = DataFolder(spark, data_dir)
    return build_transactions(select_zips(data, data.zips(zipcode))).select(
        *TRANSACTION_COLUMNS
    )


def property_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assessed parcels, including those without a ZIP, with their buildings, garages and pools."""
    return build_characteristics(DataFolder(spark, data_dir)).select(
        *CHARACTERISTIC_COLUMNS
    )
