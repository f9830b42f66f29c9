"""Standalone queries for each step of the sales panel pipeline, for tracing row and value lineage."""

from pyspark.sql import DataFrame, SparkSession

from platbook.functions.text import padded_zip
from platbook.operators.frames import union_with_source_label
from platbook.plans import assessments, panel, slicing
from platbook.plans.assessments import BUILDING_KEY
from platbook.plans.catalog import build_zip_catalog
from platbook.plans.columns import (
    BUILDING_COLUMNS,
    CHARACTERISTIC_COLUMNS,
    LINKED_SALE_COLUMNS,
    SALE_FACT_COLUMNS,
    project,
)
from platbook.records import LATITUDE, LOCATION_TABLES, LONGITUDE, PARCEL
from platbook.sources.data_folder import EXAMPLE_ZIP, DataFolder
from platbook.sources.deliveries import delivered_records
from platbook.sources.worklist import ZIP


def filter_by_zip(
    spark: SparkSession, data_dir: str, zipcode: str = EXAMPLE_ZIP
) -> DataFrame:
    """Return the assessed parcels whose ZIP exactly matches ``zipcode``."""
    data = DataFolder(spark, data_dir)
    return data.zips(zipcode).restrict(data["asmt_main"], "property_zip")


def filter_by_zip_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter transaction properties to the worklist ZIPs in a single pass."""
    data = DataFolder(spark, data_dir)
    return slicing.get_rows_in_zips(data, "trans_id", data.zips())


def zip_key_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw worklist value with the zero-padded ZIP used to match records."""
    return DataFolder(spark, data_dir)["zip_worklist"].select(
        "zipcode", padded_zip("zipcode").alias(ZIP)
    )


def distinct_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ZIPs in the assessment roll, each with the position of its first occurrence."""
    return build_zip_catalog(DataFolder(spark, data_dir)["asmt_main"])


def extract_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``row_id`` and ``trans_id`` keys for each worklist ZIP, including duplicates."""
    data = DataFolder(spark, data_dir)
    zips = data.zips()
    key_dfs = {
        key: slicing.get_keys_in_zips(data, key, zips).toDF("record_key", ZIP)
        for key in LOCATION_TABLES
    }
    return union_with_source_label(key_dfs, "key_name")


def restrict_asmt_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building, sale, garage and pool child rows for the parcels in each worklist ZIP."""
    data = DataFolder(spark, data_dir)
    slices = slicing.ZipSlices(data, data.zips())
    child_tables = ("asmt_building", "asmt_sale", "asmt_garage", "asmt_pool")
    return union_with_source_label(
        {table: slices[table].select(ZIP, "seq", "row_id") for table in child_tables},
        "table_name",
    )


def restrict_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with a property in a worklist ZIP, once per matching ZIP."""
    data = DataFolder(spark, data_dir)
    return slicing.ZipSlices(data, data.zips())["trans_main"]


def union_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged garage records and delivered updates by column name, allowing for different schemas."""
    data = DataFolder(spark, data_dir)
    updates_df = delivered_records(
        data["update_lines"], data.layout().member("asmt_garage")
    )
    return union_with_source_label(
        {"staged": data["asmt_garage"], "update": updates_df}, "origin"
    )


def project_asmt_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the parcel identifier, address, lot, tax and location columns."""
    return project(DataFolder(spark, data_dir), "asmt_main").drop("seq")


def project_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each building's rooms, baths, age, storeys, land use, quality and condition."""
    return project(DataFolder(spark, data_dir), "asmt_building").drop("seq")


def project_asmt_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the price and dates of each assessor-reported sale."""
    return project(DataFolder(spark, data_dir), "asmt_sale").drop("seq")


def project_garage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each garage's building key, code, area and number of cars."""
    return project(DataFolder(spark, data_dir), "asmt_garage").drop("seq")


def project_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each pool's building key, code and size."""
    return project(DataFolder(spark, data_dir), "asmt_pool").drop("seq")


def project_trans_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each document's jurisdiction, date, price, class and property use."""
    return project(DataFolder(spark, data_dir), "trans_main").drop("seq")


def project_trans_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each transaction property's parcel ID, address and location."""
    return project(DataFolder(spark, data_dir), "trans_property").drop("seq")


def garage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate garage records to one row per building."""
    return assessments.roll_up_amenities(DataFolder(spark, data_dir), "asmt_garage")


def garage_code_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's garage codes, comma-separated in source order."""
    return garage_rollup(spark, data_dir).select(*BUILDING_KEY, "garage_stnd_code")


def garage_first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's first non-null garage area and first non-null number of cars."""
    return garage_rollup(spark, data_dir).drop("garage_stnd_code")


def pool_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pool records to one row per building."""
    return assessments.roll_up_amenities(DataFolder(spark, data_dir), "asmt_pool")


def pool_code_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's pool codes, comma-separated in source order."""
    return pool_rollup(spark, data_dir).select(*BUILDING_KEY, "pool_stnd_code")


def pool_first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's first non-null pool size."""
    return pool_rollup(spark, data_dir).drop("pool_stnd_code")


def join_building_garage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join buildings to their garage data."""
    return assessments.join_building_amenities(
        DataFolder(spark, data_dir), ["asmt_garage"]
    ).drop("building_seq")


def join_building_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join buildings to their garage and pool data."""
    return assessments.join_building_amenities(DataFolder(spark, data_dir)).select(
        *BUILDING_COLUMNS
    )


def rename_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcel characteristics with the coordinate columns renamed to match the panel schema."""
    parcels_df = assessments.build_characteristics(DataFolder(spark, data_dir))
    return panel.rename_assessor_coordinates(parcels_df.select(*CHARACTERISTIC_COLUMNS))


def project_sale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the parcel ID, date, price, coordinates and property use of each transaction in a worklist ZIP."""
    data = DataFolder(spark, data_dir)
    return panel.select_sale_facts(
        panel.build_transactions(slicing.select_zips(data, data.zips()))
    ).select(*SALE_FACT_COLUMNS)


def sales_with_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sale facts for the worklist ZIPs to assessed parcels on parcel ID and ZIP."""
    return _load_panel(spark, data_dir).select(*LINKED_SALE_COLUMNS)


def coordinate_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked sale's recorder and assessor coordinates, with flags for exact string matches."""
    output_columns = [
        "property_zip",
        PARCEL,
        LATITUDE,
        LONGITUDE,
        "za_lat",
        "za_long",
        "lat_match",
        "long_match",
    ]
    return _load_panel(spark, data_dir).select(*output_columns)


def transaction_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's sequence number within its parcel's history."""
    output_columns = [
        "property_zip",
        PARCEL,
        "recording_date",
        "sales_price_amount",
        *BUILDING_KEY,
        "trans_num",
    ]
    return _load_panel(spark, data_dir).select(*output_columns)


def sort_parcel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the parcel histories in export order."""
    return transaction_sequence(spark, data_dir).orderBy(
        "property_zip", *panel.HISTORY_ORDER
    )


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel for the worklist ZIPs. Spark prunes any steps that the selected columns do not need."""
    data = DataFolder(spark, data_dir)
    return panel.build_panel(data, data.zips())
