"""Update jobs that run on a data folder using a scratch table store and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from platbook.operators.frames import union_with_source_label
from platbook.operators.skew import splittable_join
from platbook.plans.entities import union_assessment_rolls, get_yearly_assessments
from platbook.records import PARCEL, RECORD_TABLES
from platbook.sources.data_folder import DataFolder
from platbook.sources.worklist import ZIP
from platbook.storage.scratch import scratch_folder
from platbook.storage.table_store import Replace, TableStore
from platbook.updates.panel_refresh import PANEL, refresh_panel, store_panel
from platbook.updates.roll_changes import find_changed_fields, build_parcel_versions


def refresh_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales panel, then refresh it by rebuilding only the parcels affected by updates."""
    data = DataFolder(spark, data_dir)
    store = TableStore.in_scratch(spark)
    zips = data.zips()
    store_panel(data, zips, store)
    refresh_panel(data, zips, data["update_lines"], data.layout(), store)
    return store.read(PANEL)


def union_assessment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and historical assessment rolls by column name, as their schemas differ."""
    id_columns = [
        "roll",
        "seq",
        "row_id",
        PARCEL,
        "fips",
        "property_zip",
        "census_tract",
    ]
    value_columns = [
        "tax_year",
        "tax_amount",
        "assessed_value",
        "lot_size_acres",
        "no_of_buildings",
    ]
    return union_assessment_rolls(DataFolder(spark, data_dir)).select(
        *id_columns, *value_columns
    )


def assessment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each parcel's version history (SCD Type 2) from the yearly rolls, with validity ranges in years."""
    store = TableStore.in_scratch(spark)
    store.commit(
        Replace(
            "assessment_versions",
            build_parcel_versions(get_yearly_assessments(DataFolder(spark, data_dir))),
        )
    )
    return store.read("assessment_versions")
