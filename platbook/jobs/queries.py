"""Queries that run a stage on a data folder, write to scratch space and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from platbook.jobs.full_run import run_all_stages
from platbook.jobs.ingest import ingest, ingest_fields, get_or_build_catalog
from platbook.jobs.workspace import Workspace
from platbook.operators.frames import union_all, union_with_source_label
from platbook.operators.skew import HotKeys, splittable_join
from platbook.plans.panel import build_transactions
from platbook.plans.slicing import KEY_LISTS, ZipSlices, select_zips
from platbook.records import ADDRESS, PARCEL, RECORD_TABLES
from platbook.session import run_concurrently
from platbook.sources.data_folder import EXAMPLE_ZIP, DataFolder
from platbook.sources.layout import MemberLayout, parse_positions
from platbook.sources.lines import null_fields, record_text
from platbook.sources.worklist import ZIP, ZipSelection
from platbook.storage.scratch import scratch_folder
from platbook.storage.table_store import Append, TableStore

# Positions of the source fields needed to build the output tables.
SELECTED_FIELDS = {
    "asmt_main": "0-4,26-33,35-38",
    "asmt_building": "0,2-13",
    "asmt_sale": "0-1,3-6",
    "asmt_garage": "0-1,3-5",
    "asmt_pool": "0-1,3-4",
    "trans_main": "0-4,6-9",
    "trans_property": "0-1,3-11",
}


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all bulk archives and return each staged record with its source and values."""
    data_folder = DataFolder(spark, data_dir)
    layout = data_folder.layout()
    store = ingest(
        spark,
        layout,
        data_folder.path("bulk_archives"),
        scratch_folder(spark, "ingest"),
    )
    return _list_staged_records(store, layout.members())


def ingest_selected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the fields selected by position from all bulk archives and return the staged records."""
    data_folder = DataFolder(spark, data_dir)
    layout = data_folder.layout()
    positions = {
        table: parse_positions(ranges) for table, ranges in SELECTED_FIELDS.items()
    }
    store = ingest_fields(
        spark,
        layout,
        data_folder.path("bulk_archives"),
        scratch_folder(spark, "ingest"),
        positions,
    )
    return _list_staged_records(
        store,
        [layout.member(table).only(indices) for table, indices in positions.items()],
    )


def zip_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the assessment roll's distinct ZIPs, numbered in order of first appearance."""
    return get_or_build_catalog(
        TableStore.in_scratch(spark), DataFolder(spark, data_dir)
    )


def chunked_staging_sink(
    spark: SparkSession, data_dir: str, rows_per_file: int = 50_000
) -> DataFrame:
    """Stage the assessor's sale records with a row limit per file and read them back."""
    store = TableStore.in_scratch(spark, rows_per_file)
    store.commit(Append("asmt_sale", DataFolder(spark, data_dir)["asmt_sale"]))
    return store.read("asmt_sale")


def staged_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all bulk archives and read the full building table using the layout's schema."""
    data_folder = DataFolder(spark, data_dir)
    store = ingest(
        spark,
        data_folder.layout(),
        data_folder.path("bulk_archives"),
        scratch_folder(spark, "ingest"),
    )
    return store.read("asmt_building")


def _list_staged_records(store: TableStore, members: list[MemberLayout]) -> DataFrame:
    return union_all(
        store.read(member.table_name).select(
            "archive_name",
            F.lit(member.table_name).alias("table_name"),
            "line_no",
            record_text(member).alias("record_text"),
            null_fields(member).alias("null_fields"),
        )
        for member in members
    )
