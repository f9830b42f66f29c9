"""Queries that run the source readers on the deliveries in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platbook.plans.columns import PROJECTED_COLUMNS
from platbook.sources.archives import UnpackedArchives, scan_columns, scan_member
from platbook.sources.audit import audit_members
from platbook.sources.data_folder import DataFolder
from platbook.sources.lines import filter_member_lines, select_fields


def archive_member_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archive before loading, reporting readability, member presence and line validation counts."""
    data = DataFolder(spark, data_dir)
    members = data.layout().members()
    return audit_members(
        UnpackedArchives.unpack(data["bulk_archives"], members), members
    ).drop("fault")


def archive_member_scan(
    spark: SparkSession, data_dir: str, table: str = "trans_main"
) -> DataFrame:
    """Read one record table directly from the archives."""
    data = DataFolder(spark, data_dir)
    return scan_member(data["bulk_archives"], data.layout().member(table))


def archive_column_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = "asmt_main",
    positions: Sequence[int] = (0, 29),
) -> DataFrame:
    """Read fields by position directly from the archives. Defaults to each parcel's ID and ZIP code."""
    data = DataFolder(spark, data_dir)
    return scan_columns(data["bulk_archives"], data.layout().member(table), positions)
