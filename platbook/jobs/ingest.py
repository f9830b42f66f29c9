"""Stage 1: load archives into seven staged Parquet tables and catalog their ZIP codes."""

import logging
from collections.abc import Collection, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.jobs.workspace import Workspace
from platbook.operators.frames import union_all
from platbook.operators.versions import first_row_per_key
from platbook.plans.catalog import build_zip_catalog
from platbook.records import RECORD_TABLES, Records
from platbook.session import run_concurrently
from platbook.sources.archives import SOURCE_ORDER, UnpackedArchives, read_archives
from platbook.sources.audit import UNREADABLE, audit_archives, audit_members
from platbook.sources.layout import Layout, MemberLayout
from platbook.sources.lines import parse_or_reject
from platbook.storage.csv_export import CSV_OPTIONS
from platbook.storage.scratch import scratch_scope
from platbook.storage.table_store import (
    DEFAULT_ROWS_PER_FILE,
    Append,
    Replace,
    TableStore,
)

LEDGER_TABLE = "archive_ledger"
REJECTS_TABLE = "rejected_archive_lines"
CATALOG_TABLE = "zip_catalog"

log = logging.getLogger(__name__)


class InvalidArchiveError(ValueError):
    """Raised in strict mode when an archive is unreadable or contains a malformed line."""


def ingest(
    spark: SparkSession,
    layout: Layout,
    archive_dir: str,
    out_dir: str,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    strict: bool = False,
) -> TableStore:
    """Incrementally stage new archives from ``archive_dir`` (see ``read_archives``) and return the store."""
    store = TableStore(spark, Workspace(out_dir).staged, rows_per_file)
    with scratch_scope(spark):
        stage_archives(
            read_archives(spark, archive_dir), layout.members(), store, strict
        )
    return store


def ingest_fields(
    spark: SparkSession,
    layout: Layout,
    archive_dir: str,
    out_dir: str,
    positions: Mapping[str, Collection[int]],
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> TableStore:
    """Like :func:`ingest`, but validate and stage only the fields at each table's ``positions``.

    Each field selection gets its own store, separate from the full staging store and from other selections.
    """
    members = [
        layout.member(table).only(positions[table]) for table in sorted(positions)
    ]
    selection_key = repr([(member.table_name, member.names) for member in members])
    store = TableStore(
        spark, Workspace(out_dir).selection(selection_key), rows_per_file
    )
    with scratch_scope(spark):
        stage_archives(read_archives(spark, archive_dir), members, store)
    return store


def stage_archives(
    archives: DataFrame,
    members: Sequence[MemberLayout],
    store: TableStore,
    strict: bool = False,
) -> None:
    """Append new archives to the staged tables, updating the ledger, rejects and catalog in the same commit.

    Each line is parsed once; the ledger and catalog are derived from the written data. Archives are identified by
    name and loaded at most once. Previously unreadable archives are retried, since they may have been replaced.
    In ``strict`` mode, all lines are validated first, and nothing is stored if any archive or line would be rejected.
    """
    ledger = store.read(LEDGER_TABLE) if LEDGER_TABLE in store else None
    if ledger is not None:
        archives = archives.join(
            ledger.filter(f"load_status <> '{UNREADABLE}'"), "archive_name", "left_anti"
        )
    unpacked = UnpackedArchives.unpack(archives, members)
    if strict:
        _raise_on_archive_errors(audit_members(unpacked, members))
    if ledger is not None:
        archive_status = unpacked.status()
        still_unreadable = archive_status.filter("fault IS NOT NULL").join(
            ledger, "archive_name", "left_semi"
        )
        if archive_status.join(still_unreadable, "archive_name", "left_anti").isEmpty():
            log.info("no new archives for %s", store.root.path)
            return

    def stage_member(member: MemberLayout) -> tuple[Append, DataFrame, list[Replace]]:
        parsed = parse_or_reject(unpacked.lines(member), member, keep=SOURCE_ORDER)
        append, rejected = store.sift(
            member.table_name, parsed, "rejection", SOURCE_ORDER
        )
        has_zips = member.table_name == "asmt_main" and "property_zip" in member.names
        catalog_update = (
            [Replace(CATALOG_TABLE, _extend_catalog(store, _with_seq(append.rows)))]
            if has_zips
            else []
        )
        return append, rejected.select(*SOURCE_ORDER, "rejection.*"), catalog_update

    appends, member_rejects, catalog_updates = zip(
        *run_concurrently(store.spark, stage_member, members)
    )
    rejects = union_all(member_rejects)
    entries = audit_archives(
        unpacked, {change.table: change.rows for change in appends}, rejects
    )
    if ledger is not None:
        entries = entries.join(
            ledger, ["archive_name", "load_status"], "left_anti"
        ).select(*entries.columns)
    store.commit(
        *appends,
        Append(REJECTS_TABLE, rejects),
        Append(LEDGER_TABLE, entries),
        *chain(*catalog_updates),
    )
    log.info("staged archives in %s", store.root.path)


def read_staged_records(store: TableStore) -> Records:
    """Read all staged record tables, combining archive name and line number into a ``seq`` column."""
    return {name: read_staged_table(store, name) for name in RECORD_TABLES}


def read_staged_table(store: TableStore, name: str) -> DataFrame:
    """Read a single staged record table (see :func:`read_staged_records`)."""
    return _with_seq(store.read(name))


def archive_ledger(store: TableStore) -> DataFrame:
    """Return one ledger row per archive seen so far. A successful load supersedes an unreadable entry."""
    return first_row_per_key(
        store.read(LEDGER_TABLE), ["archive_name"], F.col("load_status") == UNREADABLE
    )


def get_or_build_catalog(store: TableStore, records: Records) -> DataFrame:
    """Return the store's ZIP catalog, building it from ``asmt_main`` if it does not exist yet."""
    if CATALOG_TABLE not in store:
        store.commit(Replace(CATALOG_TABLE, build_zip_catalog(records["asmt_main"])))
    return store.read(CATALOG_TABLE).select("catalog_no", "property_zip")


def export_catalog(spark: SparkSession, out_dir: str, csv_dir: str) -> None:
    """Export the staged ZIP catalog as a CSV work list, which users can trim or use as is."""
    catalog = TableStore(spark, Workspace(out_dir).staged).read(CATALOG_TABLE)
    worklist = catalog.selectExpr("catalog_no", "property_zip AS zipcode").orderBy(
        "catalog_no"
    )
    worklist.write.save(csv_dir, **CSV_OPTIONS)


def _with_seq(df: DataFrame) -> DataFrame:
    return df.select(F.struct(*SOURCE_ORDER).alias("seq"), "*").drop(*SOURCE_ORDER)


def _extend_catalog(store: TableStore, new_parcels: DataFrame) -> DataFrame:
    """Merge the new parcels' ZIP codes with the stored catalog, avoiding a rescan of previously staged parcels."""
    new_zips = new_parcels.select("property_zip", "seq")
    return build_zip_catalog(
        new_zips.union(
            store.read(CATALOG_TABLE, like=new_zips).select(*new_zips.columns)
        )
    )


def _raise_on_archive_errors(audit_entries: DataFrame) -> None:
    first_error = (
        audit_entries.filter("fault IS NOT NULL OR malformed_lines > 0")
        .orderBy("archive_name")
        .first()
    )
    if first_error is not None:
        malformed_reason = f"has {first_error.malformed_lines} malformed lines of {first_error.table_name}"
        reason = (
            f"is unreadable ({first_error.fault})"
            if first_error.fault
            else malformed_reason
        )
        raise InvalidArchiveError(f"{first_error.archive_name} {reason}")
