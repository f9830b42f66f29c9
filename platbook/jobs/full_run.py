"""End-to-end run of all three stages, from raw archives to exported CSV files."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from platbook.jobs.export import export_slices
from platbook.jobs.ingest import ingest, read_staged_records
from platbook.jobs.slicing import store_slices
from platbook.jobs.workspace import Workspace
from platbook.sources.layout import Layout
from platbook.sources.worklist import ZIP, ZipSelection
from platbook.storage.folders import Location
from platbook.storage.slice_store import SliceStore
from platbook.storage.table_store import DEFAULT_ROWS_PER_FILE


def run_all_stages(
    spark: SparkSession,
    layout: Layout,
    archive_dir: str,
    out_dir: str,
    zips: ZipSelection,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    strict: bool = False,
) -> None:
    """Ingest, slice and export into ``out_dir``.

    A rerun skips completed work. New archives invalidate all slices, and new slices or a different ZIP selection
    invalidate the export.
    """
    workspace = Workspace(out_dir)
    progress_dir = Location(spark, workspace.progress)
    staging_store = ingest(spark, layout, archive_dir, out_dir, rows_per_file, strict)

    slice_store = SliceStore(spark, workspace.slices, source=staging_store)
    if (
        slice_store.last_run_no
        and not (stale_slices := slice_store.stale(zips)).isEmpty()
    ):
        slice_store.withdraw(stale_slices, slice_store.last_run_no + 1)
    store_slices(read_staged_records(staging_store), zips, slice_store)

    export_marker = (
        progress_dir
        / f"exported-slice-run-{slice_store.last_run_no}-zips-{_fingerprint_zips(zips)}.json"
    )
    if not export_marker.exists():
        export_slices(spark, workspace.slices, workspace.csv, zips)
        export_marker.create_json({})


def _fingerprint_zips(zips: ZipSelection) -> str:
    return zips.frame.select(F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(ZIP))))).first()[0]
