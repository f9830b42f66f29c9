"""Incremental sales panel refresh that rebuilds only the parcels affected by new or amended documents."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.frames import union_all
from platbook.operators.skew import splittable_join
from platbook.operators.versions import upsert_groups, filter_by_keys
from platbook.plans.columns import PROJECTED_COLUMNS
from platbook.plans.panel import PANEL_KEY, build_panel
from platbook.records import Records
from platbook.session import run_concurrently
from platbook.sources.deliveries import ISSUE, delivered_copies, distinct_lines
from platbook.sources.layout import Layout
from platbook.sources.worklist import ZipSelection
from platbook.storage.scratch import materialize
from platbook.storage.table_store import Merge, Replace, TableStore
from platbook.updates.merges import last_batches

PANEL = "sales_panel"

# Tables stored alongside the panel, holding the delivered rows that currently override staged rows.
_AMENDMENTS = {
    "trans_main": "amended_documents",
    "trans_property": "amended_properties",
}


def store_panel(records: Records, zips: ZipSelection, store: TableStore) -> None:
    """Build the panel from the staged tables and store it, unless it already exists."""
    if PANEL not in store:
        store.commit(
            Replace(
                PANEL, build_panel(records, zips).withColumn("refreshed", F.lit(False))
            )
        )


def refresh_panel(
    records: Records,
    zips: ZipSelection,
    lines: DataFrame,
    layout: Layout,
    store: TableStore,
) -> None:
    """Apply delivered documents and properties so that the stored panel matches a full rebuild.

    In each of the two tables, a document's lines from its latest batch replace all its rows. A parcel is rebuilt
    and marked as ``refreshed`` if the current or previous version of a delivered document references it.
    """
    delivered = {
        table: _parse_delivered_records(lines, layout, table) for table in _AMENDMENTS
    }
    stored_amendments = {
        table: store.read(name, like=delivered[table])
        for table, name in _AMENDMENTS.items()
    }
    candidates = [
        delivered[table].union(stored_amendments[table]) for table in _AMENDMENTS
    ]
    amendments = dict(
        zip(
            _AMENDMENTS, run_concurrently(store.spark, _filter_latest_batch, candidates)
        )
    )

    document_parcels = union_all(
        tables["trans_property"].select("trans_id", *PANEL_KEY)
        for tables in (records, stored_amendments, amendments)
    )
    affected_parcels = filter_by_keys(
        document_parcels, union_all(delivered.values()), "trans_id"
    )
    affected_parcels = materialize(affected_parcels.select(*PANEL_KEY).distinct())

    amended = {
        table: _apply_amendments(records[table], rows, table)
        for table, rows in amendments.items()
    }
    amended["trans_property"] = filter_by_keys(
        amended["trans_property"], affected_parcels, *PANEL_KEY
    )
    amended["asmt_main"] = filter_by_keys(
        records["asmt_main"], affected_parcels, *PANEL_KEY
    )
    rebuilt = build_panel(ChainMap(amended, records), zips).withColumn(
        "refreshed", F.lit(True)
    )
    store.commit(
        Merge(PANEL, rebuilt, PANEL_KEY, replaced=affected_parcels),
        *(Replace(_AMENDMENTS[table], rows) for table, rows in amendments.items()),
    )


def _parse_delivered_records(lines: DataFrame, layout: Layout, table: str) -> DataFrame:
    return delivered_copies(lines, layout.member(table)).select(
        *ISSUE, *PROJECTED_COLUMNS[table]
    )


def _filter_latest_batch(rows: DataFrame) -> DataFrame:
    latest = splittable_join(
        distinct_lines(rows), last_batches(rows, "trans_id"), ["trans_id", "batch_no"]
    )
    return materialize(latest.select(*rows.columns))


def _apply_amendments(
    staged: DataFrame, amendments: DataFrame, table: str
) -> DataFrame:
    """Upsert the amendments into the staged table. Their ``seq`` sorts after all staged rows."""
    columns = PROJECTED_COLUMNS[table]
    seq_type = staged.schema["seq"].dataType
    null_line_id = F.lit(None).cast("bigint").alias("line_id")
    null_seq = F.lit(None).cast(seq_type).alias("seq")
    return upsert_groups(
        staged.select(F.struct(null_line_id, "seq").alias("seq"), *columns),
        amendments.select(F.struct("line_id", null_seq).alias("seq"), *columns),
        ["trans_id"],
    )
