"""Exactly-once streaming ingestion of archives and update lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platbook.jobs.ingest import stage_archives
from platbook.operators.versions import latest_row_per_key, filter_by_keys
from platbook.plans.columns import PROJECTED_COLUMNS
from platbook.sources.deliveries import delivered_copies, distinct_lines
from platbook.sources.layout import Layout
from platbook.storage.scratch import materialize
from platbook.storage.table_store import Append, Merge, Replace, TableStore
from platbook.streaming.feeds import archive_stream, find_empty_archives, for_each_batch
from platbook.updates.quarantine import set_aside

SEEN_LINES = "seen_lines"
ASSESSMENTS = "current_assessments"


def ingest_archives(
    archives: DataFrame, layout: Layout, store: TableStore
) -> DataStreamWriter:
    """Run the ingest stage on each micro-batch of archives. The ingestion ledger prevents duplicate loads."""
    return for_each_batch(
        archives, lambda batch: stage_archives(batch, layout.members(), store), store
    )


def ingest_folder(folder: str, layout: Layout, store: TableStore) -> DataStreamWriter:
    """Ingest zip files moved into ``folder``, as in :func:`ingest_archives`. Empty files are recorded as unreadable."""

    def stage_batch(batch: DataFrame) -> None:
        stage_archives(
            batch.union(find_empty_archives(store.spark, folder)).distinct(),
            layout.members(),
            store,
        )

    return for_each_batch(archive_stream(store.spark, folder), stage_batch, store)


def ingest_lines(
    lines: DataFrame, layout: Layout, store: TableStore
) -> DataStreamWriter:
    """Append well-formed lines to the seven record tables and quarantine the rest.

    Duplicates can arrive at any time, so line IDs are tracked in a table rather than in streaming state. IDs
    increase monotonically, so deduplication can skip files whose IDs are all below the batch's minimum.
    """
    members = layout.members()

    def stage_batch(batch: DataFrame) -> None:
        new_lines = distinct_lines(batch)
        if SEEN_LINES in store:
            min_id = batch.select(F.min("line_id")).first()[0]
            new_lines = new_lines.join(
                store.read(SEEN_LINES).filter(F.col("line_id") >= F.lit(min_id)),
                "line_id",
                "left_anti",
            )
        new_lines = materialize(new_lines)
        store.commit(
            *(
                Append(member.table_name, delivered_copies(new_lines, member))
                for member in members
            ),
            set_aside(new_lines, layout, store),
            Append(SEEN_LINES, new_lines.select("line_id")),
        )

    return for_each_batch(lines, stage_batch, store)


def upsert_assessments(
    lines: DataFrame, snapshot: DataFrame, layout: Layout, store: TableStore
) -> DataStreamWriter:
    """Upsert by ``row_id``, starting from ``snapshot``. Keep the highest ``line_id`` regardless of arrival order."""
    columns = PROJECTED_COLUMNS["asmt_main"]
    member = layout.member("asmt_main")
    if ASSESSMENTS not in store:
        initial_rows = latest_row_per_key(snapshot, "row_id").selectExpr(
            *columns, "bigint(NULL) AS last_line_id"
        )
        store.commit(Replace(ASSESSMENTS, initial_rows))

    def upsert_batch(batch: DataFrame) -> None:
        incoming = latest_row_per_key(
            delivered_copies(batch, member), "row_id", by="line_id"
        )
        existing = filter_by_keys(
            store.read(ASSESSMENTS).select("row_id", "last_line_id"), incoming, "row_id"
        )
        updates = (
            incoming.join(existing, "row_id", "left")
            .filter("last_line_id IS NULL OR line_id > last_line_id")
            .selectExpr(*columns, "line_id AS last_line_id")
        )
        store.commit(
            Merge(ASSESSMENTS, updates, ["row_id"]), set_aside(batch, layout, store)
        )

    return for_each_batch(lines, upsert_batch, store)
