"""Queries that run a streaming job over all available input in a data folder and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.jobs.ingest import archive_ledger
from platbook.operators.frames import union_all
from platbook.operators.skew import HotKeys
from platbook.plans.panel import PANEL_KEY
from platbook.records import PARCEL
from platbook.sources.data_folder import DataFolder
from platbook.sources.lines import record_text
from platbook.storage.scratch import scratch_folder
from platbook.storage.table_store import TableStore
from platbook.streaming import pairing, staging, summaries
from platbook.streaming.buckets import BUCKET
from platbook.streaming.feeds import run_available_now, replay_in_order, table_stream


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each incoming archive exactly once and return the ingestion ledger."""
    data = DataFolder(spark, data_dir)
    store = TableStore.in_scratch(spark)
    run_available_now(
        staging.ingest_archives(
            table_stream(data, "bulk_archives"), data.layout(), store
        )
    )
    return archive_ledger(store).drop("fault")


def stream_upsert_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each parcel's current assessment from the stream of update lines."""
    data = DataFolder(spark, data_dir)
    store = TableStore.in_scratch(spark)
    run_available_now(
        staging.upsert_assessments(
            table_stream(data, "update_lines"), data["asmt_main"], data.layout(), store
        )
    )
    return store.read(staging.ASSESSMENTS)


def stream_transaction_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the document and property streams, keeping documents with no matching property in the join window."""
    data = DataFolder(spark, data_dir)
    out_dir = scratch_folder(spark, "pairs")
    documents = data["trans_main"]
    properties = data["trans_property"]
    job = partial(
        pairing.pair_documents,
        out_dir=out_dir,
        hot_documents=HotKeys.find(documents, ["trans_id"]),
        hot_properties=HotKeys.find(properties, ["trans_id"]),
    )
    replay_in_order([documents, properties], job)
    pairing.close_pairs(documents, out_dir)
    return pairing.read_pairs(spark, out_dir)


def stream_link_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming properties in the listed ZIPs to assessments, flag coordinate matches and partition by ZIP."""
    data = DataFolder(spark, data_dir)
    out_dir = scratch_folder(spark, "links")
    hot_keys = HotKeys.find(data["trans_property"], PANEL_KEY)
    run_available_now(
        pairing.link_properties(
            table_stream(data, "trans_property"),
            data["asmt_main"],
            data.zips(),
            out_dir,
            hot_keys,
        )
    )
    return pairing.read_links(spark, out_dir)


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly document counts and deed volume per county, handling duplicate and late documents."""
    store = TableStore.in_scratch(spark)
    replay_in_order(
        [DataFolder(spark, data_dir)["trans_main"]],
        lambda df: summaries.monthly_volume(df, store),
    )
    return store.read(summaries.MONTHLY_VOLUME).withColumn(
        "deed_volume", F.col("deed_volume").cast("double")
    )


def stream_parcel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each parcel's numbered document history, renumbering when a late or amended document arrives."""
    data = DataFolder(spark, data_dir)
    store = TableStore.in_scratch(spark)
    run_available_now(
        summaries.parcel_history(
            table_stream(data, "trans_main"), data["trans_property"], store
        )
    )
    return store.read(summaries.PARCEL_HISTORY).selectExpr(
        PARCEL, f"* EXCEPT ({PARCEL}, seq, {BUCKET})"
    )


def stream_recording_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each parcel's incoming documents into episodes, such as a deed and its mortgages."""
    data = DataFolder(spark, data_dir)
    store = TableStore.in_scratch(spark)
    run_available_now(
        summaries.recording_episodes(
            table_stream(data, "trans_main"), data["trans_property"], store
        )
    )
    return store.read(summaries.EPISODES).drop(BUCKET)
