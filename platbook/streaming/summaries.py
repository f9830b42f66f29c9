"""Streaming document aggregations that stay correct with duplicate, amended or arbitrarily late rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platbook.functions.values import nulls_last, valid_amount, valid_date
from platbook.operators.frames import union_all, filter_not_null
from platbook.operators.ordered import number_rows
from platbook.operators.skew import splittable_join
from platbook.operators.versions import (
    first_row_per_key,
    latest_row_per_key,
    filter_by_keys,
)
from platbook.plans.entities import DEED
from platbook.records import PARCEL
from platbook.storage.scratch import materialize
from platbook.storage.table_store import Append, Merge, Replace, TableStore
from platbook.streaming.buckets import BUCKET, bucket_by_key, lookup_by_key
from platbook.streaming.feeds import for_each_batch

MONTHLY_VOLUME = "monthly_volume"
PARCEL_HISTORY = "parcel_history"
EPISODES = "episodes"

_COUNTED_DOCUMENTS = "counted_documents"
_COVERAGE = "covered_parcels"
_SEEN_EVENTS = "seen_events"
_MONTH = ["fips", "month_start"]
_MEASURES = {
    "document_count": "bigint",
    "deed_count": "bigint",
    "deed_volume": "decimal(38,8)",
    "late_count": "bigint",
}


def monthly_volume(
    documents: DataFrame, store: TableStore, late_after_days: int = 30
) -> DataStreamWriter:
    """Maintain counts and deed volume per county and recording month, using each document's earliest arrival.

    Each document's contribution is stored so that it can be retracted if a later batch contains an earlier row
    for that document. Retractions are exact because volumes are decimals.
    """

    def update_totals(batch: DataFrame) -> None:
        deltas = _compute_volume_deltas(batch, late_after_days)
        counted = filter_by_keys(
            store.read(_COUNTED_DOCUMENTS, like=deltas), batch, "trans_id"
        )
        joined = deltas.join(
            counted.toDF("trans_id", "old_arrival", "old"), "trans_id", "left"
        )
        upserts = materialize(
            joined.filter("old_arrival IS NULL OR arrival < old_arrival")
        )
        additions = upserts.select("contribution.*")
        retractions = upserts.select("old.*").selectExpr(
            *_MONTH, *(f"-{name}" for name in _MEASURES)
        )
        totals = (
            filter_not_null(
                additions.union(retractions).union(
                    store.read(MONTHLY_VOLUME, like=additions)
                ),
                *_MONTH,
            )
            .groupBy(*_MONTH)
            .agg(
                *(
                    F.sum(name).cast(data_type).alias(name)
                    for name, data_type in _MEASURES.items()
                )
            )
        )
        store.commit(
            Merge(_COUNTED_DOCUMENTS, upserts.select(*deltas.columns), ["trans_id"]),
            Replace(MONTHLY_VOLUME, totals.filter("document_count > 0")),
        )

    return for_each_batch(documents, update_totals, store)


def parcel_history(
    documents: DataFrame, properties: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain the latest version of each parcel's documents, numbered by recording date.

    Each batch reads only the affected parcels' histories and rewrites each from its earliest changed date.
    ``properties`` is treated as static: the document-to-parcel mapping is stored on the first run.
    """
    coverage = _get_or_create_coverage(properties, store)
    key_columns = [PARCEL, "trans_id"]
    date_key = F.struct(*nulls_last("recording_date"))
    order_by = [*nulls_last("recording_date"), "trans_id"]

    def update_history(batch: DataFrame) -> None:
        columns = [
            "trans_id",
            "seq",
            "recording_date",
            "sales_price_amount",
            "data_class_stnd_code",
        ]
        parcels = lookup_by_key(coverage, batch, "trans_id")
        incoming = materialize(
            splittable_join(
                parcels,
                latest_row_per_key(batch, "trans_id").select(*columns),
                ["trans_id"],
            )
        )
        if PARCEL_HISTORY not in store:
            numbered = number_rows(incoming, [PARCEL], order_by, "document_num")
        else:
            stored = lookup_by_key(store.read(PARCEL_HISTORY), incoming, PARCEL)
            versions = union_all(
                [incoming, filter_by_keys(stored, incoming, *key_columns)]
            )
            stored = splittable_join(
                stored,
                versions.groupBy(PARCEL).agg(F.min(date_key).alias("since")),
                [PARCEL],
            )
            offsets = (
                stored.filter(date_key < F.col("since"))
                .groupBy(PARCEL)
                .agg(F.count("*").alias("before"))
            )
            affected = stored.filter(date_key >= F.col("since")).select(
                *incoming.columns
            )
            numbered = number_rows(
                materialize(latest_row_per_key(incoming.union(affected), *key_columns)),
                [PARCEL],
                order_by,
                "place",
            )
            numbered = splittable_join(numbered, offsets, [PARCEL], "left")
            numbered = numbered.selectExpr(
                *incoming.columns, "place + zeroifnull(before) AS document_num"
            )
        store.commit(
            Merge(
                PARCEL_HISTORY, bucket_by_key(numbered, PARCEL), [BUCKET, *key_columns]
            )
        )

    return for_each_batch(documents, update_history, store)


def recording_episodes(
    documents: DataFrame,
    properties: DataFrame,
    store: TableStore,
    max_gap_days: int = 30,
) -> DataStreamWriter:
    """Sessionize each parcel's documents into episodes with gaps of at most ``max_gap_days``.

    A session window would need a watermark, which would drop late documents. Instead, each new date becomes a
    one-day interval that is merged with the parcel's stored episodes and may bridge two of them.
    """
    coverage = _get_or_create_coverage(properties, store)

    def update_episodes(batch: DataFrame) -> None:
        events = filter_not_null(
            batch.select("trans_id", valid_date("recording_date").alias("day")), "day"
        ).distinct()
        if _SEEN_EVENTS in store:
            events = events.join(
                lookup_by_key(store.read(_SEEN_EVENTS), batch, "trans_id"),
                events.columns,
                "left_anti",
            )
        events = materialize(events)
        intervals = (
            splittable_join(
                lookup_by_key(coverage, events, "trans_id"), events, ["trans_id"]
            )
            .groupBy(
                PARCEL,
                F.col("day").alias("first_date"),
                F.col("day").alias("last_date"),
            )
            .agg(F.count("*").alias("event_count"))
        )
        if EPISODES in store:
            intervals = materialize(intervals)
            intervals = intervals.unionByName(
                lookup_by_key(store.read(EPISODES), intervals, PARCEL)
            )
        episodes = bucket_by_key(_merge_intervals(intervals, max_gap_days), PARCEL)
        store.commit(
            Append(_SEEN_EVENTS, bucket_by_key(events, "trans_id")),
            Merge(EPISODES, episodes, [BUCKET, PARCEL]),
        )

    return for_each_batch(documents, update_episodes, store)


def _compute_volume_deltas(batch: DataFrame, late_after_days: int) -> DataFrame:
    """Compute each document's contribution to the monthly totals from its earliest row in the batch."""
    recorded_on = valid_date("recording_date")
    price = valid_amount("sales_price_amount")
    is_deed = F.col("data_class_stnd_code").eqNullSafe(DEED)
    contribution = F.struct(
        "fips",
        F.trunc(recorded_on, "month").alias("month_start"),
        F.lit(1).alias("document_count"),
        is_deed.cast("int").alias("deed_count"),
        F.when(is_deed & (price > 0), price).otherwise(0).alias("deed_volume"),
        (F.datediff("loaded_at", recorded_on) > late_after_days)
        .cast("int")
        .alias("late_count"),
    )
    return first_row_per_key(batch, ["trans_id"], "loaded_at", "seq").select(
        "trans_id",
        F.struct("loaded_at", "seq").alias("arrival"),
        contribution.alias("contribution"),
    )


def _get_or_create_coverage(properties: DataFrame, store: TableStore) -> DataFrame:
    """Return the lookup table of distinct document-parcel pairs, storing it once for all batches."""
    if _COVERAGE not in store:
        coverage = (
            filter_not_null(properties, "trans_id", PARCEL)
            .select("trans_id", PARCEL)
            .distinct()
        )
        store.commit(Replace(_COVERAGE, bucket_by_key(coverage, "trans_id")))
    return store.read(_COVERAGE)


def _merge_intervals(intervals: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each parcel's intervals that overlap or are at most ``max_gap_days`` apart.

    A parcel has at most two intervals per day, which bounds the window partition size.
    """
    by_start = Window.partitionBy(PARCEL).orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.datediff("first_date", max_previous_end) > max_gap_days
        )
        .withColumn("episode", F.count_if("opens").over(by_start))
        .groupBy(PARCEL, "episode")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("episode")
    )
