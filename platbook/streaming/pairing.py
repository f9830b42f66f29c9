"""Streaming joins of properties to their documents and to the assessment roll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from platbook.operators.frames import union_all
from platbook.operators.skew import NO_HOT_KEYS, HotKeys, salted_join
from platbook.plans.panel import (
    PANEL_KEY,
    rename_assessor_coordinates,
    with_match_flags,
)
from platbook.records import PARCEL
from platbook.sources.worklist import ZipSelection
from platbook.storage.table_store import Replace, TableStore

_DOCUMENT_COLUMNS = [
    "seq AS document_seq",
    "trans_id",
    "recording_date",
    "sales_price_amount",
]
_PAIR_SCHEMA = """
    document_seq bigint, property_seq bigint, trans_id string, recording_date string, sales_price_amount string,
    import_parcel_id string, property_zip string"""
_LINK_SCHEMA = """
    property_seq bigint, assessment_seq bigint, property_zip string, trans_id string, import_parcel_id string,
    row_id string, lat_match bigint, long_match bigint"""
_STILL_WAITING = "waiting_at_close"

# The initial watermark is 1970-01-01. Shift event times forward 2,000 years so placeholder dates do not count as late.
_WATERMARK_TIME = f"timestamp_micros(unix_micros(timestamp(loaded_at)) + {2_000 * 365 * 86_400 * 10**6})"


def pair_documents(
    documents: DataFrame,
    properties: DataFrame,
    out_dir: str,
    max_days_apart: int = 7,
    watermark_delay: str = "1 day",
    hot_documents: HotKeys = NO_HOT_KEYS,
    hot_properties: HotKeys = NO_HOT_KEYS,
) -> DataStreamWriter:
    """Left join documents to properties loaded within ``max_days_apart`` days of them and append the results.

    Rows stay in state until the watermark rules out further matches. Unmatched documents are then emitted with
    null property columns. ``watermark_delay`` is how far out of ``loaded_at`` order the streams may be.

    Known hot ``trans_id`` values in either stream are salted. They determine how state is partitioned,
    so they must not change between restarts.
    """

    def with_watermark(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
        time_exprs = [
            f"loaded_at AS {prefix}_loaded",
            f"{_WATERMARK_TIME} AS {prefix}_time",
        ]
        return df.selectExpr(*columns, *time_exprs).withWatermark(
            f"{prefix}_time", watermark_delay
        )

    documents = with_watermark(documents, "document", *_DOCUMENT_COLUMNS)
    properties = with_watermark(
        properties,
        "property",
        "seq AS property_seq",
        "trans_id",
        PARCEL,
        "property_zip",
    )
    keys = ["trans_id"]
    if hot_documents:
        keys.append("document_salt")
        documents = hot_documents.deal(documents, keys[-1])
        properties = hot_documents.copy(properties, keys[-1])
    if hot_properties:
        keys.append("property_salt")
        documents = hot_properties.copy(documents, keys[-1])
        properties = hot_properties.deal(properties, keys[-1])

    # Watermarks need zoned timestamps, which shift with DST. Pad their range; apply the exact limit to the NTZ ones.
    max_gap = f"INTERVAL {max_days_apart} DAYS"
    padded_gap = f"INTERVAL {24 * max_days_apart + 3} HOURS"
    conditions = [
        *(f"{key} = own_{key}" for key in keys),
        f"property_time BETWEEN document_time - {padded_gap} AND document_time + {padded_gap}",
        f"abs(property_loaded - document_loaded) <= {max_gap}",
    ]
    properties = properties.withColumnsRenamed({key: f"own_{key}" for key in keys})
    pairs = documents.join(properties, F.expr(" AND ".join(conditions)), "left")
    if hot_properties:
        # A replicated document may match under another salt, so leave unmatched hot keys to close_pairs.
        pairs = pairs.filter(F.isnotnull("property_seq") | ~hot_properties.match())
    return _file_sink(pairs, _PAIR_SCHEMA, out_dir)


def close_pairs(all_documents: DataFrame, out_dir: str) -> None:
    """Write the remaining unmatched documents after both streams end, since the watermark will no longer advance."""
    spark = all_documents.sparkSession
    emitted = _sink_rows(spark, _PAIR_SCHEMA, out_dir).select("document_seq").distinct()
    unmatched = all_documents.selectExpr(*_DOCUMENT_COLUMNS).join(
        emitted, "document_seq", "left_anti"
    )
    TableStore(spark, out_dir).commit(Replace(_STILL_WAITING, unmatched))


def read_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the combined output of :func:`pair_documents` and :func:`close_pairs`."""
    store = TableStore(spark, out_dir)
    unmatched = [store.read(_STILL_WAITING)] if _STILL_WAITING in store else []
    return union_all([_sink_rows(spark, _PAIR_SCHEMA, out_dir), *unmatched])


def link_properties(
    properties: DataFrame,
    assessments: DataFrame,
    zips: ZipSelection,
    out_dir: str,
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataStreamWriter:
    """Left join properties in the selected ZIPs to their parcel's assessments and append them, partitioned by ZIP.

    A stream cannot be scanned for skewed parcels in advance, so derive ``hot_keys`` from historical properties.
    """
    assessment_roll = rename_assessor_coordinates(
        zips.restrict(assessments, "property_zip")
    )
    linked = salted_join(
        zips.restrict(properties, "property_zip").withColumnRenamed(
            "seq", "property_seq"
        ),
        assessment_roll.selectExpr(
            *PANEL_KEY, "seq AS assessment_seq", "row_id", "za_lat", "za_long"
        ),
        PANEL_KEY,
        "left",
        hot_keys,
    )
    rebalanced = hot_keys.rebalance(with_match_flags(linked), "property_zip")
    return _file_sink(rebalanced, _LINK_SCHEMA, out_dir).partitionBy("property_zip")


def read_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the output of :func:`link_properties`."""
    return _sink_rows(spark, _LINK_SCHEMA, out_dir)


def _file_sink(df: DataFrame, schema: str, out_dir: str) -> DataStreamWriter:
    """Return a Parquet file sink writer. Its metadata log ensures readers only see files from completed batches."""
    writer = df.select(*StructType.fromDDL(schema).names).writeStream.format("parquet")
    return writer.options(
        path=f"{out_dir}/rows", checkpointLocation=f"{out_dir}/checkpoint"
    )


def _sink_rows(spark: SparkSession, schema: str, out_dir: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .parquet(f"{out_dir}/rows")
        .select(*StructType.fromDDL(schema).names)
    )
