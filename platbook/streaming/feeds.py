"""File-based streaming sources and helpers for running streaming queries."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platbook.operators.frames import union_all
from platbook.session import run_concurrently, with_max_shuffle_partitions
from platbook.sources.archives import ARCHIVE_PATTERN, read_archives
from platbook.sources.data_folder import DataFolder
from platbook.sources.tables import TABLE_SCHEMAS
from platbook.storage.scratch import scratch_folder, scratch_scope
from platbook.storage.table_store import TableStore

# Approximate input bytes per micro-batch when processing a backlog.
BATCH_BYTES = 64 * 1024**3

# Approximate rows per batch (delivery) when replaying historical data.
ROWS_PER_DELIVERY = 50_000_000

_ROWS_PER_STATE_PARTITION = 100_000


def table_stream(data: DataFolder, name: str) -> DataFrame:
    """Read a data folder table as a stream of its existing and newly arriving files."""
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    pattern = f"{data.data_dir}/{{{name}.parquet}}"
    return (
        data.spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(pattern)
    )


def archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the names and URIs of zip archives arriving in ``folder``. Files must be moved there atomically."""
    files = spark.readStream.load(
        folder,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        pathGlobFilter=ARCHIVE_PATTERN,
        maxBytesPerTrigger=BATCH_BYTES,
    )
    return _as_archives(files)


def find_empty_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Find zero-byte zip files in ``folder``. They trigger an :func:`archive_stream` batch but produce no rows."""
    files = spark.read.load(folder, format="binaryFile", pathGlobFilter=ARCHIVE_PATTERN)
    return read_archives(spark, folder).join(
        _as_archives(files), "archive_name", "left_anti"
    )


def _as_archives(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS archive_name",
        "_metadata.file_path AS archive_uri",
    )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame], None], store: TableStore
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each micro-batch and checkpoints under the store's root."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(store.spark):
            handler(batch)

    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", (store.root / "checkpoint").path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_in_order(
    tables: Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    deliveries: int | None = None,
) -> None:
    """Backfill a streaming ``job`` by replaying stored tables in ``loaded_at`` order.

    All tables are split at the same timestamps into ``deliveries`` batches: at least two, and by default about
    ``ROWS_PER_DELIVERY`` rows each. Each batch finishes before the next starts, so no row falls behind the watermark
    and the job's state is limited to one batch plus whatever it retains from earlier ones.
    """
    spark = tables[0].sparkSession
    load_times = union_all(df.select("loaded_at") for df in tables)
    row_count = load_times.count()
    deliveries = max(2, deliveries or math.ceil(row_count / ROWS_PER_DELIVERY))
    quantiles = F.percentile_approx(
        "loaded_at",
        [step / deliveries for step in range(1, deliveries)],
        100 * deliveries,
    )
    boundaries = F.lit(
        load_times.agg(quantiles.cast("array<string>")).first()[0] or []
    ).cast("array<timestamp_ntz>")
    delivery_index = F.size(
        F.filter(boundaries, lambda boundary: boundary <= F.col("loaded_at"))
    )

    def stage_table(df: DataFrame) -> str:
        path = scratch_folder(spark, "inbox")
        df.withColumn("delivery", delivery_index).hint(
            "rebalance", "delivery"
        ).write.parquet(path, partitionBy="delivery")
        if not row_count:
            # Write an empty file so that a batch still runs and the job creates its tables.
            df.write.parquet(f"{path}/delivery=0")
        return path

    staged_paths = run_concurrently(spark, stage_table, tables)
    # AQE does not coalesce partitions in stateful streams, and even an empty state partition writes several files.
    state_partitions = max(
        spark.sparkContext.defaultParallelism,
        row_count // deliveries // _ROWS_PER_STATE_PARTITION,
    )
    session = with_max_shuffle_partitions(spark, state_partitions)
    for index in range(deliveries):
        readers = (session.readStream.schema(df.schema) for df in tables)
        run_available_now(
            job(
                *(
                    reader.parquet(f"{path}/{{delivery={index}}}")
                    for reader, path in zip(readers, staged_paths)
                )
            )
        )
