"""Shared helpers for multi-pass operators: checkpointed steps and document join keys."""

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.storage.scratch import scratch_folder, scratch_scope

KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function whose first argument is a DataFrame to write its result to the shared checkpoint folder.

    The result survives executor loss, and intermediate scratch tables and shuffle files are cleaned up, so a job's
    peak disk usage is that of its largest step rather than the sum of all steps.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = scratch_folder(spark, "table")
        with scratch_scope(spark):
            step(df, *args, **kwargs).write.parquet(path)
        # Spark only deletes shuffle files once their plan is garbage collected, by default every 30 minutes. It also
        # retains the last job's plan, so the small schema inference job must run before GC is triggered.
        checkpoint_df = spark.read.parquet(path)
        spark.sparkContext._jvm.System.gc()
        return checkpoint_df

    return wrapper


def text_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate IDs. Keys sort by ``doc_id``, nulls first."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the ``key`` and ``text`` of each document."""
    return docs.select(text_key().alias("key"), "text")


def join_results(
    docs: DataFrame, results: DataFrame, value_col: str
) -> tuple[DataFrame, Column]:
    """Left join ``value_col`` from ``results``, which has one row per ``key``, onto the documents.

    Returns the joined DataFrame and the value column, aliased to avoid name collisions. Uses a shuffle hash join
    with the much smaller results as the build side, so the texts are never sorted.
    """
    key_alias, value_alias = (f"{name}_{uuid4().hex}" for name in ("key", value_col))
    results = results.select(
        F.col("key").alias(key_alias), F.col(value_col).alias(value_alias)
    ).hint("shuffle_hash")
    return docs.join(results, text_key() == F.col(key_alias), "left").drop(
        key_alias
    ), F.col(value_alias)
