"""Intermediate tables, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from platbook.storage.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"platbook-{uuid4().hex}"
_SCOPE: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when the enclosing scope or the application exits."""
    return ((_SCOPE.get() or _run_folder(spark)) / f"{prefix}-{uuid4().hex}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit. Results must be saved elsewhere before then."""
    with _run_folder(spark).temporary_subfolder() as folder:
        token = _SCOPE.set(folder)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so the result can be reused without recomputation.

    Like a checkpoint, a Parquet table truncates the lineage. It also allows column pruning and gives
    the planner accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def _run_folder(spark: SparkSession) -> Location:
    folder = Location(spark, checkpoint_root(spark)) / _RUN_FOLDER
    folder.create_until_exit()
    return folder
