"""Hash-bucketed tables that let a small batch look up its keys without a full scan.

Rows are assigned a ``bucket`` from the hash of their key and stored in bucket order. Lookups filter on the batch's
buckets, so Parquet statistics can be used to skip unrelated files and pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.operators.versions import filter_by_keys

BUCKET = "bucket"
NUM_BUCKETS = 4_096

_BUCKETS_PER_FILE_GROUP = 32


def bucket_by_key(df: DataFrame, key: str) -> DataFrame:
    """Add a ``bucket`` column and cluster the rows so that adjacent buckets are written to the same files."""
    bucketed = df.withColumn(BUCKET, _hash_bucket(key)).selectExpr(
        "*", f"{BUCKET} DIV {_BUCKETS_PER_FILE_GROUP} AS shelf"
    )
    return (
        bucketed.hint("rebalance", "shelf").drop("shelf").sortWithinPartitions(BUCKET)
    )


def lookup_by_key(bucketed: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows of a :func:`bucket_by_key` table whose ``key`` is in ``wanted``, dropping the bucket column."""
    buckets = [
        str(bucket)
        for (bucket,) in wanted.select(_hash_bucket(key)).distinct().collect()
    ]
    # Bucket pruning does not help when a batch touches most buckets, as every page would match.
    if len(buckets) < NUM_BUCKETS / 2:
        bucketed = bucketed.filter(
            f"{BUCKET} IN ({', '.join(buckets)})" if buckets else "false"
        )
    return filter_by_keys(bucketed.drop(BUCKET), wanted, key)


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(NUM_BUCKETS))
