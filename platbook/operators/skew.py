"""Hot key detection and skew-resistant joins.

A single timeshare resort can account for a large share of all recorded properties, as can placeholder ids.
:func:`salted_join` detects such keys up front and salts them. :func:`splittable_join` skips detection and relies
on adaptive query execution (AQE) to split skewed partitions; use it for inputs that are expensive to scan twice.
:func:`salted_many_to_many_join` handles keys duplicated on both sides, where small inputs can produce a huge output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.operators.frames import union_all, filter_not_null
from platbook.session import get_shuffle_partitions

# A key is hot if its row count exceeds both MIN_HOT_ROWS and half of an average shuffle partition.
# MIN_HOT_PRODUCT replaces MIN_HOT_ROWS when measuring a key's join output. The session config overrides both rules
# with a fixed row threshold.
MIN_HOT_ROWS = 50_000
MIN_HOT_PRODUCT = 10_000
HOT_ROWS_CONFIG_KEY = "spark.platbook.hotKeyRows"

# A key outside the top MAX_HOT_KEYS holds less than 1 / MAX_HOT_KEYS of the rows and is not salted.
MAX_HOT_KEYS = 2048
MAX_SALTS = 512

# The sample fraction is chosen so that a key at the hot key threshold yields about this many sampled rows.
_SAMPLED_ROWS_AT_LIMIT = 100
_SAMPLED_PRODUCT_AT_LIMIT = 1_000
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` with too many rows for one task. They affect partitioning only, never the result."""

    keys: tuple[str, ...]
    fingerprints: tuple[int, ...] = ()
    salts: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by estimating row counts from a sample of the key columns."""
        threshold = int(
            df.sparkSession.conf.get(HOT_ROWS_CONFIG_KEY, None) or MIN_HOT_ROWS
        )
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
        sample = df.select(F.xxhash64(*keys).alias("fingerprint")).sample(
            fraction, seed=0
        )
        return cls._heaviest(sample, F.lit(1 / fraction), keys, threshold)

    @classmethod
    def by_product(
        cls,
        tables: Sequence[DataFrame],
        keys: Sequence[str],
        group_keys: Sequence[str] = (),
    ) -> "HotKeys":
        """Detect hot keys by estimating the join output per key from samples, without running the join.

        If ``group_keys``, a subset of ``keys``, is given, sum the estimates per group and detect hot groups instead.
        Sampling is unreliable for the many small products in such a sum, so all rows are counted in that case.
        """
        configured_threshold = tables[0].sparkSession.conf.get(
            HOT_ROWS_CONFIG_KEY, None
        )
        threshold = int(
            configured_threshold or (MIN_HOT_ROWS if group_keys else MIN_HOT_PRODUCT)
        )
        fraction = (
            1.0 if group_keys else min(1.0, _SAMPLED_PRODUCT_AT_LIMIT / threshold)
        )
        group_keys = group_keys or keys
        hash_exprs = (
            f"xxhash64({', '.join(group_keys)}) AS fingerprint",
            f"xxhash64({', '.join(keys)}) AS key",
        )
        samples = union_all(
            filter_not_null(df, *keys)
            .selectExpr(*hash_exprs, f"{side} AS side")
            .sample(fraction, seed=side)
            for side, df in enumerate(tables)
        )
        row_counts = (
            F.expr(f"greatest(count_if(side = {side}) / {fraction}D, 1)")
            for side in range(len(tables))
        )
        output_sizes = samples.groupBy("fingerprint", "key").agg(
            math.prod(row_counts).alias("product")
        )
        # Usually no key exceeds the threshold, and checking that takes one less shuffle than identifying hot keys.
        if group_keys == keys and not output_sizes.filter(
            f"product > {threshold}"
        ).take(1):
            return cls(tuple(keys))
        return cls._heaviest(output_sizes, F.col("product"), group_keys, threshold)

    @classmethod
    def _heaviest(
        cls, sample: DataFrame, weight: Column, keys: Sequence[str], threshold: int
    ) -> "HotKeys":
        spark = sample.sparkSession
        weights = (
            sample.rollup("fingerprint")
            .agg(F.sum(weight).alias("weight"))
            .filter(f"weight > {threshold}")
        )
        top_weights = dict(weights.orderBy(F.desc("weight")).take(MAX_HOT_KEYS + 1))
        configured_threshold = spark.conf.get(HOT_ROWS_CONFIG_KEY, None)
        num_partitions = get_shuffle_partitions(spark)
        half_partition_size = top_weights.pop(None, 0) / (2 * num_partitions)
        hot = (
            key_hash
            for key_hash, size in top_weights.items()
            if configured_threshold or size > half_partition_size
        )
        return cls(tuple(keys), tuple(hot), salts=min(MAX_SALTS, 4 * num_partitions))

    def __bool__(self) -> bool:
        return bool(self.fingerprints)

    def match(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return F.xxhash64(*self.keys).isin(*self.fingerprints)

    def deal(self, df: DataFrame, salt_col: str = _SALT_COLUMN) -> DataFrame:
        """Salt each hot key row by its row hash, which keeps the salts deterministic across task retries."""
        salt = F.pmod(F.hash("*"), F.lit(self.salts))
        return df.withColumn(salt_col, F.when(self.match(), salt).otherwise(0))

    def copy(self, df: DataFrame, salt_col: str = _SALT_COLUMN) -> DataFrame:
        """Replicate each hot key row for every salt that :meth:`deal` can assign on the other side of the join."""
        max_salt = F.when(self.match(), self.salts - 1).otherwise(0)
        return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))

    def rebalance(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Rebalance rows for a write partitioned by ``partition_col``, so that a small partition gets a single file.

        Hot keys are salted across many tasks, and AQE splits any partition that is still too large.
        """
        if not self:
            return df.hint("rebalance", partition_col)
        return (
            self.deal(df)
            .hint("rebalance", partition_col, _SALT_COLUMN)
            .drop(_SALT_COLUMN)
        )


NO_HOT_KEYS = HotKeys(keys=())


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames in a way that lets AQE split skewed partitions.

    Spark only splits joins that read both sides directly from a shuffle, so it cannot help when one side was
    just grouped by the join keys. Adding the key hash as a join key forces a separate shuffle of that side.
    Inner joins can be split on either side, other join types only on the left.
    """
    key_hash = F.xxhash64(*keys)
    return (
        left.withColumn(_SALT_COLUMN, key_hash)
        .join(right.withColumn(_SALT_COLUMN, key_hash), [_SALT_COLUMN, *keys], how)
        .drop(_SALT_COLUMN)
    )


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``many`` to ``few``, salting the hot keys in ``many`` and replicating the matching rows in ``few``.

    ``how`` must be an inner or left join type. ``many`` is scanned for hot keys unless ``hot`` is provided.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies that salting makes")
    hot = HotKeys.find(many, keys) if hot is None else hot
    if not hot:
        return splittable_join(many, few, keys, how)
    return (
        hot.deal(many)
        .join(hot.copy(few), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner or left join, salting high fan-out keys whose output skew AQE cannot detect.

    Hot keys are salted on both sides, and each row is replicated for the salts used on the other side. This splits
    the output into a grid without replicating any row more often than the join would anyway. Unless ``hot`` is
    provided, hot keys are detected with :meth:`HotKeys.by_product`.

    Neither side is broadcast. Spark estimates a projection's size as its share of the table's compressed files,
    so it would otherwise collect millions of rows on the driver.
    """
    hot = HotKeys.by_product([left, right], keys) if hot is None else hot
    if not hot:
        return left.join(right.hint("merge"), list(keys), how)
    salt_cols = ["_left_salt", "_right_salt"]
    left = hot.deal(left, salt_cols[0])
    right = hot.deal(right, salt_cols[1])

    def replicate(df: DataFrame, other: DataFrame, salt_col: str) -> DataFrame:
        # Safe to broadcast: at most MAX_HOT_KEYS * MAX_SALTS rows.
        used_salts = F.broadcast(
            other.filter(hot.match()).select(*keys, salt_col).distinct()
        )
        replicated = df.join(used_salts, list(keys), "left").fillna(0, [salt_col])
        # An explicit partition count stops AQE from coalescing these small inputs back into one task.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, *salt_cols
        )

    return (
        replicate(left, right, salt_cols[1])
        .join(replicate(right, left, salt_cols[0]), [*keys, *salt_cols], how)
        .drop(*salt_cols)
    )


def attach_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join parents to their children, allowing duplicate keys on both sides."""
    return salted_many_to_many_join(
        parents, filter_not_null(children, *keys), keys, "left", hot
    )
