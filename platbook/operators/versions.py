"""Key-based deduplication, filtering and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.frames import filter_not_null
from platbook.operators.skew import splittable_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle (``WindowGroupLimit`` in the
    plan), so a hot key sends at most ``n`` rows per partition to its final task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}").withColumn(
        rank_col, F.expr(f"bigint({rank_col})")
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Rows with a null in any key column are dropped."""
    return top_n_per_group(filter_not_null(df, *keys), keys, order_by, 1, "_rank").drop(
        "_rank"
    )


def latest_row_per_key(df: DataFrame, *keys: str, by: str = "seq") -> DataFrame:
    """Deduplicate to the most recently delivered row per key. Rows with a null in any key column are dropped."""
    return first_row_per_key(df, keys, F.desc(by))


def filter_by_keys(df: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``wanted``. If there are few such keys, ``df`` is not shuffled."""
    return splittable_join(
        df, wanted.select(*keys).distinct(), keys, "left_semi"
    ).select(*df.columns)


def upsert_groups(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    keys_to_replace: DataFrame | None = None,
) -> DataFrame:
    """Drop existing rows whose keys occur in ``keys_to_replace`` (default: ``updates``) and append the updates."""
    stale_keys = (
        (updates if keys_to_replace is None else keys_to_replace)
        .select(*keys)
        .distinct()
    )
    return updates.unionByName(splittable_join(existing, stale_keys, keys, "left_anti"))
