"""Skew-tolerant row numbers, running totals and lag values for groups of any size.

A window function processes each group in a single task, so hot groups are range-partitioned into *chunks* along
their sort order. The window runs on each chunk independently, and the result is adjusted using a one-row summary
of the preceding chunks. Without hot groups, this reduces to a plain window function.

``order`` lists ascending sort keys that uniquely identify each row in a group. The input is read several times, so
materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.skew import HotKeys
from platbook.session import get_shuffle_partitions
from platbook.storage.scratch import materialize

type Order = Sequence[str | Column]

_UNSPLIT = -1


class ChunkedGroups:
    """Ordered groups, with hot groups split into chunks.

    ``rows`` holds the input rows, and ``partition`` lists the columns that identify a chunk or an unsplit group.
    ``window`` is the ordered window over each partition. ``cut`` holds only the rows of hot groups, or is None if
    there are no hot groups.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Order):
        self.keys = list(keys)
        # The suffix avoids a name collision when the keys already include a chunk id from an earlier split.
        self._label = f"_piece_{len(keys)}"
        self.rows, self.partition, self.cut = rows, self.keys, None
        if hot_keys := HotKeys.find(rows, keys):
            num_partitions = 4 * get_shuffle_partitions(rows.sparkSession)
            hot_rows = rows.filter(hot_keys.match()).repartitionByRange(
                num_partitions, *keys, *order
            )
            # Range boundaries are sampled, so materialize the chunk ids to keep them stable downstream.
            self.cut = materialize(
                hot_rows.withColumn(self._label, F.spark_partition_id())
            )
            self.rows = (
                rows.filter(~hot_keys.match())
                .withColumn(self._label, F.lit(_UNSPLIT))
                .union(self.cut)
            )
            self.partition = [*keys, self._label]
        self.window = Window.partitionBy(*self.partition).orderBy(*order)
        self.earlier = (
            Window.partitionBy(*keys)
            .orderBy(self._label)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def carry(
        self, rows: DataFrame, summary: Column, carry_cols: dict[str, Column]
    ) -> DataFrame:
        """Add ``carry_cols``, which are window expressions over the per-chunk aggregate ``summary``.

        The columns are null for unsplit groups. Chunks are contiguous, so their count is less than the number of
        hot keys plus range partitions, and their summaries are small enough to broadcast.
        """
        chunk_key = F.struct(*self.partition).alias("_id")
        summaries = (
            self._summaries(summary)
            .withColumns(carry_cols)
            .select(chunk_key, *carry_cols)
        )
        return (
            rows.select("*", chunk_key)
            .join(F.broadcast(summaries), "_id", "left")
            .drop("_id", self._label)
        )

    def copy_to_pieces(self, other_df: DataFrame, offset_col: str) -> DataFrame:
        """Replicate ``other_df`` rows to each chunk of their group, with the preceding row count as ``offset_col``.

        The result can be joined to ``rows`` on ``partition``, reusing the shuffle that the window already requires.
        """
        if self.cut is None:
            return other_df.withColumn(offset_col, F.lit(0))
        chunk_sizes = self._summaries(F.count("*"))
        offsets = chunk_sizes.select(
            *self.partition, F.sum("summary").over(self.earlier).alias(offset_col)
        )
        return other_df.join(F.broadcast(offsets), self.keys, "left").fillna(
            {self._label: _UNSPLIT, offset_col: 0}
        )

    def _summaries(self, summary: Column) -> DataFrame:
        return self.cut.groupBy(*self.partition).agg(summary.alias("summary"))


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, and optionally the group's row count as ``size``."""
    return with_running_total(
        ChunkedGroups(rows, keys, order), F.lit(1), output_col, total=size
    )


def with_running_total(
    chunks: ChunkedGroups, value: Column, output_col: str, total: str | None = None
) -> DataFrame:
    """Add the inclusive running sum of the non-null ``value``, and optionally the group's sum as ``total``."""
    sums = {
        output_col: F.sum(value).over(
            chunks.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    }
    if total:
        sums[total] = F.sum(value).over(
            chunks.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
    windowed = chunks.rows.withColumns(sums)
    if chunks.cut is None:
        return windowed

    corrections = {output_col: F.col(output_col) + F.zeroifnull("_before")} | (
        {total: F.coalesce("_all", total)} if total else {}
    )
    carry_cols = {
        "_before": F.sum("summary").over(chunks.earlier),
        "_all": F.sum("summary").over(Window.partitionBy(*chunks.keys)),
    }
    return (
        chunks.carry(windowed, F.sum(value), carry_cols)
        .withColumns(corrections)
        .drop(*carry_cols)
    )


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the previous row's ``value`` within each group as ``output_col``, or null for the group's first row."""
    chunks = ChunkedGroups(rows, keys, order)
    windowed = chunks.rows.withColumn(output_col, F.lag(value).over(chunks.window))
    if chunks.cut is None:
        return windowed

    windowed = windowed.withColumn("_opens", F.row_number().over(chunks.window) == 1)
    with_carry = chunks.carry(
        windowed,
        F.max_by(value, F.struct(*order)),
        {"_last": F.last("summary").over(chunks.earlier)},
    )
    return with_carry.withColumn(
        output_col, F.expr(f"if(_opens, _last, {output_col})")
    ).drop("_opens", "_last")
