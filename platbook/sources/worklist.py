"""Select the ZIP codes that a job processes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.text import ZIP_LENGTH, padded_zip, sql_string
from platbook.operators.frames import create_literal_df
from platbook.operators.skew import splittable_join
from platbook.sources.tables import read_control_table

ZIP = "zip"
ALL_LISTED = "all"

# Lists up to this size use an IN filter for predicate pushdown and partition pruning. Longer lists use a semi join.
MAX_FILTER_ZIPS = 5_000


def get_listed_zips(worklist: DataFrame) -> DataFrame:
    """Return a work list's ``zipcode`` column as zero-padded ``zip``, dropping nulls but keeping duplicates."""
    return worklist.select(padded_zip("zipcode").alias(ZIP)).dropna()


class ZipSelection:
    """A set of ZIP codes, always available as a DataFrame (``frame``) and, if small enough, as a tuple (``values``)."""

    def __init__(
        self,
        spark: SparkSession,
        values: tuple[str, ...] | None,
        frame: DataFrame | None = None,
    ):
        self.spark = spark
        self.values = values
        self._frame = frame

    @classmethod
    def of(cls, spark: SparkSession, *zips: str) -> "ZipSelection":
        """Create a selection from the given ZIP codes."""
        return cls(spark, tuple(sorted({code.rjust(ZIP_LENGTH, "0") for code in zips})))

    @classmethod
    def of_frame(cls, zips: DataFrame) -> "ZipSelection":
        """Create a selection from the distinct, zero-padded values of the ``zip`` column."""
        padded = zips.select(padded_zip(ZIP).alias(ZIP)).dropna()
        # Most lists fit within the limit before deduplication, so try that first to avoid a shuffle.
        for candidate in (padded, padded.distinct()):
            if len(head := candidate.take(MAX_FILTER_ZIPS + 1)) <= MAX_FILTER_ZIPS:
                return cls.of(zips.sparkSession, *(row[ZIP] for row in head))
        return cls(zips.sparkSession, None, padded.distinct())

    @classmethod
    def of_worklist(cls, worklist: DataFrame) -> "ZipSelection":
        """Create a selection from a work list."""
        return cls.of_frame(get_listed_zips(worklist))

    @classmethod
    def choose(
        cls, spark: SparkSession, zipcode: str, worklist_path: str | None
    ) -> "ZipSelection":
        """Select a single ZIP code, or the entire CSV or Parquet work list if ``zipcode`` is ``all``."""
        if zipcode != ALL_LISTED:
            return cls.of(spark, zipcode)
        if worklist_path is None:
            raise ValueError(f"'{ALL_LISTED}' needs a work list")
        return cls.of_worklist(read_control_table(spark, worklist_path))

    @property
    def frame(self) -> DataFrame:
        """A DataFrame with one row per ZIP code in the ``zip`` column."""
        if self._frame is None:
            self._frame = create_literal_df(
                self.spark, [(code,) for code in self.values], f"{ZIP} string"
            )
        return self._frame

    def __bool__(self) -> bool:
        return self.values != ()

    def restrict(self, rows: DataFrame, column: str = ZIP) -> DataFrame:
        """Filter to rows whose ``column`` exactly matches a selected ZIP code."""
        if self.values is None:
            selected_zips = self.frame.select(F.col(ZIP).alias(column))
            return splittable_join(rows, selected_zips, [column], "left_semi").select(
                *rows.columns
            )
        return rows.filter(
            f"{column} IN ({', '.join(map(sql_string, self.values))})"
            if self.values
            else "false"
        )
