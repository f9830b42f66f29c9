"""Change detection for assessments, between the stored and delivered rolls and from year to year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.versions import latest_row_per_key
from platbook.records import PARCEL

TRACKED_COLUMNS = ["property_zip", "lot_size_acres", "no_of_buildings"]


def find_changed_fields(staged: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Compare each record's latest staged and delivered versions and return one row per changed field."""
    fields = staged.drop("seq", key).columns
    old = latest_row_per_key(staged, key).select(
        key, F.array(*fields).alias("old_value")
    )
    new = latest_row_per_key(delivered, key, by="line_id").select(
        key, F.array(*fields).alias("new_value")
    )
    return (
        old.join(new, key)
        .withColumn("field_name", F.lit(fields))
        .select(key, F.inline(F.arrays_zip("field_name", "old_value", "new_value")))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def build_parcel_versions(assessments: DataFrame) -> DataFrame:
    """Collapse yearly ``assessments`` into SCD Type 2 versions, starting a new one when a tracked column changes.

    A missing year does not end a version. A parcel has one row per valid year, which bounds the window partition size.
    """
    by_year = Window.partitionBy(PARCEL).orderBy("assessment_year")
    tracked = F.struct(*TRACKED_COLUMNS)
    version_starts = assessments.withColumns(
        {
            "changed": ~tracked.eqNullSafe(F.lag(tracked).over(by_year)),
            "years_before": F.row_number().over(by_year) - 1,
            "all_years": F.count("*").over(Window.partitionBy(PARCEL)),
        }
    ).filter("changed")
    return version_starts.select(
        PARCEL,
        F.row_number().over(by_year).cast("bigint").alias("version_no"),
        F.col("assessment_year").alias("from_year"),
        (F.lead("assessment_year").over(by_year) - 1).alias("to_year"),
        (
            F.coalesce(F.lead("years_before").over(by_year), "all_years")
            - F.col("years_before")
        ).alias("years_seen"),
        *TRACKED_COLUMNS,
    )
