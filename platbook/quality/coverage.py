"""Geographic and temporal data coverage reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.values import year_of
from platbook.operators.frames import union_with_source_label, filter_not_null
from platbook.plans.entities import DEED
from platbook.records import PARCEL, Records
from platbook.sources.worklist import ZIP, get_listed_zips

# A sketch has 2^14 registers: at most 8 KB, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def worklist_coverage(worklist_df: DataFrame, records: Records) -> DataFrame:
    """Count worklist entries, assessment rows and property rows for every ZIP in the worklist or the data."""
    zips_by_source = {
        "times_listed": get_listed_zips(worklist_df),
        "assessment_rows": records["asmt_main"].selectExpr(f"property_zip AS {ZIP}"),
        "property_rows": records["trans_property"].selectExpr(f"property_zip AS {ZIP}"),
    }
    count_exprs = [
        F.count_if(F.col("source") == source).alias(source) for source in zips_by_source
    ]
    return (
        filter_not_null(union_with_source_label(zips_by_source, "source"), ZIP)
        .groupBy(ZIP)
        .agg(*count_exprs)
    )


def county_month_coverage(documents_df: DataFrame) -> DataFrame:
    """Count documents for every month from a county's first recording to its last, with the length of each gap."""
    count_conditions = {
        "document_count": "true",
        "deed_count": f"data_class_stnd_code = '{DEED}'",
        "priced_deeds": f"data_class_stnd_code = '{DEED}' AND price > 0",
    }
    monthly_counts_df = (
        filter_not_null(documents_df, "fips", "recorded_on")
        .groupBy("fips", F.trunc("recorded_on", "month").alias("month"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    # Fill gaps by exploding each month with data into itself and the missing months that follow it.
    next_active_month = F.lead("month").over(
        Window.partitionBy("fips").orderBy("month")
    )
    return (
        monthly_counts_df.withColumn(
            "gap",
            F.zeroifnull(F.months_between(next_active_month, "month").cast("int") - 1),
        )
        .selectExpr("*", "explode(sequence(0, gap)) AS later")
        .selectExpr(
            "fips",
            "add_months(month, later) AS month_start",
            *(f"if(later = 0, {name}, 0) AS {name}" for name in count_conditions),
            "if(later = 0, 0L, gap) AS gap_months",
        )
    )


def parcel_sketches(dated_properties_df: DataFrame) -> DataFrame:
    """Compute the property row count and a HyperLogLog sketch of parcel IDs per ZIP and year."""
    return (
        filter_not_null(dated_properties_df, "property_zip")
        .groupBy("property_zip", year_of("recorded_on").alias("recording_year"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(PARCEL), SKETCH_PRECISION).alias("parcels"),
        )
    )


def estimate_distinct_parcels(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct parcels per ZIP and year, per ZIP, per year and overall."""
    grain_expr = "element_at(array('zip_year', 'zip', 'year', 'all'), int(grouping_id()) + 1) AS grain"
    return (
        sketches_df.cube("property_zip", "recording_year")
        .agg(
            F.expr(grain_expr),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("parcels")).alias("parcel_estimate"),
        )
        .select(
            "grain", "property_zip", "recording_year", "row_count", "parcel_estimate"
        )
    )
