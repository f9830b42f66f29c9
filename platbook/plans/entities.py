"""Core entities for analyses, derived from source tables that contain duplicate and amended rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.geo import parse_point
from platbook.functions.values import valid_date, valid_number, valid_year, year_of
from platbook.operators.frames import union_with_source_label, filter_not_null
from platbook.operators.skew import HotKeys, splittable_join
from platbook.operators.versions import first_row_per_key, latest_row_per_key
from platbook.records import LATITUDE, LONGITUDE, PARCEL, TRACT_AND_BLOCK, Records

# The recorder's document classes.
DEED = "D"
MORTGAGE = "M"
FORECLOSURE = "F"

# Price code for deeds with a non-market price.
NON_MARKET_CODE = "NM"

# Deeds below this price are gifts and other nominal transfers.
MIN_MARKET_PRICE = 1000

# Sort order of a parcel's sales.
SALE_ORDER = ["sale_date", "trans_id"]

# A census tract id is a five-digit county code followed by a six-digit tract code.
TRACT_LENGTH = 11


def documents(records: Records, data_class: str | None = None) -> DataFrame:
    """Return the latest version of each document, with ``recorded_on`` and ``price`` parsed where valid.

    The class filter is applied after deduplication, so the class of an earlier version is ignored.
    """
    latest = latest_row_per_key(records["trans_main"], "trans_id")
    if data_class:
        latest = latest.filter(F.col("data_class_stnd_code") == data_class)
    parsed_cols = {
        "recorded_on": valid_date("recording_date"),
        "price": valid_number("sales_price_amount"),
    }
    return latest.withColumns(parsed_cols)


def priced_deeds(records: Records) -> DataFrame:
    """Return the deeds with a valid date and a market price."""
    return documents(records, DEED).filter(
        f"recorded_on IS NOT NULL AND price >= {MIN_MARKET_PRICE}"
    )


def get_properties_with_ids(records: Records) -> DataFrame:
    """Return the transaction properties with non-null document and parcel ids."""
    return filter_not_null(records["trans_property"], "trans_id", PARCEL)


def find_hot_parcel_keys(records: Records) -> HotKeys:
    """Find the parcels with a very large number of property rows, and therefore sales. Scans a single column."""
    return HotKeys.find(records["trans_property"], [PARCEL])


def get_properties_with_dates(
    records: Records, data_class: str | None = None
) -> DataFrame:
    """Add the document's ``recorded_on`` to :func:`get_properties_with_ids`, dropping rows without a valid date."""
    document_dates = filter_not_null(
        documents(records, data_class), "recorded_on"
    ).select("trans_id", "recorded_on")
    return splittable_join(
        get_properties_with_ids(records), document_dates, ["trans_id"]
    )


def sales(records: Records) -> DataFrame:
    """Return the standard research sample: priced deeds that reference exactly one parcel.

    ``zip``, ``point`` and ``tract`` come from the first property row that references the parcel, and each may be
    null. Both sides are reduced to one row per document before the join, which reuses the same shuffle.
    """
    location_cols = ["property_zip", LATITUDE, LONGITUDE, TRACT_AND_BLOCK]
    single_parcel_documents = (
        get_properties_with_ids(records)
        .groupBy("trans_id")
        .agg(
            F.min(PARCEL).alias(PARCEL),
            F.max(PARCEL).alias("other_parcel"),
            *(F.min_by(column, "seq").alias(column) for column in location_cols),
        )
        .filter(f"{PARCEL} = other_parcel")
    )
    return (
        priced_deeds(records)
        .join(single_parcel_documents, "trans_id")
        .select(
            "trans_id",
            PARCEL,
            F.col("property_zip").alias("zip"),
            "fips",
            "state",
            F.col("recorded_on").alias("sale_date"),
            year_of("recorded_on").alias("sale_year"),
            "price",
            parse_point().alias("point"),
            F.substring(TRACT_AND_BLOCK, 1, TRACT_LENGTH).alias("tract"),
        )
    )


def get_latest_sales(all_sales: DataFrame, *period_cols: str) -> DataFrame:
    """Return each parcel's latest sale, either overall or per period defined by ``period_cols``."""
    return first_row_per_key(
        all_sales, [PARCEL, *period_cols], *map(F.desc, SALE_ORDER)
    )


def get_current_parcels(records: Records) -> DataFrame:
    """Return each parcel's latest row in the current assessment roll."""
    return latest_row_per_key(records["asmt_main"], PARCEL)


def get_parcels_with_main_building(records: Records) -> DataFrame:
    """Left-join :func:`get_current_parcels` to the first building listed for each parcel."""
    main_buildings = first_row_per_key(
        records["asmt_building"], ["row_id"], "seq"
    ).drop("seq")
    return splittable_join(
        get_current_parcels(records), main_buildings, ["row_id"], "left"
    )


def union_assessment_rolls(records: Records) -> DataFrame:
    """Union the current and historical rolls by column name, labeling each row's source in ``roll``."""
    return union_with_source_label(
        {"current": records["asmt_main"], "history": records["asmt_history"]}, "roll"
    )


def get_yearly_assessments(records: Records) -> DataFrame:
    """Return one row per parcel and valid ``assessment_year``, preferring the current roll, then the latest row."""
    rolls = union_assessment_rolls(records).withColumn(
        "assessment_year", valid_year("tax_year")
    )
    return first_row_per_key(
        rolls, [PARCEL, "assessment_year"], F.col("roll") != "current", F.desc("seq")
    )
