"""Deterministic sampling of parcels and all their records, stratified by ZIP."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.frames import filter_not_null
from platbook.operators.ordered import number_rows
from platbook.operators.versions import filter_by_keys
from platbook.plans.entities import get_current_parcels
from platbook.records import LOCATION_TABLES, PARCEL, RECORD_TABLES, Records
from platbook.storage.scratch import materialize
from platbook.storage.table_store import Replace, TableStore

SAMPLED_PARCELS_TABLE = "drawn_parcels"


def sample_parcels(records: Records, share: float, seed: int) -> DataFrame:
    """Sample ``share`` of each ZIP's parcels, rounding the sample size up, and add sampling weights.

    Parcels are ranked by a seeded hash of their ID, so the result is independent of row order and partitioning.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    # Use an integer ratio so that floating-point error cannot inflate the sample size when rounding up.
    numerator, denominator = Fraction(share).limit_denominator().as_integer_ratio()
    hashed_parcels_df = filter_not_null(
        get_current_parcels(records), "property_zip"
    ).select(
        F.col("property_zip").alias("zip"),
        PARCEL,
        F.xxhash64(F.lit(seed), PARCEL).alias("lot"),
    )
    return (
        number_rows(
            materialize(hashed_parcels_df),
            ["zip"],
            ["lot", PARCEL],
            "draw_no",
            size="zip_parcels",
        )
        .selectExpr(
            "*", f"(zip_parcels * {numerator} - 1) DIV {denominator} + 1 AS draws"
        )
        .filter("draw_no <= draws")
        .selectExpr(
            "zip",
            "draw_no",
            PARCEL,
            "zip_parcels",
            "zip_parcels / draws AS sample_weight",
        )
    )


def filter_records_by_parcels(records: Records, parcels_df: DataFrame) -> Records:
    """Filter all seven tables to the given distinct parcels, matching related rows on ``row_id`` and ``trans_id``."""
    filtered_tables = {
        table: filter_by_keys(records[table], parcels_df, PARCEL)
        for table in LOCATION_TABLES.values()
    }
    for table in RECORD_TABLES.values():
        if table.name not in filtered_tables:
            filtered_tables[table.name] = filter_by_keys(
                records[table.name],
                filtered_tables[LOCATION_TABLES[table.key]],
                table.key,
            )
    return filtered_tables


def store_sample(
    records: Records, store: TableStore, share: float = 0.1, seed: int = 0
) -> None:
    """Store the sampled parcels and their records as a small dataset that supports every analysis."""
    sample_df = materialize(sample_parcels(records, share, seed))
    tables = filter_records_by_parcels(records, sample_df)
    store.commit(
        Replace(SAMPLED_PARCELS_TABLE, sample_df),
        *(Replace(name, df) for name, df in tables.items()),
    )
