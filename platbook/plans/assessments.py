"""Assessor transformations that join parcels to their buildings, garages, pools and assessor sale records.

Results keep the ``seq`` of their source rows (``parcel_seq``, ``building_seq``, ``sale_seq``),
because source order determines how they are numbered and exported.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.frames import union_all, filter_not_null
from platbook.operators.skew import HotKeys, attach_children, splittable_join
from platbook.plans.columns import project, get_slice_join_keys
from platbook.records import BUILDING_NUMBER, Records

BUILDING_KEY = ["row_id", BUILDING_NUMBER]

# Maps each amenity table to its code column and measure columns.
_AMENITY_COLUMNS = {
    "asmt_garage": ("garage_stnd_code", ["garage_area_sq_ft", "garage_no_of_cars"]),
    "asmt_pool": ("pool_stnd_code", ["pool_size"]),
}


def roll_up_amenities(records: Records, *tables: str) -> DataFrame:
    """Roll up garages, pools or both to one row per building in a single aggregation.

    Non-null codes are comma-joined in source order, including duplicates. Each measure takes its first non-null
    value, so two measures may come from different rows.
    """
    agg_exprs = []
    for code_col, measure_cols in (_AMENITY_COLUMNS[table] for table in tables):
        agg_exprs.append(
            f"listagg({code_col}, ',') WITHIN GROUP (ORDER BY seq) AS {code_col}"
        )
        agg_exprs.extend(
            f"min_by({name}, seq) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            for name in measure_cols
        )
    amenities = filter_not_null(
        union_all(project(records, table) for table in tables), *BUILDING_KEY
    )
    return amenities.groupBy(*BUILDING_KEY, *get_slice_join_keys(amenities)).agg(
        *map(F.expr, agg_exprs)
    )


def join_building_amenities(
    records: Records, amenity_tables: Collection[str] = tuple(_AMENITY_COLUMNS)
) -> DataFrame:
    """Left-join buildings to their garages and pools. Amenities with no matching building are dropped."""
    buildings = project(records, "asmt_building", seq_as="building_seq")
    amenities = roll_up_amenities(records, *amenity_tables).hint("merge")
    return splittable_join(
        buildings, amenities, [*BUILDING_KEY, *get_slice_join_keys(buildings)], "left"
    )


def find_hot_assessment_keys(records: Records, *child_tables: str) -> HotKeys:
    """Find the ``row_id`` values with excessive fan-out when joining parcels, buildings and ``child_tables``."""
    tables = [records[table] for table in ("asmt_main", "asmt_building", *child_tables)]
    return HotKeys.by_product(tables, ["row_id", *get_slice_join_keys(tables[1])])


def build_characteristics(records: Records, hot: HotKeys | None = None) -> DataFrame:
    """Return one row per assessed parcel and building. A parcel without buildings keeps one row."""
    parcels = project(records, "asmt_main", seq_as="parcel_seq")
    buildings = join_building_amenities(records)
    hot = find_hot_assessment_keys(records) if hot is None else hot
    return attach_children(
        parcels, buildings, ["row_id", *get_slice_join_keys(buildings)], hot
    )


def with_assessor_sales(
    characteristics: DataFrame, records: Records, hot: HotKeys | None = None
) -> DataFrame:
    """Left-join each row from :func:`build_characteristics` to all of its assessor sale records."""
    sales = project(records, "asmt_sale", seq_as="sale_seq")
    hot = find_hot_assessment_keys(records, "asmt_sale") if hot is None else hot
    return attach_children(
        characteristics, sales, ["row_id", *get_slice_join_keys(sales)], hot
    )


def build_assessor_table(records: Records) -> DataFrame:
    """Join parcels to buildings and assessor sales, detecting hot keys once for both joins."""
    hot = find_hot_assessment_keys(records, "asmt_sale")
    return with_assessor_sales(build_characteristics(records, hot), records, hot)
