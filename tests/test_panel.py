"""Tests for building the sales panel, checked against hand-computed results."""

import pytest

from platbook.plans import queries, steps
from platbook.plans.assessments import (
    build_characteristics,
    roll_up_amenities,
    with_assessor_sales,
)
from platbook.plans.columns import (
    ASSESSMENT_SALE_COLUMNS,
    PANEL_COLUMNS,
    TRANSACTION_COLUMNS,
)
from platbook.plans.panel import build_panel, build_transactions
from platbook.plans.slicing import select_zips
from platbook.records import BUILDING_NUMBER, LATITUDE, PARCEL
from platbook.sources.worklist import ZipSelection
from tests.support import final_plan, collect_sorted_rows, sort_rows, table

PARCEL_COLUMNS = f"row_id {PARCEL} property_zip {LATITUDE}"
PROPERTY_COLUMNS = f"trans_id {PARCEL} property_zip {LATITUDE}"
GARAGE_COLUMNS = (
    f"row_id {BUILDING_NUMBER} garage_stnd_code garage_area_sq_ft garage_no_of_cars"
)


@pytest.fixture(scope="module")
def records(spark):
    parcels = [
        ("A", "1", "32003", "27.5"),
        ("B", "2", "32003", None),
        ("C", None, "32003", "27.7"),
        ("D", "4", "32004", "27.8"),
    ]
    garages = [
        ("A", 1, "GR", None, "2"),
        ("A", 1, "CP", "400", "1"),
        ("A", 1, "GR", "250", None),
    ]
    documents = [
        ("10", "2010-05-01"),
        ("11", "2005-01-01"),
        ("12", None),
        ("13", "2012-01-01"),
        ("14", "2013-01-01"),
    ]
    properties = [
        ("10", "1", "32003", "27.5"),
        ("10", "2", "32003", None),
        ("11", "1", "32003", "27.50"),
        ("12", "2", "32003", None),
        ("13", None, "32003", "27.7"),
        ("14", "4", "32003", "27.8"),
    ]
    return {
        "asmt_main": table(spark, "asmt_main", PARCEL_COLUMNS, parcels),
        "asmt_building": table(
            spark, "asmt_building", f"row_id {BUILDING_NUMBER}", [("A", 1), ("A", 2)]
        ),
        "asmt_garage": table(spark, "asmt_garage", GARAGE_COLUMNS, garages),
        "asmt_pool": table(spark, "asmt_pool"),
        "asmt_sale": table(
            spark, "asmt_sale", "row_id sale_seq_num", [("A", 1), ("A", 2)]
        ),
        "trans_main": table(spark, "trans_main", "trans_id recording_date", documents),
        "trans_property": table(spark, "trans_property", PROPERTY_COLUMNS, properties),
    }


@pytest.fixture(scope="module")
def zips(spark):
    return ZipSelection.of(spark, "32003")


def test_outputs_have_expected_column_counts():
    assert [
        len(ASSESSMENT_SALE_COLUMNS),
        len(TRANSACTION_COLUMNS),
        len(PANEL_COLUMNS),
    ] == [39, 19, 43]


def test_garage_rollup_combines_values_across_rows(records):
    assert collect_sorted_rows(roll_up_amenities(records, "asmt_garage")) == [
        ("A", 1, "GR,CP,GR", "400", "2")
    ]


def test_null_garage_codes_and_keys_are_skipped(spark):
    rows = [
        ("A", 1, None, "1", None),
        ("A", 1, "CP", None, None),
        ("B", 1, None, None, None),
        ("A", None, "GR", "2", "2"),
    ]
    garages_df = roll_up_amenities(
        {"asmt_garage": table(spark, "asmt_garage", GARAGE_COLUMNS, rows)},
        "asmt_garage",
    )
    assert collect_sorted_rows(garages_df) == [
        ("A", 1, "CP", "1", None),
        ("B", 1, None, None, None),
    ]


def test_building_and_sale_joins_fan_out_without_dropping_parcels(records, zips):
    filtered_tables = select_zips(records, zips)
    rows = collect_sorted_rows(
        with_assessor_sales(build_characteristics(filtered_tables), filtered_tables),
        "row_id",
        BUILDING_NUMBER,
        "sale_seq_num",
    )
    assert rows == [
        ("A", 1, 1),
        ("A", 1, 2),
        ("A", 2, 1),
        ("A", 2, 2),
        ("B", None, None),
        ("C", None, None),
    ]
    assert build_transactions(filtered_tables).count() == 6


def test_panel_numbers_rows_and_joins_only_within_zip(records, zips):
    assert collect_sorted_rows(
        build_panel(records, zips),
        PARCEL,
        "trans_num",
        "recording_date",
        BUILDING_NUMBER,
        "lat_match",
    ) == [
        ("1", 1, "2005-01-01", 1, 0),
        ("1", 2, "2005-01-01", 2, 0),
        ("1", 3, "2010-05-01", 1, 1),
        ("1", 4, "2010-05-01", 2, 1),
        ("2", 1, "2010-05-01", None, 0),
        ("2", 2, None, None, 0),
    ]


def test_worklist_panel_equals_union_of_per_zip_panels(spark, odd):
    panel_rows = queries.sales_panel(spark, odd).collect()
    zips = {row.property_zip for row in panel_rows}
    assert len(zips) > 2
    per_zip_rows = [
        row
        for zipcode in zips
        for row in queries.sales_panel(spark, odd, zipcode).collect()
    ]
    assert sort_rows(panel_rows) == sort_rows(per_zip_rows)


def test_parcel_history_is_sorted_lexicographically(spark, odd):
    sort_keys = [
        (row.property_zip, row[PARCEL], row.trans_num)
        for row in steps.sort_parcel_history(spark, odd).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_panel_plan_prunes_columns_and_avoids_expensive_operators(spark, supplied):
    plan = final_plan(queries.sales_panel(spark, supplied))
    for forbidden in (
        "legal_description",
        "Python",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in plan
