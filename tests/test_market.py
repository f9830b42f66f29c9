"""Tests for market statistics against hand-computed results, mostly at boundary conditions."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from platbook.functions.geo import EARTH_RADIUS_M
from platbook.market import financing, histories, prices, resales, study_file, taxation
from platbook.plans.entities import (
    FORECLOSURE,
    MORTGAGE,
    get_properties_with_dates,
    sales,
    get_yearly_assessments,
)
from platbook.quality.keys import duplicate_recordings
from platbook.records import LATITUDE, LONGITUDE, PARCEL
from platbook.spatial.neighbourhoods import count_nearby_foreclosures
from platbook.spatial.zips import repair_zips
from platbook.storage.table_store import TableStore
from tests.support import assert_same_rows, collect_sorted_rows, table

DOCUMENT_COLUMNS = (
    "trans_id fips data_class_stnd_code recording_date sales_price_amount"
)
PROPERTY_COLUMNS = f"trans_id {PARCEL} property_zip"


def day(offset: int) -> date:
    return date(2010, 1, 1) + timedelta(offset)


def recorded(spark, *events: tuple[str, str, int, int | None]) -> dict:
    """Build the recorder tables from (parcel, data class, day offset, price) events, with sequential IDs from 0."""
    documents, properties = [], []
    for trans_id, (parcel, data_class, day_offset, price) in enumerate(events):
        documents.append(
            (
                str(trans_id),
                "07001",
                data_class,
                str(day(day_offset)),
                price and str(price),
            )
        )
        properties.append((str(trans_id), parcel, "32003"))
    return {
        "trans_main": table(spark, "trans_main", DOCUMENT_COLUMNS, documents),
        "trans_property": table(spark, "trans_property", PROPERTY_COLUMNS, properties),
    }


def test_sales_include_only_qualifying_deeds(spark):
    versions = [
        ("plain", "D", "1000"),
        ("cheap", "D", "999.99"),
        ("two parcels", "D", "5000"),
        ("lower", "d", "5000"),
    ]
    versions += [("amended", "D", "5000"), ("amended", "M", "5000")]
    properties = [(trans_id, "1", "second") for trans_id, _, _ in versions] + [
        ("two parcels", "2", None)
    ]
    properties = [("plain", None, "unnamed"), ("plain", "1", "first"), *properties]
    documents = [
        (trans_id, None, data_class, "2010-01-01", price)
        for trans_id, data_class, price in versions
    ]
    tables = {
        "trans_main": table(spark, "trans_main", DOCUMENT_COLUMNS, documents),
        "trans_property": table(spark, "trans_property", PROPERTY_COLUMNS, properties),
    }
    assert collect_sorted_rows(sales(tables), "trans_id", PARCEL, "zip", "price") == [
        ("plain", "1", "first", 1000.0)
    ]


def test_flip_is_resale_1_to_365_days_after_prior_sale(spark):
    events = [
        ("a", "D", *sale)
        for sale in [(0, 1000), (0, 2000), (1, 3000), (366, 6000), (732, 6000)]
    ]
    sales_df = sales(recorded(spark, *events))
    flips = collect_sorted_rows(
        resales.flip_rates(sales_df),
        "sale_year",
        "sale_count",
        "flip_count",
        "median_price_ratio",
    )
    assert flips == [(2010, 3, 1, 1.5), (2011, 1, 1, 2.0), (2012, 1, 0, None)]
    returns = collect_sorted_rows(
        resales.repeat_sale_pairs(sales_df), "holding_days", "annual_log_return"
    )
    assert_same_rows(
        returns,
        [
            (0, None),
            (1, math.log(1.5) * 365.25),
            (365, math.log(2) * 365.25 / 365),
            (366, 0.0),
        ],
    )


def test_unsold_holdings_are_censored_at_last_sale_date(spark):
    events = [
        (parcel, "D", day_offset, 1000)
        for parcel, day_offset in zip("aabbc", (0, 364, 0, 730, 0))
    ]
    survival_curve = collect_sorted_rows(
        resales.holding_time_survival(sales(recorded(spark, *events))).drop("fips")
    )
    assert_same_rows(
        survival_curve, [(0, 5, 1, 1, 0.8), (1, 3, 0, 1, 0.8), (2, 2, 1, 1, 0.4)]
    )


def test_trailing_median_uses_individual_sales_in_12_month_window(spark):
    events = [
        ("a", "D", 0, 1000),
        ("b", "D", 5, 1000),
        ("c", "D", 40, 9000),
        ("d", "D", 430, 4000),
    ]
    series = collect_sorted_rows(
        prices.trailing_median_prices(sales(recorded(spark, *events)))
    )
    assert [row[2:] for row in series] == [
        (2, 1000),
        *[(3, 1000)] * 11,
        (1, 9000),
        (0, None),
        (1, 4000),
    ]


def test_sale_is_financed_when_mortgage_follows_within_14_days(spark):
    events = [(parcel, "D", 20, 1000) for parcel in "abcde"]
    events += [
        (parcel, "M", day_offset, None)
        for parcel, day_offset in zip("abbcd", (19, 20, 21, 34, 35))
    ]
    tables = recorded(spark, *events)
    cash_share_df = financing.cash_purchase_share(
        sales(tables), get_properties_with_dates(tables, MORTGAGE)
    )
    assert collect_sorted_rows(cash_share_df) == [("32003", 2010, 5, 3, 0.6)]


def test_same_day_sale_is_ordered_before_foreclosure(spark):
    events = [
        ("a", "F", 5, None),
        ("a", "F", 10, None),
        ("a", "D", 10, 9000),
        ("a", "D", 10, 4000),
    ]
    tables = recorded(
        spark, *events, ("a", "D", 30, 3000), ("a", "D", 30, 7000), ("a", "F", 30, None)
    )
    outcomes_df = financing.foreclosure_outcomes(
        sales(tables), get_properties_with_dates(tables, FORECLOSURE)
    )
    assert collect_sorted_rows(outcomes_df.drop(PARCEL, "foreclosure_date")) == [
        ("0", None, 9000, 5, None),
        ("1", 4000, 3000, 20, 0.75),
        ("6", 7000, None, None, None),
    ]


def test_assessor_sale_matches_recorder_sale_within_30_days_regardless_of_price(spark):
    assessor_sales = [
        ("R", str(day(30)), "5000"),
        ("R", str(day(169)), "5000"),
        ("R", str(day(169)), "5000.00"),
    ]
    tables = recorded(spark, ("a", "D", 0, 1000), ("a", "D", 200, 2000)) | {
        "asmt_main": table(spark, "asmt_main", f"row_id {PARCEL}", [("R", "a")]),
        "asmt_sale": table(
            spark,
            "asmt_sale",
            "row_id recording_date sales_price_amount",
            assessor_sales,
        ),
    }
    history_df = histories.combined_sale_history(
        sales(tables), histories.extract_assessor_sales(tables)
    )
    assert collect_sorted_rows(history_df, "sale_date", "origin") == [
        (day(0), "both"),
        (day(169), "assessor"),
        (day(200), "recorder"),
    ]


def test_sale_joins_latest_assessment_as_of_sale_year(spark):
    columns = f"{PARCEL} tax_year tax_amount"
    tables = recorded(
        spark, ("a", "D", 0, 1000), ("a", "D", 800, 1000), ("a", "D", 1100, 1000)
    ) | {
        "asmt_main": table(spark, "asmt_main", columns, [("a", "2013", None)]),
        "asmt_history": table(
            spark, "asmt_history", columns, [("a", "2011", "1"), ("a", "2013", "3")]
        ),
    }
    assessed_sales_df = taxation.sales_with_assessment_at_sale(
        sales(tables), get_yearly_assessments(tables)
    )
    actual = collect_sorted_rows(
        assessed_sales_df, "trans_id", "assessment_year", "roll", "tax_amount"
    )
    assert actual == [
        ("0", None, None, None),
        ("1", 2011, "history", "1"),
        ("2", 2013, "current", None),
    ]


def test_outlier_requires_five_sales_nonzero_mad_and_robust_z_above_threshold(spark):
    # With a median of 4,000 and a log-price MAD of ln 2, the threshold is 4,000 * 2 ** (3.5 * 1.4826), about 145,927.
    typical_prices = [1_000, 2_000, 4_000, 8_000]
    prices_by_year = [
        [*typical_prices, 146_000],
        [*typical_prices, 145_900],
        [*typical_prices[:3], 10**9],
        [4_000] * 4 + [10**9],
    ]
    events = [
        ("a", "D", 400 * i, price)
        for i, year_prices in enumerate(prices_by_year)
        for price in year_prices
    ]
    actual = collect_sorted_rows(
        prices.price_outliers(sales(recorded(spark, *events))),
        "price",
        "typical_price",
        "robust_z",
    )
    assert_same_rows(actual, [(146_000.0, 4_000.0, math.log2(36.5) / 1.4826)])


def test_tax_rate_uses_latest_sale_in_tax_year_or_two_prior_years(spark):
    events = [
        ("a", "D", 0, 1_000),
        ("b", "D", -1, 1_000),
        ("c", "D", 400, 9_000),
        ("c", "D", 1_095, 5_000),
    ]
    events += [("c", "D", 1_096, 9_000), ("d", "D", 400, 2_000)]
    tax_bills = [
        (parcel, "07001", "2012", tax)
        for parcel, tax in zip("abcd", ("100", "100", "100", "0"))
    ]
    parcels_df = table(
        spark, "asmt_main", f"{PARCEL} fips tax_year tax_amount", tax_bills
    )
    rates_df = taxation.effective_tax_rates(sales(recorded(spark, *events)), parcels_df)
    assert_same_rows(
        collect_sorted_rows(rates_df, "price_fifth", "parcel_count", "median_rate"),
        [(3, 1, 0.1), (5, 1, 0.02)],
    )


def test_ratio_study_uses_latest_assessment_in_sale_year(spark):
    events = [
        (parcel, "D", 0, price)
        for parcel, price in zip("abcde", (1_000, 2_000, 5_000, 1_000, 1_000))
    ]
    assessments = [
        ("a", "2010", "1"),
        ("a", "2010", "1200"),
        ("b", "2010", "1600"),
        ("c", "2010", "2000"),
    ]
    assessments += [("d", "2010", "900"), ("d", "2010", "0"), ("e", "2011", "900")]
    history_df = table(
        spark, "asmt_history", f"{PARCEL} tax_year assessed_value", assessments
    )
    study_df = taxation.assessment_ratio_study(
        sales(recorded(spark, *events)), history_df
    )
    assert_same_rows(
        collect_sorted_rows(study_df), [("07001", 2010, 3, 0.8, 100 / 3, 0.8 / 0.6)]
    )


def test_duplicate_recordings_match_on_numeric_price_and_parcel_set(spark):
    cases = [
        ("9", "100", "ab"),
        ("1", "100.00", "baa"),
        ("2", "100", "a"),
        ("3", "UNK", "c"),
        ("4", None, "c"),
    ]
    cases += [("5", "7", ""), ("6", "7", "")]
    documents = [
        (trans_id, None, "D", "2010-01-01", price) for trans_id, price, _ in cases
    ]
    properties = [
        (trans_id, parcel, None)
        for trans_id, _, parcels in cases
        for parcel in [*parcels, None]
    ]
    tables = {
        "trans_main": table(spark, "trans_main", DOCUMENT_COLUMNS, documents),
        "trans_property": table(spark, "trans_property", PROPERTY_COLUMNS, properties),
    }
    assert collect_sorted_rows(duplicate_recordings(tables)) == [
        ("1", "9", 2),
        ("3", "3", 2),
        ("4", "3", 2),
        ("9", "9", 2),
    ]


def test_zip_is_repaired_by_reformatting_or_from_neighbour_within_250_metres(spark):
    cases = [
        ("11111", 0),
        ("22222", 0.2),
        (" 1234-5678 ", 5),
        ("00000", 250.4),
        ("123", 250.8),
        (None, 0.19),
    ]
    rows = [
        (zipcode, f"{math.degrees(metres / EARTH_RADIUS_M):.8f}", "9")
        for zipcode, metres in cases
    ]
    repaired_df = repair_zips(
        table(spark, "asmt_main", f"property_zip {LATITUDE} {LONGITUDE}", rows)
    )
    expected = [
        (3, "01234", "format"),
        (4, "11111", "neighbour"),
        (5, None, "none"),
        (6, "11111", "neighbour"),
    ]
    assert (
        collect_sorted_rows(repaired_df, "seq", "repaired_zip", "repaired_by")
        == expected
    )


def test_nearby_foreclosures_count_other_parcels_1_to_365_days_before_sale(spark):
    # Each parcel ID is its distance in metres north of the sold parcel.
    events = [
        ("0", "D", 366, 1_000),
        ("0", "F", 300, None),
        ("1", "F", 366, None),
        ("2", "F", 0, None),
    ]
    events += [
        (parcel, "F", day_offset, None)
        for parcel in ("100.4", "100.6", "250.4", "250.6")
        for day_offset in (1, 365)
    ]
    tables = recorded(spark, *events)
    latitude = F.expr(
        f"format_string('%.8f', degrees(double({PARCEL}) / {EARTH_RADIUS_M}))"
    )
    tables["trans_property"] = tables["trans_property"].withColumns(
        {LATITUDE: latitude, LONGITUDE: F.lit("9")}
    )
    assert collect_sorted_rows(
        count_nearby_foreclosures(
            sales(tables), get_properties_with_dates(tables, FORECLOSURE)
        )
    ) == [("0", 1, 3)]


def test_study_file_keeps_home_sales_and_counts_exclusions_by_reason(spark, tmp_path):
    events = [
        ("home", "D", 0, 1_000),
        ("home", "D", 0, 1_000),
        ("home", "M", 0, 1_000),
        ("lot", "D", 0, 1_000),
    ]
    events += [("shop", "D", 0, 1_000), ("home", "D", -1, 1_000)]
    building_columns = "row_id property_land_use_stnd_code year_built"
    tables = recorded(spark, *events) | {
        "asmt_main": table(
            spark,
            "asmt_main",
            f"row_id {PARCEL}",
            [("H", "home"), ("L", "lot"), ("S", "shop")],
        ),
        "asmt_building": table(
            spark,
            "asmt_building",
            building_columns,
            [("H", "RS10", "2010"), ("S", None, None)],
        ),
    }
    store = TableStore(spark, str(tmp_path))
    study_file.build_study_file(tables, store)
    outcomes = [
        "kept",
        "duplicate",
        "not_a_sale",
        "no_building",
        "not_a_home",
        "built_later",
    ]
    assert [
        row[1]
        for row in collect_sorted_rows(
            store.read(study_file.OUTCOMES), "trans_id", "outcome"
        )
    ] == outcomes
    assert collect_sorted_rows(store.read(study_file.ATTRITION)) == [
        ("07001", outcome, 1) for outcome in sorted(outcomes)
    ]
    assert collect_sorted_rows(
        store.read(study_file.HOME_SALES), "trans_id", "row_id", "year_built"
    ) == [("0", "H", "2010")]
