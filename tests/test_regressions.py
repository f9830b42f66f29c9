"""Tests that the regressions match a dense least-squares reference with one row per sale."""

import numpy as np
import pandas as pd
import pytest

from platbook.functions.sql import latest_per_key, number, year
from platbook.models import queries
from platbook.models.hedonic import (
    BUILDING_TERMS,
    county_hedonic_index,
    hedonic_price_model,
)
from platbook.models.repeat_sales import repeat_sales_index
from platbook.models.spatial_lag import (
    NEIGHBOUR_TERM,
    effect_multipliers,
    fit_spatial_lag,
    neighbour_weights,
)
from platbook.operators.frames import create_literal_df
from platbook.plans.entities import sales
from platbook.plans.sql import ENTITIES
from platbook.records import PARCEL
from platbook.sources.data_folder import DataFolder
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    force_shuffle,
    table,
)

SALES_WITH_FEATURES = f"""
    SELECT s.fips, sale_year, next_sale_date IS NULL AS is_last, ln(price) AS ln_price,
           {number("building_area_sq_ft")} AS area, ln(if(area > 0, area, NULL)) AS ln_area,
           {number("total_bedrooms")} AS bedrooms, {number("total_calculated_bath_count")} AS baths,
           {year("year_built")} AS year_built, if(row_id IN (SELECT row_id FROM asmt_pool), 1, 0) AS pool
    FROM sale_steps s JOIN parcels USING ({PARCEL}) JOIN {latest_per_key("asmt_building", "row_id", order="seq")} USING (row_id)
    WHERE s.fips IS NOT NULL
"""


def query_as_pandas(select_sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"WITH {ENTITIES} {select_sql}", data_dir).to_pandas()


def one_hot_encode(pdf: pd.DataFrame, *columns: str) -> np.ndarray:
    return pd.get_dummies(pdf.groupby(list(columns)).ngroup()).to_numpy(float)


def solve_least_squares(design: np.ndarray, target) -> np.ndarray:
    return np.linalg.lstsq(design, np.asarray(target), rcond=None)[0]


def test_repeat_sales_indexes(spark, data_dir):
    pairs_pdf = query_as_pandas(
        """SELECT fips, year(prior_sale_date) AS bought, sale_year AS sold, ln(price / prior_price) AS gain
           FROM sale_steps WHERE bought < sold""",
        data_dir,
    )
    expected_unweighted, expected_weighted = [], []
    for fips, county_pdf in pairs_pdf.groupby("fips"):
        years = sorted({*county_pdf.bought, *county_pdf.sold})
        design = np.column_stack(
            [
                1.0 * (county_pdf.sold == index_year)
                - (county_pdf.bought == index_year)
                for index_year in years[1:]
            ]
        )
        effects = solve_least_squares(design, county_pdf.gain)
        holding_years = county_pdf.sold - county_pdf.bought
        variance = np.polyval(
            np.polyfit(holding_years, (county_pdf.gain - design @ effects) ** 2, 1),
            holding_years,
        ).clip(0.01)
        weighted_effects = solve_least_squares(
            design / np.sqrt(variance)[:, None], county_pdf.gain / np.sqrt(variance)
        )
        for index_year, effect, weighted_effect in zip(
            years, [0, *effects], [0, *weighted_effects]
        ):
            expected_unweighted.append(
                (
                    fips,
                    index_year,
                    sum(county_pdf.bought == index_year)
                    + sum(county_pdf.sold == index_year),
                    100 * np.exp(effect),
                )
            )
            expected_weighted.append((fips, index_year, 100 * np.exp(weighted_effect)))
    assert_same_rows(
        collect_sorted_rows(queries.repeat_sales_index(spark, data_dir)),
        expected_unweighted,
    )
    assert_same_rows(
        collect_sorted_rows(queries.weighted_repeat_sales_index(spark, data_dir)),
        expected_weighted,
    )


@pytest.mark.parametrize("weighted", [False, True])
def test_index_excludes_years_disconnected_from_base_year(spark, weighted):
    parcels = "aabbcc"
    years = (2000, 2001, 2001, 2002, 2005, 2006)
    prices = (1000, 2000, 4000, 6000, 1000, 9000)
    columns = "trans_id fips data_class_stnd_code recording_date sales_price_amount"
    deeds = [
        (trans_id, "07001", "D", f"{sale_year}-06-01", str(price))
        for trans_id, sale_year, price in zip("123456", years, prices)
    ]
    tables = {
        "trans_main": table(spark, "trans_main", columns, deeds),
        "trans_property": table(
            spark, "trans_property", f"trans_id {PARCEL}", zip("123456", parcels)
        ),
    }
    index = collect_sorted_rows(
        repeat_sales_index(sales(tables), weighted),
        "index_year",
        "pair_count",
        "index_value",
    )
    assert_same_rows(index, [(2000, 1, 100.0), (2001, 2, 200.0), (2002, 1, 300.0)])


def test_hedonic_price_model(spark, data_dir):
    terms = [*BUILDING_TERMS, "pool"]
    sales_pdf = (
        query_as_pandas(SALES_WITH_FEATURES, data_dir)
        .query("is_last")
        .dropna(subset=terms)
    )
    design = np.hstack(
        [
            sales_pdf[terms] - sales_pdf[terms].mean(),
            one_hot_encode(sales_pdf, "fips", "sale_year"),
        ]
    )
    coefficients = solve_least_squares(design, sales_pdf.ln_price)
    variance = ((sales_pdf.ln_price - design @ coefficients) ** 2).sum() / (
        len(sales_pdf) - design.shape[1]
    )
    std_errors = np.sqrt(variance * np.diag(np.linalg.inv(design.T @ design)))
    expected = [
        (term, coefficient, std_error, len(sales_pdf))
        for term, coefficient, std_error in zip(terms, coefficients, std_errors)
    ]
    assert_same_rows(
        collect_sorted_rows(queries.hedonic_price_model(spark, data_dir)), expected
    )


def test_county_hedonic_index(spark, data_dir):
    terms = ["ln_area", "baths", "year_built"]
    expected = []
    for fips, county_pdf in (
        query_as_pandas(SALES_WITH_FEATURES, data_dir)
        .dropna(subset=terms)
        .groupby("fips")
    ):
        intercepts = solve_least_squares(
            np.hstack([county_pdf[terms], one_hot_encode(county_pdf, "sale_year")]),
            county_pdf.ln_price,
        )[len(terms) :]
        for (sale_year, sale_count), intercept in zip(
            county_pdf.groupby("sale_year").size().items(), intercepts
        ):
            expected.append(
                (fips, sale_year, sale_count, 100 * np.exp(intercept - intercepts[0]))
            )
    assert_same_rows(
        collect_sorted_rows(queries.county_hedonic_index(spark, data_dir)), expected
    )


def test_collinear_features_yield_no_estimates(spark, odd):
    data = DataFolder(spark, odd)
    buildings_df = data["asmt_building"]
    tables = dict(data) | {
        "asmt_building": buildings_df.withColumn(
            "total_calculated_bath_count", buildings_df.year_built
        )
    }
    assert (
        collect_sorted_rows(
            hedonic_price_model(sales(tables), tables), "coefficient", "std_error"
        )
        == [(None, None)] * 5
    )
    assert county_hedonic_index(sales(tables), tables).collect() == []


@pytest.mark.parametrize("partitions", [1, 4, 16])
@pytest.mark.parametrize(
    "areas",
    [[1500] * 5, [1500, 1700, 900, 2100, 1234]],
    ids=["overall", "in each county"],
)
def test_constant_feature_yields_no_estimates_regardless_of_partitioning(
    spark, partitions, areas
):
    ids = [str(i) for i in range(1_500)]
    randint = np.random.default_rng(1).integers
    deed_columns = (
        "trans_id fips data_class_stnd_code recording_date sales_price_amount"
    )
    deeds = [
        (
            key,
            str(int(key) % 5),
            "D",
            f"{randint(2000, 2003)}-06-01",
            str(randint(1_000, 9_000)),
        )
        for key in ids
    ]
    building_columns = "row_id building_area_sq_ft total_bedrooms total_calculated_bath_count year_built"
    buildings = [
        (
            key,
            *map(
                str,
                (
                    areas[int(key) % 5],
                    randint(1, 6),
                    randint(1, 4),
                    randint(1900, 1999),
                ),
            ),
        )
        for key in ids
    ]
    tables = {
        "trans_main": table(spark, "trans_main", deed_columns, deeds),
        "trans_property": table(
            spark, "trans_property", f"trans_id {PARCEL}", zip(ids, ids)
        ),
        "asmt_main": table(spark, "asmt_main", f"row_id {PARCEL}", zip(ids, ids)),
        "asmt_building": table(spark, "asmt_building", building_columns, buildings),
        "asmt_pool": table(spark, "asmt_pool", "row_id", zip(ids[::3])),
    }
    with force_shuffle(spark, partitions):
        assert (
            collect_sorted_rows(
                hedonic_price_model(sales(tables), tables), "coefficient", "std_error"
            )
            == [(None, None)] * 5
        )
        assert county_hedonic_index(sales(tables), tables).collect() == []


@pytest.mark.parametrize(
    "name", ["hedonic_price_model", "county_hedonic_index", "repeat_sales_index"]
)
def test_fits_are_independent_of_partitioning(spark, odd, name):
    query = getattr(queries, name)
    expected = collect_sorted_rows(query(spark, odd))
    with force_shuffle(spark, 16):
        assert_same_rows(collect_sorted_rows(query(spark, odd)), expected)


def test_fixed_effects(spark, data_dir):
    sales_pdf = query_as_pandas(
        "SELECT trans_id, tract, fips, sale_year, price FROM sales", data_dir
    ).dropna()
    design = np.hstack(
        [
            one_hot_encode(sales_pdf, "tract"),
            one_hot_encode(sales_pdf, "fips", "sale_year"),
        ]
    )
    fitted = np.exp(design @ solve_least_squares(design, np.log(sales_pdf.price)))
    expected = zip(sales_pdf.trans_id, fitted, sales_pdf.price / fitted)
    assert_same_rows(
        collect_sorted_rows(queries.price_fixed_effects(spark, data_dir)), expected
    )


def test_spatial_lag_model_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    size = 900
    rho = 0.4
    slope = 0.8
    points = [
        (point_id, (25 + lat, -90 + lon))
        for point_id, (lat, lon) in enumerate(rng.uniform(0, 0.1, (size, 2)))
    ]
    weights_df = neighbour_weights(
        create_literal_df(
            spark, points, "id int, point struct<lat: double, lon: double>"
        ),
        5,
        400,
    )
    weight_matrix = np.zeros((size, size))
    for row, column, weight in weights_df.collect():
        weight_matrix[row, column] = weight
    assert set(weight_matrix.sum(axis=1).round(9)) == {0, 1}
    area = rng.normal(size=size)
    log_prices = np.linalg.solve(
        np.eye(size) - rho * weight_matrix, slope * area + rng.normal(0, 0.1, size)
    )

    sales_df = create_literal_df(
        spark,
        zip(range(size), area, log_prices),
        "id int, area double, ln_price double",
    )
    fit = {
        row.term: row
        for row in fit_spatial_lag(sales_df, weights_df, ["area"]).collect()
    }
    for term, true_value in ((NEIGHBOUR_TERM, rho), ("area", slope)):
        assert abs(fit[term].coefficient - true_value) < 3 * fit[term].std_error < 0.03
    impacts = (
        np.linalg.inv(np.eye(size) - fit[NEIGHBOUR_TERM].coefficient * weight_matrix)
        * fit["area"].coefficient
    )
    assert fit["area"].direct_effect == pytest.approx(
        np.trace(impacts) / size, rel=1e-3
    )
    assert fit["area"].total_effect == pytest.approx(impacts.sum() / size)


def test_effect_multipliers_converge_under_strong_spatial_dependence(spark):
    edges = [
        (0, 1, 1.0),
        (1, 0, 1.0),
        (2, 3, 1.0),
        (3, 4, 0.5),
        (3, 0, 0.5),
        (4, 2, 1.0),
    ]
    weight_matrix = np.zeros((6, 6))
    for row, column, weight in edges:
        weight_matrix[row, column] = weight
    impacts = np.linalg.inv(np.eye(6) - 0.8 * weight_matrix)
    actual = effect_multipliers(
        create_literal_df(spark, edges, "id int, neighbour int, weight double"), 0.8, 6
    )
    assert actual == pytest.approx((np.trace(impacts) / 6, impacts.sum() / 6), rel=1e-3)


def test_spatial_lag_model_reports_all_terms(spark, data_dir):
    fit = queries.spatial_lag_price_model(spark, data_dir).collect()
    assert [row.term for row in fit] == [NEIGHBOUR_TERM, *BUILDING_TERMS]
    assert all(row.std_error > 0 and row.sale_count > 10 for row in fit)
