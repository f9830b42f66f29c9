"""Tests that the ML models beat naive baselines on holdout rows, do not leak holdout labels, and are deterministic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from platbook.functions.sql import latest_per_key, number, year
from platbook.models import buildings, queries, valuation
from platbook.plans.entities import sales
from platbook.plans.sql import ENTITIES
from platbook.records import PARCEL
from platbook.sources.data_folder import DataFolder
from tests.support import collect_sorted_rows, run_sql, settings, table


def alter_holdout_rows(
    data: DataFolder,
    table_name: str,
    column: str,
    holdout_predicate: str,
    value_expr: str,
) -> dict:
    """Return all tables, with `column` overwritten in the holdout rows of `table_name` and that table repartitioned."""
    altered_df = data[table_name].withColumn(
        column, F.expr(f"if({holdout_predicate}, {value_expr}, {column})")
    )
    return dict(data) | {table_name: altered_df.repartition(3)}


def test_valuation_halves_median_baseline_error(spark, supplied):
    predictions = queries.parcel_valuation(spark, supplied).toPandas()
    test = predictions[predictions.is_test]
    baseline = predictions[~predictions.is_test].price.median()
    assert len(test) > 200
    assert (
        np.log(test.predicted_price / test.price).abs().median()
        < 0.5 * np.log(baseline / test.price).abs().median()
    )


def test_year_built_imputation_beats_median_baseline(spark, supplied):
    predictions = queries.impute_year_built(spark, supplied).toPandas()
    test = predictions.query("split_name == 'test'")
    train_labels = predictions.query("split_name == 'train'").known_year
    assert predictions.predicted_year.between(
        train_labels.min(), train_labels.max()
    ).all()
    assert (test.predicted_year - test.known_year).abs().mean() < 0.6 * (
        train_labels.median() - test.known_year
    ).abs().mean()


def test_land_use_classifier_beats_majority_class_baseline(spark, supplied):
    predictions = queries.classify_land_use(spark, supplied).toPandas()
    test = predictions.query("split_name == 'test'")
    train_labels = predictions.query("split_name == 'train'").known_use
    assert predictions.predicted_use.isin(train_labels).all()
    assert (test.predicted_use != test.known_use).mean() < 0.6 * (
        test.known_use != train_labels.mode()[0]
    ).mean()


def test_land_use_classifier_predicts_rarest_of_many_classes(spark):
    rows = [(f"U{i % 130}", str(1_000 + i % 7)) for i in range(130 * 21)] + [
        ("RT60", "90000")
    ] * 20
    buildings_df = table(
        spark,
        "asmt_building",
        "property_land_use_stnd_code building_area_sq_ft",
        [*rows, (None, "95000")],
    )
    predictions_df = buildings.classify_land_use(
        {"asmt_building": buildings_df, "asmt_main": table(spark, "asmt_main")}
    )
    assert collect_sorted_rows(
        predictions_df.where("predicted_use = 'RT60'"), "known_use"
    ) == [("RT60",)] * 20 + [(None,)]


def test_deeds_are_scored_when_all_price_codes_are_null(spark, odd):
    tables = alter_holdout_rows(
        DataFolder(spark, odd),
        "trans_main",
        "sales_price_amount_stnd_code",
        "true",
        "NULL",
    )
    assert set(
        collect_sorted_rows(
            valuation.score_non_market_deeds(tables), "split_name", "score"
        )
    ) == {("missing", 0.5)}


def test_non_market_deeds_score_higher(spark, supplied):
    predictions = queries.score_non_market_deeds(spark, supplied).toPandas()
    test = predictions.query("split_name == 'test'")
    market_scores, non_market_scores = (
        scores.to_numpy() for _, scores in test.groupby("non_market").score
    )
    assert predictions.score.between(0, 1).all()
    assert np.greater.outer(non_market_scores, market_scores).mean() > 0.9


def test_submarket_clusters_are_compact_and_deterministic(spark, supplied):
    feature_exprs = ", ".join(
        number(name) for name in ("building_area_sq_ft", "lot_size_acres", "tax_amount")
    )
    features_sql = f"""
        WITH {ENTITIES} SELECT {PARCEL}, exp({year("year_built")} / 1000), {feature_exprs}
        FROM parcels JOIN {latest_per_key("asmt_building", "row_id", order="seq")} USING (row_id)"""
    raw_features = (
        run_sql(features_sql, supplied).to_pandas().set_index(PARCEL).sort_index()
    )
    features = np.log(raw_features[(raw_features > 0).all(axis=1)])
    features = (features - features.mean()) / features.std(ddof=0)

    assignments = collect_sorted_rows(queries.housing_submarkets(spark, supplied))
    parcels, cluster_ids = map(np.array, zip(*assignments))
    assert list(parcels) == list(features.index) and set(cluster_ids) == set(range(8))
    squared_distances = (
        (features.to_numpy()[:, None] - features.groupby(cluster_ids).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() > 0.98
    assert (
        squared_distances[range(len(cluster_ids)), cluster_ids].sum()
        < 0.4 * (features.to_numpy() ** 2).sum()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(queries.housing_submarkets(spark, supplied))
            == assignments
        )


@pytest.mark.parametrize(
    ("model", "column", "value"),
    [
        (buildings.impute_year_built, "year_built", "'2099'"),
        (buildings.classify_land_use, "property_land_use_stnd_code", "'RC20'"),
    ],
    ids=["year_built", "land_use"],
)
def test_building_predictions_cover_edge_cases_without_label_leakage(
    spark, odd, model, column, value
):
    data = DataFolder(spark, odd)
    altered_tables = alter_holdout_rows(
        data, "asmt_building", column, "row_id RLIKE '[012]$'", value
    )
    before, after = (
        {row[0]: row[-1] for row in model(tables).collect()}
        for tables in (data, altered_tables)
    )
    assert before == after
    assert len(before) == data["asmt_building"].count() and None not in before.values()


def test_deed_scores_cover_edge_cases_without_label_leakage(spark, odd):
    data = DataFolder(spark, odd)
    altered_tables = alter_holdout_rows(
        data,
        "trans_main",
        "sales_price_amount_stnd_code",
        "trans_id RLIKE '[05]$'",
        "'NM'",
    )
    before = collect_sorted_rows(
        valuation.score_non_market_deeds(data), "trans_id", "score"
    )
    after = collect_sorted_rows(
        valuation.score_non_market_deeds(altered_tables), "trans_id", "score"
    )
    deeds = run_sql(
        f"WITH {ENTITIES} FROM documents WHERE data_class_stnd_code = 'D' AND price IS NOT NULL",
        odd,
    )
    assert before == after
    assert len(before) == deeds.num_rows and all(0 <= score <= 1 for _, score in before)


def test_parcel_valuations_cover_edge_cases_without_label_leakage(spark, odd):
    data = DataFolder(spark, odd)
    altered_sales_df = sales(data).withColumn(
        "price", F.expr(f"if({PARCEL} RLIKE '[05]$', 7 * price, price)")
    )
    before = collect_sorted_rows(
        valuation.predict_parcel_values(sales(data), data), PARCEL, "predicted_price"
    )
    after = collect_sorted_rows(
        valuation.predict_parcel_values(altered_sales_df, data),
        PARCEL,
        "predicted_price",
    )
    assert before == after
    assert (
        len(before)
        == run_sql(
            f"WITH {ENTITIES} FROM parcels SEMI JOIN sales USING ({PARCEL})", odd
        ).num_rows
    )
    assert all(0 < price < np.inf for _, price in before)
