"""Tests that sketches, sampling and bootstrap resampling stay within their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from platbook.market.prices import sample_median_ranks
from platbook.market.queries import approx_price_quantiles, bootstrap_price_intervals
from platbook.plans.sql import ENTITIES
from platbook.quality.queries import approx_distinct_parcels, stratified_parcel_sample
from platbook.quality.sampling import (
    SAMPLED_PARCELS_TABLE,
    sample_parcels,
    store_sample,
)
from platbook.records import LOCATION_TABLES, PARCEL, RECORD_TABLES
from platbook.sources.data_folder import DataFolder
from platbook.storage.table_store import TableStore
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql, table


def query_as_dict(select_sql: str, data_dir: str) -> dict:
    """Run a query against the entity CTEs and return its last column, keyed by a tuple of the other columns."""
    rows = (
        list(row.values())
        for row in run_sql(f"WITH {ENTITIES} {select_sql}", data_dir).to_pylist()
    )
    return {tuple(row[:-1]): row[-1] for row in rows}


def test_approx_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = query_as_dict(
        """SELECT fips, coalesce(year(recorded_on)::VARCHAR, 'all'), list(price) FROM documents
           WHERE data_class_stnd_code = 'D' AND fips IS NOT NULL AND recorded_on IS NOT NULL AND price >= 1000
           GROUP BY fips, ROLLUP (year(recorded_on))""",
        data_dir,
    )
    estimates = approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for row in estimates:
        prices = np.array(groups[row.fips, row.period_name])
        quantile = row.percent_point / 100
        assert row.deed_count == len(prices) and row.price in prices
        assert (prices < row.price).mean() <= quantile + 0.01 and (
            prices <= row.price
        ).mean() >= quantile - 0.01


def test_approx_distinct_parcels_is_within_tolerance_at_every_grain(spark, data_dir):
    groups = query_as_dict(
        f"""SELECT property_zip, year(recorded_on), list({PARCEL}) FROM trans_property JOIN documents USING (trans_id)
            WHERE property_zip || {PARCEL} IS NOT NULL AND recorded_on IS NOT NULL
            GROUP BY CUBE (property_zip, year(recorded_on))""",
        data_dir,
    )
    grains = {
        (False, False): "zip_year",
        (False, True): "zip",
        (True, False): "year",
        (True, True): "all",
    }
    estimates = approx_distinct_parcels(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        parcels = groups[row.property_zip, row.recording_year]
        assert row.grain == grains[row.property_zip is None, row.recording_year is None]
        assert row.row_count == len(parcels)
        assert row.parcel_estimate == pytest.approx(len(set(parcels)), rel=0.04, abs=1)


def test_bootstrap_intervals_are_within_theoretical_bounds(spark, data_dir):
    groups = query_as_dict(
        "SELECT fips, sale_year, list(price) FROM sales WHERE fips IS NOT NULL GROUP BY ALL HAVING count(*) >= 10",
        data_dir,
    )
    intervals = collect_sorted_rows(bootstrap_price_intervals(spark, data_dir))
    assert len(intervals) == len(groups) > 0
    for fips, year, size, median, ci_low, ci_high in intervals:
        prices = np.sort(groups[fips, year])
        ranks = (size + 1) / 2 + np.array([-1.7, -0.3, 0.3, 1.7]) * math.sqrt(size)
        lower_bounds, upper_bounds = (
            prices[round_fn(ranks).clip(1, size).astype(int) - 1]
            for round_fn in (np.floor, np.ceil)
        )
        assert (size, median) == (len(prices), pytest.approx(np.median(prices)))
        assert (
            lower_bounds[0] <= ci_low <= upper_bounds[1]
            and lower_bounds[2] <= ci_high <= upper_bounds[3]
        )


def test_bootstrap_is_deterministic_per_seed(spark, odd):
    first_run, same_seed_run, other_seed_run = (
        collect_sorted_rows(bootstrap_price_intervals(spark, odd, seed))
        for seed in (1, 1, 2)
    )
    assert first_run == same_seed_run != other_seed_run


@pytest.mark.parametrize("size", [1, 2, 10, 11])
def test_sampled_median_ranks_match_full_resampling_distribution(size):
    resamples = np.sort(np.random.default_rng(1).integers(1, size + 1, (100_000, size)))
    expected = resamples[:, [(size - 1) // 2, size // 2]]
    actual = sample_median_ranks(size, len(expected), seed=2)
    frequencies = [
        np.bincount((ranks - 1) @ [size, 1], minlength=size**2) / len(expected)
        for ranks in (expected, actual)
    ]
    assert np.abs(frequencies[0] - frequencies[1]).max() < 0.007


def test_stratified_sample_selects_ten_percent_per_zip_without_bias(spark, data_dir):
    strata = query_as_dict(
        f"SELECT property_zip, list({PARCEL}) FROM parcels WHERE property_zip IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    sampled, relative_ranks = defaultdict(list), []
    for zip_code, draw_no, parcel, size, weight in collect_sorted_rows(
        stratified_parcel_sample(spark, data_dir)
    ):
        stratum = sorted(strata[zip_code,])
        assert parcel not in sampled[zip_code,]
        sampled[zip_code,].append(parcel)
        assert (draw_no, size, weight) == (
            len(sampled[zip_code,]),
            len(stratum),
            len(stratum) / math.ceil(size / 10),
        )
        relative_ranks.append((stratum.index(parcel) + 0.5) / size)
    assert all(
        len(sampled[key]) == math.ceil(len(stratum) / 10)
        for key, stratum in strata.items()
    )
    assert abs(np.mean(relative_ranks) - 0.5) < 1.5 / math.sqrt(len(relative_ranks))


def test_sample_depends_on_seed_but_not_row_order(spark):
    def collect_sample(parcel_ids, seed: int) -> list[tuple]:
        parcels = table(
            spark,
            "asmt_main",
            f"{PARCEL} property_zip",
            [(str(parcel_id), "32003") for parcel_id in parcel_ids],
        )
        return collect_sorted_rows(sample_parcels({"asmt_main": parcels}, 0.07, seed))

    baseline = collect_sample(range(100), seed=1)
    assert len(baseline) == 7
    assert (
        collect_sample(reversed(range(100)), seed=1)
        == baseline
        != collect_sample(range(100), seed=2)
    )


def test_stored_sample_contains_all_records_for_sampled_parcels(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store_sample(DataFolder(spark, odd), store, share=0.3)
    sampled_ids = tuple(
        row[PARCEL] for row in store.read(SAMPLED_PARCELS_TABLE).collect()
    )
    for name, spec in RECORD_TABLES.items():
        location_sql = (
            f"FROM {LOCATION_TABLES[spec.key]} WHERE {PARCEL} IN {sampled_ids}"
        )
        related_sql = (
            f"FROM {name} WHERE {spec.key} IN (SELECT {spec.key} {location_sql})"
        )
        assert (
            assert_matches_sql(
                store.read(name),
                location_sql if name in LOCATION_TABLES.values() else related_sql,
                odd,
            )
            > 0
        )
