"""Tests for parcel clustering, foreclosure hot spots and probabilistic record linkage."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from platbook.functions.sql import letters_and_digits, point
from platbook.linkage import queries
from platbook.linkage.probabilistic import link_properties
from platbook.plans.sql import ENTITIES
from platbook.records import ADDRESS, LATITUDE, LONGITUDE, PARCEL, PARCEL_NUMBER
from platbook.sources.data_folder import DataFolder
from platbook.spatial.queries import foreclosure_hot_spots
from tests import brute_force
from tests.support import collect_sorted_rows, run_sql, sort_rows, table


def query_first_column(statement: str, data_dir: str) -> list:
    return run_sql(statement, data_dir).column(0).to_pylist()


def test_assemblages(spark, data_dir):
    multi_parcel_sql = f"WITH {ENTITIES} SELECT list({PARCEL}) FROM covered GROUP BY trans_id HAVING count(*) > 1"
    groups = brute_force.components(query_first_column(multi_parcel_sql, data_dir))
    expected = [(parcel, min(group), len(group)) for parcel, group in groups.items()]
    assert collect_sorted_rows(queries.parcel_assemblages(spark, data_dir)) == sorted(
        expected
    )


def test_identity_clusters(spark, data_dir):
    records_sql = f"(FROM (FROM asmt_main UNION ALL BY NAME FROM trans_property) WHERE {PARCEL} IS NOT NULL)"
    shared_key_queries = [
        f"SELECT list({PARCEL}) FROM {records_sql} WHERE property_zip || {key} IS NOT NULL GROUP BY property_zip, {key}"
        for key in map(letters_and_digits, (PARCEL_NUMBER, ADDRESS))
    ]
    clusters = brute_force.components(
        query_first_column(
            " UNION ".join(
                [*shared_key_queries, f"SELECT [{PARCEL}] FROM {records_sql}"]
            ),
            data_dir,
        )
    )
    assessed_ids = set(query_first_column(f"SELECT {PARCEL} FROM asmt_main", data_dir))
    expected = [
        (parcel, min(cluster & assessed_ids or cluster), len(cluster))
        for parcel, cluster in clusters.items()
    ]
    assert collect_sorted_rows(
        queries.parcel_identity_clusters(spark, data_dir)
    ) == sorted(expected)


def test_foreclosure_hot_spots(spark, data_dir):
    foreclosures_sql = f"""
        WITH {ENTITIES}
        SELECT {PARCEL} AS id, unnest(first(place ORDER BY p.seq))
        FROM (SELECT *, {point()} AS place FROM trans_property) p JOIN documents USING (trans_id)
        WHERE data_class_stnd_code = 'F' AND id IS NOT NULL AND place IS NOT NULL GROUP BY id"""
    points = {
        row["id"]: (row["lat"], row["lon"])
        for row in run_sql(foreclosures_sql, data_dir).to_pylist()
    }
    assert collect_sorted_rows(foreclosure_hot_spots(spark, data_dir)) == sort_rows(
        brute_force.dbscan(points, 100, 4)
    )


def test_linkage_recovers_masked_ids_with_calibrated_probabilities(spark, supplied):
    data = DataFolder(spark, supplied)
    linked = data["trans_property"].join(data["asmt_main"], PARCEL, "left_semi")
    holdout = dict(
        random.Random(1).sample(collect_sorted_rows(linked, "seq", PARCEL), 800)
    )
    masked = data["trans_property"].withColumns(
        {
            PARCEL: F.when(~F.col("seq").isin(*holdout), F.col(PARCEL)),
            PARCEL_NUMBER: F.when(F.col("seq") % 2 == 0, F.col(PARCEL_NUMBER)),
        }
    )
    links = [
        row
        for row in link_properties(dict(data) | {"trans_property": masked}).collect()
        if row.seq in holdout
    ]
    outcomes = Counter(
        (row.matched_parcel_id == holdout[row.seq], (row.match_probability or 0) > 0.9)
        for row in links
    )
    num_correct = outcomes[True, True] + outcomes[True, False]
    assert len(links) == len(holdout)
    assert num_correct > 0.95 * len(holdout)
    assert outcomes[False, True] < 0.01 * len(holdout)
    assert sum(row.match_probability or 0 for row in links) == pytest.approx(
        num_correct, rel=0.03
    )


def test_linkage_disambiguates_colocated_apartments_by_misspelled_address(
    spark, supplied
):
    data = DataFolder(spark, supplied)
    columns = f"seq {PARCEL} property_zip {ADDRESS} {LATITUDE} {LONGITUDE}"

    def add_apartments(table_name: str, street: str, has_parcel_id: bool):
        apartments = [
            (
                -n,
                f"F{n}" if has_parcel_id else None,
                "32003",
                f"7 {street} APT {n}",
                "9.5",
                "9.5",
            )
            for n in range(1, 41)
        ]
        return data[table_name].union(table(spark, table_name, columns, apartments))

    assessments = add_apartments("asmt_main", "TOWER RD", True)
    properties = add_apartments("trans_property", "TOWAR RD", False)
    links = link_properties(
        {"asmt_main": assessments, "trans_property": properties}
    ).filter("seq < 0")
    assert collect_sorted_rows(links, "seq", "matched_parcel_id") == [
        (-n, f"F{n}") for n in range(40, 0, -1)
    ]


def test_linkage_returns_one_row_per_unlinked_property(spark, odd):
    links = queries.probabilistic_parcel_links(spark, odd).collect()
    unlinked = query_first_column(
        f"SELECT seq FROM trans_property ANTI JOIN asmt_main USING ({PARCEL})", odd
    )
    assert sorted(row.seq for row in links) == sorted(unlinked)
    assert all(
        (
            0 <= row.match_probability <= 1
            if row.candidate_count
            else not row.matched_parcel_id
        )
        for row in links
    )
