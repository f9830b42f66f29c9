"""Search operators that avoid all-pairs comparisons match the brute-force results."""

import random
from datetime import date, timedelta

import pytest

from platbook.operators import edit_distance, proximity, ring_counts
from platbook.operators.components import connected_components
from platbook.operators.density import density_clusters
from platbook.operators.edit_distance import find_closest_matches
from platbook.operators.frames import create_literal_df
from platbook.operators.proximity import Reach, nearby_pairs, nearest
from platbook.operators.temporal import flag_nearby_dates
from platbook.records import LATITUDE, LONGITUDE, PARCEL
from platbook.spatial.neighbourhoods import count_nearby_foreclosures
from tests import brute_force
from tests.support import collect_sorted_rows, sort_rows, capture_stored_plans

POINT_TYPE = "struct<lat: double, lon: double>"

# A typical location plus edge cases: the equator at the prime meridian, the antimeridian, high latitude and both poles.
COORDINATES = [
    (25.0, -90.0),
    (0.0, 0.0),
    (-16.5, 180.0),
    (85.0, 30.0),
    (90.0, 0.0),
    (-90.0, 0.0),
]


def scatter(
    rng: random.Random, centre: tuple[float, float], max_degrees: float
) -> tuple[float, float]:
    lat, lon = (value + rng.uniform(-max_degrees, max_degrees) for value in centre)
    if abs(centre[0]) == 90:
        return centre[0] * (1 - rng.uniform(0, max_degrees) / 90), rng.uniform(
            -180, 180
        )
    return lat, (lon + 180) % 360 - 180


def capture_row_counts(monkeypatch, module, *function_names: str) -> list[int]:
    """Patch the named functions and return a list that records the row count of each DataFrame they return."""
    counts = []
    for name in function_names:

        def counting_wrapper(*args, original=getattr(module, name)):
            df = original(*args)
            counts.append(df.count())
            return df

        monkeypatch.setattr(module, name, counting_wrapper)
    return counts


@pytest.mark.parametrize(
    "last_edges", [0, 100], ids=["contracted to the end", "finished in one task"]
)
def test_connected_components_on_long_chain_large_star_and_random_edges(
    spark, last_edges
):
    randrange = random.Random(1).randrange
    edges = [(i, i + 1) for i in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1400)
    ]
    edges += [(randrange(2000, 2300), randrange(2000, 2300)) for _ in range(150)] + [
        (1, 0),
        (5000, 5000),
    ]
    actual = {}
    for node, component in connected_components(
        create_literal_df(spark, edges, "a int, b int"), last_edges
    ).collect():
        actual.setdefault(component, []).append(node)
    expected = set(
        brute_force.components(edge for edge in edges if edge[0] != edge[1]).values()
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual.items())


def test_closest_matches_agree_with_brute_force(spark):
    rng = random.Random(1)

    def generate_texts(count: int) -> set[tuple[int, str]]:
        return {
            (rng.randrange(2), "".join(rng.choices("abcé🏠", k=rng.randrange(11))))
            for _ in range(count)
        }

    probes = generate_texts(300)
    targets = generate_texts(80)
    expected = []
    for block, text in probes:
        distances = {
            match: brute_force.edit_distance(text, match)
            for target_block, match in targets
            if target_block == block
        }
        min_distance = min(3, *distances.values())
        expected += [
            (block, text, match, distance)
            for match, distance in distances.items()
            if distance == min_distance
        ]
    dfs = (
        create_literal_df(spark, rows, "block int, text string")
        for rows in (probes, targets)
    )
    assert collect_sorted_rows(find_closest_matches(*dfs, ["block"], 3)) == sort_rows(
        expected
    )
    assert {row[-1] for row in expected} == {0, 1, 2, 3}


@pytest.mark.parametrize(("before", "after"), [(0, 14), (30, 30), (0, 0)])
def test_nearby_dates(spark, before, after):
    rng = random.Random(1)
    rows, other_rows = (
        [
            (rng.randrange(25), date(1969, 10, 1) + timedelta(rng.randrange(200)))
            for _ in range(count)
        ]
        for count in (1500, 80)
    )
    expected = [
        (
            key,
            day,
            any(
                key == other_key and -before <= (other_day - day).days <= after
                for other_key, other_day in other_rows
            ),
        )
        for key, day in rows
    ]
    dfs = (
        create_literal_df(spark, records, "key int, day date")
        for records in (rows, other_rows)
    )
    assert collect_sorted_rows(
        flag_nearby_dates(*dfs, "key", "day", before, after, "flag")
    ) == sort_rows(expected)


def test_nearby_pairs_handles_coordinate_edge_cases(spark):
    rng = random.Random(1)
    points = list(
        enumerate(
            scatter(rng, centre, 0.003) for centre in COORDINATES for _ in range(70)
        )
    )
    pairs = [
        (a, b, brute_force.metres_between(point_a, point_b))
        for a, point_a in points
        for b, point_b in points
    ]
    df = create_literal_df(spark, points, f"id int, point {POINT_TYPE}")
    actual = collect_sorted_rows(
        nearby_pairs(df, df, Reach(120)), "id", "site.id", "distance_m"
    )
    assert actual == [pair for pair in pairs if pair[2] <= 120]


def test_nearby_pairs_skips_same_owner_pairs_for_hot_owner(spark, monkeypatch):
    rows = [(i, "resort" if i else "house", (25.0, -90.0)) for i in range(101)]
    df = create_literal_df(spark, rows, f"id int, owner string, point {POINT_TYPE}")
    join_counts = capture_row_counts(monkeypatch, proximity, "splittable_join")
    assert nearby_pairs(df, df, Reach(10)).count() == 2 * 100
    assert join_counts[-1] == 2 * 100 + 1


@pytest.mark.parametrize(
    "crowd", [5, 10_000], ids=["narrow searches first", "one search"]
)
def test_nearest_returns_earlier_sites_of_other_owners(spark, crowd):
    rng = random.Random(1)
    locations = [
        (f"house {i}", scatter(rng, COORDINATES[0], 0.004)) for i in range(120)
    ]
    locations += [("resort", COORDINATES[0])] * 150 + [
        ("resort", scatter(rng, COORDINATES[0], 0.00002)) for _ in range(20)
    ]
    locations += [(f"flat {i % 9}", (25.0001, -90.0)) for i in range(200)]
    days = [
        date(2020, 1, 1) + timedelta(offset)
        for offset in (0, 1, 2, 9, 200, 365, 366, 367, 800)
    ]
    rows = [
        (row_id, owner, point, rng.choice(days))
        for row_id, (owner, point) in enumerate(locations)
    ]
    # Simulate a high-rise: many units at the same coordinates, with near-daily sales.
    rows += [
        (1000 + n, f"unit {n % 40}", (25.003, -90.0), days[0] + timedelta(n // 2))
        for n in range(400)
    ]
    expected = []
    for row_id, owner, point, day in rows:
        ranked = sorted(
            (brute_force.metres_between(point, other_point), day - other_day, other_id)
            for other_id, other_owner, other_point, other_day in rows
            if other_owner != owner and 1 <= (day - other_day).days <= 365
        )
        expected += [
            (row_id, rank, site[2])
            for rank, site in enumerate(ranked[:3], 1)
            if site[0] <= 200
        ]
    df = create_literal_df(
        spark, rows, f"id int, owner string, point {POINT_TYPE}, day date"
    )
    assert (
        collect_sorted_rows(
            nearest(df, df, Reach(200, 365), 3, crowd), "id", "rank", "site.id"
        )
        == expected
    )


def test_candidate_pairs_scale_linearly_with_colocated_sales(spark, monkeypatch):
    counts = capture_row_counts(monkeypatch, proximity, "nearby_pairs")
    totals = []
    for size in (4_200, 8_400):
        rows = [
            (
                n,
                f"flat {n // 21}",
                COORDINATES[0],
                date(2020, 1, 1) + timedelta(n * 17 % 365),
            )
            for n in range(size)
        ]
        df = create_literal_df(
            spark, rows, f"id int, owner string, point {POINT_TYPE}, day date"
        )
        actual = collect_sorted_rows(
            nearest(df, df, Reach(500, 365), 5), "id", "rank", "site.id"
        )
        latest_first, expected = (
            sorted(rows, key=lambda row: (-row[3].toordinal(), row[0])),
            [],
        )
        for row_id, owner, _, day in rows[:400]:
            site_ids = [
                row[0] for row in latest_first if row[3] < day and row[1] != owner
            ]
            expected += [
                (row_id, rank, site_id) for rank, site_id in enumerate(site_ids[:5], 1)
            ]
        assert actual[: len(expected)] == expected
        totals.append(sum(counts) - sum(totals))
    assert totals[1] < 2.5 * totals[0]


def test_candidate_pairs_scale_linearly_with_similar_texts_in_one_block(
    spark, monkeypatch
):
    counts = capture_row_counts(monkeypatch, edit_distance, "splittable_join")
    totals = []
    for size in (1_000, 2_000):
        probes_df, targets_df = (
            create_literal_df(
                spark,
                [(1, f"{street} APT {1_000 + n}") for n in range(size)],
                "block int, text string",
            )
            for street in ("MAXY ST", "MAIN ST")
        )
        actual = collect_sorted_rows(
            find_closest_matches(probes_df, targets_df, ["block"], 3),
            "text",
            "match",
            "distance",
        )
        assert actual == [
            (f"MAXY ST APT {unit}", f"MAIN ST APT {unit}", 2)
            for unit in range(1_000, 1_000 + size)
        ]
        totals.append(sum(counts) - sum(totals))
    assert totals[1] < 2.5 * totals[0]


@pytest.mark.parametrize("few", [0, 30])
def test_closest_matches_in_large_blocks_do_not_broadcast_signatures(
    spark, monkeypatch, few
):
    rng = random.Random(2)
    plans = capture_stored_plans(monkeypatch, edit_distance)
    probes, targets = (
        {
            (min(n % 4, 1), "".join(rng.choices("abcé🏠", k=rng.randrange(11))))
            for n in range(count)
        }
        for count in (300, 80)
    )
    expected = []
    for block, text in probes:
        distances = {
            match: brute_force.edit_distance(text, match)
            for target_block, match in targets
            if target_block == block
        }
        min_distance = min(3, *distances.values())
        expected += [
            (block, text, match, distance)
            for match, distance in distances.items()
            if distance == min_distance
        ]
    dfs = (
        create_literal_df(spark, rows, "block int, text string")
        for rows in (probes, targets)
    )
    assert collect_sorted_rows(
        find_closest_matches(*dfs, ["block"], 3, few)
    ) == sort_rows(expected)
    joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Join" in line and "signature" in line
    ]
    assert joins and not any("Broadcast" in line for line in joins)


def foreclosure_counts(
    spark, sales: list[tuple], foreclosures: list[tuple], dense: int
) -> list[tuple]:
    """Return nearby foreclosure counts per sale. Both inputs are lists of (parcel, point, day) tuples."""
    schema = (
        f"trans_id int, {PARCEL} string, point {POINT_TYPE}, sale_date date, price int"
    )
    sales_df = create_literal_df(
        spark, [(trans_id, *sale, 1) for trans_id, sale in enumerate(sales)], schema
    )
    foreclosure_rows = [
        (parcel, *(f"{value:.8f}" for value in point), day)
        for parcel, point, day in foreclosures
    ]
    schema = f"{PARCEL} string, {LATITUDE} string, {LONGITUDE} string, recorded_on date"
    return collect_sorted_rows(
        count_nearby_foreclosures(
            sales_df, create_literal_df(spark, foreclosure_rows, schema), dense=dense
        )
    )


def test_foreclosure_counts_aggregated_by_grid_cell_match_brute_force(spark):
    rng = random.Random(1)
    points = [
        tuple(round(value, 8) for value in scatter(rng, COORDINATES[0], 0.002))
        for _ in range(150)
    ]
    points += [(round(25.0009 + step * 1e-6, 8), -90.0) for step in range(-25, 25)] + [
        COORDINATES[0]
    ] * 50

    def generate_events(count: int) -> list[tuple]:
        parcels = [rng.randrange(len(points)) * (i % 8 > 0) for i in range(count)]
        locations = [
            points[parcel] if parcel > 20 else rng.choice(points) for parcel in parcels
        ]
        days = [
            date(2020, 1, 1) + timedelta(rng.choice([0, 1, 200, 365, 366, 730]))
            for _ in parcels
        ]
        return list(zip(map(str, parcels), locations, days))

    sales = generate_events(300)
    foreclosures = generate_events(900)
    expected = []
    for trans_id, (parcel, point, day) in enumerate(sales):
        recent = [
            event
            for event in foreclosures
            if event[0] != parcel and 1 <= (day - event[2]).days <= 365
        ]
        distances = [
            (other, brute_force.metres_between(point, other_point))
            for other, other_point, _ in recent
        ]
        expected.append(
            (
                trans_id,
                *(
                    len({other for other, distance in distances if distance <= radius})
                    for radius in (100, 250)
                ),
            )
        )
    assert foreclosure_counts(spark, sales, foreclosures, dense=3) == expected


def test_foreclosure_pairs_scale_linearly_with_sales_in_dense_area(spark, monkeypatch):
    counts = capture_row_counts(monkeypatch, ring_counts, "nearby_pairs", "_contents")
    totals = []
    for size in (2_000, 4_000):
        points = [
            scatter(random.Random(seed), COORDINATES[0], 0.0001) for seed in range(size)
        ]
        sales, foreclosures = (
            [(str(n), point, date(2020, month, 1)) for n, point in enumerate(points)]
            for month in (6, 1)
        )
        assert {
            row[1:] for row in foreclosure_counts(spark, sales, foreclosures, dense=64)
        } == {(size - 1, size - 1)}
        totals.append(sum(counts) - sum(totals))
    assert totals[1] < 2.5 * totals[0]


def test_density_clusters(spark):
    rng = random.Random(2)
    points = [
        scatter(rng, centre, 0.004)
        for centre in COORDINATES[:3] + COORDINATES[4:5]
        for _ in range(60)
    ]
    # Dense clusters, some connected only through their outermost points.
    for step in range(30):
        points += [scatter(rng, (40 + 0.00102 * step, 7.0), 0.0001) for _ in range(9)]
    points += [(50.0, 8.0)] * 5 + [(51.0, 8.0)] * 4
    points_by_id = {str(i): point for i, point in enumerate(points)}
    expected = brute_force.dbscan(points_by_id, radius_m=100, min_neighbours=4)
    df = create_literal_df(
        spark, points_by_id.items(), f"id string, point {POINT_TYPE}"
    )
    assert collect_sorted_rows(
        density_clusters(df, radius_m=100, min_neighbours=4)
    ) == sort_rows(expected)
    assert {row[1] for row in expected} == {"core", "border", "noise"}
