"""Exact counts of sites within given radii of query points, without joining to every site in dense areas.

A site has a ``point`` and is active from the day after its ``day`` through its ``last_day``. Sites in dense areas
are indexed in a hierarchy of cubes with pre-aggregated daily counts. A cube that crosses no radius boundary is
counted or skipped as a whole, so per-site distances are needed only near a boundary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.geo import to_cartesian_m, rounded_distance_m
from platbook.operators.frames import union_all
from platbook.operators.proximity import Reach, nearby_pairs
from platbook.operators.skew import splittable_join
from platbook.storage.scratch import materialize

# A cube is dense if it has more than this many sites in one period.
DENSE_CUBE_THRESHOLD = 64

_CUBE_SIDES_M = (128, 32, 8, 2, 0.5)
_ROUNDING_MARGIN_M = 1.1


def count_in_rings(
    probes: DataFrame,
    sites: DataFrame,
    radii_m: Sequence[int],
    days: int,
    dense: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """Count the active sites within each radius as ``within_<radius>``, per distinct probe ``point`` and ``day``.

    Probes with no sites nearby are omitted. Sites must be active for at most ``days`` days. Both inputs are read
    several times.
    """
    levels = _build_cube_hierarchy(
        sites.select("point", "day", "last_day"), days, dense
    )
    sparse_sites, cubes, _ = levels[0]
    counts = [
        _count_individual_sites(
            nearby_pairs(probes, sparse_sites, Reach(max(radii_m), days))
        )
    ]
    pairs = nearby_pairs(
        probes, cubes, Reach(max(radii_m) + 2 * _CUBE_SIDES_M[0], 2 * days)
    )
    crosses_boundary = " OR ".join(
        f"abs(distance_m - {radius}) < site.extent" for radius in radii_m
    )
    for (_, _, daily_counts), (sparse_sites, cubes, _) in zip(levels, levels[1:]):
        resolved_pairs = pairs.filter(f"NOT ({crosses_boundary})").selectExpr(
            "point", "day", "distance_m", "site.cube"
        )
        counts.append(
            splittable_join(resolved_pairs, daily_counts, ["cube", "day"]).drop("cube")
        )
        boundary_pairs = materialize(
            pairs.filter(crosses_boundary).selectExpr(
                "point", "day", "site.cube AS parent"
            )
        )
        counts.append(_count_individual_sites(_contents(boundary_pairs, sparse_sites)))
        pairs = _contents(boundary_pairs, cubes)
    sums = (
        F.expr(f"sum(if(distance_m <= {radius}, sites, 0)) AS within_{radius}")
        for radius in radii_m
    )
    return union_all(counts).groupBy("point", "day").agg(*sums)


def _build_cube_hierarchy(
    sites: DataFrame, days: int, dense: int
) -> list[tuple[DataFrame, DataFrame, DataFrame | None]]:
    """Return (sites outside dense cubes, dense cubes, daily cube counts) for each level, from coarsest to finest."""
    sites = sites.withColumn("parent", F.lit(""))
    levels = []
    for side_m in _CUBE_SIDES_M:
        grid_coords = (F.floor(axis / side_m) for axis in to_cartesian_m("point"))
        sites = sites.withColumn(
            "cube", F.concat_ws(",", F.floor(F.unix_date("day") / days), *grid_coords)
        )
        diagonal = F.sqrt(
            sum(F.pow(F.max(axis) - F.min(axis), 2) for axis in to_cartesian_m("point"))
        )
        # A cube with one distinct point, such as a block of flats, has an exact distance and is never expanded.
        extent = (
            F.when(F.min("point") == F.max("point"), 0)
            .otherwise(diagonal + _ROUNDING_MARGIN_M)
            .alias("extent")
        )
        cubes = sites.groupBy("parent", "cube").agg(
            F.count("*").alias("size"),
            F.min("point").alias("point"),
            F.min("day").alias("day"),
            extent,
        )
        cubes = materialize(cubes.filter(f"size > {dense}"))
        if cubes.isEmpty():
            break
        dense_sites = materialize(splittable_join(sites, cubes, ["cube"], "left_semi"))
        levels.append(
            (
                splittable_join(sites, cubes, ["cube"], "left_anti"),
                cubes,
                _count_sites_by_day(dense_sites),
            )
        )
        sites = splittable_join(
            dense_sites, cubes.filter("extent > 0"), ["cube"], "left_semi"
        )
        sites = sites.withColumn("parent", F.col("cube"))
    return [*levels, (sites, cubes.limit(0), None)]


def _count_sites_by_day(sites: DataFrame) -> DataFrame:
    """Count the active ``sites`` per cube and day, omitting days with none.

    A cube spans two periods, which bounds the size of its window partition.
    """
    cube_window = Window.partitionBy("cube").orderBy("day")
    return (
        sites.selectExpr(
            "cube", "stack(2, day + 1, 1, last_day + 1, -1) AS (day, change)"
        )
        .groupBy("cube", "day")
        .agg(F.sum("change").alias("change"))
        .select(
            "cube",
            "day",
            F.sum("change").over(cube_window).alias("sites"),
            F.lead("day").over(cube_window).alias("next"),
        )
        .filter("sites > 0")
        .selectExpr("cube", "explode(sequence(day, next - 1)) AS day", "sites")
    )


def _contents(boundary_pairs: DataFrame, children: DataFrame) -> DataFrame:
    pairs = splittable_join(
        boundary_pairs, children.selectExpr("parent", "struct(*) AS site"), ["parent"]
    )
    return pairs.withColumn("distance_m", rounded_distance_m("point", "site.point"))


def _count_individual_sites(pairs: DataFrame) -> DataFrame:
    active_pairs = pairs.filter("day > site.day AND day <= site.last_day")
    return active_pairs.selectExpr("point", "day", "distance_m", "1L AS sites")
