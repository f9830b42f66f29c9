"""Exact density-based clustering (DBSCAN) of geographic points."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.geo import to_cartesian_m, rounded_distance_m
from platbook.operators.components import connected_components
from platbook.operators.proximity import Reach, nearby_pairs
from platbook.operators.skew import splittable_join
from platbook.storage.scratch import materialize


def density_clusters(items: DataFrame, radius_m: int, min_neighbours: int) -> DataFrame:
    """Label each item (``id``, ``point``) with its ``kind`` (core, border or noise) and its ``cluster``.

    A cluster's id is its smallest core id. A border item is assigned the lowest cluster id within the radius.

    Items are aggregated by point, and points are bucketed into cubes small enough that all points in a cube are
    neighbours. A ``full`` cube has enough items to make all of them core without pairwise comparisons.
    Neighbours are computed only for points in the remaining sparse cubes, and few of those lie near any location.
    """
    items, reach = materialize(items), Reach(radius_m)
    points = _assign_points_to_cubes(items, radius_m, min_neighbours)
    neighbour_pairs = materialize(
        nearby_pairs(points.filter("NOT full"), points, reach).selectExpr(
            "point", "cube", "site.point AS neighbour", "site.items AS neighbour_items"
        )
    )
    neighbour_counts = neighbour_pairs.groupBy("point").agg(
        F.sum("neighbour_items").alias("around")
    )
    core_points = materialize(
        points.join(neighbour_counts, "point", "left")
        .filter(f"full OR around > {min_neighbours}")
        .select("point", "cube", "first_id")
    )
    core_neighbours = neighbour_pairs.join(
        core_points.selectExpr("point AS neighbour", "cube AS core_cube"), "neighbour"
    )
    edges = core_neighbours.join(core_points, "point", "left_semi").selectExpr(
        "cube AS a", "core_cube AS b"
    )
    cluster_ids = _assign_cluster_ids(
        core_points, edges.union(_find_connected_cubes(points.filter("full"), radius_m))
    )

    core_cubes = core_points.selectExpr("point", "cube", "true AS core")
    candidate_cubes = core_cubes.union(
        core_neighbours.selectExpr("point", "core_cube", "false")
    )
    point_labels = (
        splittable_join(candidate_cubes, cluster_ids, ["cube"])
        .groupBy("point")
        .agg(
            F.expr("if(max(core), 'core', 'border') AS kind"),
            F.min("cluster").alias("cluster"),
        )
    )
    labelled = splittable_join(items, point_labels, ["point"], "left")
    return labelled.selectExpr("id", "coalesce(kind, 'noise') AS kind", "cluster")


def _assign_points_to_cubes(
    items: DataFrame, radius_m: int, min_neighbours: int
) -> DataFrame:
    side_m = radius_m / math.sqrt(3)
    cube_id = F.concat_ws(
        ",", *(F.floor(axis / side_m) for axis in to_cartesian_m("point"))
    )
    points = items.groupBy("point").agg(
        F.count("*").alias("items"), F.min("id").alias("first_id")
    )
    cubes = items.groupBy(cube_id.alias("cube")).agg(
        (F.count("*") > min_neighbours).alias("full")
    )
    return materialize(
        splittable_join(points.withColumn("cube", cube_id), cubes, ["cube"])
    )


def _find_connected_cubes(points: DataFrame, radius_m: int) -> DataFrame:
    """Return the cube pairs (``a``, ``b``) where a point in one cube is a neighbour of a point in the other.

    Comparing against one representative point per cube confirms or rules out most pairs. The rest use a semi
    join, which short-circuits on a point's first neighbour.
    """
    squared_spans = [
        F.pow(F.max(axis) - F.min(axis), 2) for axis in to_cartesian_m("point")
    ]
    representatives = points.groupBy("cube").agg(
        F.min("point").alias("point"), F.sqrt(sum(squared_spans)).alias("extent")
    )
    candidate_pairs = materialize(
        nearby_pairs(points, representatives, Reach(2 * radius_m + 2))
        .filter(f"cube < site.cube AND distance_m <= {radius_m + 2} + site.extent")
        .selectExpr("point", "cube AS a", "site.cube AS b", "distance_m")
    )
    confirmed_pairs = (
        candidate_pairs.filter(f"distance_m <= {radius_m}").select("a", "b").distinct()
    )
    unresolved_pairs = splittable_join(
        candidate_pairs, confirmed_pairs, ["a", "b"], "left_anti"
    )
    other_points = points.selectExpr("cube", "point AS other")
    is_neighbour = (F.col("b") == F.col("cube")) & (
        rounded_distance_m("point", "other") <= radius_m
    )
    return confirmed_pairs.union(
        unresolved_pairs.join(other_points, is_neighbour, "left_semi").select("a", "b")
    )


def _assign_cluster_ids(core_points: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``cluster`` of each ``cube`` that contains a core point."""
    components = connected_components(edges).withColumnRenamed("node", "cube")
    cubes = materialize(
        core_points.groupBy("cube")
        .agg(F.min("first_id").alias("first_id"))
        .join(components, "cube", "left")
        .withColumn("component", F.coalesce("component", "cube"))
    )
    clusters = cubes.groupBy("component").agg(F.min("first_id").alias("cluster"))
    return splittable_join(cubes, clusters, ["component"]).select("cube", "cluster")
