"""Exact radius and nearest-neighbour searches with an optional lookback window.

*Probes* are the query rows and *sites* are the candidates. Both have a ``point``, plus a ``day`` if the search has
a lookback window. They are equi-joined on grid cells, with each probe exploded to four cells and two periods.

Rows may have an ``owner``, in which case same-owner pairs are excluded. The sites of a cell's dominant owner go in
a separate join bucket (``lane``), which that owner's probes skip. This avoids a quadratic self-join for an owner
such as a resort with a million sales, and needs at most two buckets per cell.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.geo import EARTH_RADIUS_M, rounded_distance_m
from platbook.operators.frames import union_all
from platbook.operators.skew import splittable_join
from platbook.operators.versions import top_n_per_group
from platbook.storage.scratch import materialize

# An owner is dominant in a cell if its site count exceeds both this threshold and half the cell's total.
HOT_OWNER_THRESHOLD = 20

# A cell is hot for a probe if it has more than this many sites outside the bucket of the probe's owner.
HOT_CELL_THRESHOLD = 1_000

_CELL_KEYS = ["band", "sector", "period"]


@dataclass(frozen=True)
class Reach:
    """Search bounds: within ``metres`` (rounded to the nearest metre) and, optionally, 1 to ``days`` days earlier."""

    metres: int
    days: int | None = None

    def narrower(self) -> list["Reach"]:
        """Return tighter bounds, smallest first. Sites within each bound rank ahead of all sites outside it."""
        same_point_last_week = [Reach(0, 7)] if self.days and self.days > 7 else []
        return [
            *same_point_last_week,
            *(Reach(self.metres // factor, self.days) for factor in (64, 16, 4)),
        ]


def nearby_pairs(
    probes: DataFrame,
    sites: DataFrame,
    reach: Reach,
    hot_cells: DataFrame | None = None,
) -> DataFrame:
    """Join each probe to every ``site`` within ``reach``, excluding same-owner pairs, and add ``distance_m``.

    Pass precomputed ``hot_cells`` to avoid recounting the sites per cell.
    """
    probe_cells = _explode_probes_to_cells(probes, reach)
    site_cells = _assign_sites_to_cells(sites, reach)
    join_keys = _CELL_KEYS
    has_owner = "owner" in sites.columns
    if has_owner and hot_cells is None:
        hot_cells = _find_hot_cells(sites, reach)
    if (
        has_owner
        and not (dominated_cells := hot_cells.filter("lane_size > 0")).isEmpty()
    ):
        probe_buckets = F.expr(
            "explode(if(lane_size IS NULL OR owner = lane, array(false), array(false, true)))"
        )
        probe_cells = splittable_join(
            probe_cells, dominated_cells, _CELL_KEYS, "left"
        ).withColumn("in_lane", probe_buckets)
        is_dominant_owner = F.expr("(site.owner = lane) IS TRUE")
        site_cells = splittable_join(
            site_cells, dominated_cells, _CELL_KEYS, "left"
        ).select(*_CELL_KEYS, "site", is_dominant_owner.alias("in_lane"))
        join_keys = [*_CELL_KEYS, "in_lane"]
    pairs = splittable_join(probe_cells, site_cells, join_keys).filter(
        "(owner = site.owner) IS NOT TRUE" if has_owner else "true"
    )
    if reach.days:
        pairs = pairs.filter(f"datediff(day, site.day) BETWEEN 1 AND {reach.days}")
    with_distance = pairs.select(
        *probes.columns,
        "site",
        rounded_distance_m("point", "site.point").alias("distance_m"),
    )
    return with_distance.filter(f"distance_m <= {reach.metres}")


def nearest(
    probes: DataFrame,
    sites: DataFrame,
    reach: Reach,
    count: int,
    hot_cell_threshold: int = HOT_CELL_THRESHOLD,
) -> DataFrame:
    """Return each probe's top ``count`` sites from other owners, ranked by distance, recency, then lowest ``id``.

    Both inputs need a unique ``id`` and are read several times. The result contains the probe's ``id``, the
    ``site``, its ``distance_m`` and its ``rank``.

    A probe in a hot cell would join to many sites only to keep a few, so sites tied on location and time are first
    pruned to those that can make the top ``count``. If many probes still hit hot cells, they search tighter bounds
    first, and each is resolved as soon as one of those searches returns ``count`` sites.
    """

    def find_top_sites(
        active_probes: DataFrame,
        search_reach: Reach,
        known_hot_cells: DataFrame | None = None,
    ) -> DataFrame:
        order = ["distance_m", *([F.desc("site.day")] if reach.days else []), "site.id"]
        pairs = nearby_pairs(active_probes, sites, search_reach, known_hot_cells)
        return top_n_per_group(
            pairs.select("id", "site", "distance_m"), ["id"], order, count, "rank"
        )

    hot_cells = _find_hot_cells(sites, reach, hot_cell_threshold)
    results = []
    if not hot_cells.filter(f"size > {hot_cell_threshold}").isEmpty():
        sites = materialize(_prune_tied_sites(sites, reach, count))
        hot_cells = _find_hot_cells(sites, reach, hot_cell_threshold)
        own_bucket_size = (
            "if(owner = lane, lane_size, 0)" if "owner" in sites.columns else "0"
        )
        probe_cells = splittable_join(
            _explode_probes_to_cells(probes, reach), hot_cells, _CELL_KEYS
        ).filter(f"size - {own_bucket_size} > {hot_cell_threshold}")
        hot_probes = materialize(probe_cells.select(*probes.columns).distinct())
        for narrow_reach in reach.narrower():
            if hot_probes.count() <= hot_cell_threshold:
                break
            matches = materialize(find_top_sites(hot_probes, narrow_reach))
            resolved_ids = matches.filter(f"rank = {count}").select("id")
            results.append(matches.join(resolved_ids, "id", "left_semi"))
            hot_probes = hot_probes.join(resolved_ids, "id", "left_anti")
            probes = probes.join(resolved_ids, "id", "left_anti")
    return union_all([*results, find_top_sites(probes, reach, hot_cells)])


def _find_hot_cells(
    sites: DataFrame, reach: Reach, hot_cell_threshold: int = HOT_CELL_THRESHOLD
) -> DataFrame:
    """Return the cells that exceed ``hot_cell_threshold`` sites or have a dominant owner.

    ``size`` is the cell's site count, ``lane`` its top owner, and ``lane_size`` that owner's site count if it is
    dominant, otherwise 0.
    """
    owner = F.expr("site.owner" if "owner" in sites.columns else "string(NULL)").alias(
        "owner"
    )
    owner_counts = (
        _assign_sites_to_cells(sites, reach).groupBy(*_CELL_KEYS, owner).count()
    )
    cells = owner_counts.groupBy(*_CELL_KEYS).agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "owner")).alias("top")
    )
    is_dominant = f"top.owner IS NOT NULL AND top.count > greatest({HOT_OWNER_THRESHOLD}, size / 2)"
    cells = cells.selectExpr(
        *_CELL_KEYS,
        "size",
        "top.owner AS lane",
        f"if({is_dominant}, top.count, 0) AS lane_size",
    )
    return materialize(cells.filter(f"size > {hot_cell_threshold} OR lane_size > 0"))


def _prune_tied_sites(sites: DataFrame, reach: Reach, count: int) -> DataFrame:
    """Among sites tied on location and time, keep those that could make the top ``count`` for any probe owner."""
    tie_keys = ["point", "day"] if reach.days else ["point"]
    if "owner" not in sites.columns:
        return top_n_per_group(sites, tie_keys, ["id"], count, "rank").drop("rank")
    top_per_owner = top_n_per_group(sites, [*tie_keys, "owner"], ["id"], count, "rank")
    return top_n_per_group(top_per_owner, tie_keys, ["id"], 2 * count, "rank").drop(
        "rank"
    )


def _assign_sites_to_cells(sites: DataFrame, reach: Reach) -> DataFrame:
    """Return each ``site`` as a struct alongside its grid cell keys."""
    with_band = sites.selectExpr(
        "struct(*) AS site", f"floor({_latitude_band_expr('point.lat', reach)}) AS band"
    )
    return with_band.withColumn(
        "sectors", F.expr(_sector_count_expr(reach))
    ).selectExpr(
        "band",
        "pmod(floor(site.point.lon / 360 * sectors), sectors) AS sector",
        (
            f"floor(unix_date(site.day) / {reach.days}) AS period"
            if reach.days
            else "0L AS period"
        ),
        "site",
    )


def _explode_probes_to_cells(probes: DataFrame, reach: Reach) -> DataFrame:
    """Explode each probe into one row per grid cell within ``reach``.

    Cells are twice as wide as the search radius, so only the nearer adjacent cell is needed along each axis.
    """
    band = _latitude_band_expr("point.lat", reach)
    sector = "point.lon / 360 * sectors"
    periods = "array(0L)"
    if reach.days:
        periods = f"sequence(floor(unix_date(day) / {reach.days}) - 1, floor((unix_date(day) - 1) / {reach.days}))"
    candidate_sectors = f"array(pmod(floor({sector} - 0.5D), sectors), pmod(floor({sector} + 0.5D), sectors))"
    return (
        probes.selectExpr(
            "*",
            f"explode(sequence(floor({band} - 0.5D), floor({band} + 0.5D))) AS band",
        )
        .withColumn("sectors", F.expr(_sector_count_expr(reach)))
        .selectExpr(
            "* EXCEPT (sectors)",
            f"explode(array_distinct({candidate_sectors})) AS sector",
        )
        .selectExpr("*", f"explode({periods}) AS period")
    )


def _radius_in_radians(reach: Reach) -> float:
    """Return the search radius in radians, with a margin for distances that round down to the nearest metre."""
    return (reach.metres + 0.6) / EARTH_RADIUS_M


def _latitude_band_expr(latitude: str, reach: Reach) -> str:
    return f"radians({latitude}) / {2 * _radius_in_radians(reach)}D"


def _sector_count_expr(reach: Reach) -> str:
    """Build the SQL expression for the number of longitude sectors in a latitude band.

    The count decreases towards the poles so that every sector is at least twice as wide as the search radius.
    """
    poleward_edge = f"least(greatest(abs(band), abs(band + 1)) * {2 * _radius_in_radians(reach)}D, pi() / 2)"
    return f"greatest(floor(pi() / asin(least({math.sin(_radius_in_radians(reach))}D / cos({poleward_edge}), 1))), 1)"
