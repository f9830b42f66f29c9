"""Geographic points, represented as ``struct<lat, lon>`` in degrees, and the distances between them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platbook.functions.values import NUMBER_PATTERN, as_column, is_full_match
from platbook.records import LATITUDE, LONGITUDE

EARTH_RADIUS_M = 6_371_000.0


def parse_point(
    latitude: str | Column = LATITUDE, longitude: str | Column = LONGITUDE
) -> Column:
    """Parse two coordinate strings into a point, or null if either is invalid or out of range, or both are zero."""
    lat = as_column(latitude).try_cast("double")
    lon = as_column(longitude).try_cast("double")
    is_well_formed = is_full_match(latitude, NUMBER_PATTERN) & is_full_match(
        longitude, NUMBER_PATTERN
    )
    is_valid_location = (
        (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    )
    return F.when(
        is_well_formed & is_valid_location, F.struct(lat.alias("lat"), lon.alias("lon"))
    )


def distance_m(start: str | Column, end: str | Column) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if either point is null."""
    start, end = as_column(start), as_column(end)
    lat_term = F.sin(F.radians(end["lat"] - start["lat"]) / 2)
    lon_term = F.sin(F.radians(end["lon"] - start["lon"]) / 2)
    haversine = F.pow(lat_term, 2) + F.cos(F.radians(start["lat"])) * F.cos(
        F.radians(end["lat"])
    ) * F.pow(lon_term, 2)
    central_angle = 2 * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_M * central_angle)


def rounded_distance_m(start: str | Column, end: str | Column) -> Column:
    """Return :func:`distance_m` rounded to the nearest metre."""
    return F.floor(distance_m(start, end) + 0.5)


def to_cartesian_m(point: str | Column) -> list[Column]:
    """Convert a point to Earth-centred Cartesian coordinates (x, y, z) in metres."""
    lat = F.radians(as_column(point)["lat"])
    lon = F.radians(as_column(point)["lon"])
    return [
        EARTH_RADIUS_M * axis
        for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    ]
