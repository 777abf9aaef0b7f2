"""Coordinate and distance expressions based on a spherical Earth model."""

from math import degrees, pi

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_m(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance in metres."""
    lat_term = F.pow(sin(radians(other_lat - lat) / 2), 2)
    lon_term = F.pow(sin(radians(other_lon - lon) / 2), 2)
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_M)


def may_be_within(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column, radius_m: float
) -> Column:
    """Return a cheap distance prefilter with no false negatives, even across a pole or the antimeridian.

    The other point is at least as far away as its meridian, and sin(x) >= 2x/pi for x in [0, pi/2].
    """
    radius_deg = degrees(radius_m / EARTH_RADIUS_M)
    lon_delta = F.abs(other_lon - lon)
    scaled_lon_delta = least(lon_delta, 360 - lon_delta, lit(90.0)) * cos(radians(lat))
    return (F.abs(other_lat - lat) <= radius_deg) & (
        scaled_lon_delta <= radius_deg * pi / 2
    )


def to_cartesian_m(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Cartesian coordinates in metres, which are continuous across the poles and the antimeridian."""
    axis_distance_m = cos(radians(lat)) * EARTH_RADIUS_M
    return (
        axis_distance_m * cos(radians(lon)),
        axis_distance_m * sin(radians(lon)),
        sin(radians(lat)) * EARTH_RADIUS_M,
    )
