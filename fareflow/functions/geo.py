"""Geospatial expressions for coordinates in degrees, using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which readers send without a GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two positions in kilometres."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    half_chord = sqrt(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def cartesian_km(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred (x, y, z), avoiding antimeridian and polar edge cases."""
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)


def grid_cell(
    latitude: Column, longitude: Column, cells_per_degree: int
) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of the grid cell containing a position."""
    return [
        floor(latitude * cells_per_degree).alias("cell_y"),
        floor(longitude * cells_per_degree).alias("cell_x"),
    ]
