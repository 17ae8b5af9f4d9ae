"""Grid-based spatial operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    explode,
    floor,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from fareflow.functions.geo import cartesian_km, haversine_km
from fareflow.operators.graphs import connected_components
from fareflow.scratch import materialize

_CUBE_KEYS = ["_cube_x", "_cube_y", "_cube_z"]

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_nearest_site(
    points: DataFrame, sites: DataFrame, max_metres: float
) -> DataFrame:
    """Add the nearest ``site`` within ``max_metres`` of each point, and its distance in ``metres``.

    Both inputs need ``latitude`` and ``longitude``; ties go to the smallest ``site``. Sites are
    indexed in a grid of cubes as wide as the search radius, each listing the sites in or adjacent
    to it. Each point then needs a single lookup, with no join fan-out or re-aggregation.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    coordinates = cartesian_km(latitude, longitude)
    cube_indices = {
        name: floor(km * 1000 / max_metres) for name, km in zip(_CUBE_KEYS, coordinates)
    }

    exploded_sites = sites
    for name, index in cube_indices.items():
        exploded_sites = exploded_sites.withColumn(
            name, explode(sequence(index - 1, index + 1))
        )
    candidate_sites = collect_list(struct("site", "latitude", "longitude")).alias(
        "_sites"
    )
    sites_by_cube = materialize(
        exploded_sites.groupBy(*_CUBE_KEYS).agg(candidate_sites)
    )

    def measure_distance(site: Column) -> Column:
        metres = 1000 * haversine_km(
            latitude, longitude, site["latitude"], site["longitude"]
        )
        # Round to whole micrometres so floating-point noise does not break ties.
        micrometres = rint(metres * 1e6).alias("micrometres")
        return struct(micrometres, site["site"].alias("site"), metres.alias("metres"))

    nearest = when(col("_nearest.metres") <= max_metres, col("_nearest"))
    return (
        points.withColumns(cube_indices)
        .join(sites_by_cube, _CUBE_KEYS, "left")
        .withColumn("_nearest", array_min(transform("_sites", measure_distance)))
        .select(
            *points.columns,
            nearest["site"].alias("site"),
            nearest["metres"].alias("metres")
        )
    )


def with_connected_area(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``area``: the smallest cell in each connected component of a key's adjacent cells.

    ``cells`` has one row per ``keys``, ``cell_y`` and ``cell_x``; ``area`` is a struct of these.
    """
    cells = materialize(cells)

    def make_cell_id(dy: int = 0, dx: int = 0) -> Column:
        y, x = col("cell_y") + dy, col("cell_x") + dx
        return struct(*keys, y.alias("cell_y"), x.alias("cell_x"))

    nodes = cells.withColumn("node", make_cell_id())
    neighbours = explode(
        array(*[make_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS])
    )
    edges = cells.select(make_cell_id().alias("src"), neighbours.alias("dst")).join(
        cells.select(make_cell_id().alias("dst")), "dst", "semi"
    )
    return (
        connected_components(nodes, edges)
        .withColumnRenamed("component", "area")
        .drop("node")
    )
