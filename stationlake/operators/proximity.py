"""Exact spatial searches on stations (`station_id`, `latitude`, `longitude`) without a cross join.

Both searches use 3D cubic grids and treat co-located stations as a single site, so neither dense
regions nor duplicate coordinates make the work quadratic.
"""

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    distance_m,
    cartesian_coordinates,
)
from stationlake.operators.components import with_components
from stationlake.operators.frames import top_n_per_group
from stationlake.sources.scratch import materialize

_POSITION_COLUMNS = ["latitude", "longitude"]

# Grid levels of the neighbour search: cells double in size until one holds the whole globe.
_FINEST_CELL_M = 4
_TOP_LEVEL = math.ceil(math.log2(2 * EARTH_RADIUS_M / _FINEST_CELL_M))

# Sites sampled per cell in the link search; cells with more sites are subdivided.
_SITES_PER_CELL = 16
_REFINEMENT = 4
_SMALLEST_CELL_M = 1e-6
_AXIS_BITS = 21


def nearest_neighbours(
    stations: DataFrame, k: int, within_m: int | None = None
) -> DataFrame:
    """Return each station's `k` nearest neighbours as `rank`, `neighbour_id` and `distance_m`.

    Ties are broken by lowest id. The smallest cell containing a site and more than `k` stations
    bounds the site's search radius, and only cells within that radius are probed. Few sites can
    select the same large cell, so each candidate is joined to few sites per level.
    """
    stations = materialize(stations.select("station_id", *_POSITION_COLUMNS))
    # Among co-located stations, only those with the lowest ids can be nearest neighbours.
    candidates = top_n_per_group(
        stations, _POSITION_COLUMNS, ["station_id"], k + 1
    ).withColumns(cartesian_coordinates())
    with_levels = candidates.selectExpr(
        "*", f"explode(sequence(0, {_TOP_LEVEL})) AS level"
    )
    grid_index = with_levels.selectExpr(
        "*", *(f"floor({axis} / {_cell_size('level')}) AS cell_{axis}" for axis in AXES)
    )
    cell_key = ["level", *(f"cell_{axis}" for axis in AXES)]

    in_sparse_cells = (
        top_n_per_group(grid_index, cell_key, ["station_id"], k + 1)
        .filter(f"level < {_TOP_LEVEL}")
        .withColumn("n", F.count("*").over(Window.partitionBy(*cell_key)))
        .filter(F.col("n") <= k)
        .selectExpr(*_POSITION_COLUMNS, "level + 1 AS level")
    )
    sites = (
        in_sparse_cells.union(candidates.selectExpr(*_POSITION_COLUMNS, "0"))
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.max("level").alias("level"))
    )

    # Pad the radius by one metre to include stations that tie after rounding to whole metres.
    diagonal = f"sqrt(3) * {_cell_size('level')}"
    radius = (
        f"least({diagonal}, {within_m}) + 1"
        if within_m is not None
        else f"{diagonal} + 1"
    )
    level = (
        f"int(least(greatest(ceil(log2(reach / {_FINEST_CELL_M})), 0), {_TOP_LEVEL}))"
    )
    probes = sites.withColumns({**cartesian_coordinates(), "reach": F.expr(radius)})
    probes = probes.withColumn("level", F.expr(level))
    for axis in AXES:
        bounds = (
            f"floor(({axis} {sign} reach) / {_cell_size('level')})" for sign in "-+"
        )
        probes = probes.withColumn(
            f"cell_{axis}", F.expr(f"explode(sequence({', '.join(bounds)}))")
        )

    neighbours = grid_index.select(
        *cell_key,
        F.col("station_id").alias("neighbour_id"),
        F.struct(*_POSITION_COLUMNS).alias("there"),
    )
    distance = distance_m(F.struct(*_POSITION_COLUMNS), F.col("there")).alias(
        "distance_m"
    )
    pairs = probes.join(neighbours, cell_key).select(
        *_POSITION_COLUMNS, distance, "neighbour_id"
    )
    if within_m is not None:
        pairs = pairs.filter(F.col("distance_m") <= within_m)
    nearest = (
        top_n_per_group(pairs, _POSITION_COLUMNS, ["distance_m", "neighbour_id"], k + 1)
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance_m, neighbour_id))) AS nearest"
            )
        )
    )
    top_k_expr = (
        f"slice(filter(nearest, other -> other.neighbour_id <> station_id), 1, {k})"
    )
    return (
        stations.join(nearest, _POSITION_COLUMNS)
        .selectExpr("station_id", f"posexplode({top_k_expr})")
        .selectExpr(
            "station_id", "pos + 1 AS rank", "col.neighbour_id", "col.distance_m"
        )
    )


def with_proximity_groups(stations: DataFrame, link_m: int) -> DataFrame:
    """Add `component`, the connected component formed by links of at most `link_m` metres.

    Cells are small enough that all stations within one are linked, so only links between nearby
    cells need to be checked.
    """
    size = link_m / math.sqrt(3)
    if not 2 * EARTH_RADIUS_M / (1 << _AXIS_BITS - 1) < size < 50_000:
        raise ValueError(
            f"Links of {link_m} m are outside the range that the grid supports"
        )
    node_expr = " + ".join(
        f"shiftleft(floor({axis} / {size}D), {_AXIS_BITS * i})"
        for i, axis in enumerate(AXES)
    )
    with_nodes = materialize(
        stations.withColumns(cartesian_coordinates()).withColumn(
            "node", F.expr(node_expr)
        )
    )
    sites = with_nodes.select("node", *_POSITION_COLUMNS, *AXES).distinct()
    return with_components(
        with_nodes.drop(*AXES), _find_linked_cells(sites, size, link_m)
    ).drop("node")


def _find_linked_cells(sites: DataFrame, size: float, link_m: int) -> DataFrame:
    """Return the pairs of linked cells. If the sampled sites show no link and either cell has
    more sites, subdivide both and repeat for the subcells within range of each other.
    """
    node_offsets = (
        sum(step << _AXIS_BITS * i for i, step in enumerate(offset))
        for offset in itertools.product(range(-2, 3), repeat=len(AXES))
    )
    positive_offsets = ", ".join(f"{offset}L" for offset in node_offsets if offset > 0)
    a, b = _sample_cells(sites, size, 1)
    pairs = (
        a.selectExpr("*", f"explode(array({positive_offsets})) AS step")
        .withColumn("b", F.expr("a + step"))
        .join(b, "b")
    )

    is_linked = F.exists(
        "a_sites", lambda p: F.exists("b_sites", lambda q: distance_m(p, q) <= link_m)
    )
    is_dense = F.greatest(F.size("a_sites"), F.size("b_sites")) > _SITES_PER_CELL
    links, scale = None, 1
    while True:
        checked_pairs = materialize(
            pairs.withColumn("linked", is_linked)
            .filter(F.col("linked") | is_dense)
            .select("a", "b", "a_cell", "b_cell", "linked")
        )
        new_links = checked_pairs.filter("linked").select("a", "b")
        links = new_links if links is None else links.union(new_links)
        unresolved = checked_pairs.join(new_links, ["a", "b"], "left_anti").selectExpr(
            "a", "b", "a_cell AS a_parent", "b_cell AS b_parent"
        )
        scale *= _REFINEMENT
        if size / scale < _SMALLEST_CELL_M or unresolved.isEmpty():
            return links
        a, b = _sample_cells(sites, size, scale)
        squared_gap = " + ".join(
            f"pow(greatest(abs(a_cell.{x} - b_cell.{x}) - 1, 0), 2)" for x in AXES
        )
        pairs = (
            unresolved.join(a, ["a", "a_parent"])
            .join(b, ["b", "b_parent"])
            .filter(f"sqrt({squared_gap}) * {size / scale}D <= {link_m} + 0.5")
        )


def _sample_cells(
    sites: DataFrame, size: float, scale: int
) -> tuple[DataFrame, DataFrame]:
    """Sample sites per non-empty cell of `size / scale`, aliased for both sides of a self-join."""
    cell_fields = ", ".join(
        f"floor({axis} / {size}D * {scale}) AS {axis}" for axis in AXES
    )
    parent_fields = ", ".join(
        f"cell.{axis} div {_REFINEMENT} AS {axis}" for axis in AXES
    )
    grid_index = sites.withColumn("cell", F.expr(f"struct({cell_fields})"))
    cells = (
        top_n_per_group(
            grid_index, ["node", "cell"], _POSITION_COLUMNS, _SITES_PER_CELL + 1
        )
        .groupBy("node", "cell")
        .agg(F.collect_list(F.struct(*_POSITION_COLUMNS)).alias("sites"))
        .selectExpr("node", "cell", f"struct({parent_fields})", "sites")
    )
    return tuple(
        cells.toDF(side, f"{side}_cell", f"{side}_parent", f"{side}_sites")
        for side in "ab"
    )


def _cell_size(level: str) -> str:
    return f"shiftleft({_FINEST_CELL_M}L, {level})"
