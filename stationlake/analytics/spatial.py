"""Spatial analyses of neighbouring stations."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.analytics.days import (
    compute_monthly_mean_highs,
    collect_days_by_month,
    get_station_positions,
)
from stationlake.functions.geo import cell_longitude
from stationlake.functions.measures import (
    amount,
    has_station_day,
    has_valid_position,
    median_of_sorted,
    temperature,
)
from stationlake.operators.components import with_components
from stationlake.operators.proximity import nearest_neighbours, with_proximity_groups
from stationlake.sources.scratch import materialize


def nearest_stations(observations: DataFrame, k: int = 5) -> DataFrame:
    """Find the `k` nearest neighbours of each station, with no distance limit."""
    return nearest_neighbours(get_station_positions(observations), k)


def colocated_station_groups(
    observations: DataFrame, max_distance_m: int = 2_000
) -> DataFrame:
    """Group stations into connected components, linking pairs within `max_distance_m` metres."""
    station_components = materialize(
        with_proximity_groups(get_station_positions(observations), max_distance_m)
    )
    groups = station_components.groupBy("component").agg(
        F.min("station_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return station_components.join(groups, "component").select(
        "station_id", "group_id", "group_size"
    )


def gridded_monthly_temperature(observations: DataFrame) -> DataFrame:
    """Compute the monthly mean high per one-degree grid cell, weighting stations equally."""
    station_cells = get_station_positions(
        observations.filter(has_station_day())
    ).select(
        "station_id",
        F.expr("int(least(floor(latitude), 89)) AS cell_latitude"),
        cell_longitude().alias("cell_longitude"),
    )
    return (
        compute_monthly_mean_highs(observations, min_days=1)
        .join(station_cells, "station_id")
        .groupBy("cell_latitude", "cell_longitude", "year", "month")
        .agg(
            F.count("*").alias("n_stations"),
            F.sum("n_days").alias("n_days"),
            F.avg("mean_high").alias("mean_high"),
        )
    )


def get_temperature_neighbours(
    observations: DataFrame, k: int, max_distance_m: int | None
) -> DataFrame:
    """Materialize the `nearest_neighbours` among stations with at least one valid daily high."""
    valid_rows = observations.filter(has_station_day())
    stations_with_highs = valid_rows.filter(
        temperature("temperature_max").isNotNull()
    ).select("station_id")
    positions = get_station_positions(valid_rows).join(
        stations_with_highs.distinct(), "station_id"
    )
    return materialize(nearest_neighbours(positions, k, max_distance_m))


def add_neighbour_values(
    station_months: DataFrame, neighbours: DataFrame, value_column: str
) -> DataFrame:
    """Return each station-month's `value_column`, with its neighbours' values in `around`.

    Station and neighbour values are unioned so that a single aggregation collects both.
    """
    neighbour_months = station_months.withColumnRenamed("station_id", "neighbour_id")
    neighbour_values = neighbour_months.join(neighbours, "neighbour_id")
    group_keys = ("station_id", "year", "month")
    return (
        station_months.selectExpr(*group_keys, value_column, "true AS is_own")
        .union(neighbour_values.selectExpr(*group_keys, value_column, "false"))
        .groupBy(*group_keys)
        .agg(
            F.expr(
                f"any_value({value_column}) FILTER (WHERE is_own) AS {value_column}"
            ),
            F.expr(f"collect_list({value_column}) FILTER (WHERE NOT is_own) AS around"),
        )
        .filter(F.col(value_column).isNotNull())
    )


def neighbour_temperature_check(
    observations: DataFrame,
    k: int = 5,
    max_distance_m: int = 100_000,
    tolerance: float = 10,
) -> DataFrame:
    """Find daily highs that differ from the neighbour median by more than `tolerance`.

    A day is checked only if at least two neighbours have a high for that day.
    """
    neighbours = get_temperature_neighbours(observations, k, max_distance_m)
    station_months = add_neighbour_values(
        collect_days_by_month(observations, "high"), neighbours, "days"
    )
    neighbour_high_exprs = [f"get(get(around, {i}), day)" for i in range(k)]
    return (
        station_months.selectExpr("* EXCEPT (days)", "posexplode(days) AS (day, high)")
        .filter("high IS NOT NULL")
        .selectExpr(
            "station_id",
            "make_date(year, month, 1) + day AS record_date",
            "high",
            f"sort_array(array({', '.join(neighbour_high_exprs)}), false) AS around",
            " + ".join(f"int({expr} IS NOT NULL)" for expr in neighbour_high_exprs)
            + " AS n_neighbours",
        )
        .withColumn("neighbour_median", median_of_sorted("around", "n_neighbours"))
        .filter(F.col("n_neighbours") >= 2)
        .filter(F.abs(F.col("high") - F.col("neighbour_median")) > tolerance)
        .select("station_id", "record_date", "high", "neighbour_median", "n_neighbours")
    )


def regional_rain_events(
    observations: DataFrame, heavy_rain_threshold: float = 25
) -> DataFrame:
    """Cluster one-degree cell-days with heavy rain into events by adjacency in space and time."""
    is_heavy = amount("precipitation") >= heavy_rain_threshold
    cell_days = materialize(
        observations.filter(
            F.col("record_date").isNotNull() & is_heavy & has_valid_position()
        )
        .groupBy(
            F.unix_date("record_date").alias("day"),
            F.expr("int(floor(latitude)) AS lat"),
            cell_longitude().alias("lon"),
        )
        .agg(F.max("precipitation").alias("peak"))
        .withColumn("node", F.expr(_cell_day_id(0, 0, 0)))
    )
    forward_offsets = (
        offset
        for offset in itertools.product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    )
    adjacent_ids_sql = ", ".join(_cell_day_id(*offset) for offset in forward_offsets)
    edges = cell_days.selectExpr(
        "node AS a", f"explode(array({adjacent_ids_sql})) AS b"
    ).join(cell_days.selectExpr("node AS b"), "b", "left_semi")
    return (
        with_components(cell_days, edges)
        .groupBy("component")
        .agg(
            F.expr("date_from_unix_date(min(day)) AS start_date"),
            F.expr("min_by(lat, node) AS start_latitude"),
            F.expr("min_by(lon, node) AS start_longitude"),
            F.expr("date_from_unix_date(max(day)) AS end_date"),
            F.expr("count(*) AS n_cell_days"),
            F.expr("count(DISTINCT lat, lon) AS n_cells"),
            F.expr("max(peak) AS peak_precipitation"),
        )
        .drop("component")
    )


def _cell_day_id(day_offset: int, lat_offset: int, lon_offset: int) -> str:
    """Build SQL for the cell-day ID at an offset. IDs sort by date, latitude and longitude."""
    return f"((day + {day_offset}L) * 200 + lat + {lat_offset + 100}) * 360 + pmod(lon + {lon_offset + 180}, 360)"
