"""Remove artificial shifts from monthly temperatures by comparing stations with their neighbours.

A relocation or instrument change affects one station, whereas weather also affects its neighbours.
A breakpoint in the difference between a station and the median of its neighbours is therefore
treated as artificial, much as in the standard normal homogeneity test (Alexandersson, 1986).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.analytics.climate import find_change_points
from stationlake.analytics.days import compute_monthly_mean_highs
from stationlake.analytics.spatial import (
    get_temperature_neighbours,
    add_neighbour_values,
)
from stationlake.functions.measures import median_of_sorted
from stationlake.sources.scratch import materialize


def homogenize_station_series(
    observations: DataFrame,
    k: int = 5,
    radius_m: int = 500_000,
    min_segment_months: int = 6,
    min_shift: float = 0.5,
    min_significance: float = 5.0,
    max_passes: int = 20,
) -> DataFrame:
    """Return `mean_high`, `adjustment` and the resulting `homogenized_high` per station-month.

    Each pass finds every station's strongest breakpoint. If its shift is at least `min_shift`
    degrees and `min_significance` standard errors, earlier months are adjusted to the level of the
    later ones. The next pass uses the adjusted neighbours. Iteration stops when no significant
    breakpoint remains, or after `max_passes`. `n_breaks` counts the station's corrected
    breakpoints, and `converged` is true if none remain.

    `n_neighbours` counts those of the `k` nearest stations that are within `radius_m` or among the
    nearest three. `examined` is false for a station with no position or too few months in common
    with its neighbours.
    """
    nearest = get_temperature_neighbours(observations, k, None)
    neighbours = nearest.filter(
        (F.col("distance_m") <= radius_m) | (F.col("rank") <= 3)
    )
    series = materialize(
        compute_monthly_mean_highs(observations).selectExpr(
            "station_id",
            "year",
            "month",
            "mean_high",
            "0D AS adjustment",
            "0 AS n_breaks",
        )
    )
    is_significant = (F.abs("shift") >= min_shift) & (
        F.col("significance") >= min_significance
    )
    for passes_left in range(max_passes, -1, -1):
        candidates = materialize(
            _detect_breakpoints(
                _compute_neighbour_differences(series, neighbours), min_segment_months
            )
        )
        if not passes_left or candidates.filter(is_significant).isEmpty():
            break
        breakpoints = _drop_mirrored_breakpoints(
            candidates.filter(is_significant), neighbours
        )
        series = materialize(_apply_adjustments(series, breakpoints))
    neighbour_counts = neighbours.groupBy("station_id").agg(
        F.count("*").alias("n_neighbours")
    )
    convergence_flags = candidates.select(
        "station_id",
        F.lit(True).alias("examined"),
        (~is_significant).alias("converged"),
    )
    return (
        series.withColumn("homogenized_high", F.col("mean_high") + F.col("adjustment"))
        .join(neighbour_counts, "station_id", "left")
        .join(convergence_flags, "station_id", "left")
        .fillna({"n_neighbours": 0, "examined": False, "converged": False})
    )


def _compute_neighbour_differences(
    series: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Compute `value`: each station-month's anomaly minus the median anomaly of its neighbours."""
    adjusted_high = F.col("mean_high") + F.col("adjustment")
    month_window = Window.partitionBy("station_id", "month")
    anomalies = series.withColumns(
        {
            "anomaly": adjusted_high - F.avg(adjusted_high).over(month_window),
            "n_years": F.count("*").over(month_window),
        }
    ).filter("n_years > 1")
    difference = F.col("anomaly") - median_of_sorted("sort_array(around)")
    return (
        add_neighbour_values(anomalies, neighbours, "anomaly")
        .filter("size(around) >= 2")
        .select("station_id", "year", "month", difference.alias("value"))
    )


def _detect_breakpoints(differences: DataFrame, min_segment_months: int) -> DataFrame:
    """Find each station's strongest breakpoint, scored in residual standard deviations."""
    variance = F.var_pop("value").over(Window.partitionBy("station_id"))
    residual_stddev_sql = (
        "sqrt(greatest((variance * n_months - score * score) / (n_months - 2), 1e-6))"
    )
    return find_change_points(
        differences.withColumn("variance", variance), min_segment_months
    ).selectExpr(
        "station_id",
        "year * 12 + month AS from_month",
        "shift",
        f"score / {residual_stddev_sql} AS significance",
    )


def _drop_mirrored_breakpoints(
    breakpoints: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Drop breakpoints where a neighbour has a more significant, opposite shift within 12 months.

    These may only be artefacts of the neighbour's shift.
    """
    neighbour_breakpoints = breakpoints.toDF(
        "neighbour_id", "their_month", "their_shift", "their_significance"
    )
    mirrored = (
        breakpoints.join(neighbours, "station_id")
        .join(neighbour_breakpoints, "neighbour_id")
        .filter("their_significance > significance AND their_shift * shift < 0")
        .filter("abs(their_month - from_month) <= 12")
    )
    return breakpoints.join(mirrored.select("station_id"), "station_id", "left_anti")


def _apply_adjustments(series: DataFrame, breakpoints: DataFrame) -> DataFrame:
    return (
        series.join(breakpoints, "station_id", "left")
        .withColumns(
            {
                "adjustment": F.expr(
                    "adjustment + if(year * 12 + month < from_month, shift, 0)"
                ),
                "n_breaks": F.expr("n_breaks + int(shift IS NOT NULL)"),
            }
        )
        .select(*series.columns)
    )
