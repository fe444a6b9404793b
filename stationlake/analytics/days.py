"""Base aggregations for analytics: daily values, monthly values and position per station.

The table contains duplicates and corrections, and a shared id may have any number of rows per day.
These aggregations combine map-side and return at most one value per station and calendar day,
which bounds the per-station window partitions in the other modules regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationlake.functions.measures import (
    amount,
    has_station_day,
    has_valid_position,
    temperature,
)
from stationlake.schema import STATION_DAY_KEY

# Minimum number of daily highs for a monthly mean to be representative.
MIN_DAYS_PER_MONTH = 20

# Reading name -> (daily aggregate function, plausibility filter, source column).
READINGS = {
    "high": ("max", temperature, "temperature_max"),
    "low": ("min", temperature, "temperature_min"),
    "rain": ("max", amount, "precipitation"),
    "snowfall": ("max", amount, "snow"),
}


def aggregate_station_days(observations: DataFrame, *readings: str) -> DataFrame:
    """Aggregate to one row per observed station-day with the named `READINGS`; any may be null."""
    return _aggregate_daily(_select_valid_readings(observations, readings), readings)


def get_days_with_reading(observations: DataFrame, reading: str) -> DataFrame:
    """Return one row per station-day with a non-null value for `reading`."""
    valid_readings = _select_valid_readings(observations, [reading]).filter(
        F.col(reading).isNotNull()
    )
    return _aggregate_daily(valid_readings, [reading])


def collect_days_by_month(
    observations: DataFrame, reading: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Collect daily values into a 31-element `days` array per `group_keys` and station-month.

    Values are aggregated as in `get_days_with_reading`. Each file holds one month, so this shuffles
    about 1/30 as many rows as grouping by day.
    """
    agg_func = READINGS[reading][0]
    day_exprs = (
        f"{agg_func}(if(day = {day}, {reading}, NULL))" for day in range(1, 32)
    )
    return (
        _select_valid_readings(observations, [reading], group_keys)
        .filter(F.col(reading).isNotNull())
        .withColumn("day", F.day("record_date"))
        .groupBy(*group_keys, "station_id", *calendar_month())
        .agg(F.expr(f"array({', '.join(day_exprs)}) AS days"))
    )


def compute_monthly_sums(
    observations: DataFrame,
    reading: str,
    group_keys: Sequence[str] = (),
    value_sql: str = "value",
) -> DataFrame:
    """Compute `n_days` with the reading and the `total` of daily `value_sql` per station-month."""
    return collect_days_by_month(observations, reading, group_keys).selectExpr(
        "* EXCEPT (days)",
        "bigint(size(array_compact(days))) AS n_days",
        f"aggregate(array_compact(days), 0D, (total, value) -> total + {value_sql}) AS total",
    )


def compute_monthly_mean_highs(
    observations: DataFrame,
    group_keys: Sequence[str] = (),
    min_days: int = MIN_DAYS_PER_MONTH,
) -> DataFrame:
    """Compute `mean_high` and `n_days` for each station-month with at least `min_days` highs."""
    return (
        compute_monthly_sums(observations, "high", group_keys)
        .filter(F.col("n_days") >= min_days)
        .selectExpr("* EXCEPT (total)", "total / n_days AS mean_high")
    )


def get_station_positions(observations: DataFrame) -> DataFrame:
    """Return each station's most frequent valid position.

    Ties are broken by lowest latitude, then lowest longitude.
    """
    return (
        observations.filter(F.col("station_id").isNotNull() & has_valid_position())
        .groupBy("station_id", "latitude", "longitude")
        .count()
        .groupBy("station_id")
        .agg(F.expr("min(struct(-count, latitude, longitude)) AS usual"))
        .select("station_id", "usual.latitude", "usual.longitude")
    )


def calendar_month() -> tuple[Column, Column]:
    """Derive `year` and `month` from `record_date`, since a row may be in the wrong partition."""
    return F.year("record_date").alias("year"), F.month("record_date").alias("month")


def station_day_window(*keys: str | Column) -> WindowSpec:
    """Return a date-ordered window per station and `keys`; range frames are in calendar days."""
    return Window.partitionBy("station_id", *keys).orderBy(F.unix_date("record_date"))


def add_spell_id(station_days: DataFrame, *group_keys: str) -> DataFrame:
    """Add a `spell` id for each run of consecutive days with the same station and `group_keys`."""
    # Partitioning by station only avoids a shuffle in the downstream groupBy on station and spell.
    station_window = Window.partitionBy("station_id").orderBy(
        *group_keys, "record_date"
    )
    return station_days.withColumn(
        "spell", F.unix_date("record_date") - F.row_number().over(station_window)
    )


def spell_aggregates() -> tuple[Column, ...]:
    return (
        F.min("record_date").alias("start_date"),
        F.max("record_date").alias("end_date"),
        F.count("*").alias("n_days"),
    )


def _select_valid_readings(
    observations: DataFrame, readings: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    reading_cols = []
    for name in readings:
        _, valid_or_null, column = READINGS[name]
        reading_cols.append(valid_or_null(column).alias(name))
    return observations.filter(has_station_day()).select(
        *group_keys, *STATION_DAY_KEY, *reading_cols
    )


def _aggregate_daily(valid_readings: DataFrame, readings: Sequence[str]) -> DataFrame:
    agg_exprs = (F.expr(f"{READINGS[name][0]}({name}) AS {name}") for name in readings)
    return valid_readings.groupBy(*STATION_DAY_KEY).agg(*agg_exprs)
