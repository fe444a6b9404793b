"""Dashboard queries: totals, rankings and distributions by country and period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.analytics.days import (
    calendar_month,
    compute_monthly_sums,
    aggregate_station_days,
)
from stationlake.functions.measures import (
    WET_DAY_THRESHOLD,
    amount,
    finite_or_null,
    temperature,
)
from stationlake.operators.frames import null_safe_join
from stationlake.operators.running import with_running
from stationlake.schema import PARTITION_KEYS
from stationlake.table.sql import query_table

PERCENTILES = (5, 25, 50, 75, 95)

# Equivalent of `monthly_country_summary` for the SQL interface.
MONTHLY_SUMMARY_STATEMENT = """
    SELECT country_code, year, month,
           count(*) AS n_observations,
           count(DISTINCT station_id) AS n_stations,
           max(temperature_max) FILTER (WHERE abs(temperature_max) < double('Infinity'))
               AS highest_temperature,
           min(temperature_min) FILTER (WHERE abs(temperature_min) < double('Infinity'))
               AS lowest_temperature,
           sum(precipitation) FILTER (WHERE abs(precipitation) < double('Infinity'))
               AS total_precipitation
    FROM IDENTIFIER(:table)
    GROUP BY country_code, year, month
"""


def weather_aggregates() -> tuple[Column, ...]:
    """Return aggregates for temperature extremes and total precipitation over finite raw values."""
    return (
        F.max(finite_or_null("temperature_max")).alias("highest_temperature"),
        F.min(finite_or_null("temperature_min")).alias("lowest_temperature"),
        F.sum(finite_or_null("precipitation")).alias("total_precipitation"),
    )


def monthly_country_summary(observations: DataFrame) -> DataFrame:
    """Summarize row and station counts, temperature extremes and precipitation per partition."""
    return observations.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("n_observations"),
        F.count_distinct("station_id").alias("n_stations"),
        *weather_aggregates(),
    )


def query_monthly_summary(spark: SparkSession, table: str) -> DataFrame:
    """Run the SQL equivalent of `monthly_country_summary` on the named table or view."""
    return query_table(spark, MONTHLY_SUMMARY_STATEMENT, {"table": table}, [table])


def lookup_station_year(
    observations: DataFrame, country_code: str, year: int, station_id: str
) -> DataFrame:
    """Return monthly statistics for one station, pruning table partitions by country and year."""
    return (
        observations.filter(F.col("country_code") == country_code)
        .filter((F.col("year") == year) & (F.col("station_id") == station_id))
        .groupBy("month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("record_date").alias("n_days"),
            F.avg(temperature("temperature_max")).alias("mean_temperature_max"),
            F.avg(temperature("temperature_min")).alias("mean_temperature_min"),
            F.max(amount("precipitation")).alias("max_precipitation"),
        )
    )


def station_monthly_series(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per station-month, the base table for charts and climate analysis."""
    return (
        aggregate_station_days(observations, "high", "low", "rain")
        .groupBy("station_id", *calendar_month())
        .agg(
            F.count("*").alias("n_days"),
            F.count("high").alias("n_high_days"),
            F.avg("high").alias("mean_high"),
            F.avg("low").alias("mean_low"),
            F.sum("rain").alias("total_rain"),
            F.count_if(F.col("rain") >= WET_DAY_THRESHOLD).alias("n_wet_days"),
        )
    )


def wettest_stations(observations: DataFrame, top: int = 10) -> DataFrame:
    """Return each country's `top` stations by rainfall, summed in integer tenths for exact ties."""
    rank_window = Window.partitionBy("country_code").orderBy(
        F.desc("total_tenths"), "station_id"
    )
    return (
        compute_monthly_sums(
            observations, "rain", ["country_code"], "floor(value * 10 + 0.5D)"
        )
        .groupBy("country_code", "station_id")
        .agg(
            F.expr("sum(bigint(total)) AS total_tenths"),
            F.expr("sum(n_days) AS n_days"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top)
        .select("country_code", "rank", "station_id", "total_tenths", "n_days")
    )


def country_period_rollup(observations: DataFrame) -> DataFrame:
    """Roll up totals by month, year, country and overall.

    `level` distinguishes subtotal rows from rows whose keys are null in the data.
    """
    high = temperature("temperature_max")
    rain = amount("precipitation")
    # Pre-aggregate to station-months, since the rollup expands each input row fourfold.
    station_months = observations.groupBy(*PARTITION_KEYS, "station_id").agg(
        F.count("*").alias("n"),
        F.sum(high).alias("highs"),
        F.count(high).alias("n_highs"),
        F.sum(rain).alias("rain"),
        F.count(rain).alias("n_rain"),
    )
    # A rollup of empty input has no grand total, so always include a zero-count placeholder row.
    placeholder_df = observations.sparkSession.sql("SELECT 0L AS n")
    return (
        station_months.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*PARTITION_KEYS)
        .agg(
            F.expr(
                "array('month', 'year', 'country', 'all')[bit_count(grouping_id())] AS level"
            ),
            F.expr("sum(n) AS n_observations"),
            F.expr("count(DISTINCT station_id) AS n_stations"),
            F.expr("try_divide(sum(highs), sum(n_highs)) AS mean_temperature_max"),
            F.expr("try_divide(sum(rain), sum(n_rain)) AS mean_precipitation"),
        )
        .filter("n_observations > 0 OR level = 'all'")
        .selectExpr("level", "* EXCEPT (level)")
    )


def precipitation_month_pivot(observations: DataFrame) -> DataFrame:
    """Pivot mean daily rain by month for each country and year, with the year-over-year change."""
    previous_year_window = (
        Window.partitionBy("country_code").orderBy("year").rangeBetween(-1, -1)
    )
    month_mean_exprs = (
        f"sum(if(month = {m}, total, NULL)) / sum(if(month = {m}, n_days, NULL)) AS m{m:02d}"
        for m in range(1, 13)
    )
    return (
        compute_monthly_sums(observations, "rain", ["country_code"])
        .groupBy("country_code", "year")
        .agg(
            *map(F.expr, month_mean_exprs),
            F.expr("sum(total) / sum(n_days) AS year_mean"),
        )
        .withColumn(
            "change_from_previous_year",
            F.col("year_mean") - F.max("year_mean").over(previous_year_window),
        )
    )


def temperature_percentiles(observations: DataFrame) -> DataFrame:
    """Compute exact percentiles of the daily maximum temperature per country and calendar month.

    Uses a histogram of distinct values to avoid collecting all of a group's values in memory.
    """
    keys = ["country_code", "month"]
    histogram = (
        observations.select(*keys, temperature("temperature_max").alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .count()
    )
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("n_values"))
    cumulative_counts = with_running(
        histogram,
        "below",
        F.col("count"),
        keys=keys,
        order=["value"],
        block=F.floor("value"),
    )
    percentile_exprs = (
        f"min(if(reached >= {p} * n_values, value, NULL)) AS p{p:02d}"
        for p in PERCENTILES
    )
    return (
        null_safe_join(cumulative_counts, totals, keys, "inner")
        .withColumn("reached", F.expr("(coalesce(below, 0) + count) * 100"))
        .groupBy(*keys, "n_values")
        .agg(*map(F.expr, percentile_exprs))
    )
