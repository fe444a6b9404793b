"""Climate indices, spells, records and trends by station and by country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.analytics.days import (
    station_day_window,
    get_days_with_reading,
    compute_monthly_mean_highs,
    spell_aggregates,
    aggregate_station_days,
    add_spell_id,
)
from stationlake.functions.measures import (
    WET_DAY_THRESHOLD,
    has_station_day,
    median_of_sorted,
)

# Standard thresholds for the annual indices, in degrees Celsius and millimetres.
FROST_BELOW, SUMMER_ABOVE, COMFORT = 0, 25, 18
HEAVY_RAIN_THRESHOLD = 10

_TIE_TOLERANCE = 1e-9


def rolling_station_weather(observations: DataFrame) -> DataFrame:
    """Compute the trailing 7-day mean high, 30-day rain and year-to-date rain per station-day."""
    window_7d = station_day_window().rangeBetween(-6, 0)
    window_30d = station_day_window().rangeBetween(-29, 0)
    return aggregate_station_days(observations, "high", "rain").select(
        "station_id",
        "record_date",
        F.avg("high").over(window_7d).alias("mean_high_7d"),
        F.count("high").over(window_7d).alias("n_highs_7d"),
        F.sum("rain").over(window_30d).alias("rain_30d"),
        F.sum("rain")
        .over(station_day_window(F.year("record_date")))
        .alias("rain_year_to_date"),
    )


def annual_climate_indices(observations: DataFrame) -> DataFrame:
    """Compute climate indices per station and year.

    Includes frost, summer and heavy-rain day counts, degree days, and maximum 5-day rainfall.
    """
    degrees_above_base = F.expr(f"(high + low) / 2 - {COMFORT}")
    return (
        aggregate_station_days(observations, "high", "low", "rain")
        .withColumns({"year": F.year("record_date"), "excess": degrees_above_base})
        .withColumn(
            "rain_5d",
            F.sum("rain").over(station_day_window("year").rangeBetween(-4, 0)),
        )
        .groupBy("station_id", "year")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr(f"count_if(low < {FROST_BELOW}) AS frost_days"),
            F.expr(f"count_if(high > {SUMMER_ABOVE}) AS summer_days"),
            F.expr(f"count_if(rain >= {HEAVY_RAIN_THRESHOLD}) AS heavy_rain_days"),
            F.expr("sum(if(excess > 0, 0, -excess)) AS heating_degree_days"),
            F.expr("sum(if(excess < 0, 0, excess)) AS cooling_degree_days"),
            F.expr("max(rain_5d) AS max_rain_5d"),
        )
    )


def heat_waves(
    observations: DataFrame, percent: int = 90, min_days: int = 3
) -> DataFrame:
    """Find spells of at least `min_days` with highs above the station's `percent` percentile."""
    station_window = Window.partitionBy("station_id")
    high_rank = F.row_number().over(station_window.orderBy("high"))
    hot_days = (
        get_days_with_reading(observations, "high")
        .withColumn(
            "is_upper", high_rank * 100 >= F.count("*").over(station_window) * percent
        )
        .filter("is_upper")
        .withColumn("threshold", F.min("high").over(station_window))
        .filter("high > threshold")
    )
    return (
        add_spell_id(hot_days)
        .groupBy("station_id", "threshold", "spell")
        .agg(
            *spell_aggregates(),
            F.expr("min(struct(-high AS cold, record_date)) AS peak"),
        )
        .filter(F.col("n_days") >= min_days)
        .selectExpr(
            "station_id",
            "start_date",
            "end_date",
            "n_days",
            "threshold",
            "-peak.cold AS peak_high",
            "peak.record_date AS peak_date",
        )
    )


def longest_spells(observations: DataFrame) -> DataFrame:
    """Count dry and wet spells per station and return the longest of each (earliest on ties)."""
    kind = F.when(F.col("rain") < WET_DAY_THRESHOLD, "dry").otherwise("wet")
    station_days = get_days_with_reading(observations, "rain").withColumn("kind", kind)
    return (
        add_spell_id(station_days, "kind")
        .groupBy("station_id", "kind", "spell")
        .agg(*spell_aggregates())
        .groupBy("station_id", "kind")
        .agg(
            F.expr("count(*) AS n_spells"),
            F.expr("max(n_days) AS n_days"),
            F.expr("min(struct(-n_days, start_date)).start_date AS start_date"),
        )
        .withColumn("end_date", F.expr("start_date + int(n_days - 1)"))
    )


def record_highs(observations: DataFrame) -> DataFrame:
    """Find days that broke a station's record high for a calendar month, after its first year."""
    month_window = station_day_window("month")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    # After filtering to record-setting days, lag() returns the date of the previous record.
    return (
        get_days_with_reading(observations, "high")
        .withColumn("month", F.month("record_date"))
        .withColumn("previous_record", F.max("high").over(preceding_window))
        .filter("previous_record IS NULL OR high > previous_record")
        .withColumns(
            {
                "previous_date": F.lag("record_date").over(month_window),
                "first_date": F.first("record_date").over(month_window),
            }
        )
        .filter("year(record_date) > year(first_date)")
        .select("station_id", "record_date", "high", "previous_record", "previous_date")
    )


def snow_seasons(observations: DataFrame) -> DataFrame:
    """Compute first and last snow dates, total snow and half-total date per station and season.

    A northern hemisphere season runs from July to June and is labelled with its starting year.
    """
    is_southern_sql = (
        "count_if(latitude < 0) > count_if(latitude > 0 AND NOT isnan(latitude))"
    )
    hemispheres = (
        observations.filter(has_station_day())
        .groupBy("station_id")
        .agg(F.expr(is_southern_sql).alias("is_southern"))
    )
    season = F.expr(
        "year(record_date) - int(NOT is_southern AND month(record_date) < 7)"
    )
    season_window = station_day_window("season")
    full_season_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        get_days_with_reading(observations.filter("snow > 0"), "snowfall")
        .join(hemispheres, "station_id")
        .withColumn("season", season)
        .withColumn("so_far", F.sum("snowfall").over(season_window))
        .withColumn("total", F.sum("snowfall").over(full_season_window))
        .groupBy("station_id", "season")
        .agg(
            F.expr("min(record_date) AS first_snow"),
            F.expr("max(record_date) AS last_snow"),
            F.expr("count(*) AS n_snow_days"),
            F.expr("max(total) AS total_snow"),
            F.expr("min(if(so_far * 2 >= total, record_date, NULL)) AS half_date"),
        )
    )


def monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Compute each station-month's mean high minus the station's normal for that calendar month."""
    month_window = Window.partitionBy("station_id", "month")
    return (
        compute_monthly_mean_highs(observations)
        .drop("n_days")
        .withColumn("normal_high", F.avg("mean_high").over(month_window))
        .withColumn("n_years", F.count("*").over(month_window))
        .withColumn("anomaly", F.expr("if(n_years > 1, mean_high - normal_high, NULL)"))
    )


def warming_trends(observations: DataFrame) -> DataFrame:
    """Estimate each station's trend per decade with the outlier-robust seasonal Sen estimator.

    The trend is the median pairwise slope between the same calendar month in different years.
    Each calendar month has at most one value per year, which bounds the number of pairs.
    """
    slopes_sql = """
        flatten(transform(years, (a, i) -> transform(slice(years, i + 2, size(years)),
            b -> (b.mean_high - a.mean_high) / (b.year - a.year))))"""
    return (
        compute_monthly_mean_highs(observations)
        .groupBy("station_id", "month")
        .agg(F.expr("sort_array(collect_list(struct(year, mean_high))) AS years"))
        .groupBy("station_id")
        .agg(
            F.expr("sum(size(years)) AS n_months"),
            F.expr(f"sort_array(flatten(collect_list({slopes_sql}))) AS slopes"),
        )
        .filter("size(slopes) > 0")
        .select(
            "station_id",
            "n_months",
            F.expr("bigint(size(slopes)) AS n_pairs"),
            (median_of_sorted("slopes") * 10).alias("trend_per_decade"),
        )
    )


def temperature_break_points(
    observations: DataFrame, min_segment_months: int = 6
) -> DataFrame:
    """Find the strongest change point in each station's monthly anomalies, e.g. a relocation."""
    anomalies = monthly_anomalies(observations).withColumn(
        "value", F.expr("mean_high - normal_high")
    )
    return find_change_points(anomalies, min_segment_months).selectExpr(
        "station_id",
        "n_months",
        "make_date(year, month, 1) AS break_month",
        "shift",
        "score",
    )


def find_change_points(series: DataFrame, min_segment_months: int) -> DataFrame:
    """Return the row that best splits each station's monthly `value` series into two segments.

    `shift` is the mean from this row on minus the mean before it, and `score` is its magnitude
    weighted by the segment lengths. Scores tied within a tolerance resolve to the earliest month.
    """
    station_window = Window.partitionBy("station_id")
    ordered_window = station_window.orderBy("year", "month")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        series.withColumns(
            {
                "p": F.count("*").over(preceding_window),
                "earlier": F.sum("value").over(preceding_window),
                "n_months": F.count("*").over(full_window),
                "total": F.sum("value").over(full_window),
            }
        )
        .filter(f"p >= {min_segment_months} AND n_months - p >= {min_segment_months}")
        .withColumn("shift", F.expr("(total - earlier) / (n_months - p) - earlier / p"))
        .withColumn("score", F.expr("abs(shift) * sqrt(p * (n_months - p) / n_months)"))
        .withColumn("best", F.max("score").over(full_window))
        .filter(F.col("score") >= F.col("best") - _TIE_TOLERANCE)
        .withColumn("place", F.row_number().over(ordered_window))
        .filter("place = 1")
        .drop("p", "earlier", "total", "best", "place")
    )


def country_temperature_series(
    observations: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each country's monthly anomaly, correcting for changes in station coverage.

    Station baselines and country anomalies are fitted alternately. The update is linear: each
    iteration sets a year's anomaly to its stations' mean `deviation` from their own averages, plus
    a weighted sum of the previous iteration's anomalies. Deviations and weights are computed in one
    pass over the data; the iterations then run on a years-by-years matrix per country and calendar
    month, regardless of the number of stations.
    """
    series_keys = ["country_code", "month"]
    station_window = Window.partitionBy(*series_keys, "station_id")
    weights = (
        compute_monthly_mean_highs(observations, ["country_code"])
        .withColumn(
            "deviation", F.col("mean_high") - F.avg("mean_high").over(station_window)
        )
        .withColumn("years", F.collect_list("year").over(station_window))
        .selectExpr("*", "explode(years) AS other_year")
        .groupBy(*series_keys, "year", "other_year")
        .agg(
            F.expr("sum(1 / size(years)) AS weight"),
            F.expr("sum(if(year = other_year, deviation, 0)) AS deviation"),
            F.expr("count_if(year = other_year) AS n_stations"),
        )
    )
    equations = (
        weights.groupBy(*series_keys, "year")
        .agg(
            F.expr("sum(n_stations) AS n_stations"),
            F.expr("sum(deviation) AS deviation"),
            F.expr("collect_list(struct(other_year, weight)) AS terms"),
        )
        .groupBy(*series_keys)
        .agg(
            F.expr(
                "collect_list(struct(year, n_stations, deviation, terms)) AS equations"
            )
        )
    )
    anomalies_sql = f"""
        aggregate(
            sequence(1, {iterations}),
            map_from_arrays(equations.year, array_repeat(0D, size(equations))),
            (anomaly, turn) -> map_from_arrays(equations.year, transform(equations, e ->
                aggregate(e.terms, e.deviation, (sum, t) -> sum + t.weight * anomaly[t.other_year])
                    / e.n_stations)))"""
    return (
        equations.withColumn("anomalies", F.expr(anomalies_sql))
        .selectExpr(*series_keys, "anomalies", "inline(equations)")
        .selectExpr(
            "country_code", "year", "month", "anomalies[year] AS anomaly", "n_stations"
        )
    )
