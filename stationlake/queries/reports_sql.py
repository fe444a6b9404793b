"""DuckDB reference queries for the expected results of `reports`."""

from stationlake.queries.common_sql import (
    DAYS,
    PARTITION_KEYS_SQL,
    HAS_VALID_COORDINATES,
    TABLE,
    SUMMARY_AGGREGATES,
    valid_amount_or_null,
    finite_or_null,
    temperature,
)

_COUNTRY_RAIN = f"""
country_rain AS (
    SELECT country_code, station_id, record_date, max({valid_amount_or_null("precipitation")}) AS rain
    FROM dated GROUP BY ALL HAVING rain IS NOT NULL
)"""

MONTHLY_SUMMARY = f"""
SELECT {PARTITION_KEYS_SQL}, count(*) AS n_observations, count(DISTINCT station_id) AS n_stations, {SUMMARY_AGGREGATES}
FROM weather_data GROUP BY ALL
"""

HOT_DAYS = f"""
WITH {TABLE}
SELECT country_code, year, count(*) AS n_hot_rows, count(DISTINCT station_id) AS n_stations,
       max(temperature_max) AS hottest
FROM tbl WHERE temperature_max BETWEEN 30 AND 60 GROUP BY ALL
"""

STATION_YEAR = f"""
SELECT month, count(*) AS n_rows, count(DISTINCT record_date) AS n_days,
       avg({temperature("temperature_max")}) AS mean_temperature_max,
       avg({temperature("temperature_min")}) AS mean_temperature_min,
       max({valid_amount_or_null("precipitation")}) AS max_precipitation
FROM weather_data WHERE country_code = 'XA' AND year = 2018 AND station_id = 'XA999999999'
GROUP BY ALL
"""

STATION_MONTHS = f"""
WITH {DAYS}
SELECT station_id, year(record_date)::INT AS year, month(record_date)::INT AS month,
       count(*) AS n_days, count(high) AS n_high_days, avg(high) AS mean_high, avg(low) AS mean_low,
       sum(rain) AS total_rain, count(*) FILTER (rain >= 1) AS n_wet_days
FROM days GROUP BY ALL
"""

WETTEST_STATIONS = f"""
WITH {DAYS}, {_COUNTRY_RAIN}, totals AS (
    SELECT country_code, station_id, sum(round(rain * 10))::BIGINT AS total_tenths,
           count(*) AS n_days
    FROM country_rain GROUP BY ALL
)
SELECT country_code,
       row_number() OVER (PARTITION BY country_code ORDER BY total_tenths DESC, station_id)::INT
           AS rank,
       station_id, total_tenths, n_days
FROM totals QUALIFY rank <= 10
"""

PERIOD_ROLLUP = f"""
SELECT CASE grouping({PARTITION_KEYS_SQL}) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country'
            ELSE 'all' END AS level,
       {PARTITION_KEYS_SQL}, count(*) AS n_observations, count(DISTINCT station_id) AS n_stations,
       avg({temperature("temperature_max")}) AS mean_temperature_max,
       avg({valid_amount_or_null("precipitation")}) AS mean_precipitation
FROM weather_data GROUP BY ROLLUP ({PARTITION_KEYS_SQL})
"""

_MONTH_MEANS = ", ".join(
    f"avg(rain) FILTER (month(record_date) = {m}) AS m{m:02d}" for m in range(1, 13)
)
RAIN_PIVOT = f"""
WITH {DAYS}, {_COUNTRY_RAIN}, years AS (
    SELECT country_code, year(record_date)::INT AS year,
           {_MONTH_MEANS},
           avg(rain) AS year_mean
    FROM country_rain GROUP BY ALL
)
SELECT this.*, this.year_mean - previous.year_mean AS change_from_previous_year
FROM years this LEFT JOIN years previous
  ON previous.country_code IS NOT DISTINCT FROM this.country_code AND previous.year = this.year - 1
"""

_PERCENTILES = ", ".join(
    f"min(value) FILTER (100 * at_or_below >= {p} * n_values) AS p{p:02d}"
    for p in (5, 25, 50, 75, 95)
)
TEMPERATURE_PERCENTILES = f"""
WITH ranked AS (
    SELECT country_code, month, temperature_max AS value,
           count(*) OVER (PARTITION BY country_code, month ORDER BY temperature_max) AS at_or_below,
           count(*) OVER (PARTITION BY country_code, month) AS n_values
    FROM weather_data WHERE {temperature("temperature_max")} IS NOT NULL
)
SELECT country_code, month, n_values,
       {_PERCENTILES}
FROM ranked GROUP BY ALL
"""

STATION_DIRECTORY = f"""
WITH {DAYS}, latest AS (
    SELECT station_id, name, country_code, elevation, latitude, longitude FROM dated
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id ORDER BY record_date DESC, batch_id DESC, name DESC,
        country_code DESC NULLS LAST, elevation DESC, latitude DESC, longitude DESC)
), periods AS (
    SELECT station_id, min(record_date) AS first_date, max(record_date) AS last_date,
           count(*) AS n_rows, count(DISTINCT record_date) AS n_days,
           count(DISTINCT name) FILTER (name <> '') AS n_names
    FROM dated GROUP BY ALL
)
SELECT * FROM latest JOIN periods USING (station_id)
"""

STATION_HISTORY = f"""
WITH {DAYS}, described AS (
    SELECT station_id, record_date, name, elevation, latitude, longitude FROM dated WHERE {HAS_VALID_COORDINATES}
    QUALIFY 1 = row_number() OVER (PARTITION BY station_id, record_date
        ORDER BY batch_id DESC, name DESC, elevation DESC, latitude DESC, longitude DESC)
), marked AS (
    SELECT *, (name, elevation, latitude, longitude) IS DISTINCT FROM
              lag((name, elevation, latitude, longitude))
                  OVER (PARTITION BY station_id ORDER BY record_date) AS is_change
    FROM described
), versions AS (
    SELECT *,
           sum(is_change::INT) OVER (PARTITION BY station_id ORDER BY record_date)::INT AS version
    FROM marked
)
SELECT station_id, version, min(record_date) AS valid_from,
       lead(min(record_date)) OVER (PARTITION BY station_id ORDER BY version) AS valid_to,
       name, elevation, latitude, longitude, count(*) AS n_days
FROM versions GROUP BY station_id, version, name, elevation, latitude, longitude
"""

NETWORK_CHANGES = f"""
WITH {DAYS}, careers AS (
    SELECT country_code, station_id, list(DISTINCT year(record_date)) AS years FROM dated
    GROUP BY ALL
), spans AS (
    SELECT *, unnest(generate_series(first_year, last_year))::INT AS year
    FROM (SELECT *, min(list_min(years)) OVER (PARTITION BY country_code) AS first_year,
                 max(list_max(years)) OVER () AS last_year FROM careers)
)
SELECT country_code, year, count(*) FILTER (year IN years) AS n_active,
       count(*) FILTER (year IN years AND (year - 1) IN years) AS n_kept,
       count(*) FILTER (year = list_min(years)) AS n_new, n_active - n_kept - n_new AS n_returned,
       count(*) FILTER (year NOT IN years AND (year - 1) IN years) AS n_lost
FROM spans GROUP BY country_code, year
"""

STATION_COMPLETENESS = f"""
WITH {DAYS}, expected AS (
    SELECT station_id,
           min(record_date) + unnest(range(max(record_date) - min(record_date) + 1))::INT
               AS record_date
    FROM days GROUP BY station_id
), marked AS (
    SELECT station_id, year(record_date)::INT AS year, reported,
           count(reported) OVER (PARTITION BY station_id ORDER BY record_date) AS gap
    FROM expected LEFT JOIN (SELECT *, true AS reported FROM days) USING (station_id, record_date)
), gaps AS (
    SELECT station_id, year, count(*) AS n, count(*) - count(reported) AS missed
    FROM marked GROUP BY station_id, year, gap
)
SELECT station_id, year, sum(n)::BIGINT AS n_expected, sum(n - missed)::BIGINT AS n_reported,
       count(*) FILTER (missed > 0) AS n_gaps, max(missed) AS longest_gap
FROM gaps GROUP BY ALL
"""

CONFLICTS = f"""
WITH {DAYS}
SELECT station_id, record_date, count(*) AS n_rows,
       count(DISTINCT (temperature_max, temperature_min, precipitation, snow)) AS n_versions,
       count(DISTINCT batch_id) AS n_batches, count(DISTINCT [country_code]) AS n_countries,
       max({finite_or_null("temperature_max")}) - min({finite_or_null("temperature_max")}) AS temperature_max_range,
       max({finite_or_null("precipitation")}) - min({finite_or_null("precipitation")}) AS precipitation_range
FROM dated GROUP BY station_id, record_date HAVING count(*) > 1
"""

_QUALITY_FAILURE_CONDITIONS = {
    "no_key": "station_id IS NULL OR record_date IS NULL",
    "not_finite": "NOT (isfinite(temperature_max) AND isfinite(temperature_min)"
    " AND isfinite(precipitation) AND isfinite(snow))",
    "temperature_range": f"{finite_or_null('temperature_max')} NOT BETWEEN -90 AND 60"
    f" OR {finite_or_null('temperature_min')} NOT BETWEEN -90 AND 60",
    "amount_range": f"{finite_or_null('precipitation')} NOT BETWEEN 0 AND 2000"
    f" OR {finite_or_null('snow')} NOT BETWEEN 0 AND 2000",
    "min_above_max": f"{temperature('temperature_min')} > {temperature('temperature_max')}",
    "bad_position": "NOT (abs(latitude) <= 90 AND abs(longitude) <= 180)",
}

QUALITY_FLAGS = " UNION ALL ".join(
    f"SELECT station_id, record_date, batch_id, '{check_name}' AS failed_check "
    f"FROM weather_data WHERE {condition}"
    for check_name, condition in _QUALITY_FAILURE_CONDITIONS.items()
)

STUCK_RUNS = f"""
WITH {DAYS}, marked AS (
    SELECT *, record_date - row_number()
               OVER (PARTITION BY station_id, high ORDER BY record_date)::INT AS run
    FROM highs
)
SELECT station_id, min(record_date) AS start_date, max(record_date) AS end_date,
       count(*) AS n_days, high
FROM marked GROUP BY station_id, high, run HAVING count(*) >= 5
"""

FILLED_GAPS = f"""
WITH {DAYS}, gaps AS (
    SELECT station_id, lag(record_date) OVER in_order AS previous_date, record_date AS next_date,
           lag(high) OVER in_order AS previous_high, high AS next_high
    FROM highs WINDOW in_order AS (PARTITION BY station_id ORDER BY record_date)
)
SELECT station_id, previous_date + step::INT AS record_date, previous_date, next_date,
       (previous_high * (next_date - record_date) + next_high * step) / (next_date - previous_date)
           AS filled_high
FROM gaps, range(1, 8) AS steps(step)
WHERE next_date - previous_date <= 8 AND step < next_date - previous_date
"""

LATE_ROWS = f"""
WITH {TABLE}, marked AS (
    SELECT *, min(batch_id) OVER (PARTITION BY {PARTITION_KEYS_SQL}) = batch_id AS opens,
           max(record_date) OVER (ORDER BY batch_id
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM tbl
)
SELECT batch_id, count(*) AS n_rows, count(DISTINCT ({PARTITION_KEYS_SQL})) AS n_partitions,
       count(DISTINCT ({PARTITION_KEYS_SQL})) FILTER (opens) AS n_new_partitions, newest_before,
       count(*) FILTER (newest_before - record_date > 31) AS n_late_rows,
       count(DISTINCT ({PARTITION_KEYS_SQL})) FILTER (newest_before - record_date > 31) AS n_late_partitions
FROM marked GROUP BY batch_id, newest_before
"""

# The exact counts that the sketches of `approx_distinct_stations` approximate.
DISTINCT_STATIONS = f"""
WITH {DAYS}
SELECT CASE grouping(country_code, year) WHEN 0 THEN 'year' WHEN 1 THEN 'country' ELSE 'all' END
           AS level,
       country_code, year, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       count(DISTINCT (station_id, record_date)) AS n_station_days
FROM dated GROUP BY ROLLUP (country_code, year)
"""
