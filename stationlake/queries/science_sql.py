"""DuckDB SQL equivalents of the `science` queries."""

from stationlake.queries.common_sql import (
    DAYS,
    HAS_VALID_COORDINATES,
    valid_amount_or_null,
    temperature,
)


def _positions_cte(source: str) -> str:
    return f"""
    positions AS (
        SELECT station_id, latitude, longitude FROM {source}
        WHERE station_id IS NOT NULL AND {HAS_VALID_COORDINATES}
        GROUP BY station_id, latitude, longitude
        QUALIFY row_number()
            OVER (PARTITION BY station_id ORDER BY count(*) DESC, latitude, longitude) = 1
    )"""


def _distances_cte(source: str) -> str:
    return f"""
    distances AS (
        SELECT a.station_id, b.station_id AS neighbour_id,
               round(2 * 6371000 * asin(least(1, sqrt(
                   pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                   + cos(radians(a.latitude)) * cos(radians(b.latitude))
                     * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::BIGINT AS distance_m
        FROM {source} a JOIN {source} b ON a.station_id <> b.station_id
    )"""


def _trailing_window(days: int, keys: str = "station_id") -> str:
    return f"(PARTITION BY {keys} ORDER BY record_date RANGE INTERVAL {days - 1} DAYS PRECEDING)"


_DISTANCE_RANK = (
    "row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id)"
)

ROLLING_WEATHER = f"""
WITH {DAYS}
SELECT station_id, record_date, avg(high) OVER {_trailing_window(7)} AS mean_high_7d,
       count(high) OVER {_trailing_window(7)} AS n_highs_7d, sum(rain) OVER {_trailing_window(30)} AS rain_30d,
       sum(rain) OVER {_trailing_window(366, "station_id, year(record_date)")} AS rain_year_to_date
FROM days
"""

CLIMATE_INDICES = f"""
WITH {DAYS}, rolled AS (
    SELECT *, (high + low) / 2 AS mean,
           sum(rain) OVER {_trailing_window(5, "station_id, year(record_date)")} AS rain_5d
    FROM days
)
SELECT station_id, year(record_date)::INT AS year, count(*) AS n_days,
       count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high > 25) AS summer_days,
       count(*) FILTER (rain >= 10) AS heavy_rain_days,
       sum(greatest(18 - mean, 0)) FILTER (mean IS NOT NULL) AS heating_degree_days,
       sum(greatest(mean - 18, 0)) FILTER (mean IS NOT NULL) AS cooling_degree_days,
       max(rain_5d) AS max_rain_5d
FROM rolled GROUP BY ALL
"""

HEAT_WAVES = f"""
WITH {DAYS}, thresholds AS (
    SELECT station_id, list_sort(list(high))[(9 * count(*) + 9) // 10] AS threshold
    FROM highs GROUP BY station_id
), hot AS (
    SELECT *, record_date - row_number() OVER (PARTITION BY station_id ORDER BY record_date)::INT
               AS wave
    FROM highs JOIN thresholds USING (station_id) WHERE high > threshold
)
SELECT station_id, min(record_date) AS start_date, max(record_date) AS end_date, count(*) AS n_days,
       threshold, max(high) AS peak_high,
       first(record_date ORDER BY high DESC, record_date) AS peak_date
FROM hot GROUP BY station_id, threshold, wave HAVING count(*) >= 3
"""

LONGEST_SPELLS = f"""
WITH {DAYS}, marked AS (
    SELECT station_id, record_date, if(rain < 1, 'dry', 'wet') AS kind,
           record_date - row_number()
               OVER (PARTITION BY station_id, rain < 1 ORDER BY record_date)::INT AS spell
    FROM days WHERE rain IS NOT NULL
), spells AS (
    SELECT station_id, kind, count(*) AS n_days, min(record_date) AS start_date,
           max(record_date) AS end_date
    FROM marked GROUP BY station_id, kind, spell
)
SELECT station_id, kind, count(*) OVER (PARTITION BY station_id, kind) AS n_spells,
       n_days, start_date, end_date
FROM spells
QUALIFY row_number() OVER (PARTITION BY station_id, kind ORDER BY n_days DESC, start_date) = 1
"""

RECORD_HIGHS = f"""
WITH {DAYS}
SELECT a.station_id, a.record_date, a.high, max(b.high) AS previous_record,
       first(b.record_date ORDER BY b.high DESC, b.record_date) AS previous_date
FROM highs a JOIN highs b ON a.station_id = b.station_id
 AND month(a.record_date) = month(b.record_date) AND b.record_date < a.record_date
GROUP BY a.station_id, a.record_date, a.high
HAVING a.high > max(b.high) AND min(year(b.record_date)) < year(a.record_date)
"""

SNOW_SEASONS = f"""
WITH {DAYS}, sides AS (
    SELECT station_id, sum(sign(latitude)) FILTER (NOT isnan(latitude)) < 0 AS is_southern
    FROM dated GROUP BY ALL
), snowy AS (
    SELECT station_id, record_date, max(snow) AS snowfall,
           year(if(is_southern, record_date, record_date - INTERVAL 6 MONTHS))::INT AS season
    FROM dated JOIN sides USING (station_id) WHERE snow > 0 AND snow <= 2000 GROUP BY ALL
), summed AS (
    SELECT *, sum(snowfall) OVER (PARTITION BY station_id, season ORDER BY record_date) AS so_far,
           sum(snowfall) OVER (PARTITION BY station_id, season) AS total
    FROM snowy
)
SELECT station_id, season, min(record_date) AS first_snow, max(record_date) AS last_snow,
       count(*) AS n_snow_days, sum(snowfall) AS total_snow,
       min(record_date) FILTER (so_far >= total / 2) AS half_date
FROM summed GROUP BY ALL
"""

MONTHLY_ANOMALIES = f"""
WITH {DAYS}
SELECT *, avg(mean_high) OVER alike AS normal_high, count(*) OVER alike AS n_years,
       if(n_years = 1, NULL, mean_high - normal_high) AS anomaly
FROM months WINDOW alike AS (PARTITION BY station_id, month)
"""

WARMING_TRENDS = f"""
WITH {DAYS}
SELECT a.station_id, (SELECT count(*) FROM months WHERE station_id = a.station_id) AS n_months,
       count(*) AS n_pairs,
       10 * median((b.mean_high - a.mean_high) / (b.year - a.year)) AS trend_per_decade
FROM months a JOIN months b ON a.station_id = b.station_id AND a.month = b.month AND a.year < b.year
GROUP BY a.station_id
"""

BREAK_POINTS = f"""
WITH {DAYS}, anomalies AS (
    SELECT station_id, make_date(year, month, 1) AS first_day,
           mean_high - avg(mean_high) OVER (PARTITION BY station_id, month) AS anomaly
    FROM months
), splits AS (
    SELECT a.station_id, count(*) AS n_months, a.first_day AS break_month,
           count(*) FILTER (b.first_day < a.first_day) AS p,
           avg(b.anomaly) FILTER (b.first_day >= a.first_day)
               - avg(b.anomaly) FILTER (b.first_day < a.first_day) AS shift
    FROM anomalies a JOIN anomalies b USING (station_id) GROUP BY a.station_id, a.first_day
), best AS (
    SELECT station_id, n_months, break_month, shift,
           abs(shift) * sqrt(p * (n_months - p) / n_months) AS score
    FROM splits WHERE p >= 6 AND n_months - p >= 6
    QUALIFY score >= max(score) OVER (PARTITION BY station_id) - 1e-9
)
SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY break_month) = 1
"""

_FITTING_ITERATION_CTES = ", ".join(f"""
    baselines{iteration} AS MATERIALIZED (
        SELECT * EXCLUDE (anomaly),
               avg(value - anomaly) OVER (PARTITION BY country_code, station_id, month) AS baseline
        FROM anomalies{iteration - 1}
    ), anomalies{iteration} AS MATERIALIZED (
        SELECT * EXCLUDE (baseline),
               avg(value - baseline) OVER (PARTITION BY country_code, year, month) AS anomaly
        FROM baselines{iteration}
    )""" for iteration in range(1, 11))

COUNTRY_ANOMALIES = f"""
WITH {DAYS}, country_highs AS (
    SELECT country_code, station_id, record_date, max({temperature("temperature_max")}) AS high
    FROM dated GROUP BY ALL
), anomalies0 AS (
    SELECT country_code, station_id, year(record_date)::INT AS year,
           month(record_date)::INT AS month,
           avg(high) AS value, 0::DOUBLE AS anomaly
    FROM country_highs GROUP BY 1, 2, 3, 4 HAVING count(high) >= 20
), {_FITTING_ITERATION_CTES}
SELECT country_code, year, month, any_value(anomaly) AS anomaly, count(*) AS n_stations
FROM anomalies10 GROUP BY 1, 2, 3
"""

GRIDDED_TEMPERATURE = f"""
WITH {DAYS}, {_positions_cte("dated")}, station_months AS (
    SELECT station_id, year(record_date)::INT AS year, month(record_date)::INT AS month,
           avg(high) AS mean, count(*) AS n
    FROM highs GROUP BY ALL
)
SELECT if(latitude = 90, 89, floor(latitude))::INT AS cell_latitude,
       if(longitude = 180, -180, floor(longitude))::INT AS cell_longitude, year, month,
       count(*) AS n_stations, sum(n)::BIGINT AS n_days, avg(mean) AS mean_high
FROM station_months JOIN positions USING (station_id) GROUP BY ALL
"""

NEAREST_STATIONS = f"""
WITH {_positions_cte("weather_data")}, {_distances_cte("positions")}
SELECT station_id, {_DISTANCE_RANK}::INT AS rank, neighbour_id, distance_m
FROM distances QUALIFY rank <= 5
"""

NEIGHBOUR_DISAGREEMENTS = f"""
WITH {DAYS}, {_positions_cte("dated")},
thermometers AS (SELECT * FROM positions SEMI JOIN highs USING (station_id)),
{_distances_cte("thermometers")},
neighbours AS (SELECT * FROM distances WHERE distance_m <= 100000 QUALIFY {_DISTANCE_RANK} <= 5)
SELECT own.station_id, own.record_date, own.high, median(other.high) AS neighbour_median,
       count(*)::INT AS n_neighbours
FROM highs own JOIN neighbours USING (station_id)
JOIN highs other ON other.station_id = neighbour_id AND other.record_date = own.record_date
GROUP BY own.station_id, own.record_date, own.high
HAVING count(*) >= 2 AND abs(own.high - median(other.high)) > 10
"""

COLOCATED_GROUPS = f"""
WITH RECURSIVE {_positions_cte("weather_data")}, {_distances_cte("positions")},
links AS MATERIALIZED (SELECT * FROM distances WHERE distance_m <= 2000),
reached(origin, station_id) AS (
    SELECT station_id, station_id FROM positions
    UNION SELECT origin, neighbour_id FROM reached JOIN links USING (station_id)
)
SELECT station_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY station_id
"""

RAIN_EVENTS = f"""
WITH RECURSIVE cell_days AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY day, lat, lon) AS id
    FROM (SELECT record_date AS day, floor(latitude)::INT AS lat,
                 if(longitude = 180, -180, floor(longitude))::INT AS lon, max(precipitation) AS peak
          FROM weather_data
          WHERE record_date IS NOT NULL AND {valid_amount_or_null("precipitation")} >= 25 AND {HAS_VALID_COORDINATES}
          GROUP BY ALL)
), touches AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM (SELECT *, day + unnest([-1, 0, 1]) AS near FROM cell_days) a
    JOIN cell_days b ON b.day = near
    WHERE abs(a.lat - b.lat) <= 1 AND abs(a.lon - b.lon) IN (0, 1, 359)
), reached(origin, id) AS (
    SELECT id, id FROM touches GROUP BY id HAVING min(other) = id
    UNION SELECT origin, other FROM reached JOIN touches USING (id) WHERE other > origin
), events AS (
    SELECT id, min(origin) AS origin FROM reached GROUP BY id
)
SELECT min(day) AS start_date, arg_min(lat, id) AS start_latitude,
       arg_min(lon, id) AS start_longitude,
       max(day) AS end_date, count(*) AS n_cell_days, count(DISTINCT (lat, lon)) AS n_cells,
       max(peak) AS peak_precipitation
FROM cell_days JOIN events USING (id) GROUP BY origin
"""

# Model inputs and evaluation baselines. The model predictions have no SQL equivalent.

STATION_CLIMATES = f"""
WITH {DAYS}
SELECT station_id, avg(high) AS mean_high, stddev_pop(high) AS sd_high, avg(rain) AS mean_rain
FROM days GROUP BY ALL HAVING count(high) >= 30 AND count(rain) > 0
"""

HIGHS_TO_FORECAST = f"""
WITH {DAYS}
SELECT a.station_id, a.record_date, a.high AS actual_high, b.high AS previous_high
FROM highs a JOIN highs b ON a.station_id = b.station_id AND b.record_date = a.record_date - 1
WHERE year(a.record_date) = 2020
"""

RAIN_TO_PREDICT = f"""
WITH {DAYS}
SELECT a.station_id, a.record_date, a.rain >= 1 AS is_wet
FROM days a JOIN days b ON a.station_id = b.station_id AND b.record_date = a.record_date - 1
WHERE year(a.record_date) = 2020 AND a.rain IS NOT NULL AND b.rain IS NOT NULL
"""

HIGHS_TO_IMPUTE = f"""
WITH {DAYS}
SELECT station_id, record_date, low, high AS actual_high
FROM days WHERE low IS NOT NULL AND (high IS NULL OR day(record_date) = 15)
"""

TRAINING_BASELINES = f"""
WITH {DAYS}
SELECT avg((rain >= 1)::INT) FILTER (year(record_date) < 2020) AS wet_share,
       avg(high - low) FILTER (day(record_date) <> 15) AS mean_range
FROM days
"""
