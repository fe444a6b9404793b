"""DuckDB SQL equivalents of the `topic` queries."""

from stationlake.queries.common_sql import (
    COLUMNS,
    DATA_COLUMNS_SQL,
    FIELDS,
    PARTITION_KEYS_SQL,
    MESSAGE_CTES,
    TABLE,
    SUMMARY_AGGREGATES,
    valid_amount_or_null,
    finite_or_null,
    json_number,
    temperature,
)

_HAS_STATION_DAY = "station_id IS NOT NULL AND record_date IS NOT NULL"
_LATEST_FIRST_ORDER = "sent_at DESC, topic_partition DESC, topic_offset DESC"

STREAMED_TABLE = f"WITH {MESSAGE_CTES} SELECT {COLUMNS} FROM arrived"

STREAMED_TABLE_WITH_NULLS = (
    f"WITH {MESSAGE_CTES} SELECT {COLUMNS} FROM arrived_with_nulls"
)

DISTINCT_OBSERVATIONS = f"WITH {MESSAGE_CTES} SELECT DISTINCT {COLUMNS} FROM arrived"

NORMALIZED_MESSAGES = f"""
WITH {MESSAGE_CTES} SELECT topic_partition, topic_offset, {COLUMNS} FROM arrived
"""

TOUCHED_PARTITIONS = f"WITH {MESSAGE_CTES} SELECT {PARTITION_KEYS_SQL}, count(*) AS n_rows FROM arrived GROUP BY ALL"

STREAMED_PARTITIONS = f"""
WITH {MESSAGE_CTES}
SELECT {PARTITION_KEYS_SQL}, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       count(DISTINCT ({DATA_COLUMNS_SQL})) AS n_distinct_rows
FROM arrived GROUP BY ALL
"""

DEAD_LETTERS = f"""
WITH {MESSAGE_CTES}
SELECT topic_partition, topic_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty' WHEN is_broken THEN 'broken'
            WHEN station_id IS NULL THEN 'no_station' ELSE 'bad_date' END AS reason,
       payload
FROM arrived WHERE NOT ({_HAS_STATION_DAY})
"""

UPSERTED_TABLE = f"""
WITH {MESSAGE_CTES}, {TABLE}, winners AS (
    SELECT {COLUMNS} FROM arrived WHERE {_HAS_STATION_DAY}
    QUALIFY row_number() OVER (PARTITION BY station_id, record_date ORDER BY {_LATEST_FIRST_ORDER}) = 1
)
SELECT {COLUMNS} FROM tbl ANTI JOIN winners USING (station_id, record_date)
UNION ALL SELECT * FROM winners
"""

# File counts are omitted because they depend on how the stream is batched.
APPENDED_PARTITIONS = f"""
WITH {MESSAGE_CTES}, {TABLE}
SELECT {PARTITION_KEYS_SQL}, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
FROM (SELECT {COLUMNS} FROM tbl UNION ALL SELECT {COLUMNS} FROM arrived) GROUP BY ALL
"""

CONSUMED_MESSAGES = f"""
WITH {MESSAGE_CTES}
SELECT topic_partition, topic_offset, {FIELDS}
FROM decoded LEFT JOIN committed_offsets USING (topic_partition)
WHERE coalesce(topic_offset >= next_offset, true)
"""

RECORD_ALERTS = f"""
WITH {MESSAGE_CTES}, records AS (
    SELECT station_id, month(record_date) AS month, max({temperature("temperature_max")}) AS heat,
           min({temperature("temperature_min")}) AS cold, max({valid_amount_or_null("precipitation")}) AS rain
    FROM weather_data GROUP BY station_id, month(record_date)
), compared AS (
    SELECT topic_partition, topic_offset, unnest(['heat', 'cold', 'rain']) AS kind,
           station_id, record_date,
           unnest([{temperature("temperature_max")}, {temperature("temperature_min")},
                   {valid_amount_or_null("precipitation")}]) AS reading,
           unnest([heat, cold, rain]) AS stored_record
    FROM arrived_with_nulls JOIN records USING (station_id, month)
)
SELECT * FROM compared WHERE if(kind = 'cold', reading < stored_record, reading > stored_record)
"""

LIVE_MONTHLY_SUMMARY = f"""
WITH {MESSAGE_CTES}
SELECT {PARTITION_KEYS_SQL}, count(*) AS n_observations, {SUMMARY_AGGREGATES} FROM arrived_with_nulls GROUP BY ALL
"""

INTAKE_WINDOWS = f"""
WITH {MESSAGE_CTES}
SELECT to_timestamp(floor(epoch_us(sent_at) / 1e7) * 10) AS window_start, topic_partition,
       count(*) AS n_messages, sum(coalesce(octet_length(payload), 0))::BIGINT AS n_bytes,
       count(*) FILTER (NOT ({_HAS_STATION_DAY})) AS n_unusable,
       min(topic_offset) AS min_offset, max(topic_offset) AS max_offset
FROM arrived GROUP BY ALL
"""

LATEST_PER_STATION = f"""
WITH {MESSAGE_CTES}
SELECT station_id, record_date, temperature_max::FLOAT AS temperature_max,
       temperature_min::FLOAT AS temperature_min, precipitation::FLOAT AS precipitation,
       snow::FLOAT AS snow, sent_at, count(*) OVER (PARTITION BY station_id) AS n_messages
FROM arrived_with_nulls WHERE {_HAS_STATION_DAY}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY record_date DESC, {_LATEST_FIRST_ORDER}) = 1
"""

STATION_SESSIONS = f"""
WITH {MESSAGE_CTES}, marked AS (
    SELECT *,
           coalesce(epoch_us(sent_at) - epoch_us(lag(sent_at) OVER in_order) > 3e8, true) AS opens
    FROM arrived WHERE station_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY station_id ORDER BY sent_at)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station_id ORDER BY sent_at) AS session FROM marked
)
SELECT station_id, min(sent_at) AS session_start, max(sent_at) AS session_end,
       count(*) AS n_messages, min(record_date) AS first_date, max(record_date) AS last_date
FROM numbered GROUP BY station_id, session
"""

CORRECTIONS = f"""
WITH {MESSAGE_CTES}, measures AS (
    SELECT topic_partition, topic_offset, sent_at, station_id, record_date,
           unnest(['prcp', 'snow', 'tmax', 'tmin']) AS measure,
           unnest([precipitation, snow, temperature_max, temperature_min])::FLOAT AS new_value
    FROM arrived_with_nulls WHERE {_HAS_STATION_DAY}
)
SELECT topic_partition, topic_offset, measure, station_id, record_date,
       lag(new_value) OVER in_order AS old_value, new_value
FROM measures
WINDOW in_order AS (PARTITION BY station_id, record_date, measure
                    ORDER BY sent_at, topic_partition, topic_offset)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
"""

REPUBLISHED_ROWS = """
SELECT station_id AS ghcn_din, strftime(record_date, '%Y-%m-%d') AS date, precipitation AS prcp,
       snow,
       temperature_max AS tmax, temperature_min AS tmin, elevation, name, latitude, longitude,
       country_code
FROM weather_data
"""

OFFSET_GAPS = """
WITH pairs AS (
    SELECT topic_partition, lag(topic_offset) OVER in_order + 1 AS first_missing,
           topic_offset - 1 AS last_missing, lag(sent_at) OVER in_order AS sent_before,
           sent_at AS sent_after
    FROM topic_messages WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
SELECT topic_partition, first_missing, last_missing, last_missing - first_missing + 1 AS n_missing,
       CASE WHEN next_offset > last_missing THEN 0
            WHEN next_offset > first_missing THEN last_missing - next_offset + 1
            ELSE n_missing END AS n_unconsumed,
       sent_before, sent_after
FROM pairs LEFT JOIN committed_offsets USING (topic_partition) WHERE last_missing >= first_missing
"""

CONSUMER_LAG = """
SELECT topic_partition, next_offset, max(topic_offset) + 1 AS end_offset,
       count(*) FILTER (topic_offset >= coalesce(next_offset, topic_offset)) AS n_waiting,
       min(sent_at) FILTER (topic_offset >= coalesce(next_offset, topic_offset))
           AS oldest_waiting_at,
       max(sent_at) AS newest_sent_at,
       coalesce(epoch_us(newest_sent_at) // 1000000 - epoch_us(oldest_waiting_at) // 1000000, 0)
           AS seconds_behind
FROM topic_messages LEFT JOIN committed_offsets USING (topic_partition)
GROUP BY topic_partition, next_offset
"""

SCHEMA_DRIFT = f"""
WITH {MESSAGE_CTES}, keys AS (
    SELECT sent_at, object, unnest(list_distinct(json_keys(object))) AS field_name FROM objects
), typed AS (
    SELECT sent_at, field_name,
           CASE json_type(object, '/' || field_name) WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
                WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM keys
)
SELECT field_name, json_type,
       CASE WHEN field_name IN ('ghcn_din', 'date', 'name', 'country_code')
                THEN json_type IN ('string', 'null')
            WHEN field_name
                IN ('prcp', 'snow', 'tmax', 'tmin', 'elevation', 'latitude', 'longitude')
                THEN json_type IN ('number', 'null')
            ELSE false END AS is_expected,
       count(*) AS n_messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM typed GROUP BY field_name, json_type
"""

DEFAULT_VALUE_BIAS = f"""
WITH {MESSAGE_CTES}, measures AS (
    SELECT coalesce(country_code, 'UNKNOWN') AS country_code,
           unnest(['prcp', 'snow', 'tmax', 'tmin']) AS measure,
           unnest([prcp, snow, tmax, tmin])::DOUBLE AS value
    FROM decoded
)
SELECT country_code, measure, count(*) - count(value) AS n_missing,
       count(*) FILTER (value = 0) AS n_zero, count({finite_or_null("value")}) AS n_finite,
       avg({finite_or_null("value")}) AS mean_reported, avg({finite_or_null("coalesce(value, 0)")}) AS mean_stored
FROM measures GROUP BY ALL
"""

# Exact counts that the `frequent_stations` sketch approximates.
MESSAGES_PER_STATION = f"""
WITH {MESSAGE_CTES}
SELECT ghcn_din AS station_id, count(*) AS n FROM decoded WHERE ghcn_din IS NOT NULL GROUP BY ALL
"""

PARTITIONS_WITHOUT_BACKLOG = f"""
WITH {MESSAGE_CTES}, later AS (
    SELECT * FROM arrived
    QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset)
            > count(*) OVER (PARTITION BY topic_partition) // 3
)
SELECT {PARTITION_KEYS_SQL}, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       count(DISTINCT ({DATA_COLUMNS_SQL})) AS n_distinct_rows
FROM later GROUP BY ALL
"""

TABLE_WITH_WIND = f"""
WITH {MESSAGE_CTES}, {TABLE}, winds AS (
    SELECT topic_partition, topic_offset, {json_number("wind")} FROM objects
)
SELECT {DATA_COLUMNS_SQL}, NULL::DOUBLE AS wind, {PARTITION_KEYS_SQL} FROM tbl
UNION ALL SELECT {DATA_COLUMNS_SQL}, wind, {PARTITION_KEYS_SQL} FROM arrived JOIN winds USING (topic_partition, topic_offset)
"""
