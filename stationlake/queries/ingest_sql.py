"""DuckDB reference SQL for the `ingest` queries."""

from stationlake.queries.common_sql import (
    COLUMNS,
    DATA_COLUMNS_SQL,
    FIELDS,
    FILE_CTES,
    PARTITION_KEYS_SQL,
    MESSAGE_CTES,
    TABLE,
    number,
    try_parse_date,
    stored,
)

_IS_IN_MANIFEST = "file_name IN (SELECT file_name FROM load_manifest WHERE data_year BETWEEN 2015 AND 2020)"

RAW_ZONE_AUDIT = """
WITH delivered AS (
    SELECT file_name, sum(strlen(line) + 1)::BIGINT AS delivered_bytes FROM raw_lines GROUP BY ALL
), listed AS (
    SELECT DISTINCT file_name, true AS is_listed FROM load_manifest
)
SELECT file_name,
       CASE WHEN size_bytes IS NULL AND delivered_bytes IS NULL THEN 'undelivered'
            WHEN size_bytes IS NULL THEN if(is_listed, 'pending', 'unlisted')
            WHEN delivered_bytes IS NULL THEN 'withdrawn'
            ELSE if(size_bytes = delivered_bytes, 'current', 'stale') END AS status,
       coalesce(is_listed, false) AS is_listed, delivered_bytes, size_bytes AS landed_bytes
FROM listed FULL JOIN delivered USING (file_name) FULL JOIN landed_files USING (file_name)
"""

PUBLISHING_BACKLOG = f"""
WITH {FILE_CTES}, counted AS (
    SELECT file_name, count(sent.line_no) AS n_records
    FROM files LEFT JOIN sent USING (file_name) GROUP BY ALL
)
SELECT coalesce(file_name, csv_file) AS file_name, n_records, coalesce(record_count, 0) AS n_sent,
       if(n_records > n_sent, n_records - n_sent, 0) AS n_remaining,
       CASE WHEN n_remaining > 0 THEN if(n_sent > 0, 'partial', 'waiting')
            WHEN n_records IS NULL THEN 'orphan'
            ELSE if(n_sent = n_records, 'done', 'overrun') END AS state
FROM counted FULL JOIN ingest_cursors ON csv_file = file_name
"""

HEADER_VERDICTS = f"""
WITH {FILE_CTES}, listed AS (SELECT DISTINCT file_name, true AS is_listed FROM load_manifest)
SELECT file_name, coalesce(is_listed, false) AS is_listed, coalesce(len(pieces), 0)::INT AS n_cells,
       coalesce(is_proper, false) AS is_valid
FROM files FULL JOIN listed USING (file_name)
"""

MALFORMED_RUNS = f"""
WITH {FILE_CTES}
SELECT file_name, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS n_lines,
       min(line_no) FILTER (is_abort) AS abort_line_no
FROM lines WHERE kind = 'malformed' GROUP BY file_name, run
"""

INGEST_REPORT = f"""
WITH {FILE_CTES}, judged AS (
    SELECT *, is_proper AND coalesce(line_no <= abort_line_no, true) AS is_read
    FROM lines JOIN files USING (file_name)
)
SELECT file_name,
       CASE WHEN NOT is_proper THEN 'bad_header' WHEN abort_line_no IS NOT NULL THEN 'aborted'
            ELSE 'ok' END AS status,
       count(*) AS n_lines,
       count(*) FILTER (is_read AND kind = 'record') AS n_valid,
       count(*) FILTER (is_read AND kind = 'malformed') AS n_invalid,
       count(*) FILTER (is_read AND kind = 'header') AS n_header,
       count(*) FILTER (NOT is_read) AS n_unread
FROM judged GROUP BY ALL
"""

CELL_AUDIT = f"""
WITH {FILE_CTES}, cell_values AS (
    SELECT file_name, unnest(cells) AS value, pair,
           unnest(['ghcn_din', 'date', 'prcp', 'snow', 'tmax', 'tmin', 'elevation', 'name',
                   'coordinates', 'country_code']) AS cell
    FROM pairs
), judged AS (
    SELECT *, CASE WHEN cell IN ('ghcn_din', 'name', 'country_code') THEN value <> ''
                   WHEN cell = 'date' THEN {try_parse_date("value")} IS NOT NULL
                   WHEN cell = 'coordinates' THEN len(pair) = 2 AND list_count(pair) = 2
                   ELSE {number("value")} IS NOT NULL END AS is_readable
    FROM cell_values
)
SELECT file_name, cell, count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (value <> '' AND NOT is_readable) AS n_unreadable,
       count(*) FILTER (is_readable) AS n_readable
FROM judged GROUP BY ALL
"""

REJECTED_LINES = f"""
WITH {FILE_CTES}
SELECT file_name, line_no,
       CASE WHEN NOT is_proper THEN 'bad_header' WHEN line_no > abort_line_no THEN 'after_abort'
            WHEN is_blank THEN 'blank' WHEN len(cells) < 10 THEN 'too_few_cells'
            ELSE 'too_many_cells' END AS reason,
       line
FROM lines JOIN files USING (file_name) ANTI JOIN sent USING (file_name, line_no)
WHERE kind <> 'header'
"""

SCANNED_LINES = f"""
WITH {FILE_CTES}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY lines.line_no) AS line_no,
       kind, if(text IN ('', chr(13)), 0, len(cells))::INT AS n_cells,
       array_to_string(cells, chr(10)) AS cells
FROM lines
"""

LINES_BEFORE_ABORT = f"""
WITH {FILE_CTES}
SELECT file_name, line_no, kind FROM lines JOIN files USING (file_name)
WHERE kind <> 'header' AND coalesce(line_no <= abort_line_no, true)
"""

PARSED_RECORDS = f"WITH {FILE_CTES} SELECT * FROM records"

PUBLISHED_RECORDS = f"WITH {FILE_CTES} SELECT {FIELDS} FROM sent"

RESUMED_RECORDS = f"""
WITH {FILE_CTES}
SELECT {FIELDS} FROM sent LEFT JOIN ingest_cursors ON csv_file = file_name
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > coalesce(record_count, 0)
"""

BACKFILLED_PARTITIONS = f"""
WITH {FILE_CTES}, {TABLE}, after AS (
    SELECT {COLUMNS}, true AS is_old FROM tbl
    UNION ALL SELECT {COLUMNS}, false FROM delivered WHERE {_IS_IN_MANIFEST}
)
SELECT {PARTITION_KEYS_SQL}, count(*) FILTER (is_old) AS n_before, count(*) AS n_after,
       count(DISTINCT ({DATA_COLUMNS_SQL})) AS n_distinct_rows
FROM after GROUP BY ALL
"""

RELOADED_PARTITIONS = f"""
WITH {FILE_CTES}, {TABLE}, both_sides AS (
    SELECT {PARTITION_KEYS_SQL}, station_id, false AS is_new FROM tbl
    UNION ALL SELECT {PARTITION_KEYS_SQL}, station_id, true FROM delivered WHERE year = 2020
), marked AS (
    SELECT *, bool_or(is_new) OVER (PARTITION BY {PARTITION_KEYS_SQL}) AS replaced FROM both_sides
)
SELECT {PARTITION_KEYS_SQL}, replaced, count(*) FILTER (NOT is_new) AS n_before,
       count(*) FILTER (is_new = replaced) AS n_after,
       count(DISTINCT station_id) FILTER (is_new = replaced) AS n_stations
FROM marked GROUP BY ALL
"""

MISSING_OBSERVATIONS = f"""
WITH {FILE_CTES}
SELECT {COLUMNS} FROM delivered ANTI JOIN weather_data USING (station_id, record_date)
WHERE station_id IS NOT NULL AND record_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, record_date
                           ORDER BY file_name DESC, line_no DESC) = 1
"""

RECONCILED_DAYS = f"""
WITH {FILE_CTES}, checked AS (
    SELECT d.station_id, d.record_date, EXISTS (
        SELECT 1 FROM weather_data w
        WHERE w.station_id = d.station_id AND w.record_date = d.record_date
          AND w.temperature_max = d.temperature_max AND w.temperature_min = d.temperature_min
          AND w.precipitation = d.precipitation AND w.snow = d.snow) AS is_stored
    FROM delivered d WHERE d.station_id IS NOT NULL AND d.record_date IS NOT NULL
), in_table AS (
    SELECT station_id, record_date, count(*) AS n FROM weather_data GROUP BY ALL
)
SELECT station_id, record_date, count(*) AS n_file_rows, coalesce(n, 0) AS n_table_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN bool_and(is_stored) THEN 'matched'
            ELSE 'different' END AS status
FROM checked LEFT JOIN in_table USING (station_id, record_date) GROUP BY station_id, record_date, n
"""

STREAMED_FILE_PARTITIONS = f"""
WITH {FILE_CTES}
SELECT {PARTITION_KEYS_SQL}, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       min(record_date) AS first_date, max(record_date) AS last_date
FROM delivered GROUP BY ALL
"""

LOADED_TABLE = (
    f"WITH {FILE_CTES} SELECT {COLUMNS} FROM delivered WHERE {_IS_IN_MANIFEST}"
)

_MULTILINE_CELL_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^;\n]*'

# Split each file's full text into entries, which then shadow the `raw_lines` view.
MULTILINE_ENTRIES = rf"""
WITH whole AS (
    SELECT file_name, list(line_no ORDER BY line_no) AS numbers,
           regexp_extract_all(
               regexp_replace(string_agg(line || chr(10), '' ORDER BY line_no), '^\x{{FEFF}}', ''),
               '{_MULTILINE_CELL_PATTERN}(?:;{_MULTILINE_CELL_PATTERN})*\n') AS parts
    FROM main.raw_lines GROUP BY file_name
), counted AS (
    SELECT *, len(string_split(part, chr(10))) - 1 AS n_lines,
           sum(n_lines) OVER (PARTITION BY file_name ORDER BY place)::BIGINT AS last
    FROM (SELECT file_name, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
          FROM whole)
), entries AS MATERIALIZED (
    SELECT file_name, place, part[:-2] AS entry, numbers[last - n_lines + 1] AS line_no,
           numbers[last] AS last_line_no
    FROM counted JOIN whole USING (file_name)
), raw_lines AS (
    SELECT file_name, line_no, if(place = 1, chr(65279), '') || entry AS line FROM entries
), {FILE_CTES}
SELECT file_name, line_no AS first_line_no, last_line_no,
       if(text IN ('', chr(13)), 0, len(cells))::INT AS n_cells, kind, {FIELDS}
FROM entries JOIN lines USING (file_name, line_no) LEFT JOIN records USING (file_name, line_no)
"""


def _latest_valid_value(measure: str, min_value: int, max_value: int) -> str:
    return (
        f"first({measure} ORDER BY source DESC, place DESC, {measure} DESC)"
        f" FILTER ({measure} BETWEEN {min_value} AND {max_value}) AS {measure}"
    )


CURATED_OBSERVATIONS = f"""
WITH {FILE_CTES}, {MESSAGE_CTES}, entries AS (
    SELECT station_id, record_date, nullif(temperature_max, 0) AS temperature_max,
           nullif(temperature_min, 0) AS temperature_min, precipitation, snow,
           1 AS source, batch_id AS place
    FROM weather_data
    UNION ALL
    SELECT station_id, record_date, temperature_max, temperature_min, precipitation, snow,
           2, dense_rank() OVER (ORDER BY file_name, line_no)
    FROM ({stored("sent", "NULL")})
    UNION ALL
    SELECT station_id, record_date, temperature_max, temperature_min, precipitation, snow,
           3, dense_rank() OVER (ORDER BY sent_at, topic_partition, topic_offset)
    FROM arrived_with_nulls
)
SELECT station_id, record_date,
       {_latest_valid_value("temperature_max", -90, 60)}, {_latest_valid_value("temperature_min", -90, 60)},
       {_latest_valid_value("precipitation", 0, 2000)}, {_latest_valid_value("snow", 0, 2000)},
       count(*) AS n_entries, ['table', 'files', 'topic'][max(source)] AS newest_source
FROM entries WHERE station_id IS NOT NULL AND record_date IS NOT NULL
GROUP BY station_id, record_date
"""
