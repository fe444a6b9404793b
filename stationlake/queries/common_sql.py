"""Shared CTEs and expressions used to build the DuckDB reference queries.

They express the data formats as directly as possible, are not optimized for scale, and share no code
with the Spark jobs. Each snapshot export must be registered as a view of the same name.
"""

PARTITION_KEYS_SQL = "country_code, year, month"
DATA_COLUMNS_SQL = (
    "station_id, record_date, temperature_max, temperature_min, precipitation, snow, "
    "elevation, name, latitude, longitude"
)
COLUMNS = f"{DATA_COLUMNS_SQL}, {PARTITION_KEYS_SQL}"
FIELDS = "ghcn_din, date, prcp, snow, tmax, tmin, elevation, name, latitude, longitude, country_code"

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
DIGITS_PATTERN = "[0-9]+(_[0-9]+)*"
NUMBER_PATTERN = rf"(?i)[+-]?(({DIGITS_PATTERN}(\.({DIGITS_PATTERN})?)?|\.{DIGITS_PATTERN})(e[+-]?{DIGITS_PATTERN})?|nan|inf|infinity)"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    stripped = strip_whitespace(expr)
    value = f"try_cast(replace({stripped}, '_', '') AS DOUBLE)"
    return f"if(regexp_full_match({stripped}, '{NUMBER_PATTERN}'), {value}, NULL)"


def try_parse_date(expr: str) -> str:
    pattern = r"(?s)^ *([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)? *$"
    year, month, day = (
        f"nullif(regexp_extract({expr}, '{pattern}', {i}), '')::INT" for i in (1, 2, 3)
    )
    return (
        f"try(make_date(nullif({year}, 0), coalesce({month}, 1), coalesce({day}, 1)))"
    )


def to_float32(expr: str) -> str:
    """Return SQL that casts a double to a 32-bit float, overflowing to infinity."""
    return f"coalesce(try_cast({expr} AS FLOAT), ({expr} * 'inf'::DOUBLE)::FLOAT)"


def stored(source: str, default: str = "0", default_name: str = "''") -> str:
    """Return SQL that normalizes the fields in `source` to the table schema, keeping other columns."""

    def normalize_measure(field: str) -> str:
        return f"coalesce({to_float32(field)}::DOUBLE, {default})"

    return f"""
    SELECT * EXCLUDE ({FIELDS}), ghcn_din AS station_id,
           {normalize_measure("tmax")} AS temperature_max, {normalize_measure("tmin")} AS temperature_min,
           {normalize_measure("prcp")} AS precipitation, {normalize_measure("snow")} AS snow,
           {normalize_measure("elevation")} AS elevation, coalesce(name, {default_name}) AS name,
           {normalize_measure("latitude")} AS latitude, {normalize_measure("longitude")} AS longitude,
           nullif(coalesce(country_code, 'UNKNOWN'), '') AS country_code,
           year(record_date)::INT AS year, month(record_date)::INT AS month
    FROM (SELECT *, {try_parse_date("date")} AS record_date FROM {source})"""


def finite_or_null(column: str) -> str:
    return f"if(isfinite({column}), {column}, NULL)"


def temperature(column: str) -> str:
    return f"if({column} <> 0 AND {column} BETWEEN -90 AND 60, {column}, NULL)"


def valid_amount_or_null(column: str) -> str:
    return f"if({column} BETWEEN 0 AND 2000, {column}, NULL)"


SUMMARY_AGGREGATES = f"""
    max({finite_or_null("temperature_max")}) AS highest_temperature,
    min({finite_or_null("temperature_min")}) AS lowest_temperature,
    sum({finite_or_null("precipitation")}) AS total_precipitation"""

TABLE = "tbl AS (SELECT * REPLACE (nullif(country_code, '') AS country_code) FROM weather_data)"

# lines: every line with its cells and kind. files: per-file validation results. records: all parsed
# records. sent: the records that a load publishes. delivered: `sent` normalized to the table schema.
FILE_CTES = rf"""
texts AS (
    SELECT file_name, line_no, line,
           if(line_no = min(line_no) OVER (PARTITION BY file_name),
              regexp_replace(line, '^\x{{FEFF}}', ''), line) AS text
    FROM raw_lines
), cut AS (
    SELECT *, {strip_whitespace("text")} = '' AS is_blank,
           [{strip_whitespace('''if(cell[1] = '"',
                replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(cell, '^"(?:[^"]|"")*"?', ''), cell)''')}
            FOR cell IN regexp_extract_all(';' || text, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)] AS cells
    FROM texts
), kinds AS (
    SELECT *, CASE WHEN cells[1] = 'GHCN_DIN' THEN 'header' WHEN len(cells) = 10 THEN 'record'
                   ELSE 'malformed' END AS kind
    FROM cut
), runs AS (
    SELECT *, sum((kind = 'record')::INT) OVER (PARTITION BY file_name ORDER BY line_no) AS run
    FROM kinds
), lines AS MATERIALIZED (
    SELECT *, kind = 'malformed' AND 100 = sum((kind = 'malformed')::INT)
                  OVER (PARTITION BY file_name, run ORDER BY line_no) AS is_abort
    FROM runs
), openings AS (
    SELECT file_name, min(line_no) FILTER (is_abort) AS abort_line_no,
           string_split(regexp_replace(arg_min(text, line_no) FILTER (NOT is_blank),
                                       '^{WHITESPACE_PATTERN}+', ''), ';') AS pieces
    FROM lines GROUP BY file_name
), files AS (
    SELECT *, coalesce(len(pieces) = 10 AND pieces[1] = 'GHCN_DIN', false) AS is_proper
    FROM openings
), pairs AS (
    SELECT *, [{number("part")} FOR part IN string_split(cells[9], ',')] AS pair
    FROM lines WHERE kind = 'record'
), records AS (
    SELECT file_name, line_no, nullif(cells[1], '') AS ghcn_din, nullif(cells[2], '') AS date,
           {number("cells[3]")} AS prcp, {number("cells[4]")} AS snow, {number("cells[5]")} AS tmax,
           {number("cells[6]")} AS tmin, {number("cells[7]")} AS elevation,
           nullif(cells[8], '') AS name,
           if(len(pair) = 2 AND list_count(pair) = 2, pair[1], NULL) AS latitude,
           if(len(pair) = 2 AND list_count(pair) = 2, pair[2], NULL) AS longitude,
           nullif(cells[10], '') AS country_code
    FROM pairs
), sent AS (
    SELECT records.* FROM records JOIN files USING (file_name)
    WHERE is_proper AND coalesce(line_no < abort_line_no, true)
), delivered AS ({stored("sent")})"""


def json_number(field: str) -> str:
    text = f"(object ->> '$.{field}')"
    is_number = (
        f"json_type(object, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
        f" OR {text} IN ('NaN', 'Infinity', '-Infinity')"
    )
    return (
        f"{to_float32(f'if({is_number}, try_cast({text} AS DOUBLE), NULL)')} AS {field}"
    )


# objects: each message's JSON object, null if malformed. decoded: its parsed fields.
# arrived: `decoded` normalized to the table schema.
MESSAGE_CTES = f"""
objects AS MATERIALIZED (
    SELECT * EXCLUDE (text), if(try(json_type(text)) = 'OBJECT', text, NULL) AS object
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
), decoded AS (
    SELECT topic_partition, topic_offset, sent_at, payload, object IS NULL AS is_broken,
           object ->> '$.ghcn_din' AS ghcn_din, object ->> '$.date' AS date,
           {json_number("prcp")}, {json_number("snow")}, {json_number("tmax")},
           {json_number("tmin")}, {json_number("elevation")}, object ->> '$.name' AS name,
           {json_number("latitude")}, {json_number("longitude")},
           object ->> '$.country_code' AS country_code
    FROM objects
), arrived AS ({stored("decoded")}
), arrived_with_nulls AS ({stored("decoded", "NULL", "NULL")})"""

# dated: rows with a non-null station and date. days: one row per station-day.
# months: station-months with at least 20 daily highs.
DAYS = f"""
dated AS (
    SELECT * FROM weather_data WHERE station_id IS NOT NULL AND record_date IS NOT NULL
), days AS (
    SELECT station_id, record_date, max({temperature("temperature_max")}) AS high,
           min({temperature("temperature_min")}) AS low, max({valid_amount_or_null("precipitation")}) AS rain
    FROM dated GROUP BY ALL
), highs AS (
    SELECT station_id, record_date, high FROM days WHERE high IS NOT NULL
), months AS (
    SELECT station_id, year(record_date)::INT AS year, month(record_date)::INT AS month,
           avg(high) AS mean_high
    FROM highs GROUP BY ALL HAVING count(*) >= 20
)"""

HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"
