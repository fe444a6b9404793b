"""DuckDB SQL equivalents of the table maintenance queries in `upkeep`."""

from stationlake.queries.common_sql import (
    COLUMNS,
    DATA_COLUMNS_SQL,
    PARTITION_KEYS_SQL,
    MESSAGE_CTES,
    TABLE,
    SUMMARY_AGGREGATES,
    finite_or_null,
)

_NUMBER_COLUMNS = (
    "temperature_max",
    "temperature_min",
    "precipitation",
    "snow",
    "elevation",
    "latitude",
    "longitude",
)
_COLUMN_TYPES = {
    **dict.fromkeys(_NUMBER_COLUMNS, "double"),
    **dict.fromkeys(("station_id", "name", "country_code"), "string"),
    **dict.fromkeys(("year", "month"), "int"),
    "record_date": "date",
}
_DEFAULTS_BY_TYPE = {"double": "0", "int": "0", "string": "''", "date": "NULL"}

# The `layout` CTE has file and row counts for each partition in storage or in the catalog.
_LAYOUT_CTES = f"""
{TABLE}, parts AS (
    SELECT {PARTITION_KEYS_SQL}, count(*) AS n, false AS is_listed FROM tbl GROUP BY {PARTITION_KEYS_SQL}, batch_id
    UNION ALL SELECT nullif(country_code, ''), year, month, NULL, true FROM catalog_partitions
), layout AS (
    SELECT {PARTITION_KEYS_SQL}, count(n) AS n_files, coalesce(sum(n), 0)::BIGINT AS n_rows,
           min(n) AS min_file_rows, max(n) AS max_file_rows, bool_or(is_listed) AS is_registered
    FROM parts GROUP BY ALL
)"""

TABLE_COLUMNS = f"WITH {TABLE} " + " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {position} AS position, '{_COLUMN_TYPES[column]}' AS data_type,
           {position > 10} AS is_partition,
           count(nullif({column}, {_DEFAULTS_BY_TYPE[_COLUMN_TYPES[column]]})) AS n_set
    FROM tbl""" for position, column in enumerate(COLUMNS.split(", "), 1))

FILE_COUNTS = f"""
WITH {_LAYOUT_CTES} SELECT * EXCLUDE (is_registered), n_files > 10 AS needs_compaction FROM layout
"""

VISIBLE_PARTITIONS = f"WITH {_LAYOUT_CTES} SELECT {PARTITION_KEYS_SQL} FROM layout WHERE is_registered AND n_rows > 0"

HIDDEN_ROWS = f"""
WITH {_LAYOUT_CTES}
SELECT country_code, year, sum(if(is_registered, n_rows, 0))::BIGINT AS n_visible,
       sum(if(is_registered, 0, n_rows))::BIGINT AS n_hidden,
       count(*) FILTER (NOT is_registered) AS n_hidden_partitions
FROM layout WHERE n_rows > 0 GROUP BY ALL
"""

REPAIRED_CATALOG = f"""
WITH {_LAYOUT_CTES}
SELECT {PARTITION_KEYS_SQL}, CASE WHEN NOT is_registered THEN 'added' WHEN n_rows > 0 THEN 'present'
                    ELSE 'empty' END AS status, n_rows
FROM layout
"""

COMPACTED_PARTITIONS = f"""
WITH {TABLE}
SELECT {PARTITION_KEYS_SQL}, count(DISTINCT batch_id) AS files_before,
       if(files_before > 10, 1, files_before) AS files_after,
       count(*) AS n_rows, count(DISTINCT ({DATA_COLUMNS_SQL})) AS n_distinct_rows
FROM tbl GROUP BY {PARTITION_KEYS_SQL}
"""

WORST_PARTITIONS = f"""
WITH {_LAYOUT_CTES}
SELECT row_number() OVER (ORDER BY n_files DESC, country_code NULLS FIRST, year NULLS FIRST,
                          month NULLS FIRST)::INT AS run_no,
       {PARTITION_KEYS_SQL}, n_files AS files_before, 1::BIGINT AS files_after, n_rows,
       count(*) OVER () - run_no AS n_waiting
FROM layout WHERE n_files > 10 QUALIFY run_no <= 3
"""


def _min_max_aggregates(column: str) -> str:
    number_expr = (
        finite_or_null(f"{column}::DOUBLE")
        if _COLUMN_TYPES[column] in ("double", "int")
        else "NULL::DOUBLE"
    )
    date_expr = column if _COLUMN_TYPES[column] == "date" else "NULL::DATE"
    return (
        f"min({number_expr}) AS min_number, max({number_expr}) AS max_number,"
        f" min({date_expr}) AS min_date, max({date_expr}) AS max_date"
    )


# Distinct counts are exact here but approximate in the stored statistics.
COLUMN_STATISTICS = f"WITH {_LAYOUT_CTES} " + " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name,
           (SELECT coalesce(sum(if(n_files > 10, 1, n_files)), 0) FROM layout)::BIGINT AS n_files,
           count(*) AS n_rows, count(*) - count({column}) AS n_nulls,
           count(DISTINCT {column}) AS n_distinct, {_min_max_aggregates(column)}
    FROM tbl""" for column in COLUMNS.split(", "))

PARTITION_STATISTICS = f"""
WITH {TABLE}
SELECT {PARTITION_KEYS_SQL}, column_name, count(*) AS n_rows, count(*) FILTER (value = 0) AS n_zero,
       count(*) FILTER (NOT isfinite(value)) AS n_nonfinite,
       min({finite_or_null("value")}) AS min_value, max({finite_or_null("value")}) AS max_value
FROM (UNPIVOT tbl ON {", ".join(_NUMBER_COLUMNS)} INTO NAME column_name VALUE value) GROUP BY ALL
"""

DEDUPLICATED_TABLE = f"""
WITH {TABLE}
SELECT {COLUMNS} FROM tbl
QUALIFY station_id IS NULL OR record_date IS NULL OR 1 = row_number() OVER (
    PARTITION BY station_id, record_date
    ORDER BY batch_id DESC, {", ".join(f"{c} DESC NULLS LAST" for c in COLUMNS.split(", ")[2:])})
"""

PURGED_PARTITIONS = f"""
WITH {TABLE}
SELECT {PARTITION_KEYS_SQL}, count(*) FILTER (station_id IS NULL OR record_date IS NULL) AS n_archived,
       count(*) - n_archived AS n_left, n_left > 0 AS is_registered
FROM tbl GROUP BY {PARTITION_KEYS_SQL}
"""

COUNTRY_MOVES = f"""
WITH {TABLE}, usual AS (
    SELECT station_id, country_code AS usual FROM tbl WHERE country_code <> 'UNKNOWN'
    GROUP BY station_id, country_code
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, country_code) = 1
), marked AS (
    SELECT *, usual IS NOT NULL AND coalesce(country_code, 'UNKNOWN') = 'UNKNOWN' AS moves
    FROM tbl LEFT JOIN usual USING (station_id)
), sides AS (
    SELECT {PARTITION_KEYS_SQL}, moves, false AS is_after FROM marked
    UNION ALL SELECT if(moves, usual, country_code), year, month, moves, true FROM marked
)
SELECT {PARTITION_KEYS_SQL}, count(*) FILTER (NOT is_after) AS n_before,
       count(*) FILTER (moves AND is_after) AS n_in,
       count(*) FILTER (moves AND NOT is_after) AS n_out, count(*) FILTER (is_after) AS n_after
FROM sides GROUP BY ALL
"""

REFRESHED_SUMMARY = f"""
WITH {MESSAGE_CTES}, {TABLE}
SELECT {PARTITION_KEYS_SQL}, count(*) AS n_observations, count(DISTINCT station_id) AS n_stations, {SUMMARY_AGGREGATES},
       bool_or(is_new) AS refreshed
FROM (SELECT {COLUMNS}, false AS is_new FROM tbl UNION ALL SELECT {COLUMNS}, true FROM arrived)
GROUP BY ALL
"""

NAMED_COMPACTIONS = f"""
WITH {TABLE}, calls(call_no, {PARTITION_KEYS_SQL}) AS (
    VALUES (1, 'XA', 2020, 12), (2, 'XA', 2020, 11), (3, 'XA', 2020, 10),
           (4, 'UNKNOWN', NULL, NULL), (5, 'X''Q', 2018, 6), (6, NULL, 2018, 6),
           (7, 'ZZ', 2020, 1), (8, 'XA', 2020, 12)
), found AS (
    SELECT calls.*, count(DISTINCT batch_id) AS n_files, count(batch_id) AS n_rows
    FROM calls LEFT JOIN tbl ON calls.country_code IS NOT DISTINCT FROM tbl.country_code
        AND calls.year IS NOT DISTINCT FROM tbl.year AND calls.month IS NOT DISTINCT FROM tbl.month
    GROUP BY ALL
)
SELECT call_no, {PARTITION_KEYS_SQL},
       if(n_files > 10 AND call_no > min(call_no) OVER (PARTITION BY {PARTITION_KEYS_SQL}), 1, n_files)
           AS files_before,
       if(n_files > 10, 1, n_files) AS files_after, n_rows, files_before > 10 AS rewritten
FROM found
"""

# Distinct counts are exact here but approximate in the stored statistics.
REFRESHED_STATISTICS = f"""
WITH {TABLE}, marked AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) > 20 AS is_old FROM tbl
) """ + " UNION ALL ".join(
    f"""
    SELECT * EXCLUDE (min_date, max_date) FROM (
        SELECT {PARTITION_KEYS_SQL}, '{column}' AS column_name,
               if(bool_and(is_old), 'kept', if(bool_or(is_old), 'refreshed', 'added')) AS status,
               nullif(count(*) FILTER (is_old), 0) AS n_rows_before, count(*) AS n_rows,
               count(*) - count({column}) AS n_nulls, count(DISTINCT {column}) AS n_distinct,
               {_min_max_aggregates(column)}
        FROM marked GROUP BY {PARTITION_KEYS_SQL}
    )""" for column in DATA_COLUMNS_SQL.split(", ")
)

# Omits file metrics because they depend on the range partition boundaries.
STATION_SPANS = """
SELECT station_id, count(*) AS n_rows, count(DISTINCT record_date) AS n_days,
       min(record_date) AS first_date, max(record_date) AS last_date
FROM weather_data GROUP BY station_id
"""
