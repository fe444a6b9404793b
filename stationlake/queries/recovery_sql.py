"""DuckDB reference queries for the expected results of `recovery`."""

from stationlake.queries.common_sql import (
    COLUMNS,
    DATA_COLUMNS_SQL,
    FILE_CTES,
    PARTITION_KEYS_SQL,
    MESSAGE_CTES,
    TABLE,
)

_STORED_AND_ARRIVED = f"""(
    SELECT {COLUMNS}, batch_id, true AS is_old FROM tbl
    UNION ALL SELECT {COLUMNS}, NULL, false FROM arrived
)"""

# Omits the counts at the interruption because they depend on how the files are split.
RECORDS_PER_FILE = f"""
WITH {FILE_CTES}
SELECT file_name, count(sent.line_no) AS n_records, n_records AS n_saved_final
FROM files LEFT JOIN sent USING (file_name) GROUP BY file_name
"""

# Returns raw bytes instead of a checksum because DuckDB has no CRC-32 function.
LISTED_FILE_CONTENTS = """
SELECT file_name, encode(string_agg(line || chr(10), '' ORDER BY line_no)) AS content
FROM raw_lines SEMI JOIN load_manifest USING (file_name) GROUP BY file_name
"""

RESTORED_PARTITIONS = f"""
WITH {MESSAGE_CTES}, {TABLE}
SELECT {PARTITION_KEYS_SQL}, count(*) AS n_loaded, count(*) FILTER (is_old) AS n_restored,
       count(DISTINCT ({DATA_COLUMNS_SQL})) FILTER (is_old) AS n_distinct_rows, n_restored > 0 AS is_registered
FROM {_STORED_AND_ARRIVED} GROUP BY {PARTITION_KEYS_SQL}
"""

NET_CHANGES = f"""
WITH {MESSAGE_CTES}, {TABLE}
SELECT {COLUMNS}, if(is_old, 'removed', 'added') AS change, count(*) AS n_copies
FROM {_STORED_AND_ARRIVED} WHERE is_old = (station_id IS NULL OR record_date IS NULL) GROUP BY ALL
"""

FILES_AFTER_EXPIRY = f"""
WITH {TABLE}, parts AS (
    SELECT {PARTITION_KEYS_SQL}, count(DISTINCT batch_id) AS n_files, count(*) AS n_snapshot_rows,
           count(*) FILTER (station_id IS NOT NULL AND record_date IS NOT NULL) AS n_rows,
           if(n_files > 10, 1, n_files) AS n_compacted, n_rows < n_snapshot_rows AS is_purged
    FROM tbl GROUP BY {PARTITION_KEYS_SQL}
)
SELECT {PARTITION_KEYS_SQL}, if(n_files > 10, n_files, 0) AS files_deleted,
       if(is_purged, least(n_rows, 1), n_compacted) AS files_live,
       if(is_purged, n_compacted, 0) AS files_held, n_rows, n_snapshot_rows
FROM parts
"""

PARTITIONS_AFTER_TAKEOVER = f"""
WITH {MESSAGE_CTES}, {TABLE}
SELECT {PARTITION_KEYS_SQL}, count(*) FILTER (is_old) AS n_read, count(DISTINCT batch_id) AS files_after_read,
       if(files_after_read > 10, 1, files_after_read) AS files_after_takeover,
       count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
FROM {_STORED_AND_ARRIVED} GROUP BY {PARTITION_KEYS_SQL}
"""

_IS_SAME_ROW = " AND ".join(
    f"tbl.{c} IS NOT DISTINCT FROM taken.{c}" for c in COLUMNS.split(", ")
)

ROLLED_BACK_PARTITIONS = f"""
WITH {FILE_CTES}, {TABLE}, taken AS (
    SELECT {COLUMNS}, row_number() OVER (PARTITION BY {COLUMNS}) AS copy_no FROM (
        SELECT * FROM delivered JOIN ingest_cursors ON csv_file = file_name
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= record_count
    )
), marked AS (
    SELECT tbl.*, taken.copy_no IS NOT NULL AS goes
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {COLUMNS} ORDER BY batch_id DESC) AS copy_no
        FROM tbl
    ) tbl LEFT JOIN taken ON tbl.copy_no = taken.copy_no AND {_IS_SAME_ROW}
)
SELECT {PARTITION_KEYS_SQL}, count(*) FILTER (goes) AS n_removed, count(*) - n_removed AS n_rows,
       count(DISTINCT ({DATA_COLUMNS_SQL})) FILTER (NOT goes) AS n_distinct_rows,
       count(DISTINCT batch_id) FILTER (goes) AS files_replaced,
       count(DISTINCT batch_id) - files_replaced AS files_kept
FROM marked GROUP BY {PARTITION_KEYS_SQL}
"""
