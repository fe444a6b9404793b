"""A copy of the observations clustered by station and date, for reading full station histories.

The partitioned table spreads a station across every month's files. The clustered copy stores it in
consecutive files, and the `<name>_ranges` table records the station range of each file.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.running import with_running
from stationlake.schema import STATION_DAY_KEY
from stationlake.session import get_parallelism, session_options, num_tasks_for_rows
from stationlake.sources.scratch import materialize, scratch_scope
from stationlake.sources.storage import escape_glob
from stationlake.table.catalog import Database, save_table

ROWS_PER_FILE = 100_000

_FILES_PER_TASK = 32
_TASKS_PER_BLOCK = 1024
# Spark output file names contain the task number, then the file's sequence number in that task.
_FILE_ORDER_PATTERN = r"\Apart-(\d+)-.*[-.]c(\d+)\."


@dataclass(frozen=True)
class ClusteredCopy:
    """The clustered table `name` in `database`. Read by path, so any later session can open it."""

    database: Database
    name: str

    def ranges(self) -> DataFrame:
        """Return each `file` with its 1-based `file_no`, `first_station`, `last_station` and
        `n_rows`."""
        return self.database.spark.read.parquet(f"{self._location}_ranges")

    def rows(self) -> DataFrame:
        """Return all rows, with the source file name in `file`."""
        df = self.database.spark.read.parquet(self._location)
        return df.withColumn("file", F.col("_metadata.file_name"))

    def station_rows(self, station_id: str | None) -> DataFrame:
        """Return one station's rows, reading only its files. None matches a null `station_id`."""
        # Inside a struct, null compares as the smallest value, matching the nulls-first sort order.
        lower_bound, upper_bound, target = (
            F.struct(station.cast("string").alias("id"))
            for station in (
                F.col("first_station"),
                F.col("last_station"),
                F.lit(station_id),
            )
        )
        matching_files = (
            self.ranges()
            .filter(target.between(lower_bound, upper_bound))
            .select("file")
            .collect()
        )
        if not matching_files:
            return self.rows().drop("file").limit(0)
        paths = (f"{self._location}/{row.file}" for row in matching_files)
        df = self.database.spark.read.parquet(*paths)
        return df.filter(F.col("station_id").eqNullSafe(station_id))

    @property
    def _location(self) -> str:
        return escape_glob(f"{self.database.location}/{self.name.lower()}")


def cluster_by_station(
    observations: DataFrame,
    database: Database,
    name: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> ClusteredCopy:
    """Write `observations` to the clustered table `name`, overwriting any existing copy.

    Rows are sorted by station and date, nulls first, within and across files of at most
    `rows_per_file` rows. A single shuffle range-partitions the data. Range boundaries may split a
    station or even a station-day, so a skewed station is spread across tasks and files. Only a
    task's last file can be partially filled, and there are never more tasks than required files.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    spark = database.spark
    clustered = ClusteredCopy(database, name)
    n_rows = observations.count()
    n_files = max(1, math.ceil(n_rows / rows_per_file))
    n_tasks = min(
        n_files,
        max(
            get_parallelism(spark),
            num_tasks_for_rows(n_rows),
            n_files // _FILES_PER_TASK,
        ),
    )
    sorted_df = (
        observations.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n_tasks, *STATION_DAY_KEY, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*STATION_DAY_KEY)
    )
    with session_options(spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}):
        save_table(database, name, sorted_df)
    with scratch_scope():
        save_table(database, f"{name}_ranges", _ranges(clustered.rows()))
    return clustered


def summarize_station_files(clustered: ClusteredCopy) -> DataFrame:
    """Return each station's row and day counts, date range, first and last file numbers, and the
    row count of its largest file."""
    ranges_df = clustered.ranges().selectExpr(
        "file",
        "file_no AS first_file",
        "file_no AS last_file",
        "n_rows AS max_file_rows",
    )
    min_max_aggs = (
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        F.expr("min(first_file) AS first_file"),
        F.expr("max(last_file) AS last_file"),
        F.expr("max(max_file_rows) AS max_file_rows"),
    )
    row_count_agg = F.expr("sum(n_rows) AS n_rows")
    # Track each month's days in a bitmask to avoid per-day aggregation state.
    return (
        clustered.rows()
        .groupBy("file", "station_id", F.expr("trunc(record_date, 'month') AS month"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("bit_or(shiftleft(1L, day(record_date))) AS days"),
            F.expr("min(record_date) AS first_date"),
            F.expr("max(record_date) AS last_date"),
        )
        .join(ranges_df, "file")
        .groupBy("station_id", "month")
        .agg(row_count_agg, F.expr("bit_or(days) AS days"), *min_max_aggs)
        .groupBy("station_id")
        .agg(
            row_count_agg,
            F.expr("coalesce(sum(bit_count(days)), 0) AS n_days"),
            *min_max_aggs,
        )
    )


def _ranges(df: DataFrame) -> DataFrame:
    # Spark uses sort-based aggregation for string min/max, so pre-aggregate to sort fewer rows.
    station_counts_df = df.groupBy("file", "station_id").count()
    file_stats_df = station_counts_df.groupBy("file").agg(
        F.expr(
            "if(count(station_id) < count(*), NULL, min(station_id)) AS first_station"
        ),
        F.expr("max(station_id) AS last_station"),
        F.expr("sum(count) AS n_rows"),
    )
    sort_columns = {
        column: F.regexp_extract("file", _FILE_ORDER_PATTERN, group).cast("bigint")
        for group, column in enumerate(("task", "in_task"), 1)
    }
    numbered_df = with_running(
        materialize(file_stats_df.withColumns(sort_columns)),
        "files_before",
        F.lit(1).cast("bigint"),
        keys=[],
        order=list(sort_columns),
        block=F.expr(f"task div {_TASKS_PER_BLOCK}"),
    )
    return numbered_df.selectExpr(
        "coalesce(files_before, 0) + 1 AS file_no", *file_stats_df.columns
    )
