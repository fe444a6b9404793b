"""Table maintenance queries: table creation, partition and file management, and data repair."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.frames import null_safe_join, full_outer_join
from stationlake.operators.messages import decode_messages
from stationlake.operators.normalize import normalize_observations
from stationlake.plans import lake
from stationlake.queries.readback import N_DISTINCT_ROWS, N_ROWS, aggregate_by_partition
from stationlake.queries.sandbox import Sandbox, open_in_new_session
from stationlake.schema import (
    BATCH_COLUMN,
    PARTITION_KEYS,
    TABLE_SCHEMA,
    TRACKED_SCHEMA,
)
from stationlake.sources.scratch import materialize
from stationlake.table import (
    catalog,
    clustering,
    compaction,
    partitions,
    repairs,
    statistics,
)
from stationlake.table.catalog import scan_whole_table
from stationlake.table.rewrite import append_rows
from stationlake.table.summary import refresh_summary

NAMED_PARTITIONS = (
    ("XA", 2020, 12),
    ("XA", 2020, 11),
    ("XA", 2020, 10),
    ("UNKNOWN", None, None),
    ("X'Q", 2018, 6),
    (None, 2018, 6),
    ("ZZ", 2020, 1),
    ("XA", 2020, 12),
)
BATCHES_BETWEEN_ANALYSES = 20


def create_weather_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Create and load the table, rerun creation, and count each column's non-default values."""
    sandbox = Sandbox(spark, snapshot_dir)
    append_rows(sandbox.empty_table(), sandbox.snapshot.table_rows())
    database = catalog.create_database(
        spark, sandbox.database.location, sandbox.database.name
    )
    table = catalog.create_table(database)
    df = scan_whole_table(table)
    defaults = {"string": "''", "date": "NULL"}
    counts = df.selectExpr(
        *(
            f"count(nullif({name}, {defaults.get(dtype, 0)})) AS {name}"
            for name, dtype in df.dtypes
        )
    )
    columns = catalog.verify_table(spark, database.name, table.short_name)
    return columns.join(counts.unpivot([], None, "column_name", "n_set"), "column_name")


def partition_file_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count each partition's files and rows in storage and flag whether it needs compaction."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table(
        fragmented=True, registered=sandbox.snapshot.catalog_partitions()
    )
    needs_compaction = F.col("n_files") > compaction.FILE_THRESHOLD
    return partitions.partition_layout(table).withColumn(
        "needs_compaction", needs_compaction
    )


def list_partitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List the partitions with queryable rows: those that are registered and non-empty."""
    return partitions.list_partitions(_partly_registered_table(spark, snapshot_dir))


def scan_registered_partitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count visible rows and rows hidden in unregistered partitions, per country and year."""
    table = _partly_registered_table(spark, snapshot_dir)
    return (
        partitions.count_hidden_rows(table)
        .groupBy("country_code", "year")
        .agg(
            F.sum("n_visible").alias("n_visible"),
            F.sum("n_hidden").alias("n_hidden"),
            F.expr("count_if(n_hidden > 0) AS n_hidden_partitions"),
        )
    )


def register_missing_partitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Register missing partitions and return each catalog partition's status and row count."""
    table = _partly_registered_table(spark, snapshot_dir)
    added = partitions.register_missing_partitions(table)
    return full_outer_join(
        PARTITION_KEYS,
        partitions.partitions_to_df(table, partitions.get_registered_partitions(table)),
        partitions.partitions_to_df(table, added).withColumn("is_added", F.lit(True)),
        aggregate_by_partition(scan_whole_table(table), n_rows=N_ROWS),
    ).selectExpr(
        *PARTITION_KEYS,
        "CASE WHEN is_added THEN 'added' WHEN n_rows > 0 THEN 'present' ELSE 'empty' END AS status",
        "coalesce(n_rows, 0) AS n_rows",
    )


def compact_partitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compact partitions with over ten files; return row counts and before/after file counts."""
    table = Sandbox(spark, snapshot_dir).restore_table(fragmented=True)
    counts_before = materialize(partitions.partition_file_counts(table))
    compaction.compact_partitions(table)
    counts_after = partitions.partition_file_counts(table)
    return full_outer_join(
        PARTITION_KEYS,
        counts_before.selectExpr(*PARTITION_KEYS, "n_files AS files_before"),
        counts_after.selectExpr(*PARTITION_KEYS, "n_files AS files_after"),
        aggregate_by_partition(
            scan_whole_table(table), n_rows=N_ROWS, n_distinct_rows=N_DISTINCT_ROWS
        ),
    )


def compact_named_partition(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Request compaction of each of `NAMED_PARTITIONS` in order and return each call's result."""
    table = Sandbox(spark, snapshot_dir).restore_table(fragmented=True)
    results = (
        compaction.compact_partition(table, *partition).selectExpr(
            f"{call_no} AS call_no", "*"
        )
        for call_no, partition in enumerate(NAMED_PARTITIONS, 1)
    )
    return reduce(DataFrame.union, results)


def compact_worst_partitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run three compactions of at most one partition each and report the backlog after each run."""
    table = Sandbox(spark, snapshot_dir).restore_table(fragmented=True)
    results = []
    for run_no in (1, 2, 3):
        compacted = compaction.compact_partitions(table, max_partitions=1)
        file_counts = materialize(partitions.partition_file_counts(table))
        n_pending = compaction.find_compaction_candidates(file_counts).count()
        results.append(
            null_safe_join(compacted, file_counts, PARTITION_KEYS, "inner").selectExpr(
                f"{run_no} AS run_no",
                *PARTITION_KEYS,
                "files_before",
                "n_files AS files_after",
                "n_rows",
                f"{n_pending}L AS n_waiting",
            )
        )
    return reduce(DataFrame.union, results)


def maintain_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run periodic maintenance: compact the table, then save and read back column statistics."""
    table = Sandbox(spark, snapshot_dir).restore_table(fragmented=True)
    stats = lake.maintain_table(table)
    file_counts = partitions.partition_file_counts(table)
    n_files = file_counts.selectExpr("coalesce(sum(n_files), 0)").scalar()
    return stats.select("column_name", n_files.alias("n_files"), *stats.columns[1:])


def partition_statistics(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Save zero counts, non-finite counts and min/max values per partition and numeric column."""
    sandbox = Sandbox(spark, snapshot_dir)
    df = sandbox.snapshot.table_rows()
    return sandbox.save("statistics", statistics.partition_statistics(df))


def refresh_stored_statistics(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Save statistics, append the latest batches, then detect the changes from a new session.

    Return the updated statistics and refresh status for each partition and data column.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.empty_table()
    df = sandbox.snapshot.table_rows()
    batch = F.col(BATCH_COLUMN)
    new_batches = (
        df.select(batch).distinct().orderBy(batch.desc()).take(BATCHES_BETWEEN_ANALYSES)
    )
    is_new_batch = batch.isin([row[0] for row in new_batches])
    append_rows(table, df.filter(~is_new_batch))
    statistics.refresh_statistics(table)
    append_rows(table, df.filter(is_new_batch))

    refresh_status = statistics.refresh_statistics(open_in_new_session(table))
    stats = statistics.stored_partition_statistics(table)
    return (
        null_safe_join(stats, refresh_status, PARTITION_KEYS, "inner")
        .filter(~F.col("column_name").isin(*PARTITION_KEYS))
        .select(
            *PARTITION_KEYS,
            "column_name",
            "status",
            "n_rows_before",
            *stats.columns[4:-2],
        )
    )


def cluster_table_by_station(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write a table copy clustered by station and date, and summarize each station's files."""
    sandbox = Sandbox(spark, snapshot_dir)
    df = sandbox.snapshot.table_rows().drop(BATCH_COLUMN)
    return clustering.summarize_station_files(
        clustering.cluster_by_station(df, sandbox.database, "copy")
    )


def deduplicate_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rewrite the table, keeping only the latest row for each station-day."""
    table = Sandbox(spark, snapshot_dir).restore_table(TRACKED_SCHEMA)
    repairs.deduplicate_table(table)
    return scan_whole_table(table).drop(BATCH_COLUMN)


def purge_unusable_rows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Archive and delete rows missing a station or date; report archived and remaining counts."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table()
    repairs.purge_unusable_rows(table, sandbox.path("archive"))
    registered = partitions.partitions_to_df(
        table, partitions.get_registered_partitions(table)
    )
    return (
        full_outer_join(
            PARTITION_KEYS,
            aggregate_by_partition(
                sandbox.read("archive", TABLE_SCHEMA), n_archived=N_ROWS
            ),
            aggregate_by_partition(scan_whole_table(table), n_left=N_ROWS),
            registered.withColumn("is_registered", F.lit(True)),
        )
        .fillna(0, ["n_archived", "n_left"])
        .fillna(False, "is_registered")
    )


def repair_unknown_country(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Backfill unknown countries with the station's most common one; report partition counts."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table()
    moved_counts = repairs.repair_unknown_country(table)
    return full_outer_join(
        PARTITION_KEYS,
        aggregate_by_partition(sandbox.snapshot.table_rows(), n_before=N_ROWS),
        moved_counts,
        aggregate_by_partition(scan_whole_table(table), n_after=N_ROWS),
    ).fillna(0, ["n_before", "n_in", "n_out", "n_after"])


def refresh_monthly_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Save a summary, append the topic's messages, and refresh only the affected partitions."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table()
    refresh_summary(table, sandbox.database, "summary")
    new_rows = materialize(
        normalize_observations(decode_messages(sandbox.snapshot.messages()))
    )
    append_rows(table, new_rows)
    affected_partitions = partitions.rows_per_partition(new_rows, PARTITION_KEYS)
    summary, revision = refresh_summary(
        table, sandbox.database, "summary", affected_partitions
    )
    return catalog.scan_table(summary).selectExpr(
        *PARTITION_KEYS,
        "* EXCEPT (country_code, year, month, revision)",
        f"revision = {revision} AS refreshed",
    )


def _partly_registered_table(spark: SparkSession, snapshot_dir: str) -> catalog.Table:
    sandbox = Sandbox(spark, snapshot_dir)
    return sandbox.restore_table(registered=sandbox.snapshot.catalog_partitions())
