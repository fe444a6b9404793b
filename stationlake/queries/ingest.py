"""Queries that validate, publish and load delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.analytics import backlog
from stationlake.functions.delimited import count_cells, split_cells
from stationlake.functions.text import strip
from stationlake.operators import parsing, validation
from stationlake.operators.frames import create_local_dataframe, full_outer_join
from stationlake.plans import batch_loads, curated, lake, publish
from stationlake.queries.readback import (
    N_DISTINCT_ROWS,
    N_ROWS,
    N_STATIONS,
    aggregate_by_partition,
    published,
)
from stationlake.queries.sandbox import Sandbox
from stationlake.schema import FIELDS, PARTITION_KEYS, STATION_DAY_KEY
from stationlake.sources import files
from stationlake.sources.ledger import Ledger
from stationlake.sources.scratch import materialize
from stationlake.sources.snapshot import Snapshot
from stationlake.streaming.from_files import stream_files_to_table
from stationlake.table.catalog import scan_whole_table

FIRST_YEAR, LAST_YEAR = 2015, 2020


def audit_raw_zone(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which files have yet to land and which landed files no longer match their source."""
    snapshot = Snapshot(spark, snapshot_dir)
    return backlog.audit_raw_zone(
        snapshot.manifest(), snapshot.delivered_files(), snapshot.landed_files()
    )


def publishing_backlog(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count each file's unpublished records and flag inconsistent saved progress."""
    snapshot = Snapshot(spark, snapshot_dir)
    report_df = validation.ingest_report(snapshot.lines())
    return backlog.publishing_backlog(report_df, snapshot.ingest_progress())


def validate_file_headers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate the header of each delivered or manifest-listed file before loading."""
    snapshot = Snapshot(spark, snapshot_dir)
    return validation.validate_headers(snapshot.lines(), snapshot.manifest())


def malformed_line_runs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the runs of malformed lines in each file and flag those long enough to abort a load."""
    return validation.malformed_runs(Snapshot(spark, snapshot_dir).lines())


def file_ingest_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report each file's load status with its valid, invalid, header and unread line counts."""
    return validation.ingest_report(Snapshot(spark, snapshot_dir).lines())


def cell_parse_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count, per file and cell, the values that lenient parsing would silently convert to null."""
    records_df, _ = validation.split_malformed(Snapshot(spark, snapshot_dir).lines())
    return parsing.audit_cells(records_df)


def quarantine_rejected_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine rejected lines with their rejection reason so they can be fixed and resent."""
    sandbox = Sandbox(spark, snapshot_dir)
    validated = validation.validate_files(sandbox.snapshot.lines())
    publish.quarantine_rejects(validated, sandbox.path("quarantine"))
    return sandbox.read("quarantine", validated.rejects().schema)


def scan_delimited_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Scan the restored files in parallel splits and return each line's number, kind and cells."""
    sandbox = Sandbox(spark, snapshot_dir)
    lines_df = files.renumber_lines(
        files.scan_delimited(spark, sandbox.restore_files())
    )
    cells = F.transform(split_cells(F.col("line")), strip)
    classified_df = lines_df.select(
        "file_name",
        "line_no",
        validation.classify_line().alias("kind"),
        F.size(cells).alias("n_cells"),
        F.array_join(cells, "\n").alias("cells"),
    )
    return sandbox.save("lines", classified_df)


def parse_multiline_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse the restored files, allowing quoted cells to span multiple lines.

    Returns every entry with its first and last snapshot line numbers, plus parsed fields for records.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    entries_df = files.scan_delimited(spark, sandbox.restore_files(), multiline=True)
    classified_df = files.renumber_lines(entries_df).select(
        "file_name",
        F.col("line_no").alias("first"),
        F.expr("line_no + n_lines - 1 AS last"),
        count_cells(F.col("line")).alias("n_cells"),
        validation.classify_line().alias("kind"),
        "line",
    )
    masked_df = classified_df.withColumn(
        "line", F.expr("if(kind = 'record', line, NULL)")
    )
    parsed_df = parsing.parse_observations(masked_df, classified_df.columns[:-1])

    line_numbers_df = sandbox.snapshot.raw_lines().selectExpr(
        "file_name", "line_no", "line_no AS archived"
    )
    line_lookup_df = materialize(files.renumber_lines(line_numbers_df))
    for bound in ("first", "last"):
        parsed_df = parsed_df.join(
            line_lookup_df.toDF("file_name", bound, f"{bound}_line_no"),
            ["file_name", bound],
        )
    result_df = parsed_df.select(
        "file_name", "first_line_no", "last_line_no", "n_cells", "kind", *FIELDS
    )
    return sandbox.save("entries", result_df)


def cut_at_invalid_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each file's non-header lines, truncated at the malformed run that aborts its load."""
    truncated_df = validation.truncate_at_malformed_run(
        Snapshot(spark, snapshot_dir).lines()
    )
    kind = validation.classify_line().alias("kind")
    return validation.drop_header_rows(truncated_df).select(
        "file_name", "line_no", kind
    )


def parse_observations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse every ten-cell record into typed fields, keeping its source file and line number."""
    records_df, _ = validation.split_malformed(Snapshot(spark, snapshot_dir).lines())
    return parsing.parse_observations(records_df, keep=("file_name", "line_no"))


def publish_weather_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate and parse the files, publish one JSON message per record and read them back."""
    sandbox = Sandbox(spark, snapshot_dir)
    topic = sandbox.empty_topic()
    report_df = publish.publish_files(spark, sandbox.restore_files(), topic)
    report_df.write.parquet(sandbox.path("report"))
    return published(spark, topic)


def resume_file_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Resume interrupted loads from their saved progress and return the newly published messages."""
    sandbox = Sandbox(spark, snapshot_dir)
    topic = sandbox.empty_topic()
    ledger_dir = sandbox.path("progress")
    Ledger(spark, ledger_dir).save_progress(sandbox.snapshot.ingest_progress())
    publish.resume_publishing(spark, sandbox.restore_files(), topic, ledger_dir)
    return published(spark, topic)


def backfill_years(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append the manifest's 2015-2020 files and return partition row counts before and after."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table()
    snapshot = sandbox.snapshot
    raw_zone = sandbox.restore_files()
    batch_loads.backfill_years(
        table, raw_zone, snapshot.manifest(), FIRST_YEAR, LAST_YEAR
    )
    before_df = aggregate_by_partition(snapshot.table_rows(), n_before=N_ROWS)
    after_df = aggregate_by_partition(
        scan_whole_table(table), n_after=N_ROWS, n_distinct_rows=N_DISTINCT_ROWS
    )
    return full_outer_join(PARTITION_KEYS, before_df, after_df).fillna(0, "n_before")


def reload_year_partitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Overwrite the 2020 partitions with reloaded records, leaving other partitions unchanged."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table()
    replaced_partitions = batch_loads.reload_year(
        table, sandbox.restore_files(), LAST_YEAR
    )
    return (
        full_outer_join(
            PARTITION_KEYS,
            create_local_dataframe(
                spark, replaced_partitions, table.key_schema
            ).withColumn("replaced", F.lit(True)),
            aggregate_by_partition(sandbox.snapshot.table_rows(), n_before=N_ROWS),
            aggregate_by_partition(
                scan_whole_table(table), n_after=N_ROWS, n_stations=N_STATIONS
            ),
        )
        .fillna(False, "replaced")
        .fillna(0, "n_before")
    )


def load_missing_observations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Insert only the delivered station-days missing from the table, and read them back."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table()
    inserted_df = batch_loads.load_missing_observations(table, sandbox.restore_files())
    return scan_whole_table(table).join(inserted_df, list(STATION_DAY_KEY), "left_semi")


def reconcile_files_with_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report whether each delivered station-day exists in the table with matching measures."""
    snapshot = Snapshot(spark, snapshot_dir)
    return batch_loads.reconcile(snapshot.lines(), snapshot.observations())


def build_curated_observations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge the table, files and topic, and write one cleaned row per station-day."""
    sandbox = Sandbox(spark, snapshot_dir)
    stored_df = sandbox.snapshot.observations()
    messages_df = sandbox.snapshot.messages()
    return curated.build_curated(
        sandbox.database, stored_df, sandbox.restore_files(), messages_df
    )


def stream_new_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream two deliveries of files into the table, restarting the stream between them."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.empty_table()
    lines_df = sandbox.snapshot.raw_lines()
    is_first_delivery = F.xxhash64("file_name") < 0
    for delivery_df in (
        lines_df.filter(is_first_delivery),
        lines_df.filter(~is_first_delivery),
    ):
        raw_zone = sandbox.restore_files(delivery_df)
        stream_files_to_table(raw_zone, table, sandbox.drain())
    return aggregate_by_partition(
        scan_whole_table(table),
        n_rows=N_ROWS,
        n_stations=N_STATIONS,
        first_date="min(record_date)",
        last_date="max(record_date)",
    )


def load_lake(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the 2015-2020 load end to end, from the drop folder through table maintenance."""
    sandbox = Sandbox(spark, snapshot_dir)
    layout = lake.LakeLayout(sandbox.root, sandbox.database.name)
    manifest_df = sandbox.snapshot.manifest()
    drop_folder = sandbox.restore_drop_folder()
    return scan_whole_table(
        lake.load_lake(manifest_df, drop_folder, layout, FIRST_YEAR, LAST_YEAR)
    )
