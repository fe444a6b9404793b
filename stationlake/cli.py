"""Command-line interface with one subcommand per job, run against the lake given by `--lake`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlake.analytics import models
from stationlake.analytics.backlog import audit_raw_zone
from stationlake.analytics.registry import TABLE_REPORTS, TOPIC_REPORTS
from stationlake.operators.validation import validate_files
from stationlake.plans import batch_loads, curated, publish
from stationlake.plans.lake import LakeLayout, load_lake, maintain_table
from stationlake.plans.rollback import roll_back_loads
from stationlake.queries import ingest, recovery, reports, science, topic, upkeep
from stationlake.schema import (
    STORED_DEFAULTS,
    TABLE_SCHEMA,
    TRACKED_SCHEMA,
    UNKNOWN_COUNTRY,
)
from stationlake.session import get_spark_session, session_options
from stationlake.sources.files import (
    MULTILINE_CELLS_CONF,
    renumber_lines,
    scan_delimited,
)
from stationlake.sources.landing import (
    RANGE_BYTES,
    checksum_landed_files,
    land_new_files,
    list_delivered_files,
    list_landed,
)
from stationlake.sources.ledger import Ledger
from stationlake.sources.scratch import scratch_scope
from stationlake.sources.topic import (
    MESSAGES_PER_BATCH,
    Topic,
    open_topic,
    read_messages,
)
from stationlake.streaming import (
    consumers,
    from_files,
    live_tables,
    revisions,
    sessions,
    to_table,
)
from stationlake.streaming.runner import TRIGGER_SECONDS, Run
from stationlake.table import (
    catalog,
    clustering,
    compaction,
    lease,
    partitions,
    repairs,
    snapshots,
)
from stationlake.table.added_measures import add_measure
from stationlake.table.sql import query_table
from stationlake.table.statistics import stored_partition_statistics

_MANIFEST_SCHEMA = "file_name string, data_year int"
_MAX_DISPLAY_ROWS = 50
_CLUSTERED_TABLE_NAME = "observations_by_station"

_LIVE_TABLES = {
    "monthly_summary": live_tables.stream_monthly_summary,
    "intake_windows": live_tables.stream_intake_windows,
    "latest_per_station": live_tables.stream_latest_per_station,
    "station_sessions": sessions.stream_station_sessions,
    "revision_history": revisions.stream_revision_history,
}

_FORECASTS = {
    "high": models.forecast_next_day_high,
    "rain": models.predict_rain_tomorrow,
}

# Shared argument definitions: flag or positional name -> `add_argument` keyword arguments.
_OPTIONS = {
    "manifest": {"help": "CSV file with a header and the columns file_name, data_year"},
    "drop_folder": {"help": "where files are delivered"},
    "first_year": {"type": int},
    "last_year": {"type": int},
    "year": {"type": int},
    "folder": {"help": "folder to add the rows to"},
    "name": {"choices": list(_LIVE_TABLES)},
    "report": {
        "choices": [*TABLE_REPORTS, *TOPIC_REPORTS],
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "target": {"choices": list(_FORECASTS)},
    "model_folder": {"help": "new folder to save the trained model in"},
    "statement": {"help": "SQL, with :name for each parameter"},
    "query": {"help": "name of a function in stationlake.queries"},
    "snapshot": {"help": "folder of Parquet exports"},
    "snapshot_name": {"help": "letters, digits, '_', '.' and '-'"},
    "snapshot_names": {"nargs": "*"},
    "station_id": {},
    "column": {"help": "name of the new column"},
    "message_key": {"help": "the key under which messages carry it"},
    "--part-bytes": {
        "type": int,
        "default": RANGE_BYTES,
        "help": "what one task copies",
    },
    "--in-parts": {
        "action": "store_true",
        "help": "keep resumable parts on mounted storage too",
    },
    "--max-unsaved": {
        "type": int,
        "default": publish.MAX_UNSAVED,
        "metavar": "RECORDS",
    },
    "--rows-per-file": {"type": int, "default": clustering.ROWS_PER_FILE},
    "--as-of": {
        "metavar": "SNAPSHOT",
        "help": "read the table as it was at this snapshot",
    },
    "--until": {
        "metavar": "SNAPSHOT",
        "help": "compare with this snapshot, not with the table",
    },
    "--files": {"nargs": "+", "help": "only these files of the raw zone"},
    "--topic": {
        "help": "kafka://servers/name or a folder (default: the lake's topic folder)"
    },
    "--start": {"choices": ["earliest", "latest"], "default": "earliest"},
    "--intake": {
        "type": int,
        "default": MESSAGES_PER_BATCH,
        "help": "messages per batch; 0: all",
    },
    "--trigger": {
        "type": float,
        "default": TRIGGER_SECONDS,
        "help": "seconds between batches",
    },
    "--drain": {
        "action": "store_true",
        "help": "stop once everything there is has been taken",
    },
    "--keep-nulls": {
        "action": "store_true",
        "help": "store missing numbers and names as null",
    },
    "--against-table": {
        "action": "store_true",
        "help": "drop what other jobs stored, too",
    },
    "--busy": {
        "nargs": "+",
        "default": (),
        "help": "stations that flood revision_history",
    },
    "--compact-every": {"type": int, "metavar": "BATCHES"},
    "--merge-every": {"type": int, "default": 1, "metavar": "BATCHES"},
    "--track-batches": {
        "action": "store_true",
        "help": "add a batch_id column to a new table",
    },
    "--threshold": {"type": int, "default": compaction.FILE_THRESHOLD},
    "--budget": {"type": int, "help": "most partitions to compact in this run"},
    "--max-file-bytes": {
        "type": int,
        "help": "write a larger partition as several files",
    },
    "--country": {"help": "the partition's country code; null if left out"},
    "--year": {"type": int, "help": "the partition's year; null if left out"},
    "--month": {"type": int, "help": "the partition's month; null if left out"},
    "--save-as": {
        "metavar": "TABLE",
        "help": "keep the result as this table of the database",
    },
    "--args": {
        "type": json.loads,
        "default": {},
        "help": "parameters as a JSON object",
    },
}
_STREAM_OPTIONS = ("--topic", "--start", "--intake", "--trigger", "--drain")

CommandResult = DataFrame | StreamingQuery | None
_COMMANDS: dict[str, tuple[Callable[["Job"], CommandResult], Sequence[str]]] = {}


@dataclass
class Job:
    """Parsed command-line arguments and the lake resources they refer to."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def lake(self) -> LakeLayout:
        if not self.args.lake:
            raise SystemExit(f"{self.args.command} needs --lake")
        return LakeLayout(self.args.lake, self.args.database)

    @cached_property
    def database(self) -> catalog.Database:
        return catalog.create_database(
            self.spark, self.lake.warehouse, self.lake.database
        )

    @cached_property
    def table(self) -> catalog.Table:
        return catalog.create_table(self.database)

    @property
    def topic(self) -> Topic:
        return open_topic(self.args.topic or self.lake.topic_folder)

    @property
    def manifest(self) -> DataFrame:
        return self.spark.read.csv(self.args.manifest, _MANIFEST_SCHEMA, header=True)

    def stream(self, checkpoint: str) -> tuple[DataFrame, Run]:
        """Return the topic's streaming DataFrame and the run configuration for a checkpoint."""
        run = self.run(checkpoint)
        start = self.args.start
        batch_size = self.args.intake
        return (
            read_messages(self.spark, self.topic, start, batch_size, run.checkpoint),
            run,
        )

    def run(self, checkpoint: str) -> Run:
        return Run(
            self.lake.checkpoint(checkpoint),
            None if self.args.drain else self.args.trigger,
        )


def command(name: str, *options: str) -> Callable:
    """Register the decorated function as a subcommand, using its docstring as the help text."""

    def register(
        handler: Callable[[Job], CommandResult],
    ) -> Callable[[Job], CommandResult]:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@command("create", "--track-batches")
def _create(job: Job) -> CommandResult:
    """Create the database and table if they do not exist, and show the table schema."""
    schema = TRACKED_SCHEMA if job.args.track_batches else TABLE_SCHEMA
    table = catalog.create_table(job.database, schema=schema)
    return catalog.verify_table(job.spark, table.database, table.short_name)


@command("load", "manifest", "drop_folder", "first_year", "last_year", "--topic")
def _load(job: Job) -> CommandResult:
    """Land, publish and load the manifest's files for a year range, then run table maintenance."""
    years = job.args.first_year, job.args.last_year
    topic = job.topic if job.args.topic else None
    table = load_lake(job.manifest, job.args.drop_folder, job.lake, *years, topic)
    return partitions.partition_file_counts(table)


@command("land", "manifest", "drop_folder", "--part-bytes", "--in-parts")
def _land(job: Job) -> CommandResult:
    """Copy new files listed in the manifest to the raw zone."""
    multipart_args = job.args.part_bytes, job.args.in_parts
    return land_new_files(
        job.manifest, job.args.drop_folder, job.lake.raw_zone, *multipart_args
    )


@command("checksums")
def _crc(job: Job) -> CommandResult:
    """Show the size and CRC-32 checksum of each landed file."""
    return checksum_landed_files(job.spark, job.lake.raw_zone)


@command("audit", "manifest", "drop_folder")
def _audit(job: Job) -> CommandResult:
    """Compare the raw zone with the drop folder and the manifest."""
    delivered_df = list_delivered_files(job.spark, job.args.drop_folder)
    return audit_raw_zone(
        job.manifest, delivered_df, list_landed(job.spark, job.lake.raw_zone)
    )


@command("publish", "--files", "--topic", "--max-unsaved")
def _publish(job: Job) -> CommandResult:
    """Publish raw zone records that have not been sent yet."""
    lake, file_names = job.lake, job.args.files
    publish_args = (
        lake.raw_zone,
        job.topic,
        lake.sent_records,
        file_names,
        lake.ingest_reports,
    )
    return publish.resume_publishing(
        job.spark, *publish_args, max_unsaved=job.args.max_unsaved
    )


@command("progress")
def _progress(job: Job) -> CommandResult:
    """Show the published record ranges for each file."""
    return Ledger(job.spark, job.lake.sent_records).sent_ranges()


@command("roll-back", "--files")
def _roll_back(job: Job) -> CommandResult:
    """Delete table rows that came from incomplete loads or from the specified files."""
    return roll_back_loads(
        job.table, job.lake.raw_zone, job.lake.sent_records, job.args.files
    )


@command("stream-publish", "--topic", "--trigger", "--drain")
def _stream_publish(job: Job) -> CommandResult:
    """Publish new files as they land in the raw zone."""
    lake, run = job.lake, job.run("landed")
    return from_files.resume_ingest(
        job.spark, lake.raw_zone, job.topic, lake.sent_records, run, lake.ingest_reports
    )


@command("quarantine", "folder", "--files")
def _quarantine(job: Job) -> CommandResult:
    """Quarantine the lines a load would reject, and show a validation report for each file."""
    lines = scan_delimited(job.spark, job.lake.raw_zone, job.args.files)
    validated_files = validate_files(renumber_lines(lines))
    publish.quarantine_rejects(validated_files, job.args.folder)
    return validated_files.report()


@command("republish", "--topic")
def _republish(job: Job) -> CommandResult:
    """Republish all table rows to a topic."""
    return publish.republish_table(
        catalog.scan_table(job.table), job.topic, job.table.measures
    )


@command("backfill", "manifest", "first_year", "last_year")
def _backfill(job: Job) -> CommandResult:
    """Append the manifest's files for a year range directly to the table."""
    years = job.args.first_year, job.args.last_year
    return batch_loads.backfill_years(
        job.table, job.lake.raw_zone, job.manifest, *years
    )


@command("reload", "year")
def _reload(job: Job) -> CommandResult:
    """Overwrite a year's partitions with records from the raw zone."""
    replaced_partitions = batch_loads.reload_year(
        job.table, job.lake.raw_zone, job.args.year
    )
    return partitions.partitions_to_df(job.table, replaced_partitions)


@command("load-missing")
def _load_missing(job: Job) -> CommandResult:
    """Insert station-days from the raw zone that are missing from the table."""
    inserted_df = batch_loads.load_missing_observations(job.table, job.lake.raw_zone)
    return partitions.get_affected_partitions(inserted_df)


@command("stream", *_STREAM_OPTIONS, "--keep-nulls", "--compact-every")
def _stream(job: Job) -> CommandResult:
    """Append every message to the table."""
    defaults = (
        {"country_code": UNKNOWN_COUNTRY} if job.args.keep_nulls else STORED_DEFAULTS
    )
    messages, run = job.stream("store")
    return to_table.stream_to_table(
        messages, job.table, run, defaults, job.args.compact_every
    )


@command("stream-usable", "folder", *_STREAM_OPTIONS)
def _stream_usable(job: Job) -> CommandResult:
    """Append valid messages to the table and route invalid ones to a dead-letter folder."""
    messages, run = job.stream("usable")
    return to_table.stream_with_dead_letters(messages, job.table, job.args.folder, run)


@command("stream-distinct", *_STREAM_OPTIONS, "--against-table")
def _stream_distinct(job: Job) -> CommandResult:
    """Append deduplicated messages to the table, keeping the first occurrence of each."""
    if job.args.against_table:
        messages, run = job.stream("unstored")
        return to_table.stream_unstored(messages, job.table, run)
    messages, run = job.stream("first_copies")
    return to_table.stream_distinct(messages, job.table, run)


@command("stream-upserts", "--merge-every", *_STREAM_OPTIONS)
def _stream_upserts(job: Job) -> CommandResult:
    """Upsert messages into the table, keyed by station and date."""
    messages, run = job.stream("upserts")
    return to_table.stream_upserts(messages, job.table, run, job.args.merge_every)


@command("stream-files", "--trigger", "--drain")
def _stream_files(job: Job) -> CommandResult:
    """Append each new raw zone file to the table."""
    lake, run = job.lake, job.run("files")
    return from_files.stream_files_to_table(
        lake.raw_zone, job.table, run, lake.ingest_reports
    )


@command("live", "name", "--busy", *_STREAM_OPTIONS)
def _live(job: Job) -> CommandResult:
    """Continuously update a live table from the topic."""
    name = job.args.name
    options = {"busy_stations": job.args.busy} if name == "revision_history" else {}
    messages, run = job.stream(name)
    return _LIVE_TABLES[name](messages, job.database, name, run, **options)


@command("alerts", "folder", *_STREAM_OPTIONS)
def _alerts(job: Job) -> CommandResult:
    """Write an alert to a folder whenever a message exceeds its station's historical extreme."""
    history_df = catalog.scan_table(job.table)
    messages, run = job.stream("alerts")
    return consumers.stream_record_alerts(messages, history_df, job.args.folder, run)


@command("compact", "--threshold", "--budget", "--max-file-bytes")
def _compact(job: Job) -> CommandResult:
    """Compact partitions that have too many files."""
    limits = job.args.threshold, job.args.budget, job.args.max_file_bytes
    return compaction.compact_partitions(job.table, *limits)


@command("compact-one", "--country", "--year", "--month", "--threshold")
def _compact_one(job: Job) -> CommandResult:
    """Compact a single partition if it has too many files."""
    partition = job.args.country, job.args.year, job.args.month
    return compaction.compact_partition(job.table, *partition, job.args.threshold)


@command("maintain", "--threshold")
def _maintain(job: Job) -> CommandResult:
    """Compact the table, then collect statistics. Intended to run every few hours."""
    return maintain_table(job.table, job.args.threshold)


@command("statistics")
def _statistics(job: Job) -> CommandResult:
    """Show per-partition column statistics from the last maintenance run."""
    return stored_partition_statistics(job.table)


@command("snapshot", "snapshot_name")
def _snapshot(job: Job) -> CommandResult:
    """Create a named snapshot of the table, then list the snapshots."""
    snapshots.take_snapshot(job.table, job.args.snapshot_name)
    return snapshots.list_snapshots(job.table)


@command("snapshots")
def _snapshots(job: Job) -> CommandResult:
    """List the snapshots that have not expired."""
    return snapshots.list_snapshots(job.table)


@command("changes", "snapshot_name", "--until")
def _changes(job: Job) -> CommandResult:
    """List the rows that were added or removed since a snapshot."""
    return snapshots.diff_snapshot(job.table, job.args.snapshot_name, job.args.until)


@command("restore", "snapshot_name")
def _restore(job: Job) -> CommandResult:
    """Restore the table to a snapshot."""
    return snapshots.restore_snapshot(job.table, job.args.snapshot_name)


@command("expire", "snapshot_names")
def _expire(job: Job) -> CommandResult:
    """Expire the given snapshots, if any, and list the obsolete files that can now be deleted."""
    return snapshots.expire_snapshots(job.table, job.args.snapshot_names)


@command("add-measure", "column", "message_key")
def _add_measure(job: Job) -> CommandResult:
    """Add a table column for a numeric message field, and show the updated schema."""
    table = add_measure(job.table, job.args.column, job.args.message_key)
    return catalog.verify_table(job.spark, table.database, table.short_name)


@command("cluster", "--rows-per-file")
def _cluster(job: Job) -> CommandResult:
    """Write a copy of the table clustered by station and date, and list its files."""
    df = catalog.scan_whole_table(job.table)
    rows_per_file = job.args.rows_per_file
    return clustering.cluster_by_station(
        df, job.database, _CLUSTERED_TABLE_NAME, rows_per_file
    ).ranges()


@command("station", "station_id")
def _station(job: Job) -> CommandResult:
    """Read a station's full history from the clustered copy of the table."""
    return clustering.ClusteredCopy(job.database, _CLUSTERED_TABLE_NAME).station_rows(
        job.args.station_id
    )


@command("curate", "--topic")
def _curate(job: Job) -> CommandResult:
    """Write one curated row per station-day from the table, the raw zone and the topic."""
    table_df = catalog.scan_whole_table(job.table)
    messages = job.topic.read(job.spark)
    return curated.build_curated(job.database, table_df, job.lake.raw_zone, messages)


@command("register")
def _register(job: Job) -> CommandResult:
    """Register partitions that exist in storage but are missing from the catalog."""
    return partitions.partitions_to_df(
        job.table, partitions.register_missing_partitions(job.table)
    )


@command("deduplicate")
def _deduplicate(job: Job) -> CommandResult:
    """Deduplicate the table by station and date."""
    return repairs.deduplicate_table(job.table)


@command("purge", "folder")
def _purge(job: Job) -> CommandResult:
    """Move rows with a missing station or date to an archive folder."""
    return repairs.purge_unusable_rows(job.table, job.args.folder)


@command("repair-countries")
def _repair_countries(job: Job) -> CommandResult:
    """Reassign rows with an unknown country to their station's most frequent country."""
    return repairs.repair_unknown_country(job.table)


@command("report", "report", "--topic", "--as-of", "--save-as")
def _report(job: Job) -> CommandResult:
    """Run a report on the table or the topic."""
    name = job.args.report
    if name in TABLE_REPORTS and job.args.as_of:
        df = TABLE_REPORTS[name](snapshots.read_snapshot(job.table, job.args.as_of))
    elif name in TABLE_REPORTS:
        df = TABLE_REPORTS[name](catalog.scan_whole_table(job.table))
    else:
        df = TOPIC_REPORTS[name](job.topic.read(job.spark))
    return (
        catalog.save_table(job.database, job.args.save_as, df)
        if job.args.save_as
        else df
    )


@command("forecast", "target", "year", "model_folder")
def _forecast(job: Job) -> CommandResult:
    """Train on earlier years, save the model and make day-ahead predictions for the given year."""
    forecast = _FORECASTS[job.args.target]
    return forecast(
        catalog.scan_whole_table(job.table), job.args.year, job.args.model_folder
    )


@command("sql", "statement", "--args")
def _sql(job: Job) -> CommandResult:
    """Run a SQL statement against the table."""
    return query_table(job.spark, job.args.statement, job.args.args, [job.table.name])


@command("query", "query", "snapshot")
def _query(job: Job) -> CommandResult:
    """Run a report or simulate a job on a snapshot of Parquet exports."""
    queries = {
        name: function
        for module in (ingest, topic, upkeep, recovery, reports, science)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    if job.args.query not in queries:
        raise SystemExit(f"No such query. Choose from: {', '.join(sorted(queries))}")
    return queries[job.args.query](job.spark, job.args.snapshot)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stationlake", description=__doc__)
    parser.add_argument(
        "--lake", help="root folder of the lake: a path or a storage URI"
    )
    parser.add_argument("--database", default=catalog.DEFAULT_DATABASE)
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--multiline", action="store_true", default=None, help="cells span lines"
    )
    parser.add_argument(
        "--wait", type=float, help="seconds to wait for the table's other writers"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or get_spark_session()
    settings = {
        MULTILINE_CELLS_CONF: args.multiline,
        lease.WAIT_SECONDS_CONF: args.wait,
    }
    conf_overrides = {
        key: value for key, value in settings.items() if value is not None
    }
    with session_options(spark, conf_overrides), scratch_scope():
        result = _COMMANDS[args.command][0](Job(spark, args))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
