"""Streams that watch the raw zone and process each new file once, even across restarts.

Progress is tracked per file. Files are never split across batches, so each is validated as a whole.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlake.operators.normalize import normalize_observations
from stationlake.operators.parsing import parse_observations
from stationlake.operators.validation import validate_for_load
from stationlake.plans.publish import resume_publishing
from stationlake.sources.files import FILES_PER_GROUP, scan_delimited, watch_files
from stationlake.sources.storage import Folder
from stationlake.sources.topic import Topic
from stationlake.streaming.runner import Run, start
from stationlake.streaming.sinks import FolderSink, TableSink
from stationlake.table.catalog import Table


def resume_ingest(
    spark: SparkSession,
    raw_zone: str,
    topic: Topic,
    progress_path: str,
    run: Run,
    reports_path: str | None = None,
    max_files: int = FILES_PER_GROUP,
) -> StreamingQuery:
    """Publish records from new files and append each file's outcome to `reports_path`.

    The log at `progress_path` is shared with batch loads, so anything they published is skipped.
    """

    def publish_files(file_names: set[str], token: str) -> None:
        resume_publishing(
            spark, raw_zone, topic, progress_path, file_names, reports_path
        )

    return _start_file_stream(spark, raw_zone, publish_files, run, max_files)


def stream_files_to_table(
    raw_zone: str,
    table: Table,
    run: Run,
    reports_path: str | None = None,
    max_files: int = FILES_PER_GROUP,
) -> StreamingQuery:
    """Append records from new files directly to the table, bypassing the topic."""
    # Input files can be arbitrarily large, so don't cap the number of output files.
    sink = TableSink(table, max_files=math.inf)
    report_sink = FolderSink(table.spark, reports_path) if reports_path else None

    def load_files(file_names: set[str], token: str) -> None:
        files = validate_for_load(scan_delimited(table.spark, raw_zone, file_names))
        sink.write_batch(
            normalize_observations(parse_observations(files.records())), token
        )
        if report_sink:
            report_sink.write_batch(files.report(), token)

    return _start_file_stream(table.spark, raw_zone, load_files, run, max_files)


def _start_file_stream(
    spark: SparkSession,
    raw_zone: str,
    handle_files: Callable[[set[str], str], None],
    run: Run,
    max_files: int,
) -> StreamingQuery:
    def handle_batch(batch: DataFrame, token: str) -> None:
        handle_files({row.file_name for row in batch.distinct().collect()}, token)

    Folder(spark, raw_zone).create()
    return start(watch_files(spark, raw_zone, max_files), handle_batch, run)
