"""Batch jobs that publish observations to the topic."""

import hashlib
import json
import logging
from collections import Counter
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.frames import create_local_dataframe
from stationlake.operators.messages import encode_json, to_fields
from stationlake.operators.parsing import parse_observations
from stationlake.operators.validation import ValidatedFiles, validate_for_load
from stationlake.schema import NO_MEASURES
from stationlake.sources.files import (
    BYTES_PER_GROUP,
    FILES_PER_GROUP,
    DeliveredFiles,
    file_groups,
    has_multiline_cells,
    list_files,
    scan_delimited,
)
from stationlake.sources.ledger import Ledger
from stationlake.sources.scratch import materialize, scratch_folder, scratch_scope
from stationlake.sources.senders import Sender, Split, send_records
from stationlake.sources.storage import Folder, append_options, escape_glob
from stationlake.sources.topic import Topic, publish_messages
from stationlake.streaming.sinks import FolderSink

log = logging.getLogger(__name__)

MAX_UNSAVED = 5_000

_REPORT_SCHEMA = (
    "file_name string, status string, n_lines bigint, n_valid bigint, n_invalid bigint,"
    " n_header bigint, n_unread bigint"
)
_SPLIT_KEY = ["file_name", "split"]


class PublishingStopped(OSError):
    """Raised when the topic or ledger fails. Progress is saved, so a restart sends the rest."""


def publish_files(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Validate the files in `input_dir`, or only `file_names`, and publish one message per record.

    Returns the ingest report of rejected files, aborted files and skipped lines.
    """
    validated = validate_for_load(scan_delimited(spark, input_dir, file_names))
    publish_messages(encode_json(parse_observations(validated.records())), topic)
    return validated.report()


def resume_publishing(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    ledger_dir: str,
    file_names: Collection[str] | DataFrame | None = None,
    reports: str | None = None,
    group_files: int = FILES_PER_GROUP,
    group_bytes: int = BYTES_PER_GROUP,
    max_unsaved: int = MAX_UNSAVED,
) -> DataFrame:
    """Publish like `publish_files`, skipping records that the ledger marks as sent.

    `file_names` may also be a DataFrame with a `file_name` column. Files are validated in groups
    bounded by count and size. Each group is published by one job, whose tasks checkpoint their
    progress. After an interruption, Kafka receives at most `max_unsaved` duplicates per file,
    regardless of how many tasks were reading it; a folder topic receives none. Finished files are
    not read again.

    Returns the ingest report for the files finished in this run, and appends it to `reports` if set.
    """
    if max_unsaved < 1:
        raise ValueError("max_unsaved must be at least 1")
    ledger = Ledger(spark, ledger_dir)
    sender = topic.sender(spark)
    files_df = list_files(spark, input_dir)
    if file_names is not None:
        names_df = (
            file_names
            if isinstance(file_names, DataFrame)
            else _to_file_names_df(spark, file_names)
        )
        files_df = files_df.join(names_df, "file_name", "left_semi")
    states_df = files_df.join(ledger.file_states(), "file_name", "left")
    pending_df = materialize(states_df.filter("is_finished IS NOT TRUE"))

    run_report_dir = scratch_folder(spark, "report")
    run_report_dir.create()
    reader = spark.read.schema(_REPORT_SCHEMA).option("recursiveFileLookup", "true")
    delivered_files = DeliveredFiles(spark, input_dir)
    for group_index, group in enumerate(
        file_groups(pending_df, group_files, group_bytes)
    ):
        journal_dir = ledger.new_journals()
        with scratch_scope():
            validated = validate_for_load(
                delivered_files.lines(group, with_splits=True)
            )
            if sender:
                _send_with_checkpoints(
                    validated, group, sender, journal_dir, max_unsaved
                )
            else:
                _send_in_single_job(validated, topic, ledger)
            validated.report().write.parquet(run_report_dir / str(group_index))
        report_df = reader.parquet(escape_glob(run_report_dir / str(group_index)))
        if reports:
            FolderSink(spark, reports).write_batch(report_df, _idempotency_token(group))
        ledger.save_progress(
            report_df.selectExpr("file_name", "n_valid AS record_count"), True
        )
        journal_dir.remove()
    return reader.parquet(escape_glob(run_report_dir.path))


def quarantine_rejects(validated: ValidatedFiles, quarantine_dir: str) -> None:
    """Append each rejected line and its rejection reason to a Parquet directory."""
    validated.rejects().write.options(**append_options()).mode("append").parquet(
        quarantine_dir
    )


def republish_table(
    observations_df: DataFrame, topic: Topic, measures: Mapping[str, str] = NO_MEASURES
) -> None:
    """Republish every stored row as a message, to backfill a new consumer or rebuild the table.

    The table's additional `measures` are encoded under their message keys.
    """
    fields_df = to_fields(observations_df, list(measures))
    publish_messages(encode_json(fields_df, measures=measures), topic)


def _send_with_checkpoints(
    validated: ValidatedFiles,
    file_states: Mapping[str, Row],
    sender: Sender,
    journal_dir: Folder,
    max_unsaved: int,
) -> None:
    """Send the records not marked as sent in `file_states`, numbering them without a shuffle."""
    spark = validated.lines.sparkSession
    splits = _find_pending_splits(validated, file_states)
    if not splits:
        return
    splits_per_file = Counter(file_name for file_name, _ in splits)
    for key, split in splits.items():
        quota = (
            sender.chunk_messages
            if sender.is_exact
            else max(1, max_unsaved // splits_per_file[key[0]])
        )
        splits[key] = split._replace(share=quota)

    pending_splits_df = F.broadcast(
        create_local_dataframe(spark, splits, "file_name string, split bigint")
    )
    records_df = validated.records().join(pending_splits_df, _SPLIT_KEY, "left_semi")
    if has_multiline_cells(spark):
        # Multiline records come out of a shuffle, so they must be repartitioned by split.
        records_df = records_df.repartition(*_SPLIT_KEY)
    if not sender.is_exact and max(splits_per_file.values()) > max_unsaved:
        records_df = records_df.coalesce(max_unsaved)
    fields_df = parse_observations(
        records_df.sortWithinPartitions("line_no"), _SPLIT_KEY
    )
    send_partition = partial(send_records, sender, journal_dir.for_tasks(), splits)
    errors = (
        encode_json(fields_df, _SPLIT_KEY)
        .mapInArrow(send_partition, "error string")
        .collect()
    )
    if errors:
        raise PublishingStopped(
            f"{len(errors)} tasks stopped sending: {errors[0].error}"
        )


def _find_pending_splits(
    validated: ValidatedFiles, file_states: Mapping[str, Row]
) -> dict[tuple[str, int], Split]:
    """Collect the splits with unsent records. The driver already tracks each split to plan the scan."""
    splits, running_counts = {}, Counter()
    for file_name, offset, n_records in sorted(validated.records_per_split().collect()):
        state, start = file_states[file_name], running_counts[file_name]
        end = running_counts[file_name] = start + n_records
        sent_ranges = sorted(
            (lo, hi) for lo, hi in state.sent or () if lo < end and hi > start
        )
        first_unsent = start
        for lo, hi in sent_ranges:
            first_unsent = max(first_unsent, hi) if lo <= first_unsent else first_unsent
        if first_unsent < end:
            splits[file_name, offset] = Split(
                start, state.attempt or 0, n_records, sent_ranges
            )
    return splits


def _send_in_single_job(
    validated: ValidatedFiles, topic: Topic, ledger: Ledger
) -> None:
    """Publish with Spark's Kafka writer, which reports success only once the whole job finishes."""
    log.warning(
        "Without kafka-python, progress is saved only after each group of files"
    )
    prefix_ranges_df = ledger.sent_ranges().filter("first_record = 0")
    sent_counts_df = materialize(
        prefix_ranges_df.selectExpr("file_name", "end_record AS record_count")
    )
    publish_messages(
        encode_json(parse_observations(validated.records_after(sent_counts_df))), topic
    )


def _idempotency_token(file_states: Mapping[str, Row]) -> str:
    """Return a token that is stable across retries, so that a file group is reported only once."""
    attempts = sorted((name, state.attempt or 0) for name, state in file_states.items())
    return hashlib.sha256(json.dumps(attempts).encode()).hexdigest()


def _to_file_names_df(spark: SparkSession, file_names: Collection[str]) -> DataFrame:
    return create_local_dataframe(
        spark, ((name,) for name in file_names), "file_name string"
    )
