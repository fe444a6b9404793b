"""Recovery scenarios for interrupted jobs, stalled writers and bad loads."""

import math
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.frames import full_outer_join
from stationlake.operators.messages import decode_messages
from stationlake.operators.normalize import normalize_observations
from stationlake.plans.publish import PublishingStopped, resume_publishing
from stationlake.plans.rollback import roll_back_loads
from stationlake.queries.readback import (
    N_DISTINCT_ROWS,
    N_ROWS,
    N_STATIONS,
    aggregate_by_partition,
)
from stationlake.queries.sandbox import Sandbox, open_in_new_session
from stationlake.schema import PARTITION_KEYS, TRACKED_SCHEMA
from stationlake.sources import landing
from stationlake.sources.ledger import Ledger
from stationlake.sources.outages import TopicWithOutage
from stationlake.sources.scratch import materialize
from stationlake.table import compaction, lease, partitions, repairs, snapshots
from stationlake.table.catalog import scan_whole_table
from stationlake.table.files import list_data_files, retired_folder
from stationlake.table.rewrite import append_rows, sole_writer
from stationlake.table.sql import query_table

# Trigger the outage early enough to interrupt even the smallest delivery mid-file.
CHUNKS_BEFORE_OUTAGE, MESSAGES_PER_CHUNK = 3, 40
MIN_PARTS_OF_LARGEST_FILE = 8


def recover_interrupted_publish(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Simulate a topic outage mid-file, then resume publishing twice.

    Return each file's published message count and ledger record count, both at the interruption
    and after recovery.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    raw_zone = sandbox.restore_files()
    topic = sandbox.empty_topic()
    ledger_path = sandbox.path("sent")

    def capture_progress(sent_col: str, saved_col: str) -> DataFrame:
        topic_counts = (
            topic.origins(spark).groupBy("file_name").agg(F.count("*").alias(sent_col))
        )
        ledger_counts = (
            Ledger(spark, ledger_path)
            .progress()
            .withColumnRenamed("record_count", saved_col)
        )
        return materialize(full_outer_join(["file_name"], topic_counts, ledger_counts))

    small_segment_topic = replace(topic, segment_messages=MESSAGES_PER_CHUNK)
    with suppress(PublishingStopped):
        failing_topic = TopicWithOutage(small_segment_topic, CHUNKS_BEFORE_OUTAGE)
        resume_publishing(
            spark, raw_zone, failing_topic, ledger_path, reports=sandbox.path("reports")
        )
    interrupted_state = capture_progress("n_sent_before", "n_saved")
    for _ in range(2):
        resume_publishing(
            spark, raw_zone, topic, ledger_path, reports=sandbox.path("reports")
        )

    reports = sandbox.read("reports", "file_name string, n_valid bigint")
    file_stats = full_outer_join(
        ["file_name"],
        reports,
        interrupted_state,
        capture_progress("n_sent", "n_saved_final"),
    )
    return file_stats.fillna(0).selectExpr(
        "file_name",
        "n_valid AS n_records",
        "n_sent_before",
        "n_saved",
        "n_sent - n_sent_before AS n_sent_after",
        "n_saved_final",
    )


def recover_interrupted_landing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Interrupt landing after half of each file's parts are written, then rerun it twice.

    Return each landed file's size and checksum, and the bytes written before and after the restart.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    manifest = sandbox.snapshot.manifest()
    raw_zone = sandbox.path("raw")
    drop_folder = sandbox.restore_drop_folder()
    manifest_files = landing.list_delivered_files(spark, drop_folder).join(
        manifest, "file_name", "left_semi"
    )
    max_file_bytes = manifest_files.agg(F.max("size_bytes")).first()[0] or 1
    part_bytes = min(
        landing.RANGE_BYTES, math.ceil(max_file_bytes / MIN_PARTS_OF_LARGEST_FILE)
    )
    job_args = manifest, drop_folder, raw_zone, part_bytes

    interrupted_job = landing.LandingJob(*job_args, in_parts=True)
    interrupted_job.carry_out(interrupted_job.ranges().filter("2 * start < size"))
    interrupted_state = full_outer_join(
        ["file_name"],
        landing.get_stored_bytes(spark, raw_zone).withColumnRenamed(
            "n_bytes", "bytes_saved"
        ),
        landing.list_landed(spark, raw_zone).selectExpr(
            "file_name", "true AS was_landed"
        ),
    )
    interrupted_state = materialize(interrupted_state)

    second_run, third_run = (
        landing.land_new_files(*job_args, in_parts=True) for _ in range(2)
    )
    resumed_bytes = (
        second_run.union(third_run)
        .groupBy("file_name")
        .agg(F.sum("n_copied").alias("bytes_resumed"))
    )
    return (
        full_outer_join(
            ["file_name"],
            landing.checksum_landed_files(spark, raw_zone),
            interrupted_state,
            resumed_bytes,
        )
        .filter("n_bytes IS NOT NULL")
        .selectExpr(
            "file_name",
            "n_bytes",
            "checksum",
            "coalesce(bytes_saved, 0) AS bytes_saved",
            "bytes_resumed",
            "was_landed IS TRUE AS landed_at_stop",
        )
    )


def snapshot_and_restore_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Restore a snapshot twice to undo an append and a compaction; return row counts before and after."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table(fragmented=True)
    snapshots.take_snapshot(table, "before_load")
    append_rows(
        table, normalize_observations(decode_messages(sandbox.snapshot.messages()))
    )
    compaction.compact_partitions(table)
    loaded_counts = materialize(
        aggregate_by_partition(scan_whole_table(table), n_loaded=N_ROWS)
    )

    for _ in range(2):
        snapshots.restore_snapshot(open_in_new_session(table), "before_load")
    restored_df = scan_whole_table(table)
    restored_counts = aggregate_by_partition(
        restored_df, n_restored=N_ROWS, n_distinct_rows=N_DISTINCT_ROWS
    )
    registered_partitions = partitions.partitions_to_df(
        table, partitions.get_registered_partitions(table)
    )
    registration_flags = registered_partitions.withColumn("is_registered", F.lit(True))
    return (
        full_outer_join(
            PARTITION_KEYS, loaded_counts, restored_counts, registration_flags
        )
        .fillna(0, ["n_loaded", "n_restored", "n_distinct_rows"])
        .fillna(False, "is_registered")
    )


def changes_since_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the net rows added and removed by an append, a compaction and a purge."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table(fragmented=True)
    snapshots.take_snapshot(table, "before_load")
    append_rows(
        table, normalize_observations(decode_messages(sandbox.snapshot.messages()))
    )
    compaction.compact_partitions(table)
    repairs.purge_unusable_rows(table, sandbox.path("archive"))
    return snapshots.diff_snapshot(table, "before_load")


def expire_snapshots(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Expire the pre-compaction snapshot and retain the pre-purge snapshot.

    Return per-partition counts of deleted, live and retained files, along with row counts for the
    table and the remaining snapshot.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table(fragmented=True)
    snapshots.take_snapshot(table, "first")
    compaction.compact_partitions(table)
    snapshots.take_snapshot(table, "second")
    repairs.purge_unusable_rows(table, sandbox.path("archive"))

    def expire_and_vacuum() -> DataFrame:
        unreferenced_files = materialize(
            snapshots.expire_snapshots(open_in_new_session(table), ["first"]), spark
        )
        sandbox.discard(row.path for row in unreferenced_files.toLocalIterator())
        return unreferenced_files

    counts = full_outer_join(
        PARTITION_KEYS,
        aggregate_by_partition(
            expire_and_vacuum().union(expire_and_vacuum()), files_deleted=N_ROWS
        ),
        aggregate_by_partition(list_data_files(table), files_live=N_ROWS),
        aggregate_by_partition(
            list_data_files(table, retired_folder(table)), files_held=N_ROWS
        ),
        aggregate_by_partition(scan_whole_table(table), n_rows=N_ROWS),
        aggregate_by_partition(
            snapshots.read_snapshot(table, "second"), n_snapshot_rows=N_ROWS
        ),
    )
    return counts.fillna(0, counts.columns[len(PARTITION_KEYS) :])


def coordinate_table_writers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Simulate a stalled compaction, a concurrent reader and a load that takes over the lease.

    The load is rejected until the compaction's lease expires; the compaction is rejected when it
    resumes. Return per-partition counts of rows read, files after the read and after the takeover,
    and final rows and stations.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table(fragmented=True)
    new_rows = normalize_observations(decode_messages(sandbox.snapshot.messages()))

    def count_files(count_col: str) -> DataFrame:
        return materialize(
            aggregate_by_partition(list_data_files(table), **{count_col: N_ROWS})
        )

    # Use a long lease, shortened explicitly below, so slow steps cannot cause it to expire early.
    stalled_lease = lease.acquire(
        open_in_new_session(table, {lease.LEASE_SECONDS_CONF: 86_400})
    )
    with stalled_lease.in_force():
        staged_compaction = compaction.stage_compaction(stalled_lease.table)

    with _expect_failure(lease.TableBusy):
        append_rows(open_in_new_session(table, {lease.WAIT_SECONDS_CONF: 0}), new_rows)
    reader_df = query_table(
        open_in_new_session(table).spark, f"TABLE {table.name}", tables=[table.name]
    )
    read_counts = materialize(
        aggregate_by_partition(reader_df, n_read=N_ROWS), spark
    ), count_files("files_after_read")

    stalled_lease.renew(seconds=0.1)
    with sole_writer(table):
        takeover_file_counts = count_files("files_after_takeover")
        append_rows(table, new_rows)
    with _expect_failure(lease.LeaseLost), stalled_lease.in_force():
        staged_compaction.copy.swap_in()

    final_counts = aggregate_by_partition(
        scan_whole_table(table), n_rows=N_ROWS, n_stations=N_STATIONS
    )
    counts = full_outer_join(
        PARTITION_KEYS, *read_counts, takeover_file_counts, final_counts
    )
    return counts.fillna(0, counts.columns[len(PARTITION_KEYS) :])


def roll_back_partial_loads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Roll back interrupted loads twice and return the resulting row and file counts per partition."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table(TRACKED_SCHEMA, fragmented=True)
    ledger_path = sandbox.path("sent")
    Ledger(spark, ledger_path).save_progress(sandbox.snapshot.ingest_progress())
    raw_zone = sandbox.restore_files()
    files_before = materialize(list_data_files(table))

    first_run, second_run = (
        roll_back_loads(table, raw_zone, ledger_path) for _ in range(2)
    )
    unchanged_files = files_before.join(
        list_data_files(table), ["file", "length", "modified"], "left_semi"
    )
    count_cols = [
        "n_removed",
        "n_rows",
        "n_distinct_rows",
        "files_replaced",
        "files_kept",
    ]
    return (
        full_outer_join(
            PARTITION_KEYS,
            aggregate_by_partition(
                first_run.union(second_run),
                n_removed="sum(n_removed)",
                files_replaced=N_ROWS,
            ),
            aggregate_by_partition(
                scan_whole_table(table), n_rows=N_ROWS, n_distinct_rows=N_DISTINCT_ROWS
            ),
            aggregate_by_partition(unchanged_files, files_kept=N_ROWS),
        )
        .select(*PARTITION_KEYS, *count_cols)
        .fillna(0, count_cols)
    )


@contextmanager
def _expect_failure(error_type: type[Exception]) -> Iterator[None]:
    """Assert that the block raises `error_type`."""
    with suppress(error_type):
        yield
        raise AssertionError(
            f"A second writer was let through without {error_type.__name__}"
        )
