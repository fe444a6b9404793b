"""Topic queries: streaming ingestion, live views and audits."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.analytics import backlog, traffic
from stationlake.operators.messages import decode_messages
from stationlake.operators.normalize import normalize_observations
from stationlake.operators.running import with_running
from stationlake.plans.publish import republish_table
from stationlake.queries.readback import (
    N_DISTINCT_ROWS,
    N_ROWS,
    N_STATIONS,
    aggregate_by_partition,
    published,
)
from stationlake.queries.sandbox import Sandbox, open_in_new_session
from stationlake.schema import MESSAGE_ID_COLUMNS, PARTITION_KEYS, UNKNOWN_COUNTRY
from stationlake.sources.scratch import materialize
from stationlake.sources.snapshot import Snapshot
from stationlake.streaming import (
    consumers,
    drills,
    live_tables,
    revisions,
    sessions,
    to_table,
)
from stationlake.streaming.sinks import TableSink
from stationlake.table import compaction, partitions
from stationlake.table.added_measures import add_measure
from stationlake.table.catalog import scan_whole_table


def stream_messages_to_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream all messages into an empty table and read it back through the catalog."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.empty_table()
    to_table.stream_to_table(sandbox.restore_stream(), table, sandbox.drain())
    return scan_whole_table(table)


def stream_to_table_keep_nulls(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream into an empty table, defaulting only the country so nulls stay distinct from zeros."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.empty_table()
    defaults = {"country_code": UNKNOWN_COUNTRY}
    messages = sandbox.restore_stream()
    to_table.stream_to_table(messages, table, sandbox.drain(), defaults)
    return scan_whole_table(table)


def recover_stream_after_stop(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Simulate failure recovery: stop the stream between a batch's write and commit, restart and
    drain it, then restart it again with no new messages. Return row counts per partition.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.empty_table()
    messages = sandbox.restore_stream()
    run_config = sandbox.drain()
    observations = normalize_observations(decode_messages(messages))
    drills.stop_before_commit(observations, TableSink(table).write_batch, run_config)
    for _ in range(2):
        to_table.stream_to_table(messages, table, run_config)
    return aggregate_by_partition(
        scan_whole_table(table),
        n_rows=N_ROWS,
        n_stations=N_STATIONS,
        n_distinct_rows=N_DISTINCT_ROWS,
    )


def stream_from_latest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream from the latest offsets, skipping a backlog of the first third of the messages.

    The remaining thirds each arrive while the stream is stopped, the second before any message
    has been consumed. Return row counts per partition.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.empty_table()
    run_config = sandbox.drain()
    for new_messages in _split_into_thirds(sandbox.snapshot.messages()):
        messages = sandbox.subscribe(
            sandbox.restore_topic(new_messages), "latest", run_config
        )
        to_table.stream_to_table(messages, table, run_config)
    return aggregate_by_partition(
        scan_whole_table(table),
        n_rows=N_ROWS,
        n_stations=N_STATIONS,
        n_distinct_rows=N_DISTINCT_ROWS,
    )


def add_measure_column(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Add a `wind` column in a separate job; streaming and compaction preserve it automatically."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table(fragmented=True)
    for _ in range(2):
        add_measure(open_in_new_session(table), "wind", message_key="wind")
    to_table.stream_to_table(sandbox.restore_stream(), table, sandbox.drain())
    compaction.compact_partitions(table)
    return scan_whole_table(table)


def stream_dead_letters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write valid messages to the table and return those routed to the dead-letter directory."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.empty_table()
    messages = sandbox.restore_stream()
    to_table.stream_with_dead_letters(
        messages, table, sandbox.path("dead"), sandbox.drain()
    )
    return sandbox.read("dead", to_table.DEAD_LETTER_SCHEMA)


def stream_distinct_observations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream into an empty table, dropping duplicates regardless of how late they arrive."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.empty_table()
    to_table.stream_distinct(sandbox.restore_stream(), table, sandbox.drain())
    return scan_whole_table(table)


def upsert_messages_into_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the stream into the stored table so that corrections replace existing rows."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table()
    messages = sandbox.restore_stream()
    to_table.stream_upserts(messages, table, sandbox.drain())
    return scan_whole_table(table)


def compact_between_batches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append the stream to the fragmented table and compact after every micro-batch."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table(fragmented=True)
    messages = sandbox.restore_stream()
    to_table.stream_to_table(messages, table, sandbox.drain(), compact_every=1)
    compaction.compact_partitions(table)
    counts = aggregate_by_partition(
        scan_whole_table(table), n_rows=N_ROWS, n_stations=N_STATIONS
    )
    return compaction.with_files_after(table, counts).withColumnRenamed(
        "files_after", "n_files"
    )


def consume_from_committed_offsets(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Decode messages starting at a consumer's committed offsets and save the new offsets."""
    sandbox = Sandbox(spark, snapshot_dir)
    messages = sandbox.restore_stream(start=sandbox.snapshot.committed_offsets())
    consumers.consume(
        messages, sandbox.path("decoded"), sandbox.path("offsets"), sandbox.drain()
    )
    return sandbox.read("decoded", consumers.decode_message_fields(messages).schema)


def stream_record_alerts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Emit an alert for each message that breaks its station's record for the calendar month."""
    sandbox = Sandbox(spark, snapshot_dir)
    messages = sandbox.restore_stream()
    history = sandbox.snapshot.observations()
    consumers.stream_record_alerts(
        messages, history, sandbox.path("alerts"), sandbox.drain()
    )
    return sandbox.read("alerts", consumers.ALERT_SCHEMA)


def stream_monthly_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the live summary per country and observation month."""
    return _run_stream_to_completion(
        spark, snapshot_dir, live_tables.stream_monthly_summary
    )


def stream_intake_windows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate topic traffic into ten-second tumbling windows."""
    return _run_stream_to_completion(
        spark, snapshot_dir, live_tables.stream_intake_windows
    )


def stream_latest_per_station(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the latest observation for each station."""
    return _run_stream_to_completion(
        spark, snapshot_dir, live_tables.stream_latest_per_station
    )


def stream_station_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sessionize each station's uploads, splitting on gaps of more than five minutes."""
    return sessions.merge_partial_sessions(
        _run_stream_to_completion(spark, snapshot_dir, sessions.stream_station_sessions)
    )


def stream_corrections(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return a change feed of measures that revise earlier values for the same station-day."""
    job = partial(revisions.stream_revision_history, busy_stations=None)
    return revisions.detect_corrections(
        _run_stream_to_completion(spark, snapshot_dir, job)
    )


def normalize_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Normalize each message to a table row, keeping its topic partition and offset."""
    return normalize_observations(
        decode_messages(Snapshot(spark, snapshot_dir).messages()),
        keep=MESSAGE_ID_COLUMNS,
    )


def touched_partitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the rows that the topic's messages would add to each affected table partition."""
    return partitions.get_affected_partitions(
        normalize_messages(spark, snapshot_dir), PARTITION_KEYS
    )


def republish_table_as_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Republish the stored table to a topic and read the messages back."""
    sandbox = Sandbox(spark, snapshot_dir)
    topic = sandbox.empty_topic()
    republish_table(sandbox.snapshot.observations(), topic)
    return published(spark, topic)


def topic_offset_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find gaps in the topic's offsets, which a stream skips silently."""
    snapshot = Snapshot(spark, snapshot_dir)
    return traffic.offset_gaps(snapshot.messages(), snapshot.committed_offsets())


def consumer_lag(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute consumer lag in messages and seconds."""
    snapshot = Snapshot(spark, snapshot_dir)
    return backlog.consumer_lag(snapshot.messages(), snapshot.committed_offsets())


def message_schema_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the field names and value types that producers actually send."""
    return traffic.schema_drift(Snapshot(spark, snapshot_dir).messages())


def default_value_bias(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure the bias in each country's averages from defaulting missing measures to zero."""
    return traffic.default_value_bias(Snapshot(spark, snapshot_dir).messages())


def frequent_stations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Use a sketch to find the station IDs that send at least 1% of the topic's messages."""
    return traffic.frequent_stations(Snapshot(spark, snapshot_dir).messages())


def _split_into_thirds(messages: DataFrame) -> list[DataFrame]:
    """Split each topic partition into thirds by offset, rounding the boundaries down.

    Only the offsets are sorted to find the boundaries, so payloads are not shuffled.
    """
    keys = ["topic_partition"]
    offset_bucket = F.shiftright("topic_offset", 16)
    offsets = messages.select(*MESSAGE_ID_COLUMNS)
    numbered = with_running(
        offsets,
        "n_before",
        F.expr("1L"),
        keys=keys,
        order=["topic_offset"],
        block=offset_bucket,
    )
    end_exprs = (
        F.expr(
            f"max(if(coalesce(n_before, 0) < {n} * count div 3, topic_offset, NULL)) AS end_{n}"
        )
        for n in (1, 2)
    )
    # Both are safe to broadcast: they have one row per topic partition.
    counts = F.broadcast(offsets.groupBy(*keys).count())
    bounds = F.broadcast(
        materialize(numbered.join(counts, keys).groupBy(*keys).agg(*end_exprs))
    )
    split_index = F.expr(
        "if(topic_offset <= end_1, 0, if(topic_offset <= end_2, 1, 2))"
    )
    with_bounds = messages.join(bounds, keys)
    return [
        with_bounds.filter(split_index == i).select(*messages.columns) for i in range(3)
    ]


def _run_stream_to_completion(
    spark: SparkSession, snapshot_dir: str, job: Callable
) -> DataFrame:
    sandbox = Sandbox(spark, snapshot_dir)
    job(sandbox.restore_stream(), sandbox.database, "live", sandbox.drain())
    return live_tables.read_live_table(sandbox.database, "live")
