"""Streams that write topic messages to the observation table.

None uses a watermark: each message goes to the partition for its date, however late it arrives.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.measures import has_station_day
from stationlake.functions.text import lenient_date
from stationlake.operators.lookups import anti_join_stored
from stationlake.operators.messages import decode_messages
from stationlake.operators.normalize import normalize_observations
from stationlake.schema import (
    MESSAGE_ID_COLUMNS,
    NUMBER_COLUMNS,
    PARTITION_KEYS,
    SEND_ORDER_COLUMNS,
    STORED_DEFAULTS,
    TABLE_COLUMNS,
)
from stationlake.sources.scratch import materialize
from stationlake.streaming.runner import Run, start
from stationlake.streaming.sinks import (
    MAX_FILES_PER_PARTITION,
    FolderSink,
    TableSink,
    cached,
)
from stationlake.streaming.upserts import UpsertSink, get_latest_per_station_day
from stationlake.table.catalog import Table, with_current_columns
from stationlake.table.partitions import (
    register_partitions,
    rows_per_partition,
    scan_partitions,
)
from stationlake.table.rewrite import append_rows, sole_writer

DEAD_LETTER_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, reason string, payload binary"
)


def stream_to_table(
    messages: DataFrame,
    table: Table,
    run: Run,
    defaults: Mapping[str, object] = STORED_DEFAULTS,
    compact_every: int | None = None,
    max_files: float = MAX_FILES_PER_PARTITION,
) -> StreamingQuery:
    """Append exactly one row per message, including malformed and duplicate messages.

    Restarting from the same checkpoint neither loses nor duplicates rows. Each batch adds at most
    `max_files` files per partition.
    """
    observations = _to_table_rows(table, messages, defaults)
    return start(
        observations,
        TableSink(table, compact_every, max_files=max_files).write_batch,
        run,
    )


def stream_with_dead_letters(
    messages: DataFrame, table: Table, dead_letter_path: str, run: Run
) -> StreamingQuery:
    """Append valid messages and route invalid ones, with their payloads, to `dead_letter_path`."""
    table_sink = TableSink(table)
    dead_letter_sink = FolderSink(table.spark, dead_letter_path)
    measures = with_current_columns(table).measures

    def route_batch(batch: DataFrame, token: str) -> None:
        with cached(batch):
            invalid_df = batch.filter("reason IS NOT NULL").select(
                *MESSAGE_ID_COLUMNS, "reason", "payload"
            )
            dead_letter_sink.write_batch(invalid_df, token)
            valid_df = normalize_observations(
                batch.filter("reason IS NULL"), keep=list(measures)
            )
            table_sink.write_batch(valid_df, token)

    decoded_df = decode_messages(messages, measures=measures)
    return start(
        decoded_df.withColumn("reason", _dead_letter_reason()), route_batch, run
    )


def stream_distinct(messages: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Append the first occurrence of each row, dropping duplicates however late they arrive.

    Streaming state holds a digest of every row written, so batches don't need to read the table.
    """
    # Adding zero normalizes -0.0 to 0.0 so equal values get the same digest.
    base_columns = (
        F.col(c) + 0.0 if c in NUMBER_COLUMNS else F.col(c) for c in TABLE_COLUMNS
    )
    added_measures = (
        F.col(column) + 0.0 for column in with_current_columns(table).measures
    )
    digest = F.unhex(F.md5(F.to_json(F.struct(*base_columns, *added_measures))))
    hashed_df = _to_table_rows(table, messages).withColumn("digest", digest)
    return start(
        hashed_df.dropDuplicates(["digest"]), TableSink(table).write_batch, run
    )


def stream_unstored(messages: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Deduplicate like `stream_distinct`, also dropping rows already written by other jobs.

    This costs a table lookup per batch but needs no streaming state. A duplicate belongs to the
    same partition as its original, so it is detected however late it arrives. Replayed batches are
    deduplicated the same way.
    """

    def append_new_rows(batch: DataFrame, token: str) -> None:
        distinct_df = materialize(batch.distinct(), table.spark)
        affected_partitions = rows_per_partition(distinct_df, PARTITION_KEYS)
        with sole_writer(table) as current_table:
            existing_df = scan_partitions(current_table, affected_partitions)
            append_rows(
                current_table,
                anti_join_stored(distinct_df, existing_df, distinct_df.columns),
            )
            # Another job may have written the same rows without registering their partitions.
            register_partitions(current_table, affected_partitions)

    return start(_to_table_rows(table, messages), append_new_rows, run)


def stream_upserts(
    messages: DataFrame, table: Table, run: Run, merge_every: int = 1
) -> StreamingQuery:
    """Upsert the last message sent for each station-day, replacing all existing rows for that key.

    Streaming state holds the latest message per key, so an older message that arrives late has no
    effect. Messages without a station or a date are skipped.

    Each merge uses the table's file index to locate its station-days and rewrites the files with
    superseded rows. If `merge_every` is above 1, that many batches are buffered in the checkpoint
    and merged together, so the table lags by the pending batches. These are also merged at the end
    of an `availableNow` run and on the next start.
    """
    observations = _to_table_rows(table, messages, keep=SEND_ORDER_COLUMNS)
    latest_df = get_latest_per_station_day(observations.filter(has_station_day()))
    sink = UpsertSink(table, f"{run.checkpoint}/upserts", latest_df.schema, merge_every)
    sink.merge_waiting()
    query = start(latest_df, sink.write_batch, run, "update")
    if run.trigger_seconds is None:
        sink.merge_waiting()
    return query


def _to_table_rows(
    table: Table,
    messages: DataFrame,
    defaults: Mapping[str, object] = STORED_DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode and normalize messages into table rows, including any added measure columns."""
    measures = with_current_columns(table).measures
    return normalize_observations(
        decode_messages(messages, measures=measures), defaults, [*keep, *measures]
    )


def _dead_letter_reason() -> Column:
    return (
        F.when(F.expr("coalesce(length(payload), 0) = 0"), "empty")
        .when(F.col("is_broken"), "broken")
        .when(F.col("ghcn_din").isNull(), "no_station")
        .when(lenient_date(F.col("date")).isNull(), "bad_date")
    )
