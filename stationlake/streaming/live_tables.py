"""Live tables, maintained by upserting the changed rows after each micro-batch.

There are no watermarks, so late messages are never dropped. Upserts are merge-on-read: they only
append new row versions, so write cost scales with batch size, and `read_live_table` selects the
latest version per key. Buckets with many files are periodically compacted to drop old versions.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.analytics.overview import weather_aggregates
from stationlake.functions.measures import has_station_day
from stationlake.operators.frames import top_n_per_group
from stationlake.operators.messages import decode_messages
from stationlake.operators.normalize import normalize_observations, with_station_day
from stationlake.schema import (
    BATCH_COLUMN,
    FIELD_TO_COLUMN,
    MEASURE_FIELDS,
    MEASURES,
    PARTITION_KEYS,
    SEND_ORDER_COLUMNS,
    UNKNOWN_COUNTRY,
)
from stationlake.streaming.runner import BatchHandler, Run, start
from stationlake.streaming.sinks import TableSink
from stationlake.table.catalog import (
    Database,
    Table,
    create_table,
    open_table,
    scan_table,
)
from stationlake.table.compaction import FILE_THRESHOLD, find_compaction_candidates
from stationlake.table.partitions import partition_file_counts
from stationlake.table.rewrite import Rewrite, writes_table

STATION_BUCKETS = 8
THROUGHPUT_WINDOW = "10 seconds"
COMPACTION_INTERVAL_BATCHES = 30

# Partition column of a live table.
BUCKET_COLUMN = "bucket"
# JSON-encoded row key, present in tables that store multiple versions of a row.
_ROW_KEY_COLUMN = "row_key"

MergeFunction = Callable[[DataFrame], DataFrame]
"""Reduces the rows of some buckets to a smaller, equivalent set within the same buckets."""


def read_live_table(database: Database, name: str) -> DataFrame:
    """Return the current rows of a live table."""
    df = scan_table(open_table(database.spark, database.name, name))
    current_df = _get_latest_versions(df) if _ROW_KEY_COLUMN in df.columns else df
    return current_df.drop(BUCKET_COLUMN, _ROW_KEY_COLUMN, BATCH_COLUMN)


def compact_versions(table: Table, threshold: int = FILE_THRESHOLD) -> None:
    """Keep only the latest version of each row in buckets with more than `threshold` files."""
    _compact_buckets(table, _get_latest_versions, threshold)


def make_compacting_sink(
    table: Table, merge_fn: MergeFunction, fold_every: int = COMPACTION_INTERVAL_BATCHES
) -> BatchHandler:
    """Return a handler that appends each batch exactly once and compacts buckets with many files.

    Compaction runs after the first batch and every `fold_every` batches thereafter.
    """
    sink = TableSink(table)
    batch_counter = itertools.count()

    def write_batch(batch: DataFrame, token: str) -> None:
        sink.write_batch(batch, token)
        if next(batch_counter) % fold_every == 0:
            _compact_buckets(table, merge_fn, FILE_THRESHOLD)

    return write_batch


def stream_monthly_summary(
    messages: DataFrame, database: Database, name: str, run: Run
) -> StreamingQuery:
    """Maintain counts, temperature extremes and precipitation per country and observation month.

    Missing measures stay null so they aren't mistaken for zero readings.
    """
    summary_df = (
        normalize_observations(
            decode_messages(messages), {"country_code": UNKNOWN_COUNTRY}
        )
        .groupBy(*PARTITION_KEYS)
        .agg(F.count("*").alias("n_observations"), *weather_aggregates())
    )
    return write_streaming_aggregate(
        summary_df, PARTITION_KEYS, F.lit(0), database, name, run
    )


def stream_intake_windows(
    messages: DataFrame,
    database: Database,
    name: str,
    run: Run,
    window_duration: str = THROUGHPUT_WINDOW,
) -> StreamingQuery:
    """Count messages, bytes and unusable messages per topic partition and `sent_at` window."""
    throughput_df = (
        with_station_day(decode_messages(messages))
        .groupBy(F.window("sent_at", window_duration), "topic_partition")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("sum(coalesce(length(payload), 0)) AS n_bytes"),
            F.count_if(~has_station_day()).alias("n_unusable"),
            F.expr("min(topic_offset) AS min_offset"),
            F.expr("max(topic_offset) AS max_offset"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    bucket = day_bucket(F.col("window_start"))
    return write_streaming_aggregate(
        throughput_df, ["window_start", "topic_partition"], bucket, database, name, run
    )


def stream_latest_per_station(
    messages: DataFrame,
    database: Database,
    name: str,
    run: Run,
    buckets: int = STATION_BUCKETS,
) -> StreamingQuery:
    """Maintain each station's latest observation by date, taking the last one sent on a tie."""
    column_to_field = {column: field for field, column in FIELD_TO_COLUMN.items()}
    latest_df = (
        decode_dated_messages(messages)
        .groupBy("station_id")
        .agg(
            F.max(F.struct("record_date", *SEND_ORDER_COLUMNS, *MEASURE_FIELDS)).alias(
                "latest"
            ),
            F.count("*").alias("n_messages"),
        )
        .selectExpr(
            "station_id",
            "latest.record_date",
            *(
                f"latest.{column_to_field[measure]} AS {measure}"
                for measure in MEASURES
            ),
            "latest.sent_at",
            "n_messages",
        )
    )
    bucket = F.pmod(F.hash("station_id"), F.lit(buckets))
    return write_streaming_aggregate(
        latest_df, ["station_id"], bucket, database, name, run
    )


def decode_dated_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with a station ID and a parseable date."""
    return with_station_day(decode_messages(messages)).filter(has_station_day())


def day_bucket(timestamp: Column) -> Column:
    """Return the timestamp's UTC date as days since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")


def write_streaming_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    database: Database,
    name: str,
    run: Run,
    fold_every: int = COMPACTION_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Write a streaming aggregate. Updates are cumulative, so only the latest per key is needed."""
    row_key = F.to_json(F.struct(*keys), {"timeZone": "UTC"})
    keyed_df = aggregate_df.withColumns(
        {_ROW_KEY_COLUMN: row_key, BUCKET_COLUMN: bucket}
    )
    schema = keyed_df.withColumn(BATCH_COLUMN, F.lit(0).cast("bigint")).schema
    table = create_table(database, name, schema, [BUCKET_COLUMN])
    return start(
        keyed_df,
        make_compacting_sink(table, _get_latest_versions, fold_every),
        run,
        "update",
    )


@writes_table
def _compact_buckets(table: Table, merge_fn: MergeFunction, threshold: int) -> None:
    rewrite = Rewrite(table)
    candidates = (
        find_compaction_candidates(partition_file_counts(table), threshold)
        .select(BUCKET_COLUMN)
        .collect()
    )
    buckets = [tuple(row) for row in candidates]
    rewrite.replace(merge_fn(rewrite.rows_of(buckets)), buckets)


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return top_n_per_group(rows, [_ROW_KEY_COLUMN], [F.desc(BATCH_COLUMN)], 1)
