"""Sessionization of each station's messages into upload sessions, split by an inactivity gap.

Spark's session windows require a watermark, which would drop a late message that bridges two
sessions. Partial sessions can be merged in any order, so each batch instead appends its own without
reading the table. Each day's partial sessions are compacted periodically, and
`merge_partial_sessions` merges the rest at read time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stationlake.operators.messages import decode_messages
from stationlake.operators.normalize import with_station_day
from stationlake.streaming.live_tables import (
    BUCKET_COLUMN,
    COMPACTION_INTERVAL_BATCHES,
    day_bucket,
    make_compacting_sink,
)
from stationlake.streaming.runner import Run, start
from stationlake.table.catalog import Database, create_table

SESSION_GAP_SECONDS = 300

# Messages sent up to `open_until` extend the session, so readers don't need to know the gap.
_PARTIAL_SESSION_SCHEMA = (
    "station_id string, session_start timestamp, session_end timestamp, n_messages bigint, "
    f"first_date date, last_date date, open_until timestamp, {BUCKET_COLUMN} int"
)


def stream_station_sessions(
    messages: DataFrame,
    database: Database,
    name: str,
    run: Run,
    gap_seconds: int = SESSION_GAP_SECONDS,
    fold_every: int = COMPACTION_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Maintain a table of partial sessions, with consecutive messages at most `gap_seconds` apart.

    Each batch is pre-aggregated to one span per station and `gap_seconds` time slot, so even a hot
    station produces few rows.
    """
    table = create_table(
        database, name, StructType.fromDDL(_PARTIAL_SESSION_SCHEMA), [BUCKET_COLUMN]
    )
    spans = (
        with_station_day(decode_messages(messages))
        .filter("station_id IS NOT NULL")
        .selectExpr(
            "station_id",
            "sent_at AS session_start",
            "sent_at AS session_end",
            "1L AS n_messages",
            "record_date AS first_date",
            "record_date AS last_date",
            f"sent_at + make_dt_interval(0, 0, 0, {gap_seconds}) AS open_until",
            f"floor(unix_seconds(sent_at) / {gap_seconds}) AS span",
        )
    )
    write_batch = make_compacting_sink(table, _merge_adjacent_spans, fold_every)
    return start(
        spans,
        lambda batch, token: write_batch(
            _merge_adjacent_spans(_aggregate_spans(batch)), token
        ),
        run,
    )


def merge_partial_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge stored partial sessions into one row per session, including sessions still open."""
    return _merge_adjacent_spans(partial_sessions_df).drop("open_until", BUCKET_COLUMN)


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("station_id", "span")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_messages").alias("n_messages"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max("open_until").alias("open_until"),
        )
        .withColumn(BUCKET_COLUMN, day_bucket(F.col("session_end")))
        .drop("span")
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge each station's spans that overlap or are within the session gap of each other."""
    station_window = Window.partitionBy("station_id").orderBy(
        "session_start", "session_end"
    )
    previous_open_until = F.max("open_until").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "is_new", F.col("session_start") > previous_open_until
    )
    return _aggregate_spans(
        flagged_df.withColumn("span", F.count_if("is_new").over(station_window))
    )
