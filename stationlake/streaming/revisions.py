"""A change feed of measures revised by later messages.

Streaming state holds the messages for each station-day. Each new message, however late, recomputes
that day's revisions, which are appended as a new row version. Batches therefore don't need to read
the table, and days without revisions are not stored.

A hot station would accumulate too many messages under one state key, so its days are split into
slots by send time, with one row per slot. `detect_corrections` links each slot to the previous one.
"""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.schema import (
    MEASURE_FIELDS,
    MESSAGE_ID_COLUMNS,
    SEND_ORDER_COLUMNS,
    STATION_DAY_KEY,
)
from stationlake.sources.storage import Folder
from stationlake.streaming.live_tables import (
    COMPACTION_INTERVAL_BATCHES,
    decode_dated_messages,
    write_streaming_aggregate,
)
from stationlake.streaming.runner import Run
from stationlake.table.catalog import Database

SLOT_SECONDS = 60

_HOT_STATIONS_FILE = "busy_stations.json"


def stream_revision_history(
    messages: DataFrame,
    database: Database,
    name: str,
    run: Run,
    busy_stations: Collection[str] | None = (),
    fold_every: int = COMPACTION_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Maintain the history table from which `detect_corrections` derives the change feed.

    `busy_stations` lists the hot keys: the few station IDs that send very many messages for one
    date, such as those from `traffic.frequent_stations`. Listing them bounds the state per key
    without changing the feed. If they aren't known in advance, pass None to treat every station as
    hot, at the cost of one stored row per slot. The setting only takes effect on the first start.
    """
    hot_stations = _load_or_save_hot_stations(
        Folder(database.spark, run.checkpoint), busy_stations
    )
    is_hot = (
        F.lit(True) if hot_stations is None else F.col("station_id").isin(hot_stations)
    )
    slot = F.when(is_hot, F.floor(F.unix_seconds("sent_at") / SLOT_SECONDS)).otherwise(
        0
    )
    message = F.struct(*SEND_ORDER_COLUMNS, F.struct(*MEASURE_FIELDS).alias("measures"))
    sorted_messages = F.col("sent")
    slots_df = (
        decode_dated_messages(messages)
        .groupBy(*STATION_DAY_KEY, slot.alias("slot"))
        .agg(F.sort_array(F.collect_list(message)).alias("sent"))
        .select(
            *STATION_DAY_KEY,
            "slot",
            F.element_at(sorted_messages, 1).alias("opening"),
            F.element_at(sorted_messages, -1).alias("closing"),
            _find_revisions(sorted_messages).alias("revisions"),
        )
        .filter(is_hot | (F.size("revisions") > 0))
    )
    # One task writes each bucket per batch, so yearly buckets would limit parallelism on a backlog.
    month_bucket = F.year("record_date") * 100 + F.month("record_date")
    return write_streaming_aggregate(
        slots_df,
        [*STATION_DAY_KEY, "slot"],
        month_bucket,
        database,
        name,
        run,
        fold_every,
    )


def detect_corrections(history_df: DataFrame) -> DataFrame:
    """Return one row per message and measure that changed from the previous message.

    Null and 0 are treated as different values.
    """
    previous_closing = F.lag("closing").over(
        Window.partitionBy(*STATION_DAY_KEY).orderBy("slot")
    )
    boundary_revision = _revision_struct(previous_closing, F.col("opening"))
    stack_args = ", ".join(
        f"'{f}', previous.measures.{f}, message.measures.{f}" for f in MEASURE_FIELDS
    )
    unpivot_expr = (
        f"stack({len(MEASURE_FIELDS)}, {stack_args}) AS (measure, old_value, new_value)"
    )
    return (
        history_df.withColumn(
            "revisions", F.concat(F.array(boundary_revision), "revisions")
        )
        .select(*STATION_DAY_KEY, F.inline("revisions"))
        .filter("previous IS NOT NULL")
        .selectExpr(
            *STATION_DAY_KEY,
            *(f"message.{column}" for column in MESSAGE_ID_COLUMNS),
            unpivot_expr,
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            *MESSAGE_ID_COLUMNS, "measure", *STATION_DAY_KEY, "old_value", "new_value"
        )
    )


def _find_revisions(sorted_messages: Column) -> Column:
    """Return adjacent pairs with differing measures from an array of messages in send order."""
    n_pairs = F.size(sorted_messages) - 1
    pairs = F.zip_with(
        F.slice(sorted_messages, 1, n_pairs),
        F.slice(sorted_messages, 2, n_pairs),
        _revision_struct,
    )
    return F.filter(pairs, lambda pair: pair.previous.measures != pair.message.measures)


def _revision_struct(previous: Column, message: Column) -> Column:
    return F.struct(previous.alias("previous"), message.alias("message"))


def _load_or_save_hot_stations(
    checkpoint: Folder, busy_stations: Collection[str] | None
) -> list[str] | None:
    """Load the hot stations from the checkpoint, saving them on the first start.

    They determine the state keys, so they must not change across restarts.
    """
    if not checkpoint.exists(_HOT_STATIONS_FILE):
        station_ids = None if busy_stations is None else sorted(busy_stations)
        checkpoint.write_text(_HOT_STATIONS_FILE, json.dumps(station_ids))
    return json.loads(checkpoint.read_text(_HOT_STATIONS_FILE))
