"""Streaming consumers that append topic messages and record alerts to Parquet folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.measures import amount, has_station_day, temperature
from stationlake.operators.messages import decode_messages
from stationlake.operators.normalize import normalize_observations
from stationlake.schema import FIELDS, MESSAGE_ID_COLUMNS, STATION_DAY_KEY
from stationlake.sources.scratch import materialize
from stationlake.sources.storage import escape_glob
from stationlake.streaming.runner import Run, start
from stationlake.streaming.sinks import FolderSink, cached

OFFSETS_SCHEMA = "topic_partition bigint, next_offset bigint"
ALERT_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, kind string, station_id string, "
    "record_date date, reading double, stored_record double"
)


def decode_message_fields(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset and decoded fields, without applying defaults."""
    return decode_messages(messages).select(*MESSAGE_ID_COLUMNS, *FIELDS)


def consume(
    messages: DataFrame, output_path: str, offsets_path: str, run: Run
) -> StreamingQuery:
    """Append decoded messages to `output_path` and save the next offsets after each batch."""
    spark = messages.sparkSession
    message_sink = FolderSink(spark, output_path)
    offset_sink = FolderSink(spark, offsets_path)

    def write_batch(batch: DataFrame, token: str) -> None:
        with cached(batch):
            message_sink.write_batch(batch, token)
            next_offset = F.expr("max(topic_offset) + 1 AS next_offset")
            offset_sink.write_batch(
                batch.groupBy("topic_partition").agg(next_offset), token
            )

    return start(decode_message_fields(messages), write_batch, run)


def read_saved_offsets(spark: SparkSession, offsets_path: str) -> DataFrame:
    """Return the latest offsets saved by `consume`, as starting offsets for `read_messages`."""
    offsets_df = spark.read.schema(OFFSETS_SCHEMA).parquet(escape_glob(offsets_path))
    return offsets_df.groupBy("topic_partition").agg(
        F.max("next_offset").alias("next_offset")
    )


def compute_station_extremes(observations: DataFrame) -> DataFrame:
    """Return the record high, low and precipitation per station and calendar month."""
    return (
        _select_plausible_readings(observations)
        .groupBy("station_id", "calendar_month")
        .agg(
            F.max("heat").alias("heat_record"),
            F.min("cold").alias("cold_record"),
            F.max("rain").alias("rain_record"),
        )
    )


def detect_record_alerts(messages: DataFrame, extremes_df: DataFrame) -> DataFrame:
    """Return one row per message and record it breaks ('heat', 'cold', 'rain'), excluding ties."""
    readings_df = normalize_observations(
        decode_messages(messages), defaults={}, keep=MESSAGE_ID_COLUMNS
    )
    stack_args = ", ".join(
        f"'{kind}', {kind}, {kind}_record" for kind in ("heat", "cold", "rain")
    )
    return (
        _select_plausible_readings(readings_df)
        .join(extremes_df, ["station_id", "calendar_month"])
        .selectExpr("*", f"stack(3, {stack_args}) AS (kind, reading, stored_record)")
        .filter("if(kind = 'cold', reading < stored_record, reading > stored_record)")
        .select(
            *MESSAGE_ID_COLUMNS, "kind", *STATION_DAY_KEY, "reading", "stored_record"
        )
    )


def stream_record_alerts(
    messages: DataFrame, observations: DataFrame, output_path: str, run: Run
) -> StreamingQuery:
    """Append record alerts, comparing against a snapshot of `observations` taken at startup."""
    extremes_df = materialize(compute_station_extremes(observations))
    sink = FolderSink(messages.sparkSession, output_path)
    return start(detect_record_alerts(messages, extremes_df), sink.write_batch, run)


def _select_plausible_readings(observations: DataFrame) -> DataFrame:
    return observations.filter(has_station_day()).withColumns(
        {
            "calendar_month": F.month("record_date"),
            "heat": temperature("temperature_max"),
            "cold": temperature("temperature_min"),
            "rain": amount("precipitation"),
        }
    )
