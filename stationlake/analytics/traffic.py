"""Audits of incoming topic messages."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import finite_or_null
from stationlake.operators.messages import (
    decode_messages,
    message_shape,
    top_level_entries,
)
from stationlake.operators.normalize import fill_defaults, round_to_float32
from stationlake.operators.running import with_running
from stationlake.schema import (
    MEASURE_FIELDS,
    NUMBER_FIELDS,
    TEXT_FIELDS,
    UNKNOWN_COUNTRY,
)
from stationlake.session import session_options
from stationlake.sources.scratch import materialize


def offset_gaps(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Find offset gaps in each topic partition and count the missing offsets never consumed."""
    offsets = messages.select("topic_partition", "topic_offset", "sent_at")
    offsets_with_previous = with_running(
        offsets,
        "before",
        F.struct("topic_offset", "sent_at"),
        keys=["topic_partition"],
        order=["topic_offset"],
        block=F.shiftright("topic_offset", 20),
        combine=F.max,
    )
    return (
        offsets_with_previous.filter("topic_offset - before.topic_offset > 1")
        .join(committed_offsets, "topic_partition", "left")
        .withColumn("first_missing", F.expr("before.topic_offset + 1"))
        .selectExpr(
            "topic_partition",
            "first_missing",
            "topic_offset - 1 AS last_missing",
            "topic_offset - first_missing AS n_missing",
            "greatest(topic_offset - greatest(first_missing, next_offset), 0) AS n_unconsumed",
            "before.sent_at AS sent_before",
            "sent_at AS sent_after",
        )
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the observed field names and JSON types, and whether each matches the schema.

    There are few distinct payload shapes, so messages are aggregated by shape before parsing.
    """
    field = F.col("field_name")
    json_type = F.col("json_type")
    is_expected = (field.isin(*TEXT_FIELDS) & json_type.isin("string", "null")) | (
        field.isin(*NUMBER_FIELDS) & json_type.isin("number", "null")
    )
    shape_counts = messages.groupBy(
        message_shape(F.col("payload")).alias("payload")
    ).agg(
        F.count("*").alias("n"),
        F.min("sent_at").alias("first"),
        F.max("sent_at").alias("last"),
    )
    drift = (
        top_level_entries(shape_counts)
        .groupBy("field_name", "json_type")
        .agg(
            is_expected.alias("is_expected"),
            F.sum("n").alias("n_messages"),
            F.min("first").alias("first_sent_at"),
            F.max("last").alias("last_sent_at"),
        )
    )
    # Without this option, a message with a duplicate key in a nested object would fail to parse.
    with session_options(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(drift)


def default_value_bias(messages: DataFrame) -> DataFrame:
    """Compare the mean per country and measure with and without zero-filling missing values."""
    decoded_messages = round_to_float32(decode_messages(messages))
    return (
        fill_defaults(decoded_messages, {"country_code": UNKNOWN_COUNTRY})
        .unpivot("country_code", list(MEASURE_FIELDS), "measure", "value")
        .groupBy("country_code", "measure")
        .agg(
            F.expr("count_if(value IS NULL) AS n_missing"),
            F.expr("count_if(value = 0) AS n_zero"),
            F.count(finite_or_null("value")).alias("n_finite"),
            F.coalesce(F.sum(finite_or_null("value")), F.lit(0.0)).alias("total"),
        )
        .selectExpr(
            "* EXCEPT (total)",
            "try_divide(total, n_finite) AS mean_reported",
            "try_divide(total, n_finite + n_missing) AS mean_stored",
        )
    )


def frequent_stations(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters: stations that send at least `share` of the messages.

    Uses a fixed-size frequent-items sketch instead of exact per-station counts. The sketch tracks
    enough IDs to keep its error below `share` / 4, so a threshold of 0.75 * `share` includes every
    station at or above `share` and none below `share` / 2. Stations in between may be included.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    return (
        decode_messages(messages)
        .filter("ghcn_din IS NOT NULL")
        .agg(
            F.expr(f"approx_top_k(ghcn_din, {top_k}, {max_items_tracked}) AS top"),
            F.expr("count(*) AS n_total"),
        )
        .selectExpr("inline(top) AS (station_id, estimated_messages)", "n_total")
        .filter(F.col("estimated_messages") >= F.col("n_total") * (0.75 * share))
    )
