"""Helpers for reading back and summarizing job output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.messages import decode_messages
from stationlake.schema import DATA_COLUMNS, FIELDS, PARTITION_KEYS
from stationlake.sources.topic import Topic

N_ROWS = "count(*)"
N_STATIONS = "count(DISTINCT station_id)"
N_DISTINCT_ROWS = f"count(DISTINCT struct({', '.join(DATA_COLUMNS)}))"


def aggregate_by_partition(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per table partition, with a column for each named SQL aggregate."""
    return rows.groupBy(*PARTITION_KEYS).agg(
        *(F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    )


def published(spark: SparkSession, topic: Topic) -> DataFrame:
    """Return the decoded fields of every message on the topic, with numbers at double precision."""
    return decode_messages(topic.read(spark), "double").select(*FIELDS)
