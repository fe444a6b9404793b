"""The observations topic, backed by either Kafka or a folder.

Both backends publish a DataFrame with a binary `payload` column and return messages with the
columns `topic_partition`, `topic_offset`, `sent_at` and `payload`.
"""

import importlib.util
import json
import math
import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.schema import MESSAGE_SCHEMA
from stationlake.session import get_parallelism
from stationlake.sources.appends import IdempotentAppender
from stationlake.sources.scratch import materialize
from stationlake.sources.senders import KafkaSender, SegmentSender
from stationlake.sources.storage import (
    Folder,
    append_options,
    count_input_files,
    escape_glob,
)

MESSAGES_PER_BATCH = 10_000
BULK_SEGMENT_MESSAGES = 1_000_000
CATCH_UP_BATCHES = 2

StartPosition = str | DataFrame
"""'earliest', 'latest', or rows of `topic_partition` and the `next_offset` to read."""

# Kafka's sentinel value for the earliest offset of a partition.
_EARLIEST_OFFSET = -2
_KAFKA_CHUNK_MESSAGES = 50_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options` apply to both reader and writer.

    `partitions` is only used when starting from committed offsets, which must list every partition.
    `producer_options` configure `kafka-python`, used to checkpoint progress while sending a file.
    """

    servers: str
    name: str = "weather-topic"
    partitions: int = 3
    options: Mapping[str, str] = field(default_factory=dict)
    producer_options: Mapping[str, object] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.batch.size": str(32 << 10),
            "kafka.linger.ms": "10",
            **self.options,
        }

    def reader_options(
        self, start: StartPosition, max_per_trigger: int | None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                start if isinstance(start, str) else self._offsets_json(start)
            ),
            "failOnDataLoss": "false",
        }
        if max_per_trigger:
            options["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return {**options, **self.options}

    def publish(self, messages: DataFrame) -> None:
        values = messages.select(F.col("payload").alias("value"))
        values.write.format("kafka").options(**self.writer_options()).save()

    def sender(self, spark: SparkSession) -> KafkaSender | None:
        """Return a sender that confirms delivery, or None if `kafka-python` is not installed."""
        if not importlib.util.find_spec("kafka"):
            return None
        producer_config = {
            "bootstrap_servers": self.servers.split(","),
            "acks": "all",
            "batch_size": 32 << 10,
            "linger_ms": 10,
            **self.producer_options,
        }
        open_producer = partial(
            importlib.import_module("kafka").KafkaProducer, **producer_config
        )
        return KafkaSender(open_producer, self.name, _KAFKA_CHUNK_MESSAGES)

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options("earliest", None)
        return from_kafka(spark.read.format("kafka").options(**options).load())

    def subscribe(
        self, spark: SparkSession, start: StartPosition, max_per_trigger: int | None
    ) -> DataFrame:
        options = self.reader_options(start, max_per_trigger)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def _offsets_json(self, committed_offsets: DataFrame) -> str:
        offsets = dict(
            committed_offsets.select("topic_partition", "next_offset").collect()
        )
        n_partitions = max(self.partitions, max(offsets, default=0) + 1)
        return json.dumps(
            {self.name: dict.fromkeys(range(n_partitions), _EARLIEST_OFFSET) | offsets}
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a folder of Parquet segments, each with up to `segment_messages` messages.

    Each publishing task writes to its own topic partition, so publishers need no coordination.
    """

    path: str
    segment_messages: int = 5_000

    def publish(self, messages: DataFrame) -> None:
        self.write_segments(_with_offsets(messages), self.path)

    def sender(self, spark: SparkSession) -> SegmentSender:
        """Return a sender for tasks that need delivery confirmation."""
        folder = Folder(spark, self.path)
        folder.create()
        return SegmentSender(folder.for_tasks(), folder.path, self.segment_messages)

    def write_segments(self, messages: DataFrame, path: str) -> None:
        """Append messages that already have offsets assigned."""
        options = {"maxRecordsPerFile": self.segment_messages, **append_options()}
        messages.write.options(**options).mode("append").parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(escape_glob(self.path))

    def origins(self, spark: SparkSession) -> DataFrame:
        """Return each message's `file_name` and `record_no`; null unless sent by a `sender`."""
        reader = spark.read.schema("file_name string, record_no bigint")
        return reader.parquet(escape_glob(self.path))

    def end_offsets(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Resolve 'latest' to explicit offsets. The first call persists them to `offsets_path`, so
        a restarted stream doesn't skip messages that arrived while it was down."""
        Folder(spark, self.path).create()
        next_offset = (F.max("topic_offset") + 1).alias("next_offset")
        latest_offsets = self.read(spark).groupBy("topic_partition").agg(next_offset)
        IdempotentAppender(spark, offsets_path).append(
            "start", latest_offsets.write.parquet
        )
        return spark.read.schema(latest_offsets.schema).parquet(
            escape_glob(offsets_path)
        )

    def subscribe(
        self, spark: SparkSession, start: StartPosition, max_per_trigger: int | None
    ) -> DataFrame:
        if isinstance(start, str) and start != "earliest":
            raise ValueError(
                f"A folder topic starts at 'earliest' or end_offsets, not {start!r}"
            )
        if escape_glob(self.path) != self.path:
            raise ValueError(
                f"Spark would stream each segment several times from {self.path}"
            )
        Folder(spark, self.path).create()
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", "36500d")
        if max_per_trigger:
            max_segments = max(1, max_per_trigger // self.segment_messages)
            reader = reader.option("maxFilesPerTrigger", max_segments)
        messages = reader.parquet(self.path)
        if isinstance(start, str):
            return messages
        return (
            messages.join(materialize(start), "topic_partition", "left")
            .filter("next_offset IS NULL OR topic_offset >= next_offset")
            .select(*messages.columns)
        )


Topic = KafkaTopic | FolderTopic


def open_topic(uri: str) -> Topic:
    """Parse `kafka://host:port[,host:port]/name[?partitions=n]`; any other URI is a folder."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri)
    uri, _, query = uri.removeprefix("kafka://").partition("?")
    servers, _, name = uri.partition("/")
    partitions = int(dict(parse_qsl(query)).get("partitions", KafkaTopic.partitions))
    return KafkaTopic(servers, name or KafkaTopic.name, partitions)


def publish_messages(messages: DataFrame, topic: Topic) -> None:
    """Publish each `payload` as one message without a key."""
    topic.publish(messages)


def read_messages(
    spark: SparkSession,
    topic: Topic,
    start: StartPosition = "earliest",
    max_per_trigger: int | None = MESSAGES_PER_BATCH,
    checkpoint: str | None = None,
) -> DataFrame:
    """Read the topic as a stream with at most `max_per_trigger` messages per micro-batch.

    `start` applies only to the stream's first run, and offsets the topic no longer retains are
    skipped. With 'latest', pass the stream's `checkpoint`: the end offsets are saved there
    immediately, so a restart misses no new messages, even if none had been consumed yet.
    """
    # Spark's Kafka source already saves its initial offsets in the checkpoint.
    if (
        checkpoint
        and isinstance(topic, FolderTopic)
        and start in ("earliest", "latest")
    ):
        checkpoint_dir = Folder(spark, checkpoint)
        is_first_run = not checkpoint_dir.exists("metadata")
        skip_backlog = checkpoint_dir.exists("start") or (
            start == "latest" and is_first_run
        )
        start = (
            topic.end_offsets(spark, checkpoint_dir / "start")
            if skip_backlog
            else "earliest"
        )
    return topic.subscribe(spark, start, max_per_trigger)


def bulk_intake(spark: SparkSession) -> int:
    """Return the messages per batch for processing a backlog: enough to keep every core busy, but
    few enough to cache a batch and limit the work lost on failure."""
    return 4 * get_parallelism(spark) * BULK_SEGMENT_MESSAGES


def catch_up_batch_size(spark: SparkSession, topic: FolderTopic, at_least: int) -> int:
    """Return the batch size that drains `topic` in `CATCH_UP_BATCHES`, up to `bulk_intake`.

    Every batch, however small, commits its progress and adds or rewrites a file in each partition
    it touches. At a live stream's batch size, that overhead would dominate on a large backlog.
    """
    Folder(spark, topic.path).create()
    segments_per_batch = math.ceil(
        count_input_files(topic.read(spark)) / CATCH_UP_BATCHES
    )
    return max(
        at_least, min(segments_per_batch * topic.segment_messages, bulk_intake(spark))
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message schema used by the jobs."""
    return records.selectExpr(
        "bigint(partition) AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS sent_at",
        "value AS payload",
    )


def _with_offsets(messages: DataFrame) -> DataFrame:
    first_partition = secrets.randbits(39) << 24
    return messages.selectExpr(
        f"{first_partition}L + spark_partition_id() AS topic_partition",
        f"monotonically_increasing_id() & {(1 << 33) - 1} AS topic_offset",
        "current_timestamp() AS sent_at",
        "payload",
    )
