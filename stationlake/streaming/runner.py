"""Runner for micro-batch jobs whose output must stay correct when batches are replayed."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationlake.session import (
    ROCKSDB_PROVIDER,
    STATE_STORE_PROVIDER_CONF,
    listing_options,
    session_options,
)
from stationlake.sources.scratch import scratch_scope
from stationlake.sources.storage import Folder

TRIGGER_SECONDS = 10

_STATE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

BatchHandler = Callable[[DataFrame, str], None]
"""Takes a batch and its idempotency token, which is unique per job and batch and stable on replay."""


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and state settings for a streaming query.

    With `trigger_seconds=None`, the query processes all available data and stops. `state_partitions`
    only takes effect on the first start, and defaults to the session's shuffle partitions.
    """

    checkpoint: str
    trigger_seconds: float | None = TRIGGER_SECONDS
    state_partitions: int | None = None


def start(
    stream: DataFrame, handler: BatchHandler, run: Run, output_mode: str = "append"
) -> StreamingQuery:
    """Start the stream or resume from its checkpoint. An `availableNow` run blocks until done.

    An error in `handler` stops the job, and the batch is replayed on restart. State grows with the
    number of keys, so it is kept in RocksDB unless the session or checkpoint sets another provider.
    """
    spark = stream.sparkSession
    job_id = _get_or_create_job_id(Folder(spark, f"{run.checkpoint}/job"))

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, f"{job_id}-{batch_id}")

    def start_query(**trigger_options) -> StreamingQuery:
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .trigger(**trigger_options)
        )
        partition_conf = (
            {_STATE_PARTITIONS_CONF: run.state_partitions}
            if run.state_partitions
            else {}
        )
        state_store_conf = {
            STATE_STORE_PROVIDER_CONF: spark.conf.get(STATE_STORE_PROVIDER_CONF, None)
            or ROCKSDB_PROVIDER
        }
        with session_options(spark, partition_conf | state_store_conf):
            return writer.start(checkpointLocation=run.checkpoint)

    if run.trigger_seconds is not None:
        return start_query(
            processingTime=f"{round(run.trigger_seconds * 1000)} milliseconds"
        )
    with session_options(spark, listing_options(spark)):
        query = start_query(availableNow=True)
        query.awaitTermination()
    return query


def _get_or_create_job_id(folder: Folder) -> str:
    """Return a job ID tied to the checkpoint, since batch IDs reset with a new checkpoint."""
    if not folder.names():
        folder.create(uuid.uuid4().hex)
    return folder.names()[0]
