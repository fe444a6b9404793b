"""Stops a stream at its worst moment, to prove on real storage that a restart is safe."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from stationlake.streaming.runner import BatchHandler, Run, start


class PlannedStop(Exception):
    """Ends a stream on purpose."""


def stop_before_commit(stream: DataFrame, handle: BatchHandler, run: Run) -> None:
    """Lets `handle` write one batch, then stops the stream before the batch is marked done."""

    def write_then_stop(batch: DataFrame, token: str) -> None:
        handle(batch, token)
        raise PlannedStop(token)

    try:
        start(stream, write_then_stop, run).awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
