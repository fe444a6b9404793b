"""Fault injection that simulates worst-case topic outages to verify safe restarts on real storage.

Like `senders`, this module is pickled by value.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from stationlake.sources.senders import Journal, Run, Sender

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TopicWithOutage:
    """Topic wrapper that fails each task after it sends `n_chunks`, before progress is saved."""

    def __init__(self, topic, n_chunks: int):
        self._topic, self._n_chunks = topic, n_chunks

    def sender(self, spark: SparkSession) -> "_FailingSender":
        return _FailingSender(self._topic.sender(spark), self._n_chunks)


class _FailingSender:
    def __init__(self, sender: Sender, n_chunks: int):
        self._sender, self._n_chunks = sender, n_chunks
        self.is_exact = sender.is_exact
        self.is_proven = sender.is_proven
        self.chunk_messages = sender.chunk_messages

    @contextmanager
    def connect(self, journal: Journal) -> Iterator[Callable[[list[Run]], None]]:
        remaining_chunks = self._n_chunks

        def send_then_fail(chunk: list[Run]) -> None:
            nonlocal remaining_chunks
            send(chunk)
            if not (remaining_chunks := remaining_chunks - 1):
                raise ConnectionError("a planned outage of the topic")

        with self._sender.connect(journal) as send:
            yield send_then_fail
