"""Publish a file's records from the tasks that read it, checkpointing progress incrementally.

Each task persists a journal of the record ranges it has sent and rewrites it after every chunk of
messages, so checkpointing needs neither a Spark job nor coordination between tasks. Like
`transfer`, this module is pickled by value and imports nothing from the package.
"""

import json
import secrets
import sys
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 64 << 20


class Split(NamedTuple):
    """Metadata a task needs to process one input split."""

    first_record: int
    attempt: int
    # Maximum number of its records that may be sent between checkpoints.
    share: int
    # Record ranges of the file already sent by previous job runs.
    sent: list[tuple[int, int]]


class Run(NamedTuple):
    """Message payloads for a contiguous range of records in one file."""

    file_name: str
    split: Split
    first_record: int
    payloads: pa.Array

    @property
    def end_record(self) -> int:
        return self.first_record + len(self.payloads)

    def between(self, start: int, end: int) -> "Run":
        payloads = self.payloads[start - self.first_record : end - self.first_record]
        return self._replace(first_record=start, payloads=payloads)


class Journal:
    """Log of the record ranges sent by one task, stored as JSON Lines in a per-task subfolder.

    An entry with a `proof` is committed only if that file exists. Each version is a new file, and
    the previous one is deleted only after the write completes, so a crash leaves a valid version.
    """

    def __init__(
        self, folder: fs.FileSystem, task_id: int, is_committed: Callable[[str], bool]
    ):
        self._folder = folder
        self._subfolder = f"task-{task_id}"
        self._version = None
        self._entries: dict[tuple[str, int], dict] = {}
        folder.create_dir(self._subfolder)
        self.earlier: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for entry in self._of_earlier_attempts():
            if not entry["proof"] or is_committed(entry["proof"]):
                sent_range = entry["first_record"], entry["end_record"]
                self.earlier[entry["file_name"]].append(sent_range)

    def announce(self, chunk: list[Run], marker: str) -> None:
        """Log write-ahead entries for `chunk`, committed as soon as the `marker` file exists."""
        self._save(
            [
                *self._entries.values(),
                *(_build_journal_entry(run, marker) for run in chunk),
            ]
        )

    def confirm(self, chunk: list[Run]) -> None:
        for run in chunk:
            entry = self._entries.pop(
                (run.file_name, run.first_record), None
            ) or _build_journal_entry(run, None)
            self._entries[run.file_name, run.end_record] = {
                **entry,
                "end_record": run.end_record,
            }
        self._save(self._entries.values())

    def _save(self, entries: Iterable[dict]) -> None:
        version_path = f"{self._subfolder}/{uuid.uuid4().hex}.json"
        with self._folder.open_output_stream(version_path) as writer:
            writer.write(
                "".join(json.dumps(entry) + "\n" for entry in entries).encode()
            )
        if self._version:
            self._folder.delete_file(self._version)
        self._version = version_path

    def _of_earlier_attempts(self) -> Iterator[dict]:
        for file_info in self._folder.get_file_info(fs.FileSelector(self._subfolder)):
            with self._folder.open_input_stream(file_info.path) as reader:
                for line in reader.read().splitlines():
                    with suppress(json.JSONDecodeError):
                        yield json.loads(line)


class SegmentSender:
    """Writes each chunk to a folder topic as one segment that identifies its source records.

    The segment is published atomically and doubles as its own commit marker, so no record is ever
    sent without being checkpointed.
    """

    is_exact = True

    def __init__(self, folder: fs.FileSystem, path: str, chunk_messages: int):
        self._folder = folder
        self._path = path
        self.chunk_messages = chunk_messages

    def is_proven(self, marker: str) -> bool:
        return self._folder.get_file_info(marker.rpartition("/")[2]).is_file

    @contextmanager
    def connect(self, journal: Journal) -> Iterator[Callable[[list[Run]], None]]:
        topic_partition, next_offset = secrets.randbits(63), 0

        def send(chunk: list[Run]) -> None:
            nonlocal next_offset
            segment_name, batches = f"part-{uuid.uuid4().hex}.parquet", []
            for run in chunk:
                batches.append(_to_message_batch(run, topic_partition, next_offset))
                next_offset += len(run.payloads)
            with self._folder.open_output_stream(f".{segment_name}") as writer:
                pq.write_table(pa.Table.from_batches(batches), writer)
            journal.announce(chunk, f"{self._path}/{segment_name}")
            self._folder.move(f".{segment_name}", segment_name)

        yield send


class KafkaSender:
    """Sends each chunk with a `kafka-python` producer and waits for all acknowledgements."""

    is_exact = False

    def __init__(
        self, open_producer: Callable[[], object], topic: str, chunk_messages: int
    ):
        self._open_producer = open_producer
        self._topic = topic
        self.chunk_messages = chunk_messages

    def is_proven(self, marker: str) -> bool:
        return False

    @contextmanager
    def connect(self, journal: Journal) -> Iterator[Callable[[list[Run]], None]]:
        with closing(self._open_producer()) as producer:

            def send(chunk: list[Run]) -> None:
                payloads = (
                    payload for run in chunk for payload in run.payloads.to_pylist()
                )
                futures = [producer.send(self._topic, payload) for payload in payloads]
                producer.flush()
                for future in futures:
                    future.get()

            yield send


Sender = SegmentSender | KafkaSender


def send_records(
    sender: Sender,
    journal_fs: fs.FileSystem,
    splits: Mapping[tuple[str, int], Split],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send rows of `file_name`, `split` and `payload`. Each split must be complete and in order.

    A retried task sends only the records missing from its journal. Topic and journal I/O failures
    are yielded as an `error` row rather than raised, so no task is still sending when the job ends.
    """
    try:
        journal = Journal(journal_fs, TaskContext.get().partitionId(), sender.is_proven)
        runs = (
            unsent
            for run in _iter_runs(batches, splits)
            for unsent in _iter_unsent_runs(run, journal)
        )
        with sender.connect(journal) as send:
            for chunk in _chunk_runs(runs, sender.chunk_messages):
                send(chunk)
                journal.confirm(chunk)
                # Release the payloads so they don't stay in memory while the next chunk is built.
                chunk.clear()
    except OSError as error:
        yield pa.record_batch({"error": [f"{type(error).__name__}: {error}"]})


def _iter_runs(
    batches: Iterator[pa.RecordBatch], splits: Mapping[tuple[str, int], Split]
) -> Iterator[Run]:
    """Slice batches at split boundaries, numbering records from each split's `first_record`."""
    counts: Counter[tuple[str, int]] = Counter()
    for batch in filter(len, batches):
        names, offsets = batch["file_name"], batch["split"]
        changed = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in (names, offsets))
        )
        boundaries = np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = names[start].as_py(), offsets[start].as_py()
            split = splits[key]
            yield Run(
                key[0],
                split,
                split.first_record + counts[key],
                batch["payload"][start:end],
            )
            counts[key] += end - start


def _iter_unsent_runs(run: Run, journal: Journal) -> Iterator[Run]:
    cursor = run.first_record
    for sent_start, sent_end in sorted(
        [*run.split.sent, *journal.earlier[run.file_name]]
    ):
        if cursor < (gap_end := min(sent_start, run.end_record)):
            yield run.between(cursor, gap_end)
        cursor = max(cursor, sent_end)
    if cursor < run.end_record:
        yield run.between(cursor, run.end_record)


def _chunk_runs(runs: Iterable[Run], max_messages: int) -> Iterator[list[Run]]:
    """Yield chunks of at most `max_messages`, with at most `Split.share` messages per file."""
    chunk = []
    file_counts = Counter()
    n_messages = 0
    n_bytes = 0
    for run in runs:
        while len(run.payloads):
            capacity = min(
                max_messages - n_messages, run.split.share - file_counts[run.file_name]
            )
            head = run.between(
                run.first_record, min(run.first_record + capacity, run.end_record)
            )
            run = run.between(head.end_record, run.end_record)
            chunk.append(head)
            file_counts[head.file_name] += len(head.payloads)
            n_messages = n_messages + len(head.payloads)
            n_bytes = n_bytes + head.payloads.nbytes
            if len(head.payloads) == capacity or n_bytes >= _CHUNK_BYTES:
                yield chunk
                chunk = []
                file_counts = Counter()
                n_messages = 0
                n_bytes = 0
    if chunk:
        yield chunk


def _build_journal_entry(run: Run, marker: str | None) -> dict:
    return {
        "file_name": run.file_name,
        "attempt": run.split.attempt,
        "first_record": run.first_record,
        "end_record": run.end_record,
        "proof": marker,
    }


def _to_message_batch(
    run: Run, topic_partition: int, first_offset: int
) -> pa.RecordBatch:
    n = len(run.payloads)
    return pa.record_batch(
        {
            "topic_partition": pa.repeat(pa.scalar(topic_partition, pa.int64()), n),
            "topic_offset": np.arange(n) + first_offset,
            "sent_at": pa.repeat(
                pa.scalar(time.time_ns() // 1000, pa.timestamp("us", "UTC")), n
            ),
            "payload": run.payloads,
            "file_name": pa.repeat(run.file_name, n),
            "record_no": np.arange(n) + run.first_record,
        }
    )
