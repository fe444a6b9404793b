"""Tests for resuming publishing mid-file and rolling back loads, using synthetic records."""

import json
import sys
import uuid
from collections import Counter
from concurrent.futures import Future
from functools import partial
from importlib.machinery import ModuleSpec
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from stationlake.operators.frames import create_local_dataframe
from stationlake.plans import rollback
from stationlake.plans.publish import PublishingStopped, resume_publishing
from stationlake.queries.readback import published
from stationlake.session import session_options
from stationlake.sources import senders
from stationlake.sources.files import MULTILINE_CELLS_CONF
from stationlake.sources.ledger import PROGRESS_SCHEMA, Ledger
from stationlake.sources.outages import TopicWithOutage
from stationlake.sources.topic import FolderTopic, KafkaTopic, read_messages
from stationlake.streaming.runner import Run
from stationlake.streaming.to_table import stream_to_table
from stationlake.table.catalog import scan_table
from stationlake.table.file_swap import FileSwap
from tests.builders import (
    BAD_LINE,
    HEADER,
    to_multiset,
    write_source_files,
    make_observation,
    record,
    store,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_RECORDS = 900
STATIONS = [f"S{i}" for i in range(N_RECORDS)]
EXPECTED_STATION_COUNTS = Counter((station,) for station in STATIONS)


class FileProducer:
    """Fake Kafka producer. Each flush writes a newline-delimited file of messages to `folder`."""

    def __init__(self, folder: Path):
        self._folder, self._waiting = folder, []

    def send(self, topic: str, value: bytes):
        self._waiting.append((value, future := Future()))
        return SimpleNamespace(get=partial(future.result, timeout=0))

    def flush(self) -> None:
        (self._folder / uuid.uuid4().hex).write_bytes(
            b"\n".join(v for v, _ in self._waiting)
        )
        while self._waiting:
            self._waiting.pop()[1].set_result(None)

    def close(self) -> None:
        self._waiting.clear()


@pytest.fixture
def raw(tmp_path) -> str:
    """Write a file of valid records mixed with malformed, header and blank lines.

    A run of malformed lines aborts the file after the last expected record.
    """
    noise = {3: [BAD_LINE], 7: [HEADER, ""]}
    body = [
        line
        for n, s in enumerate(STATIONS)
        for line in (record(s), *noise.get(n % 9, ()))
    ]
    return write_source_files(
        tmp_path / "raw", {"a.csv": [HEADER, *body, *[BAD_LINE] * 100, record("LATE")]}
    )


@pytest.fixture
def progress(tmp_path) -> str:
    return str(tmp_path / "progress")


def override_split_size(spark, n_bytes: int):
    return session_options(spark, {"spark.sql.files.maxPartitionBytes": n_bytes})


def n_saved(spark, progress: str) -> int:
    return sum(row.record_count for row in Ledger(spark, progress).progress().collect())


def publish_until_outage(spark, raw: str, topic: FolderTopic, progress: str) -> None:
    with override_split_size(spark, 10_000), pytest.raises(
        PublishingStopped, match="planned outage"
    ):
        resume_publishing(
            spark, raw, TopicWithOutage(FolderTopic(topic.path, 20), 2), progress
        )


def test_mid_file_resume_with_different_split_size_sends_no_duplicates(
    spark, raw, root
):
    topic = FolderTopic(f"{root}/topic")
    progress = f"{root}/progress"
    publish_until_outage(spark, raw, topic, progress)
    ranges = Ledger(spark, progress).sent_ranges().collect()
    assert len(ranges) > 3
    checkpointed = [
        station
        for row in ranges
        for station in STATIONS[row.first_record : row.end_record]
    ]
    assert to_multiset(published(spark, topic), "ghcn_din") == Counter(
        zip(checkpointed)
    )

    with override_split_size(spark, 7_000):
        assert (
            resume_publishing(spark, raw, topic, progress).first().status == "aborted"
        )
    assert to_multiset(published(spark, topic), "ghcn_din") == EXPECTED_STATION_COUNTS
    assert to_multiset(Ledger(spark, progress).sent_ranges()) == {
        ("a.csv", 0, 0, N_RECORDS): 1
    }


@pytest.mark.parametrize("max_unsaved", [50, 3])
def test_kafka_resume_duplicates_only_uncheckpointed_records(
    spark, raw, progress, tmp_path, max_unsaved
):
    (broker_dir := tmp_path / "broker").mkdir()
    sender = senders.KafkaSender(partial(FileProducer, broker_dir), "topic", 10_000)
    topic = SimpleNamespace(sender=lambda _: sender)

    def count_received() -> Counter:
        lines = (
            line
            for path in broker_dir.iterdir()
            for line in path.read_bytes().splitlines()
        )
        return Counter((json.loads(line)["ghcn_din"],) for line in lines)

    with override_split_size(spark, 10_000), pytest.raises(PublishingStopped):
        resume_publishing(
            spark, raw, TopicWithOutage(topic, 4), progress, max_unsaved=max_unsaved
        )
    n_sent = count_received().total()
    n_checkpointed = n_saved(spark, progress)
    assert 0 < n_checkpointed < n_sent <= n_checkpointed + max_unsaved

    resume_publishing(spark, raw, topic, progress)
    assert count_received().keys() == EXPECTED_STATION_COUNTS.keys()
    assert count_received().total() == N_RECORDS + n_sent - n_checkpointed


def test_frequent_checkpointing_does_not_add_spark_jobs(spark, raw, tmp_path):
    def count_jobs(segment_messages: int) -> int:
        job_group = uuid.uuid4().hex
        topic = FolderTopic(str(tmp_path / job_group), segment_messages)
        spark.sparkContext.setJobGroup(job_group, "counted")
        resume_publishing(spark, raw, topic, str(tmp_path / f"{job_group}-progress"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert (
        0 < count_jobs(segment_messages=5) <= count_jobs(segment_messages=N_RECORDS) + 2
    )


@pytest.mark.parametrize("dies_at", ["announce", "confirm"])
def test_retried_task_resumes_from_journal(
    spark, tmp_path, progress, monkeypatch, dies_at
):
    topic = FolderTopic(f"{tmp_path}/topic", 2)
    journals = Ledger(spark, progress).new_journals()
    batch = pa.record_batch(
        {"file_name": ["a"] * 7, "split": [0] * 7, "payload": [b"{}"] * 7}
    )
    splits = {
        ("a", 0): senders.Split(first_record=10, attempt=0, share=2, sent=[(0, 11)])
    }
    run_task = partial(
        senders.send_records, topic.sender(spark), journals.for_tasks(), splits
    )
    monkeypatch.setattr(
        senders.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    original_method = getattr(senders.Journal, dies_at)

    def fail_on_second_chunk(journal, chunk, *args):
        if chunk[0].first_record < 13 or args:
            original_method(journal, chunk, *args)
        if chunk[0].first_record == 13:
            raise SystemExit("the executor is lost")

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(senders.Journal, dies_at, fail_on_second_chunk)
        list(run_task([batch]))
    truncated_file = (
        Path(journals.path.removeprefix("file:")) / "task-0" / "cut-off.json"
    )
    truncated_file.write_text(
        '{"file_name": "a", "attempt": 0, "first_record": 0, "end_record": 17, "pro'
    )
    assert (
        n_saved(spark, progress)
        == topic.read(spark).count()
        == (2, 4)[dies_at == "confirm"]
    )

    assert not list(run_task([batch]))
    assert to_multiset(topic.origins(spark), "record_no") == {
        (record_no,): 1 for record_no in range(11, 17)
    }


def test_resume_handles_multiline_records(spark, tmp_path, progress):
    lines = [
        record(s).replace("ALPHA", '"TWO\nLINES"', n % 2)
        for n, s in enumerate(STATIONS)
    ]
    raw = write_source_files(tmp_path / "raw", {"a": [HEADER, *lines]})
    topic = FolderTopic(str(tmp_path / "topic"))
    with session_options(spark, {MULTILINE_CELLS_CONF: True}):
        publish_until_outage(spark, raw, topic, progress)
        resume_publishing(spark, raw, topic, progress)
    assert to_multiset(published(spark, topic), "ghcn_din") == EXPECTED_STATION_COUNTS


def test_kafka_sender_uses_python_client_when_available(spark, monkeypatch):
    client = SimpleNamespace(KafkaProducer=dict, __spec__=ModuleSpec("kafka", None))
    monkeypatch.setitem(sys.modules, "kafka", client)
    sender = KafkaTopic("a:1,b:2", producer_options={"retries": 3}).sender(spark)
    expected = {"bootstrap_servers": ["a:1", "b:2"], "acks": "all", "retries": 3}
    assert {key: sender._open_producer()[key] for key in expected} == expected


def test_falls_back_to_batch_publish_without_python_client(
    spark, raw, progress, tmp_path
):
    folder_topic = FolderTopic(str(tmp_path / "topic"))
    topic = SimpleNamespace(sender=lambda _: None, publish=folder_topic.publish)
    Ledger(spark, progress).save_progress(
        create_local_dataframe(spark, [("a.csv", 800)], PROGRESS_SCHEMA)
    )
    resume_publishing(spark, raw, topic, progress)
    assert to_multiset(published(spark, folder_topic), "ghcn_din") == Counter(
        zip(STATIONS[800:])
    )


def test_rolled_back_load_restarts_from_beginning(
    spark, table, raw, progress, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    run = Run(str(tmp_path / "checkpoint"), None)
    store(table, [make_observation("S0")])
    publish_until_outage(spark, raw, topic, progress)
    stream_to_table(read_messages(spark, topic, max_per_trigger=None), table, run)
    n_sent = n_saved(spark, progress)

    removed = rollback.roll_back_loads(table, raw, progress).collect()
    assert sum(row.n_removed for row in removed) == n_sent
    assert scan_table(table).count() == 1 and n_saved(spark, progress) == 0

    resume_publishing(spark, raw, topic, progress)
    stream_to_table(read_messages(spark, topic, max_per_trigger=None), table, run)
    assert rollback.roll_back_loads(table, raw, progress).isEmpty()
    assert to_multiset(
        scan_table(table), "station_id"
    ) == EXPECTED_STATION_COUNTS + Counter({("S0",): 1})
    rollback.roll_back_loads(table, raw, progress, ["a.csv"])
    assert scan_table(table).count() == 1


@pytest.mark.parametrize(
    "step",
    [(rollback, "remove_observations"), (FileSwap, "swap_in"), (FileSwap, "close")],
)
def test_retried_rollback_does_not_delete_records_twice(
    spark, table, tmp_path, progress, monkeypatch, step
):
    raw = write_source_files(
        tmp_path / "raw", {"a": [HEADER, *["S1;2016-01-02;;;;;;;;XA"] * 3]}
    )
    store(table, [make_observation()] * 5)
    progress_df = create_local_dataframe(
        spark, [("a", 2), ("absent", 10**18)], PROGRESS_SCHEMA
    )
    Ledger(spark, progress).save_progress(progress_df)

    def fail(*_):
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*step, fail)
        rollback.roll_back_loads(table, raw, progress)
    rollback.roll_back_loads(table, raw, progress)
    assert scan_table(table).count() == 3
