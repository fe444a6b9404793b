"""Tests that streams process a large synthetic backlog in few micro-batches with the same results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationlake.operators.frames import create_local_dataframe
from stationlake.queries import sandbox, topic
from stationlake.sources import topic as topics
from stationlake.streaming import live_tables, revisions
from stationlake.streaming.to_table import stream_distinct
from tests.builders import (
    Feed,
    to_multiset,
    list_parquet_files,
    messages,
    make_observation,
    observations,
    payload,
)

# Each of 16 stations revises its reading once, followed by two identical malformed payloads.
PAYLOADS = [*(payload(f"S{n % 16}", tmax=n) for n in range(32)), b"{", b"{"]

# (query, expected micro-batch count, aggregate expression over the result, expected value)
STREAMING_CASES = [
    (topic.compact_between_batches, 2, "sum(n_rows)", 35),
    (topic.stream_distinct_observations, 2, "count(*)", 33),
    (topic.upsert_messages_into_table, 2, "sum(temperature_max)", sum(range(16, 32))),
    (topic.stream_to_table_keep_nulls, 2, "count_if(snow IS NULL)", 34),
    (topic.add_measure_column, 2, "count_if(wind IS NULL)", 35),
    (topic.stream_corrections, 2, "count_if(new_value = old_value + 16)", 16),
    (topic.recover_stream_after_stop, 2, "sum(n_rows)", 34),
    (topic.stream_station_sessions, 2, "count_if(n_messages = 2)", 16),
    (topic.stream_messages_to_table, 2, "count(*)", 34),
    (topic.stream_from_latest, 4, "sum(n_rows)", 23),
    (topic.stream_dead_letters, 2, "count_if(reason = 'broken')", 2),
    (topic.stream_intake_windows, 2, "sum(n_messages)", 34),
    (topic.consume_from_committed_offsets, 2, "count(*)", 30),
    (topic.stream_latest_per_station, 2, "sum(temperature_max)", sum(range(16, 32))),
]


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("backlog")
    tables = {
        "weather_data": observations(spark, [make_observation("STORED")]),
        "topic_messages": messages(spark, PAYLOADS),
        "committed_offsets": create_local_dataframe(
            spark, [(0, 4)], "topic_partition long, next_offset long"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(snapshot_dir / f"{name}.parquet"))
    return str(snapshot_dir)


@pytest.mark.parametrize(
    "query, n_batches, total, expected",
    STREAMING_CASES,
    ids=[case[0].__name__ for case in STREAMING_CASES],
)
def test_processes_backlog_in_few_micro_batches(
    spark, snapshot, monkeypatch, query, n_batches, total, expected
):
    runs, original_drain = [], sandbox.Sandbox.drain

    def drain_spy(self):
        runs.append(original_drain(self))
        return runs[-1]

    monkeypatch.setattr(sandbox, "INTAKE", 8)
    monkeypatch.setattr(sandbox.Sandbox, "drain", drain_spy)
    assert query(spark, snapshot).agg(F.expr(total)).first()[0] == expected
    commits_dir = Path(runs[0].checkpoint.removeprefix("file:"), "commits")
    assert len(list(commits_dir.glob("[0-9]*"))) == n_batches


def test_catch_up_batch_size_has_lower_and_upper_bounds(spark, tmp_path, monkeypatch):
    backlog_topic = topics.FolderTopic(str(tmp_path / "topic"), segment_messages=2)
    assert topics.catch_up_batch_size(spark, backlog_topic, at_least=4) == 4
    backlog_topic.write_segments(
        messages(spark, PAYLOADS).coalesce(1), backlog_topic.path
    )
    assert topics.catch_up_batch_size(spark, backlog_topic, at_least=4) == 18
    monkeypatch.setattr(topics, "bulk_intake", lambda spark: 10)
    assert topics.catch_up_batch_size(spark, backlog_topic, at_least=4) == 10


def test_uses_rocksdb_state_store_in_any_session(spark, table, tmp_path):
    source_topic = Feed(spark, tmp_path)
    source_topic.send(payload())
    [state_operator] = stream_distinct(
        source_topic.stream(), table, source_topic.run
    ).lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)


def test_writes_one_year_of_revisions_with_multiple_tasks(spark, database, tmp_path):
    source_topic = Feed(spark, tmp_path)
    dates = [f"2016-{month}-2" for month in range(1, 13)]
    source_topic.send(
        *(payload(date=date, tmax=reading) for reading in (1, 2) for date in dates)
    )
    revisions.stream_revision_history(
        source_topic.stream(), database, "live", source_topic.run
    )
    task_ids = {
        path.name.split("-")[1] for path in list_parquet_files(database.location)
    }
    assert len(task_ids) >= min(2, spark.sparkContext.defaultParallelism)
    corrections_df = revisions.detect_corrections(
        live_tables.read_live_table(database, "live")
    )
    assert to_multiset(corrections_df, "old_value", "new_value") == {(1, 2): 12}
