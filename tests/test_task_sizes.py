"""Tests that task count, not task size, scales with row count. All test data is synthetic."""

import datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationlake import session
from stationlake.operators.frames import create_local_dataframe
from stationlake.operators.running import with_running
from stationlake.queries import recovery, reports, sandbox, science, topic, upkeep
from stationlake.schema import BATCH_COLUMN, MESSAGE_SCHEMA, PARTITION_KEYS
from stationlake.sources import line_writer, senders, transfer
from stationlake.table import clustering, writes
from stationlake.table.partitions import rows_per_partition
from tests.builders import (
    NOON,
    to_multiset,
    messages,
    make_observation,
    observations,
    payload,
)

YEAR_DATES = [
    datetime.date(2016, 1, 1) + datetime.timedelta(days=n) for n in range(366)
]
ROWS = [
    make_observation(date=day, temperature_max=5.0, precipitation=1.0)
    for day in YEAR_DATES
]


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("year")
    observations(spark, ROWS).coalesce(1).write.parquet(
        str(snapshot_dir / "weather_data.parquet")
    )
    messages(spark, [payload()]).write.parquet(
        str(snapshot_dir / "topic_messages.parquet")
    )
    return str(snapshot_dir)


@pytest.fixture
def n_tasks(spark, monkeypatch) -> int:
    """Lower `ROWS_PER_TASK` so `ROWS` needs multiple tasks per core, and return the task count."""
    monkeypatch.setattr(
        session, "ROWS_PER_TASK", len(ROWS) // (2 * session.get_parallelism(spark)) or 1
    )
    return session.num_tasks_for_rows(len(ROWS))


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    write_chunks = transfer.write_chunks

    def write_chunks_with_size_check(output_dir):
        write = write_chunks(output_dir)

        def check_batch_size(batch):
            assert batch.nbytes < 4 << 20
            return batch

        return lambda batches: write(map(check_batch_size, batches))

    monkeypatch.setattr(transfer, "write_chunks", write_chunks_with_size_check)
    lines_df = spark.range(100_000).selectExpr(
        "'a.csv' AS file_name", "id AS line_no", "repeat('x', 99) AS line"
    )
    with session.session_options(spark, {"spark.sql.shuffle.partitions": 1}):
        line_writer.write_files(lines_df, str(tmp_path / "raw"))
    assert (tmp_path / "raw" / "a.csv").read_bytes() == (b"x" * 99 + b"\n") * 100_000


def test_clustering_task_count_scales_with_row_count(spark, database, n_tasks):
    df = observations(
        spark,
        [*ROWS, *ROWS[:40], make_observation(date=None), make_observation(None, None)],
    )
    clustered = clustering.cluster_by_station(
        df.drop(BATCH_COLUMN), database, "copy", 5
    )
    assert (
        len({row.file.split("-")[1] for row in clustered.ranges().collect()}) >= n_tasks
    )
    station_stats = to_multiset(
        clustering.summarize_station_files(clustered),
        "station_id",
        "n_rows",
        "n_days",
        "last_date",
    )
    assert station_stats == {("S1", 407, 366, YEAR_DATES[-1]): 1, (None, 1, 0, None): 1}


# Each case is (query, aggregate expression over its result, expected value).
ANALYSIS_CASES = [
    (reports.stuck_sensor_runs, "sum(n_days)", 366),
    (science.rolling_station_weather, "sum(rain_year_to_date)", sum(range(367))),
]


@pytest.mark.parametrize("query, total, expected", ANALYSIS_CASES)
def test_analysis_shuffle_partitions_scale_with_row_count(
    spark, snapshot, n_tasks, query, total, expected
):
    original_conf = spark.conf.getAll
    result_df = query(spark, snapshot)
    assert (
        int(result_df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= n_tasks
    )
    assert result_df.agg(F.expr(total)).first()[0] == expected
    assert spark.conf.getAll == original_conf


def test_sender_releases_each_chunk_before_buffering_the_next(tmp_path, monkeypatch):
    monkeypatch.setattr(
        senders.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    filesystem = pa.fs.SubTreeFileSystem(str(tmp_path), pa.fs.LocalFileSystem())
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_batches():
        for _ in range(16):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch(
                {"file_name": ["a"], "split": [0], "payload": [bytes(1 << 20)]}
            )

    sender = senders.SegmentSender(filesystem, str(tmp_path), chunk_messages=8)
    splits = {("a", 0): senders.Split(0, 0, 8, [])}
    assert not list(
        senders.send_records(sender, filesystem, splits, generate_batches())
    )
    assert len(list(tmp_path.glob("*.parquet"))) == 2
    assert max(allocated_bytes) < 10 << 20


def test_write_task_count_scales_with_row_count(spark, n_tasks):
    df = observations(
        spark, [{**row, "country_code": f"X{n}"} for n, row in enumerate(ROWS)]
    )
    counts = rows_per_partition(df, PARTITION_KEYS)
    repartitioned_df = writes.repartition_for_write(
        df, counts, writes.target_file_counts(counts)
    )
    assert repartitioned_df.rdd.getNumPartitions() == n_tasks


MAINTENANCE_JOBS = [
    upkeep.compact_named_partition,
    upkeep.compact_worst_partitions,
    recovery.coordinate_table_writers,
    upkeep.maintain_table,
]


@pytest.mark.parametrize("query", MAINTENANCE_JOBS)
def test_restoring_a_large_year_uses_multiple_tasks(
    spark, snapshot, n_tasks, monkeypatch, query
):
    rows_per_task = []

    def append_partitioned_spy(df, path):
        rows_per_task.extend(to_multiset(df.select(F.spark_partition_id())).values())
        writes.append_partitioned(df, path)

    monkeypatch.setattr(sandbox, "append_partitioned", append_partitioned_spy)
    query(spark, snapshot)
    assert sum(rows_per_task) == len(ROWS)
    assert max(rows_per_task) < len(ROWS) / 2


def test_topic_is_split_into_thirds_without_sorting_payloads(spark, monkeypatch):
    sorted_columns = set()

    def with_running_spy(df, *args, **kwargs):
        sorted_columns.update(df.columns)
        return with_running(df, *args, **kwargs)

    monkeypatch.setattr(topic, "with_running", with_running_spy)
    # Topic partition n holds n messages, with wide gaps between their offsets.
    positions = [(n, index) for n in (1, 2, 3, 7, 8) for index in range(n)]
    rows = [(n, index * 50_000, NOON, payload(tmax=index)) for n, index in positions]
    splits = topic._split_into_thirds(
        create_local_dataframe(spark, rows[::-1], MESSAGE_SCHEMA)
    )

    for split_index, split_df in enumerate(splits):
        assert split_df.columns == [
            "topic_partition",
            "topic_offset",
            "sent_at",
            "payload",
        ]
        assert to_multiset(split_df, "topic_partition", "topic_offset", "payload") == {
            (n, index * 50_000, payload(tmax=index)): 1
            for n, index in positions
            if split_index * n // 3 <= index < (split_index + 1) * n // 3
        }
    assert sorted_columns == {"topic_partition", "topic_offset"}
