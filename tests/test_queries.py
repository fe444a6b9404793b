"""Test each snapshot query against its reference SQL, on provided and edge-case snapshots."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationlake.queries import (
    recovery,
    recovery_sql,
    reports,
    sandbox,
    science,
    topic,
    topic_sql,
    upkeep,
    upkeep_sql,
)
from tests.cases import EXACT_MATCH_CASES
from tests.compare import EXPORTS, assert_same, run_sql

ANALYSIS_CASES = [
    case
    for case in EXACT_MATCH_CASES
    if case[0].__module__ in (reports.__name__, science.__name__)
]
JOB_CASES = [case for case in EXACT_MATCH_CASES if case not in ANALYSIS_CASES]
NULLABLE_COLUMNS = ("station_id", "record_date", "country_code", "year", "month")


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        "query, sql", cases, ids=[query.__name__ for query, _ in cases]
    )


@pytest.fixture(autouse=True)
def several_batches(monkeypatch):
    """Lower the batch size so the smallest snapshot's 500 messages span multiple batches."""
    monkeypatch.setattr(sandbox, "INTAKE", 200)


@pytest.fixture(scope="module")
def odd_snapshot(data_dir, tmp_path_factory) -> str:
    """Build a snapshot with random null keys, duplicate rows and heavy skew towards one station."""
    snapshot_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(7)
    for name in EXPORTS:
        export = pq.read_table(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "weather_data":
            rows = export.to_pylist()
            for row in rng.sample(rows, 200):
                row[rng.choice(NULLABLE_COLUMNS)] = None
            rows += rng.sample(rows, 300)
            rows += [
                {**row, "station_id": "HOT"} for row in rng.sample(rows, len(rows) // 2)
            ]
            export = pa.Table.from_pylist(rows, export.schema)
        pq.write_table(export, snapshot_dir / f"{name}.parquet")
    return str(snapshot_dir)


@parametrize_queries(JOB_CASES)
def test_job(spark, data_dir, query, sql):
    snapshot = f"{data_dir}/sf0.001"
    assert_same(query(spark, snapshot), run_sql(snapshot, sql))


@parametrize_queries(ANALYSIS_CASES)
def test_analysis(spark, data_dir, query, sql):
    snapshot = f"{data_dir}/sf0.01"
    assert_same(query(spark, snapshot), run_sql(snapshot, sql))


@parametrize_queries(ANALYSIS_CASES)
def test_analysis_with_edge_case_rows(spark, odd_snapshot, query, sql):
    assert_same(query(spark, odd_snapshot), run_sql(odd_snapshot, sql))


def test_compaction_between_batches_preserves_rows_and_limits_file_count(
    spark, data_dir
):
    snapshot = f"{data_dir}/sf0.001"
    actual = topic.compact_between_batches(spark, snapshot).toArrow()
    assert_same(
        actual.drop_columns("n_files"), run_sql(snapshot, topic_sql.APPENDED_PARTITIONS)
    )
    assert all(1 <= n <= 10 for n in actual["n_files"].to_pylist())


def test_stored_statistics_are_exact_except_distinct_counts(spark, odd_snapshot):
    actual = upkeep.maintain_table(spark, odd_snapshot).toArrow().sort_by("column_name")
    expected = run_sql(odd_snapshot, upkeep_sql.COLUMN_STATISTICS).sort_by(
        "column_name"
    )
    assert_same(actual.drop_columns("n_distinct"), expected.drop_columns("n_distinct"))
    assert actual["n_distinct"].to_pylist() == pytest.approx(
        expected["n_distinct"].to_pylist(), 0.15, 2
    )


def test_refreshed_statistics_are_exact_except_distinct_counts(spark, odd_snapshot):
    sort_keys = [
        (key, "ascending") for key in ("country_code", "year", "month", "column_name")
    ]
    actual = (
        upkeep.refresh_stored_statistics(spark, odd_snapshot)
        .toArrow()
        .sort_by(sort_keys)
    )
    expected = run_sql(odd_snapshot, upkeep_sql.REFRESHED_STATISTICS).sort_by(sort_keys)
    assert_same(actual.drop_columns("n_distinct"), expected.drop_columns("n_distinct"))
    assert set(actual["status"].to_pylist()) == {"added", "refreshed", "kept"}
    assert actual["n_distinct"].to_pylist() == pytest.approx(
        expected["n_distinct"].to_pylist(), 0.15, 2
    )


def test_clustering_preserves_all_rows_per_station(spark, odd_snapshot):
    actual_df = upkeep.cluster_table_by_station(spark, odd_snapshot)
    spans_df = actual_df.drop("first_file", "last_file", "max_file_rows")
    assert_same(spans_df, run_sql(odd_snapshot, upkeep_sql.STATION_SPANS))


def test_resumed_publish_sends_only_uncheckpointed_records(spark, data_dir):
    snapshot = f"{data_dir}/sf0.01"
    actual = recovery.recover_interrupted_publish(spark, snapshot).toArrow()
    expected = run_sql(snapshot, recovery_sql.RECORDS_PER_FILE)
    assert_same(actual.select(expected.column_names), expected)
    file_stats = actual.to_pandas()
    assert (file_stats.n_sent_before == file_stats.n_saved).all()
    assert (file_stats.n_sent_after == file_stats.n_records - file_stats.n_saved).all()
    assert (
        (file_stats.n_saved > 0) & (file_stats.n_saved < file_stats.n_records)
    ).any()


def test_resumed_landing_transfers_only_remaining_bytes(spark, data_dir):
    snapshot = f"{data_dir}/sf0.01"
    actual = recovery.recover_interrupted_landing(spark, snapshot).collect()
    source_files = (
        run_sql(snapshot, recovery_sql.LISTED_FILE_CONTENTS).to_pydict().values()
    )
    expected = [
        (name, len(content), zlib.crc32(content))
        for name, content in zip(*source_files)
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert all(row.bytes_saved + row.bytes_resumed == row.n_bytes for row in actual)
    assert all(row.landed_at_stop == (row.bytes_resumed == 0) for row in actual)
    assert any(row.bytes_saved and row.bytes_resumed for row in actual)
