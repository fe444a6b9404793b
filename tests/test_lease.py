"""Tests for table leases: mutual exclusion, side-effect-free reads and fencing stalled writers."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationlake.plans.lake import maintain_table
from stationlake.queries.sandbox import open_in_new_session
from stationlake.sources.storage import Folder
from stationlake.streaming.sinks import TableSink
from stationlake.table import (
    compaction,
    file_swap,
    lease,
    partitions,
    repairs,
    rewrite,
    snapshots,
)
from stationlake.table.added_measures import add_measure
from stationlake.table.catalog import scan_table
from stationlake.table.files import collect_file_names, list_data_files, retired_folder
from stationlake.table.rewrite import RewriteError, append_rows
from stationlake.table.sql import query_table
from tests.builders import to_multiset, file_counts, make_observation, observations
from tests.test_table import (
    MARCH_PARTITION,
    NULL_DATE_PARTITION,
    write_fragmented_partitions,
)


@pytest.fixture
def new_row(spark):
    return observations(spark, [make_observation("NEW", "2016-03-02")])


def list_stored_paths(table) -> set[Path]:
    return set(Path(table.location.removeprefix("file:")).parent.rglob("*"))


def run_in_thread(job, *args):
    """Run a job in a separate thread, which does not inherit the caller's active leases."""
    with ThreadPoolExecutor(1) as pool:
        return pool.submit(job, *args).result()


def test_lease_serializes_concurrent_writers(table):
    writer_lock, fencing_tokens = threading.Lock(), []

    def write(_) -> None:
        with lease.leased(table) as active_lease:
            assert writer_lock.acquire(blocking=False)
            fencing_tokens.append(active_lease.fence)
            time.sleep(0.005)
            writer_lock.release()

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, range(40)))
    assert fencing_tokens == sorted(set(fencing_tokens)) and not lease.is_leased(table)


def test_lease_is_renewed_while_held(table):
    no_wait_table = open_in_new_session(table, {lease.WAIT_SECONDS_CONF: 0})
    with lease.leased(open_in_new_session(table, {lease.LEASE_SECONDS_CONF: 2})):
        time.sleep(2.5)
        with pytest.raises(lease.TableBusy):
            lease.acquire(no_wait_table)
    assert lease.acquire(no_wait_table).fence == 2


def test_all_write_operations_require_lease(table, new_row, tmp_path):
    write_fragmented_partitions(table)
    snapshots.take_snapshot(table, "first")
    lease.acquire(table)
    no_wait_table = open_in_new_session(table, {lease.WAIT_SECONDS_CONF: 0})
    paths_before = list_stored_paths(table)
    jobs = [
        (append_rows, no_wait_table, new_row),
        (TableSink(no_wait_table).write_batch, new_row, "token"),
        (compaction.compact_partitions, no_wait_table),
        (compaction.compact_partition, no_wait_table, *MARCH_PARTITION),
        (maintain_table, no_wait_table),
        (partitions.register_missing_partitions, no_wait_table),
        (partitions.drop_partitions, no_wait_table, [MARCH_PARTITION]),
        (repairs.deduplicate_table, no_wait_table),
        (repairs.purge_unusable_rows, no_wait_table, str(tmp_path / "archive")),
        (repairs.repair_unknown_country, no_wait_table),
        (repairs.merge_observations, no_wait_table, new_row),
        (repairs.remove_observations, no_wait_table, new_row),
        (snapshots.take_snapshot, no_wait_table, "second"),
        (snapshots.restore_snapshot, no_wait_table, "first"),
        (snapshots.expire_snapshots, no_wait_table, ["first"]),
        (add_measure, no_wait_table, "wind", "wind"),
        (
            query_table,
            no_wait_table.spark,
            f"TRUNCATE TABLE {table.name}",
            {},
            [table.name],
        ),
    ]
    for job, *args in jobs:
        with pytest.raises(lease.TableBusy):
            job(*args)
    assert list_stored_paths(table) == paths_before


def half_done_compaction(table, new_row) -> None:
    compaction.stage_compaction(table)
    partitions.truncate_partitions(table, [NULL_DATE_PARTITION])


def half_done_file_swap(table, new_row) -> None:
    files_to_retire = sorted(collect_file_names(list_data_files(table)))[:1]
    file_swap.stage_swap(table, new_row, files_to_retire)
    Folder(table.spark, table.location).hand_over(
        files_to_retire, retired_folder(table)
    )


@pytest.mark.parametrize("stall", [half_done_compaction, half_done_file_swap])
def test_reads_during_swap_are_consistent_and_have_no_side_effects(
    spark, table, new_row, stall
):
    write_fragmented_partitions(table)
    spark.sql(f"CREATE VIEW {table.database}.view_of_it AS TABLE {table.name}")
    with lease.acquire(table).in_force():
        stall(table, new_row)
    paths_before = list_stored_paths(table)
    table_name = f"{table.database}.weather_data"

    def fetch_one(statement: str) -> tuple:
        return tuple(
            query_table(spark, statement, {"name": table_name}, [table.name]).first()
        )

    assert fetch_one(
        f"SELECT count(weather_data.snow), '{table_name}' FROM {table_name.upper()};"
    ) == (34, table_name)
    assert fetch_one("WITH t AS (TABLE IDENTIFIER(:name)) SELECT count(*) FROM t") == (
        34,
    )
    assert fetch_one(f"DESCRIBE {table_name}")[0] == "station_id"
    with pytest.raises(RewriteError, match="name it directly"):
        fetch_one(f"TABLE {table.database}.view_of_it")
    assert list_stored_paths(table) == paths_before


def test_stalled_compaction_is_recovered_once_and_its_writer_is_fenced(table, new_row):
    write_fragmented_partitions(table)
    stalled_lease = lease.acquire(table)
    with stalled_lease.in_force():
        staged = compaction.stage_compaction(table)
        stalled_lease.renew(seconds=0.1)
        with ThreadPoolExecutor(2) as pool:
            list(pool.map(append_rows, [table] * 2, [new_row] * 2))
        paths_after_takeover = list_stored_paths(table)
        for operation in (
            staged.copy.swap_in,
            lambda: partitions.drop_partitions(table, [MARCH_PARTITION]),
        ):
            with pytest.raises(lease.LeaseLost):
                operation()
    stalled_lease.release()
    assert list_stored_paths(table) == paths_after_takeover
    assert file_counts(table)[MARCH_PARTITION] == 3 and scan_table(table).count() == 36
    assert not list(rewrite.list_staging_tables(table)) and not lease.is_leased(table)


def test_in_flight_overwrite_cannot_commit_after_lease_takeover(
    table, new_row, tmp_path, monkeypatch
):
    write_fragmented_partitions(table)
    stalled_lease = lease.acquire(table)
    original_overwrite = rewrite.overwrite_partitions
    stalled_marker = tmp_path / "has stalled"
    resume_marker = tmp_path / "may wake"

    @F.udf("boolean")
    def wait_for_resume() -> bool:
        stalled_marker.touch()
        while not resume_marker.exists():
            time.sleep(0.05)
        return True

    def overwrite_with_stall(target, df, prefix) -> None:
        monkeypatch.setattr(rewrite, "overwrite_partitions", original_overwrite)
        materialized_df = target.spark.createDataFrame(df.toArrow()).coalesce(1)
        original_overwrite(
            target,
            materialized_df.filter(wait_for_resume.asNondeterministic()()),
            prefix,
        )

    def compact() -> None:
        with stalled_lease.in_force():
            compaction.compact_partitions(table)

    monkeypatch.setattr(rewrite, "overwrite_partitions", overwrite_with_stall)
    with ThreadPoolExecutor(1) as pool:
        compaction_future = pool.submit(compact)
        try:
            while not stalled_marker.exists() and not compaction_future.done():
                time.sleep(0.05)
            stalled_lease.renew(seconds=0)
            append_rows(table, new_row)
        finally:
            resume_marker.touch()
        assert compaction_future.exception()
    assert to_multiset(scan_table(table), "station_id") == {("S1",): 34, ("NEW",): 1}


@pytest.mark.parametrize("sink", ["batch job", "stream"])
def test_append_commits_nothing_after_lease_expires(table, new_row, monkeypatch, sink):
    stalled_lease = lease.acquire(table)
    original_write = type(new_row.write).parquet

    def write_and_lose_lease(*args) -> None:
        original_write(*args)
        stalled_lease.renew(seconds=0)
        run_in_thread(rewrite.finish_interrupted_rewrite, table)

    with monkeypatch.context() as patch, pytest.raises(
        lease.LeaseLost
    ), stalled_lease.in_force():
        patch.setattr(type(new_row.write), "parquet", write_and_lose_lease)
        if sink == "stream":
            TableSink(table).write_batch(new_row, "token")
        else:
            append_rows(table, new_row)
    rewrite.finish_interrupted_rewrite(table)
    assert not file_counts(table) and not partitions.get_registered_partitions(table)


def test_swap_plan_finalized_after_lease_takeover_is_never_applied(
    table, new_row, monkeypatch
):
    stalled_lease = lease.acquire(table)
    swap_plan_cls = file_swap.SwapPlan

    def lose_lease_and_create_plan(*args):
        stalled_lease.renew(seconds=0)
        run_in_thread(rewrite.finish_interrupted_rewrite, table)
        return swap_plan_cls(*args)

    with monkeypatch.context() as patch, pytest.raises(
        lease.LeaseLost
    ), stalled_lease.in_force():
        patch.setattr(file_swap, "SwapPlan", lose_lease_and_create_plan)
        append_rows(table, new_row)
    append_rows(table, new_row)
    assert scan_table(table).count() == 1
