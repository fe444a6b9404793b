"""Tests for creating, reading, restoring and expiring table snapshots."""

import math
from pathlib import Path

import pytest

from stationlake.queries.sandbox import Sandbox
from stationlake.sources.storage import Folder
from stationlake.table import compaction, file_swap, partitions, repairs, snapshots
from stationlake.table.catalog import scan_storage, scan_table
from stationlake.table.files import retired_folder
from stationlake.table.rewrite import append_rows
from stationlake.table.sql import query_table
from tests.builders import (
    to_multiset,
    corrupt_files,
    list_parquet_files,
    make_observation,
    observations,
    store,
)
from tests.test_table import (
    EDGE_CASE_COUNTRY_CODES,
    write_fragmented_partitions,
    in_a_new_catalog,
)


def load_and_compact(table) -> None:
    """Append to an existing and a new partition, then compact old and new rows together."""
    rows = [
        make_observation("NEW", "2016-03-02"),
        make_observation("NEW", "2021-01-01", "X'/Q"),
    ]
    append_rows(table, observations(table.spark, rows))
    compaction.compact_partitions(table)


def state(table) -> tuple:
    registered = partitions.get_registered_partitions(table)
    return (
        to_multiset(scan_table(table)),
        list_parquet_files(table.location),
        registered,
    )


@pytest.mark.parametrize(
    "reopen", [lambda table: table, in_a_new_catalog], ids=["same", "new"]
)
def test_restore_rolls_back_append_and_compaction_and_is_reversible(table, reopen):
    write_fragmented_partitions(table)
    before = state(table)
    snapshots.take_snapshot(table, "before")
    load_and_compact(table)
    after = state(table)
    snapshots.take_snapshot(table, "after")
    assert (
        to_multiset(snapshots.read_snapshot(table, "before")) == before[0]
        and state(table) == after
    )

    table = reopen(table)
    assert to_multiset(snapshots.restore_snapshot(table, "before")) == {(3, 23): 1}
    assert to_multiset(snapshots.restore_snapshot(table, "before")) == {(0, 0): 1}
    assert state(table) == before
    snapshots.restore_snapshot(table, "after")
    assert state(table) == after
    snapshot_listing = to_multiset(
        snapshots.list_snapshots(table), "snapshot", "n_files"
    )
    assert snapshot_listing == {("before", 34): 1, ("after", 14): 1}


def test_diff_ignores_compaction_and_skips_shared_files(spark, table):
    def get_changes(*snapshot_names: str):
        diff_df = snapshots.diff_snapshot(table, *snapshot_names)
        return set(to_multiset(diff_df, "station_id", "snow", "change", "n_copies"))

    store(table, [make_observation("UNTOUCHED", "2015-01-01")])
    shared_files = list_parquet_files(table.location)
    rows = [make_observation("A", snow=1.0)] * 3 + [
        make_observation(None, snow=math.nan)
    ] * 9
    store(table, rows, rows_per_file=1)
    snapshots.take_snapshot(table, "first")
    compaction.compact_partitions(table)
    assert get_changes("first") == set()

    repairs.merge_observations(
        table, observations(spark, [make_observation("A", snow=2.0)])
    )
    snapshots.take_snapshot(table, "second")
    store(table, rows[-1:])
    corrupt_files(shared_files)
    assert get_changes("second", "first") == {
        ("A", 1.0, "added", 3),
        ("A", 2.0, "removed", 1),
    }
    merge_changes = {("A", 1.0, "removed", 3), ("A", 2.0, "added", 1)}
    assert get_changes("first") == {*merge_changes, (None, "NaN", "added", 1)}


def test_snapshot_is_restorable_after_merges_and_dropped_partitions(
    spark, table, tmp_path
):
    store(
        table,
        [make_observation(date=None, country=code) for code in EDGE_CASE_COUNTRY_CODES]
        + [make_observation()],
    )
    before = state(table)
    snapshots.take_snapshot(table, "before")
    partitions.drop_partitions(table, [("XA", None, None)])
    repairs.purge_unusable_rows(table, str(tmp_path / "archive"))
    repairs.merge_observations(
        table, observations(spark, [make_observation(country="XB")])
    )
    assert to_multiset(scan_storage(table), "country_code") == {("XB",): 1}
    snapshots.restore_snapshot(table, "before")
    assert state(table) == before


@pytest.mark.parametrize("moves_done", [0, 1])
def test_interrupted_restore_completes_on_retry(table, monkeypatch, moves_done):
    write_fragmented_partitions(table)
    before = state(table)
    snapshots.take_snapshot(table, "before")
    load_and_compact(table)
    original_hand_over = Folder.hand_over
    call_counter = iter(range(2))

    def fail_during_move(folder, files, target) -> None:
        if next(call_counter) < moves_done:
            return original_hand_over(folder, files, target)
        original_hand_over(folder, files[::2], target)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "hand_over", fail_during_move)
        snapshots.restore_snapshot(table, "before")
    snapshots.restore_snapshot(table, "before")
    assert state(table) == before and not list(file_swap.list_pending_swaps(table))


def test_expiry_releases_only_unreferenced_files(table):
    write_fragmented_partitions(table)
    snapshots.take_snapshot(table, "first")
    compaction.compact_partitions(table, max_partitions=1)
    snapshots.take_snapshot(table, "second")
    rows = to_multiset(scan_table(table))
    compaction.compact_partitions(table)
    assert snapshots.unneeded_files(table).isEmpty()

    unreferenced_files = snapshots.expire_snapshots(table, ["first"]).collect()
    assert (
        len(unreferenced_files) == 12
        and len(list_parquet_files(retired_folder(table).path)) == 23
    )
    for row in unreferenced_files[:5]:
        Path(row.path.removeprefix("file:")).unlink()
    assert set(snapshots.expire_snapshots(table, ["first"]).collect()) == set(
        unreferenced_files[5:]
    )
    assert (
        to_multiset(snapshots.read_snapshot(table, "second"))
        == to_multiset(scan_table(table))
        == rows
    )
    for operation in (snapshots.read_snapshot, snapshots.restore_snapshot):
        with pytest.raises(LookupError, match="expired"):
            operation(table, "first")


def test_compaction_retains_no_old_files_without_active_snapshot(table):
    write_fragmented_partitions(table)
    snapshots.take_snapshot(table, "gone")
    snapshots.expire_snapshots(table, ["gone"])
    compaction.compact_partitions(table)
    assert not list_parquet_files(retired_folder(table).path)


def test_validates_snapshot_names_and_supports_empty_table(table):
    snapshots.take_snapshot(table, "empty-1.0")
    for name in ("empty-1.0", "../outside", ""):
        with pytest.raises(ValueError):
            snapshots.take_snapshot(table, name)
    with pytest.raises(LookupError, match="never had"):
        snapshots.expire_snapshots(table, ["empty-1.0", "misspelt"])
    store(table, [make_observation()])
    snapshots.restore_snapshot(table, "empty-1.0")
    assert state(table) == ({}, set(), set())

    snapshots.expire_snapshots(table, ["empty-1.0"])
    snapshots.take_snapshot(table, "empty-1.0")
    assert snapshots.read_snapshot(table, "empty-1.0").isEmpty()


def test_rejects_sql_that_deletes_snapshot_files_and_detects_missing_files(
    spark, table
):
    store(table, [make_observation()])
    snapshots.take_snapshot(table, "kept")
    spark.sql(f"CREATE TABLE {table.database}.other LIKE {table.name}")
    for statement in (
        f"TRUNCATE TABLE {table.name}",
        f"WITH t AS (TABLE {table.database}.other) INSERT OVERWRITE {table.name} TABLE t",
        f"ALTER TABLE {table.name} DROP PARTITION (year = 2016)",
    ):
        with pytest.raises(snapshots.SnapshotError):
            query_table(spark, statement, tables=[table.name])
    copy_sql = f"INSERT OVERWRITE {table.database}.other TABLE {table.name}"
    query_table(spark, copy_sql, tables=[table.name])

    spark.sql(f"INSERT OVERWRITE {table.name} TABLE {table.database}.other")
    with pytest.raises(snapshots.SnapshotError, match="are gone"):
        snapshots.restore_snapshot(table, "kept")
    assert scan_table(table).count() == 1


def test_sandbox_rejects_deleting_files_outside_its_root(spark, tmp_path):
    sandbox = Sandbox(spark, str(tmp_path))
    external_file = tmp_path / "foreign"
    external_file.touch()
    for path in (f"file:{external_file}", sandbox.path("../foreign")):
        with pytest.raises(ValueError):
            sandbox.discard([path])
    assert external_file.exists()
