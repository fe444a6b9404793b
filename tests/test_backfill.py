"""Tests for failure recovery in a backfill that processes files in several groups."""

from pathlib import Path

import pytest

from stationlake.plans import batch_loads
from stationlake.sources.files import DeliveredFiles
from stationlake.sources.storage import Folder
from stationlake.table.catalog import scan_table
from stationlake.table.sql import query_table
from tests.builders import (
    HEADER,
    to_multiset,
    corrupt_files,
    write_source_files,
    list_parquet_files,
    record,
)
from tests.test_loads import create_manifest

FILES = {
    "a.csv": [HEADER, record("a"), record("a")],
    "b.csv": [HEADER, record("b", "2017-01-01", country="X'/Q"), record("b")],
}
EXPECTED_ROW_COUNTS = {("a", "XA"): 2, ("b", "X'/Q"): 1, ("b", "XA"): 1}


@pytest.fixture
def backfill(spark, table, tmp_path):
    raw_dir = write_source_files(tmp_path / "raw", FILES)
    manifest = create_manifest(spark, [(name, 2016) for name in FILES])
    return lambda: batch_loads.backfill_years(
        table, raw_dir, manifest, 2016, 2016, group_files=1
    )


def stored(table):
    return to_multiset(scan_table(table), "station_id", "country_code")


def test_restart_reads_only_unstaged_groups(table, backfill, tmp_path, monkeypatch):
    original_write_text = Folder.write_text
    checkpoints = []

    def fail_before_second_checkpoint(folder, name, text) -> None:
        if name.startswith("notes/"):
            if checkpoints:
                raise OSError("the machine is gone")
            checkpoints.append(text)
        original_write_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail_before_second_checkpoint)
        backfill()
    assert not list_parquet_files(table.location)

    corrupt_files(tmp_path / "raw" / name for name in FILES if name in checkpoints[0])
    backfill()
    assert stored(table) == EXPECTED_ROW_COUNTS


def test_retry_after_interrupted_commit_does_not_duplicate_rows(
    spark, table, backfill, monkeypatch
):
    original_hand_over = Folder.hand_over

    def fail_after_first_file(folder, files, target) -> None:
        if files:
            original_hand_over(folder, files[:1], target)
            raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "hand_over", fail_after_first_file)
        backfill()
    visible_df = query_table(spark, f"TABLE {table.name}", tables=[table.name])
    assert to_multiset(visible_df, "station_id", "country_code") == EXPECTED_ROW_COUNTS
    backfill()
    assert stored(table) == EXPECTED_ROW_COUNTS

    backfill()
    assert stored(table) == {row: 2 * n for row, n in EXPECTED_ROW_COUNTS.items()}
    assert not list_parquet_files(table.state("appends").path)


def test_file_listing_is_cached_across_groups(spark, tmp_path):
    raw_dir = write_source_files(tmp_path / "raw", FILES)
    source_files = DeliveredFiles(spark, raw_dir)
    assert to_multiset(source_files.lines(["a.csv"]), "file_name") == {("a.csv",): 3}
    write_source_files(Path(raw_dir), {"later.csv": [HEADER]})
    assert to_multiset(source_files.lines(["b.csv", "later.csv"]), "file_name") == {
        ("b.csv",): 3
    }
