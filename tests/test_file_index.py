"""Tests for the station-day to file index and the file-level rewrites that use it."""

import datetime
import math
import random

import pytest

from stationlake.schema import TRACKED_SCHEMA
from stationlake.streaming.sinks import TableSink
from stationlake.table import compaction, file_index, index_entries, repairs, snapshots
from stationlake.table.catalog import create_table, scan_storage, scan_table
from stationlake.table.file_index import FileIndex, fold_index, refresh_index
from stationlake.table.files import (
    relative_file_path,
    collect_file_names,
    list_data_files,
)
from stationlake.table.partitions import get_registered_partitions
from stationlake.table.rewrite import append_rows
from stationlake.table.sql import query_table
from tests.builders import (
    to_multiset,
    corrupt_files,
    file_counts,
    list_parquet_files,
    make_observation,
    observations,
    store,
)
from tests.test_table import EDGE_CASE_COUNTRY_CODES


def generate_random_observations(seed: int, n_rows: int) -> list[dict]:
    rng = random.Random(seed)
    dates = [
        None,
        *(datetime.date(2016, month, day) for month in (1, 12) for day in (1, 2, 31)),
    ]
    stations = [None, *(f"S{i}" for i in range(20))]
    return [
        make_observation(
            rng.choice(stations),
            rng.choice(dates),
            rng.choice(EDGE_CASE_COUNTRY_CODES[3:7]),
        )
        for _ in range(n_rows)
    ]


def assert_index_lookup(table, index: FileIndex, lookup_rows: list[dict]) -> None:
    keys = {(row["station_id"], row["record_date"]) for row in lookup_rows}
    file_col = relative_file_path(table, "_metadata.file_path")
    stored_rows = (
        scan_storage(table).select("station_id", "record_date", file_col).collect()
    )
    expected = {row.file for row in stored_rows if row[:2] in keys}
    assert (
        expected
        and index.files_holding(observations(table.spark, lookup_rows)) == expected
    )


@pytest.mark.parametrize("entries_per_cell", [10, 1_000_000])
def test_lookup_returns_only_files_with_matching_keys(
    table, monkeypatch, entries_per_cell
):
    monkeypatch.setattr(index_entries, "ENTRIES_PER_CELL", entries_per_cell)
    store(
        table,
        [*generate_random_observations(1, 150), make_observation(None, None)],
        rows_per_file=3,
    )
    index = FileIndex(table)
    for lookup_rows in (
        generate_random_observations(2, 12),
        [make_observation(None, None)],
    ):
        assert_index_lookup(table, index, lookup_rows)


def test_lookup_prunes_unrelated_index_cells(spark, table, monkeypatch):
    monkeypatch.setattr(index_entries, "ENTRIES_PER_CELL", 10)
    store(
        table,
        [
            *generate_random_observations(1, 150),
            make_observation("WANTED", country="ZZ"),
        ],
    )
    index = FileIndex(table)
    lookup_df = observations(spark, [make_observation("WANTED")])
    (file,) = index.files_holding(lookup_df)
    entries_df = scan_storage(index_entries.get_or_create_index_table(table)).filter(
        "key IS NOT NULL"
    )
    cell = entries_df.filter(entries_df.file == file).first().cell
    index_files = list_parquet_files(
        index_entries.get_or_create_index_table(table).location
    )
    corrupt_files(path for path in index_files if path.parent.name != f"cell={cell}")
    assert len(index_files) > 8 and index.files_holding(lookup_df) == {file}


def test_every_write_keeps_index_up_to_date(spark, table):
    store(table, generate_random_observations(1, 4))
    index = refresh_index(table)
    new_df = observations(spark, generate_random_observations(1, 4))
    snapshots.take_snapshot(table, "start")
    for job, *args in (
        (append_rows, table, new_df),
        (TableSink(table).write_batch, new_df, "token"),
        (
            query_table,
            spark,
            f"INSERT INTO {table.name} TABLE {table.name}",
            {},
            [table.name],
        ),
        (compaction.compact_partitions, table, 1),
        (repairs.merge_observations, table, new_df),
        (fold_index, table, 1),
        (snapshots.restore_snapshot, table, "start"),
    ):
        job(*args)
        entries_df = scan_storage(index).filter("key IS NOT NULL")
        assert collect_file_names(list_data_files(table)) <= collect_file_names(
            entries_df
        ), job


def test_index_compaction_drops_stale_entries_and_splits_oversized_cell(
    spark, table, monkeypatch
):
    index = refresh_index(table)
    for seed in range(2):
        append_rows(table, observations(spark, generate_random_observations(seed, 40)))
    compaction.compact_partitions(table, threshold=1)
    monkeypatch.setattr(index_entries, "ENTRIES_PER_CELL", 20)
    fold_index(table, threshold=1)

    cells = {cell for (cell,) in to_multiset(scan_storage(index), "cell")}
    assert index_entries.ROOT_CELL not in cells and len(
        list_parquet_files(index.location)
    ) == len(cells)
    assert collect_file_names(scan_storage(index)) == collect_file_names(
        list_data_files(table)
    )
    assert_index_lookup(table, FileIndex(table), generate_random_observations(9, 20))


def test_merge_reads_and_rewrites_only_files_with_matching_keys(
    spark, table, monkeypatch
):
    index = FileIndex(table)
    store(
        table,
        [make_observation("OTHER"), make_observation("A", "2016-01-03")],
        rows_per_file=1,
    )
    unrelated_files = list_parquet_files(table.location)
    store(table, [make_observation("RESENT")])
    unchanged_files = list_parquet_files(table.location)
    store(
        table,
        [make_observation("A"), make_observation("A"), make_observation("NEIGHBOUR")],
    )
    index.files_holding(observations(spark, []))

    corrupt_files(unrelated_files)
    monkeypatch.setattr(file_index, "list_data_files", None)
    for snow in (1.0, 2.0):
        updates_df = observations(
            spark, [make_observation("A", snow=snow), make_observation("RESENT")]
        )
        repairs.merge_observations(table, updates_df, index)
    (rewritten_file,) = list_parquet_files(table.location) - unchanged_files
    assert len(list_parquet_files(table.location)) == 4
    actual = to_multiset(spark.read.parquet(str(rewritten_file)), "station_id", "snow")
    assert actual == {("A", 2): 1, ("NEIGHBOUR", 0): 1}


def test_merge_matches_rows_in_unindexed_files(spark, table):
    index = FileIndex(table)
    for snow in (1.0, 2.0):
        store(table, [make_observation(country="XB")])
        repairs.merge_observations(
            table, observations(spark, [make_observation(snow=snow)]), index
        )
        assert to_multiset(scan_storage(table), "country_code", "snow") == {
            ("XA", snow): 1
        }
    assert get_registered_partitions(table) == {("XA", 2016, 1)}


def test_remove_deletes_one_match_per_row_from_latest_batch_first(spark, database):
    table = create_table(database, schema=TRACKED_SCHEMA)
    null_key_row = make_observation(None, None, None)
    for batch_id, n_copies in ((1, 1), (2, 3), (3, 2)):
        store(table, [make_observation(snow=math.nan, batch_id=batch_id)] * n_copies)
    store(table, [null_key_row, make_observation(snow=1.0, batch_id=9)])
    files_before = list_parquet_files(table.location)

    rows_to_remove = [
        *[make_observation(snow=math.nan)] * 4,
        {**null_key_row, "snow": -0.0},
        null_key_row,
        make_observation("ABSENT"),
    ]
    removed_df = repairs.remove_observations(table, observations(spark, rows_to_remove))

    assert to_multiset(removed_df, "year", "n_removed") == {(2016, 2): 2, (None, 1): 1}
    assert to_multiset(scan_table(table), "snow", "batch_id") == {
        ("NaN", 1): 1,
        ("NaN", 2): 1,
        (1, 9): 1,
    }
    assert len(files_before & list_parquet_files(table.location)) == 2
    assert (
        get_registered_partitions(table)
        == file_counts(table).keys()
        == {("XA", 2016, 1)}
    )
