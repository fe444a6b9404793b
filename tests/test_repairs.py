"""Test that jobs that modify stored rows are idempotent and rewrite only the affected data."""

import math

import pytest

from stationlake.schema import TABLE_SCHEMA, TRACKED_SCHEMA
from stationlake.table import repairs
from stationlake.table.catalog import create_table, scan_storage, scan_table
from stationlake.table.partitions import get_registered_partitions
from stationlake.table.rewrite import Rewrite
from stationlake.table.summary import refresh_summary
from tests.builders import (
    to_multiset,
    list_parquet_files,
    make_observation,
    observations,
    store,
)
from tests.test_table import in_a_new_catalog

UNAFFECTED_ROW = make_observation("FAR", "2019-09-09", "XZ")


def assert_rewrites_only_affected_files(table, job) -> None:
    unaffected_files = {
        path
        for path in list_parquet_files(table.location)
        if "country_code=XZ" in str(path)
    }
    job()
    files_after_first_run = list_parquet_files(table.location)
    assert unaffected_files and unaffected_files <= files_after_first_run
    job()
    assert list_parquet_files(table.location) == files_after_first_run


def test_deduplication_keeps_latest_row_across_countries(database):
    table = create_table(database, schema=TRACKED_SCHEMA)
    store(
        table,
        [
            make_observation("A", country="XB", batch_id=1, snow=9.0),
            make_observation("A", batch_id=2, snow=1.0),
            make_observation("B", batch_id=1, snow=math.inf),
            make_observation("B", batch_id=1, snow=math.nan),
            *[make_observation(None, snow=3.0)] * 2,
            UNAFFECTED_ROW,
        ],
    )
    assert_rewrites_only_affected_files(table, lambda: repairs.deduplicate_table(table))
    assert to_multiset(scan_storage(table), "station_id", "country_code", "snow") == {
        ("A", "XA", 1): 1,
        ("B", "XA", "NaN"): 1,
        (None, "XA", 3): 2,
        ("FAR", "XZ", 0): 1,
    }


@pytest.mark.parametrize("is_managed", [True, False])
def test_purge_archives_rows_and_drops_emptied_partitions(table, tmp_path, is_managed):
    store(
        table,
        [
            make_observation(),
            make_observation(None),
            *[make_observation(date=None, country=None)] * 2,
            UNAFFECTED_ROW,
        ],
    )
    table, archive_path = table if is_managed else in_a_new_catalog(table), str(
        tmp_path / "archive"
    )
    assert_rewrites_only_affected_files(
        table, lambda: repairs.purge_unusable_rows(table, archive_path)
    )
    assert table.spark.read.schema(TABLE_SCHEMA).parquet(archive_path).count() == 3
    assert set(to_multiset(scan_storage(table), "station_id")) == {("S1",), ("FAR",)}
    assert get_registered_partitions(table) == {("XA", 2016, 1), ("XZ", 2019, 9)}


def test_retried_purge_does_not_duplicate_archived_rows(table, tmp_path, monkeypatch):
    store(table, [make_observation(), make_observation(None)])
    archive_path = str(tmp_path / "archive")
    with monkeypatch.context() as patch:
        patch.setattr(Rewrite, "replace", lambda *_: None)
        repairs.purge_unusable_rows(table, archive_path)
    repairs.purge_unusable_rows(table, archive_path)
    assert (
        table.spark.read.parquet(archive_path).count() == scan_table(table).count() == 1
    )


def test_country_repair_uses_most_frequent_code_with_alphabetical_tiebreak(table):
    known_rows = [
        make_observation("A", country=code) for code in ("XC", "XC", "XB", "XB", "XA")
    ]
    unknown_rows = [
        make_observation("A", "2017-05-05", "UNKNOWN"),
        make_observation("A", country=None),
    ]
    store(
        table,
        [
            *known_rows,
            *unknown_rows,
            make_observation("B", country="UNKNOWN"),
            UNAFFECTED_ROW,
        ],
    )
    assert_rewrites_only_affected_files(
        table, lambda: repairs.repair_unknown_country(table)
    )
    assert to_multiset(scan_table(table), "country_code", "year") == {
        ("XA", 2016): 1,
        ("XB", 2016): 3,
        ("XB", 2017): 1,
        ("XC", 2016): 2,
        ("UNKNOWN", 2016): 1,
        ("XZ", 2019): 1,
    }


def test_merge_upserts_rows_across_partitions(spark, table):
    store(
        table,
        [
            make_observation("A", country="XB"),
            make_observation("A", year=None),
            make_observation("B"),
            UNAFFECTED_ROW,
        ],
    )
    updates_df = observations(
        spark,
        [
            make_observation("A", snow=5.0),
            make_observation("C", "2020-01-01"),
            UNAFFECTED_ROW,
        ],
    )
    assert_rewrites_only_affected_files(
        table, lambda: repairs.merge_observations(table, updates_df.drop("batch_id"))
    )
    assert set(
        to_multiset(scan_table(table), "station_id", "country_code", "snow").elements()
    ) == {
        ("A", "XA", 5),
        ("B", "XA", 0),
        ("C", "XA", 0),
        ("FAR", "XZ", 0),
    }
    assert scan_storage(table).count() == 4


def test_summary_refresh_updates_only_requested_partitions(database, table):
    store(
        table,
        [
            make_observation(),
            make_observation(country="XB"),
            make_observation(date=None),
        ],
    )
    refresh_summary(table, database, "summary")
    store(
        table,
        [
            make_observation(),
            make_observation(country="XB"),
            make_observation(date=None),
        ],
    )
    summary, revision = refresh_summary(
        table, database, "summary", [("XA", 2016, 1), ("XA", None, None)]
    )
    assert set(
        to_multiset(
            scan_table(summary), "country_code", "year", "n_observations", "revision"
        )
    ) == {
        ("XA", 2016, 2, revision),
        ("XA", None, 2, revision),
        ("XB", 2016, 1, revision - 1),
    }
