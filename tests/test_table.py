"""Tests for the table catalog, partitions, compaction and statistics."""

import datetime
import math

import pytest

from stationlake.operators.frames import create_local_dataframe
from stationlake.plans import lake
from stationlake.schema import TABLE_COLUMNS
from stationlake.table import (
    catalog,
    compaction,
    partitions,
    rewrite,
    statistics,
    writes,
)
from stationlake.table.catalog import (
    create_database,
    create_table,
    scan_storage,
    scan_table,
)
from stationlake.table.rewrite import Rewrite, RewriteError, append_rows
from stationlake.table.sql import query_table
from tests.builders import (
    to_multiset,
    file_counts,
    list_parquet_files,
    make_observation,
    observations,
    store,
)

EDGE_CASE_COUNTRY_CODES = [
    "XA",
    "xa",
    "01",
    "X'Q",
    "X/Q",
    "a b+%41",
    "a\\b${c}",
    "a=b:[*]",
    None,
]
NULL_DATE_PARTITION = ("XA", None, None)
MARCH_PARTITION = ("XA", 2016, 3)


def write_fragmented_partitions(table) -> None:
    """Write partitions of 1, 10, 11 and 12 files with duplicate rows. The last has null date keys."""
    dates = ["2016-01-01"] + ["2016-02-01"] * 10 + ["2016-03-01"] * 11 + [None] * 12
    store(
        table,
        [
            make_observation(date=date, snow=i % 3 or math.nan)
            for i, date in enumerate(dates)
        ],
        1,
    )


def in_a_new_catalog(table):
    """Register the table's location in a new database to simulate a restart without a metastore."""
    database_path = table.location.rsplit("/", 1)[0]
    return create_table(
        create_database(table.spark, database_path, f"{table.database}_again")
    )


def test_create_table_is_idempotent(database, table):
    store(table, [make_observation()])
    assert scan_table(create_table(database)).count() == 1
    columns = catalog.verify_table(
        database.spark, database.name, table.short_name
    ).collect()
    assert [row.column_name for row in columns] == list(TABLE_COLUMNS)
    assert [row.position for row in columns if row.is_partition] == [11, 12, 13]


def test_verify_table_raises_for_missing_database_or_table(spark, database):
    with pytest.raises(LookupError, match="no database"):
        catalog.verify_table(spark, "nowhere", "weather_data")
    with pytest.raises(LookupError, match="no table"):
        catalog.verify_table(spark, database.name, "weather_data")


def test_new_catalog_registers_existing_files_as_external_table(table):
    store(
        table,
        [make_observation(country=code) for code in EDGE_CASE_COUNTRY_CODES]
        + [make_observation(date=None)],
    )
    external_table = in_a_new_catalog(table)
    assert table.is_managed and not external_table.is_managed
    assert to_multiset(scan_table(external_table)) == to_multiset(scan_table(table))


def test_partitions_with_edge_case_keys_are_hidden_until_registered(table):
    expected = {(code, 2016, 1) for code in EDGE_CASE_COUNTRY_CODES} | {
        NULL_DATE_PARTITION
    }
    store(
        table,
        [make_observation(country=code) for code in EDGE_CASE_COUNTRY_CODES],
        register=False,
    )
    store(table, [make_observation(date=None)])
    assert to_multiset(
        partitions.count_hidden_rows(table), "n_visible", "n_hidden"
    ) == {(0, 1): 9, (1, 0): 1}

    assert partitions.register_missing_partitions(table) == expected - {
        NULL_DATE_PARTITION
    }
    assert partitions.register_missing_partitions(table) == set()
    assert partitions.get_registered_partitions(table) == expected
    assert set(to_multiset(partitions.list_partitions(table))) == expected
    assert (
        catalog.filter_partition(scan_table(table), *NULL_DATE_PARTITION).count() == 1
    )
    folders = {
        str(path.parent).split("/weather_data/")[1]
        for path in list_parquet_files(table.location)
    }
    assert {
        partitions.parse_partition_path(table, folder) for folder in folders
    } == expected


def test_sql_binds_parameters_and_reads_new_files(spark, table):
    count_sql = "SELECT count(*) FROM IDENTIFIER(:table) WHERE name = :name"
    args = {"table": table.name, "name": "O'BRIEN'; --"}
    store(table, [make_observation(name=args["name"]), make_observation()])
    assert query_table(spark, count_sql, args, [table.name]).first()[0] == 1
    store(table, [make_observation(name=args["name"])], register=False)
    assert query_table(spark, count_sql, args, [table.name]).first()[0] == 2

    view = f"{table.database}_rows"
    catalog.select_data_columns(scan_table(table)).createTempView(view)
    target = f"{table.name} PARTITION (country_code = :code, year = 1, month = 2)"
    insert_sql = f"INSERT INTO {target} FROM {view} SELECT *"
    query_table(spark, insert_sql, {"code": "X'Q"})
    assert query_table(spark, count_sql, args, [table.name]).first()[0] == 4


def test_compaction_rewrites_only_partitions_with_more_than_ten_files(table):
    write_fragmented_partitions(table)
    rows_before = to_multiset(scan_table(table))
    files_before = list_parquet_files(table.location)

    report_df = compaction.compact_partitions(table)

    assert set(to_multiset(report_df)) == {
        (*MARCH_PARTITION, 11, 11),
        (*NULL_DATE_PARTITION, 12, 12),
    }
    assert file_counts(table) == {
        ("XA", 2016, 1): 1,
        ("XA", 2016, 2): 10,
        MARCH_PARTITION: 1,
        NULL_DATE_PARTITION: 1,
    }
    assert len(files_before & list_parquet_files(table.location)) == 11
    assert to_multiset(scan_table(table)) == rows_before
    assert not list(rewrite.list_staging_tables(table))
    assert compaction.compact_partitions(table).isEmpty()


def test_compaction_candidates_are_selected_regardless_of_byte_size(spark):
    sizes = [(11, 6 << 30), (150, 80 << 30), (11, 1), (10, 1 << 40)]
    counts_df = create_local_dataframe(spark, sizes, "n_files bigint, n_bytes bigint")
    assert set(to_multiset(compaction.find_compaction_candidates(counts_df))) == set(
        sizes[:3]
    )


def test_compacts_single_partition_without_listing_others(table, monkeypatch):
    store(
        table,
        [
            make_observation(date=None, country=code)
            for code in EDGE_CASE_COUNTRY_CODES * 2
        ],
        rows_per_file=1,
    )
    rows_before = to_multiset(scan_table(table))
    monkeypatch.setattr(rewrite, "scan_storage", None)
    for code in ("X'Q", "a=b:[*]", "a\\b${c}", "a b+%41", None):
        files_before = list_parquet_files(table.location)
        report_df = compaction.compact_partition(table, code, None, None, threshold=1)
        assert to_multiset(report_df) == {(code, None, None, 2, 1, 2, True): 1}
        assert len(files_before - list_parquet_files(table.location)) == 2
    assert to_multiset(compaction.compact_partition(table, *NULL_DATE_PARTITION)) == {
        (*NULL_DATE_PARTITION, 2, 2, 2, False): 1
    }
    assert to_multiset(compaction.compact_partition(table, *MARCH_PARTITION)) == {
        (*MARCH_PARTITION, 0, 0, 0, False): 1
    }
    assert to_multiset(scan_table(table)) == rows_before


def test_empty_country_code_maps_to_null_partition(table):
    store(table, [make_observation(country=None)] * 12, rows_per_file=1)
    report_df = compaction.compact_partition(table, "", 2016, 1)
    assert to_multiset(report_df) == {(None, 2016, 1, 12, 1, 12, True): 1}


def test_compaction_aborts_on_row_loss_before_sealing_staging_table(table, monkeypatch):
    write_fragmented_partitions(table)
    monkeypatch.setattr(compaction, "filter_partition", lambda df, *_: df.limit(10))
    with pytest.raises(RewriteError, match="all of its rows"):
        compaction.compact_partition(table, *MARCH_PARTITION)
    assert not list(rewrite.list_staging_tables(table))
    append_rows(table, observations(table.spark, [make_observation()]))
    assert scan_table(table).count() == 35


def insert_into_march(table, tables=()) -> None:
    view = f"{table.database}_new"
    df = observations(table.spark, [make_observation("NEW", "2016-03-02")])
    writes.conform_to_schema(table, df).createOrReplaceTempView(view)
    query_table(
        table.spark, f"INSERT INTO {table.name} SELECT * FROM {view}", tables=tables
    )


@pytest.mark.parametrize("names_the_table", [True, False])
def test_recovery_preserves_sql_insert_after_interrupted_compaction(
    table, names_the_table
):
    write_fragmented_partitions(table)
    compaction.stage_compaction(table)
    insert_into_march(table, [table.name] * names_the_table)
    compaction.compact_partitions(table)
    assert scan_table(table).count() == 35
    assert not list(rewrite.list_staging_tables(table))


def test_sql_returns_all_rows_after_partial_swap(spark, table):
    write_fragmented_partitions(table)
    compaction.stage_compaction(table)
    partitions.truncate_partitions(table, [NULL_DATE_PARTITION])
    assert (
        query_table(spark, f"SELECT * FROM {table.name}", tables=[table.name]).count()
        == 34
    )


def test_partial_swap_recovery_does_not_overwrite_newer_files(table):
    write_fragmented_partitions(table)
    compaction.stage_compaction(table)
    partitions.truncate_partitions(table, [NULL_DATE_PARTITION])
    insert_into_march(table)
    with pytest.raises(RewriteError, match="written to during a swap"):
        compaction.compact_partitions(table)
    assert scan_table(table).filter("station_id = 'NEW'").count() == 1
    assert [
        staging_table.is_pending()
        for staging_table in rewrite.list_staging_tables(table)
    ] == [True]


def test_max_partitions_prioritizes_most_fragmented_partition(table):
    write_fragmented_partitions(table)
    runs = [
        compaction.compact_partitions(table, max_partitions=1).collect()
        for _ in range(3)
    ]
    assert [[row[:3] for row in run] for run in runs] == [
        [NULL_DATE_PARTITION],
        [MARCH_PARTITION],
        [],
    ]


def test_oversized_partition_is_written_by_multiple_tasks(table):
    store(table, [make_observation(f"S{i}") for i in range(120)], rows_per_file=3)
    max_file_bytes = partitions.partition_file_counts(table).first().n_bytes // 4 + 1
    compaction.compact_partitions(table, max_file_bytes=max_file_bytes)
    assert 1 < file_counts(table)["XA", 2016, 1] <= 4
    assert scan_table(table).count() == 120


def test_repartition_for_write_splits_only_skewed_partitions(table, monkeypatch):
    monkeypatch.setattr(writes, "ROWS_PER_FILE", 100)
    df = observations(
        table.spark,
        [make_observation()] * 900 + [make_observation(date="2016-03-01")] * 50,
    )
    row_counts = partitions.rows_per_partition(df, table.partition_keys)
    repartitioned_df = writes.repartition_for_write(
        df, row_counts, writes.target_file_counts(row_counts, at_most=4)
    )
    writes.append_partitioned(
        writes.conform_to_schema(table, repartitioned_df), table.location
    )
    assert 1 < file_counts(table)["XA", 2016, 1] <= 4
    assert file_counts(table)[MARCH_PARTITION] == 1


def test_compaction_preserves_rows_in_unregistered_partitions(table):
    store(table, [make_observation()] * 11, rows_per_file=1, register=False)
    compaction.compact_partitions(table)
    assert scan_table(table).count() == 11


@pytest.mark.parametrize(
    "restart", [lambda table: table, in_a_new_catalog], ids=["same", "new"]
)
def test_restart_completes_swap_after_old_files_were_deleted(table, restart):
    write_fragmented_partitions(table)
    rows_before = to_multiset(scan_table(table))
    compaction.stage_compaction(table)
    partitions.truncate_partitions(table, [NULL_DATE_PARTITION])
    assert scan_storage(table).count() == rows_before.total() - 12

    table = restart(table)
    compaction.compact_partitions(table)

    assert to_multiset(scan_table(table)) == rows_before
    assert (
        file_counts(table)[NULL_DATE_PARTITION]
        == file_counts(table)[MARCH_PARTITION]
        == 1
    )
    assert not any(
        staging_table.is_pending()
        for staging_table in rewrite.list_staging_tables(table)
    )


def test_recovery_preserves_append_after_interrupted_compaction(table):
    write_fragmented_partitions(table)
    compaction.stage_compaction(table)
    append_rows(
        table, observations(table.spark, [make_observation("NEW", "2016-03-02")])
    )
    compaction.compact_partitions(table)
    assert scan_table(table).count() == 35


def test_unsealed_staging_table_is_neither_applied_nor_removed(table, monkeypatch):
    write_fragmented_partitions(table)
    with monkeypatch.context() as patch:
        patch.setattr(rewrite.StagingTable, "seal", lambda *_: None)
        compaction.stage_compaction(table)
    append_rows(
        table, observations(table.spark, [make_observation("NEW", "2016-03-02")])
    )
    compaction.compact_partitions(table)
    assert scan_table(table).count() == 35
    assert [
        staging_table.is_sealed()
        for staging_table in rewrite.list_staging_tables(table)
    ] == [False]


def test_append_does_not_commit_task_output_from_killed_job(table):
    df = observations(table.spark, [make_observation()])
    orphaned_task_path = f"{table.location}/_temporary/0/task_0_0000_m_000000"
    writes.append_partitioned(writes.conform_to_schema(table, df), orphaned_task_path)
    append_rows(table, df)
    assert scan_table(table).count() == 1


@pytest.mark.parametrize("reads_whole_table", [False, True])
def test_rewrite_aborts_on_concurrent_write(table, reads_whole_table):
    write_fragmented_partitions(table)
    active_rewrite = Rewrite(table)
    df = (
        active_rewrite.within(active_rewrite.stored, [MARCH_PARTITION])
        if reads_whole_table
        else active_rewrite.rows_of([MARCH_PARTITION])
    )
    store(table, [make_observation("NEW", "2016-03-02")])
    with pytest.raises(RewriteError, match="Another job"):
        active_rewrite.replace(df, [MARCH_PARTITION])
    assert scan_table(table).count() == 35
    assert not list(rewrite.list_staging_tables(table))


def test_staging_table_is_retained_until_row_counts_match(table, monkeypatch):
    write_fragmented_partitions(table)
    original_overwrite = rewrite.overwrite_partitions
    with monkeypatch.context() as patch:
        patch.setattr(
            rewrite,
            "overwrite_partitions",
            lambda target, df, name: original_overwrite(target, df.limit(5), name),
        )
        with pytest.raises(RewriteError, match="does not match"):
            compaction.compact_partitions(table)
    rewrite.finish_interrupted_rewrite(table)
    assert scan_table(table).count() == 34


def test_statistics_have_finite_bounds_and_are_invalidated_by_append(spark, table):
    snow_values = (1.0, 2.5, math.nan, math.inf)
    store(
        table,
        [make_observation(snow=value, elevation=math.nan) for value in snow_values]
        + [make_observation(None, None)],
    )
    column_stats = {row[0]: row[1:] for row in lake.maintain_table(table).collect()}
    record_date = datetime.date(2016, 1, 2)
    assert column_stats["snow"] == (5, 0, 5, 0, 2.5, None, None)
    assert column_stats["year"] == (5, 1, 1, 2016, 2016, None, None)
    assert column_stats["record_date"] == (
        5,
        1,
        1,
        None,
        None,
        record_date,
        record_date,
    )
    assert column_stats["station_id"] == (5, 1, 1, None, None, None, None)

    persisted_stats_df = spark.read.parquet(f"{table.location}_statistics")
    assert {row[0]: row[1:] for row in persisted_stats_df.collect()} == column_stats

    append_rows(table, observations(spark, [make_observation()]))
    with pytest.raises(RuntimeError, match="No current statistics"):
        statistics.stored_statistics(table)


def test_maintenance_handles_empty_table(table):
    assert partitions.register_missing_partitions(table) == set()
    assert partitions.partition_layout(table).isEmpty()
    assert set(to_multiset(lake.maintain_table(table), "n_rows", "min_number")) == {
        (0, None)
    }


def test_maintenance_records_row_count_per_partition(spark, table):
    store(
        table,
        [
            make_observation(),
            make_observation(),
            make_observation(country="XB"),
            make_observation(None, None),
        ],
    )
    lake.maintain_table(table)
    for country, n_rows in (("XA", 2), ("XB", 1)):
        partition_spec = (
            f"PARTITION (country_code = '{country}', year = 2016, month = 1)"
        )
        metadata_df = spark.sql(f"DESCRIBE EXTENDED {table.name} {partition_spec}")
        partition_stats = (
            metadata_df.filter("col_name = 'Partition Statistics'").first().data_type
        )
        assert partition_stats.endswith(f" {n_rows} rows")


def test_statistics_are_not_computed_after_failed_compaction(table, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    write_fragmented_partitions(table)
    monkeypatch.setattr(compaction, "partition_file_counts", raise_storage_error)
    with pytest.raises(OSError):
        lake.maintain_table(table)
    assert "statistics" not in catalog.describe_table(table.spark, table.name)
