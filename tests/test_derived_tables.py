"""Tests for table statistics, added measures, clustering by station, and curated observations."""

import math
import random

import pytest

from stationlake import cli
from stationlake.plans import curated, lake, publish
from stationlake.session import session_options
from stationlake.sources.files import scan_delimited
from stationlake.sources.topic import FolderTopic
from stationlake.streaming import to_table
from stationlake.table import clustering, compaction, partitions, repairs, statistics
from stationlake.table.added_measures import add_measure
from stationlake.table.catalog import open_table, scan_table
from stationlake.table.rewrite import append_rows
from tests.builders import (
    HEADER,
    Feed,
    to_multiset,
    corrupt_files,
    write_source_files,
    file_counts,
    list_parquet_files,
    messages,
    make_observation,
    observations,
    payload,
    record,
    store,
)
from tests.test_plans import get_query_plan, count_shuffles
from tests.test_table import in_a_new_catalog


def test_new_session_analyzes_only_changed_partitions(spark, table):
    store(table, [make_observation("A", snow=9.0), make_observation("B", None, None)])
    unchanged_files = list_parquet_files(table.location)
    store(
        table,
        [make_observation("A", country="XB"), make_observation("GONE", country="XC")],
    )
    statistics.analyze_table(table)
    corrupt_files(unchanged_files)
    store(
        table,
        [
            make_observation("C", country="XB", snow=-1.0),
            make_observation("A", country="X'/Q"),
        ],
    )
    partitions.drop_partitions(table, [("XC", 2016, 1)])

    table = in_a_new_catalog(table)
    assert set(
        to_multiset(statistics.refresh_statistics(table).drop("year", "month"))
    ) == {
        ("XA", "kept", 1),
        (None, "kept", 1),
        ("XB", "refreshed", 1),
        ("X'/Q", "added", None),
        ("XC", "dropped", 1),
    }
    table_stats = {
        row[0]: row[1:6] for row in statistics.stored_statistics(table).collect()
    }
    assert table_stats["station_id"] == (5, 0, 3, None, None) and table_stats[
        "snow"
    ] == (5, 0, 3, -1, 9)
    assert table_stats["name"] == (5, 0, 1, None, None)

    corrupt_files(list_parquet_files(table.location))
    assert {
        row[0]: row[1:6] for row in lake.maintain_table(table).collect()
    } == table_stats


def test_merged_sketches_estimate_distinct_counts_and_optimizer_uses_statistics(
    spark, table
):
    rows = [
        make_observation(f"S{n % 9000}", f"2016-0{n % 7 + 1}-01", snow=n / 8)
        for n in range(30_000)
    ]
    append_rows(table, observations(spark, rows))
    distinct_counts = dict(
        statistics.analyze_table(table).select("column_name", "n_distinct").collect()
    )
    assert (distinct_counts["station_id"], distinct_counts["snow"]) == pytest.approx(
        (9000, 30_000), 0.05
    )

    catalog_stats = dict(
        spark.sql(f"DESCRIBE EXTENDED {table.name} station_id").collect()
    )
    assert catalog_stats["distinct_count"] == str(distinct_counts["station_id"])
    with session_options(spark, {"spark.sql.cbo.enabled": True}):
        filtered_df = scan_table(table).filter(
            "snow < 375 AND record_date > '2015-01-01' AND month > 0"
        )
        estimated_row_count = (
            filtered_df._jdf.queryExecution().optimizedPlan().stats().rowCount().get()
        )
    assert estimated_row_count == pytest.approx(3000, 0.05)


def test_raises_when_statistics_are_not_persisted(table, monkeypatch):
    store(table, [make_observation()])
    for read_stats in (
        statistics.stored_statistics,
        statistics.stored_partition_statistics,
    ):
        with pytest.raises(RuntimeError, match="statistics are stored"):
            read_stats(table)
    monkeypatch.setattr(
        statistics, "save_table", lambda database, name, rows: rows.limit(0)
    )
    with pytest.raises(RuntimeError, match="were not stored"):
        statistics.refresh_statistics(table)


def test_added_measure_is_preserved_by_jobs_unaware_of_schema_change(
    spark, table, tmp_path
):
    store(table, [make_observation("OLD")] * 2, rows_per_file=1)
    statistics.analyze_table(table)
    original_files = list_parquet_files(table.location)
    source_topic = Feed(spark, tmp_path)
    for _ in range(2):
        evolved_table = add_measure(table, "wind", "Wind-Speed")
    assert list_parquet_files(table.location) == original_files
    assert ("wind", 2, 2, 0) in [
        row[:4] for row in lake.maintain_table(table).collect()
    ]

    wind_speeds = {"A": 0.5, "B": "NaN", "C": "7", "D": None}
    source_topic.send(
        *(
            payload(station, **{"Wind-Speed": value, "wind": 9})
            for station, value in wind_speeds.items()
        )
    )
    to_table.stream_to_table(source_topic.stream(), table, source_topic.run)
    compaction.compact_partitions(table, threshold=1)
    reopened_table = in_a_new_catalog(table)
    repairs.deduplicate_table(reopened_table)
    repairs.merge_observations(
        reopened_table, observations(spark, [make_observation("D", snow=1.0)])
    )

    expected = {("A", 0.5), ("B", "NaN"), ("C", None), ("D", None), ("OLD", None)}
    assert (
        set(to_multiset(scan_table(reopened_table), "station_id", "wind").elements())
        == expected
    )
    assert file_counts(reopened_table) == {("XA", 2016, 1): 1}
    target_topic = FolderTopic(str(tmp_path / "again"))
    publish.republish_table(
        scan_table(reopened_table).filter("wind = 0.5"),
        target_topic,
        evolved_table.measures,
    )
    assert b'"Wind-Speed":0.5' in target_topic.read(spark).first().payload


@pytest.mark.parametrize(
    "stream",
    [to_table.stream_distinct, to_table.stream_unstored, to_table.stream_upserts],
)
def test_every_stream_populates_added_measure(spark, table, tmp_path, stream):
    add_measure(table, "wind", "wind")
    source_topic = Feed(spark, tmp_path)
    source_topic.send(payload(wind=0.1), payload(wind=0.1))
    stream(source_topic.stream(), table, source_topic.run)
    assert to_multiset(scan_table(table), "wind") == {(0.10000000149011612,): 1}


def test_add_measure_rejects_conflicting_or_invalid_names(table):
    add_measure(table, "wind", "wind")
    for column, key in (
        ("snow", "a"),
        ("tmax", "a"),
        ("wind", "a"),
        ("a", "TMAX"),
        ("a`", "a"),
    ):
        with pytest.raises(ValueError):
            add_measure(table, column, key)


def test_clustered_table_is_globally_sorted_and_skewed_key_spans_files(spark, database):
    rng = random.Random(3)
    stations = [
        None,
        "",
        "a",
        "Z",
        "é",
        "\uffff",
        "\U0001f600",
        *(f"S{n}" for n in range(40)),
    ]
    dates = [None, *(f"2016-01-{day:02}" for day in range(1, 29))]
    rows = [
        make_observation(rng.choice(stations), rng.choice(dates)) for _ in range(600)
    ]
    rows += [make_observation("FLOOD")] * 400
    source_df = observations(spark, rows)
    clustered = clustering.cluster_by_station(
        source_df, database, "copy", rows_per_file=50
    )

    ranges = sorted(clustered.ranges().collect())
    assert [row.file_no for row in ranges] == list(range(1, len(ranges) + 1)) and len(
        ranges
    ) <= 40
    assert all(0 < row.n_rows <= 50 for row in ranges)
    paths = {
        path.name: path for path in list_parquet_files(f"{database.location}/copy")
    }
    stored_df = clustered.rows().select(
        "file", "_metadata.row_index", "station_id", "record_date"
    )
    file_numbers = {row.file: row.file_no for row in ranges}
    ordered_rows = sorted(
        stored_df.collect(), key=lambda row: (file_numbers[row.file], row.row_index)
    )
    sort_keys = [
        [(value is not None, value or "") for value in row[2:]] for row in ordered_rows
    ]
    assert sort_keys == sorted(sort_keys) and paths.keys() == file_numbers.keys()
    assert to_multiset(clustered.rows().drop("file")) == to_multiset(source_df)

    spans = {
        row.station_id: row
        for row in clustering.summarize_station_files(clustered).collect()
    }
    assert spans["FLOOD"].last_file - spans["FLOOD"].first_file >= 7
    lookup_stations = None, "FLOOD", "\U0001f600"
    required_files = {
        row.file for row in ordered_rows if row.station_id in lookup_stations
    }
    corrupt_files(path for name, path in paths.items() if name not in required_files)
    for station in lookup_stations:
        n_rows = sum(row["station_id"] == station for row in rows)
        assert (
            len(clustered.station_rows(station).collect())
            == spans[station].n_rows
            == n_rows
        )


def test_reclustering_overwrites_previous_table_even_with_empty_input(spark, database):
    for rows in ([make_observation("A"), make_observation("B")], []):
        clustered = clustering.cluster_by_station(
            observations(spark, rows), database, "copy", 1
        )
        assert clustered.rows().count() == clustered.ranges().count() == len(rows)
        assert clustered.station_rows("C").isEmpty()


def test_curated_table_uses_latest_valid_value_per_measure(spark, database, tmp_path):
    stored_df = observations(
        spark,
        [
            make_observation(
                "A", temperature_max=5.0, temperature_min=1.0, snow=4.0, batch_id=1
            ),
            make_observation("A", temperature_max=6.0, snow=2.0, batch_id=2),
            make_observation("A", snow=3.0, precipitation=8.0, batch_id=2),
            make_observation("ONLY STORED", snow=math.nan, precipitation=-1.0),
            make_observation(None),
        ],
    )
    files = {
        "a.csv": [
            HEADER,
            "A;2016-01-02;9;;7;;;;;",
            "B;2016-01-02;;;2;;;;;",
            "B;2016-1-2;;;1;;;;;",
        ],
        "b.csv": [HEADER, "A;2016-01-02;2001;;0;;;;;"],
        "refused.csv": [record("A")],
    }
    topic_messages = [
        (9, payload("A", prcp=0.5, tmin=-91)),
        (1, payload("A", prcp=1.5)),
        b"broken",
    ]
    sources = (
        stored_df,
        write_source_files(tmp_path / "raw", files),
        messages(spark, topic_messages),
    )
    for _ in range(2):
        curated_df = curated.build_curated(database, *sources)
    assert sorted(to_multiset(curated_df.drop("record_date")).elements()) == [
        ("A", 0, 1, 0.5, 3, 7, "topic"),
        ("B", 1, None, None, None, 2, "files"),
        ("ONLY STORED", None, None, None, None, 1, "table"),
    ]

    lines_df = scan_delimited(spark, sources[1])
    plan = get_query_plan(curated.curate(stored_df, lines_df, sources[2]))
    assert count_shuffles(plan) == 1 and "partial_max" in plan and "Window" not in plan


def test_cli_reverts_load_via_snapshot_restore_and_rollback(
    spark, database, tmp_path, capsys
):
    database_name = f"{database.name}_undo"
    manifest = tmp_path / "manifest.csv"
    manifest.write_text("file_name,data_year\na.csv,2016\n")
    lines = [HEADER, record("A"), record("B").replace("ALPHA", '"TWO\nLINES"')]
    source_dir = write_source_files(tmp_path / "drop", {"a.csv": lines})

    def run_cli(*args: str) -> str:
        cli.main(
            ["--lake", str(tmp_path / "lake"), "--database", database_name, *args],
            spark,
        )
        return capsys.readouterr().out

    def count_rows() -> int:
        return scan_table(open_table(spark, database_name)).count()

    run_cli("snapshot", "empty")
    assert "wind" in run_cli("add-measure", "wind", "wind")
    run_cli("land", str(manifest), source_dir, "--in-parts", "--part-bytes", "50")
    assert "a.csv" in run_cli("checksums")
    run_cli("--multiline", "load", str(manifest), source_dir, "2016", "2016")
    assert "|a.csv    |0      |0           |2" in run_cli(
        "progress"
    ) and "snow" in run_cli("statistics")
    run_cli("cluster")
    assert "TWO" in run_cli("station", "B") and "topic" in run_cli("curate")
    assert "empty" in run_cli("snapshot", "loaded")
    run_cli("restore", "empty")
    assert count_rows() == 0 and "|XA" in run_cli(
        "report", "monthly_country_summary", "--as-of", "loaded"
    )
    run_cli("restore", "loaded")
    run_cli("--multiline", "roll-back", "--files", "a.csv")
    assert count_rows() == 0 and ".parquet" in run_cli("expire", "loaded")
    assert "loaded" not in run_cli("snapshots")
