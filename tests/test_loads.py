"""Tests for landing, publishing, batch loads, the end-to-end load and the CLI."""

from pathlib import Path

import pytest

from stationlake import cli
from stationlake.operators.frames import create_local_dataframe
from stationlake.plans import batch_loads, lake, publish
from stationlake.queries.readback import published
from stationlake.sources.landing import land_new_files
from stationlake.sources.ledger import PROGRESS_SCHEMA, Ledger
from stationlake.sources.outages import TopicWithOutage
from stationlake.sources.topic import FolderTopic
from stationlake.streaming.live_tables import read_live_table
from stationlake.streaming.revisions import detect_corrections
from stationlake.table.catalog import create_database, open_table, scan_table
from tests.builders import (
    HEADER,
    Feed,
    to_multiset,
    write_source_files,
    list_parquet_files,
    make_observation,
    payload,
    record,
    store,
)

FILES = {
    "2016.csv": [HEADER, record("A"), record("A", tmax="1"), record("B", "2015-12-31")],
    "2017.csv": [HEADER, record("C", "2017-01-01"), record("A", tmax="2")],
    "refused.csv": [record("REFUSED")],
}
MANIFEST_ENTRIES = [
    ("2016.csv", 2016),
    ("2016.csv", 2016),
    ("2017.csv", 2017),
    ("refused.csv", 2016),
    ("gone", 2016),
]


def create_manifest(spark, entries):
    return create_local_dataframe(spark, entries, "file_name string, data_year int")


def test_landing(spark, tmp_path):
    drop_zone = tmp_path / "drop"
    raw_zone = tmp_path / "raw"
    write_source_files(
        drop_zone, {"old.csv": ["new content"], "empty.csv": [], "unlisted.csv": ["x"]}
    )
    write_source_files(
        raw_zone,
        {
            "old.csv": [],
            "NEW.CSV": ["x"],
            "gone.csv": ["x"],
            ".landing-stopped": ["half"],
        },
    )
    content = "\N{ZERO WIDTH NO-BREAK SPACE}é\r\n".encode() * 500 + b"\xff no line feed"
    (drop_zone / "new.csv").write_bytes(content)
    (drop_zone / "folder").mkdir()
    file_names = [
        "new.csv",
        "new.csv",
        "old.csv",
        "empty.csv",
        "gone.csv",
        "folder",
        "../outside",
    ]
    manifest_df = create_manifest(spark, [(name, 2016) for name in file_names])

    report_df = land_new_files(
        manifest_df, str(drop_zone), str(raw_zone), range_bytes=300
    )

    assert sorted(row[:4] for row in report_df.collect()) == [
        ("../outside", "failed", 0, 0),
        ("empty.csv", "landed", 0, 0),
        ("folder", "failed", 0, 0),
        ("gone.csv", "missing", 0, 0),
        ("new.csv", "landed", 501, len(content)),
        ("old.csv", "skipped", 0, 0),
    ]
    assert (raw_zone / "new.csv").read_bytes() == content
    assert (raw_zone / "old.csv").read_bytes() == b""
    assert len(list(raw_zone.iterdir())) == 6
    assert (
        land_new_files(manifest_df, str(drop_zone), str(raw_zone))
        .filter("status = 'landed'")
        .isEmpty()
    )


def test_audit_covers_every_landed_file(spark, tmp_path):
    edge_case_files = {
        name: ["x"] for name in ("_a.csv", ".a.csv", "a.gz", "a:b", "%_a.csv%")
    }
    listed_files = {**edge_case_files, "empty.csv": []}
    drop_zone = write_source_files(
        tmp_path / "drop", {**listed_files, "_unlisted": ["x"]}
    )
    write_source_files(tmp_path / "drop" / "late", {"b.csv": ["x"]})
    file_names = [*listed_files, "late/b.csv"]
    manifest_path = tmp_path / "manifest.csv"
    manifest_path.write_text(
        "file_name,data_year\n" + "".join(f"{name},2016\n" for name in file_names)
    )

    def run_and_get_statuses(command: str, output_name: str) -> dict:
        output_path = str(tmp_path / output_name)
        args = ["--lake", str(tmp_path / "lake"), "--output", output_path, command]
        cli.main([*args, str(manifest_path), drop_zone], spark)
        return dict(
            spark.read.parquet(output_path).select("file_name", "status").collect()
        )

    unlisted = {"_unlisted": "unlisted"}
    assert run_and_get_statuses("audit", "before") == {
        **dict.fromkeys(file_names, "pending"),
        **unlisted,
    }
    assert run_and_get_statuses("land", "landed") == dict.fromkeys(file_names, "landed")
    write_source_files(tmp_path / "drop", {"_a.csv": ["longer"]})
    write_source_files(
        Path(lake.LakeLayout(str(tmp_path / "lake")).raw_zone),
        {".landing-stopped": ["half"]},
    )
    expected = {**dict.fromkeys(file_names, "current"), "_a.csv": "stale", **unlisted}
    assert run_and_get_statuses("audit", "after") == expected


def test_publishing_resumes_without_data_loss_and_tracks_progress_per_file(
    spark, tmp_path
):
    raw_zone = write_source_files(tmp_path / "raw", FILES)
    ledger_path = str(tmp_path / "progress")
    topic = FolderTopic(str(tmp_path / "topic"))
    Ledger(spark, ledger_path).save_progress(
        create_local_dataframe(spark, [("2016.csv", 2)], PROGRESS_SCHEMA)
    )

    with pytest.raises(OSError):
        failing_topic = TopicWithOutage(
            FolderTopic(topic.path, segment_messages=1), n_chunks=1
        )
        publish.resume_publishing(spark, raw_zone, failing_topic, ledger_path)
    publish.resume_publishing(spark, raw_zone, topic, ledger_path, ["2017.csv"])
    publish.resume_publishing(spark, raw_zone, topic, ledger_path)

    assert to_multiset(published(spark, topic), "ghcn_din", "tmax") == {
        ("B", 12.5): 1,
        ("C", 12.5): 1,
        ("A", 2): 1,
    }
    assert dict(Ledger(spark, ledger_path).progress().collect()) == {
        "2016.csv": 3,
        "2017.csv": 2,
        "refused.csv": 0,
    }


def test_publishing_retries_only_unfinished_groups_without_duplicates(
    spark, tmp_path, monkeypatch
):
    raw_zone = write_source_files(tmp_path / "raw", FILES)
    ledger_path = str(tmp_path / "progress")
    topic = FolderTopic(str(tmp_path / "topic"))
    original_save = Ledger.save_progress
    save_results = []

    def fail_after_first_save(*args):
        if save_results:
            raise OSError("stopped after the messages were out")
        save_results.append(original_save(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Ledger, "save_progress", fail_after_first_save)
        publish.resume_publishing(spark, raw_zone, topic, ledger_path, group_files=1)
    assert Ledger(spark, ledger_path).file_states().filter("is_finished").count() == 1

    assert publish.resume_publishing(spark, raw_zone, topic, ledger_path).count() == 2
    assert publish.resume_publishing(spark, raw_zone, topic, ledger_path).isEmpty()
    assert to_multiset(published(spark, topic), "ghcn_din") == {
        ("A",): 3,
        ("B",): 1,
        ("C",): 1,
    }


def test_cli_commands_share_ledger_and_load_respects_year_range(
    spark, database, tmp_path
):
    edge_case_files = {
        name: [HEADER, record(name)] for name in ("_a.csv", ".a.csv", "a.gz")
    }
    drop_zone = write_source_files(tmp_path / "drop", {**FILES, **edge_case_files})
    entries = [*MANIFEST_ENTRIES, *((name, 2016) for name in edge_case_files)]
    manifest_path = tmp_path / "manifest.csv"
    manifest_path.write_text(
        "file_name,data_year\n" + "".join(f"{name},{year}\n" for name, year in entries)
    )

    def run_and_get_station_counts(*args: str):
        db_name = f"{database.name}_ledger"
        cli.main(
            ["--lake", str(tmp_path / "lake"), "--database", db_name, *args], spark
        )
        return to_multiset(scan_table(open_table(spark, db_name)), "station_id")

    run_and_get_station_counts("create")
    run_and_get_station_counts("land", str(manifest_path), drop_zone)
    run_and_get_station_counts("publish", "--files", "2016.csv")
    expected_2016 = {("A",): 2, ("B",): 1, **{(name,): 1 for name in edge_case_files}}
    assert (
        run_and_get_station_counts(
            "load", str(manifest_path), drop_zone, "2016", "2016"
        )
        == expected_2016
    )
    run_and_get_station_counts("stream-publish", "--drain")
    expected_all = {**expected_2016, ("A",): 3, ("C",): 1}
    assert (
        run_and_get_station_counts(
            "load", str(manifest_path), drop_zone, "2016", "2017"
        )
        == expected_all
    )


def test_backfill_loads_requested_years_once(spark, table, tmp_path, caplog):
    raw_zone = write_source_files(tmp_path / "raw", FILES)
    batch_loads.backfill_years(
        table, raw_zone, create_manifest(spark, MANIFEST_ENTRIES), 2015, 2016
    )
    batch_loads.backfill_years(
        table, raw_zone, create_manifest(spark, MANIFEST_ENTRIES), 1990, 1991
    )
    assert to_multiset(scan_table(table), "station_id") == {("A",): 2, ("B",): 1}
    assert "Files with the status bad_header: 1, such as refused.csv" in caplog.text


def test_reload_overwrites_only_partitions_with_incoming_records(table, tmp_path):
    store(
        table,
        [
            make_observation("OLD"),
            make_observation("STAYS", "2016-02-01"),
            make_observation("STAYS", "2015-12-01"),
        ],
    )
    for _ in range(2):
        replaced_partitions = batch_loads.reload_year(
            table, write_source_files(tmp_path / "raw", FILES), 2016
        )
    assert replaced_partitions == {("XA", 2016, 1): 3}
    assert to_multiset(scan_table(table), "station_id") == {("A",): 3, ("STAYS",): 2}


def test_only_missing_station_days_are_inserted(table, tmp_path):
    store(table, [make_observation("B", "2015-12-31", "XB")])
    raw_zone = write_source_files(tmp_path / "raw", FILES)
    assert batch_loads.load_missing_observations(table, raw_zone).count() == 2
    assert batch_loads.load_missing_observations(table, raw_zone).isEmpty()
    assert set(to_multiset(scan_table(table), "station_id", "temperature_max")) == {
        ("A", 2),
        ("B", 0),
        ("C", 12.5),
    }


def test_rerun_registers_partitions_from_interrupted_insert(table, tmp_path):
    store(table, [make_observation("A")], register=False)
    raw_zone = write_source_files(tmp_path / "raw", {"a.csv": [HEADER, record("A")]})
    assert batch_loads.load_missing_observations(table, raw_zone).isEmpty()
    assert scan_table(table).count() == 1


def test_load_lake_stops_on_failure_and_reruns_idempotently(
    spark, database, tmp_path, monkeypatch
):
    layout = lake.LakeLayout(str(tmp_path / "lake"), f"{database.name}_lake")
    args = (
        create_manifest(spark, MANIFEST_ENTRIES),
        write_source_files(tmp_path / "drop", FILES),
        layout,
        2016,
        2017,
    )

    def raise_storage_error(*_, **__):
        raise OSError("the table's storage is down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake, "stream_to_table", raise_storage_error)
        lake.load_lake(*args)
    assert not list_parquet_files(layout.warehouse)

    for _ in range(2):
        table = lake.load_lake(*args)
        assert to_multiset(scan_table(table), "station_id") == {
            ("A",): 3,
            ("B",): 1,
            ("C",): 1,
        }


def test_cli_runs_pipeline_step_by_step(spark, database, tmp_path, capsys):
    manifest_path = tmp_path / "manifest.csv"
    manifest_path.write_text(
        "file_name,data_year\n"
        + "".join(f"{name},{year}\n" for name, year in MANIFEST_ENTRIES)
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "stationlake"
    scratch_before = set(scratch_dir.glob("*"))

    def run_cli(*args: str) -> str:
        cli.main(
            [
                "--lake",
                str(tmp_path / "lake"),
                "--database",
                f"{database.name}_cli",
                *args,
            ],
            spark,
        )
        return capsys.readouterr().out

    assert "batch_id" in run_cli("create", "--track-batches")
    assert "missing" in run_cli(
        "land", str(manifest_path), write_source_files(tmp_path / "drop", FILES)
    )
    write_source_files(tmp_path / "drop", {"2017.csv": [HEADER]})
    assert "|2017.csv   |stale" in run_cli(
        "audit", str(manifest_path), str(tmp_path / "drop")
    )
    assert "bad_header" in run_cli("publish")
    run_cli("stream", "--drain")
    run_cli("deduplicate")
    assert "temperature_max" in run_cli("maintain")
    query = f"SELECT count(*) * :k AS n FROM {database.name}_cli.weather_data"
    assert "|300|" in run_cli("sql", query, "--args", '{"k": 100}')
    assert "ghcn_din" in run_cli("report", "schema_drift")
    run_cli("report", "station_directory", "--save-as", "stations")
    assert spark.table(f"{database.name}_cli.stations").count() == 3
    assert set(scratch_dir.glob("*")) == scratch_before


def test_cli_splits_busy_station_days_into_time_slots(spark, database, tmp_path):
    feed = Feed(spark, tmp_path)
    db_name = f"{database.name}_busy"
    feed.send(
        *((3600 * n, payload(station, tmax=n)) for station in "AB" for n in range(3))
    )
    args = ["revision_history", "--topic", feed.topic.path, "--drain", "--busy", "A"]
    cli.main(
        ["--lake", str(tmp_path / "lake"), "--database", db_name, "live", *args], spark
    )

    warehouse = lake.LakeLayout(str(tmp_path / "lake")).warehouse
    history_df = read_live_table(
        create_database(spark, warehouse, db_name), "revision_history"
    )
    assert to_multiset(history_df, "station_id") == {("A",): 3, ("B",): 1}
    assert to_multiset(
        detect_corrections(history_df), "station_id", "old_value", "new_value"
    ) == {(station, n, n + 1): 1 for station in "AB" for n in range(2)}
