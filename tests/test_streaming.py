"""Tests for streaming jobs with late messages, restarts and replays. All payloads are synthetic."""

import datetime
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stationlake.operators.frames import create_local_dataframe
from stationlake.schema import TRACKED_SCHEMA
from stationlake.sources.storage import Folder
from stationlake.sources.topic import read_messages
from stationlake.streaming import (
    consumers,
    live_tables,
    revisions,
    sessions,
    sinks,
    to_table,
    upserts,
)
from stationlake.streaming.from_files import stream_files_to_table
from stationlake.streaming.runner import Run
from stationlake.table.catalog import create_table, open_table, scan_table
from stationlake.table.repairs import merge_observations
from tests.builders import (
    BAD_LINE,
    HEADER,
    Feed,
    to_multiset,
    write_source_files,
    file_counts,
    list_parquet_files,
    make_observation,
    observations,
    payload,
    record,
    store,
)


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path)


def feed_with_replays(feed: Feed, job, *batches: list) -> None:
    """Send each batch and restart the job to process it, then replay the last batch."""
    for batch in batches:
        feed.send(*batch)
        job(feed.stream()).awaitTermination()
    feed.forget_last_commit()
    job(feed.stream()).awaitTermination()


def live(feed: Feed, database, job, *batches: list):
    feed_with_replays(
        feed, lambda messages_df: job(messages_df, database, "live", feed.run), *batches
    )
    return live_tables.read_live_table(database, "live")


def test_writes_each_message_exactly_once_to_its_date_partition(feed, table):
    def start_stream(messages_df):
        return to_table.stream_to_table(messages_df, table, feed.run)

    late_batch = [
        payload(date="2015-12-31"),
        payload(),
        payload(country_code="X'/Q"),
        None,
    ]
    feed_with_replays(feed, start_stream, [payload(), payload()], late_batch)
    assert to_multiset(scan_table(table), "country_code", "year") == {
        ("XA", 2016): 3,
        ("XA", 2015): 1,
        ("X'/Q", 2016): 1,
        ("UNKNOWN", None): 1,
    }
    files_before = list_parquet_files(table.location)
    start_stream(feed.stream()).awaitTermination()
    assert list_parquet_files(table.location) == files_before


@pytest.mark.parametrize("step", ["write", "move", "register"])
def test_failed_batch_stops_query_and_completes_on_restart(
    feed, table, monkeypatch, step
):
    store(table, [make_observation(country="XB")])
    feed.send(payload(), payload(country_code="XB"), payload(country_code="XC"))
    original_append = sinks.append_partitioned
    original_adopt = Folder.adopt
    failure_points = {
        "write": (sinks, "append_partitioned", original_append),
        "move": (
            Folder,
            "adopt",
            lambda self, source, files: original_adopt(self, source, sorted(files)[:2]),
        ),
        "register": (sinks, "register_partitions", lambda *_: None),
    }
    target, attr_name, run_step = failure_points[step]

    def run_then_fail(*args):
        run_step(*args)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target, attr_name, run_then_fail)
        to_table.stream_to_table(feed.stream(), table, feed.run).awaitTermination()
    to_table.stream_to_table(feed.stream(), table, feed.run).awaitTermination()
    assert to_multiset(scan_table(table), "country_code") == {
        ("XA",): 1,
        ("XB",): 2,
        ("XC",): 1,
    }


def test_new_checkpoint_is_not_treated_as_replay(feed, database, tmp_path):
    table = create_table(database, schema=TRACKED_SCHEMA)
    feed.send(payload())
    for checkpoint in ("first", "second"):
        run = Run(str(tmp_path / checkpoint), trigger_seconds=None)
        to_table.stream_to_table(feed.stream(), table, run).awaitTermination()
    assert list(to_multiset(scan_table(table), "batch_id").values()) == [1, 1]


def test_running_stream_processes_messages_on_arrival(feed, table):
    query = to_table.stream_to_table(
        feed.stream(), table, Run(feed.run.checkpoint, 0.1)
    )
    try:
        for expected in (1, 2):
            feed.send(payload())
            deadline = time.monotonic() + 120
            while scan_table(table).count() < expected and time.monotonic() < deadline:
                query.processAllAvailable()
            assert scan_table(table).count() == expected
    finally:
        query.stop()


def test_compaction_between_batches_includes_all_files(feed, table):
    store(table, [make_observation()] * 10, rows_per_file=1)
    for _ in range(3):
        feed.send(payload())
    query = to_table.stream_to_table(feed.stream(), table, feed.run, compact_every=2)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert file_counts(table) == {("XA", 2016, 1): 2}
    assert scan_table(table).count() == 13


def test_every_message_is_stored_or_dead_lettered(spark, feed, table, tmp_path):
    dead_letter_path = str(tmp_path / "dead")
    feed_with_replays(
        feed,
        lambda messages_df: to_table.stream_with_dead_letters(
            messages_df, table, dead_letter_path, feed.run
        ),
        [payload(), b"", b"\xff"],
        [None, b"{}", payload(date="2015-02-29"), payload(tmax="mistyped")],
    )
    assert scan_table(table).count() == 2
    assert sorted(
        spark.read.parquet(dead_letter_path).select("topic_offset", "reason").collect()
    ) == [
        (1, "empty"),
        (2, "broken"),
        (3, "empty"),
        (4, "no_station"),
        (5, "bad_date"),
    ]


@pytest.mark.parametrize("job", [to_table.stream_distinct, to_table.stream_unstored])
def test_deduplicates_across_restarts(feed, table, job):
    feed_with_replays(
        feed,
        lambda messages_df: job(messages_df, table, feed.run),
        [payload(tmax=0), payload(tmax=0), payload(tmax="NaN"), b"broken"],
        [
            payload(extra=1),
            payload(tmax=-0.0),
            payload(tmax="NaN"),
            payload(tmax=2),
            None,
        ],
    )
    expected = {("S1", 0): 1, ("S1", "NaN"): 1, ("S1", 2): 1, (None, 0): 1}
    assert to_multiset(scan_table(table), "station_id", "temperature_max") == expected


def test_upsert_ignores_stale_out_of_order_message(feed, table):
    store(
        table,
        [
            make_observation("A", country="XB"),
            make_observation("A"),
            make_observation(None),
        ],
    )
    feed_with_replays(
        feed,
        lambda messages_df: to_table.stream_upserts(messages_df, table, feed.run),
        [(50, payload("A", tmax=5)), (10, payload("B", tmax=1)), b"broken"],
        [(20, payload("A", tmax=2)), (10, payload("B", tmax=3))],
    )
    expected = {("A", 5): 1, ("B", 3): 1, (None, 0): 1}
    assert to_multiset(scan_table(table), "station_id", "temperature_max") == expected


def test_upsert_of_new_keys_does_not_rewrite_existing_files(feed, table):
    store(table, [make_observation("A"), make_observation("B", "2016-02-01")])
    files_before = list_parquet_files(table.location)
    feed.send(payload("C"), payload("A", "2016-01-03"), payload("B", "2016-02-02"))
    to_table.stream_upserts(feed.stream(), table, feed.run)
    files_after_insert = list_parquet_files(table.location)
    assert files_before < files_after_insert

    feed.send(payload("B", "2016-02-01", tmax=7))
    to_table.stream_upserts(feed.stream(), table, feed.run)
    assert all(
        "month=2" in str(path)
        for path in files_after_insert - list_parquet_files(table.location)
    )
    assert to_multiset(scan_table(table), "temperature_max") == {(0,): 4, (7,): 1}


def test_buffered_batches_merge_together_and_drain_flushes_remainder(
    feed, table, monkeypatch
):
    merged_row_counts = []

    def merge_spy(table, df, index):
        merged_row_counts.append(df.count())
        merge_observations(table, df, index)

    monkeypatch.setattr(upserts, "merge_observations", merge_spy)
    store(
        table,
        [
            make_observation("A", country="XB"),
            make_observation("A"),
            make_observation("KEPT"),
        ],
    )
    feed.send((10, payload("A", tmax=1)), (10, payload("B", tmax=1)))
    feed.send((30, payload("A", tmax=3)), (5, payload("B", tmax=0)))
    feed.send(
        (20, payload("A", tmax=2)),
        (20, payload("C", tmax=2)),
        (20, payload("D", tmax=2)),
    )
    to_table.stream_upserts(feed.stream(), table, feed.run, merge_every=2)

    assert merged_row_counts == [2, 3]
    expected = {("A", 3): 1, ("B", 1): 1, ("C", 2): 1, ("D", 2): 1, ("KEPT", 0): 1}
    assert to_multiset(scan_table(table), "station_id", "temperature_max") == expected
    assert not list(Path(feed.run.checkpoint, "upserts", "waiting").iterdir())


def test_pending_batches_are_merged_once_after_restart(feed, table):
    store(table, [make_observation("A")])
    files_before = list_parquet_files(table.location)
    feed.send((10, payload("A", tmax=1)), (10, payload("B", tmax=1)))
    interval_run = replace(feed.run, trigger_seconds=0.1)
    query = to_table.stream_upserts(feed.stream(), table, interval_run, merge_every=5)
    query.processAllAvailable()
    query.stop()
    assert list_parquet_files(table.location) == files_before

    job = partial(to_table.stream_upserts, table=table, run=feed.run)
    feed.send((20, payload("A", tmax=2)))
    job(feed.stream())
    job(feed.stream())
    assert to_multiset(scan_table(table), "station_id", "temperature_max") == {
        ("A", 2): 1,
        ("B", 1): 1,
    }


def test_saved_starting_offsets_persist_across_restarts(spark, feed, table, tmp_path):
    for station in ("BEFORE", "WHILE DOWN", "LATER"):
        feed.send(payload(station))
        starting_offsets = feed.topic.end_offsets(spark, str(tmp_path / "start"))
        to_table.stream_to_table(
            read_messages(spark, feed.topic, starting_offsets), table, feed.run
        )
    assert to_multiset(scan_table(table), "station_id") == {
        ("WHILE DOWN",): 1,
        ("LATER",): 1,
    }


@pytest.mark.parametrize("backlog", [["BACKLOG"], []])
@pytest.mark.parametrize("restart", ["latest", "earliest"])
def test_latest_resolves_to_end_offsets_at_first_start(
    spark, feed, table, backlog, restart
):
    def run_from(starting_offsets: str) -> None:
        messages_df = read_messages(
            spark, feed.topic, starting_offsets, checkpoint=feed.run.checkpoint
        )
        to_table.stream_to_table(messages_df, table, feed.run)

    for station in backlog:
        feed.send(payload(station))
    run_from("latest")
    assert scan_table(table).isEmpty()
    feed.send(payload("WHILE DOWN"))
    run_from(restart)
    assert to_multiset(scan_table(table), "station_id") == {("WHILE DOWN",): 1}


def test_restart_with_latest_does_not_skip_messages(spark, feed, table):
    for starting_offsets in ("earliest", "latest"):
        feed.send(payload(starting_offsets))
        messages_df = read_messages(
            spark, feed.topic, starting_offsets, checkpoint=feed.run.checkpoint
        )
        to_table.stream_to_table(messages_df, table, feed.run)
    assert to_multiset(scan_table(table), "station_id") == {
        ("earliest",): 1,
        ("latest",): 1,
    }


def test_live_table_appends_versions_and_compacts_them_later(spark, feed, database):
    for tmax in (1, 2):
        feed.send((tmax, payload("A", tmax=tmax)), payload(f"S{tmax}", tmax=9))
    live_tables.stream_latest_per_station(
        feed.stream(), database, "live", feed.run, buckets=1
    )
    table = open_table(spark, database.name, "live")
    for n_files, n_versions in ((2, 4), (1, 3)):
        assert len(list_parquet_files(table.location)) == n_files
        assert scan_table(table).count() == n_versions
        live_df = live_tables.read_live_table(database, "live")
        current_rows = to_multiset(live_df, "station_id", "temperature_max")
        assert current_rows == {("A", 2): 1, ("S1", 9): 1, ("S2", 9): 1}
        live_tables.compact_versions(table, threshold=1)


def test_live_summary(feed, database):
    summary_df = live(
        feed,
        database,
        live_tables.stream_monthly_summary,
        [payload(tmax=-5, prcp=1), b"broken", payload(date="2015-01-01")],
        [payload(tmax="Infinity", prcp=2), None],
    )
    assert set(to_multiset(summary_df)) == {
        ("XA", 2016, 1, 2, -5, None, 3),
        ("XA", 2015, 1, 1, None, None, None),
        ("UNKNOWN", None, None, 2, None, None, None),
    }


def test_intake_windows_include_late_messages(feed, database):
    batches = [(0, b"{}"), (10, None), (90_000, None)], [(9.999, payload())]
    windows_df = live(feed, database, live_tables.stream_intake_windows, *batches)
    assert [row[2:] for row in sorted(windows_df.collect())] == [
        (2, 2 + len(payload()), 1, 0, 3),
        (1, 0, 1, 1, 1),
        (1, 0, 1, 2, 2),
    ]


def test_latest_per_station_keeps_newest_record_date(feed, database):
    latest_df = live(
        feed,
        database,
        live_tables.stream_latest_per_station,
        [(5, payload("A", "2020-01-01", tmax=1)), (5, payload("B", tmax=1))],
        [
            (9, payload("A", "2019-01-01", tmax=2)),
            (5, payload("B")),
            payload("B", None),
        ],
    )
    assert set(
        to_multiset(latest_df, "station_id", "temperature_max", "n_messages")
    ) == {("A", 1, 2), ("B", None, 2)}


def test_late_message_merges_two_sessions(feed, database):
    partial_sessions_df = live(
        feed,
        database,
        sessions.stream_station_sessions,
        [
            (0, payload("A")),
            (600, payload("A")),
            (0, payload("B", None)),
            (0, payload("C")),
        ],
        [
            (300, payload("A", "2015")),
            (300.001, payload("B", None)),
            (0, payload(None)),
        ],
    )
    sessions_df = sessions.merge_partial_sessions(partial_sessions_df)
    duration_expr = "unix_seconds(session_end) - unix_seconds(session_start)"
    assert to_multiset(
        sessions_df.selectExpr("station_id", duration_expr, "n_messages", "first_date")
    ) == {
        ("A", 600, 3, datetime.date(2015, 1, 1)): 1,
        ("B", 0, 1, None): 2,
        ("C", 0, 1, datetime.date(2016, 1, 2)): 1,
    }


def test_sessions_span_midnight_without_rewrite(feed, database):
    midnight, day = 12 * 3600, 24 * 3600
    first_batch = [
        (-2 * day, payload("A")),
        (midnight - 100, payload("A")),
        (3 * day, payload("B")),
    ]
    live(feed, database, sessions.stream_station_sessions, first_batch)
    files_before = list_parquet_files(database.location)

    late_batch = [(midnight + 100, payload("A"))]
    sessions_df = sessions.merge_partial_sessions(
        live(feed, database, sessions.stream_station_sessions, late_batch)
    )

    assert to_multiset(sessions_df, "station_id", "n_messages") == {
        ("A", 1): 1,
        ("A", 2): 1,
        ("B", 1): 1,
    }
    assert len(files_before) == 3 and files_before < list_parquet_files(
        database.location
    )


def test_partial_sessions_are_compacted_and_replay_is_idempotent(feed, database):
    for minute in range(11):
        feed.send((60 * minute, payload("A")), (120 * minute, payload("B")))
    job = partial(sessions.stream_station_sessions, gap_seconds=60, fold_every=10)
    job(feed.stream(), database, "live", feed.run)
    partial_sessions_df = live(feed, database, job)
    assert len(list_parquet_files(database.location)) == 1
    assert to_multiset(partial_sessions_df, "station_id", "n_messages") == {
        ("A", 11): 1,
        ("B", 1): 11,
    }


@pytest.mark.parametrize("busy", [(), ("S1",)])
def test_late_message_retracts_correction_without_rewrite(feed, database, busy):
    def send_and_get_corrections(busy_stations, *messages):
        job = partial(revisions.stream_revision_history, busy_stations=busy_stations)
        history_df = live(feed, database, job, list(messages))
        columns = ("topic_offset", "measure", "old_value", "new_value")
        return to_multiset(revisions.detect_corrections(history_df), *columns)

    first_batch = (0, payload(tmax=1, snow="NaN")), (7200, payload(tmax=2, snow="NaN"))
    assert send_and_get_corrections(busy, *first_batch) == {(1, "tmax", 1, 2): 1}
    files_before = list_parquet_files(database.location)

    # Restarting with different busy_stations must not split the state for a station-day.
    late_batch = (3600, payload(tmax=2, snow="NaN")), (
        7201,
        payload(tmax=2, snow="NaN", prcp=0),
    )
    assert send_and_get_corrections({"S1"} - set(busy), *late_batch) == {
        (2, "tmax", 1, 2): 1,
        (3, "prcp", None, 0): 1,
    }
    assert files_before < list_parquet_files(database.location)
    assert live_tables.read_live_table(database, "live").count() == (3 if busy else 1)


def test_revision_history_ignores_resent_unchanged_records(feed, database):
    batches = [payload(tmax=0, snow="NaN")], [payload(tmax=-0.0, snow="NaN")]
    history_df = live(feed, database, revisions.stream_revision_history, *batches)
    assert history_df.isEmpty() and revisions.detect_corrections(history_df).isEmpty()


def test_revision_history_is_compacted_periodically(feed, database):
    for reading in range(12):
        feed.send((-reading, payload(tmax=reading)))
    revisions.stream_revision_history(
        feed.stream(), database, "live", feed.run, fold_every=11
    )
    assert len(list_parquet_files(database.location)) == 1
    corrections_df = revisions.detect_corrections(
        live_tables.read_live_table(database, "live")
    )
    assert to_multiset(corrections_df, "old_value", "new_value") == {
        (n + 1, n): 1 for n in range(11)
    }


def test_consumer_starts_at_committed_offsets_and_saves_progress(spark, feed, tmp_path):
    output_path = str(tmp_path / "decoded")
    offsets_path = str(tmp_path / "offsets")
    committed_offsets_df = create_local_dataframe(
        spark, [(0, 2)], consumers.OFFSETS_SCHEMA
    )

    def start_consumer(_):
        return consumers.consume(
            read_messages(spark, feed.topic, committed_offsets_df),
            output_path,
            offsets_path,
            feed.run,
        )

    feed_with_replays(
        feed, start_consumer, [payload("A"), payload("B"), payload("C")], [None]
    )
    assert to_multiset(spark.read.parquet(output_path), "topic_offset", "ghcn_din") == {
        (2, "C"): 1,
        (3, None): 1,
    }
    assert consumers.read_saved_offsets(spark, offsets_path).collect() == [(0, 4)]


def test_alert_is_emitted_once_per_message(spark, feed, tmp_path):
    historical_df = observations(
        spark, [make_observation(temperature_max=10.0, precipitation=5.0)]
    )
    output_path = str(tmp_path / "alerts")
    feed_with_replays(
        feed,
        lambda messages_df: consumers.stream_record_alerts(
            messages_df, historical_df, output_path, feed.run
        ),
        [payload(tmax=10, tmin=-40, prcp=6), payload(date="2016-02-01", tmax=50)],
        [payload(date="2020-01-31", tmax=11), payload(tmax=999.9)],
    )
    alerts = to_multiset(
        spark.read.parquet(output_path),
        "topic_offset",
        "kind",
        "reading",
        "stored_record",
    )
    assert alerts == {(0, "rain", 6, 5): 1, (2, "heat", 11, 10): 1}


def test_each_new_file_is_loaded_once(spark, feed, table, tmp_path):
    reports_path = str(tmp_path / "reports")

    def write_and_ingest(files: dict) -> None:
        raw_zone = write_source_files(tmp_path / "raw", files)
        stream_files_to_table(
            raw_zone, table, feed.run, reports_path
        ).awaitTermination()

    write_and_ingest({"a.csv": [HEADER, record("A")], "b.csv": [record("REFUSED")]})
    write_and_ingest(
        {"c.csv": [HEADER, record("C"), *[BAD_LINE] * 100, record("UNREAD")]}
    )
    feed.forget_last_commit()
    write_and_ingest({})
    assert to_multiset(scan_table(table), "station_id") == {("A",): 1, ("C",): 1}
    assert to_multiset(spark.read.parquet(reports_path), "status") == {
        ("ok",): 1,
        ("bad_header",): 1,
        ("aborted",): 1,
    }


def test_glob_characters_in_file_names_do_not_cause_duplicates(feed, table, tmp_path):
    files = {
        name: [HEADER, record(name)] for name in ("a.csv", "b[1].csv", "c {é}%20.csv")
    }
    stream_files_to_table(
        write_source_files(tmp_path / "raw [new]", files), table, feed.run
    )
    assert to_multiset(scan_table(table), "station_id") == {
        (name,): 1 for name in files
    }


@pytest.mark.parametrize("job", [to_table.stream_unstored, to_table.stream_upserts])
def test_existing_row_lookup_handles_min_and_max_dates(feed, table, job):
    batch = [payload(date="0001-01-01"), payload(date="9999-12-31")]
    feed_with_replays(
        feed, lambda messages_df: job(messages_df, table, feed.run), batch, batch
    )
    assert to_multiset(scan_table(table), "year") == {(1,): 1, (9999,): 1}


@pytest.mark.parametrize(
    "job",
    [
        live_tables.stream_latest_per_station,
        sessions.stream_station_sessions,
        partial(revisions.stream_revision_history, busy_stations=["S1"]),
    ],
)
def test_batch_without_valid_messages_is_noop(feed, database, job):
    assert (
        live(feed, database, job, [None], [payload(date="0215")], [b"{"]).count() == 1
    )
