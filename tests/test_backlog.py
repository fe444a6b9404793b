"""Tests for the backlog reports at each ingestion stage. File names and counts are synthetic."""

from stationlake.analytics import backlog
from stationlake.operators.frames import create_local_dataframe
from tests.builders import to_multiset, messages, payload

FILE_SIZES_SCHEMA = "file_name string, size_bytes bigint"


def test_raw_zone_audit_assigns_one_status_per_file(spark):
    manifest_files = ["same", "same", "grown", "gone", "new", "absent"]
    report_df = backlog.audit_raw_zone(
        create_local_dataframe(spark, zip(manifest_files), "file_name string"),
        create_local_dataframe(
            spark,
            [("same", 5), ("grown", 9), ("new", 1), ("stray", 1)],
            FILE_SIZES_SCHEMA,
        ),
        create_local_dataframe(
            spark,
            [("same", 5), ("grown", 5), ("gone", 5), ("NEW", 1)],
            FILE_SIZES_SCHEMA,
        ),
    )
    assert sorted(to_multiset(report_df, "file_name", "status").elements()) == [
        ("NEW", "withdrawn"),
        ("absent", "undelivered"),
        ("gone", "withdrawn"),
        ("grown", "stale"),
        ("new", "pending"),
        ("same", "current"),
        ("stray", "unlisted"),
    ]


def test_publishing_backlog_flags_progress_exceeding_valid_row_count(spark):
    valid_counts = [("a", 5), ("b", 5), ("c", 5), ("d", 5), ("refused", 0)]
    published_counts = [("b", 2), ("c", 5), ("d", 6), ("e", 1)]
    report_df = backlog.publishing_backlog(
        create_local_dataframe(spark, valid_counts, "file_name string, n_valid bigint"),
        create_local_dataframe(
            spark, published_counts, "file_name string, record_count bigint"
        ),
    )
    assert sorted(to_multiset(report_df, "file_name", "n_remaining", "state")) == [
        ("a", 5, "waiting"),
        ("b", 3, "partial"),
        ("c", 0, "done"),
        ("d", 0, "overrun"),
        ("e", 0, "orphan"),
        ("refused", 0, "done"),
    ]


def test_consumer_lag_counts_only_retained_messages(spark):
    messages_df = messages(spark, [(0, payload()), (30, None)]).union(
        messages(spark, [(90, b"")], 50)
    )

    def compute_lag(*committed_offsets):
        offsets_df = create_local_dataframe(
            spark, committed_offsets, "topic_partition bigint, next_offset bigint"
        )
        return list(
            to_multiset(
                backlog.consumer_lag(messages_df, offsets_df),
                "n_waiting",
                "seconds_behind",
            )
        )

    assert compute_lag() == [(3, 90)]
    assert compute_lag((0, 1)) == [(2, 60)]
    assert compute_lag((0, 7)) == [(1, 0)]
    assert compute_lag((0, 51)) == [(0, 0)]
