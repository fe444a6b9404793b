"""Backlog reports for each ingestion stage: landing, publishing and consuming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.frames import full_outer_join


def audit_raw_zone(
    manifest: DataFrame, delivered: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return the status of every listed, delivered or landed file by comparing `size_bytes`.

    Landing matches on file name only, so a file redelivered with different content stays
    'stale' until handled manually. The other statuses are 'current', 'withdrawn' (landed,
    but no longer in the drop folder), 'pending', 'unlisted' and 'undelivered'.
    """
    status_sql = """
        CASE WHEN landed_bytes = delivered_bytes THEN 'current'
             WHEN landed_bytes <> delivered_bytes THEN 'stale'
             WHEN landed_bytes IS NOT NULL THEN 'withdrawn'
             WHEN delivered_bytes IS NULL THEN 'undelivered'
             WHEN is_listed THEN 'pending'
             ELSE 'unlisted' END AS status"""
    return full_outer_join(
        ["file_name"],
        manifest.selectExpr("file_name", "true AS is_listed"),
        delivered.selectExpr("file_name", "size_bytes AS delivered_bytes"),
        landed.selectExpr("file_name", "size_bytes AS landed_bytes"),
    ).selectExpr(
        "file_name",
        status_sql,
        "coalesce(is_listed, false) AS is_listed",
        "delivered_bytes",
        "landed_bytes",
    )


def publishing_backlog(report: DataFrame, progress: DataFrame) -> DataFrame:
    """Count the unpublished records of each file in the ingest `report` or saved `progress`.

    A sent count above the file's record count is marked 'overrun': the file was replaced or is
    rejected, and a resumed load would silently skip it. Progress without a file is an 'orphan'.
    """
    state_sql = """
        CASE WHEN n_records IS NULL THEN 'orphan'
             WHEN n_sent > n_records THEN 'overrun'
             WHEN n_sent = n_records THEN 'done'
             WHEN n_sent = 0 THEN 'waiting'
             ELSE 'partial' END AS state"""
    return (
        full_outer_join(
            ["file_name"],
            report.selectExpr("file_name", "n_valid AS n_records"),
            progress.selectExpr("file_name", "record_count AS n_sent"),
        )
        .fillna(0, "n_sent")
        .selectExpr("*", "greatest(n_records - n_sent, 0) AS n_remaining", state_sql)
    )


def consumer_lag(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Compute consumer lag per topic partition, in messages and in seconds of send time.

    Messages are counted directly, since subtracting offsets would include those the topic has lost.
    """
    is_unconsumed = F.expr("next_offset IS NULL OR topic_offset >= next_offset")
    lag_seconds_sql = "unix_seconds(newest_sent_at) - unix_seconds(oldest_waiting_at)"
    return (
        messages.join(committed_offsets, "topic_partition", "left")
        .groupBy("topic_partition", "next_offset")
        .agg(
            F.expr("max(topic_offset) + 1 AS end_offset"),
            F.count_if(is_unconsumed).alias("n_waiting"),
            F.min(F.when(is_unconsumed, F.col("sent_at"))).alias("oldest_waiting_at"),
            F.max("sent_at").alias("newest_sent_at"),
        )
        .withColumn("seconds_behind", F.expr(f"coalesce({lag_seconds_sql}, 0)"))
    )
