"""Builders for small test inputs. All stations, readings and malformed payloads are synthetic."""

import datetime
import json
import math
import os
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame

from stationlake.operators.frames import create_local_dataframe
from stationlake.schema import MESSAGE_SCHEMA, TABLE_COLUMNS, TRACKED_SCHEMA
from stationlake.sources.files import read_archived_lines
from stationlake.sources.topic import FolderTopic
from stationlake.streaming.runner import Run
from stationlake.table.catalog import Table
from stationlake.table.partitions import partition_file_counts, register_partitions
from stationlake.table.writes import append_partitioned

HEADER = "GHCN_DIN;DATE;PRCP;SNOW;TMAX;TMIN;ELEVATION;NAME;COORD;COUNTRY_CODE"
BAD_LINE = "only;three;cells"
NOON = datetime.datetime(2021, 1, 1, 12, tzinfo=datetime.UTC)


def record(station="S1", date="2016-01-02", tmax="12.5", country="XA") -> str:
    return f"{station};{date};1.5;0;{tmax};-2.5;100;ALPHA;40.5, -73.25;{country}"


def make_lines_df(spark, files: dict[str, list[str]], step: int = 1) -> DataFrame:
    rows = [
        (name, (i + 1) * step, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return read_archived_lines(
        create_local_dataframe(
            spark, rows, "file_name string, line_no bigint, line string"
        )
    )


def write_source_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def make_observation(
    station="S1", date="2016-01-02", country="XA", **overrides
) -> dict:
    record_date = date and datetime.date.fromisoformat(str(date))
    return {
        **dict.fromkeys(TABLE_COLUMNS, 0.0),
        "station_id": station,
        "record_date": record_date,
        "name": "",
        "country_code": country,
        "year": record_date and record_date.year,
        "month": record_date and record_date.month,
        "batch_id": 0,
        **overrides,
    }


def observations(spark, rows: list[dict]) -> DataFrame:
    return create_local_dataframe(
        spark,
        ([row[name] for name in TRACKED_SCHEMA.names] for row in rows),
        TRACKED_SCHEMA,
    )


def store(
    table: Table, rows: list[dict], rows_per_file: int = 0, register: bool = True
) -> None:
    """Append rows to the table, writing at most `rows_per_file` rows to each file."""
    df = observations(table.spark, rows).select(*table.schema.names).coalesce(1)
    table.spark.conf.set("spark.sql.files.maxRecordsPerFile", rows_per_file)
    try:
        append_partitioned(df, table.location)
    finally:
        table.spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    if register:
        register_partitions(
            table, {(row["country_code"], row["year"], row["month"]) for row in rows}
        )


def file_counts(table: Table) -> dict[tuple, int]:
    return {row[:3]: row.n_files for row in partition_file_counts(table).collect()}


def list_parquet_files(location: str) -> set[Path]:
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))


def corrupt_files(paths) -> None:
    """Corrupt the files so that reads fail, preserving their size and modification time."""
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, normalizing NaN values so that they compare equal."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in selected_df.collect()
    )


def payload(station="S1", date="2016-01-02", **fields) -> bytes:
    return json.dumps(
        {"ghcn_din": station, "date": date, "country_code": "XA", **fields}
    ).encode()


def messages(spark, payloads: list, first_offset: int = 0) -> DataFrame:
    """Build a message DataFrame from payloads or (send time in seconds after noon, payload) pairs."""
    timed_payloads = (
        entry if isinstance(entry, tuple) else (0, entry) for entry in payloads
    )
    rows = [
        (0, first_offset + i, NOON + datetime.timedelta(seconds=seconds), body)
        for i, (seconds, body) in enumerate(timed_payloads)
    ]
    return create_local_dataframe(spark, rows, MESSAGE_SCHEMA)


class Feed:
    """A folder-backed topic that tests publish to in batches, with a consumer checkpoint."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.topic = FolderTopic(str(folder / "topic"))
        self.run = Run(
            str(folder / "checkpoint"), trigger_seconds=None, state_partitions=2
        )
        self._sent = 0

    def send(self, *payloads) -> None:
        batch_df = messages(self.spark, list(payloads), self._sent).coalesce(1)
        self.topic.write_segments(batch_df, self.topic.path)
        self._sent += len(payloads)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame with one micro-batch per `send` call."""
        return self.topic.subscribe(self.spark, "earliest", self.topic.segment_messages)

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = Path(self.run.checkpoint) / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)
