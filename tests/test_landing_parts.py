"""Tests for landing large files in parts and reading them as one file. All data is synthetic."""

import os
import zlib

import pytest

from stationlake.operators.frames import create_local_dataframe
from stationlake.sources import landing
from stationlake.sources.files import list_files, scan_delimited
from stationlake.streaming.from_files import stream_files_to_table
from stationlake.streaming.runner import Run
from stationlake.table.catalog import scan_table
from tests.builders import HEADER, to_multiset, write_source_files, record

FILE_NAME = "_a [1]+é.csv"
PART_BYTES = 500
# One line is longer than a part, and many begin with a BOM that would be stripped at a part start.
LINES = [
    HEADER,
    "x" * 1700,
    *(("\ufeff" if n % 3 else "") + record(f"S{n}") for n in range(60)),
]
FILE_CONTENT = "\n".join(LINES).encode()


@pytest.fixture
def job(spark, root, tmp_path) -> tuple:
    write_source_files(tmp_path / "drop", {"small.csv": [HEADER]})
    (tmp_path / "drop" / FILE_NAME).write_bytes(FILE_CONTENT)
    manifest_df = create_local_dataframe(
        spark, [(FILE_NAME,), ("small.csv",)], "file_name string"
    )
    return manifest_df, f"{root}/drop", f"{root}/raw"


def run_partial_landing(job: tuple) -> None:
    landing_job = landing.LandingJob(*job, PART_BYTES, in_parts=True)
    landing_job.carry_out(landing_job.ranges().filter("2 * start < size"))


def test_multipart_landing_is_atomic_and_resumes_without_recopying(
    spark, job, tmp_path
):
    raw_zone = job[-1]
    run_partial_landing(job)
    for list_fn in (list_files, landing.list_landed, scan_delimited):
        assert set(to_multiset(list_fn(spark, raw_zone), "file_name")) == {
            ("small.csv",)
        }
    part_stats = {
        path: path.stat() for path in (tmp_path / "raw").glob("_parts/*/*/*/*")
    }
    copied_bytes = sum(stat.st_size for stat in part_stats.values())
    assert (
        0
        < copied_bytes
        == dict(landing.get_stored_bytes(spark, raw_zone).collect())[FILE_NAME]
    )

    # Restart without passing the part size or enabling multipart mode.
    report = landing.land_new_files(*job).filter("status = 'landed'").collect()
    assert report == [
        (
            FILE_NAME,
            "landed",
            len(LINES),
            len(FILE_CONTENT),
            len(FILE_CONTENT) - copied_bytes,
            None,
        )
    ]
    assert all(path.stat().st_ino == stat.st_ino for path, stat in part_stats.items())
    parts = sorted(
        tmp_path.glob("raw/_parts/*/*/*/*"), key=lambda path: int(path.parent.name[5:])
    )
    assert b"".join(path.read_bytes() for path in parts) == FILE_CONTENT

    expected_sizes = {FILE_NAME: len(FILE_CONTENT), "small.csv": len(HEADER) + 1}
    assert dict(list_files(spark, raw_zone).collect()) == expected_sizes
    assert dict(landing.list_landed(spark, raw_zone).collect()) == expected_sizes
    checksums_df = landing.checksum_landed_files(spark, raw_zone, range_bytes=300)
    assert (FILE_NAME, len(FILE_CONTENT), zlib.crc32(FILE_CONTENT)) in to_multiset(
        checksums_df
    )
    lines = scan_delimited(spark, raw_zone, [FILE_NAME]).collect()
    assert [row.line for row in sorted(lines, key=lambda row: row.line_no)] == LINES
    assert set(to_multiset(landing.land_new_files(*job), "status", "n_copied")) == {
        ("skipped", 0)
    }


@pytest.mark.parametrize("root", ["hadoop_only"], indirect=True)
def test_unmounted_storage_lands_in_parts_and_streams_exactly_once(
    table, job, tmp_path
):
    run = Run(str(tmp_path / "checkpoint"), trigger_seconds=None)
    landing.land_new_files(*job, PART_BYTES)
    assert len(list(tmp_path.glob("raw/_parts/*/*/*"))) > 5
    for _ in range(2):
        stream_files_to_table(job[-1], table, run)
        assert scan_table(table).count() == 60


@pytest.mark.parametrize("root", ["mounted"], indirect=True)
def test_stale_parts_are_not_reused_for_redelivered_file(spark, job, tmp_path):
    run_partial_landing(job)
    new_content = FILE_CONTENT.replace(b"x", b"y")
    (tmp_path / "drop" / FILE_NAME).write_bytes(new_content)
    os.utime(tmp_path / "drop" / FILE_NAME, (1, 1))
    landing.land_new_files(*job, PART_BYTES, in_parts=True)
    checksums = to_multiset(landing.checksum_landed_files(spark, job[-1]))
    assert (FILE_NAME, len(FILE_CONTENT), zlib.crc32(new_content)) in checksums


@pytest.mark.parametrize("root", ["mounted"], indirect=True)
def test_failed_part_blocks_only_its_own_file(job, tmp_path):
    run_partial_landing(job)
    (conflicting_file := next(tmp_path.glob("raw/_parts/*/*")) / "part=9").touch()
    assert (FILE_NAME, "failed") in to_multiset(
        landing.land_new_files(*job), "file_name", "status"
    )
    conflicting_file.unlink()
    landed = landing.land_new_files(*job).filter("status = 'landed'").first()
    assert landed.n_bytes == len(FILE_CONTENT) and landed.n_copied < 2 * PART_BYTES
