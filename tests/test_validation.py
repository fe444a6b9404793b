"""Tests for source file validation. Input lines are synthetic; many are deliberately malformed."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from stationlake.operators import validation
from stationlake.operators.frames import create_local_dataframe
from stationlake.plans.batch_loads import parse_valid_observations
from stationlake.session import get_parallelism, session_options
from stationlake.sources.files import renumber_lines, scan_delimited
from tests.builders import (
    BAD_LINE,
    HEADER,
    to_multiset,
    write_source_files,
    make_lines_df,
    record,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
VALID_LINE = record()

FILES = {
    "two short runs": [
        HEADER,
        *[BAD_LINE] * 99,
        VALID_LINE,
        *[BAD_LINE] * 99,
        VALID_LINE,
    ],
    "one long run": [HEADER, VALID_LINE, *[BAD_LINE] * 100, VALID_LINE, HEADER],
    "header inside run": [
        HEADER,
        *[BAD_LINE] * 50,
        "GHCN_DIN;DATE",
        *[""] * 50,
        VALID_LINE,
    ],
    "mark and blanks": [
        BOM + "\r",
        " \t",
        "  " + HEADER + "\r",
        VALID_LINE + "\r",
        BOM + HEADER,
    ],
    "lower case": [HEADER.lower(), VALID_LINE],
    "quoted": ['"GHCN_DIN"' + HEADER.removeprefix("GHCN_DIN"), VALID_LINE],
    "eleven": [HEADER + ";", VALID_LINE],
    "only blank": [""],
}
# status, lines, valid, invalid, header, unread
EXPECTED_REPORT = {
    "two short runs": ("ok", 201, 2, 198, 1, 0),
    "one long run": ("aborted", 104, 1, 100, 1, 2),
    "header inside run": ("aborted", 103, 0, 100, 2, 1),
    "mark and blanks": ("ok", 5, 2, 2, 1, 0),
    "lower case": ("bad_header", 2, 0, 0, 0, 2),
    "quoted": ("bad_header", 2, 0, 0, 0, 2),
    "eleven": ("bad_header", 2, 0, 0, 0, 2),
    "only blank": ("bad_header", 1, 0, 0, 0, 1),
}


def collect_by_file(df) -> dict:
    return {row[0]: row[1:] for row in df.collect()}


@pytest.mark.parametrize("step", [1, 100_003])
def test_report_is_independent_of_line_number_gaps(spark, step):
    assert (
        collect_by_file(validation.ingest_report(make_lines_df(spark, FILES, step)))
        == EXPECTED_REPORT
    )


@pytest.mark.parametrize("split_bytes", [200, 1 << 27])
def test_report_is_independent_of_input_split_size(spark, tmp_path, split_bytes):
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = scan_delimited(spark, write_source_files(tmp_path / "raw", FILES))
    validated = validation.validate_files(lines_df)
    assert collect_by_file(validated.report()) == EXPECTED_REPORT
    assert validated.records().count() == sum(
        counts[2] for counts in EXPECTED_REPORT.values()
    )


def test_scan_avoids_partition_skew_with_mixed_file_sizes(spark, tmp_path):
    small_files = {f"small-{i}.csv": [HEADER, record()] for i in range(100)}
    source_dir = write_source_files(
        tmp_path / "raw", {"large.csv": [HEADER, *[record()] * 60_000], **small_files}
    )
    partition_counts_df = (
        scan_delimited(spark, source_dir).groupBy(F.spark_partition_id()).count()
    )
    assert (
        partition_counts_df.agg(F.max("count")).first()[0]
        < 60_000 / get_parallelism(spark) * 1.5
    )


def test_scan_preserves_order_across_splits_and_reads_only_named_files(spark, tmp_path):
    file_name = "a b+c%41[é].csv"
    expected = [f"line {i}\rstill line {i}" for i in range(1, 501)]
    source_dir = write_source_files(
        tmp_path / "raw [1]", {"other.csv.gz": ["made-up damage: opening this fails"]}
    )
    (tmp_path / "raw [1]" / file_name).write_bytes((BOM + "\n".join(expected)).encode())
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        lines_df = scan_delimited(spark, source_dir, [file_name, "absent.csv"])
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 5
    actual = sorted(
        renumber_lines(lines_df).select("file_name", "line_no", "line").collect()
    )
    assert actual == [(file_name, i, line) for i, line in enumerate(expected, 1)]


def test_validate_headers_covers_source_and_manifest_files(spark):
    manifest_df = create_local_dataframe(
        spark, [("eleven",), ("eleven",), ("empty",)], "file_name string"
    )
    results = collect_by_file(
        validation.validate_headers(make_lines_df(spark, FILES), manifest_df)
    )
    assert results["eleven"] == (True, 11, False)
    assert results["empty"] == (True, 0, False)
    assert results["only blank"] == (False, 0, False)
    assert results["mark and blanks"] == (False, 10, True)
    assert results["quoted"] == (False, 10, False)


def test_every_line_is_classified_as_header_record_or_reject(spark):
    lines_df = make_lines_df(
        spark, {**FILES, "wide": [BOM + HEADER, VALID_LINE + ";x", "\r"]}
    )
    validated = validation.validate_files(lines_df)
    key_columns = ("file_name", "line_no")
    non_header_keys = to_multiset(validation.drop_header_rows(lines_df), *key_columns)
    assert (
        to_multiset(validated.records(), *key_columns)
        + to_multiset(validated.rejects(), *key_columns)
        == non_header_keys
    )
    rejects = {row[:2]: row[2:] for row in validated.rejects().collect()}
    assert rejects["wide", 2] == ("too_many_cells", VALID_LINE + ";x")
    assert rejects["mark and blanks", 1] == ("blank", BOM + "\r")
    assert rejects["one long run", 102] == ("too_few_cells", BAD_LINE)
    assert rejects["one long run", 103] == ("after_abort", VALID_LINE)
    assert rejects["quoted", 2] == ("bad_header", VALID_LINE)


def test_malformed_runs_and_resume_match_sequential_reference(spark):
    rng, max_run = random.Random(1), 7
    lines_by_file = {
        f"file {i}": [
            HEADER,
            *rng.choices([VALID_LINE, BAD_LINE, HEADER], [3, 4, 1], k=400),
        ]
        for i in range(12)
    }
    sent_counts = {
        file_name: rng.choice([0, 1, 5, 40, 1000]) for file_name in lines_by_file
    }
    expected_runs, expected_remaining = [], []
    for file_name, lines in lines_by_file.items():
        current_run, records, is_aborted = [], [], False
        for line_no, line in enumerate([*lines, VALID_LINE], 1):
            if line == BAD_LINE:
                current_run.append(line_no * 3)
                is_aborted |= len(current_run) == max_run
            elif line == VALID_LINE:
                if current_run:
                    abort_line_no = (
                        current_run[max_run - 1]
                        if len(current_run) >= max_run
                        else None
                    )
                    expected_runs.append(
                        (
                            file_name,
                            current_run[0],
                            current_run[-1],
                            len(current_run),
                            abort_line_no,
                        )
                    )
                if not is_aborted and line_no <= len(lines):
                    records.append((file_name, line_no * 3))
                current_run = []
        expected_remaining += records[sent_counts[file_name] :]

    lines_df = make_lines_df(spark, lines_by_file, step=3)
    progress_df = create_local_dataframe(
        spark, sent_counts.items(), "file_name string, record_count bigint"
    )
    resumed_df = validation.validate_files(lines_df, max_run).records_after(progress_df)
    assert sorted(validation.malformed_runs(lines_df, max_run).collect()) == sorted(
        expected_runs
    )
    assert sorted(resumed_df.select("file_name", "line_no").collect()) == sorted(
        expected_remaining
    )


def test_valid_records_are_parsed_to_table_schema(spark):
    lines = [
        HEADER,
        "S1;2015-12-31;1.5;0;12.3;-2.5;100;ALPHA;40.5, -73.25;US",
        " S2 ;2016-02-29;;;;;;;;",
        'S3;2016-01-01;abc;1e1; 7 ;1,5;5;"A;""B""";10.5;CA',
        "S4;2015-02-29;0;0;1;0;5;DELTA;1,2,3;US",
        "S5;2016-01-02;1;2",
        ";2016-01-04T23:00:00-07:00;nan;0;1;0;5;HÀ NỘI;21.0,x;VM",
    ]
    date = datetime.date
    assert set(
        to_multiset(parse_valid_observations(make_lines_df(spark, {"f": lines})))
    ) == {
        (
            "S1",
            date(2015, 12, 31),
            12.300000190734863,
            -2.5,
            1.5,
            0,
            100,
            "ALPHA",
            40.5,
            -73.25,
        )
        + ("US", 2015, 12),
        ("S2", date(2016, 2, 29), 0, 0, 0, 0, 0, "", 0, 0, "UNKNOWN", 2016, 2),
        ("S3", date(2016, 1, 1), 7, 0, 0, 10, 5, 'A;"B"', 0, 0, "CA", 2016, 1),
        ("S4", None, 1, 0, 0, 0, 5, "DELTA", 0, 0, "US", None, None),
        (None, date(2016, 1, 4), 1, 0, "NaN", 0, 5, "HÀ NỘI", 0, 0, "VM", 2016, 1),
    }
