"""Test parsing of multiline quoted fields against Python's csv reader, using synthetic data."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from stationlake.functions.delimited import split_cells
from stationlake.operators.multiline import join_quoted_lines
from stationlake.session import session_options
from stationlake.sources.files import renumber_lines, scan_delimited
from tests.builders import to_multiset, write_source_files, make_lines_df


def generate_random_lines(seed: int, quotes: float, n_lines: int = 400) -> list[str]:
    rng = random.Random(seed)
    lengths = rng.choices(range(9), k=n_lines)
    return [
        "".join(rng.choices('a ;"', [3, 1, 3, quotes], k=length)) for length in lengths
    ]


FILES = {
    "dense": generate_random_lines(1, quotes=3),
    "sparse": generate_random_lines(2, quotes=0.03, n_lines=2000),
    "every line flips": ['";"'] * 151 + ["plain"] * 70 + ['x";"y'] * 201,
    "never closed": ["a;b", 'c;"d', *["e;f"] * 200],
    "returns": ['a;"b\r', "\r", 'c"d"e;f', "", 'g;"h""', '""i"'],
}


def parse_with_python(file_name: str) -> list[tuple]:
    reader = csv.reader(
        io.StringIO("\n".join(FILES[file_name]) + "\n", newline=""), delimiter=";"
    )
    records, start_line = [], 1
    for cells in reader:
        records.append((file_name, start_line, reader.line_num - start_line + 1, cells))
        start_line = reader.line_num + 1
    return records


def strip_trailing_newline(records) -> list[tuple]:
    """Normalize records for comparison.

    A quoted field left unterminated at EOF includes the final newline, which is stripped downstream.
    """
    return sorted(
        (*location, "\0".join(cells).rstrip("\n"), len(cells))
        for *location, cells in records
    )


@pytest.mark.parametrize("split_bytes", [211, 1 << 20])
def test_multiline_records_match_python_csv_reader(spark, tmp_path, split_bytes):
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records_df = scan_delimited(
            spark, write_source_files(tmp_path / "raw", FILES), multiline=True
        )
    cells = split_cells(F.col("line"))
    actual = (
        renumber_lines(records_df)
        .select("file_name", "line_no", "n_lines", cells)
        .collect()
    )
    expected = [
        record for file_name in FILES for record in parse_with_python(file_name)
    ]
    assert strip_trailing_newline(actual) == strip_trailing_newline(expected)


def test_multiline_parsing_is_disabled_by_default(spark, tmp_path):
    lines_df = scan_delimited(spark, write_source_files(tmp_path / "raw", FILES))
    assert lines_df.count() == sum(map(len, FILES.values()))


def test_allows_line_number_gaps_and_rejects_oversized_records(spark):
    lines_df = make_lines_df(
        spark, {"a": ["x", '"y', "plain", 'z"', "w"]}, step=700_001
    )
    assert to_multiset(join_quoted_lines(lines_df), "line") == {
        ("x",): 1,
        ('"y\nplain\nz"',): 1,
        ("w",): 1,
    }
    with pytest.raises(ValueError, match="runs on for 12 bytes"):
        join_quoted_lines(lines_df, max_entry_bytes=11)
