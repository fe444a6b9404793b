"""Tests for the lenient text parsers, using fixed cases and Python's parsers as a reference."""

import csv
import datetime
import math

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlake.functions import delimited, text
from stationlake.operators.frames import create_local_dataframe

NAN, INF = math.nan, math.inf
few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, column_fn, values: list) -> list:
    df = create_local_dataframe(spark, enumerate(values), "i int, value string")
    return [
        row[1] for row in sorted(df.select("i", column_fn(F.col("value"))).collect())
    ]


def build_text_batch_strategy(*tokens: str):
    text_strategy = st.lists(st.sampled_from(tokens), max_size=8).map("".join)
    return st.lists(text_strategy, min_size=300, max_size=300)


def test_white_space_matches_unicode_property():
    characters = "".join(map(chr, range(0xD800)))
    assert list(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", characters)


def test_strip_to_null(spark):
    values = [" a b\t", "\xa0x\N{EM SPACE}\r", " \t", "", None]
    assert apply_column_function(spark, text.strip_to_null, values) == [
        "a b",
        "x",
        None,
        None,
        None,
    ]


def test_lenient_double_parses_numbers_or_returns_null(spark):
    valid_cases = {
        "7.": 7,
        ".5": 0.5,
        "1e1": 10,
        "+3.0": 3,
        " 1_000\xa0": 1000,
        "1e999": INF,
    }
    valid_cases |= {"-nan": NAN, "NaN": NAN, "-INF": -INF, "Infinity": INF}
    invalid_inputs = [
        "",
        "12,5",
        "35F",
        "1.5d",
        "0x1p3",
        "1__0",
        "_1",
        "\N{MINUS SIGN}3",
        ".",
        "1 2",
    ]
    assert apply_column_function(
        spark, text.lenient_double, [*valid_cases, *invalid_inputs]
    ) == pytest.approx(
        [*valid_cases.values(), *[None] * len(invalid_inputs)], nan_ok=True
    )


@few_large_examples
@given(
    build_text_batch_strategy(
        "1", "20", ".", "e", "-", "+", "_", " ", "nan", "inf", "f"
    )
)
def test_lenient_double_matches_python_float(spark, values):
    def parse_float(value: str) -> float | None:
        try:
            return float(value)
        except ValueError:
            return None

    expected = list(map(parse_float, values))
    assert apply_column_function(spark, text.lenient_double, values) == pytest.approx(
        expected, nan_ok=True
    )


def test_split_coordinates_requires_exactly_two_numbers(spark):
    values = ["40.5, -73.25", "999,1e1", "10.5", "1,2,3", "21.0,x", ",", ""]
    assert apply_column_function(spark, text.split_coordinates, values) == [
        (40.5, -73.25),
        (999, 10),
        *[None] * 5,
    ]


def test_lenient_date_parses_dates_or_returns_null(spark):
    valid_cases = {
        "2016-02-29": (2016, 2, 29),
        " 2015 ": (2015, 1, 1),
        "2015-7": (2015, 7, 1),
        "2015-7-4 junk": (2015, 7, 4),
        "2016-01-04T23:00:00-07:00": (2016, 1, 4),
    }
    invalid_inputs = [
        "2015-02-29",
        "29/05/2017",
        "20150704",
        "+2015-01-01",
        "2015-07T",
        "\t2015",
        "0000",
    ]
    assert apply_column_function(
        spark, text.lenient_date, [*valid_cases, *invalid_inputs]
    ) == [
        *(datetime.date(*date_parts) for date_parts in valid_cases.values()),
        *[None] * len(invalid_inputs),
    ]


@few_large_examples
@given(build_text_batch_strategy(";", ";", '"', '"', '""', "a", " ", "GHCN_DIN", "\\"))
def test_cell_parsing_matches_python_csv_reader(spark, lines):
    def parse_line(line):
        return F.struct(
            delimited.split_cells(line),
            delimited.count_cells(line),
            delimited.is_header(line),
        )

    csv_rows = [next(csv.reader([line], delimiter=";")) for line in lines]
    expected = [
        (cells, len(cells), "".join(cells[:1]).strip() == "GHCN_DIN")
        for cells in csv_rows
    ]
    assert apply_column_function(spark, parse_line, lines) == expected


def test_empty_line_has_no_cells(spark):
    assert apply_column_function(spark, delimited.split_cells, ["", "\r", " "]) == [
        [],
        [],
        [" "],
    ]
    assert apply_column_function(spark, delimited.count_cells, ["", "\r", " "]) == [
        0,
        0,
        1,
    ]


def test_long_quoted_cell_is_not_truncated(spark):
    cell = 'ab";' * 100_000
    line = 'x;"' + cell.replace('"', '""') + '";y'
    assert apply_column_function(spark, delimited.split_cells, [line]) == [
        ["x", cell, "y"]
    ]
