"""Parses ten-cell records into the eleven typed fields of a message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions import text
from stationlake.functions.delimited import is_blank, split_cells
from stationlake.schema import CELLS, FIELDS, NUMBER_FIELDS, TEXT_FIELDS


def with_cells(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each line into the string columns named in `CELLS`, with `keep` columns first."""
    # Use a generator so the line is split once and later filters can't re-evaluate the split.
    split_df = records.select(
        *keep, F.explode(F.array(split_cells(F.col("line")))).alias("cells")
    )
    return split_df.selectExpr(
        *keep, *(f"get(cells, {i}) AS {cell}" for i, cell in enumerate(CELLS))
    )


def parse_observations(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse records into typed fields. Invalid values become null; no record is rejected."""
    parse_exprs = {
        **{
            cell: text.strip_to_null(F.col(cell))
            for cell in CELLS
            if cell in TEXT_FIELDS
        },
        **{
            cell: text.lenient_double(F.col(cell))
            for cell in CELLS
            if cell in NUMBER_FIELDS
        },
        "coordinates": text.split_coordinates(F.col("coordinates")),
    }
    fields = (field if field in CELLS else f"coordinates.{field}" for field in FIELDS)
    return with_cells(records, keep).withColumns(parse_exprs).select(*keep, *fields)


def audit_cells(records: DataFrame) -> DataFrame:
    """Count empty, unparseable and parseable values per file and cell."""
    parse_checks = {
        **{
            cell: F.col(cell).rlike(text.NUMBER_PATTERN)
            for cell in CELLS
            if cell in NUMBER_FIELDS
        },
        "date": text.lenient_date(text.strip(F.col("date"))).isNotNull(),
        "coordinates": F.col("coordinates").rlike(text.COORDINATES_PATTERN),
    }
    flags = with_cells(records, ["file_name"]).select(
        "file_name",
        *(is_blank(F.col(cell)).alias(f"{cell}_empty") for cell in CELLS),
        *(check.alias(f"{cell}_readable") for cell, check in parse_checks.items()),
    )
    counts = flags.groupBy("file_name").agg(
        F.count("*").alias("n"),
        *(F.expr(f"count_if({flag}) AS {flag}") for flag in flags.columns[1:]),
    )
    readable_columns = {cell: f"{cell}_readable" for cell in parse_checks}
    stack_args = ", ".join(
        f"'{cell}', {cell}_empty, {readable_columns.get(cell, f'n - {cell}_empty')}"
        for cell in CELLS
    )
    return counts.selectExpr(
        "file_name",
        "n",
        f"stack({len(CELLS)}, {stack_args}) AS (cell, n_empty, n_readable)",
    ).selectExpr(
        "file_name",
        "cell",
        "n_empty",
        "n - n_empty - n_readable AS n_unreadable",
        "n_readable",
    )
