"""Normalizes message fields to the table schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.partitions import normalize_partition_value
from stationlake.functions.text import lenient_date
from stationlake.schema import (
    FIELD_TO_COLUMN,
    NUMBER_FIELDS,
    STORED_DEFAULTS,
    TABLE_COLUMNS,
    TABLE_SCHEMA,
)


def round_to_float32(df: DataFrame) -> DataFrame:
    """Round numeric fields to the topic's precision so all ingestion paths store equal values."""
    return df.withColumns(
        {field: F.expr(f"double(float({field}))") for field in NUMBER_FIELDS}
    )


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, object] = STORED_DEFAULTS
) -> DataFrame:
    """Replace nulls with `defaults`. Unlike `fillna`, this preserves NaN."""
    return df.withColumns(
        {field: F.coalesce(field, F.lit(value)) for field, value in defaults.items()}
    )


def with_station_day(df: DataFrame) -> DataFrame:
    """Add `station_id` and `record_date`, which is null if the date cannot be parsed."""
    return df.withColumns(
        {"station_id": F.col("ghcn_din"), "record_date": lenient_date(F.col("date"))}
    )


def derive_year_month(df: DataFrame) -> DataFrame:
    """Add the calendar `year` and `month` of `record_date`."""
    return df.withColumns(
        {"year": F.year("record_date"), "month": F.month("record_date")}
    )


def to_table_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename, cast and reorder columns to match the table schema, with `keep` columns first."""
    column_to_field = {
        column: field
        for field, column in FIELD_TO_COLUMN.items()
        if field in NUMBER_FIELDS
    }
    cast_exprs = (
        f"CAST({column_to_field.get(name, name)} AS {TABLE_SCHEMA[name].dataType.simpleString()}) AS {name}"
        for name in TABLE_COLUMNS
    )
    return df.selectExpr(*keep, *cast_exprs).withColumn(
        "country_code", normalize_partition_value(F.col("country_code"))
    )


def normalize_observations(
    df: DataFrame,
    defaults: Mapping[str, object] = STORED_DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize fields parsed from a file or decoded from a message to the table schema."""
    filled = fill_defaults(round_to_float32(df), defaults)
    return to_table_schema(derive_year_month(with_station_day(filled)), keep)
