"""Compare Spark results against DuckDB results, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

EXPORTS = (
    "weather_data",
    "raw_lines",
    "topic_messages",
    "load_manifest",
    "landed_files",
    "ingest_cursors",
    "committed_offsets",
    "catalog_partitions",
)


def run_sql(snapshot_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EXPORTS:
            # Parquet min/max statistics exclude NaN, and DuckDB trusts them unless told not to.
            scan_sql = (
                f"read_parquet('{snapshot_dir}/{name}.parquet', can_have_nan = true)"
            )
            connection.execute(f"CREATE VIEW {name} AS FROM {scan_sql}")
        return connection.sql(statement).to_arrow_table()


def assert_same(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    actual = _canonicalize(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected = _canonicalize(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()} instead of\n"
            f"{expected.take(mismatches[:1]).to_pylist()}"
        )


def _values_match(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(a.is_null(), b.is_null()).to_numpy()
    if pa.types.is_floating(a.type):
        return nulls_match & np.isclose(
            a.to_numpy(), b.to_numpy(), 1e-11, 1e-9, equal_nan=True
        )
    return nulls_match & pc.equal(a, b).fill_null(True).to_numpy()


def _canonicalize(table: pa.Table) -> pa.Table:
    def normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
        is_timestamp = pa.types.is_timestamp(column.type)
        return column.cast(pa.timestamp("us", "UTC")) if is_timestamp else column

    table = pa.table(
        {name: normalize_timestamps(table[name]) for name in table.column_names}
    )
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])
