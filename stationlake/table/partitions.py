"""Utilities to list, count, register and drop table partitions.

Only partition keys are collected to the driver. Their number is bounded by the date range and the
number of countries rather than the row count, and the catalog already stores each of them.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stationlake.functions.partitions import Partition
from stationlake.operators.frames import create_local_dataframe, full_outer_join
from stationlake.schema import NULL_PARTITION_VALUE, PARTITION_KEYS
from stationlake.session import listing_options, session_options
from stationlake.sources.storage import Folder, escape_glob, input_files
from stationlake.table.catalog import Table, scan_storage, scan_whole_table
from stationlake.table.files import list_data_files
from stationlake.table.lease import leased
from stationlake.table.manifests import retain_snapshot_files, get_live_manifests

_SPECS_PER_STATEMENT = 1000
# Characters that Spark percent-encodes in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def get_affected_partitions(
    df: DataFrame, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Return each partition present in `df` with its row count as `n_rows`."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def rows_per_partition(df: DataFrame, keys: Sequence[str]) -> dict[Partition, int]:
    """Collect `get_affected_partitions` into a mapping of partition to row count."""
    return {
        tuple(row[:-1]): row[-1] for row in get_affected_partitions(df, keys).collect()
    }


def list_partitions(table: Table) -> DataFrame:
    """Return the non-empty registered partitions."""
    return scan_whole_table(table).select(*table.partition_keys).distinct()


def get_registered_partitions(table: Table) -> set[Partition]:
    """Return all partitions registered in the catalog, including empty ones."""
    partition_rows = table.spark.sql(f"SHOW PARTITIONS {table.name}").collect()
    return {parse_partition_path(table, row[0]) for row in partition_rows}


def parse_partition_path(table: Table, path: str) -> Partition:
    """Parse the partition values from a path such as `country_code=XA/year=2020/month=1`."""
    values = dict(part.split("=", 1) for part in path.split("/") if "=" in part)

    def parse_value(key: str):
        if values[key] == NULL_PARTITION_VALUE:
            return None
        is_string = isinstance(table.schema[key].dataType, StringType)
        return unquote(values[key]) if is_string else int(values[key])

    return tuple(parse_value(key) for key in table.partition_keys)


def scan_partitions(table: Table, partitions: Iterable[Partition]) -> DataFrame:
    """Read the given partitions like `scan_storage`, listing only their directories."""
    spark = table.spark
    root = Folder(table.spark, table.location)
    relative_paths = (_partition_path(table, partition) for partition in partitions)
    folders = [escape_glob(root / path) for path in relative_paths if root.exists(path)]
    if not folders:
        return create_local_dataframe(spark, [], table.schema)
    with session_options(spark, listing_options(spark)):
        return (
            spark.read.schema(table.schema)
            .option("basePath", root.path)
            .parquet(*folders)
        )


def list_partition_files(table: Table, partitions: Iterable[Partition]) -> set[str]:
    """Return the partitions' current file paths, relative to the table directory."""
    return to_relative_paths(table, input_files(scan_partitions(table, partitions)))


def to_relative_paths(table: Table, paths: Iterable[str]) -> set[str]:
    return {
        "/".join(path.split("/")[-len(table.partition_keys) - 1 :]) for path in paths
    }


def partitions_to_df(table: Table, partitions: Iterable[Partition]) -> DataFrame:
    return create_local_dataframe(table.spark, partitions, table.key_schema)


def partition_file_counts(table: Table) -> DataFrame:
    """Return `n_files` and `n_bytes` for each partition in storage, without opening any files.

    Marker and checksum files are excluded. Fails if a directory can't be listed.
    """
    files_df = list_data_files(table)
    return files_df.groupBy(*table.partition_keys).agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def partition_layout(table: Table) -> DataFrame:
    """Return file and row counts for each stored or registered partition."""
    keys = table.partition_keys
    rows_per_file_df = scan_storage(table).groupBy(*keys, "_metadata.file_path").count()
    row_counts_df = rows_per_file_df.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"),
        F.min("count").alias("min_file_rows"),
        F.max("count").alias("max_file_rows"),
    )
    file_counts_df = partition_file_counts(table).drop("n_bytes")
    registered_df = partitions_to_df(table, get_registered_partitions(table))
    return full_outer_join(keys, file_counts_df, row_counts_df, registered_df).fillna(
        0, ["n_files", "n_rows"]
    )


def register_partitions(table: Table, partitions: Iterable[Partition]) -> None:
    """Add the partitions to the catalog if they are not already registered."""
    for specs, args in _batch_partition_specs(table, partitions):
        _execute_with_lease(
            table, f"ALTER TABLE {table.name} ADD IF NOT EXISTS {' '.join(specs)}", args
        )
    table.spark.catalog.refreshTable(table.name)


def register_missing_partitions(table: Table) -> set[Partition]:
    """Register and return the partitions that have files but no catalog entry."""
    with leased(table):
        stored_partitions = (
            partition_file_counts(table).select(*table.partition_keys).collect()
        )
        missing = set(map(tuple, stored_partitions)) - get_registered_partitions(table)
        register_partitions(table, missing)
    return missing


def count_hidden_rows(table: Table) -> DataFrame:
    """Count the rows visible to and hidden from queries in each stored partition."""
    keys = table.partition_keys
    stored_df = get_affected_partitions(scan_storage(table), keys)
    visible_df = get_affected_partitions(scan_whole_table(table), keys)
    return full_outer_join(
        keys, stored_df, visible_df.withColumnRenamed("n_rows", "n_visible")
    ).selectExpr(
        *keys,
        "coalesce(n_visible, 0) AS n_visible",
        "n_rows - coalesce(n_visible, 0) AS n_hidden",
    )


def truncate_partitions(table: Table, partitions: Iterable[Partition]) -> None:
    """Truncate each partition by overwriting it with an empty result."""
    data_columns = [
        name for name in table.schema.names if name not in table.partition_keys
    ]
    empty_query = (
        f"SELECT {', '.join(f'NULL AS {name}' for name in data_columns)} WHERE false"
    )
    # INSERT can target a null numeric partition only by directory name, which needs legacy casts.
    target_partitions = (
        tuple(NULL_PARTITION_VALUE if v is None else v for v in key)
        for key in partitions
    )
    legacy_cast_options = {
        "spark.sql.storeAssignmentPolicy": "LEGACY",
        "spark.sql.legacy.skipTypeValidationOnAlterPartition": "true",
    }
    with session_options(table.spark, legacy_cast_options):
        for specs, args in _batch_partition_specs(
            table, target_partitions, per_statement=1
        ):
            _execute_with_lease(
                table, f"INSERT OVERWRITE {table.name} {specs[0]} {empty_query}", args
            )


def drop_partitions(table: Table, partitions: Sequence[Partition]) -> None:
    """Drop the partitions from the catalog and remove their data from the table directory."""
    with leased(table):
        if get_live_manifests(table):
            retain_snapshot_files(table, list_partition_files(table, partitions))
        # The catalog drops only registered partitions and doesn't delete an external table's files.
        register_partitions(table, partitions)
        if not table.is_managed:
            truncate_partitions(table, partitions)
        unregister_partitions(table, partitions)


def unregister_partitions(table: Table, partitions: Iterable[Partition]) -> None:
    """Remove the given partitions, which are expected to be empty, from the catalog."""
    for specs, args in _batch_partition_specs(table, partitions):
        _execute_with_lease(
            table, f"ALTER TABLE {table.name} DROP IF EXISTS {', '.join(specs)}", args
        )


def _execute_with_lease(table: Table, statement: str, args: dict[str, str]) -> None:
    with leased(table):
        table.spark.sql(statement, args)


def _partition_path(table: Table, partition: Partition) -> str:
    raw_values = (
        NULL_PARTITION_VALUE if value in (None, "") else str(value)
        for value in partition
    )
    escaped_values = (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", raw)
        for raw in raw_values
    )
    return "/".join(
        f"{key}={value}" for key, value in zip(table.partition_keys, escaped_values)
    )


def _batch_partition_specs(
    table: Table,
    partitions: Iterable[Partition],
    per_statement: int = _SPECS_PER_STATEMENT,
) -> Iterator[tuple[list[str], dict[str, str]]]:
    """Yield batches of PARTITION clauses, binding strings as parameters so any value is safe."""
    partitions = list(partitions)
    for start in range(0, len(partitions), per_statement):
        param_names: dict[str, str] = {}

        def to_sql_value(value) -> str:
            if isinstance(value, str):
                return ":" + param_names.setdefault(value, f"text{len(param_names)}")
            return "NULL" if value is None else str(int(value))

        specs = [
            ", ".join(
                f"{key} = {to_sql_value(value)}"
                for key, value in zip(table.partition_keys, partition)
            )
            for partition in partitions[start : start + per_statement]
        ]
        yield [f"PARTITION ({spec})" for spec in specs], {
            name: value for value, name in param_names.items()
        }
