"""Create, look up and read partitioned Parquet tables."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.functions.partitions import normalize_partition
from stationlake.operators.frames import create_local_dataframe
from stationlake.schema import PARTITION_KEYS, TABLE_SCHEMA
from stationlake.session import listing_options, session_options
from stationlake.sources.storage import Folder, count_input_files, escape_glob

DEFAULT_DATABASE = "weather"
DEFAULT_TABLE = "weather_data"

# Table state subdirectory with one `<number>=<column>=<message key>` entry per added measure.
ADDED_MEASURES_DIR = "measures"


@dataclass(frozen=True)
class Database:
    """A catalog database and the root directory of its tables."""

    spark: SparkSession
    name: str
    location: str


@dataclass(frozen=True)
class Table:
    """Catalog metadata for a table. `measures` maps each added column to its message key."""

    spark: SparkSession
    database: str
    short_name: str
    location: str
    schema: StructType
    partition_keys: tuple[str, ...]
    is_managed: bool
    measures: Mapping[str, str]

    @property
    def name(self) -> str:
        """The qualified name, quoted for use in SQL."""
        return qualified_name(self.database, self.short_name)

    @property
    def key_schema(self) -> StructType:
        return StructType([self.schema[key] for key in self.partition_keys])

    def state(self, subdir: str) -> Folder:
        """Return a directory for job state, stored next to the table so it survives overwrites."""
        return _state_folder(self.spark, self.location, subdir)


def qualified_name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(
    spark: SparkSession, location: str, name: str = DEFAULT_DATABASE
) -> Database:
    """Create the database at `location` if it does not exist."""
    location = Folder(spark, location).path
    statement = (
        f"CREATE DATABASE IF NOT EXISTS {qualified_name(name)} LOCATION :location"
    )
    spark.sql(statement, {"location": location})
    return Database(spark, name, location)


def database_location(spark: SparkSession, name: str) -> str:
    """Return the directory where the catalog stores the database's managed tables."""
    metadata = dict(spark.sql(f"DESCRIBE DATABASE {qualified_name(name)}").collect())
    return unquote(metadata["Location"])


def create_table(
    database: Database,
    name: str = DEFAULT_TABLE,
    schema: StructType = TABLE_SCHEMA,
    partition_keys: Sequence[str] = PARTITION_KEYS,
) -> Table:
    """Create the table in the database directory if it does not exist, then verify it.

    Existing files at that location are registered as an external table, so the data is recovered
    when the catalog is session-scoped or has been lost.
    """
    spark = database.spark
    full_name = qualified_name(database.name, name)
    if not spark.catalog.tableExists(full_name):
        folder = Folder(spark, f"{database.location}/{name.lower()}")
        columns_ddl = schema.toNullable().toDDL()
        statement = (
            f"CREATE TABLE IF NOT EXISTS {full_name} ({columns_ddl}) USING parquet"
        )
        if partition_keys:
            statement += f" PARTITIONED BY ({', '.join(partition_keys)})"
        if (
            not folder.names()
            and database_location(spark, database.name) == database.location
        ):
            spark.sql(statement)
        else:
            folder.create()
            spark.sql(f"{statement} LOCATION :location", {"location": folder.path})
            if partition_keys:
                spark.catalog.recoverPartitions(full_name)
    return open_table(spark, database.name, name)


def create_companion_table(
    table: Table, suffix: str, schema: StructType, partition_keys: Sequence[str] = ()
) -> Table:
    """Create the table `<name>_<suffix>` next to `table` if it does not exist."""
    return create_table(
        get_database(table), f"{table.short_name}_{suffix}", schema, partition_keys
    )


def get_database(table: Table) -> Database:
    """Return the table's database, for creating other tables in the same parent directory."""
    return Database(table.spark, table.database, table.location.rpartition("/")[0])


def open_table(
    spark: SparkSession, database: str = DEFAULT_DATABASE, name: str = DEFAULT_TABLE
) -> Table:
    """Look up a table, raising `LookupError` if it or its database is not in the catalog.

    Measures recorded in storage but missing from the catalog schema are added as columns.
    """
    full_name = qualified_name(database, name)
    if not spark.catalog.databaseExists(qualified_name(database)):
        raise LookupError(f"The catalog lists no database {database}")
    if not spark.catalog.tableExists(full_name):
        raise LookupError(f"The catalog lists no table {full_name}")
    metadata = describe_table(spark, full_name)
    measures = _read_added_measures(spark, metadata["location"])
    catalog_columns = {column["name"] for column in metadata["columns"]}
    if missing_columns := [
        f"`{column}` double" for column in measures if column not in catalog_columns
    ]:
        spark.sql(f"ALTER TABLE {full_name} ADD COLUMNS ({', '.join(missing_columns)})")
    return Table(
        spark,
        database,
        name,
        metadata["location"],
        spark.table(full_name).schema,
        tuple(metadata.get("partition_columns", ())),
        metadata["type"] == "MANAGED",
        measures,
    )


def with_current_columns(table: Table) -> Table:
    """Return the table, reloaded if another job has added measures since it was opened."""
    if _read_added_measures(table.spark, table.location) == table.measures:
        return table
    return open_table(table.spark, table.database, table.short_name)


def describe_table(spark: SparkSession, full_name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {full_name} AS JSON").collect()[0][0]
    )


def verify_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Return the table's columns from the catalog, raising `LookupError` if it is not found."""
    table = open_table(spark, database, name)
    columns = (
        (
            field.name,
            position,
            field.dataType.simpleString(),
            field.name in table.partition_keys,
        )
        for position, field in enumerate(table.schema, 1)
    )
    return create_local_dataframe(
        spark,
        columns,
        "column_name string, position int, data_type string, is_partition boolean",
    )


def save_table(database: Database, name: str, df: DataFrame) -> DataFrame:
    """Write `df` to an unpartitioned table, overwriting existing rows, and read it back."""
    table = create_table(database, name, df.schema, ())
    df.select(*table.schema.names).write.insertInto(table.name, overwrite=True)
    return scan_table(table)


def scan_table(table: Table) -> DataFrame:
    """Read the registered partitions, including files written since the last read."""
    table.spark.catalog.refreshTable(table.name)
    return table.spark.table(table.name)


def scan_whole_table(table: Table) -> DataFrame:
    """Like `scan_table`, but list all files eagerly for a full table scan."""
    df = scan_table(table)
    with session_options(table.spark, listing_options(table.spark)):
        count_input_files(df)
    return df


def scan_storage(table: Table) -> DataFrame:
    """Read the table's current files directly from storage, including unregistered partitions.

    Partition overwrites must be based on this scan, or they could delete rows they never read.
    """
    return table.spark.read.schema(table.schema).parquet(escape_glob(table.location))


def filter_partition(
    df: DataFrame, country_code: str | None, year: int | None, month: int | None
) -> DataFrame:
    """Filter to one partition. None or an empty country code matches a null partition value."""
    for key, value in zip(
        PARTITION_KEYS, normalize_partition(country_code, year, month)
    ):
        df = df.filter(F.col(key).eqNullSafe(value))
    return df


def select_data_columns(df: DataFrame) -> DataFrame:
    """Select the non-partition columns, in the order required for a positional insert."""
    return df.drop(*PARTITION_KEYS)


def _state_folder(spark: SparkSession, location: str, subdir: str) -> Folder:
    return Folder(spark, f"{location}__state/{subdir}")


def _read_added_measures(spark: SparkSession, location: str) -> dict[str, str]:
    return dict(
        name.split("=")[1:]
        for name in _state_folder(spark, location, ADDED_MEASURES_DIR).names()
    )
