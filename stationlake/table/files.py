"""List and read individual data files. A `file` is a path relative to the table directory.

Files are immutable and their names are never reused, so a name uniquely identifies its contents.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.operators.frames import create_local_dataframe
from stationlake.session import listing_options, session_options
from stationlake.sources.storage import (
    BINARY_FILE_SCHEMA,
    Folder,
    count_input_files,
    escape_glob,
)
from stationlake.table.catalog import Table

# Metadata columns added by `scan_files`: each row's source file URI and its modification time.
PATH, WRITTEN_AT = "_path", "_written_at"
RETIRED_DIR = "retired"


def relative_file_path(table: Table, path_col: str = PATH) -> Column:
    """Convert a URI to a relative `file` path. Spark percent-encodes URIs but leaves `+` as is."""
    relative_path_sql = (
        f"substring_index({path_col}, '/', {-len(table.partition_keys) - 1})"
    )
    return F.expr(f"url_decode(replace({relative_path_sql}, '+', '%2B'))").alias("file")


def list_data_files(table: Table, root: Folder | None = None) -> DataFrame:
    """List each `file` in the table directory, or in `root`, with its partition, `length` and
    `modified` time. No files are opened. Raises if a directory cannot be listed."""
    spark = table.spark
    schema = StructType([*StructType.fromDDL(BINARY_FILE_SCHEMA), *table.key_schema])
    # Without partition directories, the reader would look for the partition columns in the files.
    files_df = _empty_scan(table, schema)
    if root is None or root.exists():
        location = escape_glob(root.path if root else table.location)
        with session_options(spark, listing_options(spark)):
            listing_df = spark.read.format("binaryFile").schema(schema).load(location)
        if count_input_files(listing_df):
            files_df = _with_file_metadata(listing_df)
    modified = F.col(WRITTEN_AT).alias("modified")
    return files_df.select(
        relative_file_path(table), *table.partition_keys, "length", modified
    )


def scan_files(
    table: Table, files: Collection[str], base_path: str | None = None
) -> DataFrame:
    """Read `files` from the table directory, or from `base_path`, adding file metadata columns."""
    spark, base_path = table.spark, base_path or table.location
    if not files:
        return _empty_scan(table, table.schema)
    reader = spark.read.schema(table.schema).option("basePath", base_path)
    with session_options(spark, listing_options(spark)):
        df = reader.parquet(*(escape_glob(f"{base_path}/{file}") for file in files))
    return _with_file_metadata(df)


def collect_file_names(files_df: DataFrame) -> set[str]:
    """Collect the distinct `file` values to the driver in order to scan or move those files.

    Spark already keeps an entry on the driver for every file in a scan.
    """
    return {row.file for row in files_df.select("file").distinct().collect()}


def retired_folder(table: Table) -> Folder:
    """Return the directory that retains removed files under their original relative paths."""
    return table.state(RETIRED_DIR)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"_metadata.file_path AS {PATH}",
        f"_metadata.file_modification_time AS {WRITTEN_AT}",
    )


def _empty_scan(table: Table, schema: StructType) -> DataFrame:
    schema_with_metadata = (
        StructType([*schema]).add(PATH, "string").add(WRITTEN_AT, "timestamp")
    )
    return create_local_dataframe(table.spark, [], schema_with_metadata)
