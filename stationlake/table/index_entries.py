"""Storage format and write path for the index that maps station-days to data files.

Each entry represents one station-month in one file, with a `key` and a `days` bitmask of the days
present. The key is the month number followed by a hash of the station ID, so the index is narrow
and has about 1/30 as many rows as the table. Null stations and dates are indexed too.

Entries are stored in a table partitioned by `cell`, a bit prefix of the key. A small write appends
one file to the root cell, which spans all keys. A large write is split across as many cells as
needed, by month and then by station. A lookup reads only the cells that are prefixes of its keys.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.operators.frames import create_local_dataframe
from stationlake.sources.scratch import materialize, scratch_scope
from stationlake.sources.storage import Folder
from stationlake.table.catalog import Table, create_companion_table
from stationlake.table.files import PATH, relative_file_path, scan_files
from stationlake.table.writes import append_balanced, append_partitioned

ENTRIES_PER_CELL = 1_000_000

# Reserved cell with one row per fully indexed file.
COVERED = 0
# Keys start with a sentinel 1 bit, so a cell number's bit length gives its prefix length.
ROOT_CELL = 1
_MONTH_BITS, _STATION_BITS = 20, 40
KEY_BITS = 1 + _MONTH_BITS + _STATION_BITS

_INDEX_TABLE_SUFFIX = "file_index"
_INDEX_SCHEMA = "key bigint, days int, file string, cell bigint"


def has_index(table: Table) -> bool:
    return Folder(table.spark, f"{table.location}_{_INDEX_TABLE_SUFFIX}").exists()


def get_or_create_index_table(table: Table) -> Table:
    """Get or create the index table. Once it exists, every job that writes `table` updates it."""
    return create_companion_table(
        table, _INDEX_TABLE_SUFFIX, StructType.fromDDL(_INDEX_SCHEMA), ["cell"]
    )


def entry_key() -> Column:
    """Build the index `key` from a row's `station_id` and `record_date`."""
    month_number = f"coalesce(year(record_date) * 12L + month(record_date), 0) & {2**_MONTH_BITS - 1}"
    station_hash = f"xxhash64(station_id) & {2**_STATION_BITS - 1}"
    return F.expr(
        f"{2 ** (KEY_BITS - 1)} | shiftleft({month_number}, {_STATION_BITS}) | ({station_hash})"
    )


def day_bit() -> Column:
    return F.expr("shiftleft(1, coalesce(day(record_date), 0))")


def index_files(
    table: Table, files: Collection[str], base_path: str | None = None
) -> None:
    """Add entries for `files` if the table has an index. `base_path` is their current location.

    Entries for files not in the table are harmless, so files are indexed before they are moved in,
    and removing a file requires no index update.
    """
    if not files or not has_index(table):
        return
    index = get_or_create_index_table(table)
    df = scan_files(table, files, base_path)
    entries_df = df.groupBy(PATH, entry_key().alias("key")).agg(
        F.bit_or(day_bit()).alias("days")
    )
    with scratch_scope():
        materialized_df = materialize(
            entries_df.select("key", "days", relative_file_path(table))
        )
        append_balanced(
            assign_cells(materialized_df), index.location, index.partition_keys
        )
    indexed_df = create_local_dataframe(
        table.spark, ((None, None, file, COVERED) for file in files), _INDEX_SCHEMA
    )
    append_partitioned(indexed_df.coalesce(1), index.location, index.partition_keys)


def assign_cells(entries_df: DataFrame) -> DataFrame:
    """Add `cell`, using a key prefix just long enough to keep cells within `ENTRIES_PER_CELL`."""
    monthly_counts_df = entries_df.groupBy(F.shiftright("key", _STATION_BITS)).count()
    total, max_per_month = monthly_counts_df.agg(F.sum("count"), F.max("count")).first()
    if not total or total <= ENTRIES_PER_CELL:
        return entries_df.withColumn("cell", F.lit(ROOT_CELL).cast("bigint"))
    station_bits = (math.ceil(max_per_month / ENTRIES_PER_CELL) - 1).bit_length()
    return entries_df.withColumn(
        "cell", F.shiftright("key", _STATION_BITS - station_bits)
    )
