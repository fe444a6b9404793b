"""Write Snappy-compressed Parquet files to a table's partition directories."""

import math
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from stationlake.functions.partitions import (
    Partition,
    format_partition_label,
    partition_label,
)
from stationlake.operators.frames import create_local_dataframe
from stationlake.schema import BATCH_COLUMN, PARTITION_KEYS
from stationlake.session import get_parallelism, session_options, num_tasks_for_rows
from stationlake.sources.storage import append_options
from stationlake.table.catalog import Table

ROWS_PER_FILE = 5_000_000
ROW_GROUP_BYTES = 32 << 20


def conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Return `rows` in the table's column order, adding a batch timestamp if the table needs one.

    Added measure columns that are missing from `rows` are filled with null.
    """
    for column in table.measures:
        value = F.col(column) if column in rows.columns else F.lit(None)
        rows = rows.withColumn(column, value.cast("double"))
    if BATCH_COLUMN in table.schema.names and BATCH_COLUMN not in rows.columns:
        rows = rows.withColumn(BATCH_COLUMN, F.lit(time.time_ns() // 1000))
    return rows.select(*table.schema.names)


def target_file_counts(
    row_counts: Mapping[Partition, int], at_most: float = math.inf
) -> dict:
    """Return the target number of output files for each partition."""
    return {
        key: min(at_most, math.ceil(n / ROWS_PER_FILE)) for key, n in row_counts.items()
    }


def repartition_for_write(
    rows: DataFrame,
    row_counts: Mapping[Partition, int],
    files: Mapping[Partition, int],
    keys: Sequence[str] = PARTITION_KEYS,
) -> DataFrame:
    """Repartition rows so that a write stays within each partition's file count in `files`.

    A typical partition is written by one task as one file; only large ones are salted. The salt
    is deterministic, so a retried task assigns each row to the same shuffle partition.
    """
    spark = rows.sparkSession
    n_rows = sum(row_counts.values())
    target_tasks = max(
        get_parallelism(spark), num_tasks_for_rows(n_rows), 2 * n_rows // ROWS_PER_FILE
    )
    n_tasks = max(1, min(sum(files.values()), target_tasks))
    salted_partitions = [
        (format_partition_label(partition), n)
        for partition, n in files.items()
        if n > 1
    ]
    if not salted_partitions:
        return rows.repartition(n_tasks, *keys)
    # Safe to broadcast: one row per salted partition, and these already fit in driver memory.
    file_counts_df = F.broadcast(
        create_local_dataframe(spark, salted_partitions, "_label string, _files bigint")
    )
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *rows.columns),
        F.coalesce("_files", F.lit(1)),
    )
    return (
        rows.withColumn("_label", partition_label(keys))
        .join(file_counts_df, "_label", "left")
        .withColumn("_salt", salt)
        .repartition(n_tasks, *keys, "_salt")
        .select(*rows.columns)
    )


def append_partitioned(
    rows: DataFrame,
    path: str,
    keys: Sequence[str] = PARTITION_KEYS,
    file_prefix: str = "part",
) -> None:
    """Append files to the partition directories under `path` without updating the catalog."""
    _writer(rows, keys, file_prefix).mode("append").parquet(path)


def overwrite_partitions(
    table: Table, rows: DataFrame, file_prefix: str = "part"
) -> None:
    """Overwrite only the partitions present in `rows`. This is not atomic.

    Writes by path because `insertInto` ignores the `partitionOverwriteMode` writer option and
    would overwrite the entire table in a session configured for static overwrites.
    """
    writer = _writer(rows, table.partition_keys, file_prefix)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        table.location
    )


def append_balanced(
    rows: DataFrame, path: str, keys: Sequence[str], file_prefix: str = "part"
) -> None:
    """Run `append_partitioned` on data of unknown size in one pass; AQE splits large partitions."""
    # File-open overhead dominates small writes, so keep AQE from coalescing small partitions.
    options = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    with session_options(rows.sparkSession, options):
        append_partitioned(rows.hint("rebalance", *keys), path, keys, file_prefix)


def _writer(rows: DataFrame, keys: Sequence[str], file_prefix: str) -> DataFrameWriter:
    writer = rows.write.partitionBy(*keys).option(
        "mapreduce.output.basename", file_prefix
    )
    return writer.options(compression="snappy", **_file_options())


def _file_options() -> dict[str, object]:
    return {"parquet.block.size": ROW_GROUP_BYTES, **append_options()}
