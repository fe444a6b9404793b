"""Compact fragmented partitions into one file each, preserving their rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.functions.partitions import Partition, normalize_partition
from stationlake.operators.frames import null_safe_join, create_local_dataframe
from stationlake.schema import PARTITION_KEYS
from stationlake.table.catalog import Table, filter_partition, select_data_columns
from stationlake.table.partitions import (
    partition_file_counts,
    list_partition_files,
    scan_partitions,
)
from stationlake.table.rewrite import Rewrite, StagingTable, writes_table

FILE_THRESHOLD = 10


@dataclass(frozen=True)
class StagedCompaction:
    """A compaction written to the staging table `copy` but not yet applied to the table."""

    copy: StagingTable
    files_before: dict[Partition, int]


def find_compaction_candidates(
    counts: DataFrame, threshold: int = FILE_THRESHOLD
) -> DataFrame:
    """Return the partitions with strictly more than `threshold` files, regardless of size."""
    return counts.filter(F.col("n_files") > threshold)


def limit_partitions(
    candidates_df: DataFrame,
    max_partitions: int | None,
    keys: Sequence[str] = PARTITION_KEYS,
) -> DataFrame:
    """Return the `max_partitions` most fragmented partitions, so successive runs make progress."""
    if max_partitions is None:
        return candidates_df
    return candidates_df.orderBy(F.desc("n_files"), *keys).limit(max_partitions)


@writes_table
def stage_compaction(
    table: Table,
    threshold: int = FILE_THRESHOLD,
    max_partitions: int | None = None,
    max_file_bytes: int | None = None,
) -> StagedCompaction | None:
    """Select partitions by file count in storage and stage them. Return None if none qualify."""
    rewrite = Rewrite(table)
    keys = table.partition_keys
    candidates_df = find_compaction_candidates(partition_file_counts(table), threshold)
    selected = {
        tuple(row[key] for key in keys): row
        for row in limit_partitions(candidates_df, max_partitions, keys).collect()
    }
    if not selected:
        return None
    target_file_counts = {
        partition: math.ceil(row.n_bytes / max_file_bytes) if max_file_bytes else 1
        for partition, row in selected.items()
    }
    staging_table = rewrite.stage_rows(
        rewrite.rows_of(selected), selected, target_file_counts, keeps_all_rows=True
    )
    return StagedCompaction(
        staging_table, {partition: row.n_files for partition, row in selected.items()}
    )


@writes_table
def compact_partitions(
    table: Table,
    threshold: int = FILE_THRESHOLD,
    max_partitions: int | None = None,
    max_file_bytes: int | None = None,
) -> DataFrame:
    """Compact all eligible partitions in one job, after finishing any interrupted rewrite.

    Rows are neither sorted nor deduplicated. Returns `files_before` and the verified `n_rows` for
    each rewritten partition. Each file is written by a single task, so set `max_file_bytes` to
    split very large partitions into several files. It does not affect which partitions qualify.
    """
    staged = stage_compaction(table, threshold, max_partitions, max_file_bytes)
    row_counts = staged.copy.swap_in() if staged else {}
    results = (
        (*partition, staged.files_before[partition], n_rows)
        for partition, n_rows in row_counts.items()
    )
    metrics_schema = StructType.fromDDL("files_before bigint, n_rows bigint")
    return create_local_dataframe(
        table.spark, results, StructType([*table.key_schema, *metrics_schema])
    )


@writes_table
def compact_partition(
    table: Table,
    country_code: str | None,
    year: int | None,
    month: int | None,
    threshold: int = FILE_THRESHOLD,
) -> DataFrame:
    """Compact one partition of the observation table if it has more than `threshold` files.

    None or an empty country code matches a null partition value. Only this partition's directory is
    listed. Returns the partition values, a `rewritten` flag, and `files_before`, `files_after` and
    `n_rows`, which are 0 if the partition does not exist.
    """
    rewrite = Rewrite(table)
    partition = normalize_partition(country_code, year, month)
    files_before = len(list_partition_files(table, [partition]))
    if needs_compaction := files_before > threshold:
        df = select_data_columns(
            filter_partition(rewrite.rows_of([partition]), *partition)
        )
        for field, value in zip(table.key_schema, partition):
            df = df.withColumn(field.name, F.lit(value).cast(field.dataType))
        rewrite.stage_rows(
            df, [partition], {partition: 1}, keeps_all_rows=True
        ).swap_in()
    counts_after = (
        len(list_partition_files(table, [partition])),
        scan_partitions(table, [partition]).count(),
    )
    metrics_ddl = (
        "files_before bigint, files_after bigint, n_rows bigint, rewritten boolean"
    )
    schema = StructType([*table.key_schema, *StructType.fromDDL(metrics_ddl)])
    return create_local_dataframe(
        table.spark,
        [(*partition, files_before, *counts_after, needs_compaction)],
        schema,
    )


def with_files_after(table: Table, partitions: DataFrame) -> DataFrame:
    """Add a `files_after` column with each partition's current file count in storage."""
    keys = table.partition_keys
    file_counts_df = partition_file_counts(table).selectExpr(
        *keys, "n_files AS files_after"
    )
    return null_safe_join(partitions, file_counts_df, keys, "left").fillna(
        0, "files_after"
    )
