"""Batch handlers that append each batch exactly once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.appends import IdempotentAppender
from stationlake.sources.storage import NO_CHECKSUM_OPTIONS, Folder
from stationlake.table.catalog import Table
from stationlake.table.compaction import FILE_THRESHOLD, compact_partitions
from stationlake.table.index_entries import has_index, index_files
from stationlake.table.lease import leased
from stationlake.table.partitions import register_partitions, rows_per_partition
from stationlake.table.rewrite import sole_writer
from stationlake.table.writes import (
    append_partitioned,
    conform_to_schema,
    target_file_counts,
    repartition_for_write,
)

MAX_FILES_PER_PARTITION = 4


class TableSink:
    """Appends batches to a partitioned table and registers their partitions.

    The table lease is released between batches so other jobs can write. If `compact_every` is set,
    the sink also compacts the table every `compact_every` batches.
    """

    def __init__(
        self,
        table: Table,
        compact_every: int | None = None,
        threshold: int = FILE_THRESHOLD,
        max_files: float = MAX_FILES_PER_PARTITION,
    ):
        self._table = table
        self._appender = IdempotentAppender(table.spark, table.location)
        self._compact_every = compact_every
        self._threshold = threshold
        self._max_files = max_files
        self._batches = 0

    def write_batch(self, batch: DataFrame, token: str) -> None:
        partition_keys = self._table.partition_keys
        with sole_writer(self._table) as table, cached(
            conform_to_schema(table, batch)
        ) as df:
            row_counts = rows_per_partition(df, partition_keys)
            repartitioned_df = repartition_for_write(
                df,
                row_counts,
                target_file_counts(row_counts, self._max_files),
                partition_keys,
            )

            def write_to_staging(path: str) -> None:
                append_partitioned(repartitioned_df, path, partition_keys)
                with leased(table) as lease:
                    if has_index(table):
                        index_files(table, Folder(table.spark, path).data_files(), path)
                        lease.renew()

            self._appender.append(token, write_to_staging)
            register_partitions(table, row_counts)

        self._batches += 1
        if self._compact_every and self._batches % self._compact_every == 0:
            compact_partitions(table, self._threshold)


class FolderSink:
    """Appends batches to a folder of Parquet files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._appender = IdempotentAppender(spark, folder)

    def write_batch(self, batch: DataFrame, token: str) -> None:
        self._appender.append(token, batch.write.options(**NO_CHECKSUM_OPTIONS).parquet)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context to avoid reading and decoding it for every action."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
