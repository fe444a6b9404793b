"""Upserts of a stream's latest messages into the table, one or several batches at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.schema import SEND_ORDER_COLUMNS, STATION_DAY_KEY
from stationlake.sources.scratch import materialize, scratch_scope
from stationlake.sources.storage import (
    NO_CHECKSUM_OPTIONS,
    Folder,
    OwnedFolder,
    escape_glob,
)
from stationlake.table.catalog import Table
from stationlake.table.file_index import FileIndex, fold_index
from stationlake.table.repairs import merge_observations

INDEX_COMPACTION_INTERVAL = 30


def get_latest_per_station_day(rows: DataFrame) -> DataFrame:
    """Return the latest row for each station-day, ordered by `SEND_ORDER_COLUMNS`."""
    value_columns = [
        column
        for column in rows.columns
        if column not in (*STATION_DAY_KEY, *SEND_ORDER_COLUMNS)
    ]
    return (
        rows.groupBy(*STATION_DAY_KEY)
        .agg(F.max(F.struct(*SEND_ORDER_COLUMNS, *value_columns)).alias("winner"))
        .select(*STATION_DAY_KEY, "winner.*")
    )


class UpsertSink:
    """Buffers `merge_every` batches of updates under `folder`, then upserts them in one merge.

    Buffering neither reads nor rewrites the table. A replayed batch may be buffered twice, which
    doesn't affect the result. Call `merge_waiting` before the first batch so that pending updates
    from a previous run can't overwrite newer rows.
    """

    def __init__(self, table: Table, folder: str, schema: StructType, merge_every: int):
        if merge_every < 1:
            raise ValueError("merge_every must be at least 1")
        self._table = table
        self._waiting = Folder(table.spark, f"{folder}/waiting")
        self._merged = Folder(table.spark, f"{folder}/merged")
        self._schema = schema
        self._merge_every = merge_every
        self._gathered: OwnedFolder | None = None
        self._index = FileIndex(table)
        self._batches = self._merges = 0

    def write_batch(self, batch: DataFrame, token: str) -> None:
        if self._merge_every == 1:
            self._merge(batch)
            return
        self._gathered = self._gathered or OwnedFolder(
            self._table.spark, self._waiting.path, "rows"
        )
        batch.write.options(**NO_CHECKSUM_OPTIONS).parquet(self._gathered / token)
        self._batches += 1
        if self._batches % self._merge_every == 0:
            self.merge_waiting()

    def merge_waiting(self) -> None:
        """Merge all pending batches into the table.

        A folder is marked as merged before deletion, since merging a partially deleted folder
        again could restore stale rows.
        """
        for name in self._waiting.names():
            if not self._merged.exists(name):
                reader = self._table.spark.read.schema(self._schema)
                path = escape_glob(self._waiting / name)
                self._merge(
                    get_latest_per_station_day(
                        reader.parquet(path, recursiveFileLookup=True)
                    )
                )
                self._merged.create(name)
        if self._gathered:
            self._gathered.remove()
            self._gathered = None

    def _merge(self, latest_df: DataFrame) -> None:
        with scratch_scope():
            updates_df = materialize(
                latest_df.drop(*SEND_ORDER_COLUMNS), self._table.spark
            )
            merge_observations(self._table, updates_df, self._index)
        self._merges += 1
        if self._merges % INDEX_COMPACTION_INTERVAL == 0:
            fold_index(self._table)
