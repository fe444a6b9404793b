"""Ledger of the record ranges published from each delivered file.

A file's records are numbered from 0 after validation, so numbering is independent of file splits.
The ledger is an append-only folder, so concurrent loads never overwrite each other. It contains:

- counts of records sent from the start of each file, with a completion flag;
- journals of running or interrupted sender tasks (see `senders`);
- withdrawals, each of which ends a file's `attempt`. Only entries for the current attempt apply.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators.frames import create_local_dataframe
from stationlake.sources.storage import Folder, OwnedFolder, escape_glob

PROGRESS_SCHEMA = "file_name string, record_count bigint"

_RANGE_SCHEMA = "file_name string, attempt int, first_record bigint, end_record bigint"
_JOURNALS = "_journals"
_WITHDRAWALS = "_withdrawals"
_WHOLE = "_WHOLE"


class Ledger:
    """Tracks publishing progress in the folder at `path`, which is created if missing."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def file_states(self) -> DataFrame:
        """Return the `attempt`, `is_finished` flag and `sent` ranges of each known file."""
        sent_range = F.when(
            F.col("end_record").isNotNull(), F.array("first_record", "end_record")
        )
        return (
            self._entries()
            .unionByName(self._attempts(), allowMissingColumns=True)
            .groupBy("file_name", "attempt")
            .agg(
                F.bool_or("is_finished").alias("is_finished"),
                F.collect_set(sent_range).alias("sent"),
            )
        )

    def sent_ranges(self) -> DataFrame:
        """Return sent records merged into disjoint half-open ranges [`first_record`, `end_record`)."""
        file_window = Window.partitionBy("file_name").orderBy(
            "first_record", "end_record"
        )
        previous_max_end = F.max("end_record").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self._entries()
            .withColumn("after_gap", F.col("first_record") > previous_max_end)
            .withColumn("range_no", F.count_if("after_gap").over(file_window))
            .groupBy("file_name", "attempt", "range_no")
            .agg(
                F.expr("min(first_record) first_record"),
                F.expr("max(end_record) end_record"),
            )
            .drop("range_no")
        )

    def progress(self) -> DataFrame:
        """Return the number of records sent per file as `record_count`."""
        record_count = F.expr("sum(end_record - first_record) AS record_count")
        return self.sent_ranges().groupBy("file_name").agg(record_count)

    def save_progress(self, counts_df: DataFrame, is_finished: bool = False) -> None:
        """Mark the first `record_count` records of each `file_name` as sent."""
        progress_df = counts_df.join(self._attempts(), "file_name", "left").selectExpr(
            "file_name", "record_count", f"{is_finished} AS is_finished", "attempt"
        )
        progress_df.write.parquet(self._folder / uuid.uuid4().hex)

    def new_journals(self) -> OwnedFolder:
        """Create a folder for one job's task journals."""
        journal_folder = OwnedFolder(self._spark, self._folder / _JOURNALS, "job")
        journal_folder.create()
        return journal_folder

    def withdraw(self, ranges_df: DataFrame) -> None:
        """Atomically reset progress for the files in `ranges_df`, a subset of `sent_ranges`.

        The ranges are saved to identify which records must be retracted.
        """
        withdrawal_folder = OwnedFolder(
            self._spark, self._folder / _WITHDRAWALS, "withdrawal"
        )
        ranges_df.write.parquet(withdrawal_folder.path)
        withdrawal_folder.create(_WHOLE)

    def withdrawals(self) -> list[str]:
        """Return the names of all committed withdrawals. Names are unique across ledgers."""
        root = self._folder.subfolder(_WITHDRAWALS)
        return [name for name in root.names() if root.exists(f"{name}/{_WHOLE}")]

    def withdrawn_ranges(self, *withdrawals: str) -> DataFrame:
        if not withdrawals:
            return create_local_dataframe(self._spark, [], _RANGE_SCHEMA)
        paths = (
            escape_glob(self._folder / f"{_WITHDRAWALS}/{name}") for name in withdrawals
        )
        return self._spark.read.schema(_RANGE_SCHEMA).parquet(*paths)

    def _attempts(self) -> DataFrame:
        """Return the current attempt per file, omitting files still on their first attempt (0)."""
        withdrawn_df = self.withdrawn_ranges(*self.withdrawals())
        return withdrawn_df.groupBy("file_name").agg(
            F.expr("max(attempt) + 1 AS attempt")
        )

    def _entries(self) -> DataFrame:
        schema = f"{PROGRESS_SCHEMA}, is_finished boolean, attempt int"
        progress_df = self._read_all("", "parquet", schema).selectExpr(
            "file_name",
            "coalesce(attempt, 0) AS attempt",
            "0L AS first_record",
            "greatest(record_count, 0) AS end_record",
            "is_finished",
        )
        current_attempts_df = self._attempts().withColumnRenamed("attempt", "current")
        return (
            progress_df.unionByName(self._journal_entries(), allowMissingColumns=True)
            .join(current_attempts_df, "file_name", "left")
            .filter("attempt = coalesce(current, 0)")
            .drop("current")
        )

    def _journal_entries(self) -> DataFrame:
        if not self._folder.subfolder(_JOURNALS).names():
            return create_local_dataframe(self._spark, [], _RANGE_SCHEMA)
        schema = f"{_RANGE_SCHEMA}, proof string, _corrupt_record string"
        entries_df = self._read_all(_JOURNALS, "json", schema)
        # Safe to collect: there is at most one pending `proof` path per interrupted task.
        proof_paths = [
            row.proof
            for row in entries_df.select("proof").dropna().distinct().collect()
        ]
        existing_paths = [
            path for path in proof_paths if Folder(self._spark, path).exists()
        ]
        is_committed = F.col("proof").isNull() | F.col("proof").isin(existing_paths)
        valid_df = entries_df.filter("_corrupt_record IS NULL")
        return valid_df.filter(is_committed).drop("proof", "_corrupt_record")

    def _read_all(self, subfolder: str, file_format: str, schema: str) -> DataFrame:
        # A running load can delete journal files between listing and reading.
        reader = self._spark.read.format(file_format).schema(schema)
        reader = reader.option("ignoreMissingFiles", subfolder == _JOURNALS)
        return reader.load(
            escape_glob(self._folder / subfolder), recursiveFileLookup=True
        )
