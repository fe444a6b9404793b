"""Isolated environment for write jobs, with real files, topics and tables restored from a snapshot.

Rows are restored unchanged, and the snapshot itself is never modified.
"""

import math
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.functions.partitions import Partition
from stationlake.operators.frames import null_safe_join
from stationlake.schema import BATCH_COLUMN, PARTITION_KEYS, TABLE_SCHEMA
from stationlake.session import get_parallelism, clone_session, num_tasks_for_rows
from stationlake.sources.line_writer import write_files
from stationlake.sources.scratch import materialize, scratch_folder, register_cleanup
from stationlake.sources.snapshot import Snapshot
from stationlake.sources.storage import Folder, escape_glob
from stationlake.sources.topic import (
    BULK_SEGMENT_MESSAGES,
    FolderTopic,
    StartPosition,
    catch_up_batch_size,
    read_messages,
)
from stationlake.streaming.runner import Run
from stationlake.table.catalog import (
    Table,
    create_database,
    create_table,
    open_table,
    save_table,
)
from stationlake.table.partitions import register_partitions, rows_per_partition
from stationlake.table.writes import (
    append_partitioned,
    conform_to_schema,
    target_file_counts,
    repartition_for_write,
)

# Messages per micro-batch for a sandbox stream, unless it is catching up on a large backlog.
INTAKE = 25_000
_SEGMENTS_PER_BATCH = 8


class Sandbox:
    """A temporary folder and database in the shared scratch space, populated from a snapshot."""

    def __init__(self, spark: SparkSession, snapshot_dir: str):
        self.spark = spark
        self.snapshot = Snapshot(spark, snapshot_dir)
        self._folder = scratch_folder(spark, "sandbox")
        self.root = self._folder.path
        name = f"sandbox_{uuid.uuid4().hex}"
        self.database = create_database(spark, self.path(f"{name}.db"), name)
        register_cleanup(lambda: spark.sql(f"DROP DATABASE {name} CASCADE"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a job's Parquet output, returning an empty DataFrame if it wrote nothing."""
        Folder(self.spark, self.path(name)).create()
        return self.spark.read.schema(schema).parquet(escape_glob(self.path(name)))

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        return save_table(self.database, name, rows)

    def discard(self, paths: Iterable[str]) -> None:
        """Delete files created in this sandbox, raising ValueError for any path outside it."""
        for path in paths:
            if not path.startswith(f"{self.root}/"):
                raise ValueError(f"{path} was not made in this sandbox")
            self._folder.remove(path.removeprefix(f"{self.root}/"))

    def drain(self, job_name: str = "stream") -> Run:
        """Return stream settings that process all available data and checkpoint in this sandbox."""
        return Run(
            self.path(f"checkpoints/{job_name}"), None, get_parallelism(self.spark)
        )

    def empty_table(self) -> Table:
        return create_table(self.database)

    def restore_table(
        self,
        schema: StructType = TABLE_SCHEMA,
        fragmented: bool = False,
        registered: DataFrame | None = None,
    ) -> Table:
        """The observation table with all of its rows, in as few files as they need.

        If `fragmented`, it has one file per partition and batch, as its appends left it. The
        catalog lists the partitions in `registered`, by default all that have rows.
        """
        table = create_table(self.database, schema=schema)
        rows = self.snapshot.table_rows()
        row_counts = rows_per_partition(rows, PARTITION_KEYS)
        if fragmented:
            rows = _repartition_by_batch(rows, row_counts)
        else:
            rows = repartition_for_write(
                conform_to_schema(table, rows),
                row_counts,
                target_file_counts(row_counts),
            )
        append_partitioned(conform_to_schema(table, rows), table.location)
        partitions_to_register = (
            row_counts if registered is None else map(tuple, registered.collect())
        )
        register_partitions(table, partitions_to_register)
        return table

    def restore_files(self, raw_lines: DataFrame | None = None) -> str:
        """Write the delivered files, or those in `raw_lines`, to the raw zone and return its path."""
        write_files(
            self.snapshot.raw_lines() if raw_lines is None else raw_lines,
            self.path("raw"),
        )
        return self.path("raw")

    def restore_drop_folder(self) -> str:
        write_files(self.snapshot.raw_lines(), self.path("drop"), as_delivered=True)
        return self.path("drop")

    def restore_topic(self, messages: DataFrame | None = None) -> FolderTopic:
        """Append `messages` (default: all snapshot messages) to the sandbox topic and return it."""
        topic = FolderTopic(self.path("topic"), INTAKE // _SEGMENTS_PER_BATCH)
        topic.write_segments(
            self.snapshot.messages() if messages is None else messages, topic.path
        )
        return topic

    def restore_stream(self, start: StartPosition = "earliest") -> DataFrame:
        """Restore the full topic and return it as a streaming DataFrame."""
        return self.subscribe(self.restore_topic(), start)

    def subscribe(
        self, topic: FolderTopic, start: StartPosition, run: Run | None = None
    ) -> DataFrame:
        batch_size = catch_up_batch_size(self.spark, topic, INTAKE)
        return read_messages(
            self.spark, topic, start, batch_size, run and run.checkpoint
        )

    def empty_topic(self) -> FolderTopic:
        return FolderTopic(self.path("published"), BULK_SEGMENT_MESSAGES)


def open_in_new_session(
    table: Table, options: Mapping[str, object] | None = None
) -> Table:
    """Open the table in a new Spark session with no cached state, as a separate job would."""
    return open_table(
        clone_session(table.spark, options or {}), table.database, table.short_name
    )


def _repartition_by_batch(
    rows: DataFrame, row_counts: Mapping[Partition, int]
) -> DataFrame:
    """Assign a partition's batches to different tasks so each batch is written to its own file."""
    file_key = [*PARTITION_KEYS, BATCH_COLUMN]
    file_no = F.row_number().over(
        Window.partitionBy(*PARTITION_KEYS).orderBy(BATCH_COLUMN)
    )
    file_assignments = materialize(
        rows.select(*file_key).distinct().withColumn("file_no", file_no)
    )
    max_files_per_partition = file_assignments.agg(F.max("file_no")).first()[0] or 1
    parallelism = get_parallelism(rows.sparkSession)
    tasks_for_rows = num_tasks_for_rows(sum(row_counts.values()))
    num_tasks = parallelism * math.ceil(
        max(max_files_per_partition, tasks_for_rows) / parallelism
    )
    # Colocating a year's months reduces directory creation, but in a large table one year fills a task.
    hash_keys_sql = ", ".join(
        PARTITION_KEYS if tasks_for_rows > 1 else PARTITION_KEYS[:-1]
    )
    task_id = F.expr(
        f"int(pmod(xxhash64({hash_keys_sql}) % {num_tasks} + file_no, {num_tasks}))"
    )
    return null_safe_join(rows, file_assignments, file_key, "inner").repartitionById(
        num_tasks, task_id
    )
