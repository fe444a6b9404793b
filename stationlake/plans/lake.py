"""The two scheduled jobs: periodic table maintenance and the end-to-end load."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationlake.plans.publish import resume_publishing
from stationlake.sources.landing import land_new_files, get_manifest_files_for_years
from stationlake.sources.topic import (
    BULK_SEGMENT_MESSAGES,
    FolderTopic,
    Topic,
    bulk_intake,
    read_messages,
)
from stationlake.streaming.runner import Run
from stationlake.streaming.to_table import stream_to_table
from stationlake.table.catalog import (
    DEFAULT_DATABASE,
    Table,
    create_database,
    create_table,
)
from stationlake.table.compaction import FILE_THRESHOLD, compact_partitions
from stationlake.table.file_index import fold_index
from stationlake.table.rewrite import writes_table
from stationlake.table.statistics import analyze_table


@dataclass(frozen=True)
class LakeLayout:
    """Directory layout of a data lake under a single root."""

    root: str
    database: str = DEFAULT_DATABASE

    @property
    def raw_zone(self) -> str:
        return f"{self.root}/raw"

    @property
    def topic_folder(self) -> str:
        return f"{self.root}/topic"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/{self.database}.db"

    @property
    def ingest_reports(self) -> str:
        return f"{self.root}/ingest_reports"

    @property
    def sent_records(self) -> str:
        """Checkpoint path shared by all jobs that publish the raw zone."""
        return self.checkpoint("sent_records")

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"


@writes_table
def maintain_table(table: Table, threshold: int = FILE_THRESHOLD) -> DataFrame:
    """Compact the table and, only on success, store and return its column statistics.

    Partitions unchanged since the last run are not scanned.
    """
    compact_partitions(table, threshold)
    fold_index(table, threshold)
    return analyze_table(table)


def load_lake(
    manifest: DataFrame,
    drop_folder: str,
    lake: LakeLayout,
    first_year: int,
    last_year: int,
    topic: Topic | None = None,
) -> Table:
    """Create the table; land, publish and stream the year range's files; then run maintenance.

    A failed step aborts the remaining steps. Each step tracks its progress, so a rerun completes
    the load without duplicating rows. Files outside the year range are left in place.
    """
    spark = manifest.sparkSession
    topic = topic or FolderTopic(lake.topic_folder, BULK_SEGMENT_MESSAGES)
    table = create_table(create_database(spark, lake.warehouse, lake.database))

    manifest_files = get_manifest_files_for_years(manifest, first_year, last_year)
    landing_results = land_new_files(manifest_files, drop_folder, lake.raw_zone)
    for failure in landing_results.filter("status = 'failed'").take(1):
        raise OSError(f"Could not land {failure.file_name}: {failure.error}")

    resume_publishing(
        spark,
        lake.raw_zone,
        topic,
        lake.sent_records,
        manifest_files,
        lake.ingest_reports,
    )

    run_config = Run(lake.checkpoint("store"), trigger_seconds=None)
    messages = read_messages(spark, topic, max_per_trigger=bulk_intake(spark))
    stream_to_table(messages, table, run_config, max_files=math.inf)

    maintain_table(table)
    return table
