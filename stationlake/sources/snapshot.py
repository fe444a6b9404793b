"""Read-only access to data lake snapshots.

A snapshot is a folder with one Parquet export per dataset: `weather_data` (the table, including
`batch_id`), `raw_lines` (the source files), `topic_messages`, `load_manifest`, `landed_files`,
`ingest_cursors`, `committed_offsets` and `catalog_partitions`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.functions.partitions import normalize_partition_value
from stationlake.schema import MESSAGE_SCHEMA, TRACKED_SCHEMA
from stationlake.session import session_for_rows
from stationlake.sources.files import read_archived_lines
from stationlake.sources.storage import escape_glob


class Snapshot:
    """Exposes the exports in a snapshot folder as DataFrames."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def observations(self) -> DataFrame:
        return self._read("weather_data", TRACKED_SCHEMA)

    def observations_to_analyze(self) -> DataFrame:
        """Return the observations in a session that scales the task count with the table size."""
        spark = session_for_rows(self.spark, self.observations().count())
        return Snapshot(spark, self._folder).observations()

    def table_rows(self) -> DataFrame:
        """Return the observations with empty country codes as null, like a partitioned table."""
        return self._with_partition_values(self.observations())

    def raw_lines(self) -> DataFrame:
        return self._read("raw_lines", "file_name string, line_no bigint, line string")

    def lines(self) -> DataFrame:
        """Return the source file lines in the format expected by validation."""
        return read_archived_lines(self.raw_lines())

    def delivered_files(self) -> DataFrame:
        """Return the `size_bytes` of each source file, counting one line feed per line."""
        size_bytes = F.sum(F.octet_length("line") + 1).alias("size_bytes")
        return self.raw_lines().groupBy("file_name").agg(size_bytes)

    def messages(self) -> DataFrame:
        return self._read("topic_messages", MESSAGE_SCHEMA)

    def manifest(self) -> DataFrame:
        return self._read("load_manifest", "file_name string, data_year int")

    def landed_files(self) -> DataFrame:
        return self._read("landed_files", "file_name string, size_bytes bigint")

    def ingest_progress(self) -> DataFrame:
        cursors = self._read("ingest_cursors", "csv_file string, record_count bigint")
        return cursors.withColumnRenamed("csv_file", "file_name")

    def committed_offsets(self) -> DataFrame:
        return self._read(
            "committed_offsets", "topic_partition bigint, next_offset bigint"
        )

    def catalog_partitions(self) -> DataFrame:
        partitions = self._read(
            "catalog_partitions", "country_code string, year int, month int"
        )
        return self._with_partition_values(partitions).distinct()

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self._folder}/{name}.parquet")
        )

    @staticmethod
    def _with_partition_values(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "country_code", normalize_partition_value(F.col("country_code"))
        )
