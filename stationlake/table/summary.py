"""A per-partition summary table that is refreshed incrementally, without a full table scan."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.analytics.overview import monthly_country_summary
from stationlake.functions.partitions import Partition, in_partitions
from stationlake.schema import PARTITION_KEYS
from stationlake.sources.scratch import materialize
from stationlake.table.catalog import Database, Table, create_table, scan_storage
from stationlake.table.rewrite import upsert


def refresh_summary(
    table: Table,
    database: Database,
    name: str,
    partitions: Collection[Partition] | None = None,
) -> tuple[Table, int]:
    """Upsert the summary rows for `partitions`, or for the whole table by default.

    Returns the summary table and the written rows' `revision`, which exceeds all previous ones.
    """
    observations = scan_storage(table)
    if partitions is not None:
        observations = observations.filter(in_partitions(PARTITION_KEYS, partitions))
    summary_df = monthly_country_summary(observations)
    summary_table = create_table(
        database, name, _with_revision(summary_df, 0).schema, ["year"]
    )
    revision = 1 + (
        scan_storage(summary_table).agg(F.max("revision")).collect()[0][0] or 0
    )
    upsert(
        summary_table, materialize(_with_revision(summary_df, revision)), PARTITION_KEYS
    )
    return summary_table, revision


def _with_revision(df: DataFrame, revision: int) -> DataFrame:
    return df.withColumn("revision", F.lit(revision))
