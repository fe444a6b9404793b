"""Batch loads that write raw files directly to the table, bypassing the topic.

They store exactly the same values as ingestion through the topic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import has_station_day
from stationlake.functions.partitions import Partition
from stationlake.operators.frames import full_outer_join
from stationlake.operators.lookups import anti_join_stored, filter_to_date_range
from stationlake.operators.normalize import normalize_observations
from stationlake.operators.parsing import parse_observations
from stationlake.operators.validation import validate_for_load
from stationlake.schema import MEASURES, STATION_DAY_KEY, TABLE_COLUMNS
from stationlake.sources.files import (
    BYTES_PER_GROUP,
    FILES_PER_GROUP,
    DeliveredFiles,
    file_groups,
    list_files,
    scan_delimited,
)
from stationlake.sources.landing import get_manifest_files_for_years
from stationlake.sources.scratch import materialize, scratch_scope
from stationlake.table.bulk_append import BulkAppend
from stationlake.table.catalog import Table, scan_storage
from stationlake.table.partitions import register_missing_partitions
from stationlake.table.rewrite import Rewrite, append_rows, writes_table


def parse_valid_observations(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the records that pass validation and normalize them to the table schema."""
    return normalize_observations(
        parse_observations(validate_for_load(lines).records(), keep), keep=keep
    )


@writes_table
def backfill_years(
    table: Table,
    raw_zone: str,
    manifest: DataFrame,
    first_year: int,
    last_year: int,
    group_files: int = FILES_PER_GROUP,
    group_bytes: int = BYTES_PER_GROUP,
) -> None:
    """Append each file that `manifest` lists for the year range once, without deduplicating rows.

    Files are staged in groups of bounded count and size, and the commit is all-or-nothing. After
    an interruption, the next backfill of the same years reuses the staged groups and reads only
    the remaining files.
    """
    spark = table.spark
    bulk_append = BulkAppend(table, f"backfill-{first_year}-{last_year}")
    manifest_files = get_manifest_files_for_years(manifest, first_year, last_year)
    input_files = list_files(spark, raw_zone).join(
        manifest_files, "file_name", "left_semi"
    )
    pending = input_files.join(
        bulk_append.sources().toDF("file_name"), "file_name", "left_anti"
    )
    raw_files = DeliveredFiles(spark, raw_zone)
    with scratch_scope():
        for group in file_groups(materialize(pending), group_files, group_bytes):
            with scratch_scope():
                bulk_append.add(parse_valid_observations(raw_files.lines(group)), group)
    bulk_append.commit()


@writes_table
def reload_year(table: Table, raw_zone: str, year: int) -> dict[Partition, int]:
    """Overwrite only those partitions of `year` that have records in the raw files.

    Returns the new row count of each overwritten partition.
    """
    observations = parse_valid_observations(scan_delimited(table.spark, raw_zone))
    return Rewrite(table).replace(observations.filter(F.col("year") == year))


@writes_table
def load_missing_observations(table: Table, raw_zone: str) -> DataFrame:
    """Idempotently insert the station-days missing from the table and return the inserted rows.

    Records are deduplicated by station-day, keeping the last by file name and line number.
    """
    order_columns = ("file_name", "line_no")
    value_columns = [
        column for column in TABLE_COLUMNS if column not in STATION_DAY_KEY
    ]
    candidates = materialize(
        parse_valid_observations(scan_delimited(table.spark, raw_zone), order_columns)
        .filter(has_station_day())
        .groupBy(*STATION_DAY_KEY)
        .agg(F.max(F.struct(*order_columns, *value_columns)).alias("last"))
        .select(*STATION_DAY_KEY, *(f"last.{column}" for column in value_columns)),
        table.spark,
    )
    missing = materialize(
        anti_join_stored(candidates, scan_storage(table), STATION_DAY_KEY)
    )
    append_rows(table, missing)
    # An interrupted attempt may have written rows without registering their partitions.
    register_missing_partitions(table)
    return missing


def reconcile(lines: DataFrame, observations: DataFrame) -> DataFrame:
    """Report whether each station-day in the files is in the table with matching measures.

    Both sides are pre-aggregated by key and measures so duplicates cannot cause join fan-out. For
    small inputs, Spark broadcasts the station-day keys and filters the table at the scan.
    """

    def count_versions(df: DataFrame, count_column: str) -> DataFrame:
        keyed = df.filter(has_station_day())
        return keyed.groupBy(*STATION_DAY_KEY, *MEASURES).agg(
            F.count("*").alias(count_column)
        )

    source_counts = materialize(
        count_versions(parse_valid_observations(lines), "in_files")
    )
    table_counts = count_versions(
        filter_to_date_range(observations, source_counts), "in_table"
    ).join(source_counts.select(*STATION_DAY_KEY), list(STATION_DAY_KEY), "left_semi")
    return (
        full_outer_join([*STATION_DAY_KEY, *MEASURES], source_counts, table_counts)
        .fillna(0, ["in_files", "in_table"])
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.expr("sum(in_files) AS n_file_rows"),
            F.expr("sum(in_table) AS n_table_rows"),
            F.expr(
                "CASE WHEN sum(in_table) = 0 THEN 'missing' WHEN min(in_table) > 0 THEN 'matched'"
                " ELSE 'different' END AS status"
            ),
        )
    )
