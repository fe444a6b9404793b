"""Jobs that modify stored observations, rewriting only the affected partitions or files."""

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import has_station_day
from stationlake.operators.frames import null_safe_join
from stationlake.operators.repeats import find_duplicate_keys
from stationlake.schema import (
    BATCH_COLUMN,
    PARTITION_KEYS,
    STATION_DAY_KEY,
    TABLE_COLUMNS,
    UNKNOWN_COUNTRY,
)
from stationlake.sources.appends import IdempotentAppender
from stationlake.sources.scratch import materialize
from stationlake.table.catalog import Table
from stationlake.table.file_index import FileIndex
from stationlake.table.file_swap import stage_swap
from stationlake.table.files import (
    PATH,
    WRITTEN_AT,
    relative_file_path,
    collect_file_names,
    scan_files,
)
from stationlake.table.partitions import rows_per_partition
from stationlake.table.rewrite import Rewrite, writes_table
from stationlake.table.writes import conform_to_schema


@writes_table
def deduplicate_table(table: Table) -> None:
    """Keep one row per station-day, preferring the latest batch and then the greatest values.

    Tables without batch tracking are ranked by values alone. Rows missing a station or date are
    always kept. Only rows with a duplicate station-day key are compared.
    """
    rewrite = Rewrite(table)
    duplicate_keys = find_duplicate_keys(rewrite.stored)

    value_columns = _value_columns(table)
    rank_columns = (
        [BATCH_COLUMN, *value_columns]
        if BATCH_COLUMN in table.schema.names
        else value_columns
    )
    best_per_partition_df = materialize(
        duplicate_keys.among(rewrite.stored)
        .groupBy(*STATION_DAY_KEY, *PARTITION_KEYS)
        .agg(F.max(F.struct(*rank_columns)).alias("row"), F.count("*").alias("n_rows"))
    )
    deduplicated_df = (
        best_per_partition_df.groupBy(*STATION_DAY_KEY)
        .agg(F.max("row").alias("row"))
        .select(*STATION_DAY_KEY, "row.*")
    )
    removal_counts_df = best_per_partition_df.select(*PARTITION_KEYS, "n_rows").union(
        deduplicated_df.select(*PARTITION_KEYS, F.lit(-1))
    )
    affected_partitions = _partitions_with_positive_total(removal_counts_df, "n_rows")

    unchanged_df = duplicate_keys.apart_from(rewrite.rows_of(affected_partitions))
    rewrite.replace(
        unchanged_df.unionByName(rewrite.within(deduplicated_df, affected_partitions)),
        affected_partitions,
    )


@writes_table
def purge_unusable_rows(table: Table, archive: str) -> None:
    """Move rows missing a station or date to the Parquet directory `archive`.

    The archive is written first, keyed by a hash of the affected partitions' file paths, so
    retrying after a failure between the two steps creates no duplicates.
    """
    rewrite = Rewrite(table)
    affected_partitions = rows_per_partition(
        rewrite.stored.filter(~has_station_day()), PARTITION_KEYS
    )
    affected_df = rewrite.rows_of(affected_partitions)
    idempotency_key = hashlib.sha256(
        "\n".join(sorted(rewrite.files_of(affected_partitions))).encode()
    ).hexdigest()
    IdempotentAppender(table.spark, archive).append(
        idempotency_key, affected_df.filter(~has_station_day()).write.parquet
    )
    rewrite.replace(affected_df.filter(has_station_day()), affected_partitions)


@writes_table
def repair_unknown_country(table: Table) -> DataFrame:
    """Backfill unknown country codes with the station's most frequent code (the smallest on ties).

    Returns `n_in` and `n_out` for each partition that gained or lost rows.
    """
    rewrite = Rewrite(table)
    is_unknown = F.col("country_code").isNull() | (
        F.col("country_code") == UNKNOWN_COUNTRY
    )
    unknown_df = rewrite.stored.filter(is_unknown)
    known_df = rewrite.stored.filter(~is_unknown)
    unknown_counts_df = materialize(
        unknown_df.groupBy("station_id", *PARTITION_KEYS).count()
    )
    country_lookup_df = materialize(
        known_df.groupBy("station_id", "country_code")
        .count()
        .join(unknown_counts_df, "station_id", "left_semi")
        .groupBy("station_id")
        .agg(F.expr("min(struct(-count, country_code)).country_code AS usual_country"))
    )

    moves_df = unknown_counts_df.join(country_lookup_df, "station_id")
    outgoing_df = moves_df.selectExpr(*PARTITION_KEYS, "0L AS n_in", "count AS n_out")
    incoming_df = moves_df.selectExpr("usual_country", "year", "month", "count", "0L")
    summary_df = (
        outgoing_df.union(incoming_df)
        .groupBy(*PARTITION_KEYS)
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
    )
    affected_partitions = rows_per_partition(summary_df, PARTITION_KEYS)

    backfilled_df = (
        unknown_df.join(country_lookup_df, "station_id", "left")
        .withColumn("country_code", F.coalesce("usual_country", "country_code"))
        .drop("usual_country")
    )
    rewrite.replace(
        rewrite.within(known_df.unionByName(backfilled_df), affected_partitions),
        affected_partitions,
    )
    return summary_df


@writes_table
def merge_observations(
    table: Table, rows: DataFrame, file_index: FileIndex | None = None
) -> None:
    """Upsert `rows`, which must be unique by station-day, replacing all matching stored rows.

    Only files containing those station-days are read, across all partitions, and only files with
    replaced rows are rewritten. `rows` is evaluated multiple times, and repeating a merge writes
    nothing. Jobs that merge repeatedly can pass their own `file_index` to avoid listing the table.
    """
    keys = list(STATION_DAY_KEY)
    value_struct = F.struct(*_value_columns(table))
    rows = conform_to_schema(table, rows)
    stored_df = scan_files(table, (file_index or FileIndex(table)).files_holding(rows))
    matched_df = (
        stored_df.join(rows.select(*keys, value_struct.alias("_new")), keys)
        .groupBy(*keys)
        .agg(
            F.collect_set(PATH).alias("_paths"),
            (
                (F.count("*") == 1) & F.bool_and(value_struct.eqNullSafe(F.col("_new")))
            ).alias("_is_same"),
        )
    )
    changed_df = materialize(
        rows.join(matched_df, keys, "left").filter("_is_same IS NOT TRUE")
    )
    affected_files = collect_file_names(
        changed_df.select(F.explode("_paths").alias(PATH)).select(
            relative_file_path(table)
        )
    )
    unchanged_df = scan_files(table, affected_files).join(
        changed_df.select(*keys), keys, "left_anti"
    )
    stage_swap(
        table,
        conform_to_schema(table, unchanged_df).union(
            conform_to_schema(table, changed_df)
        ),
        affected_files,
    ).swap_in()


@writes_table
def remove_observations(
    table: Table, rows: DataFrame, receipt: str | None = None
) -> DataFrame:
    """Delete one matching stored row, if any remains, for each row in `rows`.

    Matching is null-safe, treats NaNs as equal and ignores added measure columns. Duplicates are
    deleted from the latest batch first, or from the newest file if batches are not tracked. Only
    files containing the station-days are read, and only files with deletions are rewritten. The
    swap writes `receipt`. Returns each rewritten `file` with its partition and `n_removed`.
    """
    requested_df = materialize(rows.groupBy(*TABLE_COLUMNS).count(), table.spark)
    station_days_df = requested_df.select(*STATION_DAY_KEY).distinct()
    stored_df = scan_files(table, FileIndex(table).files_holding(station_days_df))
    has_batch_column = BATCH_COLUMN in table.schema.names
    group_keys = [*TABLE_COLUMNS, PATH, *[BATCH_COLUMN] * has_batch_column]
    latest_first = Window.partitionBy(*TABLE_COLUMNS).orderBy(
        F.desc(BATCH_COLUMN if has_batch_column else WRITTEN_AT), PATH
    )
    n_preceding = F.sum("n_stored").over(latest_first) - F.col("n_stored")
    removal_counts_df = materialize(
        null_safe_join(stored_df, requested_df, TABLE_COLUMNS, "inner")
        .groupBy(*group_keys, WRITTEN_AT, "count")
        .agg(F.count("*").alias("n_stored"))
        .select(
            *group_keys,
            F.least("n_stored", F.col("count") - n_preceding).alias("n_removed")
        )
        .filter("n_removed > 0")
    )
    summary_df = removal_counts_df.groupBy(
        relative_file_path(table), *PARTITION_KEYS
    ).agg(F.sum("n_removed").alias("n_removed"))

    affected_files = collect_file_names(summary_df)
    flagged_df = null_safe_join(
        scan_files(table, affected_files), removal_counts_df, group_keys, "left"
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(PATH, *table.measures)
    )
    remaining_duplicates_df = (
        flagged_df.filter("n_removed > 0")
        .withColumn("_copy", duplicate_rank)
        .filter("_copy > n_removed")
    )
    retained_df = conform_to_schema(
        table, flagged_df.filter("n_removed IS NULL")
    ).union(conform_to_schema(table, remaining_duplicates_df))
    stage_swap(table, retained_df, affected_files, receipt=receipt).swap_in()
    return summary_df


def _value_columns(table: Table) -> list[str]:
    return [
        column
        for column in (*TABLE_COLUMNS, *table.measures)
        if column not in STATION_DAY_KEY
    ]


def _partitions_with_positive_total(df: DataFrame, column: str) -> set[tuple]:
    totals_df = df.groupBy(*PARTITION_KEYS).agg(F.sum(column).alias("total"))
    return set(
        map(tuple, totals_df.filter("total > 0").select(*PARTITION_KEYS).collect())
    )
