"""Table statistics for the query planner and for detecting bad loads.

Statistics are stored per partition, in the table `<name>_partition_statistics`, in a mergeable
form: counts, min/max bounds and a HyperLogLog sketch for each column. Each partition also stores a
fingerprint of its files, so a run that shares only storage with the previous one can determine
from a file listing which partitions it has to scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructField

from stationlake.functions.measures import finite_or_null
from stationlake.functions.partitions import Partition, in_partitions
from stationlake.operators.frames import (
    null_safe_join,
    create_local_dataframe,
    full_outer_join,
)
from stationlake.schema import NUMBER_COLUMNS, PARTITION_KEYS
from stationlake.session import session_options
from stationlake.sources.scratch import materialize, scratch_scope
from stationlake.sources.storage import Folder, escape_glob
from stationlake.table.catalog import Table, get_database, save_table
from stationlake.table.files import list_data_files
from stationlake.table.partitions import scan_partitions
from stationlake.table.planner_statistics import update_catalog_statistics
from stationlake.table.rewrite import writes_table

# Log2 of the number of buckets per HyperLogLog sketch; gives a standard error of 1.6%.
SKETCH_BITS = 12

_PARTITION_STATS_NAME = "partition_statistics"
_COLUMN_STATS_TYPE = (
    "struct<n_values: bigint, sketch: binary, min_number: double, max_number: double,"
    " min_date: date, max_date: date, total_length: bigint, max_length: bigint>"
)
_PARTITION_STATS_SCHEMA = f"fingerprint string, n_bytes bigint, n_rows bigint, columns map<string, {_COLUMN_STATS_TYPE}>"
_ANALYZE_OPTIONS = {
    # Each task initializes many aggregates, so pack small files into the same task.
    "spark.sql.files.openCostInBytes": "128k",
    # Above this many partitions, a task falls back from hash-based to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2048,
}


@writes_table
def refresh_statistics(table: Table) -> DataFrame:
    """Analyze only the partitions whose files changed since their statistics were stored.

    Returns each partition's `status` ('added', 'refreshed', 'kept' or 'dropped') and its
    previously stored row count, `n_rows_before`.
    """
    spark, keys = table.spark, table.partition_keys
    comparison_df = _compare_fingerprints(table)
    status_rows = comparison_df.collect()

    def filter_partitions(*statuses: str) -> list[Partition]:
        return [
            tuple(row[key] for key in keys)
            for row in status_rows
            if row.status in statuses
        ]

    status_df = create_local_dataframe(spark, status_rows, comparison_df.schema)
    if len(filter_partitions("kept")) < len(status_rows) or not _folder(table).names():
        changed = filter_partitions("added", "refreshed")
        analyzed_df = _analyze(scan_partitions(table, changed), table)
        refreshed_df = null_safe_join(
            status_df.filter(in_partitions(keys, changed)), analyzed_df, keys, "left"
        )
        refreshed_df = refreshed_df.fillna(0, "n_rows")
        unchanged_df = _read_saved_stats(table).filter(
            in_partitions(keys, filter_partitions("kept"))
        )
        with scratch_scope(), session_options(spark, _ANALYZE_OPTIONS):
            updated_df = materialize(
                unchanged_df.unionByName(
                    refreshed_df.select(*unchanged_df.columns)
                ).hint("rebalance")
            )
            saved_df = save_table(
                get_database(table),
                f"{table.short_name}_{_PARTITION_STATS_NAME}",
                updated_df,
            )
        if saved_df.count() != len(status_rows) - len(filter_partitions("dropped")):
            raise RuntimeError(f"The statistics of {table.name} were not stored")
    return status_df.select(*keys, "status", "n_rows_before")


@writes_table
def analyze_table(table: Table) -> DataFrame:
    """Refresh partition statistics, then save and return table statistics, one row per column.

    Table statistics are merged from the partition statistics without scanning any data. They are
    saved as the table `<name>_statistics` and written to the catalog, along with each partition's
    row count and size in bytes. Bounds exclude NaN and infinities; only `n_distinct` is approximate.
    """
    refresh_statistics(table)
    saved_df = _read_saved_stats(table)
    keys = table.partition_keys
    # Cast to string because Python dates cannot represent years after 9999.
    date_casts = {
        column: F.col(column).cast("string") for column in ("min_date", "max_date")
    }
    column_stats_df = _merged(table, saved_df).withColumns(date_casts)
    column_stats = column_stats_df.collect()
    partition_sizes = {
        row[:-2]: row[-2:]
        for row in saved_df.select(*keys, "n_bytes", "n_rows").collect()
    }
    update_catalog_statistics(table, partition_sizes, column_stats)
    result_df = _format_stats(
        create_local_dataframe(table.spark, column_stats, column_stats_df.schema)
    )
    save_table(
        get_database(table), f"{table.short_name}_statistics", result_df.coalesce(1)
    )
    return result_df


def stored_statistics(table: Table) -> DataFrame:
    """Return `analyze_table`'s result from saved statistics; raise if they are missing or stale."""
    if (
        not _folder(table).names()
        or not _compare_fingerprints(table).filter("status <> 'kept'").isEmpty()
    ):
        raise RuntimeError(f"No current statistics are stored for {table.name}")
    return _format_stats(_merged(table, _read_saved_stats(table)))


def stored_partition_statistics(table: Table) -> DataFrame:
    """Return the most recently saved statistics, one row per partition and column."""
    if not _folder(table).names():
        raise RuntimeError(f"No statistics are stored for {table.name}")
    column_stats_df = _stats_per_column(table, _read_saved_stats(table)).withColumns(
        _estimate_exprs()
    )
    return _format_stats(column_stats_df, *table.partition_keys)


def partition_statistics(observations: DataFrame) -> DataFrame:
    """Compute row, zero and non-finite counts and finite bounds per partition and numeric column."""
    column_stats = (
        F.struct(
            F.expr(f"'{column}' AS column_name"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({column} = 0) AS n_zero"),
            F.expr(f"count_if(abs({column}) >= double('Infinity')) AS n_nonfinite"),
            F.min(finite_or_null(column)).alias("min_value"),
            F.max(finite_or_null(column)).alias("max_value"),
        )
        for column in NUMBER_COLUMNS
    )
    return (
        observations.groupBy(*PARTITION_KEYS)
        .agg(F.array(*column_stats).alias("columns"))
        .select(*PARTITION_KEYS, F.inline("columns"))
    )


def _folder(table: Table) -> Folder:
    return Folder(table.spark, f"{table.location}_{_PARTITION_STATS_NAME}")


def _read_saved_stats(table: Table) -> DataFrame:
    folder = _folder(table)
    schema = f"{table.key_schema.toDDL()}, {_PARTITION_STATS_SCHEMA}"
    if not folder.exists():
        return create_local_dataframe(table.spark, [], schema)
    return table.spark.read.schema(schema).parquet(escape_glob(folder.path))


def _compare_fingerprints(table: Table) -> DataFrame:
    """Compare each partition's current file fingerprint with the one saved with its statistics."""
    keys = table.partition_keys
    current_df = (
        list_data_files(table)
        .groupBy(*keys)
        .agg(
            F.expr(
                "count(*) || '-' || hex(bit_xor(xxhash64(file, length, modified))) fingerprint"
            ),
            F.sum("length").alias("n_bytes"),
        )
    )
    previous_df = _read_saved_stats(table).selectExpr(
        *keys, "fingerprint AS earlier", "n_rows AS n_rows_before"
    )
    status_sql = """
        CASE WHEN earlier IS NULL THEN 'added' WHEN fingerprint IS NULL THEN 'dropped'
             WHEN fingerprint = earlier THEN 'kept' ELSE 'refreshed' END"""
    return (
        full_outer_join(keys, current_df, previous_df)
        .withColumn("status", F.expr(status_sql))
        .drop("earlier")
    )


def _analyze(rows: DataFrame, table: Table) -> DataFrame:
    column_names = F.array(*map(F.lit, table.schema.names))
    column_stats = F.map_from_arrays(
        column_names, F.array(*map(_column_stats_expr, table.schema))
    )
    return rows.groupBy(*table.partition_keys).agg(
        F.count("*").alias("n_rows"), column_stats.alias("columns")
    )


def _column_stats_expr(field: StructField) -> Column:
    column = f"`{field.name}`"

    def null_unless_type(data_type: type, *exprs: str) -> list[str]:
        return [
            expr if isinstance(field.dataType, data_type) else "NULL" for expr in exprs
        ]

    finite_filter = f"FILTER (WHERE abs(double({column})) < double('Infinity'))"
    agg_exprs = (
        f"count({column})",
        # Hash first: HLL sketches do not support dates or doubles, and they skip empty strings.
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})",
        *null_unless_type(
            NumericType,
            f"min({column}) {finite_filter}",
            f"max({column}) {finite_filter}",
        ),
        *null_unless_type(DateType, f"min({column})", f"max({column})"),
        *null_unless_type(
            StringType, f"sum(octet_length({column}))", f"max(octet_length({column}))"
        ),
    )
    return F.expr(f"CAST(struct({', '.join(agg_exprs)}) AS {_COLUMN_STATS_TYPE})")


def _stats_per_column(table: Table, saved_df: DataFrame) -> DataFrame:
    """Explode statistics by column; a column added since a partition's analysis is all null there."""
    column_names = F.explode(F.array(*map(F.lit, table.schema.names)))
    return (
        saved_df.withColumn("column_name", column_names)
        .withColumn("facts", F.expr("try_element_at(columns, column_name)"))
        .select(*table.partition_keys, "column_name", "n_rows", "facts.*")
    )


def _merged(table: Table, saved_df: DataFrame) -> DataFrame:
    # A zero-count placeholder row gives every column a result even if there are no partitions.
    placeholder_df = create_local_dataframe(table.spark, [(0,)], "n_rows bigint")
    return (
        _stats_per_column(
            table, saved_df.unionByName(placeholder_df, allowMissingColumns=True)
        )
        .groupBy("column_name")
        .agg(
            F.hll_union_agg("sketch").alias("sketch"),
            *(
                F.sum(stat).alias(stat)
                for stat in ("n_rows", "n_values", "total_length")
            ),
            *(F.min(stat).alias(stat) for stat in ("min_number", "min_date")),
            *(
                F.max(stat).alias(stat)
                for stat in ("max_number", "max_date", "max_length")
            ),
        )
        .withColumns(_estimate_exprs())
        .drop("sketch")
    )


def _estimate_exprs() -> dict[str, Column]:
    return {
        "n_nulls": F.expr("n_rows - coalesce(n_values, 0)"),
        "n_distinct": F.expr(
            "least(hll_sketch_estimate(sketch), coalesce(n_values, 0))"
        ),
        "mean_length": F.expr("ceil(try_divide(total_length, n_values))"),
    }


def _format_stats(stats_df: DataFrame, *keys: str) -> DataFrame:
    stat_columns = (
        "column_name",
        "n_rows",
        "n_nulls",
        "n_distinct",
        "min_number",
        "max_number",
    )
    date_casts = (f"date({column}) AS {column}" for column in ("min_date", "max_date"))
    return stats_df.selectExpr(*keys, *stat_columns, *date_casts)
