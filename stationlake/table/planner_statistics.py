"""Write precomputed statistics to the catalog for Spark's query planner.

`ANALYZE TABLE` is the only SQL statement that stores statistics, and it requires a full table scan.
This module sets them through the session catalog instead, in the same format.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Row
from pyspark.sql.types import IntegralType

from stationlake.functions.partitions import Partition
from stationlake.table.catalog import Table
from stationlake.table.partitions import parse_partition_path

Size = tuple[int, int]
"""A (size in bytes, row count) pair."""


def update_catalog_statistics(
    table: Table, sizes: Mapping[Partition, Size], column_stats: Iterable[Row]
) -> None:
    """Store the table size, the size of each registered partition and the column statistics."""
    jvm = table.spark._jvm
    state = table.spark._jsparkSession.sessionState()
    catalog = state.catalog()
    identifier = state.sqlParser().parseTableIdentifier(table.name)
    some = jvm.scala.Some
    reader = _statistics_reader(jvm)

    def build_statistics(n_bytes: int, n_rows: int, stats_by_column: dict):
        fields = {
            "sizeInBytes": n_bytes,
            "rowCount": n_rows,
            "colStats": stats_by_column,
        }
        return some(reader.readValue(json.dumps(fields)))

    updated_entries = []
    partition_iter = catalog.listPartitions(
        identifier, jvm.scala.Option.empty()
    ).iterator()
    while partition_iter.hasNext():
        entry = partition_iter.next()
        n_bytes, n_rows = sizes.get(
            parse_partition_path(table, entry.location().getPath()), (0, 0)
        )
        if f"({n_bytes},Some({n_rows})" not in entry.stats().toString():
            metadata = entry.spec(), entry.storage(), entry.parameters()
            timestamps = entry.createTime(), entry.lastAccessTime()
            updated_entries.append(
                entry.copy(
                    *metadata, *timestamps, build_statistics(n_bytes, n_rows, {})
                )
            )
    catalog.alterPartitions(identifier, jvm.PythonUtils.toSeq(updated_entries))

    stats_by_column = {
        stats.column_name: _to_catalog_column_stats(table, stats)
        for stats in column_stats
    }
    table_size = sum(size[0] for size in sizes.values()), sum(
        size[1] for size in sizes.values()
    )
    catalog.alterTableStats(identifier, build_statistics(*table_size, stats_by_column))


def _statistics_reader(jvm):
    """Create a JSON reader for `CatalogStatistics`, since Py4J can't pass its BigInt fields."""
    jackson = jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper()
    mapper.registerModule(jackson.module.scala.DefaultScalaModule())
    mapper.enable(jackson.databind.DeserializationFeature.USE_LONG_FOR_INTS)
    statistics_class = jvm.org.apache.spark.sql.catalyst.catalog.CatalogStatistics
    return mapper.readerFor(statistics_class._java_lang_class)


def _to_catalog_column_stats(table: Table, stats: Row) -> dict:
    is_integral = isinstance(table.schema[stats.column_name].dataType, IntegralType)

    def format_bound(bound: str | float | None) -> str | None:
        return None if bound is None else str(int(bound) if is_integral else bound)

    return {
        "version": 2,
        "distinctCount": stats.n_distinct,
        "nullCount": stats.n_nulls,
        "min": format_bound(stats.min_date or stats.min_number),
        "max": format_bound(stats.max_date or stats.max_number),
        "avgLen": stats.mean_length,
        "maxLen": stats.max_length,
    }
