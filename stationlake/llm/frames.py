"""DataFrame utilities shared by multiple operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.session import session_options

_BULK_OPTIONS = {
    # By default an entire split is one batch, which both the JVM and Python hold off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Without this, shuffle files remain until the driver next runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_ROWS_PER_SALT = 20_000
_MAX_HOT_KEYS = 10_000
_MAX_BROADCAST_BYTES = 16 << 20


def bulk_scan_config(rows: DataFrame) -> AbstractContextManager[None]:
    """Settings for a block that passes over a whole corpus several times, storing each result."""
    return session_options(rows.sparkSession, _BULK_OPTIONS)


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(rows: DataFrame, n: int, key: Column) -> DataFrame:
    """Return a deterministic sample of at most `n` rows, selected by the hash of `key`.

    Rows are pre-filtered by hash, because a plain limit would take `n` from every partition.
    """
    key_hash = F.xxhash64(key)
    modulus = max(rows.count() // (2 * n), 1)
    return rows.filter(F.pmod(key_hash, F.lit(modulus)) == 0).orderBy(key_hash).limit(n)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check the rows' JSON size against the broadcast limit; compressed file size is unreliable."""
    n_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (n_bytes or 0) <= _MAX_BROADCAST_BYTES


def lookup_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized `table` with a unique `key`: broadcast if it fits, else salt."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, "left")
    return salted_lookup_join(rows, table, key, F.spark_partition_id())


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Left-join each row to at most one row of `table` on `key`, shuffling `table` once.

    Lookup rows for hot keys are replicated per salt, and input rows are salted by the hash of
    `salt_source`. A hot key must cover more than 1/10,000 of the rows, which bounds the broadcast.
    """
    rows_per_salt = max(_ROWS_PER_SALT, rows.count() // _MAX_HOT_KEYS + 1)
    hot_keys = F.broadcast(
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    replicated_table = (
        table.join(hot_keys, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop("_salts")
        .dropDuplicates([key, "_salt"])
    )
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_source), n_salts)
    )
    return salted.join(replicated_table, [key, "_salt"], "left").drop("_salt", "_salts")
