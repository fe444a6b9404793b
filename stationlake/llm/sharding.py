"""Packs documents into shards using best-fit decreasing, keeping identical texts together.

Bin packing only needs a histogram of group sizes, which Spark computes. The resulting plan is a
list of index ranges, such as "groups 0 to 4,999 of size 812 go to shard 3". Spark then indexes the
groups of each size and range-joins them to the plan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.bin_packing import best_fit_decreasing, find_min_capacity
from stationlake.llm.columns import to_utf8_bytes
from stationlake.operators.frames import create_local_dataframe
from stationlake.operators.running import with_running
from stationlake.sources.scratch import materialize

# Sizes are rounded up to this many significant bits, capping the histogram at 213,000 entries.
# Sizes up to 8 KiB are exact; above that, rounding wastes less than 0.025% of a shard.
_SIZE_BITS = 13
_BLOCK_BITS = 12


def assign_shards(
    docs: DataFrame, *, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each (`doc_id`, `text`) row.

    Pass either `capacity` in bytes to pack into few shards, or `n_shards` to use the smallest
    capacity that fits, which gives nearly equal shard sizes. A document's size is its UTF-8 byte
    length plus one. A group of identical texts that exceeds the capacity gets its own shard. Slots
    are consecutive from 0 within each shard, in a deterministic pseudorandom order.

    Null text is treated as empty. Duplicate rows each get a slot. Some shards stay empty if there
    are too few groups. Other columns are ignored, empty input gives empty output, and text length
    is unrestricted.
    """
    rows = materialize(docs.select("doc_id", *_text_metric_columns()))
    sharded = rows.join(_assign_digests_to_shards(rows, capacity, n_shards), "digest")
    sort_hash = F.xxhash64("doc_id", "digest")
    return _with_row_index(
        materialize(sharded), "slot", "shard", sort_hash, ["doc_id", "digest"]
    ).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> None:
    """Write each row as a `document` struct to a new Parquet dataset under `path/shard=<n>`.

    Shard assignment matches `assign_shards`. Large shards are written by multiple tasks.
    """
    shards = _assign_digests_to_shards(
        docs.select(*_text_metric_columns()), capacity, n_shards
    )
    rows = docs.select(F.struct("*").alias("document"), _text_metric_columns()[0]).join(
        shards, "digest"
    )
    rows.drop("digest").hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path
    )


def _text_metric_columns() -> list[Column]:
    text_bytes = to_utf8_bytes("text")
    return [
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    ]


def _assign_digests_to_shards(
    rows: DataFrame, capacity: int | None, n_shards: int | None
) -> DataFrame:
    """Return the `shard` assigned to each `digest`."""
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("Give either a positive capacity or a positive n_shards")
    dropped_bits = f"greatest(length(bin(bytes)) - {_SIZE_BITS}, 0)"
    groups = materialize(
        rows.groupBy("digest")
        .agg(F.sum("size").alias("bytes"))
        .selectExpr(
            "digest", f"(bytes - 1 >> {dropped_bits}) + 1 << {dropped_bits} AS size"
        )
    )
    size_counts = dict(groups.groupBy("size").count().collect())
    plan = best_fit_decreasing(
        size_counts, capacity or find_min_capacity(size_counts, n_shards)
    )
    # Add the index block to the join key to avoid skew when many groups have the same size.
    shard_ranges = create_local_dataframe(
        rows.sparkSession, plan, "size bigint, first bigint, stop bigint, shard int"
    ).withColumn(
        "block",
        F.expr(f"explode(sequence(first >> {_BLOCK_BITS}, stop - 1 >> {_BLOCK_BITS}))"),
    )
    return materialize(
        _with_row_index(groups, "number", "size", F.xxhash64("digest"), ["digest"])
        .withColumn("block", F.shiftright("number", _BLOCK_BITS))
        .join(shard_ranges, ["size", "block"])
        .filter("number >= first AND number < stop")
        .select("digest", "shard")
    )


def _with_row_index(
    rows: DataFrame, name: str, key: str, sort_hash: Column, tiebreakers: list[str]
) -> DataFrame:
    """Add a zero-based row index per key, ordered by `sort_hash`, using 4,096 blocks per key."""
    indexed = with_running(
        rows.withColumn("draw", sort_hash),
        name,
        F.lit(1),
        keys=[key],
        order=["draw", *tiebreakers],
        block=F.shiftright("draw", 64 - _BLOCK_BITS),
    )
    return indexed.withColumn(name, F.coalesce(name, F.lit(0)))
