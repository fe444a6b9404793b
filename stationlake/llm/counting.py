"""Exact counts and lookups over high-cardinality short keys, such as all bigrams in a corpus.

Storing one key per Spark row costs several times the key's size. Instead, each task pre-aggregates
a few megabytes of input, hash-partitions the keys into buckets, and shuffles one row per bucket.
This avoids skew, even for a key that makes up a third of the corpus, and bounds task memory by the
number of distinct keys in one bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm import arrays
from stationlake.session import get_parallelism

KEYS_PER_BUCKET = 2_000_000

Counts = tuple[pa.Array, np.ndarray]
"""Binary keys and their occurrence counts."""


def count_keys(
    rows: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Counts]],
    n_keys: int,
    min_count: int = 1,
) -> DataFrame:
    """Sum the counts from `count_fn` by `key`, keeping totals `n` of at least `min_count`.

    `n_keys` is a rough estimate of the number of keys, used only to choose the bucket count.
    """
    n_buckets = _n_buckets(rows, n_keys)
    return (
        _build_buckets(rows, count_fn, n_buckets)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(partial(_reduce_counts, min_count), "key binary, n bigint")
    )


def sum_lookup_values(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Look up the `keys` of each `row` ID in `table` and return the `total` of their values.

    `table` must have a unique `key` and an integer `value`. Rows with no matching key are omitted.
    Each task holds one bucket of the table in memory and streams the lookup keys against it.
    """
    n_rows, n_keys = rows.selectExpr("count(*)", "coalesce(sum(size(keys)), 0)").first()
    n_buckets = _n_buckets(rows, table.count() + n_keys)
    entries = _build_buckets(table.select("key", "value"), _as_entries, n_buckets)
    lookups = _build_buckets(rows.select("keys", "row"), _as_lookups, n_buckets)
    buckets = (
        entries.withColumn("is_lookup", F.lit(False))
        .union(lookups.withColumn("is_lookup", F.lit(True)))
        .repartitionById(n_buckets, "bucket")
        .sortWithinPartitions("is_lookup")
    )
    totals = count_keys(
        buckets, _join_lookups, min(n_keys, n_rows * n_buckets), min_count=-(2**63)
    )
    return totals.selectExpr("bigint(conv(hex(key), 16, -10)) AS row", "n AS total")


def counted(keys: pa.Array) -> Counts:
    distinct_keys, counts = pc.value_counts(keys).flatten()
    return distinct_keys, counts.to_numpy()


def _n_buckets(rows: DataFrame, n_keys: int) -> int:
    return max(get_parallelism(rows.sparkSession), math.ceil(n_keys / KEYS_PER_BUCKET))


def _build_buckets(rows: DataFrame, count_fn: Callable, n_buckets: int) -> DataFrame:
    schema = "bucket int, keys binary, lengths binary, counts binary"
    return rows.mapInArrow(partial(_bucket_batches, count_fn, n_buckets), schema)


def _bucket_batches(
    count_fn: Callable, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, counts in count_fn(batches):
        buckets = (arrays.hashes(keys) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        sizes = np.bincount(buckets)
        nonempty_buckets = np.flatnonzero(sizes)
        bucket_starts = (np.cumsum(sizes) - sizes)[nonempty_buckets]
        data, offsets = arrays.get_bytes_and_offsets(keys.take(order))
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets.astype(np.int32),
                "keys": arrays.to_binary_array(data, offsets[bucket_starts]),
                "lengths": _pack_numbers(
                    np.diff(offsets).astype(np.int32), bucket_starts
                ),
                "counts": _pack_numbers(counts[order].astype(np.int64), bucket_starts),
            }
        )


def _pack_numbers(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(numbers.view(np.uint8), starts * numbers.itemsize)


def _unpack_counts(batch: pa.RecordBatch) -> Counts:
    data, lengths, counts = (
        arrays.get_bytes_and_offsets(batch[c])[0] for c in ("keys", "lengths", "counts")
    )
    lengths = lengths.view(np.int32)
    return arrays.to_binary_array(data, np.cumsum(lengths) - lengths), counts.view(
        np.int64
    )


def _reduce_counts(
    min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts: list[Counts] = []
    n_buffered = 0
    for batch in batches:
        parts.append(_unpack_counts(batch))
        if (n_buffered := n_buffered + len(parts[-1][0])) > max(
            KEYS_PER_BUCKET, len(parts[0][0])
        ):
            parts, n_buffered = [_merged(parts)], 0
    if parts:
        keys, counts = _merged(parts)
        yield pa.record_batch({"key": keys, "n": counts}).filter(
            pa.array(counts >= min_count)
        )


def _merged(parts: list[Counts]) -> Counts:
    keys, counts = zip(*parts)
    encoded = pa.concat_arrays(keys).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, totals


def _as_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    for batch in batches:
        yield batch["key"], batch["value"].to_numpy()


def _as_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    for batch in batches:
        n_keys = pc.list_value_length(batch["keys"]).to_numpy()
        yield batch["keys"].flatten(), np.repeat(batch["row"].to_numpy(), n_keys)


def _join_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    entries, lookups, n_buffered = [], [], 0
    for batch in batches:
        entries.append(_unpack_counts(batch.filter(pc.invert(batch["is_lookup"]))))
        lookups.append(_unpack_counts(batch.filter(batch["is_lookup"])))
        if (n_buffered := n_buffered + len(lookups[-1][0])) > KEYS_PER_BUCKET:
            yield _compute_partial_totals(entries, lookups)
            lookups, n_buffered = [], 0
    if n_buffered:
        yield _compute_partial_totals(entries, lookups)


def _compute_partial_totals(entries: list[Counts], lookups: list[Counts]) -> Counts:
    """Return each row's partial sum of matched values, keyed by row ID."""
    (table_keys, values), (lookup_keys, row_ids) = zip(*entries), zip(*lookups)
    indices = arrays.index_in(
        pa.concat_arrays(lookup_keys), pa.concat_arrays(table_keys)
    )
    row_ids = np.concatenate(row_ids)[indices >= 0]
    values = np.concatenate(values)[indices[indices >= 0]]
    return _merged(
        [(_pack_numbers(row_ids.astype(">i8"), np.arange(len(row_ids))), values)]
    )
