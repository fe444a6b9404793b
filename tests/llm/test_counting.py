import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm import arrays, counting, sieve
from stationlake.operators.frames import create_local_dataframe


def test_counts_are_exact_after_repeated_bucket_merges(spark, monkeypatch):
    monkeypatch.setattr(counting, "KEYS_PER_BUCKET", 20)
    rng = random.Random(2)
    keys = [
        bytes(rng.choices(b"\0a\xff", k=rng.choice([0, 2, 5, 70]))) for _ in range(4000)
    ]
    keys_df = create_local_dataframe(spark, zip(keys), "key binary").repartition(5)
    counts_df = counting.count_keys(
        keys_df,
        lambda batches: (counting.counted(batch["key"]) for batch in batches),
        0,
        min_count=4,
    )
    assert dict(counts_df.collect()) == {
        key: n for key, n in Counter(keys).items() if n >= 4
    }


def test_sums_lookup_values_per_row(spark, monkeypatch):
    monkeypatch.setattr(counting, "KEYS_PER_BUCKET", 500)
    rows = [
        (1, [b"hot"] * 3000 + [b"", b"absent"]),
        (2, []),
        (3, [b"absent"]),
        (1 << 40, [b""]),
    ]
    keys_df = create_local_dataframe(spark, rows, "row bigint, keys array<binary>")
    lookup_df = create_local_dataframe(
        spark, [(b"hot", 2), (b"", -7), (b"unused", 1)], "key binary, value bigint"
    )
    assert dict(counting.sum_lookup_values(keys_df, lookup_df).collect()) == {
        1: 5993,
        1 << 40: -7,
    }


def test_hash_uses_every_byte_and_ignores_adjacent_values():
    values = list(
        {b"\0" * n + suffix for n in range(90) for suffix in (b"", b"a", b"b", b"a\0")}
    )
    batch_hashes = arrays.hashes(pa.array([b"before", *values])[1:])
    assert len(set(batch_hashes)) == len(values)
    assert list(batch_hashes) == [
        arrays.hashes(pa.array([value]))[0] for value in values
    ]


@pytest.mark.parametrize(
    ("max_cells", "most_let_through"), [(sieve.MAX_CELLS, 0.01), (1024, 0.5)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_cells, most_let_through
):
    monkeypatch.setattr(sieve, "MAX_CELLS", max_cells)
    first, second, absent = np.split(
        arrays.mix64(np.arange(30_000, dtype=np.uint64)), 3
    )
    hash_dfs = [
        spark.createDataFrame(pa.table({"hash": h.view(np.int64)}))
        for h in (first, second)
    ]
    base_filter = sieve.build_bloom_filter(hash_dfs[0], 20_000)
    extended_filter = sieve.extend_bloom_filter(base_filter, hash_dfs[1])
    assert (
        base_filter.holds(first).all()
        and extended_filter.holds(first).all()
        and extended_filter.holds(second).all()
    )
    assert (
        max(base_filter.holds(second).mean(), extended_filter.holds(absent).mean())
        < most_let_through
    )
