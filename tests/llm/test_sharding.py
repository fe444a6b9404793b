import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm import sharding
from stationlake.llm.bin_packing import best_fit_decreasing, find_min_capacity
from tests.llm.corpus import documents, in_order, edge_case_rows, prose, rows_of

sizes = st.lists(st.integers(1, 40), max_size=120)


def reference_bin_packing(items: list[int], capacity: int) -> list[list[int]]:
    bins: list[list[int]] = []
    for size in sorted(items, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if not candidate_bins:
            bins.append([])
        max(candidate_bins or bins[-1:], key=sum).append(size)
    return bins


@settings(deadline=None, database=None)
@given(sizes, st.integers(1, 100))
def test_best_fit_decreasing_matches_reference_implementation(items, capacity):
    bins = defaultdict(list)
    for run in best_fit_decreasing(Counter(items), capacity):
        bins[run.bin] += [run.size] * (run.stop - run.first)
    assert [bins[bin_id] for bin_id in range(len(bins))] == reference_bin_packing(
        items, capacity
    )


@settings(deadline=None, database=None)
@given(sizes, st.integers(1, 16))
def test_min_capacity_fits_items_within_bin_limit(items, n_bins):
    assert (
        len(reference_bin_packing(items, find_min_capacity(Counter(items), n_bins)))
        <= n_bins
    )


def test_shard_assignment_matches_reference_bin_packing(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BLOCK_BITS", 2)
    texts = [
        f"{n:03}" + "é" * (n % 7) ** 2 for n in range(300) for _ in range(1 + n % 3)
    ]
    texts += ["larger than a shard"] * 60
    group_sizes = {
        text: n * (len(text.encode()) + 1) for text, n in Counter(texts).items()
    }

    shards = defaultdict(set)
    docs = documents(spark, list(enumerate(texts)))
    for row in sharding.assign_shards(docs, capacity=1000).collect():
        shards[row.shard].add(texts[row.doc_id])
    actual = [
        sorted(map(group_sizes.get, shards[n]), reverse=True)
        for n in range(len(shards))
    ]
    assert actual == reference_bin_packing(list(group_sizes.values()), 1000)


def test_balances_shards_and_colocates_duplicates_under_skew(spark):
    rows = edge_case_rows() + [(100 + n, prose(n, 1 + n % 90)) for n in range(600)]
    rows += [(1000 + n, "the same text") for n in range(6000)]
    assignments = sharding.assign_shards(documents(spark, rows), n_shards=16).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assert in_order(tuple(row[:3]) for row in assignments) == in_order(expected)

    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    shards_by_group = defaultdict(set)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
        shards_by_group[row.size, row.text_crc32].add(row.shard)
    assert set(slots_by_shard) == set(range(16)) and all(
        len(shards) == 1 for shards in shards_by_group.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    unskewed_sizes = sorted(shard_sizes.values())[:-2]
    assert max(unskewed_sizes) < 1.01 * min(unskewed_sizes)


def test_writes_fewest_shards_within_capacity(spark, tmp_path):
    rows = [(n, f"{n:09d}") for n in range(9000)] + [(9000, "x" * 29_999)]
    sharding.write_shards(
        documents(spark, rows), str(tmp_path / "shards"), capacity=40_000
    )
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(shards_df.groupBy("shard").count()) == [
        (0, 1001),
        (1, 4000),
        (2, 4000),
    ]
    assert rows_of(shards_df, "document.doc_id", "document.text") == in_order(rows)


def test_handles_empty_input_and_requires_shard_count_or_capacity(spark):
    assert sharding.assign_shards(documents(spark, []), n_shards=16).isEmpty()
    with pytest.raises(ValueError):
        sharding.assign_shards(documents(spark, []))
