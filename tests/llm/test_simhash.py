import random
import re

import pytest
import xxhash

from stationlake.llm import simhash
from stationlake.llm.gray_index import find_spanning_edges
from stationlake.operators.frames import create_local_dataframe
from tests.llm.corpus import documents, in_order, edge_case_rows, prose, rows_of


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return to_signed_int64(
        sum((2 * n > len(hashes)) << bit for bit, n in enumerate(bit_counts))
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def classes(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_pairs(fingerprints, max_distance: int = 3) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicates() -> list[tuple[int, str]]:
    original = prose(7, 1500)
    return [(200 + n, f"{original} extra{n}") for n in range(12)] + [
        (199, original.upper())
    ]


def test_clusters_match_brute_force_reference(spark):
    rows = (
        edge_case_rows()
        + make_near_duplicates()
        + [(100 + n, prose(10 + n)) for n in range(30)]
    )
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = classes(fingerprints, reference_near_pairs(fingerprints))
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (i for i, fp in docs_with_id if fp in components[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert rows_of(simhash.cluster_near_duplicates(documents(spark, rows))) == in_order(
        expected
    )
    assert sum(component == 199 for _, _, component in expected) > 5


@pytest.mark.parametrize(
    "distance, max_cell_points", [(3, 9999), (3, 25), (0, 25), (5, 9999)]
)
def test_spanning_edges_preserve_connected_components_for_any_cell_size(
    spark, distance, max_cell_points
):
    rng = random.Random(1)
    fingerprints = {0, -1, 2**63 - 1, -(2**63)}
    for bit_range in (range(64), range(12), range(52, 64)):
        fingerprint = rng.getrandbits(64)
        for _ in range(130):
            for bit in rng.sample(bit_range, rng.randint(1, 5)):
                fingerprint ^= 1 << bit
            fingerprints.add(to_signed_int64(fingerprint))
    df = create_local_dataframe(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = rows_of(find_spanning_edges(df, distance, max_cell_points))
    assert classes(fingerprints, edges) == classes(
        fingerprints, reference_near_pairs(fingerprints, distance)
    )
    if max_cell_points > len(fingerprints):
        assert len(edges) < (distance + 1) * len(fingerprints)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (5, prose(1)),
        (3, prose(1)),
        (3, prose(1)),
        (None, prose(1)),
        (None, prose(2)),
    ]
    docs_df = documents(spark, [*rows, (3, prose(3)), (8, None), (9, "")])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(3, prose(1)), (None, prose(2)), (3, prose(3)), (8, None)]
    assert rows_of(deduplicated_df, "doc_id", "text") == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.cluster_near_duplicates(documents(spark, [])).isEmpty()
