"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.columns import row_key, to_utf8_bytes
from stationlake.llm.gray_index import MAX_CELL_POINTS, find_spanning_edges
from stationlake.operators.components import with_components
from stationlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_HASHES_PER_CHUNK = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    A-Z is lowercased and words are split on ASCII whitespace. Repeated shingles count each time.
    Text shorter than a shingle forms one shingle; null text or text without words gives 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(to_utf8_bytes(text))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest `doc_id` in the connected component. Texts without words all fall in one cluster.
    Duplicate rows each get an output row, and `component_id` is null only if all IDs in the
    cluster are null. Other columns are ignored, empty input gives empty output, and text length is
    limited only by task memory.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, max_cell_points)
    return fingerprints.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each cluster, preserving all columns.

    Ties are broken by text hash, and exact duplicates are reduced to one row.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, MAX_CELL_POINTS
    )
    canonical_keys = clusters.filter("fingerprint = keeper.fingerprint").select(
        row_key("keeper.doc_id", "keeper.text_hash").alias("key")
    )
    keyed = docs.select(
        row_key("doc_id", _text_hash()).alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    return materialize(docs.select("doc_id", _text_hash(), simhash))


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_points: int
) -> DataFrame:
    """Deduplicate and cluster fingerprints, mapping each to its canonical row (`keeper`)."""
    row = F.struct(
        F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash", "fingerprint"
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    )
    edges = find_spanning_edges(
        nodes.select("fingerprint"), max_distance, max_cell_points
    )
    members = materialize(
        with_components(nodes.withColumnRenamed("fingerprint", "node"), edges)
    )
    canonical_rows = materialize(
        members.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    clusters = members.join(canonical_rows, "component").selectExpr(
        "node AS fingerprint", "keeper"
    )
    return materialize(clusters)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
