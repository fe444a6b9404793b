"""Link 64-bit fingerprints within a Hamming distance using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share most of their leading bits. Each index node
covers a contiguous range and stores its common bits as a `mask` and a `pattern`. Comparing two
nodes on the bits in both masks gives a lower bound on their Hamming distance. The bound never
decreases with depth, so a node pair that exceeds the limit is pruned along with its descendants.

The upper levels are DataFrames of *cells*, and the lower levels are arrays inside tasks.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.sources.scratch import materialize

MAX_CELL_POINTS = 1 << 16

_CELL_KEYS = ["band", "cell"]
_BITS_PER_SPLIT = 2
_POINT_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each connected component of distinct `fingerprint` values.

    The components are the same as if all pairs within `max_distance` were linked. A task emits no
    more edges than it has input points, and searches at most two cells of `max_cell_points` at a
    time, regardless of how densely the fingerprints cluster.
    """
    if not 0 <= max_distance < 64 or max_cell_points < 1:
        raise ValueError(
            "max_distance must be from 0 to 63, and max_cell_points positive"
        )
    return (
        _assign_search_units(
            _compute_gray_ranks(fingerprints, max_distance),
            max_distance,
            max_cell_points,
        )
        .repartition("unit")
        .sortWithinPartitions("unit", "rank")
        .select("unit", "fingerprint")
        .mapInArrow(partial(_find_unit_edges, max_distance), "a bigint, b bigint")
    )


def _compute_gray_ranks(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Compute the Gray `rank` and top-level `cell` per band, with that band rotated to the front.

    With `max_distance + 1` bands, every near pair matches exactly in at least one band. The pair
    then shares that band's top-level cell, so different top-level cells never need to be compared.
    """
    width = 64 // (max_distance + 1)
    points = fingerprints.selectExpr(
        "fingerprint", f"explode(sequence(0, {max_distance})) AS band"
    ).withColumn(
        "rank",
        F.expr(
            f"(fingerprint << band * {width}) | (fingerprint >>> 64 - band * {width})"
        ),
    )
    for shift in (1, 2, 4, 8, 16, 32):
        points = points.withColumn("rank", F.expr(f"rank ^ (rank >>> {shift})"))
    return points.withColumn("cell", F.expr(f"rank >>> {64 - width} << {64 - width}"))


def _summarize_cells(points: DataFrame, *keys: str) -> DataFrame:
    """Compute each cell's size, common bits, and number of low rank bits to clear on a split."""
    varying_width = "length(bin(bit_and(rank) ^ bit_or(rank)))"
    return points.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.expr("~(bit_and(fingerprint) ^ bit_or(fingerprint)) AS mask"),
        F.expr("bit_and(fingerprint) AS pattern"),
        F.expr(f"greatest({varying_width} - {_BITS_PER_SPLIT}, 0) AS cut"),
    )


def _assign_search_units(
    points: DataFrame, max_distance: int, max_cell_points: int
) -> DataFrame:
    """Assign points to search units: a cell, or a candidate subcell pair of an oversized cell."""
    is_oversized = F.col("n") > max_cell_points
    unsplit_points = points.select(
        F.xxhash64(*_CELL_KEYS).alias("unit"), "rank", "fingerprint", *_CELL_KEYS
    )
    cells = materialize(_summarize_cells(points, *_CELL_KEYS).filter(is_oversized))
    if cells.isEmpty():
        return unsplit_points
    unsplit_points = unsplit_points.join(cells, _CELL_KEYS, "left_anti")
    pairs = cells.selectExpr("band", "cell AS a", "cell AS b")
    while not cells.filter(is_oversized).isEmpty():
        child = F.when(is_oversized, F.expr("rank >>> cut << cut")).otherwise(
            F.col("cell")
        )
        points = materialize(
            points.join(cells, _CELL_KEYS).select(
                "fingerprint",
                "rank",
                "band",
                F.col("cell").alias("parent"),
                child.alias("cell"),
            )
        )
        cells = materialize(_summarize_cells(points, "band", "parent", "cell"))
        pairs = materialize(_expand_cell_pairs(pairs, cells, max_distance))
    unit_cells = pairs.selectExpr(
        "xxhash64(band, a, b) AS unit",
        "band",
        "explode(array_distinct(array(a, b))) AS cell",
    )
    return unsplit_points.unionByName(
        points.join(unit_cells, _CELL_KEYS).drop("parent")
    )


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: int
) -> DataFrame:
    """Expand `pairs` into the child pairs whose distance lower bound is within `max_distance`."""
    for side in "ab":
        children = cells.selectExpr(
            "band", f"parent AS {side}", f"struct(cell, mask, pattern) AS node_{side}"
        )
        pairs = pairs.join(children, ["band", side])
    min_distance = (
        "bit_count((node_a.pattern ^ node_b.pattern) & node_a.mask & node_b.mask)"
    )
    candidates = pairs.filter(
        f"node_a.cell <= node_b.cell AND {min_distance} <= {max_distance}"
    )
    return candidates.selectExpr("band", "node_a.cell AS a", "node_b.cell AS b")


class _IndexLevel(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray
    first_unit: np.ndarray
    last_unit: np.ndarray


def _find_unit_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for units, points in _rebatch_by_unit(batches):
        roots = np.arange(len(points))
        for a, b in _find_near_pairs(
            _build_index_levels(units, points.view(np.uint64)), max_distance
        ):
            roots = _union_sets(roots, a, b)
        linked = np.flatnonzero(points != points[roots])
        yield pa.record_batch({"a": points[linked], "b": points[roots[linked]]})


def _rebatch_by_unit(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on unit boundaries so that many small units are searched together."""
    units = points = np.empty(0, np.int64)
    for batch in batches:
        units = np.append(units, batch["unit"].to_numpy())
        points = np.append(points, batch["fingerprint"].to_numpy())
        if len(units) >= _POINT_BATCH_SIZE and (
            boundary := np.searchsorted(units, units[-1])
        ):
            yield units[:boundary], points[:boundary]
            units = units[boundary:]
            points = points[boundary:]
    if len(units):
        yield units, points


def _build_index_levels(units: np.ndarray, points: np.ndarray) -> list[_IndexLevel]:
    """Build the index bottom-up from the leaves. The children of node i are 2i and 2i + 1."""
    levels = [_IndexLevel(~np.zeros_like(points), points, units, units)]
    while (n := len((children := levels[-1]).mask)) > 1:
        left = np.arange(0, n, 2)
        right = np.minimum(left + 1, n - 1)
        mask = (
            children.mask[left]
            & children.mask[right]
            & ~(children.pattern[left] ^ children.pattern[right])
        )
        pattern = children.pattern[left] & mask
        levels.append(
            _IndexLevel(
                mask, pattern, children.first_unit[left], children.last_unit[right]
            )
        )
    return levels


def _find_near_pairs(
    levels: list[_IndexLevel], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join the index depth-first, in batches to keep memory bounded."""
    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        if height == 0:
            yield a, b
            continue
        level = levels[height - 1]
        a = (2 * a[:, None] + (0, 0, 1, 1)).ravel()
        b = (2 * b[:, None] + (0, 1, 0, 1)).ravel()
        is_valid = (a <= b) & (b < len(level.mask))
        a, b = a[is_valid], b[is_valid]
        differing_bits = (
            (level.pattern[a] ^ level.pattern[b]) & level.mask[a] & level.mask[b]
        )
        is_candidate = np.bitwise_count(differing_bits) <= max_distance
        is_candidate &= level.last_unit[a] >= level.first_unit[b]
        a, b = a[is_candidate], b[is_candidate]
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((height - 1, a[batch_slice], b[batch_slice]))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using union-find with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
