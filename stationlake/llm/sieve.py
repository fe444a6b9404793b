"""A blocked Bloom filter for 64-bit hashes that is small enough to broadcast.

All bits for a hash are in one 64-bit cell, so a lookup takes one memory access. There are no false
negatives. The filter is sized by the number of hashes, up to a limit. Beyond that the false
positive rate rises, which affects the cost of the operators that use it but not their results.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 64 MiB, which is ample for 30 million hashes and still rejects most non-members at 150 million.
MAX_CELLS = 1 << 23

_HASHES_PER_CELL = 4
# A hash's high bits select its cell. The 6-bit fields at these offsets select bits in that cell.
_BIT_SOURCES = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter for use on executors. Create one with `build_bloom_filter`."""

    cells: Broadcast

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned `hashes` that may be in the filter."""
        cells = self.cells.value
        cell_values = cells[(hashes >> _cell_index_shift(cells)).view(np.int64)]
        might_contain = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SOURCES:
            might_contain &= cell_values >> (hashes >> shift & 63)
        return might_contain.astype(bool)


def build_bloom_filter(hashes: DataFrame, n_hashes: int) -> BloomFilter:
    """Build a Bloom filter from the `hash` column, sized for about `n_hashes` entries."""
    n_cells = min(
        max(1 << (n_hashes // _HASHES_PER_CELL).bit_length(), 1024), MAX_CELLS
    )
    return _populate_bloom_filter(np.zeros(n_cells, np.uint64), hashes)


def extend_bloom_filter(bloom_filter: BloomFilter, hashes: DataFrame) -> BloomFilter:
    """Return a copy of `bloom_filter` with the values of the `hash` column added."""
    return _populate_bloom_filter(bloom_filter.cells.value.copy(), hashes)


def _populate_bloom_filter(cells: np.ndarray, hashes: DataFrame) -> BloomFilter:
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SOURCES
    )
    cell_index = F.shiftrightunsigned("hash", _cell_index_shift(cells)).cast("int")
    indices, values = (
        hashes.groupBy(cell_index).agg(F.expr(f"bit_or({mask})")).toArrow().columns
    )
    cells[indices.to_numpy()] |= values.to_numpy().view(np.uint64)
    return BloomFilter(hashes.sparkSession.sparkContext.broadcast(cells))


def _cell_index_shift(cells: np.ndarray) -> int:
    return 65 - len(cells).bit_length()
