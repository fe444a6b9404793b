"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per text.

Each word has a sparse *index vector* with a few +1/-1 entries at positions derived from its hash.
Its *context vector* is the sum of its neighbours' index vectors across the corpus, each rotated by
its relative position to encode word order. Words used in similar contexts get similar vectors.

Words are split on ASCII whitespace, preserving case and punctuation. They are hashed to a fixed
number of rows, so model size is independent of the corpus. Each word *shape* (the character classes
a word contains) also gets a context vector, which provides a signal for rare and unseen words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm import arrays
from stationlake.llm.columns import to_utf8_bytes
from stationlake.llm.frames import bulk_scan_config

DIMENSIONS = 64
N_NONZERO = 4
CONTEXT_WINDOW = 2
WORD_ROWS, SHAPE_ROWS = 1 << 15, 1 << 11
N_MEANS = 3
N_FEATURES = N_MEANS * DIMENSIONS + 1

# A word is a repeat if it also occurs within this many preceding words.
_CONTEXT_WINDOW_WORDS = 256
# Keep batches small enough that the working arrays fit in the CPU cache.
_BYTES_AT_ONCE, _WORDS_AT_ONCE = 512 << 10, 400
_ROWS_PER_BLOCK = 1 << 11
_TASKS_PER_AGGREGATION = 256
_BLOCK_SCHEMA = "block int, sums binary"

# Character classes by byte value; the remaining symbols and control characters form one more class.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b".,;:",
    b"!?",
    b"'\"()-",
)
_CHAR_CLASS_BITS = bytes(
    1
    << next(
        (index for index, chars in enumerate(_CHAR_CLASSES) if byte in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class WordVectors:
    """L2-normalized context vectors (zero for unseen rows), 9 MB in total."""

    rows: Broadcast

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return `N_FEATURES` pooled features per text, all zero for a text without words.

        The features are the mean word vector, the mean shape vector, the repeated words'
        contribution to the mean word vector (which grows with repetition), and the word count.
        """
        parts = (
            self._pooled(_Words(texts[part]))
            for part in arrays.iter_slices(texts, _BYTES_AT_ONCE)
        )
        return np.concatenate([np.zeros((0, N_FEATURES), np.float32), *parts])

    def _pooled(self, words: "_Words") -> np.ndarray:
        vectors = self.rows.value
        features = np.zeros((len(words.bounds) - 1, N_FEATURES), np.float32)
        is_repeat = words.is_repeat()
        for pooled, (text_start, text_end) in zip(
            features, pairwise(words.bounds.tolist())
        ):
            sums = pooled[:-1].reshape(N_MEANS, DIMENSIONS)
            for start in range(text_start, text_end, _WORDS_AT_ONCE):
                part = slice(start, min(start + _WORDS_AT_ONCE, text_end))
                rows = words.rows[part]
                for total, indices in zip(
                    sums, (rows, words.shapes[part], rows[is_repeat[part]])
                ):
                    total += np.einsum("wd->d", vectors.take(indices, axis=0))
            sums /= max(text_end - text_start, 1)
            pooled[-1] = text_end - text_start
        return features


def train_word_vectors(docs: DataFrame) -> WordVectors:
    """Train word vectors by summing the contexts of every word in `text`, ignoring null texts.

    Each task pre-aggregates its partition, so only one matrix per task is shuffled. The sums are
    integers, so the result is independent of partitioning.
    """
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    with bulk_scan_config(docs):
        blocks = (
            texts.mapInArrow(_sum_contexts, _BLOCK_SCHEMA)
            .withColumn(
                "share", F.expr(f"spark_partition_id() div {_TASKS_PER_AGGREGATION}")
            )
            .groupBy("block", "share")
            .applyInArrow(_sum_blocks, _BLOCK_SCHEMA)
            .groupBy("block")
            .applyInArrow(_sum_blocks, _BLOCK_SCHEMA)
            .collect()
        )
    vectors = np.zeros((WORD_ROWS + SHAPE_ROWS, DIMENSIONS), np.float32)
    for block_id, sums in blocks:
        vectors.reshape(-1, _ROWS_PER_BLOCK * DIMENSIONS)[block_id] = (
            _deserialize_block(sums)
        )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return WordVectors(docs.sparkSession.sparkContext.broadcast(vectors))


class _Words:
    """The words in a batch of texts, with their hashes and word and shape row indices."""

    def __init__(self, texts: pa.Array):
        words = arrays.split_words(texts, arrays.WHITE_SPACE, lower=False)
        self.bounds = words.bounds
        self.hashes = arrays.hashes(words.values)
        self.rows = ((self.hashes >> 32) % WORD_ROWS).astype(np.int32)

        data, offsets = arrays.get_bytes_and_offsets(words.values)
        class_bits = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_BITS), np.uint8)
        shapes = np.bitwise_or.reduceat(class_bits, offsets[:-1]).astype(np.uint64)
        shapes = (
            shapes << 16
            | class_bits[offsets[:-1]].astype(np.uint64) << 8
            | class_bits[offsets[1:] - 1]
        )
        self.shapes = (WORD_ROWS + arrays.mix64(shapes) % SHAPE_ROWS).astype(np.int32)

    def is_repeat(self) -> np.ndarray:
        positions = (
            np.arange(len(self.rows))
            + arrays.owners(self.bounds) * _CONTEXT_WINDOW_WORDS
        )
        order = np.argsort(
            self.rows.astype(np.min_scalar_type(WORD_ROWS)), kind="stable"
        )
        repeat_mask = np.zeros(len(order), bool)
        in_window = np.diff(positions[order]) <= _CONTEXT_WINDOW_WORDS
        repeat_mask[order[1:]] = in_window & (np.diff(self.rows[order]) == 0)
        return repeat_mask

    def index_vectors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-word arrays of positions and signs for each nonzero index vector entry."""
        for hash_bytes in (
            self.hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T[:N_NONZERO]
        ):
            yield hash_bytes % DIMENSIONS, np.where(hash_bytes < 128, 1, -1)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((WORD_ROWS + SHAPE_ROWS) * DIMENSIONS, np.int64)
    for batch in arrays.slice_batches(batches, n_bytes=_BYTES_AT_ONCE):
        words = _Words(batch["text"])
        text_indices = arrays.owners(words.bounds)
        row_offsets = [
            rows.astype(np.intp) * DIMENSIONS for rows in (words.rows, words.shapes)
        ]
        for positions, signs in words.index_vectors():
            for distance in range(1, CONTEXT_WINDOW + 1):
                left = slice(None, -distance)
                right = slice(distance, None)
                in_same_text = text_indices[left] == text_indices[right]
                for target, context, shift in (
                    (left, right, distance),
                    (right, left, -distance),
                ):
                    rotated = (positions[context] + shift % DIMENSIONS) & (
                        DIMENSIONS - 1
                    )
                    values = signs[context] * in_same_text
                    for offsets in row_offsets:
                        np.add.at(sums, offsets[target] + rotated, values)
    for block_id, block in enumerate(sums.reshape(-1, _ROWS_PER_BLOCK * DIMENSIONS)):
        if block.any():
            yield _serialize_block(block_id, block)


def _sum_blocks(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        _deserialize_block(sums.as_py()) for batch in batches for sums in batch["sums"]
    )
    yield _serialize_block(key[0].as_py(), sum(blocks))


def _serialize_block(block_id: int, sums: np.ndarray) -> pa.RecordBatch:
    compressed = pa.compress(sums.tobytes(), "zstd", asbytes=True)
    return pa.record_batch(
        {"block": pa.array([block_id], pa.int32()), "sums": [compressed]}
    )


def _deserialize_block(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed, _ROWS_PER_BLOCK * DIMENSIONS * 8, "zstd"), np.int64
    )
