"""Executor-side Arrow and NumPy helpers. Text inputs are binary arrays without nulls."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

_SLICE_BYTES = 4 << 20
# Values up to this length use vectorized hashing in 8-byte blocks; longer ones are hashed in a loop.
_SHORT_VALUE_BYTES = 64
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened into one array."""

    values: pa.Array
    bounds: np.ndarray  # The words of text i are values[bounds[i]:bounds[i + 1]].
    starts: np.ndarray  # Byte offset of each word from the start of the first text.


def iter_slices(texts: pa.Array, n_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `n_bytes` to limit task memory usage, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = np.flatnonzero(np.diff(ends // n_bytes)) + 1
    return (
        slice(a, b)
        for a, b in pairwise([0, *split_indices.tolist(), len(texts)])
        if b > a
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(batch[column], n_bytes)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Wrap `data` in an Arrow binary array whose values begin at the offsets in `starts`."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def mark_run_starts(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark the start of each run of True values. Runs never cross text boundaries."""
    is_run_start = mask.copy()
    is_run_start[1:] &= ~mask[:-1]
    text_starts = bounds[bounds < len(mask)]
    is_run_start[text_starts] = mask[text_starts]
    return is_run_start


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = True
) -> TokenizedTexts:
    """Split the texts on any byte in `separators`, lowercasing ASCII letters if `lower` is set."""
    data, bounds = get_bytes_and_offsets(texts)
    normalized = data.tobytes().lower() if lower else data.tobytes()
    word_byte_table = bytes(byte not in separators for byte in range(256))
    is_word = np.frombuffer(normalized.translate(word_byte_table), np.bool_)
    is_word_start = mark_run_starts(is_word, bounds)
    starts = np.flatnonzero(is_word_start)
    word_bytes = np.frombuffer(normalized.translate(None, separators), np.uint8)
    values = to_binary_array(word_bytes, np.flatnonzero(is_word_start[is_word]))
    return TokenizedTexts(values, np.searchsorted(starts, bounds), starts)


def byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `target_bytes`."""
    mask = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    return np.frombuffer(mask, np.bool_)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that distributes uint64 values evenly over their range."""
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values = values ^ values >> 31
        values *= np.uint64(multiplier)
    return values ^ values >> 31


def hashes(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value."""
    data, bounds = get_bytes_and_offsets(values)
    starts = bounds[:-1].astype(np.intp)
    lengths = np.diff(bounds).astype(np.intp)
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_block(idx: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            blocks[starts[idx] + offset]
            & _PREFIX_MASKS[np.minimum(lengths[idx] - offset, 8)]
        )

    result = mix64(
        read_block(slice(None), 0) + lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
    )
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_VALUE_BYTES, 8):
        result[pending_idx] = mix64(
            result[pending_idx] + read_block(pending_idx, offset)
        )
        pending_idx = pending_idx[lengths[pending_idx] > offset + 8]
    for i in pending_idx:
        result[i] = xxhash.xxh64_intdigest(data[bounds[i] : bounds[i + 1]])
    return result


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list offsets `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
