"""Detect benchmark text in training documents and remove the matching passages or documents.

The benchmark's word n-grams are hashed into an index that is broadcast to every task. Documents are
scanned map-side, without a shuffle, and each hash match is verified word by word.
"""

from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm import arrays
from stationlake.llm.columns import to_utf8_bytes
from stationlake.llm.frames import lookup_join
from stationlake.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 16 << 20

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in ascii_letters + digits
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OVERLAP_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " spans: array<struct<start: int, end: int>>>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find overlaps of documents (`doc_id`, `text`) with benchmark items (`item_id`, `text`).

    Tokenization lowercases A-Z and splits on ASCII punctuation, control characters and spaces.
    Items are indexed as n-grams of `window_words` words; a shorter item is a single n-gram. The
    result has `n_words`, `n_hit` (words covered by a matching n-gram), the sorted `item_ids` as
    strings, and the matched `spans` as end-exclusive UTF-8 byte offsets.

    Null text has zero words. Items with the same ID count as one; an item with a null ID matches
    but is not listed. Duplicate documents each get a result, extra columns are ignored, and empty
    input gives empty output. Text length is limited only by task memory. A benchmark larger than
    `max_broadcast_bytes` is processed in multiple passes, with the same result.
    """
    rows = docs.select("doc_id", "text")
    scanned = _scan_overlaps(rows, benchmark, window_words, max_broadcast_bytes)
    return scanned.select("row.doc_id", "overlap.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that overlap the benchmark, preserving all columns."""
    scanned = _scan_overlaps(docs, benchmark, window_words, MAX_BROADCAST_BYTES)
    return scanned.filter("overlap.n_hit = 0").select("row.*")


def remove_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched spans from `text`, preserving all rows and columns. Null text stays null."""
    spans = F.col("overlap.spans")
    text_bytes = F.col("data")

    def get_gap_before_span(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(text_bytes))
        return F.substr(text_bytes, start + 1, end - start).cast("string")

    remaining_text = F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), get_gap_before_span), ""
    )
    cleaned = F.when(F.size(spans) > 0, remaining_text).otherwise(F.col("row.text"))
    return (
        _scan_overlaps(docs, benchmark, window_words, MAX_BROADCAST_BYTES)
        .withColumn("data", to_utf8_bytes("row.text"))
        .select(F.col("row").withField("text", cleaned).alias("row"))
        .select("row.*")
    )


def _scan_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> DataFrame:
    """Compute `overlap` per `row` in sequential passes, so tasks hold one broadcast at a time."""
    rows = docs.select(F.struct("*").alias("row"))
    scanned = None
    unscanned = rows.withColumn("overlap", F.lit(None).cast(_OVERLAP_SCHEMA))
    for items in _chunk_benchmark(benchmark, max_bytes):
        pass_input = (
            unscanned if scanned is None else _join_previous_hits(rows, scanned)
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(items, window_words)
        )
        scanned = pass_input.withColumn(
            "overlap",
            _make_scan_udf(broadcast_index)(to_utf8_bytes("row.text"), "overlap"),
        )
    return scanned


def _join_previous_hits(rows: DataFrame, scanned: DataFrame) -> DataFrame:
    """Join the previous pass's overlaps, materializing them only for distinct texts with a hit."""
    digest = F.unhex(F.sha2(to_utf8_bytes("row.text"), 256)).alias("digest")
    hits = (
        scanned.filter("overlap.n_hit > 0")
        .select(digest, "overlap")
        .dropDuplicates(["digest"])
    )
    return lookup_join(rows.select("row", digest), materialize(hits), "digest").drop(
        "digest"
    )


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield at least one chunk of items, each within `max_bytes` unless a single item is larger."""
    chunk, chunk_bytes = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), to_utf8_bytes("text"))
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text) + len(item_id or "") + 1
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += item_bytes
    yield chunk


def _build_ngram_index(
    items: list[tuple[str | None, bytes]], window_words: int
) -> dict:
    """Encode the items as token IDs and index their distinct n-grams by length, sorted by hash."""
    words = arrays.split_words(
        pa.array([text for _, text in items], pa.binary()), _SEPARATORS
    )
    encoded = words.values.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    word_to_item = arrays.owners(words.bounds)
    ngram_lengths = np.minimum(np.diff(words.bounds), window_words)[word_to_item]
    tables = {}
    for length, starts, hashes in _hash_ngrams(token_ids, words.bounds, window_words):
        selected = np.flatnonzero(ngram_lengths[starts] == length)
        if len(selected):
            order = selected[np.argsort(hashes[selected])]
            starts, hashes = starts[order], hashes[order]
            is_duplicate = _ngrams_equal(
                token_ids, starts[1:], token_ids, starts[:-1], length
            )
            group_starts = np.flatnonzero(np.append(True, ~is_duplicate))
            tables[length] = {
                "hashes": hashes[group_starts],
                "starts": starts[group_starts].astype(np.int32),
                "item_bounds": np.append(group_starts, len(starts)).astype(np.int32),
                "items": word_to_item[starts].astype(np.int32),
            }
    return {
        "vocabulary": encoded.dictionary,
        "numbers": token_ids,
        "item_ids": [item_id for item_id, _ in items],
        "tables": tables,
    }


def _hash_ngrams(
    numbers: np.ndarray, bounds: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield, per length, the starts and hashes of in-vocabulary n-grams within a single text."""
    starts = np.flatnonzero(numbers >= 0)
    ends = bounds[1:][arrays.owners(bounds)[starts]]
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, max_length + 1):
        last_tokens = (
            numbers.take(starts + length - 1, mode="clip") if len(starts) else starts
        )
        is_valid = (starts + length <= ends) & (last_tokens >= 0)
        starts, ends = starts[is_valid], ends[is_valid]
        hashes = (
            hashes[is_valid] + last_tokens[is_valid].astype(np.uint64)
        ) * _MULTIPLIER
        yield length, starts, hashes


def _ngrams_equal(
    a: np.ndarray,
    a_starts: np.ndarray,
    b: np.ndarray,
    b_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(a_starts), np.bool_)
    for offset in range(length):
        is_equal &= a[a_starts + offset] == b[b_starts + offset]
    return is_equal


def _make_scan_udf(broadcast_index: Broadcast):
    @F.arrow_udf(_OVERLAP_SCHEMA)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        slices = arrays.iter_slices(texts)
        return pa.concat_arrays(
            [
                _compute_overlaps(broadcast_index.value, texts[s], earlier[s])
                for s in slices
            ]
        )

    # Prevent Spark from evaluating the UDF twice, once for a filter and once for the projection.
    return scan.asNondeterministic()


def _find_verified_hits(
    ngram_index: dict, words: arrays.TokenizedTexts
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield, per length, the start positions and benchmark n-gram IDs of verified matches."""
    token_ids = arrays.index_in(words.values, ngram_index["vocabulary"])
    tables = ngram_index["tables"]
    for length, starts, hashes in _hash_ngrams(
        token_ids, words.bounds, max(tables, default=0)
    ):
        if (table := tables.get(length)) is None:
            continue
        ngram_ids = np.searchsorted(table["hashes"], hashes)
        # N-grams with colliding hashes are adjacent in the table, so probe each in turn.
        while len(starts):
            found = table["hashes"].take(ngram_ids, mode="clip") == hashes
            found &= ngram_ids < len(table["hashes"])
            starts = starts[found]
            hashes = hashes[found]
            ngram_ids = ngram_ids[found]
            benchmark_starts = table["starts"][ngram_ids]
            is_match = _ngrams_equal(
                token_ids, starts, ngram_index["numbers"], benchmark_starts, length
            )
            yield length, starts[is_match], ngram_ids[is_match]
            ngram_ids = ngram_ids + 1


def _compute_overlaps(
    ngram_index: dict, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    """Compute each text's overlap and merge it with the results of `earlier` passes."""
    words = arrays.split_words(texts, _SEPARATORS)
    _, text_starts = arrays.get_bytes_and_offsets(texts)
    word_to_row = arrays.owners(words.bounds)
    is_hit = np.zeros(len(word_to_row), np.bool_)
    item_ids = [set() for _ in range(len(texts))]
    for row, previous_overlap in enumerate(earlier.to_pylist()):
        if previous_overlap:
            item_ids[row].update(previous_overlap["item_ids"])
            for span in previous_overlap["spans"]:
                span_bounds = text_starts[row] + np.array([span["start"], span["end"]])
                is_hit[slice(*np.searchsorted(words.starts, span_bounds))] = True
    for length, starts, ngram_ids in _find_verified_hits(ngram_index, words):
        for offset in range(length):
            is_hit[starts + offset] = True
        bounds, items = (
            ngram_index["tables"][length][field] for field in ("item_bounds", "items")
        )
        for row, ngram_id in set(zip(word_to_row[starts].tolist(), ngram_ids.tolist())):
            matched_items = items[bounds[ngram_id] : bounds[ngram_id + 1]].tolist()
            item_ids[row].update(
                ngram_index["item_ids"][item] for item in matched_items
            )

    first_words = np.flatnonzero(arrays.mark_run_starts(is_hit, words.bounds))
    last_words = np.flatnonzero(
        arrays.mark_run_starts(is_hit[::-1], len(is_hit) - words.bounds)[::-1]
    )
    base_offsets = text_starts[word_to_row[first_words]]
    ends = (
        words.starts[last_words] + pc.binary_length(words.values).to_numpy()[last_words]
    )
    span_bounds = [
        pa.array(bound - base_offsets, pa.int32())
        for bound in (words.starts[first_words], ends)
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    columns = {
        "n_words": pa.array(np.diff(words.bounds), pa.int64()),
        "n_hit": pa.array(
            np.bincount(word_to_row[is_hit], minlength=len(texts)), pa.int64()
        ),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "spans": arrays.to_list_array(
            spans, np.searchsorted(first_words, words.bounds)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
