"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

A *chunk* is a run of whitespace markers plus the following word. As long as no piece spans a word
and the next marker, a chunk's token ids are independent of its neighbours. Spark can therefore
deduplicate the corpus's chunks, tokenize each once, and reuse the ids for every occurrence.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stationlake.llm import arrays
from stationlake.llm.columns import to_utf8_bytes
from stationlake.sources.scratch import materialize

MAX_SHARED_CHUNKS = 500_000

_WORD_BOUNDARY_MARKER = "▁"
_MAX_SHARED_CHUNK_BYTES = 64
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Appending this protobuf field to a model disables its normalizer: no character map, no dummy
# prefix, no whitespace removal. Chunks are split from text that is already normalized.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def load_model(name: str, model_dir: str | None = None) -> bytes:
    """Read a model from `model_dir` (default `TOKENIZER_DIR`). Only the driver needs access."""
    return Path(model_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode(
    docs: DataFrame,
    model: bytes,
    max_shared_chunks: int = MAX_SHARED_CHUNKS,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's `text` exactly as SentencePiece does, returning `doc_id` and `token_ids`.

    No BOS or EOS token is added. Null or empty text yields no ids, and duplicate rows are preserved.
    Other columns are ignored, empty input yields empty output, and text length is limited only by
    task memory. Raises `ValueError` if any of the model's pieces crosses a whitespace marker.

    The most frequent chunks (at most `max_shared_chunks`, up to 64 bytes each) are tokenized once
    and broadcast. Other chunks are tokenized once per batch of a few megabytes, which is cheaper
    than shuffling their positions. The text is never shuffled.

    `with_decoded` adds a `decoded` column with the text decoded from the ids. Calling `decode` on
    the result is equivalent, but needs a second Python worker per task.
    """
    _validate_piece_boundaries(model)
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(model)
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    table = sc.broadcast(
        _build_chunk_table(texts.select("text"), broadcast_model, max_shared_chunks)
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>"
    )
    schema += ", decoded string" if with_decoded else ""
    return texts.mapInArrow(
        partial(_encode, broadcast_model, table, with_decoded), schema
    )


def decode(token_ids: Column | str, model: bytes) -> Column:
    """Decode token ids to text. A null or empty array yields ""; an out-of-range id raises."""

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode(processor, batch) for batch in batches)

    return decode_pieces(F.coalesce(token_ids, F.array().cast("array<int>")))


def _decode(processor: SentencePieceProcessor, token_ids: pa.Array) -> pa.Array:
    rows = (row.values.to_numpy().tolist() for row in token_ids)
    return pa.array((processor.decode(ids) if ids else "" for ids in rows), pa.string())


def _validate_piece_boundaries(model: bytes) -> None:
    processor = SentencePieceProcessor(model_proto=model)
    for piece in processor.id_to_piece(list(range(processor.get_piece_size()))):
        if _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER):
            raise ValueError(f"The piece {piece!r} crosses a white-space marker")


def _build_chunk_table(
    texts: DataFrame, model: Broadcast, max_chunks: int
) -> pa.RecordBatch:
    """Map `chunk` to `ids` for the top frequency bands that fit entirely in `max_chunks` rows."""
    chunk_bands = materialize(
        texts.mapInArrow(partial(_count_chunks, model), "chunk binary, n bigint")
        .filter(F.length("chunk") <= _MAX_SHARED_CHUNK_BYTES)
        .groupBy("chunk")
        .agg(F.floor(4 * F.log2(F.sum("n"))).alias("band"))
    )
    selected_bands, n_chunks = [], 0
    for band, band_size in (
        chunk_bands.groupBy("band").count().orderBy(F.desc("band")).collect()
    ):
        if (n_chunks := n_chunks + band_size) > max_chunks:
            break
        selected_bands.append(band)
    table = (
        chunk_bands.filter(F.col("band").isin(selected_bands))
        .select("chunk")
        .mapInArrow(partial(_segment_batches, model), "chunk binary, ids array<int>")
        .toArrow()
    )
    columns = {
        "chunk": table["chunk"].cast(pa.binary()),
        "ids": table["ids"].cast(_TOKEN_IDS_TYPE),
    }
    return pa.record_batch(
        {name: column.combine_chunks() for name, column in columns.items()}
    )


def _split_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the chunks of all texts, and each text's offsets into it."""
    normalized = pa.array(
        [processor.normalize(text) for text in texts.to_pylist()], pa.binary()
    )
    data, offsets = arrays.get_bytes_and_offsets(normalized)
    first, second, third = _WORD_BOUNDARY_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_chunk_start = np.zeros(len(data) + 1, np.bool_)
    is_chunk_start[markers] = True
    is_chunk_start[markers + 3] = False
    is_chunk_start[offsets] = True
    chunk_starts = np.flatnonzero(is_chunk_start[:-1])
    return arrays.to_binary_array(data, chunk_starts), np.searchsorted(
        chunk_starts, offsets
    )


def _count_chunks(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model.value)
    for batch in arrays.slice_batches(batches):
        counts = pc.value_counts(_split_chunks(processor, batch["text"])[0])
        yield pa.record_batch(counts.flatten(), ["chunk", "n"])


def _make_segmenter(model: Broadcast):
    processor = SentencePieceProcessor(model_proto=model.value + _NO_NORMALIZER)
    return lambda chunks: pa.array(
        processor.encode(chunks.to_pylist(), num_threads=1), _TOKEN_IDS_TYPE
    )


def _segment_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment = _make_segmenter(model)
    for batch in batches:
        yield batch.append_column("ids", segment(batch["chunk"]))


def _encode(
    model: Broadcast,
    table: Broadcast,
    with_decoded: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model.value)
    segment = _make_segmenter(model)
    for batch in arrays.slice_batches(batches):
        chunks, offsets = _split_chunks(processor, batch["text"])
        encoded = chunks.dictionary_encode()
        table_indices = arrays.index_in(encoded.dictionary, table.value["chunk"]).copy()
        is_missing = table_indices < 0
        table_indices[is_missing] = len(table.value) + np.arange(is_missing.sum())
        ids = pa.concat_arrays(
            [table.value["ids"], segment(encoded.dictionary.filter(is_missing))]
        )
        chunk_tokens = ids.take(table_indices[encoded.indices.to_numpy()])
        token_ids = arrays.to_list_array(
            chunk_tokens.values, chunk_tokens.offsets.to_numpy()[offsets]
        )
        decoded = {"decoded": _decode(processor, token_ids)} if with_decoded else {}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": token_ids, **decoded}
        )
