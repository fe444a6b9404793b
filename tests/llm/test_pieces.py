import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from stationlake.llm import pieces
from stationlake.llm.queries import TOKENIZER
from tests.llm.corpus import documents, in_order, edge_case_rows, rows_of


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.load_model(TOKENIZER)


@pytest.mark.parametrize("max_shared_chunks", [0, 200, 1_000_000])
def test_token_ids_and_decoded_text_match_sentencepiece(
    spark, model, max_shared_chunks
):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "the",
        "é",
        "1",
        "\U0001f9a9",
        ".",
        "</s>",
    ]
    random_rows = [(100 + n, "".join(rng.choices(parts, k=n % 25))) for n in range(300)]
    rows = edge_case_rows() + random_rows
    tokenizer = SentencePieceProcessor(model_proto=model)
    token_rows = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, ids, tokenizer.decode(ids) if ids else "")
        for doc_id, ids in token_rows
    ]
    encoded_df = pieces.encode(
        documents(spark, rows), model, max_shared_chunks, with_decoded=True
    )
    assert rows_of(encoded_df) == in_order(expected)


def test_encode_decode_round_trip(spark, model):
    rows = [(1, "  Ünïcode \U0001f9a9\nand  spaces "), (2, "")]
    encoded_df = pieces.encode(documents(spark, rows), model).union(
        spark.sql("SELECT 3L, NULL")
    )
    assert rows_of(encoded_df.select("doc_id", pieces.decode("token_ids", model))) == [
        *rows,
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert pieces.encode(documents(spark, []), model).isEmpty()


def test_rejects_model_with_pieces_spanning_word_boundaries(spark, model):
    piece_bytes = "of▁the".encode()
    piece_proto = (
        b"\x0a"
        + bytes([len(piece_bytes)])
        + piece_bytes
        + b"\x15"
        + struct.pack("<f", -1.0)
    )
    with pytest.raises(ValueError, match="crosses"):
        pieces.encode(
            documents(spark, []),
            model + b"\x0a" + bytes([len(piece_proto)]) + piece_proto,
        )
