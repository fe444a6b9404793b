"""Tests for the columns and digests that queries derive from operator output."""

import hashlib
import os
import zlib

import pytest
import sentencepiece
import xxhash

from stationlake.llm import queries
from tests.llm.corpus import in_order, rows_of


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, corpus) -> dict[int, str]:
    rows = rows_of(queries.read_table(spark, corpus, "documents"), "doc_id", "text")
    return {doc_id: text or "" for doc_id, text in rows}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_simhash_fingerprints_match_reference_as_16_hex_digits(spark, corpus, texts):
    def compute_simhash(text: str) -> str:
        words = text.encode().lower().split()
        shingle_starts = range(max(len(words) - 2, bool(words)))
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
            for i in shingle_starts
        ]
        bits = (
            2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
        )
        return f"{sum(is_set << bit for bit, is_set in enumerate(bits)):016x}"

    actual = rows_of(queries.simhash_components(spark, corpus), "doc_id", "fingerprint")
    assert actual == in_order(
        (doc_id, compute_simhash(text)) for doc_id, text in texts.items()
    )


def test_round_trip_digests_match_token_ids_and_decoded_text(spark, corpus, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    tokenizer = sentencepiece.SentencePieceProcessor(path)
    encoded = {doc_id: tokenizer.encode(text) for doc_id, text in texts.items()}
    result_df = queries.piece_round_trip(spark, corpus)
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert rows_of(result_df) == in_order(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    )


def test_packed_shards_include_text_size_and_crc32(spark, corpus, texts):
    result_df = queries.packed_shards(spark, corpus)
    assert (
        result_df.columns == "doc_id size text_crc32 law shard slot grown_shard".split()
    )
    assert rows_of(result_df.drop("shard", "slot")) == in_order(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    )


def test_main_text_returns_text_and_length_for_every_page(spark, corpus):
    actual = rows_of(
        queries.main_text(spark, corpus), "page_id", "url", "text", "n_chars"
    )
    pages = rows_of(queries.read_table(spark, corpus, "pages"), "page_id", "url")
    assert [row[:2] for row in actual] == pages
    assert all(
        n_chars == len(text) > 0 and "</" not in text for _, _, text, n_chars in actual
    )
