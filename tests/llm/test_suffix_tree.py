import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationlake.llm import suffix_tree
from stationlake.llm.queries import read_table, suffix_tree_scores
from tests.llm.corpus import documents, in_order, edge_case_rows, rows_of

END, RARE = b"", b" "


def reference_tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model with default settings."""

    def __init__(self, texts: list[str | None]):
        self.words = Counter(
            token for text in texts for token in reference_tokens(text)
        )
        self.n, vocab_size = self.words.total(), len(self.words)
        self.unknown = 0.75 * vocab_size / (vocab_size + 1) / self.n
        self.sequences = Counter(
            symbols[start:stop]
            for symbols in map(self.symbols, texts)
            for stop in range(2, len(symbols) + 1)
            for start in range(max(stop - 4, 0), stop)
        )
        self.listed = {}
        for ngram, n in self.sequences.items():
            if n >= 5 and len(ngram) > 1:
                self.listed.setdefault(ngram[:-1], {})[ngram[-1]] = n
        rare_words = [word for word in self.words if self.symbol(word) == RARE]
        self.rare = sum(map(self.alone, rare_words)) + self.unknown
        self.tables = {}
        for context in sorted(self.listed, key=len):
            self.test(context)

    def symbol(self, token: bytes) -> bytes:
        return token if token == END or self.words[token] >= 5 else RARE

    def symbols(self, text: str | None) -> tuple:
        return END, *map(self.symbol, reference_tokens(text))

    def alone(self, token: bytes) -> float:
        return max(self.words[token] - 0.75, 0) / self.n + self.unknown

    def test(self, context: tuple) -> None:
        context_count = self.sequences[context]
        next_counts = self.listed[context]
        parent_probs = {
            symbol: self.probability(symbol, context[1:]) for symbol in next_counts
        }
        outcomes = [(n, parent_probs[symbol]) for symbol, n in next_counts.items()]
        residual_count = context_count - sum(next_counts.values())
        parent_residual_prob = 1 - sum(parent_probs.values())
        outcomes.append((residual_count, parent_residual_prob))
        divergence = sum(n * math.log(n / context_count / p) for n, p in outcomes if n)
        if divergence > len(next_counts) * math.log(self.n):
            probs = {
                symbol: (n + 4 * parent_probs[symbol]) / (context_count + 4)
                for symbol, n in next_counts.items()
            }
            self.tables[context] = (
                probs,
                (1 - sum(probs.values())) / parent_residual_prob,
            )

    def probability(self, symbol: bytes, context: tuple) -> float:
        if not context:
            return self.rare if symbol == RARE else self.alone(symbol)
        probs, backoff_weight = self.tables.get(context, ({}, 1))
        return probs.get(symbol) or backoff_weight * self.probability(
            symbol, context[1:]
        )

    def row(self, doc_id, text) -> tuple:
        tokens = reference_tokens(text)
        symbols = self.symbols(text)
        score = sum(
            math.log10(self.probability(symbols[i], symbols[max(i - 3, 0) : i]))
            + (math.log10(self.alone(token) / self.rare) if symbols[i] == RARE else 0)
            for i, token in enumerate(tokens, 1)
        )
        smoothed_total = self.n + 0.1 * (len(self.words) + 1)
        base_score = sum(
            math.log10((self.words[token] + 0.1) / smoothed_total) for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in self.words for token in tokens),
            base_score,
            score,
        )


def make_second_order_text(seed: int) -> str:
    """Generate text in which predicting the word after "mid" requires the word before "mid"."""
    rng = random.Random(seed)
    phrases = ["north mid snow", "south mid sun", "cat", "dog", "owl", f"rare{seed}"]
    return " ".join(rng.choices(phrases, [4, 4, 4, 4, 4, 1], k=12))


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    return [
        (1000 + n, make_second_order_text(n)) for n in range(150)
    ] + edge_case_rows()[:9]


@pytest.fixture(scope="module")
def model(spark, training):
    return suffix_tree.train(documents(spark, training))


def test_scores_match_reference_model(spark, training, model):
    reference = ReferenceSuffixTree([text for _, text in training])
    rows = edge_case_rows() + [
        (200 + n, make_second_order_text(140 + n)) for n in range(20)
    ]
    actual = rows_of(suffix_tree.score(documents(spark, rows), model))
    for row, expected in zip(
        actual, in_order(reference.row(*row) for row in rows), strict=True
    ):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(expected[3:])
    assert model.n_contexts == len(reference.tables)
    assert (b"north", b"mid") in reference.tables and (
        b"cat",
        b"dog",
    ) not in reference.tables
    for context in reference.tables:
        alphabet = {reference.symbol(word) for word in reference.words}
        assert sum(
            reference.probability(symbol, context) for symbol in alphabet
        ) == pytest.approx(1)


def test_longer_context_disambiguates_next_token(spark, model):
    rows = [(1, "north mid snow south mid sun"), (2, "north mid sun south mid snow")]
    likely, unlikely = (
        suffix_tree.score(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert likely.base_score == pytest.approx(unlikely.base_score)
    assert likely.score > unlikely.score + 3


def test_falls_back_to_joins_above_broadcast_limit(spark, training):
    reference = ReferenceSuffixTree([text for _, text in training])
    model = suffix_tree.train(
        documents(spark, training), suffix_tree.SuffixTreeConfig(max_broadcast=4)
    )
    rows = edge_case_rows() + [
        (200 + n, make_second_order_text(140 + n)) for n in range(20)
    ]
    actual = rows_of(suffix_tree.score(documents(spark, rows), model, max_broadcast=4))
    for row, expected in zip(
        actual, in_order(reference.row(*row) for row in rows), strict=True
    ):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(expected[3:])
    assert model.n_contexts == len(reference.tables)


def test_learns_phrase_from_five_occurrences_in_millions_of_tokens(spark):
    filler_df = spark.range(600).select(F.repeat(F.lit("pad "), 10_000).alias("text"))
    phrases_df = documents(spark, [(0, "pad north snow pad south sun pad")] * 5).select(
        "text"
    )
    model = suffix_tree.train(filler_df.union(phrases_df))
    rows = [
        (1, "pad north snow pad south sun pad"),
        (2, "pad north sun pad south snow pad"),
    ]
    likely, unlikely = (
        suffix_tree.score(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert likely.score > unlikely.score + 3


def test_empty_tables(spark, model):
    assert suffix_tree.score(documents(spark, []), model).isEmpty()
    empty_model = suffix_tree.train(documents(spark, []))
    scored_row = suffix_tree.score(
        documents(spark, [(1, "two words")]), empty_model
    ).first()
    assert tuple(scored_row) == pytest.approx((1, 3, 0, 0, 0), abs=1e-6)


def test_query_matches_reference_model_and_beats_unigram_baseline(spark, data_dir):
    scores_df = suffix_tree_scores(spark, f"{data_dir}/sf0.01")
    score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0

    docs = dict(
        rows_of(read_table(spark, f"{data_dir}/sf0.01", "documents"), "doc_id", "text")
    )
    is_held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in docs}
    reference = ReferenceSuffixTree(
        [text for doc_id, text in docs.items() if not is_held_out[doc_id]]
    )
    for (
        doc_id,
        held_out,
        n_tokens,
        n_known,
        train_tokens,
        *doc_scores,
    ) in scores_df.collect():
        assert (held_out, train_tokens) == (is_held_out[doc_id], reference.n)
        expected = reference.row(doc_id, docs.pop(doc_id))
        assert (doc_id, n_tokens, n_known, *doc_scores) == pytest.approx(expected)
    assert not docs
