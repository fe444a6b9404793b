import random
import re
from collections import Counter

import pytest

from stationlake.llm import phrases
from stationlake.llm.queries import phrase_collocations, read_table
from stationlake.operators.frames import create_local_dataframe
from tests.llm.corpus import documents, in_order, edge_case_rows, rows_of


def reference_counts(docs: list[tuple], min_count: int) -> tuple[dict, Counter]:
    """Return frequent phrase counts and per-language word totals for (lang, text) rows."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            totals[lang] += len(words)
            for length in range(1, 5):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(length)))
                )
    return {key: n for key, n in counts.items() if n >= min_count}, totals


def reference_ranking(
    counts: dict, totals: dict, per_language: int = 2000
) -> list[tuple]:
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), n in counts.items()
        for start in range(len(words))
        for stop in range(start + 1, len(words) + bool(start))
        if 100 * n >= 80 * counts[lang, words[start:stop]]
    }
    scored = {lang: [] for lang in totals}
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            splits = ((words[:k], words[k:]) for k in range(1, len(words)))
            split_counts = [
                (counts[lang, left], counts[lang, right]) for left, right in splits
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            row = (
                " ".join(words),
                count,
                *weakest_split,
                totals[lang],
                2_000_000 * count // sum(weakest_split),
            )
            scored[lang].append(row)
    return in_order(
        (lang, rank, *row)
        for lang, rows in scored.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[-1], -r[1], r[0].encode())), 1
        )
        if rank <= per_language
    )


def make_random_text(seed: int) -> str:
    rng = random.Random(seed)
    parts = [
        "New York",
        "new\tyork  Times",
        "É a é",
        "a",
        "b",
        f"c{seed % 9}",
        "\U0001f600 \x00",
    ]
    separators = [" "] * 12 + list(".,;:!?\n\v\f\r") + ["\x85", "-"]
    return "".join(rng.choice(parts) + rng.choice(separators) for _ in range(25))


@pytest.mark.parametrize(
    ("sample_share", "passes"), [(0, {3, 4, 5}), (0.3, {2, 3}), (1, {1})]
)
def test_counts_are_exact_for_any_sample_fraction(spark, sample_share, passes):
    langs = ["en", "und", None, "", "two\nlines é"]
    rows = [(langs[n % 5], make_random_text(n)) for n in range(120)]
    rows += [("en", text) for _, text in edge_case_rows()] + [
        ("de", "y" * 300 + " z")
    ] * 6
    docs = create_local_dataframe(spark, rows, "lang string, text string").selectExpr(
        "*", "1 key", "2 hash"
    )
    frequent = phrases.find_frequent_phrases(
        docs.repartition(3), 6, sample_share=sample_share
    )

    counts, totals = reference_counts(rows, 6)
    expected = ((lang, " ".join(words), n) for (lang, words), n in counts.items())
    assert rows_of(frequent.counts) == in_order(expected)
    assert frequent.n_passes in passes
    assert rows_of(phrases.top_collocations(frequent, 25)) == reference_ranking(
        counts, totals, 25
    )


def test_scoring_handles_int64_overflow_and_tied_splits(spark):
    large_count = 4 * 10**18
    counts = {
        "a": 2 * large_count,
        "b": 2 * large_count,
        "c": 2 * large_count + 1,
        "a b c": large_count,
    }
    counts |= {"a b": large_count * 5 // 4, "b c": large_count * 5 // 4 + 1}
    rows = [("en", phrase, n) for phrase, n in counts.items()]
    frequent = phrases.FrequentPhrases(
        create_local_dataframe(spark, rows, "lang string, phrase string, count bigint"),
        create_local_dataframe(spark, [("en", 9 * 10**18)], "lang string, n bigint"),
        n_passes=1,
    )
    actual = rows_of(phrases.top_collocations(frequent))
    ngram_counts = {("en", tuple(phrase.split())): n for phrase, n in counts.items()}
    assert actual == reference_ranking(ngram_counts, {"en": 9 * 10**18})
    assert [(row[2], row[4]) for row in actual] == [
        ("b c", 2 * large_count),
        ("a b c", 2 * large_count),
    ]


def test_handles_empty_input_and_missing_lang_column(spark):
    assert phrases.top_collocations(
        phrases.find_frequent_phrases(documents(spark, []))
    ).isEmpty()
    docs = documents(spark, [(None, "a a a")] * 15).drop("lang")
    result_df = phrases.top_collocations(
        phrases.find_frequent_phrases(docs, max_words=2, sample_share=1)
    )
    assert rows_of(result_df) == [("und", 1, "a a", 30, 45, 45, 45, 666_666)]


def test_query_matches_brute_force_phrase_counts(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    result_df = phrase_collocations(spark, corpus_dir)
    assert result_df.columns == "lang rank phrase a l r n score".split()
    assert {dtype for _, dtype in result_df.drop("lang", "phrase").dtypes} == {"bigint"}
    docs = rows_of(read_table(spark, corpus_dir, "documents"), "lang", "text")
    assert rows_of(result_df) == reference_ranking(*reference_counts(docs, 30))
