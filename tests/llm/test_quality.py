import math
import re
import statistics
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stationlake.llm import frames, quality
from stationlake.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    documents,
    in_order,
    edge_case_rows,
    get_executed_plan,
    prose,
    rows_of,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def references(spark):
    return quality.fit_references(documents(spark, [(n, prose(n)) for n in range(60)]))


def reference_counts(doc_id, text) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len({i + k for i in repeat_starts for k in range(5)})
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def reference_char_class_counts(text: str) -> tuple[int, ...]:
    """Count lowercase, whitespace, uppercase, symbols, digit runs, punctuation and other characters."""

    def classify_char(char: str) -> str:
        category = unicodedata.category(char)
        if char in " \t\n\v\f\r" or char in "#*$%&|<>":
            return "s" if char.isspace() else "y"
        class_by_category = {"L": "l", "M": "l", "N": "d", "P": "p"}
        return (
            "u" if category in ("Lu", "Lt") else class_by_category.get(category[0], "r")
        )

    char_classes = "".join(map(classify_char, text))
    digit_runs = re.findall("d+", re.sub("[lsuy]", "", char_classes))
    return tuple(
        len(digit_runs) if code == "d" else char_classes.count(code)
        for code in "lsuydpr"
    )


def reference_char_class_shares(texts: list[tuple[str, str]]) -> list[float]:
    def round_half_up(share: float) -> float:
        return float(Decimal(repr(share)).quantize(Decimal("0.001"), ROUND_HALF_UP))

    histograms = {
        (lang, reference_char_class_counts(text)) for lang, text in texts if text
    }
    shares = [
        [round_half_up(n / sum(counts)) for n in counts] for _, counts in histograms
    ]
    medians = [statistics.median(column) for column in zip(*shares)]
    return [median / sum(medians) for median in medians]


def reference_js_distance(counts, baseline) -> float:
    def entropy(probabilities) -> float:
        return -sum(prob * math.log2(prob) for prob in probabilities if prob)

    p, q = ([n / sum(histogram) for n in histogram] for histogram in (counts, baseline))
    mixture_entropy = entropy((a + b) / 2 for a, b in zip(p, q))
    return math.sqrt(max(mixture_entropy - (entropy(p) + entropy(q)) / 2, 0))


def reference_filter_results(texts: list[tuple[str, str]]) -> list[tuple]:
    """Return (class_distance, word_distance, kept) for each (lang, text) pair."""
    pooled_shares = reference_char_class_shares(texts)
    results = []
    lang_profiles = {}
    for lang in dict(texts):
        lang_texts = [entry for entry in texts if entry[0] == lang]
        vocabulary = Counter(
            word for _, text in lang_texts for word in re.findall(WORD_PATTERN, text)
        )
        if vocabulary.total() >= 1000:
            lang_profiles[lang] = vocabulary, reference_char_class_shares(lang_texts)
    for lang, text in texts:
        word_counts, class_counts = Counter(
            re.findall(WORD_PATTERN, text)
        ), reference_char_class_counts(text)
        vocabulary, baseline = lang_profiles.get(lang, (None, pooled_shares))
        class_distance = word_distance = None
        is_kept = not reference_counts(0, text)[-1]
        if not vocabulary:
            class_counts, baseline = (
                [hist[0] + hist[1], *hist[2:]] for hist in (class_counts, baseline)
            )
        if len(text) >= 80:
            class_distance = reference_js_distance(class_counts, baseline)
            is_kept &= class_distance**2 <= 0.17**2 + 4 / len(text)
        if vocabulary and word_counts.total() >= 50:
            top_words = sorted(vocabulary, key=lambda word: (-vocabulary[word], word))[
                :20
            ]
            counts = (
                [[freqs[word] for word in top_words], freqs.total()]
                for freqs in (word_counts, vocabulary)
            )
            word_distance = reference_js_distance(
                *([*top, total - sum(top)] for top, total in counts)
            )
            is_kept &= word_distance**2 <= 0.3**2 + 6 / word_counts.total()
        results.append((class_distance, word_distance, is_kept))
    return results


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_filter_results_match_reference_implementation(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(frames, "_ROWS_PER_SALT", 10)
    corrupted = [prose(n)[: 25 * n].upper() + prose(n)[25 * n :] for n in range(20)]
    corrupted += [
        re.sub(r" \w{1,3}\b", "", prose(n, 400), count=10 * n) for n in range(1, 12)
    ]
    texts_by_lang = {
        "en": [
            *map(prose, range(40)),
            *corrupted,
            *(text for _, text in edge_case_rows()),
        ],
        "ne": [f"{prose(n)[::-1]} {n}.{n}a{n} € ½" for n in range(12)]
        + [prose(1, 400)],
        "xx": [prose(1), prose(2).upper()],
    }
    texts = [
        (lang, text)
        for lang, lang_texts in texts_by_lang.items()
        for text in lang_texts
    ]
    docs = documents(spark, [(n, text) for n, (_, text) in enumerate(texts)])
    docs = docs.withColumn(
        "lang", F.lit([lang for lang, _ in texts])[F.col("doc_id").cast("int")]
    )

    result_df = quality.evaluate_quality(docs, quality.fit_references(docs))
    actual = sorted(
        result_df.select("doc_id", "class_distance", "word_distance", "kept").collect()
    )
    expected = reference_filter_results([(lang, text or "") for lang, text in texts])
    assert [row[1:] for row in actual] == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_base_counts_match_reference_implementation(spark, references):
    rows = [
        *edge_case_rows(),
        (20, "a b c d e " + prose(4, 40) + " a b c d e"),
        (21, "a b c d e " + prose(4, 39) + " a b c d e"),
        (22, "a b c d e\na x c y e a b c d e f a\tb c d e f"),
        (23, "a a a a a"),
    ]
    result_df = quality.evaluate_quality(documents(spark, rows), references)
    assert rows_of(result_df, *BASE_COLUMNS) == in_order(
        reference_counts(*row) for row in rows
    )


@pytest.mark.parametrize("lang", ["en", "und", None])
def test_rejects_low_quality_text_with_expected_reason(spark, references, lang):
    keywords = " ".join(word for word in prose(105, 600).split() if len(word) > 5)
    reason_by_text = {
        prose(100): None,
        prose(101, 12): None,
        prose(102, 30) + " Call +1 (555) 555-0100.": None,
        prose(103).upper(): "characters",
        prose(104).replace(" ", " | "): "characters",
        keywords: "words",
        prose(106, 24) * 3: "repetitive",
        "Too short.": "short",
    }
    docs = documents(spark, list(enumerate(reason_by_text)), lang)
    expected = [
        (n, reason, reason is None) for n, reason in enumerate(reason_by_text.values())
    ]
    assert (
        rows_of(quality.evaluate_quality(docs, references), "doc_id", "reason", "kept")
        == expected
    )
    filtered_df = quality.drop_low_quality(docs, references)
    assert filtered_df.dtypes == docs.dtypes and rows_of(filtered_df, "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_infers_reference_language_from_words_when_lang_is_null(spark):
    reversed_docs = documents(spark, [(n, prose(n)[::-1]) for n in range(10)], "ne")
    references_df = quality.fit_references(
        documents(spark, [(0, prose(0, 2000))]).union(reversed_docs)
    )
    rows = [
        (1, prose(50)),
        (2, prose(51)[::-1]),
        (2, prose(51)[::-1]),
        (3, "?"),
        (4, None),
    ]
    result_df = quality.evaluate_quality(documents(spark, rows, None), references_df)
    expected = [(1, "en"), (2, "ne"), (2, "ne"), (3, "en"), (4, "en")]
    assert rows_of(result_df, "doc_id", "reference_lang") == expected


def test_declared_language_does_not_fall_back_to_another_language(spark, references):
    foreign_text = " ".join(word for word in prose(105, 600).split() if len(word) > 5)
    docs = documents(
        spark, [(0, foreign_text), (1, prose(106, 24) * 3), (2, "Too short.")], "xx"
    )
    result_df = quality.evaluate_quality(docs, references)
    actual = rows_of(result_df, "doc_id", "reason", "reference_lang", "word_distance")
    reasons = [None, "repetitive", "short"]
    assert actual == [(n, reason, None, None) for n, reason in enumerate(reasons)]
    assert rows_of(quality.drop_low_quality(docs, references), "doc_id") == [(0,)]


def test_character_check_applies_to_language_without_reference(spark, references):
    unspaced = "\n".join(prose(seed, 40).lower().replace(" ", "") for seed in range(12))
    docs = documents(
        spark, list(enumerate([prose(1), prose(2).upper(), unspaced])), "xx"
    )
    actual = rows_of(
        quality.evaluate_quality(docs, references), "doc_id", "kept", "tests"
    )
    assert actual == [(n, n != 1, ["characters"]) for n in range(3)]


def test_missing_lang_column_defaults_to_undetermined(spark):
    docs = documents(spark, [(n, prose(n)) for n in range(20)]).drop("lang")
    result_df = quality.evaluate_quality(docs, quality.fit_references(docs))
    expected = ("und", True, ["characters", "words"])
    assert rows_of(result_df, "reference_lang", "kept", "tests") == [expected] * 20


def test_fits_one_reference_per_language(spark):
    docs = documents(spark, [(n, prose(n, 1000)) for n in range(510)])
    docs = docs.withColumn("lang", F.concat(F.lit("l"), F.col("doc_id").cast("string")))
    result_df = quality.evaluate_quality(docs, quality.fit_references(docs))
    assert rows_of(result_df, "doc_id", "reference_lang") == in_order(
        (n, f"l{n}") for n in range(510)
    )


def test_jensen_shannon_distance_uses_log_base_2(spark):
    def distance(counts, shares):
        return quality.jensen_shannon_distance(F.lit(counts), F.lit(shares))

    result_df = spark.range(1).select(
        distance([3, 1], [0.75, 0.25]),
        distance([5, 0], [0.0, 1.0]),
        distance([2, 0], [0.5, 0.5]),
    )
    assert tuple(result_df.first()) == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_duplicates_do_not_skew_class_shares(spark, references):
    rows = [(n, prose(n)) for n in range(60)] + [
        (n, "### " * 9) for n in range(60, 200)
    ]
    refitted_df = quality.fit_references(documents(spark, rows))
    actual, expected = (
        df.filter("lang = 'en'").first() for df in (refitted_df, references)
    )
    assert actual.class_shares == pytest.approx(expected.class_shares, abs=0.002)


def test_only_base_rules_apply_without_references(spark):
    empty_references = quality.fit_references(documents(spark, []))
    assert (
        empty_references.isEmpty()
        and quality.evaluate_quality(documents(spark, []), empty_references).isEmpty()
    )
    docs = documents(spark, [(1, prose(1).upper()), (2, None)], lang=None)
    result_df = quality.evaluate_quality(docs, empty_references)
    assert rows_of(result_df, "kept", "class_distance") == [(False, None), (True, None)]


def test_filter_results_agree_with_unseen_labels(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    result_df = quality_verdicts(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|(?<!Broadcast)Exchange", get_executed_plan(result_df)
    )
    labels_df = read_table(spark, corpus_dir, "labels")
    labelled_df = result_df.filter("NOT base_failed").join(labels_df, "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.15
