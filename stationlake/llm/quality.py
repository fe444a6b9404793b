"""Quality filters based on a text's distance from the reference distributions of its language.

All-caps text, symbol noise and keyword lists each skew one of two histograms: character classes,
or the language's most frequent words. Implemented entirely with built-in Spark expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.columns import typed_literal, let, null_to_empty, row_key, total
from stationlake.llm.frames import fits_broadcast, lookup_join
from stationlake.llm.heavy_hitters import find_top_words
from stationlake.sources.scratch import materialize, materialize_step

# A character belongs to the first class it matches; unmatched characters form one final class.
CHARACTER_CLASSES = {
    "lower": r"[a-z]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "space": r"[\x09-\x0D]+",
    "upper": r"[\p{Lu}\p{Lt}]+",
    "symbol": r"[#*$%&|<>]+",
    "digit": r"\p{N}+",
    "punctuation": r"\p{P}+",
}
UNDETERMINED_LANG = "und"

_REPEAT_WINDOW = 5
_SHORT_LIST_BYTES = 512
# Fraction of texts sampled to find candidate top words; does not affect the result.
_CANDIDATE_SAMPLE_FRACTION = 1 / 16
_UNKNOWN_LANG_CODES = {UNDETERMINED_LANG, ""}
_REFERENCE_COLUMNS = ["lang", "words", "word_shares", "class_shares"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality checks. Distances are base-2 Jensen-Shannon distances in [0, 1].

    Histograms of small samples are noisy, so each check applies only from its minimum length, and
    its squared threshold is increased by its `noise` divided by the sample size.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    class_distance: float = 0.17
    class_noise: float = 4.0
    min_characters: int = 80
    word_distance: float = 0.3
    word_noise: float = 6.0
    min_histogram_words: int = 50


def fit_references(
    docs: DataFrame, n_words: int = 20, min_words: int = 1000
) -> DataFrame:
    """Fit reference distributions on all `text` rows of each `lang` with at least `min_words`.

    A reference is a row with the language's `size` in words, its top `n_words` `words`, their
    `word_shares` followed by the share of all other words, and its `class_shares`. The *pooled*
    reference has a null `lang` and holds the class shares across all languages. References can be
    saved and applied to other documents.

    Words are counted without normalization, and ties are broken by ascending code point order. Each
    class share is the median over the distinct histograms, which makes it robust to outliers and
    duplicates. Rows with a null language, or all rows if the column is missing, are assigned to
    'und'. Null texts and other columns are ignored; input without text yields no references.
    """
    texts = docs.select(
        _language(docs).alias("lang"), null_to_empty("text").alias("text")
    )

    def explode_words(df: DataFrame) -> DataFrame:
        return df.select("lang", F.explode(_words(F.col("text"))).alias("word"))

    def fit() -> DataFrame:
        sample = explode_words(texts.sample(_CANDIDATE_SAMPLE_FRACTION, seed=0))
        counts = F.col("commonest.n").cast("array<double>")
        size = F.col("size")
        top_words = find_top_words(
            explode_words(texts), sample, n_words, min_words
        ).select(
            "lang",
            size,
            F.col("commonest.word").alias("words"),
            _normalize_counts(F.array_append(counts, size - total(counts))).alias(
                "word_shares"
            ),
        )
        class_shares = materialize(_compute_class_distributions(texts))
        pooled = class_shares.filter("lang IS NULL")
        return top_words.join(class_shares, "lang").unionByName(
            pooled, allowMissingColumns=True
        )

    return materialize_step(docs.sparkSession, fit)


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and a `kept` flag for each row of `doc_id`, `text` and `lang`.

    - `n_words` and `word_chars` count the words (split on ASCII whitespace) and their code points.
    - `n_symbols` counts `#*$%&|<>`; `n_dup_lines` counts non-blank duplicates of earlier lines.
    - `n_repeat_words` counts the words covered by 5-grams that occur more than once in the text.
    - `base_failed` is true if there are too few words or too many repeated words.
    - `reason` is the first failed check: 'short', 'repetitive', 'characters' or 'words'.

    Null text is treated as empty, so it fails as too short. Each text is compared with the reference
    for its language. If its language is missing and 'und' has no reference, the reference whose top
    words it uses most is chosen, with ties going to the largest. For any other language without a
    reference, `reference_lang` is null and character classes are compared with the pooled reference,
    counting spaces as letters because some scripts have none. When a check doesn't apply, its
    distance is null and cannot reject the row; `tests` lists the checks that applied. Duplicate rows
    are preserved, other columns are ignored, empty input yields empty output, and text may be of
    any length.

    References are joined in, so their number is unlimited. Texts are shuffled only if the
    references are too large to broadcast.
    """
    texts = docs.select("doc_id", "text", _language(docs).alias("lang"))
    result = F.inline(F.array(_build_quality_result(thresholds)))
    return _join_reference(texts, references).select("row.doc_id", result)


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return (
        _join_reference(docs, references)
        .filter(_build_quality_result(thresholds)["kept"])
        .select("row.*")
    )


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the distance between the histogram `counts` (not all 0) and distribution `shares`."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log(2 * p / (p + q))).otherwise(0.0)

    def divergence_terms(n: Column) -> Column:
        return F.zip_with(
            counts, shares, lambda c, q: kl_term(c / n, q) + kl_term(q, c / n)
        )

    divergence_nats = total(let(total(counts), divergence_terms)) / 2
    return F.sqrt(F.greatest(divergence_nats, F.lit(0.0)) / math.log(2))


def _normalize_counts(counts: Column) -> Column:
    def normalize(n: Column) -> Column:
        return F.transform(
            counts, lambda count: F.when(n > 0, count / n).otherwise(0.0)
        )

    return let(total(counts), normalize)


def _compute_class_distributions(texts: DataFrame) -> DataFrame:
    """Compute `class_shares` per `lang`, plus a pooled row with a null `lang`."""
    # Rounding limits the exact median's aggregation buffer to about a thousand distinct values.
    medians = [
        F.median(F.round(F.col("classes")[index] / F.col("size"), 3))
        for index in range(len(CHARACTER_CLASSES) + 1)
    ]
    return (
        texts.filter("text <> ''")
        .select("lang", _class_counts(F.col("text")).alias("classes"))
        .distinct()
        .withColumn("size", total(F.col("classes")))
        .rollup("lang")
        .agg(_normalize_counts(F.array(*medians)).alias("class_shares"))
    )


def _join_reference(docs: DataFrame, references: DataFrame) -> DataFrame:
    """Join each `row` to its language's `reference`, falling back to the pooled one, then null."""
    lang_references = references.filter("lang IS NOT NULL")
    rows = docs.select(F.struct("*").alias("row"), _language(docs).alias("lang"))
    lookup = lang_references.select(
        "lang", F.struct(*_REFERENCE_COLUMNS).alias("reference")
    )
    joined = lookup_join(
        _infer_missing_languages(rows, lang_references), lookup, "lang"
    )
    if pooled := references.filter("lang IS NULL").select("class_shares").first():
        fallback = typed_literal(
            pooled.asDict(), lookup.schema["reference"].dataType.simpleString()
        )
        return joined.withColumn("reference", F.coalesce("reference", fallback))
    return joined


def _infer_missing_languages(rows: DataFrame, references: DataFrame) -> DataFrame:
    """Replace an unknown `lang` that has no reference with the most likely reference language."""
    covered_langs = (
        references.select("lang")
        .filter(F.col("lang").isin(_UNKNOWN_LANG_CODES))
        .collect()
    )
    needs_inference = F.col("lang").isin(
        _UNKNOWN_LANG_CODES - {row.lang for row in covered_langs}
    )
    largest = references.orderBy(F.desc("size"), "lang").select("lang").first()
    if not largest or rows.filter(needs_inference).isEmpty():
        return rows

    unknown_rows = rows.filter(needs_inference).select(
        "row", row_key("row.text").alias("key")
    )
    top_words = references.select("lang", "size", F.explode("words").alias("word"))
    inferred = materialize(
        unknown_rows.select(
            "key", F.explode(_words(null_to_empty("row.text"))).alias("word")
        )
        .join(
            F.broadcast(top_words) if fits_broadcast(top_words) else top_words, "word"
        )
        .groupBy("key", "lang", "size")
        .count()
        .groupBy("key")
        .agg(F.expr("min(struct(-count, -size, lang)).lang AS guess"))
    )
    lang = F.coalesce("guess", F.lit(largest.lang)).alias("lang")
    return rows.filter(~needs_inference).union(
        lookup_join(unknown_rows, inferred, "key").select("row", lang)
    )


def _build_quality_result(thresholds: QualityThresholds) -> Column:
    text = null_to_empty("row.text")
    reference = F.col("reference")

    def compute_word_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n"),
            _n_repeat_words(words).alias("n_repeated"),
            let(
                reference["words"], lambda top_words: _word_histogram(words, top_words)
            ).alias("counts"),
        )

    metrics_expr = F.struct(
        F.length(text).alias("length"),
        _class_counts(text).alias("classes"),
        let(_words(text), compute_word_metrics).alias("words"),
        _n_duplicate_lines(text).alias("n_dup_lines"),
    )
    return let(
        metrics_expr, lambda metrics: _apply_thresholds(metrics, reference, thresholds)
    )


def _apply_thresholds(
    metrics: Column, reference: Column, thresholds: QualityThresholds
) -> Column:
    length = metrics["length"]
    classes = metrics["classes"]
    words = metrics["words"]
    count_by_class = {
        name: classes[index] for index, name in enumerate(CHARACTER_CLASSES)
    }
    is_short = words["n"] < thresholds.min_words
    is_repetitive = 100 * words["n_repeated"] > thresholds.max_repeat_percent * words[
        "n"
    ].cast("long")
    has_language = reference["lang"].isNotNull()

    def merge_spaces_if_pooled(histogram: Column) -> Column:
        other_classes = F.slice(histogram, 3, len(CHARACTER_CLASSES))
        spaces_as_letters = F.array_prepend(other_classes, histogram[0] + histogram[1])
        return F.when(has_language, histogram).otherwise(spaces_as_letters)

    def exceeds(distance: Column, threshold: float, noise: float, n: Column) -> Column:
        return distance * distance > threshold**2 + noise / F.greatest(n, F.lit(1))

    check_applies = {
        "characters": reference.isNotNull()
        & (length >= max(thresholds.min_characters, 1)),
        "words": has_language & (words["n"] >= max(thresholds.min_histogram_words, 1)),
    }
    class_histograms = merge_spaces_if_pooled(classes), merge_spaces_if_pooled(
        reference["class_shares"]
    )
    class_distance = F.when(
        check_applies["characters"], jensen_shannon_distance(*class_histograms)
    )
    word_histograms = words["counts"], reference["word_shares"]
    word_distance = F.when(
        check_applies["words"], jensen_shannon_distance(*word_histograms)
    )
    reason = (
        F.when(is_short, "short")
        .when(is_repetitive, "repetitive")
        .when(
            exceeds(
                class_distance,
                thresholds.class_distance,
                thresholds.class_noise,
                length,
            ),
            "characters",
        )
        .when(
            exceeds(
                word_distance,
                thresholds.word_distance,
                thresholds.word_noise,
                words["n"],
            ),
            "words",
        )
    )
    return F.struct(
        words["n"].cast("long").alias("n_words"),
        (length - count_by_class["space"]).cast("long").alias("word_chars"),
        count_by_class["symbol"].cast("long").alias("n_symbols"),
        metrics["n_dup_lines"].cast("long").alias("n_dup_lines"),
        words["n_repeated"].alias("n_repeat_words"),
        (is_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        reference["lang"].alias("reference_lang"),
        class_distance.alias("class_distance"),
        word_distance.alias("word_distance"),
        F.array_compact(
            F.array(*map(F.when, check_applies.values(), check_applies))
        ).alias("tests"),
    )


def _language(docs: DataFrame) -> Column:
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return F.coalesce(lang.cast("string"), F.lit(UNDETERMINED_LANG))


def _words(text: Column) -> Column:
    """Splitting at one plain character is several times faster than matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _class_counts(text: Column) -> Column:
    """Count characters per class, stripping each class in turn so later regexes scan little text.

    A run of digits counts once, so a phone number doesn't cause a short text to be rejected.
    """
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def count_classes(names: list[str], remaining: Column) -> Column:
        if not names:
            return F.array(F.length(remaining))
        pattern = F.lit(CHARACTER_CLASSES[names[0]])

        def build_counts(stripped: Column) -> Column:
            n = F.length(remaining) - F.length(stripped)
            overrides = {
                "space": n + n_spaces,
                "digit": F.regexp_count(remaining, pattern),
            }
            return F.array_prepend(
                count_classes(names[1:], stripped), overrides.get(names[0], n)
            )

        return let(F.regexp_replace(remaining, pattern, ""), build_counts)

    return let(
        F.replace(text, F.lit(" ")),
        lambda no_spaces: count_classes(list(CHARACTER_CLASSES), no_spaces),
    )


def _word_histogram(words: Column, top_words: Column) -> Column:
    """Count each of `top_words` in `words`, and append the count of all other words.

    A cheap substring check against the concatenated top words filters out most words first.
    """

    def prefilter(joined: Column) -> Column:
        is_short = F.octet_length(joined) <= _SHORT_LIST_BYTES
        return F.when(
            is_short, F.filter(words, lambda w: joined.contains(w))
        ).otherwise(words)

    def count_matches(candidates: Column) -> Column:
        return F.transform(
            top_words,
            lambda word: F.size(candidates) - F.size(F.array_remove(candidates, word)),
        )

    top_counts = let(let(F.array_join(top_words, " "), prefilter), count_matches)
    return let(
        top_counts,
        lambda counts: F.array_append(
            counts, F.size(words) - total(counts).cast("int")
        ),
    )


def _n_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _n_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, using a sort to find the duplicates.

    Sorting strings is slow, so the first pass sorts packed 64-bit keys: a hash of three of the
    n-gram's words in the high bits and its start index in the low bits. Only n-grams with a
    duplicate hash can be repeats, and those candidates are then compared exactly.
    """
    last_offset = _REPEAT_WINDOW - 1

    def pack_key(word: Column, start: Column) -> Column:
        digest = F.hash(
            word,
            F.get(words, start + last_offset // 2),
            F.get(words, start + last_offset),
        )
        return F.shiftleft(digest.cast("long"), 32).bitwiseOR(start)

    def get_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        text = F.array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return total(F.transform(gaps, lambda gap: F.least(gap, F.lit(_REPEAT_WINDOW))))

    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - last_offset, F.lit(0))), pack_key
    )
    candidates = _filter_duplicate_entries(keys, lambda key: F.shiftright(key, 32))
    repeated = _filter_duplicate_entries(
        F.transform(candidates, get_ngram), lambda ngram: ngram["text"]
    )
    return let(F.sort_array(repeated["start"]), count_covered_words).cast("long")


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` is not unique. `key` must be their leading sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)
