"""Detects licence notices in documents with a trained paragraph classifier.

Logistic regression over sparse word unigrams and bigrams predicts a licence family per paragraph.
Probabilities are calibrated on held-out examples, and each prediction must be confirmed against the
family's templates. The scan uses only built-in expressions and needs no shuffle.
"""

import itertools
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm import license_texts as texts
from stationlake.llm.columns import typed_literal, let, null_to_empty, total
from stationlake.llm.frames import bounded_sample
from stationlake.llm.license_texts import NO_LICENSE, UNKNOWN
from stationlake.sources.scratch import materialize

_N_VARIANTS = 8
_WORD_DROPOUT_PERCENT = 12
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_EXAMPLES_SCHEMA = "array<struct<family: string, text: string>>"
_TEMPLATES_SCHEMA = (
    "array<struct<family: string, tokens: array<string>, grams: array<string>>>"
)
_PREDICTIONS_SCHEMA = (
    "array<struct<family: string, probability: double, similarity: double>>"
)


@dataclass(frozen=True)
class LicenseModel:
    """Trained classifier parameters. `weights` has one row per feature and one column per class."""

    classes: list[str]
    features: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    temperature: float = 1.0


def train_classifier(
    docs: DataFrame, max_documents: int = 200, max_paragraphs: int = 2000
) -> LicenseModel:
    """Train the classifier on built-in notices and negative examples sampled from the corpus.

    Notices are augmented with word dropout. Negatives are at most `max_paragraphs` paragraphs from
    `max_documents` rows of `doc_id` and `text`, excluding those that match a template. A quarter of
    all examples is held out to fit the softmax temperature.
    """
    spark = docs.sparkSession
    notices = spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(_build_notices(), _EXAMPLES_SCHEMA))
    )
    ngrams = notices.select(
        F.explode(let(_tokenize(F.col("text")), _distinct_ngrams)).alias("gram")
    ).distinct()
    stop_words = set(texts.STOP_WORDS)
    features = sorted(
        row.gram for row in ngrams.collect() if set(row.gram.split()) - stop_words
    )
    classes = sorted({notice["family"] for notice in _build_notices()})

    examples = materialize(
        _augment_notices(notices)
        .unionByName(_sample_negatives(docs, max_documents, max_paragraphs))
        .select(
            (F.array_position(F.lit(classes), F.col("family")) - 1).alias("label"),
            let(F.col("tokens"), _distinct_ngrams).alias("grams"),
            (F.pmod("draw", F.lit(4)) == 0).alias("is_held_out"),
        )
    ).coalesce(1)
    vectorizer = CountVectorizerModel.from_vocabulary(
        features, "grams", "features", binary=True
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=40, tol=1e-4
    ).fit(vectorizer.transform(examples.filter("NOT is_held_out")))
    weights = lr_model.coefficientMatrix.toArray().T.tolist()
    model = LicenseModel(classes, features, weights, lr_model.interceptVector.tolist())
    return replace(
        model, temperature=_fit_temperature(examples.filter("is_held_out"), model)
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Return `findings`, distinct `licenses` and a primary `license` per row of `doc_id` and `text`.

    A finding has the zero-based `paragraph` index, the licence `family`, the calibrated
    `probability` of the predicted class, and the `similarity`: the largest fraction of a template's
    bigrams found in the paragraph. A family is confirmed if it meets both thresholds. A paragraph
    that misses either, or is predicted as an unlisted family, is 'unknown' if it mentions licensing.

    `license` is the most probable confirmed family, falling back to 'unknown' and then 'none'. Ties
    go to the last family by name, and null or empty text gives 'none'. Duplicate rows each get a
    result, other columns are ignored, empty input gives empty output, and text length is unlimited.

    A paragraph may grant several licences, so it is reclassified after removing the n-grams of each
    confirmed family.

    Notices are often line-wrapped, so each run of consecutive paragraphs with tokens is also
    classified as one passage. Any additional findings get the index of the run's first paragraph.
    """
    unigram_features = [feature for feature in model.features if " " not in feature]

    def classify(ngrams: Column) -> Column:
        return _classify(ngrams, model, min_probability, min_similarity)

    def classify_passage(passage: Column) -> Column:
        # Every feature contains one of these unigrams, so passages without any can be skipped.
        has_features = F.exists(
            passage["tokens"], lambda token: token.isin(unigram_features)
        )
        predictions = _predict_families(
            _distinct_ngrams(passage["tokens"]), classify, len(model.classes)
        )

        def add_position(prediction: Column) -> Column:
            finding = prediction.withField("paragraph", passage["first"])
            return F.struct(finding.alias("found"), passage["last"].alias("last"))

        return F.when(has_features, F.transform(predictions, add_position))

    def rank_key(finding: Column) -> Column:
        family = finding["family"]
        return F.struct(
            family != UNKNOWN, finding["probability"], family.alias("family")
        )

    def summarize(findings: Column) -> Column:
        best_family = F.array_max(F.transform(findings, rank_key))["family"]
        return F.struct(
            F.coalesce(best_family, F.lit(NO_LICENSE)).alias("license"),
            F.sort_array(F.array_distinct(findings["family"])).alias("licenses"),
            findings.alias("findings"),
        )

    def detect_notices(passages: Column) -> Column:
        return F.flatten(F.array_compact(F.transform(passages, classify_passage)))

    paragraphs = F.transform(F.split(null_to_empty("text"), paragraph_break), _tokenize)
    # Exploding a one-element array stops Spark from collapsing these projections, which slows planning.
    scan_df = docs.select(
        "doc_id", F.explode(F.array(let(paragraphs, _build_passages))).alias("passages")
    )
    scan_df = scan_df.select(
        "doc_id", F.explode(F.array(detect_notices(F.col("passages")))).alias("judged")
    )
    return scan_df.select(
        "doc_id", F.inline(F.array(let(_select_findings(F.col("judged")), summarize)))
    )


def _predict_families(
    ngrams: Column, classify: Callable[[Column], Column], n_families: int
) -> Column:
    """Iteratively predict a passage's confirmed families, falling back to 'unknown' or an empty array."""

    def build_state(remaining: Column, predictions: Column) -> Column:
        return F.struct(remaining.alias("left"), predictions.alias("verdicts"))

    def step(acc: Column, _: Column) -> Column:
        remaining = acc["left"]
        predictions = acc["verdicts"]

        def update_state(prediction: Column) -> Column:
            family = prediction["family"]
            templates = F.filter(
                _build_templates(), lambda template: template["family"] == family
            )
            unmatched = F.array_except(
                remaining, F.flatten(F.concat(templates["tokens"], templates["grams"]))
            )
            is_confirmed = ~family.isin(NO_LICENSE, UNKNOWN)
            should_append = is_confirmed | (
                (family == UNKNOWN) & (F.size(predictions) == 0)
            )
            updated = F.when(
                should_append, F.array_append(predictions, prediction)
            ).otherwise(predictions)
            return build_state(F.when(is_confirmed, unmatched), updated)

        return F.when(remaining.isNull(), acc).otherwise(
            let(classify(remaining), update_state)
        )

    initial_state = build_state(ngrams, typed_literal([], _PREDICTIONS_SCHEMA))
    return F.aggregate(F.lit([0] * n_families), initial_state, step)["verdicts"]


def _build_passages(paragraphs: Column) -> Column:
    """Return the `tokens` and `first`/`last` indices of each paragraph and multi-paragraph run."""

    def build_passage(first: Column, last: Column, tokens: Column) -> Column:
        return F.struct(
            first.alias("first"), last.alias("last"), tokens.alias("tokens")
        )

    def find_boundaries(offset: int) -> Column:
        def boundary_index(tokens: Column, i: Column) -> Column:
            run_continues = F.coalesce(
                F.size(F.get(paragraphs, i + offset)) > 0, F.lit(False)
            )
            return F.when((F.size(tokens) > 0) & ~run_continues, i)

        return F.filter(
            F.transform(paragraphs, boundary_index), lambda i: i.isNotNull()
        )

    def merge_run(first: Column, last: Column) -> Column:
        tokens = F.flatten(F.slice(paragraphs, first + 1, last - first + 1))
        return F.when(last > first, build_passage(first, last, tokens))

    runs = F.filter(
        F.zip_with(find_boundaries(-1), find_boundaries(1), merge_run),
        lambda run: run.isNotNull(),
    )
    return F.concat(
        F.transform(paragraphs, lambda tokens, i: build_passage(i, i, tokens)), runs
    )


def _select_findings(candidates: Column) -> Column:
    """Keep single-paragraph findings, and run findings not already covered by the run's paragraphs."""

    def should_keep(candidate: Column) -> Column:
        first = candidate["found"]["paragraph"]
        family = candidate["found"]["family"]

        def covers_candidate(other: Column) -> Column:
            index = other["found"]["paragraph"]
            is_paragraph_in_run = (index == other["last"]) & index.between(
                first, candidate["last"]
            )
            return is_paragraph_in_run & (
                (family == UNKNOWN) | (family == other["found"]["family"])
            )

        return (first == candidate["last"]) | ~F.exists(candidates, covers_candidate)

    return F.array_sort(
        F.filter(candidates, should_keep)["found"],
        lambda a, b: a["paragraph"] - b["paragraph"],
    )


def _build_notices() -> list[dict[str, str]]:
    grants = [
        (family, template.format(name))
        for family, names in texts.LICENSE_NAMES.items()
        for name in names
        for template in texts.GRANT_TEMPLATES
    ]
    # Passages have no template variants, so oversample them to match the weight of a licence name.
    excerpts = [
        (family, text)
        for family, passages in texts.LICENSE_PASSAGES.items()
        for text in passages
    ]
    excerpts += [(NO_LICENSE, text) for text in texts.HARD_NEGATIVES]
    notices = grants + excerpts * len(texts.GRANT_TEMPLATES)
    return [{"family": family, "text": text} for family, text in notices]


def _augment_notices(notices: DataFrame) -> DataFrame:
    """Generate variants of each notice with random word dropout. Variant 0 keeps every word."""
    seed, variant = F.col("draw"), F.col("variant")

    def should_keep_token(token: Column, i: Column) -> Column:
        return (variant == 0) | (
            F.pmod(F.xxhash64(seed, i), F.lit(100)) >= _WORD_DROPOUT_PERCENT
        )

    return (
        notices.withColumn("number", F.monotonically_increasing_id())
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(_N_VARIANTS - 1))))
        .withColumn("draw", F.xxhash64("number", "variant"))
        .select(
            "family",
            F.filter(_tokenize(F.col("text")), should_keep_token).alias("tokens"),
            "draw",
        )
    )


def _sample_negatives(
    docs: DataFrame, max_documents: int, max_paragraphs: int
) -> DataFrame:
    sample = bounded_sample(
        docs.select("doc_id", "text"), max_documents, F.col("doc_id")
    )
    is_notice = let(
        _distinct_ngrams(F.col("tokens")),
        lambda ngrams: _similarity(ngrams, _build_templates()) > 0.5,
    )
    return (
        sample.select(F.explode(F.split("text", "\n")).alias("text"))
        .withColumn("draw", F.xxhash64("text"))
        .orderBy("draw")
        .limit(max_paragraphs)
        .select(
            F.lit(NO_LICENSE).alias("family"),
            _tokenize(F.col("text")).alias("tokens"),
            "draw",
        )
        .filter(~is_notice)
    )


def _fit_temperature(held_out: DataFrame, model: LicenseModel) -> float:
    """Return the softmax temperature with the lowest held-out log loss (Guo et al., 2017)."""
    scored = held_out.select(
        "label", F.explode(F.array(_logits(F.col("grams"), model))).alias("z")
    )
    losses = [
        F.sum(
            -F.log(
                F.get(_softmax(F.col("z"), temperature), F.col("label").cast("int"))
                + 1e-12
            )
        )
        for temperature in _TEMPERATURES
    ]
    return min(zip(scored.agg(*losses).first(), _TEMPERATURES))[1]


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(tokens: Column) -> Column:
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.transform(
        next_tokens, lambda next_token, i: F.concat_ws(" ", tokens[i], next_token)
    )


def _distinct_ngrams(tokens: Column) -> Column:
    return F.array_distinct(F.concat(tokens, _bigrams(tokens)))


def _logits(ngrams: Column, model: LicenseModel) -> Column:
    features = typed_literal(model.features, "array<string>")
    weights = typed_literal(model.weights, "array<array<double>>")

    def add_weights(logits: Column, ngram: Column) -> Column:
        ngram_weights = F.element_at(
            weights, F.array_position(features, ngram).cast("int")
        )
        return F.zip_with(logits, ngram_weights, lambda logit, weight: logit + weight)

    active_features = F.filter(ngrams, lambda ngram: ngram.isin(model.features))
    return F.aggregate(
        active_features, typed_literal(model.intercepts, "array<double>"), add_weights
    )


def _softmax(logits: Column, temperature: float) -> Column:
    def exponentiate(max_logit: Column) -> Column:
        return F.transform(
            logits, lambda logit: F.exp((logit - max_logit) / temperature)
        )

    exps = let(F.array_max(logits), exponentiate)
    return let(
        exps,
        lambda exps: let(
            total(exps), lambda norm: F.transform(exps, lambda x: x / norm)
        ),
    )


def _build_templates() -> Column:
    """Build n-gram templates from each family's names and passages, and the unknown class's cues."""

    def build_template(family: str, text: str) -> dict:
        tokens = re.findall("[a-z0-9]+", text.lower())
        bigrams = {" ".join(pair) for pair in itertools.pairwise(tokens)}
        return {"family": family, "tokens": tokens, "grams": sorted(bigrams) or tokens}

    templates = [
        build_template(family, text)
        for source in (
            texts.LICENSE_NAMES,
            texts.LICENSE_PASSAGES,
            {UNKNOWN: texts.LICENSE_CUES},
        )
        for family, family_texts in source.items()
        for text in family_texts
    ]
    return typed_literal(templates, _TEMPLATES_SCHEMA)


def _similarity(ngrams: Column, templates: Column) -> Column:
    def containment(template: Column) -> Column:
        matched = F.filter(
            template["grams"], lambda ngram: F.array_contains(ngrams, ngram)
        )
        return F.size(matched) / F.size(template["grams"])

    return F.coalesce(F.array_max(F.transform(templates, containment)), F.lit(0.0))


def _classify(
    ngrams: Column, model: LicenseModel, min_probability: float, min_similarity: float
) -> Column:
    def family_similarity(family: Column) -> Column:
        return _similarity(
            ngrams,
            F.filter(_build_templates(), lambda template: template["family"] == family),
        )

    def confirm(candidate: Column) -> Column:
        family = candidate["family"]
        probability = candidate["probability"]

        def build_prediction(similarity: Column) -> Column:
            is_confirmed = (probability >= min_probability) & (
                similarity >= min_similarity
            )
            label = (
                F.when(is_confirmed, family)
                .when(family_similarity(F.lit(UNKNOWN)) >= min_similarity, UNKNOWN)
                .otherwise(NO_LICENSE)
            )
            return F.struct(
                label.alias("family"),
                probability.alias("probability"),
                similarity.alias("similarity"),
            )

        return F.when(
            family != NO_LICENSE, let(family_similarity(family), build_prediction)
        )

    probabilities = let(
        _logits(ngrams, model), lambda logits: _softmax(logits, model.temperature)
    )
    candidates = F.zip_with(
        probabilities,
        F.lit(model.classes),
        lambda p, family: F.struct(p.alias("probability"), family.alias("family")),
    )
    return let(F.array_max(candidates), confirm)
