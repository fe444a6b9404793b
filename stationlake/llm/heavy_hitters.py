"""Find the exact top-k words per language without shuffling the full vocabulary.

Words are hashed into a few thousand buckets, and a sample identifies the hottest ones. A single
full pass counts per word in those buckets and per bucket elsewhere. A bucket's total is an upper
bound on its word counts, so only buckets that could still contain a top word need a second pass.
The sample affects only the cost, never the result. Only built-in Spark expressions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.frames import fits_broadcast
from stationlake.operators.frames import top_n_per_group
from stationlake.sources.scratch import materialize

_BUCKETS = 1 << 12
_BUCKETS_PER_TOP_WORD = 4
_BUCKET_KEYS = ["lang", "bucket"]


def find_top_words(
    occurrences: DataFrame, sample: DataFrame, n_words: int, min_size: int = 1
) -> DataFrame:
    """Return the most frequent `word` values for each `lang` with at least `min_size` rows.

    `size` is the language's row count. `commonest` holds up to `n_words` structs of a `word` and
    its count `n`, sorted by descending count with ties in code point order. `sample` can be any
    subset of `occurrences`. `lang` and `word` must be non-null. Empty input gives empty output.
    """

    def select_top_words(counts: DataFrame) -> DataFrame:
        word_counts = counts.filter("word IS NOT NULL")
        return top_n_per_group(word_counts, ["lang"], [F.desc("n"), "word"], n_words)

    bucketed = _with_bucket(occurrences)
    sample_counts = _with_bucket(sample).groupBy(*_BUCKET_KEYS).count()
    n_hot_buckets = n_words * _BUCKETS_PER_TOP_WORD
    hot_buckets = materialize(
        top_n_per_group(
            sample_counts, ["lang"], [F.desc("count"), "bucket"], n_hot_buckets
        )
    )
    counts = materialize(_count_words_and_buckets(bucketed, hot_buckets))
    sizes = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("size"))
        .filter(F.col("size") >= min_size)
    )

    min_top_count = F.when(F.count("*") == n_words, F.min("n")).alias("least")
    candidate_buckets = materialize(
        counts.filter("word IS NULL")
        .join(sizes, "lang", "left_semi")
        .join(
            select_top_words(counts).groupBy("lang").agg(min_top_count), "lang", "left"
        )
        .filter("n >= coalesce(least, 0)")
    )
    if not candidate_buckets.isEmpty():
        if fits_broadcast(languages := candidate_buckets.select("lang").distinct()):
            bucketed = bucketed.join(F.broadcast(languages), "lang", "left_semi")
        counts = counts.union(_count_words_and_buckets(bucketed, candidate_buckets))
    sorted_words = F.sort_array(
        F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "n"))
    )
    return sizes.join(
        select_top_words(counts).groupBy("lang").agg(sorted_words.alias("commonest")),
        "lang",
    )


def _with_bucket(occurrences: DataFrame) -> DataFrame:
    return occurrences.select(
        "lang", "word", F.pmod(F.hash("word"), _BUCKETS).alias("bucket")
    )


def _count_words_and_buckets(bucketed: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the count `n` per `word` within `buckets`, and per bucket (null `word`) elsewhere."""
    selected = buckets.select(*_BUCKET_KEYS, F.lit(True).alias("is_chosen"))
    if fits_broadcast(selected):
        words = bucketed.withColumn("count", F.lit(1))
        selected = F.broadcast(selected)
    else:
        words = bucketed.groupBy(*_BUCKET_KEYS, "word").count()
        selected = selected.hint("merge")
    word_or_null = F.when(F.col("is_chosen"), F.col("word")).alias("word")
    flagged_words = words.join(selected, _BUCKET_KEYS, "left")
    return flagged_words.groupBy(*_BUCKET_KEYS, word_or_null).agg(
        F.sum("count").alias("n")
    )
