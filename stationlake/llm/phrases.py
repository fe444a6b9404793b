"""Mines frequent phrases with Toivonen's algorithm (1996) and ranks them as collocations.

Text is lowercased (A-Z only), split into segments at `.,;:!?` and line breaks, and tokenized on
spaces and tabs. A phrase is a word n-gram within one segment, and is counted per language.

Mining a sample with a lowered threshold produces *candidate* phrases. Their *negative border* is
every non-candidate that is a single word, or whose prefix and suffix (one word shorter) are both
candidates. One pass over the corpus counts both sets. If no border phrase is frequent, no phrase
beyond the border can be. Otherwise the frequent ones (*border failures*) become candidates, and
further passes count the newly added phrases until there are no failures. Once the failures are few
enough, a single pass counts all of their extensions.

Candidates are sent to tasks as a Bloom filter, whose false positives are also treated as
candidates. They are counted by exact text. The much larger border is counted by 64-bit hash, where
a collision can only add an unnecessary candidate. The sample thus affects cost but never results.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm import arrays
from stationlake.llm.columns import to_utf8_bytes
from stationlake.llm.counting import Counts, count_keys, counted
from stationlake.llm.frames import bulk_scan_config, salted_lookup_join
from stationlake.llm.sieve import BloomFilter, build_bloom_filter, extend_bloom_filter
from stationlake.session import session_options
from stationlake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

UNDETERMINED_LANG = "und"

_SPACES, _BREAKS = b" \t", b".,;:!?\n\v\f\r"
# A key is either phrase + line feed + language, or line feed + hash. A space in place of the
# phrase is a sentinel for the language's total word count.
_DIVIDER, _ALL_WORDS = b"\n", b" "
_IS_HASH_KEY_SQL = "startswith(key, X'0A')"
_DECODE_HASH_SQL = "bigint(conv(hex(substring(key, 2)), 16, -10)) AS hash"
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class FrequentPhrases:
    """Phrase mining results. `counts` has the `count` per `lang` and `phrase`, `totals` has the word
    count `n` per `lang`, and `n_passes` is the number of counting passes over the full corpus.
    """

    counts: DataFrame
    totals: DataFrame
    n_passes: int


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    sample_share: float = 0.25,
    threshold_factor: float = 0.5,
) -> FrequentPhrases:
    """Find all phrases of up to `max_words` words occurring at least `min_count` times in a language.

    Every occurrence in `text` is counted, including overlaps and duplicate rows. Null text is
    treated as empty, a null or missing `lang` becomes 'und', and other columns are ignored. Empty
    input gives no phrases. Each text must fit in a task's memory. Languages with fewer than
    `min_count` words are omitted from the totals.

    The sample is a `sample_share` fraction of the rows, mined with a threshold of `min_count` *
    `sample_share` * `threshold_factor`. At most `max_words` passes follow the first.
    """
    lang = (
        F.coalesce("lang", F.lit(UNDETERMINED_LANG))
        if "lang" in docs.columns
        else F.lit(UNDETERMINED_LANG)
    )
    texts = docs.select(
        to_utf8_bytes(lang).alias("lang"), to_utf8_bytes("text").alias("text")
    )
    with bulk_scan_config(docs):
        n_words = (
            texts.agg(F.sum(F.length("text"))).first()[0] or 0
        ) // _BYTES_PER_WORD
        threshold = max(2, int(min_count * sample_share * threshold_factor))
        with scratch_scope():
            sample = materialize(texts.sample(float(sample_share), seed=0))
            candidates = _generate_candidates(
                sample, int(n_words * sample_share), threshold, max_words
            )

        pass_results, plan, n_keys = [], _CountingPass(max_words, candidates), n_words
        while True:
            count_fn = partial(_count_candidates_and_border, plan)
            pass_results.append(
                materialize(count_keys(texts, count_fn, n_keys, min_count))
            )
            failures = pass_results[-1].filter(_IS_HASH_KEY_SQL)
            if not (n_failed := failures.agg(F.sum("n")).first()[0]):
                break
            log.info(
                "Pass %d found %d occurrences of border failures",
                len(pass_results),
                n_failed,
            )
            n_keys = n_failed * max_words
            extended_filter = extend_bloom_filter(
                plan.proposed, failures.selectExpr(_DECODE_HASH_SQL)
            )
            plan = _CountingPass(
                max_words, extended_filter, plan.proposed, closes=n_keys <= n_words
            )

    exact_counts = reduce(lambda acc, df: acc.union(df), pass_results).filter(
        f"NOT {_IS_HASH_KEY_SQL}"
    )
    decoded = exact_counts.selectExpr(
        "substring_index(string(key), chr(10), 1) AS phrase",
        "string(substring(key, octet_length(phrase) + 2)) AS lang",
        "n",
    )
    is_total = F.col("phrase") == _ALL_WORDS.decode()
    counts = decoded.filter(~is_total).selectExpr("lang", "phrase", "n AS count")
    return FrequentPhrases(
        counts, decoded.filter(is_total).select("lang", "n"), len(pass_results)
    )


def score_collocations(
    frequent: FrequentPhrases, subsumption_percent: int = 80
) -> DataFrame:
    """Score each frequent multi-word phrase by its minimum Dice coefficient over all split points.

    `a` is the phrase count. Splitting between two words gives parts with counts `l` and `r`, and a
    Dice coefficient of 2a / (l + r), in integer millionths. `score` is the lowest of these, with
    ties going to the earliest split. A phrase is dropped if a longer phrase containing it accounts
    for at least `subsumption_percent` of its count.
    """
    counts = frequent.counts
    phrases = counts.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    phrases = phrases.filter("size(words) > 1")

    subphrases_sql = """explode(flatten(transform(sequence(2, size(words) - 1), n -> transform(
        sequence(1, size(words) - n + 1), at -> array_join(slice(words, at, n), ' ')))))"""
    superphrase_counts = (
        phrases.filter("size(words) > 2")
        .selectExpr("lang", f"{subphrases_sql} AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    unsubsumed = phrases.join(superphrase_counts, ["lang", "phrase"], "left").filter(
        f"longer IS NULL OR 100 * {_widen_count('longer')} < {subsumption_percent} * {_widen_count('a')}"
    )

    parts_sql = (
        "posexplode(array(slice(words, 1, cut), slice(words, cut + 1, size(words))))"
    )
    parts = materialize(
        unsubsumed.withColumn("cut", F.expr("explode(sequence(1, size(words) - 1))"))
        .selectExpr("lang", "phrase", "a", "cut", f"{parts_sql} AS (side, part)")
        .withColumn("part", _lookup_key(F.array_join("part", " ")))
    )
    count_lookup = counts.select(_lookup_key(F.col("phrase")).alias("part"), "count")
    return (
        salted_lookup_join(parts, count_lookup, "part", F.col("phrase"))
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            *(
                F.expr(f"max(if(side = {i}, count, 0)) AS {name}")
                for i, name in enumerate("lr")
            )
        )
        .withColumn(
            "score",
            F.expr(f"2000000 * {_widen_count('a')} div ({_widen_count('l')} + r)"),
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def top_collocations(frequent: FrequentPhrases, top_k: int = 2000) -> DataFrame:
    """Return each language's `top_k` collocations, with a 1-based `rank` and its word count `n`.

    Rows from `score_collocations` are ranked by descending score, descending count, then phrase bytes.
    """
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    ranked = score_collocations(frequent).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    # Up to this threshold, each task keeps only its local top rows before the shuffle by language.
    group_limit_options = {"spark.sql.optimizer.windowGroupLimitThreshold": top_k}
    with session_options(ranked.sparkSession, group_limit_options):
        top_ranked = materialize(ranked.filter(F.col("rank") <= top_k))
    return top_ranked.join(frequent.totals, "lang").selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _widen_count(count_col: str) -> str:
    """Return SQL that casts a count to decimal, since products of counts can overflow 64 bits."""
    return f"CAST({count_col} AS decimal(20))"


def _lookup_key(phrase: Column) -> Column:
    return F.concat(phrase, F.lit("\n"), "lang")


def _generate_candidates(
    sample: DataFrame, n_words: int, threshold: int, max_words: int
) -> BloomFilter:
    """Build a Bloom filter of the sample's phrases that reach `threshold`, mined level-wise by length."""
    hashes = candidates = None
    for length in range(1, max_words + 1):
        count_fn = partial(_count_in_sample, candidates, length)
        level = materialize(
            count_keys(sample, count_fn, n_words, threshold).selectExpr(
                _DECODE_HASH_SQL
            )
        )
        hashes = hashes.union(level) if hashes else level
        candidates = build_bloom_filter(hashes, hashes.count())
    return candidates


class _CountingPass(NamedTuple):
    """Plan for one pass: count the `proposed` candidates and their border, skipping phrases counted
    under the previous candidates (`before`). With `closes`, new border phrases count as candidates.
    """

    max_words: int
    proposed: BloomFilter
    before: BloomFilter | None = None
    closes: bool = False


class _Phrases(NamedTuple):
    """Occurrences of same-length phrases. `places` holds the position of each one's first word."""

    length: int
    places: np.ndarray
    hashes: np.ndarray

    def where(self, mask: np.ndarray) -> "_Phrases":
        return _Phrases(self.length, self.places[mask], self.hashes[mask])


class _TokenizedBatch:
    """The words of a batch of texts, flattened into one array."""

    def __init__(self, batch: pa.RecordBatch):
        words = arrays.split_words(batch["text"], _SPACES + _BREAKS)
        self._words = words.values
        self._langs = batch["lang"]
        self._sizes = np.diff(words.bounds)
        self._owners = arrays.owners(words.bounds)
        self._hashes = arrays.hashes(words.values)
        breaks = np.flatnonzero(
            arrays.byte_mask(arrays.get_bytes_and_offsets(batch["text"])[0], _BREAKS)
        )
        self._has_next = (
            np.diff(np.searchsorted(breaks, words.starts) + self._owners) == 0
        )

    def single_words(self) -> _Phrases:
        hashes = arrays.mix64(
            arrays.hashes(self._langs)[self._owners] * 3 + self._hashes
        )
        return _Phrases(1, np.arange(len(hashes)), hashes)

    def joined(self, phrases: _Phrases) -> tuple[_Phrases, np.ndarray]:
        """Return the phrases one word longer whose prefix and suffix are both in `phrases`, along
        with the index of each prefix. The suffix is at the following index."""
        length, positions, hashes = phrases
        prefix_idx = np.flatnonzero(
            (np.diff(positions) == 1) & self._has_next[positions[:-1]]
        )
        extended_hashes = arrays.mix64(
            hashes[prefix_idx] * 3 + self._hashes[positions[prefix_idx] + length]
        )
        return _Phrases(length + 1, positions[prefix_idx], extended_hashes), prefix_idx

    def by_spelling(self, phrases: _Phrases) -> Counts:
        words = (
            self._words.take(phrases.places + offset)
            for offset in range(phrases.length)
        )
        phrase_texts = (
            pc.binary_join_element_wise(*words, b" ")
            if phrases.length > 1
            else next(words)
        )
        langs = self._langs.take(self._owners[phrases.places])
        return counted(pc.binary_join_element_wise(phrase_texts, langs, _DIVIDER))

    def totals(self) -> Counts:
        langs = self._langs.dictionary_encode()
        keys = pc.binary_join_element_wise(_ALL_WORDS, langs.dictionary, _DIVIDER)
        return keys, np.bincount(langs.indices.to_numpy(), self._sizes)


def _count_by_hash(phrases: _Phrases) -> Counts:
    hashes, counts = np.unique(phrases.hashes, return_counts=True)
    keys = np.empty(len(hashes), [("divider", "S1"), ("hash", ">u8")])
    keys["divider"], keys["hash"] = _DIVIDER, hashes
    return (
        arrays.to_binary_array(
            keys.view(np.uint8), np.arange(len(keys)) * keys.itemsize
        ),
        counts,
    )


def _count_in_sample(
    shorter_candidates: BloomFilter | None,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Counts]:
    for batch in map(_TokenizedBatch, arrays.slice_batches(batches)):
        phrases = batch.single_words()
        while phrases.length < length:
            phrases, _ = batch.joined(
                phrases.where(shorter_candidates.holds(phrases.hashes))
            )
        yield _count_by_hash(phrases)


def _count_candidates_and_border(
    plan: _CountingPass, batches: Iterator[pa.RecordBatch]
) -> Iterator[Counts]:
    max_words, candidates, previous_candidates, promote_border = plan
    for batch in map(_TokenizedBatch, arrays.slice_batches(batches)):
        if not previous_candidates:
            yield batch.totals()
        phrases = batch.single_words()
        was_counted = np.full(len(phrases.places), bool(previous_candidates))
        while phrases.length <= max_words:
            is_candidate = (
                candidates.holds(phrases.hashes) | promote_border & ~was_counted
            )
            yield _count_by_hash(phrases.where(~is_candidate & ~was_counted))
            phrases = phrases.where(is_candidate)
            was_candidate = was_counted[is_candidate]
            if previous_candidates:
                was_candidate &= previous_candidates.holds(phrases.hashes)
            yield batch.by_spelling(phrases.where(~was_candidate))
            phrases, prefix_idx = batch.joined(phrases)
            was_counted = was_candidate[prefix_idx] & was_candidate[prefix_idx + 1]
