"""Groups spelling variants with much more frequent words at edit distance 1.

Two words are *neighbours* if inserting, deleting or substituting one code point turns one into the
other. To find them, characters are hashed to a small alphabet. Neighbours stay within one edit when
*reduced* this way, and a reduced word has few enough neighbours to enumerate. These candidates are
joined to the reduced vocabulary, and each match is verified against the original words.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm import arrays
from stationlake.llm.columns import ascii_lower
from stationlake.llm.frames import bulk_scan_config, salted_lookup_join
from stationlake.llm.sieve import BloomFilter, build_bloom_filter
from stationlake.session import get_parallelism
from stationlake.sources.scratch import materialize

WORD_PATTERN = r"[A-Za-z\x{C0}-\x{FF}]+"
# Reduced alphabet sizes. Words in an oversized hash bucket are retried with the next size.
ALPHABET_SIZES = (8, 19, 67, 257)

# Odd base of the polynomial hash (modulo 2 ** 64) that identifies a reduced word.
_HASH_BASE = 0x9E3779B97F4A7C15
_LONG_WORD_LENGTH = 64
_LETTERS_PER_BATCH = 1 << 18
_WORDS_PER_TASK = 250_000


def tokenize_words(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `word` for each sequence of letters in `text`, with A-Z lowercased.

    Null text produces no rows, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    return docs.select("doc_id", F.explode(tokens).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Build a vocabulary of each `word` and its count `n`.

    Words need at least `min_length` code points and `min_count` occurrences. Duplicate rows are
    counted, and nulls are ignored.
    """
    eligible_words = occurrences.select("word").filter(F.length("word") >= min_length)
    counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    with bulk_scan_config(occurrences):
        return materialize(counts.filter(F.col("n") >= min_count))


def group_variants(
    vocabulary: DataFrame,
    form_ratio: int = 2,
    alphabets: Sequence[int] = ALPHABET_SIZES,
    max_class: int = 64,
) -> DataFrame:
    """Map each distinct `word`, with its count `n`, to its canonical spelling.

    `n_near` is the number of words at edit distance 1. `form` is the most frequent of them, with
    ties going to the first in code point order, provided its count `form_n` is at least
    `form_ratio` times `n`; otherwise both are null. `root` is the end of the chain of forms, which
    may be the word itself. Word length is unrestricted, other columns are ignored, and empty input
    gives empty output.

    Hash buckets with more than `max_class` words are excluded from the join and retried with the
    next size in `alphabets`. This limits join fan-out without affecting the result.
    """
    if form_ratio <= 1:
        raise ValueError("form_ratio must be above 1, or forms could lead in a circle")
    vocabulary = vocabulary.select("word", "n")
    with bulk_scan_config(vocabulary):
        best_matches = (
            find_similar_words(vocabulary, alphabets, max_class)
            .groupBy("word")
            .agg(
                F.count("*").alias("n_near"),
                F.expr("min(struct(-near_n AS less, near)) best"),
            )
        )
        has_form = f"-best.less >= {form_ratio} * n"
        words = materialize(
            vocabulary.join(best_matches, "word", "left").selectExpr(
                "word",
                f"if({has_form}, best.near, NULL) AS form",
                "coalesce(form, word) AS root",
                "n",
                "coalesce(n_near, 0) AS n_near",
                f"if({has_form}, -best.less, NULL) AS form_n",
            )
        )
        return _with_final_roots(words)


def find_similar_words(
    vocabulary: DataFrame,
    alphabets: Sequence[int] = ALPHABET_SIZES,
    max_class: int = 64,
) -> DataFrame:
    """Pair each `word` with every word at edit distance 1 (`near`) and its count (`near_n`)."""
    n_words = vocabulary.count()
    matches = []
    pending = vocabulary
    n_partitions = max(
        get_parallelism(vocabulary.sparkSession), n_words // _WORDS_PER_TASK
    )
    words = vocabulary.select("word").repartition(n_partitions, "word")
    for n_symbols in alphabets:
        schema = "word string, n bigint, hash bigint"
        reduced = materialize(
            pending.mapInArrow(partial(_with_reduced_hash, n_symbols), schema)
        )
        is_hot_key = (F.col("count") > max_class) & F.lit(n_symbols != alphabets[-1])
        hot_keys = materialize(reduced.groupBy("hash").count().filter(is_hot_key))
        joinable = reduced.join(hot_keys, "hash", "left_anti")

        generate = partial(
            _generate_neighbours,
            n_symbols,
            build_bloom_filter(joinable, 2 * reduced.count()),
        )
        targets = joinable.selectExpr("hash", "word AS near", "n AS near_n").hint(
            "shuffle_hash"
        )
        matches.append(
            words.mapInArrow(generate, "word string, hash bigint").join(targets, "hash")
        )
        if hot_keys.isEmpty():
            break
        pending = reduced.join(hot_keys, "hash", "left_semi").select("word", "n")
    candidates = reduce(lambda acc, df: acc.union(df), matches).drop("hash")
    return candidates.filter("word <> near").mapInArrow(
        _filter_by_edit_distance, candidates.schema
    )


def _with_final_roots(words: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Chains are short because counts grow geometrically."""
    while True:
        next_roots = words.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        joined = materialize(
            salted_lookup_join(words, next_roots, "root", F.col("word"))
        )
        words = joined.withColumn("root", F.coalesce("further", "root")).select(
            *words.columns
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return words


class _CodePoints:
    """A batch of words stored as a flat code point array with per-word lengths and offsets."""

    def __init__(self, words: pa.Array):
        text = arrays.get_bytes_and_offsets(words)[0].tobytes().decode()
        self.codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.bounds = np.append(0, np.cumsum(self.lengths))


class _ReducedWords:
    """Polynomial hashes of reduced words, so each neighbour can be hashed in constant time."""

    def __init__(self, words: pa.Array, n_symbols: int):
        chars = _CodePoints(words)
        self._lengths = chars.lengths
        self._owners = arrays.owners(chars.bounds)
        self._n_symbols = n_symbols
        self._symbols = (chars.codes % n_symbols + 1).astype(np.uint64)
        starts = chars.bounds[self._owners]
        powers = np.cumprod(np.full(chars.lengths.max() + 1, _HASH_BASE, np.uint64))
        self._powers = powers[np.arange(len(starts)) - starts]
        self._end_powers = powers[self._lengths]
        cumsum = np.append(np.uint64(0), np.cumsum(self._symbols * self._powers))
        self._values = np.diff(cumsum[chars.bounds])
        self._before = cumsum[:-1] - cumsum[starts]

    def hashes(self) -> np.ndarray:
        return _hash_words(self._values, self._lengths)

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and the hashes of reduced words within one edit of those words."""
        indices = self._owners
        prefix = self._before
        powers = self._powers
        lengths = self._lengths[indices]
        term = self._symbols * powers
        suffix = self._values[indices] - prefix - term
        yield indices, _hash_words(
            prefix + suffix * np.uint64(pow(_HASH_BASE, -1, 2**64)), lengths - 1
        )
        shifted = prefix + (term + suffix) * np.uint64(_HASH_BASE)
        for symbol in range(1, self._n_symbols + 1):
            yield indices, _hash_words(prefix + symbol * powers + suffix, lengths)
            yield indices, _hash_words(shifted + symbol * powers, lengths + 1)
            appended = self._values + symbol * self._end_powers
            yield np.arange(len(appended)), _hash_words(appended, self._lengths + 1)


def _hash_words(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash polynomial values, reserving the first 1/16 of the hash space for long words.

    Long words are rare, so their part of the Bloom filter is sparse and has few false positives.
    This matters because they have many neighbours, each of which carries a copy of the word.
    """
    hashes = arrays.mix64(values)
    short_word_hashes = hashes | (hashes >> 60 == 0).astype(np.uint64) << 63
    return np.where(lengths > _LONG_WORD_LENGTH, hashes >> 4, short_word_hashes)


def _with_reduced_hash(
    n_symbols: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "word", _LETTERS_PER_BATCH):
        hashes = _ReducedWords(batch["word"], n_symbols).hashes()
        yield batch.append_column("hash", pa.array(hashes.view(np.int64)))


def _generate_neighbours(
    n_symbols: int, vocabulary: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word with its distinct neighbour hashes that pass the Bloom filter."""
    for batch in arrays.slice_batches(batches, "word", _LETTERS_PER_BATCH):
        matches = []
        for indices, hashes in _ReducedWords(batch["word"], n_symbols).neighbours():
            mask = vocabulary.holds(hashes)
            matches.append(
                pa.table({"word": indices[mask], "hash": hashes[mask].view(np.int64)})
            )
        pairs = (
            pa.concat_tables(matches)
            .group_by(["word", "hash"], use_threads=False)
            .aggregate([])
        )
        yield from pairs.set_column(
            0, "word", pc.take(batch["word"], pairs["word"])
        ).to_batches()


def _filter_by_edit_distance(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter pairs of distinct words to those at edit distance 1.

    A pair qualifies if its common prefix and suffix cover all but one character of the longer word.
    """
    for batch in arrays.slice_batches(batches, "word", _LETTERS_PER_BATCH):
        a = _CodePoints(batch["word"])
        b = _CodePoints(batch["near"])
        min_lengths = np.minimum(a.lengths, b.lengths)
        bounds = np.append(0, np.cumsum(min_lengths))
        pair_indices = arrays.owners(bounds)
        positions = np.arange(len(pair_indices)) - bounds[pair_indices]
        n_shared = 0
        for anchor, offsets in (
            (pair_indices, positions),
            (pair_indices + 1, -1 - positions),
        ):
            mismatches = (
                a.codes[a.bounds[anchor] + offsets]
                != b.codes[b.bounds[anchor] + offsets]
            )
            match_lengths = min_lengths.copy()
            np.minimum.at(
                match_lengths, pair_indices[mismatches], positions[mismatches]
            )
            n_shared += match_lengths
        within_one_edit = (
            np.minimum(n_shared, min_lengths) >= np.maximum(a.lengths, b.lengths) - 1
        )
        yield batch.filter(pa.array(within_one_edit))
