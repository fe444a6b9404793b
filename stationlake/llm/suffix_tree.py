"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A token is a lowercased word delimited by ASCII whitespace, or the end-of-text marker. The model has
two parts, both stored as DataFrames because they grow with the corpus:

- The *lexicon* holds the count of every distinct token.
- The *tree* adjusts these unigram probabilities for context. It has a symbol for each word seen at
  least `min_count` times, one for the end token, and one shared by all rarer words. It is built
  level by level from all sequences seen at least `min_count` times, regardless of corpus size.

A context is retained if its next-symbol distribution diverges enough from that of its suffix. Each
token is predicted by the longest retained context before it, whose counts are smoothed towards the
next shorter one. In every context, the probabilities of the known tokens and a single unknown token
sum to 1.

Texts are encoded once, using the smallest symbol width that fits the lexicon. The most frequent
words and sequences are broadcast, and the rest are looked up with joins. Bloom filters avoid
shuffling sequences that cannot match; they affect performance only, not results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm import arrays
from stationlake.llm.columns import to_utf8_bytes
from stationlake.llm.counting import Counts, count_keys, counted, sum_lookup_values
from stationlake.llm.frames import bulk_scan_config
from stationlake.llm.sieve import BloomFilter, build_bloom_filter
from stationlake.operators.frames import create_local_dataframe
from stationlake.operators.running import with_running
from stationlake.sources.scratch import materialize, materialize_step

_END, _RARE, _FIRST_WORD = 0, 1, 2
_END_TOKEN = b""
_DISCOUNT = 0.75
_BASE_PSEUDO_COUNT = 0.1
_FIXED_POINT_SCALE = 2.0**30
_WORDS_PER_BLOCK = 100_000
# Approximate bytes of text a task reads per distinct word it emits.
_BYTES_PER_DISTINCT_WORD = 24


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Training parameters for the suffix tree.

    Contexts have up to `max_depth` symbols. A context is retained if its count times its
    Kullback-Leibler divergence from its suffix exceeds a penalty of `divergence_factor` times the
    log token count per frequent next symbol. `prior_weight` is the weight of the suffix
    distribution in smoothing, expressed as a number of observations.

    Up to `max_broadcast` words, and as many sequences, are broadcast instead of joined. This limit
    does not affect results.
    """

    max_depth: int = 3
    min_count: int = 5
    prior_weight: float = 4.0
    divergence_factor: float = 1.0
    max_broadcast: int = 500_000


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary: `words` maps each `word` to its count `n` and a `symbol` of `width` bytes."""

    words: DataFrame
    n_tokens: int
    n_types: int
    width: int

    @property
    def unknown_count(self) -> float:
        """The total discount, divided evenly among the known tokens and the unknown token."""
        return _DISCOUNT * self.n_types / (self.n_types + 1) if self.n_types else 1.0


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained probabilistic suffix tree.

    `weights` has one row per sequence, with its encoded symbols as `key`, its count `n` and a
    `weight` that each occurrence adds to a text's unigram log10 probability. The weight is the
    sequence's gain over backing off, plus its own log backoff weight if `is_context` is true.
    """

    lexicon: Lexicon
    weights: DataFrame
    max_depth: int

    @property
    def n_contexts(self) -> int:
        return self.weights.filter("is_context").count()


def train(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTreeModel:
    """Train on `text`, including duplicate rows. A null text counts as a single end token."""
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    with bulk_scan_config(docs):
        lexicon = _build_lexicon(texts, config.min_count)
        return _build_tree(
            _encode_texts(texts, lexicon, config.max_broadcast), lexicon, config
        )


def score(
    docs: DataFrame,
    model: SuffixTreeModel,
    max_broadcast: int = SuffixTreeConfig.max_broadcast,
) -> DataFrame:
    """Compute `score`, the log10 probability of the full text, for each (`doc_id`, `text`) row.

    The output also includes `n_tokens`, `n_known` (tokens seen in training) and `base_score`, a
    unigram baseline with add-0.1 smoothing. A null or empty text counts as a single end token.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    Text length is limited only by task memory. A model trained on no data scores every text as 0.
    """
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    with bulk_scan_config(docs):
        return _score_encoded(
            _encode_texts(texts, model.lexicon, max_broadcast), model, max_broadcast
        )


def train_and_score(
    docs: DataFrame, is_training: Column, config: SuffixTreeConfig = SuffixTreeConfig()
) -> tuple[SuffixTreeModel, DataFrame]:
    """Train on the rows matching `is_training` and score all rows, encoding each text once."""
    texts = docs.select(
        "doc_id", is_training.alias("is_training"), to_utf8_bytes("text").alias("text")
    )
    with bulk_scan_config(docs):
        lexicon = _build_lexicon(
            texts.filter("is_training").select("text"), config.min_count
        )
        encoded = _encode_texts(texts, lexicon, config.max_broadcast)
        model = _build_tree(encoded.filter("is_training"), lexicon, config)
        return model, _score_encoded(encoded, model, config.max_broadcast)


def _build_lexicon(texts: DataFrame, min_count: int) -> Lexicon:
    is_end = F.col("word") == F.lit(_END_TOKEN)
    is_frequent = (F.col("n") >= min_count) & ~is_end

    def assign_symbols() -> DataFrame:
        n_keys = (
            texts.agg(F.sum(F.length("text"))).first()[0] or 0
        ) // _BYTES_PER_DISTINCT_WORD
        counts = materialize(count_keys(texts, _count_words, n_keys).toDF("word", "n"))
        block = F.pmod(F.xxhash64("word"), F.lit(n_keys // _WORDS_PER_BLOCK + 1))
        frequent = with_running(
            counts.filter(is_frequent),
            "symbol",
            F.expr("1L"),
            keys=[],
            order=["word"],
            block=block,
        ).withColumn("symbol", F.coalesce("symbol", F.lit(0)) + _FIRST_WORD)
        reserved_symbol = F.when(is_end, _END).otherwise(_RARE)
        return frequent.unionByName(
            counts.filter(~is_frequent).withColumn("symbol", reserved_symbol)
        )

    words = materialize_step(texts.sparkSession, assign_symbols)
    n_tokens, n_types, max_symbol = words.agg(
        F.sum("n"), F.count("*"), F.max("symbol")
    ).first()
    return Lexicon(
        words, n_tokens or 0, n_types, math.ceil((max_symbol or _RARE).bit_length() / 8)
    )


def _encode_texts(texts: DataFrame, lexicon: Lexicon, max_broadcast: int) -> DataFrame:
    """Replace `text` with its encoded `symbols`, token counts and unigram log-count sums."""
    count = F.coalesce("n", F.lit(0))
    discounted = F.greatest(count - _DISCOUNT, F.lit(0.0)) + lexicon.unknown_count

    def encode_all_words() -> DataFrame:
        partly_encoded = _encode_frequent_words(texts, lexicon, max_broadcast)
        tail_lookups = materialize(
            partly_encoded.select("row", F.inline("others"))
            .join(lexicon.words.hint("shuffle_hash"), "word", "left")
            .repartition("row")
            .groupBy("row")
            .agg(
                _non_broadcast_symbols(),
                F.count("n").alias("other_n_known"),
                _fixed_point_sum(F.log10(count + _BASE_PSEUDO_COUNT)).alias(
                    "other_base"
                ),
                _fixed_point_sum(F.log10(discounted)).alias("other_alone"),
            )
        )
        sums = {
            c: F.expr(f"{c} + coalesce(other_{c}, 0)")
            for c in ("n_known", "base", "alone")
        }
        output_template = partly_encoded.drop("others", "row")
        joined = partly_encoded.join(tail_lookups, "row", "left").withColumns(sums)
        fill_symbols = partial(_fill_non_broadcast_symbols, lexicon.width)
        return joined.select(*output_template.columns, "late").mapInArrow(
            fill_symbols, output_template.schema
        )

    return materialize_step(texts.sparkSession, encode_all_words)


def _build_tree(
    encoded: DataFrame, lexicon: Lexicon, config: SuffixTreeConfig
) -> SuffixTreeModel:
    spark = encoded.sparkSession
    symbols = encoded.select("symbols")
    width = lexicon.width
    penalty = config.divergence_factor * math.log(max(lexicon.n_tokens, 1))

    def compute_weights() -> DataFrame:
        level, n_keys = _root(lexicon), lexicon.n_tokens
        parts = [
            create_local_dataframe(
                spark, [], "key binary, n bigint, weight double, is_context boolean"
            )
        ]
        for depth in range(1, config.max_depth + 1):
            count = partial(
                _count_sequences, _build_sequence_filter(level, width), width, depth
            )
            frequent = materialize(count_keys(symbols, count, n_keys, config.min_count))
            # Every candidate at the next level extends one of these, so their total bounds its size.
            if not (n_keys := frequent.agg(F.sum("n")).first()[0]):
                break
            contexts, level = _build_next_level(
                level, frequent, width, config.prior_weight, penalty
            )
            parts.append(
                contexts.selectExpr("context", "seen", "log10(back_off)", "true")
            )
            parts.append(
                level.dropna(subset="weight").selectExpr("key", "n", "weight", "false")
            )
        return (
            reduce(lambda acc, part: acc.union(part), parts)
            .groupBy("key")
            .agg(
                *map(
                    F.expr,
                    ("max(n) n", "sum(weight) weight", "max(is_context) is_context"),
                )
            )
        )

    return SuffixTreeModel(
        lexicon, materialize_step(spark, compute_weights), config.max_depth
    )


def _score_encoded(
    encoded: DataFrame, model: SuffixTreeModel, max_broadcast: int
) -> DataFrame:
    lexicon = model.lexicon
    sums = encoded.select("doc_id", "n_tokens", "n_known", "base", "alone")
    head = encoded.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(model.weights, max_broadcast)
    )
    bloom_filter = _build_sequence_filter(model.weights, lexicon.width)
    sum_weights = partial(
        _sum_sequence_weights, head, bloom_filter, lexicon.width, model.max_depth
    )
    head_scores = materialize(
        encoded.select(*sums.columns, "symbols")
        .mapInArrow(
            sum_weights, f"{sums.schema.toDDL()}, in_context double, keys array<binary>"
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    tail_scores = sum_lookup_values(
        head_scores, model.weights.withColumn("value", _to_fixed_point(F.col("weight")))
    )
    base_total = lexicon.n_tokens + _BASE_PSEUDO_COUNT * (lexicon.n_types + 1)
    unigram_score = F.col("alone") - F.col("n_tokens") * math.log10(
        max(lexicon.n_tokens, 1)
    )
    return head_scores.join(tail_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("base") - F.col("n_tokens") * math.log10(base_total)).alias(
            "base_score"
        ),
        (
            unigram_score
            + F.col("in_context")
            + F.coalesce("total", F.lit(0)) / _FIXED_POINT_SCALE
        ).alias("score"),
    )


def _fixed_point_sum(log_values: Column) -> Column:
    """Sum in fixed point so that identical texts get identical scores regardless of row order."""
    return F.sum(_to_fixed_point(log_values)) / _FIXED_POINT_SCALE


def _to_fixed_point(log_values: Column) -> Column:
    return F.rint(log_values * _FIXED_POINT_SCALE).cast("long")


def _collect_most_frequent(df: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows with the largest `n`."""
    cutoff = 0
    for n, n_rows in sorted(df.groupBy("n").count().collect(), reverse=True):
        if (limit := limit - n_rows) < 0:
            cutoff = n
            break
    return df.filter(F.col("n") > cutoff).toArrow().combine_chunks()


def _encode_frequent_words(
    texts: DataFrame, lexicon: Lexicon, max_broadcast: int
) -> DataFrame:
    """Replace `text` with `symbols` and partial sums over the end token and broadcast words.

    The remaining words are listed in `others`, with the rare symbol as a placeholder until they are
    joined with the lexicon.
    """
    n_ends = sum(
        row.n for row in lexicon.words.filter(F.col("symbol") == _END).collect()
    )
    head = _collect_most_frequent(
        lexicon.words.filter(F.col("symbol") >= _FIRST_WORD), max_broadcast
    )
    head_broadcast = texts.sparkSession.sparkContext.broadcast(head)
    fields = [f"{name} {dtype}" for name, dtype in texts.dtypes if name != "text"] + [
        "symbols binary, others array<struct<at: int, word: binary>>",
        "n_tokens bigint, n_known bigint, base double, alone double",
    ]
    encode = partial(
        _encode_batches, head_broadcast, n_ends, lexicon.unknown_count, lexicon.width
    )
    encoded = texts.mapInArrow(encode, ", ".join(fields))
    return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))


def _non_broadcast_symbols() -> Column:
    """Collect the position and symbol of each non-broadcast word that has its own symbol."""
    return F.collect_list(
        F.when(F.col("symbol") != _RARE, F.struct("at", "symbol"))
    ).alias("late")


def _root(lexicon: Lexicon) -> DataFrame:
    """Build the root level: each symbol as a `key`, with its count `n` and unigram `probability`."""
    unknown_count = lexicon.unknown_count
    mass = F.col("n") + F.col("n_known") * (unknown_count - _DISCOUNT)
    mass += F.when(F.col("symbol") == _RARE, unknown_count).otherwise(0.0)
    return materialize(
        lexicon.words.groupBy("symbol")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_known"))
        .select(
            F.unhex(F.lpad(F.hex("symbol"), 2 * lexicon.width, "0")).alias("key"),
            "n",
            (mass / max(lexicon.n_tokens, 1)).alias("probability"),
        )
    )


def _build_next_level(
    parent_level: DataFrame,
    frequent: DataFrame,
    width: int,
    prior_weight: float,
    penalty: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the contexts retained from `parent_level` and the next level of the tree."""
    n = F.col("n")
    context_count = F.col("seen")
    suffix_prob = F.col("inherited")
    extended = materialize(
        frequent.withColumn("suffix", F.expr(f"substring(key, {width + 1})"))
        .join(
            parent_level.selectExpr("key AS suffix", "probability AS inherited"),
            "suffix",
        )
        .select("key", "n", "inherited")
    ).withColumn("context", F.expr(f"substring(key, 1, length(key) - {width})"))

    # The divergence test pools a context's infrequent next symbols into a single outcome.
    residual_count = context_count - F.col("n_followed")
    residual_prob = F.greatest(1 - suffix_prob, F.lit(float(np.finfo(float).eps)))
    divergence = F.col("surprise") - F.col("n_followed") * F.log(context_count)
    divergence += residual_count * F.log(
        F.greatest(residual_count, F.lit(1)) / (context_count * residual_prob)
    )
    backoff_mass = (residual_count + prior_weight * residual_prob) / (
        context_count + prior_weight
    )
    contexts = materialize(
        extended.groupBy("context")
        .agg(
            F.count("*").alias("n_listed"),
            F.sum(n).alias("n_followed"),
            F.sum(n * F.log(n / suffix_prob)).alias("surprise"),
            F.sum(suffix_prob).alias("inherited"),
        )
        .join(parent_level.selectExpr("key AS context", "n AS seen"), "context")
        .filter(divergence > penalty * F.col("n_listed"))
        .select("context", "seen", (backoff_mass / residual_prob).alias("back_off"))
    )
    smoothed = (n + prior_weight * suffix_prob) / (context_count + prior_weight)
    level = extended.join(contexts, "context", "left").select(
        "key",
        "n",
        F.coalesce(smoothed, suffix_prob).alias("probability"),
        F.log10(smoothed / (suffix_prob * F.col("back_off"))).alias("weight"),
    )
    return contexts, materialize(level)


def _build_sequence_filter(sequences: DataFrame, width: int) -> BloomFilter:
    hashes = sequences.select("key").mapInArrow(
        partial(_hash_keys, width), "hash bigint"
    )
    return build_bloom_filter(hashes, 2 * sequences.count())


def _hash_keys(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        symbols = _SymbolBuffer(batch["key"], width)
        lengths = np.diff(symbols.bounds)
        ends = symbols.bounds[1:] - 1
        for length, hashes in enumerate(symbols.hashes(lengths.max()), 1):
            yield pa.record_batch(
                {"hash": hashes[ends[lengths == length]].view(np.int64)}
            )


def _symbols_to_bytes(values: np.ndarray, width: int) -> np.ndarray:
    """Encode each symbol as a row of `width` big-endian bytes."""
    return np.ascontiguousarray(
        values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -width:]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    for batch in arrays.slice_batches(batches):
        yield counted(arrays.split_words(batch["text"], arrays.WHITE_SPACE).values)
        yield pa.array([_END_TOKEN]), np.array([len(batch)])


def _encode_batches(
    head: Broadcast,
    n_ends: int,
    unknown_count: float,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each text, appending an end symbol and prepending another as initial context."""
    head_words = head.value["word"].cast(pa.binary()).combine_chunks()
    # The last symbol is for non-broadcast words; the last count is for the end token.
    symbols = np.append(head.value["symbol"].to_numpy(), _RARE)
    counts = np.append(head.value["n"].to_numpy(), n_ends)
    terms = {
        "n_known": (counts > 0).astype(np.int64),
        "base": np.log10(counts + _BASE_PSEUDO_COUNT),
        "alone": np.log10(np.maximum(counts - _DISCOUNT, 0) + unknown_count),
    }
    for batch in arrays.slice_batches(batches):
        words = arrays.split_words(batch["text"], arrays.WHITE_SPACE)
        head_indices = arrays.index_in(words.values, head_words)
        row_indices = arrays.owners(words.bounds)
        offsets = words.bounds + 2 * np.arange(len(batch) + 1)
        positions = np.arange(len(head_indices)) + 2 * row_indices + 1
        values = np.full(offsets[-1], _END, np.int64)
        values[positions] = symbols[head_indices]
        is_tail = head_indices < 0
        tail_words = pa.StructArray.from_arrays(
            [
                (positions - offsets[row_indices])[is_tail].astype(np.int32),
                words.values.filter(is_tail),
            ],
            ["at", "word"],
        )
        columns = {name: batch[name] for name in batch.schema.names if name != "text"}
        columns["symbols"] = arrays.to_binary_array(
            _symbols_to_bytes(values, width).ravel(), offsets[:-1] * width
        )
        columns["others"] = arrays.to_list_array(
            tail_words, np.append(0, np.cumsum(is_tail))[words.bounds]
        )
        columns["n_tokens"] = np.diff(offsets) - 1
        for name, term in terms.items():
            sums = (
                np.bincount(row_indices, term[head_indices] * ~is_tail, len(batch))
                + term[-1]
            )
            columns[name] = sums.astype(term.dtype)
        yield pa.record_batch(columns)


def _fill_non_broadcast_symbols(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Overwrite placeholders in `symbols` with the joined symbols from the `late` column."""
    for batch in arrays.slice_batches(batches, "symbols"):
        data, offsets = arrays.get_bytes_and_offsets(batch["symbols"])
        positions, symbols = (
            field.to_numpy() for field in batch["late"].flatten().flatten()
        )
        n_updates = pc.list_value_length(batch["late"]).fill_null(0).to_numpy()
        symbol_bytes = data.reshape(-1, width).copy()
        symbol_bytes[np.repeat(offsets[:-1] // width, n_updates) + positions] = (
            _symbols_to_bytes(symbols, width)
        )
        columns = {name: batch[name] for name in batch.schema.names if name != "late"}
        yield pa.record_batch(
            columns
            | {"symbols": arrays.to_binary_array(symbol_bytes.ravel(), offsets[:-1])}
        )


class _SymbolBuffer:
    """A batch of encoded texts viewed as one contiguous buffer of symbols."""

    def __init__(self, texts: pa.Array, width: int):
        self._data, byte_offsets = arrays.get_bytes_and_offsets(texts)
        self._width = width
        self.bounds = byte_offsets // width
        self.owners = arrays.owners(self.bounds)
        self._offsets = np.arange(len(self.owners)) - self.bounds[self.owners]

    def hashes(self, max_length: int) -> Iterator[np.ndarray]:
        """Yield hashes of the sequences ending at each position, for lengths 1 to `max_length`."""
        values = np.zeros(len(self.owners), np.uint64)
        for byte_column in self._data.reshape(-1, self._width).T:
            values = values << 8 | byte_column
        hashes = np.ones_like(values)
        for _ in range(max_length):
            yield (hashes := arrays.mix64(np.roll(hashes, 1) + values))

    def is_end_of(self, length: int) -> np.ndarray:
        """Return a mask of the tokens that end a sequence of `length` symbols within one text."""
        return self._offsets >= max(length - 1, 1)

    def keys(self, ends: np.ndarray, length: int) -> pa.Array:
        size = length * self._width
        n_windows = max(len(self.owners) - length + 1, 0)
        windows = np.ndarray(n_windows, f"V{size}", self._data, strides=(self._width,))
        selected = windows[ends - length + 1]
        return arrays.to_binary_array(
            selected.view(np.uint8), np.arange(len(ends)) * size
        )


def _count_sequences(
    bloom_filter: BloomFilter, width: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Counts]:
    """Count candidate sequences of `depth + 1` symbols.

    Uses Apriori pruning: a sequence can be frequent only if both its prefix and its suffix are.
    """
    for batch in arrays.slice_batches(batches, "symbols"):
        symbols = _SymbolBuffer(batch["symbols"], width)
        *_, hashes = symbols.hashes(depth)
        maybe_frequent = bloom_filter.holds(hashes)
        ends = np.flatnonzero(
            symbols.is_end_of(depth + 1) & maybe_frequent & np.roll(maybe_frequent, 1)
        )
        yield counted(symbols.keys(ends, depth + 1))


def _sum_sequence_weights(
    head: Broadcast,
    bloom_filter: BloomFilter,
    width: int,
    max_depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the broadcast weights for each text and list the candidate `keys` left to look up.

    The trailing end symbol contributes the backoff weight in place of the leading one.
    """
    head_keys = head.value["key"].cast(pa.binary()).combine_chunks()
    weights = np.append(head.value["weight"].to_numpy(), 0.0)
    lengths = range(1, max_depth + 2)
    for batch in arrays.slice_batches(batches, "symbols"):
        symbols = _SymbolBuffer(batch["symbols"], width)
        ends = [
            np.flatnonzero(symbols.is_end_of(length) & bloom_filter.holds(hashes))
            for length, hashes in zip(lengths, symbols.hashes(max_depth + 1))
        ]
        keys = pa.concat_arrays(list(map(symbols.keys, ends, lengths)))
        head_indices = arrays.index_in(keys, head_keys)
        row_indices = symbols.owners[np.concatenate(ends)]
        unmatched = np.flatnonzero(head_indices < 0)
        unmatched = unmatched[np.argsort(row_indices[unmatched], kind="stable")]
        offsets = np.searchsorted(row_indices[unmatched], np.arange(len(batch) + 1))
        columns = {
            name: batch[name] for name in batch.schema.names if name != "symbols"
        }
        columns["in_context"] = np.bincount(
            row_indices, weights[head_indices], len(batch)
        ).astype(np.float64)
        columns["keys"] = arrays.to_list_array(keys.take(unmatched), offsets)
        yield pa.record_batch(columns)
