"""Queries that run each operator with its production settings, as `query(spark, corpus_dir)`.

A corpus directory contains the Parquet tables `documents` (doc_id, text, lang), `pages` (page_id,
url, html), `labels` (doc_id, quality) and `benchmark` (item_id, text). Long values are returned as
digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import (
    decontamination,
    extraction,
    licenses,
    phrases,
    pieces,
    quality,
    quality_classifier,
    sharding,
    simhash,
    suffix_tree,
    url_rules,
)
from stationlake.llm.columns import to_utf8_bytes
from stationlake.operators.frames import create_local_dataframe
from stationlake.sources.storage import escape_glob

TOKENIZER = "piece_bpe_32k.model"
N_SHARDS = 16
GOOD_SCORE_THRESHOLD = 0.7
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{corpus_dir}/{name}.parquet"))


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect licence notices in each document so that restricted text can be excluded."""
    docs = read_table(spark, corpus_dir, "documents")
    return licenses.scan_licenses(docs, licenses.train_classifier(docs))


def main_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, removing markup and site boilerplate."""
    pages = read_table(spark, corpus_dir, "pages")
    return extraction.extract_text(pages, extraction.find_site_templates(pages))


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read_table(spark, corpus_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check each document against its language's corpus reference and report any failure reason."""
    docs = read_table(spark, corpus_dir, "documents")
    return quality.evaluate_quality(docs, quality.fit_references(docs))


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matching items."""
    overlaps = decontamination.find_overlaps(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def piece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_round_trip(read_table(spark, corpus_dir, "documents")).drop(
        "token_ids"
    )


def tokenize_round_trip(docs: DataFrame) -> DataFrame:
    """Return the `piece_round_trip` columns plus `token_ids` for the given documents."""
    token_ids = F.col("token_ids")
    return pieces.encode(docs, pieces.load_model(TOKENIZER), with_decoded=True).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def suffix_tree_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus.

    The held-out 10% is selected by the CRC-32 of the id; documents with a null id are also held out.
    """
    docs = read_table(spark, corpus_dir, "documents")
    held_out = F.crc32(to_utf8_bytes(F.col("doc_id").cast("string"))) % 10 == 0
    model, scores = suffix_tree.train_and_score(docs, is_training=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_rules.apply_url_rules(read_table(spark, corpus_dir, "pages"), rules)


def packed_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts.

    Packing is by size rather than id, so `grown_shard` (the shard after adding a 17th) is null.
    """
    assignments = sharding.assign_shards(
        read_table(spark, corpus_dir, "documents"), n_shards=N_SHARDS
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def phrase_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language."""
    docs = read_table(spark, corpus_dir, "documents")
    return phrases.top_collocations(phrases.find_frequent_phrases(docs))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train on the training split's labels and predict each document's probability of high quality.

    A quarter of the documents are held out, selected by the CRC-32 of the id.
    """
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(to_utf8_bytes(F.col("doc_id").cast("string"))) % 4 == 2
    model = quality_classifier.train_classifier(docs, labels.filter(~held_out))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )
