"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous one. All but the last only filter rows and
preserve the input schema. See the operators' docstrings for edge cases: the first stage drops null
and empty texts, the second drops duplicate rows, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm import decontamination, quality, simhash
from stationlake.llm.queries import read_table, tokenize_round_trip
from stationlake.sources.scratch import materialize_step


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language."""
    return quality.drop_low_quality(docs, quality.fit_references(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, with digests of the ids and of the decoded text."""
    return tokenize_round_trip(docs)


STAGES = [
    ("quality_rules", keep_good_text),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Once a stage's output is written, its scratch data and the previous stage's output are deleted.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_step(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
