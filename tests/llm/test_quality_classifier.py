import zlib

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm import quality_classifier, random_indexing
from stationlake.llm.quality_classifier import score_quality, train_classifier
from stationlake.llm.queries import quality_scores, read_table
from stationlake.operators.frames import create_local_dataframe
from tests.llm.corpus import documents, edge_case_rows, prose, rows_of

LABELS_SCHEMA = "doc_id bigint, quality int"


def spoiled(seed: int) -> str:
    """Generate low-quality text: repetitive, symbol-heavy or uppercase with digits, by seed."""
    words = prose(seed).split()
    variants = (
        " ".join(words[:6] * 20),
        " ~~ ".join(words),
        " ".join(f"{w.upper()}42" for w in words),
    )
    return variants[seed % 3]


def make_labelled_rows(seeds: range) -> list[tuple]:
    return [
        (seed, prose(seed) if seed % 4 else spoiled(seed), int(seed % 4 > 0))
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(range(400))
    labels = [(doc_id, label) for doc_id, _, label in rows] * 2 + [
        (None, 1),
        (1, None),
        (999, 0),
    ]
    docs = documents(spark, [row[:2] for row in rows + rows[:9]])
    return train_classifier(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA), max_labelled=300
    )


def test_context_vectors_sum_neighbor_index_vectors(spark):
    texts = [text for _, text in edge_case_rows()[:10]] + [
        prose(seed) for seed in range(5)
    ]
    n_dims = random_indexing.DIMENSIONS
    sums = np.zeros((random_indexing.WORD_ROWS + random_indexing.SHAPE_ROWS, n_dims))
    for text in texts:
        words = [
            random_indexing._Words(pa.array([word]))
            for word in (text or "").encode().split()
        ]
        for i, word in enumerate(words):
            for j in set(range(max(i - 2, 0), min(i + 3, len(words)))) - {i}:
                for (dim,), (sign,) in words[j].index_vectors():
                    sums[
                        [*word.rows, *word.shapes], (int(dim) + j - i) % n_dims
                    ] += sign
    expected = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)

    vectors = random_indexing.train_word_vectors(
        documents(spark, list(enumerate(texts)))
    )
    assert np.allclose(vectors.rows.value, expected, atol=1e-6)
    text = pa.array([b"the The the of,"])
    words, (pooled,) = random_indexing._Words(text), vectors.pooled(text)
    means = [
        expected[rows].sum(axis=0) / 4
        for rows in (words.rows, words.shapes, words.rows[:1])
    ]
    assert np.allclose(pooled, [*np.concatenate(means), 4], atol=1e-6)


def test_separates_unseen_low_quality_text_from_prose(spark, model):
    rows = make_labelled_rows(range(1000, 1200))
    scores = dict(
        rows_of(score_quality(documents(spark, [row[:2] for row in rows]), model))
    )
    assert all((scores[doc_id] >= 0.7) == label for doc_id, _, label in rows)
    assert model.n_labelled == 300


def test_score_depends_only_on_full_document_text(spark, model):
    text_with_clean_prefix = prose(1, 600) + " " + " ".join(map(spoiled, range(100)))
    rows = [*edge_case_rows(), (50, prose(2)), (51, text_with_clean_prefix)]
    actual = rows_of(score_quality(documents(spark, rows), model))
    scores = dict(actual)
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert scores[0] == scores[1] == scores[2] == 0
    assert actual.count((90, scores[50])) == 2
    assert scores[51] < 0.3 and scores[10] > 0.7 and scores[None] > 0.7


def test_handles_empty_training_and_scoring_input(spark):
    untrained = train_classifier(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert rows_of(score_quality(documents(spark, [(1, "word")]), untrained)) == [
        (1, 0.5)
    ]
    assert score_quality(documents(spark, []), untrained).isEmpty()


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (24_000, 2))
    true_probs = 1 / (1 + np.exp(-8 * features.prod(axis=1)))
    targets = (rng.random(len(true_probs)) < true_probs).astype(float)
    network = quality_classifier.fit_network(features[:12_000], targets[:12_000])
    assert np.abs(network.probabilities(features) - true_probs)[12_000:].mean() < 0.04

    overconfident_logits = 3 * np.log(true_probs / (1 - true_probs))
    assert quality_classifier.fit_temperature(
        overconfident_logits, targets
    ) == pytest.approx(3, 0.06)


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    corpus_dir = f"{data_dir}/sf0.01"
    result_df = quality_scores(spark, corpus_dir)
    assert result_df.dtypes[1:] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = rows_of(result_df)
    labels = dict(rows_of(read_table(spark, corpus_dir, "labels"), "doc_id", "quality"))
    assert all(row[1] == (zlib.crc32(b"%d" % row[0]) % 4 == 2) for row in rows)
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in rows if is_held_out
    }
    assert (
        np.mean([held_out[key] == labels[key] for key in held_out.keys() & labels])
        > 0.97
    )

    repartitioned_df = read_table(spark, corpus_dir, "documents").repartition(3)
    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    create_local_dataframe(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert rows_of(quality_scores(spark, str(tmp_path))) == rows
