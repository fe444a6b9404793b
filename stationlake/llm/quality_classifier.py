"""A classifier, trained on labelled documents, that predicts the probability a text is high quality.

Texts are represented as pooled word vectors (see `random_indexing`). A two-layer network maps them
to a logit, which is calibrated into a probability by temperature scaling fitted on held-out rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm import arrays
from stationlake.llm.columns import to_utf8_bytes
from stationlake.llm.frames import bounded_sample, bulk_scan_config
from stationlake.llm.random_indexing import (
    DIMENSIONS,
    N_FEATURES,
    N_MEANS,
    WordVectors,
    train_word_vectors,
)

_SAMPLE_SCHEMA = "draw bigint, target double, features binary"
_PRIOR_WORDS = 10
_CALIBRATION_EVERY = 5
_STEPS, _BATCH_ROWS = 1500, 64
_LEARNING_RATE = 0.02
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-3
# Features are clipped to this many standard deviations from the mean.
_FEATURE_CLIP = 6.0
# Scale a mean vector's components so that together they carry the same weight as its norm.
_FEATURE_WEIGHTS = np.repeat([DIMENSIONS**-0.5, 1], [N_FEATURES, N_MEANS]) * 2
_TEMPERATURES = np.geomspace(1 / 16, 64, 401)


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardized inputs, one ReLU hidden layer and one output."""

    mean: np.ndarray
    scale: np.ndarray
    emphasis: np.ndarray | float
    # Each layer stores its biases after its weights.
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        standardized = np.clip(
            (features - self.mean) / self.scale, -_FEATURE_CLIP, _FEATURE_CLIP
        )
        return _add_bias_column(standardized * self.emphasis)

    def activations(self, inputs: np.ndarray) -> np.ndarray:
        return _add_bias_column(
            np.maximum(np.einsum("ri,ih->rh", inputs, self.hidden), 0)
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, these sums give a row the same result in any batch.
        return (self.activations(self.inputs(features)) * self.output).sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model. `typical` is the mean pooled vector of its `n_labelled` training texts."""

    vectors: WordVectors
    typical: np.ndarray
    network: Network
    n_labelled: int


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 15_000,
    hidden_units: int = 32,
) -> QualityClassifier:
    """Train word vectors on all `docs`, and the network on a sample of those with `labels`.

    `docs` has `doc_id` and `text`, and `labels` has `doc_id` and a `quality` of 0 or 1; other
    columns are ignored. At most `max_labelled` documents are sampled, by the hash of their id.
    Null labels, labels without a matching document and texts without words are skipped. Multiple
    labels for one id are averaged into one example. Without training data, the network predicts 0.5.
    """
    vectors = train_word_vectors(docs)
    targets = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_targets = F.broadcast(
        bounded_sample(targets, max_labelled, F.col("doc_id"))
    )
    with bulk_scan_config(docs):
        sample = (
            docs.select("doc_id", to_utf8_bytes("text").alias("text"))
            .join(sampled_targets, "doc_id")
            .select(F.xxhash64("doc_id").alias("draw"), "target", "text")
            .mapInArrow(partial(_featurize_batches, vectors), _SAMPLE_SCHEMA)
            .groupBy("draw", "target")
            .agg(F.max("features").alias("features"))
            .toArrow()
            .sort_by("draw")
        )
    feature_bytes = b"".join(sample["features"].to_pylist())
    pooled = np.frombuffer(feature_bytes, np.float32).reshape(-1, N_FEATURES)
    prior_mean = pooled.sum(axis=0, dtype=float) / max(len(pooled), 1)
    targets = sample["target"].to_numpy()
    network = fit_network(
        build_smoothed_features(pooled, prior_mean),
        targets,
        hidden_units,
        _FEATURE_WEIGHTS,
    )
    return QualityClassifier(vectors, prior_mean, network, len(pooled))


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full `text` is high quality.

    The score depends only on the text, so identical texts get identical scores. Null texts and
    texts without words score 0. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input yields empty output. Text length is limited only by task memory.
    """
    vectors = model.vectors
    prior_mean = model.typical
    network = model.network

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        pooled = vectors.pooled(texts)
        return pa.array(
            network.probabilities(build_smoothed_features(pooled, prior_mean))
            * pooled.any(axis=1)
        )

    return docs.select("doc_id", score(to_utf8_bytes("text")).alias("score"))


def build_smoothed_features(pooled: np.ndarray, prior_mean: np.ndarray) -> np.ndarray:
    """Build the network's features: smoothed mean vectors, a confidence weight and the vector norms.

    Means over few words are noisy, so they are shrunk towards `prior_mean`.
    """
    means, n_words = pooled[:, :-1], pooled[:, -1:]
    confidence = n_words / (n_words + _PRIOR_WORDS)
    smoothed = confidence * means + (1 - confidence) * prior_mean[:-1]
    norms = np.linalg.norm(smoothed.reshape(len(smoothed), N_MEANS, DIMENSIONS), axis=2)
    return np.column_stack([smoothed, confidence, norms])


def fit_network(
    features: np.ndarray,
    targets: np.ndarray,
    hidden_units: int = 32,
    feature_weights: np.ndarray | float = 1.0,
) -> Network:
    """Fit the network's weights, holding out every fifth row to calibrate the temperature."""
    n_inputs = features.shape[1] + 1
    rng = np.random.default_rng(0)
    hidden = rng.normal(0, n_inputs**-0.5, (n_inputs, hidden_units))
    network = Network(
        np.zeros(1), np.ones(1), feature_weights, hidden, np.zeros(hidden_units + 1)
    )
    if not len(features):
        return network

    is_held_out = (
        np.arange(len(features)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    )
    train_features = features[~is_held_out]
    network = replace(
        network,
        mean=train_features.mean(axis=0),
        scale=train_features.std(axis=0) + 1e-3,
    )
    _run_sgd(network, network.inputs(train_features), targets[~is_held_out], rng)
    if not is_held_out.any():
        return network
    temperature = fit_temperature(
        network.logits(features[is_held_out]), targets[is_held_out]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature (logit divisor) that minimizes log loss.

    As in Platt scaling, targets are smoothed with one pseudo-error per class, so that perfectly
    separable data doesn't make the model overconfident.
    """
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    smoothed = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )
    losses = [
        (np.logaddexp(0, logits / t) - smoothed * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _run_sgd(
    network: Network, inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimize log loss using SGD with momentum, updating the weights in place."""
    layers = network.hidden, network.output
    velocities = [np.zeros_like(layer) for layer in layers]
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _STEPS):
        batch = rng.integers(len(inputs), size=_BATCH_ROWS)
        activations = network.activations(inputs[batch])
        errors = (_sigmoid(activations @ network.output) - targets[batch]) / _BATCH_ROWS
        hidden_errors = np.outer(errors, network.output[:-1]) * (
            activations[:, :-1] > 0
        )
        gradients = (
            np.einsum("ri,rh->ih", inputs[batch], hidden_errors),
            errors @ activations,
        )
        for layer, velocity, gradient in zip(layers, velocities, gradients):
            velocity *= _MOMENTUM
            velocity += gradient + _WEIGHT_DECAY * layer
            layer -= learning_rate * velocity


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _featurize_batches(
    vectors: WordVectors, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        pooled = vectors.pooled(batch["text"])
        features = pa.array([row.tobytes() for row in pooled], pa.binary())
        featurized = batch.drop_columns("text").append_column("features", features)
        yield featurized.filter(pa.array(pooled.any(axis=1)))
