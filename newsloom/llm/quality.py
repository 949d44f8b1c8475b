"""A quality classifier using pooled word vectors, a two-layer network and temperature scaling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from newsloom.llm.arrays import (
    Batches,
    chunks,
    load_arrays,
    packed,
    save_arrays,
    unpack_arrays,
)
from newsloom.llm.documents import doc_id, select_utf8_texts, text_or_empty
from newsloom.llm.fitting import optimize_with_adam
from newsloom.llm.word_vectors import CHUNK_BYTES, DIMENSIONS, WordVectors

# Minimum score for a document to be classified as high quality.
THRESHOLD = 0.7

# Maximum number of labelled documents used to fit the network, sampled by a hash of their id.
MAX_EXAMPLES = 20_000

_NUM_FEATURES = 2 * DIMENSIONS + 2
_HIDDEN_UNITS = 32
_STEPS = 1_500
_BATCH_SIZE = 256
_WEIGHT_DECAY = 1e-4
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """A two-layer network with temperature-scaled logits. Each layer's last row holds its bias."""

    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
        """Train on a stratified 80% split and calibrate the temperature on the holdout."""
        if labels.all() or not labels.any():
            constant_logit = np.inf if labels.all() else -np.inf
            return cls(np.zeros((features.shape[1] + 1, 0)), np.array([constant_logit]))
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels))
        holdout = rank_in_class % _CALIBRATION_STRIDE == 0
        rng = np.random.RandomState(seed)
        network = cls(
            rng.normal(0, 0.1, (features.shape[1] + 1, _HIDDEN_UNITS)),
            rng.normal(0, 0.1, _HIDDEN_UNITS + 1),
        )
        train_indices = np.flatnonzero(~holdout)

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.choice(train_indices, _BATCH_SIZE)
            return network._gradients(features[batch], labels[batch])

        optimize_with_adam(
            [network.hidden, network.output], compute_gradients, _STEPS, rate=0.02
        )
        return (
            network.calibrated(features[holdout], labels[holdout])
            if holdout.any()
            else network
        )

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> Network:
        """Return a copy with the temperature that minimizes log loss.

        Platt's label smoothing keeps the temperature from collapsing to zero.
        """
        class_counts = np.where(labels, labels.sum(), len(labels) - labels.sum())
        targets = np.abs(labels - 1 / (class_counts + 2))
        temperatures = np.geomspace(0.05, 20, 121)
        logits = self._layers(features)[1] / temperatures[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(temperatures[losses.argmin()]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._layers(features)[1] / self.temperature)

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(features @ self.hidden[:-1] + self.hidden[-1], 0)
        return activations, activations @ self.output[:-1] + self.output[-1]

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        activations, logits = self._layers(features)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output[:-1]) * (activations > 0)
        return [
            np.vstack(
                [
                    features.T @ d_hidden + _WEIGHT_DECAY * self.hidden[:-1],
                    d_hidden.sum(axis=0),
                ]
            ),
            np.append(
                d_logits @ activations + _WEIGHT_DECAY * self.output[:-1],
                d_logits.sum(),
            ),
        ]


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1 using only their words. The score is the probability of label 1."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> QualityModel:
        """Train word vectors on all ``docs`` and the network on ``labels`` (doc_id, quality).

        Null labels, null ids and labels with no matching document are ignored. Examples are
        deduplicated by id, and conflicting labels resolve to the minimum. With no negative examples
        every text scores 1; with only negative examples every text scores 0.
        """
        vectors = WordVectors.learn(docs)
        vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors.table)
        sampled_labels = (
            labels.dropna(subset=["doc_id", "quality"])
            .groupBy("doc_id")
            .agg((F.min("quality") > 0).cast("int").alias("label"))
            .join(docs.select(doc_id()), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id", lit(seed)))
            .limit(max_examples)
        )

        def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, "text", CHUNK_BYTES):
                pooled = WordVectors(vectors_bc.value).pool(chunk["text"])
                rows = packed(
                    pooled.ravel(), np.arange(chunk.num_rows + 1) * _NUM_FEATURES
                )
                yield chunk.select(["doc_id", "label"]).append_column("features", rows)

        examples = (
            select_utf8_texts(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .mapInArrow(extract_features, "doc_id long, label int, features binary")
            .dropDuplicates(["doc_id"])
            .toArrow()
            .sort_by("doc_id")
        )
        features = unpack_arrays(examples["features"], np.float32)[0].reshape(
            -1, _NUM_FEATURES
        )
        return cls(vectors, Network.fit(features, examples["label"].to_numpy(), seed))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        arrays = load_arrays(spark, folder)
        return cls(WordVectors(arrays.pop("vectors")), Network(**arrays))

    def save(self, spark: SparkSession, folder: str) -> None:
        save_arrays(spark, folder, vectors=self.vectors.table, **vars(self.network))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids.

        Texts are never truncated. Null and empty texts score the same as a text of average words.
        Empty input produces empty output, and other columns are ignored.
        """
        return docs.select(doc_id(), self._score(docs.sparkSession).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def _score(self, spark: SparkSession) -> Column:
        vectors_bc = spark.sparkContext.broadcast(self.vectors.table)
        network = self.network

        @arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            text_chunks = chunks(
                [pa.record_batch({"text": texts})], "text", CHUNK_BYTES
            )
            pooled = [
                WordVectors(vectors_bc.value).pool(chunk["text"])
                for chunk in text_chunks
            ]
            return pa.array(network.probabilities(np.vstack(pooled)))

        return score_quality(text_or_empty().cast("binary"))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
