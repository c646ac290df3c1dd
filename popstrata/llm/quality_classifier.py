"""A quality classifier that feeds random-indexing word vectors, pooled per document, to a calibrated two-layer network.

The word vectors are learned from the full corpus without labels. Only the network is fitted on a sample.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from popstrata.llm.documents import DOCUMENT_KEY, select_with_document_key, text_bytes
from popstrata.llm.network import Network, fit_network
from popstrata.llm.random_indexing import N_FEATURES, pool_features, build_word_vectors
from popstrata.llm.text import iter_python_values

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.5


def _extract_pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    return np.array(
        [pool_features(text, vectors) for text in iter_python_values(texts)], np.float32
    ).reshape(-1, N_FEATURES)


def sample_training_rows(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash, returning their `DOCUMENT_KEY`, ``text`` and ``quality``."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    consistent_labels = labels_by_id.filter("quality = highest").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        consistent_labels.select("doc_id", "quality")
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
    )
    return select_with_document_key(documents, text_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Holds the broadcast word vectors (16 MiB for any corpus size) and the network that scores pooled features."""

    vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on up to ``max_training_rows`` documents using ``labels`` (``doc_id``, ``quality`` of 0 or 1).

        Null labels, labels without an id and conflicting labels are ignored, and duplicate rows count once.
        If either class is missing, every text scores the smoothed class prior, which is 0.5 with no labels at all.
        """
        vectors = documents.sparkSession.sparkContext.broadcast(
            build_word_vectors(documents, seed)
        )

        @arrow_udf("binary")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    row.tobytes()
                    for row in _extract_pooled_features(texts, vectors.value)
                ],
                pa.binary(),
            )

        sample = sample_training_rows(documents, labels, max_training_rows, seed)
        examples = sample.select(
            *DOCUMENT_KEY, "quality", extract_features("text").alias("features")
        ).distinct()
        # One id can have multiple texts, so apply the row limit again.
        rows = examples.orderBy("text_hash", "doc_id").take(max_training_rows)
        features = np.frombuffer(
            b"".join(row.features for row in rows), np.float32
        ).reshape(-1, N_FEATURES)
        return cls(
            vectors,
            fit_network(features, np.array([row.quality for row in rows], int), seed),
        )

    def probability(self) -> Column:
        """Return the calibrated probability that ``text`` is high quality. No other column is used."""
        vectors, network = self.vectors, self.network

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(_extract_pooled_features(texts, vectors.value)),
                pa.float64(),
            )

        return predict_quality(text_bytes())

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids, without a shuffle.

        Null and empty texts are scored as texts with no words. Empty input returns no rows.
        """
        return documents.select("doc_id", self.probability().alias("score"))

    def accepted(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, keeping all columns."""
        return documents.filter(self.probability() >= threshold)
