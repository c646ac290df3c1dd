"""Build word vectors with random indexing (Kanerva et al., 2000) and pool them into document features.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours' index vectors
over the whole corpus, with left and right neighbours encoded differently. Words are hashed into a fixed number of
buckets, so the table size is independent of the corpus and there are no out-of-vocabulary words. Case is preserved
and a run of punctuation counts as a word, since both are strong quality signals.
"""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from popstrata.llm.documents import text_bytes
from popstrata.llm.text import iter_python_values, iter_text_chunks

N_HASH_BUCKETS = 1 << 16
N_DIMENSIONS = 64
# Number of +1 or -1 entries in an index vector, one in each equal-sized segment of the dimensions.
N_NONZERO = 4
# Word offsets at which `pool_features` measures the cosine similarity between a text's words.
LAGS = (1, 2)
N_FEATURES = N_DIMENSIONS + 2 * len(LAGS) + 2
# Means are smoothed with this many extra zero vectors, since a few words are weak evidence.
PRIOR_WORDS = 8

_WORD_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_N_SLABS = 1 << 10
_PAIRS_PER_UPDATE = 1 << 19
_SLABS_SCHEMA = "slab int, sums binary"


def _iter_word_buckets(text: bytes, overlap: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each chunk's word hash buckets and the number of leading entries that overlap the previous chunk."""
    buckets = np.empty(0, np.int64)
    for chunk in iter_text_chunks(text):
        overlap_buckets = buckets[-overlap:]
        buckets = np.concatenate(
            [
                overlap_buckets,
                np.fromiter(map(zlib.crc32, _WORD_PATTERN.findall(chunk)), np.int64)
                % N_HASH_BUCKETS,
            ]
        )
        yield buckets, len(overlap_buckets)


def build_index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of the non-zero entries in each bucket's index vector."""
    rng = np.random.default_rng(seed)
    segment_size = N_DIMENSIONS // N_NONZERO
    dimensions = rng.integers(
        segment_size, size=(N_HASH_BUCKETS, N_NONZERO)
    ) + segment_size * np.arange(N_NONZERO)
    return dimensions.astype(np.int8), rng.choice(
        [-1, 1], (N_HASH_BUCKETS, N_NONZERO)
    ).astype(np.int8)


def _iter_bigrams(texts: Iterator[bytes]) -> Iterator[np.ndarray]:
    """Yield batches of bigrams as (2, n) arrays, with the left words' buckets in row 0 and the right in row 1."""
    pairs, n_pairs = [], 0
    for text in texts:
        for buckets, _ in _iter_word_buckets(text, overlap=1):
            pairs.append(np.stack([buckets[:-1], buckets[1:]]))
            if (n_pairs := n_pairs + len(buckets) + 1) >= _PAIRS_PER_UPDATE:
                yield np.hstack(pairs)
                pairs, n_pairs = [], 0
    if pairs:
        yield np.hstack(pairs)


def compute_context_sums(texts: Iterator[bytes], seed: int) -> np.ndarray:
    """Compute the context vectors for ``texts``. A left neighbour contributes its index vector reversed."""
    dimensions, signs = build_index_vectors(seed)
    sums = np.zeros(N_HASH_BUCKETS * N_DIMENSIONS, np.int64)
    for left, right in _iter_bigrams(texts):
        for word, neighbour, target_dims in (
            (left, right, dimensions),
            (right, left, N_DIMENSIONS - 1 - dimensions),
        ):
            flat_indices = word[:, None] * N_DIMENSIONS + target_dims[neighbour]
            np.add.at(
                sums, flat_indices.ravel(), signs[neighbour].ravel().astype(np.int64)
            )
    return sums.reshape(N_HASH_BUCKETS, N_DIMENSIONS)


def _slabs_to_batch(slabs: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [zlib.compress(sums, 1) for sums in slabs.values()]
    return pa.record_batch(
        {"slab": pa.array(slabs, pa.int32()), "sums": pa.array(compressed, pa.binary())}
    )


def _sum_slabs(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for slab, sums in zip(
            batch["slab"].to_pylist(), iter_python_values(batch["sums"])
        ):
            totals[slab] = totals.get(slab, 0) + np.frombuffer(
                zlib.decompress(sums), np.int64
            )
    return totals


def compute_corpus_context_sums(documents: DataFrame, seed: int) -> np.ndarray:
    """Run `compute_context_sums` on the corpus. Partial sums are shuffled by slab, and only totals are collected."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = compute_context_sums(
            (text for batch in batches for text in iter_python_values(batch[0])), seed
        ).reshape(_N_SLABS, -1)
        yield _slabs_to_batch(
            {slab: sums[slab] for slab in np.flatnonzero(sums.any(axis=1))}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _slabs_to_batch(_sum_slabs(batches))

    totals = (
        documents.select(text_bytes())
        .mapInArrow(compute_partial_sums, _SLABS_SCHEMA)
        .repartition("slab")
        .mapInArrow(merge_partial_sums, _SLABS_SCHEMA)
    )
    context_sums = np.zeros(
        (_N_SLABS, N_HASH_BUCKETS * N_DIMENSIONS // _N_SLABS), np.int64
    )
    for slab, sums in _sum_slabs(totals.toArrow().to_batches()).items():
        context_sums[slab] = sums
    return context_sums.reshape(N_HASH_BUCKETS, N_DIMENSIONS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def build_word_vectors(documents: DataFrame, seed: int) -> np.ndarray:
    """Build a unit vector per bucket, weighting its context vector and its index vector equally.

    The direction common to all context vectors is projected out first, since it only reflects frequent words.
    """
    context_vectors = compute_corpus_context_sums(documents, seed).astype(np.float32)
    common_direction = _l2_normalize(context_vectors.sum(axis=0))
    index_vectors = np.zeros_like(context_vectors)
    np.put_along_axis(index_vectors, *build_index_vectors(seed), axis=1)
    return _l2_normalize(
        _l2_normalize(
            context_vectors
            - np.outer(context_vectors @ common_direction, common_direction)
        )
        + _l2_normalize(index_vectors)
    )


def pool_features(text: bytes, word_vectors: np.ndarray) -> np.ndarray:
    """Pool a text's word vectors into `N_FEATURES` features. A text with no words gives all zeros.

    The features are the mean vector; for each of the `LAGS`, the mean cosine similarity and the mean of its eighth
    power, which is near 0 unless the two words are similar; the norm of the mean vector; and the log word count.
    """
    vector_sum = np.zeros(N_DIMENSIONS)
    similarity = np.zeros((len(LAGS), 2))
    n_words = 0
    for buckets, n_overlap in _iter_word_buckets(text, overlap=max(LAGS)):
        chunk_vectors = word_vectors.take(buckets, axis=0)
        vector_sum += np.einsum("wd->d", chunk_vectors[n_overlap:])
        n_words += len(buckets) - n_overlap
        for lag_index, lag in enumerate(LAGS):
            start = max(n_overlap, lag)
            cosines = np.einsum(
                "wd,wd->w", chunk_vectors[start:], chunk_vectors[start - lag : -lag]
            )
            similarity[lag_index] += (
                cosines.sum(),
                np.square(np.square(np.square(cosines, dtype=float))).sum(),
            )
    mean = vector_sum / (n_words + PRIOR_WORDS)
    similarity = similarity / (n_words + PRIOR_WORDS)
    return np.concatenate(
        [mean, similarity.ravel(), [np.linalg.norm(mean), np.log1p(n_words)]],
        dtype=np.float32,
    )
