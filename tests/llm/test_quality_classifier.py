"""Tests for the quality classifier. Low-quality examples are deliberately corrupted synthetic prose."""

import zlib

import numpy as np
import pytest

from popstrata.llm import network, queries, random_indexing, text
from popstrata.llm.quality_classifier import QualityClassifier, sample_training_rows
from popstrata.sources.extracts import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    assert_same_documents,
    corpus,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int) -> str:
    words = generate_prose(seed, 60).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:3] * 25)),
    ][seed % 3]


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    scores = {
        doc_id: rest
        for doc_id, *rest in collect_rows(queries.quality_scores(spark, large_dir))
    }
    assert len(scores) == len(read_rows(large_dir, "documents"))
    for doc_id, (held_out, score, predicted) in scores.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labels = read_rows(large_dir, "labels")
    label, score = np.array(
        [
            (quality, scores[doc_id][1])
            for doc_id, quality in labels
            if scores[doc_id][0]
        ]
    ).T
    assert (
        np.mean(score[label == 1] >= 0.5) > 0.99
        and np.mean(score[label == 0] < 0.5) > 0.95
    )
    assert (
        abs(score.mean() - label.mean()) < 0.01 and np.mean((score - label) ** 2) < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [
        (n, generate_prose(n, 60) if n % 4 else generate_low_quality_text(n))
        for n in range(60)
    ]

    def compute_scores(held_out_label: int) -> list[tuple]:
        labels = [
            (
                n,
                (
                    held_out_label
                    if zlib.crc32(str(n).encode()) % 3 == 1
                    else int(n % 4 > 0)
                ),
            )
            for n in range(60)
        ]
        (data_dir := tmp_path / str(held_out_label)).mkdir()
        return sorted(
            collect_rows(
                queries.quality_scores(
                    spark, write_corpus(data_dir, documents=documents, labels=labels)
                )
            )
        )

    assert compute_scores(0) == compute_scores(1)


def test_scores_edge_cases_and_drops_low_quality_documents(spark):
    training_rows = [
        (
            100 + n,
            generate_prose(100 + n, 5 + n) if n % 4 else generate_low_quality_text(n),
        )
        for n in range(120)
    ]
    labels = literal_table(
        spark, [(100 + n, int(n % 4 > 0)) for n in range(120)], LABELS_SCHEMA
    )
    classifier = QualityClassifier.fit(
        corpus(spark, training_rows + make_edge_case_documents()), labels
    )

    scores = collect_rows(classifier.score(corpus(spark, make_edge_case_documents())))
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[2] == dict(scores)[3]
    high_quality_rows = make_edge_case_documents()[:6]
    low_quality_rows = [
        (1, generate_low_quality_text(501)),
        (None, generate_low_quality_text(502)),
        (7, generate_prose(1, 80) + f" {generate_low_quality_text(501)}" * 1000),
    ]
    assert_same_documents(
        classifier.accepted(corpus(spark, high_quality_rows + low_quality_rows)),
        high_quality_rows,
    )


@pytest.mark.parametrize(
    ("documents", "labels", "expected"),
    [
        ([(None, "a")], [], [(None, False, 0.5, 1)]),
        ([(0, None)], [(0, 1)], [(0, False, 2 / 3, 1)]),
        ([], [(0, 1)], []),
    ],
    ids=["no labels", "one kind of label", "no documents"],
)
def test_falls_back_to_smoothed_prior_without_both_classes(
    spark, tmp_path, documents, labels, expected
):
    assert_rows(
        queries.quality_scores(
            spark, write_corpus(tmp_path, documents=documents, labels=labels)
        ),
        expected,
    )


def test_training_sample_is_bounded_and_excludes_invalid_labels(spark):
    documents = corpus(spark, [(n, "text") for n in [None, *range(50)]])
    invalid_labels = [(None, 1), (0, None), (1, 0), (1, 1), (2, 7), (999, 1)]
    labels = literal_table(
        spark,
        [*invalid_labels, (3, 0), (3, 0), (3, None), *((n, 1) for n in range(4, 50))],
        LABELS_SCHEMA,
    )
    full_sample = sample_training_rows(documents, labels, 1000, seed=0).select(
        "doc_id", "quality"
    )
    assert_rows(full_sample, [(3, 0), *((n, 1) for n in range(4, 50))])
    assert sample_training_rows(documents, labels, 10, seed=0).count() == 10


def row_of(word: str) -> int:
    return zlib.crc32(word.encode()) % random_indexing.N_HASH_BUCKETS


def test_context_vectors_sum_adjacent_index_vectors_across_corpus(spark):
    texts = [
        generate_prose(n, 30).replace(",", " ,").replace(".", " .") for n in range(12)
    ] + ["", "alone"]
    index_vectors = np.zeros(
        (random_indexing.N_HASH_BUCKETS, random_indexing.N_DIMENSIONS), int
    )
    np.put_along_axis(index_vectors, *random_indexing.build_index_vectors(5), axis=1)
    expected = np.zeros_like(index_vectors)
    for words in map(str.split, texts):
        for left, right in zip(map(row_of, words), map(row_of, words[1:])):
            expected[left] += index_vectors[right]
            expected[right] += index_vectors[left][::-1]
    assert np.array_equal(
        random_indexing.compute_corpus_context_sums(
            corpus(spark, list(enumerate(texts))), 5
        ),
        expected,
    )


def test_features_and_context_sums_are_independent_of_chunk_size(monkeypatch):
    sample = generate_prose(1, 500).encode()
    vectors = np.random.default_rng(0).normal(
        0, 1 / 8, (random_indexing.N_HASH_BUCKETS, random_indexing.N_DIMENSIONS)
    )
    pooled = random_indexing.pool_features(sample, vectors)
    sums = random_indexing.compute_context_sums([sample], 0)
    monkeypatch.setattr(text, "STRETCH_BYTES", 3)
    assert random_indexing.pool_features(sample, vectors) == pytest.approx(
        pooled, abs=1e-6
    )
    assert np.array_equal(random_indexing.compute_context_sums([sample], 0), sums)


def test_network_learns_xor_and_is_calibrated_under_label_noise():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (6000, 2))
    true_labels = features[:, 0] * features[:, 1] > 0
    noisy_labels = (true_labels ^ (rng.random(len(true_labels)) < 0.1)).astype(int)
    scores = network.fit_network(features[:3000], noisy_labels[:3000]).probabilities(
        features[3000:]
    )
    assert np.mean((scores >= 0.5) == true_labels[3000:]) > 0.93
    # Log loss is 0.69 at chance; even an optimal model gets 0.33 because of the flipped labels.
    assert -np.log(np.where(noisy_labels[3000:], scores, 1 - scores)).mean() < 0.45


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)
