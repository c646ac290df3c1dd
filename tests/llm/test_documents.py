"""Tests for filtering a corpus by verdicts and chunking long texts."""

import pytest
from pyspark.sql.functions import coalesce, col

from popstrata.llm import documents, text
from popstrata.llm.documents import (
    select_with_document_key,
    flag_candidate_matches,
    filter_by_verdicts,
)
from tests.comparison import collect_rows
from tests.llm.corpora import assert_same_documents, corpus, generate_prose


@pytest.mark.parametrize("sieve_words", [1, documents.SIEVE_WORDS])
def test_filter_by_verdicts_is_exact_for_any_prefilter_size(
    spark, cluster_like, monkeypatch, sieve_words
):
    monkeypatch.setattr(documents, "SIEVE_WORDS", sieve_words)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(300)] + [
        (None, "tied", "b"),
        (None, "tied", "a"),
    ]
    docs = corpus(spark, rows)
    keep_condition = coalesce(col("doc_id") % 3 == 0, col("source") == "b")
    assert_same_documents(
        filter_by_verdicts(
            docs, select_with_document_key(docs, keep_condition.alias("kept"))
        ),
        [*rows[:300:3], (None, "tied", "a")],
    )


def test_prefilter_flags_all_matches_with_few_false_positives(spark):
    docs = select_with_document_key(
        spark.range(5000).selectExpr("id AS doc_id", "'text' AS text")
    )
    candidate_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            flag_candidate_matches(docs, docs.filter("doc_id < 50")).filter(
                "is_suspect"
            )[["doc_id"]]
        )
    }
    assert set(range(50)) <= candidate_ids and len(candidate_ids) < 55


def test_chunks_cover_text_without_splitting_words(monkeypatch):
    monkeypatch.setattr(text, "STRETCH_BYTES", 16)
    full_text = f"{generate_prose(1, 200)} {'x' * 100}\n\n".encode()
    chunks = list(text.iter_text_chunks(full_text))
    assert len(chunks) > 20 and b"".join(chunks) == full_text
    assert [word for chunk in chunks for word in chunk.split()] == full_text.split()
