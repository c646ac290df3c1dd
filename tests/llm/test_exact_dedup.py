"""Tests for exact deduplication with the persistent digest index."""

import re

import pytest

from popstrata.llm import queries
from popstrata.llm.exact_dedup import DigestIndex, text_digest, filter_unseen_digests
from popstrata.sources.storage import Journal
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    assert_matches_definition,
    assert_same_documents,
    corpus,
    make_edge_case_documents,
    get_executed_plan,
    write_corpus,
)

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_exact_copies_on_sample_data(spark, small_dir, cluster_like):
    assert_matches_definition(queries.exact_copies, spark, small_dir)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_exact_copies_on_edge_cases(spark, tmp_path, rows):
    assert_matches_definition(
        queries.exact_copies, spark, write_corpus(tmp_path, documents=rows)
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    rows = [
        (5, "a b"),
        (3, "a\t\r\n b"),
        (4, " a b"),
        (6, "A b"),
        (7, "a\xa0b"),
        (None, "a  b"),
        (9, None),
        (8, ""),
    ]
    expected = [
        (5, 3, 3, False),
        (3, 3, 3, True),
        (None, 3, 3, False),
        (9, 8, 2, False),
        (8, 8, 2, True),
    ]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (4, 6, 7)]
    assert_rows(
        DigestIndex(spark).add(corpus(spark, rows))[DEDUP_RESULT_COLUMNS], expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = make_edge_case_documents()
    expected = [rows[i] for i in (0, 2, 4, 6, 8, 9, 10, 11)]
    assert_same_documents(DigestIndex(spark).deduplicate(corpus(spark, rows)), expected)


def test_add_deduplicates_across_batches_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "it's an index")
    first_batch = corpus(spark, [(5, "old"), (6, "also old")])
    second_batch = corpus(spark, [(1, "old"), (6, "also old"), (8, "new"), (7, "new")])
    DigestIndex(spark, path, n_buckets=3).add(first_batch, "monday")

    def fail_append(*_):
        raise OSError("Stopped by the test.")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="Stopped by the test"
    ):
        patch.setattr(Journal, "append", fail_append)
        DigestIndex(spark, path).add(corpus(spark, [(0, "new")]), "never committed")

    for _ in range(2):
        verdicts = DigestIndex(spark, path, n_buckets=5).add(second_batch, "tuesday")
        assert_rows(
            verdicts[DEDUP_RESULT_COLUMNS],
            [(1, 5, 1, False), (6, 6, 1, False), (7, 7, 2, True), (8, 7, 2, False)],
        )
    with DigestIndex(spark, path).as_table() as table_name:
        assert_rows(
            spark.table(table_name).select("keep_id", "batch"),
            [(5, "monday"), (6, "monday"), (7, "tuesday")],
        )
    assert not spark.catalog.tableExists(table_name)


def test_index_is_sorted_within_buckets_and_not_shuffled(spark, cluster_like):
    documents = spark.range(200).selectExpr("id AS doc_id", "string(id) AS text")
    index = DigestIndex(spark, n_buckets=4)
    index.add(documents.filter("doc_id < 150"), "first")
    index.add(documents, "second")
    assert len(index.compact()) == 2
    with index.as_table() as table_name:
        entries = spark.table(table_name)
        plan = get_executed_plan(
            filter_unseen_digests(
                documents.select(text_digest().alias("digest")), entries
            )
        )
        assert (
            re.search("SortMergeJoin .*LeftAnti", plan)
            and "Bucketed: true" in plan
            and plan.count("Exchange") == 1
        )
        digests_per_file = [
            collect_rows(spark.read.parquet(file)[["digest"]])
            for file in entries.inputFiles()
        ]
    assert sum(map(len, digests_per_file)) == 200
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
