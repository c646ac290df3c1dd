"""Tests for the five pipeline stages on a synthetic corpus with low-quality text, duplicates and benchmark passages."""

import pytest

import corpus_pipeline
from popstrata.llm.stage_log import StageLog
from popstrata.session import stored
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)

CLEAN_DOCUMENTS = [
    (
        n,
        generate_prose(n, 3000 if n == 1 else 40 + n),
        "hot" if n % 2 else f"source {n % 3}",
    )
    for n in range(90)
]
BENCHMARK_ITEM = generate_prose(999, 25)
# Documents that each filtering stage must remove, in stage order.
INJECTED_DOCUMENTS = [
    [
        (100 + n, "!! ".join(generate_prose(n, 50).upper().split()), "hot")
        for n in range(20)
    ],
    [
        (200, CLEAN_DOCUMENTS[0][1].replace(" ", "\n "), "hot"),
        (201, CLEAN_DOCUMENTS[2][1], "hot"),
    ],
    [(300, CLEAN_DOCUMENTS[1][1] + " And one more.", "source 0")],
    [
        (
            400,
            f"{generate_prose(400, 50)} {BENCHMARK_ITEM} {generate_prose(401, 50)}",
            "hot",
        )
    ],
]
LABELS = [(row[0], 1) for row in CLEAN_DOCUMENTS] + [
    (row[0], 0) for row in INJECTED_DOCUMENTS[0]
]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rows = CLEAN_DOCUMENTS + sum(INJECTED_DOCUMENTS, [])
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=LABELS, benchmark=[(1, BENCHMARK_ITEM)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stored(stage(spark, docs, data_dir))
        assert_rows(
            docs, CLEAN_DOCUMENTS + sum(INJECTED_DOCUMENTS[stage_index + 1 :], [])
        )

    blocks = collect_rows(
        corpus_pipeline.run(spark, data_dir).select("n_words", "doc_ids")
    )
    assert (
        abs(
            sum(n_words for n_words, _ in blocks)
            - sum(len(row[1].split()) for row in CLEAN_DOCUMENTS)
        )
        <= 2
    )
    assert {doc_id for _, doc_ids in blocks for doc_id in doc_ids} <= {
        row[0] for row in CLEAN_DOCUMENTS
    }


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    rows = make_edge_case_documents()
    docs = corpus(spark, rows)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, data_dir))
    n_words = sum(len(text.encode().split()) for text in {row[1] or "" for row in rows})
    assert (
        abs(
            sum(len(text.encode().split()) for (text,) in collect_rows(docs[["text"]]))
            - n_words
        )
        <= 3
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(tmp_path, documents=CLEAN_DOCUMENTS)
    work_dir = str(tmp_path / "work")
    started_stages = []

    def resume(**conditions: str):
        def make_filter_stage(name: str):
            return name, lambda _, docs, __: started_stages.append(name) or docs.filter(
                conditions[name]
            )

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_filter_stage, conditions))
        )
        return corpus_pipeline.resume(spark, data_dir, work_dir)

    with pytest.raises(Exception, match="Stopped by the test"):
        resume(few="doc_id < 10", even="raise_error('Stopped by the test.') IS NULL")
    for _ in range(2):
        assert_rows(
            resume(few="doc_id < 10", even="doc_id % 2 = 0"), CLEAN_DOCUMENTS[:10:2]
        )
    assert StageLog(spark, work_dir, data_dir).row_counts() == [
        ("few", 10),
        ("even", 5),
    ]
    assert_rows(resume(few="doc_id < 10", none="false", even="doc_id % 2 = 0"), [])
    assert started_stages == ["few", "even", "even", "none", "even"]
    with pytest.raises(ValueError, match="holds the results for"):
        StageLog(spark, work_dir, str(tmp_path / "another corpus"))


def test_empty_corpus_produces_no_blocks(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(tmp_path)), [])
