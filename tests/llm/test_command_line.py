"""Tests for the corpus job CLI. The texts and archives are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from popstrata.llm.__main__ import JOBS, main
from popstrata.sources.storage import MissingInputError
from tests.comparison import assert_rows
from tests.llm.corpora import write_corpus


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_deduplicates_against_previous_crawl(spark, tmp_path, tmp_path_factory):
    crawls = {
        "first": [(5, "old text", "web")],
        "second": [(1, "old \n text", "web"), (2, "new text", "web")],
    }
    for name, documents in crawls.items():
        input_dir = write_corpus(tmp_path_factory.mktemp(name), documents=documents)
        main(
            [
                "exact_copies",
                input_dir,
                str(tmp_path / name),
                "--index-path",
                str(tmp_path / "index"),
            ]
        )
    report = spark.read.parquet(str(tmp_path / "second"))
    assert_rows(
        report.select("doc_id", "keep_id", "kept"), [(1, 5, False), (2, 2, True)]
    )


def test_reports_replica_with_missing_files(spark, tmp_path):
    for name in "abc":
        (tmp_path / "replicas" / name).mkdir(parents=True)
    for name in "ab":
        (tmp_path / "replicas" / name / "x.warc").write_bytes(
            b"WARC/1.0\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        )
    main(["replica_findings", str(tmp_path / "replicas"), str(tmp_path / "report")])
    report = spark.read.parquet(str(tmp_path / "report"))
    assert_rows(
        report.select("replica", "archive", "finding", "repair_from"),
        [("c", "x.warc", "missing", "a")],
    )
    with pytest.raises(MissingInputError):
        main(
            [
                "replica_findings",
                str(tmp_path / "replicas" / "a"),
                str(tmp_path / "other"),
            ]
        )


def test_does_not_overwrite_existing_output_dir(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["url_verdicts", write_corpus(tmp_path), str(tmp_path)])
