"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import random
import re

import pytest

from popstrata.llm import queries
from popstrata.llm.secret_scan import (
    DETECTORS,
    EXAMPLE,
    LIVE,
    PLACEHOLDER,
    find_candidates,
    scan_secrets,
)
from popstrata.sources.extracts import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    get_executed_plan,
    read_rows,
    write_corpus,
)

# Reference rules for the base detectors: (pattern, capture group of the secret, minimum secret length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def compute_reference_summary(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(span[1] == kind_index for span in spans)
        for kind_index in range(len(REFERENCE_RULES))
    )
    serialized_spans = ",".join(span[2] for span in spans)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def make_fuzz_documents() -> list[tuple]:
    rng = random.Random(4)
    # Random combinations of these fragments produce fake credentials.
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "to\u212aen",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "🌟é",
    ]
    parts += ["AKIA", "MADEUP00", "0123456789ab", "abc", "+/"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=40)), f"owner {doc_id % 3}")
        for doc_id in range(500)
    ]
    dense_row = (7, "é token=0123456789abcdef01234567 " * 5000, None)
    return [
        *rows,
        *rows[:20],
        (0, rows[0][1], "another owner"),
        dense_row,
        (8, "token=token: abcdefg"),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("rows", [make_fuzz_documents(), []], ids=["odd", "empty"])
def test_base_spans_match_reference_rules(spark, tmp_path, cluster_like, rows):
    result_df = queries.secrets_per_document(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert_rows(
        result_df.drop("n_live", "n_example"),
        [compute_reference_summary(*row[:2]) for row in rows],
    )


def test_query_matches_reference_on_sample_data(spark, large_dir):
    expected = [
        compute_reference_summary(*row[:2]) for row in read_rows(large_dir, "documents")
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.secrets_per_document(spark, large_dir).drop("n_live", "n_example"),
        expected,
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    rows = [
        (1, "🌟 Token = '0123456789abcdef01234567'", "ann"),
        (2, "password=short secret:MadeUp", "ann"),
    ]
    spans_by_doc = {1: "assign:2:35,hex:11:35", 2: "assign:15:28"}
    expected = [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in spans_by_doc.items()
    ]
    result_df = queries.secrets_per_document(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert_rows(result_df.select("doc_id", "spans", "base_sha256"), expected)


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    # Both tokens are fake.
    shared = "token=Zq81xLp0v3"
    private = "token=Hw72kMn5b9"
    rows = [
        (1, shared, "ann", "a"),
        (2, shared, "bob", "a"),
        (3, shared, None, None),
        (4, shared, None, None),
    ]
    rows += [(doc_id, private, "ann", f"fork {doc_id}") for doc_id in range(5, 10)]
    rows += [
        (10, "password: your_Password1", "ann", "a"),
        (11, "secret=aaaaaa1", "ann", "a"),
    ] * 2
    secrets_df = scan_secrets(
        literal_table(
            spark, rows, "doc_id bigint, text string, owner string, repository string"
        )
    )
    expected = [(doc_id, 3, 3, EXAMPLE) for doc_id in range(1, 5)] + [
        (doc_id, 1, 5, LIVE) for doc_id in range(5, 10)
    ]
    expected += [(10, 1, 1, PLACEHOLDER), (11, 1, 1, PLACEHOLDER)]
    assert_rows(
        secrets_df.select("doc_id", "n_owners", "n_repositories", "verdict"), expected
    )
    assert "Zq81xLp0v3" not in repr(collect_rows(secrets_df))


def test_additional_detectors_report_only_live_secrets(spark, tmp_path):
    # Fake credentials as (prefix, secret, suffix).
    cases = {
        "service": ("", "ghp_" + "MadeUp0Tok1n" * 2, " "),
        "jwt": ("Bearer ", "eyJMadeUp001.eyJMadeUp002.MadeUpSignature003", ""),
        "url": ("db://app:", "MadeUp7Pass", "@db.example/x"),
        "pem": (
            "-----BEGIN PRIVATE KEY-----\n",
            "MadeUp0Key\n" * 7 + "Z==",
            "\n-----END PRIVATE KEY-----",
        ),
    }
    rows = [
        (doc_id, "".join(parts), "ann") for doc_id, parts in enumerate(cases.values())
    ]
    rows += [
        (9, "db://app:Tutorial42@db.example", owner) for owner in ("ann", "bob", "cy")
    ]
    spans = [
        f"{kind}:{len(prefix)}:{len(prefix + secret)}"
        for kind, (prefix, secret, _) in cases.items()
    ]
    result_df = queries.secrets_per_document(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert_rows(
        result_df.select("doc_id", "spans"), [*enumerate(spans), *[(9, "")] * 3]
    )


def test_scan_ignores_extra_columns_and_uses_no_python_udfs(spark):
    documents_df = corpus(spark, [(None, "a token: Xy12ab34", None)])
    assert_rows(
        scan_secrets(documents_df, "source", "kind")["doc_id", "kind", "start", "end"],
        [(None, "assign", 9, 17)],
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(find_candidates(documents_df, "source", "kind", DETECTORS)),
    )
