"""Tests for the positional index and benchmark decontamination, checked against a brute-force scan."""

import random
import re

import pytest

from popstrata.llm import queries
from popstrata.llm.decontamination import build_contamination_report, drop_contaminated
from popstrata.llm.positional_index import MAX_BROADCAST_TERMS, PositionalIndex
from popstrata.sources.extracts import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    assert_matches_definition,
    assert_same_documents,
    corpus,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)


def benchmark(spark, *items: tuple):
    return with_conflicting_columns(
        literal_table(spark, items, "item_id bigint, text string")
    )


def find_phrase_occurrences(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple]:
    occurrences = []
    for start in range(len(words)):
        windows = [
            words[start + offset : start + offset + slop + 1]
            for offset in range(len(phrase))
        ]
        if phrase and all(term in window for term, window in zip(phrase, windows)):
            shifts = [window.index(term) for term, window in zip(phrase, windows)]
            if min(shifts) == 0:
                occurrences.append(
                    (start, start + max(map(sum, enumerate(shifts))) + 1, max(shifts))
                )
    return occurrences


@pytest.mark.parametrize(
    ("slop", "max_broadcast_terms"), [(0, MAX_BROADCAST_TERMS), (2, 0)]
)
def test_persisted_index_finds_all_occurrences(
    spark, tmp_path, cluster_like, slop, max_broadcast_terms
):
    rng = random.Random(2)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(60)) for _ in range(40)
    ]
    phrases = [
        rng.choices("abcde", [4, 3, 3, 2, 1], k=rng.randint(1, 7)) for _ in range(40)
    ] + [[], ["a", "absent"]]
    PositionalIndex.build(
        corpus(spark, list(enumerate(map(" ".join, texts)))), str(tmp_path / "index")
    )

    index = PositionalIndex(spark, str(tmp_path / "index"), max_broadcast_terms)
    matches = index.search(
        literal_table(
            spark, list(enumerate(phrases)), "phrase_id int, words array<string>"
        ),
        slop,
    )
    expected = [
        (doc_id, phrase_id, *occurrence)
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for occurrence in find_phrase_occurrences(words, phrase, slop)
    ]
    assert_rows(
        matches.select("doc_id", "phrase_id", "start", "end", "slack"), expected
    )


def test_postings_cover_all_words_and_are_sorted_by_term(spark):
    index = PositionalIndex.build(
        corpus(spark, [(1, "To be, or NOT_to bÉ"), (2, "BE")]).coalesce(1)
    )
    postings = collect_rows(
        index.postings.dropna(subset="term").select("term", "doc_id", "position")
    )
    words = [
        ("to", 1, 0),
        ("be", 1, 1),
        ("or", 1, 2),
        ("not", 1, 3),
        ("to", 1, 4),
        ("bÉ", 1, 5),
        ("be", 2, 0),
    ]
    assert_rows(
        literal_table(spark, words, "w string, d int, p int").selectExpr(
            "xxhash64(w)", "d", "p"
        ),
        postings,
    )
    assert postings == sorted(postings, key=lambda posting: posting[0])


def test_passage_with_inserted_word_matches_only_with_slop(spark):
    texts = ["x a b c d e x", "a b x c d", "a b c d x x a b c d", "d c b a"]
    index = PositionalIndex.build(corpus(spark, list(enumerate(texts))))
    items = benchmark(spark, (7, "A b, c. d e"))
    for slop, n_hits in ((0, [5, 0, 8, 0]), (1, [5, 5, 8, 0])):
        report = build_contamination_report(index, items, window_words=4, slop=slop)
        expected = [
            (doc_id, n_hit, ["7"] if n_hit else [])
            for doc_id, n_hit in enumerate(n_hits)
        ]
        assert_rows(report.select("doc_id", "n_hit", "item_ids"), expected)


def make_edge_case_items() -> list[tuple]:
    """Return overlapping, duplicate, short, empty and null-ID benchmark items, plus the long document's tail."""
    first_words = generate_prose(1, 80).split()
    long_words = generate_prose(4, 90_000).split()
    passages = [
        (10, first_words[5:30]),
        (9, first_words[20:31]),
        (9, first_words[20:31]),
        (9, first_words[60:63]),
        (2, long_words[-12:]),
    ]
    items = [
        (item_id, " ".join(words).replace("the", "THE")) for item_id, words in passages
    ]
    return [
        *items,
        (None, "one"),
        (3, None),
        (4, "?!"),
        (5, "éa"),
        (6, " ".join(first_words[:9]) + " absent"),
    ]


def test_benchmark_overlap_on_sample_data(spark, small_dir, cluster_like):
    assert_matches_definition(queries.benchmark_overlap, spark, small_dir)


@pytest.mark.parametrize(
    "tables",
    [
        {"documents": make_edge_case_documents(), "benchmark": make_edge_case_items()},
        {"benchmark": make_edge_case_items()},
        {"documents": [(1, "a")]},
    ],
    ids=["odd", "no documents", "no items"],
)
def test_benchmark_overlap_on_edge_cases(spark, tmp_path, tables):
    assert_matches_definition(
        queries.benchmark_overlap, spark, write_corpus(tmp_path, **tables)
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = make_edge_case_documents()
    items = benchmark(spark, (1, re.sub("[,.]", " -", generate_prose(1, 80))))
    clean_rows = [row for row in rows if row[1] != generate_prose(1, 80)]
    assert_same_documents(drop_contaminated(corpus(spark, rows), items), clean_rows)
