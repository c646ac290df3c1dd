"""Tests for SimHash and the Gray-order index against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from popstrata.llm import gray_index, queries
from popstrata.llm.simhash import (
    connect_fingerprints,
    drop_near_duplicates,
    group_near_duplicates,
    sort_by_gray_rank,
)
from popstrata.sources.extracts import literal_table
from tests.brute_force import components
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    assert_same_documents,
    corpus,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    write_corpus,
)


def compute_reference_simhash(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_groups(fingerprints, max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )


def generate_fingerprints(seed: int) -> list[int]:
    """Generate chains with 1-6 random bit flips per step, a cluster sharing its upper 32 bits, and boundary values."""
    rng = random.Random(seed)
    fingerprints = {0, 15, 2**63, 2**64 - 1}
    for _ in range(120):
        value = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    return sorted(
        fingerprints | {0xC0FFEE00 << 32 | rng.getrandbits(22) << 5 for _ in range(500)}
    )


def signed(fingerprints: list[int]) -> list[tuple[int]]:
    return [(value - (value >> 63 << 64),) for value in fingerprints]


def sorted_by_gray_rank(fingerprints: list[int]) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return values[np.argsort(gray_index.gray_ranks(values))]


def test_neighbours_in_gray_order_differ_in_one_bit():
    ordered = sorted_by_gray_rank(list(range(256)))
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


def test_spark_gray_order_matches_numpy(spark):
    values = generate_fingerprints(1)
    sorted_df = sort_by_gray_rank(
        literal_table(spark, signed(values), "fingerprint bigint"), [0]
    )
    assert collect_rows(sorted_df[["bits"]]) == signed(
        sorted_by_gray_rank(values).tolist()
    )


def test_index_node_stores_exactly_the_shared_bits():
    (mask,), (pattern,) = gray_index.build_levels(
        np.array([0b1100, 0b1101, 0b1001], np.uint64)
    )[-1]
    assert (int(~mask), int(pattern)) == (0b0101, 0b1000)


@pytest.mark.parametrize("max_distance", [0, 2, 4])
def test_single_page_search_matches_brute_force(max_distance):
    page = sorted_by_gray_rank(generate_fingerprints(2))
    leaders = gray_index.find_leaders(page, max_distance, key_bits=0)
    groups = {frozenset(page[leaders == leader].tolist()) for leader in set(leaders)}
    assert groups == set(
        find_near_duplicate_groups(page.tolist(), max_distance).values()
    )


def test_search_prunes_subtrees(monkeypatch):
    rng = random.Random(5)
    expand = gray_index._child_pairs
    comparison_counts = []
    page = sorted_by_gray_rank([rng.getrandbits(64) for _ in range(20_000)])

    def count_and_expand(left, right, n_children):
        comparison_counts.append(len(left))
        return expand(left, right, n_children)

    monkeypatch.setattr(gray_index, "_child_pairs", count_and_expand)
    gray_index.find_leaders(page, max_distance=2, key_bits=0)
    assert sum(comparison_counts) * gray_index.FAN_OUT**2 < 0.1 * len(page) ** 2 / 2


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(4, 64), (2, 100_000), (0, 64)]
)
def test_components_match_brute_force_across_page_boundaries(
    spark, cluster_like, max_distance, page_size
):
    values, groups = generate_fingerprints(3), {}
    fingerprints_df = literal_table(spark, signed(values), "fingerprint bigint")
    for value, component in collect_rows(
        connect_fingerprints(fingerprints_df, max_distance, page_size)
    ):
        groups.setdefault(component, set()).add(value % 2**64)
    assert set(map(frozenset, groups.values())) == set(
        find_near_duplicate_groups(values, max_distance).values()
    )


def compute_expected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_reference_simhash(row[1]) for row in rows]
    groups = find_near_duplicate_groups(fingerprints, 4)

    def get_min_doc_id(value: int) -> int | None:
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[value] and row[0] is not None
        ]
        return min(ids, default=None)

    return [
        (row[0], f"{value:016x}", get_min_doc_id(value))
        for row, value in zip(rows, fingerprints)
    ]


def test_query_matches_reference_on_sample_data(spark, small_dir):
    assert_rows(
        queries.near_copies(spark, small_dir),
        compute_expected_components(read_rows(small_dir, "documents")),
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_query_matches_reference_on_edge_cases(spark, tmp_path, rows):
    assert_rows(
        queries.near_copies(spark, write_corpus(tmp_path, documents=rows)),
        compute_expected_components(rows),
    )


def test_shingles_span_chunk_boundaries_in_long_text(spark):
    texts = [(" " * 300_000).join(words) for words in ("ab", "abcde")]
    for n_words in (1, 3):
        groups_df = group_near_duplicates(
            corpus(spark, list(enumerate(texts))), shingle_words=n_words, max_distance=0
        )
        assert_rows(
            groups_df[["fingerprint"]],
            signed([compute_reference_simhash(text, n_words) for text in texts]),
        )


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_prose(9, 3000)
    rows = make_edge_case_documents()
    extended = f"{original} Thanks for reading this, and see you soon."
    near_duplicates = [
        (21, extended),
        (20, original),
        (22, original.replace("the", "THE")),
    ]
    assert compute_reference_simhash(extended) != compute_reference_simhash(original)
    expected = [near_duplicates[1], *(rows[index] for index in (0, 2, 4, 6, 9, 10, 11))]
    assert_same_documents(
        drop_near_duplicates(corpus(spark, rows + near_duplicates)), expected
    )
