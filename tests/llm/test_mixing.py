"""Tests for source mixing: target allocation, shard sampling, permutations and output blocks."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from popstrata.llm import queries
from popstrata.llm.mixing import Mix, allocate_capped_targets
from popstrata.llm.permutation import permute
from popstrata.llm.shard_draws import ShardSampler
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import corpus, make_edge_case_documents, read_rows, write_corpus


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    """Allocate targets by weight, redistributing the excess until none exceeds three times its source size."""
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                name: 3.0 * sizes[name]
                for name, share in shares.items()
                if share > 3 * sizes[name]
            }
        ):
            return shares | capped
        capped |= newly_capped


def test_redistributes_excess_from_capped_sources_by_weight():
    assert allocate_capped_targets([10, 50, 940, 0], [3, 2, 1, 5], 1000, 3) == [
        30,
        150,
        820,
        0,
    ]
    assert allocate_capped_targets([100, 100, 100], [1, 3, 0], 200, 3) == [50, 150, 0]
    assert allocate_capped_targets([10, 20], [1, 1], 1000, 2) == [20, 40]
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_targets([10], [-1], 10, 3)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_each_key_selects_a_permutation(size):
    orders = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert (
        size < 64
        or orders[0] != orders[1]
        and abs(np.corrcoef(orders[0], range(size))[0, 1]) < 0.35
    )


def test_shard_sampling_meets_quotas_with_multinomial_variance():
    sizes = np.array([900_003, 50_001, 0, 7, 400_000])
    quotas = np.array([500_000, 150_003, 0, 16, 350_001])
    sampler = ShardSampler(sizes, quotas, block_words=10, shard_blocks=200, seed=3)
    slots = pa.Table.from_batches(
        [shard for n in range(sampler.n_series) for shard in sampler.series(n)]
    ).to_pandas()
    assert sampler.n_series > 1 and not slots.duplicated(["shard", "slot"]).any()
    assert slots.groupby("source_no").n_words.sum().to_dict() == {
        0: 500_000,
        1: 150_003,
        3: 16,
        4: 350_001,
    }
    assert slots.groupby("shard").size().between(199, 201).all()

    block_usage = slots.groupby(["source_no", "block"]).size()
    assert set(block_usage[0]) == {1} and set(block_usage[1]) == {3}
    assert 0.45 < block_usage[0].index.to_numpy().mean() / 90_000 < 0.55
    counts = slots[slots.source_no == 0].groupby("shard").size()
    assert counts.var() == pytest.approx(200 * 0.5 * 0.5, rel=0.25)


def assert_meets_targets(usage: list[tuple], rows: list[tuple]) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    targets = compute_capped_targets(
        sizes, {name: i % 3 + 1 for i, name in enumerate(names)}
    )
    expected = [
        (doc_id, len((text or "").encode().split()), sizes[name], targets[name])
        for doc_id, text, name in rows
    ]
    assert sorted((row[:4] for row in usage), key=repr) == [
        pytest.approx(row) for row in sorted(expected, key=repr)
    ]
    for _, size, _, _, n_sampled, source in usage:
        assert 0 <= n_sampled <= 3 * size
        sampled_counts[source] += n_sampled
    assert all(
        abs(sampled_counts[name] - target) <= 0.5 for name, target in targets.items()
    )


def test_source_mix_on_sample_data(spark, small_dir, cluster_like):
    assert_meets_targets(
        collect_rows(queries.source_mix(spark, small_dir)),
        read_rows(small_dir, "documents"),
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), [(1, None, "a")], []],
    ids=["odd", "no words", "empty"],
)
def test_source_mix_on_edge_cases(spark, tmp_path, rows):
    assert_meets_targets(
        collect_rows(queries.source_mix(spark, write_corpus(tmp_path, documents=rows))),
        rows,
    )


def make_numbered_word_documents() -> list[tuple]:
    """Return documents whose words encode their doc ID and position, with skewed sources and one duplicate row."""
    rows = [
        (
            n,
            "\t ".join(f"{n}é{pos}" for pos in range(n * 7 % 45)),
            "small" if n % 5 else "hot",
        )
        for n in range(20)
    ]
    return [
        *rows,
        rows[1],
        *(
            (n, " ".join(f"{n}é{pos}" for pos in range(30)), "hot")
            for n in range(20, 70)
        ),
    ]


def test_block_contents_match_reported_usage(spark, cluster_like):
    rows = make_numbered_word_documents()
    mix = Mix(
        corpus(spark, rows), {"hot": 1, "small": 1}, block_words=16, shard_blocks=8
    )
    blocks = collect_rows(mix.blocks())
    actual = Counter()
    expected = Counter()
    for _, _, source, n_words, doc_ids, text in blocks:
        assert n_words == len(text.split()) <= 16
        for doc_id, passage in zip(doc_ids, text.split("\n\n"), strict=True):
            assert any(
                row[0] == doc_id and passage in row[1] and row[2] == source
                for row in rows
            )
            actual[doc_id] += len(passage.split())
    for doc_id, n_sampled in collect_rows(mix.usage().select("doc_id", "taken")):
        expected[doc_id] += n_sampled
    assert actual == expected and sum(block[3] < 16 for block in blocks) <= 5
    sources_by_shard = defaultdict(set)
    for shard, _, source, *_ in blocks:
        sources_by_shard[shard].add(source)
    assert sum(len(sources) == 2 for sources in sources_by_shard.values()) > 0.8 * len(
        sources_by_shard
    )


def test_mix_depends_on_seed_but_not_row_order(spark):
    def build_blocks(rows: list[tuple], seed: int):
        return Mix(
            corpus(spark, rows), {"hot": 1}, total_words=500, block_words=16, seed=seed
        ).blocks()

    baseline = collect_rows(build_blocks(make_numbered_word_documents(), seed=1))
    assert {block[2] for block in baseline} == {"hot"} and sum(
        block[3] for block in baseline
    ) == 500
    assert_rows(build_blocks(make_numbered_word_documents()[::-1], seed=1), baseline)
    assert sorted(
        collect_rows(build_blocks(make_numbered_word_documents(), seed=2))
    ) != sorted(baseline)
