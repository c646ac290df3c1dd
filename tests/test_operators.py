"""Test the distributed operators against brute-force results, using cluster-like query plans."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, spark_partition_id

from popstrata.operators import partners
from popstrata.operators.combine import lookup_join
from popstrata.operators.dedup import deduplicate_keep_first
from popstrata.operators.graph import connected_components, find_tree_roots
from popstrata.operators.ids import with_dense_id
from popstrata.operators.ordered import (
    OrderedGroups,
    count_before,
    max_before,
    min_after,
    sum_before,
)
from popstrata.operators.partners import page_rank
from popstrata.operators.quantiles import exact_quantiles, lower_median
from popstrata.operators.typos import one_edit_matches
from popstrata.session import session_settings
from popstrata.sources.extracts import literal_table
from tests import brute_force
from tests.comparison import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("cluster_like")


def test_deduplicate_keeps_first_row_unchanged(spark):
    rows = [
        (9, "a", 0.0),
        (2, "a", -0.0),
        (5, "A", 0.0),
        (7, None, None),
        (3, None, None),
    ]
    actual = sorted(
        collect_rows(
            deduplicate_keep_first(
                literal_table(spark, rows, "line_no bigint, `a b` string, x double"),
                "n",
            )
        )
    )
    assert actual == [(2, "a", 0.0, 2), (3, None, None, 2), (5, "A", 0.0, 1)]
    assert math.copysign(1, actual[0][2]) == -1


def test_ids_are_dense_for_any_position_distribution(spark):
    rng = random.Random(1)
    positions = {
        -(2**63),
        2**63 - 1,
        *range(65_500, 65_600),
        *(rng.randrange(-(2**62), 2**62) for _ in range(50)),
    }
    rows = [(position, rng.choice("ab")) for position in positions]
    result_df = with_dense_id(
        literal_table(spark, rows, "line_no bigint, side string"), "id", by=["side"]
    )
    expected = [
        (p, side, sum(s == side and q <= p for q, s in rows)) for p, side in rows
    ]
    assert_rows(result_df.select("line_no", "side", "id"), expected)


def test_ordered_scan_splits_skewed_group_into_slices(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), n, rng.randrange(100))
        for n in range(900)
    ]
    ordered = OrderedGroups(
        literal_table(spark, rows, "key string, n int, x int"), ["key"], ["-n"]
    )
    assert (
        max(Counter(collect_rows(ordered.rows.select("_slice"))).values())
        < len(rows) / 4
    )

    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in reversed(rows) if row[0] == key]
        xs = [x for _, _, x in group]
        prefix_sums = [0, *accumulate(xs)]
        for i, row in enumerate(group):
            before, after = xs[:i], xs[i + 1 :]
            expected.append(
                (
                    *row,
                    i,
                    prefix_sums[i],
                    max(before, default=None),
                    min(after, default=None),
                )
            )
    x = col("x")
    assert_rows(
        ordered.scan(
            a=count_before(), b=sum_before(x), c=max_before(x), d=min_after(x)
        ),
        expected,
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "hot": [rng.randrange(300) / 7 for _ in range(1000)],
        "one": [5.0],
        None: [1.0, 1.0, 2.0, 9.0],
    }
    rows = [(key, x) for key, xs in groups.items() for x in (*xs, None)] + [
        ("void", None)
    ]
    df = literal_table(spark, rows, "key string, x double")
    probabilities = {"low": 0.0, "q": 0.25, "p": 0.999}
    expected = [
        (key, *np.quantile(xs, list(probabilities.values())).tolist())
        for key, xs in groups.items()
    ]
    assert_rows(exact_quantiles(df, ["key"], "x", probabilities), expected)
    medians = [(key, sorted(xs)[(len(xs) - 1) // 2]) for key, xs in groups.items()]
    assert_rows(lower_median(df, ["key"], "x", "median"), medians)


def test_lookup_join_splits_skewed_key_across_partitions(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, NULL, id % 500) AS key", "md5(string(id))"
    )
    lookup_df = df.groupBy("key").count()
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_join_settings):
        joined_rows = collect_rows(
            lookup_join(df, lookup_df, "key").select("*", spark_partition_id())
        )
    skewed_rows = [
        (count, partition) for key, _, count, partition in joined_rows if key is None
    ]
    assert len(joined_rows) == 60_000 and {count for count, _ in skewed_rows} == {
        20_000
    }
    assert len({partition for _, partition in skewed_rows}) > 2


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_handles_long_chain_star_and_isolated_nodes(
    spark, links_per_task
):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(2000, 2000), (2001, 2002)]
    )
    nodes = {node for edge in edges for node in edge} | {3000}
    components_df = connected_components(
        literal_table(spark, [(node,) for node in nodes], "id int"),
        literal_table(spark, [*edges, (3000, None)], "node int, neighbour int"),
        "id",
        links_per_task,
    )
    members = collect_rows(components_df.groupBy("component").agg(collect_list("id")))
    assert sorted(sorted(ids) for _, ids in members) == sorted(
        map(sorted, set(brute_force.components(nodes, edges).values()))
    )


def test_find_tree_roots_handles_deep_trees_and_cycles(spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        100: 100,
        101: 100,
        200: 201,
        201: 202,
        202: 200,
        300: None,
    }
    roots_df = find_tree_roots(
        literal_table(spark, list(parents.items()), "node int, parent int")
    )
    assert_rows(
        roots_df,
        [(node, *brute_force.find_root_and_depth(node, parents)) for node in parents],
    )


def test_page_rank_on_memberships_matches_pairwise_graph(spark):
    teams = ["ab", "ab", "ac", "adef", "gh"]
    rows = [
        (team_id, member, len(team), 1)
        for team_id, team in enumerate(teams)
        for member in team
    ]
    memberships_df = literal_table(
        spark, rows, "team int, member string, size int, weight int"
    )
    expected = brute_force.compute_page_rank(
        brute_force.count_shared_teams(teams), iterations=5
    )
    assert_rows(page_rank(memberships_df, iterations=5, damping=0.85), expected.items())


def test_large_overlapping_teams_are_not_expanded_into_pairs(spark, monkeypatch):
    teams = [range(2000), range(1000, 3000), range(2999, 3001)]
    rows = [
        (team_id, member, len(team))
        for team_id, team in enumerate(teams)
        for member in team
    ]
    original_cohorts_met = partners.cohorts_met
    membership_counts = []

    def spy_on_cohorts_met(memberships_df, largest):
        membership_counts.append(memberships_df.count())
        return original_cohorts_met(memberships_df, largest)

    monkeypatch.setattr(partners, "cohorts_met", spy_on_cohorts_met)
    partner_counts_df = partners.count_partners(
        literal_table(spark, rows, "team int, member int, size int")
    )
    expected = [1999] * 1000 + [2999] * 1000 + [1999] * 999 + [2000, 1]
    assert_rows(partner_counts_df, enumerate(expected))
    assert membership_counts == [7]


def test_one_edit_matches_finds_each_match_exactly_once(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("ab🌟", k=rng.randint(4, 6))) for _ in range(400)}
    words = sorted(
        words
        | {
            "x" * length + suffix
            for length in (61, 62, 63, 64, 900)
            for suffix in ("", "a", "ab")
        }
    )
    names, targets = words[::2], words[1::2]
    matches = {
        name: [
            target for target in targets if brute_force.is_one_edit_apart(name, target)
        ]
        for name in names
    }
    dfs = (
        literal_table(spark, [(word,) for word in subset], "name string")
        for subset in (names, targets)
    )
    assert_rows(
        one_edit_matches(*dfs),
        [(name, min(hits), len(hits)) for name, hits in matches.items() if hits],
    )
