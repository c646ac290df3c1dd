"""Graph algorithms as iterative joins. Partial aggregation and `lookup_join` handle skew from high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from popstrata.operators.combine import lookup_join
from popstrata.operators.contraction import elect_leaders
from popstrata.session import scratch_folder, materialize_and_count, stored

LINKS_PER_TASK = 250_000


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges (``node``, ``neighbour``), excluding self-loops."""
    valid_edges = edges.filter("node != neighbour")
    return valid_edges.selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    ).distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, key: str, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``component`` to ``nodes``: the ``key`` of one representative node in each connected component.

    Randomised contraction (Bögeholz, Brand and Todor, 2020): nodes are merged into leaders until no edges
    remain. The graph shrinks by a constant factor per iteration, so even a path graph takes O(log n) iterations.
    """
    with scratch_folder(nodes.sparkSession, "components") as scratch:
        edges, n_edges = materialize_and_count(
            deduplicate_edges(edges), path=f"{scratch}/links"
        )
        leader_maps = []
        while n_edges:
            step = len(leader_maps)
            leader_maps.append(
                stored(
                    elect_leaders(edges, n_edges, step, edges_per_task),
                    f"{scratch}/leaders-{step}",
                )
            )
            for _ in ("one end", "the other end"):
                edges = lookup_join(edges, leader_maps[-1], "node").selectExpr(
                    "neighbour AS node", "leader AS neighbour"
                )
            edges, n_edges = materialize_and_count(
                deduplicate_edges(edges), path=f"{scratch}/links-{step}"
            )

        # Propagate component labels from the last (smallest) leader mapping back to the first.
        labels = leader_maps.pop() if leader_maps else edges
        for leaders in reversed(leader_maps):
            joined = lookup_join(leaders, labels.toDF("leader", "component"), "leader")
            labels = joined.select(
                "node", coalesce("component", "leader").alias("component")
            )
        labels = stored(labels)
    labelled = nodes.join(labels.toDF(key, "component"), key, "left")
    return labelled.withColumn("component", coalesce("component", key))


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Find each ``node``'s ``root`` and ``depth`` by following ``parent``; both are null if it leads to a cycle.

    A root's parent is null, and every other parent must exist as a node. Pointer jumping doubles the distance
    covered per iteration. Once an iteration resolves no new nodes, all remaining nodes lead to cycles.
    """
    is_root = col("parent").isNull()
    paths = parents.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("at_root"),
    )
    with scratch_folder(parents.sparkSession, "roots") as scratch:
        paths, n_unresolved = materialize_and_count(
            paths, "NOT at_root", f"{scratch}/start"
        )
        prev_n_unresolved = None
        while n_unresolved not in (0, prev_n_unresolved):
            ancestor_paths = paths.toDF(
                "ancestor", "next_ancestor", "next_depth", "next_at_root"
            )
            extended_paths = lookup_join(
                paths.filter("NOT at_root"), ancestor_paths, "ancestor"
            ).selectExpr(
                "node",
                "next_ancestor AS ancestor",
                "depth + next_depth AS depth",
                "next_at_root AS at_root",
            )
            prev_n_unresolved = n_unresolved
            paths, n_unresolved = materialize_and_count(
                paths.filter("at_root").unionByName(extended_paths),
                "NOT at_root",
                f"{scratch}/{n_unresolved}",
            )
        return stored(
            paths.selectExpr(
                "node",
                "IF(at_root, ancestor, NULL) AS root",
                "IF(at_root, depth, NULL) AS depth",
            )
        )
