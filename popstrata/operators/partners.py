"""Graph metrics over team memberships, where all members of a team are partners of each other.

The input has one row per ``team`` and ``member``, with the team's ``size`` and ``weight``. Teams are never
expanded into pairwise edges, so the cost of a large team is linear in its number of members.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from popstrata.operators.combine import lookup_join
from popstrata.operators.ranking import last_per_group
from popstrata.session import stored, stored_meanwhile

_ITERATIONS_PER_STEP = 4


def cohorts_met(seats: DataFrame, largest: DataFrame) -> DataFrame:
    """For each ``cohort``, return the ``other`` cohorts that are in one of its teams but not in its ``largest``."""
    other_teams = lookup_join(seats.select("team", "cohort"), largest, "cohort").filter(
        col("team") != col("largest")
    )
    pairs = lookup_join(
        other_teams,
        seats.selectExpr("team", "cohort AS other", "n_members"),
        "team",
        "inner",
    )
    extra_pairs = lookup_join(
        pairs,
        seats.selectExpr("team AS largest", "cohort AS other"),
        ["largest", "other"],
        "left_anti",
    )
    return extra_pairs.select("cohort", "other", "n_members").distinct()


def count_partners(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with ``n_partners``, the number of distinct members it shares a team with.

    Members of exactly the same teams are grouped into a cohort and processed together. A cohort's largest team is
    counted by its size; only its other teams are searched for additional cohorts.
    """
    # Fingerprint each member's set of teams with two hash sums to avoid collecting the set.
    hash_sums = (
        F.sum(xxhash64(lit(seed), "team").cast("decimal(20,0)")).alias(f"sum_{seed}")
        for seed in (1, 2)
    )
    with stored_meanwhile(memberships.sparkSession, "cohorts") as materialize:
        cohorts = materialize(
            memberships.groupBy("member").agg(struct(*hash_sums).alias("cohort"))
        )
        cohort_teams = lookup_join(memberships, cohorts, "member").groupBy(
            "cohort", "team", "size"
        )
        cohort_teams = materialize(cohort_teams.agg(count("*").alias("n_members")))
        largest = last_per_group(
            cohort_teams.drop("n_members"), ["cohort"], ["size", "team"]
        )
        largest = largest.withColumnRenamed("team", "largest")
        extra_counts = (
            cohorts_met(cohort_teams, largest)
            .groupBy("cohort")
            .agg(F.sum("n_members").alias("n_further"))
        )
        n_partners = col("size") - 1 + coalesce("n_further", lit(0))
        counts = largest.join(extra_counts, "cohort", "left").select(
            "cohort", n_partners.alias("n_partners")
        )
        return stored(lookup_join(cohorts, counts, "cohort").drop("cohort"))


def page_rank(memberships: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``member`` with its PageRank ``score``, weighting edges by the total weight of shared teams.

    In each iteration, a member contributes its score divided by its weighted degree, and receives the other
    members' contributions from each of its teams, scaled by the team's weight.
    """
    weighted_degree = F.sum(col("weight") * (col("size") - 1)).alias("strength")
    contribution = col("offer")
    # Each team is split from a single value, whose length bounds the size of this window partition.
    received = col("weight") * (
        F.sum(contribution).over(Window.partitionBy("team")) - contribution
    )
    with stored_meanwhile(memberships.sparkSession, "ranks") as materialize:
        members = materialize(memberships.groupBy("member").agg(weighted_degree))
        uniform_score = 1 / max(members.count(), 1)
        members = members.withColumn("score", lit(uniform_score))
        score = (1 - damping) * uniform_score + damping * F.sum("taken")
        for iteration in range(1, iterations + 1):
            contributions = members.select(
                "member", (col("score") / col("strength")).alias("offer")
            )
            incoming = lookup_join(
                memberships, contributions, "member", "inner"
            ).withColumn("taken", received)
            members = incoming.groupBy("member").agg(
                weighted_degree, score.alias("score")
            )
            if iteration % _ITERATIONS_PER_STEP == 0 and iteration < iterations:
                members = materialize(members)
        return stored(members.select("member", "score"))
