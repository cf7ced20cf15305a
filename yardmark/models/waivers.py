"""Recommend free agents for each league team to pick up for the coming week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.feeds.leagues import LEAGUE_KEY, TEAM_KEY, league_teams, roster_entries
from yardmark.functions.values import round_for_comparison
from yardmark.operators.joins import (
    lookup,
    checkpoint_and_broadcast_if_small,
    hint_shuffle_join,
)
from yardmark.operators.ranking import number_rows, top_rows_per_group
from yardmark.session import checkpoint, checkpoint_with_summary
from yardmark.vocabulary import POSITIONS

# Each roster is assigned to this many MinHash buckets of similar rosters.
NUM_MINHASHES = 4


def waiver_recommendations(
    snapshots: DataFrame, outlook: DataFrame, k: int = 5, shortlist_size: int = 10
) -> DataFrame:
    """Recommend to each team up to ``k`` free agents in its league who would improve its lineup.

    Candidates are the league's top ``shortlist_size`` free agents per position. ``gain`` is a candidate's expected
    points above the team's weakest starter at that position, or above zero if it has no starter there.
    ``score`` boosts the gain by ``affinity``, the highest share of similar rosters that include the player.
    The best candidate at every position is ranked ahead of any second choice.
    """
    outlook = checkpoint(outlook.filter(F.col("position").isin(*POSITIONS)))
    entries = roster_entries(snapshots).filter("source_id IS NOT NULL")
    rostered = checkpoint(
        entries.groupBy(*TEAM_KEY, "source_id").agg(
            F.expr("count_if(starting) > 0 AS starts")
        )
    )
    team_position_key = [*TEAM_KEY, "position"]
    starters = lookup(
        rostered.filter("starts"), hint_shuffle_join(outlook), "source_id"
    )
    baselines = starters.groupBy(*team_position_key).agg(
        F.min("expected_points").alias("bar")
    )

    teams = league_teams(snapshots).select(*TEAM_KEY, "team_name")
    candidates = lookup(
        teams,
        hint_shuffle_join(
            _top_free_agents(snapshots, rostered, outlook, shortlist_size)
        ),
        LEAGUE_KEY,
    )
    gain = round_for_comparison(F.expr("expected_points - coalesce(bar, 0)"))
    upgrades = checkpoint(
        candidates.join(hint_shuffle_join(baselines), team_position_key, "left")
        .withColumn("gain", gain)
        .filter("gain > 0")
    )

    score_order = [F.desc("score"), "source_id"]
    scored = (
        upgrades.join(
            hint_shuffle_join(_compute_affinities(upgrades, rostered)),
            [*TEAM_KEY, "source_id"],
            "left",
        )
        .fillna({"affinity": 0.0})
        .withColumn("score", round_for_comparison(F.expr("gain * (1 + affinity)")))
        .withColumn(
            "turn",
            F.row_number().over(
                Window.partitionBy(*team_position_key).orderBy(*score_order)
            ),
        )
    )
    recommendations = top_rows_per_group(scored, TEAM_KEY, ["turn", *score_order], k)
    return recommendations.select(
        *teams.columns,
        "rank",
        *outlook.drop("projected").columns,
        "gain",
        "affinity",
        "score",
    )


def _top_free_agents(
    snapshots: DataFrame, rostered: DataFrame, outlook: DataFrame, limit: int
) -> DataFrame:
    """Return each league's top ``limit`` free agents per position.

    A league scans a position's ranking only to a depth of ``limit`` plus its rostered players at that position.
    Only the ranks that at least one league needs are broadcast.
    """
    order_by = ["position", F.desc("expected_points"), "source_id"]
    numbered = number_rows(outlook.filter("expected_points > 0"), order_by, "n")
    position_offsets = numbered.groupBy("position").agg(F.min("n").alias("first"))
    ranked = lookup(
        numbered, checkpoint_and_broadcast_if_small(position_offsets), "position"
    ).selectExpr(*outlook.columns, "n - first + 1 AS depth")

    league_rostered = rostered.select(*LEAGUE_KEY, "source_id").distinct()
    league_position_key = [*LEAGUE_KEY, "position"]
    rostered_counts = (
        lookup(league_rostered, hint_shuffle_join(outlook), "source_id")
        .groupBy(*league_position_key)
        .count()
    )
    depth_limits, (max_depth,) = checkpoint_with_summary(
        snapshots.select(
            *LEAGUE_KEY, F.explode(F.lit(list(POSITIONS))).alias("position")
        )
        .join(hint_shuffle_join(rostered_counts), league_position_key, "left")
        .selectExpr(*league_position_key, f"{limit} + coalesce(count, 0) AS reach"),
        "greatest(max(reach), 1)",
    )
    depths = depth_limits.selectExpr(
        *league_position_key, "explode(sequence(1, reach)) AS depth"
    )
    candidates = lookup(
        depths,
        checkpoint_and_broadcast_if_small(ranked.filter(F.col("depth") <= max_depth)),
        ["position", "depth"],
    )
    free_agents = candidates.join(
        hint_shuffle_join(league_rostered), league_rostered.columns, "left_anti"
    )
    return top_rows_per_group(free_agents, league_position_key, ["depth"], limit).drop(
        "rank", "depth"
    )


def _compute_affinities(candidates: DataFrame, rostered: DataFrame) -> DataFrame:
    """Compute each candidate's affinity, bucketing rosters by MinHash to avoid pairwise comparisons."""
    minhashes = (
        F.expr(f"concat({seed}, ':', min(xxhash64({seed}, source_id)))")
        for seed in range(NUM_MINHASHES)
    )
    team_buckets = (
        rostered.groupBy(*TEAM_KEY)
        .agg(F.array(*minhashes).alias("hoods"))
        .selectExpr(*TEAM_KEY, "explode(hoods) hood")
    )
    bucket_players = team_buckets.join(hint_shuffle_join(rostered), list(TEAM_KEY))
    ownership_counts = bucket_players.groupBy("hood", "source_id").agg(
        F.count("*").alias("holders")
    )
    bucket_stats = lookup(
        ownership_counts,
        hint_shuffle_join(team_buckets.groupBy("hood").count()),
        "hood",
    )
    candidate_buckets = candidates.select(*TEAM_KEY, "source_id").join(
        hint_shuffle_join(team_buckets), list(TEAM_KEY)
    )
    candidate_stats = lookup(
        candidate_buckets, hint_shuffle_join(bucket_stats), ["hood", "source_id"]
    )
    return candidate_stats.groupBy(*TEAM_KEY, "source_id").agg(
        F.expr("max(holders / count) AS affinity")
    )
