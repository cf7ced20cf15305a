"""Player tiers and similarity search for drafts, trades and replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.analytics.selections import (
    filter_offense,
    filter_period,
    join_players,
    aggregate_points,
)
from yardmark.functions.values import all_not_null, total
from yardmark.operators.breaks import natural_breaks
from yardmark.operators.neighbours import nearest_neighbours
from yardmark.schemas import LINE_STATS
from yardmark.session import checkpoint
from yardmark.vocabulary import POSITIONS


def player_tiers(
    stats: DataFrame, players: DataFrame, season: int, num_tiers: int = 5
) -> DataFrame:
    """Split each position into tiers of similar points per game; tier 1 is the best."""
    game_points = aggregate_points(
        filter_period(stats, season).filter(all_not_null("game_id", "fantasy_points")),
        "player_id",
        "game_id",
    )
    averages = game_points.groupBy("player_id").agg(
        (total("points") / F.count("*")).alias("points_per_game")
    )
    with_position = checkpoint(
        join_players(
            averages, players.filter(F.col("position").isin(*POSITIONS)), "position"
        )
    )
    return natural_breaks(
        with_position, "position", "points_per_game", num_tiers
    ).selectExpr(
        "player_id",
        "position",
        "points_per_game",
        "class_no AS tier",
        "class_mean AS tier_mean",
    )


def scoring_profiles(stats: DataFrame, players: DataFrame, season: int) -> DataFrame:
    """Return each offensive player's points per game from each of the eight stats as the array ``profile``."""
    is_finite = "abs(fantasy_points) < double('Infinity')"
    game_points = (
        filter_period(stats, season)
        .filter("game_id IS NOT NULL")
        .groupBy("player_id", "game_id")
        .agg(
            *(
                F.expr(
                    f"sum(IF(stat_type = '{stat}' AND {is_finite}, fantasy_points, 0)) {stat}"
                )
                for stat in LINE_STATS
            )
        )
    )
    profile = F.expr(
        f"array({', '.join(f'avg({stat})' for stat in LINE_STATS)}) AS profile"
    )
    return join_players(
        game_points.groupBy("player_id").agg(profile),
        filter_offense(players),
        "position",
    )


def similar_players(
    stats: DataFrame, players: DataFrame, season: int, k: int = 5
) -> DataFrame:
    """Return each player's ``k`` nearest neighbours by scoring profile within the same position."""
    vectors = scoring_profiles(stats, players, season).selectExpr(
        "position `group`", "player_id id", "profile vector"
    )
    return nearest_neighbours(vectors, len(LINE_STATS), k).selectExpr(
        "id AS player_id",
        "rank",
        "`group` AS position",
        "neighbour AS similar_player_id",
        "distance",
    )
