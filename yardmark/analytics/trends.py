"""Player scoring trends over time, individually and relative to the position average."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.analytics.performers import aggregate_by_stat_value, stat_breakdown
from yardmark.analytics.selections import (
    actual_scores,
    filter_period,
    filter_position,
    join_players,
    mean_row_points,
    aggregate_points,
    sum_points_by,
)
from yardmark.functions.values import round_for_comparison
from yardmark.operators.joins import lookup
from yardmark.operators.ranking import exact_quantiles
from yardmark.session import checkpoint
from yardmark.vocabulary import ALL_POSITIONS

CONSISTENCY_QUANTILES = {
    "floor_points": 0.25,
    "median_points": 0.5,
    "ceiling_points": 0.75,
}


def player_weekly_trend(
    stats: DataFrame, season: int, player_id: int | None = None
) -> DataFrame:
    """Return weekly points and stat breakdowns for one player or all players."""
    player_stats = _filter_player(
        filter_period(stats, season).filter("player_id IS NOT NULL"), player_id
    )
    return stat_breakdown(
        aggregate_by_stat_value(player_stats, "player_id", "week"),
        ["player_id", "week"],
        "stats",
    )


def position_weekly_average(
    stats: DataFrame, players: DataFrame, season: int, position: str = ALL_POSITIONS
) -> DataFrame:
    """Compute each position's weekly mean points per stat row (not per player)."""
    position_players = filter_position(players, position).filter("position IS NOT NULL")
    weekly_points = join_players(
        aggregate_points(filter_period(stats, season), "player_id", "week"),
        position_players,
        "position",
    )
    return _position_means(weekly_points)


def trend_vs_position(
    stats: DataFrame, players: DataFrame, season: int, player_id: int | None = None
) -> DataFrame:
    """Compare weekly totals with the position's weekly average, for one player or all players with stats.

    A week is included if the player or anyone at their position has stats for it. Both join sides are
    collected into maps keyed by week, so each player joins to a single position row. They derive from
    the same weekly aggregate, so Spark scans the stats only once.
    """
    season_stats = filter_period(stats, season).filter("week IS NOT NULL")
    weekly_points = join_players(
        aggregate_points(season_stats, "player_id", "week"), players, "position"
    )
    player_points = (
        _filter_player(weekly_points, player_id)
        .groupBy("player_id", "position")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("week", F.struct("points", "scored_rows")))
            ).alias("own")
        )
    )
    baselines = (
        _position_means(weekly_points)
        .groupBy("position")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("week", "avg_fantasy_points"))
            ).alias("baseline")
        )
    )
    return (
        lookup(player_points, baselines, "position", "left")
        .withColumn(
            "week", F.explode(F.coalesce(F.map_keys("baseline"), F.map_keys("own")))
        )
        .select(
            "player_id",
            "week",
            "position",
            round_for_comparison(F.expr("own[week].points")).alias("fantasy_points"),
            F.expr("baseline[week]").alias("avg_fantasy_points"),
        )
    )


def player_rolling_form(stats: DataFrame, weeks: int = 4) -> DataFrame:
    """Return weekly points with a rolling average, a running season total and the change from the last week played.

    The windows run over weekly totals, so each partition has at most one row per week regardless of stat row count.
    """
    season_window = Window.partitionBy("player_id", "season").orderBy("week")
    rolling_window = (
        Window.partitionBy("player_id", "season")
        .orderBy(F.col("week").cast("bigint"))
        .rangeBetween(1 - weeks, 0)
    )
    weekly_points = actual_scores(stats).withColumnRenamed("actual", "points")
    return weekly_points.withColumns(
        {
            "points": round_for_comparison("points"),
            "rolling_avg": round_for_comparison(F.avg("points").over(rolling_window)),
            "season_total": round_for_comparison(F.sum("points").over(season_window)),
            "points_change": round_for_comparison(
                F.col("points") - F.lag("points").over(season_window)
            ),
        }
    )


def player_consistency(stats: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and quartiles of each player's game scores per season."""
    group_cols = ["player_id", "season"]
    game_points = checkpoint(
        sum_points_by(stats, *group_cols, "game_id").drop("game_id")
    )
    moments = game_points.groupBy(*group_cols).agg(
        F.count("*").alias("game_count"),
        F.avg("points").alias("mean_points"),
        F.stddev_samp("points").alias("stddev_points"),
    )
    summary = moments.join(
        exact_quantiles(game_points, group_cols, "points", CONSISTENCY_QUANTILES),
        group_cols,
    )
    metric_cols = ["mean_points", "stddev_points", *CONSISTENCY_QUANTILES]
    return summary.withColumns(
        {name: round_for_comparison(name) for name in metric_cols}
    )


def _filter_player(df: DataFrame, player_id: int | None) -> DataFrame:
    return df if player_id is None else df.filter(F.col("player_id") == player_id)


def _position_means(weekly_points: DataFrame) -> DataFrame:
    return weekly_points.groupBy("position", "week").agg(
        mean_row_points().alias("avg_fantasy_points")
    )
