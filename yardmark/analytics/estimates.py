"""Approximate aggregations using sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.analytics.selections import join_players, sum_points_by
from yardmark.functions.values import all_not_null

SCORE_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# A distinct-count sketch has 2**14 buckets: 8 KB, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def approx_points_percentiles(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Estimate percentiles of players' per-game fantasy points by season and position."""
    game_points = join_players(
        sum_points_by(stats, "player_id", "season", "game_id"), players, "position"
    )
    estimates = F.percentile_approx(
        "points", list(SCORE_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        game_points.groupBy("season", "position")
        .agg(F.count("*").alias("score_count"), estimates.alias("estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(SCORE_PERCENTILES)),
        )
    )


def weekly_player_sketches(stats: DataFrame) -> DataFrame:
    """Return the stat row count and a HyperLogLog sketch of player ids for each week."""
    return (
        stats.filter(all_not_null("player_id", "season", "week"))
        .groupBy("season", "week")
        .agg(
            F.count("*").alias("stat_rows"),
            F.hll_sketch_agg("player_id", SKETCH_PRECISION).alias("players"),
        )
    )


def approx_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, season-to-date and all-time distinct player counts from the weekly sketches.

    The window functions process only one row per week.
    """
    period_sketches = {
        "week_players": F.col("players"),
        "season_players": F.hll_union_agg("players").over(
            Window.partitionBy("season").orderBy("week")
        ),
        "ever_players": F.hll_union_agg("players").over(
            Window.orderBy("season", "week")
        ),
    }
    return sketches.withColumns(
        {
            name: F.hll_sketch_estimate(sketch)
            for name, sketch in period_sketches.items()
        }
    ).drop("players")
