"""Expected points, lineup suggestions and league power rankings for the upcoming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.analytics.projections import latest_open_reports, player_consensus
from yardmark.feeds.leagues import LEAGUE_KEY, TEAM_KEY, league_teams, roster_entries
from yardmark.feeds.player_ids import ID_SOURCE
from yardmark.functions.values import round_for_comparison, total
from yardmark.operators.joins import lookup, hint_shuffle_join
from yardmark.operators.sequences import first_and_last

# Multiplier applied to a player's projection for each game status.
AVAILABILITY = {
    "Reserve": 0.0,
    "Out": 0.0,
    "Doubtful": 0.25,
    "Questionable": 0.6,
    "Probable": 0.9,
}


def player_outlook(
    players: DataFrame,
    projections: DataFrame,
    injuries: DataFrame,
    season: int,
    week: int,
    as_of_date: date,
    max_report_age: timedelta | None = None,
) -> DataFrame:
    """Return the injury-adjusted expected points in ``week`` for each rosterable player.

    Players who are not ``projected`` get zero points. Each player's latest open report up to
    ``as_of_date`` applies regardless of age, unless ``max_report_age`` is set.
    """
    rosterable = players.filter(
        (F.col("source") == ID_SOURCE) & F.isnotnull("source_id")
    )
    eligible_reports = injuries.filter(F.col("report_date") <= as_of_date)
    if max_report_age is not None:
        eligible_reports = eligible_reports.filter(
            F.col("report_date") >= as_of_date - max_report_age
        )
    when_clauses = " ".join(
        f"WHEN '{status}' THEN {multiplier}D"
        for status, multiplier in AVAILABILITY.items()
    )
    expected_points = F.expr(
        f"coalesce(avg_projection, 0) * CASE trim(game_status) {when_clauses} ELSE 1 END"
    )
    outlook = (
        rosterable.selectExpr(
            "source_id", "player_id", "name AS player_name", "position"
        )
        .join(
            hint_shuffle_join(player_consensus(projections, season, week)),
            "player_id",
            "left",
        )
        .join(
            hint_shuffle_join(latest_open_reports(eligible_reports)),
            "player_id",
            "left",
        )
        .withColumns(
            {
                "expected_points": round_for_comparison(expected_points),
                "unprojected": F.isnull("avg_projection"),
            }
        )
        .withColumn("projected", ~F.col("unprojected"))
    )
    output_columns = [
        "player_id",
        "player_name",
        "position",
        "game_status",
        "expected_points",
        "projected",
    ]
    return first_and_last(
        outlook, ["source_id"], ["unprojected", "player_id"], first=output_columns
    )


def lineup_suggestions(snapshots: DataFrame, outlook: DataFrame) -> DataFrame:
    """Suggest same-position swaps between starters and bench players that raise a team's expected points.

    Pairs the best bench player with the weakest starter, the second best with the second weakest, and so on,
    keeping pairs with a positive gain. Window partitions are bounded by one roster, which fits in a single message.
    """
    group_keys = [*TEAM_KEY, "position"]
    rostered = (
        lookup(
            roster_entries(snapshots),
            outlook.filter("position IS NOT NULL"),
            "source_id",
        )
        .groupBy(*group_keys, "player_id", "player_name", "expected_points")
        .agg(F.expr("count_if(starting) > 0 AS starts"))
    )
    swap_window = Window.partitionBy(*group_keys, "starts").orderBy(
        F.expr("IF(starts, 1, -1) * expected_points"), "player_id"
    )
    player = F.struct("player_id", "player_name", "expected_points")
    return (
        rostered.withColumn("turn", F.row_number().over(swap_window))
        .groupBy(*group_keys, "turn")
        .agg(
            F.max(F.when(~F.col("starts"), player)).alias("bench"),
            F.max(F.when(F.col("starts"), player)).alias("starter"),
        )
        .select(
            *group_keys,
            F.expr("bench.player_id AS start_player_id"),
            F.expr("bench.player_name AS start_player"),
            F.expr("starter.player_id AS sit_player_id"),
            F.expr("starter.player_name AS sit_player"),
            round_for_comparison(
                F.expr("bench.expected_points - starter.expected_points")
            ).alias("gain"),
        )
        .filter("gain > 0")
    )


def league_power_rankings(snapshots: DataFrame, outlook: DataFrame) -> DataFrame:
    """Return each league's teams and their records, ranked by their starters' total expected points."""
    starters = (
        roster_entries(snapshots)
        .filter("starting")
        .select(*TEAM_KEY, "source_id")
        .distinct()
    )
    team_totals = (
        lookup(starters, outlook.filter("projected"), "source_id")
        .groupBy(*TEAM_KEY)
        .agg(
            F.count("*").alias("projected_starters"),
            total("expected_points").alias("expected_points"),
        )
    )
    teams = (
        league_teams(snapshots).drop("team").join(team_totals, list(TEAM_KEY), "left")
    )
    league_window = Window.partitionBy(*LEAGUE_KEY).orderBy(F.desc("expected_points"))
    return teams.fillna(0, ["projected_starters", "expected_points"]).withColumn(
        "power_rank", F.rank().over(league_window)
    )
