"""Injury report counts, injury durations and their impact on fantasy points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.analytics.selections import (
    PLAYER_DISPLAY_COLUMNS,
    filter_open_injuries,
    filter_position,
    join_players,
    join_player_display_columns,
    join_team_names,
    sum_points_by,
)
from yardmark.functions.values import all_not_null
from yardmark.operators.joins import lookup, hint_shuffle_join
from yardmark.operators.ranking import top_rows
from yardmark.operators.sequences import first_and_last
from yardmark.vocabulary import ALL_POSITIONS, GAME_STATUSES

# A report applies to games up to this many days after its report date.
REPORT_VALID_DAYS = 6


def injury_report(
    injuries: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    position: str = ALL_POSITIONS,
) -> DataFrame:
    """Return all open reports with player and team details, sorted by date descending, nulls first."""
    return (
        join_player_display_columns(
            filter_open_injuries(injuries), filter_position(players, position), teams
        )
        .orderBy(F.desc_nulls_first("report_date"), "player_name", "injury_id")
        .select(
            *PLAYER_DISPLAY_COLUMNS,
            "injury_type",
            "body_part",
            "practice_status",
            "game_status",
            "report_date",
            "notes",
        )
    )


def injury_status_counts(
    injuries: DataFrame, players: DataFrame, position: str = ALL_POSITIONS
) -> DataFrame:
    """Count open reports per standard game status, most severe first."""
    severity = F.array_position(F.lit(list(GAME_STATUSES)), F.col("game_status")).cast(
        "int"
    )
    reports = _count_open_reports(
        _filter_standard_statuses(injuries), filter_position(players, position)
    )
    counts = _count_by(reports, "game_status")
    return counts.select(
        "game_status", severity.alias("status_order"), "report_count"
    ).orderBy("status_order")


def injuries_by_position(injuries: DataFrame, players: DataFrame) -> DataFrame:
    """Count open reports per position, sorted by count descending."""
    counts = _count_by(
        _count_open_reports(injuries, players.filter("position IS NOT NULL")),
        "position",
    )
    return counts.orderBy(F.desc("report_count"), "position")


def injuries_by_position_and_status(
    injuries: DataFrame, players: DataFrame
) -> DataFrame:
    """Count open reports per position (including null) and standard game status."""
    return _count_by(
        _count_open_reports(_filter_standard_statuses(injuries), players),
        "position",
        "game_status",
    )


def most_injured_teams(
    injuries: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    position: str = ALL_POSITIONS,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` teams with the most open reports."""
    players_with_team = filter_position(players, position).filter("team IS NOT NULL")
    counts = _count_by(
        join_team_names(_count_open_reports(injuries, players_with_team), teams), "team"
    )
    return top_rows(counts, [F.desc("report_count"), "team"], k)


def injury_spells(injuries: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each player's reports into injury spells, splitting on gaps longer than ``max_gap_days``.

    Reports are pre-aggregated by day, so each player's window partition has at most one row per date.
    """
    daily_reports = (
        injuries.filter(all_not_null("player_id", "report_date"))
        .groupBy("player_id", "report_date")
        .agg(
            F.count("*").alias("reports"),
            F.expr("min_by(struct(injury_type, body_part), injury_id) AS onset"),
            F.expr(
                "max_by(struct(game_status AS last_status, return_date), injury_id) AS outcome"
            ),
        )
    )
    player_window = Window.partitionBy("player_id").orderBy("report_date")
    return (
        daily_reports.withColumn(
            "starts",
            F.datediff("report_date", F.lag("report_date").over(player_window))
            > max_gap_days,
        )
        .withColumn("spell", F.count_if("starts").over(player_window))
        .groupBy("player_id", "spell")
        .agg(
            F.min("report_date").alias("first_report"),
            F.max("report_date").alias("last_report"),
            F.sum("reports").alias("report_count"),
            F.min_by("onset", "report_date").alias("onset"),
            F.max_by("outcome", "report_date").alias("outcome"),
        )
        .select(
            "player_id",
            "first_report",
            "last_report",
            "report_count",
            "onset.*",
            "outcome.*",
        )
    )


def active_reports_by_date(injuries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest report from the preceding six days, if any, for each player and ``game_date``.

    Exploding each report into the dates it applies to turns a range join into an equi-join. The result
    can have up to six rows per report, so it is never broadcast.
    """
    dated_reports = injuries.filter(all_not_null("player_id", "report_date"))
    daily_reports = first_and_last(
        dated_reports, ["player_id", "report_date"], ["injury_id"], last=columns
    )
    next_report_date = F.lead("report_date").over(
        Window.partitionBy("player_id").orderBy("report_date")
    )
    return hint_shuffle_join(
        daily_reports.withColumn(
            "days_valid",
            F.least(
                F.datediff(next_report_date, "report_date"), F.lit(REPORT_VALID_DAYS)
            ),
        )
        .selectExpr("*", "explode(sequence(1, days_valid)) AS report_age")
        .selectExpr(
            "player_id",
            "date_add(report_date, report_age) AS game_date",
            "report_age",
            *columns,
        )
    )


def points_by_injury_status(
    stats: DataFrame, games: DataFrame, injuries: DataFrame, players: DataFrame
) -> DataFrame:
    """Average points per game by position and game status, grouping games with no recent report separately."""
    game_dates = games.filter("game_date IS NOT NULL").select("game_id", "game_date")
    game_points = join_players(
        sum_points_by(stats, "player_id", "game_id"),
        hint_shuffle_join(players),
        "position",
    )
    player_games = lookup(game_points, hint_shuffle_join(game_dates), "game_id")
    return (
        lookup(
            player_games,
            active_reports_by_date(injuries, ["game_status"]),
            ["player_id", "game_date"],
            "left",
        )
        .groupBy("position", F.isnotnull("report_age").alias("reported"), "game_status")
        .agg(F.count("*").alias("outing_count"), F.avg("points").alias("avg_points"))
    )


def _filter_standard_statuses(injuries: DataFrame) -> DataFrame:
    return injuries.filter(F.col("game_status").isin(*GAME_STATUSES))


def _count_open_reports(injuries: DataFrame, players: DataFrame) -> DataFrame:
    """Count open reports per player and game status, then join the player columns."""
    return join_players(
        filter_open_injuries(injuries).groupBy("player_id", "game_status").count(),
        players,
    )


def _count_by(report_counts: DataFrame, *group_keys: str) -> DataFrame:
    return report_counts.groupBy(*group_keys).agg(F.sum("count").alias("report_count"))
