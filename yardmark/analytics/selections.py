"""Filters and joins shared by the reports.

Reports pre-aggregate fact rows by player before joining the players table. This reduces the shuffle
size and avoids join skew when one player has a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.functions.values import all_not_null, total
from yardmark.operators.joins import lookup
from yardmark.operators.sequences import first_and_last
from yardmark.vocabulary import ALL_POSITIONS, LAST_WEEK, OFFENSIVE_POSITIONS

# Columns that identify a player in reports. Players with the same name, position and team share one entry.
PLAYER_DISPLAY_COLUMNS = ("player_name", "position", "team")

PLAYER_WEEK_KEY = ["player_id", "season", "week"]


def filter_period(df: DataFrame, season: int, week: int | None = None) -> DataFrame:
    """Filter to one season and, optionally, one week."""
    df = df.filter(F.col("season") == season)
    return df if week is None else df.filter(F.col("week") == week)


def filter_position(df: DataFrame, position: str = ALL_POSITIONS) -> DataFrame:
    """Filter to one position. ``All`` applies no filter, so rows with a null position are also kept."""
    return df if position == ALL_POSITIONS else df.filter(F.col("position") == position)


def filter_offense(df: DataFrame) -> DataFrame:
    return df.filter(F.col("position").isin(*OFFENSIVE_POSITIONS))


def filter_open_injuries(injuries: DataFrame) -> DataFrame:
    """Return all reports with no return date, regardless of age and without deduplicating by player."""
    return injuries.filter("return_date IS NULL")


def upcoming_week(week: int) -> int:
    """Return the next week to project, capped at the last week of the season."""
    return min(week + 1, LAST_WEEK)


def deduplicate_teams(teams: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate teams by ``abbreviation``, keeping the row with the lowest team id."""
    return first_and_last(
        teams.filter("abbreviation IS NOT NULL"),
        ["abbreviation"],
        ["team_id"],
        first=columns,
    )


def join_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Replace the abbreviation in ``team`` with the team name, leaving unmatched values unchanged."""
    joined = lookup(
        df,
        deduplicate_teams(teams, "team_name").toDF("team", "team_name"),
        "team",
        "left",
    )
    return joined.withColumn("team", F.coalesce("team_name", "team")).drop("team_name")


def join_players(facts: DataFrame, players: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``facts`` to ``players``, adding the given player ``columns`` (all by default)."""
    return lookup(
        facts,
        players.select("player_id", *columns) if columns else players,
        "player_id",
    )


def select_display_columns(players: DataFrame) -> DataFrame:
    """Select the player id and display columns, leaving ``team`` as an abbreviation."""
    return players.selectExpr("player_id", "name AS player_name", "position", "team")


def join_player_display_columns(
    facts: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Inner join ``facts`` to ``players``, adding the player name, position and team name."""
    return join_team_names(join_players(facts, select_display_columns(players)), teams)


def aggregate_points(stats: DataFrame, *keys: str) -> DataFrame:
    """Aggregate stats by ``keys`` into partial sums and counts that can be rolled up into totals and means."""
    return stats.groupBy(*keys).agg(
        F.sum("fantasy_points").alias("points"),
        F.count("fantasy_points").alias("scored_rows"),
        F.count("*").alias("stat_rows"),
    )


def mean_row_points() -> Column:
    """Compute the mean points per scored stat row from the output of ``aggregate_points``."""
    return F.try_divide(F.sum("points"), F.sum("scored_rows"))


def actual_scores(stats: DataFrame) -> DataFrame:
    """Return unrounded ``actual`` points per player and week, omitting weeks with no scored rows."""
    valid_stats = stats.filter(all_not_null(*PLAYER_WEEK_KEY, "fantasy_points"))
    return valid_stats.groupBy(*PLAYER_WEEK_KEY).agg(
        F.sum("fantasy_points").alias("actual")
    )


def sum_points_by(stats: DataFrame, *keys: str) -> DataFrame:
    """Sum ``points`` by ``keys``, excluding rows with a null key or null points."""
    valid_stats = stats.filter(all_not_null(*keys, "fantasy_points"))
    return valid_stats.groupBy(*keys).agg(total("fantasy_points").alias("points"))
