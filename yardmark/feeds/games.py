"""Prepare the game feed for the warehouse load: resolve team codes and match existing games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.operators.joins import lookup
from yardmark.schemas import GAMES


def distinct_team_codes(feed: DataFrame) -> DataFrame:
    """Return the feed's distinct non-empty home and away team codes as ``abbreviation``."""
    team_codes = feed.selectExpr(
        "explode(array(home_team_id, away_team_id)) AS abbreviation"
    )
    return team_codes.filter("abbreviation <> ''").distinct()


def filter_complete_team_codes(feed: DataFrame) -> DataFrame:
    """Keep the feed rows that have both team codes, which are required to load a game."""
    return feed.filter("home_team_id <> '' AND away_team_id <> ''")


def resolve_game_teams(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Replace each team code with the lowest matching team id. Games with an unknown code are dropped."""
    team_ids = teams.groupBy("abbreviation").agg(F.min("team_id"))
    for team_col in ("home_team_id", "away_team_id"):
        feed = lookup(
            feed.withColumnRenamed(team_col, "code"),
            team_ids.toDF("code", team_col),
            "code",
        ).drop("code")
    return feed


def conform_games(feed: DataFrame) -> DataFrame:
    """Rename feed columns to match the games dimension."""
    return feed.withColumnRenamed("weather", "weather_conditions")


def match_existing_games(resolved_feed: DataFrame, games: DataFrame) -> DataFrame:
    """Add the lowest existing ``game_id`` with the same teams, date, season and week; null for a new game."""
    existing_games = games.groupBy(*GAMES.natural_key).agg(
        F.min("game_id").alias("game_id")
    )
    return lookup(
        resolved_feed, existing_games, GAMES.natural_key, "left", nulls_match=True
    )
