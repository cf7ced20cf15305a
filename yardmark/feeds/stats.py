"""Flatten stat messages, whose lines contain a variable set of nested stats, into one row per stat."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.feeds.messages import ARRIVAL_ORDER, SEASON_STAT_TYPES, is_kind
from yardmark.feeds.player_ids import filter_referenced_players
from yardmark.functions import documents
from yardmark.functions.scoring import stat_points
from yardmark.operators.joins import lookup, checkpoint_and_broadcast_if_small
from yardmark.operators.sequences import first_and_last
from yardmark.schemas import PLAYER_STATS
from yardmark.session import checkpoint

SEASON_LINE_SCHEMA = {
    "player_name": "string",
    "team": "string",
    "season": "int",
    "stat_type": "string",
}
GAME_LOG_LINE_SCHEMA = {
    "player_id": "string",
    "season": "int",
    "week": "int",
    "opponent": "string",
}


def flatten_season_stats(envelopes: DataFrame) -> DataFrame:
    """Return one row per season stat message, player line and stat. Non-numeric stats have a null value."""
    return _flatten(
        envelopes.filter(is_kind("pfr", *SEASON_STAT_TYPES)), SEASON_LINE_SCHEMA
    )


def flatten_game_logs(envelopes: DataFrame) -> DataFrame:
    """Return one row per game log message, weekly line and stat. Non-numeric stats have a null value."""
    return _flatten(envelopes.filter(is_kind("pfr", "gamelog")), GAME_LOG_LINE_SCHEMA)


def weekly_stat_lines(
    envelopes: DataFrame, players: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """Extract NFL weekly stat lines and resolve ``player_id`` and ``game_id``. Unmatched lines get a ``reason``.

    Players are matched on provider id, and games on season, week and the player's team. Ties go to the lowest id.
    """
    weekly = envelopes.filter(is_kind("nfl", "player_stats")).select(
        *ARRIVAL_ORDER,
        *documents.get_fields(
            "data", {"season": "int", "week": "int", "lines": "array<variant>"}
        ),
    )
    lines = checkpoint(
        weekly.filter("season IS NOT NULL AND week > 0")
        .select(
            *ARRIVAL_ORDER,
            "season",
            "week",
            F.posexplode("lines").alias("place", "line"),
        )
        .withColumn("source_id", documents.get_field("line", "id", "string"))
    )
    referenced_players = filter_referenced_players(lines, players, "nfl")
    player_lookup = first_and_last(
        referenced_players, ["source_id"], ["player_id"], first=["player_id", "team"]
    )
    weekly_games = games.join(
        checkpoint_and_broadcast_if_small(lines.select("season", "week").distinct()),
        ["season", "week"],
        "left_semi",
    )
    game_team_ids = weekly_games.selectExpr(
        "game_id",
        "season",
        "week",
        "explode(array(home_team_id, away_team_id)) AS team_id",
    )
    join_keys = ["season", "week", "team"]
    game_teams = lookup(
        game_team_ids, teams.selectExpr("team_id", "abbreviation AS team"), "team_id"
    )
    game_lookup = game_teams.groupBy(*join_keys).agg(F.min("game_id").alias("game_id"))
    reason = F.expr(
        "CASE WHEN player_id IS NULL THEN 'unknown_player' WHEN game_id IS NULL THEN 'no_game' END"
    )
    return lookup(
        lookup(lines, player_lookup, "source_id", "left"),
        game_lookup,
        join_keys,
        "left",
    ).withColumn("reason", reason)


def scored_stat_rows(lines: DataFrame) -> DataFrame:
    """Score each numeric stat in the resolved ``weekly_stat_lines``, dropping names too long for the stats table."""
    stat_entries = F.explode(
        documents.get_field("line", "stats", "map<string,variant>")
    ).alias("stat_type", "raw")
    stats = (
        lines.filter("reason IS NULL")
        .select("*", stat_entries)
        .withColumn("value", documents.cast_scalar("raw", "double"))
    )
    valid_stats = stats.filter(
        F.isnotnull("value")
        & (F.length("stat_type") <= PLAYER_STATS.max_lengths["stat_type"])
    )
    return valid_stats.withColumn("fantasy_points", stat_points()).drop("line", "raw")


def _flatten(envelopes: DataFrame, line_schema: Mapping[str, str]) -> DataFrame:
    lines = envelopes.select(
        "message_id",
        F.posexplode(documents.array_elements("data")).alias("place", "line"),
    ).select(
        "message_id",
        (F.col("place") + 1).alias("line_no"),
        *documents.get_fields("line", line_schema),
        "line",
    )
    stats = lines.select(
        "*",
        F.explode(documents.get_field("line", "stats", "map<string,variant>")).alias(
            "stat", "raw"
        ),
    )
    return stats.withColumn("value", documents.cast_scalar("raw", "double")).drop(
        "line", "raw"
    )
