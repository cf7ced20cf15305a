"""Analytics queries outside the dashboard: form, matchups, accuracy, standings, ratings and entity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yardmark.analytics import (
    estimates,
    identity,
    injuries,
    lineups,
    performers,
    projections,
    ratings,
    roster_moves,
    teams,
    trends,
)
from yardmark.plans.reports import refresh_active_players
from yardmark.queries.context import (
    SEASON,
    TODAY,
    WEEK,
    leagues_and_outlook,
    create_working_store,
)
from yardmark.schemas import (
    GAMES,
    INJURIES,
    PLAYER_STATS,
    PLAYERS,
    PROJECTIONS,
    TEAMS,
    TOPIC_MESSAGES,
)
from yardmark.sources.files import read_table, read_tables


def season_rankings_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute season points under each scoring format and rank players by position."""
    return performers.season_rankings_by_format(
        *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS)
    )


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly points with a four-week rolling average, season-to-date total and change from the prior score."""
    return trends.player_rolling_form(read_table(spark, data_dir, PLAYER_STATS))


def player_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the floor, median, ceiling and spread of each player's game scores per season."""
    return trends.player_consistency(read_table(spark, data_dir, PLAYER_STATS))


def approx_points_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of game scores per season and position."""
    return estimates.approx_points_percentiles(
        *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS)
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, season-to-date and all-time distinct player counts from saved sketches."""
    return refresh_active_players(
        create_working_store(spark, data_dir), read_table(spark, data_dir, PLAYER_STATS)
    )


def projection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's projection error against actual points."""
    return projections.projection_accuracy(
        *read_tables(spark, data_dir, PROJECTIONS, PLAYER_STATS, PLAYERS)
    )


def injury_flagged_projections(
    spark: SparkSession, data_dir: str, season: int = SEASON, week: int = WEEK
) -> DataFrame:
    """Build the start/sit report: consensus projection, season form and latest open injury report."""
    tables = read_tables(spark, data_dir, PROJECTIONS, PLAYER_STATS, INJURIES, PLAYERS)
    return projections.injury_flagged_projections(*tables, season, week)


def points_by_injury_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare points by injury status against a baseline of players with no recent injury report."""
    return injuries.points_by_injury_status(
        *read_tables(spark, data_dir, PLAYER_STATS, GAMES, INJURIES, PLAYERS)
    )


def injury_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's injury reports into continuous injury periods."""
    return injuries.injury_spells(read_table(spark, data_dir, INJURIES))


def points_allowed_by_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points allowed per game by offensive position."""
    tables = read_tables(spark, data_dir, PLAYER_STATS, PLAYERS, GAMES, TEAMS)
    return teams.points_allowed_by_defense(teams.points_allowed(*tables))


def remaining_schedule_ease(
    spark: SparkSession, data_dir: str, season: int = SEASON, week: int = WEEK
) -> DataFrame:
    """Rate each team's remaining schedule by the points its opponents have allowed to each offensive position."""
    tables = read_tables(spark, data_dir, PLAYER_STATS, PLAYERS, GAMES, TEAMS)
    return teams.remaining_schedule_ease(*tables, season, week)


def club_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offensive player's share of their team's rushing and receiving per season."""
    return teams.club_usage_shares(*read_tables(spark, data_dir, PLAYER_STATS, PLAYERS))


def lineup_suggestions(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    week: int = WEEK,
    today: date = TODAY,
) -> DataFrame:
    """Suggest bench-for-starter swaps for each fantasy team in the upcoming week."""
    return lineups.lineup_suggestions(
        *leagues_and_outlook(spark, data_dir, season, week, today)
    )


def league_power_rankings(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    week: int = WEEK,
    today: date = TODAY,
) -> DataFrame:
    """Rank each league's teams by their starters' expected points for the upcoming week."""
    return lineups.league_power_rankings(
        *leagues_and_outlook(spark, data_dir, season, week, today)
    )


def league_roster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's adds, drops and transfers, with how long each player had been rostered."""
    return roster_moves.league_roster_moves(
        *read_tables(spark, data_dir, TOPIC_MESSAGES, PLAYERS)
    )


def points_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up season points by team, division and conference."""
    return teams.points_rollup(
        *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS, TEAMS)
    )


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season record and division rank."""
    return teams.team_standings(*read_tables(spark, data_dir, GAMES, TEAMS))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoring margins per season, adjusted for strength of schedule."""
    return ratings.team_strength_ratings(read_table(spark, data_dir, GAMES))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly Elo rating."""
    return ratings.team_elo_ratings(read_table(spark, data_dir, GAMES))


def provider_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player names with conflicting positions or teams across providers."""
    return identity.provider_disagreements(read_table(spark, data_dir, PLAYERS))


def team_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map one provider's numeric team IDs to their teams."""
    return identity.team_code_crosswalk(*read_tables(spark, data_dir, PLAYERS, TEAMS))


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster provider records for the same player using transitive exact matches."""
    return identity.player_identity_clusters(read_table(spark, data_dir, PLAYERS))


def near_duplicate_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of player names with the same position and an edit distance of one."""
    return identity.near_duplicate_player_names(read_table(spark, data_dir, PLAYERS))
