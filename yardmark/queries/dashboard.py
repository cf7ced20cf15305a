"""Dashboard queries: performers, trends, teams, projections and injuries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmark.analytics import (
    identity,
    injuries,
    performers,
    projections,
    teams,
    trends,
)
from yardmark.plans import reports
from yardmark.plans.warehouse import describe_tables
from yardmark.queries.context import SEASON, WEEK, create_working_store
from yardmark.schemas import INJURIES, PLAYER_STATS, PLAYERS, PROJECTIONS, TEAMS
from yardmark.sources.files import read_table, read_tables
from yardmark.vocabulary import ALL_POSITIONS, LAST_WEEK


def top_performers(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    week: int = WEEK,
    position: str = ALL_POSITIONS,
) -> DataFrame:
    """Return the week's top ten scorers with their key stats."""
    tables = read_tables(spark, data_dir, PLAYER_STATS, PLAYERS, TEAMS)
    return performers.top_performers(*tables, season, week, position)


def weekly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the top ten for every season, week and position filter."""
    store = create_working_store(spark, data_dir)
    reports.refresh_leaderboards(
        store, *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS, TEAMS)
    )
    return store.read(reports.LEADERBOARDS.name)


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all players with their picker label and the player that the label resolves to."""
    return identity.player_directory(read_table(spark, data_dir, PLAYERS))


def player_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    player_id: int | None = None,
) -> DataFrame:
    """Return each player's weekly points and stat breakdown."""
    return trends.player_weekly_trend(
        read_table(spark, data_dir, PLAYER_STATS), season, player_id
    )


def position_weekly_average(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    position: str = ALL_POSITIONS,
) -> DataFrame:
    """Compute mean points per stat row for each position and week."""
    return trends.position_weekly_average(
        *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS), season, position
    )


def trend_vs_position(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    player_id: int | None = None,
) -> DataFrame:
    """Compare each player's weekly total with the weekly average for their position."""
    return trends.trend_vs_position(
        *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS), season, player_id
    )


def team_offense(spark: SparkSession, data_dir: str, season: int = SEASON) -> DataFrame:
    """Rank teams by the mean points of their offensive players."""
    return teams.team_offense(
        *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS, TEAMS), season
    )


def team_position_value(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Compute mean points and player count for each team and offensive position."""
    return teams.team_position_value(
        *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS, TEAMS), season
    )


def team_position_matrix(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Pivot mean points for the heatmap, with one row per team and one column per offensive position."""
    return teams.team_position_matrix(team_position_value(spark, data_dir, season))


def upcoming_projections(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    week: int = WEEK,
    position: str = ALL_POSITIONS,
) -> DataFrame:
    """Return each source's projections for the week after ``week``."""
    tables = read_tables(spark, data_dir, PROJECTIONS, PLAYERS, TEAMS)
    return projections.upcoming_projections(*tables, season, week, position)


def projection_pivot(
    spark: SparkSession, data_dir: str, season: int = SEASON, week: int = WEEK
) -> DataFrame:
    """Pivot the upcoming week's projected points into one column per source."""
    return projections.projection_pivot(
        _forecasts(spark, data_dir, season, week, ALL_POSITIONS)
    )


def projection_consensus(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    week: int = WEEK,
    position: str = ALL_POSITIONS,
) -> DataFrame:
    """Return the per-source projections and their consensus."""
    return projections.projection_consensus(
        _forecasts(spark, data_dir, season, week, position)
    )


def top_projections(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    week: int = WEEK,
    position: str = ALL_POSITIONS,
) -> DataFrame:
    """Return the top fifteen consensus projections for the upcoming week."""
    return projections.top_projections(
        projection_consensus(spark, data_dir, season, week, position)
    )


def top_projections_per_position(
    spark: SparkSession, data_dir: str, season: int = SEASON, week: int = WEEK
) -> DataFrame:
    """Return the top ten consensus projections for each offensive position."""
    return projections.top_projections_per_position(
        projection_consensus(spark, data_dir, season, week)
    )


def position_projection_ranking(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    week: int = WEEK,
    position: str = "WR",
) -> DataFrame:
    """Return the full consensus ranking for one position."""
    consensus = projection_consensus(spark, data_dir, season, week, position)
    return projections.position_projection_ranking(consensus, position)


def injury_report(
    spark: SparkSession, data_dir: str, position: str = ALL_POSITIONS
) -> DataFrame:
    """Return all open injury reports with player and team details, newest first."""
    return injuries.injury_report(
        *read_tables(spark, data_dir, INJURIES, PLAYERS, TEAMS), position
    )


def injury_status_counts(
    spark: SparkSession, data_dir: str, position: str = ALL_POSITIONS
) -> DataFrame:
    """Count open injury reports per game status, most severe first."""
    return injuries.injury_status_counts(
        *read_tables(spark, data_dir, INJURIES, PLAYERS), position
    )


def injuries_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open injury reports per position."""
    return injuries.injuries_by_position(
        *read_tables(spark, data_dir, INJURIES, PLAYERS)
    )


def most_injured_teams(
    spark: SparkSession, data_dir: str, position: str = ALL_POSITIONS
) -> DataFrame:
    """Return the ten teams with the most open injury reports."""
    return injuries.most_injured_teams(
        *read_tables(spark, data_dir, INJURIES, PLAYERS, TEAMS), position
    )


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON - 1,
    week: int = LAST_WEEK,
    position: str = "RB",
) -> DataFrame:
    """Save all dashboard datasets for the given filters and return each saved table's row count."""
    store = create_working_store(spark, data_dir)
    inputs = reports.ReportInputs(*read_tables(spark, data_dir, *reports.REPORT_TABLES))
    report_names = reports.refresh_reports(store, inputs, season, week, position)
    return describe_tables(store, report_names).selectExpr(
        "table_name AS report", "row_count"
    )


def _forecasts(
    spark: SparkSession, data_dir: str, season: int, week: int, position: str
) -> DataFrame:
    tables = read_tables(spark, data_dir, PROJECTIONS, PLAYERS, TEAMS)
    return projections.upcoming_forecasts(*tables, season, week, position)
