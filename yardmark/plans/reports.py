"""Materialize the dashboard datasets so they can be served without recomputation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from yardmark.analytics import estimates, injuries, performers, projections, teams
from yardmark.analytics.selections import filter_period
from yardmark.schemas import INJURIES, PLAYER_STATS, PLAYERS, PROJECTIONS, TEAMS, Table
from yardmark.session import run_concurrently
from yardmark.sources.store import TableStore
from yardmark.vocabulary import ALL_POSITIONS

LEADERBOARDS = Table(
    "weekly_leaderboards",
    {
        "season": "int",
        "week": "int",
        "position_choice": "string",
        "rank": "int",
        "player_name": "string",
        "position": "string",
        "team": "string",
        "fantasy_points": "double",
    },
    partition_by=("season",),
    sort_by=("week", "position_choice", "rank"),
)
PLAYER_SKETCHES = "weekly_player_sketches"

REPORT_TABLES = (PLAYER_STATS, PROJECTIONS, INJURIES, PLAYERS, TEAMS)


@dataclass(frozen=True)
class ReportInputs:
    """The dashboard's source tables from the warehouse, in the order of ``REPORT_TABLES``."""

    stats: DataFrame
    projections: DataFrame
    injuries: DataFrame
    players: DataFrame
    teams: DataFrame


def dashboard_reports(
    inputs: ReportInputs, season: int, week: int, position: str
) -> dict[str, DataFrame]:
    """Build the dashboard datasets for the given filters. The two team reports always cover all offensive positions."""
    dimensions = inputs.players, inputs.teams
    filters = season, week, position
    consensus = projections.projection_consensus(
        projections.upcoming_forecasts(inputs.projections, *dimensions, *filters)
    )
    return {
        "top_performers": performers.top_performers(
            inputs.stats, *dimensions, *filters
        ),
        "team_offense": teams.team_offense(inputs.stats, *dimensions, season),
        "team_position_value": teams.team_position_value(
            inputs.stats, *dimensions, season
        ),
        "upcoming_projections": projections.upcoming_projections(
            inputs.projections, *dimensions, *filters
        ),
        "projection_consensus": consensus,
        "top_projections": projections.top_projections(consensus),
        "injury_report": injuries.injury_report(inputs.injuries, *dimensions, position),
        "injury_status_counts": injuries.injury_status_counts(
            inputs.injuries, inputs.players, position
        ),
        "most_injured_teams": injuries.most_injured_teams(
            inputs.injuries, *dimensions, position
        ),
    }


def refresh_reports(
    store: TableStore,
    inputs: ReportInputs,
    season: int,
    week: int,
    position: str = ALL_POSITIONS,
) -> list[str]:
    """Overwrite all dashboard datasets and return their names.

    A single commit ensures that readers never see a mix of datasets built with different filters.
    """
    reports = dashboard_reports(inputs, season, week, position)
    store.commit(
        *run_concurrently(
            store.spark,
            (partial(store.stage_replacement, *item) for item in reports.items()),
        )
    )
    return list(reports)


def refresh_leaderboards(
    store: TableStore, stats_df: DataFrame, players_df: DataFrame, teams_df: DataFrame
) -> None:
    """Precompute the top ten for every season, week and position filter in the dashboard."""
    store.commit(
        store.stage_replacement(
            LEADERBOARDS, performers.weekly_leaderboards(stats_df, players_df, teams_df)
        )
    )


def read_leaderboards(store: TableStore, season: int, week: int) -> DataFrame:
    """Read the saved leaderboards for one week. Partition pruning skips other seasons."""
    return filter_period(store.read(LEADERBOARDS.name), season, week).orderBy(
        "position_choice", "rank"
    )


def refresh_active_players(store: TableStore, stats_df: DataFrame) -> DataFrame:
    """Save weekly player sketches and use them to estimate distinct active player counts."""
    return estimates.approx_active_players(
        store.replace(PLAYER_SKETCHES, estimates.weekly_player_sketches(stats_df))
    )
