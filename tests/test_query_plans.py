"""Tests for the physical plan properties that determine whether reports scale to large tables."""

from __future__ import annotations

import re

import pytest

from tests.support import get_executed_plan
from yardmark.queries.catalog import all_queries
from yardmark.session import settings

JSON_PARSER_PATTERN = (
    "parseJson|from_json|json_array_length|lengthOfJsonArray|get_json_object|json_tuple"
)

# Expected number of player_stats scans in each report's final plan.
EXPECTED_STAT_SCANS = {
    "top_performers": 1,
    "player_weekly_trend": 1,
    "position_weekly_average": 1,
    "team_offense": 1,
    "team_position_matrix": 1,
    "player_rolling_form": 1,
    "projection_accuracy": 1,
    "injury_flagged_projections": 1,
    "points_by_injury_status": 1,
    "points_rollup": 1,
    "approx_points_percentiles": 1,
    "top_projections_per_position": 0,
    "injury_spells": 0,
    "near_duplicate_player_names": 0,
    "constraint_violations": 0,
}


@pytest.fixture
def plan_of(spark, data_root):
    """Return a function that gets a query's physical plan with auto-broadcast disabled to simulate large tables."""

    def get_plan(name):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            return (
                all_queries()[name](spark, f"{data_root}/sf0.001")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return get_plan


@pytest.mark.parametrize("name", EXPECTED_STAT_SCANS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not any(
        operator in plan
        for operator in ("Broadcast", "CartesianProduct", "Python", "Pandas")
    )
    assert plan.count("player_stats.parquet") == EXPECTED_STAT_SCANS[name]


def test_stats_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = (
        line
        for line in plan_of("top_performers").splitlines()
        if "player_stats.parquet" in line
    )
    assert "EqualTo(season,2023)" in scan and "EqualTo(week,10)" in scan
    assert "snap_count" not in scan and "created_at" not in scan


def test_trend_vs_position_scans_stats_once(spark, data_root):
    plan = get_executed_plan(
        all_queries()["trend_vs_position"](spark, f"{data_root}/sf0.001")
    )
    assert plan.count("fantasy_points:double") == 1


def test_top_k_queries_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject(limit=15" in plan_of("top_projections")
    assert "10, Partial" in plan_of("top_projections_per_position")


def test_projection_consensus_avoids_global_sort(plan_of):
    assert "rangepartitioning" not in plan_of("projection_consensus")


@pytest.mark.parametrize(
    "name", ["flatten_game_logs", "known_player_reports", "unknown_player_reports"]
)
def test_json_payload_is_parsed_once(plan_of, name):
    assert len(re.findall(JSON_PARSER_PATTERN, plan_of(name))) == 1


def test_response_is_parsed_only_in_the_branch_for_its_type(plan_of):
    """The two wrapped response types each parse their nested field twice; all other types share one check."""
    (line,) = (
        line
        for line in plan_of("raw_object_paths").splitlines()
        if re.search(JSON_PARSER_PATTERN, line)
    )
    assert len(re.findall(JSON_PARSER_PATTERN, line)) == 2 + 2 + 1


def test_team_offense_reuses_aggregation_shuffles(plan_of):
    assert plan_of("team_offense").count("Exchange") <= 6
