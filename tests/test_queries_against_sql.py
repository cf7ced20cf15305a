"""Tests comparing each SQL-expressible query with its reference SQL on the sample data and a corrupted copy."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.spoiled_data import write_corrupted_copy
from tests.support import assert_same_rows, connect_duckdb, values_match, collect_tuples
from yardmark.operators import joins, sequences
from yardmark.queries.catalog import all_queries
from yardmark.queries.sql import load_partial_statements, load_statements

STATEMENTS = load_statements() | load_partial_statements()

# Sort columns for queries that guarantee an output order.
ORDERED_BY = {
    "position_counts": ["player_count"],
    "multi_source_players": ["source_count"],
    "top_performers": ["rank"],
    "player_directory": ["name", "player_id"],
    "team_offense": ["avg_fantasy_points"],
    "team_position_value": ["team", "position"],
    "upcoming_projections": ["projected_points", "player_name"],
    "top_projections": ["rank"],
    "position_projection_ranking": ["rank"],
    "injury_report": ["report_date", "player_name"],
    "injury_status_counts": ["status_order"],
    "injuries_by_position": ["report_count"],
    "most_injured_teams": ["rank"],
}


def assert_matches_statement(spark: SparkSession, name: str, data_dir: str) -> None:
    result = all_queries()[name](spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(STATEMENTS[name])
        columns = reference.columns
        is_json = [str(dtype) == "JSON" for dtype in reference.types]
        expected = reference.fetchall()
    if name in load_statements():
        assert result.columns == columns
    actual = collect_tuples(result, *columns)

    def normalize_rows(rows: list[tuple]) -> list[tuple]:
        return [
            tuple(
                _canonicalize_json(value) if flag else value
                for value, flag in zip(row, is_json)
            )
            for row in rows
        ]

    assert_same_rows(normalize_rows(actual), normalize_rows(expected))
    for index in map(columns.index, ORDERED_BY.get(name, [])):
        assert all(
            values_match(actual_row[index], expected_row[index])
            for actual_row, expected_row in zip(actual, expected)
        )


def _canonicalize_json(text: str | None) -> str:
    return json.dumps(json.loads(text or "null"), sort_keys=True)


@pytest.fixture(scope="module")
def comparisons(spark, data_root, tmp_path_factory, request):
    """Run the selected comparisons in a thread pool, since no single comparison uses all cores."""
    data_dirs = {
        "sample": f"{data_root}/sf0.01",
        "spoiled": tmp_path_factory.mktemp("spoiled"),
    }
    write_corrupted_copy(f"{data_root}/sf0.001", data_dirs["spoiled"], seed=1)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            assert_matches_statement,
            spark.newSession(),
            case["name"],
            str(data_dirs[case["data"]]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sample", "spoiled"])
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()


@pytest.mark.parametrize(
    "name",
    [
        "player_feed_history",
        "league_roster_moves",
        "refresh_weekly_totals",
        "stream_injury_status_changes",
        "stream_in_game_injury_followups",
    ],
)
def test_large_table_and_skew_code_paths_match_reference_sql(
    spark, data_root, monkeypatch, name
):
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(joins, "MEASURED_BROADCAST_BYTES", -1)
    assert_matches_statement(spark, name, f"{data_root}/sf0.001")
