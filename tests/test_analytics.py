"""Tests for reports on small synthetic edge-case datasets, and for the iterative rating algorithms."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pytest

from tests.support import assert_same_rows, connect_duckdb, create_df, collect_tuples
from yardmark.analytics import (
    identity,
    injuries,
    performers,
    projections,
    ratings,
    trends,
)
from yardmark.plans import reports
from yardmark.queries import analysis
from yardmark.queries.sql import expand_includes
from yardmark.schemas import GAMES, INJURIES, PLAYER_STATS, PLAYERS, PROJECTIONS, TEAMS

GAME_SIDES_SQL = expand_includes(
    "WITH\n-- include: game_sides\nSELECT * FROM game_sides ORDER BY season, week"
)


def create_players_df(spark, *rows):
    return create_df(
        spark,
        PLAYERS,
        [(n, source, str(n), *rest) for n, (source, *rest) in enumerate(rows, start=1)],
    )


def stat_rows(spark, *rows):
    records = [
        (n, player_id, week, week, 2023, stat_type, value, None, None, points)
        for n, (player_id, week, stat_type, value, points) in enumerate(rows)
    ]
    return create_df(spark, PLAYER_STATS, records)


@pytest.fixture
def inputs(spark):
    return reports.ReportInputs(
        stat_rows(
            spark,
            (1, 10, "passing_yards", 250.0, 10.0),
            (1, 10, "passing_tds", 1.5, 3.0),
            (2, 10, "passing_tds", 1.5, 3.0),
            (2, 10, "rushing_yards", None, 1.0),
            (2, 9, "rushing_yards", 5.0, 0.5),
            (3, 10, "receptions", 4.0, 2.0),
            (4, 10, "field_goals", None, None),
            (99, 10, "receptions", 9.0, 99.0),
        ),
        create_df(
            spark,
            PROJECTIONS,
            [
                (1, 1, 17, 2023, "espn", 10.0),
                (2, 2, 17, 2023, "espn", 20.0),
                (3, 1, 17, 2023, "nfl", 30.0),
                (4, 4, 17, 2023, "espn", 5.0),
            ],
        ),
        create_df(spark, INJURIES),
        create_players_df(
            spark,
            ("nfl", "Ash", "QB", "AAA"),
            ("espn", "Ash", "QB", "AAA"),
            ("nfl", "Blake", "WR", "ZZZ"),
            ("nfl", "Casey"),
        ),
        create_df(spark, TEAMS, [(2, "Copy", "AAA"), (1, "Alphas", "AAA")]),
    )


def test_top_performers_merges_same_name_players_and_ranks_null_points_first(inputs):
    tables = inputs.stats, inputs.players, inputs.teams
    assert collect_tuples(performers.top_performers(*tables, 2023, 10)) == [
        (1, "Casey", None, None, None, None),
        (
            2,
            "Ash",
            "QB",
            "Alphas",
            17.0,
            "passing_tds: 1.5, passing_tds: 1.5, passing_yards: 250",
        ),
        (3, "Blake", "WR", "ZZZ", 2.0, "receptions: 4"),
    ]
    assert collect_tuples(
        performers.top_performers(*tables, 2023, 10, "WR"), "rank", "player_name"
    ) == [(1, "Blake")]


def test_player_trend_includes_weeks_with_only_position_stats(inputs):
    trend_df = trends.trend_vs_position(inputs.stats, inputs.players, 2023, player_id=1)
    assert_same_rows(trend_df, [(1, 9, "QB", None, 0.5), (1, 10, "QB", 13.0, 4.25)])


def test_consensus_averages_source_means_and_final_week_uses_own_projections(inputs):
    forecasts_df = projections.upcoming_forecasts(
        inputs.projections, inputs.players, inputs.teams, 2023, 17
    )
    assert collect_tuples(projections.projection_consensus(forecasts_df)) == [
        ("Ash", "QB", "Alphas", 15.0, None, None, 22.5, 2)
    ]
    pivoted_df = projections.projection_pivot(forecasts_df)
    assert pivoted_df.columns[3:] == ["espn", "yahoo", "sleeper", "nfl"]
    assert collect_tuples(pivoted_df) == [
        ("Ash", "QB", "Alphas", 15.0, None, None, 30.0)
    ]


def test_stat_breakdown_is_computed_only_for_top_k_players(inputs, monkeypatch):
    captured_names = []
    original_breakdown = performers.stat_breakdown

    def spy(stats_df, *args):
        captured_names.extend(collect_tuples(stats_df, "player_name"))
        return original_breakdown(stats_df, *args)

    monkeypatch.setattr(performers, "stat_breakdown", spy)
    performers.top_performers(inputs.stats, inputs.players, inputs.teams, 2023, 10, k=1)
    assert captured_names == [("Casey",)]


def test_refresh_overwrites_saved_reports_and_writes_empty_reports(store, inputs):
    store.replace(
        "top_performers",
        performers.top_performers(inputs.stats, inputs.players, inputs.teams, 2023, 10),
    )
    reports.refresh_reports(store, inputs, 2023, 9, "QB")
    assert collect_tuples(
        store.read("top_performers"), "player_name", "fantasy_points"
    ) == [("Ash", 0.5)]
    assert (
        store.read("injury_report").isEmpty()
        and "notes" in store.read("injury_report").columns
    )


def test_leaderboards_are_retrievable_by_week(store, inputs):
    reports.refresh_leaderboards(store, inputs.stats, inputs.players, inputs.teams)
    assert collect_tuples(
        reports.read_leaderboards(store, 2023, 9), "position_choice", "rank"
    ) == [("All", 1), ("QB", 1)]


def test_label_resolves_to_first_player_with_matching_name(spark):
    players_df = create_players_df(
        spark,
        ("nfl", "Ash (Reserve)", "K"),
        ("nfl", "Ash", "QB"),
        ("espn", "Ash", "WR"),
    )
    assert collect_tuples(
        identity.find_player(players_df, "Ash (WR - None)"), "player_id"
    ) == [(2,)]
    assert collect_tuples(identity.find_player(players_df, "Nobody")) == []
    assert collect_tuples(
        identity.player_directory(players_df), "player_id", "resolved_player_id"
    ) == [(2, 2), (3, 2), (1, 2)]


def test_injury_report_is_active_for_six_days_or_until_superseded(spark):
    report_date = date(2023, 10, 1)
    rows = [
        (1, 1, report_date, "first"),
        (2, 1, report_date, "second"),
        (3, 1, report_date + timedelta(2), None),
        (4, None, report_date, "nobody"),
    ]
    active_df = injuries.active_reports_by_date(
        create_df(spark, INJURIES, rows), ["injury_type"]
    )
    expected = [
        (report_date + timedelta(n), "second" if n <= 2 else None) for n in range(1, 9)
    ]
    assert_same_rows(active_df.select("game_date", "injury_type"), expected)


def test_near_duplicates_are_exactly_the_names_at_edit_distance_one(spark):
    names = [
        "".join(letters)
        for size in range(4)
        for letters in product("aé🏈", repeat=size)
    ]
    names += ["x" * 300, "x" * 299 + "y"]

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    players_df = create_players_df(
        spark,
        *(("nfl", name, "QB") for name in names),
        ("nfl", " A ", "QB"),
        ("nfl", "b", "K"),
        ("nfl", "c"),
    )
    expected = [
        ("QB", a, b, 1 + (a == "a"), 1 + (b == "a"))
        for a, b in combinations(sorted(names), 2)
        if is_one_edit_apart(a, b)
    ]
    assert_same_rows(identity.near_duplicate_player_names(players_df), expected)


@pytest.mark.parametrize("common_name_codes", [0, 2, 50])
def test_crosswalk_vote_counts_are_exact_for_common_names(spark, common_name_codes):
    rng = random.Random(1)
    codes = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
    names = ["Unknown"] * 4 + ["Tba"] * 3 + [f"P{n}" for n in range(25)]
    espn_players = [
        ("espn", rng.choice(names), "QB", str(rng.randrange(14))) for _ in range(45)
    ]
    nfl_players = [
        ("nfl", rng.choice(names), "QB", rng.choice([*codes, "NONE"]))
        for _ in range(50)
    ]
    name_matches = {
        (a[1], a[3], b[3])
        for a in espn_players
        for b in nfl_players
        if a[1] == b[1] and b[3] in codes
    }
    votes = defaultdict(Counter)
    for _, team_number, code in name_matches:
        votes[team_number][code] += 1
    best_codes = {
        team_number: min(counts, key=lambda code: (-counts[code], code))
        for team_number, counts in votes.items()
    }
    expected = [
        (n, code, code.title(), votes[n][code], votes[n].total())
        for n, code in best_codes.items()
    ]
    teams_df = create_df(
        spark, TEAMS, [(n, code.title(), code) for n, code in enumerate(codes)]
    )
    assert_same_rows(
        identity.team_code_crosswalk(
            create_players_df(spark, *espn_players, *nfl_players),
            teams_df,
            common_name_codes,
        ),
        expected,
    )


@pytest.fixture
def odd_games(spark, tmp_path):
    """Create a data directory of games with repeated matchups, nulls, week gaps and ties.

    The data is skewed: one team appears in about a third of the games.
    """
    rng = random.Random(2)
    rows = []
    for n in range(150):
        teams = 0 if n % 3 == 0 else rng.randrange(12), rng.choice([*range(12), None])
        period = rng.choice([1, 2, 4, None]), rng.choice([2022, 2023, 2023, None])
        rows.append(
            (
                n,
                *teams,
                None,
                *period,
                None,
                None,
                rng.randrange(4),
                rng.choice([0, 1, 30, None]),
            )
        )
    create_df(spark, GAMES, rows).write.parquet(str(tmp_path / "games.parquet"))
    return str(tmp_path)


def compute_sequential_elo(data_dir):
    sides_by_week = defaultdict(list)
    elo_by_team = defaultdict(lambda: 1500.0)
    history = []
    for season, week, *side in (
        connect_duckdb(data_dir)
        .sql(GAME_SIDES_SQL)
        .filter("week IS NOT NULL")
        .fetchall()
    ):
        sides_by_week[season, week].append(side)
    for period in sorted(sides_by_week):
        deltas = defaultdict(float)
        for team, opponent, team_score, opponent_score in sides_by_week[period]:
            expected = 1 / (
                1 + 10 ** ((elo_by_team[opponent] - elo_by_team[team]) / 400)
            )
            deltas[team] += 20 * (
                (team_score > opponent_score)
                + (team_score == opponent_score) / 2
                - expected
            )
        for team, delta in deltas.items():
            history.append(
                (team, *period, elo_by_team[team], elo_by_team[team] + delta)
            )
            elo_by_team[team] += delta
    return history


def solve_strength_ratings(data_dir):
    sides = connect_duckdb(data_dir).sql(GAME_SIDES_SQL).fetchall()
    index = {key: n for n, key in enumerate({(side[0], side[2]) for side in sides})}
    matchup_counts = np.zeros((len(index), len(index)))
    margins = np.zeros(len(index))
    for season, _, team, opponent, team_score, opponent_score in sides:
        matchup_counts[index[season, team], index[season, opponent]] += 1
        margins[index[season, team]] += team_score - opponent_score
    game_counts = matchup_counts.sum(axis=1)
    solution = np.linalg.solve(np.diag(game_counts + 4) - matchup_counts, 400 + margins)
    return [
        (
            *key,
            int(game_counts[n]),
            float(margins[n] / game_counts[n]),
            float(solution[n]),
        )
        for key, n in index.items()
    ]


@pytest.mark.parametrize("lane_opponents", [2, 1000])
def test_elo_matches_sequential_reference_with_and_without_team_splitting(
    spark, odd_games, lane_opponents
):
    games_df = spark.read.parquet(f"{odd_games}/games.parquet")
    assert_same_rows(
        ratings.team_elo_ratings(games_df, lane_opponents=lane_opponents),
        compute_sequential_elo(odd_games),
    )


def test_elo_matches_sequential_reference_on_sample_data(spark, data_root):
    assert_same_rows(
        analysis.team_elo_ratings(spark, f"{data_root}/sf0.01"),
        compute_sequential_elo(f"{data_root}/sf0.01"),
    )


def test_strength_ratings_match_linear_system_solution(spark, odd_games):
    assert_same_rows(
        analysis.team_strength_ratings(spark, odd_games),
        solve_strength_ratings(odd_games),
        tolerance=1e-7,
    )


def test_ratings_are_empty_for_empty_input(spark):
    assert ratings.team_elo_ratings(create_df(spark, GAMES)).isEmpty()
    assert ratings.team_strength_ratings(create_df(spark, GAMES)).isEmpty()


def test_approx_percentiles_are_within_rank_error(spark, data_root):
    scores = connect_duckdb(f"{data_root}/sf0.01").sql(
        """SELECT season, position, list(score) FROM (
               SELECT season, position, round(sum(fantasy_points), 6) AS score
               FROM player_stats JOIN players USING (player_id)
               WHERE season IS NOT NULL AND game_id IS NOT NULL AND fantasy_points IS NOT NULL
               GROUP BY player_id, season, game_id, position
           ) GROUP BY ALL"""
    )
    groups = {
        (season, position): np.array(values)
        for season, position, values in scores.fetchall()
    }
    estimates = analysis.approx_points_percentiles(
        spark, f"{data_root}/sf0.01"
    ).collect()
    assert {(row.season, row.position): row.score_count for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        values = groups[row.season, row.position]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_approx_active_players_are_close_to_exact_counts(spark, data_root):
    rows = (
        connect_duckdb(f"{data_root}/sf0.01")
        .sql("SELECT season, week, player_id FROM player_stats")
        .fetchall()
    )
    players_by_week = defaultdict(list)
    for season, week, player_id in (row for row in rows if None not in row):
        players_by_week[season, week].append(player_id)
    estimates = analysis.approx_active_players(spark, f"{data_root}/sf0.01").collect()
    assert {(row.season, row.week): row.stat_rows for row in estimates} == {
        key: len(ids) for key, ids in players_by_week.items()
    }
    for row in estimates:
        for window_start, estimate in zip(
            [(row.season, row.week), (row.season,), ()], row[3:]
        ):
            exact_count = len(
                {
                    player_id
                    for key, ids in players_by_week.items()
                    if window_start <= key <= (row.season, row.week)
                    for player_id in ids
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
