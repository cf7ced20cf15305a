"""Tests for models: holdout accuracy, data leakage, and agreement with brute-force results where available."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    make_message,
    collect_tuples,
)
from yardmark.analytics.lineups import player_outlook
from yardmark.feeds.leagues import latest_snapshots
from yardmark.models import blending, game_points, injury_return, matching, waivers
from yardmark.operators.breaks import find_optimal_breaks
from yardmark.queries import predictions
from yardmark.schemas import (
    GAMES,
    INJURIES,
    LINE_STATS,
    PLAYER_STATS,
    PLAYERS,
    PROJECTIONS,
    TOPIC_MESSAGES,
)
from yardmark.session import materialize
from yardmark.sources.files import read_tables

OFFENSE_FILTER = "position IN ('QB', 'RB', 'WR', 'TE')"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_forecasts_beat_position_mean_baseline_without_target_leakage(
    spark, data_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    forecasts = predictions.forecast_game_points(spark, data_dir, model_path=model_path)
    baseline_rows = (
        connect_duckdb(data_dir)
        .sql(
            f"""SELECT player_id, week, game_id, position, round(sum(fantasy_points), 6) AS points,
                   avg(points) FILTER (season < 2023) OVER (PARTITION BY position) AS baseline
            FROM player_stats JOIN players USING (player_id)
            WHERE {OFFENSE_FILTER} AND season + week + game_id + fantasy_points IS NOT NULL
            GROUP BY player_id, season, week, game_id, position QUALIFY season = 2023"""
        )
        .fetchall()
    )
    forecast_rows = collect_tuples(forecasts)
    assert_same_rows(
        [row[:5] for row in forecast_rows], [row[:5] for row in baseline_rows]
    )
    errors, baseline_errors = (
        [row[5] - row[4] for row in rows] for rows in (forecast_rows, baseline_rows)
    )
    assert np.linalg.norm(errors) <= 0.9 * np.linalg.norm(baseline_errors)

    stats, *other_tables = read_tables(
        spark, data_dir, PLAYER_STATS, PLAYERS, PROJECTIONS, INJURIES, GAMES
    )
    perturbed_stats = stats.withColumn(
        "fantasy_points",
        F.expr("fantasy_points * IF(season = 2023 AND week >= 5, 3, 1)"),
    )
    new_forecasts = game_points.predict(
        game_points.build_appearance_examples(perturbed_stats, *other_tables),
        2023,
        model_path,
    )
    assert_same_rows(
        *(
            collect_tuples(df.where("week <= 5").drop("actual_points"))
            for df in (new_forecasts, forecasts)
        )
    )


def test_injury_return_model_beats_median_baseline(spark, data_dir, tmp_path):
    model_path = str(tmp_path / "model")
    estimates = predictions.predict_injury_return(
        spark, data_dir, model_path=model_path
    ).collect()
    reports = connect_duckdb(data_dir).sql(
        "SELECT *, IF(return_date >= report_date, return_date - report_date, NULL) AS days_out FROM injuries"
    )
    holdout = reports.filter("report_date >= '2023-08-01'").select(
        "injury_id, player_id, report_date, days_out"
    )
    assert_same_rows([row[:4] for row in estimates], holdout.fetchall())
    [(median,)] = (
        reports.filter("return_date < '2023-08-01'").median("days_out").fetchall()
    )
    actual, predicted = np.array(
        [row[3:] for row in estimates if row.actual_days is not None]
    ).T
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(median - actual).mean()

    edge_cases = create_df(
        spark,
        INJURIES,
        [
            (1, None, date(2024, 1, 1)),
            (2, -5, date(2024, 1, 1), "Hiccups", "", "?", "Maybe"),
        ],
    )
    edge_case_estimates = injury_return.predict(
        injury_return.build_report_examples(edge_cases, create_df(spark, PLAYERS)),
        date(2024, 1, 1),
        model_path,
    )
    assert [0 <= row.predicted_days < 100 for row in edge_case_estimates.collect()] == [
        True,
        True,
    ]


def test_injury_return_model_handles_empty_training_set(spark, tmp_path):
    examples = injury_return.build_report_examples(
        create_df(spark, INJURIES, [(1, 1, date(2024, 1, 1))]),
        create_df(spark, PLAYERS),
    )
    injury_return.train(examples, date(2023, 1, 1), str(tmp_path / "model"))
    assert (
        injury_return.predict(examples, date(2023, 1, 1), str(tmp_path / "model"))
        .first()
        .predicted_days
        >= 0
    )


def test_missed_game_model_beats_base_rate_baseline(spark, data_dir):
    estimates = collect_tuples(predictions.predict_missed_games(spark, data_dir))
    baseline_rows = connect_duckdb(data_dir).sql(f"""WITH cases AS (
                SELECT DISTINCT players.player_id, game_id, season
                FROM players JOIN teams ON team = abbreviation JOIN games ON team_id IN (home_team_id, away_team_id)
                JOIN injuries ON injuries.player_id = players.player_id AND game_date - report_date BETWEEN 1 AND 6
                WHERE ({OFFENSE_FILTER} OR position = 'K') AND season + home_score + away_score IS NOT NULL
            )
            SELECT player_id, game_id, played IS NULL AS missed, avg(missed::INT) FILTER (season < 2023) OVER ()
            FROM cases
            LEFT JOIN (SELECT DISTINCT player_id, game_id, true AS played FROM player_stats) USING (player_id, game_id)
            QUALIFY season = 2023""").fetchall()
    assert_same_rows([row[:3] for row in estimates], [row[:3] for row in baseline_rows])
    assert all(0 <= row[3] <= 1 for row in estimates)
    brier_score, baseline_score = (
        np.mean([(row[3] - row[2]) ** 2 for row in rows])
        for rows in (estimates, baseline_rows)
    )
    assert brier_score <= 0.9 * baseline_score


def test_blend_weights_match_least_squares_solution(spark, data_dir):
    examples = (
        connect_duckdb(data_dir)
        .sql(
            f"""WITH actuals AS (SELECT player_id, season, week, sum(fantasy_points) AS actual
                             FROM player_stats GROUP BY ALL),
                 forecasts AS (PIVOT projections ON source IN ('espn', 'yahoo', 'sleeper')
                               USING avg(projected_points) GROUP BY player_id, season, week)
            SELECT position, season, 1 AS one, espn, yahoo, sleeper, actual
            FROM actuals JOIN forecasts USING (player_id, season, week) JOIN players USING (player_id)
            WHERE {OFFENSE_FILTER}"""
        )
        .df()
    )
    expected = []
    feature_columns = ["one", "espn", "yahoo", "sleeper"]
    for position, rows in examples.dropna().groupby("position"):
        train = rows[rows.season < 2023]
        test = rows[rows.season == 2023]
        weights = np.linalg.lstsq(train[feature_columns], train.actual)[0]
        rmse = np.sqrt(np.mean((test[feature_columns] @ weights - test.actual) ** 2))
        expected.append(
            (position, len(train), len(test), *weights.tolist(), float(rmse))
        )
    assert_same_rows(predictions.blend_projection_sources(spark, data_dir), expected)


def test_rank_deficient_blends_have_null_weights(spark):
    players = create_df(
        spark,
        PLAYERS,
        [(1, None, None, "Tied", "QB"), (2, None, None, "Constant", "RB")],
    )
    stats, forecasts = [], []
    for player in (1, 2):
        for week in range(1, 9):
            stats.append(
                {
                    "player_id": player,
                    "season": 2022,
                    "week": week,
                    "fantasy_points": float(week % 3),
                }
            )
            points = {
                "espn": week * 0.1,
                "yahoo": week**2 * 1.0,
                "sleeper": week * 0.11 + 1 if player == 1 else 0.1,
            }
            forecasts += [
                (0, player, week, 2022, source, value)
                for source, value in points.items()
            ]
    blends = blending.blend_projection_sources(
        create_df(spark, PROJECTIONS, forecasts),
        create_df(spark, PLAYER_STATS, stats),
        players,
        2023,
    )
    assert_same_rows(
        blends, [(position, 8, 0, *[None] * 5) for position in ("QB", "RB")]
    )


def test_player_tiers_are_near_optimal(spark, data_dir):
    tiers = predictions.player_tiers(spark, data_dir)
    averages = connect_duckdb(data_dir).sql(
        f"""SELECT player_id, position, round(sum(fantasy_points), 6) / count(DISTINCT game_id)
            FROM player_stats JOIN players USING (player_id)
            WHERE season = 2023 AND game_id + fantasy_points IS NOT NULL AND ({OFFENSE_FILTER} OR position IN ('K', 'DEF'))
            GROUP BY ALL"""
    )
    assert_same_rows(tiers.drop("tier", "tier_mean"), averages.fetchall())
    for _, rows in tiers.toPandas().sort_values("points_per_game").groupby("position"):
        assert rows.tier.is_monotonic_decreasing and set(rows.tier) == {1, 2, 3, 4, 5}
        min_error = find_optimal_breaks(
            rows.points_per_game.to_numpy(), np.ones(len(rows)), 5
        )[1]
        assert ((rows.points_per_game - rows.tier_mean) ** 2).sum() <= 1.16 * min_error


def test_similar_players_match_brute_force_nearest_neighbours(spark, data_dir):
    per_game_sql = ", ".join(
        f"coalesce(sum(fantasy_points) FILTER (stat_type = '{stat}'), 0) / count(DISTINCT game_id)"
        for stat in LINE_STATS
    )
    profiles = (
        connect_duckdb(data_dir)
        .sql(
            f"""SELECT player_id, position, [{per_game_sql}] AS profile FROM player_stats JOIN players USING (player_id)
            WHERE season = 2023 AND game_id IS NOT NULL AND {OFFENSE_FILTER} GROUP BY player_id, position"""
        )
        .df()
    )
    expected = []
    for position, rows in profiles.groupby("position"):
        vectors = np.stack(rows.profile)
        for player, vector in zip(rows.player_id, vectors):
            nearest = np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6].tolist()
            expected += [
                (player, rank, position, distance)
                for rank, distance in enumerate(nearest, start=1)
            ]
    assert_same_rows(
        predictions.similar_players(spark, data_dir).drop("similar_player_id"), expected
    )


def test_matching_links_records_with_name_variants(spark):
    # Generate synthetic players with deliberate misspellings and missing fields.
    rng = random.Random(1)
    first_names, last_names = (
        ["".join(rng.choices(string.ascii_lowercase, k=7)).title() for _ in range(n)]
        for n in (60, 150)
    )
    name_formatters = [
        lambda first, last: f"{first} {last}",
        lambda first, last: f" {first.upper()}  {last}",
        lambda first, last: f"{first} {last} Jr. (Reserve)",
        lambda first, last: f"{first[0]}. {last}",
        lambda first, last: f"{first[:3]}h{first[3:]} {last.replace('e', 'é')}",
    ]
    rows = []
    for person_id in range(400):
        name = (rng.choice(first_names), rng.choice(last_names))
        position = rng.choice("QRWT")
        team = rng.randrange(30)
        bio = (
            date(1990, 1, 1) + timedelta(rng.randrange(3000)),
            f"College {rng.randrange(40)}",
        )
        for source_index, source in enumerate(("nfl", "sleeper")):
            source_bio = bio if rng.random() < 0.7 else ()
            rows.append(
                (
                    2 * person_id + source_index,
                    source,
                    None,
                    rng.choice(name_formatters)(*name),
                    position,
                    str(team),
                    None,
                    None,
                    *source_bio,
                )
            )
    records = matching.normalize_records(
        create_df(
            spark, PLAYERS, [*rows, (900, None, None, ""), (902, "espn", None, "")]
        )
    )
    candidates = matching.candidate_pairs(records)
    scored = matching.predict(candidates, matching.fit(records, candidates)).collect()
    is_true_match = [
        row.player_id_a // 2 == row.player_id_b // 2
        for row in scored
        if row.match_probability > 0.5
    ]
    assert (
        len(scored) > 450
        and sum(is_true_match) >= 0.95 * 400
        and np.mean(is_true_match) >= 0.97
    )


def test_matching_agrees_with_held_out_bio_data(spark, data_dir):
    (players,) = read_tables(spark, data_dir, PLAYERS)
    bio_columns = ["birth_date", "college", "height", "weight"]
    masked_players = players.withColumns(
        {name: F.expr(f"IF(hash(player_id) > 0, {name}, NULL)") for name in bio_columns}
    )
    records = materialize(matching.normalize_records(masked_players))
    candidates = materialize(matching.candidate_pairs(records))
    scored = matching.predict(candidates, matching.fit(records, candidates))

    bios = {
        row[0]: row[1:]
        for row in collect_tuples(players, "player_id", "source", *bio_columns)
        if None not in row[:3]
    }
    true_pairs = {
        (a, b)
        for a, b in combinations(sorted(bios), 2)
        if bios[a] != bios[b] and bios[a][1:] == bios[b][1:]
    }
    predicted = {
        row[:2]
        for row in collect_tuples(scored.where("match_probability > 0.5"))
        if bios.keys() >= set(row[:2])
    }
    assert len(predicted & true_pairs) >= 0.95 * len(true_pairs) and len(
        predicted & true_pairs
    ) >= 0.85 * len(predicted)


def test_matching_agrees_with_manual_reviews(spark, data_dir):
    reviews = connect_duckdb(data_dir).sql(
        """SELECT least(a.player_id, b.player_id), greatest(a.player_id, b.player_id), same_person
           FROM player_match_reviews AS review JOIN players AS a USING (player_id)
           JOIN players AS b ON other_player_id = b.player_id WHERE same_person IS NOT NULL AND a.source <> b.source"""
    )
    scored = predictions.learned_player_matching(spark, data_dir)
    predicted = {
        row[:2] for row in collect_tuples(scored.where("match_probability > 0.5"))
    }
    assert (
        np.mean(
            [
                ((id_a, id_b) in predicted) == is_match
                for id_a, id_b, is_match in reviews.fetchall()
            ]
        )
        > 0.9
    )


def test_candidate_pairs_are_complete_when_a_block_is_split(spark):
    rows = [(n, "nfl" if n < 3 else "sleeper", None, "Ash Vale") for n in range(1, 5)]
    rows += [
        (n, ("nfl", "sleeper", "espn")[n % 3], None, "Ash Vale", f"P{n}")
        for n in range(5, 20)
    ]
    candidates = matching.candidate_pairs(
        matching.normalize_records(create_df(spark, PLAYERS, rows)), lane_profiles=4
    )
    expected = [
        (left[0], right[0], left[1], right[1])
        for left, right in combinations(rows, 2)
        if left[1] != right[1]
    ]
    assert_same_rows(candidates.select(candidates.columns[:4]), expected)


def test_waivers_recommend_healthy_free_agents_for_weak_positions(spark):
    today = date(2023, 11, 14)
    pool = {
        "a": ("WR", 30.0),
        "b": ("WR", 10.0),
        "c": ("WR", 12.0),
        "d": ("WR", 11.0),
        "reserve": ("WR", 50.0),
    }
    pool |= {
        "hurt": ("RB", 20.0),
        "back": ("RB", 3.0),
        "lineman": ("OL", 99.0),
        "blank": ("", 99.0),
    }
    players = create_df(
        spark,
        PLAYERS,
        [(n, "sleeper", key, key, pool[key][0]) for n, key in enumerate(pool)],
    )
    projections = create_df(
        spark,
        PROJECTIONS,
        [(n, n, 11, 2023, "espn", pool[key][1]) for n, key in enumerate(pool)],
    )
    reports = [
        (1, 4, today - timedelta(60), None, None, None, "Reserve"),
        (2, 5, today, None, None, None, "Out"),
    ]
    shared_players = [f"core{n}" for n in range(40)]
    rosters = {
        "one": [[*shared_players, "hurt"], ["a"]],
        "two": [[*shared_players, "b", "back"]],
        "new": [[]],
    }
    messages = []
    for n, (league, teams) in enumerate(rosters.items()):
        team_payloads = [
            {"roster": [{"player_id": key, "starting": True} for key in team]}
            for team in teams
        ]
        payload = {
            "source": "sleeper",
            "type": "league",
            "data": {"league_id": league, "teams": team_payloads},
        }
        messages.append(make_message(n, "fantasy-transactions", payload))

    outlook = player_outlook(
        players, projections, create_df(spark, INJURIES, reports), 2023, 11, today
    )
    recommended = waivers.waiver_recommendations(
        latest_snapshots(create_df(spark, TOPIC_MESSAGES, messages)), outlook, k=3
    )
    picks = defaultdict(list)
    for row in recommended.orderBy("rank").collect():
        picks[row.league_key, row.team_index].append((row.source_id, row.gain))
    assert picks == {
        ("one", 1): [("b", 10), ("back", 3), ("c", 12)],
        ("one", 2): [("back", 3)],
        ("two", 1): [("a", 20), ("c", 2), ("d", 1)],
        ("new", 1): [("a", 30), ("back", 3), ("c", 12)],
    }
