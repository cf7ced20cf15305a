"""Check the reports against manually calculated results for a small synthetic season.

The data covers a duplicate team code, two teams with the same name, a numeric team id, a duplicate game,
ties, nulls, an unknown player, and reports on both sides of every time boundary.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    make_message,
    minutes_after_noon,
    collect_tuples,
)
from yardmark import schemas
from yardmark.analytics.lineups import player_outlook
from yardmark.queries.catalog import all_queries
from yardmark.sources.files import read_tables


def september_date(day: int) -> date:
    return date(2023, 9, day)


def make_league_snapshot(message_id: int, sent_minute: int, *rosters: str) -> dict:
    """Build a league snapshot message. Each roster letter is a player id; uppercase marks a starter."""
    teams = [
        {
            "team_no": team_no,
            "roster": [
                {"player_id": letter.lower(), "starting": letter.isupper()}
                for letter in roster
            ],
        }
        for team_no, roster in enumerate(rosters, start=1)
    ]
    data = {"league_id": "x", "teams": teams}
    payload = {
        "source": "sleeper",
        "type": "league",
        "timestamp": minutes_after_noon(sent_minute),
        "data": data,
    }
    return make_message(message_id, "fantasy-transactions", payload)


SEASON = {
    schemas.TEAMS: [
        (1, "Alphas", "AAA", "East", "North"),
        (2, "Betas", "BBB", "East", "North"),
        (3, "Copy", "AAA", "West", "South"),
        (4, "Alphas", "CCC"),
    ],
    schemas.PLAYERS: [
        (1, "nfl", "1", "Ash", "RB", "AAA"),
        (2, "espn", "1", "Ash", "RB", "7"),
        (3, "sleeper", "b", "Blake", "WR", "BBB"),
        (4, "sleeper", "c", "Casey", "WR", "CCC"),
        (5, "nfl", "5", "Blake", None, "AAA"),
        (6, "sleeper", "d", "Drew", "WR", None),
        (7, "nfl", "1", "A. Vale", "", ""),
    ],
    schemas.GAMES: [
        (1, 1, 2, september_date(10), 1, 2023, None, None, 20, 10),
        (2, 1, 2, september_date(10), 1, 2023, None, None, 0, 99),
        (3, 2, 1, date(2023, 10, 8), 5, 2023, None, None, 7, 7),
        (4, 2, 4, None, 11, 2023),
        (5, 4, 2, date(2023, 10, 15), 6, 2023, None, None, 3, 0),
    ],
    schemas.PLAYER_STATS: [
        (stat_id, player_id, game_id, week, 2023, stat, value, None, None, points)
        for stat_id, (player_id, game_id, week, stat, value, points) in enumerate(
            [
                (1, 1, 1, "rushing_yards", 60.0, 6.0),
                (1, 1, 1, "receptions", 2.0, 1.0),
                (1, 3, 5, "rushing_yards", 30.0, 3.0),
                (2, 1, 1, "rushing_yards", 10.0, 2.0),
                (3, 1, 1, "receiving_yards", 50.0, 5.0),
                (3, 5, 6, "receptions", 4.0, 2.0),
                (4, 5, 6, "receiving_yards", 50.0, 8.0),
                (6, 1, 1, "receptions", None, None),
                (99, 1, 1, "sacks", 1.0, 9.0),
                (99, 1, 4, "sacks", 1.0, 1.0),
            ]
        )
    ],
    schemas.PROJECTIONS: [
        (1, 3, 11, 2023, "espn", 10.0),
        (2, 3, 11, 2023, "espn", 14.0),
        (3, 3, 11, 2023, "nfl", 6.0),
        (4, 4, 11, 2023, "yahoo", 9.0),
        (5, 1, 11, 2023, "sleeper", 20.0),
        (6, 6, 11, 2023, "espn", None),
        (7, 1, 1, 2023, "espn", 10.0),
        (8, 1, 5, 2023, "espn", 2.0),
        (9, 1, 2, 2023, "espn", 5.0),
        (10, 1, 1, 2023, None, 1.0),
    ],
    schemas.INJURIES: [
        (
            1,
            1,
            september_date(4),
            "Sprain",
            "Knee",
            None,
            "Questionable",
            None,
            september_date(10),
        ),
        (2, 1, september_date(11), None, None, None, "Out"),
        (3, 1, september_date(19), "Cut", "Hand", None, "out"),
        (4, 3, september_date(10), None, None, None, "Probable"),
        (5, 6, september_date(1), None, None, None, "Out"),
        (6, 5, None, None, None, None, "Doubtful"),
        (7, 7, None),
        (8, 99, None, None, None, None, "Out"),
    ],
    schemas.TOPIC_MESSAGES: [
        make_league_snapshot(1, -20, "bc", "c"),
        make_league_snapshot(2, -30, "bc", "z"),
        make_league_snapshot(3, -10, "Db", "C"),
    ],
}

ASH = ("Ash", "RB", "Alphas", None, None, 20.0, 20.0)
BLAKE = ("Blake", "WR", "Betas", 12.0, None, None, 9.0)
CASEY = ("Casey", "WR", "Alphas", None, 9.0, None, 9.0)
FORMATS = {"Standard": 0.0, "Half PPR": 0.5, "PPR": 1.0}

EXPECTED = {
    "team_offense": [
        (None, None, 1),
        ("Alphas", 4.5, 2),
        ("Betas", 3.5, 1),
        ("7", 2.0, 1),
    ],
    "team_position_value": [
        ("7", "RB", 2.0, 1),
        ("Alphas", "RB", 10 / 3, 1),
        ("Alphas", "WR", 8.0, 1),
        ("Betas", "WR", 3.5, 1),
        (None, "WR", None, 1),
    ],
    "team_position_matrix": [
        ("7", None, 2.0, None, None),
        ("Alphas", None, 10 / 3, 8.0, None),
        ("Betas", None, None, 3.5, None),
        (None, None, None, None, None),
    ],
    "team_standings": [
        (2023, 1, "East", "North", 1, 0, 1, 27, 17, 0.75, 1),
        (2023, 2, "East", "North", 0, 2, 1, 17, 30, 1 / 6, 2),
        (2023, 4, None, None, 1, 0, 0, 3, 0, 1.0, None),
    ],
    "points_rollup": [
        ("team", 2023, "East", "North", 1, 3, 1, 10.0),
        ("team", 2023, "East", "North", 2, 2, 1, 7.0),
        ("team", 2023, None, None, 4, 1, 1, 8.0),
        ("team", 2023, None, None, None, 2, 2, 2.0),
        ("division", 2023, "East", "North", None, 5, 2, 17.0),
        ("division", 2023, None, None, None, 3, 3, 10.0),
        ("conference", 2023, "East", None, None, 5, 2, 17.0),
        ("conference", 2023, None, None, None, 3, 3, 10.0),
        ("season", 2023, None, None, None, 8, 5, 27.0),
    ],
    "points_allowed_by_defense": [
        (2023, 2, "RB", 2, 10.0, 5.0, 1),
        (2023, 2, "WR", 1, 8.0, 8.0, 1),
        (2023, 1, "WR", 1, 5.0, 5.0, 2),
        (2023, 4, "WR", 1, 2.0, 2.0, 3),
    ],
    "club_usage_shares": [
        (1, 2023, "RB", "AAA", 0.9, 1.0, None),
        (2, 2023, "RB", "AAA", 0.1, 0.0, None),
        (3, 2023, "WR", "BBB", None, 1.0, 1.0),
        (4, 2023, "WR", "CCC", None, None, 1.0),
    ],
    "points_by_injury_status": [
        ("RB", True, "Questionable", 1, 7.0),
        ("RB", False, None, 2, 2.5),
        ("WR", False, None, 3, 5.0),
    ],
    "injury_spells": [
        (1, september_date(4), september_date(11), 2, "Sprain", "Knee", "Out", None),
        (1, september_date(19), september_date(19), 1, "Cut", "Hand", "out", None),
        (3, september_date(10), september_date(10), 1, None, None, "Probable", None),
        (6, september_date(1), september_date(1), 1, None, None, "Out", None),
    ],
    "injury_status_counts": [("Out", 1, 2), ("Doubtful", 2, 1), ("Probable", 4, 1)],
    "injuries_by_position": [("RB", 2), ("WR", 2), ("", 1)],
    "most_injured_teams": [(1, "Alphas", 3), (2, "", 1), (3, "Betas", 1)],
    "injury_flagged_projections": [
        (1, "Ash", "RB", 20.0, 5.0, september_date(19), "out"),
        (3, "Blake", "WR", 9.0, 3.5, september_date(10), "Probable"),
        (4, "Casey", "WR", 9.0, 8.0, None, None),
    ],
    "projection_accuracy": [(2023, "espn", "RB", 2, 1.0, 2.0, 5**0.5)],
    "upcoming_projections": [
        ("Drew", "WR", None, "espn", None, None, None),
        (*ASH[:3], "sleeper", 20.0, None, None),
        (*BLAKE[:3], "espn", 14.0, None, None),
        (*BLAKE[:3], "espn", 10.0, None, None),
        (*CASEY[:3], "yahoo", 9.0, None, None),
        (*BLAKE[:3], "nfl", 6.0, None, None),
    ],
    "projection_pivot": [(*ASH[:-1], None), (*BLAKE[:-1], 6.0), (*CASEY[:-1], None)],
    "top_projections": [(1, *ASH), (2, *BLAKE), (3, *CASEY)],
    "top_projections_per_position": [(1, *ASH), (1, *BLAKE), (2, *CASEY)],
    "position_projection_ranking": [(1, *BLAKE), (2, *CASEY)],
    "position_weekly_average": [
        ("RB", 1, 3.0),
        ("RB", 5, 3.0),
        ("WR", 1, 5.0),
        ("WR", 6, 5.0),
    ],
    "season_rankings_by_format": [
        (
            player_id,
            2023,
            format_name,
            position,
            points + receptions * points_per_reception,
            rank,
        )
        for format_name, points_per_reception in FORMATS.items()
        for player_id, position, points, receptions, rank in [
            (1, "RB", 9.0, 2, 1),
            (2, "RB", 1.0, 0, 2),
            (3, "WR", 5.0, 4, 1),
            (4, "WR", 5.0, 0, 2 if points_per_reception else 1),
            (6, "WR", 0.0, 0, 3),
        ]
    ],
    "player_rolling_form": [
        (1, 2023, 1, 7.0, 7.0, 7.0, None),
        (1, 2023, 5, 3.0, 3.0, 10.0, -4.0),
        (2, 2023, 1, 2.0, 2.0, 2.0, None),
        (3, 2023, 1, 5.0, 5.0, 5.0, None),
        (3, 2023, 6, 2.0, 2.0, 7.0, -3.0),
        (4, 2023, 6, 8.0, 8.0, 8.0, None),
        (99, 2023, 1, 9.0, 9.0, 9.0, None),
        (99, 2023, 4, 1.0, 5.0, 10.0, -8.0),
    ],
    "player_consistency": [
        (1, 2023, 2, 5.0, 2.828427, 4.0, 5.0, 6.0),
        (2, 2023, 1, 2.0, None, 2.0, 2.0, 2.0),
        (3, 2023, 2, 3.5, 2.12132, 2.75, 3.5, 4.25),
        (4, 2023, 1, 8.0, None, 8.0, 8.0, 8.0),
        (99, 2023, 1, 10.0, None, 10.0, 10.0, 10.0),
    ],
    "provider_disagreements": [("Blake", 2, 2, False, True)],
    "player_identity_clusters": [
        *((n, 1, 3, 2) for n in (1, 2, 7)),
        *((n, n, 1, 1) for n in (3, 4, 5, 6)),
    ],
    "lineup_suggestions": [("sleeper", "x", 1, "WR", 3, "Blake", 6, "Drew", 8.1)],
    "league_power_rankings": [
        ("sleeper", "x", 1, None, None, None, 0, 0.0, 2),
        ("sleeper", "x", 2, None, None, None, 1, 9.0, 1),
    ],
    "league_roster_moves": [
        (
            "sleeper",
            "x",
            "z",
            minutes_after_noon(-20),
            None,
            "drop",
            2,
            None,
            minutes_after_noon(-30),
        ),
        (
            "sleeper",
            "x",
            "c",
            minutes_after_noon(-10),
            4,
            "transfer",
            1,
            2,
            minutes_after_noon(-30),
        ),
        ("sleeper", "x", "d", minutes_after_noon(-10), 6, "add", None, 1, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    season_dir = tmp_path_factory.mktemp("season")
    for table, rows in SEASON.items():
        create_df(spark, table, rows).coalesce(1).write.parquet(
            f"{season_dir}/{table.name}.parquet"
        )
    return str(season_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert_same_rows(all_queries()[name](spark, data_dir), EXPECTED[name])


def test_remaining_schedule_ease_ignores_results_after_given_week(spark, data_dir):
    assert collect_tuples(
        all_queries()["remaining_schedule_ease"](spark, data_dir, week=5)
    ) == [(4, "RB", 2, 5.0, 1)]


def test_old_open_injury_report_applies_unless_max_age_is_set(spark, data_dir):
    tables = read_tables(
        spark, data_dir, schemas.PLAYERS, schemas.PROJECTIONS, schemas.INJURIES
    )
    for max_age, expected in ((None, 8.1), (timedelta(21), 9.0)):
        outlook = player_outlook(*tables, 2023, 11, date(2023, 11, 14), max_age)
        assert collect_tuples(outlook.filter("player_id = 3"), "expected_points") == [
            (expected,)
        ]
