"""Tests for warehouse loads and maintenance. All players, teams and invalid rows are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    NOW,
    assert_same_rows,
    create_df,
    make_message,
    collect_tuples,
)
from yardmark import schemas
from yardmark.feeds.players import unify_players
from yardmark.plans import daily, leagues, maintenance, warehouse
from yardmark.plans.loads import LOADED, ROLLED_BACK, Loader, LoadReport

SUNDAY = date(2023, 11, 12)
LATER = NOW + timedelta(days=1)


@pytest.fixture
def stocked(spark, store):
    rows = {
        schemas.TEAMS: [
            (1, "Alphas", "AAA"),
            (2, "Betas", "BBB"),
            (3, "Alphas again", "AAA"),
        ],
        schemas.PLAYERS: [
            (1, "sleeper", "a", "Ash", "QB", "AAA", 30),
            (2, "nfl", "a", "Blake", "WR", "BBB"),
        ],
        schemas.GAMES: [(1, 1, 2, None, 10, 2023, "Old Field")],
        schemas.PLAYER_STATS: [
            (1, 1, 1, 10, 2023, "passing_yards", 100.0, "QB", 50, 4.0),
            (5, 1, 1, 10, 2023, "passing_yards", None, "QB", 51, 5.0),
            (6, 2, 1, 3, 2022, "receptions", 2.0, "WR", 20, 1.0),
        ],
    }
    warehouse.create_warehouse(
        store,
        {table.name: create_df(spark, table, values) for table, values in rows.items()},
    )
    return store


def create_sleeper_records(spark, *records):
    content = json.dumps(
        [
            dict(zip(("player_id", "full_name", "position"), record))
            for record in records
        ]
    )
    return unify_players(
        create_df(
            spark,
            schemas.RAW_PLAYER_FILES,
            [(1, "sleeper", "players/all.json", NOON, content)],
        )
    )


def create_valid_feeds(spark):
    payload = json.dumps(
        {
            "new": {"injury_type": "Sprain", "body_part": "Knee", "status": "Out"},
            "stranger": {"a": 1},
        }
    )
    return daily.Feeds(
        create_sleeper_records(
            spark, ("a", "Ashe", "QB"), ("new", "Casey", "TE"), (None, "Nobody", "K")
        ),
        create_df(spark, schemas.UNIFIED_GAMES, [(1, "AAA", "CCC", SUNDAY, 10, 2023)]),
        create_df(
            spark,
            schemas.STAT_FEED,
            [(1, 1, 1, 10, 2023, "passing_tds", 2.0), (2, None, 1, 10, 2023, "sacks")],
        ),
        create_df(spark, schemas.STAT_LINES, [(1, 1, "QB", 250.0)]),
        create_df(
            spark,
            schemas.PROVIDER_RESPONSES,
            [(1, "sleeper", "injuries", NOON, None, payload)],
        ),
        {"yahoo": F.lit(1.1), "sleeper": F.lit(0.9)},
    )


def snapshot_store(store):
    return {
        name: sorted(map(repr, store.read(name).collect())) for name in store.tables()
    }


def test_create_warehouse_leaves_existing_tables_unchanged(spark, stocked):
    before = {name: stocked.version(name) for name in schemas.WAREHOUSE}
    warehouse.create_warehouse(
        stocked, {"teams": create_df(spark, schemas.TEAMS, [(9, "Others")])}
    )
    assert {name: stocked.version(name) for name in stocked.tables()} == before
    assert all(
        dict(stocked.read(name).dtypes) == table.types
        for name, table in schemas.WAREHOUSE.items()
    )
    columns = "league_id,name,platform,teams_count,scoring_format,roster_settings,draft_date,created_at,updated_at"
    assert collect_tuples(warehouse.describe_tables(stocked, ["fantasy_leagues"])) == [
        ("fantasy_leagues", columns, 0)
    ]


def test_player_upsert_uses_latest_record_and_preserves_bio_columns(spark, stocked):
    records = create_sleeper_records(
        spark,
        ("a", "First", "RB"),
        ("a", "Last", None),
        ("b", None, "K"),
        (None, "No Id", "Quarterback"),
    )
    assert Loader(stocked, NOW).players(records).commit() == [
        LoadReport("players", LOADED, 1, 2)
    ]
    assert_same_rows(
        stocked.read("players").select(
            "player_id", "name", "position", "age", "created_at", "updated_at"
        ),
        [(1, "Last", None, 30, None, NOW), (2, "Blake", "WR", None, None, None)],
    )
    reasons = [("name:not_null",), ("position:too_long,source_id:missing_key",)]
    assert_same_rows(stocked.read("players_rejected").select("reason"), reasons)


def test_empty_and_missing_feeds_change_no_rows(spark, stocked, tmp_path):
    before = snapshot_store(stocked)
    feeds = daily.read_feeds(
        spark, str(tmp_path / "nothing"), create_sleeper_records(spark)
    )
    reports = daily.load_warehouse(stocked, feeds, NOW, 2023, 10)
    assert [(report.status, report.rows_loaded) for report in reports] == [
        (LOADED, 0)
    ] * 6
    assert snapshot_store(stocked) == before


def test_game_upsert_updates_only_scores_of_existing_games(spark, stocked):
    feed = [
        (1, "AAA", "BBB", None, 10, 2023, "New Field", "Rain", 7, 3),
        (2, "CCC", "AAA", SUNDAY, 10, 2023, "First Field", "Sun", 1, 1),
        (3, "CCC", "AAA", SUNDAY, 10, 2023, "Second Field", None, 2, None),
        (4, "DDD", "", SUNDAY, 10, 2023),
    ]
    prepared_load = Loader(stocked, NOW).games(
        create_df(spark, schemas.UNIFIED_GAMES, feed)
    )
    assert stocked.read("teams").count() == 3
    prepared_load.commit()
    new_team_ids = dict(
        collect_tuples(
            stocked.read("teams").filter("team_id > 3"), "team_name", "team_id"
        )
    )
    assert set(new_team_ids) == {"CCC", "DDD"}
    assert_same_rows(
        stocked.read("games").select(
            "home_team_id",
            "away_team_id",
            "stadium",
            "weather_conditions",
            "home_score",
            "away_score",
        ),
        [
            (1, 2, "Old Field", None, 7, 3),
            (new_team_ids["CCC"], 1, "First Field", "Sun", 2, None),
        ],
    )


def test_strict_load_accepts_valid_feeds_and_is_idempotent(spark, stocked):
    reports = daily.load_warehouse(stocked, create_valid_feeds(spark), NOW, 2023, 10)
    expected_counts = {
        "players": 2,
        "teams": 2,
        "games": 1,
        "player_stats": 1,
        "projections": 12,
        "injuries": 1,
    }
    assert [(r.table_name, r.status, r.rows_loaded) for r in reports] == [
        (t, LOADED, n) for t, n in expected_counts.items()
    ]
    assert collect_tuples(stocked.read("injuries"), "notes") == [
        ("Player reported sprain in knee during practice.",)
    ]
    after_first_run = snapshot_store(stocked)
    assert (
        daily.load_warehouse(stocked, create_valid_feeds(spark), NOW, 2023, 10)
        == reports
    )
    assert snapshot_store(stocked) == after_first_run


def test_constraint_violation_rolls_back_only_the_affected_load(spark, stocked):
    before = snapshot_store(stocked)
    feeds = replace(
        create_valid_feeds(spark),
        players=create_sleeper_records(spark, ("new", "Casey", "TE"), ("b", None, "K")),
        games=create_df(
            spark,
            schemas.UNIFIED_GAMES,
            [(1, "AAA", "CCC", SUNDAY, 10, 2023, "x" * 101)],
        ),
    )
    statuses = [
        report.status for report in daily.load_warehouse(stocked, feeds, NOW, 2023, 10)
    ]
    assert statuses == [ROLLED_BACK] * 3 + [LOADED] * 3
    after = snapshot_store(stocked)
    assert {name for name in before if after[name] != before[name]} == {
        "player_stats",
        "projections",
    }
    assert collect_tuples(stocked.read("games_rejected"), "seq", "reason") == [
        (1, "stadium:too_long")
    ]


def test_retry_completes_interrupted_daily_batch(spark, stocked, monkeypatch):
    def raise_connection_error(*_args):
        raise ConnectionError("the cluster went away")

    feeds = create_valid_feeds(spark)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Loader, "player_stats", raise_connection_error)
        daily.daily_batch(stocked, feeds, NOW, 2023, 10)
    assert stocked.read("games").count() == 2 and stocked.read("projections").isEmpty()

    first_attempt_player_id = (
        stocked.read("players").filter("source_id = 'new'").first().player_id
    )
    invalid_stats = create_df(
        spark, schemas.STAT_FEED, [(3, first_attempt_player_id, 1, 10, 2023, "sacks")]
    )
    daily.daily_batch(
        stocked, replace(feeds, stats=feeds.stats.union(invalid_stats)), NOW, 2023, 10
    )
    counts = {
        "players": 3,
        "players_rejected": 1,
        "teams": 4,
        "games": 2,
        "player_stats": 4,
        "projections": 12,
    }
    counts |= {"player_stats_rejected": 2, "injuries": 1, "unified_players": 3}
    assert (
        dict(
            collect_tuples(
                warehouse.describe_tables(stocked, list(counts)),
                "table_name",
                "row_count",
            )
        )
        == counts
    )


def test_projection_sources_are_not_synthesized_without_factors(spark, stocked):
    Loader(stocked, NOW).projections(
        create_valid_feeds(spark).stat_lines, 2023, 10
    ).commit()
    assert set(collect_tuples(stocked.read("projections"), "source")) == {("espn",)}


def test_append_keeps_duplicates_and_assigns_consecutive_ids(spark, stocked):
    feed = create_df(
        spark,
        schemas.STAT_FEED,
        [(9, 2, 1), (3, 1, 1), (3, 1, 1), (4, 99, 1), (5, None, None)],
    )
    assert Loader(stocked, NOW).appended_stats(feed).commit() == [
        LoadReport("player_stats", LOADED, 4, 1)
    ]
    appended = (
        stocked.read("player_stats")
        .filter("stat_id > 6")
        .select("stat_id", "player_id")
    )
    assert_same_rows(appended, [(7, 1), (8, 1), (9, None), (10, 2)])


def test_compaction_keeps_first_row_with_latest_values(stocked):
    assert collect_tuples(maintenance.compact_player_stats(stocked)) == [(1, 2)]
    after_first_run = collect_tuples(stocked.read("player_stats"))
    compacted = stocked.read("player_stats").select(
        "stat_id", "value", "snap_count", "fantasy_points"
    )
    assert_same_rows(compacted, [(1, None, 50, 5.0), (6, 2.0, 20, 1.0)])
    assert collect_tuples(maintenance.compact_player_stats(stocked)) == []
    assert_same_rows(stocked.read("player_stats"), after_first_run)


def test_incremental_refresh_of_weekly_totals_matches_full_rebuild(spark, stocked):
    maintenance.rebuild_weekly_totals(stocked)
    feed = [
        (1, 1, 1, 1, 1999, "passing_yards", 1.0, None, None, 6.0),
        (2, 2, 1, 4, 2022, "sacks", 1.0, None, None, 2.0),
    ]
    changed_totals = maintenance.refresh_weekly_totals(
        stocked, create_df(spark, schemas.STAT_FEED, feed), NOW
    )
    assert_same_rows(
        changed_totals, [(1, 2023, 10, 9.0, 12.0), (2, 2022, 4, None, 2.0)]
    )
    assert_same_rows(
        stocked.read("weekly_totals"),
        collect_tuples(maintenance.weekly_totals(stocked.read("player_stats"))),
    )


def test_league_load_uses_latest_snapshot_and_preserves_ids(spark, stocked):
    def load_snapshots(now, *snapshots):
        rows = []
        for n, league_id, rosters in snapshots:
            teams = [
                {
                    "team_name": "T",
                    "roster": [{"player_id": player} for player in roster],
                }
                for roster in rosters
            ]
            payload = {
                "source": "sleeper",
                "type": "league",
                "data": {"league_id": league_id, "teams": teams},
            }
            rows.append(make_message(n, "fantasy-transactions", payload))
        leagues.load_league_rosters(
            stocked, create_df(spark, schemas.TOPIC_MESSAGES, rows), now
        )
        return [
            set(collect_tuples(stocked.read(table.name), table.id_column, "created_at"))
            for table in schemas.LEAGUE_TABLES
        ]

    first = load_snapshots(NOW, (2, "x", ["ab", "c"]), (3, "y", ["a"]))
    second = load_snapshots(LATER, (4, "x", ["z"]), (1, "y", ["old"]))
    assert [len(ids) for ids in first] == [2, 3, 4] and [
        len(ids) for ids in second
    ] == [2, 2, 2]
    assert all(second_ids <= first_ids for first_ids, second_ids in zip(first, second))
    roster_slots = leagues.read_rosters(stocked).select(
        "league_key", "team_index", "roster_index", "source_id", "player_id"
    )
    assert_same_rows(roster_slots, [("x", 1, 1, "z", None), ("y", 1, 1, "a", 1)])
    assert warehouse.audit_warehouse(stocked).isEmpty()


def test_audit_reports_constraint_violations_in_imported_rows(spark, stocked):
    stocked.commit(
        stocked.stage(schemas.GAMES, create_df(spark, schemas.GAMES, [(1, 77, 2)]))
    )
    stocked.commit(
        stocked.stage(
            schemas.TEAMS, create_df(spark, schemas.TEAMS, [(4, None, "ELEVEN CHARS")])
        )
    )
    assert_same_rows(
        warehouse.audit_warehouse(stocked),
        [
            ("games", 1, "game_id", "primary_key", 2),
            ("games", 1, "home_team_id", "foreign_key", 1),
            ("teams", 4, "team_name", "not_null", 1),
            ("teams", 4, "abbreviation", "too_long", 1),
        ],
    )


def test_warehouse_query_binds_parameters_and_raises_on_invalid_sql(stocked):
    query = "SELECT player_id FROM players WHERE name = :name"
    assert collect_tuples(
        warehouse.warehouse_query(stocked, query, {"name": "Ash"})
    ) == [(1,)]
    # Simulate a SQL injection attempt.
    assert (
        collect_tuples(
            warehouse.warehouse_query(stocked, query, {"name": "x' OR '1' = '1"})
        )
        == []
    )
    assert collect_tuples(
        warehouse.warehouse_query(
            stocked, "SELECT count(*) FROM teams WHERE team_id > ?", [1]
        )
    ) == [(2,)]
    with pytest.raises(AnalysisException):
        warehouse.warehouse_query(stocked, "SELECT nothing FROM players")
