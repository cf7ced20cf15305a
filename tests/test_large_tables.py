"""Tests for broadcast, shuffle and task size limits. All players, reports and messages are synthetic."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date
from itertools import combinations, product

import pytest

from tests.support import (
    NOW,
    assert_same_rows,
    get_executed_plan,
    create_df,
    make_message,
    collect_tuples,
)
from yardmark import schemas
from yardmark.analytics import performers
from yardmark.analytics.injuries import points_by_injury_status
from yardmark.analytics.lineups import player_outlook
from yardmark.analytics.teams import points_allowed
from yardmark.feeds.injuries import dead_letter_messages
from yardmark.feeds.leagues import latest_snapshots
from yardmark.feeds.messages import decode_envelopes
from yardmark.feeds.players import unify_players
from yardmark.models import game_points, matching, waivers
from yardmark.operators import joins
from yardmark.plans import daily, maintenance, warehouse
from yardmark.plans.loads import Loader
from yardmark.session import materialize, settings, small_splits
from yardmark.sources.keyed_writes import KeyedBatch, filter_new_rows
from yardmark.sources.store import TableStore
from yardmark.streaming import live_games, runner

STATS = [
    (n, n % 100, n // 100, 1 + n % 2, 2023, "sacks", 1.0, "DEF", 9, 1.0)
    for n in range(10_000)
]
CORRECTIONS = [(*row[:-1], 3.0) for row in STATS[::101]]


def shuffled_rows(rows):
    """Execute the ``rows`` DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        name, children = node.nodeName(), node.children()
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        inputs = (
            [node.plan()]
            if name.endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
        return records_written + sum(map(sum_shuffle_records, inputs))

    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan()
    return sum_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def count_shuffled_rows(spark, job):
    """Run ``job`` and count the rows shuffled across all DataFrames it checkpoints or writes."""
    captured_dfs, df_class = [], type(spark.range(0))

    def spy(method):
        return lambda rows: captured_dfs.append(rows) or method(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", spy(df_class.checkpoint))
        patch.setattr(df_class, "write", property(spy(df_class.write.fget)))
        job()
    return sum(map(shuffled_rows, captured_dfs))


@pytest.fixture
def large(spark, store, monkeypatch):
    """Yield a warehouse with broadcast thresholds lowered so that 100 keys exceed them."""
    rows_by_table = {
        schemas.PLAYERS: [(n, "sleeper", str(n), "Ash") for n in range(100)],
        schemas.GAMES: [(n,) for n in range(100)],
        schemas.PLAYER_STATS: STATS,
    }
    warehouse.create_warehouse(
        store,
        {
            table.name: create_df(spark, table, rows)
            for table, rows in rows_by_table.items()
        },
    )
    monkeypatch.setattr(joins, "MEASURED_BROADCAST_BYTES", 1024)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield store


@pytest.fixture
def written(monkeypatch):
    """Capture the most recently staged DataFrame for each table."""
    staged_by_table = {}
    original_stage = TableStore.stage

    def spy(store, table, rows, clustered=False):
        staged_by_table[table] = rows
        return original_stage(store, table, rows, clustered)

    monkeypatch.setattr(TableStore, "stage", spy)
    return staged_by_table


@pytest.fixture
def outing(spark):
    """Return stats, players, projections, injuries and games DataFrames for one appearance by an injured player."""
    return (
        create_df(
            spark,
            schemas.PLAYER_STATS,
            [(1, 1, 1, 10, 2023, "passing_yards", 100.0, "QB", 50, 4.0)],
        ),
        create_df(spark, schemas.PLAYERS, [(1, "sleeper", "a", "Ash", "QB")]),
        create_df(spark, schemas.PROJECTIONS, [(1, 1, 10, 2023, "espn", 7.0)]),
        create_df(
            spark,
            schemas.INJURIES,
            [(1, 1, date(2023, 11, 10), None, None, None, "Probable")],
        ),
        create_df(spark, schemas.GAMES, [(1, 1, 2, date(2023, 11, 12), 10, 2023)]),
    )


def test_forecast_examples_are_built_without_broadcast(outing):
    examples_df = game_points.build_appearance_examples(*outing)
    assert "Broadcast" not in get_executed_plan(examples_df)
    assert_same_rows(
        examples_df.select("points", "projection", "game_status"),
        [(4.0, 7.0, "Probable")],
    )


def test_points_by_injury_status_are_aggregated_without_broadcast(outing):
    stats_df, players_df, _, injuries_df, games_df = outing
    points_df = points_by_injury_status(stats_df, games_df, injuries_df, players_df)
    assert "Broadcast" not in get_executed_plan(points_df)
    assert_same_rows(points_df, [("QB", True, "Probable", 1, 4.0)])


def test_candidate_pairs_are_unique_and_not_shuffled_after_join(spark):
    names = ["Ash Vale", "A. Vale", "Abe Vale", "Ash Wick", "Bo Vale"]
    rows = [
        (n, ("nfl", "sleeper")[n % 2], None, names[n % 5], "QB", "ABC"[n % 3])
        for n in range(60)
    ]
    records_df = materialize(
        matching.normalize_records(create_df(spark, schemas.PLAYERS, rows))
    )
    expected = [
        (a.player_id, b.player_id)
        for a, b in combinations(sorted(records_df.collect()), 2)
        if a.source != b.source
        and any(
            all(a[column] and a[column] == b[column] for column in key)
            for key in matching.BLOCKING_KEYS
        )
    ]
    candidates_df = matching.candidate_pairs(records_df, lane_profiles=2)
    assert_same_rows(candidates_df.select("player_id_a", "player_id_b"), expected)
    post_join_plan = get_executed_plan(candidates_df).split("lane_a")[0]
    assert "Exchange" not in post_join_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = [(n, "a") for n in range(300)] + [(None, "a"), (1, None), (None, None)]
    absent_keys = [(n, "b") for n in range(3000)] + [(1 << 40, "a")]
    bloom_filter = joins.KeyBloomFilter.of(
        create_df(spark, "id int, kind string", keys), len(keys)
    )
    candidates_df, unmatched_df = bloom_filter.split(
        create_df(spark, "id bigint, kind string", keys + absent_keys)
    )
    candidate_keys = set(map(tuple, candidates_df.collect()))
    assert candidate_keys >= set(keys) and len(candidate_keys) < len(keys) + 150
    assert_same_rows(candidates_df.union(unmatched_df), keys + absent_keys)


def test_compaction_bounds_task_size_and_joins_only_duplicate_rows(
    spark, large, monkeypatch
):
    duplicates = [(row[0] + len(STATS), *row[1:-1], 2.0) for row in STATS[::100]]
    large.commit(
        large.stage(
            schemas.PLAYER_STATS, create_df(spark, schemas.PLAYER_STATS, duplicates)
        )
    )
    monkeypatch.setattr(maintenance, "ROWS_PER_FOLDING_TASK", 250)
    compaction_df = maintenance.compact_player_stats(large)
    assert compaction_df.rdd.getNumPartitions() > len(STATS) / 250
    stats_df = maintenance.with_version_counts(
        large.read("player_stats"), compaction_df
    )
    assert shuffled_rows(stats_df) < len(STATS) / 10
    expected = [(n, 1.0, 1) if n % 100 else (n, 2.0, 2) for n in range(len(STATS))]
    assert_same_rows(stats_df.select("stat_id", "fantasy_points", "versions"), expected)


def test_refresh_shuffles_only_affected_totals(spark, large, written):
    totals = [(n, 2023, 1 + n % 2, 100.0) for n in range(10_000)]
    large.replace(
        maintenance.WEEKLY_TOTALS, create_df(spark, maintenance.WEEKLY_TOTALS, totals)
    )
    changed_df = maintenance.refresh_weekly_totals(
        large, create_df(spark, schemas.STAT_FEED, CORRECTIONS), NOW
    )
    assert_same_rows(changed_df, [(*row, 102.0) for row in totals[:100]])
    assert_same_rows(
        large.read("weekly_totals"),
        [(*row[:-1], 102.0) for row in totals[:100]] + totals[100:],
    )
    assert (
        shuffled_rows(changed_df) + shuffled_rows(written[maintenance.WEEKLY_TOTALS])
        < len(totals) / 5
    )


def test_large_stats_feed_shuffles_only_update_candidates(spark, large, written):
    Loader(large, NOW).player_stats(
        create_df(spark, schemas.STAT_FEED, CORRECTIONS)
    ).commit()
    assert shuffled_rows(written[schemas.PLAYER_STATS]) < len(STATS) / 10
    expected = [(n, 1.0 if n % 101 else 3.0) for n in range(len(STATS))]
    assert_same_rows(
        large.read("player_stats").select("stat_id", "fantasy_points"), expected
    )


def test_small_splits_applies_until_last_context_exits_and_respects_explicit_size(
    spark,
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(small_splits(spark))
        with small_splits(spark):
            outer_stack.close()
            assert spark.conf.get(conf_key) == "16m"
    assert spark.conf.get(conf_key, None) is None
    with settings(spark, {conf_key: "1m"}), small_splits(spark):
        assert spark.conf.get(conf_key) == "1m"


def test_daily_batch_avoids_full_shuffle_of_fact_tables(spark, large, written):
    projections = [
        (n, n, 10, 2023, "espn", 1.0, "passing_yards") for n in range(10_000)
    ]
    large.replace(
        schemas.PROJECTIONS, create_df(spark, schemas.PROJECTIONS, projections)
    )
    feeds = daily.Feeds(
        unify_players(create_df(spark, schemas.RAW_PLAYER_FILES)),
        create_df(spark, schemas.UNIFIED_GAMES),
        create_df(spark, schemas.STAT_FEED, CORRECTIONS),
        create_df(spark, schemas.STAT_LINES, [(n, n, "QB", 250.0) for n in range(20)]),
        create_df(spark, schemas.PROVIDER_RESPONSES),
    )
    daily.daily_batch(large, feeds, NOW, 2023, 10)
    assert shuffled_rows(written[schemas.PLAYER_STATS]) < len(STATS) / 5
    assert shuffled_rows(written[schemas.PROJECTIONS]) < len(projections) / 5
    existing_df = large.read("projections").filter(
        f"projection_id < {len(projections)}"
    )
    assert_same_rows(
        existing_df.select("player_id", "updated_at"),
        [(n, NOW if n < 20 else None) for n in range(10_000)],
    )


def assert_load_strategies_match(store, stage_load, table):
    """Assert that a load staged without broadcasts or Bloom filters matches one committed with current settings."""
    with settings(store.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        expected = collect_tuples(
            store.read_after(stage_load().upsert_of(table).change)
        )
    stage_load().commit()
    assert_same_rows(store.read(table.name), expected)
    return store.read(table.name)


@pytest.mark.parametrize("count", [0, 20])
def test_insert_heavy_feed_shuffles_new_rows_only_to_assign_ids(
    spark, large, written, count
):
    existing_rows = [
        (n, n // 2, 10, 2023, "espn", 1.0, "passing_yards") for n in range(count)
    ]
    large.replace(
        schemas.PROJECTIONS, create_df(spark, schemas.PROJECTIONS, existing_rows)
    )
    stat_lines_df = create_df(
        spark, schemas.STAT_LINES, [(n, n, "QB", 250.0) for n in range(100)]
    )
    result_df = assert_load_strategies_match(
        large,
        lambda: Loader(large, NOW).projections(stat_lines_df, 2023, 10),
        schemas.PROJECTIONS,
    )
    assert_same_rows(
        result_df.groupBy("projected_points").count(), [(10.0, 600 + count // 2)]
    )
    assert shuffled_rows(written[schemas.PROJECTIONS]) < 800


def test_update_heavy_feed_is_not_reshuffled_for_inserts(spark, large, written):
    new_rows = [(n, n, n, 3, 2023, "takeaways", 1.0, "DEF", 9, 2.0) for n in range(50)]
    feed_df = create_df(
        spark, schemas.STAT_FEED, [(*row[:-1], 3.0) for row in STATS[:200:2]] + new_rows
    )
    unchanged_files = {
        path for path in large.read("player_stats").inputFiles() if "week=2" in path
    }
    result_df = assert_load_strategies_match(
        large, lambda: Loader(large, NOW).player_stats(feed_df), schemas.PLAYER_STATS
    )
    assert_same_rows(
        result_df.groupBy("fantasy_points").count(),
        [(1.0, 9900), (2.0, 50), (3.0, 100)],
    )
    assert unchanged_files < set(result_df.inputFiles())
    assert shuffled_rows(written[schemas.PLAYER_STATS]) < 550


def test_key_lookup_above_broadcast_threshold_handles_nulls_and_duplicates(
    spark, large
):
    keys = [(n, "a") for n in range(200)] + [(None, "a"), (1, None), (None, None)]
    existing_rows = [(n, "a", 1) for n in range(100)] + [
        (0, "a", 2),
        (0, "a", 2),
        (None, "a", 3),
        (2, None, 4),
    ]
    batch = KeyedBatch.of(
        create_df(spark, "id int, kind string", keys), ["id", "kind"]
    ).screened()
    partitions, unmatched_df = batch.located_in(
        create_df(spark, "id int, kind string, week int", existing_rows), "string(week)"
    )
    assert partitions == {"1", "2", "3"}
    assert_same_rows(unmatched_df, keys[100:200] + [(1, None), (None, None)])


@pytest.mark.parametrize("weeks", [3, 70])
def test_partitioned_write_has_no_sort_in_plan(spark, store, weeks):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.unset(conf_key)
    stats_df = create_df(
        spark, schemas.PLAYER_STATS, [(n, n, n, n % weeks, 2023) for n in range(210)]
    ).coalesce(1)
    store.commit(store.stage(schemas.PLAYER_STATS, stats_df, clustered=True))
    assert_same_rows(store.read("player_stats"), collect_tuples(stats_df))
    spark.read.parquet(f"{store.root}/player_stats/write=1").createOrReplaceTempView(
        "laid_out"
    )
    (plan,) = spark.sql("EXPLAIN INSERT INTO laid_out SELECT * FROM laid_out").first()
    assert "WriteFiles" in plan and "Sort" not in plan
    with settings(spark, {conf_key: "0"}):
        store.stage(schemas.PLAYER_STATS, stats_df.limit(3), clustered=True)
        assert spark.conf.get(conf_key) == "0"


def test_waivers_do_not_broadcast_outlooks_or_rosters(spark, outing):
    _, players_df, projections_df, injuries_df, _ = outing
    league = {
        "league_id": "x",
        "teams": [{"roster": [{"player_id": "b", "starting": True}]}],
    }
    messages = [
        make_message(
            1,
            "fantasy-transactions",
            {"source": "sleeper", "type": "league", "data": league},
        )
    ]
    outlook_df = player_outlook(
        players_df, projections_df, injuries_df, 2023, 10, NOW.date()
    )
    recommendations_df = waivers.waiver_recommendations(
        latest_snapshots(create_df(spark, schemas.TOPIC_MESSAGES, messages)), outlook_df
    )
    assert "Broadcast" not in get_executed_plan(outlook_df) + get_executed_plan(
        recommendations_df
    )
    assert_same_rows(recommendations_df.select("source_id", "gain"), [("a", 6.3)])


def test_dead_letters_do_not_broadcast_payloads_or_entries(spark, outing):
    payloads = [
        {"source": "sleeper", "type": "injuries", "data": {"a": entry}}
        for entry in ({"status": "Out"}, "hurt")
    ]
    messages_df = create_df(
        spark,
        schemas.TOPIC_MESSAGES,
        [make_message(n, "player-injuries", payloads[n]) for n in range(2)],
    )
    dead_letters_df = dead_letter_messages(decode_envelopes(messages_df), outing[1])
    assert "Broadcast" not in get_executed_plan(dead_letters_df)
    assert_same_rows(dead_letters_df.select("message_id", "reason"), [(1, "bad_entry")])


def test_large_batch_is_not_broadcast_when_size_is_underestimated(spark, monkeypatch):
    monkeypatch.setattr(joins, "MEASURED_BROADCAST_BYTES", 1024)
    batch = KeyedBatch.of(
        spark.range(1).selectExpr("explode(sequence(0L, 999L)) AS id"), ["id"]
    )
    matched_df = batch.matches(spark.range(998, 5000))
    assert "Broadcast" not in get_executed_plan(matched_df)
    assert_same_rows(matched_df, [(998,), (999,)])


def test_large_play_batch_is_shuffled_only_for_ids_deduplication_and_totals(
    spark, large
):
    def make_batch(start):
        plays = (
            {
                "event_type": "play",
                "game_id": f"2023w09-{n % 7}",
                "data": {"player_id": str(n), "fantasy_points": 1.5},
            }
            for n in range(start, start + 100)
        )
        messages = [
            make_message(2 * start + n, "game-events", play)
            for n, play in enumerate(plays)
        ]
        return create_df(spark, schemas.TOPIC_MESSAGES, messages)

    consumer = live_games.LIVE_POINTS_CONSUMER
    large.create(runner.seen_messages(consumer), *consumer.tables)
    assert (
        count_shuffled_rows(
            spark, lambda: runner.apply_batch(consumer, large, make_batch(0), 0)
        )
        <= 300
    )
    # The second batch also builds a Bloom filter and shuffles the existing totals.
    assert (
        count_shuffled_rows(
            spark, lambda: runner.apply_batch(consumer, large, make_batch(99), 1)
        )
        <= 500
    )
    assert_same_rows(
        large.read("live_player_points"),
        [(f"2023w09-{n % 7}", str(n), 1, 1.5) for n in range(199)],
    )


@pytest.mark.parametrize("count", [5, 200])
@pytest.mark.parametrize("stored_ids", [(), (-1,), (0, 0, 3, None), range(150)])
def test_filter_new_rows_handles_nulls_and_duplicates_at_any_batch_size(
    spark, large, count, stored_ids
):
    table = schemas.Table(
        "marks",
        {"id": "int", "digest": "binary", "note": "string"},
        natural_key=("id", "digest"),
    )
    existing_rows = [(n, b"a", "old") for n in stored_ids]
    incoming_rows = [(n, b"a", "new") for n in (*range(count), 0, 1, None)] + [
        (0, None, "new"),
        (None, None, None),
    ]
    large.replace(table, create_df(spark, table, existing_rows))
    expected = [row for row in incoming_rows if (*row[:2], "old") not in existing_rows]
    assert_same_rows(
        filter_new_rows(large, table, create_df(spark, table, incoming_rows)), expected
    )


def test_points_allowed_uses_one_shuffle_to_count_games_and_join_opponents(
    spark, large
):
    points_allowed_df = points_allowed(
        large.read("player_stats"),
        create_df(
            spark,
            schemas.PLAYERS,
            [(n, "nfl", None, "Ash", "QB", f"T{n}") for n in range(100)],
        ),
        create_df(spark, schemas.GAMES, [(n, n, (n + 1) % 100) for n in range(100)]),
        create_df(spark, schemas.TEAMS, [(n, "Club", f"T{n}") for n in range(100)]),
    )
    # The other two shuffles aggregate the stats and join the players.
    assert shuffled_rows(points_allowed_df) < 3.5 * len(STATS)
    assert_same_rows(
        points_allowed_df, [(2023, n, "QB", 2, 2.0, 1.0) for n in range(100)]
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_points_allowed_handles_nulls_duplicates_and_shared_codes_with_either_join_strategy(
    spark, threshold
):
    teams = [(1, "Ants", "A"), (2, "Bees", "B"), (3, "Apes", "A"), (4, "Uncoded", None)]
    games = [
        (1, 1, 2),
        (2, 2, 1),
        (3, 1, 3),
        (4, 1, 4),
        (4, 1, 4),
        (5, 1, 9),
        (6, 1, None),
        (None, 1, 2),
    ]
    players = [
        (1, "QB", "A"),
        (2, "QB", "A"),
        (3, "RB", "B"),
        (3, "RB", "B"),
        (4, "QB", None),
        (5, "K", "A"),
    ]
    valid_rows = [
        (1, 1, 2023, 1.0),
        (1, 1, 2023, 1.0),
        (2, 1, 2023, 4.0),
        (1, 2, 2023, 0.0),
        (1, 1, 2022, 7.0),
    ]
    fan_out_rows = [(3, 1, 2023, 2.5), (1, 4, 2023, 3.0)]
    excluded_rows = [(1, game_id, 2023, 9.0) for game_id in (3, 5, 6, 7, None)] + [
        (n, 4, 2023, 9.0) for n in (3, 4, 5, None)
    ]
    stat_rows = [
        *valid_rows,
        *fan_out_rows,
        *excluded_rows,
        (1, 1, None, 9.0),
        (3, 2, 2023, None),
    ]
    stats_df = create_df(
        spark,
        "player_id bigint, game_id bigint, season int, fantasy_points double",
        stat_rows,
    )
    dimension_dfs = (
        create_df(spark, "player_id bigint, position string, team string", players),
        create_df(spark, schemas.GAMES, games),
        create_df(spark, schemas.TEAMS, teams),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(
            points_allowed(stats_df, *dimension_dfs).drop("points_per_game"),
            [
                (2023, 2, "QB", 2, 6.0),
                (2022, 2, "QB", 1, 7.0),
                (2023, 1, "RB", 1, 5.0),
                (2023, 4, "QB", 2, 6.0),
            ],
        )
        assert_same_rows(points_allowed(stats_df.limit(0), *dimension_dfs), [])


def test_leaderboards_shuffle_names_once_per_season_and_rank_only_top_k_candidates(
    spark, large, monkeypatch
):
    weeks = range(1, 18)
    ranking_inputs = []
    original_top_rows = performers.top_rows_per_group
    stat_rows = [(n, 2023, week, float(n)) for n in range(500) for week in weeks]
    stats_df = create_df(
        spark,
        "player_id bigint, season int, week int, fantasy_points double",
        stat_rows,
    )
    players_df = create_df(
        spark, schemas.PLAYERS, [(n, "nfl", None, f"Ash {n}", "QB") for n in range(500)]
    )
    monkeypatch.setattr(
        performers,
        "top_rows_per_group",
        lambda rows, *args: ranking_inputs.append(rows)
        or original_top_rows(rows, *args),
    )

    def write_leaderboards():
        large.replace(
            "boards",
            performers.weekly_leaderboards(
                stats_df, players_df, create_df(spark, schemas.TEAMS), k=3
            ),
        )

    # Two shuffles aggregate the stats and join the players.
    assert count_shuffled_rows(spark, write_leaderboards) < 2.5 * len(stat_rows)
    assert ranking_inputs[0].count() < len(stat_rows) / 10
    expected = [
        (week, choice, n, 500.0 - n)
        for week in weeks
        for choice in ("All", "QB")
        for n in (1, 2, 3)
    ]
    assert_same_rows(
        large.read("boards").select(
            "week", "position_choice", "rank", "fantasy_points"
        ),
        expected,
    )


@pytest.mark.parametrize("k", [0, 1, 4, 200])
def test_leaderboards_match_brute_force_with_ties_shared_names_nulls_and_duplicates(
    spark, k
):
    positions = ["QB", "K", "LB", "All", None]
    team_codes = ["A", "Ants", None]
    team_names = {"A": "Ants", "Ants": "Ants"}
    players = [
        (n, f"Ash {n % 14}" if n % 31 else None, positions[n % 5], team_codes[n % 3])
        for n in (*range(150), 5, 6)
    ]
    periods = [
        (2022, 1),
        (2023, 1),
        (2023, 2),
        (2023, 17),
        (2023, 18),
        (2023, 0),
        (2023, None),
        (None, 1),
    ]
    stat_rows = [(None, 2023, 1, 99.0)] + [
        (
            n,
            *period,
            None if (n + period_index) % 29 == 0 else float(n * period_index % 11 - 6),
        )
        for n in (*range(155), 7)
        for period_index, period in enumerate(periods)
        if (n + period_index) % 4
    ]
    points_by_board = {}
    for (stat_player_id, season, week, points), (
        player_id,
        name,
        position,
        team_code,
    ) in product(stat_rows, players):
        if stat_player_id == player_id and season and week in range(1, 18):
            for choice in ["All", position] if position in ("QB", "K") else ["All"]:
                entry = points_by_board.setdefault(
                    (season, week, choice), {}
                ).setdefault((name, position, team_names.get(team_code)), [])
                entry += [] if points is None else [points]
    expected = []
    for board_key, entries in points_by_board.items():
        totals = [
            (*entry, sum(points) if points else None)
            for entry, points in entries.items()
        ]
        totals.sort(
            key=lambda row: (
                row[3] is not None,
                -(row[3] or 0),
                [(text is None, text) for text in row[:3]],
            )
        )
        expected += [(*board_key, rank, *row) for rank, row in enumerate(totals[:k], 1)]

    stats_df = create_df(
        spark,
        "player_id bigint, season int, week int, fantasy_points double",
        stat_rows,
    )
    players_df = create_df(
        spark, "player_id bigint, name string, position string, team string", players
    )
    teams_df = create_df(spark, schemas.TEAMS, [(1, "Ants", "A"), (2, "Apes", "A")])
    assert_same_rows(
        performers.weekly_leaderboards(stats_df, players_df, teams_df, k), expected
    )
    assert_same_rows(
        performers.weekly_leaderboards(stats_df.limit(0), players_df, teams_df, k), []
    )
