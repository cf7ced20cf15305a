"""Test the streaming consumers with restarts between batches. All messages are synthetic."""

from __future__ import annotations

import threading
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    make_message,
    minutes_after_noon,
    collect_tuples,
)
from yardmark.schemas import (
    GAMES,
    PLAYER_STATS,
    PLAYERS,
    PROVIDER_RESPONSES,
    TEAMS,
    TOPIC_MESSAGES,
)
from yardmark.sources.raw_zone import RawZone
from yardmark.sources.store import TableStore
from yardmark.sources.topics import FileTransport, ResponseInbox
from yardmark.streaming import injury_alerts, live_games, logs, upserts
from yardmark.streaming.collector import build_collection_report, build_collector
from yardmark.streaming.consumers import CORE_CONSUMERS, read_outcomes
from yardmark.streaming.runner import ConsumerGroup, apply_batch, drain, replay


@pytest.fixture
def topics(tmp_path):
    return FileTransport(str(tmp_path / "topics"))


@pytest.fixture
def deliver(spark, store, topics):
    """Seed the players table and return a function that publishes each batch and runs a consumer on it."""
    players = [
        (1, "sleeper", "a", "Ash", "QB"),
        (2, "sleeper", "b", "Blake"),
        (3, "nfl", "zz", "Other"),
    ]
    store.replace(
        PLAYERS,
        create_df(
            spark,
            PLAYERS,
            [*players, (4, "sleeper", "twin", "One"), (5, "sleeper", "twin", "Two")],
        ),
    )

    def publish_and_consume(consumer, *batches):
        for batch in batches:
            topics.publish(create_df(spark, TOPIC_MESSAGES, batch))
            drain([consumer], topics, store)

    return publish_and_consume


def make_injury_poll(message_id, data, sent_minute=None):
    payload = {
        "source": "sleeper",
        "type": "injuries",
        "timestamp": minutes_after_noon(
            message_id if sent_minute is None else sent_minute
        ),
        "data": data,
    }
    return make_message(message_id, "player-injuries", payload)


def make_game_event(message_id, sent_minute, event_type="play", **data):
    return make_message(
        message_id,
        "game-events",
        {
            "event_type": event_type,
            "game_id": "g",
            "timestamp": minutes_after_noon(sent_minute),
            "data": data,
        },
    )


POLLS = [
    make_injury_poll(
        1,
        {
            "a": {
                "injury_type": "Sprain",
                "status": "Out",
                "practice_status": "Limited",
                "notes": "first",
            }
        },
    ),
    make_injury_poll(
        2, {"a": {"injury_type": "Fracture", "status": "Probable", "notes": "second"}}
    ),
    make_message(
        3,
        "player-injuries",
        '{"source": "sleeper", "type": "injuries", "data": {"b": 1, "zz": "text", "a": {}, "b": {"status": null}}}',
    ),
    make_injury_poll(4, {}),
    make_injury_poll(
        5, {"a": {"status": "Out"}, "b": "text", "twin": {"status": "Out"}}
    ),
    make_message(6, "player-injuries", "not JSON"),
    make_injury_poll(7, {"a": {"status": "Out"}, "twin": {"status": "x" * 51}}),
    make_injury_poll(8, {"a": {"status": "Out"}, "b": {"body_part": "x" * 51}}),
    make_injury_poll(9, [{"status": "Out"}]),
]


@pytest.mark.parametrize("split", [0, 1])
def test_injury_polls_apply_atomically_regardless_of_batching(store, deliver, split):
    deliver(upserts.INJURIES_CONSUMER, POLLS[:split])
    initial_ids = set(collect_tuples(store.read("injuries"), "injury_id", "player_id"))
    deliver(upserts.INJURIES_CONSUMER, POLLS[split:] + POLLS[:1])
    assert_same_rows(
        store.read("injuries").drop("injury_id", "report_date", "return_date"),
        [
            (
                1,
                "Sprain",
                "Unknown",
                None,
                "Probable",
                "first",
                minutes_after_noon(1),
                minutes_after_noon(2),
            ),
            (
                2,
                "Unknown",
                "Unknown",
                None,
                None,
                None,
                minutes_after_noon(3),
                minutes_after_noon(3),
            ),
        ],
    )
    assert initial_ids <= set(
        collect_tuples(store.read("injuries"), "injury_id", "player_id")
    )


def test_polls_are_consumed_without_changes_when_players_table_is_empty(
    spark, store, deliver
):
    store.replace(PLAYERS, create_df(spark, PLAYERS))
    deliver(upserts.INJURIES_CONSUMER, POLLS[:1], POLLS[1:])
    assert store.progress("injuries") == 1 and store.read("injuries").isEmpty()


def test_dead_letters_record_first_matching_reason(store, deliver):
    other_messages = [
        make_message(10, "elsewhere", None),
        make_message(11, "player-stats", {"data": 7}),
        make_game_event(12, 0),
    ]
    other_messages.append(make_message(13, "game-events", '{"game_id":"g"},2] junk'))
    deliver(logs.DEAD_LETTERS_CONSUMER, POLLS + other_messages)
    reasons = {
        5: "bad_entry",
        6: "malformed",
        7: "ambiguous_player",
        8: "too_long",
        9: "bad_data",
    }
    reasons |= {10: "malformed", 11: "bad_data", 13: "malformed"}
    expected = [
        (row["message_id"], reasons.get(row["message_id"]), row["payload"])
        for row in POLLS + other_messages
    ]
    assert_same_rows(
        store.read("dead_letters").select("message_id", "reason", "payload"),
        [row for row in expected if row[1]],
    )


@pytest.mark.parametrize("committed", [False, True])
def test_processing_is_exactly_once_despite_crash_before_or_after_commit(
    store, deliver, monkeypatch, committed
):
    original_commit = TableStore.commit

    def failing_commit(self, *changes, progress=None):
        if committed or not progress:
            original_commit(self, *changes, progress=progress)
        if progress:
            raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", failing_commit)
        deliver(
            logs.GAME_EVENTS_CONSUMER, [make_game_event(1, 1), make_game_event(2, 2)]
        )
    deliver(logs.GAME_EVENTS_CONSUMER, [make_game_event(2, 2), make_game_event(3, 3)])
    assert_same_rows(store.read("game_events").select("message_id"), [(1,), (2,), (3,)])


def test_batch_replay_is_idempotent(spark, store, deliver):
    deliver(live_games.SCOREBOARD_CONSUMER, [make_game_event(1, 1)])
    version_before = store.version("live_scoreboard")
    apply_batch(
        live_games.SCOREBOARD_CONSUMER,
        store,
        create_df(spark, TOPIC_MESSAGES, [make_game_event(1, 1)]),
        0,
    )
    assert store.version("live_scoreboard") == version_before


def test_core_consumers_run_concurrently_until_stop_is_requested(spark, store, topics):
    store.create(PLAYERS)
    initial_messages = [
        POLLS[0],
        POLLS[3],
        make_message(20, "player-stats", {"data": [1]}),
        make_message(21, "fantasy-transactions", "{"),
    ]
    stop_requested = threading.Event()
    with ConsumerGroup(CORE_CONSUMERS, topics, store, interval="1 second") as group:
        topics.publish(
            create_df(
                spark, TOPIC_MESSAGES, [*initial_messages, make_game_event(22, 0)]
            )
        )
        deadline = time.monotonic() + 120
        while any(store.progress(consumer.name) is None for consumer in CORE_CONSUMERS):
            assert time.monotonic() < deadline and all(
                query.isActive for query in group.queries
            )
            time.sleep(0.2)
        stop_requested.set()
        group.wait(stop_requested)
    assert not any(query.isActive or query.exception() for query in group.queries)

    topics.publish(
        create_df(
            spark, TOPIC_MESSAGES, [make_game_event(22, 0), make_game_event(23, 0)]
        )
    )
    drain(CORE_CONSUMERS, topics, store)
    assert_same_rows(
        read_outcomes(store).drop("last_received_at"),
        [
            ("player-injuries", "handled", 1),
            ("player-injuries", "empty", 1),
            ("player-stats", "unknown_kind", 1),
            ("fantasy-transactions", "malformed", 1),
            ("game-events", "handled", 2),
        ],
    )


def test_replay_delivers_archive_in_arrival_order(spark, store, topics):
    batches = []

    def record_batch(_store, messages):
        batches.append(sorted(row.message_id for row in messages.collect()))
        return []

    archive = create_df(
        spark,
        TOPIC_MESSAGES,
        [make_game_event(n, 0) for n in (6, 1, 5, 2, 4, 3)] + POLLS,
    )
    replay(
        archive,
        [replace(logs.GAME_EVENTS_CONSUMER, handle=record_batch)],
        topics,
        store,
    )
    assert batches == [[1, 2], [3, 4], [5, 6]]


def test_late_score_event_is_counted_but_does_not_overwrite_newer_score(store, deliver):
    first_batch = [
        make_game_event(1, 30, "score", home_score=14, away_score=3),
        make_game_event(2, 40, "final", home_score="14", away_score=3),
    ]
    deliver(
        live_games.SCOREBOARD_CONSUMER,
        first_batch,
        [make_game_event(3, 10, "score", home_score=7, away_score=0)],
    )
    assert collect_tuples(live_games.read_scoreboard(store)) == [
        ("g", 14, 3, True, 3, minutes_after_noon(40))
    ]


def test_late_event_merges_two_sessions(store, deliver):
    deliver(
        live_games.SESSIONS_CONSUMER,
        [make_game_event(1, 0), make_game_event(2, 30), make_game_event(3, 45.01)],
        [make_game_event(4, 15)],
    )
    expected = [
        ("g", minutes_after_noon(0), minutes_after_noon(30), 3),
        ("g", minutes_after_noon(45.01), minutes_after_noon(45.01), 1),
    ]
    assert_same_rows(store.read("game_feed_sessions"), expected)


def test_resent_play_is_counted_once(store, deliver):
    def make_play(message_id, sent_minute, player_id="a", points=1.5):
        return make_game_event(
            message_id, sent_minute, player_id=player_id, fantasy_points=points
        )

    deliver(
        live_games.LIVE_POINTS_CONSUMER,
        [make_play(1, 1), make_play(2, 1)],
        [make_play(3, 1), make_play(4, 2), make_play(5, 3, "zz", "6")],
    )
    assert_same_rows(
        live_games.read_live_points(store),
        [("g", "a", 1, "Ash", "QB", 2, 3.0), ("g", "zz", None, None, None, 1, None)],
    )


def test_live_points_handle_redelivered_incomplete_and_late_plays(store, deliver):
    def make_play(message_id, game_id, **data):
        return make_message(
            message_id,
            "game-events",
            {
                "event_type": "play",
                "game_id": game_id,
                "timestamp": message_id,
                "data": data,
            },
        )

    first_play = make_play(1, "2023w08-A-B", player_id="a", fantasy_points=2)
    invalid_plays = [
        make_play(2, None, player_id="a"),
        make_play(3, "g"),
        make_message(4, "game-events", None),
    ]
    other_plays = [
        make_play(5, "2023w09-A-C", player_id="a"),
        make_play(6, "g", player_id="twin", fantasy_points=1),
    ]
    late_plays = [
        make_play(7, "2023w08-A-B", player_id="a", fantasy_points=0.5),
        make_play(8, "g", player_id="twin"),
    ]
    deliver(
        live_games.LIVE_POINTS_CONSUMER,
        [first_play] * 50 + other_plays,
        invalid_plays,
        [first_play, *late_plays, *late_plays],
    )
    assert_same_rows(
        live_games.read_live_points(store),
        [
            ("2023w08-A-B", "a", 1, "Ash", "QB", 2, 2.5),
            ("2023w09-A-C", "a", 1, "Ash", "QB", 1, None),
            ("g", "twin", 4, "One", None, 2, 1.0),
        ],
    )


def test_deduplication_keeps_first_message_per_topic_and_payload(store, deliver):
    first_batch = [
        make_message(2, "t", "same", NOON),
        make_message(1, "t", "same"),
        make_message(3, "t", None),
    ]
    deliver(
        logs.DEDUPLICATION_CONSUMER,
        first_batch,
        [make_message(10**6, "t", "same"), make_message(10**6 + 1, "u", "same")],
    )
    assert_same_rows(
        store.read("clean_messages").select("message_id", "payload"),
        [(2, "same"), (10**6 + 1, "same")],
    )


def test_message_arriving_weeks_late_updates_its_event_time_window(store, deliver):
    deliver(
        logs.TRAFFIC_CONSUMER,
        [make_game_event(5, 0), make_game_event(61, 60)],
        [make_game_event(50_000, 59.5)],
    )
    assert_same_rows(
        store.read("topic_traffic").drop("topic", "source"),
        [
            (minutes_after_noon(0), 2, 1, (50_000 - 59.5) * 60),
            (minutes_after_noon(60), 1, 0, 60.0),
        ],
    )


def test_status_changes_are_detected_across_restarts(store, deliver):
    first_batch = [
        make_injury_poll(1, {"a": {"status": "Out"}, "b": {"status": None}}),
        make_injury_poll(2, {"a": {"status": "Out"}}),
    ]
    second_batch = [
        make_injury_poll(3, {"a": {"notes": "n"}, "b": {"status": None}}),
        make_injury_poll(4, {"a": {"status": None}, "b": "text"}),
    ]
    deliver(injury_alerts.STATUS_CHANGES_CONSUMER, first_batch, second_batch)
    alerts = store.read("injury_status_changes").drop("received_at")
    assert_same_rows(alerts, [("a", 3, "Out", "Unknown"), ("a", 4, "Unknown", None)])


def test_follow_up_join_matches_when_either_side_arrives_late(store, deliver):
    def make_injury_event(message_id, sent_minute, player_id):
        return make_game_event(message_id, sent_minute, "injury", player_id=player_id)

    two_days = 48 * 60
    first_batch = [
        make_injury_event(1, 0, "a"),
        make_injury_poll(2, {"a": {"status": "Out"}}, 90),
        make_injury_poll(3, {"b": {"status": "Out"}}, two_days),
    ]
    second_batch = [
        make_injury_poll(4, {"a": {"status": "Doubtful"}}, 0),
        make_injury_event(5, 0, "b"),
        make_injury_event(6, -0.1, "b"),
        make_injury_event(7, 91, "a"),
    ]
    deliver(injury_alerts.FOLLOW_UPS_CONSUMER, first_batch, second_batch)
    assert_same_rows(
        injury_alerts.read_follow_ups(store).select(
            "message_id", "reported_at", "game_status"
        ),
        [
            (1, minutes_after_noon(0), "Doubtful"),
            (5, minutes_after_noon(two_days), "Out"),
            (6, None, None),
            (7, None, None),
        ],
    )


def test_projection_upsert_keeps_first_value_and_latest_points(store, deliver):
    def make_projection_update(message_id, *projections):
        key = {
            "player_id": "twin",
            "season": 2023,
            "week": 11,
            "stat_category": "total",
        }
        data = [
            key | {"projected_points": points, "projected_value": value}
            for points, value in projections
        ]
        return make_message(
            message_id,
            "projections-updates",
            {"source": "espn", "type": "projections", "data": data},
        )

    deliver(
        upserts.PROJECTIONS_CONSUMER,
        [make_projection_update(1, (1, 10), (2, 20))],
        [make_projection_update(2, (3, 30), (None, 40))],
    )
    actual = collect_tuples(
        store.read("projections"),
        "player_id",
        "projected_points",
        "projected_value",
        "updated_at",
    )
    assert actual == [(4, None, 10.0, minutes_after_noon(2))]


def test_out_of_order_poll_does_not_overwrite_newer_status(store, deliver):
    deliver(
        upserts.INJURIES_CONSUMER,
        [make_injury_poll(2, {"a": {"status": "Out"}})],
        [make_injury_poll(1, {"a": {"status": "Probable"}})],
    )
    assert collect_tuples(store.read("injuries"), "game_status", "updated_at") == [
        ("Out", minutes_after_noon(2))
    ]


def test_deduplication_never_expires_and_reads_only_batch_date_partitions(
    store, deliver, monkeypatch
):
    three_years = 3 * 365 * 24 * 60
    partitions_read = []
    original_read = TableStore.read

    def spy_read(self, table, partitions=None):
        partitions_read.append((table, sorted(partitions)))
        return original_read(self, table, partitions)

    deliver(
        logs.GAME_EVENTS_CONSUMER,
        [make_game_event(1, 1)] * 500,
        [make_game_event(three_years, three_years)],
        [make_game_event(1, 1)],
    )
    assert_same_rows(
        store.read("game_events").select("message_id"), [(1,), (three_years,)]
    )
    deliver(logs.DEDUPLICATION_CONSUMER, [])
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "read", spy_read)
        deliver(logs.DEDUPLICATION_CONSUMER, [make_game_event(three_years + 1, 1)])
    assert partitions_read == [
        ("first_copies_seen", ["arrival_day=2026-11-04"]),
        ("payload_digests", ["stated_day=2023-11-05"]),
    ]
    assert store.read("clean_messages").count() == 2


def test_weekly_stat_lines_are_scored_or_recorded_as_unresolved(spark, store, deliver):
    def make_weekly_stats(message_id, week, *lines):
        data = {
            "season": 2023,
            "week": week,
            "lines": [{"id": source_id, "stats": stats} for source_id, stats in lines],
        }
        return make_message(
            message_id,
            "player-stats",
            {"source": "nfl", "type": "player_stats", "data": data},
        )

    duplicate_players = [
        (8, "nfl", "7", "Ash", "QB", "BBB"),
        (3, "nfl", "7", "Ash", "QB", "AAA"),
    ]
    store.replace(PLAYERS, create_df(spark, PLAYERS, duplicate_players))
    store.replace(
        TEAMS, create_df(spark, TEAMS, [(1, "Alphas", "AAA"), (2, "Betas", "BBB")])
    )
    store.replace(
        GAMES,
        create_df(
            spark, GAMES, [(6, 1, 2, None, 9, 2023), (5, None, 1, None, 9, 2023)]
        ),
    )
    mixed_stats = {"passing_yards": 100, "sacks": 2, "note": "9", "x" * 51: 1}
    first_batch = [
        make_weekly_stats(1, 9, (7, mixed_stats), ("zz", {})),
        make_weekly_stats(2, 0, (7, {})),
    ]
    second_batch = [
        make_weekly_stats(3, 9, (7, {"passing_yards": 1}), (7, {"passing_yards": 250})),
        make_weekly_stats(4, 8, (7, {})),
    ]
    deliver(
        upserts.WEEKLY_STATS_CONSUMER,
        first_batch,
        [*second_batch, make_message(5, "player-stats", "{")],
    )
    facts = store.read("player_stats").select(
        *PLAYER_STATS.natural_key, "value", "fantasy_points", "updated_at"
    )
    assert_same_rows(
        facts,
        [
            (3, 5, "passing_yards", 250.0, 10.0, minutes_after_noon(3)),
            (3, 5, "sacks", 2.0, None, minutes_after_noon(1)),
        ],
    )
    unresolved = store.read("unresolved_stat_lines").select("message_id", "reason")
    assert_same_rows(unresolved, [(1, "unknown_player"), (4, "no_game")])


def test_responses_are_published_and_landed_exactly_once_despite_crash(
    spark, store, topics, tmp_path, monkeypatch
):
    inbox = ResponseInbox(str(tmp_path / "inbox"))
    original_commit = TableStore.commit

    def run_collector(*responses):
        rows = [
            (
                response_id,
                "sleeper",
                "injuries",
                minutes_after_noon(response_id),
                None,
                body,
            )
            for response_id, body in responses
        ]
        create_df(spark, PROVIDER_RESPONSES, rows).write.mode("append").parquet(
            inbox.root
        )
        drain([build_collector(topics)], inbox, store)

    def failing_commit(self, *changes, progress=None):
        if progress:
            raise ConnectionError("the cluster went away")
        original_commit(self, *changes)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", failing_commit)
        run_collector((1, '{"a": 1, "b": 2, "a": 3}'), (2, "<html>"))
    run_collector((3, '{"c": 1}'))
    report = build_collection_report(
        topics.read(spark), store.read("skipped_responses")
    )
    assert collect_tuples(report) == [
        (
            "sleeper",
            "injuries",
            NOON.date(),
            "player-injuries",
            2,
            1,
            3,
            minutes_after_noon(3),
        )
    ]
    assert collect_tuples(
        RawZone(store).objects(), "response_id", "versions", "content"
    ) == [(3, 2, '{"c": 1}')]
