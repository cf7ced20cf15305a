"""Tests for provider files, responses and messages. All player data and malformed JSON are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    make_message,
    minutes_after_noon,
    collect_tuples,
)
from yardmark.feeds import (
    game_reports,
    injuries,
    leagues,
    messages,
    players,
    projections,
    responses,
    stats,
)
from yardmark.schemas import (
    PLAYERS,
    PROVIDER_RESPONSES,
    RAW_GAME_FILES,
    RAW_PLAYER_FILES,
    STAT_LINES,
    TOPIC_MESSAGES,
)
from yardmark.sources.raw_files import (
    scan_bundles,
    scan_raw_files,
    scan_raw_lines,
    write_bundles,
)
from yardmark.sources.raw_zone import RawZone
from yardmark.sources.topics import from_kafka_records, to_kafka_records


def player_files(spark, *files):
    rows = [
        (n, source, f"players/{n}.json", minutes_after_noon(n), content)
        for n, (source, content) in enumerate(files)
    ]
    return create_df(spark, RAW_PLAYER_FILES, rows)


def create_responses_df(spark, *response_specs):
    rows = [
        (n, *endpoint.split("/"), minutes_after_noon(n), params, body)
        for n, endpoint, params, body in response_specs
    ]
    return create_df(spark, PROVIDER_RESPONSES, rows)


def create_envelopes_df(spark, topic, *payloads):
    rows = [
        make_message(n, topic, payload) for n, payload in enumerate(payloads, start=1)
    ]
    return messages.decode_envelopes(create_df(spark, TOPIC_MESSAGES, rows))


def test_unify_players_maps_three_providers_without_cleaning_values(spark):
    files_df = player_files(
        spark,
        (
            "espn",
            '[{"id": 7, "fullName": " Ash ", "proTeamId": 12, "x": {}}, {"id": "8", "proTeamId": "12"}]',
        ),
        ("nfl", '[{"id": "N1", "name": "Ash", "position": "qb", "teamId": "KC"}]'),
        (
            "sleeper",
            '{"9": {"player_id": "9", "full_name": "Ash", "position": "QB", "team": null}}',
        ),
        ("sleeper", '[{"player_id": "10"}]'),
        ("sleeper", "{}"),
        ("nfl", "[]"),
        ("yahoo", '[{"id": "1"}]'),
    )
    assert_same_rows(
        players.unify_players(files_df).select("source", *players.UNIFIED_FIELDS),
        [
            ("espn", "7", " Ash ", None, "12"),
            ("espn", "8", None, None, None),
            ("nfl", "N1", "Ash", "qb", "KC"),
            ("sleeper", "9", "Ash", "QB", None),
            ("sleeper", "10", None, None, None),
        ],
    )


def test_unparsable_file_yields_one_null_record(spark):
    contents = [
        '[{"id": "1", "name": "Cut',
        '{"1": {"id": "1"}}',
        '[{"id": "1"}, 5]',
        "null",
        "",
    ]
    records_df = players.unify_players(
        player_files(spark, *(("nfl", content) for content in contents))
    )
    assert_same_rows(
        records_df.select("file_id", "source_id", "name"),
        [(n, None, None) for n in range(len(contents))],
    )


def test_keyed_file_preserves_order_and_keeps_last_duplicate_key(spark):
    unique_keys_json = '{"z": {"full_name": "1"}, "a": {"full_name": "2"}}'
    duplicate_keys_json = '{"z": {"full_name": "0"}, "m": {"full_name": "3"}, "z": {"full_name": "4"}, "a": {"full_name": "5"}}'
    records_df = players.unify_players(
        player_files(
            spark, ("sleeper", unique_keys_json), ("sleeper", duplicate_keys_json)
        )
    )
    assert [
        row.name for row in records_df.orderBy(*players.ARRIVAL_ORDER).collect()
    ] == list("12345")


def test_history_creates_version_for_every_change_including_reverts(spark):
    teams = ["AAA", "AAA", None, None, "AAA"]
    files_df = player_files(
        spark,
        *(
            ("nfl", json.dumps([{"id": "1", "teamId": "X"}, {"id": "1", "teamId": t}]))
            for t in teams
        ),
    )
    history_df = players.player_feed_history(players.unify_players(files_df))
    assert_same_rows(
        history_df.select("version_no", "team", "valid_from", "valid_to"),
        [
            (1, "AAA", minutes_after_noon(0), minutes_after_noon(2)),
            (2, None, minutes_after_noon(2), minutes_after_noon(4)),
            (3, "AAA", minutes_after_noon(4), None),
        ],
    )


def test_player_documents_are_read_from_nested_directories(spark, tmp_path):
    documents = {
        "raw-espn-data/players/2023/batch_0_50.json": [{"id": 1, "fullName": "Ash"}],
        "raw-sleeper-data/players/all_players.json": {
            "2": {"player_id": "2", "full_name": "Blake"}
        },
        "raw-sleeper-data/injuries/latest.json": {"2": {"status": "Out"}},
    }
    assert scan_raw_files(spark, str(tmp_path), "players").isEmpty()
    for path, content in documents.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(json.dumps(content, indent=2))
    records_df = players.unify_players(scan_raw_files(spark, str(tmp_path), "players"))
    assert_same_rows(
        records_df.select("source", "source_id", "name"),
        [("espn", "1", "Ash"), ("sleeper", "2", "Blake")],
    )


def test_malformed_jsonl_line_does_not_affect_other_lines(spark, tmp_path):
    lines = [
        '{"id": 1, "fullName": "Ash", "proTeamId": "x"}',
        "{",
        "",
        '[{"id": 2}]',
        '{"id": 3} tail',
        '{"id": 4}\r',
    ]
    assert players.unify_player_lines(
        scan_raw_lines(spark, str(tmp_path), "players")
    ).isEmpty()
    (tmp_path / "raw-espn-data/players/2023").mkdir(parents=True)
    (tmp_path / "raw-espn-data/players/2023/all.jsonl").write_text("\n".join(lines))
    records_df = players.unify_player_lines(
        scan_raw_lines(spark, str(tmp_path), "players")
    )
    malformed_rows = [(None, None, None, True)] * 3
    expected = [("1", "Ash", None, False), *malformed_rows, ("4", None, None, False)]
    assert (
        collect_tuples(
            records_df.orderBy(*players.ARRIVAL_ORDER),
            "source_id",
            "name",
            "team_id",
            "unparsable",
        )
        == expected
    )


def test_document_exceeding_variant_size_limit_keeps_its_records(spark):
    record_sql = """concat('"', n, '": {"player_id": ', n, ', "notes": "', repeat('x', 1000000), '"}')"""
    document = F.expr(
        f"concat('{{', array_join(transform(sequence(id, 139), n -> {record_sql}), ','), '}}')"
    )
    base_df = spark.range(0, 1, 1, 1).selectExpr(
        "id", "'sleeper' AS source", "'players' AS type"
    )
    records_df = players.unify_players(
        RAW_PLAYER_FILES.conform(base_df.withColumn("content", document))
    )
    assert_same_rows(records_df.select("source_id"), [(str(n),) for n in range(140)])
    payloads_df = responses.extract_payloads(
        PROVIDER_RESPONSES.conform(base_df.withColumn("body", document))
    )
    assert payloads_df.select(F.octet_length("data")).first()[0] > 128 << 20
    undecoded_df = messages.decode_envelopes(
        TOPIC_MESSAGES.conform(base_df.withColumn("payload", document))
    )
    assert collect_tuples(
        injuries.dead_letter_messages(undecoded_df, create_df(spark, PLAYERS)), "reason"
    ) == [("too_large",)]


def test_player_bundles_round_trip(spark, tmp_path):
    rows = [
        (
            1,
            "espn",
            "players/é.json",
            datetime(2023, 3, 12, 2, 30, 0, 123456),
            '["a\\n",\n',
        ),
        (2, "nfl", "", NOON, ""),
    ]
    write_bundles(create_df(spark, RAW_PLAYER_FILES, rows), str(tmp_path))
    assert_same_rows(scan_bundles(spark, str(tmp_path)), rows)


def test_envelopes_include_type_specific_fields_and_nested_data(spark):
    responses_df = create_responses_df(
        spark,
        (
            1,
            "espn/players",
            {"page_offset": 50},
            '{"players": [{"id": 1}, {"id": 2}], "paged": true}',
        ),
        (2, "espn/teams", None, "{}"),
        (3, "nfl/player_stats", {"season": 2023}, '{\r\n  "note": "a\\nb"\n}'),
        (4, "pfr/gamelog", {"season": 2022, "player_id": "p"}, "[]"),
        (5, "pfr/kicking", {"season": 2022}, "null"),
        (6, "yahoo/league_data", {"league_key": 'a"b'}, "0"),
        (7, "sleeper/league", {"league_id": "1"}, "{}"),
        (8, "espn/players", None, '{"players": null}'),
        (9, "espn/players", None, '{"players": "[]"}'),
        (10, "espn/teams", None, "[]"),
        (11, "sleeper/injuries", None, "<html>Try again</html>"),
        (12, "sleeper/injuries", None, None),
        (13, "yahoo/scoreboard", None, "{}"),
        (14, "sleeper/players", None, '{"a":1},{"b":2}]'),
        (15, "espn/teams", None, "null"),
        (16, "espn/teams", None, '{"teams": [], "teams": 1}'),
    )
    messages_by_id = {
        row.message_id: row
        for row in responses.encode_envelopes(responses_df).collect()
    }
    expected = {
        1: (
            "player-stats",
            {"offset": 50, "limit": None, "count": 2, "data": [{"id": 1}, {"id": 2}]},
        ),
        2: ("fantasy-transactions", {"data": []}),
        3: ("player-stats", {"season": 2023, "week": None, "data": {"note": "a\nb"}}),
        4: ("player-stats", {"player_id": "p", "season": 2022, "data": []}),
        5: ("player-stats", {"season": 2022, "data": None}),
        6: ("fantasy-transactions", {"league_key": 'a"b', "data": 0}),
        7: ("fantasy-transactions", {"league_id": "1", "data": {}}),
    }
    assert messages_by_id.keys() == expected.keys()
    for response in responses_df.filter("response_id <= 7").collect():
        topic, fields = expected[response.response_id]
        header = {
            "source": response.source,
            "type": response.type,
            "timestamp": response.fetched_at.isoformat(),
        }
        row = messages_by_id[response.response_id]
        assert (row.topic, json.loads(row.payload)) == (topic, header | fields)


def test_raw_zone_upserts_only_objects_in_new_batch(spark, store):
    zone = RawZone(store)

    def land_responses(*response_specs):
        zone.land(
            responses.latest_raw_objects(create_responses_df(spark, *response_specs))
        )

    land_responses(
        (1, "nfl/player_stats", {"season": 2023, "week": 0}, '{"n": 1}'),
        (2, "nfl/player_stats", {"season": 2023}, '{"n":\n2}'),
        (3, "nfl/player_stats", {"week": 4}, '{"n": 3}'),
        (4, "sleeper/injuries", None, '{"n": 4}'),
        (5, "sleeper/players", None, '{"n": 4}'),
    )
    land_responses(
        (6, "sleeper/injuries", None, '{"n": 6}'),
        (0, "sleeper/players", None, '{"n": 0}'),
    )
    assert_same_rows(
        zone.objects().drop("fetched_at"),
        [
            ("raw-nfl-data", "stats/2023/full_season.json", 2, 2, '{"n": 2}'),
            ("raw-sleeper-data", "injuries/latest.json", 6, 2, '{"n": 6}'),
            ("raw-sleeper-data", "players/all_players.json", 5, 2, '{"n": 4}'),
        ],
    )
    assert zone.get("raw-sleeper-data", "injuries/latest.json") == '{"n": 6}'
    assert zone.get("raw-sleeper-data", "missing.json") is None
    land_responses(
        (7, "sleeper/injuries", None, '{"n": 7}'),
        (8, "sleeper/injuries", None, '{"a":1},{"b":2}]'),
    )
    assert collect_tuples(
        zone.objects("object_name LIKE 'injuries%'"), "versions", "content"
    ) == [(3, '{"n": 7}')]
    assert (
        len(
            {
                path.split("landing=")[1].split("/")[0]
                for path in zone.objects().inputFiles()
                if ".txt" in path
            }
        )
        == 2
    )
    assert zone.objects("false").columns == zone.objects().columns


def test_unify_players_reads_raw_zone_player_files(spark, store):
    responses_df = create_responses_df(
        spark,
        (
            1,
            "espn/players",
            {"year": 2023, "page_offset": 0, "page_limit": 50},
            '{"players": [{"id": 1}]}',
        ),
        (2, "sleeper/players", None, '{"2": {"player_id": "2"}}'),
        (3, "pfr/gamelog", {"player_id": "3", "season": 2023}, '[{"player_id": "3"}]'),
    )
    zone = RawZone(store)
    zone.land(responses.latest_raw_objects(responses_df))
    records_df = players.unify_players(zone.player_files())
    assert_same_rows(
        records_df.select("source", "source_id"), [("espn", "1"), ("sleeper", "2")]
    )


def test_kafka_records_round_trip(spark):
    schema = "topic string, partition int, offset bigint, timestamp timestamp_ntz, value binary"
    positions = [
        ("player-stats", 0, 5),
        ("player-stats", 0, 6),
        ("player-stats", 1, 5),
        ("game-events", 0, 5),
    ]
    messages_df = from_kafka_records(
        create_df(
            spark,
            schema,
            [(*position, NOON, '{"a": "é"}'.encode()) for position in positions],
        )
    )
    assert dict(messages_df.dtypes) == TOPIC_MESSAGES.types
    ids = [row.message_id for row in messages_df.collect()]
    assert len(set(ids)) == 4 and ids[0] < ids[1]
    assert collect_tuples(to_kafka_records(messages_df)) == [
        (position[0], '{"a": "é"}'.encode()) for position in positions
    ]


def test_stat_messages_are_routed_and_summarized(spark):
    decoded_df = create_envelopes_df(
        spark,
        "player-stats",
        {"source": "espn", "type": "players", "data": [{"id": 7}, {"id": 8}]},
        {
            "source": "nfl",
            "type": "player_stats",
            "season": 1999,
            "data": {"season": 2023, "week": "4"},
        },
        {"source": "ESPN", "type": "players", "data": {"a": 1}},
        {"source": "nfl", "type": "player_stats", "data": [1]},
        {"source": "pfr", "type": "passing", "data": []},
        {"source": "pfr", "type": "passing", "data": "[1]"},
        "[1, 2]",
    )
    assert_same_rows(
        messages.summarize_stat_messages(decoded_df).drop("source", "type"),
        [
            (1, "espn_players", 2, "7", None, None),
            (2, "nfl_stats", 2, None, 2023, None),
            (3, "unknown", 1, None, None, None),
        ],
    )


def test_non_numeric_stat_does_not_affect_other_stats(spark):
    log_entries = [
        "junk",
        {"week": 3, "stats": {"yards": 12, "rate": 0.5, "note": "12", "gap": None}},
        {"stats": {}},
    ]
    flattened_df = stats.flatten_game_logs(
        create_envelopes_df(
            spark,
            "player-stats",
            {"source": "pfr", "type": "gamelog", "data": log_entries},
        )
    )
    expected = [
        (2, 3, "yards", 12.0),
        (2, 3, "rate", 0.5),
        (2, 3, "note", None),
        (2, 3, "gap", None),
    ]
    assert_same_rows(flattened_df.select("line_no", "week", "stat", "value"), expected)


def test_stat_lines_expand_by_category_source_and_week(spark):
    stat_lines_df = create_df(
        spark,
        STAT_LINES,
        [(1, 7, "WR"), (2, 7, "QB", 250.0), (3, 8, "RB"), (4, 8, "K"), (5, None, "QB")],
    )
    factors = {"yahoo": F.lit(1.1), "sleeper": F.lit(0.5)}
    projections_df = projections.project_stat_lines(
        projections.current_stat_lines(stat_lines_df),
        2024,
        16,
        horizon=2,
        factors=factors,
    )
    expected_per_week = [
        ("espn", "passing_yards", 10.0, 250.0),
        ("espn", "passing_tds", 10.0, 0.0),
        ("yahoo", "total", 11.0, None),
        ("sleeper", "total", 5.0, None),
    ]
    assert_same_rows(
        projections_df.select(
            "player_id",
            "season",
            "week",
            "source",
            "stat_category",
            "projected_points",
            "projected_value",
        ),
        [(7, 2024, week, *row) for week in (16, 17) for row in expected_per_week],
    )


def test_ownership_counts_each_league_once_using_latest_snapshot(spark):
    def make_snapshot(message_id, league_id, *roster):
        data = {
            "league_id": league_id,
            "teams": [{"roster": [{"player_id": p, "starting": s} for p, s in roster]}],
        }
        return make_message(
            message_id,
            "fantasy-transactions",
            {"source": "sleeper", "type": "league", "data": data},
        )

    rows = [
        make_snapshot(1, "x", ("gone", True)),
        make_snapshot(2, "x", ("a", False), ("a", True), ("b", "true")),
        make_snapshot(3, "y"),
    ]
    ownership_df = leagues.roster_ownership(
        leagues.latest_snapshots(create_df(spark, TOPIC_MESSAGES, rows))
    )
    assert_same_rows(ownership_df, [("a", 1, 1, 0.5, 0.5), ("b", 1, 0, 0.5, 0.0)])


def test_games_are_merged_from_files_and_events_and_invalid_reports_are_rejected(spark):
    def make_event(n, event_type, game_id, home_score, away_score):
        data = {"home_score": home_score, "away_score": away_score}
        return make_message(
            n,
            "game-events",
            {
                "event_type": event_type,
                "game_id": game_id,
                "timestamp": minutes_after_noon(n),
                "data": data,
            },
        )

    events = [
        make_event(1, "kickoff", "2023w09-BBB-AAA", 0, 0),
        make_event(900, "final", "2023w09-BBB-AAA", 20, 17),
        make_event(901, "final", "2023w09-DDD-CCC", 21, 17),
        make_event(902, "final", "2023w09-DDD-CCC", None, 3),
        make_event(5, "score", "2023w09-FFF-EEE", 7, 0),
        make_event(6, "final", "friendly", 1, 0),
    ]
    period = {"season": 2023, "week": 9}
    nfl_reports = [
        period
        | {
            "home": "AAA",
            "away": "BBB",
            "stadium": "Old",
            "weather": "Rain",
            "home_score": 3,
            "away_score": 4,
        },
        period | {"home": "AAA", "away": ""},
    ]
    teams = {"home": {"team": "AAA", "score": 9}, "away": {"team": "BBB", "score": "9"}}
    pfr_report = period | teams | {"date": "2023-02-30", "venue": {"stadium": ""}}
    files = [
        (
            2,
            "nfl",
            "a",
            minutes_after_noon(0),
            "{cut\r\n\r\n" + "\r\n".join(map(json.dumps, nfl_reports)),
        ),
        (1, "pfr", "b", minutes_after_noon(1), json.dumps(pfr_report) + "\n"),
        (3, "espn", "c", minutes_after_noon(2), json.dumps(nfl_reports[0])),
    ]
    game_logs_df = create_responses_df(
        spark, (1, "pfr/gamelog", None, json.dumps([period | {"opponent": "GGG"}]))
    )
    reports_df = game_reports.game_reports(
        create_df(spark, RAW_GAME_FILES, files),
        create_df(spark, TOPIC_MESSAGES, events),
        game_logs_df,
    )
    assert_same_rows(
        game_reports.unify_games(reports_df),
        [
            (1, "AAA", "BBB", date(2023, 11, 5), 9, 2023, "", "Rain", 3, 4),
            (2, "CCC", "DDD", None, 9, 2023, None, None, 21, 17),
        ],
    )
    assert_same_rows(
        game_reports.get_rejected_reports(reports_df).select(
            "origin", "origin_id", "reason"
        ),
        [
            ("file", 2, "damaged_line"),
            ("file", 2, "incomplete"),
            ("file", 3, "other_source"),
            ("event", 6, "incomplete"),
            ("game_log", 1, "one_club"),
        ],
    )
