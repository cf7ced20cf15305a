from __future__ import annotations

import json

from tests.support import connect_duckdb, collect_tuples
from yardmark.cli import main
from yardmark.sources.store import TableStore
from yardmark.sources.topics import FileTransport


def test_daily_workflow_end_to_end(spark, data_root, tmp_path, capsys):
    data_args = ["--data", f"{data_root}/sf0.001"]
    period_args = ["--season", "2023", "--week", "10"]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    topics_args = ["--topics", str(tmp_path / "topics")]
    assert main(["create", *warehouse_args, *data_args]) == 0
    assert (
        main(
            [
                "daily",
                *warehouse_args,
                *data_args,
                *period_args,
                "--now",
                "2023-11-14T04:00:00",
            ]
        )
        == 0
    )
    loaded_tables = [
        json.loads(line)["table_name"] for line in capsys.readouterr().out.splitlines()
    ]
    assert loaded_tables == [
        "players",
        "teams",
        "games",
        "player_stats",
        "projections",
        "injuries",
    ]
    assert (
        main(["collect", *data_args, *topics_args, "--raw-zone", str(tmp_path / "raw")])
        == 0
    )
    assert (
        main(["consume", *warehouse_args, *topics_args, "--consumers", "stat_messages"])
        == 0
    )
    assert main(["compact", *warehouse_args]) == 0
    assert main(["reports", *warehouse_args, *period_args, "--position", "QB"]) == 0

    assert (
        not TableStore(spark, warehouse_args[1])
        .read("stat_message_summaries")
        .isEmpty()
    )
    statement = "SELECT position FROM top_performers WHERE rank = :rank"
    assert (
        main(
            [
                "sql",
                statement,
                *warehouse_args,
                "--param",
                "rank=1",
                "--output",
                str(tmp_path / "best"),
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "best"))) == [("QB",)]


def test_named_query_accepts_typed_parameters(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    output_path = str(tmp_path / "trend")
    param_args = ["--param", "season=2022", "--param", "player_id=1"]
    assert (
        main(
            [
                "query",
                "player_weekly_trend",
                "--data",
                data_dir,
                *param_args,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    expected_weeks = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT player_id, week FROM player_stats WHERE season = 2022 AND player_id = 1"
    )
    assert set(
        collect_tuples(spark.read.parquet(output_path), "player_id", "week")
    ) == set(expected_weeks.fetchall())


def test_strict_run_from_raw_zone_reports_rollbacks_and_keeps_warehouse_consistent(
    spark, data_root, tmp_path
):
    data_args = ["--data", f"{data_root}/sf0.001"]
    raw_zone_args = ["--raw-zone", str(tmp_path / "raw")]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(
            [
                "collect",
                *data_args,
                *raw_zone_args,
                "--topics",
                str(tmp_path / "topics"),
            ]
        )
        == 0
    )
    # The stat feed references players and games that do not exist in a new warehouse.
    assert (
        main(
            [
                "daily",
                *warehouse_args,
                *data_args,
                *raw_zone_args,
                "--strict",
                "--season",
                "2023",
                "--week",
                "10",
            ]
        )
        == 1
    )
    store = TableStore(spark, warehouse_args[1])
    assert (
        store.read("player_stats").isEmpty()
        and not store.read("unified_players").isEmpty()
    )
    assert main(["audit", *warehouse_args, "--output", str(tmp_path / "findings")]) == 0
    assert spark.read.parquet(str(tmp_path / "findings")).isEmpty()


def test_daily_run_reads_jsonl_in_place_and_loads_all_assembled_games(spark, tmp_path):
    # Synthetic files, each with one deliberately malformed line.
    game = {"season": 2023, "week": 9, "home": "AAA", "away": "BBB"}
    for entity, record in (("players", {"id": "1", "name": "Ash"}), ("games", game)):
        (tmp_path / f"raw-nfl-data/{entity}/2023").mkdir(parents=True)
        (tmp_path / f"raw-nfl-data/{entity}/2023/all.jsonl").write_text(
            f"{{cut\n{json.dumps(record)}\n"
        )
    input_args = [
        arg
        for option in ("--data", "--player-lines", "--game-files")
        for arg in (option, str(tmp_path))
    ]
    assert (
        main(
            [
                "daily",
                "--warehouse",
                str(tmp_path / "warehouse"),
                *input_args,
                "--season",
                "2023",
                "--week",
                "10",
            ]
        )
        == 0
    )
    store = TableStore(spark, str(tmp_path / "warehouse"))
    assert collect_tuples(store.read("players"), "name") == [
        ("Ash",)
    ] and collect_tuples(store.read("games"), "week") == [(9,)]
    assert collect_tuples(store.read("game_reports_set_aside"), "reason", "text") == [
        ("damaged_line", "{cut")
    ]


def test_relay_is_idempotent(spark, data_root, tmp_path):
    responses_df = spark.read.parquet(f"{data_root}/sf0.001/provider_responses.parquet")
    responses_df.write.parquet(str(tmp_path / "inbox"))
    for _ in range(2):
        assert (
            main(
                [
                    "relay",
                    *(
                        f"--{name}={tmp_path / name}"
                        for name in ("inbox", "topics", "raw-zone")
                    ),
                ]
            )
            == 0
        )
    skipped_df = TableStore(spark, str(tmp_path / "raw-zone")).read("skipped_responses")
    assert (
        FileTransport(str(tmp_path / "topics")).read(spark).count() + skipped_df.count()
        == responses_df.count()
    )
