"""Command-line interface. Run with ``python -m yardmark <command>`` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from yardmark.feeds.players import unify_player_lines, unify_players
from yardmark.feeds.responses import encode_envelopes, latest_raw_objects
from yardmark.functions.values import utc_now
from yardmark.plans import daily, leagues, maintenance, reports, warehouse
from yardmark.plans.loads import LOADED
from yardmark.queries.catalog import all_queries
from yardmark.schemas import (
    CORE_TABLES,
    PLAYERS,
    PROVIDER_RESPONSES,
    RAW_PLAYER_FILES,
    TOPIC_MESSAGES,
)
from yardmark.session import get_session
from yardmark.sources.files import read_feed, read_table
from yardmark.sources.raw_files import scan_raw_files, scan_raw_lines
from yardmark.sources.raw_zone import RawZone
from yardmark.sources.store import TableStore
from yardmark.sources.topics import (
    FileTransport,
    KafkaTransport,
    ResponseInbox,
    MessageTransport,
)
from yardmark.streaming.collector import build_collector
from yardmark.streaming.consumers import CONSUMERS, CORE_CONSUMERS
from yardmark.streaming.runner import ConsumerGroup
from yardmark.vocabulary import ALL_POSITIONS, POSITIONS

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create missing warehouse tables, optionally populating them from Parquet exports."""
    exports = (
        {table.name: read_table(spark, args.data, table) for table in CORE_TABLES}
        if args.data
        else None
    )
    warehouse.create_warehouse(TableStore(spark, args.warehouse), exports)


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish fetched provider responses to their topics and archive them in the raw zone."""
    responses = read_table(spark, args.data, PROVIDER_RESPONSES)
    RawZone(TableStore(spark, args.raw_zone)).land(latest_raw_objects(responses))
    _create_transport(args).publish(encode_envelopes(responses))


def relay_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect each inbox response once, until the inbox is drained or, with an interval, until interrupted."""
    inbox = ResponseInbox(args.inbox)
    raw_zone = TableStore(spark, args.raw_zone)
    _run_until_stopped(
        ConsumerGroup(
            [build_collector(_create_transport(args))], inbox, raw_zone, args.interval
        )
    )


def run_daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Unify the player files and load all tables. Exits with 1 if a strict load was rolled back."""
    store = TableStore(spark, args.warehouse)
    feeds = daily.read_feeds(spark, args.data, _read_player_records(spark, args))
    if args.game_files:
        extra_feeds = (
            read_feed(spark, args.data, feed)
            for feed in (TOPIC_MESSAGES, PROVIDER_RESPONSES)
        )
        games = daily.unify_game_feeds(
            store, scan_raw_files(spark, args.game_files, "games"), *extra_feeds
        )
        feeds = replace(feeds, games=games)
    outcomes = daily.daily_batch(
        store, feeds, args.now, args.season, args.week, args.strict
    )
    for outcome in outcomes:
        print(json.dumps(vars(outcome)))
    return int(any(outcome.status != LOADED for outcome in outcomes))


def load_leagues(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the league, league team and roster tables from archived messages."""
    leagues.load_league_rosters(
        TableStore(spark, args.warehouse),
        read_table(spark, args.data, TOPIC_MESSAGES),
        args.now,
    )


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run consumers until the topics are drained or, with an interval, until interrupted."""
    store = TableStore(spark, args.warehouse)
    store.create(PLAYERS)
    consumers = [CONSUMERS[name] for name in args.consumers]
    _run_until_stopped(
        ConsumerGroup(consumers, _create_transport(args), store, args.interval)
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the dashboard's datasets for one season, week and position, and all weekly leaderboards."""
    store = TableStore(spark, args.warehouse)
    inputs = reports.ReportInputs(
        *(store.read(table.name) for table in reports.REPORT_TABLES)
    )
    reports.refresh_reports(store, inputs, args.season, args.week, args.position)
    reports.refresh_leaderboards(store, inputs.stats, inputs.players, inputs.teams)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate and rewrite the stats table."""
    maintenance.compact_player_stats(TableStore(spark, args.warehouse))


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the declared constraints that stored rows violate."""
    _write_or_show(warehouse.audit_warehouse(TableStore(spark, args.warehouse)), args)


def run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against the warehouse tables. Parameters that parse as JSON, such as 2023, use the parsed type."""
    params = {name: _parse_json_or_text(text) for name, text in args.param}
    _write_or_show(
        warehouse.warehouse_query(
            TableStore(spark, args.warehouse), args.statement, params
        ),
        args,
    )


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the named queries on a data folder."""
    query = all_queries()[args.name]
    type_hints = typing.get_type_hints(query)
    _write_or_show(
        query(
            spark,
            args.data,
            **{
                name: _parse_typed_value(text, type_hints.get(name, str))
                for name, text in args.param
            },
        ),
        args,
    )


def build_parser() -> argparse.ArgumentParser:
    def create_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    store, data, topics, period, load_time, params, output, polling = (
        create_parent_parser() for _ in range(8)
    )
    store.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    data.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    transport_group = topics.add_mutually_exclusive_group(required=True)
    transport_group.add_argument("--topics", help="folder that holds the topics")
    transport_group.add_argument(
        "--kafka", help="bootstrap servers of the brokers that hold the topics"
    )
    polling.add_argument("--interval", help='time between polls, as in "30 seconds"')
    period.add_argument("--season", type=int, required=True)
    period.add_argument("--week", type=int, required=True)
    load_time.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="load time; reuse it to retry",
    )
    params.add_argument(
        "--param",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    output.add_argument(
        "--output",
        help="new folder for the whole result, instead of showing its first rows",
    )

    parser = argparse.ArgumentParser(prog="yardmark")
    parser.add_argument(
        "--master", help='as in "local[*]"; by default the one given to spark-submit'
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("create", create, store).add_argument(
        "--data", help="folder of the <table>.parquet exports"
    )
    add_command("collect", collect, data, topics).add_argument(
        "--raw-zone", required=True, help="root folder of the raw zone"
    )
    relay_parser = add_command("relay", relay_responses, topics, polling)
    relay_parser.add_argument(
        "--inbox",
        required=True,
        help="folder into which fetchers move Parquet files of responses",
    )
    relay_parser.add_argument(
        "--raw-zone", required=True, help="root folder of the raw zone"
    )
    daily_parser = add_command("daily", run_daily, store, data, period, load_time)
    player_source_group = daily_parser.add_mutually_exclusive_group()
    player_source_group.add_argument(
        "--raw-zone",
        help="take the player files from this raw zone instead of the data folder",
    )
    player_source_group.add_argument(
        "--player-files",
        help="folder of raw-<source>-data buckets with one JSON document per file",
    )
    player_source_group.add_argument(
        "--player-lines",
        help="folder of raw-<source>-data buckets with one JSON record per line",
    )
    daily_parser.add_argument(
        "--game-files",
        help="folder of raw-<source>-data buckets from which to assemble the game feed",
    )
    daily_parser.add_argument(
        "--strict",
        action="store_true",
        help="roll a load back instead of setting bad rows aside",
    )
    add_command("leagues", load_leagues, store, data, load_time)
    consume_parser = add_command("consume", consume, store, topics, polling)
    consume_parser.add_argument(
        "--consumers",
        nargs="+",
        choices=CONSUMERS,
        default=[consumer.name for consumer in CORE_CONSUMERS],
    )
    position_choices = (ALL_POSITIONS, *POSITIONS)
    add_command("reports", refresh, store, period).add_argument(
        "--position", choices=position_choices, default=ALL_POSITIONS
    )
    add_command("compact", compact, store)
    add_command("audit", audit, store, output)
    add_command("sql", run_sql, store, params, output).add_argument("statement")
    query_parser = add_command("query", run_query, data, params, output)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("yardmark").setLevel(logging.INFO)
    return (
        args.command(SparkSession.getActiveSession() or get_session(args.master), args)
        or 0
    )


def _run_until_stopped(group: ConsumerGroup) -> None:
    stop_requested = threading.Event()
    stop_signals = signal.SIGINT, signal.SIGTERM
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in stop_signals
    }
    try:
        with group:
            group.wait(stop_requested)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _read_player_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.player_lines:
        return unify_player_lines(scan_raw_lines(spark, args.player_lines, "players"))
    if args.player_files:
        return unify_players(scan_raw_files(spark, args.player_files, "players"))
    if args.raw_zone:
        return unify_players(RawZone(TableStore(spark, args.raw_zone)).player_files())
    return unify_players(read_table(spark, args.data, RAW_PLAYER_FILES))


def _create_transport(args: argparse.Namespace) -> MessageTransport:
    return KafkaTransport(args.kafka) if args.kafka else FileTransport(args.topics)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=80)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_json_or_text(text: str) -> Any:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _parse_typed_value(text: str, type_hint: Any) -> Any:
    target_type = (typing.get_args(type_hint) or (type_hint,))[0]
    return (
        target_type.fromisoformat(text)
        if target_type in (date, datetime)
        else target_type(text)
    )
