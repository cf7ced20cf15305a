"""Queries that publish, archive, unify and flatten provider feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardmark.feeds import (
    games,
    injuries,
    leagues,
    players,
    projections,
    responses,
    stats,
)
from yardmark.feeds.messages import decode_envelopes, distinct_messages
from yardmark.functions.values import utc_now
from yardmark.plans import daily
from yardmark.queries.context import (
    SEASON,
    WEEK,
    land_and_read_files,
    player_records,
    create_working_store,
)
from yardmark.schemas import (
    GAMES,
    PLAYERS,
    PROVIDER_RESPONSES,
    RAW_GAME_FILES,
    RAW_PLAYER_FILES,
    STAT_LINES,
    TEAMS,
    TOPIC_MESSAGES,
    UNIFIED_GAMES,
)
from yardmark.session import new_scratch_path
from yardmark.sources.files import read_feed, read_table, read_tables
from yardmark.sources.raw_zone import RawZone
from yardmark.sources.topics import FileTransport
from yardmark.vocabulary import INJURIES_TOPIC, STATS_TOPIC


def publish_feed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each provider response in an envelope, publish it, and read the messages back from the topics."""
    transport = FileTransport(new_scratch_path(spark, "topics"))
    transport.publish(
        responses.encode_envelopes(read_table(spark, data_dir, PROVIDER_RESPONSES))
    )
    published = transport.read(spark).withColumn(
        "header", F.from_json("payload", "source string, type string, count int")
    )
    return published.selectExpr(
        "message_id AS response_id",
        "topic",
        "header.source",
        "header.type",
        "header.count AS record_count",
        "payload",
    )


def land_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest payload for each provider request and list the objects in the raw zone."""
    raw_zone = RawZone(create_working_store(spark, data_dir))
    raw_zone.land(
        responses.latest_raw_objects(read_table(spark, data_dir, PROVIDER_RESPONSES))
    )
    return raw_zone.objects()


def raw_object_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw-zone object path for each valid response, including superseded responses."""
    return responses.raw_object_paths(
        read_table(spark, data_dir, PROVIDER_RESPONSES)
    ).drop("content")


def unify_player_feeds(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Normalize three providers' player files to a common schema and save the snapshot and its two summaries."""
    store = create_working_store(spark, data_dir)
    records = players.unify_players(
        land_and_read_files(spark, data_dir, RAW_PLAYER_FILES)
    )
    daily.unify_player_feeds(store, records, now or utc_now())
    return store.read(daily.UNIFIED_PLAYERS)


def position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unified player records per position and save the result."""
    counts = players.position_counts(player_records(spark, data_dir))
    saved_df = create_working_store(spark, data_dir).replace(
        daily.POSITION_COUNTS, counts
    )
    return saved_df.orderBy(F.desc("player_count"), "position")


def multi_source_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and save the name and position pairs listed by multiple providers."""
    multi_source_df = players.multi_source_players(player_records(spark, data_dir))
    saved_df = create_working_store(spark, data_dir).replace(
        daily.MULTIPLE_SOURCES, multi_source_df
    )
    return saved_df.withColumn("sources", F.array_join("sources", ",")).orderBy(
        F.desc("source_count"), "name", "position"
    )


def player_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the name, position and team history of each provider record."""
    history = players.player_feed_history(player_records(spark, data_dir))
    return create_working_store(spark, data_dir).replace("player_feed_history", history)


def unify_game_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the unified game feed from provider game files and live game events."""
    additional_feeds = (
        read_feed(spark, data_dir, feed)
        for feed in (TOPIC_MESSAGES, PROVIDER_RESPONSES)
    )
    game_files = land_and_read_files(spark, data_dir, RAW_GAME_FILES)
    return daily.unify_game_feeds(
        create_working_store(spark, data_dir), game_files, *additional_feeds
    )


def distinct_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct team codes in the game feed."""
    return games.distinct_team_codes(read_table(spark, data_dir, UNIFIED_GAMES))


def match_existing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the games load: match each feed row with two known teams to the existing game it would update."""
    feed, teams, existing = read_tables(spark, data_dir, UNIFIED_GAMES, TEAMS, GAMES)
    return games.match_existing_games(
        games.resolve_game_teams(feed, teams), existing
    ).select(*feed.columns, "game_id")


def flatten_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten season stat messages to one row per player stat line and stat."""
    return stats.flatten_season_stats(_read_envelopes(spark, data_dir, STATS_TOPIC))


def flatten_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten game log messages to one row per player, week and stat."""
    return stats.flatten_game_logs(_read_envelopes(spark, data_dir, STATS_TOPIC))


def known_player_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return injury reports for known players, with the rejection reason for those from a rejected poll."""
    polls = _read_envelopes(spark, data_dir, INJURIES_TOPIC)
    return injuries.known_player_reports(polls, read_table(spark, data_dir, PLAYERS))


def unknown_player_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the injury entries skipped because they have no matching player in the warehouse."""
    polls = _read_envelopes(spark, data_dir, INJURIES_TOPIC)
    return injuries.unknown_player_reports(polls, read_table(spark, data_dir, PLAYERS))


def score_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score projected stat lines under the Standard, Half PPR and PPR formats."""
    return projections.score_stat_lines(read_table(spark, data_dir, STAT_LINES))


def project_stat_lines(
    spark: SparkSession, data_dir: str, season: int = SEASON, week: int = WEEK
) -> DataFrame:
    """Expand each player's latest stat line into per-category projection rows for three weeks."""
    stat_lines = projections.current_stat_lines(read_table(spark, data_dir, STAT_LINES))
    return projections.project_stat_lines(stat_lines, season, week)


def roster_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of leagues in which each player is rostered and started."""
    return leagues.roster_ownership(
        leagues.latest_snapshots(read_table(spark, data_dir, TOPIC_MESSAGES))
    )


def _read_envelopes(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return decode_envelopes(
        distinct_messages(read_table(spark, data_dir, TOPIC_MESSAGES), topic)
    )
