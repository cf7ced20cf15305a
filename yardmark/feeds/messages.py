"""Decode and route topic messages. All functions except ``distinct_messages`` also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.functions import documents
from yardmark.vocabulary import INJURIES_TOPIC, STATS_TOPIC

ARRIVAL_ORDER = ("received_at", "message_id")

SEASON_STAT_TYPES = ("passing", "rushing", "receiving")

# The handler for each source and type on the stats topic.
STAT_ROUTES = {
    "espn_players": ("espn", "players"),
    "nfl_stats": ("nfl", "player_stats"),
    "sleeper_players": ("sleeper", "players"),
    "pfr_stats": ("pfr", *SEASON_STAT_TYPES, "gamelog"),
}
UNKNOWN_ROUTE = "unknown"

_ENVELOPE_SCHEMA = "struct<source:string, type:string, event_type:string, game_id:string, timestamp:string, data:variant>"


def distinct_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Return one topic's messages, deduplicated. Redelivered messages are identical in every column."""
    return (
        messages.filter(F.col("topic") == topic)
        .select("message_id", "topic", "received_at", "payload")
        .distinct()
    )


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Parse each payload's fields into columns, flagging it as ``malformed`` if it is not a JSON object.

    ``sent_at`` is the producer's timestamp, or null if unparseable; ``data`` remains a variant.
    """
    return documents.with_parsed_json(
        messages, "payload", "envelope", _ENVELOPE_SCHEMA
    ).select(
        *messages.columns,
        F.isnull("envelope").alias("malformed"),
        "envelope.source",
        "envelope.type",
        "envelope.event_type",
        "envelope.game_id",
        documents.parse_local_timestamp(F.col("envelope.timestamp")).alias("sent_at"),
        "envelope.data",
    )


def is_kind(source: str, *types: str) -> Column:
    """Check whether a message or response exactly matches the given source and one of the given types."""
    return (F.col("source") == source) & F.col("type").isin(*types)


def is_injury_poll() -> Column:
    return (F.col("topic") == INJURIES_TOPIC) & is_kind("sleeper", "injuries")


def stat_route() -> Column:
    """Return the name of the handler that a message on the stats topic is routed to."""
    return F.coalesce(
        *(
            F.when(is_kind(*source_and_types), route)
            for route, source_and_types in STAT_ROUTES.items()
        ),
        F.lit(UNKNOWN_ROUTE),
    )


def drop_empty_messages(envelopes: DataFrame) -> DataFrame:
    """Drop messages whose data is missing or empty."""
    return envelopes.filter(~documents.is_empty("data"))


def route_stat_messages(envelopes: DataFrame) -> DataFrame:
    """Add each message's ``route``."""
    return envelopes.withColumn("route", stat_route())


def has_bad_data() -> Column:
    """Check whether a message's data has a JSON type that its consumer cannot process."""
    is_stats_topic = F.col("topic") == STATS_TOPIC
    is_supported_array = (
        is_stats_topic & (stat_route() != "nfl_stats") & documents.is_array("data")
    )
    is_invalid = (
        ~documents.is_object("data") & ~is_supported_array & ~documents.is_empty("data")
    )
    return F.coalesce((is_stats_topic | is_injury_poll()) & is_invalid, F.lit(False))


def summarize_stat_messages(envelopes: DataFrame) -> DataFrame:
    """Return one row per valid stats message, with its route, record count and identifying fields."""
    route = F.col("route")
    return route_stat_messages(
        drop_empty_messages(envelopes).filter(~has_bad_data())
    ).select(
        "message_id",
        "source",
        "type",
        "route",
        documents.size("data").alias("record_count"),
        F.when(
            route == "espn_players", F.try_variant_get("data", "$[0].id", "string")
        ).alias("first_player_id"),
        F.when(
            route == "nfl_stats", documents.get_field("data", "season", "int")
        ).alias("season"),
        F.when(route == "nfl_stats", documents.get_field("data", "week", "int")).alias(
            "week"
        ),
    )


def game_event_log(envelopes: DataFrame) -> DataFrame:
    """Return live game events as typed rows, including events without data."""
    return envelopes.filter("NOT malformed").select(
        "message_id",
        "event_type",
        "game_id",
        F.col("sent_at").alias("event_time"),
        "received_at",
        (~documents.is_empty("data")).alias("has_data"),
        _extract_data_json(),
    )


def transaction_log(envelopes: DataFrame) -> DataFrame:
    """Return league transactions as typed rows, including messages without data."""
    return envelopes.filter("NOT malformed").select(
        "message_id",
        "source",
        "type",
        "sent_at",
        documents.size("data").alias("data_size"),
        _extract_data_json(),
    )


def outcome_counts(envelopes: DataFrame) -> DataFrame:
    """Count all messages by topic and outcome: malformed, empty, unknown kind or handled."""
    topic = F.col("topic")
    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(~topic.isin(STATS_TOPIC, INJURIES_TOPIC), "handled")
        .when(documents.is_empty("data"), "empty")
        .when(
            is_injury_poll()
            | ((topic == STATS_TOPIC) & (stat_route() != UNKNOWN_ROUTE)),
            "handled",
        )
        .otherwise("unknown_kind")
    )
    return envelopes.groupBy("topic", outcome.alias("outcome")).agg(
        F.count("*").alias("message_count"),
        F.max("received_at").alias("last_received_at"),
    )


def deduplicate_by_payload(messages: DataFrame) -> DataFrame:
    """Keep the earliest message per topic and payload, adding the payload's ``digest`` and date (``stated_day``)."""
    payload_date = F.regexp_extract(
        "earliest.payload", r'"timestamp"\s*:\s*"(2\d{3}-\d\d-\d\d)', 1
    ).try_cast("date")
    earliest = F.min_by(
        F.struct("message_id", "received_at", "payload"), F.struct(*ARRIVAL_ORDER)
    )
    return (
        messages.filter("payload IS NOT NULL")
        .groupBy("topic", payload_digest().alias("digest"))
        .agg(earliest.alias("earliest"))
        .select("topic", "digest", payload_date.alias("stated_day"), "earliest.*")
    )


def payload_digest() -> Column:
    """Return the payload's SHA-256 digest, used to compare payloads without storing or shuffling them."""
    return F.unhex(F.sha2("payload", 256))


def _extract_data_json() -> Column:
    """Extract ``data`` as JSON text from the raw payload, because a variant would reorder keys and render 6.0 as 6."""
    raw_json = F.from_json("payload", "data string")["data"]
    is_nested = documents.is_object("data") | documents.is_array("data")
    return (
        F.when(is_nested, raw_json)
        .when(~F.is_variant_null("data"), F.to_json("data"))
        .alias("data")
    )
