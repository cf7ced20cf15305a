"""Parse injury polls (JSON objects mapping provider player ids to entries) into injury reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardmark.feeds.messages import has_bad_data, is_injury_poll, is_kind
from yardmark.feeds.player_ids import resolve_player_ids, unknown_players
from yardmark.functions import documents
from yardmark.functions.labels import injury_note
from yardmark.operators.joins import hint_shuffle_join
from yardmark.schemas import INJURIES
from yardmark.session import checkpoint
from yardmark.vocabulary import UNKNOWN

# The JSON field for each report column, and the columns that get a default value in live polls.
ENTRY_FIELDS = {
    "injury_type": "injury_type",
    "body_part": "body_part",
    "practice_status": "practice_status",
    "game_status": "status",
    "notes": "notes",
}
DEFAULTED_FIELDS = ("injury_type", "body_part", "game_status")

# Reasons for rejecting an entire poll, in order of precedence.
REJECTION_REASONS = ("bad_entry", "ambiguous_player", "too_long")


def explode_injuries(envelopes: DataFrame) -> DataFrame:
    """Explode injury polls into one row per ``source_id`` and non-empty ``entry``, including non-object entries."""
    return _explode_entries(
        envelopes.filter(is_injury_poll()), "message_id", "received_at", "sent_at"
    )


def extract_injury_fields(
    entries: DataFrame, defaulted: Sequence[str] = DEFAULTED_FIELDS
) -> DataFrame:
    """Extract entry fields into columns. Missing ``defaulted`` fields become Unknown; explicit nulls stay null."""

    def extract_field(column: str, field_name: str) -> Column:
        value = documents.get_field("entry", field_name, "string")
        if column not in defaulted:
            return value
        return F.coalesce(
            value, F.when(F.isnull(documents.get_field("entry", field_name)), UNKNOWN)
        )

    return entries.withColumns(
        {
            column: extract_field(column, field_name)
            for column, field_name in ENTRY_FIELDS.items()
        }
    )


def polled_statuses(envelopes: DataFrame) -> DataFrame:
    """Return the game status of every well-formed entry, including players missing from the warehouse."""
    reports = extract_injury_fields(
        explode_injuries(envelopes).filter(documents.is_object("entry"))
    )
    return reports.select(
        "source_id", "message_id", "received_at", "sent_at", "game_status"
    )


def unknown_player_reports(envelopes: DataFrame, players: DataFrame) -> DataFrame:
    """Return the entries that are skipped because they match no player in the warehouse."""
    return unknown_players(explode_injuries(envelopes), players).select(
        "message_id", "source_id", "received_at"
    )


def known_player_reports(envelopes: DataFrame, players: DataFrame) -> DataFrame:
    """Build injury reports for known players, each with its poll's ``rejection`` reason, if any.

    A poll is applied atomically, so one invalid entry rejects every entry in the same message.
    """
    entries = extract_injury_fields(explode_injuries(envelopes)).withColumn(
        "is_report", documents.is_object("entry")
    )
    matched_entries = resolve_player_ids(
        entries.drop("entry"), players, count_matches=True
    )
    too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in INJURIES.max_lengths.items()
    )
    reason_index = F.expr(
        f"CASE WHEN NOT is_report THEN 0 WHEN matches > 1 THEN 1 WHEN {too_long} THEN 2 END"
    )
    rejection = F.get(
        F.lit(list(REJECTION_REASONS)),
        F.min(reason_index).over(Window.partitionBy("message_id")),
    )
    return matched_entries.select(
        "message_id",
        "received_at",
        "source_id",
        "player_id",
        F.col("received_at").cast("date").alias("report_date"),
        *ENTRY_FIELDS,
        rejection.alias("rejection"),
    )


def dead_letter_messages(envelopes: DataFrame, players: DataFrame) -> DataFrame:
    """Return unprocessable messages from any topic, with their raw payload and rejection ``reason``."""
    output_cols = ["message_id", "topic", "received_at", "reason", "payload"]
    is_object = F.isnotnull(
        documents.parse_single_json_value("payload", "struct<source:string>")[0]
    )
    decode_error = F.when(is_object, "too_large").otherwise("malformed")
    payload_error = F.when(F.col("malformed"), decode_error).when(
        has_bad_data(), "bad_data"
    )
    candidates = checkpoint(
        envelopes.withColumn("reason", payload_error).filter(
            F.isnotnull("reason") | is_injury_poll()
        )
    )
    rejected_polls = (
        known_player_reports(candidates, players)
        .filter("rejection IS NOT NULL")
        .selectExpr("message_id", "rejection AS reason")
        .distinct()
        .join(hint_shuffle_join(candidates.drop("reason")), "message_id")
    )
    return (
        candidates.filter("reason IS NOT NULL")
        .select(output_cols)
        .union(rejected_polls.select(output_cols))
    )


def fetched_reports(responses: DataFrame, players: DataFrame) -> DataFrame:
    """Build injury reports for known players directly from provider responses, with the standard injury note."""
    polls = documents.with_parsed_json(
        responses.filter(is_kind("sleeper", "injuries")), "body", "data"
    )
    entries = _explode_entries(polls, "response_id", "fetched_at").filter(
        documents.is_object("entry")
    )
    reports = extract_injury_fields(entries, defaulted=()).drop("entry", "notes")
    return resolve_player_ids(reports, players).withColumns(
        {
            "report_date": F.col("fetched_at").cast("date"),
            "notes": injury_note(F.col("injury_type"), F.col("body_part")),
        }
    )


def _explode_entries(polls: DataFrame, *passthrough_cols: str) -> DataFrame:
    exploded = polls.select(
        *passthrough_cols,
        F.explode(documents.object_entries("data")).alias("source_id", "entry"),
    )
    return exploded.filter(~documents.is_empty("entry"))
