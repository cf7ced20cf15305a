"""Flatten nested league snapshots into league, team and roster rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.feeds.messages import ARRIVAL_ORDER, decode_envelopes, is_kind
from yardmark.functions import documents
from yardmark.operators.sequences import first_and_last
from yardmark.session import checkpoint
from yardmark.vocabulary import TRANSACTIONS_TOPIC

LEAGUE_KEY = ("platform", "league_key")
TEAM_KEY = (*LEAGUE_KEY, "team_index")
ROSTER_KEY = (*TEAM_KEY, "roster_index")

TEAM_SCHEMA = {"team_name": "string", "wins": "int", "losses": "int"}
ROSTER_SCHEMA = {"starting": "boolean", "roster_position": "string"}


def league_snapshots(messages: DataFrame) -> DataFrame:
    """Extract league snapshots from messages, dropping those without a league id."""
    envelopes = decode_envelopes(messages.filter(F.col("topic") == TRANSACTIONS_TOPIC))
    snapshots = envelopes.filter(
        is_kind("yahoo", "league_data") | is_kind("sleeper", "league")
    ).select(
        F.col("source").alias("platform"),
        documents.get_field("data", "league_id", "string").alias("league_key"),
        *ARRIVAL_ORDER,
        "sent_at",
        "data",
    )
    return snapshots.filter("league_key IS NOT NULL")


def latest_snapshots(messages: DataFrame) -> DataFrame:
    """Return the latest snapshot of each league, checkpointed because every caller reads it more than once."""
    value_cols = [*ARRIVAL_ORDER, "data"]
    return checkpoint(
        first_and_last(
            league_snapshots(messages), LEAGUE_KEY, ARRIVAL_ORDER, last=value_cols
        )
    )


def leagues(snapshots: DataFrame) -> DataFrame:
    """Return one row per league, with the id and arrival time of its source message."""
    return snapshots.select(
        *LEAGUE_KEY,
        *ARRIVAL_ORDER,
        documents.get_field("data", "name", "string").alias("league_name"),
        documents.get_field("data", "scoring_format", "string").alias("scoring_format"),
        F.array_size(documents.get_field("data", "teams", "array<struct<>>")).alias(
            "teams_count"
        ),
    )


def league_teams(snapshots: DataFrame) -> DataFrame:
    """Explode each league into one row per team; ``team_index`` is its 1-based index in the snapshot."""
    teams = documents.get_field("data", "teams", "array<variant>")
    return snapshots.select(
        *LEAGUE_KEY, F.posexplode(teams).alias("place", "team")
    ).select(
        *LEAGUE_KEY,
        (F.col("place") + 1).alias("team_index"),
        *documents.get_fields("team", TEAM_SCHEMA),
        "team",
    )


def roster_entries(snapshots: DataFrame) -> DataFrame:
    """Explode each team's roster into one row per slot; ``source_id`` is the provider's player id."""
    roster = documents.get_field("team", "roster", "array<variant>")
    return (
        league_teams(snapshots)
        .select(*TEAM_KEY, F.posexplode(roster).alias("place", "entry"))
        .select(
            *TEAM_KEY,
            (F.col("place") + 1).alias("roster_index"),
            documents.get_field("entry", "player_id", "string").alias("source_id"),
            *documents.get_fields("entry", ROSTER_SCHEMA),
        )
    )


def roster_ownership(snapshots: DataFrame) -> DataFrame:
    """Compute the number and share of leagues in which each player is rostered and started."""
    league_count = F.lit(snapshots.count())
    return (
        roster_entries(snapshots)
        .filter("source_id IS NOT NULL")
        .groupBy("source_id", *LEAGUE_KEY)
        .agg(F.bool_or("starting").alias("started"))
        .groupBy("source_id")
        .agg(
            F.count("*").alias("rostered_leagues"),
            F.count_if("started").alias("started_leagues"),
        )
        .withColumns(
            {
                "rostered_share": F.try_divide("rostered_leagues", league_count),
                "started_share": F.try_divide("started_leagues", league_count),
            }
        )
    )
