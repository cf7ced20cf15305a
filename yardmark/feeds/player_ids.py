"""Map provider player ids in messages to warehouse player ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.operators.joins import (
    lookup,
    checkpoint_and_broadcast_if_small,
    hint_shuffle_join,
)

# Injury polls, rosters, plays and projection updates all reference players by this provider's ids.
ID_SOURCE = "sleeper"


def resolve_player_ids(
    df: DataFrame, players: DataFrame, how: str = "inner", count_matches: bool = False
) -> DataFrame:
    """Add the lowest ``player_id`` matching each row's ``source_id`` and, optionally, the match count."""
    id_mapping = (
        _filter_id_source(players)
        .groupBy("source_id")
        .agg(F.min("player_id").alias("player_id"), F.count("*").alias("matches"))
    )
    return lookup(
        df,
        hint_shuffle_join(id_mapping if count_matches else id_mapping.drop("matches")),
        "source_id",
        how,
    )


def filter_referenced_players(
    df: DataFrame, players: DataFrame, source: str = ID_SOURCE
) -> DataFrame:
    """Return a provider's players whose ``source_id`` occurs in ``df``, so a small batch shuffles only those."""
    referenced_ids = checkpoint_and_broadcast_if_small(
        df.select("source_id").distinct()
    )
    return players.filter(F.col("source") == source).join(
        referenced_ids, "source_id", "left_semi"
    )


def unknown_players(df: DataFrame, players: DataFrame) -> DataFrame:
    """Return rows whose ``source_id`` matches no ``ID_SOURCE`` player. Other providers' ids are ignored."""
    return lookup(
        df,
        _filter_id_source(players).select("source_id").distinct(),
        "source_id",
        "left_anti",
    )


def _filter_id_source(players: DataFrame) -> DataFrame:
    return players.filter(F.col("source") == ID_SOURCE)
