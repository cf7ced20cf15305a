"""Build projection rows from expected stat lines and providers' live updates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.feeds.player_ids import filter_referenced_players, resolve_player_ids
from yardmark.functions import documents
from yardmark.functions.scoring import HALF_PPR, SCORING_FORMATS, fantasy_points
from yardmark.functions.values import all_not_null, round_for_comparison
from yardmark.operators.sequences import first_and_last
from yardmark.schemas import LINE_STATS
from yardmark.vocabulary import OFFENSIVE_POSITIONS

# Stat categories projected for each position.
PROJECTED_CATEGORIES = {
    "QB": ("passing_yards", "passing_tds"),
    "RB": ("rushing_yards",),
    "WR": ("receiving_yards",),
    "TE": ("receiving_yards",),
}

UPDATE_SCHEMA = {
    "season": "int",
    "week": "int",
    "stat_category": "string",
    "projected_points": "double",
    "projected_value": "double",
}


def score_stat_lines(stat_lines: DataFrame) -> DataFrame:
    """Score offensive stat lines under each scoring format and deduplicate the result."""
    points = (
        round_for_comparison(fantasy_points(reception_points)).alias(
            f"{name.lower().replace(' ', '_')}_points"
        )
        for name, reception_points in SCORING_FORMATS.items()
    )
    return (
        stat_lines.filter(F.col("position").isin(*OFFENSIVE_POSITIONS))
        .select("seq", "player_id", "position", *points)
        .distinct()
    )


def current_stat_lines(stat_lines: DataFrame) -> DataFrame:
    """Select each player's latest stat line, then filter to offensive positions."""
    lines_with_id = stat_lines.filter("player_id IS NOT NULL")
    latest = first_and_last(
        lines_with_id, ["player_id"], ["seq"], last=["seq", "position", *LINE_STATS]
    )
    return latest.filter(F.col("position").isin(*OFFENSIVE_POSITIONS))


def expand_projection_weeks(
    df: DataFrame, season: int, first_week: int, horizon: int = 3
) -> DataFrame:
    """Repeat every row for ``horizon`` weeks starting at ``first_week``."""
    weeks = F.lit(list(range(first_week, first_week + horizon))).cast("array<int>")
    return df.withColumn("season", F.lit(season)).withColumn("week", F.explode(weeks))


def projection_category_rows(scored: DataFrame, source: str = "espn") -> DataFrame:
    """Explode each stat line into its position's projected categories. Every row carries the total ``points``."""
    cases = " ".join(
        f"WHEN '{position}' THEN map("
        + ", ".join(f"'{stat}', coalesce({stat}, 0)" for stat in stats)
        + ")"
        for position, stats in PROJECTED_CATEGORIES.items()
    )
    return scored.select(
        "player_id",
        F.lit(source).alias("source"),
        F.col("points").alias("projected_points"),
        F.explode(F.expr(f"CASE position {cases} END")).alias(
            "stat_category", "projected_value"
        ),
    )


def projection_source_variants(
    scored: DataFrame, factors: Mapping[str, Column]
) -> DataFrame:
    """Build a ``total`` row for each source in ``factors``, with ``points`` scaled by that source's factor."""
    variants = (
        F.struct(
            F.lit(source).alias("source"),
            (F.col("points") * factor).alias("projected_points"),
        )
        for source, factor in factors.items()
    )
    return scored.select(
        "player_id",
        F.inline(F.array(*variants)),
        F.lit("total").alias("stat_category"),
        F.lit(None).cast("double").alias("projected_value"),
    )


def project_stat_lines(
    lines: DataFrame,
    season: int,
    first_week: int,
    horizon: int = 3,
    reception_points: float = HALF_PPR,
    factors: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Score one stat line per player and expand it by category, upcoming week and any sources in ``factors``."""
    scored = lines.withColumn("points", fantasy_points(reception_points))
    projections = projection_category_rows(scored)
    if factors:
        projections = projections.unionByName(
            projection_source_variants(scored, factors)
        )
    return expand_projection_weeks(projections, season, first_week, horizon)


def projection_updates(envelopes: DataFrame, players: DataFrame) -> DataFrame:
    """Extract complete updates for known players from projection messages. ``place`` is the index in the message."""
    exploded = envelopes.filter("type = 'projections' AND source IS NOT NULL").select(
        "message_id",
        "received_at",
        "source",
        F.posexplode(documents.array_elements("data")).alias("place", "update"),
    )
    updates = exploded.select(
        "*",
        documents.get_field("update", "player_id", "string").alias("source_id"),
        *documents.get_fields("update", UPDATE_SCHEMA),
    ).drop("update")
    valid_updates = updates.filter(all_not_null("season", "week", "stat_category"))
    return resolve_player_ids(
        valid_updates, filter_referenced_players(valid_updates, players)
    )
