"""Fantasy scoring expressions for rows with a ``position`` and one column per stat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points per reception under each scoring format.
SCORING_FORMATS = {"Standard": 0.0, "Half PPR": 0.5, "PPR": 1.0}
HALF_PPR = SCORING_FORMATS["Half PPR"]

# Points per unit of each stat except receptions.
STAT_POINTS = {
    "passing_yards": 0.04,
    "passing_tds": 4,
    "interceptions": -2,
    "rushing_yards": 0.1,
    "rushing_tds": 6,
    "receiving_yards": 0.1,
    "receiving_tds": 6,
}


def stat_points(reception_points: float = HALF_PPR) -> Column:
    """Score a ``stat_type`` and ``value`` regardless of position, returning null for non-scoring stats."""
    weights = {**STAT_POINTS, "receptions": reception_points}
    cases = " ".join(
        f"WHEN '{stat}' THEN {float(points)}D" for stat, points in weights.items()
    )
    return F.expr(f"value * CASE stat_type {cases} END")


def score_quarterback() -> Column:
    """Score passing and rushing yards and passing touchdowns, minus interceptions. Rushing touchdowns are excluded."""
    return _weighted_sum(
        ["passing_yards", "passing_tds", "interceptions", "rushing_yards"]
    )


def score_running_back(reception_points: float = HALF_PPR) -> Column:
    """Score rushing stats, receptions and receiving yards. Receiving touchdowns are excluded."""
    return _weighted_sum(
        ["rushing_yards", "rushing_tds", "receptions", "receiving_yards"],
        reception_points,
    )


def score_receiver(reception_points: float = HALF_PPR) -> Column:
    """Score receiving stats only, for both wide receivers and tight ends."""
    return _weighted_sum(
        ["receptions", "receiving_yards", "receiving_tds"], reception_points
    )


def fantasy_points(reception_points: float = HALF_PPR) -> Column:
    """Compute points with the formula for the row's position, returning null for non-offensive positions."""
    position = F.col("position")
    return (
        F.when(position == "QB", score_quarterback())
        .when(position == "RB", score_running_back(reception_points))
        .when(position.isin("WR", "TE"), score_receiver(reception_points))
    )


def _weighted_sum(stats: Sequence[str], reception_points: float = 0) -> Column:
    """Sum the stats weighted by their point values, treating nulls as zero."""
    weights = {**STAT_POINTS, "receptions": reception_points}
    return F.expr(
        " + ".join(f"coalesce({stat}, 0) * {float(weights[stat])}D" for stat in stats)
    )
