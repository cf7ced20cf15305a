"""Machine learning queries. Those that take a ``model_path`` save the trained model and reload it for inference."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yardmark.models import (
    blending,
    comparisons,
    game_points,
    injury_return,
    matching,
    missed_games,
    waivers,
)
from yardmark.queries.context import SEASON, TODAY, WEEK, leagues_and_outlook
from yardmark.schemas import GAMES, INJURIES, PLAYER_STATS, PLAYERS, PROJECTIONS, TEAMS
from yardmark.session import materialize, new_scratch_path
from yardmark.sources.files import read_table, read_tables

PRESEASON = date(SEASON, 8, 1)


def forecast_game_points(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    model_path: str | None = None,
) -> DataFrame:
    """Train on earlier seasons and predict points for each offensive player's game appearances in ``season``."""
    tables = read_tables(
        spark, data_dir, PLAYER_STATS, PLAYERS, PROJECTIONS, INJURIES, GAMES
    )
    examples = materialize(game_points.build_appearance_examples(*tables))
    model_path = model_path or new_scratch_path(spark, "game-points-model")
    game_points.train(examples, season, model_path)
    return game_points.predict(examples, season, model_path)


def predict_injury_return(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = PRESEASON,
    model_path: str | None = None,
) -> DataFrame:
    """Train on injury reports closed before ``cutoff`` and predict days out for reports filed since then."""
    examples = injury_return.build_report_examples(
        *read_tables(spark, data_dir, INJURIES, PLAYERS)
    )
    model_path = model_path or new_scratch_path(spark, "injury-return-model")
    injury_return.train(examples, cutoff, model_path)
    return injury_return.predict(examples, cutoff, model_path)


def predict_missed_games(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    model_path: str | None = None,
) -> DataFrame:
    """Train on earlier seasons and predict the probability that an injured player misses each game in ``season``."""
    tables = read_tables(spark, data_dir, INJURIES, PLAYERS, TEAMS, GAMES, PLAYER_STATS)
    examples = materialize(missed_games.build_missed_game_examples(*tables))
    model_path = model_path or new_scratch_path(spark, "missed-games-model")
    missed_games.train(examples, season, model_path)
    return missed_games.predict(examples, season, model_path)


def blend_projection_sources(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Fit per-position blend weights for the projection sources and evaluate them on ``season``."""
    return blending.blend_projection_sources(
        *read_tables(spark, data_dir, PROJECTIONS, PLAYER_STATS, PLAYERS), season
    )


def player_tiers(spark: SparkSession, data_dir: str, season: int = SEASON) -> DataFrame:
    """Cluster the players at each position into five scoring tiers."""
    return comparisons.player_tiers(
        *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS), season
    )


def similar_players(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Find the five most similar players for each offensive player."""
    return comparisons.similar_players(
        *read_tables(spark, data_dir, PLAYER_STATS, PLAYERS), season
    )


def learned_player_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a record linkage model and predict match probabilities for cross-provider candidate pairs."""
    records = materialize(
        matching.normalize_records(read_table(spark, data_dir, PLAYERS))
    )
    candidates = matching.candidate_pairs(records)
    return matching.predict(candidates, matching.fit(records, candidates))


def waiver_recommendations(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    week: int = WEEK,
    today: date = TODAY,
) -> DataFrame:
    """Recommend five free agents to each fantasy team for the upcoming week."""
    return waivers.waiver_recommendations(
        *leagues_and_outlook(spark, data_dir, season, week, today)
    )
