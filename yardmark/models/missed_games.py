"""Predict the probability that a player on the injury report misses the club's next game."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.analytics.injuries import active_reports_by_date
from yardmark.analytics.selections import join_players
from yardmark.functions.values import all_not_null
from yardmark.models.training import Features, train_and_save
from yardmark.operators.joins import lookup
from yardmark.vocabulary import OFFENSIVE_POSITIONS

# Positions with individual player stats, where having no stats implies a missed game.
INDIVIDUAL_POSITIONS = (*OFFENSIVE_POSITIONS, "K")

FEATURES = Features(
    numbers={"report_age": "report_age"},
    categories={
        "status": "trim(game_status)",
        "practice": "practice_status",
        "injury": "injury_type",
        "position": "position",
    },
)


def build_missed_game_examples(
    injuries: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    games: DataFrame,
    stats: DataFrame,
) -> DataFrame:
    """Build one example per player and completed club game following an injury report, with the label ``missed``."""
    completed_games = games.filter(
        all_not_null("season", "game_date", "home_score", "away_score")
    )
    team_games = completed_games.selectExpr(
        "game_id",
        "season",
        "game_date",
        "explode(array(home_team_id, away_team_id)) team_id",
    )
    schedule = (
        lookup(
            team_games, teams.selectExpr("team_id", "abbreviation AS team"), "team_id"
        )
        .drop("team_id")
        .distinct()
    )
    active_reports = join_players(
        active_reports_by_date(
            injuries, ["game_status", "practice_status", "injury_type"]
        ),
        players.filter(F.col("position").isin(*INDIVIDUAL_POSITIONS)),
        "position",
        "team",
    )
    appearances = (
        stats.select("player_id", "game_id")
        .distinct()
        .withColumn("played", F.lit(True))
    )
    examples = lookup(
        lookup(active_reports, schedule, ["team", "game_date"]),
        appearances,
        ["player_id", "game_id"],
        "left",
    )
    return examples.withColumn("missed", F.isnull("played")).drop("played")


def train(examples: DataFrame, before_season: int, model_path: str) -> None:
    """Fit a logistic regression on examples from seasons before ``before_season`` and save the model."""
    train_df = examples.filter(F.col("season") < before_season)
    train_and_save(
        LogisticRegression(regParam=1e-2, tol=1e-4),
        FEATURES,
        train_df,
        "missed",
        model_path,
    )


def predict(examples: DataFrame, season: int, model_path: str) -> DataFrame:
    """Predict the probability of a missed game for each example in ``season`` using a saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        FEATURES.add_to(examples.filter(F.col("season") == season))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(
        "player_id", "game_id", "missed", probability.alias("miss_probability")
    )
