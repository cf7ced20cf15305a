"""Forecast a player's points in a game from data available before that week."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.analytics.injuries import active_reports_by_date
from yardmark.analytics.projections import source_forecasts
from yardmark.analytics.selections import (
    PLAYER_WEEK_KEY,
    filter_offense,
    join_players,
    sum_points_by,
)
from yardmark.models.training import Features, train_and_save
from yardmark.operators.joins import lookup, hint_shuffle_join
from yardmark.vocabulary import OFFENSIVE_POSITIONS

# Pseudo-count of appearances used to shrink a player's average towards the position average.
PRIOR_APPEARANCES = 2

_SMOOTHED_CAREER_AVERAGE = f"career_points / (career_outings + {PRIOR_APPEARANCES})"
_PRIOR_WEIGHT = f"{PRIOR_APPEARANCES} / (career_outings + {PRIOR_APPEARANCES})"

FEATURES = Features(
    numbers={
        "career": _SMOOTHED_CAREER_AVERAGE,
        "recent_form": "try_divide(recent_points, recent_outings) - try_divide(career_points, career_outings)",
        **{
            f"prior_{position}": f"IF(position = '{position}' AND projection IS NULL, {_PRIOR_WEIGHT}, 0)"
            for position in OFFENSIVE_POSITIONS
        },
        "projection": "projection",
        "projection_as_prior": f"projection * {_PRIOR_WEIGHT}",
        "career_if_projected": f"IF(projection IS NULL, 0, {_SMOOTHED_CAREER_AVERAGE})",
    },
    categories={
        "position": "concat(position, projection IS NULL)",
        "status": "trim(game_status)",
    },
    buckets=64,
)


def build_appearance_examples(
    stats: DataFrame,
    players: DataFrame,
    projections: DataFrame,
    injuries: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """Build one example per offensive appearance, with points, prior-week history, projection and injury status."""
    appearances = join_players(
        sum_points_by(stats, *PLAYER_WEEK_KEY, "game_id"),
        hint_shuffle_join(filter_offense(players)),
        "position",
    )
    player_window = Window.partitionBy("player_id").orderBy("season", "week")
    windows = {
        "career": player_window.rowsBetween(Window.unboundedPreceding, -1),
        "recent": player_window.rowsBetween(-4, -1),
    }
    history = (
        appearances.groupBy(*PLAYER_WEEK_KEY)
        .agg(F.sum("points").alias("points"), F.count("*").alias("outings"))
        .select(
            *PLAYER_WEEK_KEY,
            *(
                F.coalesce(F.sum(measure).over(window), F.lit(0)).alias(
                    f"{name}_{measure}"
                )
                for name, window in windows.items()
                for measure in ("points", "outings")
            ),
        )
    )
    forecasts = source_forecasts(projections, PLAYER_WEEK_KEY)
    consensus = forecasts.groupBy(*PLAYER_WEEK_KEY).agg(
        F.avg("forecast").alias("projection")
    )
    enriched = lookup(
        appearances,
        hint_shuffle_join(
            history.join(hint_shuffle_join(consensus), PLAYER_WEEK_KEY, "left")
        ),
        PLAYER_WEEK_KEY,
    )
    with_game_date = lookup(
        enriched,
        hint_shuffle_join(games.select("game_id", "game_date")),
        "game_id",
        "left",
    )
    return lookup(
        with_game_date,
        active_reports_by_date(injuries, ["game_status"]),
        ["player_id", "game_date"],
        "left",
    )


def train(examples: DataFrame, before_season: int, model_path: str) -> None:
    """Fit a linear regression on appearances from seasons before ``before_season`` and save the model."""
    train_df = examples.filter(F.col("season") < before_season)
    train_and_save(
        LinearRegression(solver="normal", regParam=1e-3),
        FEATURES,
        train_df,
        "points",
        model_path,
    )


def predict(examples: DataFrame, season: int, model_path: str) -> DataFrame:
    """Predict points for each appearance in ``season`` using a saved model."""
    season_examples = examples.filter(F.col("season") == season)
    predictions = LinearRegressionModel.load(model_path).transform(
        FEATURES.add_to(season_examples)
    )
    return predictions.selectExpr(
        "player_id",
        "week",
        "game_id",
        "position",
        "points AS actual_points",
        "prediction AS predicted_points",
    )
