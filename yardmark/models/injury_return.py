"""Predict how many days a player will be out from an injury report alone."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.models.training import Features, train_and_save
from yardmark.operators.joins import lookup

MAX_ABSENCE_DAYS = 3650

FEATURES = Features(
    categories={
        "status": "trim(game_status)",
        "practice": "practice_status",
        "injury": "injury_type",
        "body_part": "body_part",
        "position": "position",
        "status_and_practice": "concat_ws('|', trim(game_status), practice_status)",
    }
)


def build_report_examples(injuries: DataFrame, players: DataFrame) -> DataFrame:
    """Build one example per report, with the player's position and, for closed reports, the ``actual_days`` out."""
    with_position = lookup(
        injuries.drop("notes"),
        players.select("player_id", "position"),
        "player_id",
        "left",
    )
    days_out = F.datediff("return_date", "report_date")
    return with_position.withColumn("actual_days", F.when(days_out >= 0, days_out))


def train(examples: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit a linear regression on reports closed before ``cutoff`` and save the model.

    Absences have a long tail, so the label is log-transformed. This targets the typical absence rather
    than the mean and makes the effects of status and injury multiplicative.
    """
    closed_reports = examples.filter(F.col("return_date") < cutoff)
    train_and_save(
        LinearRegression(solver="normal", regParam=1e-2),
        FEATURES,
        closed_reports,
        "log1p(actual_days)",
        model_path,
    )


def predict(examples: DataFrame, start_date: date, model_path: str) -> DataFrame:
    """Predict days out for reports dated on or after ``start_date`` using a saved model."""
    recent_reports = examples.filter(F.col("report_date") >= start_date)
    predictions = LinearRegressionModel.load(model_path).transform(
        FEATURES.add_to(recent_reports)
    )
    days_out = F.expr(
        f"expm1(least(greatest(prediction, 0), {math.log1p(MAX_ABSENCE_DAYS)}D))"
    )
    return predictions.select(
        "injury_id",
        "player_id",
        "report_date",
        "actual_days",
        days_out.alias("predicted_days"),
    )
