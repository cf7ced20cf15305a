"""Per-position blending weights for projection sources, fitted by least squares."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.analytics.selections import (
    PLAYER_WEEK_KEY,
    actual_scores,
    filter_offense,
    join_players,
)
from yardmark.functions.values import all_not_null
from yardmark.sources.files import create_literal_df
from yardmark.vocabulary import PROJECTION_SOURCES

# Relative variation below this threshold is floating-point noise and leaves the weights undetermined.
_NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Moments:
    """Count, means and covariances of the source forecasts and the actual score, which is the last variable."""

    count: int
    means: np.ndarray
    covariances: np.ndarray


def blend_projection_sources(
    projections: DataFrame,
    stats: DataFrame,
    players: DataFrame,
    test_season: int,
    sources: Sequence[str] = PROJECTION_SOURCES,
) -> DataFrame:
    """Fit an intercept and a weight per source on earlier seasons, and evaluate the blend on ``test_season``.

    The coefficients and RMSE are derived from means and covariances, which Spark aggregates in one pass.
    Only those, two small matrices per position, are collected to the driver. The weights are null if the
    training data has no unique solution.
    """
    forecasts = (
        projections.filter(F.col("season") <= test_season)
        .groupBy(*PLAYER_WEEK_KEY)
        .agg(
            *(
                F.avg(F.when(F.col("source") == s, F.col("projected_points"))).alias(s)
                for s in sources
            )
        )
        .filter(all_not_null(*sources))
    )
    examples = join_players(
        forecasts.join(actual_scores(stats), PLAYER_WEEK_KEY),
        filter_offense(players),
        "position",
    )
    moments = _compute_moments(
        examples.withColumn("trains", F.col("season") < test_season),
        [*sources, "actual"],
    )

    rows = []
    for position in sorted(position for position, is_train in moments if is_train):
        train = moments[position, True]
        test = moments.get((position, False))
        coefficients = _fit_least_squares(train)
        rmse = (
            _root_mean_squared_error(test, coefficients)
            if test and coefficients
            else None
        )
        rows.append(
            (
                position,
                train.count,
                test.count if test else 0,
                *(coefficients or [None] * (len(sources) + 1)),
                rmse,
            )
        )
    weight_fields = "".join(f"`{source}_weight` double, " for source in sources)
    schema = f"position string, train_count bigint, test_count bigint, intercept double, {weight_fields}test_rmse double"
    return create_literal_df(stats.sparkSession, rows, schema)


def _compute_moments(
    examples: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, bool], _Moments]:
    means_sql = ", ".join(f"avg(`{name}`)" for name in columns)
    covariances_sql = ", ".join(
        f"covar_pop(`{min(a, b)}`, `{max(a, b)}`)" for a in columns for b in columns
    )
    summaries = examples.groupBy("position", "trains").agg(
        F.count("*"), F.expr(f"array({means_sql})"), F.expr(f"array({covariances_sql})")
    )
    return {
        (position, is_train): _Moments(
            count, np.array(mean), np.reshape(covariance, (len(columns), -1))
        )
        for position, is_train, count, mean, covariance in summaries.collect()
    }


def _fit_least_squares(train: _Moments) -> list[float] | None:
    """Return the intercept followed by the weights, or None if any forecast is constant or collinear with others."""
    cov_xx = train.covariances[:-1, :-1]
    cov_xy = train.covariances[:-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        not np.isfinite(train.covariances).all()
        or (stddevs <= _NUMERICAL_TOLERANCE * np.abs(train.means[:-1])).any()
    ):
        return None
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        <= _NUMERICAL_TOLERANCE
    ):
        return None
    weights = np.linalg.solve(cov_xx, cov_xy)
    return [float(train.means[-1] - weights @ train.means[:-1]), *weights.tolist()]


def _root_mean_squared_error(test: _Moments, coefficients: Sequence[float]) -> float:
    intercept, *weights = coefficients
    residual_weights = np.array([*weights, -1.0])
    variance = max(residual_weights @ test.covariances @ residual_weights, 0.0)
    return math.sqrt(variance + (intercept + residual_weights @ test.means) ** 2)
