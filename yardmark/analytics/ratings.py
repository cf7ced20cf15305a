"""Opponent-adjusted team ratings, computed iteratively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.analytics.teams import game_sides
from yardmark.operators.joins import broadcast_if_small, lookup, total_bytes_sql
from yardmark.session import checkpoint, checkpoint_with_summary, materialize

AVERAGE_STRENGTH = 100.0
INITIAL_ELO = 1500.0
ELO_SCALE = 400

_WEEKS_PER_CHECKPOINT = 5


def team_strength_ratings(
    games: DataFrame,
    prior_games: int = 4,
    tolerance: float = 1e-7,
    max_iterations: int = 500,
) -> DataFrame:
    """Rate each team per season from its point margins and its opponents' ratings.

    Each team is regularized with ``prior_games`` ties against an average team, which makes the ratings
    the unique solution of a sparse, positive definite system. The conjugate gradient method solves all
    seasons at once, with one join per iteration and only aggregates collected to the driver. The system is
    diagonally dominant by ``prior_games``, so the residual check guarantees each rating is within ``tolerance``.
    """
    team_keys = ["season", "team_id"]
    matchups = materialize(
        game_sides(games)
        .groupBy(*team_keys, "opponent_id")
        .agg(F.expr("count(*) AS meetings"), F.expr("sum(scored - conceded) AS margin"))
    )
    team_totals = matchups.groupBy(*team_keys).agg(
        F.expr("sum(meetings) AS game_count"), F.expr("sum(margin) AS margin")
    )
    team_totals, (state_bytes,) = checkpoint_with_summary(
        team_totals, total_bytes_sql(team_totals)
    )
    state = team_totals.selectExpr(
        *team_keys,
        f"game_count + {prior_games} weight",
        "0D lead",
        "double(margin) residual",
        "residual / weight direction",
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("weight", "lead", "residual", "direction", "pull")
    ]
    for _ in range(max_iterations):
        opponents = broadcast_if_small(
            state.selectExpr("season", "team_id AS opponent_id", "direction"),
            state_bytes,
        )
        off_diagonal_terms = lookup(
            matchups, opponents, ["season", "opponent_id"]
        ).selectExpr(*team_keys, "-meetings * direction pull")
        matvec_terms = state.selectExpr("*", "weight * direction AS pull").unionByName(
            off_diagonal_terms, allowMissingColumns=True
        )
        state, (
            max_residual,
            residual_norm_sq,
            curvature,
            cross_term,
            matvec_norm_sq,
        ) = checkpoint_with_summary(
            matvec_terms.groupBy(*team_keys).agg(*sum_exprs),
            "coalesce(max(abs(residual)), 0)",
            "sum(residual * residual / weight)",
            "sum(direction * pull)",
            "sum(residual * pull / weight)",
            "sum(pull * pull / weight)",
        )
        if max_residual <= tolerance * prior_games:
            return team_totals.join(state, team_keys).selectExpr(
                *team_keys,
                "game_count",
                "margin / game_count AS avg_margin",
                f"{AVERAGE_STRENGTH}D + lead AS rating",
            )
        alpha = residual_norm_sq / curvature
        # Derive the next residual's squared norm from this pass's aggregates to avoid a second pass.
        beta = (
            max(
                residual_norm_sq
                - 2 * alpha * cross_term
                + alpha * alpha * matvec_norm_sq,
                0.0,
            )
            / residual_norm_sq
        )
        residual_sql = f"(residual - {alpha!r}D * pull)"
        state = state.selectExpr(
            *team_keys,
            "weight",
            f"lead + {alpha!r}D * direction AS lead",
            f"{residual_sql} AS residual",
            f"{residual_sql} / weight + {beta!r}D * direction AS direction",
        )
    raise ArithmeticError(
        f"The ratings did not settle within {max_iterations} iterations."
    )


def team_elo_ratings(
    games: DataFrame, k_factor: float = 20.0, lane_opponents: int = 100_000
) -> DataFrame:
    """Compute each team's Elo rating before and after every week it played, across seasons.

    Weeks are processed sequentially, with all of a week's games rated in a single shuffle that sends each
    team's rating to its opponents. Only the list of weeks is collected to the driver. A skewed team with more
    than ``lane_opponents`` opponents in a week, such as a placeholder id, is salted across multiple tasks.
    """
    matchups, (season_weeks,) = checkpoint_with_summary(
        game_sides(games)
        .filter("week IS NOT NULL")
        .groupBy("season", "week", "team_id", "opponent_id")
        .agg(
            F.expr("count(*) AS meetings"),
            F.expr("sum(sign(conceded - scored) + 1) / 2 AS opponent_result"),
        ),
        "sort_array(collect_set(array(season, week)))",
    )
    weeks_sql = f"from_json('{season_weeks}', 'array<array<int>>')"
    matchups = matchups.withColumn(
        "step", F.expr(f"int(array_position({weeks_sql}, array(season, week))) - 1")
    )
    team_weeks = matchups.groupBy("team_id", "season", "week", "step").count()
    salt_counts, (is_skewed,) = checkpoint_with_summary(
        team_weeks.groupBy("team_id").agg(
            F.expr(f"ceil(max(count) / {lane_opponents}) AS lanes")
        ),
        "max(lanes) > 1",
    )
    salted_matchups = materialize(
        _salt_matchups(matchups, salt_counts).sortWithinPartitions("step")
    )

    state = _replicate_ratings_per_salt(
        salt_counts.selectExpr(
            "*", f"{INITIAL_ELO}D AS rating", "CAST(array() AS ARRAY<DOUBLE>) AS trail"
        )
    )
    steps = range(len(season_weeks) + 1)
    for batch_start in steps[::_WEEKS_PER_CHECKPOINT]:
        batch = steps[batch_start : batch_start + _WEEKS_PER_CHECKPOINT]
        state = state.unionByName(
            salted_matchups.filter(f"step BETWEEN {batch[0]} AND {batch[-1]}"),
            allowMissingColumns=True,
        )
        for _ in batch:
            state = _advance_elo_week(state, k_factor)
            if is_skewed:
                state = _merge_salted_results(checkpoint(state), k_factor)
        state = checkpoint(state)
    rating_history = state.filter("rating IS NOT NULL AND lane = 0").select(
        "team_id", "trail"
    )
    return team_weeks.join(rating_history, "team_id").selectExpr(
        "team_id",
        "season",
        "week",
        "trail[step] AS rating_before",
        "trail[step + 1] AS rating_after",
    )


def _salt_matchups(matchups: DataFrame, salt_counts: DataFrame) -> DataFrame:
    joined = lookup(
        lookup(matchups, salt_counts, "team_id"),
        salt_counts.toDF("opponent_id", "opponent_lanes"),
        "opponent_id",
    )
    return joined.selectExpr(
        "* EXCEPT (season, week, lanes, opponent_lanes)",
        "pmod(hash(opponent_id), lanes) AS lane",
        "pmod(hash(team_id), opponent_lanes) AS opponent_lane",
    )


def _replicate_ratings_per_salt(team_ratings: DataFrame) -> DataFrame:
    """Replicate each team's rating once per salt value (``lane``)."""
    return team_ratings.selectExpr(
        "*", "explode(sequence(0L, lanes - 1)) AS lane", "double(NULL) AS opposed"
    )


def _elo_delta_sql(k_factor: float) -> str:
    """Return the SQL expression for the Elo change from one result, for a team rated ``own``."""
    return f"{k_factor}D * (opponent_result - meetings / (1 + pow(10, (opposed - own) / {ELO_SCALE})))"


def _advance_elo_week(state: DataFrame, k_factor: float) -> DataFrame:
    """Apply last week's results to the ratings and convert this week's matchups into results keyed by opponent.

    Each salted partition contains the team's ``rating`` with its history in ``trail``, pending matchups
    scheduled by ``step``, and results, which store the opponent's rating in ``opposed``.
    """
    window_sql = "OVER (PARTITION BY team_id, lane)"
    return (
        state.selectExpr(
            "*",
            f"max(rating) {window_sql} AS own",
            f"step = max(array_size(trail)) {window_sql} AS due",
        )
        .selectExpr(
            "*",
            f"sum(coalesce(rating, {_elo_delta_sql(k_factor)})) {window_sql} AS updated",
        )
        .filter("opposed IS NULL")
        .selectExpr(
            "* EXCEPT (team_id, lane, rating, trail, opposed, own, due, updated)",
            "IF(due, opponent_id, team_id) AS team_id",
            "IF(due, opponent_lane, lane) AS lane",
            "IF(due, updated, NULL) AS opposed",
            "IF(rating IS NULL, NULL, updated) AS rating",
            "concat(trail, array(updated)) AS trail",
        )
    )


def _merge_salted_results(state: DataFrame, k_factor: float) -> DataFrame:
    """Aggregate results across each team's salted partitions, since each contains only a subset."""
    team_ratings = (
        state.selectExpr("*", "max(rating) OVER (PARTITION BY team_id, lane) AS own")
        .groupBy("team_id")
        .agg(
            F.expr(
                f"max(rating) + coalesce(sum({_elo_delta_sql(k_factor)}), 0) AS rating"
            ),
            F.expr("max(trail) AS trail"),
            F.expr("max(lanes) AS lanes"),
        )
    )
    return _replicate_ratings_per_salt(team_ratings).unionByName(
        state.filter("rating IS NULL AND opposed IS NULL"), allowMissingColumns=True
    )
