"""Weekly leaderboards and season rankings by fantasy points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.analytics.selections import (
    PLAYER_DISPLAY_COLUMNS,
    filter_offense,
    filter_period,
    filter_position,
    join_players,
    join_team_names,
    aggregate_points,
    select_display_columns,
)
from yardmark.functions.labels import stat_label
from yardmark.functions.scoring import SCORING_FORMATS, fantasy_points
from yardmark.functions.values import round_for_comparison, total
from yardmark.operators.joins import lookup, checkpoint_and_broadcast_if_small
from yardmark.operators.ranking import rank_by_value, top_rows, top_rows_per_group
from yardmark.schemas import LINE_STATS
from yardmark.session import checkpoint
from yardmark.vocabulary import ALL_POSITIONS, LAST_WEEK, POSITIONS


def aggregate_by_stat_value(stats: DataFrame, *keys: str) -> DataFrame:
    """Aggregate points by ``keys``, stat type and value, as input for ``stat_breakdown``."""
    return aggregate_points(stats, *keys, "stat_type", "value")


def stat_breakdown(counted: DataFrame, group: Sequence[str], into: str) -> DataFrame:
    """Return each group's ``fantasy_points`` and its sorted stat labels as a comma-separated string.

    Duplicate stats are shuffled as one row with a count and expanded only in the output, so the cost
    of a group scales with its distinct stats rather than its row count.
    """
    labelled = counted.withColumn(
        "label", stat_label(F.col("stat_type"), F.col("value"))
    )
    label_counts_sql = (
        "sort_array(collect_list(IF(label IS NULL, NULL, struct(label, stat_rows))))"
    )
    labels_sql = f"transform({label_counts_sql}, run -> concat(run.label, repeat(concat(', ', run.label), int(run.stat_rows) - 1)))"
    return labelled.groupBy(*group).agg(
        total("points").alias("fantasy_points"),
        F.expr(f"nullif(array_join({labels_sql}, ', '), '')").alias(into),
    )


def top_performers(
    stats: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    season: int,
    week: int,
    position: str = ALL_POSITIONS,
    k: int = 10,
) -> DataFrame:
    """Return the week's top ``k`` scorers with their key stats.

    Ranking needs only one sum per player, so the stat breakdown is computed afterwards for just the top ``k``.
    """
    week_stats = filter_period(stats, season, week)
    selected_players = select_display_columns(filter_position(players, position))
    scorers = join_team_names(
        aggregate_points(week_stats, "player_id").join(selected_players, "player_id"),
        teams,
    )
    scorers = checkpoint(scorers.select("player_id", *PLAYER_DISPLAY_COLUMNS, "points"))
    top_k = _sum_points_by_period(scorers).orderBy(*_leaderboard_order()).limit(k)
    top_players = lookup(
        scorers.drop("points"),
        F.broadcast(top_k),
        PLAYER_DISPLAY_COLUMNS,
        "left_semi",
        nulls_match=True,
    )
    stat_counts = aggregate_by_stat_value(
        join_players(week_stats, checkpoint_and_broadcast_if_small(top_players)),
        *PLAYER_DISPLAY_COLUMNS,
    )
    return top_rows(
        stat_breakdown(stat_counts, PLAYER_DISPLAY_COLUMNS, "key_stats"),
        _leaderboard_order(),
        k,
    )


def weekly_leaderboards(
    stats: DataFrame, players: DataFrame, teams: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` scorers per season, week and position filter, in one pass over the stats."""
    regular_season = stats.filter("season IS NOT NULL").filter(
        F.col("week").between(1, LAST_WEEK)
    )
    all_positions = F.lit(ALL_POSITIONS)
    position = F.col("position")
    position_choices = F.when(
        position.isin(*POSITIONS), F.array(all_positions, position)
    ).otherwise(F.array(all_positions))
    player_details = join_team_names(select_display_columns(players), teams)
    player_points = join_players(
        aggregate_points(regular_season, "player_id", "season", "week"), player_details
    )
    totals = _prune_top_k_candidates(
        _sum_points_by_period(player_points, "season", weeks=range(1, LAST_WEEK + 1)), k
    )
    # The overall top k is a subset of the per-position top k, so only those rows need a second ranking.
    candidates = top_rows_per_group(
        totals, ["season", "week", "position"], _leaderboard_order(), k
    ).drop("rank")
    leaderboard_keys = ["season", "week", "position_choice"]
    entries = candidates.withColumn("position_choice", F.explode(position_choices))
    ranked = top_rows_per_group(entries, leaderboard_keys, _leaderboard_order(), k)
    return ranked.select(
        *leaderboard_keys, "rank", *PLAYER_DISPLAY_COLUMNS, "fantasy_points"
    )


def season_rankings_by_format(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Recompute offensive players' season points under each scoring format and rank them within position."""
    stat_totals = (
        F.expr(f"sum(IF(stat_type = '{stat}', value, NULL)) AS {stat}")
        for stat in LINE_STATS
    )
    season_totals = (
        stats.filter("season IS NOT NULL")
        .groupBy("player_id", "season")
        .agg(*stat_totals)
    )
    format_structs = (
        F.struct(
            F.lit(name).alias("scoring_format"),
            "position",
            round_for_comparison(fantasy_points(points_per_reception)).alias("points"),
        )
        for name, points_per_reception in SCORING_FORMATS.items()
    )
    offense = join_players(season_totals, filter_offense(players), "position")
    scored = offense.select("player_id", "season", F.inline(F.array(*format_structs)))
    return rank_by_value(
        scored, ["season", "scoring_format", "position"], "points", "position_rank"
    )


def _sum_points_by_period(
    player_points: DataFrame, *period_keys: str, weeks: Sequence[int] = ()
) -> DataFrame:
    """Sum each entry's ``fantasy_points`` by ``period_keys``, and by week if ``weeks`` is given.

    Weeks without stats are omitted. Weeks are pivoted into columns for the aggregation, so the display
    columns are shuffled and checkpointed once rather than once per week.
    """
    grouped = player_points.groupBy(*period_keys, *PLAYER_DISPLAY_COLUMNS)
    if not weeks:
        return grouped.agg(total("points").alias("fantasy_points"))
    pivoted = grouped.agg(
        *(
            total(F.expr(f"IF(week = {week}, points, NULL)")).alias(f"points_{week}")
            for week in weeks
        ),
        *(F.expr(f"bool_or(week = {week}) AS played_{week}") for week in weeks),
    )
    stack_args = ", ".join(f"{week}, played_{week}, points_{week}" for week in weeks)
    unpivot_sql = f"stack({len(weeks)}, {stack_args}) AS (week, played, fantasy_points)"
    return (
        checkpoint(pivoted)
        .selectExpr(*period_keys, *PLAYER_DISPLAY_COLUMNS, unpivot_sql)
        .filter("played")
        .drop("played")
    )


def _prune_top_k_candidates(totals: DataFrame, k: int) -> DataFrame:
    """Drop weekly totals that cannot reach the top ``k``, leaving fewer rows to sort.

    Each leaderboard is hashed into ``k`` buckets, and entries below the smallest bucket maximum are dropped.
    This needs one threshold per season, week and position filter, regardless of the number of players.
    """
    position = F.col("position")
    leaderboard_keys = ["season", "week", "choice"]
    entries = totals.withColumn(
        "choice", F.when(position.isin(*POSITIONS), position).otherwise(ALL_POSITIONS)
    )
    bucket_maxima = entries.groupBy(
        *leaderboard_keys, F.pmod(F.hash(*PLAYER_DISPLAY_COLUMNS), max(k, 1))
    ).agg(F.max("fantasy_points").alias("best"))
    thresholds = bucket_maxima.groupBy(*leaderboard_keys).agg(
        F.when(F.count("best") == k, F.min("best")).alias("floor")
    )
    return (
        entries.join(F.broadcast(thresholds), leaderboard_keys)
        .filter("(fantasy_points < floor) IS NOT TRUE")
        .select(totals.columns)
    )


def _leaderboard_order() -> list[Column]:
    """Sort by points descending, nulls first so missing scores are visible, with display columns as tiebreakers."""
    return [
        F.desc_nulls_first("fantasy_points"),
        *map(F.asc_nulls_last, PLAYER_DISPLAY_COLUMNS),
    ]
