"""Per-source and consensus projections for the upcoming week, and historical projection accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.analytics.selections import (
    PLAYER_WEEK_KEY,
    PLAYER_DISPLAY_COLUMNS,
    actual_scores,
    filter_offense,
    filter_open_injuries,
    filter_period,
    filter_position,
    join_players,
    join_player_display_columns,
    upcoming_week,
)
from yardmark.functions.values import all_not_null, round_for_comparison, total
from yardmark.operators.ranking import number_rows, top_rows, top_rows_per_group
from yardmark.operators.sequences import first_and_last
from yardmark.session import checkpoint
from yardmark.vocabulary import ALL_POSITIONS, PROJECTION_SOURCES


def upcoming_projections(
    projections: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    season: int,
    week: int,
    position: str = ALL_POSITIONS,
) -> DataFrame:
    """Return all projection rows for the week after ``week``, sorted by points descending, nulls first."""
    upcoming = filter_period(projections, season, upcoming_week(week))
    return (
        join_player_display_columns(upcoming, filter_position(players, position), teams)
        .orderBy(F.desc_nulls_first("projected_points"), "player_name", "projection_id")
        .select(
            *PLAYER_DISPLAY_COLUMNS,
            "source",
            "projected_points",
            "stat_category",
            "projected_value",
        )
    )


def upcoming_forecasts(
    projections: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    season: int,
    week: int,
    position: str = ALL_POSITIONS,
) -> DataFrame:
    """Return each source's mean ``forecast`` for the week after ``week``, per non-null name, position and team."""
    source_totals = (
        filter_period(projections, season, upcoming_week(week))
        .filter(all_not_null("source", "projected_points"))
        .groupBy("player_id", "source")
        .agg(F.expr("sum(projected_points) AS points"), F.expr("count(*) AS listed"))
    )
    eligible_players = filter_position(players, position).filter(
        all_not_null("position", "team")
    )
    enriched_totals = join_player_display_columns(
        source_totals, eligible_players, teams
    )
    return enriched_totals.groupBy(*PLAYER_DISPLAY_COLUMNS, "source").agg(
        F.expr("sum(points) / sum(listed) AS forecast")
    )


def source_forecasts(projections: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each source's ``forecast`` per ``keys``, averaging its rows because each repeats the total."""
    valid_projections = projections.filter(
        all_not_null(*keys, "source", "projected_points")
    )
    return valid_projections.groupBy(*keys, "source").agg(
        F.avg("projected_points").alias("forecast")
    )


def projection_pivot(forecasts: DataFrame) -> DataFrame:
    """Pivot ``upcoming_forecasts`` by source, with the standard sources first, then any others in the data.

    If a source name collides with an earlier column (case-insensitive), underscores are appended.
    """
    forecasts = checkpoint(forecasts)
    distinct_sources = forecasts.agg(F.collect_set("source")).first()[0]
    sources = [
        *PROJECTION_SOURCES,
        *sorted(set(distinct_sources) - set(PROJECTION_SOURCES)),
    ]
    column_names = list(PLAYER_DISPLAY_COLUMNS)
    for name in sources:
        while name.lower() in map(str.lower, column_names):
            name += "_"
        column_names.append(name)
    return (
        forecasts.groupBy(*PLAYER_DISPLAY_COLUMNS)
        .pivot("source", sources)
        .max("forecast")
        .toDF(*column_names)
    )


def projection_consensus(
    forecasts: DataFrame, sources: Sequence[str] = PROJECTION_SOURCES
) -> DataFrame:
    """Pivot ``upcoming_forecasts`` on ``sources`` and add the consensus of all sources, including unlisted ones.

    The consensus is the mean of the per-source means, so sources are weighted equally regardless of row count.
    """
    return forecasts.groupBy(*PLAYER_DISPLAY_COLUMNS).agg(
        *(
            F.max(F.when(F.col("source") == source, F.col("forecast"))).alias(source)
            for source in sources
        ),
        F.avg("forecast").alias("avg_projection"),
        F.count("*").cast("int").alias("source_count"),
    )


def top_projections(consensus: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` consensus projections."""
    return top_rows(consensus.drop("source_count"), _consensus_order(), k)


def top_projections_per_position(consensus: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` consensus projections for each offensive position."""
    return top_rows_per_group(
        filter_offense(consensus).drop("source_count"),
        ["position"],
        _consensus_order(),
        k,
    )


def position_projection_ranking(consensus: DataFrame, position: str) -> DataFrame:
    """Rank all players at a position by consensus projection."""
    filtered = filter_position(consensus, position).drop("source_count")
    return number_rows(filtered, _consensus_order(), "rank").select(
        F.col("rank").cast("int"), *filtered.columns
    )


def projection_accuracy(
    projections: DataFrame, stats: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per season, source and position."""
    forecasts_with_actuals = source_forecasts(projections, PLAYER_WEEK_KEY).join(
        actual_scores(stats), PLAYER_WEEK_KEY
    )
    return (
        join_players(
            forecasts_with_actuals.withColumn("error", F.expr("forecast - actual")),
            players,
            "position",
        )
        .groupBy("season", "source", "position")
        .agg(
            F.count("*").alias("pair_count"),
            F.expr("IF(abs(avg(error)) <= 1e-9, 0, avg(error)) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def player_consensus(projections: DataFrame, season: int, week: int) -> DataFrame:
    """Return one week's consensus ``avg_projection`` by player id, so players sharing a name stay separate."""
    forecasts = source_forecasts(
        filter_period(projections, season, week), ["player_id"]
    )
    return forecasts.groupBy("player_id").agg(F.avg("forecast").alias("avg_projection"))


def latest_open_reports(injuries: DataFrame) -> DataFrame:
    """Return the date and game status of each player's latest open injury report."""
    dated_reports = filter_open_injuries(injuries).filter("report_date IS NOT NULL")
    return first_and_last(
        dated_reports,
        ["player_id"],
        ["report_date", "injury_id"],
        last=["report_date", "game_status"],
    )


def injury_flagged_projections(
    projections: DataFrame,
    stats: DataFrame,
    injuries: DataFrame,
    players: DataFrame,
    season: int,
    week: int,
) -> DataFrame:
    """Build a start/sit report for the week after ``week``: consensus, weekly average to date and latest open injury."""
    weekly_scores = actual_scores(
        filter_period(stats, season).filter(F.col("week").between(1, week))
    )
    season_averages = weekly_scores.groupBy("player_id").agg(
        (total("actual") / F.count("*")).alias("season_avg")
    )
    return (
        players.selectExpr("player_id", "name AS player_name", "position")
        .join(player_consensus(projections, season, upcoming_week(week)), "player_id")
        .join(season_averages, "player_id", "left")
        .join(latest_open_reports(injuries), "player_id", "left")
    )


def _consensus_order() -> list[Column | str]:
    return [round_for_comparison("avg_projection").desc(), *PLAYER_DISPLAY_COLUMNS]
