"""Team analytics: offensive production, points allowed by defenses and season standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.analytics.identity import with_club
from yardmark.analytics.selections import (
    deduplicate_teams,
    filter_offense,
    filter_period,
    join_players,
    mean_row_points,
    aggregate_points,
)
from yardmark.functions.values import all_not_null, round_for_comparison, total
from yardmark.operators.joins import lookup
from yardmark.operators.ranking import rank_by_value
from yardmark.schemas import GAMES
from yardmark.vocabulary import OFFENSIVE_POSITIONS

# Stats used to compute each offensive player's share of the team total.
SHARED_STATS = ("rushing_yards", "receptions", "receiving_yards")


def team_offense(
    stats: DataFrame, players: DataFrame, teams: DataFrame, season: int
) -> DataFrame:
    """Return teams sorted by their offensive players' mean points per stat row, descending."""
    return _aggregate_offense_by(stats, players, teams, season, "team").orderBy(
        F.desc_nulls_first("avg_fantasy_points"), "team"
    )


def team_position_value(
    stats: DataFrame, players: DataFrame, teams: DataFrame, season: int
) -> DataFrame:
    """Compute mean points per stat row and the player count for each team and offensive position."""
    return _aggregate_offense_by(
        stats, players, teams, season, "team", "position"
    ).orderBy(F.asc_nulls_last("team"), "position")


def team_position_matrix(position_values: DataFrame) -> DataFrame:
    """Pivot ``team_position_value`` for a heatmap, with one row per team and one column per position."""
    matrix = (
        position_values.groupBy("team")
        .pivot("position", list(OFFENSIVE_POSITIONS))
        .max("avg_fantasy_points")
    )
    return matrix.toDF("team", *map(str.lower, OFFENSIVE_POSITIONS))


def points_rollup(stats: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Roll up season totals per team, with subtotals per division, conference and season.

    Each player belongs to one team, so counting rows pre-aggregated by player gives exact distinct counts.
    """
    hierarchy = ["conference", "division", "team_id"]
    team_lookup = deduplicate_teams(teams, *hierarchy).withColumnRenamed(
        "abbreviation", "team"
    )
    player_seasons = aggregate_points(
        stats.filter("season IS NOT NULL"), "player_id", "season"
    )
    level = F.elt(
        F.bit_count(F.grouping_id()) + 1,
        *map(F.lit, ("team", "division", "conference", "season")),
    )
    return (
        join_players(
            player_seasons, lookup(players, team_lookup, "team", "left"), *hierarchy
        )
        .groupingSets(
            [["season", *hierarchy[:depth]] for depth in range(4)], "season", *hierarchy
        )
        .agg(
            level.alias("grouping_level"),
            F.sum("stat_rows").alias("stat_rows"),
            F.count("*").alias("player_count"),
            total("points").alias("fantasy_points"),
        )
        .select(
            "grouping_level",
            "season",
            *hierarchy,
            "stat_rows",
            "player_count",
            "fantasy_points",
        )
    )


def points_allowed(
    stats: DataFrame, players: DataFrame, games: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute the total and per-game points each team allows to each offensive position per season.

    A single shuffle by game and offensive team serves both the game count and the join to the defense. This
    limits skew: each key has at most one row per player and season, and large games or teams span many keys.
    """
    team_codes = teams.select("team_id", "abbreviation")
    matchups = games.select("game_id", "home_team_id", "away_team_id")
    for side in ("home", "away"):
        matchups = lookup(
            matchups,
            team_codes.toDF(f"{side}_team_id", f"{side}_code"),
            f"{side}_team_id",
        )
    defenses = matchups.filter("home_code IS DISTINCT FROM away_code").selectExpr(
        "game_id",
        "stack(2, home_code, away_team_id, away_code, home_team_id) AS (team, team_id)",
    )
    player_game_keys = ["player_id", "season", "game_id"]
    player_games = aggregate_points(
        stats.filter(all_not_null("fantasy_points", *player_game_keys)),
        *player_game_keys,
    )
    join_keys = ["game_id", "team"]
    # Teammates with the same season and position tie in this window; only the first row counts toward game_count.
    offense_window = Window.partitionBy(*join_keys).orderBy("season", "position")
    return (
        join_players(
            player_games,
            filter_offense(players).filter("team IS NOT NULL"),
            "position",
            "team",
        )
        .withColumn(
            "counts_game",
            F.row_number().over(offense_window) == F.rank().over(offense_window),
        )
        .join(defenses, join_keys)
        .groupBy("season", "team_id", "position")
        .agg(
            F.count_if("counts_game").alias("game_count"),
            total("points").alias("points_allowed"),
        )
        .withColumn("points_per_game", F.expr("points_allowed / game_count"))
    )


def points_allowed_by_defense(allowed_points: DataFrame) -> DataFrame:
    """Rank the defenses in ``points_allowed`` by season and position; rank 1 allows the most points per game."""
    rounded = allowed_points.withColumn(
        "compared", round_for_comparison("points_per_game")
    )
    return rank_by_value(
        rounded, ["season", "position"], "compared", "matchup_rank"
    ).drop("compared")


def remaining_schedule_ease(
    stats: DataFrame,
    players: DataFrame,
    games: DataFrame,
    teams: DataFrame,
    season: int,
    week: int,
) -> DataFrame:
    """Rank teams per position by the mean points allowed by their opponents after ``week``; rank 1 is the easiest.

    Uses only the season's stats through ``week``. Opponents that have not faced a position are excluded from its mean.
    """
    allowed_points = points_allowed(
        filter_period(stats, season).filter(F.col("week") <= week),
        players,
        games,
        teams,
    )
    remaining_games = (
        filter_period(games, season)
        .filter(F.col("week") > week)
        .filter("home_team_id <> away_team_id")
    )
    matchups = remaining_games.selectExpr(
        "week",
        "stack(2, home_team_id, away_team_id, away_team_id, home_team_id) AS (team_id, opponent_id)",
    ).distinct()
    defenses = allowed_points.selectExpr(
        "team_id AS opponent_id", "position", "points_per_game"
    )
    opponent_averages = (
        lookup(matchups, defenses, "opponent_id")
        .groupBy("team_id", "position")
        .agg(
            F.count("*").alias("games_left"),
            round_for_comparison(F.avg("points_per_game")).alias(
                "opponent_points_allowed"
            ),
        )
    )
    return rank_by_value(
        opponent_averages, ["position"], "opponent_points_allowed", "ease_rank"
    )


def club_usage_shares(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each offensive player's share of team rushing yards, receptions and receiving yards per season.

    Numeric team ids are mapped to teams by ``resolve_numeric_team_ids``, and players without a
    team are excluded. A share is null if the team total is zero.
    """
    stat_sums = (
        F.expr(f"sum(IF(stat_type = '{stat}', coalesce(value, 0), 0)) AS {stat}")
        for stat in SHARED_STATS
    )
    usage_stats = stats.filter("season IS NOT NULL").filter(
        F.col("stat_type").isin(*SHARED_STATS)
    )
    signed_players = (
        filter_offense(with_club(players))
        .filter("club IS NOT NULL")
        .withColumn("team", F.col("club"))
    )
    player_totals = join_players(
        usage_stats.groupBy("player_id", "season").agg(*stat_sums),
        signed_players,
        "position",
        "team",
    )
    team_totals = player_totals.groupBy("season", "team").agg(
        *(total(stat).alias(f"club_{stat}") for stat in SHARED_STATS)
    )
    shares = (
        f"try_divide({stat}, club_{stat}) AS {stat}_share" for stat in SHARED_STATS
    )
    return lookup(player_totals, team_totals, ["season", "team"]).selectExpr(
        "player_id", "season", "position", "team", *shares
    )


def game_sides(games: DataFrame) -> DataFrame:
    """Unpivot each finished game into one row per team. Games are deduplicated, keeping the lowest id."""
    finished = games.filter(all_not_null("season", "home_score", "away_score")).filter(
        "home_team_id <> away_team_id"
    )
    deduplicated = finished.groupBy(*GAMES.natural_key).agg(
        *(
            F.min_by(score, "game_id").cast("bigint").alias(score)
            for score in ("home_score", "away_score")
        )
    )
    return deduplicated.selectExpr(
        "season",
        "week",
        """stack(2, home_team_id, away_team_id, home_score, away_score,
                    away_team_id, home_team_id, away_score, home_score)
           AS (team_id, opponent_id, scored, conceded)""",
    )


def team_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's win-loss record, points and division rank per season."""
    records = (
        game_sides(games)
        .groupBy("season", "team_id")
        .agg(
            F.expr("count_if(scored > conceded) AS wins"),
            F.expr("count_if(scored < conceded) AS losses"),
            F.expr("count_if(scored = conceded) AS ties"),
            F.sum("scored").alias("points_for"),
            F.sum("conceded").alias("points_against"),
        )
        .withColumn("win_share", F.expr("(wins + ties / 2) / (wins + losses + ties)"))
    )
    division_cols = ["conference", "division"]
    with_division = lookup(
        records, teams.select("team_id", *division_cols), "team_id", "left"
    )
    standings = with_division.select(
        "season", "team_id", *division_cols, *records.columns[2:]
    )
    return rank_by_value(
        standings, ["season", *division_cols], "win_share", "division_rank"
    )


def _aggregate_offense_by(
    stats: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    season: int,
    *group_cols: str,
) -> DataFrame:
    """Aggregate offensive points by player, then by team code, so both joins are one-to-one and reuse a shuffle."""
    per_player = aggregate_points(filter_period(stats, season), "player_id").join(
        filter_offense(players), "player_id"
    )
    sums = (F.sum(name).alias(name) for name in ("points", "scored_rows"))
    per_team_code = per_player.groupBy(*group_cols).agg(
        *sums, F.count("*").alias("players")
    )
    return (
        per_team_code.join(
            deduplicate_teams(teams, "team_name").toDF("team", "team_name"),
            "team",
            "left",
        )
        .withColumn("team", F.coalesce("team_name", "team"))
        .groupBy(*group_cols)
        .agg(
            mean_row_points().alias("avg_fantasy_points"),
            F.sum("players").alias("player_count"),
        )
    )
