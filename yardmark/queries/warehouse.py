"""Queries that create, load, maintain and search the warehouse."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardmark.feeds.players import unify_players
from yardmark.operators.joins import lookup
from yardmark.plans import daily, leagues, loads, maintenance, warehouse
from yardmark.plans.loads import Loader, PreparedLoad
from yardmark.queries.context import (
    LOAD_TIME,
    SEASON,
    WEEK,
    assumed_source_factors,
    land_and_read_files,
    player_records,
    create_working_store,
)
from yardmark.schemas import (
    AUDIT_COLUMNS,
    CORE_TABLES,
    GAMES,
    INJURIES,
    PLAYER_STATS,
    PLAYERS,
    PROJECTIONS,
    PROVIDER_RESPONSES,
    RAW_PLAYER_FILES,
    STAT_FEED,
    STAT_LINES,
    TEAMS,
    TOPIC_MESSAGES,
    UNIFIED_GAMES,
    WAREHOUSE,
    Table,
)
from yardmark.sources.files import create_literal_df, read_feed, read_table, read_tables

# The null-safe comparison lets Spark split partitions skewed by one player; see ``operators.joins.lookup``.
PLAYER_SEARCH = """
WITH found AS (
    SELECT player_id, name, position, team FROM players WHERE contains(name, :text)
), club_names AS (
    SELECT abbreviation, min_by(team_name, team_id) AS team_name FROM teams GROUP BY abbreviation
), outings AS (
    SELECT player_id, game_id, count(*) AS stat_rows, sum(fantasy_points) AS points
    FROM player_stats
    WHERE season = :season AND EXISTS (SELECT 1 FROM found WHERE found.player_id <=> player_stats.player_id)
    GROUP BY player_id, game_id
), seasons AS (
    SELECT player_id, sum(stat_rows) AS stat_rows, count(game_id) AS game_count, sum(points) AS points
    FROM outings
    GROUP BY player_id
)
SELECT player_id, name, position, coalesce(team_name, team) AS team, coalesce(stat_rows, 0) AS stat_rows,
       coalesce(game_count, 0) AS game_count, round(points, 6) AS fantasy_points
FROM found
LEFT JOIN club_names ON team = abbreviation
LEFT JOIN seasons USING (player_id)
"""


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and describe the nine tables, seeding six. Creation runs twice to show that it is idempotent."""
    store = create_working_store(spark, data_dir)
    seed_dfs = {table.name: read_table(spark, data_dir, table) for table in CORE_TABLES}
    warehouse.create_warehouse(store, seed_dfs)
    warehouse.create_warehouse(store, seed_dfs)
    return warehouse.describe_tables(store, list(WAREHOUSE))


def warehouse_query(
    spark: SparkSession, data_dir: str, text: str = "O'", season: int = SEASON
) -> DataFrame:
    """Search players by name substring using parameterized SQL."""
    store = create_working_store(spark, data_dir, PLAYERS, TEAMS, PLAYER_STATS)
    return warehouse.warehouse_query(
        store, PLAYER_SEARCH, {"text": text, "season": season}
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constraints that the incoming players, games and stats would violate."""
    input_dfs = read_tables(spark, data_dir, UNIFIED_GAMES, STAT_FEED, PLAYERS, GAMES)
    return loads.constraint_violations(player_records(spark, data_dir), *input_dfs)


def load_players(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the providers' records and return the players dimension."""
    store = create_working_store(spark, data_dir, PLAYERS)
    load = Loader(store, now).players(player_records(spark, data_dir))
    output_columns = [
        "source",
        "source_id",
        "name",
        "position",
        "team",
        "birth_date",
        "college",
    ]
    return _commit_and_read(load, PLAYERS).select(
        "player_id", "stored_id", *output_columns, *AUDIT_COLUMNS
    )


def load_teams(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Insert new teams from the game feed and return the teams dimension."""
    store = create_working_store(spark, data_dir, TEAMS)
    load = Loader(store, now).teams(read_feed(spark, data_dir, UNIFIED_GAMES))
    output_columns = ["team_name", "abbreviation", "conference", "division"]
    return _commit_and_read(load, TEAMS).select(
        "team_id", "stored_id", *output_columns, *AUDIT_COLUMNS
    )


def load_games(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the game feed and return the games dimension with home and away team abbreviations."""
    store = create_working_store(spark, data_dir, TEAMS, GAMES)
    load = Loader(store, now).games(read_feed(spark, data_dir, UNIFIED_GAMES))
    games_df = _commit_and_read(load, GAMES)
    teams_df = store.read(TEAMS.name).select("team_id", "abbreviation")
    for side in ("home_team", "away_team"):
        games_df = lookup(
            games_df, teams_df.toDF(f"{side}_id", side), f"{side}_id", "left"
        )
    output_columns = [
        "game_date",
        "season",
        "week",
        "stadium",
        "weather_conditions",
        "home_score",
        "away_score",
    ]
    return games_df.select(
        "game_id",
        "stored_id",
        "home_team",
        "away_team",
        *output_columns,
        *AUDIT_COLUMNS,
    )


def load_player_stats(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the stat feed and return the stats table."""
    store = create_working_store(spark, data_dir, PLAYER_STATS, PLAYERS, GAMES)
    load = Loader(store, now).player_stats(read_table(spark, data_dir, STAT_FEED))
    return _commit_and_read(load, PLAYER_STATS)


def append_stat_rows(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Bulk-insert the stat feed into the stats table and return the inserted rows."""
    store = create_working_store(spark, data_dir, PLAYER_STATS, PLAYERS, GAMES)
    load = Loader(store, now).appended_stats(read_table(spark, data_dir, STAT_FEED))
    return (
        _commit_and_read(load, PLAYER_STATS)
        .filter("stored_id IS NULL")
        .drop("stored_id")
    )


def load_projections(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LOAD_TIME,
    season: int = SEASON,
    week: int = WEEK,
) -> DataFrame:
    """Upsert three weeks of projections derived from the stat lines and return the projections table."""
    store = create_working_store(spark, data_dir, PROJECTIONS, PLAYERS)
    stat_lines_df = read_table(spark, data_dir, STAT_LINES)
    load = Loader(store, now).projections(
        stat_lines_df, season, week, factors=assumed_source_factors()
    )
    output_columns = [*PROJECTIONS.natural_key, "projected_points", "projected_value"]
    return _commit_and_read(load, PROJECTIONS).select(
        "stored_id", *output_columns, "updated_at"
    )


def load_injuries(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the fetched injury reports and return the injuries table."""
    store = create_working_store(spark, data_dir, INJURIES, PLAYERS)
    load = Loader(store, now).injuries(read_table(spark, data_dir, PROVIDER_RESPONSES))
    return _commit_and_read(load, INJURIES).drop("injury_id", "created_at")


def load_league_rosters(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Load the league tables from the latest snapshots and return every roster slot."""
    store = create_working_store(spark, data_dir, PLAYERS)
    leagues.load_league_rosters(store, read_table(spark, data_dir, TOPIC_MESSAGES), now)
    return leagues.read_rosters(store)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LOAD_TIME,
    season: int = SEASON,
    week: int = WEEK,
) -> DataFrame:
    """Run all loads in strict mode and report whether each table was loaded or rolled back."""
    store = create_working_store(spark, data_dir, *CORE_TABLES)
    feeds = _read_feeds(spark, data_dir, read_table(spark, data_dir, RAW_PLAYER_FILES))
    reports = daily.load_warehouse(store, feeds, now, season, week)
    report_rows = [
        (report.table_name, report.status, report.rows_loaded) for report in reports
    ]
    return create_literal_df(
        spark, report_rows, "table_name string, status string, rows_loaded bigint"
    )


def daily_batch(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LOAD_TIME,
    season: int = SEASON,
    week: int = WEEK,
) -> DataFrame:
    """Run the daily job from raw files to warehouse and return row counts for its main datasets."""
    store = create_working_store(spark, data_dir, *CORE_TABLES)
    feeds = _read_feeds(
        spark, data_dir, land_and_read_files(spark, data_dir, RAW_PLAYER_FILES)
    )
    daily.daily_batch(store, feeds, now, season, week)
    datasets = [daily.UNIFIED_PLAYERS, daily.POSITION_COUNTS, daily.MULTIPLE_SOURCES]
    datasets += [table.name for table in (PLAYERS, TEAMS, GAMES, PLAYER_STATS)]
    return warehouse.describe_tables(store, datasets).selectExpr(
        "table_name AS dataset", "row_count"
    )


def compact_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stats table by key and return it with the number of versions merged into each row."""
    store = create_working_store(spark, data_dir, PLAYER_STATS)
    compaction_result = maintenance.compact_player_stats(store)
    return maintenance.with_version_counts(
        store.read(PLAYER_STATS.name), compaction_result
    )


def refresh_weekly_totals(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Rebuild the weekly totals, apply the stat feed, and return the totals that changed."""
    store = create_working_store(spark, data_dir, PLAYER_STATS, PLAYERS, GAMES)
    maintenance.rebuild_weekly_totals(store)
    return maintenance.refresh_weekly_totals(
        store, read_table(spark, data_dir, STAT_FEED), now
    )


def _read_feeds(
    spark: SparkSession, data_dir: str, player_files: DataFrame
) -> daily.Feeds:
    feeds = daily.read_feeds(spark, data_dir, unify_players(player_files))
    return replace(feeds, source_factors=assumed_source_factors())


def _commit_and_read(load: PreparedLoad, table: Table) -> DataFrame:
    """Commit a load and read the table, adding ``stored_id``: the id for existing rows, null for inserted ones."""
    load.commit()
    id_column, *other_columns = table.columns
    stored_id = F.when(
        F.col(id_column) <= load.upsert_of(table).ids_above, F.col(id_column)
    )
    return load.store.read(table.name).select(
        id_column, stored_id.alias("stored_id"), *other_columns
    )
