"""Shared query defaults, working store setup and input helpers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardmark.analytics.lineups import player_outlook
from yardmark.analytics.selections import upcoming_week
from yardmark.feeds.leagues import latest_snapshots
from yardmark.feeds.players import unify_players
from yardmark.plans.warehouse import adopt_tables
from yardmark.schemas import (
    INJURIES,
    PLAYERS,
    PROJECTIONS,
    RAW_PLAYER_FILES,
    TOPIC_MESSAGES,
    Table,
)
from yardmark.session import new_scratch_path
from yardmark.sources.files import read_table, read_tables
from yardmark.sources.raw_files import scan_bundles, write_bundles
from yardmark.sources.store import TableStore

# By default, queries run as of the load that follows week 10 of the 2023 season.
SEASON = 2023
WEEK = 10
LOAD_TIME = datetime(2023, 11, 14, 4)
TODAY = LOAD_TIME.date()


def create_working_store(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableStore:
    """Create a scratch store with ``tables`` initialized from the data directory."""
    store = TableStore(spark, new_scratch_path(spark, "warehouse"))
    adopt_tables(store, data_dir, tables)
    return store


def land_and_read_files(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Write an input table of raw files as JSON to per-provider landing directories and read it back."""
    landing_dir = new_scratch_path(spark, table.name)
    write_bundles(read_table(spark, data_dir, table), landing_dir)
    return scan_bundles(spark, landing_dir)


def assumed_source_factors() -> dict[str, Column]:
    """Return placeholder point multipliers (0.9, 1.0 or 1.1) for Yahoo and Sleeper.

    The load queries use these because neither provider sends stat lines.
    """
    factor = F.expr("0.9D + 0.1D * pmod(pmod(player_id, 3) + 1, 3)")
    return {"yahoo": factor, "sleeper": factor}


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_players(read_table(spark, data_dir, RAW_PLAYER_FILES))


def leagues_and_outlook(
    spark: SparkSession, data_dir: str, season: int, week: int, today: date
) -> tuple[DataFrame, DataFrame]:
    """Return the latest league snapshots and each player's outlook for the week after ``week``."""
    snapshots = latest_snapshots(read_table(spark, data_dir, TOPIC_MESSAGES))
    tables = read_tables(spark, data_dir, PLAYERS, PROJECTIONS, INJURIES)
    return snapshots, player_outlook(*tables, season, upcoming_week(week), today)
