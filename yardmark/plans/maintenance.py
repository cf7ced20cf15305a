"""Maintenance jobs for the stats table and the weekly totals derived from it."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.functions.values import all_not_null, total
from yardmark.operators.joins import lookup, hint_shuffle_join
from yardmark.plans.loads import Loader
from yardmark.schemas import PLAYER_STATS, Table
from yardmark.session import run_concurrently, materialize, settings
from yardmark.sources.keyed_writes import KeyedBatch, stage_key_replacement
from yardmark.sources.store import TableStore

# Target number of rows per compaction task, regardless of table size.
ROWS_PER_FOLDING_TASK = 500_000

# Controls the compressed bytes per write task. The task sorts them, which takes several times as much memory.
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

WEEKLY_TOTALS = Table(
    "weekly_totals",
    {"player_id": "bigint", "season": "int", "week": "int", "points": "double"},
    natural_key=("player_id", "season", "week"),
    partition_by=("season", "week"),
)


def compact_player_stats(store: TableStore) -> DataFrame:
    """Deduplicate stats by natural key, keeping the first row and updating it with the values of the last.

    Returns the surviving ``stat_id`` of each duplicated key, with the key's original row count as ``versions``.
    Finding duplicates shuffles only the keys and three update columns, not whole rows. Duplicates are rare,
    so map-side aggregation would save nothing and would hold all keys of a file split in memory.
    """
    version = store.version(PLAYER_STATS.name)
    stats = store.read(PLAYER_STATS.name)
    key = PLAYER_STATS.natural_key
    update_cols = ("value", "fantasy_points", "updated_at")
    num_partitions = max(
        math.ceil(stats.count() / ROWS_PER_FOLDING_TASK),
        store.spark.sparkContext.defaultParallelism,
    )
    grouped = (
        stats.filter(all_not_null(*key))
        .select(*key, "stat_id", *update_cols)
        .repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(
            F.min("stat_id").alias("kept_id"),
            F.count("*").alias("versions"),
            *(F.max_by(name, "stat_id").alias(f"last_{name}") for name in update_cols),
        )
    )
    duplicate_batch = KeyedBatch.of(grouped.filter("versions > 1"), key).screened()

    def deduplicate(df: DataFrame, duplicates: DataFrame) -> DataFrame:
        return (
            lookup(df, duplicates, key, "left")
            .filter("kept_id IS NULL OR kept_id = stat_id")
            .withColumns(
                {
                    name: F.expr(f"IF(kept_id IS NULL, {name}, last_{name})")
                    for name in update_cols
                }
            )
        )

    with settings(
        store.spark,
        {
            _ADVISORY_PARTITION_SIZE_SETTING: store.spark.conf.get(
                _ADVISORY_PARTITION_SIZE_SETTING, "32m"
            )
        },
    ):
        compacted = store.stage_replacement(
            PLAYER_STATS, duplicate_batch.applied_to(stats, deduplicate)
        )
    store.commit(replace(compacted, based_on=version))
    return duplicate_batch.rows.selectExpr("kept_id AS stat_id", "versions")


def with_version_counts(stats: DataFrame, version_counts: DataFrame) -> DataFrame:
    """Add each compacted row's number of ``versions``, using the result of ``compact_player_stats``."""
    batch = KeyedBatch.of(version_counts, ["stat_id"]).screened()
    return batch.applied_to(
        stats, lambda df, counts: df.join(counts, "stat_id", "left")
    ).fillna({"versions": 1})


def weekly_totals(stats: DataFrame) -> DataFrame:
    """Sum each player's points per week. The total is null if all of the week's points are null."""
    key = WEEKLY_TOTALS.natural_key
    return (
        stats.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(total("fantasy_points").alias("points"))
    )


def rebuild_weekly_totals(store: TableStore) -> None:
    """Recompute every player's weekly totals from the full stats table."""
    store.commit(
        store.stage_replacement(
            WEEKLY_TOTALS, weekly_totals(store.read(PLAYER_STATS.name))
        )
    )


def refresh_weekly_totals(
    store: TableStore, feed: DataFrame, now: datetime
) -> DataFrame:
    """Load a stat feed, recompute only the affected weekly totals, and return those that changed.

    A correction applies to the week of the stored row, not of the feed row, so the affected weeks are
    read from the table after the load. This also makes an interrupted run safe to retry.
    """
    key = WEEKLY_TOTALS.natural_key
    stat_key = PLAYER_STATS.natural_key
    old_totals = store.read(WEEKLY_TOTALS.name).withColumnRenamed(
        "points", "old_points"
    )
    load, feed_keys = run_concurrently(
        store.spark,
        [
            lambda: Loader(store, now).player_stats(feed),
            lambda: KeyedBatch.of(
                feed.select(*stat_key).filter(all_not_null(*stat_key)).distinct(),
                stat_key,
            ).screened(),
        ],
    )
    load.commit()
    rewritten_stats = store.read(
        PLAYER_STATS.name, load.upsert_of(PLAYER_STATS).change.added.partitions
    )
    player_weeks = feed_keys.matches(rewritten_stats).select(*key).distinct()
    affected = KeyedBatch.of(player_weeks, key, PLAYER_STATS.partition).screened()
    new_totals = materialize(
        weekly_totals(
            affected.matches(store.read(PLAYER_STATS.name, affected.partitions))
        )
    )
    store.commit(
        stage_key_replacement(store, WEEKLY_TOTALS, new_totals.select(*key), new_totals)
    )
    joined = new_totals.join(
        hint_shuffle_join(affected.matches(old_totals)), list(key), "left"
    )
    return joined.selectExpr(*key, "old_points", "points AS new_points").filter(
        "NOT old_points <=> new_points"
    )
