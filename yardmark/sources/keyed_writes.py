"""Keyed writes that rewrite only the table partitions containing the affected keys.

Writes are returned as staged changes, so that the caller decides what is committed together.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from yardmark.operators import merge
from yardmark.operators.joins import (
    KeyBloomFilter,
    broadcast_if_small,
    can_broadcast,
    lookup,
    checkpoint_and_broadcast_if_small,
    total_bytes_sql,
)
from yardmark.schemas import Table
from yardmark.session import background, checkpoint_with_summary
from yardmark.sources.store import StagedChange, TableStore


@dataclass(frozen=True)
class UpsertResult:
    """A staged upsert, the number of distinct keys inserted or matched, and the previous maximum id."""

    change: StagedChange
    key_count: int
    ids_above: int


@dataclass(frozen=True)
class KeyedBatch:
    """A checkpointed batch of rows with distinct keys, and the statistics collected while checkpointing.

    ``in_range`` is a predicate on the batch's min/max key range. Pushed down to a scan, it skips row groups
    for days or games outside the batch. ``partitions`` holds the table partitions that the rows belong to.
    ``screen`` is an optional Bloom filter of the batch's keys.
    """

    rows: DataFrame
    keys: Sequence[str]
    count: int
    size: int
    in_range: Column
    partitions: frozenset[str]
    screen: KeyBloomFilter | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, key_columns: Sequence[str], partition_expr: str = "''"
    ) -> KeyedBatch:
        """Checkpoint ``rows`` and collect statistics in one pass. See ``Table.partition`` for ``partition_expr``."""
        range_columns = [
            (name, dtype)
            for name, dtype in rows.dtypes
            if name in key_columns and dtype != "binary"
        ]
        min_max_exprs = (
            f"CAST(array(min(`{name}`), max(`{name}`)) AS ARRAY<STRING>)"
            for name, _ in range_columns
        )
        checkpointed_df, (row_count, size_bytes, partitions, *key_ranges) = (
            checkpoint_with_summary(
                rows,
                "count(*)",
                total_bytes_sql(rows),
                f"collect_set({partition_expr})",
                *min_max_exprs,
            )
        )
        in_range = F.lit(row_count > 0)
        for (name, dtype), bounds in zip(range_columns, key_ranges):
            in_range &= F.col(name).between(
                *(F.lit(bound).cast(dtype) for bound in bounds)
            ) | F.isnull(name)
        return cls(
            checkpointed_df,
            key_columns,
            row_count,
            size_bytes,
            in_range,
            frozenset(partitions),
        )

    @property
    def dimension(self) -> DataFrame:
        """The batch as the smaller side of a join, broadcast if it is small enough."""
        return broadcast_if_small(self.rows, self.size)

    def screened(self) -> KeyedBatch:
        """Add a Bloom filter for prefiltering a much larger table, unless the batch can be broadcast."""
        if can_broadcast(self.rows.sparkSession, self.size):
            return self
        return replace(
            self, screen=KeyBloomFilter.of(self.rows.select(*self.keys), self.count)
        )

    def split_off_new(self, existing_df: DataFrame) -> tuple[KeyedBatch, DataFrame]:
        """Split the batch into rows that may match ``existing_df`` and rows whose keys are definitely new.

        The split uses a Bloom filter of the existing keys. It is only worthwhile if the batch is too large to
        broadcast and has at least twice as many rows as ``existing_df`` has in the batch's key range.
        """
        if not can_broadcast(self.rows.sparkSession, self.size):
            existing_keys_df = existing_df.filter(self.in_range).select(*self.keys)
            key_count = existing_keys_df.count()
            if 2 * key_count <= self.count and (
                bloom_filter := KeyBloomFilter.of(existing_keys_df, key_count)
            ):
                candidates_df, new_df = bloom_filter.split(self.rows)
                return KeyedBatch.of(candidates_df, self.keys), new_df
        return self, self.rows.limit(0)

    def candidates(self, existing_df: DataFrame) -> DataFrame:
        """Prefilter ``existing_df`` to the rows that may match a batch key, without a shuffle."""
        in_range_df = existing_df.filter(self.in_range)
        return self.screen.split(in_range_df)[0] if self.screen else in_range_df

    def matches(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows of ``existing_df`` that match a batch key."""
        return lookup(
            self.candidates(existing_df),
            self.dimension,
            self.keys,
            "left_semi",
            nulls_match=True,
        )

    def located_in(
        self, existing_df: DataFrame, partition_expr: str
    ) -> tuple[frozenset[str], DataFrame]:
        """Return the partitions of ``existing_df`` that contain a batch key, and the batch rows with no match.

        If the batch is too large to broadcast, only its keys are shuffled, and one aggregation gives both results.
        """
        columns = [*self.keys, f"{partition_expr} AS partition"]
        if not self.screen:
            matched = KeyedBatch.of(
                self.matches(existing_df).selectExpr(*columns).distinct(),
                self.keys,
                "partition",
            )
            return matched.partitions, lookup(
                self.rows, matched.dimension, self.keys, "left_anti", nulls_match=True
            )
        keys_df = self.candidates(existing_df).selectExpr(*columns, "false AS wanted")
        keys_df = keys_df.union(self.rows.selectExpr(*self.keys, "NULL", "true"))
        grouped_df = keys_df.groupBy(*self.keys).agg(
            F.max("wanted").alias("wanted"), F.collect_set("partition").alias("found")
        )
        # For matched keys, null out the key columns and keep only the partitions.
        locations_df = grouped_df.filter("wanted").selectExpr(
            *(f"IF(size(found) = 0, `{name}`, NULL) AS `{name}`" for name in self.keys),
            "explode_outer(found) AS partition",
        )
        locations_df, (partitions,) = checkpoint_with_summary(
            locations_df, "collect_set(partition)"
        )
        unmatched = KeyedBatch.of(
            locations_df.filter("partition IS NULL").select(*self.keys), self.keys
        ).screened()
        return frozenset(partitions), unmatched.matches(self.rows)

    def applied_to(
        self,
        existing_df: DataFrame,
        join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Join ``existing_df`` to the batch. ``join_fn`` must preserve unmatched rows, adding only nulls to them."""
        if not self.screen:
            return join_fn(existing_df, self.dimension)
        candidates_df, unmatched_df = self.screen.split(existing_df)
        return join_fn(candidates_df, self.dimension).unionByName(
            unmatched_df, allowMissingColumns=True
        )


def stage_upsert(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    order_by: Sequence[str],
    updates: Sequence[str],
    timestamp: Column,
    keep_newer: bool = False,
) -> UpsertResult:
    """Stage an upsert of ``rows`` with audit time ``timestamp``, as if applied one by one in ``order_by`` order.

    The ``updates`` columns are overwritten in every existing row with a matching natural key, unless ``keep_newer``
    is set and the row was updated after ``timestamp``. New keys are inserted with ids above the current maximum.

    A scan of the key columns finds the partitions with a match, and only those are rewritten, using a single join.
    If the feed is too large to broadcast, only existing rows that pass a Bloom filter of its keys are shuffled.
    An insert-heavy feed is first checked against a Bloom filter of the existing keys, so that its new rows skip
    the join and do not saturate the feed's own filter.
    """
    version = store.version(table.name)
    key_columns = table.natural_key
    with background(store.spark) as submit:
        max_id_future = submit(
            lambda: version.highest_id or highest_id(store.read(table.name), table)
        )
        deduplicated_df = merge.deduplicate_incoming(
            merge.stamp_audit_columns(rows, timestamp), table, order_by, updates
        )
        incoming = KeyedBatch.of(
            table.conform(deduplicated_df), key_columns, table.partition
        )
        existing_df = store.read(
            table.name, incoming.partitions if table.key_tells_partition else None
        )
        candidate_batch, new_df = incoming.split_off_new(existing_df)
        candidate_batch = candidate_batch.screened()
        matched_partitions, unmatched_df = candidate_batch.located_in(
            existing_df, table.partition
        )

    output_df = merge.prepare_inserts(
        unmatched_df.union(new_df), table, max_id_future.result()
    )
    affected_partitions = matched_partitions if updates and matched_partitions else None
    if affected_partitions:
        update_fn = partial(
            merge.apply_updates, table=table, updates=updates, keep_newer=keep_newer
        )
        output_df = candidate_batch.applied_to(
            store.read(table.name, affected_partitions), update_fn
        ).union(output_df)
    observation = Observation()
    added = store.stage(
        table,
        output_df.observe(observation, F.max(table.id_column).alias("highest")),
        clustered=True,
    ).added
    added = replace(
        added, highest_id=max(observation.get["highest"] or 0, max_id_future.result())
    )
    return UpsertResult(
        StagedChange(table.name, added, affected_partitions, version),
        incoming.count,
        max_id_future.result(),
    )


def stage_aggregate_merge(
    store: TableStore,
    table: Table,
    partials_df: DataFrame,
    combine_fn: Callable[[DataFrame], DataFrame],
    affected_partitions: Collection[str] | None = None,
) -> StagedChange:
    """Stage a merge of partial aggregates into a table of running aggregates. A key must never change partition.

    ``combine_fn`` merges rows in the table's schema that share a natural key, and must be idempotent.
    Passing all the ``affected_partitions`` avoids the shuffle and checkpoint that are otherwise
    needed to find them.
    """
    version = store.version(table.name)
    partials_df = table.conform(partials_df)
    if affected_partitions is None:
        combined_df = table.conform(combine_fn(partials_df))
        partials_df, (affected_partitions,) = checkpoint_with_summary(
            combined_df, f"collect_set({table.partition})"
        )
    change = store.stage(
        table,
        combine_fn(store.read(table.name, affected_partitions).union(partials_df)),
        clustered=True,
    )
    return replace(change, replaced=frozenset(affected_partitions), based_on=version)


def stage_key_replacement(
    store: TableStore, table: Table, keys_df: DataFrame, rows: DataFrame
) -> StagedChange:
    """Stage ``rows`` to replace all rows matching ``keys_df``. Keys must be distinct and determine the partition."""
    version = store.version(table.name)
    key_batch = KeyedBatch.of(keys_df, keys_df.columns, table.partition).screened()
    existing_df = store.read(table.name, key_batch.partitions)
    retained_df = key_batch.applied_to(
        existing_df,
        partial(lookup, on=keys_df.columns, how="left_anti", nulls_match=True),
    )
    change = store.stage(table, retained_df.union(table.conform(rows)), clustered=True)
    return replace(change, replaced=key_batch.partitions, based_on=version)


def filter_new_rows(store: TableStore, table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows whose natural key is not in the table, including duplicates.

    Only the key columns of the partitions that ``rows`` belong to are scanned. Input that is too large to broadcast
    is not shuffled; it is joined only to the existing keys that pass its Bloom filter.
    """
    key_columns = table.natural_key
    incoming = KeyedBatch.of(rows, key_columns, table.partition)
    existing_keys_df = store.read(table.name, incoming.partitions).select(*key_columns)
    if incoming.candidates(existing_keys_df).isEmpty():
        return incoming.rows
    incoming = incoming.screened()
    if incoming.screen:
        matched_df = KeyedBatch.of(
            incoming.candidates(existing_keys_df), key_columns
        ).matches(incoming.rows.select(*key_columns))
    else:
        matched_df = incoming.matches(existing_keys_df)
    return lookup(
        incoming.rows,
        checkpoint_and_broadcast_if_small(matched_df),
        key_columns,
        "left_anti",
        nulls_match=True,
    )


def highest_id(rows: DataFrame, table: Table) -> int:
    """Return the maximum surrogate key in ``rows``, or 0 if there is none."""
    return rows.agg(F.max(table.id_column)).first()[0] or 0
