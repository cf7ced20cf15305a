"""``MERGE``-style upserts for DataFrames: update rows matched by natural key and insert the rest with new ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.operators.joins import lookup
from yardmark.operators.sequences import first_and_last
from yardmark.schemas import Table

# New ids are allocated from this many interleaved sequences so that tasks can assign them independently.
ID_SERIES = 4096


def stamp_audit_columns(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add audit timestamps to incoming rows. Inserts keep both; updates apply only ``updated_at``."""
    return df.withColumns({"created_at": timestamp, "updated_at": timestamp})


def deduplicate_incoming(
    df: DataFrame, table: Table, order_by: Sequence[str], updates: Sequence[str]
) -> DataFrame:
    """Deduplicate by natural key, as if each key's rows were upserted one at a time, sorted by ``order_by``.

    The ``updates`` columns and ``updated_at`` come from the key's last row, and all others from its first.
    """
    update_cols = [*updates, "updated_at"]
    insert_only_cols = [
        name
        for name in df.columns
        if name in table.columns and name not in (*table.natural_key, *update_cols)
    ]
    return first_and_last(
        df, table.natural_key, order_by, insert_only_cols, update_cols
    )


def assign_surrogate_keys(
    df: DataFrame, keys: Sequence[str], id_col: str, max_id: int
) -> DataFrame:
    """Assign unique ids greater than ``max_id`` to rows with distinct ``keys``.

    Like a database sequence, the ids can have gaps. They depend only on the set of keys, so they are
    deterministic across task retries and repartitioning.
    """
    keys_sql = ", ".join(f"`{key}`" for key in keys)
    sequence_id = f"pmod(xxhash64({keys_sql}), {ID_SERIES})"
    row_index = (
        f"row_number() OVER (PARTITION BY {sequence_id} ORDER BY {keys_sql}) - 1L"
    )
    return df.withColumn(
        id_col, F.expr(f"{max_id + 1}L + ({row_index}) * {ID_SERIES} + {sequence_id}")
    )


def apply_updates(
    stored: DataFrame,
    incoming: DataFrame,
    table: Table,
    updates: Sequence[str],
    keep_newer: bool = False,
) -> DataFrame:
    """Return all stored rows, overwriting the ``updates`` columns and ``updated_at`` where an incoming key matches.

    With ``keep_newer``, a stored row with a later ``updated_at`` than the incoming row is left unchanged.
    """
    update_cols = [*updates, "updated_at"]
    changes = incoming.select(*table.natural_key, F.struct(*update_cols).alias("_new"))
    joined = lookup(stored, changes, table.natural_key, "left", nulls_match=True)
    keep_stored = "_new IS NULL" + " OR updated_at > _new.updated_at" * keep_newer
    update_exprs = {
        name: F.expr(f"IF({keep_stored}, `{name}`, _new.`{name}`)")
        for name in update_cols
    }
    return joined.withColumns(update_exprs).drop("_new")


def prepare_inserts(unmatched_df: DataFrame, table: Table, max_id: int) -> DataFrame:
    """Assign surrogate keys to unmatched incoming rows and conform them to the table schema."""
    return table.conform(
        assign_surrogate_keys(unmatched_df, table.natural_key, table.id_column, max_id)
    )
