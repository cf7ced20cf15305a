"""Create, query and audit the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.operators.constraints import flag_violations, list_violations
from yardmark.schemas import WAREHOUSE, Table
from yardmark.session import run_concurrently
from yardmark.sources.files import create_literal_df, table_path
from yardmark.sources.store import TableStore


def create_warehouse(
    store: TableStore, seed_data: Mapping[str, DataFrame] | None = None
) -> None:
    """Create any of the nine warehouse tables that are missing, populated from ``seed_data`` where provided.

    Existing tables keep their rows, so this is idempotent and safe to run before every job.
    """
    existing_tables = store.tables()
    tables_to_seed = {
        name: df
        for name, df in (seed_data or {}).items()
        if name not in existing_tables
    }
    seed_tasks = [
        partial(store.stage, WAREHOUSE[name], df) for name, df in tables_to_seed.items()
    ]
    store.commit(*run_concurrently(store.spark, seed_tasks))
    store.create(*WAREHOUSE.values())


def adopt_tables(store: TableStore, data_dir: str, tables: Sequence[Table]) -> None:
    """Register missing tables from a directory of Parquet exports. The files are never copied or modified."""
    existing_tables = store.tables()
    store.commit(
        *(
            store.stage_adoption(t, table_path(data_dir, t))
            for t in tables
            if t.name not in existing_tables
        )
    )


def describe_tables(store: TableStore, names: Sequence[str]) -> DataFrame:
    """Return each table's name, columns and row count, as read from the store."""
    tables = {name: store.read(name) for name in names}
    table_columns = [(name, ",".join(df.columns)) for name, df in tables.items()]
    row_labels = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("table_name")) for name, df in tables.items()),
    )
    return (
        create_literal_df(
            store.spark, table_columns, "table_name string, column_names string"
        )
        .join(row_labels.groupBy("table_name").count(), "table_name", "left")
        .selectExpr("table_name", "column_names", "coalesce(count, 0) AS row_count")
    )


def warehouse_query(
    store: TableStore,
    statement: str,
    params: Mapping[str, Any] | Sequence[Any] | None = None,
) -> DataFrame:
    """Register each table in the store as a temporary view of the same name and run a SQL statement.

    ``params`` are bound to ``:name`` or ``?`` markers and are never interpolated into the
    statement. Spark errors from an invalid statement propagate to the caller.
    """
    for name in store.tables():
        store.read(name).createOrReplaceTempView(name)
    bind_params = dict(params) if isinstance(params, Mapping) else list(params or ())
    return store.spark.sql(statement, args=bind_params or None)


def audit_warehouse(store: TableStore) -> DataFrame:
    """Return all constraint violations in the stored tables, such as foreign keys orphaned by an import."""

    def audit_table(table: Table) -> DataFrame:
        parent_keys = {
            column: store.read(parent).select(WAREHOUSE[parent].id_column).distinct()
            for column, parent in table.references.items()
        }
        required = [table.id_column, *table.required]
        flagged = flag_violations(
            store.read(table.name),
            required,
            table.max_lengths,
            parent_keys,
            [table.id_column],
        )
        return list_violations(flagged, table.name, table.id_column)

    existing_tables = store.tables()
    return reduce(
        DataFrame.union,
        (
            audit_table(table)
            for name, table in WAREHOUSE.items()
            if name in existing_tables
        ),
    )
