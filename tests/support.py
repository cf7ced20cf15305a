"""Test helpers for creating small DataFrames and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardmark.schemas import TOPIC_MESSAGES, Table

NOW = datetime(2023, 11, 14, 4)
NOON = datetime(2023, 11, 5, 12)


def create_df(
    spark: SparkSession,
    schema: Table | str,
    rows: Iterable[Mapping[str, Any] | Sequence[Any]] = (),
) -> DataFrame:
    """Create a DataFrame from mappings or sequences. Missing keys and omitted trailing values become null."""
    spark_schema = StructType.fromDDL(
        schema.ddl if isinstance(schema, Table) else schema
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    assert all(set(record) <= set(spark_schema.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_message(
    message_id: int, topic: str, payload: Any, received_at: datetime | None = None
) -> dict[str, Any]:
    """Build a ``TOPIC_MESSAGES`` row, serializing the payload to JSON unless it is a string or None.

    ``received_at`` defaults to ``message_id`` minutes after ``NOON``.
    """
    serialized_payload = (
        payload
        if payload is None or isinstance(payload, str)
        else json.dumps(payload, default=datetime.isoformat)
    )
    values = (
        message_id,
        topic,
        0,
        received_at or minutes_after_noon(message_id),
        serialized_payload,
    )
    return dict(zip(TOPIC_MESSAGES.columns, values))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def values_match(left: Any, right: Any, tolerance: float = 1e-9) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for entry in os.scandir(data_dir):
        if entry.name.endswith(".parquet"):
            path = f"{entry.path}/*.parquet" if entry.is_dir() else entry.path
            connection.read_parquet(path).create_view(
                entry.name.removesuffix(".parquet")
            )
    return connection


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]
