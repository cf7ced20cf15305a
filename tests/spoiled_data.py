"""Write a deliberately corrupted copy of a data directory. All changes are synthetic test data.

Injects nulls, values copied from other rows, edge-case and oversized strings, JSON fields of the wrong type,
duplicate deliveries, and skewed keys and timestamps that account for a third of a table.
"""

from __future__ import annotations

import json
import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from yardmark import schemas

# At-least-once feeds may contain duplicate rows; exactly-once inputs stay unique on their first column.
AT_LEAST_ONCE_TABLES = (
    schemas.UNIFIED_GAMES,
    schemas.STAT_FEED,
    schemas.STAT_LINES,
    schemas.TOPIC_MESSAGES,
)
EXACTLY_ONCE_TABLES = (
    *schemas.CORE_TABLES,
    schemas.RAW_PLAYER_FILES,
    schemas.RAW_GAME_FILES,
    schemas.PROVIDER_RESPONSES,
)

# Columns that must stay non-null, in addition to each table's first column and ``table.required``.
REQUIRED_COLUMNS = {
    schemas.RAW_PLAYER_FILES: ("source", "object_name", "landed_at", "content"),
    schemas.RAW_GAME_FILES: ("source", "object_name", "landed_at", "content"),
    schemas.PROVIDER_RESPONSES: ("source", "type", "fetched_at"),
    schemas.TOPIC_MESSAGES: ("topic", "partition_no", "received_at"),
}
SKEWED_COLUMNS = (
    "player_id",
    "name",
    "home_team_id",
    "landed_at",
    "fetched_at",
    "received_at",
)
JSON_COLUMNS = ("content", "body", "payload")

EDGE_CASE_TEXTS = ["", " ", "QB ", "🏈" * 10, "￿", "a/b*{c},=%20", "y" * 101]
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    0,
    False,
    True,
    [],
    {},
    "12",
    "0",
    "[]",
    "false",
    7,
    -3,
    2.5,
    [1, "a"],
    {"a": 1},
    "x" * 60,
]


def write_corrupted_copy(data_dir: str, output_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    for table in (*EXACTLY_ONCE_TABLES, *AT_LEAST_ONCE_TABLES):
        source_table = pq.read_table(f"{data_dir}/{table.name}.parquet")
        rows = list(
            {
                row[source_table.column_names[0]]: row
                for row in source_table.to_pylist()
            }.values()
        )
        required_columns = (*table.required, *REQUIRED_COLUMNS.get(table, ()))
        corrupted_rows = [
            _corrupt_row(row, rows, required_columns, rng) for row in rows
        ]
        if table in AT_LEAST_ONCE_TABLES:
            corrupted_rows += rng.choices(corrupted_rows, k=len(rows) // 20) + [
                corrupted_rows[-1]
            ] * (len(rows) // 2)
        rng.shuffle(corrupted_rows)
        pq.write_table(
            pa.Table.from_pylist(corrupted_rows, source_table.schema),
            output_dir / f"{table.name}.parquet",
        )


def _corrupt_row(
    row: dict, rows: list[dict], required_columns: tuple[str, ...], rng: random.Random
) -> dict:
    corrupted_row = dict(row)
    for column, value in list(row.items())[1:]:
        random_value = rng.random()
        if random_value < 0.03 and column not in required_columns:
            corrupted_row[column] = None
        elif random_value < 0.07:
            corrupted_row[column] = rng.choice(rows)[column]
        elif column in JSON_COLUMNS:
            corrupted_row[column] = _corrupt_json(value, rng)
        elif random_value < 0.09 and isinstance(value, str):
            corrupted_row[column] = rng.choice(EDGE_CASE_TEXTS)
        elif random_value > 2 / 3 and column in SKEWED_COLUMNS:
            corrupted_row[column] = rows[0][column]
    return corrupted_row


def _corrupt_json(text: str | None, rng: random.Random) -> str | None:
    def corrupt_value(value: Any) -> Any:
        if rng.random() < 0.015:
            return rng.choice(EDGE_CASE_JSON_VALUES)
        if isinstance(value, dict):
            return {
                key: corrupt_value(member)
                for key, member in value.items()
                if rng.random() > 0.01
            }
        return (
            [corrupt_value(element) for element in value]
            if isinstance(value, list)
            else value
        )

    try:
        return json.dumps(corrupt_value(json.loads(text or "")))
    except ValueError:
        return (
            "\n".join(_corrupt_json(line, rng) for line in text.split("\n"))
            if text and "\n" in text
            else text
        )
