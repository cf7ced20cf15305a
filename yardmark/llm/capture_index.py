"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its captures into bounded *runs* and splits them at shared range boundaries. All segments
of a key range are shuffled to one task, which merges them with a loser tree. The boundaries are full sort
keys, so the history of a heavily captured URL can span multiple ranges.

Every input row is indexed, including duplicates. A null URL has the same key as an empty one, null timestamps
sort first, and ties are broken by ``page_id`` and archive location. Empty input produces an empty index.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.llm.tasks import sanitize_text
from yardmark.llm.urls import url_key
from yardmark.operators.joins import lookup
from yardmark.operators.ranking import number_rows
from yardmark.session import materialize

T = TypeVar("T")

INDEX_COLUMNS = [
    "captured_at",
    "page_id",
    "url",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "archive",
    "offset",
    "length",
]

_NUMBERING_SCHEMA = "range_no long, position long, capture_no long, changed boolean"
_SAMPLES_PER_RANGE = 32


def capture_histories(
    records: DataFrame, run_rows: int = 100_000, range_rows: int = 200_000
) -> DataFrame:
    """Index the records from ``read_warc`` in order of URL key and capture time.

    Returns ``url_key``, the ``INDEX_COLUMNS``, the global ``position``, ``capture_no`` within the URL's
    history (both 1-based), and whether the payload ``changed`` since the previous capture. Each task
    holds a run of ``run_rows`` captures, or a range of about ``range_rows``, in memory.
    """
    entries = records.select(*INDEX_COLUMNS).withColumn(
        "url_key", url_key(sanitize_text("url"))
    )
    sort_cols = (
        F.unix_micros(F.expr("to_timestamp(concat(captured_at, 'Z'))")),
        F.col("page_id"),
        F.col("offset"),
    )
    hex_cols = (
        F.lpad(F.hex(column.cast("long").bitwiseXOR(-(1 << 63))), 16, "0")
        for column in sort_cols
    )
    sort_key = F.concat_ws(
        "\x00",
        "url_key",
        *(F.coalesce(column, F.lit("")) for column in hex_cols),
        "archive",
    )
    entries = materialize(entries.withColumn("sort_key", sort_key))
    bounds = _sample_range_boundaries(entries, range_rows)

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_run_by_range(run, bounds)
            for run in _generate_sorted_runs(batches, run_rows)
        )

    segments = entries.mapInArrow(
        partition_runs, f"range_no long, entries array<{entries.schema.simpleString()}>"
    )
    schema = (
        f"{entries.drop('sort_key').schema.toNullable().toDDL()}, {_NUMBERING_SCHEMA}"
    )
    merged = segments.groupBy("range_no").applyInArrow(_merge_range, schema)
    return _apply_range_offsets(materialize(merged)).select(
        "url_key", *INDEX_COLUMNS, "position", "capture_no", "changed"
    )


def merge_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Perform a stable k-way merge of sorted runs with a loser tree; ties go to the earlier run.

    Each internal node stores the loser of its comparison, so the next item from the winning run is
    compared only with the losers on its path to the root, one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next(run_index: int) -> tuple:
        return next(
            ((False, item, run_index) for item in iterators[run_index]),
            (True, None, run_index),
        )

    winners = [None] * n_runs + [read_next(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if n_runs else (True, None, 0)
    while not winner[0]:
        yield winner[1]
        winner = read_next(winner[2])
        node = (n_runs + winner[2]) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def _sample_range_boundaries(entries: DataFrame, range_rows: int) -> list[str]:
    """Sample sort keys that split the index into balanced ranges. They affect partitioning only, not the result."""
    n_rows = entries.count()
    n_ranges = max(
        math.ceil(n_rows / range_rows),
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sample = entries.select("sort_key").sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(n_rows, 1)), seed=1
    )
    ranked = number_rows(sample, ["sort_key"], "place")
    return sorted(
        row.sort_key
        for row in ranked.filter(F.col("place") % _SAMPLES_PER_RANGE == 0).collect()
    )


def _generate_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= run_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, run_rows).sort_by("sort_key")
            buffer = table.slice(run_rows).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer).sort_by("sort_key")


def _split_run_by_range(run: pa.Table, bounds: list[str]) -> pa.RecordBatch:
    """Split a sorted run into segments, returning one row per key range it has entries in."""
    ranges, starts = np.unique(
        [bisect_right(bounds, key) for key in run["sort_key"].to_pylist()],
        return_index=True,
    )
    offsets = pa.array([*starts, run.num_rows], pa.int32())
    entries = pa.ListArray.from_arrays(offsets, run.to_struct_array().combine_chunks())
    return pa.record_batch({"range_no": ranges, "entries": entries})


def _merge_range(segments: pa.Table) -> pa.Table:
    """Merge the segments of one range and number its captures relative to the start of that range."""
    entry_lists = segments["entries"].combine_chunks()
    entries = pa.Table.from_struct_array(entry_lists.flatten())
    keys = entries["sort_key"].to_pylist()
    offsets = np.cumsum([0, *entry_lists.value_lengths().to_pylist()])
    runs = [zip(keys[start:end], range(start, end)) for start, end in pairwise(offsets)]
    merged = entries.take(
        [row_index for _, row_index in merge_runs(runs)]
    ).drop_columns("sort_key")

    urls = merged["url_key"].to_numpy()
    digests = merged["payload_digest"].to_numpy()
    indices = np.arange(len(keys))
    is_first_capture = np.append(True, urls[1:] != urls[:-1])
    numbering_columns = {
        "range_no": np.full(len(keys), segments["range_no"][0].as_py()),
        "position": indices + 1,
        "capture_no": indices + 1 - np.maximum.accumulate(indices * is_first_capture),
        "changed": is_first_capture | np.append(True, digests[1:] != digests[:-1]),
    }
    return pa.table(
        {**dict(zip(merged.column_names, merged.columns)), **numbering_columns}
    )


def _apply_range_offsets(merged: DataFrame) -> DataFrame:
    """Convert per-range positions to global ones and continue URL histories across range boundaries.

    The window functions process only one row per range.
    """
    last_rows = merged.groupBy("range_no").agg(
        F.max(F.struct("position", "url_key", "capture_no", "payload_digest")).alias(
            "tail"
        )
    )
    range_window = Window.orderBy("range_no")
    cumulative_captures = F.sum("tail.capture_no").over(
        Window.partitionBy("tail.url_key").orderBy("range_no")
    )
    range_offsets = last_rows.withColumn("history", cumulative_captures).select(
        "range_no",
        (F.sum("tail.position").over(range_window) - F.col("tail.position")).alias(
            "earlier_rows"
        ),
        F.lag("history").over(range_window).alias("earlier_captures"),
        F.lag("tail").over(range_window).alias("before"),
    )
    same_url = "url_key <=> before.url_key"
    unchanged_at_boundary = (
        f"position = 1 AND {same_url} AND payload_digest <=> before.payload_digest"
    )
    return lookup(merged, range_offsets, "range_no").withColumns(
        {
            "position": F.expr("position + earlier_rows"),
            "capture_no": F.expr(f"capture_no + IF({same_url}, earlier_captures, 0)"),
            "changed": F.expr(f"changed AND NOT ({unchanged_at_boundary})"),
        }
    )
