"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.llm.documents import text_or_empty

# Pickle task code by value, so executors need its third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` in batches of ``CHUNK_BYTES``, unless the session already configures a batch size.

    Spark's default batches reach 64 MiB, and a task holds several copies off-heap. The batch size is only
    read at execution time, so the config is left set on the session; it does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can decode the column."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def build_output_schema(df: DataFrame, key: str, extra_columns: str) -> str:
    """Build a DDL schema of ``key``, with its type in ``df``, followed by ``extra_columns``."""
    return f"{key} {df.schema[key].dataType.simpleString()}, {extra_columns}"


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``chunk_bytes`` of ``column`` each. Larger values stay intact."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // chunk_bytes
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``$TOKENIZER_DIR/<default_name>``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
