"""Test helpers for generating synthetic text and small document DataFrames."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Synthetic tokenizer edge cases: unusual whitespace, control characters, mixed scripts, special tokens and new code points.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\n",
    "a  b   c    d" + " " * 40 + "e ",
    " leading\tand trailing \r\n",
    "it's we're I'LL 'tis ''s 's'd '  'll'",
    "<s> <unk></s> <0x0A> <|endoftext|>",
    "a <|endoftext|><|endoftext|> b  <|endoftext|>'s <|endoftext",
    "|> ▁under ▁▁ scores▁",
    "naïve Ünïcode ﬁ İ ß 日本語のテキスト 한국어 العربية 👩‍👩‍👧‍👦",
    "\x00\x01\x1c\x1f\x7f\x85\xa0  ﻿�",
    "a՘b a꟱b 1\U00011de0 \U0010ffff \U000e0041 x\U000323b0",
    "1,234.50 ½ ²³ ٣٤ 1e-9 ...!!! -----" + "=" * 200,
    "a" * 5000 + " " + "ab" * 3000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwz", k=6)) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def create_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    common_columns = ["fingerprint", "doc", "found", "row", "kept", "a.b"]
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in [*common_columns, *extra_columns])
    )


def read_sample_rows(data_root: str, table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_root}/{scale}/{table}.parquet").to_pylist()
