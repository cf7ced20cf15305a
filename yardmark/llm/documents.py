"""Shared helpers for document operators: word splitting, row keys and joining findings to rows.

A document table must have ``doc_id`` and ``text``. Operators copy their inputs into their own columns,
so other column names cannot collide with them. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Findings are keyed by id and content hash, so rows with a null or duplicate id keep their own findings.
ROW_KEY = ["doc_id", "fingerprint"]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def fingerprint(*columns: str) -> Column:
    """Hash the columns that a finding depends on."""
    return F.xxhash64(*map(text_or_empty, columns))


def join_findings(docs: DataFrame, findings: DataFrame, *columns: str) -> DataFrame:
    """Left join ``docs`` (aliased ``doc``) to ``findings`` (aliased ``found``).

    ``findings`` has one narrow row per ``ROW_KEY``, fingerprinted over ``columns``. It is the build
    side of a shuffle hash join, so the document text is streamed and never sorted.
    """
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("found.doc_id"))
    same_content = fingerprint(*(f"doc.{name}" for name in columns)) == F.col(
        "found.fingerprint"
    )
    return docs.alias("doc").join(
        findings.hint("shuffle_hash").alias("found"), same_id & same_content, "left"
    )


def columns_with_text(docs: DataFrame, text: Column) -> list[Column]:
    """Return the ``doc.*`` columns of ``join_findings``, replacing ``text`` and updating ``n_chars`` if present."""
    doc_columns = {
        name: F.col(f"doc.`{name.replace('`', '``')}`") for name in docs.columns
    }
    overrides = {"text": text, "n_chars": F.length(text).cast("long")}
    return [
        overrides.get(name, column).alias(name) for name, column in doc_columns.items()
    ]
