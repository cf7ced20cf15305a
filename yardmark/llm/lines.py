"""Utilities for hashing the lines of a corpus and removing selected lines from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    fingerprint,
    let_bind,
    text_or_empty,
)
from yardmark.session import materialize

_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def hash_lines(docs: DataFrame, site_column: str) -> DataFrame:
    """Return a materialized DataFrame with one narrow row per line that contains a word.

    The columns are ``ROW_KEY`` (over text and site), ``site`` (a hash), ``line_no`` (zero-based),
    ``line_hash`` and ``n_words``. Case and whitespace are normalised before hashing.
    Documents with a null or empty site are treated as belonging to the same site.
    """
    keyed = docs.select(
        "doc_id",
        fingerprint("text", site_column).alias("fingerprint"),
        fingerprint(site_column).alias("site"),
        text_or_empty().alias("text"),
    )
    lines = keyed.select(
        *ROW_KEY, "site", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    normalised = lines.filter(F.col("line").rlike(WORD_PATTERN)).withColumn(
        "line", F.trim(F.regexp_replace(F.lower("line"), _IRREGULAR_SPACE, " "))
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    return materialize(
        normalised.withColumns(
            {"line_hash": F.xxhash64("line"), "n_words": n_spaces + 1}
        ).drop("line")
    )


def aggregate_line_removals(lines: DataFrame) -> DataFrame:
    """Aggregate ``hash_lines`` rows per document into ``cut_lines`` (line numbers) and ``cut_words`` (word count)."""
    removals = lines.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("line_no", "n_words")).alias("cuts")
    )
    n_removed_words = F.aggregate(
        "cuts.n_words", F.lit(0).cast("long"), lambda total, count: total + count
    )
    return removals.select(
        *ROW_KEY,
        F.col("cuts.line_no").alias("cut_lines"),
        n_removed_words.alias("cut_words"),
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text``, or return it unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let_bind(F.split(text, "\n"), join_remaining_lines)
    )


def count_lines(line_numbers: Column) -> Column:
    """Return the size of ``line_numbers``, or 0 if it is null."""
    return F.coalesce(F.array_size(line_numbers), F.lit(0)).cast("long")
