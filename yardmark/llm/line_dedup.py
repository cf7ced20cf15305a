"""Remove boilerplate lines that appear on many different sites, such as licences and cookie notices.

Each task builds a HyperLogLog sketch of the sites per line hash, and the aggregation merges those
sketches, so a line on millions of sites costs a kilobyte per task. Exact counts are computed only for lines
whose estimate is too close to the threshold to be reliable. Only built-in Spark functions are used.

Null texts and blank lines are preserved. Rows without a site count as one site, and neither duplicate
rows nor repeats within a site increase a line's site count. Every input row is cleaned independently,
regardless of its id or length. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.llm.documents import WORD_PATTERN, columns_with_text, join_findings
from yardmark.llm.lines import (
    count_lines,
    aggregate_line_removals,
    hash_lines,
    remove_lines,
)
from yardmark.operators.joins import lookup
from yardmark.session import materialize


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. A line on at least ``min_sites`` distinct sites is boilerplate.

    Sketches have ``2 ** sketch_bits`` registers, and an estimate within ``standard_errors`` of the
    threshold is replaced by an exact count. With ``spare_first``, each line is kept in the document with the
    lowest ``doc_id`` that contains it, so an article copied by many sites is not removed from all of them.
    """

    min_sites: int = 8
    sketch_bits: int = 10
    standard_errors: float = 6.0
    spare_first: bool = False

    @property
    def margin(self) -> int:
        return math.ceil(
            self.min_sites
            * self.standard_errors
            * 1.04
            / math.sqrt(2**self.sketch_bits)
        )


def dedup_lines(
    docs: DataFrame, site_column: str = "source", rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, ``n_removed_lines`` and ``n_removed_words`` for each row."""
    return _join_line_removals(docs, site_column, rule).select(
        "doc.doc_id",
        _cleaned_text().alias("text"),
        count_lines(F.col("found.cut_lines")).alias("n_removed_lines"),
        F.coalesce("found.cut_words", F.lit(0)).alias("n_removed_words"),
    )


def apply_line_dedup(
    docs: DataFrame, site_column: str = "source", rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove boilerplate lines, preserving all columns and dropping rows whose words were all removed."""
    joined = _join_line_removals(docs, site_column, rule)
    text = _cleaned_text()
    return joined.filter(
        F.col("found.cut_lines").isNull() | text.rlike(WORD_PATTERN)
    ).select(*columns_with_text(docs, text))


def find_boilerplate_lines(
    lines: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Find the boilerplate lines in the output of ``hash_lines``.

    Returns ``line_hash``, ``first_doc_id``, ``n_sites`` and ``is_exact``.
    """
    approx_counts = lines.groupBy("line_hash").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", rule.sketch_bits)).alias(
            "n_sites"
        ),
    )
    candidates = materialize(
        approx_counts.filter(F.col("n_sites") >= rule.min_sites - rule.margin)
    )
    is_above_margin = F.col("n_sites") > rule.min_sites + rule.margin
    exact_counts = (
        lookup(lines, candidates.filter(~is_above_margin), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.count_distinct("site").alias("n_sites"),
        )
        .filter(F.col("n_sites") >= rule.min_sites)
    )
    accepted_estimates = candidates.filter(is_above_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return accepted_estimates.unionByName(
        exact_counts.withColumn("is_exact", F.lit(True))
    )


def _join_line_removals(
    docs: DataFrame, site_column: str, rule: LineDedupRule
) -> DataFrame:
    lines = hash_lines(docs, site_column)
    lines_to_remove = lookup(lines, find_boilerplate_lines(lines, rule), "line_hash")
    if rule.spare_first:
        lines_to_remove = lines_to_remove.filter(
            ~F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
        )
    return join_findings(
        docs, aggregate_line_removals(lines_to_remove), "text", site_column
    )


def _cleaned_text() -> Column:
    return remove_lines(F.col("doc.text"), F.col("found.cut_lines"))
