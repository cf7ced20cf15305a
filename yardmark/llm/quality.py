"""Quality filtering using per-document text metrics and per-host boilerplate removal.

A line that appears in many documents of one host is that host's boilerplate. It is removed, and documents
with too little remaining text are rejected. Only built-in Spark functions are used.

Null and empty texts have no words and fail the base rules. Every input row is evaluated separately, but
exact duplicates, including repeated rows, count as one document per host, so a frequently fetched page
is not mistaken for boilerplate. Texts are never truncated. Empty input produces an
empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    columns_with_text,
    fingerprint,
    let_bind,
    text_or_empty,
    join_findings,
    words,
)
from yardmark.llm.lines import (
    count_lines,
    aggregate_line_removals,
    hash_lines,
    remove_lines,
)
from yardmark.operators.joins import lookup

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams. A line is boilerplate if it appears in more than
    ``max_line_documents`` documents of a host, regardless of host size. A document is flagged as ``depleted`` if
    boilerplate removal leaves fewer than ``min_words`` words, or less than ``min_share_left`` of its words.

    To remove only site-wide boilerplate, set ``max_line_share``: a line must then also appear
    in more than that fraction of its host's documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 3
    max_line_share: float | None = None
    min_share_left: float = 0.3


def assess_quality(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row.

    Returns ``doc_id``, the fields of ``base_measures``, ``base_failed``, ``kept``, ``n_boilerplate_lines``,
    ``n_boilerplate_words`` and ``depleted``. No text is shuffled.
    """
    doc_metrics = docs.select(
        "doc_id",
        fingerprint("text", host_column).alias("fingerprint"),
        base_measures(text_or_empty()).alias("base"),
    )
    joined = lookup(
        doc_metrics,
        _find_host_boilerplate(docs, host_column, rules),
        ROW_KEY,
        "left",
        nulls_match=True,
    )
    metrics = F.col("base")
    n_removed_words = F.col("cut_words")
    return joined.select(
        "doc_id",
        "base.*",
        _fails_base(metrics, rules).alias("base_failed"),
        _passes_quality_rules(metrics, n_removed_words, rules).alias("kept"),
        count_lines(F.col("cut_lines")).alias("n_boilerplate_lines"),
        F.coalesce(n_removed_words, F.lit(0)).alias("n_boilerplate_words"),
        _is_too_short_after_cleaning(metrics, n_removed_words, rules).alias("depleted"),
    )


def apply_quality_rules(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns preserved and host boilerplate removed."""
    joined = join_findings(
        docs, _find_host_boilerplate(docs, host_column, rules), "text", host_column
    )
    passes_rules = let_bind(
        base_measures(text_or_empty("doc.text")),
        lambda metrics: _passes_quality_rules(metrics, F.col("found.cut_words"), rules),
    )
    cleaned_text = remove_lines(F.col("doc.text"), F.col("found.cut_lines"))
    return joined.filter(passes_rules).select(*columns_with_text(docs, cleaned_text))


def base_measures(text: Column) -> Column:
    """Return a struct of base quality metrics for a non-null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by an n-gram of
    ``REPEAT_WINDOW`` words that occurs at least twice, including its first occurrence).
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let_bind(lines, _n_repeats),
            "n_repeat_words": _n_repeat_words(tokens),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let_bind(words(text), build_metrics)


def _n_repeats(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _n_repeat_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes and short-circuit to 0; only the rest sort the actual n-grams.
    """
    starts = F.sequence(F.lit(1), F.size(tokens) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(tokens, start, REPEAT_WINDOW)

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.array_join(get_ngram(start), " ").alias("text"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        lengths = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                F.get(repeat_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    return (
        F.when(F.size(tokens) <= REPEAT_WINDOW, 0)
        .when(let_bind(hashes, _n_repeats) == 0, 0)
        .otherwise(
            let_bind(
                let_bind(
                    F.sort_array(F.transform(starts, build_ngram_struct)),
                    find_repeat_starts,
                ),
                count_covered_words,
            )
        )
    )


def _find_host_boilerplate(
    docs: DataFrame, host_column: str, rules: QualityRules
) -> DataFrame:
    """Find the boilerplate lines to remove from each document.

    Distinct counts partition by document first, so a hot host or line does not cause skew.
    """
    lines = hash_lines(docs, host_column)
    line_counts = lines.groupBy("site", "line_hash").agg(
        F.count_distinct("fingerprint").alias("documents")
    )
    frequent_lines = line_counts.filter(F.col("documents") > rules.max_line_documents)
    if rules.max_line_share is not None:
        host_counts = lines.groupBy("site").agg(
            F.count_distinct("fingerprint").alias("host_documents")
        )
        is_site_wide = (
            F.col("documents") > F.col("host_documents") * rules.max_line_share
        )
        frequent_lines = lookup(frequent_lines, host_counts, "site").filter(
            is_site_wide
        )
    return aggregate_line_removals(
        lookup(lines, frequent_lines, ["site", "line_hash"], "left_semi")
    )


def _fails_base(metrics: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    return (metrics["n_words"] < rules.min_words) | is_repetitive


def _is_too_short_after_cleaning(
    metrics: Column, n_removed_words: Column, rules: QualityRules
) -> Column:
    n_remaining = metrics["n_words"] - n_removed_words
    return n_removed_words.isNotNull() & (
        (n_remaining < rules.min_words)
        | (n_remaining < metrics["n_words"] * rules.min_share_left)
    )


def _passes_quality_rules(
    metrics: Column, n_removed_words: Column, rules: QualityRules
) -> Column:
    return ~(
        _fails_base(metrics, rules)
        | _is_too_short_after_cleaning(metrics, n_removed_words, rules)
    )
