"""Detect benchmark questions in documents, even when their numbers, names and units have been changed.

Both sides are normalized to *templates*: lowercase tokens without punctuation, in which every number,
name and unit is a typed slot. Sliding windows over the templates are hashed and joined. Windows that align
an item with the same offset in a document must then bind their slots consistently: each item value always
maps to the same document value, and distinct names stay distinct. Verbatim matches always count. A window
that is mostly slots counts only as a verbatim match, because its template would match every numeric table
in the corpus. Only built-in Spark functions are used.

Text with arithmetic or comparison operators between numbers is tokenized a second time, with the operators
as literal tokens. This detects a bare formula with different numbers, while a copy stripped of its operators
still matches.

Null and empty texts never match, on either side. Each document row is evaluated independently, regardless
of its id or length, and duplicate benchmark rows count once. With an empty benchmark all documents are
clean, and an empty document table produces an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.llm.documents import ROW_KEY, fingerprint, text_or_empty, join_findings
from yardmark.operators.joins import lookup
from yardmark.session import materialize

# Words that fill a number slot, like digits.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()

# Units of length, weight, volume, time, speed and money, and proportions.
UNITS = """
    mm cm km inch inches foot feet yard yards mile miles meter meters metre metres centimeter centimeters
    kilometer kilometers kilometre kilometres mg kg gram grams kilogram kilograms ounce ounces pound pounds
    lb lbs ton tons ml liter liters litre litres gallon gallons cup cups seconds minute minutes hour hours
    day days week weeks month months year years mph kph cent cents dollar dollars euro euros $ € £ ¥
    percent % degree degrees
""".split()

# Words that are capitalized because they start a sentence. Any other capitalized word is treated as a name.
SENTENCE_OPENERS = """
    after all an and are as at before but by calculate can did do does during each every find for from given
    how if in is it its let my no not of on our so some suppose that the their then there these they this
    those to was we were what when where which while who why with you your
""".split()

# Pronouns that change with a name. They share a placeholder but are not slots: "her" maps to both "him" and "his".
PRONOUNS = "he she him her his hers himself herself".split()

# Arithmetic and comparison operators.
MATH_OPERATORS = "** <= >= == != + - * / ^ = < > ≤ ≥ ≠ × ÷ −".split()

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

_CAPITAL_MARK = "\x01"
_CAPITAL_PATTERN = r"\p{Lu}(?<!\p{L}.)(?=\p{Ll})"
# Matches a kana or Han character, a word, a number with its separators, or a unit symbol.
_TOKEN_PATTERN = (
    r"[぀-ヿ一-鿿]|\x01?[\p{L}\p{M}]+|[0-9]+(?:,[0-9]{3})*+(?:\.[0-9]+)?|[$€£¥%]"
)
_ANY_OPERATOR_PATTERN = "|".join(map(re.escape, MATH_OPERATORS))
# Matches an operator between two numbers, which may be parenthesized, negative or currency amounts.
# Horizontal rules and bullets do not match.
_OPERATOR_PATTERN = rf"(?=[-+*/^=<>!≤≥≠×÷−])(?<=[0-9)%]\s{{0,8}})(?:{_ANY_OPERATOR_PATTERN})(?=[\s($€£¥]*+[-−]?[0-9])"

# Maximum rows (two longs each) in the Bloom filter that prunes nearly all windows before the join.
_BLOOM_FILTER_BLOCKS = 1 << 20


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` of the item's tokens, or a
    ``min_coverage`` fraction of them. An item shorter than ``window`` is a single window; one with fewer
    than ``min_item_tokens`` tokens is ignored as too common a phrase. Operators occupy a position in a
    window but do not count towards these thresholds.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_item_tokens: int = 4


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Check every document against a ``benchmark`` with ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``contaminated``, the sorted matching ``item_ids``, their maximum ``coverage``,
    and whether any was ``reparameterised``, i.e. matched with different slot values.
    """
    doc_keys = docs.select("doc_id", fingerprint("text").alias("fingerprint"))
    return lookup(
        doc_keys,
        _find_contamination(docs, benchmark, rule),
        ROW_KEY,
        "left",
        nulls_match=True,
    ).select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that contain no ``benchmark`` item, unchanged."""
    joined = join_findings(docs, _find_contamination(docs, benchmark, rule), "text")
    return joined.filter(F.col("found.coverage").isNull()).select("doc.*")


def tokenize(text: Column, pattern: str = _TOKEN_PATTERN) -> Column:
    """Split text into lowercase tokens, prefixing those that were capitalized with ``_CAPITAL_MARK``."""
    marked = F.lower(F.regexp_replace(text, _CAPITAL_PATTERN, _CAPITAL_MARK + "$0"))
    return F.regexp_extract_all(
        F.replace(marked, F.lit("ß"), F.lit("ss")), F.lit(pattern), 0
    )


def build_template(tokens: Column) -> Column:
    """Replace every number, name, unit and gendered pronoun with a typed placeholder."""

    def mark_capitalized(vocabulary: list[str]) -> list[str]:
        return [_CAPITAL_MARK + word for word in vocabulary]

    def normalize_token(token: Column) -> Column:
        opener_or_name = F.when(
            token.isin(mark_capitalized(SENTENCE_OPENERS)), F.substr(token, F.lit(2))
        ).otherwise(NAME)
        return (
            F.when(
                ((token < ":") & (token >= "0"))
                | token.isin(NUMBER_WORDS + mark_capitalized(NUMBER_WORDS)),
                NUMBER,
            )
            .when(token.isin(UNITS + mark_capitalized(UNITS)), UNIT)
            .when(token.isin(PRONOUNS + mark_capitalized(PRONOUNS)), PRONOUN)
            .when(token.startswith(_CAPITAL_MARK), opener_or_name)
            .otherwise(token)
        )

    return F.transform(tokens, normalize_token)


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per contaminated ``ROW_KEY``. Items with identical text are deduplicated before matching."""
    item_windows = materialize(_item_windows(benchmark, rule))
    widths, has_operators = item_windows.agg(
        F.collect_set("width"), F.bool_or("item.signed")
    ).first()
    doc_windows = _document_windows(docs, widths or [rule.window], bool(has_operators))
    prefiltered = _with_window_hash(
        _apply_bloom_filter(doc_windows, item_windows, "template_hash")
    )
    candidates = _apply_bloom_filter(prefiltered, item_windows, "window_hash").select(
        *ROW_KEY, "start", "window_hash", "wording"
    )
    matches = lookup(candidates, item_windows, "window_hash")
    item_coverage = (
        _filter_consistent_windows(matches)
        .withColumn("place", F.explode("places"))
        .groupBy(*ROW_KEY, "item")
        .agg(
            F.size(F.collect_set("place")).alias("covered"),
            F.bool_or(~F.col("verbatim")).alias("reparameterised"),
        )
        .withColumn("coverage", F.col("covered") / F.col("item.n_tokens"))
    )
    leaked = item_coverage.filter(
        (F.col("covered") >= rule.min_tokens) | (F.col("coverage") >= rule.min_coverage)
    )
    item_ids = benchmark.select(
        fingerprint("text").alias("item_fingerprint"), "item_id"
    ).distinct()
    with_ids = lookup(
        leaked.withColumn("item_fingerprint", F.col("item.fingerprint")),
        item_ids,
        "item_fingerprint",
    )
    return with_ids.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )


def _item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return all windows of each benchmark item, in both its original case and lowercase.

    The lowercase variant is needed because names cannot be detected in an all-lowercase or all-uppercase copy.
    """
    case_variants = benchmark.select(
        fingerprint("text").alias("fingerprint"),
        F.explode(F.array(text_or_empty(), F.lower(text_or_empty()))).alias("text"),
    )
    items = _with_template(case_variants, with_signs=True).withColumns(
        {
            "width": F.least(F.size("tokens"), F.lit(rule.window)),
            "n_tokens": F.size(_remove_operators(F.col("tokens"))),
        }
    )
    windows = _with_window_hash(_explode_windows(items)).filter(
        F.col("n_tokens") >= min(rule.min_item_tokens, rule.window)
    )
    positions = F.transform(
        "kinds",
        lambda kind, index: F.when(~kind.isin(MATH_OPERATORS), F.col("start") + index),
    )
    return windows.select(
        F.struct("fingerprint", "n_tokens", "signed").alias("item"),
        F.col("start").alias("item_start"),
        F.array_compact(positions).alias("places"),
        "width",
        "template_hash",
        "window_hash",
        "kinds",
        F.col("wording").alias("item_wording"),
    ).distinct()


def _document_windows(
    docs: DataFrame, widths: list[int], with_signs: bool
) -> DataFrame:
    texts = docs.select(
        "doc_id",
        fingerprint("text").alias("fingerprint"),
        text_or_empty().alias("text"),
    )
    templates = _with_template(texts, with_signs).withColumn(
        "width", F.explode(F.lit(sorted(widths)))
    )
    return _explode_windows(templates).select(
        *ROW_KEY, "start", "template_hash", "kinds", "wording"
    )


def _with_template(texts: DataFrame, with_signs: bool) -> DataFrame:
    """Add ``tokens`` and ``template`` columns, with one row per tokenization of each text.

    If ``with_signs`` is set, a text containing operators gets a second, ``signed`` row that keeps them.
    """
    text, keep_operators = F.col("text"), F.lit(False)
    if with_signs:
        keep_operators = F.explode(
            F.when(text.rlike(_OPERATOR_PATTERN), F.lit([False, True])).otherwise(
                F.lit([False])
            )
        )
    tokens_with_operators = tokenize(
        F.translate(text, "×÷−", "*/-"), f"{_TOKEN_PATTERN}|{_OPERATOR_PATTERN}"
    )
    return (
        texts.withColumn("signed", keep_operators)
        .withColumn(
            "tokens",
            F.when(F.col("signed"), tokens_with_operators).otherwise(tokenize(text)),
        )
        .withColumn("template", build_template(F.col("tokens")))
    )


def _remove_operators(tokens: Column) -> Column:
    return F.filter(tokens, lambda token: ~token.isin(MATH_OPERATORS))


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Return one row per ``width``-token window: its ``start``, ``kinds``, ``template_hash`` and actual ``wording``."""
    start, width = F.col("start"), F.col("width")
    last_start = F.size("tokens") - width + 1
    return templates.withColumn(
        "start", F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    ).withColumns(
        {
            "kinds": F.slice("template", start, width),
            "template_hash": F.xxhash64(F.slice("template", start, width), "signed"),
            "wording": F.replace(
                F.array_join(F.slice("tokens", start, width), " "), F.lit(_CAPITAL_MARK)
            ),
        }
    )


def _with_window_hash(windows: DataFrame) -> DataFrame:
    """Add the join key: the template hash, combined with ``wording`` if over two thirds of the tokens are slots.

    In windows with adjacent numbers, as in a table of dates or scores, operators count as slots.
    """
    literals = reduce(F.array_remove, (NUMBER, NAME, UNIT), F.col("kinds"))
    is_table = F.array_join("kinds", " ").rlike(
        f"{NUMBER} (?:(?:{NAME}|{UNIT}) )*{NUMBER}"
    )
    literals = F.when(
        is_table, reduce(F.array_remove, MATH_OPERATORS, literals)
    ).otherwise(literals)
    verbatim_hash = F.when(
        3 * F.size(literals) < F.size("kinds"), F.xxhash64("template_hash", "wording")
    )
    return windows.withColumn(
        "window_hash", verbatim_hash.otherwise(F.col("template_hash"))
    )


def _apply_bloom_filter(
    doc_windows: DataFrame, item_windows: DataFrame, hash_col: str
) -> DataFrame:
    """Prune document windows whose ``hash_col`` value appears in no item, before any shuffle.

    Uses a blocked Bloom filter stored as a table: each hash selects a block and three of its 64 bits. Its
    size is bounded regardless of the benchmark size, so it can always be broadcast.
    """
    block_id = F.col(hash_col).bitwiseAND(_BLOOM_FILTER_BLOCKS - 1)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = item_windows.groupBy(block_id.alias("cell")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (block_id == F.col("cell")) & (
        mask.bitwiseAND(F.bitwise_not("bits")) == 0
    )
    return doc_windows.join(F.broadcast(bloom_filter), might_contain).drop(
        "cell", "bits"
    )


def _filter_consistent_windows(matches: DataFrame) -> DataFrame:
    """Keep matching windows that are verbatim or belong to an alignment with consistent slot bindings.

    An alignment is one item at one offset in one document, so its size is bounded by the item's window count.
    """
    token_pairs = F.arrays_zip(
        F.col("kinds").alias("kind"),
        F.split("item_wording", " ").alias("old"),
        F.split("wording", " ").alias("new"),
    )
    slots = F.transform(
        F.filter(token_pairs, lambda pair: pair["kind"].isin(NUMBER, NAME, UNIT)),
        _singularize_unit,
    )
    windows = matches.withColumns(
        {"verbatim": F.col("wording") == F.col("item_wording"), "slots": slots}
    )
    alignments = windows.groupBy(
        *ROW_KEY, "item", (F.col("start") - F.col("item_start")).alias("offset")
    ).agg(
        F.collect_set(F.struct("places", "verbatim")).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("bindings"),
    )
    name_bindings = F.filter("bindings", lambda binding: binding["kind"] == NAME)
    is_consistent = _all_distinct(F.col("bindings.old")) & _all_distinct(
        name_bindings["new"]
    )
    valid_windows = F.when(is_consistent, F.col("windows")).otherwise(
        F.filter("windows", lambda window: window["verbatim"])
    )
    return alignments.select(*ROW_KEY, "item", F.inline(valid_windows))


def _singularize_unit(slot: Column) -> Column:
    """Strip the trailing "s" from a unit slot's values so that "mile" and "miles" compare equal."""
    values = (
        F.when(slot["kind"] == UNIT, F.regexp_replace(slot[field], "s$", ""))
        .otherwise(slot[field])
        .alias(field)
        for field in ("old", "new")
    )
    return F.struct(slot["kind"].alias("kind"), *values)


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)
