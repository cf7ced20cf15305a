"""Render chat logs for training, dropping conversations that are prefixes of longer ones.

A service that logs the full history on every request stores a conversation once per turn. A rolling
hash over the turns identifies each prefix, and an anti-join keeps only the conversations that no other
conversation extends. Only built-in Spark functions are used.

Logs must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turn numbers are
used only for ordering: nulls sort last, and ties are broken by a hash of role and text. Duplicate rows
count once. A null role becomes ``unknown``, null text is treated as empty, and rows with a null ``conv_id``
form one conversation. Text is never truncated. Empty input produces an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardmark.llm.documents import text_or_empty
from yardmark.operators.joins import (
    lookup,
    checkpoint_and_broadcast_if_small,
    null_safe_anti_join,
)
from yardmark.session import materialize

_TURN_KEY = ["conv_id", "turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    logs: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the lowest id among duplicates.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text``, ``trained_spans`` and
    ``has_markers``. Each conversation is one row (part 0) unless it exceeds ``part_turns`` turns. Longer
    ones are split so that no task has to hold a whole conversation; concatenating the parts in order gives
    the full text. ``trained_spans`` holds the ``[start, end)`` code point offsets, within the part, of the
    trained role's replies including their closing markers. ``has_markers`` flags parts in which a turn
    contains the template's own markers.
    """
    turns = logs.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn(
        "digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    )
    prefixes = materialize(_compute_prefix_hashes(turns))
    part = F.expr(f"(position - 1) div {part_turns}").alias("part")
    retained_parts = lookup(
        prefixes.select("conv_id", part).distinct(),
        _find_maximal_conversations(prefixes),
        "conv_id",
        nulls_match=True,
    )

    # Few turns fall beyond the first part, so the text is usually shuffled only once, for the aggregation.
    later_parts = checkpoint_and_broadcast_if_small(
        prefixes.select(*_TURN_KEY, part).filter("part > 0")
    )
    key = F.struct("conv_id", F.coalesce("part", F.lit(0)).alias("part")).alias("key")
    sorted_turns = F.sort_array(
        F.collect_set(
            F.struct(F.isnull("turn").alias("last"), "turn", "digest", "role", "text")
        )
    )
    parts = (
        lookup(turns, later_parts, _TURN_KEY, "left", nulls_match=True)
        .groupBy(key)
        .agg(sorted_turns.alias("turns"))
    )
    return _render_parts(
        parts.join(retained_parts.select(key, "n_copies").hint("shuffle_hash"), "key"),
        template,
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each turn's 1-based ``position`` and its exclusive (``before``) and inclusive (``through``) prefix hashes.

    A prefix hash is the sum of 96-bit hashes of each turn's position and digest. The sums are computed per
    block, a balanced range partition of all turns, so a very long conversation is spread over many tasks
    regardless of how its turns are numbered.
    """
    partitioned = (
        turns.select(*_TURN_KEY)
        .distinct()
        .repartitionByRange("conv_id", F.asc_nulls_last("turn"), "digest")
    )
    keys = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    numbered = materialize(_with_running_sum(keys, F.lit(1), "position"))
    turn_hash = F.xxhash64("position", "digest").cast("decimal(19,0)") * (
        1 << 32
    ) + F.hash("position", "digest")
    hashed = _with_running_sum(numbered, turn_hash, "through")
    return hashed.select(
        *_TURN_KEY,
        "position",
        (F.col("through") - turn_hash).alias("before"),
        "through",
    )


def _with_running_sum(turns: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add a running sum of ``value`` per conversation: the total of earlier blocks plus the sum within the block."""
    block_key = ["conv_id", "block"]
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    block_window = Window.partitionBy(*block_key).orderBy(
        F.asc_nulls_last("turn"), "digest"
    )
    totals = turns.groupBy(*block_key).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *block_key, (F.sum("total").over(conv_window) - F.col("total")).alias("carried")
    )
    summed = lookup(
        turns.withColumn(output_col, F.sum(value).over(block_window)),
        offsets,
        block_key,
        nulls_match=True,
    )
    return summed.withColumn(output_col, F.col(output_col) + F.col("carried")).drop(
        "carried"
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Both sides of the anti-join are deduplicated by hash.
    """
    conv_hashes = prefixes.groupBy("conv_id").agg(
        F.max_by("through", "position").alias("prefix")
    )
    deduplicated = conv_hashes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return null_safe_anti_join(
        deduplicated, prefixes.select(F.col("before").alias("prefix")), ["prefix"]
    ).drop("prefix")


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.opening), turn["role"], F.lit(template.separator)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.closing))

    def append_span(spans: Column, turn: Column) -> Column:
        start = F.coalesce(
            F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)
        ) + F.length(render_header(turn))
        return F.array_append(
            spans,
            F.struct(
                start.alias("start"), (start + F.length(render_body(turn))).alias("end")
            ),
        )

    def contains_marker(turn: Column) -> Column:
        markers = F.lit(
            [
                marker
                for marker in (template.opening.strip(), template.closing.strip())
                if marker
            ]
        )
        return F.exists(
            markers,
            lambda marker: F.concat(turn["role"], turn["text"]).contains(marker),
        )

    spans = F.aggregate(
        "turns", F.array().cast("array<struct<start:long, end:long>>"), append_span
    )
    return parts.select(
        "key.*",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(
            F.transform(
                "turns", lambda turn: F.concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        F.filter(
            spans,
            lambda _, index: F.col("turns")[index]["role"] == template.trained_role,
        ).alias("trained_spans"),
        F.exists("turns", contains_marker).alias("has_markers"),
    )
