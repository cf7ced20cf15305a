"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardmark.functions.values import all_not_null
from yardmark.session import checkpoint, checkpoint_with_summary

# Maximum measured, uncompressed size at which a join side is broadcast.
MEASURED_BROADCAST_BYTES = 64 << 20

# Keys per 64-bit Bloom filter word, giving a false positive rate of about 2%.
_KEYS_PER_WORD = 6
_BROADCAST_BYTES_PER_WORD = 32


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime and otherwise splits
    the skewed partitions of ``rows``. Skew handling requires the join to introduce both of its shuffles,
    which a plain equi-join does not if one side was just aggregated by the join key. Null-safe keys hash
    differently from plain keys, so joining on them always keeps skew handling available. Neither side is
    assumed to be small: even the teams table grows with the data.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        dimension = dimension.filter(all_not_null(*join_keys))
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join where both sides grow with the data, so neither is broadcast through the driver.

    Without the hint, Spark relies on an estimate based on compressed file sizes that ignores rows added by ``explode``.
    """
    return rows.hint("merge")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is absent from ``other``, treating nulls as equal."""
    return lookup(rows, other.select(*on).distinct(), on, "left_anti", nulls_match=True)


def total_bytes_sql(rows: DataFrame) -> str:
    """Return a SQL aggregate for the in-memory size of a DataFrame with no nested columns."""
    variable_sizes = (
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    fixed_size = f"{8 + 8 * len(rows.columns)}L"
    return f"coalesce(sum({' + '.join([fixed_size, *variable_sizes])}), 0)"


def can_broadcast(spark: SparkSession, measured_bytes: int) -> bool:
    """Return whether ``measured_bytes`` is within the broadcast limit and the session has broadcast joins enabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return measured_bytes <= MEASURED_BROADCAST_BYTES and not broadcast_disabled


def broadcast_if_small(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is small enough, and a shuffle join otherwise.

    Spark does not know the size of a checkpoint. Without a hint, it would find out only after starting to
    shuffle the other side of the join, which may be an entire fact table, or it would use the estimate
    that the checkpoint inherited and broadcast a DataFrame known to be too large.
    """
    return (
        F.broadcast(rows)
        if can_broadcast(rows.sparkSession, measured_bytes)
        else hint_shuffle_join(rows)
    )


def checkpoint_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, measure its size and broadcast it only if it fits the limit."""
    checkpointed, (size_bytes,) = checkpoint_with_summary(rows, total_bytes_sql(rows))
    return broadcast_if_small(checkpointed, size_bytes)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter for key sets too large to broadcast, used to prune most non-matching rows before a shuffle.

    Its size is capped at the broadcast limit. Further keys only add false positives, which the join resolves.
    """

    words: DataFrame
    passes: Column

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> KeyBloomFilter | None:
        """Build a null-safe Bloom filter sized for ``count`` keys, or return None if broadcasting is disabled."""
        num_words = max(
            min(
                count // _KEYS_PER_WORD,
                MEASURED_BROADCAST_BYTES // _BROADCAST_BYTES_PER_WORD,
            ),
            1,
        )
        if not can_broadcast(keys.sparkSession, num_words * _BROADCAST_BYTES_PER_WORD):
            return None
        cast_keys = ", ".join(
            f"try_cast(`{name}` AS {dtype})" for name, dtype in keys.dtypes
        )
        word_index = f"pmod(shiftright(xxhash64({cast_keys}), 24), {num_words})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({cast_keys}), {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
        words = checkpoint(
            keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
                F.expr(f"bit_or({bitmask}) AS _bits")
            )
        )
        return cls(
            F.broadcast(words),
            F.expr(f"_word = {word_index} AND (~_bits & ({bitmask})) = 0"),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        return rows.join(self.words, self.passes, "left_semi"), rows.join(
            self.words, self.passes, "left_anti"
        )
