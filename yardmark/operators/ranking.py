"""Top-k, row numbers, ranks and quantiles without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardmark.operators.joins import broadcast_if_small, lookup, total_bytes_sql
from yardmark.session import checkpoint, checkpoint_with_summary

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def top_rows(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank`` column. Only each task's local top ``k`` rows are merged."""
    top_k = rows.orderBy(*order).limit(k)
    return top_k.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_rows_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a leading ``rank`` column.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle.
    For larger ``k``, this function does the same by first ranking each group within its input partitions.
    """

    def rank_and_limit(candidates: DataFrame, *extra_keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group, *extra_keys).orderBy(*order)
        )
        return candidates.select(rank.alias("rank"), "*").filter(f"rank <= {k}")

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows.withColumn("_origin", F.spark_partition_id()), "_origin"
        ).drop("rank", "_origin")
    return rank_and_limit(rows)


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in the given order.

    The rows are range-sorted once and checkpointed; each partition's numbers are then offset by the
    row count of the preceding partitions. Only one count per partition is collected. Ties are broken
    by input partition id, so a very frequent value does not skew one range partition.
    """
    ordered = (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
    indexed = checkpoint(ordered.withColumn("_place", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id
    )
    return indexed.withColumn(
        output_col, offset + F.col("_place") % (1 << _ROW_OFFSET_BITS)
    ).drop("_place")


def cumulative_value_counts(
    rows: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Return each group's distinct values, with the number of rows ``below``, ``equal`` to and ``above`` them.

    Rows are first aggregated by value. Running counts are then computed within unit-width buckets and
    offset by the totals of the lower buckets. A window therefore holds either a group's buckets or a
    bucket's distinct values, at most a million for numbers rounded to six decimals.
    """
    counts = (
        rows.groupBy(*group, value)
        .agg(F.count("*").alias("equal"))
        .withColumn("_band", F.rint(value))
    )
    group_window = Window.partitionBy(*group)
    buckets = (
        counts.groupBy(*group, "_band")
        .agg(F.sum("equal").alias("_size"))
        .select(
            *group,
            "_band",
            (F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size")).alias(
                "_in_lower_bands"
            ),
            F.sum("_size").over(group_window).alias("_in_group"),
        )
    )
    running_count = F.sum("equal").over(
        Window.partitionBy(*group, "_band").orderBy(value)
    )
    return lookup(
        counts.withColumn("_in_band", running_count),
        buckets,
        [*group, "_band"],
        nulls_match=True,
    ).selectExpr(
        *group,
        value,
        "_in_lower_bands + _in_band - equal AS below",
        "equal",
        "_in_group - _in_lower_bands - _in_band AS above",
    )


def rank_by_value(
    rows: DataFrame, group: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by ``value`` descending. Ties share a rank; a null group or value gets a null rank."""
    rows = checkpoint(rows)
    ranks = cumulative_value_counts(rows, group, value).selectExpr(
        *group, value, f"CAST(above + 1 AS INT) AS {output_col}"
    )
    return lookup(rows, ranks, [*group, value], "left")


def exact_quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    max_in_memory_rows: int = 100_000,
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null ``value`` per group, one column per quantile.

    Spark's ``percentile`` holds a group's values in one task, so it is used only for groups of up to
    ``max_in_memory_rows`` rows. Larger groups use ``cumulative_value_counts``, which is also exact.
    ``rows`` is scanned several times.
    """
    rows = rows.select(*group, value).filter(F.isnotnull(value))
    large_groups = (
        rows.groupBy(*group)
        .count()
        .filter(F.col("count") > max_in_memory_rows)
        .select(*group)
    )
    large_groups, (size_bytes,) = checkpoint_with_summary(
        large_groups, total_bytes_sql(large_groups)
    )
    large_groups = broadcast_if_small(large_groups, size_bytes)
    small_result = (
        (
            lookup(rows, large_groups, group, "left_anti", nulls_match=True)
            if size_bytes
            else rows
        )
        .groupBy(*group)
        .agg(F.percentile(value, list(quantiles.values())).alias("_values"))
        .selectExpr(
            *group,
            *(f"_values[{index}] AS {name}" for index, name in enumerate(quantiles)),
        )
    )
    if not size_bytes:
        return small_result

    def interpolate_quantile(q: float) -> Column:
        position = F.expr("below + equal + above - 1") * q
        lower = F.max(F.when(F.col("below") <= F.floor(position), F.col(value)))
        upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col(value)))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    counts = cumulative_value_counts(
        lookup(rows, large_groups, group, "left_semi", nulls_match=True), group, value
    )
    large_result = counts.groupBy(*group).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
    return small_result.unionByName(large_result)
