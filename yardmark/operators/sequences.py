"""Ordered per-key operations: first and last row, previous and next value, and row numbering.

A window partitioned by key would put a hot key's entire history in one task. If any key is that skewed,
the rows are instead range-partitioned into even slices by the full sort order, however close their
timestamps are. Each slice is processed independently, and only one summary row per slice is combined per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardmark.operators.joins import lookup
from yardmark.session import checkpoint, checkpoint_with_summary

# Maximum number of rows per key to process in a single window partition.
MAX_WINDOW_ROWS = 50_000


def first_and_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with ``first`` from its earliest row and ``last`` from its latest, including nulls."""
    sort_key = F.struct(*order)
    agg_exprs = {}
    if first:
        agg_exprs["_first"] = F.min_by(F.struct(*first), sort_key)
    if last:
        agg_exprs["_last"] = F.max_by(F.struct(*last), sort_key)
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return aggregated.select(*keys, *(f"{name}.*" for name in agg_exprs))


def time_slot(timestamp_col: str, minutes: int) -> Column:
    """Return the index of the time bucket, ``minutes`` long, that contains a ``TIMESTAMP_NTZ`` value."""
    return F.expr(
        f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01 00:00:00', `{timestamp_col}`) DIV {minutes}"
    )


@dataclass(frozen=True)
class Timeline:
    """Window operations over each key's rows, sorted by ``order``. With ``split``, a key can span multiple tasks."""

    keys: Sequence[str]
    order: Sequence[str]
    split: bool

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[DataFrame, Timeline]:
        """Checkpoint ``df`` and build its timeline, enabling ``split`` if any key exceeds ``MAX_WINDOW_ROWS`` rows."""
        df, (count,) = checkpoint_with_summary(df, "count(*)")
        max_key_rows = (
            df.groupBy(*keys).count().agg(F.max("count")).first()[0]
            if count > MAX_WINDOW_ROWS
            else count
        )
        return df, cls(keys, order, split=max_key_rows > MAX_WINDOW_ROWS)

    def with_previous(self, df: DataFrame, value: str, output_col: str) -> DataFrame:
        """Add the previous non-null ``value`` for the same key."""
        return self._with_nearest(df, value, output_col, F.asc, F.max_by)

    def with_next(self, df: DataFrame, value: str, output_col: str) -> DataFrame:
        """Add the next non-null ``value`` for the same key."""
        return self._with_nearest(df, value, output_col, F.desc, F.min_by)

    def with_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        if not self.split:
            return df.withColumn(
                output_col,
                F.row_number().over(
                    Window.partitionBy(*self.keys).orderBy(*self.order)
                ),
            )
        slice_keys = [*self.keys, "_slice"]
        df = self._sliced(df)
        offset = F.sum("count").over(
            Window.partitionBy(*self.keys).orderBy("_slice")
        ) - F.col("count")
        offsets = (
            df.groupBy(*slice_keys)
            .count()
            .select(*slice_keys, offset.alias("_earlier"))
        )
        numbered = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*self.order)),
        )
        joined = lookup(numbered, offsets, slice_keys, nulls_match=True)
        return joined.withColumn(
            output_col, F.col(output_col) + F.col("_earlier")
        ).drop("_slice", "_earlier")

    def _with_nearest(
        self,
        df: DataFrame,
        value: str,
        output_col: str,
        direction: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> DataFrame:
        def last_non_null(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )
            return F.last(value, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if not self.split:
            return df.withColumn(output_col, last_non_null(self.keys, self.order))
        slice_keys = [*self.keys, "_slice"]
        df = self._sliced(df)
        fill_values = (
            df.groupBy(*slice_keys)
            .agg(
                boundary_agg(
                    value, F.when(F.isnotnull(value), F.struct(*self.order))
                ).alias(value)
            )
            .select(*slice_keys, last_non_null(self.keys, ["_slice"]).alias("_carried"))
            .filter(F.isnotnull("_carried"))
        )
        joined = lookup(
            df.withColumn(output_col, last_non_null(slice_keys, self.order)),
            fill_values,
            slice_keys,
            "left",
            nulls_match=True,
        )
        return joined.withColumn(output_col, F.coalesce(output_col, "_carried")).drop(
            "_slice", "_carried"
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        return checkpoint(
            df.repartitionByRange(*self.keys, *self.order).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
