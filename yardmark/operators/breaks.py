"""Jenks natural breaks: split each group's values into classes that minimize within-class variance.

Spark aggregates each group into a histogram, and dynamic programming finds the optimal breaks between
its bins. The error added by binning is bounded by the within-bin variance, so bins are narrowed until
that is a negligible share, which guarantees a result close to the optimum for the unbinned values.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from yardmark.operators.joins import lookup
from yardmark.sources.files import create_literal_df

# With at most this share of the squared error inside bins, the result is within 1.16 times the optimum.
_MAX_BINNED_SHARE = 0.004
_BINS_PER_DEVIATION = 40


def natural_breaks(
    df: DataFrame, group_col: str, value_col: str, num_classes: int
) -> DataFrame:
    """Add ``class_no``, starting at 1 for the highest values, and ``class_mean``.

    Equal values share a class, so a group with too few distinct values gets fewer classes. ``group_col``
    must be a low-cardinality string column, because a few hundred bins per group are collected to the driver.
    ``df`` is scanned several times.
    """
    finite_df = df.filter(F.abs(value_col) < math.inf)
    stddevs = finite_df.groupBy(group_col).agg(F.stddev_pop(value_col)).collect()
    bin_widths = {
        group: stddev / _BINS_PER_DEVIATION or 1.0 for group, stddev in stddevs
    }
    converged = []
    while bin_widths:
        histograms = _build_histograms(finite_df, group_col, value_col, bin_widths)
        for group, bins in histograms.items():
            counts, means = (
                np.array([row[field] for row in bins], dtype=float)
                for field in ("size", "mean")
            )
            starts, between_bin_sse = find_optimal_breaks(means, counts, num_classes)
            within_bin_sse = sum(
                row.spread
                for row in bins
                if not math.isclose(row.low, row.high, rel_tol=1e-14)
            )
            if within_bin_sse <= _MAX_BINNED_SHARE * between_bin_sse:
                class_means = np.add.reduceat(counts * means, starts) / np.add.reduceat(
                    counts, starts
                )
                converged.append(
                    (
                        group,
                        [bins[start].low for start in starts[1:]],
                        class_means[::-1].tolist(),
                    )
                )
                del bin_widths[group]
            else:
                stddev = math.sqrt((between_bin_sse + within_bin_sse) / counts.sum())
                bin_widths[group] = min(
                    bin_widths[group] / 2, stddev / _BINS_PER_DEVIATION
                )

    breaks_df = create_literal_df(
        df.sparkSession,
        converged,
        f"{group_col} string, _cuts array<double>, _means array<double>",
    )
    return (
        lookup(df, breaks_df, group_col, "left")
        .withColumn(
            "class_no",
            F.expr(f"array_size(filter(_cuts, cut -> cut > {value_col})) + 1"),
        )
        .withColumn("class_mean", F.expr("_means[class_no - 1]"))
        .drop("_cuts", "_means")
    )


def find_optimal_breaks(
    values: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[list[int], float]:
    """Return the class start indices and sum of squared errors for the optimal split of sorted, weighted values."""
    num_classes = min(num_classes, len(values))
    sse = np.full((num_classes + 1, len(values) + 1), np.inf)
    sse[0, 0] = 0.0
    last_start = np.zeros(sse.shape, dtype=int)
    for end in range(1, len(values) + 1):
        offsets = values[:end] - values[end - 1]
        total_weight, first_moment, second_moment = (
            np.cumsum((weights[:end] * offsets**power)[::-1])[::-1]
            for power in range(3)
        )
        candidate_sse = sse[:-1, :end] + np.maximum(
            second_moment - first_moment**2 / total_weight, 0.0
        )
        sse[1:, end], last_start[1:, end] = candidate_sse.min(
            axis=1
        ), candidate_sse.argmin(axis=1)
    starts = [len(values)]
    for class_count in range(num_classes, 0, -1):
        starts.append(int(last_start[class_count, starts[-1]]))
    return starts[:0:-1], float(sse[num_classes, -1])


def _build_histograms(
    df: DataFrame, group_col: str, value_col: str, bin_widths: Mapping[str, float]
) -> Mapping[str, Sequence[Row]]:
    widths_df = create_literal_df(
        df.sparkSession, list(bin_widths.items()), f"{group_col} string, _width double"
    )
    bins = (
        lookup(df, widths_df, group_col)
        .groupBy(group_col, F.rint(F.col(value_col) / F.col("_width")))
        .agg(
            F.count("*").alias("size"),
            F.avg(value_col).alias("mean"),
            (F.var_pop(value_col) * F.count("*")).alias("spread"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
    )
    histograms = defaultdict(list)
    for row in sorted(bins.collect(), key=lambda row: row.low):
        histograms[row[group_col]].append(row)
    return histograms
