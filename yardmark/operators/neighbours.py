"""Exact k-nearest-neighbour search over low-dimensional points, without comparing all pairs.

Space is recursively partitioned into cells of bounded size, as in a k-d tree with one DataFrame per
level. Searching a point's own cell gives an upper bound on its search radius (``reach``), and the
point is then replicated only to the cells within that radius.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.operators.joins import lookup
from yardmark.operators.ranking import top_rows_per_group
from yardmark.session import materialize

_SPLITS_PER_CELL = 8
_PROBES_PER_BLOCK = 256

# Widen the search radius by this factor so that rounding errors cannot exclude a point on the boundary.
_RADIUS_MARGIN = 1 + 1e-9


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, max_cell_rows: int = 4096
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within its group, by Euclidean distance.

    ``points`` has ``group``, a unique bigint ``id`` and ``vector``, an array of finite doubles. The
    result has ``rank``, ``group``, ``id``, ``neighbour`` and ``distance``, and excludes self-matches.
    """
    if max_cell_rows <= k:
        raise ValueError("A cell must hold more than k points.")
    points = materialize(points)
    # For duplicate vectors, any k + 1 points suffice as candidates, and one probe covers them all.
    candidates = top_rows_per_group(points, ["group", "vector"], ["id"], k + 1)
    candidates = candidates.withColumns(
        {"cell": F.xxhash64("group"), "reach": F.lit(float("inf"))}
    )
    levels = []
    while not _find_oversized_cells(candidates, dimensions, max_cell_rows).isEmpty():
        levels.append(
            materialize(_compute_split_points(candidates, dimensions, max_cell_rows))
        )
        candidates = materialize(_assign_child_cells(candidates, levels[-1], "0"))

    probes = candidates.where("rank = 1")
    if levels:
        own_cell_stats = (
            _search_cells(probes, candidates, k + 1)
            .groupBy("probe")
            .agg(F.count("*"), F.max("distance"))
        )
        probes = probes.join(
            own_cell_stats.toDF("id", "found", "farthest"), "id"
        ).selectExpr(
            "id",
            "vector",
            "xxhash64(`group`) AS cell",
            f"IF(found > {k}, farthest, reach) AS reach",
        )
        for level in levels:
            probes = _assign_child_cells(probes, level, f"reach * {_RADIUS_MARGIN}D")
    nearest = top_rows_per_group(
        _search_cells(probes, candidates, k + 1),
        ["probe"],
        ["distance", "neighbour"],
        k + 1,
    )

    probe_ids = points.groupBy("group", "vector").agg(F.min("id").alias("probe"))
    neighbours = lookup(
        lookup(points, probe_ids, ["group", "vector"]), nearest.drop("rank"), "probe"
    )
    neighbours = neighbours.where("neighbour <> id").select(
        "group", "id", "neighbour", "distance"
    )
    return top_rows_per_group(neighbours, ["id"], ["distance", "neighbour"], k)


def _find_oversized_cells(
    candidates: DataFrame, dimensions: int, max_cell_rows: int
) -> DataFrame:
    """Return the cells exceeding ``max_cell_rows``, with their bounding-box diagonal and highest-variance ``axis``."""
    width_exprs = [
        f"max(vector[{axis}]) - min(vector[{axis}])" for axis in range(dimensions)
    ]
    spread_exprs = (
        f"struct({width} > 0 AS varies, stddev_pop(vector[{axis}]) AS spread, {axis} AS axis)"
        for axis, width in enumerate(width_exprs)
    )
    return (
        candidates.groupBy("cell")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array_max(array({', '.join(spread_exprs)})).axis AS axis"),
            F.expr(
                f"sqrt({' + '.join(f'pow({width}, 2)' for width in width_exprs)}) AS diagonal"
            ),
        )
        .where(F.col("size") > max_cell_rows)
    )


def _compute_split_points(
    candidates: DataFrame, dimensions: int, max_cell_rows: int
) -> DataFrame:
    """Compute split points that divide each oversized cell about evenly. At least two child cells are non-empty."""
    quantiles = [index / _SPLITS_PER_CELL for index in range(1, _SPLITS_PER_CELL)]
    return (
        lookup(
            candidates,
            _find_oversized_cells(candidates, dimensions, max_cell_rows),
            "cell",
        )
        .withColumn("x", F.expr("vector[axis]"))
        .groupBy("cell", "axis", "diagonal")
        .agg(
            F.percentile_approx("x", quantiles, 200).alias("cuts"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
        )
        .withColumn("cuts", F.expr("array_distinct(filter(cuts, cut -> cut < high))"))
        .selectExpr(
            "cell",
            "axis",
            "diagonal",
            "IF(array_size(cuts) = 0, array(low), cuts) AS cuts",
        )
    )


def _assign_child_cells(df: DataFrame, level: DataFrame, radius_sql: str) -> DataFrame:
    """Reassign the rows of cells split at ``level`` to every child cell within ``radius_sql``."""
    first, last = (
        f"array_size(filter(cuts, cut -> cut < vector[axis] {sign} {radius_sql}))"
        for sign in "-+"
    )
    return (
        lookup(df, level, "cell", "left")
        .withColumn("slab", F.expr(f"explode_outer(sequence({first}, {last}))"))
        .withColumns(
            {
                "cell": F.expr("IF(slab IS NULL, cell, xxhash64(cell, slab))"),
                "reach": F.least("reach", "diagonal"),
            }
        )
        .select(df.columns)
    )


def _search_cells(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest candidates within the search radius for each probe in each of its assigned cells."""
    block_size = _PROBES_PER_BLOCK
    margin = _RADIUS_MARGIN

    def search_cell(
        probe_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if probe_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        candidate_pdf = candidate_pdf.sort_values("site")
        probe_vectors = np.stack(probe_pdf["vector"])
        candidate_vectors = np.stack(candidate_pdf["site_vector"])
        nonzero_axes = probe_vectors.any(axis=0) | candidate_vectors.any(axis=0)
        probe_vectors = probe_vectors[:, nonzero_axes]
        candidate_vectors = candidate_vectors[:, nonzero_axes].T.copy()
        top_k = min(k, len(candidate_pdf))
        indices = np.empty((len(probe_vectors), top_k), dtype=int)
        distances = np.empty((len(probe_vectors), top_k))
        for start in range(0, len(probe_vectors), block_size):
            block = slice(start, start + block_size)
            squared_distances = np.zeros(
                (len(probe_vectors[block]), len(candidate_pdf))
            )
            for axis, coordinates in enumerate(candidate_vectors):
                squared_distances += (
                    probe_vectors[block, axis, None] - coordinates
                ) ** 2
            indices[block] = np.argpartition(squared_distances, top_k - 1, axis=1)[
                :, :top_k
            ]
            distances[block] = np.sqrt(
                np.take_along_axis(squared_distances, indices[block], axis=1)
            )
        within_radius = distances <= probe_pdf["reach"].to_numpy()[:, None] * margin
        return pd.DataFrame(
            {
                "probe": probe_pdf["id"].to_numpy()[within_radius.nonzero()[0]],
                "neighbour": candidate_pdf["site"].to_numpy()[indices[within_radius]],
                "distance": distances[within_radius],
            }
        )

    # The search is CPU-heavy for its input size, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    cells = candidates.selectExpr(
        "cell AS site_cell", "id AS site", "vector AS site_vector"
    ).repartition(num_partitions, "site_cell")
    cell_probes = probes.select("cell", "id", "vector", "reach").repartition(
        num_partitions, "cell"
    )
    cogrouped = cell_probes.groupBy("cell").cogroup(cells.groupBy("site_cell"))
    return cogrouped.applyInPandas(
        search_cell, "probe bigint, neighbour bigint, distance double"
    )
