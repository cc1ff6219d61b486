"""K-means clustering on standardised columns, using few passes over the data.

Rows are first aggregated into a grid of bounded size, where multiple initialisations are cheap.
The best grid centres are close to convergence, so the full data needs few Lloyd iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starlens.functions.sql import array_of, exprs, literal, identifier_list, quoted
from starlens.operators.cleaning import drop_incomplete
from starlens.operators.frames import create_literal_df

# Bin edges in standard deviations, in priority order. The edges at +/-6 isolate extreme values.
GRID_EDGES = (0.0, -0.75, 0.75, 6.0, -6.0, -1.5, 1.5)
MAX_GRID_CELLS = 2**15
GRID_NUM_INITS = 16
GRID_MAX_ITERATIONS = 60


@dataclass(frozen=True)
class Segmentation:
    """K-means result: segment and distance per row, and size and centre per segment."""

    members: DataFrame
    centres: DataFrame


def k_means(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    tolerance: float = 0.01,
    seed: int = 0,
) -> Segmentation:
    """Cluster the rows with no missing values in ``columns`` into segments 1 to k.

    A segment's centre is the mean of its members, and ``distance`` is the distance to that centre
    in standard deviations. At most a fraction ``tolerance`` of the rows is closer to another centre.
    No segment is empty if there are at least k distinct points.
    """
    complete_df = drop_incomplete(df, columns)
    centre_schema = "segment int, size bigint, " + ", ".join(
        f"{quoted(c)} double" for c in columns
    )
    if complete_df.isEmpty():
        members_df = complete_df.selectExpr("*", "1 AS segment", "0D AS distance")
        return Segmentation(
            members_df, create_literal_df(df.sparkSession, [], centre_schema)
        )

    scaled_columns, (means, scales) = _scaled_column_names(
        len(columns)
    ), _compute_scaling_stats(complete_df, columns)
    scaling_exprs = (
        f"({quoted(name)} - {literal(mean)}) / {literal(scale)} AS {scaled_name}"
        for name, mean, scale, scaled_name in zip(
            columns, means, scales, scaled_columns
        )
    )
    points_df = complete_df.selectExpr("*", *scaling_exprs)
    initial_centres = _fit_grid_centres(
        points_df.select(*scaled_columns), k, np.random.default_rng(seed)
    )
    assignment_centres, clusters = _run_lloyd_iterations(
        points_df.select(*scaled_columns), initial_centres, k, tolerance
    )

    centres = np.array([cluster.centre for cluster in clusters])
    members_df = points_df.selectExpr(
        "*", f"{_nearest_centre_sql(assignment_centres)} AS segment"
    ).selectExpr(
        "*", f"sqrt(element_at({_squared_distances_sql(centres)}, segment)) AS distance"
    )
    centre_rows = [
        (cluster_id, cluster.size, *(means + scales * centre))
        for cluster_id, (cluster, centre) in enumerate(zip(clusters, centres), 1)
    ]
    return Segmentation(
        members_df.drop(*scaled_columns),
        create_literal_df(df.sparkSession, centre_rows, centre_schema),
    )


def _compute_scaling_stats(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return each column's mean and standard deviation, or its value and 1 if it is constant."""
    cast_exprs = (f"double({quoted(name)})" for name in columns)
    stat_exprs = (
        f"if(min({x}) < max({x}), array(avg({x}), stddev_pop({x})), array(min({x}), 1D))"
        for x in cast_exprs
    )
    return np.array(df.selectExpr(*stat_exprs).first()).T


def _fit_grid_centres(
    points_df: DataFrame, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centres from several runs on the grid, using fewer bins in high dimensions."""
    columns = points_df.columns
    edges = [
        edge
        for n, edge in enumerate(GRID_EDGES, 2)
        if n ** len(columns) <= MAX_GRID_CELLS
    ]
    cell_id_terms = (
        f"if({column} > {literal(edge)}, {(len(edges) + 1) ** position}, 0)"
        for position, column in enumerate(columns)
        for edge in edges
    )
    grouped = points_df.withColumn(
        "cell", F.expr(" + ".join(["0", *cell_id_terms]))
    ).groupBy("cell")
    cell_stats = np.array(
        sorted(grouped.agg(F.count("*"), *map(F.avg, columns)).collect())
    )
    runs = (
        _run_weighted_k_means(cell_stats[:, 2:], cell_stats[:, 1], k, rng)
        for _ in range(GRID_NUM_INITS)
    )
    _, centres = max(runs, key=lambda run: run[0])
    return centres


def _run_weighted_k_means(
    cell_means: np.ndarray, cell_counts: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from k-means++ seeds; return the explained sum of squares and centres."""
    seeds = []
    sampling_weights = cell_counts
    min_sq_distances = np.inf
    while len(seeds) < k and sampling_weights.sum() > 0:
        seeds.append(
            cell_means[
                rng.choice(len(cell_means), p=sampling_weights / sampling_weights.sum())
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((cell_means - seeds[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = cell_counts * min_sq_distances
    centres = np.array(seeds)
    for _ in range(GRID_MAX_ITERATIONS):
        labels = ((centres**2).sum(axis=1) - 2 * cell_means @ centres.T).argmin(axis=1)
        weights = cell_counts * (labels == np.unique(labels)[:, None])
        previous_centres = centres
        centres = weights @ cell_means / weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous_centres, centres):
            break
    return weights.sum(axis=1) @ (centres**2).sum(axis=1), centres


def _run_lloyd_iterations(
    points_df: DataFrame, centres: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, list[Row]]:
    """Return the assignment centres and their clusters once reassignments are within tolerance."""
    clusters = _assign_clusters(points_df, centres, centres)
    while True:
        centres = centres[[cluster.number - 1 for cluster in clusters]]
        means = np.array([cluster.centre for cluster in clusters])
        if len(clusters) < k and any(cluster.is_mixed for cluster in clusters):
            centres = np.vstack([means, _find_furthest_point(points_df, means)])
            clusters = _assign_clusters(points_df, centres, centres)
            continue
        next_clusters = _assign_clusters(points_df, means, centres)
        if sum(c.moved for c in next_clusters) <= tolerance * sum(
            c.size for c in clusters
        ):
            return centres, clusters
        centres, clusters = means, next_clusters


def _assign_clusters(
    points_df: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> list[Row]:
    """Assign points to ``centres`` in one pass; return cluster statistics and reassignment counts."""
    point_hash = f"xxhash64({identifier_list(points_df.columns)})"
    assigned_df = points_df.selectExpr("*", f"{_nearest_centre_sql(centres)} AS number")
    clusters_df = assigned_df.groupBy("number").agg(
        *exprs(
            "count(*) AS size",
            f"count_if(number <> {_nearest_centre_sql(previous_centres)}) AS moved",
        ),
        F.array(*map(F.avg, points_df.columns)).alias("centre"),
        F.expr(f"min({point_hash}) < max({point_hash}) AS is_mixed"),
    )
    return sorted(clusters_df.collect())


def _find_furthest_point(points_df: DataFrame, centres: np.ndarray) -> list[float]:
    min_sq_distance = F.expr(f"array_min({_squared_distances_sql(centres)})")
    return points_df.agg(F.max_by(F.array("*"), min_sq_distance)).first()[0]


def _scaled_column_names(num_columns: int) -> list[str]:
    return [f"_z{position}" for position in range(num_columns)]


def _squared_distances_sql(centres: np.ndarray) -> str:
    """Build SQL for the array of squared distances from a point to each centre."""
    distances = []
    for centre in centres:
        diffs = (
            f"({column} - {literal(x)})"
            for column, x in zip(_scaled_column_names(len(centre)), centre)
        )
        distances.append(" + ".join(f"{diff} * {diff}" for diff in diffs))
    return array_of(distances)


def _nearest_centre_sql(centres: np.ndarray) -> str:
    """Build SQL for the 1-based index of a point's nearest centre."""
    distances = _squared_distances_sql(centres)
    return f"int(array_position({distances}, array_min({distances})))"
