"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal, 1994).

The table stores each vector's distance to a few dozen pivots. By the triangle inequality, the
distance between two vectors is at least the difference of their distances to any pivot. Since
``2 q·x = |q|² + |x|² - |q - x|²``, the largest difference gives an upper bound on their score.
Candidates are scored in descending bound order until no bound reaches the k-th best score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import to_list_array, sizes_to_parent_indices, ranges
from starlens.operators.numbering import top_n_per_group
from starlens.session import get_shuffle_partitions
from starlens.sources.folders import materialize

NUM_PIVOTS = 32
PIVOT_SAMPLE_ROWS = 2048
# Each task holds one table block and one query block in memory.
TABLE_BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 4096
INITIAL_CANDIDATES = 64
# Inner products cannot overflow 64 bits for vectors within this squared norm.
MAX_SQUARED_LENGTH = 9e18
# Upper bounds are padded by this fraction of their squared terms, far above any rounding error.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class PivotTable:
    """Pivot vectors and materialized rows of ``vec_id``, ``vector`` and pivot ``distances``."""

    pivots: np.ndarray
    rows: DataFrame


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each x in ``embedding``.

    Drops rows with a null id or vector, a null or non-finite component, or a norm so large that
    a score could overflow 64 bits. Other columns are ignored.
    """
    sum_squares_sql = f"(total, x) -> total + pow({scale} * double(x), 2)"
    is_valid_sql = f"vec_id IS NOT NULL AND aggregate(embedding, 0D, {sum_squares_sql}) <= {MAX_SQUARED_LENGTH}"
    vector_sql = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.filter(is_valid_sql).selectExpr(
        "bigint(vec_id) AS vec_id", vector_sql
    )


def build_pivot_table(
    vectors: DataFrame,
    num_pivots: int = NUM_PIVOTS,
    sample_rows: int = PIVOT_SAMPLE_ROWS,
) -> PivotTable:
    """Select well-separated pivots from a sample and compute each vector's distance to them.

    Expects the output of ``quantize``. The choice of pivots affects pruning, but never the result.
    """
    sample = (
        vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(sample_rows).toArrow()
    )
    pivots = _farthest_first(_to_matrix(sample["vector"]).astype(float), num_pivots)
    return PivotTable(pivots, materialize(_with_distances(vectors, pivots)))


def top_k(table: PivotTable, queries: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` table rows with the highest inner product per query, or all if fewer exist.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
    Rows with the query's own id are excluded. Queries are deduplicated, but duplicate candidates
    are ranked separately. Vectors of unequal length are zero-padded. The result is empty if there
    are no queries or no candidates.
    """
    queries = queries.select("vec_id", "vector").distinct()
    queries = materialize(_with_distances(queries, table.pivots))
    num_query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))
    num_table_blocks = max(1, math.ceil(table.rows.count() / TABLE_BLOCK_ROWS))
    num_partitions = get_shuffle_partitions(queries.sparkSession)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        block_id = F.pmod(
            F.xxhash64("vec_id", "vector", F.spark_partition_id()), F.lit(num_blocks)
        )
        replicated_df = df.withColumn(block_col, block_id.cast("int")).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(num_partitions, "row", "column").groupBy(
            "row", "column"
        )

    def search(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidates, k)

    keyed_queries = queries.withColumn("variant", F.xxhash64("vector"))
    tiles = group_by_tile(
        keyed_queries, "row", num_query_blocks, "column", num_table_blocks
    ).cogroup(
        group_by_tile(table.rows, "column", num_table_blocks, "row", num_query_blocks)
    )
    hits_df = tiles.applyInArrow(
        search, "query_id long, variant long, vec_id long, score long"
    )
    ranked_df = top_n_per_group(
        hits_df, ["query_id", "variant"], "score DESC, vec_id", k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def best_in_bound_order(
    query: np.ndarray, vectors: np.ndarray, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and scores of the top ``k`` vectors, and the number of vectors scored.

    ``upper_bounds`` holds a bound on each score, or negative infinity to skip that vector. Ties
    go to the lower index. Vectors are scored in batches that double in size.
    """
    pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds > -np.inf)]
    top_indices = scores = np.empty(0, np.int64)
    num_scored = 0
    while len(pending):
        batch, pending = np.split(pending, [max(INITIAL_CANDIDATES, num_scored)])
        num_scored += len(batch)
        batch_scores = np.einsum("ij,j->i", vectors[batch], query)
        eligible = batch_scores >= scores[-1] if len(top_indices) == k else slice(None)
        top_indices = np.append(top_indices, batch[eligible])
        scores = np.append(scores, batch_scores[eligible])
        order = np.lexsort((top_indices, -scores))[:k]
        top_indices = top_indices[order]
        scores = scores[order]
        if len(top_indices) == k:
            pending = pending[upper_bounds[pending] >= scores[-1]]
    return top_indices, scores, num_scored


def _search_tile(query_block: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    candidates = candidates.sort_by("vec_id")
    if len(query_block) and len(candidates):
        queries, vectors = _pad_to_same_width(
            _to_matrix(query_block["vector"]), _to_matrix(candidates["vector"])
        )
        ids = candidates["vec_id"].to_numpy()
        pivot_distances = _to_matrix(candidates["distances"]).T.copy()
        sq_norms = np.square(vectors, dtype=float).sum(axis=1)
        max_sq_distances = pivot_distances.max(axis=0) ** 2
        query_rows = zip(
            query_block["vec_id"].to_numpy(),
            queries,
            _to_matrix(query_block["distances"]),
        )
        diffs = np.empty_like(pivot_distances)
        for query_idx, (query_id, query, query_distances) in enumerate(query_rows):
            np.subtract(pivot_distances, query_distances[:, None], out=diffs)
            min_distances = np.abs(diffs, out=diffs).max(axis=0)
            sq_norm_sums = sq_norms + np.square(query, dtype=float).sum()
            upper_bounds = (sq_norm_sums - min_distances**2) / 2 + ROUNDING_MARGIN * (
                sq_norm_sums + max_sq_distances
            )
            upper_bounds[ids == query_id] = -np.inf
            top_indices, scores, _ = best_in_bound_order(
                query, vectors, upper_bounds, k
            )
            hits.append(
                np.stack(
                    [np.full(len(top_indices), query_idx), ids[top_indices], scores]
                )
            )
    query_indices, hit_ids, scores = np.hstack(hits)
    columns = [
        query_block["vec_id"].take(query_indices),
        query_block["variant"].take(query_indices),
        hit_ids,
        scores,
    ]
    return pa.table(columns, ["query_id", "variant", "vec_id", "score"])


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_distances(column: pa.Array) -> pa.Array:
        points, padded_pivots = _pad_to_same_width(
            _to_matrix(column).astype(float), pivots
        )
        distances = np.stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots], axis=1
        )
        return to_list_array(
            distances.ravel(), np.arange(len(distances) + 1) * len(padded_pivots)
        )

    return vectors.select(
        "vec_id", "vector", compute_distances("vector").alias("distances")
    )


def _farthest_first(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < count and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.stack(pivots)


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), values.dtype)
    matrix[sizes_to_parent_indices(sizes), ranges(0, sizes)] = values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]
