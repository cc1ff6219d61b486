import numpy as np

from starlens.llm import pivot_search
from starlens.llm.expected import BEST_MATCHING_VECTORS_SQL
from starlens.llm.pivot_search import (
    best_in_bound_order,
    build_pivot_table,
    quantize,
    top_k,
)
from starlens.llm.queries import best_matching_vectors
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import rows

EMBEDDINGS = "vec_id bigint, embedding array<float>"


def test_sample_embeddings_match_reference_sql(spark, sample_data):
    result = best_matching_vectors(spark, sample_data)
    assert_matches_sql(result, BEST_MATCHING_VECTORS_SQL, sample_data, "embeddings")


def test_handles_clusters_ties_and_skew_across_tiles(
    spark, frame, data_folder, monkeypatch
):
    monkeypatch.setattr(pivot_search, "TABLE_BLOCK_ROWS", 700)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK_ROWS", 25)
    rng = np.random.default_rng(0)
    points = rng.integers(-9, 9, (20, 3))[rng.integers(0, 20, 3000)] * 10
    points = (points + rng.integers(-2, 3, points.shape)) / 256
    points[::3] = points[0]
    data_dir = data_folder(
        embeddings=frame(EMBEDDINGS, list(enumerate(points.tolist(), -100)))
    )
    result = best_matching_vectors(spark, data_dir)
    assert_matches_sql(result, BEST_MATCHING_VECTORS_SQL, data_dir, "embeddings")


def test_search_stops_when_upper_bounds_fall_below_kth_score():
    vectors = np.random.default_rng(0).integers(-999, 999, (5000, 4))
    scores = vectors @ vectors[0]
    indices, top_scores, num_scored = best_in_bound_order(
        vectors[0], vectors, scores + 20_000.0, 5
    )
    assert (
        indices.tolist() == np.argsort(-scores)[:5].tolist()
        and (top_scores == scores[indices]).all()
    )
    assert num_scored <= 128


def test_pivots_prune_most_candidates_for_clustered_vectors(frame, monkeypatch):
    def search_spy(*args):
        result = best_in_bound_order(*args)
        scored_counts.append(result[-1])
        return result

    rng, scored_counts = np.random.default_rng(0), []
    points = rng.normal(size=(30, 64))[rng.integers(0, 30, 3000)]
    points += rng.normal(scale=0.1, size=points.shape)
    vectors = quantize(frame(EMBEDDINGS, list(enumerate(points.tolist()))))
    table = build_pivot_table(vectors).rows.selectExpr("*", "0L AS variant").toArrow()
    monkeypatch.setattr(pivot_search, "best_in_bound_order", search_spy)
    assert len(pivot_search._search_tile(table[:40], table, 5)) == 200
    assert np.mean(scored_counts) < 300


def test_handles_edge_case_vectors(frame):
    step = 1 / 256
    embeddings = [
        (0, [step, -step / 2]),
        (0, [step, -step / 2]),
        (1, [3 * step]),
        (1, [3 * step]),
        (2, []),
        (3, [0.0, step, 9.0]),
        *enumerate([None, [None, 1.0], [float("nan")], [float("-inf")], [1e30]], 4),
        (None, [1.0]),
    ]
    vectors = quantize(with_conflicting_columns(frame(EMBEDDINGS, embeddings)))
    result = top_k(build_pivot_table(vectors), vectors.filter("vec_id = 0"), 5)
    assert rows(result) == [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, 0), (0, 4, 3, -1)]


def test_returns_no_rows_without_candidates(frame):
    for embeddings in ([], [(0, [1.0])]):
        vectors = quantize(frame(EMBEDDINGS, embeddings))
        assert rows(top_k(build_pivot_table(vectors), vectors, 5)) == []
