import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, sort_array

from tests.helpers import collect_sorted_rows, table
from tests.llm.brute_force import with_conflicting_columns
from tillwatch.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    find_nearest_centroids,
)
from tillwatch.llm.neighbours import (
    IndexSettings,
    NeighbourIndex,
    PruningSettings,
    build_index,
)
from tillwatch.llm.queries import nearest_neighbours
from tillwatch.llm.vectors import to_matrix, normalize_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(n_rows: int, dim: int = 24) -> np.ndarray:
    """Generate vectors in clusters with heavily skewed sizes."""
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, dim))
    return (
        centres[rng.zipf(1.4, n_rows) % 40] + 0.5 * rng.standard_normal((n_rows, dim))
    ).astype(np.float32)


def compute_recall(
    neighbours_df, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that each query has k correctly ranked hits with exact scores. IDs are row indices."""
    query_id, rank, vec_id, score = (
        np.reshape(column, (-1, k))
        for column in zip(*collect_sorted_rows(neighbours_df))
    )
    exact_scores = vectors[query_ids].astype(float) @ vectors.T.astype(float)
    exact_scores[np.arange(len(query_ids)), query_ids] = -np.inf
    assert (query_id.T == query_ids).all() and (rank == np.arange(1, k + 1)).all()
    assert score == pytest.approx(
        np.take_along_axis(exact_scores, vec_id, axis=1), rel=1e-12
    )
    assert ((np.diff(score) < 0) | (np.diff(score) == 0) & (np.diff(vec_id) > 0)).all()
    return (score >= np.sort(exact_scores)[:, -k, None] - 1e-9).mean()


def test_query_recall(spark, sample_dir):
    vectors = to_matrix(
        pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")["embedding"]
    )
    assert (
        compute_recall(
            nearest_neighbours(spark, sample_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_recall_with_varying_norms_duplicate_vectors_and_small_tasks(spark, tmp_path):
    vectors = make_clustered_vectors(12_000) * np.random.default_rng(0).uniform(
        0.5, 2, (12_000, 1)
    ).astype(np.float32)
    vectors[::3] = vectors[1]
    df = table(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    settings = IndexSettings(
        sample_values=100_000,
        shelf_values=60_000,
        block_queries=150,
        calibration_queries=100,
    )
    build_index(df, str(tmp_path), settings)
    index = NeighbourIndex(spark, str(tmp_path), settings)
    queries_df = df.filter("vec_id % 20 = 0")
    assert index.posted.filter("size(lists) > 0").count() == len(vectors)
    calibrated_recall = compute_recall(
        index.search(queries_df, 10), vectors, range(0, 12_000, 20), 10
    )
    single_probe_recall = compute_recall(
        index.search(queries_df, 10, PruningSettings(32, 1.0)),
        vectors,
        range(0, 12_000, 20),
        10,
    )
    assert calibrated_recall >= 0.95 > single_probe_recall


def test_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        (2, [2, 5]),
        (2, [2, 5]),
        (3, [-1]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 4),
    ]
    df = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "lists", "score", "rank", "query_id"
    )
    result = build_index(df, str(tmp_path)).search(
        df.filter("vec_id NOT IN (1, 2)"), 20
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 3, -1),
        (3, 1, 0, -1),
        (3, 2, 1, -2),
        (3, 3, 2, -2),
    ]


def test_ties_between_identical_vectors_break_by_smallest_id(spark, tmp_path):
    df = spark.range(30_000).selectExpr("id AS vec_id", "array(1F, 2F) AS embedding")
    result = build_index(df, str(tmp_path)).search(df.filter("vec_id % 2 = 0"), 3)
    neighbour_set_counts = (
        result.groupBy("query_id")
        .agg(sort_array(collect_list("vec_id")).alias("ids"))
        .groupBy("ids")
        .count()
    )
    assert collect_sorted_rows(neighbour_set_counts) == [
        ([0, 1, 2], 14_998),
        ([0, 1, 3], 1),
        ([1, 2, 3], 1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, tmp_path, rows):
    df = table(spark, rows, VECTORS_SCHEMA)
    assert build_index(df, str(tmp_path)).search(df, 5).count() == 0


def test_posting_lists_are_balanced_and_replicate_boundary_vectors():
    points = normalize_rows(make_clustered_vectors(10_000))
    centroids = fit_balanced_centroids(points, 100, seed=0)
    assignments = assign_posting_lists(points, centroids, replicas=4, slack=0.15)
    assert (assignments[:, 0] == (points @ centroids.T).argmax(axis=1)).all()
    assert np.bincount(assignments[:, 0]).max() < 300
    assert 1 < assignments.count(axis=1).mean() < 4
    assert assign_posting_lists(points, centroids, replicas=4, slack=0).count() == len(
        points
    )


def test_graph_search_finds_nearest_centroids():
    centroids, points = np.split(normalize_rows(make_clustered_vectors(5_200)), [5_000])
    centroid_ids, distances = CentroidGraph.over(centroids, seed=0).search(points, 32)
    assert (np.diff(distances) >= 0).all()
    assert (
        find_nearest_centroids(points, centroids, 10)[:, :, None]
        == centroid_ids[:, None]
    ).any(axis=2).mean() > 0.95
