import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import collect_sorted_rows, table
from tests.llm.brute_force import find_connected_components, with_conflicting_columns
from tillwatch.llm import embedding_dedup
from tillwatch.llm.embedding_dedup import LshSettings, near_duplicate_vectors
from tillwatch.llm.queries import embedding_groups
from tillwatch.llm.vectors import to_matrix, normalize_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def compute_expected_rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Compute the expected rows by brute-force pairwise comparison. IDs are row indices."""
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (row, degree, components[row], components[row] == row)
        for row, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]


def test_query_matches_brute_force(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    expected = compute_expected_rows(
        to_matrix(embeddings["embedding"]), embeddings["label"].to_numpy()
    )
    assert collect_sorted_rows(embedding_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "settings",
    [
        LshSettings(),
        LshSettings(block_rows=300),
        LshSettings(cell_rows=40, block_rows=150),
    ],
    ids=["whole labels", "tiles", "cells and tiles"],
)
def test_groups_near_threshold_match_brute_force(spark, settings):
    rng = np.random.default_rng(9)
    centres = normalize_rows(rng.standard_normal((600, 48)))
    vectors = centres[
        np.r_[np.zeros(500, int), rng.integers(600, size=2_500)]
    ] + rng.normal(0, 0.02, (3_000, 48))
    vectors[1_000:1_200] = vectors[0]
    vectors[1_200:1_210] = 4 * vectors[0]
    chain_angles = np.linspace(0, 3, 20)[:, None]
    vectors[1_300:1_320] = (
        np.cos(chain_angles) * np.eye(48)[0] + np.sin(chain_angles) * np.eye(48)[1]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = (rng.random(3_000) < 0.1).astype(int)

    df = table(spark, list(zip(range(3_000), vectors, labels)), VECTORS_SCHEMA)
    assert collect_sorted_rows(
        near_duplicate_vectors(df, settings)
    ) == compute_expected_rows(vectors, labels)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    link_tile = embedding_dedup._link_tile

    def link_tile_expecting_non_core_vector(key, tile, settings):
        assert any(cells[-1] >= 0 for cells in tile["earlier_cells"].to_pylist())
        return link_tile(key, tile, settings)

    monkeypatch.setattr(
        embedding_dedup, "_link_tile", link_tile_expecting_non_core_vector
    )
    vectors = np.eye(16)[0] + np.random.default_rng(2).normal(0, 0.005, (1_200, 16))
    vectors[:10, 1] += 0.2
    vectors = vectors.astype(np.float32)
    labels = np.zeros(1_200, int)
    df = table(spark, list(zip(range(1_200), vectors, labels)), VECTORS_SCHEMA)
    assert collect_sorted_rows(
        near_duplicate_vectors(df, LshSettings(block_rows=100))
    ) == compute_expected_rows(vectors, labels)


def make_dense_clusters() -> np.ndarray:
    """Generate four dense clusters plus random vectors.

    The last two cluster centres are exactly at the similarity threshold, so only some pairs across them match.
    """
    rng = np.random.default_rng(4)
    centres = np.eye(24)[:4]
    centres[3] = 0.98 * centres[2] + np.sqrt(1 - 0.98**2) * centres[3]
    clusters = centres.repeat([500, 400, 300, 300], axis=0) + rng.normal(
        0, 0.004, (1_500, 24)
    )
    return rng.permutation(
        np.r_[clusters, clusters[::50], rng.standard_normal((300, 24))]
    ).astype(np.float32)


@pytest.mark.parametrize(
    "settings",
    [
        LshSettings(block_rows=250),
        LshSettings(cell_rows=20, block_rows=250),
        LshSettings(block_rows=250, cores=2),
    ],
    ids=["one cell", "many cells", "more masses than cores"],
)
def test_multiple_dense_clusters_per_label_match_brute_force(spark, settings):
    vectors = make_dense_clusters()
    labels = np.zeros(len(vectors), int)
    df = table(spark, list(zip(range(len(vectors)), vectors, labels)), VECTORS_SCHEMA)
    assert collect_sorted_rows(
        near_duplicate_vectors(df, settings)
    ) == compute_expected_rows(vectors, labels)


def test_each_dense_cluster_in_label_is_counted_as_core(spark, monkeypatch):
    link_tile = embedding_dedup._link_tile

    def link_tile_expecting_no_edges(key, tile, settings):
        assert not len(edges := link_tile(key, tile, settings))
        return edges

    monkeypatch.setattr(embedding_dedup, "_link_tile", link_tile_expecting_no_edges)
    vectors = np.eye(16)[:3].repeat(400, axis=0) + np.random.default_rng(3).normal(
        0, 0.005, (1_200, 16)
    )
    vectors = vectors.astype(np.float32)
    labels = np.zeros(1_200, int)
    df = table(spark, list(zip(range(1_200), vectors, labels)), VECTORS_SCHEMA)
    assert collect_sorted_rows(near_duplicate_vectors(df)) == compute_expected_rows(
        vectors, labels
    )


def test_collision_threshold_meets_target_recall():
    settings = LshSettings(miss_rate=0.1)
    offset = np.array([1, 0]) - [0.98, np.sqrt(1 - 0.98**2)]
    projected_offsets = (
        np.random.default_rng(1).standard_normal((50_000, settings.lines, 2)) @ offset
    )
    collisions = (np.abs(projected_offsets) <= settings.half_width).sum(axis=1)
    assert (
        (collisions < settings.needed).mean()
        <= 0.05
        < (collisions <= settings.needed).mean()
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    rows += [
        (None, [1, 0], 1),
        (0, [1, 0], None),
        (1, [1, 0], None),
        (2, [1, 0], 2),
        (3, [3e38, -0.0], 1),
    ]
    rows += [(4, [1e-40], 1), (5, [0, 1], 1), (5, [-0.0, 1], 1), (6, [-1, 0], 1)]
    df = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA),
        "node",
        "n_links",
        "kept",
        "hash_a",
        "copies",
    )
    result = near_duplicate_vectors(df)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert collect_sorted_rows(result) == [
        (None, 2, 3, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(3)),
        (3, 2, 3, True),
        (4, 2, 3, False),
        (5, 1, 5, True),
        (5, 1, 5, True),
        *((vec_id, 0, vec_id, True) for vec_id in (6, *range(10, 22))),
    ]


def test_empty_table(spark):
    assert near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).count() == 0
