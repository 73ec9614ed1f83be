"""Helpers for working with embeddings as Spark columns and as NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from tillwatch.llm.batches import iter_slices

# Approximate limit on the number of entries in each intermediate matrix within a task.
MAX_MATRIX_ENTRIES = 2_000_000


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is not null, empty or all zeros, and that every component is finite."""
    is_finite = forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector_col, lambda component: component != 0), lit(False)
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors into a float64 matrix, zero-padding or truncating rows to `width` (default: the longest vector)."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def paired_dot_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the dot product of each row pair. Unlike matrix multiplication, equal pairs give bit-identical results."""
    products = np.empty(len(left_indices), left.dtype)
    for batch in iter_slices(len(products), MAX_MATRIX_ENTRIES // 8 // left.shape[1]):
        products[batch] = np.einsum(
            "ij,ij->i", left[left_indices[batch]], right[right_indices[batch]]
        )
    return products


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top `k` scores, ordered by group, then descending score, then ascending id."""
    order = np.lexsort((ids, -scores, groups))
    sorted_groups = groups[order]
    return order[np.arange(len(order)) - sorted_groups.searchsorted(sorted_groups) < k]
