"""Arrow/NumPy conversions and matrix helpers for batches of vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert one or more equal-length lists to matrix rows. Zero-copy for a `pa.Array` when `dtype` is None."""
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `left` and `right`."""
    distances = (-2 * left) @ right.T
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)


def group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each label to its row indices, preserving their original order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(order, starts)[1:], strict=True))
