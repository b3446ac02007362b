"""Lists of numbers as the rows of a matrix, inside a task."""

import numpy as np
import pyarrow as pa

from filinglake.llm.arrays import list_offsets

# The rows of pairs are gathered about this many numbers at a time, which keeps them in the processor's cache.
_MAX_GATHER_ELEMENTS = 2**17


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of doubles per list. Shorter and null lists end in zeros, and a null number is NaN."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    sizes = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(sizes), sizes.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """The rows cut, or padded with zeros, so that they can be multiplied with rows of that width."""
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))[:, :width]


def compute_pair_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """The inner product of each listed pair of rows."""
    products = np.zeros(len(left_rows), left.dtype)
    step = _MAX_GATHER_ELEMENTS // (left.shape[1] + 1) + 1
    for start in range(0, len(products), step):
        part = slice(start, start + step)
        products[part] = np.einsum(
            "ij,ij->i", left[left_rows[part]], right[right_rows[part]]
        )
    return products
