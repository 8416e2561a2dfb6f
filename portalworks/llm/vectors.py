"""Embedding validation and quantisation shared by the vector operators.

Components are quantised to integers, so distances and scores are exact and independent of summation order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portalworks.llm.corpus import deduplicate_by_id

# Each dtype, paired with the magnitude below which it represents every integer exactly.
_EXACT_DTYPE_LIMITS = (
    (np.float32, 1 << 24),
    (np.float64, 1 << 53),
    (np.int64, 1 << 63),
)


def quantise_embeddings(
    embeddings: DataFrame, scale: int, dimensions: int | None = None
) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantised to an integer ``vector`` as floor(scale * x).

    Rows are dropped if the id is null, if the vector is null or contains a null, NaN or infinity, or
    if ``dimensions`` is given and the length differs. The remaining rows are deduplicated by id,
    keeping the greatest vector. Other columns are not read.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf'))"
    if dimensions is not None:
        is_valid += f" AND size(embedding) = {dimensions}"
    valid_df = embeddings.filter(is_valid).selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "embedding"
    )
    return deduplicate_by_id(valid_df, "vec_id", "embedding").selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per vector, zero-padded or truncated to ``dimensions``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = max(dimensions, lengths.max(initial=0))
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def select_exact_dtype(*matrices: np.ndarray) -> type:
    """Return the fastest dtype in which all row inner products are exact. Raise ``OverflowError`` rather than wrap around."""
    max_abs = max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    for dtype, limit in _EXACT_DTYPE_LIMITS:
        if matrices[0].shape[1] * max_abs**2 < limit:
            return dtype
    max_sq_norm = max(
        np.square(matrix, dtype=np.float64).sum(axis=1).max(initial=0)
        for matrix in matrices
    )
    if max_sq_norm < 0.999 * 2**63:
        return np.int64
    raise OverflowError(
        "These vectors are too long for 64-bit arithmetic; quantise them with a smaller scale"
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(select_exact_dtype(matrix))
    return np.einsum("ij,ij->i", matrix, matrix).astype(np.int64)
