"""Helpers for processing Arrow record batches with numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 384

# Limits the number of partial aggregates to merge when each task emits one.
MAX_SCAN_TASKS = 16_384


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix. Null elements become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def require_finite(matrix: np.ndarray, features: Sequence[str]) -> np.ndarray:
    """Return ``matrix``, or raise a ``ValueError`` listing the features with non-finite values."""
    finite_mask = np.isfinite(matrix)
    if not finite_mask.all():
        non_finite = [
            name
            for name, finite in zip(features, finite_mask.all(axis=0))
            if not finite
        ]
        raise ValueError(f"not finite as a 32-bit float: {', '.join(non_finite)}")
    return matrix


def group_row_indices(keys: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Return a ``(key, row indices)`` pair for each distinct key, including null."""
    encoded = keys.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), row_indices)


def apply_in_slices(
    func: Callable[[np.ndarray], np.ndarray],
    matrix: np.ndarray,
    slice_rows: int = SLICE_ROWS,
) -> np.ndarray:
    """Apply a row-wise function to fixed-size slices, zero-padding the last one.

    Slices fit in the CPU cache. Also, BLAS summation order depends on the matrix shape, so a fixed
    shape gives each row a bitwise-identical result regardless of which batch it is in.
    """
    num_slices = len(matrix) // slice_rows + 1
    padded = np.zeros((num_slices * slice_rows, matrix.shape[1]), matrix.dtype)
    padded[: len(matrix)] = matrix
    return np.concatenate([func(chunk) for chunk in np.split(padded, num_slices)])[
        : len(matrix)
    ]


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a Spark schema such as ``"dataset string, rows bigint"``."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_summaries(
    summaries: DataFrame, func: Callable[[dict], Iterable[dict]], output_ddl: str
) -> DataFrame:
    """Flat-map a numpy function over the rows of a per-group summary, on the executors."""
    schema = arrow_schema(output_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for summary in batch.to_pylist() for row in func(summary)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return summaries.mapInArrow(map_batches, output_ddl)
