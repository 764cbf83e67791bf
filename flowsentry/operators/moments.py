"""Per-dataset feature means and covariances, computed in one pass without shuffling flows.

Scalers, principal axes and shift reports all derive from these. A covariance matrix needs the
products of all pairs of features, which one BLAS call per Arrow batch computes many times faster
than several hundred SQL aggregates would.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.batches import (
    arrow_schema,
    to_matrix,
    require_finite,
    group_row_indices,
)
from flowsentry.operators.features import feature_vector
from flowsentry.schema import FEATURES, require_columns

_COLUMNS = (
    "dataset string, rows bigint, mean array<double>, scatter array<array<double>>"
)

# Two-level tree aggregation: with a million scan tasks, each merge gets about a thousand partials.
_NUM_MERGE_GROUPS = 1_024


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, mean vector and scatter matrix (summed products of deviations from ``mean``).

    Using deviations avoids the catastrophic cancellation of raw sums of squares. A constant feature
    has its exact value as its mean and a scatter of exactly 0, regardless of partitioning.
    """

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Moments:
        first_row = matrix[0].astype(np.float64)
        deviations = matrix - first_row
        mean_offset = deviations.mean(axis=0)
        deviations -= mean_offset
        return cls(len(matrix), first_row + mean_offset, deviations.T @ deviations)

    @classmethod
    def from_row(cls, row: dict) -> Moments:
        return cls(row["rows"], np.array(row["mean"]), np.array(row["scatter"]))

    def to_row(self, dataset: str) -> dict:
        mean = self.mean.tolist()
        scatter = self.scatter.tolist()
        return {"dataset": dataset, "rows": self.rows, "mean": mean, "scatter": scatter}

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        total_rows = self.rows + other.rows
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.rows * other.rows / total_rows)
        mean = self.mean + delta * (other.rows / total_rows)
        return Moments(total_rows, mean, self.scatter + other.scatter + between_scatter)

    @property
    def stddev(self) -> np.ndarray:
        """The population standard deviation, which divides by n."""
        return np.sqrt(np.diag(self.scatter) / self.rows)

    @property
    def scale(self) -> np.ndarray:
        """The scaler's divisor. Constant features use 1, so that later drift stays detectable."""
        return np.where(self.stddev == 0, 1.0, self.stddev)


def feature_moments(flows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute moments of the features as float32: a ``Moments.from_row`` input per ``dataset``."""
    require_columns(flows, features)
    schema = arrow_schema(_COLUMNS)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Moments] = {}
        for batch in batches:
            matrix = require_finite(
                to_matrix(batch["features"], len(features)), features
            )
            for dataset, row_indices in group_row_indices(batch["dataset"]):
                partial = Moments.of_matrix(matrix[row_indices])
                totals[dataset] = (
                    totals[dataset].merged(partial) if dataset in totals else partial
                )
        row_indices = [moments.to_row(dataset) for dataset, moments in totals.items()]
        yield pa.RecordBatch.from_pylist(row_indices, schema)

    def merge_partials(partials: pa.Table) -> pa.Table:
        # Sort first: shuffle order is nondeterministic and would affect floating-point rounding.
        sorted_partials = partials.sort_by("task")
        rows = (
            batch.to_pylist()[0]
            for batch in sorted_partials.to_batches(max_chunksize=1)
        )
        moments = reduce(Moments.merged, map(Moments.from_row, rows))
        merged = pa.Table.from_pylist(
            [moments.to_row(partials["dataset"][0].as_py())], schema
        )
        return merged.append_column("task", sorted_partials["task"][:1])

    vectors = flows.selectExpr("dataset", f"{feature_vector(features)} AS features")
    partials = vectors.mapInArrow(summarise_partition, _COLUMNS).withColumn(
        "task", F.spark_partition_id()
    )
    group_moments = partials.groupBy(
        "dataset", F.col("task") % _NUM_MERGE_GROUPS
    ).applyInArrow(merge_partials, partials.schema)
    return (
        group_moments.groupBy("dataset")
        .applyInArrow(merge_partials, partials.schema)
        .drop("task")
    )
