"""Principal component analysis (PCA) of each dataset's standardised features."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from flowsentry.functions.batches import (
    to_matrix,
    apply_in_slices,
    map_summaries,
    require_finite,
    group_row_indices,
)
from flowsentry.operators.features import feature_vector, union_features
from flowsentry.operators.moments import Moments, feature_moments
from flowsentry.schema import FEATURES, require_columns
from flowsentry.sources.small import Page, map_pages

DEFAULT_COMPONENTS = 20

_COLUMNS = """dataset string, features array<string>,
              scaler_mean array<double>, scaler_scale array<double>,
              pca_mean array<double>, pca_axes array<array<double>>,
              variances array<double>, variance_ratios array<double>"""

# Loadings this close in magnitude are tied; perfectly anticorrelated features differ only by rounding.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class Projection:
    """A fitted scaler and PCA axes that transform a flow's feature columns into model input."""

    features: tuple[str, ...]
    scaler_mean: np.ndarray
    scaler_scale: np.ndarray
    pca_mean: np.ndarray
    pca_axes: np.ndarray

    ARRAYS = ("scaler_mean", "scaler_scale", "pca_mean", "pca_axes")

    def __post_init__(self):
        for name in self.ARRAYS:
            if getattr(self, name).shape[-1] != len(self.features):
                raise ValueError(
                    f"{name} does not fit a list of {len(self.features)} features"
                )

    @classmethod
    def from_row(cls, row: Mapping) -> Projection:
        return cls(
            tuple(row["features"]), *(np.array(row[name], float) for name in cls.ARRAYS)
        )

    def to_row(self) -> dict:
        arrays = {name: getattr(self, name).tolist() for name in self.ARRAYS}
        return {"features": list(self.features), **arrays}

    def places_in(self, columns: Sequence[str]) -> list[int]:
        """Return the index of each feature in ``columns``, in feature order."""
        return [columns.index(name) for name in self.features]

    def standardised(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.scaler_mean) / self.scaler_scale - self.pca_mean

    def components(self, matrix: np.ndarray) -> np.ndarray:
        return self.standardised(matrix) @ self.pca_axes.T


def compute_principal_axes(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances (descending) and unit principal axes of the standardised features.

    An eigenvector's sign is arbitrary, so its largest loading is made positive (the first on ties).
    """
    covariance = (
        moments.scatter / np.outer(moments.scale, moments.scale) / (moments.rows - 1)
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1]
    max_abs_indices = np.argmax(
        np.abs(axes) >= np.abs(axes).max(axis=1, keepdims=True) - _TIE_TOLERANCE, axis=1
    )
    signs = np.sign(axes[np.arange(len(axes)), max_abs_indices])
    return np.maximum(variances[::-1], 0), axes * signs[:, None]


def fit_pca_from_moments(
    moments: Moments, num_components: int, features: Sequence[str]
) -> dict:
    """Build one ``fit_pca`` output row from ``moments``, without the ``dataset`` column."""
    variances, axes = compute_principal_axes(moments)
    ratios = variances / variances.sum() if variances.any() else variances
    pca_mean = np.zeros(len(features))
    projection = Projection(
        features, moments.mean, moments.scale, pca_mean, axes[:num_components]
    )
    variance_stats = {
        "variances": variances[:num_components],
        "variance_ratios": ratios[:num_components],
    }
    return projection.to_row() | variance_stats


def fit_pca(
    flows: DataFrame,
    num_components: int = DEFAULT_COMPONENTS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit a scaler and PCA axes for each ``dataset`` with more than ``num_components`` rows.

    Each row has the ``Projection`` fields, plus the axes' ``variances`` and ``variance_ratios``.
    """
    if not 0 < num_components <= len(features):
        raise ValueError(
            f"cannot find {num_components} axes among {len(features)} features"
        )

    def fit_dataset(row: dict) -> Iterator[dict]:
        yield {
            "dataset": row["dataset"],
            **fit_pca_from_moments(Moments.from_row(row), num_components, features),
        }

    eligible_moments = feature_moments(flows, features).where(
        f"rows > {num_components}"
    )
    return map_summaries(eligible_moments, fit_dataset, _COLUMNS)


def explode_loadings(pca_models: DataFrame) -> DataFrame:
    """Return ``loading`` and ``variance``, one row per dataset, ``component`` and ``feature``."""
    axes = pca_models.selectExpr(
        "dataset", "features", "variances", "posexplode(pca_axes) AS (at, axis)"
    )
    return axes.selectExpr(
        "dataset",
        "at + 1 AS component",
        "inline(arrays_zip(features, axis)) AS (feature, loading)",
        "variances[at] AS variance",
    )


def explained_variance(pca_models: DataFrame) -> DataFrame:
    """Return each component's individual and cumulative explained variance ratio."""
    cumulative_expr = "aggregate(slice(variance_ratios, 1, at + 1), 0D, (total, ratio) -> total + ratio)"
    return pca_models.selectExpr(
        "*", "posexplode(variance_ratios) AS (at, variance_ratio)"
    ).selectExpr(
        "dataset",
        "at + 1 AS component",
        "variance_ratio",
        f"least({cumulative_expr}, 1D) AS cumulative_ratio",
    )


def collect_projections(page: Page) -> dict[str, Projection]:
    """Return a page's projections by dataset. At a few kilobytes each, they can ship with tasks."""
    return {row["dataset"]: Projection.from_row(row) for row in page.rows}


def project(
    flows: DataFrame,
    pca_models: DataFrame,
    num_components: int = DEFAULT_COMPONENTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply each dataset's PCA model, returning ``dataset``, ``keep`` and ``pc_01``, ``pc_02``, ...

    Flows whose dataset has no model are dropped. No shuffle is needed: models are sent to the tasks
    one page at a time, and each page reads only the flows of its own datasets.
    """
    return map_pages(
        pca_models,
        "dataset",
        lambda page: _apply_projections(
            flows, collect_projections(page), num_components, keep
        ),
    )


def _apply_projections(
    flows: DataFrame,
    projections: Mapping[str, Projection],
    num_components: int,
    keep: Sequence[str],
) -> DataFrame:
    features = union_features(
        projection.features for projection in projections.values()
    )
    require_columns(flows, features)
    passthrough_cols = ["dataset", *keep]
    component_cols = [f"pc_{number:02d}" for number in range(1, num_components + 1)]

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = require_finite(
                to_matrix(batch["features"], len(features)), features
            )
            projected = np.empty((num_components, batch.num_rows))
            for dataset, row_indices in group_row_indices(batch["dataset"]):
                dataset_matrix = matrix[row_indices].take(
                    projections[dataset].places_in(features), axis=1
                )
                projected[:, row_indices] = apply_in_slices(
                    projections[dataset].components, dataset_matrix
                ).T[:num_components]
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *projected],
                [*passthrough_cols, *component_cols],
            )

    vectors = flows.where(flows.dataset.isin(list(projections))).selectExpr(
        *passthrough_cols, f"{feature_vector(features)} AS features"
    )
    component_fields = [StructField(name, DoubleType()) for name in component_cols]
    return vectors.mapInArrow(
        project_batches, StructType([*vectors.schema[:-1], *component_fields])
    )
