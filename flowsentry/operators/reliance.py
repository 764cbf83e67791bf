"""Feature ablation: evaluate a model with one feature at a time fixed at its training mean."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.batches import (
    arrow_schema,
    to_matrix,
    apply_in_slices,
    require_finite,
    group_row_indices,
)
from flowsentry.functions.ratios import CONFUSION_CONDITIONS
from flowsentry.learning.bundle import Bundle
from flowsentry.operators.features import feature_vector
from flowsentry.schema import LABEL, require_columns

_COLUMNS = "dataset string, feature string, tn bigint, fp bigint, fn bigint, tp bigint"


def compute_ablation_counts(flows: DataFrame, bundle: Bundle) -> DataFrame:
    """Compute confusion counts per ``dataset`` and ablated ``feature`` (null for the baseline).

    Flows are scaled and projected once for all variants, and only the counts are shuffled.
    """
    features = bundle.features
    projection = bundle.projection
    schema = arrow_schema(_COLUMNS)
    require_columns(flows, [*features, LABEL], f"model {bundle.key!r}")
    ablated_features = [None, *dict.fromkeys(features)]
    feature_masks = np.array(
        [[name != ablated for name in features] for ablated in ablated_features]
    )
    masked_axes = (feature_masks[:, None, :] * projection.pca_axes).reshape(
        -1, len(features)
    )
    projected_mean = projection.pca_axes @ projection.pca_mean

    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = bundle.network.scorer()

        def predict(matrix: np.ndarray) -> np.ndarray:
            projected = (
                (matrix - projection.scaler_mean)
                / projection.scaler_scale
                @ masked_axes.T
            )
            variants = np.split(projected, len(ablated_features), axis=1)
            return np.column_stack(
                [scorer(variant - projected_mean) > 0 for variant in variants]
            )

        for batch in batches:
            matrix = require_finite(
                to_matrix(batch["features"], len(features)), features
            )
            outcomes = 2 * batch[LABEL].to_numpy()[:, None] + apply_in_slices(
                predict, matrix
            )
            for dataset, row_indices in group_row_indices(batch["dataset"]):
                counts = [
                    (outcomes[row_indices] == code).sum(axis=0)
                    for code in range(len(CONFUSION_CONDITIONS))
                ]
                yield pa.record_batch(
                    [[dataset] * len(ablated_features), ablated_features, *counts],
                    schema=schema,
                )

    vectors = flows.where("label IN (0, 1)").selectExpr(
        "dataset", LABEL, f"{feature_vector(features)} AS features"
    )
    sum_exprs = (F.sum(name).alias(name) for name in CONFUSION_CONDITIONS)
    return (
        vectors.mapInArrow(count_outcomes, _COLUMNS)
        .groupBy("dataset", "feature")
        .agg(*sum_exprs)
    )
