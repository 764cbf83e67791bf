"""Evaluation of a network on the validation set, run after every training epoch.

The rows are projected once and written to shared storage as packed matrices, which a task reads
several times faster than columns. Row order does not affect the counts, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsentry.functions.batches import (
    MAX_SCAN_TASKS,
    to_matrix,
    apply_in_slices,
    require_finite,
)
from flowsentry.functions.ratios import CONFUSION_CONDITIONS
from flowsentry.learning.blocks import PACKED_COLUMNS, unpack_blocks
from flowsentry.learning.network import Network, cross_entropy
from flowsentry.learning.settings import TrainingSettings
from flowsentry.operators.features import feature_vector
from flowsentry.operators.pca import Projection
from flowsentry.sources.parquet import read_parquet, write_parquet

# A packed matrix exceeds a megabyte, so Parquet must check the row group size from the first row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def pack_validation_rows(
    flows: DataFrame, projection: Projection, path: str
) -> DataFrame:
    """Write the flows' principal components and labels to ``path``, for ``validate``."""
    features = projection.features

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = require_finite(
                to_matrix(batch["features"], len(features)), features
            )
            inputs = apply_in_slices(projection.components, matrix)
            labels = batch["label"].to_numpy()
            yield pa.record_batch(
                {"inputs": [inputs.tobytes()], "labels": [labels.tobytes()]}
            )

    df = flows.selectExpr(
        f"{feature_vector(features)} AS features", "tinyint(label) AS label"
    )
    packed_df = df.mapInArrow(pack_batches, PACKED_COLUMNS)
    write_parquet(packed_df, path, compression="none", **_SMALL_ROW_GROUP_OPTIONS)
    return read_parquet(flows.sparkSession, path, packed_df.schema).coalesce(
        MAX_SCAN_TASKS
    )


def validate(
    network: Network, packed_df: DataFrame, settings: TrainingSettings
) -> dict[str, float]:
    """Compute loss, accuracy, and the target class's metrics and confusion counts in one pass."""

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scorer, totals = network.scorer(), np.zeros(5)
        for batch in batches:
            for inputs, labels in unpack_blocks(batch, np.float64):
                log_odds = apply_in_slices(scorer, inputs[:, : network.widths[0]])
                is_target = labels == settings.target_label
                predicted_target = (log_odds > 0) == settings.target_label
                confusion_counts = np.bincount(
                    2 * is_target + predicted_target, minlength=4
                )
                totals += [cross_entropy(log_odds, labels).sum(), *confusion_counts]
        yield pa.record_batch({"totals": [totals]})

    subtotals = packed_df.mapInArrow(
        evaluate_partition, "totals array<double>"
    ).toArrow()["totals"]
    loss, tn, fp, fn, tp = to_matrix(subtotals.combine_chunks(), 5).sum(axis=0).tolist()
    num_rows = tn + fp + fn + tp
    return {
        "val_loss": _safe_divide(loss, num_rows) + network.penalty(settings.l2_factor),
        "val_accuracy": _safe_divide(tp + tn, num_rows),
        "val_f1": _safe_divide(2 * tp, 2 * tp + fp + fn),
        "val_precision": _safe_divide(tp, tp + fp),
        "val_recall": _safe_divide(tp, tp + fn),
        **{
            f"val_{name}": int(n)
            for name, n in zip(CONFUSION_CONDITIONS, (tn, fp, fn, tp))
        },
    }


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0
