"""Measure distribution shift from a source's training data to explain cross-dataset results.

Scaling and projection are linear, so both reports can be derived from each dataset's moments. The
target flows are scanned once, regardless of the number of sources.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.batches import map_summaries
from flowsentry.operators.moments import Moments, feature_moments
from flowsentry.operators.pca import Projection, collect_projections
from flowsentry.operators.scaling import explode_scalers
from flowsentry.schema import FEATURES
from flowsentry.sources.small import map_pages, computed_once


def feature_shift(source_scalers: DataFrame, target_scalers: DataFrame) -> DataFrame:
    """Compute each target feature's mean and standard deviation under each source's scaler.

    A mean of 0 and a standard deviation of 1 indicate no shift.
    """
    sources = explode_scalers(source_scalers).alias("s")
    targets = explode_scalers(target_scalers).alias("t")
    return sources.join(targets, "feature").selectExpr(
        "s.dataset AS source",
        "t.dataset AS target",
        "feature",
        "t.rows AS test_rows",
        "(t.mean - s.mean) / s.scale AS scaled_mean",
        "t.stddev / s.scale AS scaled_stddev",
    )


def retained_variance(
    source_projections: DataFrame,
    target_flows: DataFrame,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the mean squared norm of standardised target flows and the share each PCA retains.

    ``features`` must include the features of every source projection.
    """
    target_moments = computed_once(feature_moments(target_flows, features))
    return map_pages(
        source_projections,
        "dataset",
        lambda page: _compute_retained_variance(
            collect_projections(page), target_moments, features
        ),
    )


def _compute_retained_variance(
    projections: Mapping[str, Projection],
    target_moments: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    def compare_to_sources(row: dict) -> Iterator[dict]:
        target = Moments.from_row(row)
        for source, proj in projections.items():
            indices = proj.places_in(features)
            scaled_mean = proj.standardised(target.mean[indices])
            scaled_scatter = target.scatter[np.ix_(indices, indices)] / np.outer(
                proj.scaler_scale, proj.scaler_scale
            )
            second_moments = scaled_scatter / target.rows + np.outer(
                scaled_mean, scaled_mean
            )
            total = np.trace(second_moments)
            retained = np.trace(proj.pca_axes @ second_moments @ proj.pca_axes.T)
            yield {
                "source": source,
                "target": row["dataset"],
                "test_rows": target.rows,
                "mean_square_total": total,
                "mean_square_kept": np.clip(retained, 0, total),
            }

    schema = """source string, target string, test_rows bigint,
                 mean_square_total double, mean_square_kept double"""
    pairs = map_summaries(target_moments, compare_to_sources, schema)
    return pairs.withColumn(
        "retained_share", F.try_divide("mean_square_kept", "mean_square_total")
    )
