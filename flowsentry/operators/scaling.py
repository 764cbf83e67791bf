"""Standard scaling per dataset: (value - mean) / population standard deviation.

Spark ML's scaler is not used: it fits one table at a time, divides by n - 1, and always maps a
feature that was constant in training to 0, which masks the distribution shifts between networks
that cross-dataset evaluation is meant to detect.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from flowsentry.functions.batches import map_summaries
from flowsentry.functions.sql import array, literal, quoted
from flowsentry.operators.features import narrowed
from flowsentry.operators.moments import Moments, feature_moments
from flowsentry.schema import FEATURES, require_columns
from flowsentry.sources.small import join_summary

_COLUMNS = """dataset string, rows bigint, features array<string>,
              mean array<double>, stddev array<double>, scale array<double>"""


def fit_scalers(flows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fit one scaler per ``dataset``.

    Returns ``rows`` and the arrays ``features``, ``mean``, ``stddev`` and ``scale``.
    """

    def build_scaler(row: dict) -> Iterator[dict]:
        moments = Moments.from_row(row)
        yield {
            **row,
            "features": features,
            "stddev": moments.stddev,
            "scale": moments.scale,
        }

    return map_summaries(feature_moments(flows, features), build_scaler, _COLUMNS)


def explode_scalers(scalers: DataFrame) -> DataFrame:
    """Explode scalers into one row per dataset and ``feature``, with its 1-based ``position``."""
    return scalers.selectExpr(
        "*", "posexplode(features) AS (place, feature)"
    ).selectExpr(
        "dataset",
        "feature",
        "place + 1 AS position",
        "rows",
        *(f"{name}[place] AS {name}" for name in ("mean", "stddev", "scale")),
    )


def standardise(
    flows: DataFrame,
    scalers: DataFrame,
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply each dataset's scaler, returning ``dataset``, ``keep`` and the scaled features.

    Scalers must cover ``features``, in any order. Flows whose dataset has no scaler are dropped.
    """
    require_columns(flows, features)
    missing_feature_error = "raise_error('the scaler does not cover ' || name)"
    position_expr = f"int(coalesce(nullif(array_position(features, name), 0), {missing_feature_error}))"
    feature_names = array(map(literal, features))
    statistics = scalers.selectExpr(
        "dataset",
        f"transform({feature_names}, name -> element_at(mean, {position_expr})) AS _mean",
        f"transform({feature_names}, name -> element_at(scale, {position_expr})) AS _scale",
    )
    scaled_exprs = (
        f"({narrowed(name)} - get(_mean, {index})) / get(_scale, {index}) AS {quoted(name)}"
        for index, name in enumerate(features)
    )
    return join_summary(flows, statistics, ["dataset"]).selectExpr(
        "dataset", *keep, *scaled_exprs
    )
