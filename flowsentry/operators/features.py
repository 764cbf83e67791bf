"""Model input preparation: float32 feature vectors and balanced class weights."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.numbers import FLOAT32_OVERFLOW
from flowsentry.functions.sql import array, literal, quoted
from flowsentry.schema import FEATURES, require_columns
from flowsentry.sources.small import computed_once

log = logging.getLogger(__name__)


def feature_vector(features: Sequence[str]) -> str:
    """Build SQL for a float32 array of the features. The caller must check for overflow."""
    return (
        f"CAST({array(f'float({quoted(name)})' for name in features)} AS ARRAY<FLOAT>)"
    )


def narrowed(feature: str) -> str:
    """Build SQL that casts a feature to float32. Overflow fails the job, naming the feature."""
    column = quoted(feature)
    error = literal(f"not finite as a 32-bit float: {feature}")
    return f"if(abs(double({column})) < {FLOAT32_OVERFLOW}, float({column}), raise_error({error}))"


def union_features(feature_lists: Iterable[Sequence[str]]) -> list[str]:
    """Return the distinct features across all lists, in first-seen order."""
    return list(dict.fromkeys(name for features in feature_lists for name in features))


def assemble(
    flows: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Assemble a ``features`` array from clean flows, passing through the ``keep`` columns.

    The column metadata records the feature names in order. A value that overflows float32 fails
    the job with an error that names its feature.
    """
    require_columns(flows, features)
    vector = F.expr(array(map(narrowed, features)))
    return flows.select(
        *keep, vector.alias("features", metadata={"names": list(features)})
    )


def align(
    flows: DataFrame,
    feature_orders: Mapping[str, Sequence[str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per flow and model, with ``features`` in that model's order, in one scan."""
    if not feature_orders:
        columns = ["string(NULL) AS model_key", *keep, "array(float(NULL)) AS features"]
        return flows.selectExpr(*columns).limit(0)
    all_features = union_features(feature_orders.values())
    feature_indices = [
        {"model_key": key, "places": [all_features.index(name) for name in features]}
        for key, features in feature_orders.items()
    ]
    # Use a single literal so that the generated code does not grow with the number of models.
    schema = "array<struct<model_key: string, places: array<int>>>"
    models = F.inline(F.from_json(F.lit(json.dumps(feature_indices)), schema))
    ordered = F.expr("transform(places, place -> get(features, place)) AS features")
    return (
        assemble(flows, all_features, keep)
        .select("*", models)
        .select("model_key", ordered, *keep)
    )


def balanced_class_weight(total_rows, class_rows):
    """Compute the weight that gives a class half the total weight. Accepts numbers or columns."""
    return total_rows / (2 * class_rows)


def count_rows_by_class(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return flows.groupBy(*by).agg(
        F.expr("count_if(label = 0) AS normal_rows"),
        F.expr("count_if(label = 1) AS attack_rows"),
    )


def class_weights(train_flows: DataFrame, by: str = "dataset") -> DataFrame:
    """Compute balanced class weights per group. Groups missing a class are logged and skipped."""
    counts = computed_once(count_rows_by_class(train_flows, [by]))
    has_both_classes = F.expr("normal_rows > 0 AND attack_rows > 0")
    for skipped_group in counts.where(~has_both_classes).toLocalIterator():
        log.warning(
            "refused to weigh the classes of %r: one has no rows", skipped_group[by]
        )
    classes = counts.where(has_both_classes).selectExpr(
        by,
        "stack(2, 0Y, normal_rows, 1Y, attack_rows) AS (label, class_rows)",
        "normal_rows + attack_rows AS train_rows",
    )
    return classes.withColumn(
        "weight", balanced_class_weight(F.col("train_rows"), F.col("class_rows"))
    )
