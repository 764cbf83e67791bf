"""Raw flow cleaning using one projection and one filter, with no shuffle or Python UDFs.

A flow is clean if all selected features are finite numbers and its label rounds to 0 or 1. There
is no imputation or deduplication, and other columns are not validated. The functions support both
batch and streaming DataFrames. ``keep`` lists columns to pass through unchanged, such as a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from flowsentry.functions import numbers
from flowsentry.functions.sql import all_of, any_of, quoted
from flowsentry.schema import FEATURES, LABEL, resolve_columns


def exclude_label(features: Sequence[str]) -> list[str]:
    """Remove the label column from a feature list, wherever it appears."""
    return [name for name in features if name.lower() != LABEL]


def resolve_model_columns(
    flows: DataFrame, features: Sequence[str]
) -> tuple[dict[str, StructField], StructField]:
    """Return the feature fields by name, and the label field.

    Raises a single error listing all missing columns.
    """
    columns = resolve_columns(flows, [*exclude_label(features), LABEL])
    label = columns.pop(LABEL)
    return columns, label


def select_features(
    flows: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the features, ordered and named as listed, then the label. Values are unchanged."""
    columns, label = resolve_model_columns(flows, features)
    selected = {**columns, LABEL: label}
    return flows.selectExpr(
        *map(quoted, keep),
        *(
            f"{quoted(field.name)} AS {quoted(name)}"
            for name, field in selected.items()
        ),
    )


def safe_cast(
    flows: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the features to double and the label to tinyint. Unparseable values become null."""
    columns, label = resolve_model_columns(flows, features)
    return flows.selectExpr(
        *map(quoted, keep),
        *(
            f"{numbers.as_double(field)} AS {quoted(name)}"
            for name, field in columns.items()
        ),
        f"{numbers.as_label(label)} AS {LABEL}",
    )


def drop_invalid_labels(flows: DataFrame) -> DataFrame:
    """Keep only flows whose label rounds to 0 or 1."""
    _, label = resolve_model_columns(flows, ())
    return flows.where(numbers.is_valid_label(label))


def drop_incomplete(flows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Drop flows with a missing feature or label. Unlike ``dropna``, this keeps NaN."""
    columns, label = resolve_model_columns(flows, features)
    return flows.where(
        f"NOT {any_of(map(numbers.is_missing, [*columns.values(), label]))}"
    )


def drop_non_finite(flows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Drop flows with a NaN or infinite feature value. Missing values are ignored."""
    columns = resolve_columns(flows, exclude_label(features))
    return flows.where(f"NOT {any_of(map(numbers.is_non_finite, columns.values()))}")


def is_clean(
    flows: DataFrame, features: Sequence[str] = FEATURES, fit_float32: bool = False
) -> str:
    """Combine all cleaning rules into one SQL predicate that is false or null for invalid rows."""
    columns, label = resolve_model_columns(flows, features)
    finite_checks = (
        numbers.is_finite(field, fit_float32) for field in columns.values()
    )
    return all_of([*finite_checks, numbers.is_valid_label(label)])


def clean(
    flows: DataFrame,
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = (),
    fit_float32: bool = False,
) -> DataFrame:
    """Return the valid flows, with the features as doubles followed by the label as a tinyint.

    ``fit_float32`` also drops flows with a value too large for a model's 32-bit input.
    """
    valid_flows = flows.where(is_clean(flows, features, fit_float32))
    return valid_flows.selectExpr(
        *map(quoted, keep), *_clean_column_exprs(flows, features)
    )


def with_clean_flag(
    flows: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return all flows with an ``is_clean`` flag. Valid rows get the same values as in ``clean``."""
    flag_expr = f"{is_clean(flows, features)} IS TRUE AS is_clean"
    return flows.selectExpr(
        *map(quoted, keep), *_clean_column_exprs(flows, features), flag_expr
    )


def _clean_column_exprs(flows: DataFrame, features: Sequence[str]) -> list[str]:
    columns, label = resolve_model_columns(flows, features)
    casts = [
        f"{numbers.as_double_unchecked(field)} AS {quoted(name)}"
        for name, field in columns.items()
    ]
    return [*casts, f"{numbers.as_label(label)} AS {LABEL}"]


def rejected_flows(
    flows: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return flows dropped by ``clean``, flagged ``bad_label``, ``incomplete``, ``non_finite``."""
    columns, label = resolve_model_columns(flows, features)
    return flows.where(f"{is_clean(flows, features)} IS NOT TRUE").selectExpr(
        *map(quoted, keep),
        f"({numbers.is_valid_label(label)}) IS NOT TRUE AS bad_label",
        f"{any_of(map(numbers.is_missing, columns.values()))} AS incomplete",
        f"{any_of(map(numbers.is_non_finite, columns.values()))} AS non_finite",
    )
