"""Data quality metrics for auditing pipeline stages. Each audit scans its input once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions import numbers, ratios
from flowsentry.functions.sql import all_of, array, literal, quoted
from flowsentry.operators.cleaning import is_clean, resolve_model_columns
from flowsentry.schema import FEATURES, LABEL

_NULL, _UNREADABLE, _NON_FINITE = 1, 2, 3


def table_shape(
    flows: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``total_rows`` per group and the number of ``features`` present in the schema."""
    present = {name.lower() for name in flows.columns}
    feature_count = sum(name.lower() in present for name in features)
    counts = flows.groupBy(*by).agg(F.count("*").alias("total_rows"))
    return counts.withColumn("feature_count", F.lit(feature_count))


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, type, and non-null and null counts."""
    non_null_counts = array(f"count({quoted(name)})" for name in table.columns)
    columns = array(
        f"struct({literal(name)} AS name, {literal(column_type)} AS type)"
        for name, column_type in table.dtypes
    )
    return (
        table.selectExpr("count(*) AS total", f"{non_null_counts} AS filled")
        .selectExpr("*", f"posexplode({columns}) AS (place, column)")
        .selectExpr(
            "column.name AS column_name",
            "place + 1 AS position",
            "column.type AS column_type",
            "filled[place] AS filled_values",
            "total - filled[place] AS null_values",
        )
    )


def label_counts(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per label, including invalid and null labels. Labels are returned as strings."""
    _, label = resolve_model_columns(flows, ())
    counts = flows.groupBy(*by, quoted(label.name)).count()
    return counts.selectExpr(
        *by, f"string({quoted(label.name)}) AS {LABEL}", "count AS total"
    )


def label_counts_by_stage(
    flows: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count rows per label before cleaning (``stage`` 'raw') and after it ('clean')."""
    _, label = resolve_model_columns(flows, features)
    counts = _count_rows_before_and_after(flows, [*by, quoted(label.name)], features)
    stages = f"""stack(2,
        'raw', string({quoted(label.name)}), rows_before,
        'clean', string({numbers.as_label(label)}), rows_after) AS (stage, stage_label, total)"""
    return (
        counts.selectExpr(*by, stages)
        .where("total > 0")
        .groupBy(*by, "stage", F.col("stage_label").alias(LABEL))
        .agg(F.sum("total").alias("total"))
    )


def cleaning_impact(
    flows: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count rows per group before and after cleaning, with the number and percentage removed."""
    return with_removed_rows(_count_rows_before_and_after(flows, by, features))


def with_removed_rows(counts: DataFrame) -> DataFrame:
    """Add ``rows_removed`` and ``pct_removed``, derived from ``rows_before`` and ``rows_after``."""
    return counts.selectExpr(
        "*",
        "rows_before - rows_after AS rows_removed",
        f"{ratios.safe_divide('100 * (rows_before - rows_after)', 'rows_before')} AS pct_removed",
    )


def _count_rows_before_and_after(
    flows: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    flagged = flows.selectExpr(*by, f"{is_clean(flows, features)} AS _clean")
    return flagged.groupBy(*by).agg(
        F.count("*").alias("rows_before"), F.count_if("_clean").alias("rows_after")
    )


def dropped_rows_by_feature(
    flows: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count each feature's invalid values by type, and the rows dropped solely because of it.

    Rows are pre-aggregated by error pattern. Most rows have no errors, so only a few patterns,
    rather than all input rows, are exploded into one row per feature.
    """
    columns, label = resolve_model_columns(flows, features)
    error_codes = f"""zip_with(
        {array(f"{quoted(field.name)} IS NULL" for field in columns.values())},
        {array(map(numbers.as_double, columns.values()))},
        (is_null, number) -> CASE WHEN is_null THEN {_NULL}
                                  WHEN number IS NULL THEN {_UNREADABLE}
                                  WHEN abs(number) >= {numbers.INFINITY} THEN {_NON_FINITE} END)"""
    patterns = flows.selectExpr(
        *by,
        f"if({all_of(map(numbers.is_finite, columns.values()))}, NULL, {error_codes}) AS faults",
        f"{numbers.is_valid_label(label)} AS labelled",
    )
    per_feature = (
        patterns.groupBy(*by, "faults", "labelled")
        .count()
        .selectExpr("*", "labelled AND size(array_compact(faults)) = 1 AS one_fault")
        .selectExpr(
            "*", f"posexplode({array(map(literal, columns))}) AS (place, feature)"
        )
    )
    conditions = {
        "null_values": f"faults[place] = {_NULL}",
        "unreadable_values": f"faults[place] = {_UNREADABLE}",
        "non_finite_values": f"faults[place] = {_NON_FINITE}",
        "sole_cause_rows": "faults[place] IS NOT NULL AND one_fault",
    }
    return per_feature.groupBy(*by, "feature").agg(
        *(
            F.expr(f"sum(if({cond}, count, 0)) AS {name}")
            for name, cond in conditions.items()
        )
    )


def split_distribution(flows: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Count rows per group, per ``split`` and per split and label, with each share of the group."""
    grouping_sets = [[*by], [*by, "split"], [*by, "split", LABEL]]
    totals = (
        flows.groupBy(*grouping_sets[-1])
        .count()
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(F.sum("count").alias("total"))
    )
    return totals.withColumn(
        "share", F.col("total") / F.max("total").over(Window.partitionBy(*by))
    )
