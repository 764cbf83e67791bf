"""Shared DuckDB SQL fragments."""

from __future__ import annotations

from collections.abc import Sequence

from flowsentry.schema import FEATURES, RAW_TYPES

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
DECIMAL_PATTERN = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?"
NUMBER_PATTERN = f"(?i){WHITESPACE_PATTERN}([+-]?(?:{DECIMAL_PATTERN}|infinity|inf|nan)){WHITESPACE_PATTERN}"


def parse_double(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}')
                    THEN regexp_extract({expr}, '{NUMBER_PATTERN}', 1)::DOUBLE END"""


def raw_column_as_double(column: str) -> str:
    return (
        parse_double(column) if RAW_TYPES[column] == "string" else f"{column}::DOUBLE"
    )


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def select_typed_flows(
    features: Sequence[str] = FEATURES, keep: str = "flow_id, dataset"
) -> str:
    return f"""
        SELECT {keep}, {", ".join(f"{raw_column_as_double(name)} AS {name}" for name in features)},
               TRY_CAST(round({parse_double("label")}) AS TINYINT) AS label
        FROM raw_flows"""


def is_clean(features: Sequence[str] = FEATURES) -> str:
    return " AND ".join(
        ["label IN (0, 1)", *(f"isfinite({name})" for name in features)]
    )


def select_clean_flows(features: Sequence[str] = FEATURES) -> str:
    return f"SELECT * FROM ({select_typed_flows(features)}) WHERE {is_clean(features)}"


CONFUSION_COUNTS = f"""
    {count_where("label = 0 AND p_attack <= p_normal")} AS tn,
    {count_where("label = 0 AND p_attack > p_normal")} AS fp,
    {count_where("label = 1 AND p_attack <= p_normal")} AS fn,
    {count_where("label = 1 AND p_attack > p_normal")} AS tp"""

ACCURACY = "(tp + tn) / (tn + fp + fn + tp)"
PRECISION = safe_divide("tp", "tp + fp")
RECALL = safe_divide("tp", "tp + fn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
ATTACK_METRICS = (
    f"{PRECISION} AS precision_attack, {RECALL} AS recall_attack, {F1} AS f1_attack"
)

# Check for NaN explicitly: Parquet min/max statistics exclude NaN, and DuckDB skips a range
# predicate when the statistics suggest that every row satisfies it.
HAS_VALID_PROBABILITIES = " AND ".join(
    f"NOT isnan({name}) AND {name} BETWEEN 0 AND 1" for name in ("p_normal", "p_attack")
)


def select_valid_scores(scores_table: str) -> str:
    return f"(SELECT * FROM {scores_table} WHERE label IN (0, 1) AND {HAS_VALID_PROBABILITIES})"


def midrank(partition_by: str, score_column: str) -> str:
    """Build a SQL expression that ranks rows within a partition, giving ties their average rank."""
    return f"""rank() OVER (PARTITION BY {partition_by} ORDER BY {score_column})
               + (count(*) OVER (PARTITION BY {partition_by}, {score_column}) - 1) / 2 AS midrank"""


# Rank-sum (Mann-Whitney U) formula for ROC AUC. Requires a ``midrank`` column.
ROC_AUC = f"""(avg(midrank) FILTER (WHERE label = 1) - ({count_where("label = 1")} + 1) / 2)
               / nullif({count_where("label = 0")}, 0)"""
