"""Detection reports on scored raw flows: alerts, their source hosts, and missed attacks."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions import numbers
from flowsentry.learning.bundle import Bundle
from flowsentry.operators.cleaning import clean, resolve_model_columns
from flowsentry.operators.features import union_features
from flowsentry.operators.scoring import score, score_raw
from flowsentry.schema import FEATURES

IS_ALERT = "p_attack > 0.5D"
HOUR_MS = 3_600_000

_CONTEXT_COLUMNS = ("flow_start_milliseconds", "ipv4_src_addr", "ipv4_dst_addr")


def scored_flows(raw_flows: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Return every flow with its start time, addresses, ``p_attack`` and ``prediction``.

    ``p_attack`` and ``prediction`` are null for unscored flows.
    """
    return score_raw(raw_flows, bundles, ["flow_id", *_CONTEXT_COLUMNS]).selectExpr(
        "flow_id",
        "dataset",
        *_CONTEXT_COLUMNS,
        "p_attack",
        f"int({IS_ALERT}) AS prediction",
    )


def alerts(raw_flows: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Return the flows classified as attacks by their dataset's model."""
    return scored_flows(raw_flows, bundles).where(IS_ALERT).drop("prediction")


def alerts_by_source_address(scored: DataFrame) -> DataFrame:
    """Aggregate the output of ``scored_flows`` by source address.

    Returns the mean score and the counts of scored flows, alerts and distinct alerted destinations.
    Spark counts distinct destinations by shuffling on source and destination together, after
    map-side aggregation, so a host that floods the network does not cause task skew.
    """
    return (
        scored.where("p_attack IS NOT NULL")
        .groupBy("ipv4_src_addr")
        .agg(
            F.count("*").alias("scored_flows"),
            F.expr(f"count_if({IS_ALERT}) AS alerts"),
            F.avg("p_attack").alias("mean_p_attack"),
            F.expr(
                f"count(DISTINCT if({IS_ALERT}, ipv4_dst_addr, NULL)) AS alerted_destinations"
            ),
        )
    )


def detection_by_attack(raw_flows: DataFrame, bundle: Bundle) -> DataFrame:
    """Compute one model's recall per dataset and attack category.

    Category names are trimmed and ASCII-lowercased so that variants are grouped together.
    """
    group_cols = ["dataset", "attack"]
    valid_flows = clean(
        raw_flows,
        union_features([FEATURES, bundle.features]),
        group_cols,
        fit_float32=True,
    )
    raw_category_counts = (
        score(valid_flows.where("label = 1"), [bundle], group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("attack_rows"),
            F.expr(f"count_if({IS_ALERT}) AS detected_rows"),
        )
    )
    normalised = f"translate(trim(attack), '{ascii_uppercase}', '{ascii_lowercase}')"
    category = F.expr(f"coalesce(nullif({normalised}, ''), 'unknown') AS category")
    return (
        raw_category_counts.groupBy("dataset", category)
        .agg(*(F.sum(name).alias(name) for name in ("attack_rows", "detected_rows")))
        .selectExpr("*", "detected_rows / attack_rows AS recall_attack")
    )


def hourly_detection(raw_flows: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Count flows, scored flows, alerts and missed attacks per dataset and event-time hour."""
    _, label = resolve_model_columns(raw_flows, ())
    flows_with_hour = raw_flows.where("flow_start_milliseconds IS NOT NULL").selectExpr(
        "*",
        f"flow_start_milliseconds - pmod(flow_start_milliseconds, {HOUR_MS}) AS hour_start_ms",
        f"{numbers.as_label(label)} = 1 AS is_attack",
    )
    return (
        score_raw(flows_with_hour, bundles, ["hour_start_ms", "is_attack"])
        .groupBy("dataset", "hour_start_ms")
        .agg(
            F.count("*").alias("flows"),
            F.count("p_attack").alias("scored_flows"),
            F.expr(f"count_if({IS_ALERT}) AS alerts"),
            F.expr(f"count_if(is_attack AND NOT {IS_ALERT}) AS missed_attacks"),
        )
    )
