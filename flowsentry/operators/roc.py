"""ROC curves and AUC, computed without sorting a group's scores in a single task.

Rows are first counted per distinct score, which combines ties on the map side. The distinct scores
are then range-partitioned into buckets that are sorted independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions import ratios
from flowsentry.functions.sql import array
from flowsentry.operators.metrics import confusion_counts
from flowsentry.operators.ranking import (
    BUCKET,
    fit_quantile_bucketizer,
    with_running_totals,
)

DEFAULT_FPR_BUDGETS = (0.001, 0.01, 0.05)

_CLASS_COUNT_COLUMNS = ("normal_rows", "attack_rows")

# Sketches are merged per group of scan tasks; the groups' quantiles are then weighted by row count.
_SKETCHES_PER_MERGE_GROUP = 1_024

# Sixteen buckets per power of two, so each holds fewer than a million distinct 32-bit floats.
_FLOAT32_BUCKET = "floor(16 * log2(p_attack + 1e-46))"


def roc_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, counting attack and normal flows at or above it."""
    totals = with_running_totals(
        _bucket_scores(scores, by), by, ["p_attack"], _CLASS_COUNT_COLUMNS
    )
    tp, fp = (
        f"{column}_total - {column}_so_far + {column}"
        for column in ("attack_rows", "normal_rows")
    )
    return totals.selectExpr(
        *by,
        "p_attack AS threshold",
        f"{tp} AS tp",
        f"{fp} AS fp",
        f"try_divide({tp}, attack_rows_total) AS tpr",
        f"try_divide({fp}, normal_rows_total) AS fpr",
    )


def alert_thresholds(
    scores: DataFrame,
    by: Sequence[str] = (),
    budgets: Sequence[float] = DEFAULT_FPR_BUDGETS,
) -> DataFrame:
    """Return the lowest-threshold ``roc_curve`` point within each false positive rate budget.

    Its columns are null if even the highest score exceeds the budget, or if no flow is normal.
    """
    aggregations = {
        "threshold": "min",
        "tp": "max",
        "fp": "max",
        "tpr": "max",
        "fpr": "max",
    }

    def build_point_expr(budget: float) -> str:
        budget_filter = f"FILTER (WHERE fpr <= {float(budget)!r}D)"
        fields = ", ".join(
            f"{agg_fn}({name}) {budget_filter} AS {name}"
            for name, agg_fn in aggregations.items()
        )
        return f"struct({float(budget)!r}D AS max_fpr, {fields})"

    points = (
        roc_curve(scores, by)
        .groupBy(*by)
        .agg(F.expr(array(map(build_point_expr, budgets))).alias("at"))
    )
    return points.selectExpr(*by, "inline(at)")


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact AUC: the fraction of correctly ranked attack-normal pairs, with ties as half.

    Returns ``normal_rows``, ``attack_rows`` and ``roc_auc``, which is null if a class is absent.
    """
    return _compute_auc(_bucket_scores(scores, by), by, [BUCKET, "p_attack"])


def confusion_counts_and_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``confusion_counts`` and ``roc_auc`` in one pass, for when scoring is expensive.

    For the AUC, scores are compared as 32-bit floats, the precision of a model's input. That
    bounds the size of fixed buckets, so no extra pass is needed to find quantiles.
    """
    float32_scores = scores.selectExpr("*", "float(p_attack) AS _score")
    counts = confusion_counts(float32_scores, [*by, "_score"]).withColumnRenamed(
        "_score", "p_attack"
    )
    bucketed_df = counts.selectExpr(
        "*",
        "tn + fp AS normal_rows",
        "fn + tp AS attack_rows",
        f"{_FLOAT32_BUCKET} AS {BUCKET}",
    )
    return _compute_auc(
        bucketed_df, by, [BUCKET, "p_attack"], carry=list(ratios.CONFUSION_CONDITIONS)
    )


def roc_auc_approx(
    scores: DataFrame, by: Sequence[str] = (), max_error: float = 0.002
) -> DataFrame:
    """Approximate ``roc_auc`` within ``max_error`` in one pass, using a quantile sketch per class.

    Each class is summarised by evenly spaced quantiles. For any score distribution, the AUC error
    is at most the sum of the two classes' rank errors: the sketch error plus half the spacing.
    """
    num_quantiles = math.ceil(2 / max_error)
    probabilities = ",".join(
        f"{(i + 0.5) / num_quantiles!r}" for i in range(num_quantiles)
    )
    sketches = (
        scores.where(ratios.IS_EVALUABLE)
        .withColumn(
            "team", F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE_GROUP}")
        )
        .groupBy(*by, "label", "team")
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(
                "p_attack",
                F.split(F.lit(probabilities), ",").cast("array<double>"),
                4 * num_quantiles,
            ).alias("quantiles"),
        )
    )
    # Each quantile represents rows / num_quantiles flows; defer the division to keep counts exact.
    weighted_quantiles = (
        sketches.selectExpr(*by, "label", "rows", "explode(quantiles) AS p_attack")
        .groupBy(*by, "p_attack")
        .agg(
            F.expr("sum(if(label = 0, rows, 0)) AS normal_rows"),
            F.expr("sum(if(label = 1, rows, 0)) AS attack_rows"),
        )
    )
    return _compute_auc(weighted_quantiles, by, ["p_attack"]).withColumns(
        {
            column: F.expr(f"{column} DIV {num_quantiles}")
            for column in _CLASS_COUNT_COLUMNS
        }
    )


def _bucket_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    evaluable_df = scores.where(ratios.IS_EVALUABLE)
    counts = evaluable_df.groupBy(*by, "p_attack").agg(
        F.expr("count_if(label = 0) AS normal_rows"),
        F.expr("count_if(label = 1) AS attack_rows"),
    )
    return fit_quantile_bucketizer(evaluable_df, "p_attack", scores.count()).transform(
        counts
    )


def _compute_auc(
    counts: DataFrame,
    by: Sequence[str],
    levels: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute AUC by rolling up score ranges over ``levels``, last to first, summing ``carry``.

    ``wins`` counts the pairs within a range in which the attack scores higher. When ranges merge,
    each attack also outranks all normal flows in the ranges below its own.
    """
    ranges = counts.selectExpr("*", "0.5D * attack_rows * normal_rows AS wins")
    for depth in reversed(range(len(levels))):
        parent_keys = [*levels[:depth], *by]
        level_window = Window.partitionBy(*parent_keys).orderBy(levels[depth])
        running_window = level_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranges = (
            ranges.withColumn(
                "normals_so_far", F.sum("normal_rows").over(running_window)
            )
            .groupBy(*parent_keys)
            .agg(
                F.expr(
                    "sum(wins + double(attack_rows) * (normals_so_far - normal_rows)) AS wins"
                ),
                *(
                    F.expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in (*_CLASS_COUNT_COLUMNS, *carry)
                ),
            )
        )
    auc_expr = "try_divide(wins, double(attack_rows) * normal_rows) AS roc_auc"
    return ranges.selectExpr(*by, *_CLASS_COUNT_COLUMNS, *carry, auc_expr)
