"""Classification metrics for scored flows: rows with ``label``, ``p_normal`` and ``p_attack``.

``confusion_counts`` scans the rows once, and the reports are derived from its result. They accept
arbitrary grouping columns, so they work per epoch, dataset or model-dataset pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions import ratios
from flowsentry.functions.sql import array
from flowsentry.schema import ATTACK, NORMAL

DEFAULT_THRESHOLDS_PCT = range(5, 100, 5)


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add the more probable class as ``prediction`` (normal on ties) and the attack ``score``.

    Both are null where a probability is missing or out of range.
    """
    return scores.selectExpr(
        "*",
        f"if({ratios.HAS_PROBABILITIES}, int({ratios.PREDICTS_ATTACK}), NULL) AS prediction",
        f"if({ratios.HAS_PROBABILITIES}, p_attack, NULL) AS score",
    )


def confusion_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` over rows with a label and both probabilities."""
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in ratios.CONFUSION_CONDITIONS.items()
    )
    return scores.where(ratios.IS_EVALUABLE).groupBy(*by).agg(*count_exprs)


def with_attack_metrics(
    counts: DataFrame, row_count_col: str = "scored_rows"
) -> DataFrame:
    """Add the row count, accuracy, and the attack class's precision, recall and F1."""
    return counts.selectExpr(
        "*",
        f"{ratios.TOTAL_ROWS} AS {row_count_col}",
        f"{ratios.accuracy()} AS accuracy",
        *ratios.class_metrics(),
    )


def target_class_metrics(
    counts: DataFrame, by: Sequence[str] = (), target_labels: Sequence[int] = (ATTACK,)
) -> DataFrame:
    """Compute accuracy, precision, recall and F1, one row per label taken as the positive class."""
    metric_structs = array(
        f"""struct({label} AS target_label, {ratios.TOTAL_ROWS} AS scored_rows,
                   {ratios.accuracy()} AS accuracy,
                   {", ".join(ratios.class_metrics("{}_target", label))})"""
        for label in target_labels
    )
    return counts.selectExpr(*by, f"inline({metric_structs})")


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reshape the counts into a 2x2 matrix with one row per true class, even if it is absent."""
    stack_expr = "stack(2, 'real_normal_0', tn, fp, 'real_attack_1', fn, tp)"
    return counts.selectExpr(
        *by, f"{stack_expr} AS (truth, pred_normal_0, pred_attack_1)"
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    metric_fns = (ratios.precision, ratios.recall, ratios.f1)
    metric_pairs = [(metric_fn(NORMAL), metric_fn(ATTACK)) for metric_fn in metric_fns]
    normal_support = ratios.support(NORMAL)
    attack_support = ratios.support(ATTACK)
    total_support = ratios.TOTAL_ROWS
    weighted_sums = (
        f"{normal} * {normal_support} + {attack} * {attack_support}"
        for normal, attack in metric_pairs
    )
    report = {
        "0": [*(normal for normal, _ in metric_pairs), normal_support],
        "1": [*(attack for _, attack in metric_pairs), attack_support],
        "accuracy": [*[ratios.accuracy()] * 3, total_support],
        "macro avg": [
            *(f"({normal} + {attack}) / 2" for normal, attack in metric_pairs),
            total_support,
        ],
        "weighted avg": [
            *(ratios.safe_divide(total, total_support) for total in weighted_sums),
            total_support,
        ],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in report.items()
    )
    return counts.selectExpr(
        *by,
        f"stack({len(report)}, {stack_args}) AS (row_name, precision, recall, f1_score, support)",
    )


def threshold_sweep(
    scores: DataFrame,
    by: Sequence[str] = (),
    thresholds_pct: Sequence[int] = DEFAULT_THRESHOLDS_PCT,
) -> DataFrame:
    """Compute counts and attack metrics per threshold, alerting when ``p_attack`` exceeds it.

    ``is_best`` marks the lowest threshold with the group's highest F1. A single aggregation covers
    all thresholds, which avoids exploding the input rows.
    """
    threshold_structs = array(
        f"""struct({pct} AS threshold_pct,
                   count_if(label = 0 AND p_attack > {pct / 100!r}D) AS fp,
                   count_if(label = 1 AND p_attack > {pct / 100!r}D) AS tp)"""
        for pct in thresholds_pct
    )
    counts = (
        scores.where(ratios.IS_EVALUABLE)
        .groupBy(*by)
        .agg(
            F.expr("count_if(label = 0) AS normals"),
            F.expr("count_if(label = 1) AS attacks"),
            F.expr(f"{threshold_structs} AS outcomes"),
        )
    )
    f1_window = Window.partitionBy(*by).orderBy(F.desc("f1_attack"), "threshold_pct")
    return (
        counts.selectExpr("*", "inline(outcomes)")
        .selectExpr(
            *by, "threshold_pct", "normals - fp AS tn", "fp", "attacks - tp AS fn", "tp"
        )
        .selectExpr("*", *ratios.class_metrics())
        .withColumn("is_best", F.row_number().over(f1_window) == 1)
    )


def calibration(
    scores: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compare mean ``p_attack`` with the observed attack rate in equal-width bins numbered from 1.

    Class weighting and domain shift between networks both cause miscalibration, in which case a
    score can no longer be interpreted as the probability of an attack.
    """
    bin_expr = F.expr(
        f"int(least(floor(p_attack * {num_bins}) + 1, {num_bins})) AS band"
    )
    return (
        scores.where(ratios.IS_EVALUABLE)
        .groupBy(*by, bin_expr)
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg("p_attack").alias("mean_p_attack"),
            F.avg("label").alias("attack_share"),
        )
    )


def generalisation_gap(
    counts: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Compare each model's F1 on its source dataset with its mean and worst cross-dataset F1."""
    f1_scores = counts.selectExpr(
        source_col,
        target_col,
        f"if({source_col} = {target_col}, {ratios.f1()}, NULL) AS own",
        f"if({source_col} <> {target_col}, {ratios.f1()}, NULL) AS other",
    )
    worst_target_expr = (
        f"min(struct(other, {target_col})) FILTER (WHERE other IS NOT NULL)"
    )
    summary = f1_scores.groupBy(source_col).agg(
        F.max("own").alias("own_f1"),
        F.count("other").alias("other_targets"),
        F.avg("other").alias("mean_cross_f1"),
        F.expr(worst_target_expr)[target_col].alias("worst_target"),
        F.min("other").alias("worst_f1"),
    )
    return summary.selectExpr("*", "own_f1 - mean_cross_f1 AS f1_gap")
