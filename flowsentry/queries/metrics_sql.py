"""The evaluation metric queries in DuckDB SQL."""

from flowsentry.queries.common_sql import (
    ACCURACY,
    ATTACK_METRICS,
    CONFUSION_COUNTS,
    F1,
    HAS_VALID_PROBABILITIES,
    PRECISION,
    RECALL,
    ROC_AUC,
    select_valid_scores,
    midrank,
    count_where,
)

_PAIR_COLUMNS = "source_key, target_key"
_VALID_SCORES = select_valid_scores("flow_scores")

PAIR_COUNTS = f"""
    SELECT {_PAIR_COLUMNS}, count(*) AS scored_rows, {CONFUSION_COUNTS} FROM {_VALID_SCORES} GROUP BY ALL"""

PREDICTIONS = f"""
    SELECT flow_id, {_PAIR_COLUMNS}, label,
           CASE WHEN valid THEN (p_attack > p_normal)::INT END AS prediction,
           CASE WHEN valid THEN p_attack END AS score
    FROM (SELECT *, {HAS_VALID_PROBABILITIES} AS valid FROM flow_scores)"""

PAIR_ACCURACY = (
    f"SELECT {_PAIR_COLUMNS}, scored_rows, {ACCURACY} AS accuracy FROM ({PAIR_COUNTS})"
)

TARGET_CLASS_METRICS = f"""
    SELECT {_PAIR_COLUMNS}, target_label, scored_rows, {ACCURACY} AS accuracy,
           {PRECISION} AS precision_target, {RECALL} AS recall_target, {F1} AS f1_target
    FROM (SELECT 1 AS target_label, * FROM ({PAIR_COUNTS})
          UNION ALL
          SELECT 0, {_PAIR_COLUMNS}, scored_rows, tp, fn, fp, tn FROM ({PAIR_COUNTS}))"""

CONFUSION_MATRICES = f"""
    SELECT {_PAIR_COLUMNS}, unnest(['real_normal_0', 'real_attack_1']) AS truth,
           unnest([tn, fn]) AS pred_normal_0, unnest([fp, tp]) AS pred_attack_1
    FROM ({PAIR_COUNTS})"""

CLASSIFICATION_REPORTS = f"""
    WITH classes AS (
        SELECT {_PAIR_COLUMNS}, target_label, accuracy, precision_target AS p, recall_target AS r,
               f1_target AS f, if(target_label = 1, fn + tp, tn + fp) AS n
        FROM ({TARGET_CLASS_METRICS}) JOIN ({PAIR_COUNTS}) USING ({_PAIR_COLUMNS}))
    SELECT {_PAIR_COLUMNS}, target_label::VARCHAR AS row_name,
           p AS "precision", r AS recall, f AS f1_score, n AS support
    FROM classes
    UNION ALL
    SELECT {_PAIR_COLUMNS}, 'accuracy', max(accuracy), max(accuracy), max(accuracy), sum(n)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT {_PAIR_COLUMNS}, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY ALL
    UNION ALL
    SELECT {_PAIR_COLUMNS}, 'weighted avg',
           sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
    FROM classes GROUP BY ALL"""

GENERALISATION_GAPS = f"""
    SELECT source_key,
           max(f1) FILTER (WHERE own) AS own_f1,
           {count_where("NOT own")} AS other_targets,
           avg(f1) FILTER (WHERE NOT own) AS mean_cross_f1,
           first(target_key ORDER BY f1, target_key) FILTER (WHERE NOT own) AS worst_target,
           min(f1) FILTER (WHERE NOT own) AS worst_f1,
           own_f1 - mean_cross_f1 AS f1_gap
    FROM (SELECT *, source_key = target_key AS own, {F1} AS f1 FROM ({PAIR_COUNTS}))
    GROUP BY source_key"""

THRESHOLD_SWEEPS = f"""
    SELECT *, {ATTACK_METRICS},
           row_number() OVER (PARTITION BY {_PAIR_COLUMNS} ORDER BY f1_attack DESC, threshold_pct) = 1
               AS is_best
    FROM (SELECT {_PAIR_COLUMNS}, threshold_pct, {CONFUSION_COUNTS}
          FROM (SELECT * REPLACE (threshold_pct / 100 AS p_normal)
                FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM {_VALID_SCORES}))
          GROUP BY ALL)"""

PAIR_ROC_AUC = f"""
    SELECT {_PAIR_COLUMNS}, {count_where("label = 0")} AS normal_rows,
           {count_where("label = 1")} AS attack_rows, {ROC_AUC} AS roc_auc
    FROM (SELECT *, {midrank(_PAIR_COLUMNS, "p_attack")} FROM {_VALID_SCORES}) GROUP BY ALL"""

ROC_CURVES = f"""
    SELECT DISTINCT {_PAIR_COLUMNS}, p_attack AS threshold,
           {count_where("label = 1")} OVER downwards AS tp,
           {count_where("label = 0")} OVER downwards AS fp,
           tp / nullif({count_where("label = 1")} OVER pair, 0) AS tpr,
           fp / nullif({count_where("label = 0")} OVER pair, 0) AS fpr
    FROM {_VALID_SCORES}
    WINDOW pair AS (PARTITION BY {_PAIR_COLUMNS}),
           downwards AS (PARTITION BY {_PAIR_COLUMNS} ORDER BY p_attack DESC)"""

ALERT_THRESHOLDS = f"""
    WITH points AS (SELECT *, unnest([0.001, 0.01, 0.05]::DOUBLE[]) AS max_fpr FROM ({ROC_CURVES}))
    SELECT {_PAIR_COLUMNS}, max_fpr, threshold, tp, fp, tpr, fpr
    FROM (SELECT DISTINCT {_PAIR_COLUMNS}, max_fpr FROM points)
    LEFT JOIN (SELECT * FROM points WHERE fpr <= max_fpr
               QUALIFY row_number() OVER (PARTITION BY {_PAIR_COLUMNS}, max_fpr ORDER BY threshold) = 1)
        USING ({_PAIR_COLUMNS}, max_fpr)"""

CALIBRATION_BANDS = f"""
    SELECT {_PAIR_COLUMNS}, if(p_attack = 1, 10, floor(p_attack * 10) + 1)::INT AS band,
           count(*) AS scored_rows, avg(p_attack) AS mean_p_attack,
           {count_where("label = 1")} / count(*) AS attack_share
    FROM {_VALID_SCORES} GROUP BY {_PAIR_COLUMNS}, band"""

EPOCH_METRICS = f"""
    SELECT run_id, epoch, tn + fp + fn + tp AS val_rows, {ACCURACY} AS val_accuracy,
           {PRECISION} AS val_precision, {RECALL} AS val_recall, {F1} AS val_f1
    FROM (SELECT run_id, epoch, {CONFUSION_COUNTS} FROM {select_valid_scores("epoch_scores")} GROUP BY ALL)"""

# The recursive CTE replays each run epoch by epoch to mirror the training loop.
EARLY_STOPPING_EPOCHS = f"""
    WITH RECURSIVE epochs AS (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step
        FROM ({EPOCH_METRICS})),
    walk (run_id, step, epoch, best_epoch, best_f1, checkpoints, waited) AS (
        SELECT run_id, step, epoch, epoch, val_f1, 1, 0 FROM epochs WHERE step = 1
        UNION ALL
        SELECT e.run_id, e.step, e.epoch, if(val_f1 > best_f1, e.epoch, best_epoch),
               greatest(val_f1, best_f1), checkpoints + (val_f1 > best_f1)::INT,
               if(val_f1 > best_f1, 0, waited + 1)
        FROM walk JOIN epochs AS e ON e.run_id = walk.run_id AND e.step = walk.step + 1
        WHERE waited < 7)
    SELECT run_id, best_epoch, best_f1 AS best_val_f1, checkpoints, epoch AS last_epoch,
           step::INT AS epochs_trained, waited = 7 AS stopped_early
    FROM walk QUALIFY step = max(step) OVER (PARTITION BY run_id)"""

BEST_RUNS = f"""
    SELECT dataset, count(*) OVER (PARTITION BY dataset) AS runs_compared, run_id, best_epoch,
           best_val_f1, learning_rate, l2_factor, dropout_rate
    FROM ({EARLY_STOPPING_EPOCHS}) JOIN training_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY best_val_f1 DESC, run_id) = 1"""
