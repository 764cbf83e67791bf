"""The scoring queries in DuckDB SQL, with the forward pass implemented as list arithmetic."""

from string import ascii_lowercase, ascii_uppercase

from flowsentry.queries.common_sql import (
    ACCURACY,
    ATTACK_METRICS,
    CONFUSION_COUNTS,
    ROC_AUC,
    midrank,
    count_where,
    select_typed_flows,
)
from flowsentry.queries.features_sql import FEATURE_NAMES, FEATURE_VECTOR
from flowsentry.schema import FEATURES

_ALL_MODEL_KEYS = "unnest((SELECT list(model_key) FROM model_bundles))"
_CONTEXT_COLUMNS = (
    "flow_id, dataset, flow_start_milliseconds, ipv4_src_addr, ipv4_dst_addr"
)

# Reshape each layer into a list of units, each with input weights, bias and batch norm parameters.
_MODELS = f"""
    SELECT * EXCLUDE (layers),
           [list_position({FEATURE_NAMES}, name) FOR name IN features] AS places,
           [[{{weights: [line[j] FOR line IN l.kernel], bias: l.bias[j], gamma: l.gamma[j],
               beta: l.beta[j], mean: l.moving_mean[j], variance: l.moving_variance[j]}}
             FOR j IN range(1, len(l.bias) + 1)] FOR l IN layers] AS layers
    FROM model_bundles WHERE list_has_all({FEATURE_NAMES}, features)"""


def _build_scoring_query(flows: str, model_key_expr: str) -> str:
    """Build a query that scores ``flows`` with the model(s) selected by ``model_key_expr``."""
    passthrough_columns = "model_key, flow_id, dataset, label"
    activations_sql = f"""
        SELECT {passthrough_columns}, layers, [list_dot_product(axis, z) FOR axis IN pca_axes] AS h
        FROM (SELECT *, [(x[place]::DOUBLE - scaler_mean[i]) / scaler_scale[i] - pca_mean[i]
                         FOR place, i IN places] AS z
              FROM (SELECT *, {model_key_expr} AS model_key, {FEATURE_VECTOR} AS x FROM {flows})
              JOIN ({_MODELS}) USING (model_key))"""
    for layer_index in (1, 2, 3):
        activations_sql = f"""
            SELECT {passthrough_columns}, layers,
                   [u.gamma * (greatest(list_dot_product(u.weights, h) + u.bias, 0) - u.mean)
                        / sqrt(u.variance + 0.001) + u.beta FOR u IN layers[{layer_index}]] AS h
            FROM ({activations_sql})"""
    return f"""(
        SELECT {passthrough_columns}, 1 / (1 + exp(least(h[2] - h[1], 700))) AS p_normal,
               1 / (1 + exp(least(h[1] - h[2], 700))) AS p_attack
        FROM (SELECT {passthrough_columns}, [list_dot_product(u.weights, h) + u.bias FOR u IN layers[4]] AS h
              FROM ({activations_sql})))"""


def _build_evaluation_query(scores_sql: str) -> str:
    return f"""
        SELECT source, target, test_rows, {ACCURACY} AS accuracy, {ATTACK_METRICS}, roc_auc,
               tn, fp, fn, tp
        FROM (SELECT model_key AS source, dataset AS target, count(*) AS test_rows,
                     {CONFUSION_COUNTS}, {ROC_AUC} AS roc_auc
              FROM (SELECT *, {midrank("model_key, dataset", "p_attack::FLOAT")} FROM {scores_sql})
              GROUP BY ALL)"""


BUNDLE_COMPATIBILITY = " UNION ALL ".join(
    f"""SELECT model_key, '{name}' AS table_name, len(features)::INT AS feature_count,
               [f FOR f IN features IF NOT list_contains(names, f)] AS missing_features,
               len(missing_features) = 0 AS usable, (SELECT count(*) FROM {name}) AS table_rows
        FROM (SELECT *, (SELECT list(column_name) FROM (DESCRIBE {name})) AS names
              FROM model_bundles)""" for name in ("raw_flows", "test_flows")
)

TEST_PROBABILITIES = f"SELECT * EXCLUDE (label) FROM {_build_scoring_query('test_flows', _ALL_MODEL_KEYS)}"

VALIDATION_LOSSES = f"""
    SELECT model_key, val_rows, cross_entropy,
           0.0001 * list_sum([w * w FOR w IN flatten(flatten([l.kernel FOR l IN layers[1:3]]))])
               AS penalty,
           cross_entropy + penalty AS val_loss, val_accuracy
    FROM (SELECT model_key, count(*) AS val_rows,
                 avg(-ln(least(greatest(if(label = 1, p_attack, p_normal), 1e-7), 1 - 1e-7)))
                     AS cross_entropy,
                 avg(((p_attack > p_normal) = (label = 1))::INT) AS val_accuracy
          FROM {_build_scoring_query("val_flows", "dataset")} GROUP BY ALL)
    JOIN model_bundles USING (model_key)"""

SCORES_BEFORE_AND_AFTER_SAVING = f"""
    SELECT flow_id, dataset, p_attack AS p_attack_before, p_attack AS p_attack_after
    FROM {_build_scoring_query("val_flows", "'office'")}"""

ALL_PAIR_RESULTS = _build_evaluation_query(
    _build_scoring_query("test_flows", _ALL_MODEL_KEYS)
)

LATEST_RESULTS = f"""
    SELECT model_key AS source, dataset AS target, result_round, count(*) AS scored_rows,
           {CONFUSION_COUNTS}
    FROM (SELECT 1 AS result_round, * FROM {_build_scoring_query("val_flows", "unnest(['office', 'plant'])")}
          UNION ALL
          SELECT 2, * FROM {_build_scoring_query("test_flows", "unnest(['plant', 'gadgets'])")})
    GROUP BY source, target, result_round
    QUALIFY result_round = max(result_round) OVER (PARTITION BY source, target)"""

_FITS_FLOAT32 = " AND ".join(
    f"isfinite(TRY_CAST({name} AS FLOAT))" for name in FEATURES
)
_SCORABLE_FLOWS = f"(SELECT * FROM ({select_typed_flows()}) WHERE {_FITS_FLOAT32})"

SCORED_RAW_FLOWS = f"""
    SELECT {_CONTEXT_COLUMNS}, p_attack, (p_attack > 0.5)::INT AS prediction
    FROM raw_flows LEFT JOIN {_build_scoring_query(_SCORABLE_FLOWS, "dataset")} USING (flow_id, dataset)"""

ALERTS_BY_SOURCE_ADDRESS = f"""
    SELECT ipv4_src_addr, count(*) AS scored_flows, {count_where("prediction = 1")} AS alerts,
           avg(p_attack) AS mean_p_attack,
           count(DISTINCT ipv4_dst_addr) FILTER (WHERE prediction = 1) AS alerted_destinations
    FROM ({SCORED_RAW_FLOWS}) WHERE p_attack IS NOT NULL GROUP BY ALL"""

DETECTION_BY_ATTACK = f"""
    SELECT dataset,
           coalesce(nullif(translate(trim(attack, ' '), '{ascii_uppercase}', '{ascii_lowercase}'),
                           ''), 'unknown') AS category,
           count(*) AS attack_rows, {count_where("p_attack > 0.5")} AS detected_rows,
           detected_rows / attack_rows AS recall_attack
    FROM {_build_scoring_query(_SCORABLE_FLOWS, "'office'")} AS scores JOIN raw_flows USING (flow_id, dataset)
    WHERE scores.label = 1 GROUP BY dataset, category"""
