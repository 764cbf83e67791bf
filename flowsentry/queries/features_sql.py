"""The feature queries in DuckDB SQL. PCA queries are tested against NumPy instead."""

from flowsentry.queries.splitting_sql import ALL_SPLITS
from flowsentry.schema import FEATURES

FEATURE_NAMES = str(list(FEATURES))
FEATURE_VECTOR = f"[{', '.join(f'{name}::FLOAT' for name in FEATURES)}]"


def _unpivot_features(flows_table: str) -> str:
    return f"""(SELECT *, unnest({FEATURE_NAMES}) AS feature,
                       unnest({FEATURE_VECTOR})::DOUBLE AS value
                FROM {flows_table})"""


CLASS_WEIGHTS = """
    SELECT dataset, label, count(*) AS class_rows,
           (sum(class_rows) OVER (PARTITION BY dataset))::BIGINT AS train_rows,
           train_rows / (2 * class_rows) AS weight
    FROM train_flows GROUP BY dataset, label
    QUALIFY count(*) OVER (PARTITION BY dataset) = 2"""

FEATURE_VECTORS = (
    f"SELECT flow_id, dataset, {FEATURE_VECTOR} AS features, label FROM train_flows"
)

ALIGNED_VECTORS = f"""
    SELECT model.model_key, flow_id,
           [vector[list_position({FEATURE_NAMES}, name)] FOR name IN model.features] AS features,
           label
    FROM (SELECT flow_id, label, {FEATURE_VECTOR} AS vector,
                 unnest((SELECT list({{model_key: model_key, features: features}})
                         FROM model_bundles WHERE list_has_all({FEATURE_NAMES}, features))) AS model
          FROM test_flows)"""

SCALERS = f"""
    SELECT dataset, feature, list_position({FEATURE_NAMES}, feature) AS position,
           count(*) AS train_rows, favg(value) AS mean,
           if(min(value) = max(value), 1, sqrt(favg((value - centre) ** 2))) AS scale
    FROM (SELECT dataset, feature, value, favg(value) OVER (PARTITION BY dataset, feature) AS centre
          FROM {_unpivot_features("train_flows")})
    GROUP BY dataset, feature"""

_SCALED_COLUMNS = ", ".join(
    f"({name}::FLOAT::DOUBLE - means[{position}]) / scales[{position}] AS {name}"
    for position, name in enumerate(FEATURES, start=1)
)
STANDARDISED_FLOWS = f"""
    SELECT split, flow_id, dataset, {_SCALED_COLUMNS}, label
    FROM ({ALL_SPLITS})
    JOIN (SELECT dataset, list(mean ORDER BY position) AS means,
                 list(scale ORDER BY position) AS scales
          FROM ({SCALERS}) GROUP BY dataset) USING (dataset)"""

FEATURE_SHIFT = f"""
    SELECT scaler.dataset AS source, flow.dataset AS target, feature, count(*) AS test_rows,
           avg((value - mean) / scale) AS scaled_mean,
           stddev_pop((value - mean) / scale) AS scaled_stddev
    FROM ({SCALERS}) AS scaler JOIN {_unpivot_features("test_flows")} AS flow USING (feature)
    GROUP BY ALL"""
