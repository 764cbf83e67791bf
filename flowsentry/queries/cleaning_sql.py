"""The cleaning queries in DuckDB SQL."""

from flowsentry.queries.cleaning import FLOW_TABLES, COLUMN_SUBSET, NON_IAT_FEATURES
from flowsentry.queries.common_sql import (
    select_clean_flows,
    is_clean,
    parse_double,
    raw_column_as_double,
    count_where,
    safe_divide,
    select_typed_flows,
)
from flowsentry.schema import FEATURES

_ANY_MISSING = " OR ".join(f"{name} IS NULL" for name in FEATURES)
_ANY_NON_FINITE = " OR ".join(f"isfinite({name}) IS FALSE" for name in FEATURES)
_REMOVAL_COLUMNS = f"""rows_before - rows_after AS rows_removed,
               {safe_divide("100 * (rows_before - rows_after)", "rows_before")} AS pct_removed"""

SELECTED_FEATURES = (
    f"SELECT flow_id, dataset, {', '.join(FEATURES)}, label FROM raw_flows"
)
TYPED_FLOWS = select_typed_flows()
LABELLED_FLOWS = f"SELECT * FROM ({TYPED_FLOWS}) WHERE label IN (0, 1)"
COMPLETE_FLOWS = (
    f"SELECT * FROM ({TYPED_FLOWS}) WHERE NOT (label IS NULL OR {_ANY_MISSING})"
)
FINITE_FLOWS = f"SELECT * FROM ({TYPED_FLOWS}) WHERE NOT ({_ANY_NON_FINITE})"
CLEAN_FLOWS = select_clean_flows()
CLEAN_FLOWS_COLUMN_SUBSET = select_clean_flows(
    [name for name in COLUMN_SUBSET if name != "label"]
)

REJECTED_FLOWS = f"""
    SELECT * FROM (
        SELECT flow_id, dataset, (label IN (0, 1)) IS NOT TRUE AS bad_label,
               {_ANY_MISSING} AS incomplete, {_ANY_NON_FINITE} AS non_finite
        FROM ({TYPED_FLOWS}))
    WHERE bad_label OR incomplete OR non_finite"""

TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, dataset, count(*) AS total_rows, 41 AS feature_count
        FROM {name} GROUP BY dataset"""
    for name in FLOW_TABLES
)

LABEL_DISTRIBUTION = f"""
    SELECT dataset, 'raw' AS stage, label, count(*) AS total FROM raw_flows GROUP BY ALL
    UNION ALL
    SELECT dataset, 'clean', label::VARCHAR, count(*) FROM ({CLEAN_FLOWS}) GROUP BY ALL"""


def _build_impact_query(group_by: str) -> str:
    return f"""
        SELECT {group_by}, count(*) AS rows_before, {count_where(is_clean())} AS rows_after, {_REMOVAL_COLUMNS}
        FROM ({select_typed_flows(keep=group_by)}) GROUP BY {group_by}"""


IMPACT_BY_DATASET = _build_impact_query("dataset")
IMPACT_BY_ATTACK = _build_impact_query("dataset, attack")

_FEATURE_STRUCTS = ", ".join(
    f"{{feature: '{name}', is_null: {name} IS NULL, value: {raw_column_as_double(name)}}}"
    for name in FEATURES
)
LOSS_BY_FEATURE = f"""
    WITH cells AS (
        SELECT flow_id, dataset, round({parse_double("label")}) IN (0, 1) AS labelled,
               unnest([{_FEATURE_STRUCTS}], recursive := true)
        FROM raw_flows),
    judged AS (
        SELECT *, isfinite(value) IS NOT TRUE AS faulty,
               sum(faulty::INT) OVER (PARTITION BY flow_id) AS faults
        FROM cells)
    SELECT dataset, feature,
           {count_where("is_null")} AS null_values,
           {count_where("value IS NULL AND NOT is_null")} AS unreadable_values,
           {count_where("NOT isfinite(value)")} AS non_finite_values,
           {count_where("faulty AND faults = 1 AND labelled")} AS sole_cause_rows
    FROM judged GROUP BY ALL"""

AUDIT_COLUMNS = f"""
    dataset, count(flow_id) AS rows_before, {count_where(is_clean())} AS rows_after, {_REMOVAL_COLUMNS},
    {count_where(f"{is_clean()} AND label = 0")} AS normal_rows,
    {count_where(f"{is_clean()} AND label = 1")} AS attack_rows"""

REGISTERED_DATASET_AUDIT = f"""
    SELECT {AUDIT_COLUMNS}
    FROM dataset_registry LEFT JOIN ({TYPED_FLOWS}) USING (dataset) GROUP BY dataset"""

STORE_AFTER_REFRESH = f"""
    SELECT dataset, if(dataset = 'gadgets', 33, 41) AS feature_count,
           count(flow_id) AS stored_rows, {count_where("label = 1")} AS attack_rows
    FROM dataset_registry
    LEFT JOIN (SELECT * FROM ({TYPED_FLOWS})
               WHERE if(dataset = 'gadgets', {is_clean(NON_IAT_FEATURES)}, {is_clean()}))
        USING (dataset)
    GROUP BY dataset"""
