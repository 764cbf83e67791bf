"""DuckDB SQL for the splitting queries whose results do not depend on the random seed."""

from flowsentry.queries.common_sql import select_clean_flows
from flowsentry.schema import SPLITS

ALL_SPLITS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS split, * FROM {name}_flows" for name in SPLITS
)
_CLASS_SIZES = (
    f"SELECT dataset, label, count(*) AS n FROM ({select_clean_flows()}) GROUP BY ALL"
)

# Number of rows assigned to ``split`` from a class with ``n`` rows.
SPLIT_SIZE = """CASE split WHEN 'train' THEN n * 60 // 100
                           WHEN 'val' THEN n * 75 // 100 - n * 60 // 100
                           WHEN 'test' THEN n - n * 75 // 100 END"""

ROW_NUMBERS = """
    SELECT flow_id, dataset, row_number() OVER (PARTITION BY dataset ORDER BY flow_id) AS row_id
    FROM raw_flows"""

CLASS_CUTOFFS = f"""
    SELECT train_pct, val_pct, dataset, label, n AS class_rows,
           n * train_pct // 100 AS train_max, n * (train_pct + val_pct) // 100 AS val_max,
           val_max - train_max AS val_rows, n - val_max AS test_rows
    FROM (SELECT *, unnest([60, 70]) AS train_pct, unnest([15, 10]) AS val_pct
          FROM ({_CLASS_SIZES}))"""

SPLIT_SIZES = f"""
    SELECT dataset, split,
           coalesce(sum({SPLIT_SIZE}), 0)::BIGINT AS total_rows,
           coalesce(sum({SPLIT_SIZE}) FILTER (WHERE label = 0), 0)::BIGINT AS normal_rows,
           coalesce(sum({SPLIT_SIZE}) FILTER (WHERE label = 1), 0)::BIGINT AS attack_rows
    FROM (SELECT dataset, unnest({list(SPLITS)}) AS split FROM dataset_registry)
    LEFT JOIN ({_CLASS_SIZES}) USING (dataset)
    GROUP BY ALL"""

SPLIT_DISTRIBUTION = f"""
    WITH flows AS ({ALL_SPLITS}),
    levels AS (
        SELECT dataset, split, label, count(*) AS total
        FROM flows GROUP BY dataset, ROLLUP (split, label))
    SELECT dataset, split, label, total, total / dataset_rows AS share
    FROM levels
    JOIN (SELECT dataset, count(*) AS dataset_rows FROM flows GROUP BY ALL) USING (dataset)"""
