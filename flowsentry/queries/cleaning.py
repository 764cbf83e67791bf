"""Queries that apply individual or combined cleaning rules to raw flows and audit the dropped rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators import audits, cleaning
from flowsentry.plans.preparation import (
    PreparationPipeline,
    PreparationSettings,
    summarize_tables,
)
from flowsentry.queries.tables import FLOW_KEYS, resolve_output_folder, registry, table
from flowsentry.schema import FEATURES
from flowsentry.sources.registry import select_datasets
from flowsentry.sources.store import Store

FLOW_TABLES = ("raw_flows", "train_flows", "val_flows", "test_flows")
COLUMN_SUBSET = (
    "out_bytes",
    "label",
    "in_bytes",
    "l7_proto",
    "tcp_win_max_in",
    "src_to_dst_iat_avg",
)
NON_IAT_FEATURES = tuple(name for name in FEATURES if "_iat_" not in name)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key columns, ordered model features and label from the raw flows."""
    return cleaning.select_features(table(spark, data_dir, "raw_flows"), keep=FLOW_KEYS)


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw features and labels to numeric types; unparseable values become null."""
    return cleaning.safe_cast(table(spark, data_dir, "raw_flows"), keep=FLOW_KEYS)


def filter_label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed flows whose label is 0 or 1."""
    return cleaning.drop_invalid_labels(safe_cast(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed flows with no null feature or label."""
    return cleaning.drop_incomplete(safe_cast(spark, data_dir))


def drop_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed flows with no NaN or infinite feature values."""
    raw_df = table(spark, data_dir, "raw_flows")
    return cleaning.safe_cast(cleaning.drop_non_finite(raw_df), keep=FLOW_KEYS)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows with non-null, finite features and a valid label."""
    return cleaning.clean(table(spark, data_dir, "raw_flows"), keep=FLOW_KEYS)


def clean_chosen_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = COLUMN_SUBSET
) -> DataFrame:
    """Clean the flows on the given ``features``, ignoring values in other feature columns."""
    return cleaning.clean(table(spark, data_dir, "raw_flows"), features, FLOW_KEYS)


def rejected_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows dropped by cleaning, flagged with the rules they violate."""
    return cleaning.rejected_flows(table(spark, data_dir, "raw_flows"), keep=FLOW_KEYS)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and features per dataset in each flow table."""
    shape_dfs = (
        audits.table_shape(table(spark, data_dir, name), ["dataset"]).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in FLOW_TABLES
    )
    return reduce(DataFrame.union, shape_dfs)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per dataset and label, before and after cleaning."""
    return audits.label_counts_by_stage(
        table(spark, data_dir, "raw_flows"), ["dataset"]
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning would drop per dataset, without writing any output."""
    return audits.cleaning_impact(table(spark, data_dir, "raw_flows"), ["dataset"])


def cleaning_impact_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning would drop per dataset and attack type."""
    return audits.cleaning_impact(
        table(spark, data_dir, "raw_flows"), ["dataset", "attack"]
    )


def cleaning_loss_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features cause rows to be dropped from each dataset."""
    return audits.dropped_rows_by_feature(
        table(spark, data_dir, "raw_flows"), ["dataset"]
    )


def clean_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a clean table for each registered dataset and return an audit of the dropped rows."""
    keys = [dataset.key for dataset in registry(spark, data_dir)]
    store = Store(spark, resolve_output_folder(spark, output_dir))
    return PreparationPipeline(store).clean(keys, table(spark, data_dir, "raw_flows"))


def refresh_one_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "gadgets",
    features: Sequence[str] = NON_IAT_FEATURES,
) -> DataFrame:
    """Clean all datasets, reprocess one with a different feature set and summarise the stored tables."""
    datasets = registry(spark, data_dir)
    raw_df = table(spark, data_dir, "raw_flows")
    keys = [ds.key for ds in datasets]
    refresh_keys = [ds.key for ds in select_datasets(datasets, dataset)]
    store = Store(spark, resolve_output_folder(spark, output_dir))
    PreparationPipeline(store).clean(keys, raw_df)
    PreparationPipeline(store, PreparationSettings(features)).clean(
        refresh_keys, raw_df
    )
    return summarize_tables(store, keys, ["clean"]).selectExpr(
        "dataset", "columns - 1 AS feature_count", "stored_rows", "attack_rows"
    )
