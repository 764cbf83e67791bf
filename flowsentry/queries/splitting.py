"""Sampling, numbering and splitting flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.draws import DEFAULT_SEED
from flowsentry.operators import audits, ranking, sampling, splitting
from flowsentry.operators.splitting import STRATIFY_COLUMNS, SplitFractions
from flowsentry.plans.preparation import PreparationPipeline, PreparationSettings
from flowsentry.queries.cleaning import clean_table
from flowsentry.queries.tables import (
    FLOW_KEYS,
    resolve_output_folder,
    resolve_output_table_path,
    registry,
    load_splits,
    table,
)
from flowsentry.sources.csv_export import write_csv
from flowsentry.sources.parquet import materialize
from flowsentry.sources.store import Store

SAMPLE_SIZES = (sampling.DEFAULT_SAMPLE_SIZE, 200)
SPLIT_PERCENTAGES = ((60, 15), (70, 10))


def sample_n(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = SAMPLE_SIZES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a uniform sample of each size from each dataset as CSV and list the sampled flows."""
    samples_df = sampling.samples(
        table(spark, data_dir, "raw_flows"), sizes, ["dataset"], seed=seed
    )
    export_df = samples_df.selectExpr("*", "dataset AS sample_of")
    folder = resolve_output_table_path(spark, output_dir, "samples")
    write_csv(export_df, folder, ["sample_of", "sample_size"])
    return sampling.assign_sample_slots(samples_df, ["dataset"])


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 1-based row numbers to each dataset's flows in arrival order."""
    return ranking.with_row_numbers(
        table(spark, data_dir, "raw_flows").select(*FLOW_KEYS), ["dataset"]
    )


def class_shuffle_rank(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each clean flow a deterministic pseudo-random rank within its dataset and class."""
    return ranking.with_shuffle_rank(
        materialize(_load_clean_labels(spark, data_dir)), STRATIFY_COLUMNS, seed=seed
    )


def class_cutoffs(
    spark: SparkSession,
    data_dir: str,
    percentages: Sequence[tuple[int, int]] = SPLIT_PERCENTAGES,
) -> DataFrame:
    """Compute per-class split boundaries and sizes for each (train, val) percentage pair."""
    return splitting.compute_class_cutoffs(
        _load_clean_labels(spark, data_dir), percentages
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    shares: SplitFractions = SplitFractions(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each clean flow to a split, with exact proportions per dataset and class."""
    labels_df = materialize(_load_clean_labels(spark, data_dir))
    return splitting.stratified_split(labels_df, shares, seed=seed)


def stratified_split_approx(
    spark: SparkSession,
    data_dir: str,
    shares: SplitFractions = SplitFractions(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each clean flow to a split. Assignments stay stable as the dataset grows."""
    return splitting.stable_split(
        _load_clean_labels(spark, data_dir), shares, seed=seed
    )


def split_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shares: SplitFractions = SplitFractions(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write each registered dataset's clean train/val/test tables and return per-class counts."""
    dataset_keys = [dataset.key for dataset in registry(spark, data_dir)]
    store = Store(spark, resolve_output_folder(spark, output_dir))
    pipeline = PreparationPipeline(store, PreparationSettings(shares=shares, seed=seed))
    return pipeline.split(dataset_keys, clean_table(spark, data_dir))


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored splits by counting rows per dataset, split and class."""
    return audits.split_distribution(load_splits(spark, data_dir).together())


def _load_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir).select("flow_id", *STRATIFY_COLUMNS)
