"""Helpers for accessing the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsentry.learning.bundle import Bundle, read_bundles
from flowsentry.plans.training import Splits
from flowsentry.schema import SPLITS
from flowsentry.session import run_in_parallel
from flowsentry.sources.files import new_output_folder
from flowsentry.sources.parquet import read_parquet, write_parquet
from flowsentry.sources.registry import Dataset, load_registry

FLOW_KEYS = ("flow_id", "dataset")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def registry(spark: SparkSession, data_dir: str) -> list[Dataset]:
    return load_registry(table(spark, data_dir, "dataset_registry"))


def get_dataset_name(spark: SparkSession, data_dir: str, key: str) -> str | None:
    return next(
        (dataset.name for dataset in registry(spark, data_dir) if dataset.key == key),
        None,
    )


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "model_bundles")


def load_bundles(
    spark: SparkSession, data_dir: str, keys: Sequence[str] | None = None
) -> list[Bundle]:
    return read_bundles(models(spark, data_dir), keys)


def load_splits(spark: SparkSession, data_dir: str) -> Splits:
    split_dfs = run_in_parallel(
        spark, lambda name: table(spark, data_dir, f"{name}_flows"), SPLITS
    )
    return Splits(
        *split_dfs,
        paths={name: table_path(data_dir, f"{name}_flows") for name in SPLITS},
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_output_folder(spark)


def resolve_output_table_path(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return a subfolder for the table, so reruns overwrite it and not all of ``output_dir``."""
    return f"{resolve_output_folder(spark, output_dir)}/{name}"


def write_and_read_back(
    df: DataFrame, output_dir: str | None, name: str, **options
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` and read it back."""
    path = resolve_output_table_path(df.sparkSession, output_dir, name)
    write_parquet(df, path, **options)
    return read_parquet(df.sparkSession, path, df.schema)
