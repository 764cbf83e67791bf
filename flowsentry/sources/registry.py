"""Dataset registry, with one entry per flow capture site."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowsentry.schema import RAW_TYPES
from flowsentry.sources import files
from flowsentry.sources.csv_lines import CsvFormat
from flowsentry.sources.small import collect_bounded

ALL_DATASETS = "all"


@dataclass(frozen=True)
class Dataset:
    key: str
    name: str
    csv_folder: str
    csv_format: CsvFormat


def load_registry(registry_df: DataFrame, csv_root: str | None = None) -> list[Dataset]:
    """Load datasets from a table of dataset, dataset_name, csv_folder, csv_delimiter, csv_header.

    Only ``dataset`` is required; the name and folder default to it. Without a header, the format
    is inferred from the dataset's files under ``csv_root``. A dataset whose folder is missing falls
    back to the standard columns, so that it does not block processing of the other datasets.
    """

    def parse_dataset(row: dict) -> Dataset:
        config = {name: value for name, value in row.items() if value is not None}
        key = config["dataset"]
        delimiter = config.get("csv_delimiter")
        folder = config.get("csv_folder", key)
        if "csv_header" in config:
            csv_format = CsvFormat.of_header(config["csv_header"], delimiter)
        elif csv_root is None:
            raise ValueError(f"the registry has no csv_header for {key!r}")
        elif files.exists(registry_df.sparkSession, f"{csv_root}/{folder}"):
            csv_format = CsvFormat.of_files(
                registry_df.sparkSession, f"{csv_root}/{folder}", delimiter
            )
        else:
            csv_format = CsvFormat.of_header(
                (delimiter or ",").join(RAW_TYPES), delimiter
            )
        return Dataset(key, config.get("dataset_name", key), folder, csv_format)

    return [parse_dataset(row) for row in collect_bounded(registry_df, "dataset")]


def read_registry(
    spark: SparkSession, path: str, csv_root: str | None = None
) -> list[Dataset]:
    """Load the registry from a Parquet table or a ``.json`` file containing an array."""
    is_json = path.endswith(".json")
    registry_df = (
        spark.read.json(path, multiLine=True) if is_json else spark.read.parquet(path)
    )
    return load_registry(registry_df, csv_root)


def select_datasets(
    registry: Sequence[Dataset], key: str = ALL_DATASETS
) -> list[Dataset]:
    """Select the dataset matching ``key``, or every dataset for 'all'. Raise on an unknown key."""
    if key == ALL_DATASETS:
        return list(registry)
    if matches := [dataset for dataset in registry if dataset.key == key]:
        return matches
    known_keys = [dataset.key for dataset in registry]
    raise ValueError(
        f"unknown dataset {key!r}; choose one of {[*known_keys, ALL_DATASETS]}"
    )
