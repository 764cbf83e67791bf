"""Convert each dataset's CSV exports into a raw table in the store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.operators.audits import profile_columns
from flowsentry.session import run_in_parallel
from flowsentry.sources import files
from flowsentry.sources.csv_conversion import ConversionResult, convert_csv
from flowsentry.sources.csv_export import read_exported_csv, write_csv
from flowsentry.sources.parquet import DEFAULT_COMPRESSION
from flowsentry.sources.registry import Dataset
from flowsentry.sources.small import create_local_df
from flowsentry.sources.store import Store

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "export_path string, skipped boolean, stored_rows bigint, rejected_lines bigint"
)


class MissingExportsError(FileNotFoundError):
    """Raised when a dataset has stored rows but its export folder is missing.

    A missing folder is more likely a mistake than a request to truncate the dataset's tables.
    """


def has_missing_exports(store: Store, dataset: Dataset) -> bool:
    folder_missing = not files.exists(store.spark, store.exports(dataset))
    return folder_missing and store.has_rows(dataset.key, "raw")


def require_exports(store: Store, datasets: Sequence[Dataset]) -> None:
    if missing := [
        store.exports(ds) for ds in datasets if has_missing_exports(store, ds)
    ]:
        raise MissingExportsError(
            f"refused to replace stored rows: there is nothing at {missing}"
        )


def convert_dataset(
    store: Store, dataset: Dataset, compression: str = DEFAULT_COMPRESSION
) -> ConversionResult:
    """Convert one dataset's exports, overwriting its raw table and rejected lines."""
    require_exports(store, [dataset])
    table_path = store.folder(dataset.key, "raw")
    quarantine_path = store.folder(dataset.key, "rejected")
    export_path = store.exports(dataset)
    if not files.exists(store.spark, export_path):
        log.warning(
            "dataset %r gets an empty table: there is nothing at %s",
            dataset.key,
            export_path,
        )
    return convert_csv(
        store.spark,
        export_path,
        table_path,
        quarantine_path,
        dataset.csv_format,
        compression,
    )


def write_file_report(
    store: Store,
    key: str,
    exports: Sequence[files.StoredFile],
    conversion: ConversionResult,
) -> None:
    """Write a per-file ingestion report, including empty files and hidden files Spark skips."""
    rows = (
        {"file_name": export.path, "skipped": export.is_hidden} for export in exports
    )
    files_df = create_local_df(store.spark, rows, "file_name string, skipped boolean")
    report = (
        files_df.join(conversion.by_file, "file_name", "full").fillna(0).fillna(False)
    )
    folder = store.folder(key, "reports/ingestion")
    write_csv(report.withColumnRenamed("file_name", "export_path"), folder)


def read_file_report(store: Store, key: str) -> DataFrame:
    """Read the per-file report from a dataset's latest ingestion."""
    folder = store.folder(key, "reports/ingestion")
    return read_exported_csv(store.spark, folder, _REPORT_SCHEMA)


def convert_datasets(
    store: Store, datasets: Sequence[Dataset], compression: str = DEFAULT_COMPRESSION
) -> DataFrame:
    """Convert the datasets without sampling, and return column profiles for the non-empty ones."""

    def convert_and_profile(dataset: Dataset) -> DataFrame:
        table = convert_dataset(store, dataset, compression).table
        store.finish(dataset.key, "raw", table.schema, made_from={})
        return profile_columns(table).select(F.lit(dataset.key).alias("dataset"), "*")

    profiles = reduce(
        DataFrame.union, run_in_parallel(store.spark, convert_and_profile, datasets)
    )
    return profiles.where("filled_values + null_values > 0")
