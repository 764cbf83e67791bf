"""Read the CSV exports of multiple datasets into one table, using each dataset's format."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.sql import literal
from flowsentry.schema import RAW_TYPES
from flowsentry.sources import files
from flowsentry.sources.csv_lines import CsvFormat, parse_lines, read_lines
from flowsentry.sources.registry import Dataset

log = logging.getLogger(__name__)


def list_exports(spark: SparkSession, folder: str) -> list[files.StoredFile]:
    """Recursively list all files except ``_SUCCESS`` markers, logging hidden ones Spark skips."""
    export_files = [
        file for file in files.walk(spark, folder) if basename(file.path) != "_SUCCESS"
    ]
    for hidden_path in (file.path for file in export_files if file.is_hidden):
        log.warning(
            "skipped %s in %s: its name marks it as hidden", hidden_path, folder
        )
    return export_files


def read_export_lines(
    spark: SparkSession,
    csv_root: str,
    datasets: Sequence[Dataset],
    streaming: bool = False,
) -> DataFrame:
    """Read the datasets' folders as (``dataset``, ``file_name``, ``line``) rows."""
    dataset_dfs = [
        read_lines(spark, f"{csv_root}/{dataset.csv_folder}", streaming).selectExpr(
            f"{literal(dataset.key)} AS dataset", "*"
        )
        for dataset in datasets
    ]
    return reduce(DataFrame.union, dataset_dfs)


def read_exports(
    spark: SparkSession, csv_root: str, datasets: Sequence[Dataset]
) -> DataFrame:
    """Read accepted lines as rows with ``dataset``, ``file_name`` and the declared raw columns."""
    return parse_export_lines(read_export_lines(spark, csv_root, datasets), datasets)


def parse_export_lines(lines: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Parse the lines that match their dataset's CSV format into typed rows."""
    parsed_dfs = []
    for csv_format, format_datasets in _group_by_format(datasets).items():
        format_lines = lines.where(
            F.col("dataset").isin([dataset.key for dataset in format_datasets])
        )
        parsed_dfs.append(
            parse_lines(
                format_lines, csv_format, RAW_TYPES, keep=["dataset", "file_name"]
            )
        )
    return reduce(DataFrame.union, parsed_dfs)


def rejected_export_lines(lines: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Find the lines that violate their dataset's CSV format in a single pass.

    Adds ``reason`` and ``field_count``. Lines from datasets not in ``datasets`` are ignored.
    """
    datasets_by_format = _group_by_format(datasets)

    def case_by_dataset(
        get_expr: Callable[[CsvFormat], str], result_type: str
    ) -> Column:
        result = F.lit(None).cast(result_type)
        for csv_format, format_datasets in datasets_by_format.items():
            uses_format = F.col("dataset").isin(
                [dataset.key for dataset in format_datasets]
            )
            result = F.when(uses_format, F.expr(get_expr(csv_format))).otherwise(result)
        return result

    return (
        lines.where(
            case_by_dataset(lambda csv_format: csv_format.is_rejected, "boolean")
        )
        .withColumn(
            "field_count",
            case_by_dataset(lambda csv_format: csv_format.field_count, "int"),
        )
        .withColumn(
            "reason",
            case_by_dataset(lambda csv_format: csv_format.rejection_reason, "string"),
        )
        .select(*lines.columns, "reason", "field_count")
    )


def _group_by_format(datasets: Sequence[Dataset]) -> dict[CsvFormat, list[Dataset]]:
    groups: dict[CsvFormat, list[Dataset]] = {}
    for dataset in datasets:
        groups.setdefault(dataset.csv_format, []).append(dataset)
    return groups
