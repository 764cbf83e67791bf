"""Test helpers for building DataFrames, comparing results and inspecting plans and output files."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsentry.sources.small import create_local_df


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def to_spark_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def to_pandas_df(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, including duplicates and ignoring row order.

    Floats are compared within ``tolerance``.
    """
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            repr(value + 0.0 if isinstance(value, float) else value) for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def brute_force_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing the scores of every (attack, normal) pair of flows."""
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean(np.sign(score_diffs) + 1) / 2)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each file under ``directory`` to its mtime, to check that a job did not modify it."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def read_csv_records(directory: Path | str) -> list[dict[str, str]]:
    """Read the records of all CSV files under ``directory`` with ``csv.DictReader``."""
    records = []
    for path in sorted(Path(directory).rglob("*.csv")):
        with path.open(newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records
