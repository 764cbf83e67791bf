"""Reading, exporting and validating stored flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentry.queries.tables import (
    resolve_output_table_path,
    registry,
    write_and_read_back,
    table,
)
from flowsentry.sources.csv_export import read_exported_csv, write_csv
from flowsentry.sources.exports import rejected_export_lines
from flowsentry.sources.parquet import DEFAULT_COMPRESSION


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flows table unchanged."""
    return table(spark, data_dir, "raw_flows")


def parquet_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = DEFAULT_COMPRESSION,
) -> DataFrame:
    """Write the raw flows as compressed Parquet and read them back."""
    flows = table(spark, data_dir, "raw_flows")
    return write_and_read_back(
        flows, output_dir, "flows_parquet", compression=compression
    )


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimiter: str = ";",
    header: bool = False,
) -> DataFrame:
    """Export the raw flows as CSV and read them back. The round trip is lossless."""
    flows = table(spark, data_dir, "raw_flows")
    folder = resolve_output_table_path(spark, output_dir, "flows_csv")
    write_csv(flows, folder, delimiter=delimiter, header=header)
    return read_exported_csv(spark, folder, flows.schema, delimiter, header)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed export lines along with their rejection reasons."""
    lines = table(spark, data_dir, "flow_lines").select(
        "line_id", "dataset", "file_name", "line"
    )
    return write_and_read_back(
        rejected_export_lines(lines, registry(spark, data_dir)),
        output_dir,
        "quarantine",
    )
