"""Convert CSV exports to Parquet, inferring column types that fit every value.

The files are read twice. The first pass counts line *signatures* (lines with numbers and text
masked) and quarantines rejected lines. There are few distinct signatures, so only these are split
into fields for schema inference. The second pass writes the table without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from flowsentry.session import JobPool
from flowsentry.sources.csv_lines import (
    CsvFormat,
    parse_lines,
    read_lines,
    rejected_lines,
)
from flowsentry.sources.parquet import (
    DEFAULT_COMPRESSION,
    read_parquet,
    scratch_tables,
    write_parquet,
)
from flowsentry.sources.small import computed_once

# Type ranks in widening order, and the Spark SQL type for each.
_EMPTY, _INTEGER, _NUMBER, _TEXT = range(4)
_COLUMN_TYPES = {
    _EMPTY: "string",
    _INTEGER: "bigint",
    _NUMBER: "double",
    _TEXT: "string",
}


@dataclass(frozen=True)
class ConversionResult:
    """Result of a CSV to Parquet conversion.

    ``by_file`` counts ``stored_rows`` and ``rejected_lines`` per ``file_name`` with data lines.
    """

    table: DataFrame
    rejected_lines: int
    by_file: DataFrame


def convert_csv(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    quarantine_path: str,
    csv_format: CsvFormat | None = None,
    compression: str = DEFAULT_COMPRESSION,
) -> ConversionResult:
    """Write the accepted lines at ``csv_path`` as a Parquet table and quarantine rejected lines.

    A column is bigint if all its values are 64-bit integers, else double if all are numeric, else
    string. If ``csv_format`` is omitted, the files must start with a header to infer it from.
    """
    csv_format = csv_format or CsvFormat.of_files(spark, csv_path)
    lines = read_lines(spark, csv_path)
    with scratch_tables(spark, "conversion") as write_scratch, JobPool(spark) as pool:
        profile_df = write_scratch(_profile_lines(lines, csv_format))
        quarantine_future = pool.submit(
            _quarantine_rejected_lines, profile_df, csv_format, quarantine_path
        )
        parsed_df = parse_lines(
            lines, csv_format, _infer_column_types(profile_df, csv_format)
        )
        write_parquet(parsed_df, table_path, compression=compression)
        return ConversionResult(
            read_parquet(spark, table_path, parsed_df.schema),
            *quarantine_future.result(),
        )


def _profile_lines(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Count data lines per partition and file: accepted by signature, rejected by raw text."""
    flagged_df = lines.where(csv_format.is_data).selectExpr(
        "*", f"{csv_format.is_accepted} AS accepted", "spark_partition_id() AS task"
    )
    line_key = F.when(F.col("accepted"), _line_signature(csv_format)).otherwise(
        F.col("line")
    )
    return flagged_df.groupBy(
        "task", "file_name", "accepted", line_key.alias("line")
    ).count()


def _line_signature(csv_format: CsvFormat) -> Column:
    """Reduce ``line`` to a signature that preserves each field's inferred type.

    Each run of digits collapses to one zero unless it might overflow 64 bits, and a field is
    truncated after the first character that cannot appear in a number.
    """
    if csv_format.delimiter.isdigit():
        return F.col("line")
    terminators = f'"{csv_format.delimiter_pattern}'
    digits_pattern = r"(?<![0-9])[0-9]{1,18}+(?![0-9])"
    text_pattern = rf"([^{terminators}0-9.+\-\seEinfatyINFATY])[^{terminators}]*+"
    return F.regexp_replace("line", f"{digits_pattern}|{text_pattern}", r"$1\0")


def _infer_column_types(census: DataFrame, csv_format: CsvFormat) -> dict[str, str]:
    type_rank_expr = f"""CASE
        WHEN field IS NULL THEN {_EMPTY}
        WHEN field RLIKE r'{INTEGER_PATTERN}' AND try_cast(field AS BIGINT) IS NOT NULL
            THEN {_INTEGER}
        WHEN field RLIKE r'{NUMBER_PATTERN}' THEN {_NUMBER}
        ELSE {_TEXT} END"""
    fields_df = census.where("accepted").selectExpr(
        f"posexplode({csv_format.fields}) AS (at, field)"
    )
    type_ranks = dict(
        fields_df.groupBy("at").agg(F.expr(f"max({type_rank_expr})")).collect()
    )
    indexed_columns = enumerate(csv_format.columns)
    return {
        name: _COLUMN_TYPES[type_ranks.get(index, _EMPTY)]
        for index, name in indexed_columns
    }


def _quarantine_rejected_lines(
    census: DataFrame, csv_format: CsvFormat, path: str
) -> tuple[int, DataFrame]:
    """Write rejected lines to ``path`` and return the total rejected and the per-file counts."""
    copy_index = F.expr("explode(sequence(1, count)) AS copy")
    rejected_df = (
        census.where("NOT accepted")
        .select("file_name", "line", copy_index)
        .drop("copy")
    )
    write_parquet(rejected_lines(rejected_df, csv_format), path)
    file_counts_df = computed_once(
        census.groupBy("file_name").agg(
            F.expr("sum(if(accepted, count, 0)) AS stored_rows"),
            F.expr("sum(if(accepted, 0, count)) AS rejected_lines"),
        )
    )
    return file_counts_df.agg(F.sum("rejected_lines")).first()[0] or 0, file_counts_df
