"""Strict parsing of raw CSV exports.

Spark's CSV reader pads short lines and tolerates unescaped quotes. Exports are therefore read as
lines of text, which Spark can split across tasks regardless of file size, and only well-formed
lines are passed to ``from_csv``.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.numbers import NUMBER_PATTERN
from flowsentry.functions.sql import array, literal, quoted
from flowsentry.schema import MissingColumnsError
from flowsentry.sources import files
from flowsentry.sources.csv_export import dialect_options
from flowsentry.sources.small import create_local_df

_COMMON_DELIMITERS = ",;\t|"

# Inputs that Spark misparses: its casts skip control characters, accept Java literals such as "1d"
# or "0x1p3" as numbers and reject a signed "nan", and its CSV parser ends a line at U+FFFF.
# Control characters are listed individually because Java matches a list faster than ranges.
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in (*range(9), *range(14, 32), 127))
_CAST_UNSAFE_PATTERN = (
    rf"[{_CONTROL_CHARS}dDfFxXnN](?<=\p{{Cntrl}}|[\d.][dDfFxX]|[+-][nN])"
)
_PARSER_UNSAFE_CHAR = "\uffff"


@dataclass(frozen=True)
class CsvFormat:
    """An exporter's CSV format. ``header`` defines the columns and need not appear in the files.

    The predicates below are Spark SQL expressions over a string column named ``line``.
    """

    header: str
    delimiter: str = ","

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"not a usable CSV delimiter: {self.delimiter!r}")

    @classmethod
    def of_header(cls, header: str, delimiter: str | None = None) -> CsvFormat:
        """Build a format from ``header``, defaulting to its most frequent candidate delimiter."""
        return cls(header, delimiter or max(_COMMON_DELIMITERS, key=header.count))

    @classmethod
    def of_files(
        cls, spark: SparkSession, path: str, delimiter: str | None = None
    ) -> CsvFormat:
        """Infer the format from files that start with a header line."""
        first_row = read_lines(spark, path).first()
        if first_row is None:
            raise FileNotFoundError(f"no CSV lines at {path}")
        return cls.of_header(first_row.line, delimiter)

    @property
    def columns(self) -> list[str]:
        return next(csv.reader([self.header], delimiter=self.delimiter))

    @property
    def delimiter_pattern(self) -> str:
        return rf"\x{{{ord(self.delimiter):x}}}"

    @property
    def field_pattern(self) -> str:
        """Regex for a quoted field (inner quotes doubled) or one with no quotes or delimiters."""
        return rf'(?:"(?:[^"]++|"")*+"|[^"{self.delimiter_pattern}]*+)'

    @property
    def is_data(self) -> str:
        return f"(line <> '' AND line <> {literal(self.header)})"

    @property
    def is_accepted(self) -> str:
        """True for a data line that has one well-formed field for every column."""
        num_columns = len(self.columns)
        quoted_check = self._is_well_formed(repeats=f"{{{num_columns - 1}}}")
        unquoted_check = f"{self._pieces('line')} = {num_columns}"
        return f"""({self.is_data} AND if(contains(line, '"'), {quoted_check}, {unquoted_check}))"""

    @property
    def is_rejected(self) -> str:
        return f"({self.is_data} AND NOT {self.is_accepted})"

    @property
    def field_count(self) -> str:
        """The number of fields, or null if the line has malformed quoting."""
        outside_quotes = """regexp_replace(line, '"[^"]*+"', '')"""
        return f"if({self._is_well_formed(repeats='*')}, {self._pieces(outside_quotes)}, NULL)"

    @property
    def rejection_reason(self) -> str:
        """The reason code for a rejected line. Requires a ``field_count`` column."""
        return f"""CASE WHEN field_count IS NULL THEN 'bad_quotes'
                        WHEN field_count < {len(self.columns)} THEN 'too_few_fields'
                        ELSE 'too_many_fields' END"""

    @property
    def fields(self) -> str:
        """An array of a well-formed line's unquoted fields, with empty fields as null."""
        raw_fields_expr = f"""regexp_extract_all(
            line || {literal(self.delimiter)}, r'({self.field_pattern}){self.delimiter_pattern}')"""
        return f"""transform({raw_fields_expr}, piece -> CASE
            WHEN piece IN ('', '""') THEN NULL
            WHEN startswith(piece, '"') THEN replace(substr(piece, 2, length(piece) - 2), '""', '"')
            ELSE piece END)"""

    def _is_well_formed(self, repeats: str) -> str:
        field = self.field_pattern
        delimiter = self.delimiter_pattern
        return rf"line RLIKE r'\A{field}(?:{delimiter}{field}){repeats}+\z'"

    def _pieces(self, text: str) -> str:
        delimiter_bytes = f"octet_length({text}) - octet_length(replace({text}, {literal(self.delimiter)}))"
        return f"int(({delimiter_bytes}) DIV {len(self.delimiter.encode())} + 1)"


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read ``path`` as (``file_name``, ``line``) rows. A missing path yields no rows.

    Files are listed recursively, and ``file_name`` is relative to the folder.
    """
    if streaming:
        files.make_folder(spark, path)
    elif not files.exists(spark, path):
        return create_local_df(spark, [], "file_name string, line string")
    reader = spark.readStream if streaming else spark.read
    text_df = reader.text(files.escape_glob(path), recursiveFileLookup=True)
    prefix = literal(files.to_uri_path(spark, path) + "/")
    relative_path = f"substr(_metadata.file_path, instr(_metadata.file_path, {prefix}) + length({prefix}))"
    file_name = f"if(contains(_metadata.file_path, {prefix}), {relative_path}, _metadata.file_name)"
    return text_df.selectExpr(
        f"url_decode(replace({file_name}, '+', '%2B')) AS file_name", "value AS line"
    )


def rejected_lines(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return the malformed lines with their rejection ``reason`` and ``field_count``."""
    return (
        lines.where(csv_format.is_rejected)
        .selectExpr("*", f"{csv_format.field_count} AS field_count")
        .withColumn("reason", F.expr(csv_format.rejection_reason))
        .select(*lines.columns, "reason", "field_count")
    )


def parse_lines(
    lines: DataFrame,
    csv_format: CsvFormat,
    types: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each accepted line into the columns in ``types`` (bigint, double or string).

    Columns are matched to the header case-insensitively. A value that cannot be cast to its
    column's type becomes null, and the row is kept.
    """
    column_indices = {
        name.lower(): index for index, name in enumerate(csv_format.columns)
    }
    if missing := [name for name in types if name.lower() not in column_indices]:
        raise MissingColumnsError(missing, "the declared schema")
    numeric_indices = {
        column_indices[name.lower()] for name in types if types[name] != "string"
    }
    cast_exprs = [
        f"try_cast(record._{column_indices[name.lower()]} AS {column_type}) AS {quoted(name)}"
        for name, column_type in types.items()
    ]
    accepted_df = lines.where(csv_format.is_accepted)
    records_df = accepted_df.select(
        *keep, _parse_record(csv_format, numeric_indices).alias("record")
    )
    return records_df.selectExpr(*keep, *cast_exprs)


def _parse_record(csv_format: CsvFormat, numeric_indices: Collection[int]) -> Column:
    """Parse an accepted line into a struct of strings ``_0``, ``_1``, ... that are safe to cast.

    Nearly all lines go through ``from_csv``. The few that Spark would misparse are split and
    validated field by field. Doing so for every line would cost several times more than
    detecting those few.
    """
    indices = range(len(csv_format.columns))
    schema = ", ".join(f"_{index} STRING" for index in indices)
    parsed = F.from_csv("line", schema, dialect_options(csv_format.delimiter))
    validated_fields = f"""zip_with(
        {csv_format.fields}, {array(index in numeric_indices for index in indices)},
        (field, is_numeric) -> CASE
            WHEN NOT is_numeric THEN field
            WHEN field RLIKE r'{NUMBER_PATTERN}' THEN regexp_replace(field, '(?i)[+-]nan', 'nan')
        END)"""
    struct_fields = ", ".join(f"fields[{index}] AS _{index}" for index in indices)
    needs_fallback = f"line RLIKE r'{_CAST_UNSAFE_PATTERN}' OR contains(line, '{_PARSER_UNSAFE_CHAR}')"
    fallback_expr = (
        f"transform(array({validated_fields}), fields -> struct({struct_fields}))[0]"
    )
    return F.when(F.expr(needs_fallback), F.expr(fallback_expr)).otherwise(parsed)
