"""Parse numbers and labels from columns of any type without failing the job on invalid values."""

from __future__ import annotations

from pyspark.sql.types import IntegralType, StringType, StructField

from flowsentry.functions.sql import quoted

# Valid numeric strings. Spark's cast is more permissive: it also accepts "1d", "1f" and "0x1p3".
NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity|nan)\s*+\z"
)
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"

INFINITY = "double('infinity')"
# The smallest double that overflows to infinity as a 32-bit float.
FLOAT32_OVERFLOW = f"{2.0**128 - 2.0**103!r}D"


def as_double_unchecked(field: StructField) -> str:
    """Cast the column to double, assuming its values are already known to be finite numbers."""
    cast = "try_cast" if isinstance(field.dataType, StringType) else "CAST"
    return f"{cast}({quoted(field.name)} AS DOUBLE)"


def as_double(field: StructField) -> str:
    """Cast the column to double, preserving NaN and infinities. Non-numeric strings become null."""
    column = quoted(field.name)
    if isinstance(field.dataType, StringType):
        # A signed "nan" is the only valid numeric string that the cast cannot parse.
        parsed = f"coalesce(try_cast({column} AS DOUBLE), double('nan'))"
        return f"if({column} RLIKE r'{NUMBER_PATTERN}', {parsed}, NULL)"
    return f"CAST({column} AS DOUBLE)"


def is_missing(field: StructField) -> str:
    """Return a predicate that matches nulls and non-numeric strings."""
    column = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"({column} IS NULL OR {column} NOT RLIKE r'{NUMBER_PATTERN}')"
    return f"{column} IS NULL"


def is_non_finite(field: StructField) -> str:
    """Return a null-safe predicate matching NaN and infinities. Spark sorts NaN above infinity."""
    if isinstance(field.dataType, IntegralType):
        return "false"
    return f"coalesce(abs({as_double(field)}) >= {INFINITY}, false)"


def is_finite(field: StructField, as_float32: bool = False) -> str:
    """Return a predicate matching finite numbers; with ``as_float32``, they must fit in float32."""
    column = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        return f"{column} IS NOT NULL"
    in_range = f"abs({as_double_unchecked(field)}) < {FLOAT32_OVERFLOW if as_float32 else INFINITY}"
    if isinstance(field.dataType, StringType):
        return f"({column} RLIKE r'{NUMBER_PATTERN}' AND {in_range})"
    return in_range


def as_label(field: StructField) -> str:
    """Round the column half away from zero and cast it to tinyint, or null if the cast fails."""
    column = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        return f"try_cast({column} AS TINYINT)"
    rounded = f"try_cast(round({as_double(field)}) AS TINYINT)"
    # Fast path: nearly all labels are exactly 0 or 1 and need no parsing or rounding.
    return f"CASE {column} WHEN '0' THEN 0Y WHEN '1' THEN 1Y ELSE {rounded} END"


def is_valid_label(field: StructField) -> str:
    return f"{as_label(field)} IN (0Y, 1Y)"
