"""CSV writer and reader for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsentry.sources import files


def dialect_options(delimiter: str) -> dict[str, str]:
    """Return Spark CSV options that escape quotes by doubling and treat backslashes literally."""
    quote_options = dict.fromkeys(["quote", "escape", "charToEscapeQuoteEscaping"], '"')
    return {"sep": delimiter.replace("\\", "\\\\"), **quote_options}


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    delimiter: str = ",",
    header: bool = True,
    **options: str,
) -> None:
    """Write ``rows`` as a folder of UTF-8 CSV files, overwriting any existing output.

    Leading and trailing whitespace is preserved. Nulls are written as empty fields and empty
    strings as ``""``.
    """
    writer = rows.write.mode("overwrite").options(
        **dialect_options(delimiter), **options
    )
    writer.partitionBy(*partition_by).csv(
        path,
        header=header,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_exported_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    delimiter: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read the output of ``write_csv`` losslessly, failing on malformed records."""
    reader = spark.read.schema(schema).options(**dialect_options(delimiter))
    return reader.csv(
        files.escape_glob(path),
        header=header,
        lineSep="\n",
        multiLine=True,
        mode="FAILFAST",
        # A unique sentinel stops Spark from reading "" as null. Missing values are still null.
        nullValue=uuid.uuid4().hex,
    )
