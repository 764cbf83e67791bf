"""Read, write and materialize Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsentry.sources import files

DEFAULT_COMPRESSION = "snappy"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(files.escape_glob(path))


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = DEFAULT_COMPRESSION,
    **options: str,
) -> None:
    """Write ``rows`` to ``path`` as Parquet, overwriting any existing table."""
    writer = rows.write.mode("overwrite").options(compression=compression, **options)
    writer.partitionBy(*partition_by).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to shared storage. Use for expensive, reused DataFrames."""
    return _written(rows, files.new_shared_folder(rows.sparkSession, "rows"))


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with files.scratch_folder(spark, purpose) as folder:
        table_ids = count()
        yield lambda rows: _written(rows, f"{folder}/{next(table_ids)}")


def _written(rows: DataFrame, path: str) -> DataFrame:
    write_parquet(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema)
