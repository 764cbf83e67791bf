"""Overwrite selected table partitions in a single write, leaving the others unchanged."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsentry.session import run_in_parallel
from flowsentry.sources import files
from flowsentry.sources.parquet import write_parquet
from flowsentry.sources.small import create_local_df

# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\[\\\]^{]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_partition_path(root: str, **values: str) -> str:
    """Build a partition path, escaping the values so that it always stays under ``root``."""
    segments = [
        f"{column}={_ESCAPED_CHARS_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value) or _HIVE_DEFAULT_PARTITION}"
        for column, value in values.items()
    ]
    return "/".join([root, *segments])


def replace_partitions(
    df: DataFrame,
    root: str,
    partitions: Sequence[dict[str, str]],
    write: Callable[..., None] = write_parquet,
) -> None:
    """Overwrite ``partitions``, given as column-to-value mappings, with ``df``.

    Every row must belong to one of these partitions. Spark's dynamic overwrite skips partitions
    that receive no rows, which would leave stale data, so those are overwritten with empty tables.
    """
    if not partitions:
        return
    spark = df.sparkSession
    partition_cols = list(partitions[0])
    paths = [build_partition_path(root, **values) for values in partitions]
    if len(paths) == 1:
        write(df.drop(*partition_cols), paths[0])
        return

    def get_first_file(path: str) -> str | None:
        return next(files.list_visible_names(spark, path), None)

    # Each write generates new file names, so an unchanged first file marks a skipped partition.
    first_file_before = {path: get_first_file(path) for path in paths}
    write(df, root, partition_cols, partitionOverwriteMode="dynamic")
    skipped = [
        path for path in paths if get_first_file(path) == first_file_before[path]
    ]
    run_in_parallel(
        spark, lambda path: write(df.drop(*partition_cols).limit(0), path), skipped
    )


def read_partitions(
    spark: SparkSession, root: str, partitions: Sequence[dict[str, str]], schema: str
) -> DataFrame:
    """Read the given partitions in one scan. ``schema`` includes the partition columns."""
    if not partitions:
        return create_local_df(spark, [], schema)
    paths = [
        files.escape_glob(build_partition_path(root, **values)) for values in partitions
    ]
    df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    return df.fillna("", list(partitions[0]))
