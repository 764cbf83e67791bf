"""Small-table utilities. All rows collected to the driver pass a size check in this module."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsentry.functions.sql import all_of, quoted
from flowsentry.sources.parquet import materialize

MAX_SMALL_ROWS = 10_000
MAX_SMALL_BYTES = 32 << 20
PAGE_ROWS = 500
MAX_HELD_BYTES = 512 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows via Arrow, without a Spark job or Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


@dataclass(frozen=True)
class Page:
    """Consecutive rows in key order. A table's pages partition the entire key space."""

    rows: list[dict]
    size_in_bytes: int
    after: str | None
    through: str | None

    def covers(self, column: str) -> Column:
        """Return a predicate for this page's key range. Nulls belong to the first page."""
        key = F.col(column)
        lower_cond = (
            F.lit(True) if self.after is None else key.isNotNull() & (key > self.after)
        )
        upper_cond = (
            F.lit(True)
            if self.through is None
            else key.isNull() | (key <= self.through)
        )
        return lower_cond & upper_cond


def pages(table: DataFrame, key: str) -> Iterator[Page]:
    """Paginate by a unique ``key``, ``PAGE_ROWS`` rows at a time, yielding at least one page."""
    remaining_df, lower_bound = table, None
    while True:
        arrow_table = remaining_df.orderBy(key).limit(PAGE_ROWS + 1).toArrow()
        if len(arrow_table[key].unique()) < arrow_table.num_rows:
            raise ValueError(f"a {key} is listed twice")
        rows = arrow_table[:PAGE_ROWS].to_pylist()
        upper_bound = rows[-1][key] if arrow_table.num_rows > PAGE_ROWS else None
        yield Page(rows, arrow_table.nbytes, lower_bound, upper_bound)
        if upper_bound is None:
            return
        table = materialize(table) if lower_bound is None else table
        remaining_df = table.where(F.col(key) > upper_bound)
        lower_bound = upper_bound


def map_pages(
    table: DataFrame, key: str, func: Callable[[Page], DataFrame]
) -> DataFrame:
    """Union the per-page results of ``func``, materializing all but the last to free memory."""
    results = (
        func(page) if page.through is None else materialize(func(page))
        for page in pages(table, key)
    )
    return reduce(DataFrame.unionByName, results)


def collect_bounded(table: DataFrame, key: str) -> list[dict]:
    """Collect a whole table, such as a registry. Raise if it exceeds ``MAX_HELD_BYTES``."""
    rows, total_bytes = [], 0
    for page in pages(table, key):
        if (total_bytes := total_bytes + page.size_in_bytes) > MAX_HELD_BYTES:
            raise MemoryError(f"the table by {key} takes over {MAX_HELD_BYTES:,} bytes")
        rows += page.rows
    return rows


def _try_local_copy(rows: DataFrame) -> DataFrame | None:
    # Arrow rejects a null struct whose fields are non-nullable.
    schema = rows.schema.toNullable()
    arrow_table = rows.to(schema).limit(MAX_SMALL_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_SMALL_ROWS or arrow_table.nbytes > MAX_SMALL_BYTES:
        return None
    return rows.sparkSession.createDataFrame(arrow_table, schema)


def computed_once(summary: DataFrame) -> DataFrame:
    """Cache a summary for reuse: in driver memory if it is small, otherwise as Parquet."""
    local_df = _try_local_copy(summary)
    return materialize(summary) if local_df is None else local_df


def join_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a summary with one row per group, using null-safe equality on ``by``.

    A small summary is broadcast to avoid shuffling ``rows`` on potentially skewed join keys.
    Otherwise this is a shuffle join, and Spark splits any skewed partitions.
    """
    local_df = _try_local_copy(summary)
    right_df = summary if local_df is None else F.broadcast(local_df)
    aliases = {name: f"_summary_{name}" for name in by}
    condition = all_of(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in aliases.items()
    )
    joined_df = rows.join(right_df.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())
