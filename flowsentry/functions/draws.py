"""Deterministic pseudo-random ordering.

A row's *draw* is a seeded 64-bit hash of its key. Unlike ``rand()``, it does not depend on
partitioning, so a task retried after an executor failure produces the same results.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.sql import literal, quoted

DEFAULT_SEED = 42

VALUES_HASH = "_values"
COPIES = "_copies"
_COPY = "_copy"
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class RowKey:
    """Columns that together uniquely identify a row."""

    columns: tuple[str, ...]

    def attached_to(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with this key's columns, computing those of ``VALUES_KEY`` if missing."""
        return (
            with_duplicate_index(rows)
            if self == VALUES_KEY and _COPY not in rows.columns
            else rows
        )

    def draw(self, seed: int, purpose: str) -> str:
        """Hash the key, salted with ``purpose`` so that e.g. samples and splits are independent."""
        return f"xxhash64({int(seed)}L, {literal(purpose)}, {', '.join(map(quoted, self.columns))})"

    def ticket(self, seed: int, purpose: str) -> str:
        """Build a unique sort key: a struct of the draw, with the key columns as tie-breakers."""
        columns = ", ".join(map(quoted, self.columns))
        return f"struct({self.draw(seed, purpose)} AS draw, {columns})"


FLOW_ID = RowKey(("flow_id",))

# Surrogate key for tables without a key: a hash of the row's values plus its duplicate index.
# Unlike a file offset, it is stable under any parallelism, file size or codec.
VALUES_KEY = RowKey((VALUES_HASH, _COPY))


def values_hash(rows: DataFrame) -> Column:
    """Hash all columns along with their null flags, since Spark's hash skips nulls."""
    columns = [F.col(quoted(name)) for name in rows.columns]
    return F.xxhash64(*columns, *map(F.isnull, columns)).alias(VALUES_HASH)


def with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add the ``VALUES_KEY`` columns. As in any ``groupBy``, -0.0 is normalized to 0.0."""
    return explode_duplicates(
        rows.groupBy(*map(quoted, rows.columns)).agg(F.count("*").alias(COPIES))
    )


def explode_duplicates(counts: DataFrame) -> DataFrame:
    """Explode each row into ``COPIES`` rows and add the ``VALUES_KEY`` columns.

    Duplicates are counted before the shuffle and large counts are expanded in chunks across many
    tasks, so heavily duplicated flows do not cause skew.
    """
    if VALUES_HASH not in counts.columns:
        counts = counts.select("*", values_hash(counts.drop(COPIES)))
    chunk_size = COPIES_PER_TASK
    overflow_offsets = F.expr(
        f"explode(sequence({chunk_size}L, {COPIES} - 1, {chunk_size}L))"
    )
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    overflow = counts.where(F.col(COPIES) > chunk_size).withColumn(
        _COPY, overflow_offsets
    )
    chunks = counts.withColumn(_COPY, F.lit(0)).union(
        overflow.repartition(num_partitions, VALUES_HASH, _COPY)
    )
    duplicate_index = (
        f"explode(sequence({_COPY}, least({_COPY} + {chunk_size}, {COPIES}) - 1))"
    )
    return chunks.withColumn(_COPY, F.expr(duplicate_index)).drop(COPIES)


def to_unit_interval(draw: str) -> str:
    return f"({draw} / pow(2, 64) + 0.5D)"


def equal_width_bucket(draw: str, num_buckets: int) -> str:
    """Assign draws to equal-width buckets, numbered in ascending order."""
    return f"floor({to_unit_interval(draw)} * {num_buckets})"


def variable_width_bucket(draw: str, quantiles: Iterable[float]) -> str:
    """Assign draws to buckets that narrow towards each quantile, numbered in ascending order.

    A bucket's width is 1/8 of its distance from the nearest quantile. Among n draws, the one at
    rank ``quantile * n`` lies about sqrt(n) rows from the quantile, so its bucket holds fewer than
    sqrt(n) rows, while there are only a few hundred buckets for any n.
    """
    distances = [
        f"({to_unit_interval(draw)} - {float(quantile)!r}D)" for quantile in quantiles
    ]
    return " + ".join(
        f"floor(8 * signum({distance}) * log1p(abs({distance}) * 1e12))"
        for distance in distances
    )
