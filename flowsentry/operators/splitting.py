"""Split flows into train, validation and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from flowsentry.functions.draws import (
    DEFAULT_SEED,
    FLOW_ID,
    RowKey,
    variable_width_bucket,
)
from flowsentry.functions.sql import array, quoted
from flowsentry.operators.ranking import BUCKET, SHUFFLE_PURPOSE, find_values_at_ranks
from flowsentry.schema import LABEL
from flowsentry.sources.parquet import scratch_tables
from flowsentry.sources.small import computed_once, join_summary

STRATIFY_COLUMNS = ("dataset", LABEL)


@dataclass(frozen=True)
class SplitFractions:
    """Fractions of rows used for training and validation; the remainder is the test set.

    Values are treated as exact decimals, since in floating point 100 * 0.29 would floor to 28.
    """

    train: float = 0.60
    val: float = 0.15

    def __post_init__(self):
        if not 0 <= self.train_end <= self.val_end <= 1:
            raise ValueError(
                f"shares must not be negative or add up to more than 1: {self}"
            )

    @property
    def train_end(self) -> Fraction:
        return Fraction(str(self.train))

    @property
    def val_end(self) -> Fraction:
        return self.train_end + Fraction(str(self.val))


def _floor_fraction_sql(count_expr: str, fraction: Fraction) -> str:
    return f"(CAST({count_expr} AS DECIMAL(19, 0)) * {fraction.numerator} DIV {fraction.denominator})"


def compute_class_cutoffs(
    flows: DataFrame,
    percentages: Sequence[tuple[int, int]],
    by: Sequence[str] = STRATIFY_COLUMNS,
) -> DataFrame:
    """Compute per-class rank cutoffs and split sizes for each (train, val) percentage pair."""
    cutoff_structs = []
    for train_pct, val_pct in percentages:
        fractions = SplitFractions(train_pct / 100, val_pct / 100)
        cutoff_structs.append(f"""struct(
            {train_pct} AS train_pct, {val_pct} AS val_pct,
            {_floor_fraction_sql("count", fractions.train_end)} AS train_max,
            {_floor_fraction_sql("count", fractions.val_end)} AS val_max)""")
    cutoffs = (
        flows.groupBy(*by).count().selectExpr("*", f"inline({array(cutoff_structs)})")
    )
    return cutoffs.selectExpr(
        "train_pct",
        "val_pct",
        *by,
        "count AS class_rows",
        "train_max",
        "val_max",
        "val_max - train_max AS val_rows",
        "count - val_max AS test_rows",
    )


def stratified_split(
    flows: DataFrame,
    fractions: SplitFractions = SplitFractions(),
    by: Sequence[str] = STRATIFY_COLUMNS,
    key: RowKey = FLOW_ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column with exact sizes: a class of n rows has floor(n * train) in 'train'.

    Ranking every row would shuffle the whole table. Instead, two passes over the key and class
    columns find each class's split boundaries, and every row is compared against them.
    """
    return assign_splits(
        flows, compute_split_boundaries(flows, fractions, by, key, seed), by, key, seed
    )


def assign_splits(
    flows: DataFrame, boundaries: DataFrame, by: Sequence[str], key: RowKey, seed: int
) -> DataFrame:
    """Add ``split`` using ``compute_split_boundaries`` output for the same rows, key and seed."""
    return _assign_by_boundaries(
        boundaries, flows, by, key.ticket(seed, SHUFFLE_PURPOSE)
    )


def _assign_by_boundaries(
    boundaries: DataFrame, flows: DataFrame, by: Sequence[str], sort_key: str
) -> DataFrame:
    split_expr = f"""CASE WHEN {sort_key} <= _train_end THEN 'train'
                     WHEN {sort_key} <= _val_end THEN 'val' ELSE 'test' END"""
    split_df = join_summary(flows, boundaries, by, "left").selectExpr(
        "*", f"{split_expr} AS split"
    )
    return split_df.drop("_train_end", "_val_end")


def compute_split_boundaries(
    flows: DataFrame,
    fractions: SplitFractions,
    by: Sequence[str],
    key: RowKey,
    seed: int,
) -> DataFrame:
    """Return the sort keys of the last training row and the last non-test row in each class.

    A histogram of the row hashes locates the two buckets containing those rows, so only those
    buckets are sorted.
    """
    bucket = variable_width_bucket(
        key.draw(seed, SHUFFLE_PURPOSE), [fractions.train_end, fractions.val_end]
    )
    sort_key = f"{key.ticket(seed, SHUFFLE_PURPOSE)} AS _ticket"
    return _find_boundaries(
        flows.selectExpr(*by, f"{bucket} AS {BUCKET}", sort_key), fractions, by
    )


def _find_boundaries(
    sort_keys_df: DataFrame, fractions: SplitFractions, by: Sequence[str]
) -> DataFrame:
    quantiles = {"_train_end": fractions.train_end, "_val_end": fractions.val_end}
    return find_values_at_ranks(
        sort_keys_df,
        by,
        {name: _floor_fraction_sql("_total", q) for name, q in quantiles.items()},
    )


def ordered_split(
    flows: DataFrame,
    order_by: Sequence[str],
    fractions: SplitFractions = SplitFractions(),
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Add a ``split`` column by sort position, with 'train' first and 'test' last.

    ``order_by`` must not produce ties. Only the grouping and ordering columns are
    range-partitioned, and only the partitions containing a split boundary are sorted.
    """
    sort_key = f"struct({', '.join(map(quoted, order_by))})"
    sort_keys_df = flows.selectExpr(*by, f"{sort_key} AS _ticket")
    with scratch_tables(flows.sparkSession, "splitting") as materialize:
        partitioned_df = materialize(sort_keys_df).repartitionByRange(*by, "_ticket")
        partitioned_df = materialize(
            partitioned_df.selectExpr("*", f"spark_partition_id() AS {BUCKET}")
        )
        return _assign_by_boundaries(
            computed_once(_find_boundaries(partitioned_df, fractions, by)),
            flows,
            by,
            sort_key,
        )


def stable_split(
    flows: DataFrame,
    fractions: SplitFractions = SplitFractions(),
    key: RowKey = FLOW_ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column from a hash of the row key, in a single pass. Supports streaming.

    Assignments stay stable as the table grows, and the fractions hold up to sampling error.
    """
    row_hash = f"shiftrightunsigned({key.draw(seed, SHUFFLE_PURPOSE)}, 2)"
    split_expr = f"""CASE WHEN {row_hash} < {int(fractions.train_end * 2**62)} THEN 'train'
                     WHEN {row_hash} < {int(fractions.val_end * 2**62)} THEN 'val' ELSE 'test' END"""
    return flows.selectExpr("*", f"{split_expr} AS split")
