"""Ranks and running totals within groups of any size.

A window partitioned by dataset alone would sort a third of all flows in one task, and
``row_number`` is limited to 32 bits. Instead, each group is range-partitioned into buckets, which
are sorted independently and offset by the totals of the preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry.functions.draws import DEFAULT_SEED, FLOW_ID, RowKey, equal_width_bucket
from flowsentry.functions.sql import any_of, array
from flowsentry.sources.small import join_summary

BUCKET = "_bucket"
MAX_BUCKETS = 1 << 15

# Purpose tag for the pseudo-random draws that order a class's rows for ranking and splitting.
SHUFFLE_PURPOSE = "shuffle"

_SAMPLES_PER_BUCKET = 64


def bucket_count(spark: SparkSession) -> int:
    """Return a bucket count that spreads even the largest group over all shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        8 * max(num_partitions, spark.sparkContext.defaultParallelism), MAX_BUCKETS
    )


def fit_quantile_bucketizer(
    df: DataFrame, column: str, estimated_rows: int
) -> Bucketizer:
    """Fit a transformer that adds ``BUCKET``: ranges of ``column`` with roughly equal row counts.

    As in Spark's own sort, the boundaries come from a sample of bounded size. They affect only load
    balancing, never results, and are fixed once computed, so that retried tasks stay consistent.
    """
    num_buckets = bucket_count(df.sparkSession)
    sample_df = df.sample(
        min(_SAMPLES_PER_BUCKET * num_buckets / max(estimated_rows, 1), 1.0),
        DEFAULT_SEED,
    )
    probabilities = array(f"{i / num_buckets}D" for i in range(1, num_buckets))
    quantiles = sample_df.selectExpr(
        f"percentile_approx(double({column}), {probabilities}, {2 * num_buckets})"
    )
    boundaries = {-math.inf, *(quantiles.first()[0] or [0.0]), math.inf}
    return Bucketizer(splits=sorted(boundaries), inputCol=column, outputCol=BUCKET)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum ``<col>_so_far`` and group sum ``<col>_total`` per value column.

    ``df`` needs a ``BUCKET`` column that is non-decreasing in ``order_cols``; it is dropped. Each
    bucket gets an extra first row that holds its starting offset, which avoids a join.
    """
    group_window = Window.partitionBy(*by).orderBy(BUCKET)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = df.groupBy(*by, BUCKET).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = bucket_totals.select(
        *by,
        BUCKET,
        F.lit(True).alias("_opening"),
        *(F.sum(name).over(preceding_window).alias(name) for name in value_cols),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in value_cols),
    )

    running_window = (
        Window.partitionBy(BUCKET, *by)
        .orderBy(F.desc_nulls_last("_opening"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in value_cols
    }
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in value_cols
    }
    totals_df = df.unionByName(offsets, allowMissingColumns=True).withColumns(
        running_sums | totals
    )
    return totals_df.where("_opening IS NULL").drop("_opening", BUCKET)


def with_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_col: str = "flow_id",
    output_col: str = "row_id",
) -> DataFrame:
    """Number each group's rows from 1, ordered by a unique, non-null numeric column."""
    bucketed_df = fit_quantile_bucketizer(df, order_col, df.count()).transform(df)
    numbered_df = with_running_totals(
        bucketed_df.withColumn("_rows", F.lit(1)), by, [order_col], ["_rows"]
    )
    return numbered_df.select(*df.columns, F.col("_rows_so_far").alias(output_col))


def with_shuffle_rank(
    df: DataFrame, by: Sequence[str], key: RowKey = FLOW_ID, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the group size as ``class_rows`` and a 1-based pseudo-random ``class_rank``."""
    bucket_expr = equal_width_bucket("_draw", bucket_count(df.sparkSession))
    draws_df = df.selectExpr(
        "*", f"{key.draw(seed, SHUFFLE_PURPOSE)} AS _draw", "1 AS _rows"
    )
    ranked_df = with_running_totals(
        draws_df.selectExpr("*", f"{bucket_expr} AS {BUCKET}"),
        by,
        ["_draw", *key.columns],
        ["_rows"],
    )
    return ranked_df.select(
        *df.columns,
        F.col("_rows_total").alias("class_rows"),
        F.col("_rows_so_far").alias("class_rank"),
    )


def compute_bucket_rank_ranges(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each bucket's rank range (``_first`` to ``_last``) and its group size (``_total``)."""
    group_window = Window.partitionBy(*by).orderBy(BUCKET)
    last_rank = F.sum("count").over(group_window)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*by, BUCKET)
        .count()
        .select(
            *by,
            BUCKET,
            (last_rank - F.col("count") + 1).alias("_first"),
            last_rank.alias("_last"),
            F.sum("count").over(full_window).alias("_total"),
        )
    )


def find_values_at_ranks(
    df: DataFrame, by: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Find each group's ``_ticket`` sort key at the named ``ranks``, which may refer to ``_total``.

    ``df`` needs a ``BUCKET`` column that is non-decreasing in ``_ticket``. A histogram identifies
    the buckets containing the ranks, and only those are sorted.
    """
    rank_exprs = (f"{rank} AS {name}" for name, rank in ranks.items())
    contains_rank = any_of(f"{name} BETWEEN _first AND _last" for name in ranks)
    target_buckets = (
        compute_bucket_rank_ranges(df, by)
        .selectExpr("*", *rank_exprs)
        .where(contains_rank)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*by, BUCKET).orderBy("_ticket")
    )
    return (
        join_summary(df, target_buckets, [*by, BUCKET])
        .withColumn("_rank", F.col("_first") + rank_in_bucket - 1)
        .groupBy(*by)
        .agg(
            *(
                F.expr(f"max(if(_rank = {name}, _ticket, NULL)) AS {name}")
                for name in ranks
            )
        )
    )
