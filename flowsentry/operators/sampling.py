"""Exact-size uniform (bottom-k) sampling: select the rows with the smallest pseudo-random draws.

Selection depends only on the seed and the row keys. Sampling a union is therefore equivalent to
sampling its inputs' samples, and a smaller sample is a prefix of a larger one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.draws import (
    VALUES_KEY,
    COPIES,
    DEFAULT_SEED,
    FLOW_ID,
    VALUES_HASH,
    RowKey,
    to_unit_interval,
    explode_duplicates,
    variable_width_bucket,
    values_hash,
)
from flowsentry.functions.sql import array
from flowsentry.operators.ranking import (
    BUCKET,
    compute_bucket_rank_ranges,
    find_values_at_ranks,
)
from flowsentry.sources.small import join_summary

DEFAULT_SAMPLE_SIZE = 40_000
SAMPLE_PURPOSE = "sample"

_SPARE_DEVIATIONS = 4
_MAX_BROADCAST_HASHES = 1_000_000


def sample(
    rows: DataFrame,
    size: int = DEFAULT_SAMPLE_SIZE,
    by: Sequence[str] = (),
    key: RowKey = FLOW_ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, or all rows of a smaller group."""
    if not by:
        return _sample_ungrouped(rows, size, key, seed, rows.count())
    return samples(rows, [size], by, key, seed).drop("sample_size")


def sample_without_key(
    rows: DataFrame, size: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a table that has no key column, counting duplicate rows separately.

    Sampling runs on row hashes, so only the selected rows are shuffled in full.
    """
    if (total_rows := rows.count()) <= size:
        return rows
    hashed_df = rows.select("*", values_hash(rows))
    count_expr = F.count("*").alias(COPIES)
    row_keys = explode_duplicates(hashed_df.groupBy(VALUES_HASH).agg(count_expr))
    sampled_keys = _sample_ungrouped(row_keys, size, VALUES_KEY, seed, total_rows)
    sampled_hashes = sampled_keys.groupBy(VALUES_HASH).agg(count_expr)
    sampled_hashes = (
        F.broadcast(sampled_hashes) if size <= _MAX_BROADCAST_HASHES else sampled_hashes
    )
    return explode_duplicates(
        hashed_df.join(sampled_hashes, VALUES_HASH).distinct()
    ).drop(*VALUES_KEY.columns)


def _sample_ungrouped(
    rows: DataFrame, size: int, key: RowKey, seed: int, total_rows: int
) -> DataFrame:
    """Sample with a pre-filtered top-k. Without the filter, every task would emit ``size`` rows."""
    fraction = (size + _SPARE_DEVIATIONS * math.sqrt(size) + 1) / max(total_rows, 1)
    while True:
        candidates = rows.where(
            f"{to_unit_interval(key.draw(seed, SAMPLE_PURPOSE))} <= {fraction!r}D"
        )
        if fraction >= 1 or candidates.count() >= size:
            return candidates.orderBy(
                F.expr(key.draw(seed, SAMPLE_PURPOSE)), *key.columns
            ).limit(size)
        fraction *= 2


def samples(
    rows: DataFrame,
    sizes: Sequence[int],
    by: Sequence[str] = (),
    key: RowKey = FLOW_ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one sample per group and size, tagged by ``sample_size``, for the cost of the largest.

    Key-only scans find each sample's cutoff draw. The full rows are only filtered against it.
    """
    sort_key = key.ticket(seed, SAMPLE_PURPOSE)
    cutoff_cols = {size: f"_end_{size}" for size in _validate_sizes(sizes)}
    bucket_expr = variable_width_bucket(key.draw(seed, SAMPLE_PURPOSE), [0])
    bucketed_keys = rows.selectExpr(
        *by, f"{bucket_expr} AS {BUCKET}", f"{sort_key} AS _ticket"
    )
    cutoffs = find_values_at_ranks(
        bucketed_keys,
        by,
        {column: f"least({size}, _total)" for size, column in cutoff_cols.items()},
    )
    matching_sizes = array(
        f"if({sort_key} <= {column}, {size}, NULL)"
        for size, column in cutoff_cols.items()
    )
    sample_size = F.expr(f"explode({matching_sizes}) AS sample_size")
    sampled_df = (
        join_summary(rows, cutoffs, by)
        .select("*", sample_size)
        .drop(*cutoff_cols.values())
    )
    return sampled_df.where("sample_size IS NOT NULL")


def _validate_sizes(sizes: Sequence[int]) -> list[int]:
    if min(sizes) < 0:
        raise ValueError(f"a sample size cannot be negative: {list(sizes)}")
    return sorted(set(sizes))


def select_sample_candidates(
    rows: DataFrame, size: int, by: Sequence[str], key: RowKey, seed: int
) -> DataFrame:
    """Select each group's ``size`` rows with the smallest draws, plus up to about an eighth more.

    A histogram of the draws, which reads only the keys, gives the exact cutoff bucket, so the table
    itself is filtered and never shuffled.
    """
    bucketed_df = rows.selectExpr(
        "*", f"{variable_width_bucket(key.draw(seed, SAMPLE_PURPOSE), [0])} AS {BUCKET}"
    )
    candidate_buckets = compute_bucket_rank_ranges(bucketed_df, by).where(
        F.col("_first") <= size
    )
    cutoffs = candidate_buckets.groupBy(*by).agg(F.max(BUCKET).alias("_cut"))
    return (
        join_summary(bucketed_df, cutoffs, by)
        .where(f"{BUCKET} <= _cut")
        .drop(BUCKET, "_cut")
    )


def take_samples(
    candidates: DataFrame,
    sizes: Sequence[int],
    by: Sequence[str],
    key: RowKey,
    seed: int,
) -> DataFrame:
    """Sample from ``select_sample_candidates`` output or earlier samples, deduplicating by key."""
    draw_window = Window.partitionBy(*by).orderBy(
        F.expr(key.draw(seed, SAMPLE_PURPOSE)), *key.columns
    )
    is_first_occurrence = F.rank().over(draw_window) == F.row_number().over(draw_window)
    return (
        candidates.withColumn(
            "_rank", F.when(is_first_occurrence, F.dense_rank().over(draw_window))
        )
        .selectExpr("*", f"explode({array(_validate_sizes(sizes))}) AS sample_size")
        .where("_rank <= sample_size")
        .drop("_rank")
    )


def assign_sample_slots(
    sampled_df: DataFrame, by: Sequence[str], order_col: str = "flow_id"
) -> DataFrame:
    """List the rows of each sample with a 1-based ``slot``, in ascending ``order_col`` order."""
    sample_window = Window.partitionBy(*by, "sample_size").orderBy(order_col)
    return sampled_df.select(
        *by, "sample_size", F.row_number().over(sample_window).alias("slot"), order_col
    )
