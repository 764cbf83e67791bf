"""Mix sources to target weights by hash-based sampling, using only DataFrame operations.

Each document gets a seeded hash (``draw``). A source's token target is met by full passes over the
source, plus the documents whose hash is below a threshold. The threshold is located with token
histograms by source and hash bucket. Only the boundary bucket is refined, so documents are never
sorted. Samples are nested: a larger budget includes everything that a smaller one selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm.frames import Materialiser, left_join_as_struct
from flowsentry.llm.words import word_count
from flowsentry.sources.parquet import materialize, scratch_tables

DRAW_BITS = 60
BUCKET_BITS = 10
MAX_BROADCAST_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class Mixture:
    """A sampling plan giving the number of copies of each document for one or more budgets.

    ``sizes`` holds each row's ``doc_id``, ``source``, ``size`` and ``draw``. ``thresholds`` holds
    the ``source_size``, ``target``, ``passes`` and ``threshold`` per ``source`` and ``budget``.
    """

    sizes: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def allocation(self) -> DataFrame:
        """Return source totals, ``copies`` and sampled tokens (``taken``) per row and budget."""
        joined, rule_col = left_join_as_struct(
            self.sizes, _broadcast_if_small(self.thresholds), source=F.col("source")
        )
        copies = _copies(F.col(rule_col), F.col("draw"))
        return joined.select(
            "doc_id",
            "source",
            "size",
            *(f"{rule_col}.{name}" for name in ("budget", "source_size", "target")),
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )

    def apply(self, documents: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mixed corpus, emitting each row unchanged as many times as planned."""
        if budget not in self.budgets:
            raise ValueError(f"the mixture was planned for the budgets {self.budgets}")
        thresholds = _broadcast_if_small(
            self.thresholds.where(F.col("budget") == budget)
        )
        joined, rule_col = left_join_as_struct(
            documents, thresholds, source=F.col("source")
        )
        copies = _copies(F.col(rule_col), _draw(self.seed))
        return joined.withColumn(
            rule_col, F.explode(F.array_repeat(F.lit(0), copies))
        ).drop(rule_col)


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 42,
) -> Mixture:
    """Allocate each budget, given as a multiple of the corpus size, across sources by weight.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are not
    sampled. ``size`` is a document's token count and defaults to its word count; null counts as 0.
    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed to
    the other sources by weight. Each source ends up within half a document of its rounded target.

    A null source is treated as a separate source. Rows with the same id share a hash and are
    sampled together; rows with a null id are hashed by their text. The result is independent of
    row order and partitioning.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError("give budgets of 0 or more, and allow at least one pass")
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    size = word_count(F.col("text")) if size is None else size.cast("bigint")
    size = F.greatest(size, F.lit(0)).alias("size")
    sizes = materialize(
        documents.select("doc_id", "source", size, _draw(seed).alias("draw"))
    )
    with scratch_tables(documents.sparkSession, "mixing") as checkpoint:
        sources = checkpoint(_join_source_weights(sizes, weights))
        targets = _union(
            [
                _compute_source_targets(sources, budget, max_repeats)
                for budget in budgets
            ]
        )
        cutoffs = _find_thresholds(sizes, targets, checkpoint)
        joined, cutoff_col = left_join_as_struct(
            targets, cutoffs, source=F.col("source"), budget=F.col("budget")
        )
        thresholds = joined.withColumn(
            "threshold", F.coalesce(f"{cutoff_col}.threshold", F.lit(0))
        )
        return Mixture(
            sizes, materialize(thresholds.drop(cutoff_col, "wanted")), budgets, seed
        )


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sort_order = F.asc_nulls_last("source")
    sources = documents.select("source").distinct().repartitionByRange(sort_order)
    sources = materialize(sources.withColumn("part", F.spark_partition_id()))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        sources.groupBy("part").count().select("part", partition_offset.alias("before"))
    )
    position = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    weight = F.lit([float(w) for w in weight_cycle])[position % len(weight_cycle)]
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def _draw(seed: int) -> Column:
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"mix {seed}"), sampling_key), 64 - DRAW_BITS
    )


def _copies(rule: Column, sampling_hash: Column) -> Column:
    return rule["passes"] + (sampling_hash < rule["threshold"]).cast("int")


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast ``table`` if it is small. Otherwise Spark shuffles and splits skewed sources."""
    row_bytes = F.coalesce(F.octet_length("source"), F.lit(0)) + ROW_OVERHEAD_BYTES
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if total_bytes <= MAX_BROADCAST_BYTES else table


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.where(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    joined, lookup_col = left_join_as_struct(
        source_sizes, max_weights, source=F.col("source")
    )
    return joined.withColumn(
        "weight", F.coalesce(f"{lookup_col}.weight", F.lit(0.0))
    ).drop(lookup_col)


def _compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's token target as full ``passes`` plus a remainder (``wanted``)."""
    weight = F.col("weight")
    size = F.col("source_size")
    cap = size * max_repeats
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > cap
        remaining_budget = F.sum(size) * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        new_tokens_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_tokens_per_weight is None or new_tokens_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = new_tokens_per_weight
    targets = sources.withColumn(
        "target", F.least(weight * tokens_per_weight, cap.cast("double"))
    )
    return targets.select(
        "source",
        F.lit(budget).alias("budget"),
        "source_size",
        "target",
        F.expr("int(bigint(round(target)) div greatest(source_size, 1))").alias(
            "passes"
        ),
        F.expr("bigint(round(target)) % greatest(source_size, 1)").alias("wanted"),
    )


def _find_thresholds(
    sizes: DataFrame, targets: DataFrame, checkpoint: Materialiser
) -> DataFrame:
    """Refine each threshold by ``BUCKET_BITS`` at a time until its bucket holds a single hash."""
    active_searches = targets.where("wanted > 0").select("*", F.lit(0).alias("bucket"))
    candidates, thresholds = sizes, []
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("draw", shift)
        boundaries = checkpoint(
            _find_boundary_buckets(candidates, bucket, active_searches)
        )
        threshold = F.expr("lowest + int(2 * wanted >= tokens)").alias("threshold")
        thresholds.append(
            boundaries.where("lowest = highest").select("source", "budget", threshold)
        )
        active_searches = boundaries.where("lowest < highest")
        if active_searches.isEmpty():
            break
        active_buckets = _broadcast_if_small(active_searches).select(
            F.col("source").alias("searched"), "bucket"
        )
        join_condition = F.col("source").eqNullSafe(F.col("searched")) & (
            bucket == F.col("bucket")
        )
        candidates = checkpoint(
            candidates.join(active_buckets, join_condition, "left_semi")
        )
    return _union(thresholds)


def _find_boundary_buckets(
    candidates: DataFrame, bucket: Column, active_searches: DataFrame
) -> DataFrame:
    """For each search, find the sub-bucket where the cumulative token count exceeds ``wanted``."""
    histogram = candidates.groupBy("source", bucket.alias("bucket")).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    parent_bucket = F.shiftright("bucket", BUCKET_BITS)
    parent_window = Window.partitionBy("source", parent_bucket).orderBy("bucket")
    histogram = histogram.withColumn(
        "before", F.sum("tokens").over(parent_window) - F.col("tokens")
    )
    joined, search_col = left_join_as_struct(
        histogram, active_searches, source=F.col("source"), bucket=parent_bucket
    )
    remaining_tokens = F.col(search_col)["wanted"] - F.col("before")
    sub_buckets = joined.withColumns(
        {"budget": F.col(search_col)["budget"], "wanted": remaining_tokens}
    )
    return sub_buckets.where("0 <= wanted AND wanted < tokens").drop(
        search_col, "before"
    )
