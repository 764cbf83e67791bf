"""Summary statistics and staged data prepared before training, shared by runs on the same rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import astuple, dataclass
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.draws import RowKey
from flowsentry.learning.blocks import Blocks, ShardingSpec, write_blocks
from flowsentry.learning.settings import TrainingSettings
from flowsentry.learning.state import RowCounts
from flowsentry.learning.validation import pack_validation_rows
from flowsentry.operators.moments import Moments, feature_moments
from flowsentry.operators.pca import Projection, fit_pca_from_moments
from flowsentry.schema import LABEL, require_columns
from flowsentry.session import JobPool
from flowsentry.sources.files import scratch_folder

_COUNT_CONDITIONS = {
    "train_normal": "trains AND label = 0",
    "train_attack": "trains AND label = 1",
    "val": "NOT trains",
    "unlabelled": "(label IN (0, 1)) IS NOT TRUE",
}


@dataclass(frozen=True)
class RowSummary:
    """Row counts and training feature moments. Partial summaries can be merged with ``+``."""

    rows: RowCounts = RowCounts(0, 0, 0)
    moments: Moments | None = None

    @classmethod
    def from_row(cls, row: dict) -> RowSummary:
        """Parse a row of ``summarise_by_dataset``, raising if it reports invalid labels."""
        if num_invalid := row["unlabelled"]:
            raise ValueError(
                f"{num_invalid} rows have a label other than 0 or 1; clean them first"
            )
        counts = RowCounts(row["train_normal"], row["train_attack"], row["val"])
        return cls(counts, Moments.from_row(row) if counts.train else None)

    def __add__(self, other: RowSummary) -> RowSummary:
        counts = RowCounts(*map(add, astuple(self.rows), astuple(other.rows)))
        if self.moments and other.moments:
            return RowSummary(counts, self.moments.merged(other.moments))
        return RowSummary(counts, self.moments or other.moments)

    def fit(self, settings: TrainingSettings) -> tuple[Projection, float]:
        """Fit the scaler and PCA, and return the projection and its explained variance ratio."""
        if self.rows.train <= settings.components:
            raise ValueError(
                f"{settings.components} axes need more training rows than that"
            )
        pca = fit_pca_from_moments(self.moments, settings.components, settings.features)
        # Round off partitioning-dependent floating-point noise, which training would amplify.
        rounded = {
            "scaler_mean": [float(f"{value:.10g}") for value in pca["scaler_mean"]],
            "scaler_scale": [float(f"{value:.10g}") for value in pca["scaler_scale"]],
            "pca_axes": np.round(pca["pca_axes"], 7),
        }
        return Projection.from_row(pca | rounded), min(
            float(sum(pca["variance_ratios"])), 1.0
        )


@dataclass(frozen=True)
class StagedRows:
    """PCA-projected rows. A run with fewer components reads only the leading components."""

    blocks: Blocks
    validation: DataFrame


def summarise_by_dataset(
    train_flows: DataFrame, val_flows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Aggregate row counts and feature moments per ``dataset``, for ``RowSummary.from_row``."""
    for flows in (train_flows, val_flows):
        require_columns(flows, [*features, LABEL], "training")
    labels = train_flows.selectExpr("dataset", LABEL, "true AS trains").union(
        val_flows.selectExpr("dataset", LABEL, "false")
    )
    counts = (
        F.expr(f"count_if({cond}) AS {name}")
        for name, cond in _COUNT_CONDITIONS.items()
    )
    moments = feature_moments(train_flows, features)
    return (
        labels.groupBy("dataset")
        .agg(*counts)
        .join(moments.hint("merge"), "dataset", "left")
    )


def summarise(
    train_flows: DataFrame, val_flows: DataFrame, features: Sequence[str]
) -> RowSummary:
    """Return a single summary across all datasets."""
    pooled = (
        flows.withColumn("dataset", F.lit("all")) for flows in (train_flows, val_flows)
    )
    rows = summarise_by_dataset(*pooled, features).toArrow().to_pylist()
    return sum(map(RowSummary.from_row, rows), RowSummary())


@contextmanager
def staged_rows(
    train_flows: DataFrame,
    val_flows: DataFrame,
    rows: RowCounts,
    projection: Projection,
    settings: TrainingSettings,
    key: RowKey,
    precision: type[np.floating] = np.float32,
) -> Iterator[StagedRows]:
    """Stage and cache the projected rows, backed by files so Spark can recover lost partitions."""
    spark = train_flows.sparkSession
    spec = ShardingSpec(
        rows.train, settings.shards_for(rows.train), key, settings.seed, precision
    )
    with scratch_folder(spark, "blocks") as scratch, JobPool(
        spark
    ) as pool, ExitStack() as stack:
        val_future = pool.submit(
            pack_validation_rows, val_flows, projection, f"{scratch}/val"
        )
        blocks = write_blocks(train_flows, projection, spec, f"{scratch}/train")
        for df in (val_future.result(), blocks.table):
            stack.callback(df.persist().unpersist)
        yield StagedRows(blocks, val_future.result())
