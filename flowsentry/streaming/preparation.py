"""Streaming jobs for CSV ingestion, cleaning, sampling and scaler fitting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsentry.functions.draws import DEFAULT_SEED, FLOW_ID, RowKey
from flowsentry.functions.sql import array, literal
from flowsentry.operators import audits, cleaning, sampling
from flowsentry.operators.features import assemble, count_rows_by_class
from flowsentry.schema import FEATURES, RAW_TYPES
from flowsentry.sources import exports
from flowsentry.sources.registry import Dataset
from flowsentry.streaming.job import StreamingJob

_LINEAGE_SCHEMA = "dataset string, file_name string"


class CsvIngestionJob(StreamingJob):
    """Ingests each new CSV export once into a single table with the declared raw schema."""

    def start(self, csv_root: str, datasets: Sequence[Dataset]) -> list[StreamingQuery]:
        """Log any hidden export files that Spark readers skip, then start ingestion."""
        for dataset in datasets:
            exports.list_exports(self.spark, f"{csv_root}/{dataset.csv_folder}")
        lines_df = exports.read_export_lines(
            self.spark, csv_root, datasets, streaming=True
        )
        transforms = {
            "flows": partial(exports.parse_export_lines, datasets=datasets),
            "rejected": partial(exports.rejected_export_lines, datasets=datasets),
        }
        return [self._fan_out(lines_df, transforms)]

    def flows(self) -> DataFrame:
        raw_columns = ", ".join(
            f"{name} {column_type}" for name, column_type in RAW_TYPES.items()
        )
        return self._fanned_out("flows", f"{_LINEAGE_SCHEMA}, {raw_columns}")

    def rejected_lines(self) -> DataFrame:
        schema = f"{_LINEAGE_SCHEMA}, line string, reason string, field_count int"
        return self._fanned_out("rejected", schema)

    def converted_files(self) -> DataFrame:
        """Return row counts and byte totals per export file, for reconciliation with the source."""
        return (
            self.flows()
            .groupBy("dataset", "file_name")
            .agg(
                F.count("*").alias("stored_rows"),
                F.expr("coalesce(sum(in_bytes), 0) AS total_in_bytes"),
            )
        )


class CleaningJob(StreamingJob):
    """Appends clean flows to a table and records audit counts of the removed rows."""

    def start(
        self, raw_flows: DataFrame, features: Sequence[str] = FEATURES
    ) -> list[StreamingQuery]:
        flagged_df = cleaning.with_clean_flag(
            raw_flows, features, keep=["flow_id", "dataset"]
        )
        count_exprs = F.count("*").alias("rows_before"), F.count_if("is_clean").alias(
            "rows_after"
        )
        transforms = {
            "flows": lambda batch_df: batch_df.where("is_clean").drop("is_clean"),
            "audit": lambda batch_df: batch_df.groupBy("dataset").agg(*count_exprs),
        }
        return [self._fan_out(flagged_df, transforms)]

    def flows(self) -> DataFrame:
        return self._fanned_out("flows")

    def audit(self) -> DataFrame:
        """Return input, retained and removed row counts per dataset, without scanning flows."""
        totals = (F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
        return audits.with_removed_rows(
            self._fanned_out("audit").groupBy("dataset").agg(*totals)
        )

    def verified_audit(self) -> DataFrame:
        """Return the audit with retained and per-class row counts computed from the clean table."""
        class_counts_df = count_rows_by_class(self.flows(), ["dataset"])
        class_cols = class_counts_df.columns[1:]
        counts_df = (
            self.audit()
            .join(class_counts_df, "dataset", "left")
            .fillna(0, class_cols)
            .select("dataset", "rows_before", *class_cols)
            .withColumn("rows_after", F.expr("normal_rows + attack_rows"))
        )
        return audits.with_removed_rows(counts_df).select(
            "dataset",
            "rows_before",
            "rows_after",
            "rows_removed",
            "pct_removed",
            *class_cols,
        )


class SamplingJob(StreamingJob):
    """Maintains fixed-size samples per dataset, identical to batch sampling over all flows."""

    def start(
        self,
        flows: DataFrame,
        sizes: Sequence[int] = (sampling.DEFAULT_SAMPLE_SIZE,),
        key: RowKey = FLOW_ID,
        seed: int = DEFAULT_SEED,
    ) -> list[StreamingQuery]:
        table = self._snapshots("samples")

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            candidates_df = sampling.select_sample_candidates(
                batch_df, max(sizes), ["dataset"], key, seed
            )
            if (current_df := table.current(batch_df.schema)) is not None:
                candidates_df = candidates_df.union(current_df)
            table.replace(
                sampling.take_samples(candidates_df, sizes, ["dataset"], key, seed)
            )

        return [self._for_each_delivery("samples", flows, merge_batch)]

    def samples(self) -> DataFrame:
        """Return the sampled flows with all their columns plus ``sample_size``."""
        return self._snapshots("samples").read()


class ScalerFittingJob(StreamingJob):
    """Incrementally fits each dataset's scaler, matching a batch fit on all flows so far.

    The statistics use built-in aggregates because Spark can maintain those as streaming state.
    """

    def start(
        self, train_flows: DataFrame, features: Sequence[str] = FEATURES
    ) -> list[StreamingQuery]:
        stats_df = (
            assemble(train_flows, features, ["dataset"])
            .selectExpr("dataset", "posexplode_outer(features) AS (place, value)")
            .groupBy("dataset", "place")
            .agg(
                F.count("*").alias("train_rows"),
                F.avg("value").alias("mean"),
                F.expr("if(min(value) = max(value), 1D, stddev_pop(value)) AS scale"),
            )
        )
        feature_expr = f"{array(map(literal, features))}[place] AS feature"
        scalers_df = stats_df.selectExpr(
            "dataset", feature_expr, "train_rows", "mean", "scale"
        )
        return [self._upsert("scalers", scalers_df, ["dataset", "feature"])]

    def scalers(self) -> DataFrame:
        return self._snapshots("scalers").read()
