"""Build train, validation and test tables from CSV exports in three stages: ingest, clean, split.

Each stage can run independently from the previous stage's output files. It overwrites outputs only
for the given datasets, and computes its summary from the written data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.draws import VALUES_KEY, DEFAULT_SEED, FLOW_ID, RowKey
from flowsentry.operators import audits, cleaning, sampling, splitting
from flowsentry.operators.splitting import STRATIFY_COLUMNS
from flowsentry.plans import conversion
from flowsentry.schema import FEATURES, SPLITS
from flowsentry.session import run_in_parallel
from flowsentry.sources import files
from flowsentry.sources.csv_export import read_exported_csv, write_csv
from flowsentry.sources.exports import list_exports
from flowsentry.sources.parquet import (
    DEFAULT_COMPRESSION,
    scratch_tables,
    write_parquet,
)
from flowsentry.sources.partitions import read_partitions, replace_partitions
from flowsentry.sources.registry import Dataset
from flowsentry.sources.small import computed_once, create_local_df
from flowsentry.sources.store import Store

log = logging.getLogger(__name__)

TABLES = ("raw", "clean", *SPLITS)

# Settings that affect each table's rows, and settings that affect only its output files.
_ROW_SETTINGS_BY_TABLE = {
    "raw": (),
    "clean": ("features", "fit_float32"),
    **dict.fromkeys(SPLITS, ("shares", "seed")),
}
_FILE_SETTINGS_BY_TABLE = dict.fromkeys(TABLES, ("compression",)) | {
    "raw": ("compression", "seed", "sample_size", "sample_delimiter", "sample_header")
}
_CLASS_CONDITIONS = {"normal_rows": "label = '0'", "attack_rows": "label = '1'"}


@dataclass(frozen=True)
class PreparationSettings:
    """Settings for the preparation pipeline.

    With ``fit_float32``, cleaning also drops flows that would overflow a model's float32 input.
    """

    features: Sequence[str] = FEATURES
    fit_float32: bool = False
    shares: splitting.SplitFractions = splitting.SplitFractions()
    sample_size: int = sampling.DEFAULT_SAMPLE_SIZE
    sample_delimiter: str = ","
    sample_header: bool = True
    seed: int = DEFAULT_SEED
    compression: str = DEFAULT_COMPRESSION


@dataclass(frozen=True)
class PreparationPipeline:
    """Run the ingest, clean and split stages against a store.

    With ``resume``, completed tables are reused if their input and settings are unchanged.
    """

    store: Store
    settings: PreparationSettings = PreparationSettings()
    resume: bool = False

    def prepare(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Run all three stages and return each dataset's row counts per stage."""
        keys = [dataset.key for dataset in datasets]
        raw_counts = self.ingest(datasets).selectExpr(
            "dataset", "parquet_rows AS raw_rows", "sample_rows"
        )
        clean_counts = self.clean(keys).selectExpr(
            "dataset", "rows_after AS clean_rows"
        )
        class_sums = (
            F.sum(name).alias(name.removesuffix("_rows")) for name in _CLASS_CONDITIONS
        )
        split_counts = (
            self.split(keys).groupBy("dataset").pivot("split", SPLITS).agg(*class_sums)
        )
        return raw_counts.join(clean_counts, "dataset").join(split_counts, "dataset")

    def sync(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Sync the tables with the exports and return each dataset's action and row counts.

        The action is 'built' if the exports or settings changed, and 'kept' otherwise. It is
        'refused', leaving the tables unchanged, if the dataset has rows but no export folder.
        """
        spark = self.store.spark
        keys = [dataset.key for dataset in datasets]
        actions = dict(zip(keys, run_in_parallel(spark, self._action_for, datasets)))
        if outdated := [
            dataset for dataset in datasets if actions[dataset.key] == "built"
        ]:
            replace(self, resume=True).prepare(outdated)
        rows = ({"dataset": key, "action": action} for key, action in actions.items())
        raw_sum, clean_sum, *split_sums = (
            F.expr(f"sum(stored_rows) FILTER (WHERE stage = '{name}') AS {name}_rows")
            for name in TABLES
        )
        attack_sum = F.expr(
            "sum(attack_rows) FILTER (WHERE stage = 'clean') AS attack_rows"
        )
        summary_df = summarize_tables(self.store, keys, TABLES)
        row_counts = summary_df.groupBy("dataset").agg(
            raw_sum, clean_sum, attack_sum, *split_sums
        )
        actions_df = create_local_df(spark, rows, "dataset string, action string")
        return computed_once(actions_df.join(row_counts, "dataset"))

    def ingest(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Convert each dataset's exports to a raw table, a CSV sample and its rejected lines.

        Nothing is written if any dataset has stored rows but its export folder is missing.
        """
        conversion.require_exports(self.store, datasets)
        schema = """dataset string, dataset_name string, files bigint,
                     rejected_lines bigint, parquet_rows bigint, sample_rows bigint"""
        spark = self.store.spark
        return create_local_df(
            spark, run_in_parallel(spark, self._ingest_one, datasets), schema
        )

    def clean(
        self, keys: Sequence[str], raw_flows: DataFrame | None = None
    ) -> DataFrame:
        """Write each dataset's clean table and report row counts per label before and after.

        Reads the stored raw tables by default. If given, ``raw_flows`` must have a ``dataset``
        column and is cleaned in a single pass for all datasets.
        """
        if raw_flows is None:
            inputs = self._from_stored(keys, "raw", ["clean"], self._write_clean)
        else:
            inputs = [raw_flows.where(raw_flows.dataset.isin(list(keys)))]
            self._write_clean(inputs[0], keys, made_from={})

        clean_df = self._written(
            "clean", _build_partition_specs(keys), "dataset string, label tinyint"
        )
        stage_dfs = [(flows, "raw") for flows in inputs] + [(clean_df, "clean")]
        counts = self._report(
            "cleaning",
            keys,
            [df.withColumn("stage", F.lit(stage)) for df, stage in stage_dfs],
        )
        conditions = {"rows_before": "stage = 'raw'", "rows_after": "stage = 'clean'"}
        class_conditions = {
            name: f"stage = 'clean' AND {condition}"
            for name, condition in _CLASS_CONDITIONS.items()
        }
        totals = _sum_counts_by_condition(
            counts,
            _build_partition_specs(keys),
            "dataset string",
            conditions | class_conditions,
        )
        return audits.with_removed_rows(totals).select(
            "dataset", *conditions, "rows_removed", "pct_removed", *class_conditions
        )

    def split(
        self,
        keys: Sequence[str],
        clean_flows: DataFrame | None = None,
        row_key: RowKey = FLOW_ID,
    ) -> DataFrame:
        """Write each dataset's three splits and report their row counts per label.

        Reads the stored clean tables by default, keying rows by their values. If given,
        ``clean_flows`` must have a ``dataset`` column and the ``row_key`` columns.
        """
        if clean_flows is None:
            self._from_stored(keys, "clean", SPLITS, self._write_splits)
        else:
            filtered_df = clean_flows.where(clean_flows.dataset.isin(list(keys)))
            self._write_splits(filtered_df, keys, made_from={}, row_key=row_key)

        partitions = _build_partition_specs(keys, SPLITS)
        partition_schema = "dataset string, split string"
        split_df = self._written(
            "split", partitions, f"{partition_schema}, label tinyint"
        )
        counts = self._report(
            "splitting", keys, [split_df.withColumnRenamed("split", "stage")]
        )
        conditions = {"total_rows": "true"} | _CLASS_CONDITIONS
        return _sum_counts_by_condition(
            counts.withColumnRenamed("stage", "split"),
            partitions,
            partition_schema,
            conditions,
        )

    def _action_for(self, dataset: Dataset) -> str:
        store, key = self.store, dataset.key
        if conversion.has_missing_exports(store, dataset):
            log.warning(
                "dataset %r keeps its tables: %s is missing",
                key,
                store.exports(dataset),
            )
            return "refused"
        input_version = _get_exports_version(
            dataset, list_exports(store.spark, store.exports(dataset))
        )
        for stage in TABLES:
            if not store.is_up_to_date(
                key, stage, self._made_from(input_version, stage)
            ):
                return "built"
            input_version = (
                input_version if stage in SPLITS else store.edition(key, stage)
            )
        return "kept"

    def _ingest_one(self, dataset: Dataset) -> dict:
        store, key = self.store, dataset.key
        exports = list_exports(store.spark, store.exports(dataset))
        lineage = self._made_from(_get_exports_version(dataset, exports), "raw")
        if not self._can_reuse(key, ["raw"], lineage):
            result = conversion.convert_dataset(
                store, dataset, self.settings.compression
            )
            conversion.write_file_report(store, key, exports, result)
            counts = {
                "files": sum(not export.is_hidden for export in exports),
                "rejected_lines": result.rejected_lines,
                "parquet_rows": result.table.count(),
                "sample_rows": self._write_sample(
                    result.table, store.folder(key, "sample")
                ),
            }
            store.finish(key, "raw", result.table.schema, lineage, **counts)
        return {
            "dataset": key,
            "dataset_name": dataset.name,
            **store.counts(key, "raw"),
        }

    def _write_sample(self, raw_flows: DataFrame, folder: str) -> int:
        """Write the CSV sample and return the number of records read back from it."""
        settings = self.settings
        dialect = {
            "delimiter": settings.sample_delimiter,
            "header": settings.sample_header,
        }
        sample_df = sampling.sample_without_key(
            raw_flows, settings.sample_size, settings.seed
        )
        write_csv(sample_df, folder, **dialect)
        return read_exported_csv(
            self.store.spark, folder, raw_flows.schema, **dialect
        ).count()

    def _from_stored(
        self,
        keys: Sequence[str],
        source: str,
        outputs: Sequence[str],
        write: Callable[..., None],
    ) -> list[DataFrame]:
        """Build ``outputs`` from each dataset's ``source`` table and return the source tables."""
        input_versions = {key: self.store.edition(key, source) for key in keys}

        def process_dataset(key: str) -> DataFrame:
            flows = self.store.read_with_dataset(key, source)
            lineage = self._made_from(input_versions[key], outputs[0])
            if not self._can_reuse(key, outputs, lineage):
                write(flows, [key], lineage)
            return flows

        return run_in_parallel(self.store.spark, process_dataset, keys)

    def _write_clean(
        self, raw_flows: DataFrame, keys: Sequence[str], made_from: dict
    ) -> None:
        settings = self.settings
        clean_df = cleaning.clean(
            raw_flows, settings.features, ["dataset"], settings.fit_float32
        )
        self._write(clean_df, "clean", _build_partition_specs(keys), made_from)

    def _write_splits(
        self,
        flows: DataFrame,
        keys: Sequence[str],
        made_from: dict,
        row_key: RowKey = VALUES_KEY,
    ) -> None:
        fractions = self.settings.shares
        seed = self.settings.seed
        with scratch_tables(self.store.spark, "splitting") as materialize:
            if row_key == VALUES_KEY:
                flows = keyed_df = materialize(row_key.attached_to(flows))
            else:
                # The input may be cleaned lazily, so materialize the class and key columns to
                # avoid reading every feature on each pass.
                keyed_df = materialize(
                    flows.select(*STRATIFY_COLUMNS, *row_key.columns)
                )
            boundaries = splitting.compute_split_boundaries(
                keyed_df, fractions, STRATIFY_COLUMNS, row_key, seed
            )
            split_df = splitting.assign_splits(
                flows, boundaries, STRATIFY_COLUMNS, row_key, seed
            )
            self._write(
                split_df.drop(*row_key.columns),
                "split",
                _build_partition_specs(keys, SPLITS),
                made_from,
            )

    def _write(
        self, df: DataFrame, table: str, partitions: list[dict], made_from: dict
    ) -> None:
        write = partial(write_parquet, compression=self.settings.compression)
        replace_partitions(df, self.store.path(table), partitions, write)
        schema = df.drop("dataset", "split").schema

        def mark_complete(spec: dict) -> None:
            self.store.finish(
                spec["dataset"], spec.get("split", table), schema, made_from
            )

        run_in_parallel(self.store.spark, mark_complete, partitions)

    def _made_from(self, input_version: str | dict, stage: str) -> dict:
        """Build a stage's lineage metadata: its input version and the settings it depends on."""
        settings = asdict(self.settings) | {"features": list(self.settings.features)}
        return {
            "rows": {
                "input": input_version,
                **{name: settings[name] for name in _ROW_SETTINGS_BY_TABLE[stage]},
            },
            "files": {name: settings[name] for name in _FILE_SETTINGS_BY_TABLE[stage]},
        }

    def _can_reuse(self, key: str, stages: Sequence[str], made_from: dict) -> bool:
        up_to_date = (
            self.store.is_up_to_date(key, stage, made_from) for stage in stages
        )
        return self.resume and all(up_to_date)

    def _written(self, table: str, partitions: list[dict], schema: str) -> DataFrame:
        return read_partitions(
            self.store.spark, self.store.path(table), partitions, schema
        )

    def _report(
        self, name: str, keys: Sequence[str], tables: Sequence[DataFrame]
    ) -> DataFrame:
        """Count rows per dataset, ``stage`` and label, and write the counts as a CSV report."""
        count_dfs = (
            audits.label_counts(table, ["dataset", "stage"]) for table in tables
        )
        counts = computed_once(reduce(DataFrame.union, count_dfs))
        folder = self.store.path(f"reports/{name}")
        partitioned_df = counts.repartition("dataset")
        replace_partitions(
            partitioned_df, folder, _build_partition_specs(keys), write_csv
        )
        return counts


def summarize_tables(
    store: Store, keys: Sequence[str], stages: Sequence[str]
) -> DataFrame:
    """Return the ``columns``, ``stored_rows`` and ``attack_rows`` counts of completed tables."""
    table_info, dfs = [], []
    for key, stage in product(keys, stages):
        flows = store.read(key, stage)
        table_info.append(
            {"dataset": key, "stage": stage, "columns": len(flows.columns)}
        )
        metadata_cols = {name: F.lit(value) for name, value in table_info[-1].items()}
        dfs.append(cleaning.safe_cast(flows, features=()).withColumns(metadata_cols))
    combined_df = reduce(DataFrame.union, dfs)
    counts = audits.label_counts(combined_df, ["dataset", "stage", "columns"])
    conditions = {
        "stored_rows": "true",
        "attack_rows": _CLASS_CONDITIONS["attack_rows"],
    }
    return _sum_counts_by_condition(
        counts, table_info, "dataset string, stage string, columns int", conditions
    )


def list_ingested_files(store: Store, keys: Sequence[str]) -> DataFrame:
    """List each export from the latest ingestion with its dataset's total and sample row counts."""

    def build_report(key: str) -> DataFrame:
        counts = store.counts(key, "raw")
        return conversion.read_file_report(store, key).select(
            F.lit(key).alias("dataset"),
            "*",
            F.lit(counts["parquet_rows"]).cast("bigint").alias("dataset_rows"),
            F.lit(counts["sample_rows"]).cast("bigint").alias("sample_rows"),
        )

    return reduce(DataFrame.union, map(build_report, keys))


def _get_exports_version(dataset: Dataset, exports: Sequence[files.StoredFile]) -> dict:
    return {"files": files.fingerprint(exports), **asdict(dataset.csv_format)}


def _build_partition_specs(
    keys: Sequence[str], splits: Sequence[str] = ()
) -> list[dict[str, str]]:
    if not splits:
        return [{"dataset": key} for key in keys]
    return [{"dataset": key, "split": split} for key in keys for split in splits]


def _sum_counts_by_condition(
    counts: DataFrame,
    groups: Sequence[dict],
    group_schema: str,
    conditions: Mapping[str, str],
) -> DataFrame:
    """Sum ``total`` per group for each condition, returning 0 for groups with no matching rows."""
    groups_df = create_local_df(counts.sparkSession, groups, group_schema)
    sums = (
        F.expr(f"coalesce(sum(total) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in conditions.items()
    )
    padded_df = counts.unionByName(groups_df, allowMissingColumns=True)
    return padded_df.groupBy(*groups_df.columns).agg(*sums)
