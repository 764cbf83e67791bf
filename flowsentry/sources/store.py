"""Storage layout for the data passed between pipeline stages.

::

    csv/<csv_folder>/                    CSV exports, unless a separate root is configured
    raw/dataset=<key>/                   Parquet, all columns
    rejected/dataset=<key>/              Parquet, lines that failed conversion
    sample/dataset=<key>/                CSV
    clean/dataset=<key>/                 Parquet, features and label
    split/dataset=<key>/split=<split>/   Parquet, features and label
    models/dataset=<key>/                bundle, training state and training reports
    reports/<name>/                      CSV: ingestion, cleaning, splitting and cross

A table is complete only once it has a *manifest*, a small JSON file that is written last. The
manifest records the table's inputs, so a restarted run can tell which tables are up to date.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsentry.schema import SPLITS
from flowsentry.sources import files
from flowsentry.sources.parquet import read_parquet
from flowsentry.sources.partitions import build_partition_path
from flowsentry.sources.registry import Dataset

_MANIFEST_FILE = "_receipt.json"


class IncompleteTableError(FileNotFoundError):
    """Raised when a required upstream table is missing or only partially written."""


@dataclass(frozen=True)
class Store:
    """Accesses tables by dataset key and stage: 'raw', 'clean', 'train', 'val' or 'test'.

    Nothing is written under ``export_root``, so it can be a read-only bucket.
    """

    spark: SparkSession
    root: str
    export_root: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def csv_root(self) -> str:
        return self.export_root.rstrip("/") if self.export_root else self.path("csv")

    def exports(self, dataset: Dataset) -> str:
        return f"{self.csv_root}/{dataset.csv_folder}"

    def folder(self, key: str, stage: str) -> str:
        if stage in SPLITS:
            return build_partition_path(self.path("split"), dataset=key, split=stage)
        return build_partition_path(self.path(stage), dataset=key)

    def finish(
        self, key: str, stage: str, schema: StructType, made_from: dict, **counts
    ) -> None:
        """Mark a table complete by writing its manifest. Overwriting the table deletes it.

        ``made_from["rows"]``, if present, identifies everything that determines the table's rows.
        """
        row_lineage = json.dumps(
            made_from.get("rows", uuid.uuid4().hex), sort_keys=True
        )
        manifest = {
            "edition": hashlib.sha256(row_lineage.encode()).hexdigest(),
            "made_from": made_from,
            "counts": counts,
            "schema": schema.jsonValue(),
        }
        files.write_json(
            self.spark, f"{self.folder(key, stage)}/{_MANIFEST_FILE}", manifest
        )

    def is_up_to_date(self, key: str, stage: str, made_from: dict) -> bool:
        try:
            return self._receipt(key, stage)["made_from"] == made_from
        except IncompleteTableError:
            return False

    def has_rows(self, key: str, stage: str) -> bool:
        try:
            return not self.read(key, stage).isEmpty()
        except IncompleteTableError:
            return False

    def edition(self, key: str, stage: str) -> str:
        """Return a version token that changes whenever the table's rows may have changed."""
        return self._receipt(key, stage)["edition"]

    def counts(self, key: str, stage: str) -> dict[str, int]:
        return self._receipt(key, stage)["counts"]

    def schema(self, key: str, stage: str) -> StructType:
        return StructType.fromJson(self._receipt(key, stage)["schema"])

    def read(self, key: str, stage: str) -> DataFrame:
        return read_parquet(
            self.spark, self.folder(key, stage), self.schema(key, stage)
        )

    def read_with_dataset(self, key: str, stage: str) -> DataFrame:
        return self.read(key, stage).withColumn("dataset", F.lit(key))

    def _receipt(self, key: str, stage: str) -> dict:
        manifest = files.read_json(
            self.spark, f"{self.folder(key, stage)}/{_MANIFEST_FILE}"
        )
        if manifest is None:
            raise IncompleteTableError(
                f"no finished {stage} table at {self.folder(key, stage)}"
            )
        return manifest
