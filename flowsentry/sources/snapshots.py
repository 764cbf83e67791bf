"""Small Parquet tables that are fully rewritten on update, for results, statistics and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsentry.sources import files
from flowsentry.sources.parquet import read_parquet, write_parquet

_POINTER_FILE = "_current.json"
_NUM_SLOTS = 3


class SnapshotTable:
    """Rotates snapshots through three directories, with a pointer file marking the current one.

    A failed write leaves the previous snapshot intact, and storage stays bounded across job
    restarts. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        current_df = self.current()
        if current_df is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return current_df

    def current(self, schema: StructType | None = None) -> DataFrame | None:
        """Return the current snapshot, or None if nothing has been written yet."""
        version = self._version()
        return (
            read_parquet(self.spark, self._folder(version), schema) if version else None
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the current snapshot."""
        version = self._version() + 1
        write_parquet(rows, self._folder(version))
        files.write_json(
            self.spark, f"{self.path}/{_POINTER_FILE}", {"version": version}
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert new rows and replace existing rows that match on ``keys``. Idempotent."""
        current_df = self.current(updates_df.schema)
        if current_df is None:
            self.replace(updates_df)
            return
        combined_df = updates_df.selectExpr(
            *keys, "struct(*) AS row", "true AS is_new"
        ).union(current_df.selectExpr(*keys, "struct(*) AS row", "false AS is_new"))
        latest_df = combined_df.groupBy(*keys).agg(
            F.max_by("row", "is_new").alias("row")
        )
        self.replace(latest_df.select("row.*"))

    def _version(self) -> int:
        pointer = files.read_json(self.spark, f"{self.path}/{_POINTER_FILE}")
        return pointer["version"] if pointer else 0

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot-{version % _NUM_SLOTS}"
