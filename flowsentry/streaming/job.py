"""Base class for streaming jobs, providing the output directory, trigger and sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsentry.session import overridden
from flowsentry.sources import files
from flowsentry.sources.parquet import DEFAULT_COMPRESSION, read_parquet, write_parquet
from flowsentry.sources.snapshots import SnapshotTable

_DELIVERY_STATE_FILE = "delivered.json"


@dataclass(frozen=True)
class StreamingJob:
    """Base streaming job. State is small at any volume, so a few ``state_partitions`` suffice."""

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int = 4

    def _append(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Append to a Parquet table. The file sink's metadata log ensures exactly-once output."""
        writer = stream_df.writeStream.format("parquet")
        return self._start(
            name,
            writer.options(
                path=f"{self.folder}/{name}", compression=DEFAULT_COMPRESSION
            ),
        )

    def _appended(self, name: str, schema: str | None = None) -> DataFrame:
        """Read an append-only table. Pass ``schema`` to read it before any data has arrived."""
        return read_parquet(self.spark, f"{self.folder}/{name}", schema)

    def _fan_out(
        self,
        stream_df: DataFrame,
        transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> StreamingQuery:
        """Write multiple tables from a single read of each micro-batch.

        Each micro-batch has its own partition, which is overwritten on replay. A batch becomes
        visible only after it is written to every table, so readers see consistent tables.
        """
        for name in transforms:
            files.make_folder(self.spark, f"{self.folder}/{name}")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                for name, transform in transforms.items():
                    write_parquet(
                        transform(batch_df), f"{self.folder}/{name}/delivery={batch_id}"
                    )
            finally:
                batch_df.unpersist()
            files.write_json(
                self.spark, f"{self.folder}/{_DELIVERY_STATE_FILE}", {"last": batch_id}
            )

        return self._for_each_delivery("deliveries", stream_df, write_batch)

    def _fanned_out(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a fan-out table's committed batches. Pass ``schema`` if there may be no data yet."""
        commit_state = files.read_json(
            self.spark, f"{self.folder}/{_DELIVERY_STATE_FILE}"
        ) or {"last": -1}
        df = self._appended(name, schema and f"{schema}, delivery bigint")
        return df.where(f"delivery <= {commit_state['last']}").drop("delivery")

    def _upsert(
        self, name: str, aggregates_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a running aggregation into a table. It emits totals, so replays are idempotent."""
        table = self._snapshots(name)

        def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
            table.upsert(updates_df, keys)

        # The shuffle partition count at query start fixes the number of state stores.
        with overridden(
            self.spark, "spark.sql.shuffle.partitions", self.state_partitions
        ):
            return self._for_each_delivery(name, aggregates_df, upsert_batch)

    def _snapshots(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/{name}")

    def _for_each_delivery(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Run ``handler`` per micro-batch. It must be idempotent: Spark replays failed batches."""
        return self._start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(handler)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/progress/{name}"
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
