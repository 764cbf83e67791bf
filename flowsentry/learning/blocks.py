"""Sharded training data, laid out for repeated scans.

Flows are shuffled once, projected onto the principal axes, and written to shared storage with one
packed block per shard. Each epoch then scans the flows without shuffling them, and an executor
failure loses only its in-progress shards. Each shard is a random subset of bounded size, so no
class, dataset or group of duplicates can cause skew. Results are computed per shard and summed on
the executors in a fixed order, so they do not depend on how Spark assigns shards to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsentry.functions.batches import (
    arrow_schema,
    to_matrix,
    apply_in_slices,
    require_finite,
)
from flowsentry.functions.draws import RowKey
from flowsentry.operators.features import feature_vector
from flowsentry.operators.pca import Projection
from flowsentry.sources.parquet import read_parquet, write_parquet

# Maximum number of vectors summed per group in the tree aggregation.
FAN_IN = 128

# Maximum number of vectors collected to the driver; so few do not justify another stage.
MAX_FETCHED_RESULTS = 2

# Approximate number of rows per file of packed shards. Does not affect results.
ROWS_PER_FILE = 500_000

PACKED_COLUMNS = "inputs binary, labels binary"
_BLOCK_COLUMNS = f"shard bigint, {PACKED_COLUMNS}"
_RESULT_COLUMNS = "team bigint, member bigint, vector binary"

Block = tuple[int, np.ndarray, np.ndarray]
BlockFunction = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
MultiBlockFunction = Callable[[list[Block]], Iterable[np.ndarray]]


@dataclass(frozen=True)
class ShardingSpec:
    rows: int
    shards: int
    key: RowKey
    seed: int
    precision: type[np.floating]


@dataclass(frozen=True)
class Blocks:
    table: DataFrame
    deal: ShardingSpec

    def total(self, func: BlockFunction, length: int) -> np.ndarray:
        """Sum ``func(shard, inputs, labels)``, a vector of size ``length``, over all shards."""
        return self.joint_total(
            lambda group: [func(*block) for block in group], length, 1
        )

    def joint_total(
        self, func: MultiBlockFunction, length: int, group_size: int
    ) -> np.ndarray:
        """Like ``total``, but ``func`` receives up to ``group_size`` blocks, smallest first.

        It must return one vector per block, independent of the other blocks in the group.
        """
        group_size = max(
            1, min(group_size, ROWS_PER_FILE * self.deal.shards // self.deal.rows)
        )
        precision = self.deal.precision
        schema = arrow_schema(_RESULT_COLUMNS)
        fan_in = FAN_IN

        def to_result_batch(index: int, vector: np.ndarray) -> pa.RecordBatch:
            row = [[index // fan_in], [index], [vector.astype(np.float64).tobytes()]]
            return pa.record_batch(row, schema=schema)

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (
                (shard, *rows)
                for batch in batches
                for shard, rows in zip(
                    batch["shard"].to_pylist(), unpack_blocks(batch, precision)
                )
            )
            while group := sorted(
                islice(blocks, group_size), key=lambda block: len(block[1])
            ):
                for (shard, _, _), vector in zip(group, func(group), strict=True):
                    yield to_result_batch(shard, vector)

        def sum_vectors(results: pa.Table) -> np.ndarray:
            vectors = results.sort_by("member")["vector"]
            return sum(
                (np.frombuffer(vector.as_buffer()) for vector in vectors),
                np.zeros(length),
            )

        def reduce_group(results: pa.Table) -> pa.Table:
            return pa.table(
                to_result_batch(results["team"][0].as_py(), sum_vectors(results))
            )

        results, num_results = (
            self.table.mapInArrow(map_blocks, _RESULT_COLUMNS),
            self.deal.shards,
        )
        while num_results > MAX_FETCHED_RESULTS:
            results = results.groupBy("team").applyInArrow(
                reduce_group, _RESULT_COLUMNS
            )
            num_results = math.ceil(num_results / fan_in)
        return sum_vectors(results.toArrow())


def unpack_blocks(
    batch: pa.RecordBatch, precision: type[np.floating]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield zero-copy views of the input matrix and labels in each row of ``PACKED_COLUMNS``."""
    for packed_inputs, packed_labels in zip(batch["inputs"], batch["labels"]):
        labels = np.frombuffer(packed_labels.as_buffer(), np.int8)
        yield np.frombuffer(packed_inputs.as_buffer(), precision).reshape(
            len(labels), -1
        ), labels


def write_blocks(
    flows: DataFrame, projection: Projection, spec: ShardingSpec, path: str
) -> Blocks:
    """Assign each flow to exactly one shard and write one block per shard to ``path``."""
    features = projection.features
    precision = spec.precision
    schema = arrow_schema(_BLOCK_COLUMNS)

    def pack_shard(rows: pa.Table) -> pa.Table:
        # Row order after a shuffle is nondeterministic, so sort by draw; only duplicates can tie.
        order = np.argsort(rows["draw"].to_numpy())
        matrix = to_matrix(rows["features"].combine_chunks(), len(features))[order]
        inputs = apply_in_slices(
            projection.components, require_finite(matrix, features)
        )
        block = {
            "shard": rows["shard"][0].as_py(),
            "inputs": inputs.astype(precision).tobytes(),
            "labels": rows["label"].to_numpy()[order].tobytes(),
        }
        return pa.Table.from_pylist([block], schema)

    vector = feature_vector(features)
    draw = spec.key.draw(spec.seed, "training")
    hashed_flows = (
        spec.key.attached_to(flows)
        .selectExpr(
            f"{vector} AS features", "tinyint(label) AS label", f"{draw} AS draw"
        )
        .selectExpr("features", "label", "xxhash64(draw, features, label) AS draw")
    )
    parallelism = flows.sparkSession.sparkContext.defaultParallelism
    num_files = min(spec.shards, max(parallelism, math.ceil(spec.rows / ROWS_PER_FILE)))
    blocks = (
        hashed_flows.selectExpr("*", f"pmod(draw, {spec.shards}) AS shard")
        .selectExpr("*", f"int(shard % {num_files}) AS file")
        .repartitionById(num_files, "file")
        .groupBy("file", "shard")
        .applyInArrow(pack_shard, _BLOCK_COLUMNS)
    )
    write_parquet(blocks, path, compression="none")
    return Blocks(read_parquet(flows.sparkSession, path, blocks.schema), spec)
