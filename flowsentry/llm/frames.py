"""Helpers for running NumPy kernels on bounded DataFrame slices and avoiding column collisions."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsentry.functions.batches import arrow_schema
from flowsentry.llm.arrays import lengths_to_offsets, change_mask, list_offsets

SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256

Kernel = Callable[..., Sequence[np.ndarray | pa.Array | list]]
Materialiser = Callable[[DataFrame], DataFrame]


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return Python-decodable text: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    A named column is not enough: predicate pushdown inlines its expression into filters, and
    inside a lambda the inlined expression would be re-evaluated for every word.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return np.diff(
            lengths_to_offsets(_row_bytes(column.flatten()))[list_offsets(column)]
        )
    if pa.types.is_primitive(column.type):
        return np.full(len(column), column.type.byte_width, np.uint8)
    return pc.binary_length(column).fill_null(0).to_numpy()


def _apply_kernel_in_slices(
    kernel: Kernel, columns: Sequence[pa.Array], schema: pa.Schema, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    byte_offsets = lengths_to_offsets(_row_bytes(columns[0]) + ROW_OVERHEAD_BYTES)[:-1]
    slice_bounds = [
        *np.flatnonzero(change_mask(byte_offsets // slice_bytes)),
        len(byte_offsets),
    ]
    for start, end in pairwise(slice_bounds):
        results = kernel(*(column[start:end] for column in columns))
        yield pa.record_batch(list(results), schema=schema)
    # Python workers are reused across tasks and would otherwise retain peak memory while idle.
    pa.default_memory_pool().release_unused()


def apply_kernel(
    kernel: Kernel,
    inputs: Sequence[Column],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to ``inputs`` as Arrow arrays, returning a struct matching ``output_ddl``.

    Each call receives at most ``slice_bytes`` of the first input plus one row, so the kernel's
    memory usage is independent of Spark's batch size.
    """
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in _apply_kernel_in_slices(
                kernel, batch.flatten(), schema, slice_bytes
            ):
                yield result.to_struct_array()

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return F.arrow_udf(process_batches, StructType.fromDDL(output_ddl))(input_struct)


def flat_map_kernel(
    df: DataFrame, kernel: Kernel, inputs: Sequence[Column], output_ddl: str
) -> DataFrame:
    """Like ``apply_kernel``, but for a kernel that returns any number of rows per slice."""
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_kernel_in_slices(
                kernel, batch.columns, schema, SLICE_BYTES
            )

    return df.select(*inputs).mapInArrow(process_batches, output_ddl)


def unique_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_extra_{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    struct_name = unique_column_name(df)
    struct_df = df.withColumn(struct_name, struct)
    fields = struct_df.schema[struct_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(struct_name)[field] for field in fields}
    ).drop(struct_name)


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` as a single struct column to avoid name collisions with ``df``.

    ``join_keys`` maps each key column of ``lookup_df`` to the expression it must match, using
    null-safe equality. Returns the joined DataFrame and the name of the struct column.
    """
    struct_name = unique_column_name(df)
    join_conditions = [
        F.col(struct_name)[key].eqNullSafe(value) for key, value in join_keys.items()
    ]
    return (
        df.join(
            lookup_df.select(F.struct("*").alias(struct_name)), join_conditions, "left"
        ),
        struct_name,
    )


def join_summary(df: DataFrame, summary_df: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``join_key``, letting Spark split skewed partitions.

    A plain join would run in the aggregation's stage, whose partitions cannot be split. A
    null-safe join hashes its keys differently, which forces a separate stage.
    """
    summary_key = unique_column_name(df)
    join_condition = F.col(join_key).eqNullSafe(F.col(summary_key))
    return df.join(
        summary_df.withColumnRenamed(join_key, summary_key), join_condition
    ).drop(summary_key)
