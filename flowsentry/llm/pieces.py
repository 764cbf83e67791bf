"""SentencePiece encoding and decoding of a corpus, in one scan without a shuffle.

Output matches the sentencepiece library with sampling and BOS/EOS tokens disabled. The model is
serialised in the task closure, so executors need neither the model file nor that library.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import apply_kernel, document_text, with_struct_fields
from flowsentry.llm.piece_model import PieceModel

# Words are deduplicated within each slice, so larger slices need fewer BPE merges overall.
SLICE_BYTES = 2 << 20


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with each document's token ids.

    Null or empty text yields an empty array. Special tokens such as ``<s>`` are encoded as text.
    """

    def kernel(texts: pa.Array) -> tuple:
        return (model.encode(texts),)

    ids = apply_kernel(kernel, [document_text()], "ids array<int>", SLICE_BYTES)
    return with_struct_fields(documents, ids)


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column.

    A null array decodes to an empty string. An out-of-range id raises an error.
    """

    def kernel(ids: pa.Array) -> tuple:
        return (model.decode(ids),)

    return with_struct_fields(
        encoded_df, apply_kernel(kernel, [F.col("ids")], "decoded string")
    )


def round_trip(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode in a single Python UDF to check what tokenisation preserves."""

    def kernel(texts: pa.Array) -> tuple:
        ids = model.encode(texts)
        return ids, model.decode(ids)

    schema = "ids array<int>, decoded string"
    return with_struct_fields(
        documents, apply_kernel(kernel, [document_text()], schema, SLICE_BYTES)
    )
