import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsentry.llm import frames
from flowsentry.llm.words import Words, normalise_whitespace, window_hashes, word_count
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus_df,
    split_on_whitespace,
)

TEXTS = st.lists(
    st.none() | st.text("ab\x00é😀 \t\n", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None)
@given(TEXTS, st.integers(0, 3))
def test_sliced_array_is_tokenised_and_hashed_by_content(texts, offset):
    words = Words(
        pa.array(["before"] * offset + texts + ["after"], pa.string())[offset:-1]
    )
    expected = [split_on_whitespace(text) for text in texts]
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, [])
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_hashes_depend_on_every_byte_and_on_order():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
    variants += ["a" * length for length in range(1, 41)]
    hashes = Words(pa.array([" ".join(variants)])).hashes()
    assert len(set(hashes)) == len(variants)
    assert window_hashes(hashes[:2], 2)[0] != window_hashes(hashes[1::-1], 2)[0]


def test_spark_tokenisation_matches_python(spark):
    derived_columns = {
        "n": word_count(F.col("text")),
        "s": normalise_whitespace(F.col("text")),
    }
    rows = index_by_id(
        make_corpus_df(spark, EDGE_CASE_TEXTS).withColumns(derived_columns)
    )
    for row in rows.values():
        assert (row["n"], row["s"]) == (
            len(split_on_whitespace(row["text"])),
            " ".join(split_on_whitespace(row["text"])),
        )


def test_apply_kernel_limits_slice_size(spark):
    def count_slice_rows(texts):
        return (np.full(len(texts), len(texts)),)

    documents_df = make_corpus_df(spark, ["x" * 1_000] * 40).coalesce(1)
    size_col = frames.apply_kernel(
        count_slice_rows, [F.col("text")], "n long", slice_bytes=5_000
    )
    slice_sizes = [
        row.n for row in frames.with_struct_fields(documents_df, size_col).collect()
    ]
    assert len(slice_sizes) == 40 and max(slice_sizes) == 4


def test_invalid_utf8_is_passed_to_python_as_replacement_characters(spark):
    # The bytes are corrupted on purpose for this test.
    documents_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    inputs = [frames.document_text()]
    identity_col = frames.apply_kernel(
        lambda texts: (texts.to_pylist(),), inputs, "text string"
    )
    assert (
        frames.with_struct_fields(documents_df, identity_col).first().text == "a\ufffdb"
    )
