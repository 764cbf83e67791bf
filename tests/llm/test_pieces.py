import hashlib
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from flowsentry.llm import pieces, queries
from flowsentry.llm.piece_model import read_piece_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus_df,
    read_stored_texts,
)
from tests.support import get_physical_plan

FRAGMENTS = st.sampled_from(["  ", "the", "ing", "<s>", *" ▁a=-\né😀1"])
TEXTS = st.text(max_size=30) | st.lists(FRAGMENTS, max_size=60).map("".join)


@pytest.fixture(scope="module")
def model():
    return read_piece_model(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.integers(0, 2) | st.integers(0, 300) | st.integers(0, 31_999)))
)
def test_decode_matches_sentencepiece(model, library, sequences):
    decoded = model.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded == [library.decode(ids) if ids else "" for ids in sequences]


def test_encodes_repeated_characters_and_long_words(model, library):
    long_word = "".join(random.Random(1).choices("etaoinsh", k=30_000))
    texts = [
        unit * n + "a" for unit in (" ", "=", "ab") for n in (*range(100), 5_000)
    ] + [long_word]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_rejects_out_of_range_ids_and_unsupported_models(model, library, tmp_path):
    with pytest.raises(ValueError, match="between 0 and"):
        model.decode(pa.array([[32_000]]))
    unsupported_model = ModelProto.FromString(library.serialized_model_proto())
    unsupported_model.trainer_spec.byte_fallback = False
    (tmp_path / "other.model").write_bytes(unsupported_model.SerializeToString())
    with pytest.raises(ValueError, match="no byte fallback"):
        read_piece_model(str(tmp_path / "other.model"))


def test_round_trips_edge_case_rows(spark, model, library):
    documents = make_corpus_df(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "ids", F.lit("replaced")
    )
    decoded = pieces.decode(pieces.encode(documents, model), model)
    assert "Exchange" not in get_physical_plan(decoded)
    for row in index_by_id(decoded).values():
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")
    assert pieces.round_trip(documents.limit(0), model).count() == 0
    null_ids_df = documents.withColumn("ids", F.lit(None).cast("array<int>"))
    assert pieces.decode(null_ids_df, model).first().decoded == ""


def test_stored_corpus_digests_match_sentencepiece(spark, library, medium_tables):
    rows_by_id = index_by_id(queries.piece_round_trips(spark, medium_tables))
    for doc_id, text in read_stored_texts(medium_tables).items():
        ids = library.encode(text)
        assert rows_by_id.pop(doc_id) == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(library.decode(ids).encode()).hexdigest(),
        }
    assert not rows_by_id
