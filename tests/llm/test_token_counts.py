import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsentry.llm import queries, token_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus_df,
    random_prose,
    read_stored_texts,
)
from tests.support import make_df, get_physical_plan


@pytest.fixture(scope="module")
def tokenizer():
    return token_counts.ByteTokenizer(
        queries.get_tokenizer_path(queries.BYTE_RANKS_FILE)
    )


@pytest.fixture(scope="module")
def library():
    """Return a reference tokenizer with the same vocabulary, whose offsets include leading spaces."""
    reference = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    reference.post_processor, reference.encode_special_tokens = None, True
    return reference


def reference_token_attribution(offsets, sections, rule):
    spans = list(
        pairwise(accumulate((len(section or "") for section in sections), initial=0))
    )
    counts, n_crossing = [0] * len(spans), 0
    for start, end in offsets:
        overlaps = [min(end, b) - max(start, a) for a, b in spans]
        overlap_indices = [i for i, overlap in enumerate(overlaps) if overlap > 0]
        max_overlap_index = overlaps.index(max(overlaps))
        section_by_rule = {
            "first": overlap_indices[0],
            "last": overlap_indices[-1],
            "majority": max_overlap_index,
        }
        counts[section_by_rule[rule]] += 1
        n_crossing += len(overlap_indices) > 1
    return n_crossing, [
        dict(start=a, end=b, n_tokens=n) for (a, b), n in zip(spans, counts)
    ]


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_attributes_tokens_to_sections_by_rule(spark, tokenizer, library, rule):
    rng = random.Random(1)
    rows = [None, [], [None, ""], ["th", "", None, "at"]]
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        "<|endoftext|>",
        *(random_prose(rng, 3) for _ in range(30)),
    ]:
        boundaries = sorted(rng.choices(range(len(text) + 1), k=12))
        rows.append([text[a:b] for a, b in pairwise([0, *boundaries, len(text)])])
    df = make_df(
        spark, enumerate(rows), "doc_id long, sections array<string>"
    ).coalesce(2)
    counts_by_id = index_by_id(
        token_counts.count_tokens(df, F.col("sections"), tokenizer, rule)
    )
    for doc_id, sections in enumerate(rows):
        offsets = library.encode("".join(filter(None, sections or []))).offsets
        actual = counts_by_id[doc_id]
        assert actual["n_tokens"] == len(offsets)
        expected = reference_token_attribution(offsets, sections or [], rule)
        assert (actual["n_crossing"], actual["sections"]) == expected


def test_columns_are_concatenated_before_encoding(spark, tokenizer):
    df = make_df(
        spark, [("Hello", None, "world")] * 2, "title string, lead string, body string"
    )
    sections = token_counts.columns_to_sections(df.columns, separator=" ")
    rows = token_counts.count_tokens(df, sections, tokenizer).collect()
    assert [(row.n_tokens, row.n_crossing) for row in rows] == [(2, 1)] * 2
    assert [tuple(section) for section in rows[0].sections] == [
        (0, 6, 1),
        (6, 6, 0),
        (6, 11, 1),
    ]
    assert token_counts.count_tokens(df.limit(0), sections, tokenizer).count() == 0


@pytest.mark.parametrize("pattern", [token_counts.LINE, token_counts.SENTENCE])
def test_split_into_sections_is_lossless(spark, pattern):
    documents = make_corpus_df(
        spark, [*EDGE_CASE_TEXTS, "One. Two!\n\nThree 3.5\nfour"]
    )
    sections_df = documents.select(
        "text", token_counts.split_into_sections("text", pattern)
    )
    for text, sections in sections_df.collect():
        assert "".join(sections or []) == (text or "") and all(sections or [])
    assert len(sections) == 4


def test_encodes_very_long_whitespace_run(library):
    tokenizer = token_counts.ByteTokenizer(
        queries.get_tokenizer_path(queries.BYTE_RANKS_FILE)
    )
    text = "start" + " " * 1_100_000 + "end"
    assert tokenizer.encode(text).tolist() == library.encode(text).ids


def test_stored_corpus_token_counts_match_reference(spark, library, medium_tables):
    result = queries.sentence_token_counts(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(result)
    counts_by_id = index_by_id(result)
    texts = read_stored_texts(medium_tables)
    assert counts_by_id.keys() == texts.keys()
    for doc_id, encoding in zip(texts, library.encode_batch(list(texts.values()))):
        row = counts_by_id[doc_id]
        assert (
            row["n_tokens"]
            == len(encoding)
            == sum(section["n_tokens"] for section in row["sections"])
        )
        assert row["sections"][-1]["end"] == len(texts[doc_id])
