import hashlib
import random

import pytest
from pyspark.sql import functions as F

from flowsentry.llm import queries, substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus_df,
    apply_random_edits,
    random_words,
    read_stored_texts,
    split_on_whitespace,
)
from tests.support import make_df, collect_sorted


def reference_deduplicate(texts, width):
    seen_ngrams, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = split_on_whitespace(texts[doc_id])
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_starts = [i for i, ngram in enumerate(ngrams) if ngram in seen_ngrams]
        removed_positions = {
            start + n for start in duplicate_starts for n in range(width)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        seen_ngrams.update(ngrams)
    return deduplicated


def make_overlapping_texts(seed):
    """Generate texts from small vocabularies and shared fragments so anchors recur in many contexts."""
    rng = random.Random(seed)
    word_lists = [
        random_words(rng, rng.randrange(1, 120), rng.choice([2, 3, 50]))
        for _ in range(60)
    ]
    for _ in range(140):
        suffixes = (
            words[rng.randrange(len(words)) :] for words in rng.sample(word_lists, 4)
        )
        fragments = (suffix[: rng.randint(5, 40)] for suffix in suffixes)
        word_lists.append(apply_random_edits(rng, sum(fragments, []), rng.randrange(3)))
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [2, 6, 13, 20])
def test_removes_exactly_the_words_in_duplicate_ngrams(spark, width):
    texts = dict(enumerate(make_overlapping_texts(width)))
    rows_by_id = index_by_id(
        substrings.remove_repeats(make_corpus_df(spark, texts.values()), width)
    )
    for doc_id, expected_words in reference_deduplicate(texts, width).items():
        row = rows_by_id[doc_id]
        n_words = len(split_on_whitespace(texts[doc_id]))
        assert (split_on_whitespace(row["text"]), row["n_words"]) == (
            expected_words,
            n_words,
        )
        assert row["n_removed"] == n_words - len(expected_words)
        assert row["n_removed"] or row["text"] == texts[doc_id]


def test_each_repeat_matches_its_source_span(spark):
    texts = make_overlapping_texts(1)
    repeats = substrings.find_maximal_repeats(make_corpus_df(spark, texts)).collect()
    assert len(repeats) > 100
    for doc_id, start, end, source_id, source_start in repeats:
        assert source_id < doc_id and end - start >= 13
        source_words = split_on_whitespace(texts[source_id])[source_start:]
        assert (
            split_on_whitespace(texts[doc_id])[start:end] == source_words[: end - start]
        )


def test_shared_passage_yields_one_maximal_repeat_per_later_document(spark):
    rng = random.Random(2)
    passage = random_words(rng, 60)
    word_lists = [
        random_words(rng, 7 + n) + passage + random_words(rng, 9) for n in range(300)
    ]
    repeats = collect_sorted(
        substrings.find_maximal_repeats(
            make_corpus_df(spark, map(" ".join, word_lists))
        )
    )
    assert sorted(repeats) == [(n, 7 + n, 67 + n, 0, 7) for n in range(1, 300)]


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    rows = [(1, "a b c"), (2, "x\na b\tc  y\n")] * 2 + [(None, "a b c")]
    documents = make_df(spark, rows, "doc_id int, text string")
    documents = documents.withColumns(
        {"spans": F.lit("mine"), "n_removed": F.lit("replaced")}
    )
    result = substrings.remove_repeats(documents, 3).select(
        "doc_id", "text", "spans", "n_removed"
    )
    expected = [(1, "a b c", "mine", 0)] * 2 + [(2, "x\ny\n", "mine", 3)] * 2
    assert collect_sorted(result) == [*expected, (None, "a b c", "mine", 0)]
    assert substrings.remove_repeats(documents.limit(0)).count() == 0


def test_stored_corpus_digests_match_reference(spark, medium_tables):
    rows_by_id = index_by_id(queries.repeated_passages(spark, medium_tables))
    texts = read_stored_texts(medium_tables)
    assert rows_by_id.keys() == texts.keys()
    for doc_id, expected_words in reference_deduplicate(texts, 13).items():
        assert rows_by_id[doc_id]["n_words"] - rows_by_id[doc_id]["n_removed"] == len(
            expected_words
        )
        assert (
            rows_by_id[doc_id]["kept_sha256"]
            == hashlib.sha256(" ".join(expected_words).encode()).hexdigest()
        )
