import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsentry.llm import quality_rules, queries
from flowsentry.llm.quality_rules import Threshold
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus_df,
    random_prose,
    read_stored_rows,
    split_on_whitespace,
)
from tests.support import get_physical_plan, collect_sorted


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_capitals": sum(character.isupper() for character in text or ""),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_stop_words": sum(word.lower() in quality_rules.STOP_WORDS for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference(spark):
    rng = random.Random(1)
    tokens = ["a ", "a ", "The ", "b\n", "\n", "#| ", "É\t", "7\r\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(tokens, k=rng.randrange(90))) for _ in range(200)
    ]
    for row in index_by_id(
        quality_rules.apply_quality_rules(make_corpus_df(spark, texts))
    ).values():
        expected = reference_counts(row["text"])
        assert {name: row[name] for name in expected} == expected


def test_low_quality_texts_fail_their_corresponding_rules(spark):
    clean_text = random_prose(random.Random(2), 12)
    words = clean_text.split()
    lines = clean_text.splitlines()
    failing_texts = {
        "n_words": "Too short.",
        "repeated_word_share": clean_text + clean_text,
        "mean_word_length": " ".join(word * 5 for word in words),
        "symbols_per_word": "### ".join(words),
        "capital_share": clean_text.upper(),
        "letterless_word_share": " ".join(
            f"{word} {i}" for i, word in enumerate(words)
        ),
        "stop_word_share": " ".join(word + "x" for word in words),
        "duplicate_line_share": "\nMenu\n".join(words),
        "bullet_line_share": "".join(f"- {line}\n" for line in lines),
        "ellipsis_line_share": "".join(f"{line}...\n" for line in lines),
    }
    rows_by_id = index_by_id(
        quality_rules.apply_quality_rules(
            make_corpus_df(spark, [*failing_texts.values(), clean_text])
        )
    )
    for doc_id, metric in enumerate(failing_texts):
        assert metric in rows_by_id[doc_id]["failed"] and not rows_by_id[doc_id]["kept"]
    assert (
        rows_by_id[len(failing_texts)]["failed"] == []
        and rows_by_id[len(failing_texts)]["kept"]
    )


def test_thresholds_are_inclusive_and_empty_rules_keep_all_rows(spark):
    documents = make_corpus_df(spark, ["# b c d e", "# # c d e", None])
    thresholds = [Threshold("symbols_per_word", most=0.2)]
    assert set(index_by_id(quality_rules.keep_good(documents, thresholds))) == {0, 2}
    assert quality_rules.keep_good(documents, []).count() == 3
    with pytest.raises(ValueError, match="unknown measure"):
        Threshold("beauty")


def test_handles_duplicate_rows_column_conflicts_and_empty_input(spark):
    clean_text = random_prose(random.Random(3), 5)
    conflicting_columns = {"kept": F.lit("mine"), "_extra_0": F.lit(1)}
    documents = make_corpus_df(spark, [clean_text, None]).withColumns(
        conflicting_columns
    )
    duplicated_df = documents.union(documents)
    assert (
        collect_sorted(quality_rules.keep_good(duplicated_df))
        == [(0, clean_text, "mine", 1)] * 2
    )
    result = quality_rules.apply_quality_rules(duplicated_df)
    assert (
        collect_sorted(result.select("kept", "_extra_0"))
        == [(False, 1)] * 2 + [(True, 1)] * 2
    )
    assert quality_rules.apply_quality_rules(documents.limit(0)).count() == 0


def test_filter_agrees_with_labels_without_shuffles_or_python_udfs(
    spark, medium_tables
):
    result = queries.quality_filter_results(spark, medium_tables)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))
    rows_by_id = index_by_id(result)
    labels = read_stored_rows(medium_tables, "labels")
    labelled = [(row["quality"], rows_by_id[row["doc_id"]]) for row in labels]
    agreement = [
        row["kept"] == label for label, row in labelled if not row["base_failed"]
    ]
    assert sum(agreement) / len(agreement) > 0.98
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
