"""Tests for numeric parsing and row filtering during cleaning. All invalid values are synthetic."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentry.operators import audits, cleaning
from flowsentry.queries import cleaning as queries
from flowsentry.schema import MissingColumnsError
from tests.awkward_tables import EDGE_CASE_NUMBERS
from tests.support import assert_same_rows, make_df, collect_sorted

TEXT_FLOWS_SCHEMA = "id int, rate string, label string"


def reference_parse_number(text):
    if not text.isascii() or "_" in text:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def reference_round_label(number):
    if number is None or not -128.5 < number < 127.5:
        return None
    return int(Decimal(number).to_integral_value(ROUND_HALF_UP))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0159+-.eE dfx\t", max_size=6), min_size=100, max_size=200))
def test_safe_cast_matches_python_parsing(spark, texts):
    texts = [*texts, *EDGE_CASE_NUMBERS]
    df = make_df(
        spark, [(i, text, text) for i, text in enumerate(texts)], TEXT_FLOWS_SCHEMA
    )
    for row in cleaning.safe_cast(df, ["rate"], ["id"]).collect():
        number = reference_parse_number(texts[row.id])
        assert (repr(row.rate), row.label) == (
            repr(number),
            reference_round_label(number),
        ), texts[row.id]


def test_clean_keeps_only_finite_rows_with_valid_labels_including_duplicates(spark):
    valid_rows = [
        ("1.5", "0"),
        ("1.5", "0"),
        (" 1 ", "1.0"),
        ("-1e300", "0.5"),
        ("2", "-0.4"),
    ]
    invalid_rate_rows = [
        (rate, "1") for rate in (None, "", "abc", "inf", "-inf", "nan", "1e400")
    ]
    invalid_label_rows = [
        ("1", label) for label in (None, "2", "300", "true", "-0.5", "1.5")
    ]
    df = make_df(
        spark,
        valid_rows + invalid_rate_rows + invalid_label_rows,
        "rate string, label string",
    )
    expected = [(-1e300, 1), (1.0, 1), (1.5, 0), (1.5, 0), (2.0, 0)]
    assert collect_sorted(cleaning.clean(df, ["rate"])) == expected


def test_fit_float32_drops_only_values_that_overflow(spark):
    overflow_threshold = 2.0**128 - 2.0**103
    max_valid = math.nextafter(overflow_threshold, 0)
    assert np.float32(max_valid) == np.finfo(np.float32).max
    rows = [
        (value, 1)
        for value in (max_valid, -max_valid, overflow_threshold, -overflow_threshold)
    ]
    clean_df = cleaning.clean(
        make_df(spark, rows, "rate double, label int"), ["rate"], fit_float32=True
    )
    assert collect_sorted(clean_df) == [(-max_valid, 1), (max_valid, 1)]


def test_clean_resolves_columns_case_insensitively_and_appends_label_once(spark):
    df = make_df(
        spark, [(1, 2, 3.0, None)], "Label int, A bigint, `b.c` double, other string"
    )
    clean_df = cleaning.clean(df, ["b.c", "Label", "a"])
    assert clean_df.dtypes == [("b.c", "double"), ("a", "double"), ("label", "tinyint")]
    assert collect_sorted(clean_df) == [(3.0, 2.0, 1)]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        cleaning.clean(make_df(spark, [], "a double"), ["x", "a", "y"])
    assert exc_info.value.missing == ["x", "y", "label"]


def test_clean_is_idempotent(spark, awkward_tables):
    clean_df = queries.clean_table(spark, awkward_tables)
    assert_same_rows(cleaning.clean(clean_df, keep=["flow_id", "dataset"]), clean_df)


def test_union_of_clean_and_rejected_flows_equals_input(spark, awkward_tables):
    clean_df, rejected_df, all_flows_df = (
        query(spark, awkward_tables).select("flow_id")
        for query in (queries.clean_table, queries.rejected_flows, queries.safe_cast)
    )
    assert collect_sorted(clean_df.union(rejected_df)) == collect_sorted(all_flows_df)


def test_cleaning_impact_is_zero_for_empty_input(spark):
    impact_df = audits.cleaning_impact(
        make_df(spark, [], TEXT_FLOWS_SCHEMA), features=["rate"]
    )
    assert collect_sorted(impact_df) == [(0, 0, 0, 0.0)]
