"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from flowsentry.queries.catalog import QUERIES
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, small_tables):
    return lambda name: get_physical_plan(QUERIES[name](spark, small_tables))


@pytest.mark.parametrize(
    "name",
    [
        "clean_table",
        "rejected_flows",
        "stratified_split",
        "assemble_features",
        "scaler_apply",
    ],
)
def test_plan_has_no_shuffle_or_python_udf(plan, name):
    assert not re.search(r"\bExchange |Arrow|Python", plan(name))


@pytest.mark.parametrize("name", ["predict_proba", "align_features", "model_roundtrip"])
def test_multi_model_queries_use_single_scan_and_no_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("row_id", "flow_id"),
        ("class_shuffle_rank", "_draw"),
        ("roc_curve", "p_attack"),
        ("roc_auc", "p_attack"),
    ],
)
def test_rows_are_only_sorted_within_buckets(plan, name, order):
    sort_keys = [
        keys
        for keys in re.findall(r"Sort \[(.*?)\]", plan(name))
        if f" {order}#" in keys
    ]
    assert sort_keys
    assert all("_bucket#" in keys.split(", ")[0] for keys in sort_keys)


def test_scan_prunes_columns_and_pushes_down_null_filters(spark, small_tables):
    plan_text = get_physical_plan(
        QUERIES["clean_chosen_features"](spark, small_tables, ["in_bytes"])
    )
    assert (
        "ReadSchema: struct<flow_id:bigint,dataset:string,in_bytes:bigint,label:string>"
        in plan_text
    )
    assert "PushedFilters: [IsNotNull(in_bytes)" in plan_text


@pytest.mark.parametrize(
    "name", ["classification_report", "threshold_sweep", "cleaning_impact"]
)
def test_reports_use_partial_aggregation_before_single_shuffle(plan, name):
    post_shuffle, pre_shuffle = plan(name).split("Exchange hashpartitioning")
    assert "partial_count" in pre_shuffle
    assert "FileScan" not in post_shuffle


@pytest.mark.parametrize(
    "name", ["cross_feature_shift", "check_bundle_features", "select_best_run"]
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))


def test_wide_table_scan_is_vectorised_without_changing_session_conf(
    spark, small_tables
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert "Batched: true" in get_physical_plan(
        QUERIES["clean_table"](session, small_tables)
    )
    assert session.conf.getAll == original_conf
