"""Tests that ranks, samples and splits match a reference that fully sorts each group."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from flowsentry.functions import draws
from flowsentry.functions.draws import VALUES_KEY, FLOW_ID
from flowsentry.operators import ranking, sampling, splitting
from flowsentry.operators.splitting import STRATIFY_COLUMNS, SplitFractions
from flowsentry.queries import splitting as queries
from flowsentry.queries.tables import table
from flowsentry.schema import RAW_TYPES
from flowsentry.session import overridden
from flowsentry.sources import small
from tests.support import (
    read_csv_records,
    to_pandas_df,
    get_physical_plan,
    collect_sorted,
    to_spark_df,
)

GROUP_SIZES = {
    "hot": 6000,
    "hundred": 100,
    "ten": 10,
    "five": 5,
    "two": 2,
    "one": 1,
    None: 7,
}


@pytest.fixture(scope="module")
def members(spark):
    datasets = [name for name, size in GROUP_SIZES.items() for _ in range(size)]
    ids = np.random.default_rng(1).permutation(len(datasets)) ** 3
    ids[:4] = [-(2**63), -1, 2**63 - 2, 2**63 - 1]
    labels = [int(name == "hot" and i % 7 == 0) for i, name in enumerate(datasets)]
    return to_spark_df(
        spark, pd.DataFrame({"flow_id": ids, "dataset": datasets, "label": labels})
    )


def reference_ranks(df, group_cols, seed=42, purpose=ranking.SHUFFLE_PURPOSE):
    draw_expr = f"{FLOW_ID.draw(seed, purpose)} AS draw"
    sorted_pdf = to_pandas_df(df.selectExpr("*", draw_expr)).sort_values("draw")
    groups = sorted_pdf.groupby(list(group_cols), dropna=False).draw
    return sorted_pdf.assign(place=groups.cumcount() + 1, rows=groups.transform("size"))


def reference_split(df, train, val, seed=42):
    def assign_split(row):
        if row.place <= math.floor(row.rows * Fraction(train)):
            return "train"
        return (
            "val"
            if row.place <= row.rows * (Fraction(train) + Fraction(val))
            else "test"
        )

    return {
        row.flow_id: assign_split(row)
        for row in reference_ranks(df, STRATIFY_COLUMNS, seed).itertuples()
    }


def collect_by_flow_id(df, column):
    return dict(df.select("flow_id", column).collect())


def test_row_numbers_are_ordered_for_keys_beyond_double_precision(members):
    sorted_pdf = to_pandas_df(members).sort_values("flow_id")
    expected = dict(
        zip(
            sorted_pdf.flow_id,
            sorted_pdf.groupby("dataset", dropna=False).cumcount() + 1,
        )
    )
    assert (
        collect_by_flow_id(ranking.with_row_numbers(members, ["dataset"]), "row_id")
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_shuffle_ranks_do_not_depend_on_partitioning(members, partitions):
    expected = reference_ranks(members, STRATIFY_COLUMNS)
    ranked_rows = ranking.with_shuffle_rank(
        members.repartition(partitions), STRATIFY_COLUMNS
    ).collect()
    actual = {(row.flow_id, row.class_rank, row.class_rows) for row in ranked_rows}
    assert actual == set(zip(expected.flow_id, expected.place, expected.rows))


@pytest.mark.parametrize(
    ("train", "val"),
    [("0.6", "0.15"), ("0.29", "0.28"), ("0.7", "0.1"), ("0", "0.5"), ("1", "0")],
)
def test_stratified_split_is_exact_for_any_fractions(members, train, val):
    split_df = splitting.stratified_split(
        members.repartition(3), SplitFractions(float(train), float(val))
    )
    assert split_df.columns == [*members.columns, "split"]
    assert collect_by_flow_id(split_df, "split") == reference_split(members, train, val)


def test_results_are_complete_when_summaries_are_too_large_to_broadcast(
    members, monkeypatch
):
    expected_sample = collect_sorted(sampling.sample(members, 6, ["dataset"]))
    monkeypatch.setattr(small, "MAX_SMALL_ROWS", 2)
    split_df = splitting.stratified_split(members, seed=7)
    assert collect_by_flow_id(split_df, "split") == reference_split(
        members, "0.6", "0.15", seed=7
    )
    assert collect_sorted(sampling.sample(members, 6, ["dataset"])) == expected_sample


@pytest.mark.parametrize(("train", "val"), [(-0.1, 0.5), (0.5, -0.1), (0.9, 0.2)])
def test_invalid_split_fractions_are_rejected(train, val):
    with pytest.raises(ValueError, match="shares"):
        SplitFractions(train, val)


def test_keyless_duplicates_are_split_exactly_and_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(draws, "COPIES_PER_TASK", 30)
    duplicates_df = VALUES_KEY.attached_to(
        spark.range(1000).selectExpr("'lab' AS dataset", "1 AS label")
    )
    counts_df = (
        splitting.stratified_split(duplicates_df, key=VALUES_KEY)
        .groupBy("split")
        .count()
    )
    assert collect_sorted(counts_df) == [("test", 250), ("train", 600), ("val", 150)]
    assert (
        max(
            Counter(duplicates_df.selectExpr("spark_partition_id()").collect()).values()
        )
        < 400
    )


def test_sample_without_key_counts_duplicates_and_ignores_partitioning(spark):
    skewed_exprs = ("if(id < 4000, NULL, id) AS a", "if(id < 4000, 1, NULL) AS b")
    df = spark.range(6000).selectExpr(*skewed_exprs)
    sampled_rows = collect_sorted(sampling.sample_without_key(df, 300))
    assert len(sampled_rows) == 300 and 160 < sampled_rows.count((None, 1)) < 240
    assert len(set(sampled_rows)) == 301 - sampled_rows.count((None, 1))
    assert (
        collect_sorted(sampling.sample_without_key(df.repartition(3), 300))
        == sampled_rows
    )
    assert collect_sorted(sampling.sample_without_key(df, 300, seed=7)) != sampled_rows


def test_sample_is_independent_of_split(members):
    split_by_id = collect_by_flow_id(splitting.stratified_split(members), "split")
    sample_counts = Counter(
        split_by_id[row.flow_id] for row in sampling.sample(members, 1000).collect()
    )
    assert sample_counts == pytest.approx(
        {"train": 600, "val": 150, "test": 250}, abs=60
    )


def test_ordered_split_is_exact_with_tied_timestamps(members):
    timestamped_df = members.selectExpr("*", "greatest(flow_id % 5, 3) AS time")
    sorted_pdf = to_pandas_df(timestamped_df).sort_values(["time", "flow_id"])
    groups = sorted_pdf.groupby("dataset", dropna=False).time
    scaled_rank = 100 * (groups.cumcount() + 1)
    conditions = [
        scaled_rank <= cutoff_pct * groups.transform("size") for cutoff_pct in (60, 75)
    ]
    expected = dict(
        zip(sorted_pdf.flow_id, np.select(conditions, ["train", "val"], "test"))
    )
    with overridden(
        members.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert (
            collect_by_flow_id(
                splitting.ordered_split(timestamped_df, ["time", "flow_id"]), "split"
            )
            == expected
        )


def test_stable_split_is_unaffected_by_new_rows_and_depends_on_seed(members):
    full_split = collect_by_flow_id(splitting.stable_split(members), "split")
    subset_split = collect_by_flow_id(
        splitting.stable_split(members.where("flow_id % 2 = 0")), "split"
    )
    assert subset_split.items() <= full_split.items()
    assert (
        collect_by_flow_id(splitting.stable_split(members, seed=43), "split")
        != full_split
    )


def test_samples_select_rows_with_smallest_random_draws(members):
    ranked_pdf = reference_ranks(members, ["dataset"], purpose=sampling.SAMPLE_PURPOSE)
    sizes = [0, 1, 8, 500]
    expected = {
        (size, flow_id)
        for size in sizes
        for flow_id in ranked_pdf.flow_id[ranked_pdf.place <= size]
    }
    samples_df = sampling.samples(members.repartition(3), sizes, ["dataset"])
    assert collect_sorted(samples_df.select("sample_size", "flow_id")) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("spare", [4, -9])
def test_ungrouped_sample_is_exact_even_with_too_few_initial_candidates(
    members, monkeypatch, spare
):
    monkeypatch.setattr(sampling, "_SPARE_DEVIATIONS", spare)
    expected = reference_ranks(
        members, STRATIFY_COLUMNS, purpose=sampling.SAMPLE_PURPOSE
    ).flow_id.head(100)
    assert sorted(to_pandas_df(sampling.sample(members, 100)).flow_id) == sorted(
        expected
    )


def test_sampled_rows_are_not_shuffled(members):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        sampling.sample(members, 50, ["dataset"])
    )


def test_candidate_count_is_close_to_sample_size(members):
    assert (
        500
        <= sampling.select_sample_candidates(members, 500, (), FLOW_ID, 42).count()
        < 600
    )


def test_empty_input_returns_empty_results(members):
    empty_df = members.limit(0)
    assert ranking.with_row_numbers(empty_df, ["dataset"]).isEmpty()
    assert splitting.stratified_split(empty_df).isEmpty()
    assert sampling.sample(empty_df, 5).isEmpty()


def test_shuffle_ranks_are_uncorrelated_with_flow_id_order(spark, medium_tables):
    ranked_pdf = to_pandas_df(queries.class_shuffle_rank(spark, medium_tables))
    for _, group in ranked_pdf.groupby(list(STRATIFY_COLUMNS)):
        assert sorted(group.class_rank) == list(range(1, len(group) + 1))
        assert set(group.class_rows) == {len(group)}
        assert abs(group.class_rank.corr(group.flow_id.rank())) < 5 / math.sqrt(
            len(group)
        )


def test_stratified_split_query_matches_reference(spark, any_tables):
    split_df = queries.stratified_split(spark, any_tables)
    assert collect_by_flow_id(split_df, "split") == reference_split(
        split_df, "0.6", "0.15"
    )


@pytest.mark.parametrize(
    "query", [queries.stratified_split, queries.stratified_split_approx]
)
def test_split_is_not_biased_by_flow_id_order(spark, medium_tables, query):
    split_pdf = to_pandas_df(query(spark, medium_tables)).sort_values("flow_id")
    for _, group in split_pdf.groupby(list(STRATIFY_COLUMNS)):
        for subset in (group, group.head(len(group) // 2)):
            for name, fraction in {"train": 0.6, "val": 0.15, "test": 0.25}.items():
                deviation = abs((subset.split == name).sum() - fraction * len(subset))
                assert deviation <= 2.5 * math.sqrt(len(subset)) + 1


def test_written_samples_contain_selected_flows_with_all_columns(
    spark, awkward_tables, tmp_path
):
    samples_pdf = to_pandas_df(queries.sample_n(spark, awkward_tables, str(tmp_path)))
    raw_flows = table(spark, awkward_tables, "raw_flows").select("flow_id", "dataset")
    ranked_pdf = reference_ranks(
        raw_flows, ["dataset"], purpose=sampling.SAMPLE_PURPOSE
    )
    assert set(samples_pdf.dataset) == set(ranked_pdf.dataset)
    for (dataset, size), sample in samples_pdf.sort_values("slot").groupby(
        ["dataset", "sample_size"]
    ):
        expected = ranked_pdf.flow_id[
            (ranked_pdf.dataset == dataset) & (ranked_pdf.place <= size)
        ]
        assert list(sample.flow_id) == sorted(expected)
        assert list(sample.slot) == list(range(1, len(expected) + 1))
    records = read_csv_records(
        tmp_path / "samples" / "sample_of=plant" / "sample_size=200"
    )
    sampled_ids = samples_pdf.flow_id[
        (samples_pdf.dataset == "plant") & (samples_pdf.sample_size == 200)
    ]
    assert len(records) == 200 and {
        int(record["flow_id"]) for record in records
    } == set(sampled_ids)
    assert list(records[0]) == ["flow_id", "dataset", *RAW_TYPES]
