"""Tests for training on Spark: model quality, reproducibility and recovery from interruptions."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.functions.draws import VALUES_KEY, FLOW_ID
from flowsentry.learning import blocks
from flowsentry.learning.bundle import Bundle
from flowsentry.learning.descent import TrainState, train_shard
from flowsentry.learning.inputs import staged_rows, summarise
from flowsentry.learning.network import Network
from flowsentry.learning.settings import TrainingSettings
from flowsentry.learning.state import TrainingRun
from flowsentry.learning.training import MissingClassError, train
from flowsentry.operators import cleaning, metrics, scoring, splitting
from flowsentry.plans.evaluation import evaluate
from flowsentry.plans.training import Splits
from tests import made_up_flows
from tests.made_up_flows import FAST_TRAINING_SETTINGS, make_untrained_bundle


@pytest.fixture(scope="module")
def splits(spark):
    return made_up_flows.make_splits(spark)


@pytest.fixture(scope="module")
def unbroken(splits, tmp_path_factory):
    return splits.fit(
        str(tmp_path_factory.mktemp("unbroken")), "lab", FAST_TRAINING_SETTINGS
    )


def models_equal(left, right):
    return left.to_row() == right.to_row()


def test_model_learns_to_detect_attacks(splits, unbroken):
    assert unbroken.history[-1]["loss"] < unbroken.history[0]["loss"]
    assert evaluate([unbroken.bundle], splits.test).first().roc_auc > 0.95


def test_best_epoch_validation_metrics_match_scoring_results(splits, unbroken):
    best_metrics = unbroken.history[unbroken.best_epoch - 1]
    counts_df = metrics.confusion_counts(
        scoring.score(splits.val, [unbroken.bundle], ["label"])
    )
    scored_metrics = metrics.with_attack_metrics(counts_df).first()
    for name in ("f1", "precision", "recall"):
        assert best_metrics[f"val_{name}"] == scored_metrics[f"{name}_attack"]
    losses = scoring.validation_loss(splits.val, [unbroken.bundle]).first()
    assert best_metrics["val_loss"] == pytest.approx(losses.val_loss)
    assert best_metrics["val_accuracy"] == pytest.approx(losses.val_accuracy)


def test_model_depends_on_seed_but_not_on_partitioning(splits, unbroken, tmp_path):
    repartitioned_splits = replace(
        splits, train=splits.train.repartition(5, "in_bytes")
    )
    assert models_equal(
        repartitioned_splits.fit(str(tmp_path), "lab", FAST_TRAINING_SETTINGS).bundle,
        unbroken.bundle,
    )
    reseeded_run = splits.fit(
        str(tmp_path), "lab", replace(FAST_TRAINING_SETTINGS, seed=7)
    )
    assert not models_equal(reseeded_run.bundle, unbroken.bundle)


def test_resume_after_crash_produces_same_model(spark, splits, unbroken, tmp_path):
    def simulate_crash(_run):
        raise ConnectionError("made up for the test")

    with pytest.raises(ConnectionError):
        splits.fit(
            str(tmp_path), "lab", FAST_TRAINING_SETTINGS, on_epoch=simulate_crash
        )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("blocks-*"))
    with pytest.raises(ValueError, match="other settings"):
        splits.fit(
            str(tmp_path), "lab", replace(FAST_TRAINING_SETTINGS, seed=7), resume=True
        )

    run = splits.fit(str(tmp_path), "lab", FAST_TRAINING_SETTINGS, resume=True)
    assert [epoch["attempt"] for epoch in run.history] == [1, 2, 2]
    assert [epoch | {"attempt": 1} for epoch in run.history] == list(unbroken.history)
    assert models_equal(Bundle.load(spark, str(tmp_path)), unbroken.bundle)
    assert (
        splits.fit(str(tmp_path), "lab", FAST_TRAINING_SETTINGS, resume=True).history
        == run.history
    )


def test_cache_eviction_does_not_affect_training(spark, splits, unbroken, tmp_path):
    run = splits.fit(
        str(tmp_path),
        "lab",
        FAST_TRAINING_SETTINGS,
        on_epoch=lambda _: spark.catalog.clearCache(),
    )
    assert run.history == unbroken.history


def test_training_accepts_unmaterialized_dataframes(spark, tmp_path):
    raw_flows = made_up_flows.flows(spark, 2000).withColumn(
        "label", F.expr("string(label)")
    )
    flows = cleaning.clean(
        raw_flows,
        FAST_TRAINING_SETTINGS.features,
        keep=["flow_id", "dataset"],
        fit_float32=True,
    )
    splits = Splits.by_column(splitting.stratified_split(flows))
    run = splits.of("lab").fit(str(tmp_path), "lab", FAST_TRAINING_SETTINGS)
    [result] = evaluate([run.bundle], splits.test).collect()
    assert run.rows.train + run.rows.val + result.test_rows == 2000
    assert result.roc_auc > 0.95


def test_run_is_not_resumed_when_data_version_changes(splits, tmp_path):
    splits.fit(str(tmp_path), "lab", FAST_TRAINING_SETTINGS, pause_after=1)
    run = replace(splits, edition="newer").fit(
        str(tmp_path), "lab", FAST_TRAINING_SETTINGS, resume=True
    )
    assert [epoch["attempt"] for epoch in run.history] == [1, 1, 1]


def test_early_stopping_patience_persists_across_restart(spark, splits, tmp_path):
    single_class_val_splits = replace(
        splits, val=splits.val.withColumn("label", F.lit(0))
    )
    settings = replace(FAST_TRAINING_SETTINGS, max_epochs=60, patience=3)
    single_class_val_splits.fit(str(tmp_path), "lab", settings, pause_after=2)
    assert TrainingRun.load(spark, str(tmp_path)).epochs_trained == 2
    run = single_class_val_splits.fit(str(tmp_path), "lab", settings, resume=True)
    assert (run.best_epoch, run.epochs_trained) == (1, 4)


@pytest.mark.parametrize("key", [FLOW_ID, VALUES_KEY])
def test_sharding_preserves_row_count_and_distributes_duplicates(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    flows = made_up_flows.flows(spark, 1500)
    duplicates_df = flows.withColumns(
        {name: F.lit(1.0) for name in made_up_flows.FEATURE_SUBSET}
    )
    sharding_spec = blocks.ShardingSpec(
        rows=1500, shards=15, key=key, seed=1, precision=np.float32
    )
    input_df = duplicates_df if key == FLOW_ID else duplicates_df.drop("flow_id")
    sharded_blocks = blocks.write_blocks(
        input_df, make_untrained_bundle().projection, sharding_spec, str(tmp_path)
    )

    def count_shard_rows(shard, _inputs, labels):
        return np.eye(15)[shard] * len(labels)

    shard_sizes = sharded_blocks.total(count_shard_rows, 15)
    assert shard_sizes.sum() == 1500
    assert 60 < shard_sizes.min() <= shard_sizes.max() < 140


@pytest.mark.parametrize("shards", [3, 128, 400])
def test_shard_results_are_summed_in_order_before_collecting(
    spark, tmp_path, monkeypatch, shards
):
    flows = made_up_flows.flows(spark, 8000)
    sharding_spec = blocks.ShardingSpec(
        rows=8000, shards=shards, key=FLOW_ID, seed=1, precision=np.float32
    )
    sharded_blocks = blocks.write_blocks(
        flows, make_untrained_bundle().projection, sharding_spec, str(tmp_path)
    )
    original_to_arrow = type(flows).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(flows), "toArrow", spy_to_arrow)
    vectors = np.random.default_rng(0).normal(size=(shards, 50))
    total = sharded_blocks.total(lambda shard, _inputs, _labels: vectors[shard], 50)
    assert [table.num_rows for table in collected_tables] == [1]
    reduce_groups = np.split(vectors, range(blocks.FAN_IN, shards, blocks.FAN_IN))
    assert total.tolist() == sum(map(sum, reduce_groups)).tolist()


def test_each_shard_of_large_table_takes_one_step_per_batch(spark, splits, tmp_path):
    settings = TrainingSettings(
        features=FAST_TRAINING_SETTINGS.features,
        components=FAST_TRAINING_SETTINGS.components,
    )
    large_splits = replace(splits, train=made_up_flows.flows(spark, 120_000, seed=6))
    summary = summarise(large_splits.train, large_splits.val, settings.features)
    projection, _ = summary.fit(settings)
    initial_state = TrainState.starting_from(
        Network.untrained(3, settings.hidden_units, 0)
    )

    def count_rows_and_steps(shard, inputs, labels):
        trained_state, _, _ = train_shard(
            initial_state, inputs, labels, (1, 1), settings, np.random.default_rng(0)
        )
        return np.outer([len(labels), trained_state.steps], np.eye(12)[shard]).ravel()

    with staged_rows(
        large_splits.train,
        large_splits.val,
        summary.rows,
        projection,
        settings,
        FLOW_ID,
    ) as staged:
        row_counts, step_counts = staged.blocks.total(count_rows_and_steps, 24).reshape(
            2, 12
        )
    assert row_counts.sum() == 120_000 and row_counts.min() > 9_000
    assert step_counts.tolist() == np.ceil(row_counts / 32).tolist()
    run = large_splits.fit(str(tmp_path), "lab", settings, pause_after=1)
    assert run.learner.steps == pytest.approx(
        np.average(step_counts, weights=row_counts)
    )
    assert TrainingRun.load(spark, str(tmp_path)).settings.rows_per_shard == 10_000


def test_eight_shard_auc_is_comparable_to_single_shard(
    spark, splits, unbroken, tmp_path
):
    large_splits = replace(splits, train=made_up_flows.flows(spark, 9600, seed=4))
    sharded_run = large_splits.fit(
        str(tmp_path), "lab", replace(FAST_TRAINING_SETTINGS, rows_per_shard=1200)
    )
    multi_shard, single_shard = (
        evaluate([run.bundle], splits.test).first() for run in (sharded_run, unbroken)
    )
    assert multi_shard.roc_auc > single_shard.roc_auc - 0.01


def test_class_weights_improve_recall_on_imbalanced_data(spark, splits, tmp_path):
    imbalanced = replace(
        splits, train=made_up_flows.flows(spark, 3000, seed=5, attacks=0.02)
    )
    weighted, unweighted = (
        imbalanced.fit(
            str(tmp_path),
            "lab",
            replace(FAST_TRAINING_SETTINGS, balance_classes=use_weights),
        ).history[-1]
        for use_weights in (True, False)
    )
    assert weighted["val_recall"] > unweighted["val_recall"] + 0.1


def test_invalid_training_data_is_rejected_before_writing_output(splits, tmp_path):
    def run_training(train_flows):
        train(train_flows, splits.val, str(tmp_path), "lab", FAST_TRAINING_SETTINGS)

    with pytest.raises(MissingClassError):
        run_training(splits.train.where("label = 0"))
    with pytest.raises(ValueError, match="label other than 0 or 1"):
        run_training(splits.train.withColumn("label", F.expr("label * 2")))
    with pytest.raises(ValueError, match="in_pkts.*label"):
        run_training(splits.train.drop("in_pkts", "label"))
    assert not list(tmp_path.iterdir())
