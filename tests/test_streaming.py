"""Tests that streaming jobs match batch results, including after restarts and micro-batch replay."""

from pathlib import Path

import pyarrow.parquet as pq

from flowsentry.cli import main
from flowsentry.operators import audits, cleaning, detection, metrics, sampling, scaling
from flowsentry.queries.tables import load_bundles, table
from flowsentry.schema import RAW_TYPES
from flowsentry.sources.csv_lines import CsvFormat
from flowsentry.sources.registry import Dataset
from flowsentry.streaming.detection import (
    AlertingJob,
    HourlyDetectionJob,
    RunningMetricsJob,
)
from flowsentry.streaming.job import await_all
from flowsentry.streaming.preparation import (
    CleaningJob,
    CsvIngestionJob,
    SamplingJob,
    ScalerFittingJob,
)
from flowsentry.streaming.retraining import RetrainingJob
from tests import made_up_flows
from tests.support import assert_same_rows, make_df, collect_sorted

SCORE_SCHEMA = "label int, p_normal double, p_attack double"


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash after a micro-batch writes its output."""
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.strip(".").split(".")[0] == str(last_batch_id):
                path.unlink()


def feed_micro_batches(job, data_dir, table_name, *job_args):
    """Stream a table in two micro-batches, later rows first, and return it as a batch DataFrame."""
    batch_df = table(job.spark, data_dir, table_name)
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir = Path(job.folder) / "inbox"
    input_dir.mkdir()
    stream_df = job.spark.readStream.schema(batch_df.schema).parquet(str(input_dir))

    pq.write_table(
        arrow_table.slice(len(arrow_table) // 3), input_dir / "first.parquet"
    )
    await_all(job.start(stream_df, *job_args))
    delete_last_commit(job)
    pq.write_table(
        arrow_table.slice(0, len(arrow_table) // 3), input_dir / "second.parquet"
    )
    await_all(job.start(stream_df, *job_args))
    return batch_df


def test_cleaning(spark, awkward_tables, tmp_path):
    job = CleaningJob(spark, str(tmp_path))
    flows = feed_micro_batches(job, awkward_tables, "raw_flows")
    impact_df = audits.cleaning_impact(flows, ["dataset"])
    assert_same_rows(job.flows(), cleaning.clean(flows, keep=["flow_id", "dataset"]))
    assert_same_rows(job.audit(), impact_df)
    assert_same_rows(job.verified_audit().select(impact_df.columns), impact_df)


def test_micro_batch_is_not_visible_until_all_tables_are_written(
    spark, small_tables, tmp_path
):
    job = CleaningJob(spark, str(tmp_path))
    feed_micro_batches(job, small_tables, "raw_flows")
    committed_count = job.flows().count()
    job.flows().write.parquet(str(tmp_path / "flows" / "delivery=2"))
    assert (
        job.flows().count()
        == committed_count
        == sum(row.rows_after for row in job.audit().collect())
    )


def test_sampling(spark, awkward_tables, tmp_path):
    job = SamplingJob(spark, str(tmp_path))
    flows = feed_micro_batches(job, awkward_tables, "raw_flows", [5, 150])
    assert_same_rows(job.samples(), sampling.samples(flows, [5, 150], ["dataset"]))


def test_scaler_fitting(spark, awkward_tables, tmp_path):
    job = ScalerFittingJob(spark, str(tmp_path))
    scalers_df = scaling.explode_scalers(
        scaling.fit_scalers(feed_micro_batches(job, awkward_tables, "train_flows"))
    )
    expected = scalers_df.selectExpr(
        "dataset", "feature", "rows AS train_rows", "mean", "scale"
    )
    assert_same_rows(job.scalers(), expected, tolerance=1e-7)


def test_alerting(spark, awkward_tables, tmp_path):
    job = AlertingJob(spark, str(tmp_path))
    models = load_bundles(spark, awkward_tables)
    flows = feed_micro_batches(job, awkward_tables, "raw_flows", models)
    assert_same_rows(job.alerts(), detection.alerts(flows, models), tolerance=0)


def test_hourly_detection(spark, awkward_tables, tmp_path):
    job = HourlyDetectionJob(spark, str(tmp_path))
    models = load_bundles(spark, awkward_tables)
    flows = feed_micro_batches(job, awkward_tables, "raw_flows", models)
    assert_same_rows(job.hours(), detection.hourly_detection(flows, models))


def test_running_metrics(spark, awkward_tables, tmp_path):
    job = RunningMetricsJob(spark, str(tmp_path))
    scores_df = feed_micro_batches(job, awkward_tables, "flow_scores")
    counts_df = metrics.confusion_counts(scores_df, ["source_key", "target_key"])
    expected = metrics.with_attack_metrics(counts_df)
    assert_same_rows(job.metrics().select(expected.columns), expected)
    assert (
        len(list(tmp_path.glob("progress/metrics/state/0/[0-9]*")))
        == job.state_partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, caplog):
    header = ";".join(RAW_TYPES).upper()
    line = ";".join("7" for _ in RAW_TYPES)
    datasets = [
        Dataset(key, key, key, CsvFormat(header, ";")) for key in ("lab", "silent")
    ]
    job = CsvIngestionJob(spark, str(tmp_path / "job"))
    csv_dir = tmp_path / "csv" / "lab"
    await_all(job.start(str(csv_dir.parent), datasets))
    assert job.flows().isEmpty()
    assert job.rejected_lines().isEmpty()

    # The malformed line is synthetic test data.
    for day in ("monday", "tuesday"):
        (csv_dir / day).mkdir()
    (csv_dir / "monday/x.csv").write_text("\n".join([header, line, line, "cut;short"]))
    await_all(job.start(str(csv_dir.parent), datasets))
    delete_last_commit(job)
    (csv_dir / "tuesday/x.csv").write_text("\n".join([header, "", line]))
    (csv_dir / "_late.csv").write_text(line)
    [query] = job.start(str(csv_dir.parent), datasets)
    await_all([query])
    assert query.lastProgress.numInputRows == 3 and "skipped _late.csv" in caplog.text

    expected_converted = [
        ("lab", "monday/x.csv", 2, 14),
        ("lab", "tuesday/x.csv", 1, 7),
    ]
    assert collect_sorted(job.converted_files()) == expected_converted
    assert job.flows().columns == ["dataset", "file_name", *RAW_TYPES]
    expected_rejected = [("lab", "monday/x.csv", "cut;short", "too_few_fields", 2)]
    assert collect_sorted(job.rejected_lines()) == expected_rejected


def test_job_with_trigger_interval_keeps_table_up_to_date(spark, tmp_path):
    job = RunningMetricsJob(spark, str(tmp_path / "job"), "200 milliseconds")
    input_dir = tmp_path / "in"
    true_positive_df = make_df(
        spark, [("lab", 1, 0.1, 0.9)], f"site string, {SCORE_SCHEMA}"
    )
    input_dir.mkdir()
    [query] = job.start(
        spark.readStream.schema(true_positive_df.schema).parquet(str(input_dir)),
        by=["site"],
    )
    try:
        for expected_tp in (1, 2):
            true_positive_df.write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
            assert collect_sorted(job.metrics().select("site", "tp")) == [
                ("lab", expected_tp)
            ]
        assert query.isActive
    finally:
        query.stop()


def test_cli_runs_streaming_job(spark, small_tables, tmp_path):
    flows = table(spark, small_tables, "raw_flows")
    [model] = load_bundles(spark, small_tables, ["plant"])
    input_dir, model_dir, job_dir = (
        str(tmp_path / name) for name in ("inbox", "model", "job")
    )
    flows.write.parquet(input_dir)
    model.save(spark, model_dir)
    main(
        [
            "stream",
            "alerts",
            "--input",
            input_dir,
            "--models",
            model_dir,
            "--folder",
            job_dir,
        ]
    )
    assert_same_rows(
        AlertingJob(spark, job_dir).alerts(), detection.alerts(flows, [model])
    )


def test_retraining_publishes_only_improved_models(spark, tmp_path):
    job = RetrainingJob(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    val_flows = made_up_flows.flows(spark, 300, seed=1)
    input_dir.mkdir()

    def retrain_on_batch(name, batch_pdf):
        batch_pdf.to_parquet(input_dir / f"{name}.parquet")
        stream_df = spark.readStream.schema(val_flows.schema).parquet(str(input_dir))
        initial_model = made_up_flows.make_untrained_bundle()
        settings = made_up_flows.FAST_TRAINING_SETTINGS
        await_all(job.start(stream_df, val_flows, initial_model, settings))
        return job.published().to_row()

    improved_model = retrain_on_batch(
        "sound", made_up_flows.generate_flows(1000, seed=2)
    )
    delete_last_commit(job)
    poisoned_pdf = made_up_flows.generate_flows(3000, seed=3).assign(
        label=lambda pdf: 1 - pdf.label
    )
    assert retrain_on_batch("poisoned", poisoned_pdf) == improved_model
    assert (
        retrain_on_batch("quiet", made_up_flows.generate_flows(3000, seed=4, attacks=0))
        == improved_model
    )

    first_entry, *later_entries = job.log().orderBy("delivery").collect()
    assert (
        first_entry.published
        and first_entry.val_f1_after > 0.8 > first_entry.val_f1_before
    )
    assert [row.published for row in later_entries] == [False, False]
    assert {row.val_f1_after for row in later_entries} == {first_entry.val_f1_after}
