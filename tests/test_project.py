"""Integration tests for the pipeline stages, from CSV exports to reports, and for the CLI."""

import json
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from flowsentry.cli import main
from flowsentry.plans.conversion import MissingExportsError
from flowsentry.plans.preparation import (
    PreparationPipeline,
    PreparationSettings,
    list_ingested_files,
)
from flowsentry.plans.project import StaleSplitError, run_project
from flowsentry.queries.catalog import QUERIES
from flowsentry.schema import SPLITS
from flowsentry.session import overridden
from flowsentry.sources.parquet import write_parquet
from flowsentry.sources.store import Store, IncompleteTableError
from tests.made_up_flows import (
    FEATURE_SUBSET,
    FAST_TRAINING_SETTINGS,
    generate_flows,
    write_export,
)
from tests.support import read_csv_records, get_file_mtimes, collect_sorted

SETTINGS = PreparationSettings(FEATURE_SUBSET, sample_size=50)


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("prepared")
    datasets = [
        write_export(root, "north", 400, 1),
        write_export(root, "south", 30, 2, ";"),
    ]
    store = Store(spark, str(root))
    return (
        store,
        datasets,
        PreparationPipeline(store, SETTINGS).prepare(datasets).collect(),
    )


@pytest.fixture
def copy(spark, prepared, tmp_path):
    shutil.copytree(prepared[0].root, tmp_path, dirs_exist_ok=True)
    return Store(spark, str(tmp_path)), prepared[1]


def test_each_stage_outputs_expected_rows(prepared):
    store, _, summary = prepared
    source_pdf = generate_flows(400, 1)[[*FEATURE_SUBSET, "label"]]
    expected = sorted(source_pdf.itertuples(index=False, name=None), key=repr)
    assert collect_sorted(store.read("north", "clean")) == expected
    split_rows = [
        row for split in SPLITS for row in collect_sorted(store.read("north", split))
    ]
    assert sorted(split_rows, key=repr) == expected
    assert store.spark.read.parquet(store.folder("north", "val")).columns == list(
        source_pdf
    )

    north, south = sorted(summary)
    num_attacks = int(source_pdf.label.sum())
    assert (north.raw_rows, north.sample_rows, north.clean_rows) == (402, 50, 400)
    assert (north.train_attack, north.test_attack) == (
        num_attacks * 3 // 5,
        num_attacks - num_attacks * 3 // 4,
    )
    assert (south.raw_rows, south.sample_rows) == (32, 32)


def test_samples_rejected_lines_and_label_counts_are_stored(prepared):
    store, _, _ = prepared
    assert list(read_csv_records(store.folder("south", "sample"))[0])[-2:] == [
        "PROTOCOL",
        "LABEL",
    ]
    rejected_df = store.spark.read.parquet(store.folder("south", "rejected"))
    assert collect_sorted(rejected_df) == [("export-2.csv", "1;2", "too_few_fields", 2)]
    for report, totals in {
        "cleaning": {"raw": 402, "clean": 400},
        "splitting": {},
    }.items():
        records = read_csv_records(store.path(f"reports/{report}/dataset=north"))
        assert {record["stage"] for record in records} == set(totals or SPLITS)
        for stage, total in totals.items():
            assert (
                sum(
                    int(record["total"])
                    for record in records
                    if record["stage"] == stage
                )
                == total
            )


def test_resume_reuses_complete_tables_and_rebuilds_incomplete_table(prepared, copy):
    store, datasets = copy
    write_parquet(
        prepared[0].read("north", "clean").limit(7), store.folder("north", "clean")
    )
    with pytest.raises(IncompleteTableError):
        PreparationPipeline(store, SETTINGS).split(["north"])

    complete_paths = [
        store.path("raw"),
        store.folder("south", "clean"),
        store.folder("south", "test"),
    ]
    mtimes_before = [get_file_mtimes(path) for path in complete_paths]
    PreparationPipeline(store, SETTINGS, resume=True).prepare(datasets)
    assert [get_file_mtimes(path) for path in complete_paths] == mtimes_before
    for stage in ("clean", *SPLITS):
        assert collect_sorted(store.read("north", stage)) == collect_sorted(
            prepared[0].read("north", stage)
        )


def test_resume_detects_new_exports_and_changed_settings(copy):
    store, (north, _) = copy
    original_test_rows = collect_sorted(store.read("north", "test"))
    PreparationPipeline(store, replace(SETTINGS, seed=7), resume=True).split(["north"])
    assert collect_sorted(store.read("north", "test")) != original_test_rows

    write_export(Path(store.root), "north", 100, seed=3)
    [summary] = (
        PreparationPipeline(store, SETTINGS, resume=True).prepare([north]).collect()
    )
    assert summary.clean_rows == sum(summary[4:]) == 500


def test_samples_and_splits_are_independent_of_file_layout(spark, prepared, tmp_path):
    baseline_store, datasets, _ = prepared
    store = Store(spark, str(tmp_path), baseline_store.csv_root)
    settings = replace(SETTINGS, compression="zstd")
    with overridden(spark, "spark.sql.files.maxPartitionBytes", 9_000):
        PreparationPipeline(store, settings).ingest(datasets[:1])
    PreparationPipeline(store, settings, resume=True).prepare(datasets[:1])
    files, baseline_files = (
        s.read("north", "raw").inputFiles() for s in (store, baseline_store)
    )
    assert len(files) > len(baseline_files)
    for stage in SPLITS:
        assert collect_sorted(store.read("north", stage)) == collect_sorted(
            baseline_store.read("north", stage)
        )
    sample, baseline_sample = (
        read_csv_records(s.folder("north", "sample")) for s in (store, baseline_store)
    )
    assert sorted(sample, key=repr) == sorted(baseline_sample, key=repr)


def test_sync_detects_same_size_edit_and_skips_unchanged_datasets(copy):
    store, datasets = copy
    export_path = Path(store.exports(datasets[0])) / "export-1.csv"
    export_path.write_text(export_path.read_text().replace(",0\n", ",1\n"))
    mtimes_before = get_file_mtimes(store.root)
    north, south = sorted(PreparationPipeline(store, SETTINGS).sync(datasets).collect())
    assert tuple(north) == ("north", "built", 402, 400, 400, 240, 60, 100)
    assert (south.action, south.clean_rows) == ("kept", 30)
    changed_files = mtimes_before.items() ^ get_file_mtimes(store.root).items()
    assert all("dataset=north" in path for path, _ in changed_files)


def test_missing_export_directory_leaves_store_unchanged(copy):
    store, (north, south) = copy
    misconfigured_dataset = replace(north, csv_folder="nroth")
    mtimes_before = get_file_mtimes(store.root)
    with pytest.raises(MissingExportsError, match="nroth"):
        PreparationPipeline(store, SETTINGS).ingest([south, misconfigured_dataset])
    summary_df = PreparationPipeline(store, SETTINGS).sync(
        [misconfigured_dataset, south]
    )
    assert collect_sorted(summary_df.select("action", "raw_rows")) == [
        ("kept", 32),
        ("refused", 402),
    ]
    assert get_file_mtimes(store.root) == mtimes_before


def test_sync_reports_all_nested_exports_under_external_root(spark, tmp_path, caplog):
    # These exports, including the malformed line, are synthetic test data.
    file_contents = {
        "day1/x.csv": "1,0\n2,1\ncut",
        "day1/y.csv": "3,0",
        "day2/x.csv": "",
    }
    file_contents["_late.csv"] = "4,1"
    for name, text in file_contents.items():
        (export_path := tmp_path / "bucket" / "lab" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        export_path.write_text(text)
    (tmp_path / "sites.json").write_text(
        '[{"dataset": "lab", "csv_header": "in_pkts,label"}]'
    )
    mtimes_before = get_file_mtimes(tmp_path / "bucket")
    store = Store(spark, str(tmp_path / "store"))
    main(
        [
            *("sync", "--root", store.root, "--exports", str(tmp_path / "bucket")),
            *("--registry", str(tmp_path / "sites.json"), "--features", "in_pkts"),
            *("--sample-delimiter", ";", "--no-sample-header"),
        ]
    )
    assert get_file_mtimes(tmp_path / "bucket") == mtimes_before
    assert collect_sorted(list_ingested_files(store, ["lab"]).drop("dataset")) == [
        ("_late.csv", True, 0, 0, 3, 3),
        ("day1/x.csv", False, 2, 1, 3, 3),
        ("day1/y.csv", False, 1, 0, 3, 3),
        ("day2/x.csv", False, 0, 0, 3, 3),
    ]
    assert (
        store.counts("lab", "raw")["files"] == 3 and "skipped _late.csv" in caplog.text
    )
    assert (
        spark.read.parquet(store.folder("lab", "rejected")).first().file_name
        == "day1/x.csv"
    )
    assert collect_sorted(spark.read.text(store.folder("lab", "sample"))) == [
        ("1;0",),
        ("2;1",),
        ("3;0",),
    ]


def test_evaluate_raises_if_training_dataset_was_resplit_with_new_seed(copy):
    store, datasets = copy
    run_stages = partial(
        run_project, store, datasets, dataset="north", training=FAST_TRAINING_SETTINGS
    )
    run_stages(["train"])
    run_stages(["split", "evaluate"], preparation=replace(SETTINGS, compression="zstd"))
    with pytest.raises(StaleSplitError, match="north"):
        run_stages(["split", "evaluate"], preparation=replace(SETTINGS, seed=7))
    assert (
        run_stages(["evaluate"], dataset="south", source="north")["evaluate"].count()
        == 1
    )


def test_recleaning_one_dataset_leaves_other_partitions_unchanged(copy):
    store, datasets = copy
    mtimes_before = get_file_mtimes(store.folder("north", "clean"))
    single_feature_settings = PreparationSettings(["in_pkts"])
    run_project(
        store, datasets, ["clean"], "south", preparation=single_feature_settings
    )
    stored_df = store.spark.read.option("mergeSchema", True).parquet(
        store.folder("south", "clean")
    )
    assert (stored_df.columns, stored_df.count()) == (["in_pkts", "label"], 32)
    assert get_file_mtimes(store.folder("north", "clean")) == mtimes_before


@pytest.mark.parametrize(
    "choice",
    [{"stages": ["ingest", "polish"]}, {"dataset": "west"}, {"source": "west"}],
)
def test_unknown_stage_or_dataset_raises_before_any_write(copy, choice):
    store, datasets = copy
    mtimes_before = get_file_mtimes(store.root)
    with pytest.raises(ValueError, match="unknown"):
        run_project(store, datasets, **choice)
    assert get_file_mtimes(store.root) == mtimes_before


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, capsys):
    write_export(tmp_path, "north", 1500, 1)
    write_export(tmp_path, "tiny", 3, 2, ";")
    (tmp_path / "sites.json").write_text(
        json.dumps([{"dataset": "north"}, {"dataset": "tiny"}])
    )
    main(
        [
            *(
                "run",
                "--root",
                str(tmp_path),
                "--registry",
                str(tmp_path / "sites.json"),
            ),
            *("--features", *FEATURE_SUBSET, "--components", "3", "--max-epochs", "3"),
        ]
    )
    assert "evaluate:" in capsys.readouterr().out
    north, tiny = read_csv_records(tmp_path / "reports" / "cross" / "metrics")
    assert (north["source"], north["target"], tiny["target"]) == (
        "north",
        "north",
        "tiny",
    )
    assert float(north["roc_auc"]) > 0.9
    assert not (tmp_path / "models" / "dataset=tiny").exists()


def test_cli_rejects_invalid_target_label(tmp_path):
    with pytest.raises(ValueError, match="target_label"):
        main(
            [
                "run",
                "--root",
                str(tmp_path),
                "--registry",
                "sites.json",
                "--target-label",
                "2",
            ]
        )


def test_cli_lists_and_runs_queries(spark, small_tables, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(
        [
            "query",
            "class_weights",
            "--data",
            small_tables,
            "--save",
            str(tmp_path / "weights"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "weights")).count() == 8
