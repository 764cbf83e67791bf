"""The ``run`` and ``sync`` commands, which run a project's pipeline stages against a store."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from flowsentry.learning.settings import TrainingSettings
from flowsentry.operators.splitting import SplitFractions
from flowsentry.plans.preparation import PreparationPipeline, PreparationSettings
from flowsentry.plans.project import STAGES, run_project
from flowsentry.session import build_session
from flowsentry.sources.registry import ALL_DATASETS, Dataset, read_registry
from flowsentry.sources.small import MAX_SMALL_ROWS
from flowsentry.sources.store import Store

_TRAINING_OPTION_TYPES = {
    "components": int,
    "learning_rate": float,
    "l2_factor": float,
    "dropout_rate": float,
    "batch_size": int,
    "max_epochs": int,
    "patience": int,
    "target_label": int,
    "rows_per_shard": int,
}


def add_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    parser = add_parser("run", help="take CSV exports to trained and evaluated models")
    parser.set_defaults(carry_out=_run_stages)
    _add_store_options(parser)
    add = parser.add_argument
    add("--stages", nargs="+", choices=STAGES, default=STAGES, help="default: all")
    add(
        "--dataset",
        default=ALL_DATASETS,
        help="the dataset to prepare and evaluate on; default: all",
    )
    add(
        "--source",
        help="the dataset whose model to train and evaluate; default: --dataset",
    )
    add(
        "--resume",
        action="store_true",
        help="reuse finished tables and saved training runs",
    )
    add = parser.add_argument_group("training").add_argument
    for name, value_type in _TRAINING_OPTION_TYPES.items():
        add(
            "--" + name.replace("_", "-"),
            type=value_type,
            default=getattr(TrainingSettings, name),
        )

    parser = add_parser(
        "sync", help="prepare again the datasets whose exports have changed"
    )
    parser.set_defaults(carry_out=_sync)
    _add_store_options(parser)


def _add_store_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--root",
        required=True,
        help="the store, which receives all tables, models and reports",
    )
    add(
        "--exports",
        help="the folder that holds each dataset's csv_folder; default: <root>/csv",
    )
    add(
        "--registry",
        required=True,
        help="the table of datasets: Parquet, or a .json array",
    )
    add("--seed", type=int, default=PreparationSettings.seed)

    add = parser.add_argument_group("preparation").add_argument
    add("--features", nargs="+", default=PreparationSettings.features, metavar="COLUMN")
    add("--train-share", type=float, default=SplitFractions.train)
    add("--val-share", type=float, default=SplitFractions.val)
    add("--sample-size", type=int, default=PreparationSettings.sample_size)
    add("--sample-delimiter", default=PreparationSettings.sample_delimiter)
    add(
        "--sample-header",
        action=BooleanOptionalAction,
        default=PreparationSettings.sample_header,
    )
    add("--compression", default=PreparationSettings.compression)


def _build_preparation_settings(options: Namespace) -> PreparationSettings:
    return PreparationSettings(
        features=options.features,
        fit_float32=True,
        shares=SplitFractions(options.train_share, options.val_share),
        sample_size=options.sample_size,
        sample_delimiter=options.sample_delimiter,
        sample_header=options.sample_header,
        seed=options.seed,
        compression=options.compression,
    )


def _open_store(options: Namespace) -> tuple[Store, list[Dataset]]:
    store = Store(build_session(options.master), options.root, options.exports)
    return store, read_registry(store.spark, options.registry, store.csv_root)


def _run_stages(options: Namespace) -> None:
    training_kwargs = {name: getattr(options, name) for name in _TRAINING_OPTION_TYPES}
    training = TrainingSettings(seed=options.seed, **training_kwargs)
    preparation = _build_preparation_settings(options)
    summaries = run_project(
        *_open_store(options),
        stages=options.stages,
        dataset=options.dataset,
        source=options.source,
        preparation=preparation,
        training=training,
        resume=options.resume,
    )
    for stage, summary in summaries.items():
        print(f"{stage}:")
        _show_summary(summary, vertical=stage == "train")


def _sync(options: Namespace) -> None:
    store, datasets = _open_store(options)
    _show_summary(
        PreparationPipeline(store, _build_preparation_settings(options)).sync(datasets)
    )


def _show_summary(summary: DataFrame, vertical: bool = False) -> None:
    summary.orderBy(summary.columns[:2]).show(
        MAX_SMALL_ROWS, truncate=False, vertical=vertical
    )
