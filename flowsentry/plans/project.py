"""End-to-end pipeline entry point, from CSV ingestion to model training and evaluation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from flowsentry.functions.draws import VALUES_KEY
from flowsentry.learning.bundle import BUNDLE_FILE, Bundle
from flowsentry.learning.inputs import summarise
from flowsentry.learning.settings import TrainingSettings
from flowsentry.learning.state import TrainingRun
from flowsentry.operators import scoring
from flowsentry.operators.cleaning import exclude_label
from flowsentry.plans.evaluation import evaluate_target, write_pair_reports
from flowsentry.plans.experiments import is_trainable
from flowsentry.plans.preparation import PreparationPipeline, PreparationSettings
from flowsentry.plans.training import Splits, train_and_evaluate
from flowsentry.schema import SPLITS
from flowsentry.session import run_in_parallel
from flowsentry.sources import files
from flowsentry.sources.registry import ALL_DATASETS, Dataset, select_datasets
from flowsentry.sources.store import Store

log = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "split", "train", "evaluate")


class StaleSplitError(ValueError):
    """Raised when a dataset was re-split after training, so its test set may contain training rows."""


def run_project(
    store: Store,
    registry: Sequence[Dataset],
    stages: Sequence[str] = STAGES,
    dataset: str = ALL_DATASETS,
    source: str | None = None,
    preparation: PreparationSettings = PreparationSettings(fit_float32=True),
    training: TrainingSettings = TrainingSettings(),
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Run the requested stages in pipeline order and return a summary for each.

    Stages exchange data only through the store, so each can be run separately. Unknown stages
    and dataset keys are rejected before anything is written.

    :param dataset: key of the dataset to prepare and evaluate on, or 'all'.
    :param source: key of the dataset whose model is trained and evaluated, or 'all' for every
        trainable dataset. Defaults to ``dataset``.
    :param training: training settings. The feature list is taken from the training table instead.
    :param resume: reuse up-to-date tables and resume saved training runs.
    """
    if unknown := [stage for stage in stages if stage not in STAGES]:
        raise ValueError(f"unknown stages {unknown}; choose from {list(STAGES)}")
    source = source or dataset
    datasets = select_datasets(registry, dataset)
    sources = select_datasets(registry, source)
    keys = [ds.key for ds in datasets]
    pipeline = PreparationPipeline(store, preparation, resume)
    jobs = {
        "ingest": lambda: pipeline.ingest(datasets),
        "clean": lambda: pipeline.clean(keys),
        "split": lambda: pipeline.split(keys),
        "train": lambda: _train(
            store, sources, training, resume, skip_unfit=source == ALL_DATASETS
        ),
        "evaluate": lambda: _evaluate(
            store, sources, datasets, skip_unfit=source == ALL_DATASETS
        ),
    }
    return {stage: jobs[stage]() for stage in STAGES if stage in stages}


def read_splits(store: Store, key: str) -> Splits:
    """Read a dataset's completed train, validation and test tables."""
    split_dfs = (store.read_with_dataset(key, name) for name in SPLITS)
    paths = {name: store.folder(key, name) for name in SPLITS}
    return Splits(*split_dfs, VALUES_KEY, paths, store.edition(key, "train"))


def _train(
    store: Store,
    sources: Sequence[Dataset],
    settings: TrainingSettings,
    resume: bool,
    skip_unfit: bool,
) -> DataFrame:
    def train_model(source: Dataset) -> DataFrame | None:
        splits = read_splits(store, source.key)
        folder = store.folder(source.key, "models")
        model_settings = replace(
            settings, features=exclude_label(store.schema(source.key, "train").names)
        )
        summary = summarise(splits.train, splits.val, model_settings.features)
        if skip_unfit and not is_trainable(summary.rows, model_settings):
            log.warning(
                "dataset %r has too few rows of some kind to train on", source.key
            )
            return None
        options = {"resume": resume, "summary": summary}
        return train_and_evaluate(
            splits, folder, source.key, source.name, model_settings, **options
        )

    summary_dfs = [
        df
        for df in run_in_parallel(store.spark, train_model, sources)
        if df is not None
    ]
    if not summary_dfs:
        raise ValueError("no dataset has enough rows to train on")
    return reduce(DataFrame.union, summary_dfs)


def _evaluate(
    store: Store,
    sources: Sequence[Dataset],
    targets: Sequence[Dataset],
    skip_unfit: bool,
) -> DataFrame:
    in_domain_keys = [source.key for source in sources if source in targets]
    if stale_keys := [key for key in in_domain_keys if _has_split_changed(store, key)]:
        raise StaleSplitError(
            f"the splits of {stale_keys} have changed; train their models again"
        )
    folders = [store.folder(source.key, "models") for source in sources]
    if skip_unfit:
        folders = [
            folder
            for folder in folders
            if files.exists(store.spark, f"{folder}/{BUNDLE_FILE}")
        ]
    if not folders:
        raise ValueError("no dataset has a trained model to evaluate")
    bundles = [Bundle.load(store.spark, folder) for folder in folders]

    def evaluate_on(target: Dataset) -> DataFrame:
        test_df = store.read(target.key, "test")
        path = store.folder(target.key, "test")
        target_bundles = (
            scoring.split_by_compatibility(bundles, test_df.columns)[0]
            if skip_unfit
            else bundles
        )
        return evaluate_target(target_bundles, test_df, target.key, target.name, path)

    results_df = reduce(
        DataFrame.union, run_in_parallel(store.spark, evaluate_on, targets)
    )
    pairs = list(
        product((bundle.key for bundle in bundles), (target.key for target in targets))
    )
    return write_pair_reports(results_df, store.path("reports/cross"), pairs)


def _has_split_changed(store: Store, key: str) -> bool:
    run = TrainingRun.load(store.spark, store.folder(key, "models"))
    return run is not None and run.edition != store.edition(key, "train")
