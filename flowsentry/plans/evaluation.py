"""Evaluating stored models, without refitting, on their own and on other datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions import ratios
from flowsentry.functions.draws import DEFAULT_SEED, FLOW_ID, RowKey
from flowsentry.learning.bundle import Bundle, apply_all_bundles
from flowsentry.operators import metrics, reliance, roc, sampling, scoring
from flowsentry.operators.splitting import STRATIFY_COLUMNS
from flowsentry.schema import LABEL, require_columns
from flowsentry.session import run_in_parallel
from flowsentry.sources.csv_export import write_csv
from flowsentry.sources.partitions import replace_partitions
from flowsentry.sources.small import computed_once
from flowsentry.sources.snapshots import SnapshotTable

PAIR_COLUMNS = ("source", "target")
DEFAULT_ROWS_PER_CLASS = 2_000

_REPORT_PARTITION_COLUMNS = ("model", "dataset")
_METRIC_COLUMNS = (
    "test_rows",
    "accuracy",
    "precision_attack",
    "recall_attack",
    "f1_attack",
    "roc_auc",
)


def evaluate(bundles: Sequence[Bundle], flows: DataFrame) -> DataFrame:
    """Metrics and confusion counts per model (``source``) and dataset (``target``), in one scan."""
    counts = roc.confusion_counts_and_auc(_score_pairs(bundles, flows), PAIR_COLUMNS)
    measured = metrics.with_attack_metrics(counts, "test_rows")
    return measured.select(
        *PAIR_COLUMNS, *_METRIC_COLUMNS, *ratios.CONFUSION_CONDITIONS
    )


def evaluate_target(
    bundles: Sequence[Bundle],
    test_flows: DataFrame,
    target: str,
    target_name: str | None = None,
    target_path: str | None = None,
) -> DataFrame:
    """``evaluate`` on the rows of one target, which the result also describes by name and path.

    A model whose features the rows lack is an error, raised before any job starts.
    """
    for bundle in bundles:
        require_columns(
            test_flows, [*bundle.features, LABEL], f"evaluating model {bundle.key!r}"
        )
    return evaluate(bundles, test_flows.withColumn("dataset", F.lit(target))).select(
        *PAIR_COLUMNS,
        F.lit(target_name).cast("string").alias("target_dataset_name"),
        F.lit(target_path).cast("string").alias("target_test_file"),
        *_METRIC_COLUMNS,
        *ratios.CONFUSION_CONDITIONS,
    )


def cross_evaluate_all(
    models: DataFrame, test_flows: DataFrame, report_folder: str
) -> DataFrame:
    """Evaluate each stored model that fits the table on every dataset in it; list the others."""
    missing = F.expr(
        f"explode({scoring.missing_features(test_flows.columns)}) AS missing_feature"
    )
    write_csv(models.select("model_key", missing), f"{report_folder}/refused")

    def evaluate_usable(flows: DataFrame, bundles: list[Bundle]) -> DataFrame:
        return evaluate(
            scoring.split_by_compatibility(bundles, flows.columns)[0], flows
        )

    return write_pair_reports(
        apply_all_bundles(test_flows, models, evaluate_usable), report_folder
    )


def write_pair_reports(
    results: DataFrame, folder: str, pairs: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Write each pair's three reports to ``<report>/model=<source>/dataset=<target>``.

    Reports of other pairs stay. Of the ``pairs`` that were asked for, one without a result gets
    empty reports in place of its earlier ones. Returns the results, which are not computed again.
    """
    results = computed_once(results)
    reports = {
        "metrics": results,
        "confusion_matrix": metrics.confusion_matrix(results, PAIR_COLUMNS),
        "classification_report": metrics.classification_report(results, PAIR_COLUMNS),
    }

    def write(name: str) -> None:
        filed = reports[name].selectExpr("*", "source AS model", "target AS dataset")
        if pairs is None:
            write_csv(
                filed,
                f"{folder}/{name}",
                _REPORT_PARTITION_COLUMNS,
                partitionOverwriteMode="dynamic",
            )
        else:
            partitions = [dict(zip(_REPORT_PARTITION_COLUMNS, pair)) for pair in pairs]
            replace_partitions(filed, f"{folder}/{name}", partitions, write_csv)

    run_in_parallel(results.sparkSession, write, reports)
    return results


def estimate_rates(
    models: DataFrame,
    test_flows: DataFrame,
    rows_per_class: int = DEFAULT_ROWS_PER_CLASS,
    key: RowKey = FLOW_ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """False-alarm and detection rates per pair, from a sample of each dataset's two classes.

    The standard error is at most 0.5 / sqrt(rows_per_class), however large the table is.
    """

    def count(flows: DataFrame, bundles: list[Bundle]) -> DataFrame:
        usable, _ = scoring.split_by_compatibility(bundles, flows.columns)
        return metrics.confusion_counts(_score_pairs(usable, flows), PAIR_COLUMNS)

    drawn = sampling.sample(test_flows, rows_per_class, STRATIFY_COLUMNS, key, seed)
    return apply_all_bundles(drawn, models, count).selectExpr(
        *PAIR_COLUMNS,
        "tn + fp AS sampled_normal",
        "fn + tp AS sampled_attack",
        "try_divide(fp, tn + fp) AS false_alarm_rate",
        "try_divide(tp, fn + tp) AS recall_attack",
    )


def compute_feature_importance(bundle: Bundle, test_flows: DataFrame) -> DataFrame:
    """How much attack F1 a model loses on each dataset when it cannot see one of its features.

    A negative ``f1_loss`` marks a feature that misleads the model on that network. The flows are
    read once for all features.
    """
    results = reliance.compute_ablation_counts(test_flows, bundle).selectExpr(
        "dataset AS target",
        "feature",
        f"{ratios.TOTAL_ROWS} AS test_rows",
        f"{ratios.f1()} AS f1",
    )
    sighted = F.max(F.expr("if(feature IS NULL, f1, NULL)")).over(
        Window.partitionBy("target")
    )
    return (
        results.withColumn("f1_attack", sighted)
        .where("feature IS NOT NULL")
        .selectExpr("*", "f1 AS f1_without", "f1_attack - f1 AS f1_loss")
        .drop("f1")
    )


def upsert_results(
    table: SnapshotTable, bundles: Sequence[Bundle], flows: DataFrame, revision: int
) -> None:
    """Evaluate the models on ``flows``, and insert or replace those pairs in a results table."""
    results = metrics.confusion_counts(
        _score_pairs(bundles, flows), PAIR_COLUMNS
    ).selectExpr(
        *PAIR_COLUMNS,
        f"{int(revision)} AS revision",
        f"{ratios.TOTAL_ROWS} AS scored_rows",
        *ratios.CONFUSION_CONDITIONS,
    )
    table.upsert(results, PAIR_COLUMNS)


def _score_pairs(bundles: Sequence[Bundle], flows: DataFrame) -> DataFrame:
    scored = scoring.score(flows, bundles, STRATIFY_COLUMNS)
    return scored.withColumnsRenamed({"model_key": "source", "dataset": "target"})
