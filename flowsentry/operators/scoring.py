"""Scoring flows with stored models.

Bundles are a few dozen kilobytes and travel with the tasks, so scoring shuffles nothing and works
on streams as it does on tables. A flow's features cross to Python once, as one Arrow array,
however many models score it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from flowsentry.functions import numbers, ratios
from flowsentry.functions.batches import to_matrix, require_finite, group_row_indices
from flowsentry.functions.sql import array, literal
from flowsentry.learning.bundle import Bundle
from flowsentry.learning.network import PROBABILITY_CLIP, sigmoid
from flowsentry.learning.settings import TrainingSettings
from flowsentry.operators.features import feature_vector, union_features
from flowsentry.schema import FEATURES, require_columns, resolve_columns

log = logging.getLogger(__name__)

_PROBABILITY_FIELDS = [
    StructField("p_normal", DoubleType()),
    StructField("p_attack", DoubleType()),
]


def split_by_compatibility(
    bundles: Sequence[Bundle], columns: Collection[str]
) -> tuple[list[Bundle], dict[str, list[str]]]:
    """The bundles that a table with these columns can feed, and what each of the others misses."""
    missing = {
        bundle.key: [name for name in bundle.features if name not in columns]
        for bundle in bundles
    }
    refused = {key: names for key, names in missing.items() if names}
    for key, names in refused.items():
        log.warning("refused model %r: the table lacks its features %s", key, names)
    return [bundle for bundle in bundles if bundle.key not in refused], refused


def missing_features(columns: Collection[str]) -> str:
    """Over a table of stored models: those of a model's features that are not among ``columns``."""
    return f"filter(features, name -> name NOT IN ({', '.join(map(literal, columns))}))"


def check_compatibility(
    bundle_table: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Which stored models fit which flow tables, with everything missing and the rows to read."""
    described = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.expr(array(map(literal, table.columns))).alias("columns"),
            table.agg(F.count("*")).scalar().alias("table_rows"),
        )
        for name, table in tables.items()
    ]
    missing = "filter(features, name -> array_contains(columns, name) IS NOT TRUE)"
    return bundle_table.select(
        "model_key", "features", F.inline(F.array(*described))
    ).selectExpr(
        "model_key",
        "table_name",
        "size(features) AS feature_count",
        f"{missing} AS missing_features",
        f"size({missing}) = 0 AS usable",
        "table_rows",
    )


def score(
    flows: DataFrame, bundles: Sequence[Bundle], keep: Sequence[str] = ()
) -> DataFrame:
    """Score every clean flow with every bundle: ``keep``, ``model_key`` and both probabilities.

    Missing features are an error before any job starts; a value that overflows is one in the job.
    """

    def row_per_model(
        batch: pa.RecordBatch, results: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        for bundle, log_odds in zip(bundles, results):
            named = batch.append_column(
                "model_key", pa.repeat(bundle.key, batch.num_rows)
            )
            yield _with_probabilities(named, log_odds)

    added = [StructField("model_key", StringType()), *_PROBABILITY_FIELDS]
    return _score_with_all_models(flows, bundles, keep, row_per_model, added)


def score_wide(
    flows: DataFrame, bundles: Mapping[str, Bundle], keep: Sequence[str] = ()
) -> DataFrame:
    """``keep`` and one column per bundle with its attack probability, to compare models by flow."""

    def column_per_model(
        batch: pa.RecordBatch, results: list[np.ndarray]
    ) -> list[pa.RecordBatch]:
        for name, log_odds in zip(bundles, results):
            batch = batch.append_column(name, pa.array(sigmoid(log_odds)))
        return [batch.drop_columns("features")]

    added = [StructField(name, DoubleType()) for name in bundles]
    return _score_with_all_models(
        flows, list(bundles.values()), keep, column_per_model, added
    )


def score_with_dataset_model(
    flows: DataFrame, bundles: Sequence[Bundle], keep: Sequence[str] = ()
) -> DataFrame:
    """Score each clean flow with the bundle named after its ``dataset``; others are left out."""
    usable, refused = split_by_compatibility(bundles, flows.columns)
    for bundle in bundles:
        if (
            bundle.key in refused
            and not flows.where(flows.dataset == bundle.key).isEmpty()
        ):
            require_columns(flows, bundle.features, f"model {bundle.key!r}")
    needed = union_features(bundle.features for bundle in usable)
    vectors = flows.where(
        flows.dataset.isin([bundle.key for bundle in usable])
    ).selectExpr("dataset", *keep, f"{feature_vector(needed)} AS features")
    return _score_by_dataset(vectors, usable, needed, skip_dirty=False)


def score_raw(
    raw_flows: DataFrame, bundles: Sequence[Bundle], keep: Sequence[str] = ()
) -> DataFrame:
    """Score uncleaned flows with their dataset's bundle, keeping every row and needing no label.

    The probabilities are null if there is no such bundle, or if one of the standard features or of
    the bundle's own is not a number that stays finite as a 32-bit float.
    """
    usable, _ = split_by_compatibility(bundles, {*FEATURES, *raw_flows.columns})
    needed = union_features([FEATURES, *(bundle.features for bundle in usable)])
    columns = resolve_columns(raw_flows, needed).values()
    vector = array(f"float({numbers.as_double(field)})" for field in columns)
    vectors = raw_flows.selectExpr("dataset", *keep, f"{vector} AS features")
    return _score_by_dataset(vectors, usable, needed, skip_dirty=True)


def validation_loss(
    val_flows: DataFrame,
    bundles: Sequence[Bundle],
    l2_factor: float = TrainingSettings.l2_factor,
) -> DataFrame:
    """Each bundle's unweighted loss, in its two parts, and its accuracy on its own dataset."""
    truth = "if(label = 1, p_attack, p_normal)"
    clipped = f"least(greatest({truth}, {PROBABILITY_CLIP}D), {1 - PROBABILITY_CLIP}D)"
    measured = (
        score_with_dataset_model(val_flows, bundles, ["label"])
        .groupBy(F.col("dataset").alias("model_key"))
        .agg(
            F.count("*").alias("val_rows"),
            F.expr(f"avg(-ln({clipped})) AS cross_entropy"),
            F.expr(f"avg(int(int({ratios.PREDICTS_ATTACK}) = label)) AS val_accuracy"),
        )
    )
    penalties = (
        f"{literal(each.key)}, {each.network.penalty(l2_factor)!r}D" for each in bundles
    )
    penalty = (
        f"double(map({', '.join(penalties)})[model_key])" if bundles else "double(NULL)"
    )
    return measured.selectExpr(
        "model_key",
        "val_rows",
        "cross_entropy",
        f"{penalty} AS penalty",
        f"cross_entropy + {penalty} AS val_loss",
        "val_accuracy",
    )


def _score_with_all_models(
    flows: DataFrame,
    bundles: Sequence[Bundle],
    keep: Sequence[str],
    arrange: Callable[[pa.RecordBatch, list[np.ndarray]], Iterable[pa.RecordBatch]],
    added: Sequence[StructField],
) -> DataFrame:
    """``arrange`` gets a batch and each bundle's log-odds, and swaps ``features`` for ``added``."""
    for bundle in bundles:
        require_columns(flows, bundle.features, f"model {bundle.key!r}")
    needed = union_features(bundle.features for bundle in bundles)
    places = [bundle.projection.places_in(needed) for bundle in bundles]

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = require_finite(to_matrix(batch["features"], len(needed)), needed)
            inputs = (matrix.take(own, axis=1) for own in places)
            yield from arrange(
                batch, [each.log_odds(own) for each, own in zip(bundles, inputs)]
            )

    vectors = flows.selectExpr(*keep, f"{feature_vector(needed)} AS features")
    return vectors.mapInArrow(score_all, StructType([*vectors.schema[:-1], *added]))


def _score_by_dataset(
    vectors: DataFrame,
    bundles: Sequence[Bundle],
    needed: Sequence[str],
    skip_dirty: bool,
) -> DataFrame:
    """``vectors`` ends in ``features``; with ``skip_dirty``, those start with ``FEATURES``."""
    models = {bundle.key: bundle for bundle in bundles}

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"], len(needed))
            log_odds = np.full(batch.num_rows, np.nan)
            for dataset, rows in group_row_indices(batch["dataset"]):
                if (bundle := models.get(dataset)) is None:
                    continue
                flows = matrix[rows]
                own = flows.take(bundle.projection.places_in(needed), axis=1)
                if skip_dirty:
                    fit = np.isfinite(flows[:, : len(FEATURES)]).all(1) & np.isfinite(
                        own
                    ).all(1)
                    log_odds[rows[fit]] = bundle.log_odds(own[fit])
                else:
                    log_odds[rows] = bundle.log_odds(
                        require_finite(own, bundle.features)
                    )
            yield _with_probabilities(batch, log_odds)

    return vectors.mapInArrow(
        score_all, StructType([*vectors.schema[:-1], *_PROBABILITY_FIELDS])
    )


def _with_probabilities(batch: pa.RecordBatch, log_odds: np.ndarray) -> pa.RecordBatch:
    """Swap ``features`` for both probabilities, which are null where ``log_odds`` is NaN."""
    unscored = np.isnan(log_odds)
    log_odds = np.where(unscored, 0, log_odds)
    return (
        batch.drop_columns("features")
        .append_column("p_normal", pa.array(sigmoid(-log_odds), mask=unscored))
        .append_column("p_attack", pa.array(sigmoid(log_odds), mask=unscored))
    )
