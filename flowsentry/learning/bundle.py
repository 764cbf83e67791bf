"""A bundle is a self-contained model: feature order, scaler, PCA axes and network.

Bundles always use the row schema of the stored models table. Each is saved as a single JSON
document, so it is replaced atomically, contains no pickled code, and Spark can read a folder of
bundles back as a models table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.batches import apply_in_slices
from flowsentry.learning.network import Layer, Network
from flowsentry.operators.pca import Projection
from flowsentry.sources import files
from flowsentry.sources.small import Page, map_pages, collect_bounded

BUNDLE_FILE = "bundle.json"


class IncompleteBundleError(ValueError):
    """Raised when a stored bundle is missing a component required for scoring."""


@dataclass(frozen=True, eq=False)
class Bundle:
    key: str
    projection: Projection
    network: Network

    def __post_init__(self):
        if len(self.projection.pca_axes) != self.network.widths[0]:
            raise ValueError(
                f"the axes of model {self.key!r} do not fit its first layer"
            )

    @property
    def features(self) -> tuple[str, ...]:
        return self.projection.features

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return ln(p_attack / p_normal) for each row of a matrix of the model's features."""
        scorer = self.network.scorer()
        return apply_in_slices(
            lambda chunk: scorer(self.projection.components(chunk)), matrix
        )

    @classmethod
    def from_row(cls, row: Mapping) -> Bundle:
        if missing := _find_missing_fields(row):
            raise IncompleteBundleError(
                f"model {row.get('model_key')!r} lacks {missing}"
            )
        layers = [Layer(*map(layer.get, Layer._fields)) for layer in row["layers"]]
        return cls(
            row["model_key"], Projection.from_row(row), Network.of_layers(layers)
        )

    def to_row(self) -> dict:
        layers = [
            {
                name: param.tolist()
                for name, param in layer._asdict().items()
                if param is not None
            }
            for layer in self.network.layers()
        ]
        return {"model_key": self.key, **self.projection.to_row(), "layers": layers}

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/{BUNDLE_FILE}", self.to_row())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Bundle:
        row = files.read_json(spark, f"{folder}/{BUNDLE_FILE}")
        if row is None:
            raise IncompleteBundleError(f"there is no {BUNDLE_FILE} in {folder}")
        return cls.from_row(row)


def read_bundles(models: DataFrame, keys: Sequence[str] | None = None) -> list[Bundle]:
    """Load the bundles for ``keys`` from a models table, in that order, or all bundles by default.

    All of them are held in memory at once, as streaming jobs require. Batch jobs can handle any
    number of models with ``apply_all_bundles`` or ``apply_bundles_by_dataset``.
    """
    selected_models = (
        models if keys is None else models.where(models.model_key.isin(list(keys)))
    )
    rows = {
        row["model_key"]: row for row in collect_bounded(selected_models, "model_key")
    }
    if unknown_keys := [key for key in keys or () if key not in rows]:
        raise ValueError(f"no stored model has the keys {unknown_keys}")
    return [
        Bundle.from_row(rows[key]) for key in (sorted(rows) if keys is None else keys)
    ]


def apply_all_bundles(
    flows: DataFrame,
    models: DataFrame,
    func: Callable[[DataFrame, list[Bundle]], DataFrame],
) -> DataFrame:
    """Apply ``func(flows, bundles)`` to each page of a models table and combine the results."""
    return map_pages(
        models, "model_key", lambda page: func(flows, _parse_bundle_page(page))
    )


def apply_bundles_by_dataset(
    flows: DataFrame,
    models: DataFrame,
    func: Callable[[DataFrame, list[Bundle]], DataFrame],
) -> DataFrame:
    """Like ``apply_all_bundles``, but route each flow only to the page that covers its dataset."""

    def process_page(page: Page) -> DataFrame:
        return func(flows.where(page.covers("dataset")), _parse_bundle_page(page))

    return map_pages(models, "model_key", process_page)


def _parse_bundle_page(page: Page) -> list[Bundle]:
    return [Bundle.from_row(row) for row in page.rows]


def _find_missing_fields(row: Mapping) -> list[str]:
    required_fields = ("model_key", "features", *Projection.ARRAYS, "layers")
    missing = [field for field in required_fields if row.get(field) in (None, [])]
    layers = row.get("layers") or []
    for index, layer in enumerate(layers):
        required_params = (
            ("kernel", "bias") if index == len(layers) - 1 else Layer._fields
        )
        missing += [
            f"layers[{index}].{name}" for name in required_params if not layer.get(name)
        ]
    return missing
