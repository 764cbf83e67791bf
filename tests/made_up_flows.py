"""Small flow tables and CSV exports, made up for the tests, in which attacks can be learned."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from flowsentry.learning.bundle import Bundle
from flowsentry.learning.network import Network
from flowsentry.learning.settings import TrainingSettings
from flowsentry.operators.pca import Projection
from flowsentry.plans.training import Splits
from flowsentry.sources.csv_lines import CsvFormat
from flowsentry.sources.registry import Dataset
from tests.support import to_spark_df

FEATURE_SUBSET = ("in_bytes", "out_bytes", "in_pkts", "min_ttl", "protocol")
FAST_TRAINING_SETTINGS = TrainingSettings(
    features=FEATURE_SUBSET,
    components=3,
    hidden_units=(8, 4),
    learning_rate=0.01,
    max_epochs=3,
)


def generate_flows(
    rows: int, seed: int = 0, dataset: str = "lab", attacks: float = 0.3
) -> pd.DataFrame:
    """Generate labelled flows in which attacks send more traffic and receive less.

    ``protocol`` is constant and ``min_ttl`` is noise.
    """
    rng = np.random.default_rng(seed)
    labels = (rng.random(rows) < attacks).astype(np.int8)
    sent_volume = rng.normal(2 * labels, 1)
    columns = {
        "flow_id": 1_000_000 * seed + 3 * np.arange(rows),
        "dataset": dataset,
        "in_bytes": 5000 + 1000 * sent_volume,
        "out_bytes": rng.normal(-2 * labels, 1),
        "in_pkts": sent_volume + rng.normal(0, 0.3, rows),
        "min_ttl": rng.normal(64, 5, rows),
        "protocol": 6.0,
        "label": labels,
    }
    return pd.DataFrame(columns)


def flows(spark: SparkSession, rows: int, seed: int = 0, **options) -> DataFrame:
    return to_spark_df(spark, generate_flows(rows, seed, **options))


def make_splits(
    spark: SparkSession, datasets: tuple[str, ...] = ("lab",), **options
) -> Splits:
    def make_split_df(rows: int, seed: int) -> DataFrame:
        pdfs = (
            generate_flows(rows, seed + i, name, **options)
            for i, name in enumerate(datasets)
        )
        return to_spark_df(spark, pd.concat(pdfs)).coalesce(2)

    return Splits(
        make_split_df(1200, 10), make_split_df(300, 20), make_split_df(400, 30)
    )


def make_untrained_bundle(
    key: str = "lab", features: tuple[str, ...] = FEATURE_SUBSET
) -> Bundle:
    pdf = generate_flows(100).reindex(columns=features, fill_value=0.0)
    num_features = len(features)
    scaler_stats = pdf.mean().to_numpy(), pdf.std().replace(0, 1).to_numpy()
    projection = Projection(
        features, *scaler_stats, np.zeros(num_features), np.eye(num_features)[:3]
    )
    return Bundle(key, projection, Network.untrained(3, (8, 4), seed=5))


def write_export(
    root: Path, key: str, rows: int, seed: int = 0, delimiter: str = ","
) -> Dataset:
    """Write a CSV export to the store at ``root``, adding two invalid flows and a malformed line."""
    pdf = (
        generate_flows(rows, seed)
        .drop(columns=["flow_id", "dataset"])
        .rename(columns=str.upper)
    )
    csv_text = pdf.to_csv(index=False, sep=delimiter)
    csv_text += "n/a,1,1,1,6,0\n1,inf,1,1,6,1\n1,2\n".replace(",", delimiter)
    export_dir = root / "csv" / key
    export_dir.mkdir(parents=True, exist_ok=True)
    (export_dir / f"export-{seed}.csv").write_text(csv_text)
    return Dataset(
        key, f"site {key}", key, CsvFormat(csv_text.splitlines()[0], delimiter)
    )
