"""Feature engineering queries: vector assembly, class weights, scaling, PCA and dataset shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentry.learning.bundle import Bundle, apply_all_bundles
from flowsentry.operators import features, pca, scaling, scoring, shift
from flowsentry.queries.tables import (
    FLOW_KEYS,
    models,
    write_and_read_back,
    load_splits,
    table,
)
from flowsentry.schema import FEATURES, LABEL

_PASSTHROUGH_COLUMNS = ("split", "flow_id", LABEL)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance normal and attack flows in each dataset's training set."""
    return features.class_weights(table(spark, data_dir, "train_flows"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each training row into a float32 feature vector and a label."""
    vectors_df = features.assemble(
        table(spark, data_dir, "train_flows"), keep=[*FLOW_KEYS, LABEL]
    )
    return vectors_df.select(*FLOW_KEYS, "features", LABEL)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each test row to the feature order of every stored model compatible with the table."""

    def align(flows_df: DataFrame, bundles: list[Bundle]) -> DataFrame:
        compatible_bundles, _ = scoring.split_by_compatibility(
            bundles, flows_df.columns
        )
        features_by_model = {
            bundle.key: bundle.features for bundle in compatible_bundles
        }
        return features.align(flows_df, features_by_model, ["flow_id", LABEL])

    test_df = table(spark, data_dir, "test_flows")
    aligned_df = apply_all_bundles(test_df, models(spark, data_dir), align)
    return aligned_df.select("model_key", "flow_id", "features", LABEL)


def scaler_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler for each dataset and return its mean and scale per feature."""
    scalers_df = scaling.fit_scalers(table(spark, data_dir, "train_flows"))
    feature_stats_df = scaling.explode_scalers(
        write_and_read_back(scalers_df, output_dir, "scalers")
    )
    return feature_stats_df.withColumnRenamed("rows", "train_rows").drop("stddev")


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all three splits using each dataset's training statistics."""
    splits = load_splits(spark, data_dir)
    scaled_df = scaling.standardise(
        splits.together(), scaling.fit_scalers(splits.train), keep=_PASSTHROUGH_COLUMNS
    )
    return scaled_df.select("split", *FLOW_KEYS, *FEATURES, LABEL)


def pca_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a PCA model for each dataset and return the component loadings."""
    pca_models_df = pca.fit_pca(table(spark, data_dir, "train_flows"))
    return pca.explode_loadings(write_and_read_back(pca_models_df, output_dir, "axes"))


def pca_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all three splits onto the principal components of each dataset's training set."""
    splits = load_splits(spark, data_dir)
    projected_df = pca.project(
        splits.together(), pca.fit_pca(splits.train), keep=_PASSTHROUGH_COLUMNS
    )
    return projected_df.select(
        "split", *FLOW_KEYS, projected_df.colRegex("`pc_.*`"), LABEL
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance ratio of each dataset's principal components."""
    return pca.explained_variance(pca.fit_pca(table(spark, data_dir, "train_flows")))


def cross_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feature shift of each dataset's test set relative to every training set."""
    source_scalers_df = scaling.fit_scalers(table(spark, data_dir, "train_flows"))
    return shift.feature_shift(
        source_scalers_df, scaling.fit_scalers(table(spark, data_dir, "test_flows"))
    )


def cross_retained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each test set's variance is retained by every dataset's scaler and PCA."""
    pca_models_df = pca.fit_pca(table(spark, data_dir, "train_flows"))
    return shift.retained_variance(pca_models_df, table(spark, data_dir, "test_flows"))
