"""Model input preparation: splitting, imputation, encoding, class weighting and oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.jobs.training import oversample
from ebbwatch.ml import splitting
from ebbwatch.ml.neighbours import nearest_neighbours
from ebbwatch.ml.oversampling import get_minority_rows
from ebbwatch.ml.training import Trainer
from ebbwatch.operators import summaries
from ebbwatch.operators.predictions import parse_logged_features
from ebbwatch.operators.preprocessing import (
    fit_dummy_encoding,
    compute_feature_statistics,
    impute,
    fit_one_hot_encoding,
)
from ebbwatch.plans.inputs import load_labelled_features, get_training_paths
from ebbwatch.sources.storage import materialise, new_scratch_path
from ebbwatch.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled users into training and test sets, holding out 20% of each class."""
    return splitting.stratified_split(
        load_labelled_features(spark, data_dir).select("user_id", "churn")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn class distribution in the training and test sets."""
    return summaries.compute_class_balance(stratified_split(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class sample weights to offset class imbalance."""
    return splitting.with_class_weights(
        load_labelled_features(spark, data_dir).select("user_id", "churn")
    )


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preprocessing statistics per feature: role, imputation value, scale and cardinality."""
    return compute_feature_statistics(read_table(spark, data_dir, "feature_snapshot"))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the median for numeric features and the mode for categorical ones."""
    features_df = read_table(spark, data_dir, "feature_snapshot")
    return impute(features_df, compute_feature_statistics(features_df))


def encode_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed, one-hot encoded and standardised inputs, one row per user and feature."""
    features_df = read_table(spark, data_dir, "feature_snapshot")
    return (
        fit_one_hot_encoding(features_df)
        .encode(features_df, ["user_id"])
        .drop("feature")
    )


def encode_logged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the training preprocessing to logged features; unseen categories map to no model input."""
    key_cols = ["request_id", "user_id"]
    log_df = (
        read_table(spark, data_dir, "prediction_log")
        .select(*key_cols, "features_json")
        .distinct()
    )
    encoding = fit_one_hot_encoding(read_table(spark, data_dir, "feature_snapshot"))
    return encoding.encode(
        materialise(parse_logged_features(log_df, keep=key_cols)), key_cols
    ).drop("input_name")


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled users' non-zero inputs: unscaled numeric values and dummies with the first category dropped."""
    labelled_df = materialise(load_labelled_features(spark, data_dir))
    encoded_df = fit_dummy_encoding(labelled_df, standardise=False).encode(
        labelled_df, ["user_id"]
    )
    return encoded_df.filter(col("input_value") != 0).drop("feature")


def _find_minority_neighbours(
    spark: SparkSession, data_dir: str, exact: bool
) -> DataFrame:
    labelled_df = materialise(load_labelled_features(spark, data_dir))
    minority_points = (
        Trainer(labelled_df)
        .inputs("dummies")
        .points(get_minority_rows(labelled_df), ["user_id"])
    )
    return nearest_neighbours(minority_points, exact=exact)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority-class user within that class."""
    return _find_minority_neighbours(spark, data_dir, exact=True)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``minority_neighbours``, but with approximate nearest neighbour search."""
    return _find_minority_neighbours(spark, data_dir, exact=False)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training set balanced with SMOTE and return its synthetic rows."""
    balanced_df = oversample(
        spark, *get_training_paths(data_dir), new_scratch_path(spark, "balanced")
    )
    synthetic_df = balanced_df.filter(col("synthetic_no").isNotNull())
    return synthetic_df.select(
        "synthetic_no", "churn", "base_id", "neighbour_id", "step", "inputs"
    )
