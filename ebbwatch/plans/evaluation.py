"""Evaluation of model versions on the holdout set and in production."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.ml.store import PRODUCTION_ALIAS, ModelStore
from ebbwatch.operators import metrics
from ebbwatch.plans.calendar import CUTOFF
from ebbwatch.plans.inputs import load_clean_events
from ebbwatch.sources.prediction_log import read_predictions
from ebbwatch.sources.tables import read_table, table_path


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "holdout_scores")
    labels = read_table(spark, data_dir, "churn_labels")
    return metrics.labelled_scores(scores, labels)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and exact ROC AUC for each model version."""
    return metrics.quality_metrics(_load_holdout_scores(spark, data_dir), ["version"])


def approx_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC for each model version without sorting the scores."""
    return metrics.estimated_auc(_load_holdout_scores(spark, data_dir), ["version"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model version."""
    return metrics.roc_points(_load_holdout_scores(spark, data_dir), ["version"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by true and predicted class for each model version."""
    return metrics.confusion_counts(_load_holdout_scores(spark, data_dir), ["version"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for each model version."""
    return metrics.class_report(_load_holdout_scores(spark, data_dir), ["version"])


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest model version outperforms the production version by enough to be promoted."""
    model_store = ModelStore(spark, data_dir)
    champion, challenger = (
        entry and entry.version
        for entry in (
            model_store.find_version(PRODUCTION_ALIAS),
            model_store.find_version(None),
        )
    )
    return metrics.compare_versions(
        _load_holdout_scores(spark, data_dir), champion, challenger
    )


def live_model_performance(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Evaluate predictions served up to the cutoff against subsequently observed churn."""
    predictions = read_predictions(
        spark, table_path(data_dir, "prediction_log"), until=cutoff
    )
    return metrics.served_quality(
        predictions, load_clean_events(spark, data_dir), cutoff
    )
