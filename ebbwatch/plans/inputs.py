"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.ingest import read_events
from ebbwatch.jobs.training import read_labelled
from ebbwatch.ml.store import ModelStore
from ebbwatch.sources.storage import new_scratch_path
from ebbwatch.sources.tables import table_path


def load_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned events from the activity log in ``data_dir``."""
    return read_events(spark, table_path(data_dir, "activity_log"))


def get_training_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the feature snapshot and churn label tables in ``data_dir``."""
    return table_path(data_dir, "feature_snapshot"), table_path(
        data_dir, "churn_labels"
    )


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored features joined with their churn labels, excluding unlabelled users."""
    return read_labelled(spark, *get_training_paths(data_dir))


def copy_model_store(spark: SparkSession, data_dir: str) -> str:
    """Copy the model runs, versions and terms in ``data_dir`` to a new model store and return its path."""
    return ModelStore(spark, data_dir).copy_to(new_scratch_path(spark, "models")).root
