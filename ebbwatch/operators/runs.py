"""Ranking of recorded training runs."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import asc, col, desc_nulls_last, lit, nanvl, row_number

METRICS = ["test_auc", "test_f1", "test_accuracy"]


def nullify_nan_metrics(runs: DataFrame) -> DataFrame:
    """Replace NaN metrics with null, because Spark sorts NaN above every number."""
    return runs.withColumns({name: nanvl(name, lit(None)) for name in METRICS})


def _metric_sort_order(metric: str) -> list[Column]:
    return [desc_nulls_last(metric), asc("run_id")]


def ranked_runs(runs: DataFrame) -> DataFrame:
    """Rank the runs within each experiment by ROC AUC and by accuracy."""
    # Window partitions stay small: runs are started by users and jobs, so their count is independent of data volume.
    experiment_window = Window.partitionBy("experiment")
    rank_exprs = {
        f"{name}_place": row_number()
        .over(experiment_window.orderBy(*_metric_sort_order(f"test_{name}")))
        .cast("bigint")
        for name in ("auc", "accuracy")
    }
    run_metrics = nullify_nan_metrics(runs).select(
        "run_id", "experiment", "model_name", *METRICS, "artifact_uri"
    )
    return run_metrics.withColumns(rank_exprs)


def get_best_run(runs: DataFrame, experiment: str, metric: str = "test_auc") -> Row:
    """Return the experiment's run with the highest ``metric``, breaking ties by smallest run ID."""
    candidates = nullify_nan_metrics(runs.filter(col("experiment") == experiment))
    best_run = candidates.orderBy(*_metric_sort_order(metric)).first()
    if best_run is None:
        raise LookupError(f"Unknown experiment {experiment!r}")
    return best_run
