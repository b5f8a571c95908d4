"""Tests for limiting memory usage while models are fitted, evaluated and saved."""

import gc
import threading
import time
from dataclasses import replace

import pytest

from ebbwatch import session
from ebbwatch.concurrency import run_concurrently
from ebbwatch.jobs.training import run_trials
from ebbwatch.ml import recipes
from ebbwatch.ml.models import FittedModel
from ebbwatch.ml.store import ModelStore
from ebbwatch.ml.training import Trainer

BOOSTING = replace(recipes.BOOSTING_CATEGORICAL, settings={"maxIter": 2, "maxDepth": 2})
BLOCK_SIZE_KEY = "spark.broadcast.blockSize"


@pytest.fixture
def users(spark):
    split_expr = "if(id % 5 = 0, 'test', 'train') as split"
    return spark.range(200).selectExpr(
        "string(id) as user_id",
        "bigint(id < 50) as churn",
        "id as recency_days",
        split_expr,
    )


def _get_block_size(spark):
    return spark.sparkContext.getConf().get(BLOCK_SIZE_KEY)


def _track_concurrent_calls(func, concurrency_counts):
    active_calls = []

    def wrapper(*args):
        active_calls.append(None)
        concurrency_counts.append(len(active_calls))
        try:
            return func(*args)
        finally:
            active_calls.pop()

    return wrapper


def test_fit_uses_small_broadcast_blocks_and_restores_config_on_failure(
    spark, users, monkeypatch
):
    def failing_fit(*_):
        raise RuntimeError(f"blocks of {_get_block_size(spark)}")

    monkeypatch.setattr(BOOSTING.estimator, "fit", failing_fit)
    with pytest.raises(RuntimeError, match="blocks of 128k"):
        Trainer(users).fit(BOOSTING)
    assert _get_block_size(spark) is None


def test_explicit_broadcast_block_size_is_preserved(spark):
    conf = spark._jsc.sc().conf()
    conf.set(BLOCK_SIZE_KEY, "1m")
    try:
        assert (
            run_concurrently(spark, _get_block_size, [spark]) == ["1m"]
            and _get_block_size(spark) == "1m"
        )
    finally:
        conf.remove(BLOCK_SIZE_KEY)


def test_unreferenced_jvm_objects_are_garbage_collected_while_jobs_run(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "CLEANUP_SECONDS", 0.1, raising=False)
    java = spark._jvm.java
    initial_threads = set(threading.enumerate())
    strong_refs = [java.lang.Object()]
    weak_ref = java.lang.ref.WeakReference(strong_refs[0])
    # A full GC promotes the object to the old generation, so the frequent minor GCs cannot collect it.
    java.lang.System.gc()

    def release_and_wait_for_gc(timeout_seconds):
        strong_refs.clear()
        gc.collect()
        deadline = time.monotonic() + timeout_seconds
        while not weak_ref.refersTo(None) and time.monotonic() < deadline:
            time.sleep(0.1)
        return weak_ref.refersTo(None)

    assert run_concurrently(spark, release_and_wait_for_gc, [20]) == [True]
    assert set(threading.enumerate()) <= initial_threads


def test_fit_all_limits_concurrency_and_starts_slowest_candidates_first(
    spark, monkeypatch
):
    start_order, concurrency_counts = [], []

    def fake_fit(_, recipe):
        start_order.append(recipe.name)
        time.sleep(1)
        return recipe.name

    monkeypatch.setattr(
        Trainer, "fit", _track_concurrent_calls(fake_fit, concurrency_counts)
    )
    assert Trainer(spark.range(1)).fit_all(recipes.CANDIDATE_RECIPES) == [
        recipe.name for recipe in recipes.CANDIDATE_RECIPES
    ]
    assert max(concurrency_counts) == 3
    assert set(start_order[:3]) == {
        "boosting_categorical",
        "boosting_weighted",
        "gradient_boosting",
    }


def test_candidates_are_saved_sequentially(spark, users, tmp_path, monkeypatch):
    model_store = ModelStore(spark, str(tmp_path))
    concurrency_counts = []
    monkeypatch.setattr(
        FittedModel,
        "save",
        _track_concurrent_calls(FittedModel.save, concurrency_counts),
    )
    run_trials(
        users, [BOOSTING, replace(BOOSTING, name="second")], model_store, "Churn"
    )
    assert concurrency_counts == [1, 1] and model_store.runs().count() == 2
