"""Tests for training jobs and the model store. Most use small ensembles because they only exercise job logic."""

import random
from collections import Counter
from dataclasses import replace
from threading import Event

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from ebbwatch.jobs import end_to_end, retraining
from ebbwatch.jobs import training as jobs
from ebbwatch.ml import categories, newton, recipes
from ebbwatch.ml import training as fitting
from ebbwatch.ml.models import FittedModel
from ebbwatch.ml.store import ModelStore
from ebbwatch.plans import preparation_sql, training
from ebbwatch.schema import DRIFT_REPORT_TYPES
from ebbwatch.sources.drift_reports import write_reports
from ebbwatch.sources.tables import create_small_df
from tests.odd_tables import write
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    to_dense_vectors,
    pairwise_auc,
    to_records,
    run_duckdb_query,
    inject_failure_after,
    utc,
)


def _with_settings(recipe, **overrides):
    return replace(recipe, settings={**recipe.settings, **overrides})


FOREST = _with_settings(recipes.RANDOM_FOREST, numTrees=10, maxDepth=4)
LOGISTIC = _with_settings(recipes.LOGISTIC_REGRESSION, maxIter=10)
BOOSTING = _with_settings(recipes.BOOSTING_CATEGORICAL, maxIter=4, maxDepth=3)


@pytest.fixture(autouse=True)
def small_selector(monkeypatch):
    monkeypatch.setattr(
        fitting, "SELECTOR", _with_settings(recipes.SELECTOR, numTrees=20, maxDepth=5)
    )


def _source_paths(data_dir):
    return f"{data_dir}/feature_snapshot.parquet", f"{data_dir}/churn_labels.parquet"


def _aliases_by_version(store):
    return dict(store.versions().select("version", "model_alias").collect())


@pytest.mark.parametrize(
    ("recipe", "settings", "weights"),
    [
        (
            recipes.RANDOM_FOREST,
            {"numTrees": 300, "maxDepth": 30, "featureSubsetStrategy": "sqrt"},
            (0.625, 2.5),
        ),
        (recipes.EXPLORATORY_FOREST, {"numTrees": 200, "maxDepth": 10}, (0.625, 2.5)),
        (recipes.SELECTOR, {"numTrees": 200, "maxDepth": 8}, (1, 1)),
        (
            recipes.GRADIENT_BOOSTING,
            {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "seed": 42},
            (1, 1),
        ),
        (
            recipes.BOOSTING_CATEGORICAL,
            {"maxIter": 400, "maxDepth": 6, "subsamplingRate": 0.8},
            (1, 1),
        ),
        (
            recipes.BOOSTING_WEIGHTED,
            {"maxIter": 400, "maxDepth": 5, "featureSubsetStrategy": "0.8"},
            (0.625, 2.5),
        ),
        (
            recipes.BOOSTING_POSITIVE_WEIGHT,
            {"maxIter": 400, "maxDepth": 6, "stepSize": 0.05},
            (1, 4),
        ),
        (
            recipes.LOGISTIC_REGRESSION,
            {"maxIter": 500, "regParam": 0.001},
            (0.625, 2.5),
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_recipe_passes_hyperparameters_and_class_weights_to_estimator(
    spark, monkeypatch, recipe, settings, weights
):
    monkeypatch.setattr(recipe.estimator, "fit", lambda estimator, df: (estimator, df))
    estimator, train_df = fitting.fit_classifier(
        _make_users_df(spark), "inputs", recipe
    )
    assert {name: estimator.getOrDefault(name) for name in settings} == settings
    assert Counter(row[1:] for row in train_df.collect()) == {
        (0, weights[0]): 800,
        (1, weights[1]): 200,
    }


def _make_users_df(spark, num_partitions=2):
    columns = "string(id) as user_id", "bigint(id < 200) as churn", "id as recency_days"
    users_df = spark.range(0, 1000, 1, num_partitions).selectExpr(*columns)
    return users_df.withColumn("inputs", array_to_vector(array("recency_days")))


def test_downsampled_fit_preserves_class_ratio_and_scores_all_rows(spark, monkeypatch):
    capped_recipe = _with_settings(recipes.EXPLORATORY_FOREST, numTrees=3).sized(50, 3)
    users_df = _make_users_df(spark).drop("inputs")
    scores = to_records(fitting.Trainer(users_df).fit(capped_recipe).score(users_df))
    assert (
        len(scores) == 1000
        and pairwise_auc(scores) > 0.9
        and capped_recipe.describe()["max_fit_rows"] == 50
    )

    monkeypatch.setattr(capped_recipe.estimator, "fit", lambda _, df: df)
    first_df, second_df = (
        fitting.fit_classifier(
            _make_users_df(spark, num_partitions), "inputs", capped_recipe
        )
        for num_partitions in (2, 5)
    )
    assert (
        first_df.collect() == second_df.collect()
        and first_df.rdd.getNumPartitions() == 3
    )
    assert Counter(row[1] for row in first_df.collect()) == {0: 40, 1: 10}


def test_oversized_vocabulary_uses_join_and_is_saved_with_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    labelled_df = jobs.read_labelled(spark, *_source_paths(odd_dir)).select(
        "user_id", "churn", "gender", "region", "freq_7d"
    )
    train_df = labelled_df.filter("not region <=> 'a'")
    expected_df = fitting.Trainer(train_df).fit(BOOSTING).score(labelled_df)
    monkeypatch.setattr(categories, "HELD_BYTES", 0)
    fitting.Trainer(train_df).fit(BOOSTING).save(str(tmp_path / "model"))
    assert len(list(tmp_path.glob("model/stages/*/codes"))) == 1
    assert_same_rows(
        FittedModel.load(str(tmp_path / "model")).score(labelled_df), expected_df
    )


def test_published_model_scores_match_after_loading(spark, odd_dir, tmp_path):
    store = ModelStore(spark, odd_dir).copy_to(str(tmp_path))
    rows = jobs.publish_model(
        spark, *_source_paths(odd_dir), store.root, LOGISTIC
    ).collect()
    assert len(rows) == 60 and {row.version for row in rows} == {4}
    assert all(
        0 <= row.proba_fitted == row.proba_by_version == row.proba_by_alias <= 1
        for row in rows
    )
    assert _aliases_by_version(store) == {
        1: None,
        2: None,
        3: "Production",
        4: "production",
    }


def test_registration_is_idempotent_and_promotion_is_reversible(
    spark, odd_dir, tmp_path
):
    store = ModelStore(spark, odd_dir).copy_to(str(tmp_path))
    with pytest.raises(LookupError, match="CHURN"):
        jobs.register_best_run(spark, store.root, "CHURN")
    assert (
        jobs.register_best_run(spark, store.root).count()
        == jobs.register_best_run(spark, store.root).count()
        == 4
    )
    assert jobs.register_best_run(spark, store.root, job_id="on purpose").count() == 5
    jobs.promote_version(spark, store.root, 2)
    assert _aliases_by_version(store) == {
        1: None,
        2: "production",
        3: "Production",
        4: None,
        5: None,
    }
    with pytest.raises(LookupError):
        store.promote(6)


def test_versions_and_aliases_are_scoped_by_model_name(spark, odd_dir, tmp_path):
    default_store = ModelStore(spark, odd_dir).copy_to(str(tmp_path))
    named_store = ModelStore(spark, str(tmp_path), "churn")
    assert [
        jobs.register_experiments(spark, default_store.root).count() for _ in range(2)
    ] == [5, 5]
    jobs.register_best_run(spark, default_store.root, model_name="churn")
    named_store.promote(1)
    assert (
        _aliases_by_version(named_store) == {1: "production", 2: None}
        and default_store.require_version("production").version == 4
    )
    for model_name, version in (("churn", 3), ("CHURN", "production"), ("churn", 2)):
        with pytest.raises(LookupError):
            ModelStore(spark, default_store.root, model_name).load(version)


def test_training_is_independent_of_input_partitioning(spark, odd_dir):
    labelled_df = jobs.read_labelled(spark, *_source_paths(odd_dir))
    recipe = _with_settings(recipes.BOOSTING_POSITIVE_WEIGHT, maxIter=3, maxDepth=3)
    models = (
        fitting.Trainer(df).fit(recipe)
        for df in (labelled_df, labelled_df.repartition(5))
    )
    assert_same_rows(
        *(model.score(labelled_df).select("user_id", "churn_proba") for model in models)
    )


def test_candidate_does_not_block_on_unused_feature_selection(spark, monkeypatch):
    fit_started, learned_kinds = Event(), []

    def fake_learn_inputs(_, kind):
        learned_kinds.append(kind)
        return kind != "selected" or fit_started.wait(10)

    monkeypatch.setattr(fitting.Trainer, "_learn_inputs", fake_learn_inputs)
    monkeypatch.setattr(
        fitting, "fit_model", lambda inputs, *_: fit_started.set() or inputs
    )
    assert (
        fitting.Trainer(spark.range(1)).fit_all([FOREST, LOGISTIC, BOOSTING])
        == [True] * 3
    )
    assert sorted(learned_kinds) == ["categories", "selected"]


def test_training_handles_single_class_and_rejects_empty_input(spark, odd_dir):
    non_churners_df = jobs.read_labelled(spark, *_source_paths(odd_dir)).filter(
        "churn = 0"
    )
    trainer = fitting.Trainer(non_churners_df)
    for model in trainer.fit_all([FOREST, LOGISTIC, BOOSTING]):
        assert {row.churn_pred for row in model.score(non_churners_df).collect()} == {0}
    assert (
        fitting.logistic_coefficients(
            trainer.inputs("one_hot"), non_churners_df
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="no labelled rows"):
        fitting.fit_model(
            trainer.inputs("one_hot"), non_churners_df.filter("churn = 1"), FOREST
        )


def test_logistic_objective_matches_reference_newton_solver(spark, sample_dir):
    encoded_inputs = run_duckdb_query(sample_dir, preparation_sql.ENCODE_MODEL_INPUTS)
    input_names = [
        name
        for _, name in sorted(
            {(row["input_no"], row["input_name"]) for row in to_records(encoded_inputs)}
        )
    ]
    vectors = to_dense_vectors(encoded_inputs)
    labels = index_by_key(run_duckdb_query(sample_dir, "FROM churn_labels"), "user_id")
    x = np.array(
        [[*vector, 1] for user_id, vector in vectors.items() if user_id in labels]
    )
    y = np.array([labels[user_id]["churn"] for user_id in vectors if user_id in labels])
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty_mask = np.array([1.0] * len(input_names) + [0.0])

    def objective(beta):
        return penalty_mask @ beta**2 / 2 + weights @ np.logaddexp(
            0, (1 - 2 * y) * (x @ beta)
        )

    optimal_beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ optimal_beta))
        hessian = x.T @ (x * (weights * p * (1 - p))[:, None]) + np.diag(penalty_mask)
        optimal_beta -= np.linalg.solve(
            hessian, x.T @ (weights * (p - y)) + penalty_mask * optimal_beta
        )

    coefficients = index_by_key(
        training.logistic_coefficients(spark, sample_dir), "input_name"
    )
    actual_objective = objective(
        np.array(
            [coefficients[name]["coefficient"] for name in [*input_names, "intercept"]]
        )
    )
    assert coefficients["intercept"]["objective"] == pytest.approx(
        actual_objective, rel=1e-9
    )
    assert actual_objective == pytest.approx(objective(optimal_beta), rel=1e-4)


@pytest.mark.parametrize("noise", [0, 2], ids=["separable", "overlapping"])
def test_logistic_solvers_agree_and_newton_converges_in_few_passes(
    spark, monkeypatch, noise
):
    rng = random.Random(5)
    passes = []
    original_loss_terms = newton._loss_terms
    values = [rng.gauss(0, 1) for _ in range(200)]
    rows = (
        {
            "user_id": str(user_id),
            "recency_days": x,
            "freq_7d": 3 * x,
            "churn": int(x + rng.gauss(0, noise) > 1),
        }
        for user_id, x in enumerate(values)
    )
    schema = {
        "user_id": "string",
        "recency_days": "double",
        "freq_7d": "double",
        "churn": "bigint",
    }
    labelled_df = create_small_df(spark, rows, schema)
    inputs = fitting.Trainer(labelled_df).inputs("dummies")
    monkeypatch.setattr(
        newton,
        "_loss_terms",
        lambda *args: passes.append(1) or original_loss_terms(*args),
    )

    newton_rows, fallback_rows = (
        to_records(fitting.logistic_coefficients(inputs, labelled_df, limit))
        for limit in (2, 1)
    )
    assert (
        newton_rows[0]["objective"]
        == pytest.approx(fallback_rows[0]["objective"], rel=1e-6)
        and 2 < len(passes) < 12
    )
    assert [row["coefficient"] for row in newton_rows] == pytest.approx(
        [row["coefficient"] for row in fallback_rows], abs=0.01
    )


def test_end_to_end_pipeline_resumes_after_failure(spark, tmp_path, monkeypatch):
    cutoff, ms_per_day = utc("1970-01-11"), 86_400_000
    visits = [
        (user_id, day)
        for user_id in range(40)
        for day in ((1, 2) if user_id < 15 else (1, 9, 14))
    ]
    log_path = write(
        tmp_path,
        "activity_log",
        [
            {"user_id": str(user_id), "ts": day * ms_per_day, "session_id": day}
            for user_id, day in visits
        ],
    )
    paths = log_path, str(tmp_path / "stages"), str(tmp_path / "store")

    inject_failure_after(monkeypatch, ModelStore, "register")
    with pytest.raises(Stopped):
        end_to_end.train_from_log(spark, *paths, cutoff, FOREST)
    for completed_stage in (
        "clean_log",
        "build_features",
        "churn_labels",
        "stratified_split",
        "run_trials",
    ):
        monkeypatch.setattr(end_to_end, completed_stage, None)
    scores = to_records(end_to_end.train_from_log(spark, *paths, cutoff, FOREST))

    assert len(scores) == 40 and all(
        row["churn_pred"] == row["churn"] == (int(row["user_id"]) < 15)
        for row in scores
    )
    store = ModelStore(spark, paths[2])
    assert _aliases_by_version(store) == {1: "production"} and [
        run.test_auc for run in store.runs().collect()
    ] == [1]


@pytest.fixture
def drifted(spark, tmp_path):
    """Return paths to a prediction log whose label depends on one feature and a report of three drifted features."""
    rng = random.Random(6)
    recency_days = [rng.randrange(20) for _ in range(90)]
    log_rows = [
        {
            "request_id": "r",
            "user_id": str(user_id),
            "churn_label": int(days > 12),
            "features_json": f'{{"recency_days":{days}}}',
        }
        for user_id, days in enumerate(recency_days)
    ]
    report_rows = [
        {"report_ts": utc("2025-01-01"), "feature": name, "status": "drift"}
        for name in "abc"
    ]
    write_reports(
        create_small_df(spark, report_rows, DRIFT_REPORT_TYPES),
        str(tmp_path / "reports"),
    )
    return write(tmp_path, "prediction_log", log_rows + log_rows[:11]), str(
        tmp_path / "reports"
    )


def test_retraining_promotes_best_candidate_exactly_once(
    spark, odd_dir, tmp_path, drifted, monkeypatch
):
    store = ModelStore(spark, odd_dir).copy_to(str(tmp_path / "store"))

    def retrain():
        return retraining.retrain_on_drift(
            spark, *drifted, store.root, recipes=[FOREST, LOGISTIC]
        ).first()

    inject_failure_after(monkeypatch, ModelStore, "register")
    with pytest.raises(Stopped):
        retrain()
    outcome = retrain()
    assert tuple(outcome)[:6] == (True, 80, 21, "logistic_regression", 2, 4)
    assert (outcome.old_auc, outcome.new_auc, outcome.promoted) == (0.5, 1.0, True)
    assert _aliases_by_version(store) == {
        1: None,
        2: None,
        3: "Production",
        4: "production",
    }
    assert store.runs().filter("experiment = 'churn-retrain'").count() == 2

    store.promote(2)
    assert retrain() == outcome
    assert _aliases_by_version(store) == {
        1: None,
        2: "production",
        3: "Production",
        4: None,
    }


def test_retraining_on_ground_truth_skips_promotion_below_min_gain(
    spark, odd_dir, tmp_path, drifted
):
    store = ModelStore(spark, odd_dir).copy_to(str(tmp_path / "store"))
    labels_path = write(
        tmp_path,
        "churn_labels",
        [
            {"user_id": str(user_id), "churn": int(user_id < 20)}
            for user_id in range(11, 61)
        ],
    )
    outcome = retraining.retrain_on_drift(
        spark, *drifted, store.root, labels_path, min_gain=0.5, recipes=[BOOSTING]
    ).first()
    assert (outcome.train_rows, outcome.test_rows, outcome.promoted) == (40, 10, False)
    assert _aliases_by_version(store) == {
        1: "production",
        2: "production",
        3: "Production",
        4: None,
    }


def test_retraining_is_skipped_below_drift_threshold_and_rejects_empty_log(
    spark, tmp_path, drifted
):
    store_path = tmp_path / "store"
    outcome = retraining.retrain_on_drift(
        spark, *drifted, str(store_path), min_drifted=4
    ).first()
    assert tuple(outcome) == (False, *[None] * 9, False) and not store_path.exists()
    with pytest.raises(ValueError, match="empty"):
        retraining.retrain_on_drift(
            spark,
            write(tmp_path, "prediction_log", [], "none"),
            drifted[1],
            str(store_path),
        )


def test_boosting_uses_fewer_partitions_than_forest_and_scales_with_row_count(
    spark, monkeypatch
):
    users_df = spark.range(10_000).selectExpr(
        "string(id) as user_id", "id % 2 as churn", "array(id) as inputs"
    )
    users_df = users_df.withColumn("inputs", array_to_vector("inputs"))
    for recipe, expected_partitions in (
        (recipes.BOOSTING_CATEGORICAL, 2),
        (recipes.EXPLORATORY_FOREST, 4),
    ):
        monkeypatch.setattr(recipe.estimator, "fit", lambda _, df: df)
        train_df = fitting.fit_classifier(users_df, "inputs", recipe)
        assert (train_df.rdd.getNumPartitions(), train_df.count()) == (
            expected_partitions,
            10_000,
        )
    assert [
        fitting.num_training_partitions(num_rows, boosted=True)
        for num_rows in (10**5, 10**6, 10**8)
    ] == [3, 11, 400]


def test_each_candidate_is_scored_in_separate_spark_job(spark, tmp_path, monkeypatch):
    users_df = _make_users_df(spark).drop("inputs")
    candidates = [BOOSTING, replace(BOOSTING, name="second")]
    models = fitting.Trainer(users_df).fit_all(candidates)
    materialised_dfs = []
    original_materialise = jobs.materialise
    monkeypatch.setattr(
        jobs,
        "materialise",
        lambda df: materialised_dfs.append(original_materialise(df))
        or materialised_dfs[-1],
    )
    trials = jobs.record_trials(
        users_df,
        candidates,
        models,
        ModelStore(spark, str(tmp_path)),
        "Churn",
        42,
        None,
    )
    assert [
        dict(df.groupBy("run_id").count().collect()) for df in materialised_dfs
    ] == [{t.run_id: 1000} for t in trials]
    assert all(trial.quality.auc > 0.95 for trial in trials)
