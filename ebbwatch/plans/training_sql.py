"""Training run and model registry queries in DuckDB SQL."""

_RUNS = """(
    SELECT run_id, experiment, model_name,
        CASE WHEN NOT isnan(test_auc) THEN test_auc END AS test_auc,
        CASE WHEN NOT isnan(test_f1) THEN test_f1 END AS test_f1,
        CASE WHEN NOT isnan(test_accuracy) THEN test_accuracy END AS test_accuracy,
        artifact_uri
    FROM training_runs)"""

RANK_RUNS = f"""
SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY test_auc DESC NULLS LAST, run_id) AS auc_place,
    row_number() OVER (PARTITION BY experiment ORDER BY test_accuracy DESC NULLS LAST, run_id) AS accuracy_place
FROM {_RUNS}"""

REGISTER_BEST_RUN = f"""
SELECT version, run_id, model_uri, nullif(model_alias, 'production') AS model_alias, test_auc
FROM model_versions LEFT JOIN {_RUNS} USING (run_id)
UNION ALL
SELECT (SELECT coalesce(max(version), 0) + 1 FROM model_versions), run_id,
    'runs:/' || run_id || '/' || split_part(coalesce(model_name, ''), '_', 1), 'production', test_auc
FROM ({RANK_RUNS}) WHERE experiment = 'Churn' AND auc_place = 1"""

REGISTER_NAMED_MODELS = f"""
WITH best AS (
    SELECT *, CASE WHEN experiment IN ('Churn', 'churn-retrain') THEN 'churn_model' ELSE experiment END AS name
    FROM ({RANK_RUNS}) WHERE auc_place = 1 AND test_auc IS NOT NULL)
SELECT 'churn_model' AS registered_name, version, run_id, model_uri,
    CASE WHEN model_alias <> 'production' OR 'churn_model' NOT IN (SELECT name FROM best) THEN model_alias END
        AS model_alias
FROM model_versions
UNION ALL
SELECT name,
    row_number() OVER turns + (name = 'churn_model')::INT * (SELECT coalesce(max(version), 0) FROM model_versions),
    run_id, 'runs:/' || run_id || '/' || split_part(coalesce(model_name, ''), '_', 1),
    CASE WHEN lead(run_id) OVER turns IS NULL THEN 'production' END
FROM best WINDOW turns AS (PARTITION BY name ORDER BY experiment)"""
