"""Model input preparation queries in DuckDB SQL."""

from collections.abc import Sequence

from ebbwatch.operators.predictions import STANDARD_ROLES
from ebbwatch.plans.serving_sql import LOGGED_FEATURES
from ebbwatch.schema import FEATURES

TEXT, NUMERIC = STANDARD_ROLES
LABELLED_FEATURES = "(SELECT * FROM feature_snapshot JOIN churn_labels USING (user_id))"


def _cells(
    source: str,
    id_cols: Sequence[str],
    names: Sequence[str],
    value_exprs: Sequence[str],
    alias: str,
) -> str:
    columns = [
        *id_cols,
        f"unnest({list(names)}) AS feature",
        f"unnest([{', '.join(value_exprs)}]) AS {alias}",
    ]
    return f"(SELECT {', '.join(columns)} FROM {source})"


def numbers(source: str, *id_cols: str, names: Sequence[str] = NUMERIC) -> str:
    """Build SQL to unpivot numeric columns into (``feature``, ``value``) rows; non-finite values become null."""
    value_exprs = [
        f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END" for name in names
    ]
    return _cells(source, id_cols, names, value_exprs, "value")


def texts(source: str, *id_cols: str) -> str:
    """Build SQL to unpivot categorical columns into (``feature``, ``category``) rows."""
    return _cells(source, id_cols, TEXT, TEXT, "category")


CLASS_BALANCE = f"""
WITH classes AS (
    SELECT churn, count(*) AS size, sum(size) OVER () AS total, (total + 4) // 5 AS held_out
    FROM {LABELLED_FEATURES} GROUP BY churn),
quotas AS (
    SELECT churn, size, held_out * size // total + (
        row_number() OVER (ORDER BY mod(held_out * size, total) DESC, churn)
        <= held_out - sum(held_out * size // total) OVER ())::INT AS tested
    FROM classes)
SELECT *, users / sum(users) OVER (PARTITION BY split) AS share
FROM (SELECT unnest(['test', 'train']) AS split, churn, unnest([tested, size - tested])::BIGINT AS users FROM quotas)
WHERE users > 0"""

CLASS_WEIGHTS = f"""
SELECT user_id, churn, count(*) OVER () / (2 * count(*) OVER (PARTITION BY churn)) AS balanced_weight,
    CASE WHEN churn = 1 THEN sum(1 - churn) OVER () / sum(churn) OVER () ELSE 1 END AS positive_weight
FROM {LABELLED_FEATURES}"""

FIT_PREPROCESSOR = f"""
SELECT feature, 'numeric' AS role, count(*) - count(value) AS missing_count, max(middle) AS fill_number,
    avg(coalesce(value, middle)) AS mean, stddev_pop(coalesce(value, middle)) AS std,
    NULL::VARCHAR AS fill_text, NULL::BIGINT AS category_count
FROM (SELECT *, median(value) OVER (PARTITION BY feature) AS middle FROM {numbers("feature_snapshot")}) GROUP BY 1
UNION ALL
SELECT feature, 'categorical', coalesce(sum(n) FILTER (category IS NULL), 0)::BIGINT, NULL, NULL, NULL,
    first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL), count(category)
FROM (SELECT feature, category, count(*) AS n FROM {texts("feature_snapshot")} GROUP BY ALL) GROUP BY 1"""


def _impute_sql(name: str) -> str:
    value_expr = (
        name
        if name in TEXT
        else f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
    )
    fill_col = "fill_text" if name in TEXT else "fill_number"
    return f"coalesce({value_expr}, (SELECT {fill_col} FROM learned WHERE feature = '{name}')) AS {name}"


IMPUTE_FEATURES = f"""
WITH learned AS MATERIALIZED ({FIT_PREPROCESSOR})
SELECT user_id, {", ".join(map(_impute_sql, FEATURES))} FROM feature_snapshot"""


def _encode_sql(source: str, *key_cols: str) -> str:
    return f"""
    WITH learned AS ({FIT_PREPROCESSOR}),
    indicators AS (
        SELECT *, row_number() OVER (ORDER BY list_position({TEXT}, feature), category) - 1 AS input_no
        FROM (SELECT DISTINCT feature, category FROM {texts("feature_snapshot")} WHERE category IS NOT NULL))
    SELECT {", ".join(key_cols)}, feature, input_no, feature || '=' || category AS input_name,
        (input_no IS NOT NULL)::DOUBLE AS input_value
    FROM (
        SELECT {", ".join(key_cols)}, feature, coalesce(category, fill_text) AS category
        FROM {texts(source, *key_cols)} JOIN learned USING (feature) WHERE fill_text IS NOT NULL)
        LEFT JOIN indicators USING (feature, category)
    UNION ALL
    SELECT {", ".join(key_cols)}, feature,
        (SELECT count(*) FROM indicators) + dense_rank() OVER (ORDER BY list_position({NUMERIC}, feature)) - 1,
        feature, (coalesce(value, fill_number) - mean) / CASE WHEN std = 0 THEN 1 ELSE std END
    FROM {numbers(source, *key_cols)} JOIN learned USING (feature) WHERE fill_number IS NOT NULL"""


ENCODE_MODEL_INPUTS = (
    f"SELECT * EXCLUDE (feature) FROM ({_encode_sql('feature_snapshot', 'user_id')})"
)

_DISTINCT_LOGGED_FEATURES = f"(SELECT DISTINCT * FROM ({LOGGED_FEATURES}))"

ENCODE_LOGGED_FEATURES = f"SELECT * EXCLUDE (input_name) FROM ({_encode_sql(_DISTINCT_LOGGED_FEATURES, 'request_id', 'user_id')})"

DUMMY_ENCODE = f"""
WITH indicators AS (
    SELECT *, row_number() OVER (ORDER BY list_position({TEXT}, feature), category) + {len(NUMERIC) - 1} AS input_no
    FROM (
        SELECT DISTINCT feature, category FROM {texts(LABELLED_FEATURES)}
        QUALIFY category > min(category) OVER (PARTITION BY feature)))
SELECT user_id, (list_position({NUMERIC}, feature) - 1)::BIGINT AS input_no, feature AS input_name, value AS input_value
FROM {numbers(LABELLED_FEATURES, "user_id")} WHERE value <> 0
UNION ALL
SELECT user_id, input_no, feature || '_' || category, 1
FROM {texts(LABELLED_FEATURES, "user_id")} JOIN indicators USING (feature, category)"""
