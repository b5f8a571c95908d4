"""Build prediction log rows from scores and parse the logged features.

Features are read from ``features_json``, unless the log has non-standard columns, which are then used as the features.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    isnan,
    isnull,
    lit,
    map_entries,
    map_keys,
    map_values,
    min_by,
    nullif,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from ebbwatch.functions.binding import evaluate_once
from ebbwatch.functions.json_text import (
    json_string,
    last_of_equal_keys,
    parse_json_document,
    quote_decimals,
)
from ebbwatch.functions.numbers import finite, parse_double
from ebbwatch.functions.times import utc_date
from ebbwatch.operators.columns import (
    NON_FEATURE_COLUMNS,
    Roles,
    infer_feature_roles,
    quoted,
    unpivot_categorical,
)
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.schema import FEATURE_TYPES, PREDICTION_LOG_TYPES
from ebbwatch.sources.storage import materialise

CHURN_THRESHOLD = 0.5
MIN_PARSE_RATE = 0.8
LOG_ROW_IDS = ["request_id", "user_id", "timestamp_utc"]
STANDARD_ROLES = Roles(
    text=[name for name, dtype in FEATURE_TYPES.items() if dtype == "string"],
    numeric=[name for name, dtype in FEATURE_TYPES.items() if dtype != "string"],
)


@dataclass(frozen=True)
class ServedModel:
    """Model identifiers recorded with each logged prediction."""

    name: str = "churn_model"
    stage: str = "Production"
    version: str = ""

    @property
    def uri(self) -> str:
        """The model registry URI."""
        return f"models:/{self.name}/{self.stage}"


def has_score(probability: Column) -> Column:
    """Return whether the probability is neither null nor NaN."""
    return probability.isNotNull() & ~isnan(probability)


def predicted_class(probability: Column) -> Column:
    """Return 1 for probabilities above ``CHURN_THRESHOLD`` and 0 for those at or below it."""
    return (probability > CHURN_THRESHOLD).cast("bigint")


def with_scores(features_df: DataFrame, probability: Column) -> DataFrame:
    """Add ``probability`` as ``churn_proba`` and the predicted class as ``churn_pred``."""
    scored_df = features_df.withColumn("churn_proba", probability)
    return scored_df.withColumn("churn_pred", predicted_class(col("churn_proba")))


def attach_scores(features_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Left-join separately stored scores onto the features, leaving nulls for unscored users."""
    score_cols = ["user_id", "churn_proba", "churn_pred"]
    for table_name, df, required_cols in (
        ("features", features_df, ["user_id"]),
        ("scores", scores_df, score_cols),
    ):
        if missing_cols := [name for name in required_cols if name not in df.columns]:
            raise ValueError(f"The {table_name} lack the columns {missing_cols}")
    return features_df.join(scores_df.select(*score_cols), "user_id", "left")


def build_prediction_log_rows(
    scored_df: DataFrame,
    request_id: Column,
    timestamp: Column,
    model: ServedModel = ServedModel(),
) -> DataFrame:
    """Convert scored features to prediction log rows, serialising the features as one JSON object."""
    features_df = scored_df.drop("churn_proba", "churn_pred")
    text_cols, numeric_cols = infer_feature_roles(features_df)
    # JSON cannot represent NaN or infinity.
    fields = [
        (
            finite(col(quoted(name))).alias(name)
            if dtype in ("float", "double")
            else quoted(name)
        )
        for name, dtype in features_df.dtypes
        if name in text_cols or name in numeric_cols
    ]
    log_exprs = {
        "timestamp_utc": timestamp,
        "request_id": request_id,
        "model_name": lit(model.name),
        "model_stage": lit(model.stage),
        "model_version": lit(model.version),
        "model_uri": lit(model.uri),
        "user_id": col("user_id"),
        "churn_probability": col("churn_proba"),
        "churn_label": col("churn_pred"),
        "features_json": to_json(struct(*fields), {"ignoreNullFields": "false"}),
        "raw_payload_json": lit(None),
    }
    return scored_df.select(
        *(
            log_exprs[name].cast(dtype).alias(name)
            for name, dtype in PREDICTION_LOG_TYPES.items()
        )
    )


def get_latest_predictions(
    log_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest scored row per group, breaking ties by the smallest request ID. Also supports streaming."""
    negated_timestamp = (-unix_micros("timestamp_utc")).alias("age")
    latest_row = F.min(
        struct(negated_timestamp, "timestamp_utc", "request_id", *columns)
    ).alias("newest")
    scored_df = log_df.filter(has_score(col("churn_probability")))
    return (
        scored_df.groupBy(*keys).agg(latest_row).select(*keys, "newest.*").drop("age")
    )


def get_flat_feature_columns(
    log_df: DataFrame, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the features stored as top-level columns, except those in ``exclude``."""
    return [
        name
        for name in log_df.columns
        if name not in PREDICTION_LOG_TYPES and name not in exclude
    ]


def _flat_column_as_string(log_df: DataFrame, name: str) -> Column:
    value = col(quoted(name)) if name in log_df.columns else lit(None)
    return (value.cast("int") if (name, "boolean") in log_df.dtypes else value).cast(
        "string"
    )


def parse_logged_features(
    log_df: DataFrame, roles: Roles = STANDARD_ROLES, keep: Sequence[str] = LOG_ROW_IDS
) -> DataFrame:
    """Return the ``keep`` columns followed by one typed column per feature in ``roles``.

    Numbers may be quoted. Missing keys and values of the wrong type become null, and malformed
    JSON produces a row of nulls.
    """
    if get_flat_feature_columns(log_df, keep):
        text_exprs = (
            _flat_column_as_string(log_df, name).alias(name) for name in roles.text
        )
        return log_df.select(
            *keep,
            *text_exprs,
            *(
                parse_double(_flat_column_as_string(log_df, name)).alias(name)
                for name in roles.numeric
            ),
        )
    fields = [f"{quoted(name)}: variant" for name in roles.text] + [
        f"{quoted(name)}: string" for name in roles.numeric
    ]
    document = parse_json_document(
        col("features_json"), f"struct<{', '.join(fields)}>", allow_nan=True
    )

    def cast_features(parsed: Column) -> Column:
        # Standard text features are always strings, but inferred ones may be boolean or of mixed type.
        parsers = (
            json_string if name in STANDARD_ROLES.text else _variant_to_text
            for name in roles.text
        )
        text_values = array(
            *(parser(parsed[name]) for parser, name in zip(parsers, roles.text))
        )
        numeric_values = transform(
            array(*(parsed[name] for name in roles.numeric)).cast("array<string>"),
            parse_double,
        )
        return struct(text_values.alias("_texts"), numeric_values.alias("_numbers"))

    # Use a generator to parse once per row; Spark would inline a projection into every downstream filter.
    return log_df.select(
        *keep, inline(transform(array(document), cast_features))
    ).selectExpr(
        *keep,
        *(f"_texts[{i}] as {quoted(name)}" for i, name in enumerate(roles.text)),
        *(f"_numbers[{i}] as {quoted(name)}" for i, name in enumerate(roles.numeric)),
    )


def _matching_feature_keys(log_df: DataFrame, candidates: Sequence[str]) -> Column:
    if flat_cols := get_flat_feature_columns(log_df):
        return lit([name for name in candidates if name in flat_cols]).cast(
            "array<string>"
        )
    document = parse_json_document(
        col("features_json"), "map<string, string>", allow_nan=True
    )
    return array_intersect(
        lit(list(candidates)).cast("array<string>"), map_keys(document)
    )


def require_features(
    log_df: DataFrame, candidates: Sequence[str], min_rows: int
) -> None:
    """Raise unless the log has at least ``min_rows`` rows and one of the ``candidates``. Both scans short-circuit."""
    if (row_count := len(log_df.select().take(min_rows))) < min_rows:
        raise ValueError(
            f"Found {row_count} logged predictions, but at least {min_rows} are needed"
        )
    if log_df.filter(
        array_size(_matching_feature_keys(log_df, candidates)) > 0
    ).isEmpty():
        raise ValueError("No logged prediction holds any of the expected features")


def materialise_logged_features(log_df: DataFrame, roles: Roles) -> DataFrame:
    """Materialise ``parse_logged_features``, dropping features whose key is absent from every parseable row."""
    features_df = materialise(parse_logged_features(log_df, roles, keep=[]))
    non_null_counts = features_df.selectExpr(
        *(f"count({quoted(name)})" for name in features_df.columns)
    ).first()
    # Rescan the JSON only if a feature is entirely null.
    if all_null_cols := [
        name for name, count in zip(features_df.columns, non_null_counts) if not count
    ]:
        present_keys = {
            row[0]
            for row in log_df.select(
                explode(_matching_feature_keys(log_df, all_null_cols))
            )
            .distinct()
            .collect()
        }
        return features_df.drop(*set(all_null_cols) - present_keys)
    return features_df


def _parse_json_fields(json_text: Column, value_type: str) -> Column:
    return evaluate_once(
        parse_json_document(json_text, f"map<string, {value_type}>", allow_nan=True),
        last_of_equal_keys,
    )


def _variant_to_text(value: Column) -> Column:
    """Return a JSON string's contents, or any other value as JSON. Null and unquoted NaN become null."""
    # Spark serialises NaN and the infinities in quotes.
    return coalesce(
        json_string(value),
        nullif(btrim(value.try_cast("string"), lit('"')), lit("NaN")),
    )


def _variant_to_source_text(value: Column, source_text: Column) -> Column:
    """Like ``_variant_to_text``, but use ``source_text`` for numbers, since variants lose the original formatting."""
    return when(finite(value.try_cast("double")).isNotNull(), source_text).otherwise(
        _variant_to_text(value)
    )


def _explode_logged_features(log_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per log row and feature, with its raw string (``spelling``) and ``text`` and/or ``number``."""
    if flat_cols := get_flat_feature_columns(log_df):
        is_text = col("feature").isin(
            [name for name, dtype in log_df.dtypes if dtype == "string"]
        )
        stringified_df = log_df.withColumns(
            {name: _flat_column_as_string(log_df, name) for name in flat_cols}
        )
        entries_df = unpivot_categorical(
            stringified_df, flat_cols, keep
        ).withColumnRenamed("category", "spelling")
        entries_df = entries_df.withColumn("text", when(is_text, col("spelling")))
    else:
        variant_entries = map_entries(
            _parse_json_fields(col("features_json"), "variant")
        ).alias("entry")
        source_texts = map_values(
            _parse_json_fields(quote_decimals(col("features_json")), "string")
        ).alias("source")
        entries_df = log_df.select(
            *keep, inline(arrays_zip(variant_entries, source_texts))
        ).select(
            *keep,
            col("entry.key").alias("feature"),
            _variant_to_source_text(col("entry.value"), col("source")).alias(
                "spelling"
            ),
            json_string(col("entry.value")).alias("text"),
        )
    return entries_df.withColumn("number", parse_double(col("spelling")))


def _resolve_column_names(
    keys: Iterable[str], reserved_names: Iterable[str]
) -> list[str]:
    """Return the non-empty keys that can become columns without colliding with ``reserved_names``.

    Spark column names are case-insensitive, so keys differing only by case resolve to the last in sort order.
    """
    keys_by_lowercase = {key.lower(): key for key in sorted(keys) if key}
    return sorted(
        keys_by_lowercase[name]
        for name in keys_by_lowercase.keys() - {name.lower() for name in reserved_names}
    )


def flatten_logged_features(log_df: DataFrame) -> DataFrame:
    """Flatten ``features_json`` into one string column per key and set it to null. Number formatting is preserved."""
    if get_flat_feature_columns(log_df):
        return log_df
    variants = col("_values")
    source_texts = col("_digits")
    features_json = col("features_json")
    # Safe to collect: one row per feature column.
    key_rows = (
        log_df.select(explode(map_keys(_parse_json_fields(features_json, "string"))))
        .distinct()
        .collect()
    )
    feature_names = _resolve_column_names((key for (key,) in key_rows), log_df.columns)
    parsed_maps = (
        _parse_json_fields(features_json, "variant").alias("_values"),
        _parse_json_fields(quote_decimals(features_json), "string").alias("_digits"),
    )
    feature_values = transform(
        lit(feature_names).cast("array<string>"),
        lambda name: _variant_to_source_text(variants[name], source_texts[name]),
    )
    parsed_df = log_df.select("*", inline(array(struct(*parsed_maps)))).withColumn(
        "_cells", feature_values
    )
    flat_df = parsed_df.select(
        *log_df.columns,
        *(col("_cells")[i].alias(name) for i, name in enumerate(feature_names)),
    )
    return flat_df.withColumn("features_json", lit(None).cast("string"))


def infer_logged_types(
    log_df: DataFrame, min_parse_rate: float = MIN_PARSE_RATE
) -> DataFrame:
    """Discover the logged features and infer a numeric or categorical ``role`` for each.

    A feature is numeric if it contains numbers and no strings, or if its value parses as a number,
    quoted or not, in more than ``min_parse_rate`` of all log rows.
    """
    entries_df = _explode_logged_features(log_df)
    is_parseable = col("number").isNotNull()
    counts_df = entries_df.groupBy("feature").agg(
        count_if(is_parseable & isnull("text")).alias("number_count"),
        F.count("text").alias("string_count"),
        count_if(is_parseable).alias("parsed_count"),
    )
    has_only_numbers = (col("number_count") > 0) & (col("string_count") == 0)
    return counts_df.withColumn(
        "parse_rate", col("parsed_count") / log_df.select(F.count("*")).scalar()
    ).withColumn(
        "role",
        when(
            has_only_numbers | (col("parse_rate") > min_parse_rate), "numeric"
        ).otherwise("categorical"),
    )


def infer_logged_roles(log_df: DataFrame) -> Roles:
    """Return the feature roles from ``infer_logged_types``, excluding IDs, labels and scores."""
    # Safe to collect: one row per feature column.
    roles_by_feature = dict(
        infer_logged_types(log_df).select("feature", "role").collect()
    )
    feature_names = _resolve_column_names(
        roles_by_feature,
        [*PREDICTION_LOG_TYPES, *NON_FEATURE_COLUMNS, "churn_proba", "churn_pred"],
    )
    return Roles(
        *(
            [name for name in feature_names if roles_by_feature[name] == role]
            for role in ("categorical", "numeric")
        )
    )


def extract_typed_values(log_df: DataFrame) -> DataFrame:
    """Return every logged value, including those of unknown features, typed by its role from ``infer_logged_types``.

    Numeric features populate ``number_value``, with null for non-numeric values. Categorical features populate
    ``text_value``, with non-string values serialised as JSON.
    """
    roles_df = broadcast_if_small(infer_logged_types(log_df).select("feature", "role"))
    is_numeric = col("role") == "numeric"
    number_value = when(is_numeric, col("number"))
    text_value = when(~is_numeric, col("spelling"))
    entries_df = _explode_logged_features(log_df, LOG_ROW_IDS).join(roles_df, "feature")
    return entries_df.select(
        *LOG_ROW_IDS,
        "feature",
        number_value.alias("number_value"),
        text_value.alias("text_value"),
    )


def build_training_rows_from_log(
    log_df: DataFrame, labels_df: DataFrame | None = None, roles: Roles = STANDARD_ROLES
) -> DataFrame:
    """Build one training row per logged prediction, with the features in ``roles`` as they were served.

    The ``churn`` target is the logged prediction itself, unless ``labels_df`` provides ground-truth labels.
    """
    feature_names = [*roles.text, *roles.numeric]
    require_features(log_df, feature_names, min_rows=1)
    labelled_df = (
        log_df.withColumn("churn", col("churn_label"))
        if labels_df is None
        else log_df.join(labels_df, "user_id")
    )
    training_df = parse_logged_features(
        labelled_df.filter(col("churn").isin(0, 1)), roles, keep=[*LOG_ROW_IDS, "churn"]
    )
    ordered_names = [
        name
        for name in {**FEATURE_TYPES, **dict.fromkeys(feature_names)}
        if name in feature_names
    ]
    return training_df.select(*LOG_ROW_IDS, *map(quoted, ordered_names), "churn")


def join_predictions_to_outcomes(
    log_df: DataFrame, last_events_df: DataFrame, wait_days: int
) -> DataFrame:
    """Add observed ``churn`` to each user's latest prediction made at least ``wait_days`` before the event log ends.

    Ties are broken by the smallest request ID. A user is retained if active two or more calendar days after
    the prediction. Users with no timestamped events are excluded.
    """
    prediction_date = utc_date(col("timestamp_utc"))
    observed_users_df = materialise(
        last_events_df.filter(col("last_event").isNotNull())
    )
    eligible_df = log_df.filter(
        date_add(prediction_date, wait_days)
        <= observed_users_df.select(utc_date(F.max("last_event"))).scalar()
    )
    latest_row = min_by(
        struct(*map(quoted, log_df.columns)),
        struct(-unix_micros("timestamp_utc"), "request_id"),
    )
    latest_df = (
        eligible_df.groupBy("user_id").agg(latest_row.alias("row")).select("row.*")
    )
    churn = (datediff(utc_date(col("_last_event")), prediction_date) < 2).cast("bigint")
    return (
        latest_df.join(observed_users_df.toDF("user_id", "_last_event"), "user_id")
        .withColumn("churn", churn)
        .drop("_last_event")
    )
