"""Feature imputation, scaling and encoding. All parameters are fitted on the training data only."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from ebbwatch.functions.numbers import finite
from ebbwatch.operators.columns import (
    infer_feature_roles,
    name_at_index,
    create_feature_names_df,
    unpivot_finite_numeric,
    quoted,
    unpivot_categorical,
    columns_to_array,
)
from ebbwatch.operators.distributions import compute_summary_statistics
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.operators.ordering import with_row_numbers
from ebbwatch.sources.storage import materialise


def count_categories(features_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each non-null ``category`` per categorical ``feature``."""
    unpivoted_df = unpivot_categorical(
        features_df, infer_feature_roles(features_df).text
    )
    return (
        unpivoted_df.filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .count()
    )


def compute_feature_statistics(features_df: DataFrame) -> DataFrame:
    """Compute each feature's role, fill value and, if numeric, its mean and standard deviation after imputation."""
    spark, (text_cols, numeric_cols) = features_df.sparkSession, infer_feature_roles(
        features_df
    )
    numeric_stats_df = compute_summary_statistics(
        unpivot_finite_numeric(features_df, numeric_cols), ["feature"]
    )
    text_stats_df = (
        count_categories(features_df)
        .groupBy("feature")
        .agg(
            F.sum("count").alias("value_count"),
            F.min(struct(-col("count"), "category"))["category"].alias("fill_text"),
            count("*").alias("category_count"),
        )
    )
    row_count = col("rows")
    value_count = col("value_count")
    mean = col("mean")
    median = col("q2")
    missing_count = row_count - coalesce(value_count, lit(0))
    is_text = col("feature").isin(text_cols)
    # Imputed values all equal the median, so the combined sum of squares can be derived without a second pass.
    observed_sum_squares = coalesce(col("std") ** 2 * (value_count - 1), lit(0.0))
    total_sum_squares = (
        observed_sum_squares
        + (median - mean) ** 2 * value_count * missing_count / row_count
    )
    return (
        create_feature_names_df(
            spark,
            [
                name
                for name in features_df.columns
                if name in text_cols or name in numeric_cols
            ],
        )
        .join(
            numeric_stats_df.unionByName(text_stats_df, allowMissingColumns=True),
            "feature",
            "left",
        )
        .withColumn("rows", features_df.select(count("*")).scalar())
        .select(
            "feature",
            when(is_text, "categorical").otherwise("numeric").alias("role"),
            missing_count.alias("missing_count"),
            median.alias("fill_number"),
            when(
                value_count > 0, mean + (median - mean) * missing_count / row_count
            ).alias("mean"),
            when(value_count > 0, sqrt(total_sum_squares / row_count)).alias("std"),
            "fill_text",
            when(is_text, coalesce("category_count", lit(0))).alias("category_count"),
        )
    )


def impute(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Impute missing values with the medians and modes in ``stats_df``, casting numeric features to double."""
    imputed_exprs = {}
    for stats in stats_df.select(
        "feature", "role", "fill_number", "fill_text"
    ).collect():
        value = col(quoted(stats.feature))
        if stats.role == "numeric":
            imputed_exprs[stats.feature] = coalesce(
                finite(value), lit(stats.fill_number)
            )
        else:
            imputed_exprs[stats.feature] = coalesce(value, lit(stats.fill_text))
    return df.withColumns(imputed_exprs)


class Scaling(NamedTuple):
    """Parameters for scaling a numeric feature as ``(x - center) / scale``, imputing a missing ``x`` with ``fill``."""

    fill: float
    center: float = 0.0
    scale: float = 1.0


@dataclass(frozen=True)
class Encoding:
    """A fitted mapping from features to indexed model inputs.

    There is one input per numeric feature in ``scalings`` and one per ``feature`` and ``category``
    row of ``indicators``. The indicators are kept in a DataFrame because their cardinality is unbounded.
    """

    scalings: dict[str, Scaling]
    text_fills: dict[str, str | None]
    indicators: DataFrame
    separator: str
    numbers_first: bool

    def encode(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per input row and feature, with ``input_no``, ``input_name`` and ``input_value``.

        A category emits only its own indicator, with value 1. Categories without one emit a null input with value 0.
        """
        numeric_offset, indicator_offset = (
            (0, len(self.scalings))
            if self.numbers_first
            else (self.indicators.count(), 0)
        )
        encoded_text_df = self._encode_text(df, keys, indicator_offset)
        return encoded_text_df.unionByName(
            self._encode_numbers(df, keys, numeric_offset)
        )

    def _encode_text(
        self, df: DataFrame, keys: Sequence[str], offset: int
    ) -> DataFrame:
        feature_names = list(self.text_fills)
        position = array_position(
            lit(feature_names).cast("array<string>"), col("feature")
        )
        category_index_df = with_row_numbers(
            self.indicators, [position, "category"]
        ).select(
            "feature", "category", (col("row_no") + (offset - 1)).alias("input_no")
        )
        imputed_exprs = {
            name: coalesce(quoted(name), lit(fill_value))
            for name, fill_value in self.text_fills.items()
        }
        unpivoted_df = unpivot_categorical(
            df.withColumns(imputed_exprs), feature_names, keys
        )
        has_indicator = col("input_no").isNotNull()
        return unpivoted_df.join(
            broadcast_if_small(category_index_df), ["feature", "category"], "left"
        ).select(
            *keys,
            "feature",
            "input_no",
            when(
                has_indicator, concat("feature", lit(self.separator), "category")
            ).alias("input_name"),
            has_indicator.cast("double").alias("input_value"),
        )

    def _encode_numbers(
        self, df: DataFrame, keys: Sequence[str], offset: int
    ) -> DataFrame:
        def get_scaling_param(field: str) -> Column:
            values = [
                float(getattr(scaling, field)) for scaling in self.scalings.values()
            ]
            return get(lit(values).cast("array<double>"), "position")

        feature_names = list(self.scalings)
        imputed_value = coalesce(finite(col("value")), get_scaling_param("fill"))
        feature_name = name_at_index(feature_names, "position")
        return df.select(
            *keys,
            posexplode(columns_to_array(feature_names, "double")).alias(
                "position", "value"
            ),
        ).select(
            *keys,
            feature_name.alias("feature"),
            (col("position").cast("bigint") + offset).alias("input_no"),
            feature_name.alias("input_name"),
            (
                (imputed_value - get_scaling_param("center"))
                / get_scaling_param("scale")
            ).alias("input_value"),
        )


def fit_one_hot_encoding(training_df: DataFrame) -> Encoding:
    """Fit an encoding with mode and median imputation: one-hot indicators, then standardised numeric features.

    Features with no values in the training data are dropped.
    """
    stats = {
        row.feature: row for row in compute_feature_statistics(training_df).collect()
    }
    text_cols, numeric_cols = infer_feature_roles(training_df)
    return Encoding(
        scalings={
            name: Scaling(
                stats[name].fill_number, stats[name].mean, stats[name].std or 1.0
            )
            for name in numeric_cols
            if stats[name].fill_number is not None
        },
        text_fills={
            name: stats[name].fill_text
            for name in text_cols
            if stats[name].fill_text is not None
        },
        indicators=materialise(count_categories(training_df).drop("count")),
        separator="=",
        numbers_first=False,
    )


def _fit_zero_filled_scalings(
    training_df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, Scaling]:
    value = coalesce(finite(col("value")), lit(0.0))
    unpivoted_df = training_df.select(
        posexplode(columns_to_array(numeric_cols, "double")).alias("position", "value")
    )
    stats_df = unpivoted_df.groupBy("position").agg(
        F.min(value), F.max(value), avg(value), stddev_pop(value)
    )
    return {
        numeric_cols[position]: (
            Scaling(0.0, min_value)
            if min_value == max_value
            else Scaling(0.0, mean, std or 1.0)
        )
        for position, min_value, max_value, mean, std in stats_df.collect()
    }


def fit_dummy_encoding(training_df: DataFrame, standardise: bool) -> Encoding:
    """Fit a dummy encoding: zero-filled numeric features, then indicators with each first category dropped."""
    text_cols, numeric_cols = infer_feature_roles(training_df)
    scalings = dict.fromkeys(numeric_cols, Scaling(0.0))
    if standardise:
        scalings.update(_fit_zero_filled_scalings(training_df, numeric_cols))
    categories_df = count_categories(training_df).drop("count")
    # Safe to broadcast: one row per categorical column.
    reference_categories_df = broadcast(
        categories_df.groupBy("feature").agg(F.min("category").alias("category"))
    )
    indicators_df = materialise(
        categories_df.join(
            reference_categories_df, ["feature", "category"], "left_anti"
        )
    )
    return Encoding(
        scalings,
        dict.fromkeys(text_cols),
        indicators_df,
        separator="_",
        numbers_first=True,
    )
