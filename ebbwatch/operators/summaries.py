"""Feature table summary statistics for count plots, box plots, histograms and heat maps."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    sequence,
    sign,
    stddev_pop,
    stddev_samp,
    transform,
    try_divide,
    when,
)

from ebbwatch.functions.numbers import finite
from ebbwatch.operators.columns import (
    infer_feature_roles,
    create_feature_names_df,
    unpivot_finite_numeric,
    columns_to_array,
)
from ebbwatch.operators.distributions import QUARTILES, compute_summary_statistics
from ebbwatch.sources.storage import materialise

WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
MIN_DENSITY = 1e-12
# Distance from the centre, in bandwidths, at which a Gaussian kernel underflows to zero in double precision.
KERNEL_RADIUS = 39


def compute_class_balance(split_df: DataFrame) -> DataFrame:
    """Compute the user count and share of each ``churn`` class within each ``split``."""
    counts = split_df.groupBy("split", "churn").agg(count("*").alias("users"))
    return counts.withColumn(
        "share", col("users") / F.sum("users").over(Window.partitionBy("split"))
    )


def count_feature_values(features: DataFrame) -> DataFrame:
    """Compute the user count and share of each distinct feature value. Missing values form one row per feature."""
    text_cols, numeric_cols = infer_feature_roles(features)
    exploded = features.select(
        columns_to_array(text_cols, "string").alias("texts"),
        columns_to_array(numeric_cols, "double").alias("numbers"),
    ).select(
        "*", posexplode(lit([*text_cols, *numeric_cols])).alias("position", "feature")
    )
    return (
        exploded.groupBy(
            "feature",
            get("texts", "position").alias("text_value"),
            # Adding zero normalises -0.0 to 0.0.
            (finite(get("numbers", col("position") - len(text_cols))) + 0.0).alias(
                "number_value"
            ),
        )
        .agg(count("*").alias("users"))
        .withColumn("share", col("users") / features.select(count("*")).scalar())
    )


def describe_by_outcome(users: DataFrame) -> DataFrame:
    """Compute exact summary statistics of each numeric feature for 'all', 'churned' and 'retained' users.

    Users with a null ``churn`` label are included only in 'all'.
    """
    numeric_cols = infer_feature_roles(users).numeric
    keys = ["feature", "user_group"]
    outcome = when(col("churn") == 1, "churned").when(col("churn") == 0, "retained")
    group_members = users.withColumn(
        "user_group", explode(array_compact(array(lit("all"), outcome)))
    )
    summary_stats = compute_summary_statistics(
        unpivot_finite_numeric(group_members, numeric_cols, ["user_group"]), keys
    )
    expected_groups = create_feature_names_df(
        users.sparkSession, numeric_cols
    ).withColumn("user_group", explode(lit(["all", "churned", "retained"])))
    return expected_groups.join(summary_stats, keys, "left").fillna({"value_count": 0})


def compute_box_plot_statistics(labelled_features: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each numeric feature and ``churn`` class."""
    keys = ["feature", "churn"]
    values = unpivot_finite_numeric(
        labelled_features, infer_feature_roles(labelled_features).numeric, ["churn"]
    )
    quartiles = compute_summary_statistics(values, keys).select(
        *keys, "value_count", *QUARTILES
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(
        q1 - fence_offset - FENCE_TOLERANCE, q3 + fence_offset + FENCE_TOLERANCE
    )
    return (
        # Safe to broadcast: two rows per feature.
        values.join(broadcast(quartiles), keys)
        .groupBy(*quartiles.columns)
        .agg(
            least(F.min(when(is_inlier, value)), q1).alias("lower_whisker"),
            greatest(F.max(when(is_inlier, value)), q3).alias("upper_whisker"),
            count_if(~is_inlier).alias("outliers"),
        )
        .select(
            *keys,
            "value_count",
            "lower_whisker",
            *QUARTILES,
            "upper_whisker",
            "outliers",
        )
    )


def histograms(features: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram per numeric feature, including empty bins. Constant features get one bin."""
    values = unpivot_finite_numeric(features, infer_feature_roles(features).numeric)
    summary_stats = materialise(compute_summary_statistics(values, ["feature"]))
    min_value = col("min_value")
    bin_no = col("bin_no")
    value_range = col("max_value") - min_value
    last_bin = when(value_range > 0, num_bins - 1).otherwise(0).cast("bigint")
    assigned_bin = least(
        floor(try_divide(num_bins * (col("value") - min_value), value_range)), last_bin
    )
    # Safe to broadcast: one row per feature.
    bin_counts = (
        values.join(broadcast(summary_stats), "feature")
        .groupBy("feature", assigned_bin.alias("bin_no"))
        .count()
    )
    return (
        summary_stats.withColumn("bin_no", explode(sequence(lit(0), last_bin)))
        .join(bin_counts, ["feature", "bin_no"], "left")
        .select(
            "feature",
            "bin_no",
            (min_value + bin_no * value_range / num_bins).alias("lower_edge"),
            (min_value + (bin_no + 1) * value_range / num_bins).alias("upper_edge"),
            coalesce("count", lit(0)).alias("users"),
            col("mean").alias("mean_value"),
            col("q2").alias("median_value"),
        )
    )


def density_curves(features: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each non-constant numeric feature.

    The density is evaluated on an evenly spaced grid, with the bandwidth chosen by Scott's rule.
    """
    values = unpivot_finite_numeric(features, infer_feature_roles(features).numeric)
    value = col("value")
    min_value = col("low")
    step = col("step")
    bandwidth = col("bandwidth")
    grid_params = materialise(
        values.groupBy("feature")
        .agg(
            count("*").alias("size"),
            F.min(value).alias("low"),
            ((F.max(value) - F.min(value)) / (num_points - 1)).alias("step"),
            (stddev_samp(value) * count("*") ** -0.2).alias("bandwidth"),
        )
        .filter((step > 0) & (bandwidth > 0))
    )
    x = min_value + col("point_no") * step
    first_point = greatest(
        floor((value - min_value - KERNEL_RADIUS * bandwidth) / step), lit(0)
    )
    last_point = least(
        ceil((value - min_value + KERNEL_RADIUS * bandwidth) / step),
        lit(num_points - 1),
    )
    scaled_distance = (x - value) / bandwidth
    # Each distinct value contributes only to grid points within the kernel radius.
    # Contributions are partially aggregated before the shuffle.
    kernel_sums = (
        values.groupBy("feature", "value")
        .count()
        .join(broadcast(grid_params), "feature")
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy("feature", "point_no")
        .agg(
            F.sum(col("count") * exp(-scaled_distance * scaled_distance / 2)).alias(
                "height"
            )
        )
    )
    density = col("height") / (col("size") * bandwidth * math.sqrt(2 * math.pi))
    return (
        grid_params.withColumn(
            "point_no", explode(sequence(lit(0).cast("bigint"), lit(num_points - 1)))
        )
        .join(kernel_sums, ["feature", "point_no"], "left")
        .select(
            *("feature", "point_no", x.alias("x"), bandwidth),
            when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )
    )


def compute_correlations(
    features: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of numeric features, using rows where both are finite."""
    numeric_cols = (
        infer_feature_roles(features).numeric if columns is None else list(columns)
    )
    a = col("a")
    b = col("b")
    left = col("left")
    right = col("right")
    # Only the partial aggregates for each column pair are shuffled. The outer explode prevents
    # Spark from inferring a filter on the whole row, which can take exponential time to plan.
    value_pairs = (
        features.select(
            transform(columns_to_array(numeric_cols, "double"), finite).alias("row")
        )
        .select("row", posexplode_outer("row").alias("left", "a"))
        .select(left, a, posexplode(F.slice("row", 1, left + 1)).alias("right", "b"))
        .filter(a.isNotNull() & b.isNotNull())
    )
    both_non_constant = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    lower_triangle = value_pairs.groupBy(left, right).agg(
        count("*").alias("pair_count"),
        when(
            both_non_constant, sign(coefficient) * least(F.abs(coefficient), lit(1.0))
        ).alias("correlation"),
    )
    feature_names = lit(numeric_cols).cast("array<string>")
    matrix_rows = features.sparkSession.range(1).select(
        posexplode(feature_names).alias("row", "feature_a")
    )
    return (
        matrix_rows.select("*", posexplode(feature_names).alias("column", "feature_b"))
        .withColumns(
            {"left": greatest("row", "column"), "right": least("row", "column")}
        )
        .join(lower_triangle, ["left", "right"], "left")
        .select(
            "feature_a",
            "feature_b",
            coalesce("pair_count", lit(0)).alias("pair_count"),
            "correlation",
        )
    )


def estimate_quartiles(features: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate each numeric feature's quartiles in one pass, with a relative rank error of at most ``rank_error``."""
    numeric_cols = infer_feature_roles(features).numeric
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    estimates = (
        unpivot_finite_numeric(features, numeric_cols)
        .groupBy("feature")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )
    return (
        create_feature_names_df(features.sparkSession, numeric_cols)
        .join(estimates, "feature", "left")
        .fillna({"value_count": 0})
    )
