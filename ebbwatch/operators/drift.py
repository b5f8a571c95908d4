"""Drift detection: Kolmogorov-Smirnov (KS) for numeric features, population stability index (PSI) for categorical.

The current data can be split into periods. Every period is compared with the same baseline,
which is read and aggregated once regardless of the number of periods.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    least,
    lit,
    ln,
    max_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from ebbwatch.functions.ks_test import ks_p_value
from ebbwatch.functions.numbers import parse_double, ratio_or_zero
from ebbwatch.operators.columns import (
    infer_feature_roles,
    name_at_index,
    create_feature_names_df,
    unpivot_numeric,
    unpivot_finite_numeric,
    quoted,
    unpivot_categorical,
    columns_to_array,
)
from ebbwatch.operators.distributions import quantile_sketch
from ebbwatch.operators.ordering import with_running_totals
from ebbwatch.operators.predictions import MIN_PARSE_RATE
from ebbwatch.sources.storage import materialise

MISSING_CATEGORY = "__NA__"
PSI_EPSILON = 1e-6
MIN_ROWS = 2
WINDOW_DAYS = 7
MIN_DRIFTED_FEATURES = 3
# Tolerances for floating-point error caused by summation order: absolute, or relative for large values.
ABSOLUTE_NOISE, RELATIVE_NOISE = 1e-12, 1e-14


@dataclass(frozen=True)
class DriftThresholds:
    """Drift thresholds: KS >= ``ks`` with p < ``p_value`` for numeric features, PSI >= ``psi`` for categorical."""

    ks: float = 0.2
    p_value: float = 0.05
    psi: float = 0.25


def _count_by_sample(
    baseline_df: DataFrame, current_df: DataFrame, value_col: str
) -> DataFrame:
    combined_df = baseline_df.withColumn("is_current", lit(False)).unionByName(
        current_df.withColumn("is_current", lit(True))
    )
    return combined_df.groupBy("feature", value_col).agg(
        count_if(~col("is_current")).alias("baseline"),
        count_if("is_current").alias("current"),
    )


def _scaled_cdf_difference(baseline_rank: Column, current_rank: Column) -> Column:
    """Return the absolute CDF difference times both sample sizes: a whole number, so thresholds compare exactly."""
    baseline_size = col("baseline_total").cast("double")
    current_size = col("current_total").cast("double")
    return F.abs(baseline_rank * current_size - current_rank * baseline_size)


def _aggregate_ks_statistic(
    cumulative_df: DataFrame, keys: Sequence[str], cdf_diff: Column
) -> DataFrame:
    n = F.max("baseline_total")
    m = F.max("current_total")
    statistic = when(
        (n >= MIN_ROWS) & (m >= MIN_ROWS), F.max(cdf_diff) / (n.cast("double") * m)
    )
    return cumulative_df.groupBy(*keys).agg(
        n.alias("baseline_count"), m.alias("current_count"), statistic.alias("ks_stat")
    )


def _with_p_value(ks_df: DataFrame, min_statistic: float = 0.0) -> DataFrame:
    statistic = when(col("ks_stat") >= min_statistic, col("ks_stat"))
    return ks_df.withColumn(
        "p_value", ks_p_value(statistic, col("baseline_count"), col("current_count"))
    )


def _compute_tolerant_cdf_difference(counts_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return running totals and the scaled CDF difference, comparing each sample with the other shifted down.

    The shift is the noise tolerance. Unlike rounding, it never splits close values at a boundary or merges distinct ones.
    """
    value = col("value")
    sample_cols = ["baseline", "current"]
    shifted_value = value - greatest(F.abs(value) * RELATIVE_NOISE, lit(ABSOLUTE_NOISE))
    original = struct(value, lit(True), *sample_cols, *[lit(0).cast("bigint")] * 2)
    shifted = struct(
        shifted_value, lit(False), *[lit(0).cast("bigint")] * 2, *sample_cols
    )
    count_cols = [*sample_cols, "baseline_early", "current_early"]
    entry_schema = f"struct<value: double, on_time: boolean, {', '.join(f'{name}: bigint' for name in count_cols)}>"
    entries_df = counts_df.select(
        "feature",
        inline(array(original.cast(entry_schema), shifted.cast(entry_schema))),
    )
    n = col("baseline_total").cast("double")
    m = col("current_total").cast("double")
    one_sided_diffs = (
        col("baseline_so_far") * m - col("current_early_so_far") * n,
        col("current_so_far") * n - col("baseline_early_so_far") * m,
    )
    return with_running_totals(
        entries_df, ["feature"], ["value", "on_time", *count_cols], count_cols
    ), greatest(*one_sided_diffs)


def run_ks_tests(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    ignore_noise: bool = False,
) -> DataFrame:
    """Compute sample sizes, exact ``ks_stat`` and ``p_value`` per feature; both results are null for samples under two.

    With ``ignore_noise``, values that differ only by floating-point error are treated as equal.
    """
    counts_df = _count_by_sample(
        unpivot_finite_numeric(baseline_df, features),
        unpivot_finite_numeric(current_df, features),
        "value",
    )
    if ignore_noise:
        cumulative_df, cdf_diff = _compute_tolerant_cdf_difference(counts_df)
    else:
        cumulative_df = with_running_totals(
            counts_df, ["feature"], ["value"], ["baseline", "current"]
        )
        cdf_diff = _scaled_cdf_difference(col("baseline_so_far"), col("current_so_far"))
    ks_df = _aggregate_ks_statistic(cumulative_df, ["feature"], cdf_diff)
    all_features_df = create_feature_names_df(baseline_df.sparkSession, features).join(
        ks_df, "feature", "left"
    )
    return _with_p_value(
        all_features_df.fillna({"baseline_count": 0, "current_count": 0})
    )


def compute_ks_by_period(
    baseline_values_df: DataFrame, period_counts_df: DataFrame, period_col: str
) -> DataFrame:
    """Compute the exact ``ks_stat`` per period and feature from the period's ``current`` count of each ``value``.

    The maximum CDF difference occurs at, or just before, one of the period's own values. Baseline ranks are
    therefore only needed at those values, which avoids replicating the baseline for each period.
    """
    counts_df = _count_by_sample(
        baseline_values_df, period_counts_df.select("feature", "value"), "value"
    )
    ranks_df = (
        with_running_totals(counts_df, ["feature"], ["value"], ["baseline"])
        .filter(col("current") > 0)
        .drop("current")
    )
    cumulative_df = with_running_totals(
        period_counts_df, [period_col, "feature"], ["value"], ["current"]
    ).join(ranks_df, ["feature", "value"])
    baseline_rank = col("baseline_so_far")
    current_rank = col("current_so_far")
    diff_before = _scaled_cdf_difference(
        baseline_rank - col("baseline"), current_rank - col("current")
    )
    return _aggregate_ks_statistic(
        cumulative_df,
        [period_col, "feature"],
        greatest(diff_before, _scaled_cdf_difference(baseline_rank, current_rank)),
    )


def estimate_ks_by_period(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    period_col: str,
    num_quantiles: int = 250,
) -> DataFrame:
    """Estimate KS per period and feature to within ``1.4 / num_quantiles``, using quantile sketches to avoid a sort."""
    keys = [period_col, "feature"]

    def build_sketches(df: DataFrame, sample_name: str, keep: list[str]) -> DataFrame:
        grouped = unpivot_numeric(df, features, keep).groupBy(*keep, "feature")
        return grouped.agg(
            count("value").alias(f"{sample_name}_count"),
            quantile_sketch(col("value"), num_quantiles).alias(sample_name),
        )

    # Safe to broadcast: the baseline has one sketch per feature.
    baseline_sketches_df = broadcast(build_sketches(baseline_df, "baseline", []))
    sketches_df = (
        build_sketches(current_df, "current", [period_col])
        .join(baseline_sketches_df, "feature", "left")
        .fillna({"baseline_count": 0})
    )
    count_cols = ["baseline_count", "current_count"]
    quantiles_df = sketches_df.select(
        *keys,
        *count_cols,
        posexplode_outer(concat("baseline", "current")).alias("at", "value"),
    )
    # Each window partition holds just two sketches. The range frame includes all equal values, which handles ties.
    cdf_diff = F.sum(when(col("at") < num_quantiles, 1).otherwise(-1)).over(
        Window.partitionBy(*keys).orderBy("value")
    )
    estimate = when(
        least(*count_cols) >= MIN_ROWS, F.max(F.abs("lead")) / num_quantiles
    )
    return (
        quantiles_df.withColumn("lead", cdf_diff)
        .groupBy(*keys, *count_cols)
        .agg(estimate.alias("ks_estimate"))
    )


def categories(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` into ``feature`` and ``category``, treating null as its own category."""
    return unpivot_categorical(df, features, keep).fillna(
        {"category": MISSING_CATEGORY}
    )


def _psi_term(baseline_share: Column, current_share: Column) -> Column:
    return (baseline_share - current_share) * ln(
        (baseline_share + PSI_EPSILON) / (current_share + PSI_EPSILON)
    )


def compute_psi_contributions(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute counts, PSI ``contribution`` and the feature's total ``psi`` for each category in either sample."""
    counts_df = materialise(
        _count_by_sample(
            categories(baseline_df, features),
            categories(current_df, features),
            "category",
        )
    )
    # Both broadcast tables have one row per feature.
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("baseline").alias("n"), F.sum("current").alias("m")
    )
    term = _psi_term(
        ratio_or_zero(col("baseline"), col("n")),
        ratio_or_zero(col("current"), col("m")),
    )
    terms_df = counts_df.join(broadcast(totals_df), "feature").select(
        "feature",
        "category",
        col("baseline").alias("baseline_count"),
        col("current").alias("current_count"),
        term.alias("contribution"),
    )
    return terms_df.join(
        broadcast(terms_df.groupBy("feature").agg(F.sum("contribution").alias("psi"))),
        "feature",
    )


def compute_category_shares(
    baseline_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute ``baseline_share`` per feature and category, and materialise the result for reuse."""
    share = col("count") / baseline_df.select(count("*")).scalar()
    counts_df = categories(baseline_df, features).groupBy("feature", "category").count()
    return materialise(
        counts_df.select("feature", "category", share.alias("baseline_share"))
    )


def compute_psi_by_period(
    shares_df: DataFrame, period_counts_df: DataFrame, period_col: str
) -> DataFrame:
    """Compute ``current_rows`` and ``psi`` per period and feature from the ``current`` count of each category.

    No rows are generated for baseline categories absent from a period. Their contribution is what all
    categories would contribute if absent, minus the portion from those that are present.
    """
    keys = [period_col, "feature"]
    share = col("baseline_share")
    psi_if_absent = coalesce(F.sum(_psi_term(share, lit(0.0))), lit(0.0))
    baseline_totals_df = shares_df.groupBy("feature").agg(
        count(share).alias("known"), psi_if_absent.alias("all_absent")
    )
    period_totals_df = period_counts_df.groupBy(*keys).agg(
        F.sum("current").alias("current_rows")
    )
    term = _psi_term(coalesce(share, lit(0.0)), col("current") / col("current_rows"))
    present_df = (
        period_counts_df.join(period_totals_df, keys)
        .join(shares_df, ["feature", "category"], "left")
        .groupBy(*keys, "current_rows")
        .agg(
            F.sum(term).alias("present"),
            count(share).alias("met"),
            psi_if_absent.alias("met_absent"),
        )
    )
    absent_contribution = when(
        col("met") < col("known"), col("all_absent") - col("met_absent")
    )
    psi = col("present") + greatest(absent_contribution, lit(0.0))
    return present_df.join(broadcast(baseline_totals_df), "feature", "left").select(
        *keys, "current_rows", psi.alias("psi")
    )


def explode_window_end_dates(day: Column, window_days: int = WINDOW_DAYS) -> Column:
    """Explode ``day`` into the end dates of all sliding windows that contain it."""
    return explode(array(*(date_add(day, offset) for offset in range(window_days))))


def drift_status(has_drifted: Column) -> Column:
    """Map ``has_drifted`` to 'drift' or 'ok'. Null, meaning the test could not be run, maps to 'ok'."""
    return when(has_drifted, "drift").otherwise("ok")


def _combine_drift_results(
    ks_df: DataFrame,
    psi_df: DataFrame,
    keys: Sequence[str],
    thresholds: DriftThresholds,
) -> DataFrame:
    statistic = col("ks_stat")
    p_value = col("p_value")
    psi = col("psi")
    ks_status = drift_status(
        (statistic >= thresholds.ks) & (p_value < thresholds.p_value)
    )
    numeric_df = ks_df.select(
        *keys, lit("numeric"), lit("KS"), statistic, p_value, ks_status
    )
    categorical_df = psi_df.select(
        *keys,
        lit("categorical"),
        lit("PSI"),
        psi,
        lit(None),
        drift_status(psi >= thresholds.psi),
    )
    return numeric_df.union(categorical_df).toDF(
        *keys, "type", "metric", "value", "p_value", "status"
    )


def build_drift_report(
    baseline_df: DataFrame,
    current_df: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
    ignore_noise: bool = False,
) -> DataFrame:
    """Report drift for each feature present in both tables. The baseline column type determines the test."""
    common_cols = [
        quoted(name) for name in baseline_df.columns if name in current_df.columns
    ]
    categorical_cols, numeric_cols = infer_feature_roles(
        baseline_df.select(*common_cols)
    )
    if not categorical_cols and not numeric_cols:
        raise ValueError("The baseline and the current rows share no feature")
    psi_df = (
        compute_psi_contributions(baseline_df, current_df, categorical_cols)
        .select("feature", "psi")
        .distinct()
    )
    all_psi_df = (
        create_feature_names_df(baseline_df.sparkSession, categorical_cols)
        .join(psi_df, "feature", "left")
        .fillna({"psi": 0.0})
    )
    return _combine_drift_results(
        run_ks_tests(baseline_df, current_df, numeric_cols, ignore_noise),
        all_psi_df,
        ["feature"],
        thresholds,
    )


def build_untyped_drift_report(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Run ``build_drift_report`` on arbitrarily named features whose numbers may be stored as strings.

    A string column is numeric if more than ``MIN_PARSE_RATE`` of all baseline rows parse; other values become null.
    """
    dtypes = dict(baseline_df.dtypes)
    strings_df = unpivot_categorical(
        baseline_df, [name for name in features if dtypes[name] == "string"]
    )
    parse_rates_df = strings_df.groupBy("feature").agg(
        (count(parse_double(col("category"))) / count("*")).alias("rate")
    )
    numeric_cols = [
        row.feature
        for row in parse_rates_df.filter(col("rate") > MIN_PARSE_RATE).collect()
    ]
    names = [*numeric_cols, *(name for name in features if name not in numeric_cols)]

    def cast_features(df: DataFrame) -> DataFrame:
        other_cols = [
            col(quoted(name)).alias(str(i))
            for i, name in enumerate(names)
            if i >= len(numeric_cols)
        ]
        parsed_df = df.select(
            transform(columns_to_array(numeric_cols, "string"), parse_double).alias(
                "numbers"
            ),
            *other_cols,
        )
        parsed_cols = {str(i): col("numbers")[i] for i in range(len(numeric_cols))}
        return materialise(parsed_df.withColumns(parsed_cols).drop("numbers"))

    report_df = build_drift_report(
        cast_features(baseline_df), cast_features(current_df), thresholds
    ).withColumn("feature", col("feature").cast("int"))
    return report_df.withColumn("feature", name_at_index(names, "feature"))


def build_rolling_drift_reports(
    baseline_df: DataFrame,
    current_df: DataFrame,
    report_days_df: DataFrame,
    window_days: int = WINDOW_DAYS,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Build a drift report per ``report_day`` from current rows whose ``day`` is in the window ending on that date.

    Rows are pre-aggregated by day and value, so only the counts are replicated across windows.
    """
    categorical_cols, numeric_cols = infer_feature_roles(baseline_df)
    current_df, report_days_df, keys = (
        materialise(current_df),
        materialise(report_days_df),
        ["report_day", "feature"],
    )

    def count_by_window(df: DataFrame, *columns: str) -> DataFrame:
        daily_df = (
            df.groupBy("day", *columns)
            .count()
            .withColumn("report_day", explode_window_end_dates(col("day"), window_days))
        )
        # Safe to broadcast: at most one row per calendar day.
        filtered_df = daily_df.join(
            broadcast(report_days_df), "report_day", "left_semi"
        )
        return filtered_df.groupBy("report_day", *columns).agg(
            F.sum("count").alias("current")
        )

    value_counts_df = count_by_window(
        unpivot_finite_numeric(current_df, numeric_cols, ["day"]), "feature", "value"
    )
    category_counts_df = count_by_window(
        categories(current_df, categorical_cols, ["day"]), "feature", "category"
    )
    ks_df = compute_ks_by_period(
        unpivot_finite_numeric(baseline_df, numeric_cols), value_counts_df, "report_day"
    )
    psi_df = compute_psi_by_period(
        compute_category_shares(baseline_df, categorical_cols),
        category_counts_df,
        "report_day",
    )
    results_df = _combine_drift_results(
        _with_p_value(ks_df, thresholds.ks), psi_df, keys, thresholds
    ).select(*keys, "value", "status")
    return (
        count_by_window(current_df)
        .filter(col("current") >= MIN_ROWS)
        .withColumn("feature", explode(lit([*categorical_cols, *numeric_cols])))
        .select("report_day", "feature", col("current").alias("current_rows"))
        .withColumn(
            "metric", when(col("feature").isin(categorical_cols), "PSI").otherwise("KS")
        )
        .join(results_df, keys, "left")
        .fillna({"status": "ok"})
    )


def count_drifted_features(reports_df: DataFrame) -> DataFrame:
    """Count each report's features and how many drifted, overall and by type."""
    has_drifted = col("status") == "drift"
    return reports_df.groupBy("report_ts").agg(
        count("*").alias("feature_count"),
        count_if(has_drifted).alias("drifted"),
        count_if(has_drifted & (col("type") == "numeric")).alias("drifted_numeric"),
        count_if(has_drifted & (col("type") == "categorical")).alias(
            "drifted_categorical"
        ),
    )


def evaluate_retrain_trigger(
    reports_df: DataFrame, min_drifted: int = MIN_DRIFTED_FEATURES
) -> DataFrame:
    """Return one row with the latest report's timestamp, its drifted feature count and whether to retrain."""
    drifted_count = coalesce(max_by("drifted", "report_ts"), lit(0))
    return count_drifted_features(reports_df).agg(
        F.max("report_ts").alias("report_ts"),
        drifted_count.alias("drifted"),
        (drifted_count >= min_drifted).alias("should_retrain"),
    )
