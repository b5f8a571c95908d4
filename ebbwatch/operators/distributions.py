"""Exact quartiles and moments for groups of any size.

Spark's ``percentile`` collects a group's values in one task, and a full sort would shuffle them all. Instead, a
quantile sketch first brackets each quartile between two bounds. Only the values inside the brackets, about 1%,
are then ranked; the rest are just counted.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    min_by,
    percentile_approx,
    raise_error,
    stddev_samp,
    when,
)

from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
_SKETCH_ACCURACY = 2000
# Each bracket extends three times the sketch's rank error on either side. For groups of at least the size below,
# this leaves a margin of four or more values after the error, covering both neighbours of an interpolated quartile.
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY
_MIN_BRACKETED_GROUP_SIZE = 2 * _SKETCH_ACCURACY


def _compute_stats_and_brackets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, moments, min and max per group, plus the bracket bounds (``edges``) for large groups."""
    min_value = F.min("value")
    max_value = F.max("value")
    count = F.count("*")
    probabilities = [
        quantile + sign * _BRACKET_MARGIN
        for quantile in QUARTILES.values()
        for sign in (-1, 1)
    ]
    edges = percentile_approx("value", probabilities, _SKETCH_ACCURACY)
    # Constant groups must get an exact mean and zero standard deviation, regardless of floating-point rounding.
    return values_df.groupBy(*keys).agg(
        count.alias("value_count"),
        when(min_value == max_value, min_value).otherwise(avg("value")).alias("mean"),
        when((min_value == max_value) & (count > 1), 0.0)
        .otherwise(stddev_samp("value"))
        .alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        when(count >= _MIN_BRACKETED_GROUP_SIZE, edges).alias("edges"),
    )


def _value_at_rank(rank: Column) -> Column:
    value = min_by("value", when(col("count_so_far") > rank, col("count_so_far")))
    return coalesce(value, raise_error("A quartile lies outside its bracket"))


def _interpolate_quantile(quantile: float) -> Column:
    position = (col("count_total") - 1) * quantile
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def compute_summary_statistics(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and interpolated quartiles per group.

    ``value`` must be finite. ``values_df`` is read twice, so materialise it first if it is expensive to compute.
    """
    keys = list(keys)
    value = col("value")
    edges = col("edges")
    stats_df = broadcast_if_small(_compute_stats_and_brackets(values_df, keys))
    brackets = [
        (value >= edges[2 * i], value > edges[2 * i + 1]) for i in range(len(QUARTILES))
    ]
    # The edges split each group into buckets. Each bucket outside the brackets is aggregated into a single row.
    bucket = sum(
        ge_lower.cast("int") + gt_upper.cast("int") for ge_lower, gt_upper in brackets
    )
    is_bracketed = reduce(
        or_, (ge_lower & ~gt_upper for ge_lower, gt_upper in brackets), edges.isNull()
    )
    counts_df = (
        values_df.join(stats_df.select(*keys, "edges"), keys)
        .groupBy(*keys, bucket.alias("zone"), when(is_bracketed, value).alias("value"))
        .count()
    )
    ranked_df = with_running_totals(counts_df, keys, ["zone", "value"], ["count"])
    quartiles_df = ranked_df.groupBy(*keys).agg(
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        )
    )
    stat_cols = ["value_count", "mean", "std", "min_value", *QUARTILES, "max_value"]
    return quartiles_df.join(stats_df, keys).select(*keys, *stat_cols)


def quantile_sketch(value: Column, num_quantiles: int) -> Column:
    """Aggregate ``value`` into ``num_quantiles`` evenly spaced quantiles, in one pass with bounded memory.

    Their empirical CDF is within ``0.7 / num_quantiles`` of the true CDF
    everywhere, even with ties.
    """
    probabilities = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    return percentile_approx(value, expr(f"array({probabilities})"), 5 * num_quantiles)
