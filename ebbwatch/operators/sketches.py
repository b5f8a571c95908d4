"""Approximate distinct counts in bounded memory. Only Theta sketches are shuffled, never the raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from ebbwatch.operators.columns import name_at_index, quoted
from ebbwatch.operators.features import diversity_ratio, is_play

# A sketch retains the 2^14 smallest hashes. It is exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14


def _distinct_count_sketch(column_name: str) -> Column:
    """Return an aggregate expression that builds a Theta sketch of the column's non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return theta_sketch_agg(
        when(isnotnull(quoted(column_name)), xxhash64(quoted(column_name))), SKETCH_BITS
    )


def estimate_distinct_content(
    events: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Compute each user's exact ``plays``, approximate distinct song and artist counts, and diversity ratio."""
    estimates = [
        theta_sketch_estimate(_distinct_count_sketch(name)).alias(f"unique_{name}s")
        for name in ("song", "artist")
    ]
    user_stats = events.groupBy(*keys).agg(
        count_if(is_play()).alias("plays"), *estimates
    )
    return user_stats.withColumn("diversity_ratio", diversity_ratio())


def estimate_profile(table: DataFrame, period_col: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column, per period and for 'all' periods.

    ``period_col`` itself is not profiled. Overall estimates merge the per-period sketches, so the table is read once.
    """
    column_names = [name for name in table.columns if name != period_col]
    agg_exprs = [
        struct(
            count_if(isnull(quoted(name))).alias("nulls"),
            _distinct_count_sketch(name).alias("sketch"),
        )
        for name in column_names
    ]
    period_stats = (
        table.groupBy(period_col)
        .agg(count("*").alias("rows"), array(*agg_exprs).alias("columns"))
        .select(period_col, "rows", posexplode("columns").alias("position", "column"))
        .select(period_col, "rows", "position", "column.*")
    )
    return (
        period_stats.withColumn(period_col, explode(array(period_col, lit("all"))))
        .groupBy(
            period_col, name_at_index(column_names, "position").alias("column_name")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_count"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
    )
