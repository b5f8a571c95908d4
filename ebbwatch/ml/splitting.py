"""Stratified train/test splits, cross-validation folds, sampling and class weights."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, count_if, lit, when, xxhash64

from ebbwatch.operators.columns import quoted, get_id_columns
from ebbwatch.operators.ordering import with_row_numbers

SEED = 42
TEST_FRACTION = 0.2

ClassSizes = tuple[int, int]


def class_sizes(df: DataFrame) -> ClassSizes:
    """Return the row counts for ``churn`` 0 and 1."""
    return tuple(df.agg(*(count_if(col("churn") == label) for label in (0, 1))).first())


def holdout_sizes(sizes: ClassSizes, fraction: float | Fraction) -> ClassSizes:
    """Return test row counts per class: ``fraction`` of all rows, rounded up and allocated by largest remainder."""
    if not 0 < fraction < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {fraction}")
    total = math.ceil(Fraction(str(fraction)) * sum(sizes))
    retained = math.floor(Fraction(total * sizes[0], sum(sizes) or 1) + Fraction(1, 2))
    return retained, total - retained


def value_by_class(retained_value: float, churned_value: float) -> Column:
    """Return ``churned_value`` where ``churn`` is 1 and ``retained_value`` otherwise."""
    return when(col("churn") == 1, churned_value).otherwise(retained_value)


def _with_random_rank(
    df: DataFrame, seed: int, salt: str
) -> tuple[DataFrame, ClassSizes]:
    """Add a zero-based ``_rank`` within each class. The order depends only on the IDs, seed and salt."""
    id_cols = get_id_columns(df)
    numbered_df = with_row_numbers(
        df, ["churn", xxhash64(lit(salt), lit(seed), *id_cols), *id_cols]
    )
    sizes = class_sizes(numbered_df)
    rank = col("row_no") - value_by_class(1, sizes[0] + 1)
    return numbered_df.select(*map(quoted, df.columns), rank.alias("_rank")), sizes


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact stratification. The result is materialised and cheap to reuse."""
    ranked_df, sizes = _with_random_rank(df, seed, "split")
    is_test = col("_rank") < value_by_class(*holdout_sizes(sizes, test_fraction))
    return ranked_df.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "_rank"
    )


def stratified_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a class, fold sizes differ by at most one."""
    ranked_df, sizes = _with_random_rank(df, seed, "fold")
    return ranked_df.withColumn(
        "fold", call_function("div", col("_rank") * num_folds, value_by_class(*sizes))
    ).drop("_rank")


def stratified_sample(
    df: DataFrame, sizes: ClassSizes, sample_sizes: ClassSizes, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_sizes`` rows from classes of ``sizes`` rows, ordering by a hash of the IDs and seed."""
    id_cols = get_id_columns(df)
    random_key = xxhash64(lit("sample"), lit(seed), *id_cols) / 2.0**64 + 0.5

    def sample_class(label: int) -> DataFrame:
        # Prefilter to keep the sort small. A margin of ten standard deviations avoids dropping any required row.
        cutoff = (sample_sizes[label] + 10 * math.sqrt(sample_sizes[label]) + 50) / max(
            sizes[label], 1
        )
        return (
            df.filter((col("churn") == label) & (random_key <= cutoff))
            .orderBy(random_key, *id_cols)
            .limit(sample_sizes[label])
        )

    return sample_class(0).union(sample_class(1))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, 'train' or 'test'."""
    return df.filter(col("split") == split)


def equal_weights(sizes: ClassSizes) -> tuple[float, float]:
    """Return a weight of 1 for both classes."""
    return 1.0, 1.0


def balanced_weights(sizes: ClassSizes) -> tuple[float, float]:
    """Return class weights that give each class a total weight of half the row count."""
    return tuple(sum(sizes) / (2 * size) if size else 0.0 for size in sizes)


def positive_weights(sizes: ClassSizes) -> tuple[float, float]:
    """Return class weights that scale churned users to the same total weight as retained users."""
    return 1.0, sizes[0] / sizes[1] if sizes[1] else 0.0


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add the ``balanced_weight`` and ``positive_weight`` columns."""
    sizes = class_sizes(df)
    return df.withColumns(
        {
            "balanced_weight": value_by_class(*balanced_weights(sizes)),
            "positive_weight": value_by_class(*positive_weights(sizes)),
        }
    )
