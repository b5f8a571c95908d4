"""Class balancing by oversampling the minority class with synthetic rows (SMOTE: Chawla et al., 2002).

All public functions take a DataFrame with ``user_id``, ``churn`` and the feature array ``point``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
    zip_with,
)

from ebbwatch.ml.neighbours import NEIGHBOURS, nearest_neighbours
from ebbwatch.ml.splitting import SEED, ClassSizes, class_sizes
from ebbwatch.operators.ordering import with_row_numbers

_DOUBLE_BITS = 53


def _minority_class(class_counts: ClassSizes) -> int:
    return 0 if class_counts[0] < class_counts[1] else 1


def get_minority_rows(points: DataFrame) -> DataFrame:
    """Return the minority class rows, or the churners if both classes are the same size."""
    return points.filter(col("churn") == _minority_class(class_sizes(points)))


def generate_synthetic_rows(
    points: DataFrame, seed: int = SEED, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes, numbered by ``synthetic_no``.

    Each row is interpolated by a random fraction, ``step``, between a random minority row, ``base_id``, and one of
    its nearest neighbours. Random values are hashes of the row number, so task retries are deterministic.
    The result is empty if the minority class has fewer than two rows.
    """
    class_counts = class_sizes(points)
    minority_label = _minority_class(class_counts)
    minority_count = min(class_counts)
    synthetic_count = max(class_counts) - minority_count if minority_count > 1 else 0
    minority_df = points.filter(col("churn") == minority_label).select(
        "user_id", "point"
    )

    def sample_uniform(salt: str) -> Column:
        return (
            shiftrightunsigned(xxhash64(lit(salt), lit(seed), "id"), 64 - _DOUBLE_BITS)
            / 2**_DOUBLE_BITS
        )

    samples = points.sparkSession.range(1, synthetic_count + 1).select(
        col("id").alias("synthetic_no"),
        (floor(sample_uniform("base") * minority_count) + 1).alias("row_no"),
        (
            floor(sample_uniform("neighbour") * min(num_neighbours, minority_count - 1))
            + 1
        ).alias("place"),
        sample_uniform("step").alias("step"),
    )
    neighbour_points = minority_df.toDF("neighbour_id", "end")
    return (
        samples.join(
            with_row_numbers(minority_df.select("user_id"), ["user_id"]), "row_no"
        )
        .join(
            nearest_neighbours(minority_df, num_neighbours, exact=False, seed=seed),
            ["user_id", "place"],
        )
        .join(minority_df, "user_id")
        .join(neighbour_points, "neighbour_id")
        .select(
            "synthetic_no",
            lit(minority_label).cast("bigint").alias("churn"),
            col("user_id").alias("base_id"),
            *("neighbour_id", "step"),
            zip_with(
                "point", "end", lambda start, end: start + col("step") * (end - start)
            ).alias("point"),
        )
    )


def oversample_minority(points: DataFrame, seed: int = SEED) -> DataFrame:
    """Append the output of ``generate_synthetic_rows`` to the unchanged input rows.

    Original rows have a null ``synthetic_no``, and synthetic rows have a null ``user_id``.
    """
    return points.unionByName(
        generate_synthetic_rows(points, seed), allowMissingColumns=True
    )
