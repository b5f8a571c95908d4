"""Feature role inference, and unpivot helpers that let a single aggregation cover all columns of a table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, posexplode
from pyspark.sql.types import BooleanType, NumericType, StringType

from ebbwatch.functions.numbers import finite
from ebbwatch.sources.tables import create_small_df

ID_COLUMNS = ("request_id", "user_id", "copy_no", "synthetic_no")
# ID, label and split columns are never used as features.
NON_FEATURE_COLUMNS = frozenset({*ID_COLUMNS, "churn", "split", "fold"})


class Roles(NamedTuple):
    """Categorical and numeric feature column names, each in schema order."""

    text: list[str]
    numeric: list[str]

    def extended(self, other: "Roles") -> "Roles":
        """Return these roles with any new features from ``other`` appended, matching names case-insensitively."""
        existing = {name.lower() for name in self.text + self.numeric}
        return Roles(
            *(
                left + [name for name in right if name.lower() not in existing]
                for left, right in zip(self, other)
            )
        )


def infer_feature_roles(df: DataFrame) -> Roles:
    """Classify strings as categorical, and numbers and booleans as numeric. Skip IDs, labels and other types."""
    fields = [field for field in df.schema if field.name not in NON_FEATURE_COLUMNS]
    return Roles(
        text=[field.name for field in fields if isinstance(field.dataType, StringType)],
        numeric=[
            field.name
            for field in fields
            if isinstance(field.dataType, NumericType | BooleanType)
        ],
    )


def get_id_columns(df: DataFrame) -> list[str]:
    """Return the columns that form the key of a feature table."""
    return [name for name in ID_COLUMNS if name in df.columns]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def name_at_index(names: Sequence[str], index_col: str) -> Column:
    """Look up the element of ``names`` at the index stored in ``index_col``."""
    return get(lit(list(names)).cast("array<string>"), index_col)


def create_feature_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create one ``feature`` row per name, for joins that must retain features with no values."""
    return create_small_df(
        spark, ({"feature": name} for name in names), {"feature": "string"}
    )


def columns_to_array(columns: Sequence[str], data_type: str) -> Column:
    """Cast ``columns`` to ``data_type`` and combine them into an array."""
    cast_exprs = ", ".join(f"cast({quoted(name)} as {data_type})" for name in columns)
    return expr(f"cast(array({cast_exprs}) as array<{data_type}>)")


def _unpivot(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str]
) -> DataFrame:
    exploded_df = df.select(
        *keep,
        posexplode(columns_to_array(columns, data_type)).alias("_position", "value"),
    )
    return exploded_df.select(
        *keep, name_at_index(columns, "_position").alias("feature"), "value"
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value``, replacing non-finite values with null."""
    return _unpivot(df, columns, "double", keep).withColumn(
        "value", finite(col("value"))
    )


def unpivot_finite_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value``, dropping null and non-finite values."""
    return unpivot_numeric(df, columns, keep).filter(col("value").isNotNull())


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``category``, retaining nulls."""
    return _unpivot(df, columns, "string", keep).withColumnRenamed("value", "category")
