"""Pipeline stages that encode categorical string features as zero-based indices, in sorted order per feature.

A small vocabulary is kept in memory in a standard ``StringIndexerModel``. A large one is kept as a lookup table,
which is joined to produce the same indices and saved alongside the model.
"""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.ml import Transformer
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit

from ebbwatch.operators.ordering import with_row_numbers
from ebbwatch.sources.tables import create_small_df

HELD_BYTES = 8 * 1024 * 1024
# Overhead per in-memory category, excluding the string itself.
ENTRY_BYTES = 64
# MLlib rejects an empty category name, so every category gets this prefix.
MARK = "="


def text_columns(count: int) -> list[str]:
    """Return the stage's input column names. These columns hold categories prefixed with ``MARK``."""
    return [f"_text_{i}" for i in range(count)]


def code_columns(count: int) -> list[str]:
    """Return the stage's output column names. Unseen and null values share one extra index after the last category."""
    return [f"_code_{i}" for i in range(count)]


def held_categories(categories: DataFrame, sizes: Sequence[int]) -> StringIndexerModel:
    """Fit an in-memory indexer on ``position`` and ``category`` rows, which must be small enough to collect."""
    vocabulary = [[] for _ in sizes]
    input_cols = text_columns(len(sizes))
    for position, category in categories.collect():
        vocabulary[position].append(MARK + category)
    rows = (dict(zip(input_cols, row)) for row in zip_longest(*vocabulary))
    indexer = StringIndexer(
        inputCols=input_cols,
        outputCols=code_columns(len(sizes)),
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    return indexer.fit(
        create_small_df(
            categories.sparkSession, rows, dict.fromkeys(input_cols, "string")
        )
    )


class _CodeTableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"sizes": self.instance.sizes}
        )
        self.instance.codes.write.parquet(f"{path}/codes")


class JoinedCategories(Transformer, MLReadable, MLWritable):
    """A join-based indexer for vocabularies of any size.

    The ``codes`` lookup table maps ``position`` and prefixed ``category`` to ``code``.
    """

    def __init__(self, codes: DataFrame, sizes: Sequence[int]) -> None:
        super().__init__()
        self.codes, self.sizes = codes, list(sizes)

    @classmethod
    def of(cls, categories: DataFrame, sizes: Sequence[int]) -> "JoinedCategories":
        """Build an indexer from ``position`` and ``category`` rows. ``sizes`` is the category count per position."""
        first_row = get(
            lit([1 + sum(sizes[:i]) for i in range(len(sizes))]), "position"
        )
        code = (col("row_no") - first_row).cast("double")
        prefixed = concat(lit(MARK), "category")
        numbered_df = with_row_numbers(categories, ["position", "category"])
        return cls(
            numbered_df.select(
                "position", prefixed.alias("category"), code.alias("code")
            ),
            sizes,
        )

    @classmethod
    def load(cls, path: str) -> "JoinedCategories":
        spark = SparkSession.active()
        return cls(
            spark.read.parquet(f"{path}/codes"),
            DefaultParamsReader.loadMetadata(path, spark)["sizes"],
        )

    def write(self) -> DefaultParamsWriter:
        return _CodeTableWriter(self)

    def _transform(self, df: DataFrame) -> DataFrame:
        count = len(self.sizes)
        for position, (text_col, code_col, size) in enumerate(
            zip(text_columns(count), code_columns(count), self.sizes)
        ):
            lookup_df = (
                self.codes.filter(col("position") == position)
                .select("category", "code")
                .toDF(text_col, code_col)
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            df = (
                df.join(lookup_df, text_col, "left")
                .fillna({code_col: float(size)})
                .withMetadata(code_col, metadata)
            )
        return df
