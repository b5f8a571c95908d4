"""Convert a fitted encoding to MLlib stages. Saved models run on stock Spark unless cardinality is very high."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, octet_length

from ebbwatch.ml import categories
from ebbwatch.operators.columns import quoted
from ebbwatch.operators.preprocessing import Encoding


@dataclass(frozen=True)
class Inputs:
    """Fitted preprocessing ``stages`` that add the feature vector ``column``."""

    stages: list[Transformer]
    list_names: Callable[[], list[str]]
    column: str = "_inputs"
    most_categories: int = 2

    @cached_property
    def names(self) -> list[str]:
        """Feature names in vector order. Computed lazily, as reports need them but fitting and scoring don't."""
        return self.list_names()

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Add the feature vector column."""
        return PipelineModel(self.stages).transform(features_df)

    def points(
        self, features_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the feature vector as the array column ``point``."""
        return self.transform(features_df).select(
            *passthrough_cols, vector_to_array(self.column).alias("point")
        )

    def only(self, indices: Sequence[int]) -> "Inputs":
        """Return a copy that selects only the features at ``indices``."""
        slicer = VectorSlicer(
            inputCol=self.column, outputCol=f"{self.column}_kept", indices=list(indices)
        )
        return replace(
            self,
            stages=[*self.stages, slicer],
            list_names=lambda: [self.names[i] for i in indices],
            column=slicer.getOutputCol(),
        )


def _build_preprocessing_stage(
    encoding: Encoding, text_features: Sequence[str]
) -> SQLTransformer:
    """Build the stage that imputes text into ``_text_<n>`` and imputes and scales numbers into ``_number_<n>``."""
    select_exprs = ["*"]
    for i, name in enumerate(text_features):
        fill_value = encoding.text_fills[name]
        # Hex-encode the literal so that no value can be interpreted as SQL.
        literal = (
            "null"
            if fill_value is None
            else f"cast(x'{fill_value.encode().hex()}' as string)"
        )
        imputed = f"coalesce(cast({quoted(name)} as string), {literal})"
        select_exprs.append(f"concat('{categories.MARK}', {imputed}) as _text_{i}")
    for i, (name, (fill_value, center, scale)) in enumerate(encoding.scalings.items()):
        value = f"cast({quoted(name)} as double)"
        imputed = f"if(abs({value}) < double('inf'), {value}, double('{fill_value!r}'))"
        select_exprs.append(
            f"({imputed} - double('{center!r}')) / double('{scale!r}') as _number_{i}"
        )
    return SQLTransformer(statement=f"select {', '.join(select_exprs)} from __THIS__")


def build_input_stages(
    encoding: Encoding, features_df: DataFrame, indicators: bool = True
) -> Inputs:
    """Build the stages that apply ``encoding`` to DataFrames with the same schema as ``features_df``.

    If ``indicators`` is False, each text feature is a single index that trees treat as an unordered categorical.
    """
    size_bytes = F.sum(octet_length("category") + categories.ENTRY_BYTES).alias("bytes")
    stats = {
        row.feature: row
        for row in encoding.indicators.groupBy("feature")
        .agg(count("*"), size_bytes)
        .collect()
    }
    text_features = [name for name in encoding.text_fills if name in stats]
    numeric_features = list(encoding.scalings)
    if not text_features and not numeric_features:
        raise ValueError("No feature has a value to learn from")
    position = (
        array_position(lit(text_features).cast("array<string>"), col("feature")) - 1
    )
    vocabulary_df = encoding.indicators.select(
        position.cast("int").alias("position"), "category"
    )
    cardinalities, text_cols = [
        stats[name][1] for name in text_features
    ], categories.code_columns(len(text_features))

    stages: list[Transformer] = [_build_preprocessing_stage(encoding, text_features)]
    if text_features:
        fits_in_memory = (
            sum(row.bytes for row in stats.values()) <= categories.HELD_BYTES
        )
        stages.append(
            (
                categories.held_categories
                if fits_in_memory
                else categories.JoinedCategories.of
            )(vocabulary_df, cardinalities)
        )
    if text_features and indicators:
        # Dropping the last indicator encodes unseen categories as all zeros. Fitting needs only the schema.
        encoder = OneHotEncoder(
            inputCols=text_cols,
            outputCols=[f"{code_col}_flags" for code_col in text_cols],
        )
        stages.append(encoder.fit(PipelineModel(stages).transform(features_df)))
        text_cols = encoder.getOutputCols()

    def order_features(text_names: list[str], numeric_names: list[str]) -> list[str]:
        return (
            numeric_names + text_names
            if encoding.numbers_first
            else text_names + numeric_names
        )

    def list_names() -> list[str]:
        if not indicators:
            return order_features(text_features, numeric_features)
        return order_features(
            [
                text_features[i] + encoding.separator + value
                for i, value in sorted(vocabulary_df.collect())
            ],
            numeric_features,
        )

    input_cols = order_features(
        text_cols, [f"_number_{i}" for i in range(len(numeric_features))]
    )
    stages.append(VectorAssembler(inputCols=input_cols, outputCol=Inputs.column))
    return Inputs(
        stages,
        list_names,
        most_categories=2 if indicators else max(cardinalities, default=1) + 1,
    )
