"""Data quality profiling for flat tables: column statistics, missing values, associations and alerts."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    first,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    ln,
    nullifzero,
    regexp_count,
    regexp_replace,
    sqrt,
    struct,
    substr,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, FractionalType, NumericType, TimestampType

from ebbwatch.functions.numbers import finite
from ebbwatch.operators.columns import (
    name_at_index,
    unpivot_finite_numeric,
    quoted,
    unpivot_categorical,
)
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.operators.summaries import compute_correlations
from ebbwatch.operators.tallies import count_pairs, count_values
from ebbwatch.sources.storage import materialise
from ebbwatch.sources.tables import create_small_df, spread

PROFILE_COLUMNS = [
    *(
        "column_name",
        "kind",
        "row_count",
        "null_count",
        "distinct_count",
        "zero_count",
        "min_value",
        "max_value",
    ),
    *("mean", "std", "top_value", "top_count", "duplicate_rows"),
]
REPORT_COLUMNS = ["section", "subject", "other_column", "measure", "value"]

ASSOCIATION_BINS = 10
# An alert is raised when a metric's absolute value exceeds its threshold.
ALERT_THRESHOLDS = {
    "missing": 0.01,
    "zeros": 0.01,
    "high_cardinality": 50,
    "imbalance": 0.5,
    "skewed": 20,
    "strong_association": 0.9,
}


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "time" if isinstance(data_type, TimestampType) else "text"


def classify_columns(table: DataFrame) -> dict[str, str]:
    """Map each column name to its kind: 'number', 'time' or 'text'."""
    return {field.name: _classify_data_type(field.dataType) for field in table.schema}


def _timestamps_to_millis(table: DataFrame) -> DataFrame:
    timestamp_cols = [
        name for name, kind in classify_columns(table).items() if kind == "time"
    ]
    return table.withColumns(
        {name: unix_micros(quoted(name)) / 1000 for name in timestamp_cols}
    )


def _null_pattern(table: DataFrame) -> Column:
    return concat(
        *(when(isnull(quoted(name)), "1").otherwise("0") for name in table.columns)
    )


def _count_column_values(table: DataFrame) -> DataFrame:
    """Compute the ``count`` of each value, keyed by column ``position``, in a single scan.

    Entire rows are also counted, by 128-bit hash rather than content, at the position after the last column.
    """
    kinds = classify_columns(table)
    quoted_names = [*map(quoted, table.columns)]
    value_exprs = []
    for name, field in zip(quoted_names, table.schema):
        value = unix_micros(name) if kinds[field.name] == "time" else col(name)
        if kinds[field.name] == "text":
            value_exprs.append({"text": value.cast("string")})
        elif isinstance(field.dataType, FractionalType):
            value_exprs.append({"fraction": value.cast("double")})
        else:
            # Integers use a separate bigint field because large values lose precision as doubles.
            value_exprs.append({"whole": value.cast("bigint")})
    # xxhash64 ignores nulls, so include the null pattern in the hash.
    hash_high, hash_low = (
        xxhash64(lit(salt), _null_pattern(table), *quoted_names) for salt in range(2)
    )
    return count_values(
        table, [*value_exprs, {"text": F.hex(hash_high), "whole": hash_low}]
    )


def _numeric_value() -> Column:
    return finite(coalesce("fraction", col("whole").cast("double")))


def _compute_frequency_stats(value_counts: DataFrame) -> DataFrame:
    """Compute counts, min/max, approximate mean, most frequent text value and entropy per column position."""
    count, text = col("count"), col("text")
    most_frequent = F.min(when(text.isNotNull(), struct((-count).alias("rank"), text)))
    numeric_count = F.sum(when(_numeric_value().isNotNull(), count))
    return value_counts.groupBy("position").agg(
        F.sum(count).alias("value_count"),
        F.count("*").alias("distinct_count"),
        F.sum(when(_numeric_value() == 0, count)).alias("zero_count"),
        F.min(_numeric_value()).alias("min_value"),
        F.max(_numeric_value()).alias("max_value"),
        (F.sum(count * _numeric_value()) / numeric_count).alias("rough_mean"),
        most_frequent["text"].alias("top_value"),
        (-most_frequent["rank"]).alias("top_count"),
        (ln(F.sum(count)) - F.sum(count * ln(count)) / F.sum(count)).alias("entropy"),
    )


def _compute_moments(value_counts: DataFrame, frequency_stats: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and skewness per column position with numeric values.

    Values are centred on their approximate mean to avoid precision loss on large, closely spaced values
    such as IDs and epoch timestamps.
    """
    centre = least(greatest("rough_mean", "min_value"), "max_value").alias("centre")
    # Safe to broadcast: one row per column.
    numeric_counts = value_counts.filter(_numeric_value().isNotNull()).join(
        broadcast(frequency_stats.select("position", centre)), "position"
    )
    deviation = _numeric_value() - col("centre")
    n = F.sum("count")
    m1, m2, m3 = (F.sum(col("count") * deviation**power) / n for power in (1, 2, 3))
    variance = greatest(m2 - m1**2, lit(0.0))
    return numeric_counts.groupBy("position").agg(
        (first("centre") + m1).alias("mean"),
        sqrt(try_divide(variance * n, n - 1)).alias("std"),
        try_divide(m3 - 3 * m1 * m2 + 2 * m1**3, variance**1.5).alias("skewness"),
    )


def compute_column_statistics(table: DataFrame) -> DataFrame:
    """Return one row per column with exact ``PROFILE_COLUMNS`` statistics, plus ``skewness`` and ``entropy``.

    Timestamps are reported in epoch milliseconds.
    """
    kinds = classify_columns(table)
    kind = col("kind")
    column_metadata = (
        {"position": i, "column_name": name, "kind": kinds[name]}
        for i, name in enumerate(kinds)
    )
    value_counts = materialise(_count_column_values(table))
    frequency_stats = materialise(_compute_frequency_stats(value_counts))
    row_stats = frequency_stats.filter(col("position") == len(kinds)).select(
        "value_count", "distinct_count"
    )
    row_count, distinct_row_count = row_stats.first() or (0, 0)
    unit_divisor = when(kind == "time", 1000).otherwise(1)
    return (
        create_small_df(
            table.sparkSession,
            column_metadata,
            {"position": "int", "column_name": "string", "kind": "string"},
        )
        .join(broadcast(frequency_stats), "position", "left")
        .join(
            broadcast(_compute_moments(value_counts, frequency_stats)),
            "position",
            "left",
        )
        .fillna({"value_count": 0, "distinct_count": 0, "zero_count": 0})
        .withColumns(
            {
                "row_count": lit(row_count).cast("bigint"),
                "null_count": row_count - col("value_count"),
                "duplicate_rows": lit(row_count - distinct_row_count).cast("bigint"),
                **{
                    name: col(name) / unit_divisor
                    for name in ("min_value", "max_value")
                },
                **{
                    name: when(kind == "number", col(name))
                    for name in ("zero_count", "mean", "std", "skewness")
                },
            }
        )
        .select(*PROFILE_COLUMNS, "skewness", "entropy")
    )


def compute_text_statistics(table: DataFrame) -> DataFrame:
    """Compute length, word count and character class statistics for each text column with a non-null value."""
    text = col("category")
    length = F.length(text)

    def char_class_share(char_class: str) -> Column:
        return try_divide(
            F.sum(
                col("count") * F.length(regexp_replace(text, f"[^{char_class}]+", ""))
            ),
            total_chars,
        )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("count") * value) / F.sum("count")

    total_chars = F.sum(col("count") * length)
    unpivoted = unpivot_categorical(
        table,
        [name for name, kind in classify_columns(table).items() if kind == "text"],
    )
    # Pre-aggregate so that the regexes run only once per distinct value.
    value_counts = (
        unpivoted.filter(text.isNotNull())
        .groupBy(col("feature").alias("column_name"), text)
        .count()
    )
    return value_counts.groupBy("column_name").agg(
        F.min(length).cast("bigint").alias("min_length"),
        weighted_mean(length).alias("mean_length"),
        F.max(length).cast("bigint").alias("max_length"),
        weighted_mean(regexp_count(text, lit(r"\P{IsWhite_Space}+"))).alias(
            "mean_words"
        ),
        weighted_mean((length == 0).cast("int")).alias("empty_share"),
        char_class_share(r"\p{L}").alias("letter_share"),
        char_class_share(r"\p{Nd}").alias("digit_share"),
        (1 - char_class_share(r"\p{ASCII}")).alias("non_ascii_share"),
    )


def _count_null_patterns(table: DataFrame) -> DataFrame:
    return materialise(
        table.groupBy(_null_pattern(table).alias("flags")).agg(
            F.count("*").alias("row_count")
        )
    )


def _label_null_patterns(
    null_patterns: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    missing_cols = F.filter(
        lit(list(column_names)), lambda _, i: substr("flags", i + 1, lit(1)) == "1"
    )
    share = col("row_count") / null_patterns.select(F.sum("row_count")).scalar()
    return null_patterns.select(
        array_join(missing_cols, ",").alias("missing_columns"),
        "row_count",
        share.alias("share"),
    )


def compute_missing_patterns(table: DataFrame) -> DataFrame:
    """Return each observed combination of null columns with its row count and share of all rows."""
    return _label_null_patterns(_count_null_patterns(table), table.columns)


def _count_null_flag_pairs(
    null_patterns: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count rows by null flags ``a`` and ``b`` for each ``pair`` of column positions."""
    left_positions, right_positions = (
        lit([pair[side] for pair in pairs]).cast("array<int>") for side in (0, 1)
    )
    a, b = (
        substr("flags", get(positions, "pair") + 1, lit(1))
        for positions in (left_positions, right_positions)
    )
    exploded = null_patterns.withColumn(
        "pair", explode(lit(list(range(len(pairs)))).cast("array<int>"))
    )
    return exploded.groupBy("pair", a.alias("a"), b.alias("b")).agg(
        F.sum("row_count").alias("count")
    )


def _compute_cramers_v(
    pair_counts: DataFrame,
    column_names: Sequence[str],
    pairs: Sequence[tuple[int, int]],
) -> DataFrame:
    """Compute Cramer's V for ``pairs`` of positions in ``column_names`` from counts by ``pair``, ``a`` and ``b``.

    Applies the Bergsma (2013) bias correction, without which any two high-cardinality columns would appear associated.
    List the lower-cardinality column first in each pair, as its marginal totals are joined to the contingency table.
    """
    contingency = materialise(
        pair_counts.select("pair", "a", "b", col("count").cast("double").alias("cell"))
    )
    cell = col("cell")
    marginals = broadcast_if_small(
        contingency.groupBy("pair", "a").agg(F.sum("cell").alias("margin"))
    )
    share = cell / col("margin")
    by_b = contingency.join(marginals, ["pair", "a"]).groupBy("pair", "b")
    by_b = by_b.agg(
        F.sum(cell).alias("rows"),
        F.sum(cell * share).alias("weighted"),
        F.sum(share).alias("share"),
    )

    # Shares sum to 1 for each value of ``a``, so their total is the distinct count of ``a``.
    degrees_of_freedom = (F.round(F.sum("share")) - 1, F.count("*") - 1.0)
    n_minus_one = nullifzero(F.sum("rows") - 1)
    corrected_phi2 = (
        F.sum(col("weighted") / col("rows"))
        - 1
        - degrees_of_freedom[0] * degrees_of_freedom[1] / n_minus_one
    )
    max_phi2 = least(*(dof - dof**2 / n_minus_one for dof in degrees_of_freedom))
    cramers_v = sqrt(
        try_divide(least(greatest(corrected_phi2, lit(0.0)), max_phi2), max_phi2)
    )
    left_names, right_names = (
        [column_names[selector(pair)] for pair in pairs] for selector in (min, max)
    )
    return (
        by_b.groupBy("pair")
        .agg(cramers_v.alias("value"))
        .select(
            name_at_index(left_names, "pair").alias("column_name"),
            name_at_index(right_names, "pair").alias("other_column"),
            "value",
        )
        .filter(col("value").isNotNull())
    )


def _encode_value(column: Row) -> Column:
    """Encode a column's values as integers: a hash for text, or a bin index for numbers."""
    value = col(quoted(column.column_name))
    if column.kind == "text":
        return when(value.isNotNull(), xxhash64(value.cast("string")))
    bin_no = floor(
        ASSOCIATION_BINS
        * (value - column.min_value)
        / (column.max_value - column.min_value)
    )
    return when(
        value.between(column.min_value, column.max_value),
        least(bin_no, lit(ASSOCIATION_BINS - 1)),
    )


def compute_associations(table: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Compute pairwise associations between non-constant columns, using rows where both are non-null.

    Pairs of numeric or timestamp columns use Pearson correlation. Pairs with a text column of any cardinality use
    Cramer's V, with numeric values bucketed into equal-width bins. ``column_stats`` is the output of
    ``compute_column_statistics`` for the table.
    """
    stats_by_name = {row.column_name: row for row in column_stats.collect()}
    non_constant_stats = [
        stats_by_name[name]
        for name in table.columns
        if stats_by_name[name].distinct_count > 1
    ]
    numeric_cols = [
        row.column_name for row in non_constant_stats if row.min_value != row.max_value
    ]
    eligible_stats = [
        row
        for row in non_constant_stats
        if row.kind == "text" or row.column_name in numeric_cols
    ]
    cardinalities = [
        row.distinct_count if row.kind == "text" else ASSOCIATION_BINS
        for row in eligible_stats
    ]
    pairs = combinations(
        sorted(range(len(eligible_stats)), key=cardinalities.__getitem__), 2
    )
    text_pairs = [
        pair for pair in pairs if any(eligible_stats[i].kind == "text" for i in pair)
    ]

    millis_df = _timestamps_to_millis(table)
    codes = array(*map(_encode_value, eligible_stats)).cast("array<bigint>")
    pair_counts = count_pairs(
        spread(millis_df.select(codes.alias("codes"))),
        text_pairs,
        sum(row.row_count for row in eligible_stats),
    )
    cramers_v = _compute_cramers_v(
        pair_counts, [row.column_name for row in eligible_stats], text_pairs
    )

    column_order = lit(numeric_cols).cast("array<string>")
    correlations = compute_correlations(millis_df, numeric_cols).filter(
        (
            array_position(column_order, col("feature_a"))
            < array_position(column_order, col("feature_b"))
        )
        & col("correlation").isNotNull()
    )
    return cramers_v.select(
        "column_name", "other_column", lit("cramers_v").alias("measure"), "value"
    ).union(
        correlations.select("feature_a", "feature_b", lit("pearson"), "correlation")
    )


def _build_column_alerts(column_stats: DataFrame) -> DataFrame:
    row_count = col("row_count")
    distinct_count = col("distinct_count")
    is_text = col("kind") == "text"
    metrics = {
        "missing": try_divide("null_count", row_count),
        "zeros": try_divide("zero_count", row_count),
        "high_cardinality": when(is_text, distinct_count),
        "imbalance": when(
            is_text & (distinct_count > 1), 1 - col("entropy") / ln(distinct_count)
        ),
        "skewed": col("skewness"),
    }
    alerts = {
        name: when(F.abs(value) > ALERT_THRESHOLDS[name], value)
        for name, value in metrics.items()
    }
    alerts.update(
        constant=when(distinct_count == 1, 1),
        unique=when((distinct_count == row_count) & (row_count > 1), distinct_count),
    )
    return column_stats.select(
        "column_name", *(value.alias(name) for name, value in alerts.items())
    )


def build_quality_report(table: DataFrame) -> DataFrame:
    """Build a long-format data quality report with ``REPORT_COLUMNS`` to supplement the column profile.

    The sections are 'alert', 'association', 'missing_pattern', 'missing_together' and 'text'. ``subject`` is
    normally a column name; it lists the null columns for a missing pattern and is null for table-level metrics.
    """
    column_stats = materialise(compute_column_statistics(table))
    null_patterns = _count_null_patterns(table)
    associations = materialise(compute_associations(table, column_stats))

    def unpivot_measures(wide_df: DataFrame) -> DataFrame:
        subject_col, *measure_cols = wide_df.columns
        long_df = unpivot_finite_numeric(wide_df, measure_cols, [subject_col])
        return long_df.withColumnsRenamed(
            {subject_col: "column_name", "feature": "measure"}
        )

    duplicate_rate = column_stats.select(
        lit(None).cast("string").alias("column_name"),
        F.max(try_divide("duplicate_rows", "row_count")).alias("duplicates"),
    )
    all_pairs = list(combinations(range(len(table.columns)), 2))
    null_associations = _compute_cramers_v(
        _count_null_flag_pairs(null_patterns, all_pairs), table.columns, all_pairs
    )
    sections = [
        ("alert", unpivot_measures(_build_column_alerts(column_stats))),
        ("alert", unpivot_measures(duplicate_rate.filter(col("duplicates") > 0))),
        (
            "alert",
            associations.filter(
                F.abs("value") > ALERT_THRESHOLDS["strong_association"]
            ),
        ),
        ("association", associations),
        (
            "missing_pattern",
            unpivot_measures(
                _label_null_patterns(null_patterns, table.columns).drop("row_count")
            ),
        ),
        ("missing_together", null_associations.withColumn("measure", lit("cramers_v"))),
        ("text", unpivot_measures(compute_text_statistics(table))),
    ]
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            section_df.withColumn("section", lit(section))
            for section, section_df in sections
        ),
    )
    return report.withColumnRenamed("column_name", "subject").select(*REPORT_COLUMNS)
