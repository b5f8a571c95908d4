"""Deterministic, bounded-size sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64


def bounded_sample(df: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Return up to ``size`` rows, taking those with the lowest seeded hash of the unique ``key_col``.

    ``df`` is scanned twice. A pre-filter sends only about ``2 * size`` rows to the task that applies the limit.
    """
    key_hash = xxhash64(key_col, lit(seed))
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)
