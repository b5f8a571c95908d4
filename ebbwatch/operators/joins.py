"""Broadcast join hints based on measured table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from ebbwatch.operators.columns import quoted
from ebbwatch.sources.storage import materialise

BROADCAST_BYTES = 32 * 1024 * 1024
_CELL_BYTES = 24


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a table of numbers and strings, and add a broadcast hint if it is small; otherwise joins shuffle it."""
    df = materialise(df)
    string_lengths = (
        coalesce(octet_length(quoted(name)), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    size_bytes = df.agg(
        F.sum(sum(string_lengths, lit(_CELL_BYTES * len(df.columns))))
    ).first()[0]
    return broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df
