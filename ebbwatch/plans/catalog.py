"""Registry for looking up and running the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.plans import (
    evaluation,
    exploration,
    features,
    ingestion,
    monitoring,
    preparation,
    serving,
    streams,
    training,
)
from ebbwatch.sources.tables import store

MODULES = (
    ingestion,
    features,
    exploration,
    preparation,
    training,
    evaluation,
    serving,
    monitoring,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a built-in query on the tables in ``data_dir``, writing the result to ``output_path`` if given."""
    if name not in QUERIES:
        raise LookupError(
            f"Unknown query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data_dir)
    return store(result, output_path) if output_path else result
