"""Clean raw event logs. All transformations are row-level, so no shuffle is needed."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, upper, when

from ebbwatch.functions.agents import parse_browser, parse_device_type, parse_os
from ebbwatch.functions.locations import is_us_region, get_location_part
from ebbwatch.functions.numbers import NUMBER_PARSERS, finite
from ebbwatch.functions.text import has_content, trim_whitespace
from ebbwatch.functions.times import from_epoch_millis
from ebbwatch.schema import EVENT_TYPES, JSON_KEYS

TRIMMED_COLUMNS = [
    "user_id",
    "page",
    "auth",
    "level",
    "gender",
    "artist",
    "song",
    "location",
    "user_agent",
]


@cache
def _cast_column(name: str, found: str | None, wanted: str) -> Column:
    if found is None:
        return lit(None).cast(wanted)
    if wanted in NUMBER_PARSERS:
        return NUMBER_PARSERS[wanted](col(name).cast("string"))
    return col(name).try_cast(wanted)


def conform_to_schema(
    raw_df: DataFrame, schema: Mapping[str, str] = EVENT_TYPES
) -> DataFrame:
    """Conform ``raw_df`` to ``schema``, keeping any extra columns at the end.

    Column names are trimmed and may use the JSON key names (``userId``). Missing columns and
    unparseable values become typed nulls.
    """
    names = [name.strip() for name in raw_df.columns]
    if names == raw_df.columns and raw_df.dtypes[: len(schema)] == list(schema.items()):
        return raw_df
    rename_map = {key: name for name, key in JSON_KEYS.items() if name not in names}
    renamed_df = raw_df.toDF(*(rename_map.get(name, name) for name in names))
    source_types = dict(renamed_df.dtypes)
    casts = {
        name: _cast_column(name, source_types.get(name), dtype)
        for name, dtype in schema.items()
        if source_types.get(name) != dtype
    }
    return renamed_df.withColumns(casts).select(
        *schema, *(f"`{name}`" for name in source_types if name not in schema)
    )


@cache
def _cleaning_steps() -> list[dict[str, Column]]:
    """Return the column expressions for each cleaning step. Cached because streaming uses them every micro-batch."""
    normalised = {name: trim_whitespace(col(name)) for name in TRIMMED_COLUMNS}
    normalised.update(
        level=lower(normalised["level"]),
        gender=upper(normalised["gender"]),
        length=finite(col("length")),
    )
    user_agent = col("user_agent")
    location = col("location")
    area = col("_area")
    in_usa = col("_in_usa")
    derived = {
        "ts_dt": from_epoch_millis(col("ts")),
        "registration_dt": from_epoch_millis(col("registration")),
        "os": parse_os(user_agent),
        "browser": parse_browser(user_agent),
        "device": parse_device_type(user_agent),
        "city": get_location_part(location, 0),
        "_area": get_location_part(location, 1),
    }
    location_cols = {
        "region": when(in_usa, area),
        "country": when(in_usa, "USA").otherwise(area),
    }
    return [normalised, derived, {"_in_usa": is_us_region(area)}, location_cols]


def clean_events(raw_df: DataFrame) -> DataFrame:
    """Drop events without a user ID, normalise text and derive timestamp, user agent and location columns.

    Rows are not deduplicated because the log has no event key. This transformation is idempotent.
    """
    valid_df = conform_to_schema(raw_df).filter(has_content(col("user_id")))
    return reduce(DataFrame.withColumns, _cleaning_steps(), valid_df).drop(
        "_area", "_in_usa"
    )
