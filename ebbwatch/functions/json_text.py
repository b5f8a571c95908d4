"""Strict JSON parsing with Spark's built-in parser: the entire input must be a single document."""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    element_at,
    forall,
    from_json,
    lit,
    ltrim,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    transform,
    when,
)

from ebbwatch.functions.binding import evaluate_once
from ebbwatch.functions.text import WHITE_SPACE

# Sentinel key, randomized per job so that input data cannot forge it.
_END_KEY = uuid.uuid4().hex
# Match a key's closing quote. The lookbehind excludes opening and escaped quotes.
_KEY_END = r""""(?<![\\\s{\[,:]")\s*+:\s*+"""
# Numeric literals that the parser would reformat.
_FLOAT_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"

# Whitespace in a JSON string may be literal (except for control characters) or escaped.
_PLAIN_SPACES = "".join(space for space in WHITE_SPACE if space >= " ")
_ESCAPED_SPACES = "|".join(f"{ord(space):04x}" for space in WHITE_SPACE)
_SPACE = rf"(?:[{_PLAIN_SPACES}]|\\(?:[tnrf]|u(?i:{_ESCAPED_SPACES})))"


def parse_json_document(
    text: Column, data_type: str, allow_nan: bool = False
) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one complete document of that type.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an outer
    object ending in a sentinel key, which the parser reaches only if the input is complete with nothing after it.
    """
    wrapped = concat(lit('{"document":'), text, lit(f',"{_END_KEY}":null}}'))
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    return evaluate_once(
        from_json(wrapped, f"map<string, {data_type}>", options),
        lambda parsed: when(
            map_keys(parsed) == lit(["document", _END_KEY]), parsed["document"]
        ),
    )


def trim_keys(text: Column, but: str = "") -> Column:
    """Trim whitespace from single-word JSON keys, except the key ``but``, so that they match schema field names.

    Values are unaffected: the pattern requires an unescaped quote before a colon, and quotes in strings are escaped.
    """
    key_pattern = rf"(?!{re.escape(but)}\b)\w++" if but else r"\w++"
    return regexp_replace(
        text, rf'"(?!\w*+"){_SPACE}*+({key_pattern}){_SPACE}*+"(?=\s*+:)', '"$1"'
    )


def quote_decimals(text: Column) -> Column:
    """Quote decimal field values in JSON ``text`` so that they are read verbatim instead of converted to doubles."""
    return regexp_replace(
        text, rf"({_KEY_END})({_FLOAT_LITERAL})(?=\s*+[,}}])", '$1"$2"'
    )


def _contains_only_objects(items: Column) -> Column:
    return forall(items, lambda item: item.isNotNull())


def parse_objects(text: Column, object_type: str) -> Column:
    """Parse a single object or an array of objects into an array of ``object_type``. Other input gives null."""
    is_object = ltrim(text, lit(" \t\r\n")).startswith("{")
    array_text = when(is_object, concat(lit("["), text, lit("]"))).otherwise(text)
    return evaluate_once(
        parse_json_document(
            quote_decimals(trim_keys(array_text)), f"array<{object_type}>"
        ),
        lambda items: when(
            _contains_only_objects(items) & (~is_object | (size(items) == 1)), items
        ),
    )


def parse_objects_under(text: Column, key: str, object_type: str) -> Column:
    """Parse the array at ``key`` (exact match) in a JSON object. Return null unless it contains only objects."""
    items = parse_json_document(
        quote_decimals(trim_keys(text, but=key)),
        f"struct<`{key}`: array<{object_type}>>",
    )[key]
    return evaluate_once(
        items, lambda parsed: when(_contains_only_objects(parsed), parsed)
    )


def last_of_equal_keys(fields: Column) -> Column:
    """Deduplicate the keys of a JSON object parsed as a map, keeping the last value for each key."""
    keys = map_keys(fields)
    values = map_values(fields)

    def get_last_value(key: Column) -> Column:
        return element_at(values, -array_position(reverse(keys), key).cast("int"))

    unique_keys = array_distinct(keys)
    deduplicated = map_from_arrays(unique_keys, transform(unique_keys, get_last_value))
    return when(size(unique_keys) == size(keys), fields).otherwise(deduplicated)


def json_string(value: Column) -> Column:
    """Return the string value of a variant, or null if it is not a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))
