"""Parsing of event files that contain a single multiline JSON array.

JSON strings can't contain raw line breaks, so each line can be scanned for braces independently. The running nesting
depth marks where each element ends. Files are never reassembled, so a file of any size is distributed across all tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    every,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sort_array,
    struct,
    when,
)

from ebbwatch.functions.text import trim_whitespace
from ebbwatch.operators.json_events import parse_lines
from ebbwatch.operators.ordering import with_running_totals
from ebbwatch.sources.storage import cached, materialise
from ebbwatch.sources.tables import spread

# Matches up to and including the next brace outside a string, or to the end of the line.
_FRAGMENT_PATTERN = r"""(?s)(?!\z)(?:[^"{}]++|"(?:[^"\\]++|\\.?)*+"?)*+[{}]?"""
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def _with_position(lines: DataFrame) -> DataFrame:
    """Add ``position``, a sort key that preserves the original line order within a file."""
    return lines.withColumn(
        "position", struct("block_start", monotonically_increasing_id())
    )


def _find_candidate_array_files(parsed_df: DataFrame) -> list[str]:
    """Return paths of files whose first and last lines fail to parse, but open and close an array respectively."""
    bad_line = trim_whitespace(col("bad_line"))
    position = col("position")
    files_df = (
        parsed_df.filter(col("is_read") | bad_line.isNotNull())
        .groupBy("file_path")
        .agg(
            (F.min(position) == F.min(when(bad_line.startswith("["), position))).alias(
                "opens"
            ),
            (F.max(position) == F.max(when(bad_line.endswith("]"), position))).alias(
                "closes"
            ),
        )
    )
    # Safe to collect: no larger than the file listing, which Spark already holds in memory.
    return [
        row.file_path for row in files_df.filter(col("opens") & col("closes")).collect()
    ]


def _split_array_elements(lines: DataFrame) -> DataFrame:
    """Split each file into one ``line`` per array element, plus one for the closing bracket. Misplaced text yields null."""
    fragment = col("fragment")
    file_keys = ["file_path"]
    line_fragments = regexp_extract_all(
        concat("line", lit("\n")), lit(_FRAGMENT_PATTERN), 0
    )
    fragments_df = lines.select(
        "file_name",
        *file_keys,
        "position",
        posexplode(line_fragments).alias("part", "fragment"),
    )
    depth_delta = fragment.endswith("{").cast("int") - fragment.endswith("}").cast(
        "int"
    )
    depths_df = with_running_totals(
        fragments_df.withColumn("depth", depth_delta),
        file_keys,
        ["position", "part"],
        ["depth"],
    )
    is_element_end = ((col("depth") < 0) & (col("depth_so_far") == 0)).cast("int")
    balanced_df = depths_df.filter("depth_total = 0").select(
        *fragments_df.columns, is_element_end.alias("ends")
    )
    indexed_df = with_running_totals(
        balanced_df, file_keys, ["position", "part"], ["ends"]
    )

    element_index = (col("ends_so_far") - col("ends")).alias("number")
    text = array_join(
        sort_array(collect_list(struct("position", "part", fragment)))["fragment"], ""
    )
    elements_df = indexed_df.groupBy(
        "file_name", *file_keys, element_index, "ends_total"
    ).agg(text.alias("text"))
    prefix_pattern = concat(
        lit(rf"\A{_WHITESPACE_PATTERN}"),
        when(col("number") == 0, r"\[").otherwise(","),
        lit(_WHITESPACE_PATTERN),
    )
    closing_pattern = concat(
        when(col("number") == 0, prefix_pattern).otherwise(r"\A"),
        lit(rf"{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"),
    )
    element = when(
        rlike("text", prefix_pattern), regexp_replace("text", prefix_pattern, lit(""))
    )
    line = when(col("number") < col("ends_total"), element).when(
        rlike("text", closing_pattern), "[]"
    )
    return elements_df.select("file_name", *file_keys, line.alias("line"))


@contextmanager
def parsed_files(lines: DataFrame) -> Iterator[DataFrame]:
    """Run ``parse_lines`` on complete JSON Lines or JSON array files, caching the result until the context exits.

    A file is treated as an array only if its entire content is an array of objects; otherwise it is parsed line by line.
    """
    with cached(parse_lines(spread(_with_position(lines)))) as parsed_df:
        if not (candidate_paths := _find_candidate_array_files(parsed_df)):
            yield parsed_df
            return
        elements_df = materialise(
            parse_lines(
                _split_array_elements(
                    _with_position(lines.filter(col("file_path").isin(candidate_paths)))
                )
            )
        )
        valid_files_df = (
            elements_df.groupBy("file_path")
            .agg(every("is_read").alias("whole"))
            .filter("whole")
        )
        is_array = col("file_path").isin(
            [row.file_path for row in valid_files_df.collect()]
        )
        yield parsed_df.filter(~is_array).unionByName(
            elements_df.filter(is_array), allowMissingColumns=True
        )
