"""Column expressions shared by the corpus operators. None of them runs Python on an executor."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

from ebbwatch.functions.binding import evaluate_once
from ebbwatch.operators.columns import quoted

# Spark scans from the start of a string to find a character offset, so long texts are split into pages of this size.
_PAGE_SIZE = 1024


def text_or_empty(col_name: str) -> Column:
    """Return column ``col_name`` as a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(quoted(col_name)).cast("string")), lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df`` as top-level columns, replacing any with the same name.

    The struct is evaluated once per row, whereas Spark inlines an ordinary column into each downstream filter.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Set the ``text`` column, and recompute ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", text)
    return (
        updated_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated_df
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine``, in O(n log n).

    Appending to an array inside ``aggregate`` would copy it for every element.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(items: Column) -> Column:
        powers = sequence(
            lit(0), floor(log2(greatest(size(items), lit(1)))).cast("int")
        )
        return aggregate(powers, items, scan_step)

    return evaluate_once(values, scan)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    first, last = ((offset / _PAGE_SIZE).cast("int") for offset in (start, end))
    return substr(
        array_join(F.slice(pages, first + 1, last - first + 1), ""),
        start % _PAGE_SIZE + 1,
        end - start,
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span (kind, start, end; in code points) in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask that uses the first span's kind. Null text stays null.
    """

    def apply_masks(inputs: Column) -> Column:
        pages = inputs["pages"]
        sorted_spans = inputs["ordered"]

        def join_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                prev_end = coalesce(get(max_ends, i - 1), lit(0))
                prefix = _paged_substring(pages, prev_end, span["start"])
                return when(
                    span["start"] >= prev_end,
                    concat(prefix, lit("["), upper(span["kind"]), lit("]")),
                )

            return concat(
                array_join(transform(sorted_spans, build_segment), ""),
                substr(text, array_max(max_ends) + 1),
            )

        return evaluate_once(running(sorted_spans["end"], greatest), join_segments)

    by_start = sort_array(
        transform(
            spans, lambda s: struct(*(s[n].alias(n) for n in ("start", "end", "kind")))
        )
    )
    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    mask_inputs = struct(text_pages.alias("pages"), by_start.alias("ordered"))
    return when(size(spans) > 0, evaluate_once(mask_inputs, apply_masks)).otherwise(
        text
    )
