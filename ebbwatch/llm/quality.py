"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

The rules follow those published for C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023). They run as
a single projection of built-in functions, with no Python worker or shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ebbwatch.functions.binding import evaluate_once
from ebbwatch.llm.columns import text_or_empty, with_struct_fields, with_text
from ebbwatch.operators.columns import quoted

# In Java regexes, whitespace is only the ASCII space and U+0009 to U+000D.
WORD = r"\S+"
WINDOW = 3
SYMBOL = r"[#*$%&|<>]"
NOISE = r"[#*$%&|<>!?]{2,}"
SENTENCE_MARK = r"[.!?:;…。！？।؟]"
SENTENCE_END = SENTENCE_MARK + r"""["'”’»)\]]*+\s*+\z"""
MENU_SEPARATOR = r"\s[|>»›·•]\s"
# Labels that indicate site navigation when they appear alone on a line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
    "about us",
    "contact us",
    "share",
    "print",
)
# Phrases from legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "click here",
    "©",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 40
    # Lines with at most this many words must end with sentence punctuation.
    fragment_words: int = 8
    # Lines with at least this many words must contain sentence punctuation.
    run_on_words: int = 80
    # Maximum symbol runs, or menu separators, per 100 words in a line.
    max_clutter_percent: int = 20
    # Lines with more words than this are treated as prose, even if they contain a boilerplate phrase.
    notice_words: int = 30
    menu_labels: tuple[str, ...] = MENU_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def _phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line fails, or null. Blank lines always pass."""

    def is_cluttered(pattern: str) -> Column:
        return 100.0 * regexp_count(line, lit(pattern)) > greatest(
            n_words.cast("long") * rules.max_clutter_percent, lit(100)
        )

    is_short = n_words <= rules.fragment_words
    is_navigation = is_short & line.rlike(
        rf"\A\W*+{_phrase_pattern(rules.menu_labels)}\W*+\z"
    ) | is_cluttered(MENU_SEPARATOR)
    is_boilerplate = (n_words <= rules.notice_words) & line.rlike(
        _phrase_pattern(rules.boilerplate_phrases)
    )
    is_run_on = (n_words >= rules.run_on_words) & ~line.rlike(SENTENCE_MARK)
    return (
        when(n_words == 0, lit(None))
        .when(is_navigation, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            is_short & ~line.rlike(SENTENCE_END) | is_run_on | is_cluttered(NOISE),
            "punctuation",
        )
    )


def _evaluate_line(line: Column, words: Column, rules: QualityRules) -> Column:
    word_chars = length(concat_ws("", words)).cast("long")
    rule = _first_failed_rule(line, size(words), rules)
    return struct(
        line.alias("line"), word_chars.alias("word_chars"), rule.alias("rule")
    )


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``items`` whose ``key`` occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return evaluate_once(sort_array(items), keep_adjacent_duplicates)


def repeated_words(words: Column) -> Column:
    """Count the ``words`` covered by an n-gram of length ``WINDOW`` that occurs more than once.

    N-grams are first sorted as longs (hash in the high bits, position in the low bits), then as text only if their
    hash repeats. The count is exact, and takes O(n log n) for n words however repetitive the text is.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW)]

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - WINDOW)
    sort_keys = transform(
        starts,
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = transform(
        _find_duplicates(sort_keys, lambda key: shiftright(key, 32)), decode_ngram
    )
    repeat_starts = _find_duplicates(candidates, lambda candidate: candidate["phrase"])[
        "start"
    ]
    positions = array_distinct(
        flatten(
            transform(
                repeat_starts, lambda start: sequence(start, start + (WINDOW - 1))
            )
        )
    )
    return when(size(words) > WINDOW, size(positions)).otherwise(0).cast("long")


def _quality_metrics(text: Column, words: Column, lines: Column) -> Column:
    def sum_word_chars(selected_lines: Column) -> Column:
        return aggregate(
            selected_lines["word_chars"], lit(0).cast("long"), lambda acc, x: acc + x
        )

    non_blank_lines = F.filter(lines, lambda line: line["word_chars"] > 0)["line"]
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    numbered = transform(
        lines,
        lambda line, i: struct((i + 1).alias("line_no"), line["rule"].alias("rule")),
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        sum_word_chars(lines).alias("word_chars"),
        regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
        (size(non_blank_lines) - size(array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        evaluate_once(words, repeated_words).alias("n_repeat_words"),
        sum_word_chars(failed_lines).alias("lost_chars"),
        F.filter(numbered, lambda line: line["rule"].isNotNull()).alias(
            "removed_lines"
        ),
        array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["line"], "\n"
        ).alias("clean_text"),
    )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, ``removed_lines`` with their failed rules, ``clean_text`` and pass/fail flags.

    ``base_failed`` flags a text that is too short or too repetitive before cleaning. Otherwise ``kept`` is true
    unless the removed lines contain more than ``max_lost_percent`` of the non-whitespace characters. Values exactly
    at a threshold pass. A null text is treated as empty, so it is too short. Each row is assessed independently,
    including duplicates, with no length limit. Input columns are preserved unless an added column has the same name.
    """

    def compute_metrics(text: Column) -> Column:
        lines = split(text, "\n")

        def evaluate_lines(words: Column) -> Column:
            evaluated = zip_with(
                lines,
                words,
                lambda line, line_words: _evaluate_line(line, line_words, rules),
            )
            return evaluate_once(
                evaluated,
                lambda results: _quality_metrics(text, flatten(words), results),
            )

        return evaluate_once(
            transform(lines, lambda line: regexp_extract_all(line, lit(WORD), 0)),
            evaluate_lines,
        )

    with_metrics = with_struct_fields(
        docs, evaluate_once(text_or_empty(text_col), compute_metrics)
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with failed lines removed and only the input columns."""
    payload = struct(*map(quoted, docs.columns)).alias("own")
    accepted = assess_quality(docs.select(payload, "text"), rules).filter("kept")
    cleaned = accepted.select(
        col("own").withField("text", col("clean_text")).alias("own")
    ).select("own.*")
    return with_text(cleaned, col("text"))
