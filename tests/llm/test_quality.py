"""Tests for the quality rules, using pure Python reference counts and lines with known violations."""

import random
import re
from collections import Counter

from ebbwatch.llm.quality import QualityRules, assess_quality, filter_by_quality
from ebbwatch.llm.queries import quality_report
from ebbwatch.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import index_by_key, get_physical_plan, to_records


def _expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "base_failed": len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "c",
        "#",
        "<b>",
        "é",
        "\N{SAXOPHONE}",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)),
    ]
    texts += [
        "word " * 200_000,
        "\n".join([prose(rng, 500)] * 2 + [prose(rng, 100_000)]),
    ]
    for doc_id, row in index_by_key(
        assess_quality(documents(spark, texts)), "doc_id"
    ).items():
        expected = _expected_counts(texts[doc_id] or "")
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])


def test_removes_failed_lines_and_reports_reasons(spark):
    rng = random.Random(2)
    valid = [
        prose(rng, 150),
        "",
        'He said "stop."',
        prose(rng, 40)[:-1],
        f"{prose(rng, 60)} See the privacy policy.",
    ]
    invalid = {
        "Home | News | Sport | Weather.": "navigation",
        "» Read more.": "navigation",
        "© 2020 Somebody. All rights reserved.": "boilerplate",
        "This site USES COOKIES.": "boilerplate",
        "posted in general": "punctuation",
        "BUY!! NOW!! cheap$$$ stuff.": "punctuation",
        " ".join(f"k{i}" for i in range(80)): "punctuation",
    }
    [row] = to_records(
        assess_quality(documents(spark, ["\n".join([*valid, *invalid])]))
    )
    assert [tuple(line.values()) for line in row["removed_lines"]] == list(
        enumerate(invalid.values(), len(valid) + 1)
    )
    assert row["clean_text"] == "\n".join(valid) and row["kept"]
    assert row["lost_chars"] == len("".join(invalid).replace(" ", ""))


def test_removed_chars_threshold_is_inclusive(spark):
    assessed_df = assess_quality(
        documents(spark, ["12345.\nmenu", "12345.\nmenus"]), QualityRules(min_words=1)
    )
    assert [row["kept"] for row in to_records(assessed_df)] == [True, False]


def test_filter_preserves_input_columns_and_duplicate_rows(spark):
    text = prose(random.Random(3), 60)
    docs_df = documents(
        spark, [f"Menu\n{text}"] * 2 + EDGE_CASE_TEXTS, [None] * 10
    ).selectExpr("*", "0L n_chars", "'own' kept")
    expected = {"doc_id": None, "text": text, "n_chars": len(text), "kept": "own"}
    assert to_records(filter_by_quality(docs_df)) == [expected] * 2
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(filter_by_quality(docs_df))
    )


def test_quality_report_agrees_with_labels(spark, sample_dir):
    labelled_df = quality_report(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    outcomes = Counter(
        row["kept"] == row["quality"]
        for row in to_records(labelled_df.filter("n_words >= 50"))
    )
    assert outcomes[True] > 0.99 * outcomes.total()
