"""Tests for URL rule matching and classifier accuracy on held-out data. All URLs are synthetic."""

import math
import random
import string

import pytest
from pyspark.sql.functions import lit

from ebbwatch.llm.url_filter import (
    BoostingConfig,
    UrlRule,
    entropy,
    fit_url_model,
    classify_urls,
)
from ebbwatch.sources.tables import create_small_df
from tests.llm.corpus import SYLLABLES
from tests.support import to_records

RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]


def _make_urls_df(spark, labeled_urls):
    rows = ({"url": url, "blocked": blocked} for url, blocked in labeled_urls)
    return create_small_df(spark, rows, {"url": "string", "blocked": "boolean"})


def _generate_url_data(rng):
    """Return a (url, blocked) pair. Blocked URLs have a random-looking host, many parameters or a lookalike TLD."""
    domain = "".join(rng.choices(SYLLABLES[:10], k=4))
    anomaly = rng.choice([None, None, None, "host", "query", "suffix"])
    domain = (
        "".join(rng.choices(string.digits + "xkq-", k=14))
        if anomaly == "host"
        else domain
    )
    query = "&".join(
        f"p{i}={rng.randrange(99)}"
        for i in range(6 if anomaly == "query" else rng.randrange(2))
    )
    suffix = "tset" if anomaly == "suffix" else "test"
    return (
        f"https://{domain}.{suffix}/{'page/' * rng.randrange(3)}?{query}",
        anomaly is not None,
    )


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    rng = random.Random(1)
    train_df = _make_urls_df(
        spark,
        [
            *(_generate_url_data(rng) for _ in range(900)),
            (None, True),
            ("http://a.test/", None),
        ],
    )
    model = fit_url_model(train_df, BoostingConfig(trees=5, max_fit_rows=600))
    edge_cases = [
        (None, None),
        ("x" * 300_000, None),
        ("http://4417-90x3k8q21.com/", False),
    ]
    urls_df = _make_urls_df(
        spark, [_generate_url_data(rng) for _ in range(300)] + edge_cases
    )
    *holdout_rows, null_url_row, long_url_row, rule_match_row = to_records(
        classify_urls(urls_df, model, RULES)
    )
    assert (
        sum((row["verdict"] == "block") == row["blocked"] for row in holdout_rows)
        >= 294
    )
    assert {null_url_row["verdict"], long_url_row["verdict"]} <= {"allow", "block"}
    assert rule_match_row["block_score"] > 0.5 and rule_match_row["verdict"] == "allow"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.COM/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
        "a://É.telecom/b://c\nd#e": ("É.telecom", "/b://c\nd", None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    block_all_model = fit_url_model(
        _make_urls_df(spark, [("http://a.test/", True), ("http://a.test/", False)])
    )
    urls_df = _make_urls_df(spark, ((url, None) for url in expected)).selectExpr(
        "url", "1 as host", "2 as features"
    )
    classified_df = classify_urls(urls_df, block_all_model, RULES)
    assert classified_df.columns == [
        "url",
        "features",
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    ]
    assert {row.url: tuple(row)[2:6] for row in classified_df.collect()} == expected


def test_empty_training_set_allows_all_urls_and_empty_input_returns_no_rows(spark):
    urls_df = _make_urls_df(spark, [("http://a.test/", None)] * 2)
    model = fit_url_model(_make_urls_df(spark, []))
    assert [row.verdict for row in classify_urls(urls_df, model).collect()] == [
        "allow"
    ] * 2
    assert classify_urls(urls_df.limit(0), model).count() == 0


def test_entropy(spark):
    texts = ("", "aaa", "abab", "cab", "aab\N{SAXOPHONE}")
    entropies = spark.range(1).select(*(entropy(lit(text)) for text in texts)).first()
    assert tuple(entropies) == pytest.approx((0, 0, 1, math.log2(3), 1.5))
