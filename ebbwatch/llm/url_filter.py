"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from ebbwatch.functions.binding import evaluate_once
from ebbwatch.llm.columns import text_or_empty, with_struct_fields
from ebbwatch.llm.sampling import bounded_sample
from ebbwatch.operators.columns import quoted
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.sources.storage import materialise

# Suffix statistics are computed for the last one and the last two DNS labels of each host.
SUFFIX_DEPTHS = (1, 2)
# Pseudo-count of hosts used to smooth a suffix's block rate towards the base rate.
PRIOR_HOSTS = 5
FOLDS = 5
ROWS_PER_TASK = 25_000


class UrlRule(NamedTuple):
    """An allow/block rule that matches a lower-case ``host`` (including subdomains) and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class BoostingConfig:
    """GBT hyperparameters. The model is trained on a seeded sample of at most ``max_fit_rows`` labelled URLs."""

    trees: int = 20
    depth: int = 4
    step: float = 0.3
    max_fit_rows: int = 200_000
    seed: int = 42


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT model and the suffix statistics of all labelled hosts.

    If the training data lacks either class, ``trees`` is None and every URL scores ``base_rate``.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    base_rate: float


def url_parts(url: Column) -> Column:
    """Parse a URL into a struct of ``url``, ``host``, ``path`` and ``query``.

    The host starts after ``://``, includes any port or user info, and has its ASCII letters lower-cased.
    """
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*+)([^?#]*+)\??([^#]*+)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    return struct(
        url.alias("url"), host.alias("host"), path.alias("path"), query.alias("query")
    )


def match_url_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` (host and path) and ``verdict`` of the longest matching rule. Ties go to the first."""
    candidates = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string in bits, using the run lengths of its sorted characters."""

    def entropy_from_runs(run_starts: Column) -> Column:
        def entropy_term(start: Column, i: Column) -> Column:
            probability = (
                coalesce(get(run_starts, i + 1), length(text)) - start
            ) / length(text)
            return -probability * log2(probability)

        return aggregate(
            transform(run_starts, entropy_term), lit(0.0), lambda acc, x: acc + x
        )

    def find_run_starts(chars: Column) -> Column:
        return array_compact(
            transform(
                chars, lambda char, i: when(~char.eqNullSafe(get(chars, i - 1)), i)
            )
        )

    run_starts = evaluate_once(sort_array(split(text, "")), find_run_starts)
    return when(text != "", evaluate_once(run_starts, entropy_from_runs)).otherwise(0.0)


def lexical_features() -> dict[str, Column]:
    """Return the lexical feature expressions over the ``url_parts`` columns, keyed by feature name."""
    url, host, path, query = map(col, ("url", "host", "path", "query"))

    def match_count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return match_count(text, pattern) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": match_count(host, r"[^.]+"),
        "path_depth": match_count(path, r"[^/]+"),
        "host_hyphens": match_count(host, "-"),
        "host_oddities": match_count(host, r"[^a-z0-9.-]"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": match_count(query, r"[^&;]+"),
        "escapes": match_count(url, r"%[0-9A-Fa-f]{2}"),
    }


def _host_suffix(depth: int) -> Column:
    """Build a ``<depth>:<suffix>`` key from the host's last ``depth`` DNS labels, or all labels if it has fewer."""
    return concat(
        lit(f"{depth}:"),
        substring_index(regexp_replace("host", r":[0-9]*\z", ""), ".", -depth),
    )


def _fold() -> Column:
    return pmod(xxhash64("host"), lit(FOLDS))


def _suffix_statistics(hosts: DataFrame) -> DataFrame:
    """Aggregate host counts (``hosts_<fold>``) and summed block rates (``blocked_<fold>``) per suffix.

    Each host counts once, regardless of how many URLs it has.
    """
    df = hosts.select(
        explode(array(*map(_host_suffix, SUFFIX_DEPTHS))).alias("suffix"),
        _fold().alias("fold"),
        "rate",
    )
    fold_sums = (
        F.sum(when(col("fold") == fold, value).otherwise(0))
        .cast("double")
        .alias(f"{name}_{fold}")
        for name, value in (("hosts", lit(1)), ("blocked", col("rate")))
        for fold in range(FOLDS)
    )
    return broadcast_if_small(df.groupBy("suffix").agg(*fold_sums))


def _with_features(
    parsed_df: DataFrame, suffix_stats: DataFrame, base_rate: float
) -> DataFrame:
    """Add the ``features`` vector. Suffix statistics are computed out of fold to prevent target leakage."""

    def sum_out_of_fold(name: str) -> Column:
        fold_values = (
            when(_fold() != fold, col(f"{name}_{fold}")) for fold in range(FOLDS)
        )
        return sum(coalesce(value, lit(0.0)) for value in fold_values)

    num_hosts = sum_out_of_fold("hosts")
    stats = array(
        log1p(num_hosts),
        (sum_out_of_fold("blocked") + PRIOR_HOSTS * base_rate)
        / (num_hosts + PRIOR_HOSTS),
    )
    df = parsed_df.withColumn(
        "features",
        array(*(value.cast("double") for value in lexical_features().values())),
    )
    for depth in SUFFIX_DEPTHS:
        joined_df = df.withColumn("suffix", _host_suffix(depth)).join(
            suffix_stats, "suffix", "left"
        )
        df = joined_df.withColumn("features", concat("features", stats)).drop(
            *suffix_stats.columns
        )
    return df.withColumn("features", array_to_vector("features"))


def fit_url_model(
    labelled_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a URL classifier on the ``url`` and ``blocked`` columns.

    Rows with a null in either column are dropped. A URL with conflicting labels is treated as blocked.
    """
    valid_df = labelled_df.select(
        "url", col("blocked").cast("boolean").cast("int")
    ).dropna()
    deduplicated_df = valid_df.groupBy("url").agg(F.max("blocked").alias("label"))
    parsed_df = materialise(
        with_struct_fields(deduplicated_df, url_parts(text_or_empty("url")))
    )
    # Use decimals so that the summed rates do not depend on aggregation order.
    hosts = materialise(
        parsed_df.groupBy("host").agg(avg("label").cast("decimal(7, 6)").alias("rate"))
    )
    base_rate = float(hosts.agg(avg("rate")).first()[0] or 0)
    suffix_stats = _suffix_statistics(hosts)
    if base_rate in (0, 1):
        return UrlModel(None, suffix_stats, base_rate)

    sample_df = materialise(
        bounded_sample(parsed_df, "url", config.max_fit_rows, config.seed)
    )
    num_partitions = 1 + sample_df.count() // ROWS_PER_TASK
    train_df = _with_features(
        sample_df.repartition(num_partitions), suffix_stats, base_rate
    ).select("features", "label")
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.step,
        seed=config.seed,
    )
    return UrlModel(classifier.fit(materialise(train_df)), suffix_stats, base_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (or null), the model's ``block_score`` and the ``verdict``.

    A matching rule takes precedence; other URLs are blocked if they score at least ``threshold``. A null URL is
    treated as empty, and one without ``://`` has an empty host and path. Rows are classified independently, with no
    length limit or deduplication, and are not shuffled if the suffix statistics are small enough to broadcast.
    Input columns are preserved unless an output column has the same name.
    """
    input_struct = struct(*map(quoted, pages.columns)).alias("own")
    df = pages.select(input_struct, inline(array(url_parts(text_or_empty(url_col)))))
    if model.trees is None:
        df = df.withColumn("block_score", lit(model.base_rate))
    else:
        scored_df = model.trees.transform(
            _with_features(df, model.suffixes, model.base_rate)
        )
        df = scored_df.withColumn("block_score", vector_to_array("probability")[1])
    rule_match = match_url_rule(col("host"), col("path"), rules)
    prediction = when(col("block_score") >= threshold, "block").otherwise("allow")
    result_df = df.withColumns(
        {
            "rule": rule_match["rule"],
            "verdict": coalesce(rule_match["verdict"], prediction),
        }
    )
    added_cols = ("host", "path", "rule", "verdict", "block_score")
    return result_df.select(
        *(f"own.{quoted(name)}" for name in pages.drop(*added_cols).columns),
        *added_cols,
    )
