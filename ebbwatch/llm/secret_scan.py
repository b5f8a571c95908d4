"""Detect credentials using regexes for known formats and sliding-window Shannon entropy for random-looking strings."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform

from ebbwatch.functions.binding import evaluate_once
from ebbwatch.llm.batches import map_slices
from ebbwatch.llm.columns import (
    mask_spans,
    text_or_empty,
    with_struct_fields,
    with_text,
)

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
            "bits": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class CredentialPattern:
    """A known credential format. The pattern's ``value`` group captures the secret."""

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """A character set used in keys. A run is flagged if the entropy of any window in it reaches ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float
    # Regex requiring a mix of character types, which rules out ordinary words and numbers.
    mixture: str


CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    CredentialPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", 20),
    CredentialPattern("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)
# Ordered narrowest first, because a run is reported under the first class that matches.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0, r"[0-9][A-Fa-f]+[0-9]"),
    CharacterClass("entropy_base36", "0-9A-Z", 20, 3.6, r"[0-9][A-Z]+[0-9]"),
    CharacterClass(
        "entropy_base36", "0-9a-z", 20, 3.6, r"[0-9][a-z]+[0-9]+[a-z]+[0-9]"
    ),
    CharacterClass(
        "entropy_base64",
        "0-9A-Za-z+/_-",
        20,
        3.8,
        r"[0-9][A-Za-z]+[0-9]|[a-z][A-Z0-9]{2}|(?:[a-z][A-Z]){2}",
    ),
)
# Common false positives (UUIDs, checksums, data URIs, placeholders), including the context that identifies them.
ALLOW_LIST = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:\b(?:commit|checksum|digest|etag|md5|sha-?(?:1|256|384|512)))[ :=\"'-]{1,4}[A-Za-z0-9+/]+",
    r";base64,[A-Za-z0-9+/]+",
    r"(?<![\w+/-])[\w+/-]*?(?i:example|placeholder|changeme|dummy|abcdefgh|0123456789)[\w+/-]*",
)
# Matches every text that contains a secret. Prefiltering in Arrow is much faster than scanning in Python.
_PREFILTER_PATTERN = (
    r"[0-9A-Za-z+/_-]{20}|(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]"
)


def max_window_entropy(text: str, window: int) -> float:
    """Return the maximum Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    A window's entropy is log2(n) - sum(c log2 c) / n over its character counts c. Each step updates two counts, so
    it is O(1) regardless of window size. A text shorter than ``window`` is treated as a single window.
    """
    window = min(window, len(text))
    c_log_c = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    counts = Counter(text[:window])
    min_total = total = sum(c_log_c[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window:]):
        total += c_log_c[counts[outgoing] - 1] - c_log_c[counts[outgoing]]
        counts[outgoing] -= 1
        total += c_log_c[counts[incoming] + 1] - c_log_c[counts[incoming]]
        counts[incoming] += 1
        min_total = min(min_total, total)
    return round(math.log2(window) - min_total / window, 6)


def _find_known_credentials(text: str) -> Iterator[tuple]:
    for rule in CREDENTIAL_PATTERNS:
        for match in re.finditer(rule.pattern, text):
            if len(match["value"]) >= rule.min_length:
                yield rule.kind, *match.span(), match.start("value"), None


def _find_high_entropy_runs(
    text: str, known_spans: Sequence[tuple], allow_list: Sequence[str]
) -> Iterator[tuple]:
    """Yield high-entropy runs not fully covered by known credentials, allow-list matches or earlier runs."""
    runs = [
        (char_class.kind, *run.span(), run.start(), entropy)
        for char_class in CHARACTER_CLASSES
        for run in re.finditer(f"[{char_class.alphabet}]{{{char_class.window},}}", text)
        if re.search(char_class.mixture, run[0])
        and (entropy := max_window_entropy(run[0], char_class.window))
        >= char_class.min_bits
    ]
    if not runs:
        return
    allowed_spans = [
        match.span() for pattern in allow_list for match in re.finditer(pattern, text)
    ]
    covered = bytearray(len(text))
    for start, end in allowed_spans + [span[1:3] for span in known_spans]:
        covered[start:end] = b"\1" * (end - start)
    for run in runs:
        start, end = run[1:3]
        if covered.find(0, start, end) >= 0:
            covered[start:end] = b"\1" * (end - start)
            yield run


def scan_text(text: str, allow_list: Sequence[str] = ALLOW_LIST) -> list[tuple]:
    """Return the secret spans sorted by start offset. On ties, known credentials come first, in pattern order."""
    known_spans = list(_find_known_credentials(text))
    return sorted(
        [*known_spans, *_find_high_entropy_runs(text, known_spans, allow_list)],
        key=lambda span: span[1],
    )


def _secret_spans(text_col: str, allow_list: Sequence[str]) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        spans = (
            scan_text(text.as_py(), allow_list) if matched else []
            for text, matched in zip(texts, prefilter_mask)
        )
        return pa.array(list(spans), SPANS_TYPE)

    return map_slices(text_or_empty(text_col), lambda: scan_batch, SPANS_TYPE)


def find_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start``, ``end``, ``value_start`` and ``bits``.

    Offsets are in code points, end exclusive. An assignment's span starts at the key name and its secret starts at
    ``value_start``. ``bits`` is the peak entropy of an entropy-based detection. ``allow_list`` patterns suppress only
    those detections; known credential formats are always reported. Null or empty texts have no spans. Rows are
    scanned independently, with no truncation, deduplication or shuffle. An existing ``secrets`` column is replaced
    and all other columns are preserved.
    """
    return with_struct_fields(
        docs, struct(_secret_spans(text_col, allow_list).alias("secrets"))
    )


def mask_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``[SECRET]``. Assignments keep their key name."""

    def to_value_span(span: Column) -> Column:
        return struct(
            lit("secret").alias("kind"),
            span["value_start"].alias("start"),
            span["end"].alias("end"),
        )

    value_spans = transform(_secret_spans("text", allow_list), to_value_span)
    return with_text(
        docs, evaluate_once(value_spans, lambda spans: mask_spans(col("text"), spans))
    )
