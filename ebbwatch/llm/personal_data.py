"""Finding personal data: patterns propose spans, checksums confirm them, and nearby words adjust their score.

All of it is one projection of built-in functions: no Python worker and no shuffle. The patterns use possessive
repeats and start only where a run starts, so a very long run costs linear time and no stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from ebbwatch.functions.binding import evaluate_once
from ebbwatch.llm.columns import (
    mask_spans,
    running,
    text_or_empty,
    with_struct_fields,
    with_text,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
MIN_SCORE = 0.5
CHARS_BEFORE, CHARS_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.15
# Context words suggesting that a number identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "version|build|isbn|sku|serial|order|invoice|tracking|sample|dummy"
)
# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}


def _digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _digit_sum(
    digits: Column, apply_weight: Callable[[Column, Column], Column]
) -> Column:
    values = transform(
        split(digits, ""), lambda digit, i: apply_weight(digit.cast("int"), i)
    )
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def passes_luhn(found: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn checksum for payment cards."""

    def apply_weight(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    return evaluate_once(
        _digits(found),
        lambda digits: F.length(digits).between(13, 19)
        & (_digit_sum(reverse(digits), apply_weight) % 10 == 0),
    )


def passes_mod_97(found: Column) -> Column:
    """Check that an IBAN, with its first four characters moved to the end, equals 1 modulo 97 (ISO 7064)."""
    rotated = regexp_replace(replace(found, lit(" "), lit("")), "^(.{4})(.*)$", "$2$1")
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97,
        )
        == 1
    )


def passes_routing_check(found: Column) -> Column:
    """Check the US routing number checksum: nine digits, weighted 3, 7, 1 in turn, must sum to a multiple of ten."""
    return (
        _digit_sum(found, lambda digit, i: digit * get(lit([3, 7, 1]), i % 3)) % 10 == 0
    )


def _has_valid_octets(found: Column) -> Column:
    return forall(
        split(found, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _has_phone_length(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def _is_valid_ssn(found: Column) -> Column:
    return ~found.rlike("^(000|666|9)|-00-|0000$")


def _iban_pattern() -> str:
    patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return (
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(patterns)})(?![A-Za-z0-9])"
    )


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data. Every match of ``pattern`` must hold a digit or an at sign."""

    kind: str
    pattern: str
    # Base score of a validated match, before context adjustments.
    score: float
    context_words: str
    confirm: Callable[[Column], Column] | None = None


RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        "e-?mail|mailto|contact|write|reach",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip|address|host|client|server",
        _has_valid_octets,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        "card|credit|debit|visa|mastercard|amex|cvv",
        passes_luhn,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        "(?:tele)?phone|tel|call|mobile|fax",
        _has_phone_length,
    ),
    Recogniser(
        "iban",
        _iban_pattern(),
        0.85,
        "iban|bank|account|transfer|konto|compte|cuenta",
        passes_mod_97,
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.55,
        "ssn|social security|taxpayer",
        _is_valid_ssn,
    ),
    # The remaining patterns often match ordinary numbers, so they need a context word to reach the threshold.
    Recogniser(
        "routing",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        0.3,
        "routing|aba|bank",
        passes_routing_check,
    ),
    Recogniser(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.4,
        "(?:tele)?phone|tel|call|mobile|fax",
    ),
)


def _score_match(recogniser: Recogniser, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(CHARS_BEFORE)), left(after, lit(CHARS_AFTER))
    )

    def score_context(words: str, weight: float) -> Column:
        return when(context.rlike(rf"(?i)\b(?:{words})\b"), weight).otherwise(0.0)

    adjusted = (
        recogniser.score
        + score_context(recogniser.context_words, SUPPORT)
        - score_context(NEGATIVE_CONTEXT_WORDS, DOUBT)
    )
    return F.round(least(adjusted, lit(1.0)), 2)


def _find_validated_spans(text: Column, recogniser: Recogniser) -> Column:
    """Return validated spans. Spark doesn't report match offsets, so they are summed from match and gap lengths."""

    def locate_matches(found: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, i: Column) -> Column:
                fields = struct(
                    lit(recogniser.kind).alias("kind"),
                    (get(ends, i) - F.length(match)).alias("start"),
                    get(ends, i).alias("end"),
                    _score_match(recogniser, get(gaps, i), get(gaps, i + 1)).alias(
                        "score"
                    ),
                )
                return (
                    when(recogniser.confirm(match), fields)
                    if recogniser.confirm
                    else fields
                )

            return array_compact(transform(found, build_span))

        offset_deltas = transform(
            found, lambda match, i: F.length(get(gaps, i)) + F.length(match)
        )
        return evaluate_once(
            running(offset_deltas, lambda acc, x: acc + x), build_spans
        )

    def matches_to_spans(found: Column) -> Column:
        spans = evaluate_once(
            split(text, recogniser.pattern), lambda gaps: locate_matches(found, gaps)
        )
        return when(size(found) > 0, spans).otherwise(array().cast(SPANS_TYPE))

    return evaluate_once(
        regexp_extract_all(text, lit(recogniser.pattern), 0), matches_to_spans
    )


def find_pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> Column:
    """Return the validated spans in ``text`` that score at least ``min_score``, ordered by recogniser, then start."""

    def scan_text(full_text: Column) -> Column:
        spans = concat(
            *(
                _find_validated_spans(full_text, recogniser)
                for recogniser in recognisers
            )
        )
        accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
        return when(full_text.rlike("[0-9@]"), accepted_spans).otherwise(
            array().cast(SPANS_TYPE)
        )

    return evaluate_once(text, scan_text)


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` column with each span's kind, start, end (code points, end exclusive) and score.

    Matches of one kind are leftmost and non-overlapping, and substrings of an invalid match aren't retried; spans
    of different kinds may overlap. At the default ``min_score``, context never suppresses a validated email, IP
    address, card or international phone number. Null or empty texts have no spans. Each row is scanned independently,
    including duplicates, with no length limit. Other columns are preserved; an existing ``personal_data`` is replaced.
    """
    spans = find_pii_spans(text_or_empty(text_col), min_score, recognisers)
    return with_struct_fields(docs, struct(spans.alias("personal_data")))


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with a placeholder for its kind, such as ``[EMAIL]``."""
    spans = find_pii_spans(text_or_empty("text"), min_score)
    return with_text(
        docs, evaluate_once(spans, lambda found: mask_spans(col("text"), found))
    )
