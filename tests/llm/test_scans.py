"""The scans for secrets and personal data. All keys, numbers and addresses are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.personal_data import find_personal_data, mask_personal_data
from ebbwatch.llm.queries import personal_data_report, secret_report
from ebbwatch.llm.secret_scan import mask_secrets, max_window_entropy, scan_text
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import index_by_key, get_physical_plan, to_records


def _digits(match):
    return [int(char) for char in match[0] if char in string.digits]


def _is_valid_card_number(match):
    digits = _digits(match)[::-1]
    return (
        13 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *(
        "Token",
        "api_key",
        "APIKEY",
        "paſſwd",
        "secret",
        " = ",
        ":",
        '"',
        "'",
        "abc",
        "x.y/z",
    ),
    *("AKIA", "Q7" * 8, "0af3" * 3),
    *(
        "a@b.c",
        "@",
        "_d@e.f",
        ".",
        "-",
        "+",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "+1 (555) 010-",
        "4111 1111 1111 1111",
    ),
    *(" ", " ", " ", "\n", "é", "\N{SAXOPHONE}", "٣", "version ", "card "),
]


@pytest.mark.parametrize(
    ("query", "kinds"),
    [(secret_report, SECRET_PATTERNS), (personal_data_report, PII_PATTERNS)],
)
def test_base_spans_match_reference_regexes(spark, tmp_path, query, kinds):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(600)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    totals = Counter()
    for doc_id, row in index_by_key(query(spark, str(tmp_path)), "doc_id").items():
        matches = [
            (k, m)
            for k, (regex, is_valid) in kinds.items()
            for m in re.finditer(regex, texts[doc_id] or "")
            if is_valid(m)
        ]
        matches = (
            sorted(matches, key=lambda span: span[1].start())
            if kinds is SECRET_PATTERNS
            else matches
        )
        expected, counts = [
            f"{kind}:{m.start()}:{m.end()}" for kind, m in matches
        ], Counter(kind for kind, _ in matches)
        assert [
            span for span in row["spans"].split(",") if span.split(":")[0] in kinds
        ] == expected, texts[doc_id]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(row[f"n_{kind}"] == counts[kind] for kind in kinds)
        totals += counts
    assert set(totals) == set(kinds)


@given(st.text("abc01XY", min_size=1, max_size=80), st.integers(1, 30))
def test_sliding_window_entropy_matches_brute_force(text, window_size):
    windows = [
        text[i : i + window_size] for i in range(max(len(text) - window_size, 0) + 1)
    ]
    expected = max(
        -sum(n / len(w) * math.log2(n / len(w)) for n in Counter(w).values())
        for w in windows
    )
    assert max_window_entropy(text, window_size) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.digits + string.ascii_uppercase,
        string.digits + string.ascii_letters + "+/",
    ],
)
def test_detects_high_entropy_keys(alphabet):
    rng = random.Random(2)
    results = [
        scan_text(f"é {''.join(rng.choices(alphabet, k=40))}.") for _ in range(200)
    ]
    assert sum([span[1:3] for span in spans] == [(2, 42)] for spans in results) >= 196


@pytest.mark.parametrize(
    "text",
    [
        prose(random.Random(3), 2000),
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean /usr/local/share/applications",
        "12345678901234567890123 A1A1A1A1A1A1A1A1A1A1A1A1A1 report-for-the-year-2024-part-3",
        "id 7F3A9C1E-52B8-4D06-9E7A-C40B18F2D695",
        "commit 9F2C47B1E8A03D65C7194BE0A2F83D516C9E07B4",
        "ghp_EXAMPLEq8Zr2Lw9Xk4Tn7Vb1Hs6Jd3",
    ],
    ids=["prose", "long words", "patterns", "uuid", "commit", "example"],
)
def test_ignores_benign_and_allow_listed_strings(text):
    assert scan_text(text) == []


def test_allow_list_does_not_suppress_known_secret_patterns():
    assert (
        scan_text("commit 9F2C47B1E8A03D65C7194BE0", allow_list=[])[0][0]
        == "entropy_hex"
    )
    assert [span[0] for span in scan_text("password=changeme", allow_list=[".*"])] == [
        "assign"
    ]


def test_masking_preserves_key_names_and_merges_overlapping_spans(spark):
    texts = [
        f'\N{SAXOPHONE} token = "{"0af3" * 8}", AKIA{"Q7" * 8} end',
        f"{'x ' * 300_000}passwd:hunter22",
    ]
    texts += EDGE_CASE_TEXTS
    masked = [row["text"] for row in to_records(mask_secrets(documents(spark, texts)))]
    assert masked == [
        '\N{SAXOPHONE} token = "[SECRET]", [SECRET] end',
        f"{'x ' * 300_000}passwd:[SECRET]",
        *EDGE_CASE_TEXTS,
    ]


def test_pii_detection_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.85)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "to GB83 WEST 1234 5698 7654 32": [],
        "4111-1111-1111-1111": [("card", 0.7)],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "Visa: 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", 0.55)],
        "(202) 555-0143": [],
        "call (202) 555-0143": [("local_phone", 0.7)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        f"call {'far ' * 12}202-555-0143": [],
        "123456780": [],
        "123456780 (routing)": [("routing", 0.6)],
        "123456781 (routing)": [],
        "SSN 123-45-6789": [("ssn", 0.85)],
        "order 123-45-6789": [],
        "SSN 666-45-6789": [],
    }
    rows = to_records(find_personal_data(documents(spark, expected)))
    assert {
        row["text"]: [(span["kind"], span["score"]) for span in row["personal_data"]]
        for row in rows
    } == expected


def test_pii_masking_handles_long_runs_and_many_spans(spark):
    texts = [
        "7" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + " 1",
        "x@y" + ".z" * 100_000,
        "é a@b.cd" * 20_000,
    ]
    masked_df = mask_personal_data(documents(spark, [*texts, "root@10.0.0.1.", None]))
    assert [row["text"] for row in to_records(masked_df)] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
        "[EMAIL].",
        None,
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(masked_df))
