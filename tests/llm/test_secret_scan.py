"""Test secret scanning against a regex reference. All credentials are fake test values."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from cargolink.llm.secret_scan import peak_entropy, redact_secrets, scan_secrets
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.observation import get_physical_plan, find_slow_operators

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
KNOWN_SECRET_KINDS = ["assign", "access", "hex"]
RANDOM_KEY = "q8Zr4LmX0vTn7BcY2wKd9HsJ5uPa"


def known_forms(text):
    matches_by_kind = [
        [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    return [(KNOWN_SECRET_KINDS[kind], start, end) for start, kind, end in spans]


def test_known_secret_patterns_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
        "Q7" * 4,
        "0a1b2c",
    ]
    texts = [
        "".join(rng.choices(fragments, [1] * 10 + [2, 6], k=40)) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "é token=abcdef " * 20_000,
        "a" * 300_000,
        "token" + " " * 300_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    scanned_df = scan_secrets(documents(spark, rows))
    results = scanned_df.select("text", "secrets", "rank").collect()
    assert len(results) == len(rows)
    for text, spans, passthrough_value in results:
        assert [
            (s.kind, s.start, s.end) for s in spans if s.kind in KNOWN_SECRET_KINDS
        ] == known_forms(text or "")
        assert passthrough_value == "extra"
    assert {span.kind for row in results for span in row.secrets} >= set(
        KNOWN_SECRET_KINDS
    )
    assert not find_slow_operators(
        get_physical_plan(scanned_df)
    ) and "Exchange" not in get_physical_plan(scanned_df)


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(2)
    values = [
        "".join(rng.choices(string.digits[: rng.randint(1, 10)], k=k))
        for k in range(60)
    ]
    values_df = make_df(spark, "value string", zip(values))
    for value, entropy_bits in values_df.select(
        "value", peak_entropy(col("value"), string.digits, 8)
    ).collect():
        windows = [value[start : start + 8] for start in range(len(value) - 7)]
        assert entropy_bits == pytest.approx(
            max(map(entropy, windows), default=None), abs=1e-9
        )


def test_detects_random_keys_unless_allow_listed(spark):
    cases = {
        RANDOM_KEY: True,
        "x" * 500 + RANDOM_KEY + "x" * 500: True,
        "9F3A7C1E5B0D48E2A6C49B71": True,
        "JBSW3DPEHPK2XQ7MZTL4V6RN": True,
        "A1" * 30: False,
        "TheQuickBrownFoxJumpsOverLazyDogs": False,
        "docs/v2/quick-brown-fox_jumps/overly": False,
        "3f2a9c1e-7b4d-4e08-a6c5-d09e1b7f8a23": False,
        RANDOM_KEY + "EXAMPLE": False,
    }
    docs_df = documents(
        spark, [(doc_id, f"see {value}.") for doc_id, value in enumerate(cases)]
    )
    for value, row in zip(cases, scan_secrets(docs_df).orderBy("doc_id").collect()):
        assert (
            (4, 4 + len(value)) in [(s.start, s.end) for s in row.secrets]
        ) == cases[value], value
    allow_listed_df = scan_secrets(
        docs_df.where("doc_id = 0"), allow_list=[f"^{RANDOM_KEY}$"]
    )
    assert allow_listed_df.first().secrets == []


def test_redacts_keys_shorter_than_entropy_window(spark):
    # These keys are fake test values.
    keys = [RANDOM_KEY[:length] for length in range(16, 24)]
    keys += ["JBSW3DPEHPK2XQ7M", "9F3A7C1E5B0D48E2"]
    non_secrets = [
        "A1" * 9,
        "internationalization",
        "getElementsByTagName",
        "x86_64-linux-gnu",
    ]
    non_secrets += ["MAX_RETRY_BACKOFF", "2024-03-10/2025-06-17", "docs/v2/quick-start"]
    docs_df = documents(
        spark,
        [(doc_id, f"see {value}.") for doc_id, value in enumerate(keys + non_secrets)],
    )
    assert [
        row.text for row in redact_secrets(docs_df).orderBy("doc_id").collect()
    ] == [f"see {value}." for value in ["[SECRET]"] * len(keys) + non_secrets]


def test_short_key_recall_is_at_least_90_percent_per_alphabet_and_length(spark):
    alphabets = {
        "entropy_hex": "0123456789abcdef",
        "entropy_base32": string.ascii_uppercase + "234567",
        "entropy_base64": string.ascii_letters + string.digits + "+/",
    }
    rng = random.Random(3)
    cases = [(kind, length) for kind in alphabets for length in range(16, 24)] * 300
    # These keys are fake test values.
    keys = ["".join(rng.choices(alphabets[kind], k=length)) for kind, length in cases]
    detection_counts = Counter()
    for row in scan_secrets(documents(spark, enumerate(keys))).collect():
        kind, length = cases[row.doc_id]
        expected_entropy = -sum(
            n / length * math.log2(n / length) for n in Counter(row.text).values()
        )
        for span in (span for span in row.secrets if span.kind == kind):
            assert (span.start, span.end, span.entropy) == (
                0,
                length,
                pytest.approx(expected_entropy),
            )
            detection_counts[kind, length] += 1
    assert min(detection_counts[case] for case in cases) >= 270


def test_redaction_merges_overlapping_spans(spark):
    key = "0f1e2d3c4b5a69788796a5b4"
    cases = {
        f"😀 token={key}.x and {key}": "😀 [SECRET] and [SECRET]",
        f"{key} é": "[SECRET] é",
        "plain": "plain",
        None: None,
    }
    redacted_df = redact_secrets(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
