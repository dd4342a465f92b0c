"""Tests for PII detection. All names, numbers and addresses are synthetic."""

import random
import re

import numpy as np
import pytest

from cargolink.llm import weak_labels
from cargolink.llm.pii import (
    find_personal_data,
    fit_span_classifiers,
    redact_personal_data,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.observation import get_physical_plan, find_slow_operators

# Maps each text to the expected spans that only the classifier can detect.
MODEL_DETECTED_CASES = {
    "Dear Maria Olvidada, thank you.": [("name", "Maria Olvidada")],
    "ask Dr Quillon Farrowby about it": [("name", "Quillon Farrowby")],
    "under the Apache License and Hant Hant rules of Great Valley": [],
    "call (212) 555-0147 today": [("local_phone", "(212) 555-0147")],
    "call +1 (212) 555-0147 today": [],
    "her SSN is 219-09-9999, not 000-12-3456": [("ssn", "219-09-9999")],
    "born 1980-02-29, printed 2020-01-01": [("birth_date", "1980-02-29")],
    "pay GB82 WEST 1234 5698 7654 32 now": [("iban", "GB82 WEST 1234 5698 7654 32")],
    "at 12 Imaginary Street or 3 Blind Mice": [
        ("street_address", "12 Imaginary Street")
    ],
    "order 9000000000000002 in 2024 ran version 300.1.2.3": [],
}


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


RULE_BASED_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def certain_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(
            RULE_BASED_DETECTORS.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def classifiers(spark):
    return fit_span_classifiers(
        documents(spark, enumerate([*MODEL_DETECTED_CASES, *EDGE_CASE_TEXTS] * 3))
    )


def test_rule_based_spans_match_reference_and_classifiers_detect_the_rest(
    spark, classifiers
):
    rng = random.Random(1)
    fragments = [
        *"@.. -+_😀",
        "a@b.c",
        "1.",
        "0255.",
        "256.",
        "7",
        "+44 20",
        "4111111111111111",
        "79460",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(600)] + [
        "1.0255.7.00 a@b.c_d@e.f"
    ]
    long_text_span_counts = {
        "7" * 200_000: 0,
        "a" * 200_000: 0,
        "a@b" + ".c" * 100_000: 1,
        "a@b.c " * 9000: 9000,
    }
    rows = [
        *enumerate(
            [*texts, *MODEL_DETECTED_CASES, *EDGE_CASE_TEXTS, *long_text_span_counts]
        ),
        (0, texts[0]),
        (None, texts[1]),
    ]
    pii_df = find_personal_data(documents(spark, rows), classifiers)
    results = pii_df.select("text", "personal").collect()
    assert len(results) == len(rows)
    for text, spans in results:
        rule_based_spans = [
            (span.kind, span.start, span.end) for span in spans if span.certain
        ]
        if text in long_text_span_counts:
            assert len(rule_based_spans) == long_text_span_counts[text]
        else:
            assert rule_based_spans == certain_spans(text or "")
        if text in MODEL_DETECTED_CASES:
            assert [
                (s.kind, text[s.start : s.end]) for s in spans if not s.certain
            ] == MODEL_DETECTED_CASES[text]
    assert {span.kind for _, spans in results for span in spans if span.certain} == set(
        RULE_BASED_DETECTORS
    )
    assert not find_slow_operators(
        get_physical_plan(pii_df)
    ) and "Exchange" not in get_physical_plan(pii_df)


def test_empty_training_corpus_falls_back_to_majority_vote(spark):
    untrained_classifiers = fit_span_classifiers(documents(spark, []))
    docs_df = documents(
        spark, [(1, "Dear Maria Olvidada, mail a@example.org"), (2, None)]
    )
    redacted_df = redact_personal_data(docs_df, untrained_classifiers, "X").select(
        "doc_id", "text"
    )
    assert sorted(redacted_df.collect()) == [(1, "Dear X, mail X"), (2, None)]
    assert redacted_df.limit(0).collect() == []


def test_weak_supervision_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.7, 0.65, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], 30_000)
    is_correct = rng.random((len(true_labels), 5)) < true_reliabilities
    votes = (
        np.where(is_correct, 1, -1)
        * true_labels[:, None]
        * (rng.random(is_correct.shape) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    estimated_reliabilities = weak_labels.estimate_reliabilities(patterns, counts)
    assert estimated_reliabilities == pytest.approx(true_reliabilities, abs=0.03)
    soft_labels = weak_labels.compute_soft_labels(patterns, estimated_reliabilities)
    weights = weak_labels.fit_logistic(patterns, soft_labels, counts, np.zeros(5))
    classifier_accuracy, majority_vote_accuracy = (
        np.mean((votes @ w > 0) == (true_labels > 0)) for w in (weights, [1] * 5)
    )
    assert classifier_accuracy > majority_vote_accuracy + 0.05
