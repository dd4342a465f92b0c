"""Tests for quality rules against a Python reference, using clean and corrupted synthetic text."""

import math
import random
import re
import string
import zlib
from collections import Counter

import pytest

from cargolink.llm.quality import (
    fit_likelihood_ratio,
    evaluate_quality,
    select_trusted_documents,
)
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, split_words
from tests.observation import get_physical_plan, find_slow_operators

NUM_BUCKETS = 512
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def reference_buckets(text):
    tokens = split_words(
        re.sub(f"[{re.escape(string.punctuation)}]+", r" \g<0>", text or "")
    )
    hashes = [zlib.crc32(token.encode()) for token in tokens]
    bigram_hashes = [
        (prev >> 11) + curr + 1 for prev, curr in zip([0, *hashes], hashes)
    ]
    return [value % NUM_BUCKETS for value in hashes + bigram_hashes]


def test_metrics_scores_and_filter_decisions_match_reference(spark):
    rng = random.Random(1)
    clean_texts = [" ".join(random_words(rng, 80)) for _ in range(60)]
    symbol_heavy_texts = ["### ".join(random_words(rng, 80)) for _ in range(10)]
    fuzzed_texts = [
        "".join(rng.choices("ab  \n\t#", k=rng.randrange(90))) for _ in range(100)
    ]
    fuzzed_texts += [" ".join(rng.choices("ab", k=count)) for count in range(40)]
    repetition_threshold_texts = [
        "a b c d e " * 2 + " ".join(random_words(rng, count)) for count in (39, 40)
    ]
    rows = [
        *enumerate(
            clean_texts
            + symbol_heavy_texts
            + fuzzed_texts
            + repetition_threshold_texts
            + EDGE_CASE_TEXTS
        ),
        (0, clean_texts[0]),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    model = fit_likelihood_ratio(
        docs_df, docs_df.where("doc_id BETWEEN 1 AND 30"), NUM_BUCKETS
    )

    raw_counts = Counter(
        bucket for _, text in rows for bucket in reference_buckets(text)
    )
    trusted_counts = Counter(
        bucket for text in clean_texts[1:31] for bucket in reference_buckets(text)
    )
    scale = trusted_counts.total() / raw_counts.total()
    long_text = " ".join(random_words(rng, 50_000) * 2)
    scored_df = evaluate_quality(
        docs_df.union(documents(spark, [(-1, long_text)])), model
    )
    results = scored_df.collect()
    assert len(results) == len(rows) + 1
    for row in results:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            row.text or ""
        )
        log_ratios = [
            math.log((trusted_counts[b] + 10) / (raw_counts[b] * scale + 10))
            for b in reference_buckets(row.text)
        ]
        assert row.score == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=1e-3
        )
        assert row.kept == (not row.base_failed and row.score >= -0.2)
    accepted_texts = {row.text for row in results if row.kept}
    assert accepted_texts >= set(clean_texts) and not accepted_texts & set(
        symbol_heavy_texts
    )
    assert not find_slow_operators(get_physical_plan(scored_df))


def test_only_documents_without_a_bad_label_are_trusted(spark):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5,),
        (None, 1, 0),
    ]
    labels_df = make_df(spark, "doc_id long, quality int, toxic int", label_rows)
    docs_df = documents(spark, [(doc_id, "text") for doc_id in (None, *range(7))])
    assert collect_rows(select_trusted_documents(docs_df, labels_df)) == [
        (1, "text"),
        (2, "text"),
    ]


def test_empty_training_corpus_produces_zero_weights(spark):
    empty_df = documents(spark, [])
    model = fit_likelihood_ratio(empty_df, empty_df, NUM_BUCKETS)
    assert set(model.weights) == {0}
    assert evaluate_quality(empty_df, model).collect() == []
