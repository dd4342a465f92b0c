"""Tests for the flat reports returned by the corpus queries on the smallest supplied dataset."""

import hashlib
import math
import zlib

import pyarrow.parquet as pq
import pytest

from cargolink.llm import queries
from tests.comparison import sort_rows, collect_rows
from tests.llm import test_near_duplicates, test_substrings, test_vector_search
from tests.llm.corpus import split_words
from tests.llm.test_pii import RULE_BASED_DETECTORS, certain_spans
from tests.llm.test_quality import METRIC_COLUMNS, reference_metrics
from tests.llm.test_secret_scan import KNOWN_SECRET_KINDS, known_forms


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(docs):
    return [(doc_id, row["text"]) for doc_id, row in docs.items()]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "kinds", "search"),
    [
        (queries.secret_scan, KNOWN_SECRET_KINDS, known_forms),
        (queries.personal_data, RULE_BASED_DETECTORS, certain_spans),
    ],
)
def test_span_reports_match_reference(spark, folder, docs, query, kinds, search):
    report = query(spark, folder).collect()
    assert sorted(row.doc_id for row in report) == sorted(docs)
    for row in report:
        spans = search(docs[row.doc_id]["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(s[0] == k for s in spans) for k in kinds
        ]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_quality_rules_agree_with_labels(spark, folder, texts):
    report = queries.quality_rules(spark, folder).toArrow()
    assert collect_rows(report.select(["doc_id", *METRIC_COLUMNS])) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in sorted(texts)
    ]
    predictions = dict(collect_rows(report.select(["doc_id", "kept"])))
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.95 * len(labels)


def test_source_mixing_weights_cycle_from_one_to_three(spark, folder, docs):
    report = queries.source_mixing(spark, folder).collect()
    assert all(row.size == len(split_words(docs[row.doc_id]["text"])) for row in report)
    sources = sorted({docs[row.doc_id]["source"]: row for row in report}.items())
    uncapped_unit_targets = [
        r.target / (i % 3 + 1)
        for i, (_, r) in enumerate(sources)
        if r.target < 3 * r.source_size
    ]
    assert uncapped_unit_targets == pytest.approx(
        [uncapped_unit_targets[0]] * len(uncapped_unit_targets)
    )
    assert sum(row.taken for row in report) == pytest.approx(
        sum(row.size for row in report), rel=0.01
    )


def test_near_dedup_matches_brute_force(spark, folder, texts):
    expected = test_near_duplicates.brute_force(texts)
    assert collect_rows(queries.near_dedup(spark, folder)) == sort_rows(expected)


def test_substring_dedup_matches_brute_force(spark, folder, texts):
    expected = [
        (*row, sha256(" ".join(kept_words)))
        for *row, kept_words in test_substrings.brute_force(texts, 13)
    ]
    assert collect_rows(queries.substring_dedup(spark, folder)) == sort_rows(expected)


def test_exact_top_k_matches_brute_force(spark, folder):
    embeddings = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    vectors = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    expected = test_vector_search.brute_force(
        vectors, [v for v in vectors if v[0] % 100 == 0], 10
    )
    assert collect_rows(queries.exact_top_k(spark, folder)) == sorted(expected)


def test_packing_uses_at_most_one_extra_sequence(spark, folder):
    chunks = queries.best_fit_packing(spark, folder).collect()
    min_sequences = math.ceil(sum(chunk.length for chunk in chunks) / 4096)
    assert len({chunk.sequence_id for chunk in chunks}) <= min_sequences + 1


def test_language_id_accuracy_on_holdout_set(spark, folder, docs):
    report = queries.language_id(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in report
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in report if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
