"""Tests for each stage of the corpus pipeline. All texts and credentials are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from cargolink.llm.staging import checkpoint_table
from tests.llm.corpus import documents, random_words

CLEAN_DOC_IDS = range(100, 130)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)

    def make_text(word_count, alphabet="aeinrst"):
        return " ".join(random_words(rng, word_count, alphabet))

    rows = [(n, make_text(100), "aa", "large", 0) for n in CLEAN_DOC_IDS[:24]]
    rows += [
        (n, make_text(100, "aeouklm"), "bb", "small", 0) for n in CLEAN_DOC_IDS[24:]
    ]
    rows += [
        (1, None, "aa", "large"),
        (2, "", "aa", "large"),
        (3, "12 34", "aa", "large"),
        (4, f"{make_text(60)} {make_text(60, 'aeouklm')}", "aa", "large"),
        (5, f"{make_text(60)} password=notarealone {make_text(9)}", None, None),
        (None, make_text(9000), "aa", "large"),
        (200, f"{rows[0][1]} more", "aa", "large"),
        rows[1],
    ]
    docs_df = documents(spark, rows)
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_table(stage(spark, docs_df, ""))
        results[name] = docs_df.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(tables):
    input_rows, *stage_outputs, _ = tables.values()
    for row in (row for table in stage_outputs for row in table):
        assert (
            row.__fields__ == input_rows[0].__fields__ and row[5:] == input_rows[0][5:]
        )


def test_drops_unidentified_languages_and_near_duplicates(tables):
    assert ids(tables["input"]) - ids(tables["language_id"]) == Counter([1, 2, 3, 4])
    assert ids(tables["language_id"]) - ids(tables["near_dedup"]) == Counter([101, 200])


def test_redacts_secrets_and_leaves_clean_documents_unchanged(tables):
    (redacted_row,) = set(tables["secret_scan"]) - set(tables["input"])
    assert (redacted_row.doc_id, redacted_row.lang, redacted_row.n_chars) == (
        5,
        "aa",
        len(redacted_row.text),
    )
    assert " [SECRET] " in redacted_row.text and "notarealone" not in redacted_row.text
    assert ids(tables["secret_scan"]) == Counter([*CLEAN_DOC_IDS, 5, None])


def test_upsamples_small_sources_and_packs_every_occurrence(tables):
    doc_counts = ids(tables["source_mixing"])
    assert {doc_counts[doc_id] for doc_id in [5, *CLEAN_DOC_IDS[24:]]} == {3}
    assert max(doc_counts[doc_id] for doc_id in CLEAN_DOC_IDS[:24]) == 1
    assert (
        ids(row for row in tables["best_fit_packing"] if row.piece == 0) == doc_counts
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
