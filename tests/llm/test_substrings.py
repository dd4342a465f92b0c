"""Test substring deduplication and its suffix automaton against brute-force references."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cargolink.llm.automaton import SuffixAutomaton
from cargolink.llm.substrings import remove_duplicate_substrings
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, split_words
from tests.observation import recorded_tasks

SHORT_TEXT_STRATEGY = st.text("abc", max_size=12)


def brute_force(rows, window):
    first_doc_by_ngram = {}
    for doc_id, words in sorted(
        (n, split_words(text)) for n, text in rows if n is not None
    ):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(len(words) - window + 1) if doc_id is not None else []
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(st.tuples(st.integers(-2, 2), SHORT_TEXT_STRATEGY), max_size=6),
    SHORT_TEXT_STRATEGY,
    st.integers(-2, 3),
)
def test_matching_statistics_match_brute_force(passages, text, before_doc_id):
    earlier_passages = [
        passage for doc_id, passage in passages if doc_id < before_doc_id
    ]
    expected = [
        sum(
            any(text[start:end] in passage for passage in earlier_passages)
            for start in range(end)
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        SuffixAutomaton(passages).matching_statistics(text, before_doc_id) == expected
    )


@pytest.mark.parametrize(("window", "shard_words"), [(13, 640), (4, 1 << 16)])
def test_removed_words_match_brute_force(spark, window, shard_words):
    rng = random.Random(window)
    shared_words = random_words(rng, 40)
    long_doc = random_words(rng, 50_000)
    excerpts = [
        shared_words[rng.randrange(20) : rng.randrange(20, 41)] for _ in range(120)
    ]
    texts = [
        rng.choices("xy", k=4) + excerpt + rng.choices("xy", k=4)
        for excerpt in excerpts
    ]
    texts += [rng.choices("ab", k=rng.randrange(60)) for _ in range(40)]
    texts += [
        long_doc,
        long_doc[-300:],
        ["z"] * 500,
        ["z"] * 30,
        random_words(rng, 20) * 2,
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(text) for text in texts
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], (rows[1][0], texts[2]), (None, texts[3])]
    result = remove_duplicate_substrings(
        documents(spark, rows), window, shard_words
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in result
    )
    assert {row.text for row in result if not row.n_removed} <= set(texts)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_heavily_duplicated_row_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text = " ".join(random_words(random.Random(3), 13))
    docs_df = documents(session, [(1, text), *[(2, text)] * 2000])
    with recorded_tasks(session) as tasks:
        removed_counts = collect_rows(
            remove_duplicate_substrings(docs_df, shard_words=256).select(
                "doc_id", "n_removed"
            )
        )
    assert removed_counts == [(1, 0), *[(2, 13)] * 2000]
    assert 0 < max(task.shuffled for task in tasks) < 1000
