"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cargolink.llm import near_duplicates as operator
from cargolink.llm.minhash import MinHash
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.observation import recorded_writes


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * len(shingle_sets[i] | shingle_sets[j]):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def replace_random_word(rng, words):
    index = rng.randrange(len(words))
    return [*words[:index], *random_words(rng, 1), *words[index + 1 :]]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(operator, "BLOCK_SHINGLES", 12 * operator.MEMBER_SHINGLES)
    rng = random.Random(1)
    variants = [random_words(rng, 60)]
    for _ in range(200):
        variants.append(replace_random_word(rng, rng.choice(variants)))
    chain_words, shared_prefix, threshold_doc, long_doc = (
        random_words(rng, count) for count in (200, 50, 24, 60_000)
    )
    texts = rng.sample(variants, 130) + [
        chain_words[start : start + 40] for start in range(0, 160, 5)
    ]
    texts += [shared_prefix + random_words(rng, rng.randint(5, 30)) for _ in range(60)]
    texts += [
        threshold_doc,
        threshold_doc[:19],
        threshold_doc[6:],
        long_doc,
        replace_random_word(rng, long_doc),
    ]
    texts = [
        *map(" ".join, texts),
        "Two  Words",
        "two\twords",
        "Été",
        "été",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], (rows[1][0], texts[150]), (None, texts[2]), (None, "all alone")]
    result = collect_rows(operator.find_near_duplicates(documents(spark, rows)))
    assert result == sort_rows(brute_force(rows))


def test_deduplicates_large_group_with_linear_intermediate_row_count(spark):
    rng = random.Random(2)
    original = random_words(rng, 150)
    rows = [(n, " ".join(replace_random_word(rng, original))) for n in range(2000)]
    docs_df = documents(spark, [*rows, *[rows[0]] * 1000, (-1, None), (-1, None)])
    with recorded_writes() as writes:
        deduplicated_df = operator.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df.select("doc_id", "text")) == [
        (-1, None),
        rows[0],
    ]
    assert max(write.rows for write in writes) < 20 * len(rows)


def test_empty_input_has_no_groups(spark):
    assert operator.find_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_and_band_collision_rates_match_theory():
    minhash, rng = MinHash(), np.random.default_rng(1)
    unions = rng.integers(1 << 64, size=(1000, 40), dtype=np.uint64)
    hash_matches = np.array(
        [
            minhash.signature(union[:35]) == minhash.signature(union[5:])
            for union in unions
        ]
    )
    band_matches = hash_matches.reshape(len(unions), minhash.bands, minhash.rows).all(
        axis=2
    )
    assert hash_matches.mean() == pytest.approx(0.75, abs=0.005)
    assert band_matches.mean() == pytest.approx(0.75**minhash.rows, abs=0.01)
    assert (
        band_matches.any(axis=1).all() and minhash.plausible(hash_matches, True).all()
    )
