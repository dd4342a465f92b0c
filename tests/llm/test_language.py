"""Tests for language ID on synthetic languages, with Viterbi checked against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from cargolink.llm import language
from cargolink.llm.viterbi import decode_best_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words

ALPHABETS = {"aa": "aeinrst", "bb": "aeouklm", "cc": "аеинрст"}


def make_text(lang, word_count, seed=0):
    return " ".join(random_words(random.Random(seed), word_count, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text(lang, 200, seed=n), lang)
        for lang in ALPHABETS
        for n in range(1, 20)
    ]
    edge_case_rows = [(None, text, "aa") for text in EDGE_CASE_TEXTS] + [
        (1, "no label"),
        rows[0],
    ]
    return language.fit_language_model(documents(spark, rows + edge_case_rows))


def predict_languages(spark, model, texts):
    rows = language.identify_languages(
        documents(spark, enumerate(texts)), model
    ).collect()
    return [row.language for row in sorted(rows, key=lambda row: row.doc_id)]


def test_viterbi_matches_best_brute_force_score():
    def score_path(path, emissions):
        return emissions[np.arange(len(emissions)), list(path)].sum() - 3 * sum(
            a != b for a, b in pairwise(path)
        )

    rng = np.random.default_rng(1)
    bounds = np.r_[0, rng.integers(0, 7, 60).cumsum()]
    scores = rng.integers(-6, 1, (bounds[-1], 3)).astype(np.float32)
    for (start, end), runs in zip(
        pairwise(bounds), decode_best_runs(scores, bounds, 3.0), strict=True
    ):
        path, emissions = [label for a, b, label in runs for _ in range(a, b)], scores[
            start:end
        ]
        assert len(path) == len(emissions)
        assert score_path(path, emissions) == max(
            score_path(p, emissions) for p in product(range(3), repeat=len(emissions))
        )


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [(lang, count) for lang in ALPHABETS for count in (8, 300, 300)] + [
        ("bb", 100_000)
    ]
    predictions = predict_languages(
        spark, model, [make_text(*case).upper() for case in cases]
    )
    assert [(p.lang, len(p.spans)) for p in predictions] == [
        (lang, 1) for lang, _ in cases
    ]
    assert all(0.99 < prediction.score <= 1 for prediction in predictions)


def test_segments_mixed_text_at_language_boundaries(spark, model):
    parts = [
        " 😀 " + make_text("aa", 30) + "\n",
        make_text("bb", 90) + " ",
        make_text("cc", 1) + " ",
    ]
    foreign_word_text = (
        f"{make_text('aa', 30)} {make_text('bb', 1)} {make_text('aa', 30)}"
    )
    mixed_result, foreign_word_result = predict_languages(
        spark, model, ["".join(parts), foreign_word_text]
    )
    bounds = np.cumsum([0, *map(len, parts)]).tolist()
    assert mixed_result.spans == [
        (*span, lang) for span, lang in zip(pairwise(bounds), ALPHABETS)
    ]
    assert mixed_result.lang == "bb" and mixed_result.score == pytest.approx(
        0.75, abs=0.03
    )
    assert len(foreign_word_result.spans) == 1


def test_texts_without_known_letters_score_zero(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 😀 ́", "λόγος"]
    )
    assert predictions == [("und", 0, [])] * 4 + [("aa", 0, [(0, 5, "aa")])]


def test_handles_empty_training_and_prediction_inputs(spark, model):
    untrained_model = language.fit_language_model(documents(spark, []))
    assert predict_languages(spark, untrained_model, ["words"]) == [("und", 0, [])]
    assert predict_languages(spark, model, []) == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        language.fit_language_model(documents(spark, [(1, "a", "aa"), (2, "b", "bb")]))
