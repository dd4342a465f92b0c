"""Test similarity joins against a brute-force comparison of all pairs, using synthetic strings."""

import random

import pytest

from cargolink.operators.similarity import (
    MAX_SHORT_TEXT_LENGTH,
    edit_distance_join,
    trigram_join,
)
from tests.builders import make_df
from tests.comparison import collect_rows

ALPHABET = "ABCÉ 𝔸"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    lengths = [
        0,
        1,
        2,
        3,
        5,
        8,
        12,
        20,
        90,
        *range(MAX_SHORT_TEXT_LENGTH - 2, MAX_SHORT_TEXT_LENGTH + 4),
    ]
    reference_texts = {
        "".join(rng.choices(ALPHABET, k=length)) for length in lengths * 2
    }
    return sorted(
        {add_typos(text, rng) for text in sorted(reference_texts) * 8}
    ), sorted(reference_texts)


def to_dataframes(spark, texts):
    return [make_df(spark, "text string", zip(values)) for values in texts]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, texts, max_edits):
    pairs = [
        (left, right, edit_distance(left, right))
        for left in texts[0]
        for right in texts[1]
    ]
    matches_df = edit_distance_join(*to_dataframes(spark, texts), max_edits)
    assert collect_rows(matches_df) == [pair for pair in pairs if pair[2] <= max_edits]


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_trigram_join_matches_brute_force(spark, texts, threshold):
    def get_trigrams(text):
        return {text[start : start + 3] for start in range(len(text) - 2)}

    pairs = [
        (
            left,
            right,
            len(get_trigrams(left) & get_trigrams(right))
            / len(get_trigrams(left) | get_trigrams(right)),
        )
        for left in texts[0]
        for right in texts[1]
        if get_trigrams(left) and get_trigrams(right)
    ]
    matches_df = trigram_join(*to_dataframes(spark, texts), threshold)
    assert collect_rows(matches_df) == [pair for pair in pairs if pair[2] >= threshold]
