"""Tests for encoding against the reference tokenizer, and packing against sequential best fit."""

import bisect
import os
import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cargolink.llm.packing import assemble_sequences, pack_best_fit
from cargolink.llm.recipe import TOKENIZER_FILE
from cargolink.llm.tokens import ID_TYPE, Encoder, tokenize_documents
from tests.builders import make_df
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_FRAGMENTS = [*" \t\n\v\x1c\x85 ~'sSΣİ1.́😀", "<|endoftext|>", "word"]


def tokenizer_file(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_remaining_capacities(lengths, capacity):
    remaining = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect.bisect_left(remaining, length)
        bisect.insort(
            remaining,
            (
                remaining.pop(best_fit_index)
                if best_fit_index < len(remaining)
                else capacity
            )
            - length,
        )
    return remaining


def reference_bin_count(lengths, capacity):
    return len(reference_remaining_capacities(lengths, capacity))


def run_packing(spark, pieces, capacity):
    packed_df = pack_best_fit(
        with_conflicting_columns(make_df(spark, PIECE_SCHEMA, pieces)), capacity
    )
    return collect_rows(
        packed_df.select("sequence_id", "offset", "doc_id", "piece", "length")
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())

    @settings(deadline=None, max_examples=300, database=None)
    @given(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
    @example("it 's ~ ́e")
    @example(" ".join(f"{chr(n)} a{chr(n)} {chr(n)}a," for n in range(0x250)))
    def assert_token_ids_match(text):
        (ids,) = encoder.encode(pa.array([text]))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, ID_TYPE).tolist() == expected

    assert_token_ids_match()


def test_sequences_are_contiguous_and_count_is_near_reference(spark):
    rng = random.Random(1)
    lengths = [min(512, 1 + int(rng.lognormvariate(4.3, 1))) for _ in range(3000)]
    pieces = [(n, 0, length) for n, length in enumerate(lengths)] + [
        (None, 0, 100)
    ] * 1500
    packed_rows = run_packing(spark, pieces, 512)
    sequence_lengths = defaultdict(int)
    assert sort_rows(row[2:] for row in packed_rows) == sort_rows(pieces)
    for sequence_id, offset, *_, length in packed_rows:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 512
    assert len(sequence_lengths) <= 1.005 * reference_bin_count(
        [length for *_, length in pieces], 512
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [2100] * 1000 + [100] * 19_000,
        [2400] * 1000 + [1690] * 1000,
        random.Random(3).choices(range(1, 4097), k=3000) + [700, 33, 1] * 2000,
    ],
    ids=["many short ones per gap", "one per gap", "all lengths"],
)
def test_remaining_capacities_match_reference_for_skewed_lengths(spark, lengths):
    pieces = [(n, 0, length) for n, length in enumerate(lengths)]
    packed_rows = run_packing(spark, pieces, 4096)
    sequence_lengths = defaultdict(int)
    assert sort_rows(row[2:] for row in packed_rows) == sort_rows(pieces)
    for sequence_id, offset, *_, length in packed_rows:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) == reference_bin_count(lengths, 4096)
    assert sorted(
        4096 - used for used in sequence_lengths.values()
    ) == reference_remaining_capacities(lengths, 4096)


def test_assigns_best_fit_bin_regardless_of_row_order(spark):
    pieces = [
        (n, 0, length) for n, length in enumerate([90, 80, 70, 60, 60, 19, 19, 9])
    ]
    packed_rows = run_packing(spark, pieces, 100)
    assert sorted((row[1], row[-1]) for row in packed_rows if row[1]) == [
        (70, 19),
        (80, 19),
        (90, 9),
    ]
    assert run_packing(spark, pieces[::-1], 100) == packed_rows


def test_sequences_preserve_document_token_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        " ".join(random_words(random.Random(2), 20_000)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, *ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
    pieces_df = tokenize_documents(
        documents(spark, rows), tokenizer_file(), end_id=1, capacity=64
    )
    unpacked = Counter()
    for row in assemble_sequences(pack_best_fit(pieces_df, 64)).collect():
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        bounds = pairwise([*row.offsets, len(ids)])
        unpacked.update(
            (doc_id, *ids[a:b]) for doc_id, (a, b) in zip(row.doc_ids, bounds)
        )
    assert unpacked == expected


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert run_packing(spark, [], 8) == []
    with pytest.raises(Exception, match="length from 1 to 8"):
        run_packing(spark, [(1, 0, 9)], 8)
