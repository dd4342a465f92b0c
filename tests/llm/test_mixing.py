"""Tests for source mixing against hand-computed targets and schedule invariants."""

import random
from collections import Counter, defaultdict

import pytest

from cargolink.llm import mixing
from cargolink.llm.recipe import source_weights
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words

BLOCK_SIZE = 16


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["a", "B", "é", "tiny", None], [20, 6, 6, 1, 3], k=400)
    random_rows = [
        (n, "w " * rng.randint(1, 300), None, source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [(None, text, None, "a") for text in EDGE_CASE_TEXTS] + [
        (-1, "", None, "wordless")
    ]
    return [
        *random_rows,
        *random_rows[:5],
        *edge_case_rows,
        (-2, "w " * 30_000, None, "B"),
    ]


def run_mix_sources(spark, rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "SLOTS_PER_SOURCE", 1)
        return mixing.mix_sources(
            documents(spark, rows), source_weights, block_words=BLOCK_SIZE
        )


def collect_schedule(mixture):
    scheduled_df = mixture.schedule.join(mixture.documents, "row")
    return collect_rows(
        scheduled_df.select(
            "slot", "offset", "length", "start", "document.doc_id", "source"
        )
    )


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return run_mix_sources(spark, rows)


@pytest.fixture(scope="module")
def usage(mixture):
    return mixture.usage().collect()


@pytest.fixture(scope="module")
def schedule(mixture):
    return collect_schedule(mixture)


def test_redistributes_excess_until_no_source_exceeds_epoch_cap():
    sizes = {"a": 830, "b": 10, "c": 160, None: 0}
    targets = mixing.compute_capped_targets(
        sizes, {"a": 1, "b": 2, "c": 2, None: 1}, max_epochs=3
    )
    assert targets == {"a": 490, "b": 30, "c": 480, None: 0}
    with pytest.raises(ValueError, match="positive weight"):
        mixing.compute_capped_targets({"a": 1}, {"a": 0}, 3)


def test_each_source_is_near_target_and_samples_documents_evenly(rows, usage):
    assert Counter((r.document.doc_id, r.size) for r in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    for source in {row.source for row in usage}:
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= 6 * BLOCK_SIZE
        )
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)
    assert sum({row.source: row.target for row in usage}.values()) == pytest.approx(
        sum(row.size for row in usage)
    )


def test_slots_hold_equal_blocks_and_windows_match_target_proportions(usage, schedule):
    slot_sizes, slot_sources = defaultdict(int), {}
    for slot, offset, length, _, _, source in schedule:
        assert (
            offset == slot_sizes[slot]
            and slot_sources.setdefault(slot, source) == source
        )
        slot_sizes[slot] += length
    targets = {row.source: row.target for row in usage}
    assert sum(size != BLOCK_SIZE for size in slot_sizes.values()) <= len(targets)
    for window_start in (0, 777, 3000):
        counts = Counter(
            slot_sources[slot] for slot in range(window_start, window_start + 2000)
        )
        for source, target in targets.items():
            assert abs(counts[source] - 2000 * target / sum(targets.values())) <= 5


def test_targets_smaller_than_a_block_are_met_in_a_large_mix(spark, monkeypatch):
    # Lower the slot threshold so a small table uses full-size blocks, as billions of words would.
    monkeypatch.setattr(mixing, "ENOUGH_SLOTS", 64)
    rows = [(n, "w " * 100, None, f"small {n}") for n in range(30)]
    rows += [(n, "w " * 1000, None, f"large {n % 2}") for n in range(30, 130)]
    mixture = mixing.mix_sources(documents(spark, rows), source_weights)
    usage = mixture.usage().collect()
    words_by_source = Counter()
    for row in usage:
        words_by_source[row.source] += row.taken
    assert sum(count == 0 for count in words_by_source.values()) == 0
    assert all(abs(words_by_source[row.source] - row.target) < 1 for row in usage)
    assert words_by_source.total() == sum(row.size for row in usage)
    doc_counts = Counter(row.doc_id for row in mixture.whole_documents().collect())
    assert [doc_counts[n] for n in range(30)] == [3] * 30
    slot_sizes = dict(collect_rows(mixture.schedule.groupBy("slot").sum("length")))
    assert (
        sorted(slot_sizes) == list(range(len(slot_sizes)))
        and max(slot_sizes.values()) == 1024
    )


def test_target_below_one_word_rounds_up_to_one(spark):
    docs_df = documents(
        spark, [(n, "w " * 10, None, source) for n, source in enumerate("abc")]
    )
    usage_df = mixing.mix_sources(docs_df, lambda sources: [1000, 1, 1100]).usage()
    assert usage_df.where("source = 'b'").first().taken == 1


def test_schedule_is_independent_of_row_order(spark, rows, schedule):
    assert collect_schedule(run_mix_sources(spark, rows[::-1])) == schedule


@pytest.mark.parametrize("wordless", [[], [(1, None), (2, " ")]])
def test_usage_is_zero_when_input_has_no_words(spark, wordless):
    usage_df = (
        run_mix_sources(spark, wordless)
        .usage()
        .select("size", "source_size", "target", "taken")
    )
    assert collect_rows(usage_df) == [(0, 0, 0, 0)] * len(wordless)
