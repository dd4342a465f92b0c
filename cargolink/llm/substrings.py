"""Exact substring deduplication: remove long word sequences that occur in an earlier document.

Documents are streamed through suffix automata built from reference shards, and the maximal spans
whose matching statistics reach a threshold are removed. The reference is the corpus itself, so
comparing every shard with every document would be quadratic. Anchors narrow down the candidates:

1. A window's anchor is its minimizer: the minimum hash of its shorter word n-grams. Identical
   windows have the same anchor, and adjacent windows usually share one.
2. Each repeated anchor gets a routing key (route): the minimum key of the text segments containing
   it. Consecutive windows with the same route form a passage, which is sharded by route. To avoid
   skew, windows with a hot anchor are routed individually by their own hashes.
3. A shard's reference is its set of distinct passages. It is replicated between executors to every
   slice of the passages to be matched against it, and each slice builds its own automaton.

Hashes are only used for routing; matching always compares the actual words.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from cargolink.llm.automaton import SuffixAutomaton, find_maximal_spans
from cargolink.llm.batches import hash_ngrams, iter_chunk_bounds, iter_utf8_texts
from cargolink.llm.staging import get_partition_count, checkpoint_table
from cargolink.operators.joins import salted_join

WORKING_BYTES = 1 << 20
# A route covers at most STRETCH_WINDOWS windows of a text. An anchor is hot if it occurs so often
# that a route of such anchors would exceed the size of SHARDS_PER_ROUTE shards.
STRETCH_WINDOWS, SHARDS_PER_ROUTE = 64, 4

_ORIGIN_FIELDS = {"doc_id": pa.int64(), "version": pa.int64(), "start": pa.int32()}
_PASSAGE = pa.struct(
    _ORIGIN_FIELDS | {"route": pa.int64(), "size": pa.int32(), "words": pa.binary()}
)
_MATCH = pa.struct(_ORIGIN_FIELDS | {"end": pa.int32()})
_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})
_DEDUP_RESULT = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN),
    }
)
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, shard_words: int = 1 << 16
) -> DataFrame:
    """Remove sequences of at least ``min_words`` words that occur in a document with a smaller id.

    Returns each row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and the
    ``removed`` spans as word offsets. Matching uses the original input, and repeats within a
    document are kept. ``shard_words`` sets the automaton size per task and doesn't affect results.

    Null text has no words and stays null. Rows with the same id are not deduplicated against each
    other, so duplicate rows get identical results. Rows with a null id are excluded from matching
    and keep their text. Other columns are dropped.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    keyed_docs = docs.select(col("doc_id").cast("bigint"), "text")
    keyed_docs = keyed_docs.withColumn("version", xxhash64("doc_id", "text"))
    valid_docs = keyed_docs.dropna()
    routes = _route_anchors(
        valid_docs, min_words, crowd=SHARDS_PER_ROUTE * shard_words // STRETCH_WINDOWS
    )
    passages = checkpoint_table(
        _extract_passages(salted_join(valid_docs, routes, "version"), min_words)
    )
    matches = _find_matches(passages, min_words, shard_words).groupBy(
        "doc_id", "version"
    )
    spans = checkpoint_table(
        matches.agg(collect_set(struct("start", "end")).alias("spans"))
    )
    remove_spans_udf = arrow_udf(_remove_spans, from_arrow_type(_DEDUP_RESULT))
    deduplicated = salted_join(keyed_docs, spans, ["doc_id", "version"], "left").select(
        "doc_id", remove_spans_udf("text", "spans").alias("remainder")
    )
    return deduplicated.select("doc_id", "remainder.*").withColumn(
        "text", col("text").cast("string")
    )


def _find_anchor_runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and anchor of each run of consecutive windows sharing an anchor.

    A window's anchor is the minimum hash of its word n-grams, where n is about half the window.
    """
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    anchors = hash_ngrams(words, window - window // 2).view(np.int64)
    for _ in range(window // 2):
        anchors = np.minimum(anchors[:-1], anchors[1:])
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return starts, anchors[starts]


def _route_anchors(docs: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return the repeated anchors and their routes for each document ``version``.

    Hot anchors, which occur more than ``crowd`` times, get a null route.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = (
                _find_anchor_runs(text.split(), window)
                for text in iter_utf8_texts(batch["text"])
            )
            starts, anchors = zip(*runs)
            versions = np.repeat(batch["version"].to_numpy(), list(map(len, starts)))
            segment_ids = np.concatenate(starts) // STRETCH_WINDOWS
            yield pa.record_batch(
                [versions, segment_ids, np.concatenate(anchors)], columns
            )

    columns = ["version", "stretch", "anchor"]
    anchors = checkpoint_table(
        docs.mapInArrow(extract_anchors, ", ".join(f"{c} bigint" for c in columns))
    )
    min_segment_key = F.min(shiftright("version", 1) + col("stretch"))
    repeated_anchors = checkpoint_table(
        anchors.groupBy("anchor")
        .agg(
            count("*").alias("n"),
            when(count("*") <= crowd, min_segment_key).alias("route"),
        )
        .where(col("n") > 1)
    )
    by_version = salted_join(anchors, repeated_anchors, "anchor").groupBy("version")
    return checkpoint_table(
        by_version.agg(collect_set(array("anchor", "route")).alias("routes"))
    )


def _extract_passages(routed_docs: DataFrame, window: int) -> DataFrame:
    def iter_passage_spans(
        words: list[bytes], routes: dict[int, int | None]
    ) -> Iterator[tuple]:
        """Yield the route and the start and end word offsets of each passage."""
        starts, anchors = (
            column.tolist() for column in _find_anchor_runs(words, window)
        )
        runs = zip(starts, [*starts[1:], len(words) - window + 1], anchors)
        for route, group in groupby(runs, key=lambda run: routes.get(run[2], "unique")):
            if route == "unique":
                continue
            run_starts, run_ends, _ = zip(*group)
            start, end = run_starts[0], run_ends[-1] + window - 1
            if route is None:
                window_hashes = (
                    hash_ngrams(words[start:end], window).view(np.int64).tolist()
                )
                yield from (
                    (key, pos, pos + window)
                    for pos, key in enumerate(window_hashes, start)
                )
            else:
                yield route, start, end

    def iter_passage_rows(
        doc_id: int, version: int, text: bytes, routes: list
    ) -> Iterator[tuple]:
        words = text.split()
        for route, start, end in iter_passage_spans(words, dict(routes)):
            yield doc_id, version, start, route, end - start, b" ".join(
                words[start:end]
            )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in iter_chunk_bounds(batch["text"], WORKING_BYTES):
                rows = [
                    row
                    for doc in batch[begin:end].to_pylist()
                    for row in iter_passage_rows(**doc)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _PASSAGE))

    binary_docs = routed_docs.withColumn("text", col("text").cast("binary"))
    return binary_docs.mapInArrow(extract, from_arrow_type(_PASSAGE))


def _find_matches(passages: DataFrame, min_words: int, shard_words: int) -> DataFrame:
    """Find each checkpointed passage's maximal matches with earlier documents in its shard."""

    def match_slice(reference: pa.Table, stream: pa.Table) -> pa.Table:
        reference_rows = zip(
            reference["first_id"].to_pylist(), reference["passage"].to_pylist()
        )
        automaton = SuffixAutomaton(
            (doc_id, words.split()) for doc_id, words in reference_rows
        )
        columns = (
            stream[name].to_numpy().tolist() for name in (*_ORIGIN_FIELDS, "words")
        )
        rows = [
            (doc_id, version, offset + start, offset + end)
            for doc_id, version, offset, words in zip(*columns)
            for start, end in find_maximal_spans(
                automaton.matching_statistics(words.split(), before=doc_id), min_words
            )
        ]
        return pa.Table.from_struct_array(pa.array(rows, _MATCH))

    num_shards = get_partition_count(
        passages.agg(F.sum("size")).first()[0] or 0, shard_words
    )
    # Include the Parquet row index so that duplicate rows get different salts.
    salt = xxhash64("version", "start", "_metadata.row_index")
    shard_id = pmod(xxhash64("route"), lit(num_shards))
    sharded = passages.withColumns({"shard": shard_id, "lot": salt}).drop("route")
    num_slices = ceil(F.sum("size") / (2 * shard_words)).alias("slices")
    slice_counts = checkpoint_table(sharded.groupBy("shard").agg(num_slices))
    by_passage = sharded.groupBy("shard", col("words").alias("passage"))
    references = salted_join(
        by_passage.agg(F.min("doc_id").alias("first_id")), slice_counts, "shard"
    )
    replicated = references.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    slice_id = pmod("lot", "slices")
    streams = salted_join(sharded, slice_counts, "shard").withColumn("slice", slice_id)
    return (
        replicated.select(
            col("shard").alias("of_shard"), "slice", "first_id", "passage"
        )
        .groupBy("of_shard", "slice")
        .cogroup(streams.drop("size", "slices", "lot").groupBy("shard", "slice"))
        .applyInArrow(match_slice, from_arrow_type(_MATCH))
    )


def _remove_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts.cast(pa.large_binary()).to_pylist(), matches):
        if not spans.is_valid:
            rows.append((text, len((text or b"").split()), 0, []))
            continue
        words = _WORD_AND_WHITESPACE.findall(text)
        start_counts, end_counts = (
            np.bincount(offsets, minlength=len(words) + 1)
            for offsets in spans.values.flatten()
        )
        removed_mask = np.cumsum(start_counts - end_counts) > 0
        bounds = np.flatnonzero(np.diff(removed_mask, prepend=False)).tolist()
        retained_spans = zip([0, *bounds[1::2]], [*bounds[::2], len(words)])
        remaining_text = b"".join(
            b"".join(words[start:end]) for start, end in retained_spans
        ).rstrip()
        rows.append(
            (
                remaining_text,
                len(words),
                removed_mask.sum(),
                list(zip(bounds[::2], bounds[1::2])),
            )
        )
    return pa.array(rows, _DEDUP_RESULT)
