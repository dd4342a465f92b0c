"""Span-level language identification.

A word's script determines its candidate languages, which are scored by character n-grams. Viterbi
decoding over those scores, with a penalty for each language switch, segments the text into spans.
Training shuffles only counts, and inference needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from cargolink.llm.batches import iter_chunk_bounds, iter_utf8_texts
from cargolink.llm.language_model import (
    NUM_FEATURES,
    LanguageModel,
    tokenize_texts,
    build_script_table,
)
from cargolink.llm.viterbi import decode_best_runs

UNDETERMINED = "und"

# Counts are collected to the driver and every executor gets the model. This keeps it under 70 MB.
MAX_LANGUAGES = 256
# A task processes about this many bytes of text per chunk, divided by the number of languages.
WORKING_BYTES = 4 << 20

_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})
_LANGUAGE_RESULT = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN)}
)
_WORD = re.compile(r"\S+", re.ASCII)


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model on the full text of every row with a non-null ``text`` and ``lang``.

    Duplicate rows are counted each time. With no usable rows, the model has no languages.
    """
    train_df = labelled_df.select("lang", "text").dropna()
    language_rows = (
        train_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(row["lang"] for row in language_rows))
    script_table = build_script_table()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(int)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for start, end in iter_chunk_bounds(texts, WORKING_BYTES // 4):
                    tokens = tokenize_texts(texts[start:end], script_table)
                    counts_by_language[language.as_py()] += tokens.feature_counts()
        for language, counts in counts_by_language.items():
            feature_ids = np.flatnonzero(counts)
            flat_indices = feature_ids * len(languages) + languages.index(language)
            yield pa.record_batch({"cell": flat_indices, "n": counts[feature_ids]})

    partial_counts_df = train_df.mapInArrow(count_features, "cell bigint, n bigint")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((NUM_FEATURES, len(languages)))
    counts.put(totals["cell"].to_numpy(), totals["n"].to_numpy())
    return LanguageModel.from_counts(languages, counts, script_table)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add a ``language`` struct with the primary ``lang``, a ``score`` in [0, 1], and ``spans``.

    Each span has a ``start`` and ``end`` in code points and a ``lang``. Spans cover ``text``
    without gaps or overlaps. The primary language is the one whose spans contain the most letters,
    with ties broken alphabetically. The score is its share of all letters (excluding unknown
    scripts from the numerator) multiplied by its posterior probability over its own spans.

    The result is ``und`` with score 0 and no spans if the text is null or has no letters, or if the
    model has no languages. Duplicate rows and null IDs are preserved. Other columns pass through,
    but an existing ``language`` column is overwritten.
    """
    chunk_size = WORKING_BYTES // max(len(model.languages), 4)

    @arrow_udf(from_arrow_type(_LANGUAGE_RESULT))
    def identify(texts: pa.Array) -> pa.Array:
        predictions = []
        for start, end in iter_chunk_bounds(texts, chunk_size):
            predictions += _label_texts(
                texts[start:end].fill_null(""), model, switch_penalty
            )
        return pa.array(predictions, _LANGUAGE_RESULT)

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for a filter on the result.
    return docs_df.withColumn("language", identify.asNondeterministic()("text"))


def _label_texts(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Iterator[tuple]:
    undetermined = (UNDETERMINED, 0.0, [])
    if not model.languages:
        yield from [undetermined] * len(texts)
        return
    tokens = tokenize_texts(texts, model.scripts)
    scores = model.score(tokens).take(tokens.entries, axis=0)
    known_letters = tokens.letters * model.candidates.any(axis=1)[tokens.scripts]
    cum_letters, cum_known = (
        _prefix_sums(n[tokens.entries]) for n in (tokens.letters, known_letters)
    )
    cum_scores = _prefix_sums(scores)
    for text, runs in zip(
        iter_utf8_texts(texts), decode_best_runs(scores, tokens.bounds, penalty)
    ):
        letter_counts = [0.0] * len(model.languages)
        for start, end, label in runs:
            letter_counts[label] += cum_letters[end] - cum_letters[start]
        if not any(letter_counts):
            yield undetermined
            continue
        primary_label = letter_counts.index(max(letter_counts))
        primary_runs = [
            (start, end) for start, end, label in runs if label == primary_label
        ]
        log_likelihoods = sum(
            cum_scores[end] - cum_scores[start] for start, end in primary_runs
        )
        posterior = np.exp(
            log_likelihoods[primary_label] - np.logaddexp.reduce(log_likelihoods)
        )
        share = sum(
            cum_known[end] - cum_known[start] for start, end in primary_runs
        ) / sum(letter_counts)
        spans = _to_code_point_spans(
            text.decode(errors="replace"), runs, model.languages
        )
        yield model.languages[primary_label], float(share * posterior), spans


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, axis=0, dtype=np.float64, include_initial=True)


def _to_code_point_spans(
    text: str, runs: list[tuple], languages: tuple[str, ...]
) -> list[tuple]:
    word_starts = (
        [word.start() for word in _WORD.finditer(text)] if len(runs) > 1 else []
    )
    # Skip the empty token produced by leading whitespace, which has no entry in word_starts.
    first_word = runs[0][0] + (not _WORD.match(text))
    bounds = [
        0,
        *(word_starts[start - first_word] for start, _, _ in runs[1:]),
        len(text),
    ]
    return [
        (*span, languages[label]) for span, (_, _, label) in zip(pairwise(bounds), runs)
    ]
