"""Document quality filtering using heuristic rules and similarity to a trusted sample.

Unigrams and bigrams are hashed into a fixed number of buckets and counted over both the trusted
documents and the full raw corpus (Xie et al., 2023). A document's score is its log-likelihood
ratio under those two multinomials, divided by its n-gram count. Only bucket counts are shuffled,
and only Spark built-in functions are used.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_get,
    bit_or,
    call_function,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    get,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cargolink.llm.expressions import (
    WHITESPACE_CHARS,
    bind,
    constant_array,
    text_or_empty,
    total,
    split_words,
)
from cargolink.operators.joins import salted_join

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"

# Counts are collected to the driver and every task receives all weights; this caps them at 8 MB.
MAX_BUCKETS = 1 << 20
# Size of the trusted-id bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 16


@dataclass(frozen=True)
class LikelihoodRatio:
    """Quality model with per-bucket weights log(P(bucket | trusted) / P(bucket | raw))."""

    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the mean weight of the text's n-grams, or 0 if it has none."""
        weights = constant_array(self.weights, "double")

        def mean_weight(tokens: Column) -> Column:
            def score_token(prev_token: Column, token: Column) -> Column:
                unigram, bigram = _ngram_buckets(prev_token, token, len(self.weights))
                return weights[unigram] + weights[bigram]

            token_weights = zip_with(_previous_hashes(tokens), tokens, score_token)
            total_weight = aggregate(
                token_weights, lit(0.0), lambda acc, term: acc + term
            )
            return zeroifnull(try_divide(total_weight / 2, size(tokens)))

        return bind(_hash_tokens(text), mean_weight)


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for documents labelled ``quality`` 1 and never 0 or ``toxic``.

    The labels can grow with the corpus, so they are never broadcast. A fixed-size bitmap filters
    out most other documents before the shuffle, and the join removes the false positives.
    """
    is_trusted = (F.min("quality") == 1) & (zeroifnull(F.max("toxic")) == 0)
    trusted_ids = labels.groupBy("doc_id").agg(is_trusted.alias("clean")).where("clean")
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    word = pmod(shiftright(id_hash, 6), lit(BITMAP_WORDS))
    bit = id_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    masks = dict(trusted_ids.groupBy(word).agg(bit_or(mask)).collect())
    bitmap = constant_array(
        (masks.get(index, 0) for index in range(BITMAP_WORDS)), "bigint"
    )
    candidates = docs.select("doc_id", "text").where(bit_get(bitmap[word], bit) == 1)
    return salted_join(candidates, trusted_ids.hint("merge"), "doc_id", "left_semi")


def fit_likelihood_ratio(
    raw: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 16,
    pseudo_count: float = 10.0,
) -> LikelihoodRatio:
    """Fit the model from the n-gram counts of the ``text`` column in both DataFrames.

    Raw counts are scaled to the trusted total, then both are smoothed by adding ``pseudo_count``
    to every bucket. A small trusted sample therefore shrinks the weights towards zero, and an empty
    one gives all zeros. Null texts are ignored, and duplicate rows are counted each time.
    """
    if not 0 < buckets <= MAX_BUCKETS or pseudo_count <= 0:
        raise ValueError(f"Use 1 to {MAX_BUCKETS} buckets and a positive pseudo count")
    raw_counts = _count_ngrams(raw, buckets)
    trusted_counts = _count_ngrams(trusted, buckets)
    scale = trusted_counts.total() / max(raw_counts.total(), 1)
    ratios = (
        (trusted_counts[bucket] + pseudo_count)
        / (raw_counts[bucket] * scale + pseudo_count)
        for bucket in range(buckets)
    )
    return LikelihoodRatio(tuple(round(math.log(ratio), 3) for ratio in ratios))


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = -0.2
) -> DataFrame:
    """Add quality metrics, a ``score`` and the ``base_failed`` and ``kept`` flags to each document.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram).
    A document fails the base rules if it has fewer than 10 words or more than 20% repeated words.
    It is kept if it passes the base rules and scores at least ``min_score``.

    Null text is treated as empty: all its metrics are 0 and it fails. Duplicate rows and null ids
    are preserved. Other columns pass through unless overwritten by an output of the same name.
    """
    text = text_or_empty()
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    word_metrics = bind(
        split_words(text),
        lambda words: array(
            size(words), length(concat_ws("", words)), _count_repeated_words(words)
        ),
    )
    # The three word metrics share one split. Stage them in n_words, which is overwritten anyway.
    with_metrics = docs.withColumn("n_words", word_metrics).withColumns(
        {
            "n_words": col("n_words")[0],
            "word_chars": col("n_words")[1],
            "n_symbols": regexp_count(text, lit(SYMBOLS)).cast("bigint"),
            "n_dup_lines": bind(lines, _count_duplicates).cast("bigint"),
            "n_repeat_words": col("n_words")[2],
            "score": model.score(text),
        }
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    should_keep = ~base_failed & (col("score") >= min_score)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": should_keep})


def _hash_tokens(text: Column) -> Column:
    """Hash tokens, splitting before ASCII punctuation runs to expose noise attached to words."""
    return _hash_words(split_words(regexp_replace(text, r"\p{Punct}\p{Punct}*", " $0")))


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: crc32(word))


def _previous_hashes(hashes: Column) -> Column:
    return F.slice(concat(lit([0]), hashes), 1, size(hashes))


def _ngram_buckets(prev_token: Column, token: Column, buckets: int) -> list[Column]:
    """Return a token's unigram and bigram buckets. ``prev_token`` is 0 at the start of the text."""
    return [token % buckets, (shiftright(prev_token, 11) + token + 1) % buckets]


def _count_ngrams(docs: DataFrame, buckets: int) -> Counter[int]:
    hashed = docs.select(_hash_tokens(text_or_empty()).alias("tokens"))
    # A non-outer explode would make the optimiser tokenise again to filter out empty arrays.
    exploded = hashed.select(
        "tokens", posexplode_outer("tokens").alias("place", "token")
    )
    prev_token = zeroifnull(get("tokens", col("place") - 1))
    ngrams = exploded.select(
        explode(array(*_ngram_buckets(prev_token, col("token"), buckets)))
    )
    return Counter(
        dict(ngrams.toDF("bucket").dropna().groupBy("bucket").count().collect())
    )


def _count_duplicates(elements: Column) -> Column:
    return size(elements) - size(array_distinct(elements))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Sorting makes equal windows adjacent. The first pass sorts cheap hashes with each window's start
    in the low bits. The second sorts the actual words of the few windows with duplicate hashes.
    """

    def hash_windows(hashes: Column) -> Column:
        def combine_hashes(acc: Column, word_hash: Column) -> Column:
            return shiftleft(acc, 7).bitwiseXOR(word_hash)

        n_windows = size(hashes) - REPEAT_WINDOW + 1
        shifted = [
            F.slice(hashes, offset + 1, n_windows) for offset in range(REPEAT_WINDOW)
        ]
        return reduce(
            lambda left, right: zip_with(left, right, combine_hashes), shifted
        )

    def extract_window(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        window = concat_ws(" ", *(words[start + k] for k in range(REPEAT_WINDOW)))
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return total(
            transform(starts, lambda start, i: least(start - get(starts, i - 1), width))
        )

    def count_repeats(hashes: Column) -> Column:
        keys = transform(
            hashes, lambda value, start: shiftleft(value % 0xFFFFFFFB, 31) + start
        )
        candidates = _find_duplicate_elements(keys, lambda key: shiftright(key, 31))
        duplicates = _find_duplicate_elements(
            transform(candidates, extract_window), lambda entry: entry["window"]
        )
        n_covered = bind(sort_array(duplicates["start"]), count_covered_words)
        return when(_count_duplicates(hashes) > 0, n_covered).otherwise(0)

    n_repeated = bind(bind(_hash_words(words), hash_windows), count_repeats)
    return when(size(words) > REPEAT_WINDOW, n_repeated).otherwise(0)


def _find_duplicate_elements(
    elements: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all elements with a duplicate key. The key must be a prefix of their sort order."""

    def filter_duplicates(sorted_elements: Column) -> Column:
        def is_duplicate(element: Column, i: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_elements, i + step)) for step in (-1, 1)
            )
            return (key_fn(element) == prev_key) | (key_fn(element) == next_key)

        return F.filter(sorted_elements, is_duplicate)

    return bind(sort_array(elements), filter_duplicates)
