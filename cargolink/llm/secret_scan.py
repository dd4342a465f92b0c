"""Detect credentials using known patterns and the entropy of key-like strings.

The scan is a single projection of built-in Spark functions, with no shuffles or Python UDFs.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    instr,
    least,
    lit,
    log2,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cargolink.llm.expressions import bind, find_all, array_if, redact, text_or_empty


class SecretPattern(NamedTuple):
    """A regex whose matches are secrets if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


class CharacterClass(NamedTuple):
    """A key alphabet and the entropy threshold, in bits per character, for flagging a window.

    ``short_bits`` holds the thresholds for whole runs of each length from ``min_length`` to
    ``window - 1``, since shorter strings have a lower maximum entropy.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    short_bits: tuple[float, ...] = ()

    @property
    def min_length(self) -> int:
        """The minimum length for a run to be scored."""
        return self.window - len(self.short_bits)


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretPattern("hex", "[0-9a-f]{24,}", min_length=24),
)

# Each threshold is about two standard deviations below the entropy of a random window or run.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_hex",
        string.hexdigits,
        window=24,
        min_bits=3.1,
        short_bits=(2.8, 2.85, 2.91, 2.95, 3.0, 3.04, 3.08, 3.11),
    ),
    CharacterClass(
        "entropy_base32",
        string.ascii_uppercase + "234567",
        window=24,
        min_bits=3.6,
        short_bits=(3.2, 3.26, 3.32, 3.38, 3.44, 3.49, 3.54, 3.58),
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=3.95,
        short_bits=(3.48, 3.55, 3.62, 3.69, 3.75, 3.81, 3.86, 3.91),
    ),
)

# Common false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-]++[a-z]?[0-9]*+(?![a-z])|[/_-])++[0-9]{0,4}$",  # names, paths
    r"^[A-Z_-]+$",  # constants and uppercase words
    r"^[0-9_/+-]+$",  # numbers and dates
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",  # placeholders and alphabets
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the ``start``, ``end``, ``kind`` and ``entropy`` of each secret in ``text``.

    Matches of known patterns are always reported, with null entropy. In addition, each maximal run
    of a class's characters is a candidate. The whole run is reported if it contains no allow list
    match and any of its windows reaches the class's entropy threshold. Runs shorter than the
    window are scored as a whole, with a default minimum of 16 characters. Spans of different kinds
    may overlap. Offsets are in code points, and spans are sorted by start, then by kind in
    declaration order.

    Null or empty text has no secrets. Rows are scanned independently, so duplicate rows and null
    ids are preserved. Other columns pass through, but an existing ``secrets`` column is replaced.
    """
    text = text_or_empty()
    span_arrays = [
        _find_pattern_matches(text, rule, order)
        for order, rule in enumerate(SECRET_PATTERNS)
    ]
    if classes:
        entropy_spans = [
            _find_high_entropy_runs(text, char_class, allow_list, order)
            for order, char_class in enumerate(classes, len(span_arrays))
        ]
        prefilter_pattern = _build_run_pattern(
            "".join(c.alphabet for c in classes), min(c.min_length for c in classes)
        )
        span_arrays.append(
            array_if(text.rlike(prefilter_pattern), concat(*entropy_spans))
        )
    sorted_spans = sort_array(concat(*span_arrays))
    return docs.withColumn(
        "secrets", transform(sorted_spans, lambda span: span.dropFields("order"))
    )


def redact_secrets(docs: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Run ``scan_secrets`` and replace the secrets in ``text`` with ``marker``."""
    return scan_secrets(docs).withColumn(
        "text", redact(col("text"), col("secrets"), marker)
    )


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy over all sliding windows, in bits per character.

    Returns null if ``value`` is shorter than the window. Given character counts c, a window's
    entropy is log2(window) - sum(c log2 c) / window. Each step decrements one count and increments
    another, so only two terms of the sum are updated.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def update_state(state: Column, incoming: Column, outgoing: Column) -> Column:
        counts = state["counts"]
        decrement = when(outgoing >= 0, term_deltas[counts[outgoing] - 1]).otherwise(
            0.0
        )
        updated_counts = transform(
            counts,
            lambda n, i: n + (i == incoming).cast("int") - (i == outgoing).cast("int"),
        )
        return struct(
            updated_counts.alias("counts"),
            (state["sum"] + term_deltas[counts[incoming]] - decrement).alias("sum"),
            least(state["least"], when(outgoing >= 0, state["sum"])).alias("least"),
        )

    def scan_windows(symbols: Column) -> Column:
        steps = transform(
            symbols,
            lambda symbol, i: array(
                symbol, coalesce(get(symbols, i - window), lit(-1))
            ),
        )
        initial_state = struct(
            array_repeat(lit(0), len(alphabet)).alias("counts"),
            lit(0.0).alias("sum"),
            lit(math.inf).alias("least"),
        )
        return aggregate(
            F.filter(steps, lambda step: step[0] != step[1]),
            initial_state,
            lambda state, step: update_state(state, step[0], step[1]),
            lambda state: math.log2(window)
            - least(state["least"], state["sum"]) / window,
        )

    symbols = transform(split(value, ""), lambda char: instr(lit(alphabet), char) - 1)
    return when(F.length(value) >= window, bind(symbols, scan_windows))


def _find_pattern_matches(text: Column, rule: SecretPattern, order: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(secret) >= rule.min_length

    matches = F.filter(find_all(text, rule.pattern), meets_min_length)
    return transform(
        matches, lambda match: _build_span(match, rule.kind, order, lit(None))
    )


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], order: int
) -> Column:
    kind, alphabet, window, min_bits, short_bits = char_class
    thresholds = lit([*short_bits, min_bits])

    def score_run(run: Column) -> Column:
        entropy = coalesce(
            peak_entropy(run["value"], alphabet, window), _entropy(run["value"])
        )
        return _build_span(run, kind, order, entropy)

    def is_high_entropy(span: Column) -> Column:
        scored_length = least(span["end"] - span["start"], lit(window))
        return span["entropy"] >= thresholds[scored_length - char_class.min_length]

    runs = find_all(text, _build_run_pattern(alphabet, char_class.min_length))
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        runs = F.filter(runs, lambda run: ~run["value"].rlike(allow_pattern))
    return F.filter(transform(runs, score_run), is_high_entropy)


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy of an entire short string, in bits per character."""
    length = F.length(value)
    counts = transform(split(value, ""), lambda c: length - F.length(replace(value, c)))
    return aggregate(counts, lit(0.0), lambda acc, n: acc + log2(length / n)) / length


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    chars = "".join(c if c.isalnum() else f"\\{c}" for c in sorted(set(alphabet)))
    return f"[{chars}](?<![{chars}]{{2}})[{chars}]{{{min_length - 1},}}"


def _build_span(match: Column, kind: str, order: int, entropy: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(order).alias("order"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )
