"""Column expressions for words and character spans, using only built-in Spark functions.

All expressions operate on a single row, so they need no shuffle or row key. They run in at most
``O(n log n)`` in the text length, regardless of the number of matches.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    floor,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character is about three times as fast as splitting on a regex.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a large array literal.

    Sending one string to the JVM is much faster than sending a literal per element.
    """
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step (Hillis-Steele)."""
    last_step = floor(log2(greatest(size(values), lit(1)))).cast("int")
    strides = transform(
        sequence(lit(0), last_step), lambda step: F.pow(2, step).cast("int")
    )
    return aggregate(
        strides,
        values,
        lambda acc, stride: transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        ),
    )


def find_all(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match has a ``value``, a ``start`` and exclusive ``end`` in code points, and up to
    ``context_chars`` characters ``before`` and ``after`` it. Context never overlaps another match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        end_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            prefix_scan(end_deltas, lambda acc, x: acc + x),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    return bind(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: array_if(
            size(matches) > 0,
            bind(split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        ),
    )


def array_if(condition: Column, elements: Column) -> Column:
    """Evaluate ``elements`` only where ``condition`` is true, otherwise return an empty array."""
    return when(condition, elements).otherwise(array())


def redact(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each group of overlapping or adjacent spans in the text with ``replacement``.

    ``spans`` must be sorted by ``start``. Text with no spans, including null, is left unchanged.
    """

    def mask_spans(chars: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        leading_gaps = transform(
            spans,
            lambda span, i: when(i == 0, slice_text(lit(0), span["start"])).when(
                span["start"] > ends[i - 1], slice_text(ends[i - 1], span["start"])
            ),
        )
        trailing_gap = slice_text(element_at(ends, -1), size(chars))
        return array_join(concat(leading_gaps, array(trailing_gap)), replacement)

    max_ends = prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    redacted = bind(
        split(text, ""), lambda chars: bind(max_ends, lambda e: mask_spans(chars, e))
    )
    return when(size(spans) > 0, redacted).otherwise(text)
