"""PII detection using a span classifier trained with weak supervision.

The first pass counts each combination of kind, votes and shape features across the corpus; there
are fewer than 20,000. Expectation-maximisation estimates labeler reliabilities and soft labels from
the counts, and a logistic classifier is fitted to those labels for each kind. The second pass
applies it as a column expression. Both passes use only Spark built-ins, and no text is shuffled.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exp,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from cargolink.llm import weak_labels
from cargolink.llm.expressions import (
    bind,
    find_all,
    array_if,
    redact,
    prefix_scan,
    text_or_empty,
)
from cargolink.llm.pii_labelers import CONTEXT_LENGTH, PII_KINDS, LABELERS, PiiKind

# Classifier features used alongside the labeler votes, as (match field, regex) pairs.
SHAPE_FEATURES = {
    "opens_sentence": ("before", r"(?:^|[.!?\n])\s*\z"),
    "follows_label": ("before", r"[:=]\s*\z"),
    "three_parts": ("value", r"^[^ .-]*+[ .-][^ .-]*+[ .-]"),
}
# A candidate with no votes defaults to non-PII unless the corpus indicates otherwise.
PRIOR_BIAS = -0.5


class SpanClassifier(NamedTuple):
    """Labeler reliabilities and model weights (bias, votes, shape features) for one PII kind."""

    reliabilities: dict[str, float]
    weights: list[float]


def fit_span_classifiers(docs: DataFrame) -> dict[str, SpanClassifier]:
    """Fit one classifier per PII kind on the candidate spans in ``text``.

    Duplicate rows are counted each time. A kind with no candidates falls back to majority voting.
    """

    def featurize_matches(kind: PiiKind, matches: Column) -> Column:
        return transform(
            matches,
            lambda match: struct(
                lit(kind.name).alias("kind"),
                _extract_features(kind, match).alias("features"),
            ),
        )

    candidates = docs.select(inline(_flat_map_candidates(featurize_matches)))
    feature_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    return {
        kind.name: _fit_classifier(
            [row for row in feature_counts if row.kind == kind.name]
        )
        for kind in PII_KINDS
    }


def find_personal_data(
    docs: DataFrame,
    classifiers: Mapping[str, SpanClassifier],
    min_probability: float = 0.6,
) -> DataFrame:
    """Add ``personal``: spans with ``start``, ``end``, ``kind``, ``certain`` and ``probability``.

    Valid email addresses, IP addresses, card numbers and international phone numbers are marked
    ``certain`` and always reported. Any other candidate is reported if its probability meets the
    threshold and it is not contained in an earlier span. Offsets are in code points, and spans are
    sorted by start, then by kind in ``PII_KINDS`` order.

    Null or empty text has no spans. Rows are processed independently, so duplicates and null ids
    are preserved. Other columns pass through, but an existing ``personal`` column is overwritten.
    """

    def classify(kind: PiiKind, match: Column) -> Column:
        weights = lit(classifiers[kind.name].weights)
        terms = zip_with(
            _extract_features(kind, match),
            weights,
            lambda value, weight: value * weight,
        )
        margin = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        needs_validation = kind.certain and kind.valid
        return struct(
            match["start"].alias("start"),
            lit(PII_KINDS.index(kind)).alias("order"),
            match["end"].alias("end"),
            lit(kind.name).alias("kind"),
            (
                kind.valid(match["value"]) if needs_validation else lit(kind.certain)
            ).alias("certain"),
            (1 / (1 + exp(-margin))).alias("probability"),
        )

    def classify_and_filter(kind: PiiKind, matches: Column) -> Column:
        spans = transform(matches, lambda match: classify(kind, match))
        return F.filter(
            spans, lambda s: s["certain"] | (s["probability"] >= min_probability)
        )

    def drop_nested_spans(spans: Column) -> Column:
        return bind(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans,
                lambda s, i: s["certain"]
                | (i == 0)
                | (s["end"] > get(max_ends, i - 1)),
            ),
        )

    pii_spans = bind(
        sort_array(_flat_map_candidates(classify_and_filter)), drop_nested_spans
    )
    return docs.withColumn(
        "personal", transform(pii_spans, lambda span: span.dropFields("order"))
    )


def redact_personal_data(
    docs: DataFrame,
    classifiers: Mapping[str, SpanClassifier],
    marker: str = "[PERSONAL]",
) -> DataFrame:
    """Run ``find_personal_data`` and replace the detected spans in ``text`` with ``marker``."""
    annotated = find_personal_data(docs, classifiers)
    return annotated.withColumn("text", redact(col("text"), col("personal"), marker))


def _flat_map_candidates(map_fn: Callable[[PiiKind, Column], Column]) -> Column:
    """Apply ``map_fn`` to each kind's matches in ``text`` and concatenate the resulting arrays."""
    text = text_or_empty()

    def map_kinds(numeric: bool) -> Column:
        kinds = [kind for kind in PII_KINDS if kind.numeric == numeric]
        return concat(
            *(map_fn(k, find_all(text, k.pattern, CONTEXT_LENGTH)) for k in kinds)
        )

    return concat(
        map_kinds(numeric=False), array_if(text.rlike("[0-9]"), map_kinds(numeric=True))
    )


def _extract_features(kind: PiiKind, match: Column) -> Column:
    shape_features = [
        match[field].rlike(pattern).cast("int")
        for field, pattern in SHAPE_FEATURES.values()
    ]
    return concat(lit([1]), kind.votes(match), array(*shape_features))


def _fit_classifier(feature_counts: list[Row]) -> SpanClassifier:
    n_features = 1 + len(LABELERS) + len(SHAPE_FEATURES)
    features = np.array([row["features"] for row in feature_counts], float).reshape(
        -1, n_features
    )
    counts = np.array([row["count"] for row in feature_counts], float)
    votes = features[:, 1 : 1 + len(LABELERS)]
    reliabilities = weak_labels.estimate_reliabilities(votes, counts)
    labels = weak_labels.compute_soft_labels(votes, reliabilities)
    prior = np.r_[
        PRIOR_BIAS, weak_labels.log_odds(reliabilities), np.zeros(len(SHAPE_FEATURES))
    ]
    weights = weak_labels.fit_logistic(features, labels, counts, prior)
    return SpanClassifier(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())
