"""Queries that run each corpus operator on a full table in a folder and return a flat report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from cargolink.llm import recipe
from cargolink.llm.expressions import text_or_empty, split_words
from cargolink.llm.language import identify_languages
from cargolink.llm.mixing import mix_sources
from cargolink.llm.near_duplicates import find_near_duplicates
from cargolink.llm.pii import find_personal_data, fit_span_classifiers
from cargolink.llm.pii_labelers import PII_KINDS
from cargolink.llm.quality import (
    fit_likelihood_ratio,
    evaluate_quality,
    select_trusted_documents,
)
from cargolink.llm.recipe import read_corpus_table
from cargolink.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from cargolink.llm.substrings import remove_duplicate_substrings
from cargolink.llm.vector_search import quantize_embeddings, search_top_k


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of known-pattern matches."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    known_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    scanned = scan_secrets(read_corpus_table(spark, folder))
    return scanned.select(
        "doc_id", *_summarize_spans(col("secrets"), known_spans, kinds)
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report quality metrics and flags. Documents labelled good and never toxic are trusted."""
    docs = read_corpus_table(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    model = fit_likelihood_ratio(docs, select_trusted_documents(docs, labels))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "score"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's size, its source's size and target, and its sampled word count."""
    mixture = mix_sources(read_corpus_table(spark, folder), recipe.source_weights)
    return mixture.usage().select(
        "document.doc_id", "size", "source_size", "target", "taken"
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate component and whether the document is kept."""
    return find_near_duplicates(read_corpus_table(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those marked ``certain``."""
    docs = read_corpus_table(spark, folder)
    kinds = [kind.name for kind in PII_KINDS if kind.certain]
    certain_spans = F.filter("personal", lambda span: span["certain"])
    annotated = find_personal_data(docs, fit_span_classifiers(docs))
    return annotated.select(
        "doc_id", *_summarize_spans(col("personal"), certain_spans, kinds)
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other embeddings by dot product for each id divisible by 100."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, folder, "embeddings"), scale=1024
    )
    return search_top_k(vectors, queries=vectors.where(col("vec_id") % 100 == 0), k=10)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the sequence and offset assigned to each document piece."""
    return recipe.pack_documents(read_corpus_table(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; report word counts and a hash of the kept text."""
    kept_hash = sha2(array_join(split_words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_duplicate_substrings(read_corpus_table(spark, folder))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_hash)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language using a model trained without the held-out set."""
    docs = read_corpus_table(spark, folder)
    return identify_languages(docs, recipe.train_language_model(docs)).select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        size("language.spans").alias("n_spans"),
    )


def _summarize_spans(
    all_spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(all_spans).alias("spans"),
    ]
