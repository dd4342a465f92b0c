"""Grade code prediction for cargo descriptions with no matching alias."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    size,
    split,
    zip_with,
)

from cargolink.functions.text import normalize_lookup_key, trigrams
from cargolink.sources.scratch import stage

# Each grade has only a few spellings, so smoothing must be low enough to penalise unseen terms.
SMOOTHING = 0.05


def classify_unmapped_grades(raw_bills: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return unmapped descriptions with a ``bills`` count, ``predicted_code`` and ``confidence``.

    A naive Bayes classifier is trained on the dictionary's spellings. It uses the whole
    description and ignores out-of-vocabulary terms such as lot numbers and remarks.
    """
    entries = dictionary.select(
        normalize_lookup_key("spelling").alias("description"), "code"
    )
    entries = stage(entries.where(col("description") != "").distinct())
    unmapped = (
        raw_bills.groupBy(normalize_lookup_key("grade").alias("description"))
        .agg(count("*").alias("bills"))
        .where(col("description") != "")
        .join(entries, "description", "left_anti")
    )
    examples = entries.where(col("code") != "")
    if examples.isEmpty():
        null = lit(None)
        return unmapped.withColumns(
            {"predicted_code": null.cast("string"), "confidence": null.cast("double")}
        )

    terms = _extract_terms(col("description"))
    examples = examples.withColumn("terms", terms)
    term_count = examples.agg(F.sum(size("terms"))).first()[0]
    model = Pipeline(
        stages=[
            StringIndexer(
                inputCol="code", outputCol="label", stringOrderType="alphabetAsc"
            ),
            CountVectorizer(
                inputCol="terms",
                outputCol="features",
                binary=True,
                vocabSize=term_count,
            ),
            NaiveBayes(smoothing=SMOOTHING),
        ]
    ).fit(examples)
    indexer, vectorizer, classifier = model.stages
    return classifier.transform(
        vectorizer.transform(unmapped.withColumn("terms", terms))
    ).select(
        "description",
        "bills",
        get(lit(indexer.labels), col("prediction").cast("int")).alias("predicted_code"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _extract_terms(text: Column) -> Column:
    """Extract character trigrams to tolerate typos and word bigrams to tell "NO. 2" from "LOT 2"."""
    words = split(text, r"[^\p{L}\p{N}]+")
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda left, right: concat_ws(" + ", left, right)
    )
    return concat(trigrams(concat(lit(" "), text, lit(" "))), bigrams)
