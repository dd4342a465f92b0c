"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output from a Parquet table in the shared checkpoint
folder. All stages except the last preserve their input columns, including extra ones, and every
stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from cargolink.llm import recipe
from cargolink.llm.language import identify_languages
from cargolink.llm.mixing import mix_sources
from cargolink.llm.near_duplicates import drop_near_duplicates
from cargolink.llm.secret_scan import redact_secrets
from cargolink.llm.staging import checkpoint_table

MIN_LANGUAGE_SCORE = 0.6


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language, using a model trained on their ``lang`` labels.

    Texts that are null, have no letters or mix languages evenly are dropped. If no document has a
    label, all are dropped. Missing labels are filled with the prediction. Duplicate rows are kept
    or dropped together.
    """
    scored_df = identify_languages(
        _wrap_documents(docs), recipe.train_language_model(docs)
    )
    lang = coalesce("document.lang", "language.lang")
    identified_df = scored_df.where(col("language.score") >= MIN_LANGUAGE_SCORE)
    return identified_df.select(
        col("document").withField("lang", lang).alias("row")
    ).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per group. Texts without words never match."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``, keeping every row.

    Rows without secrets, including all null and empty texts, are unchanged.
    """
    document = col("document")
    redacted = document.withField("text", col("text"))
    redacted = redacted.withField("n_chars", length("text").cast("bigint"))
    row = when(size("secrets") > 0, redacted).otherwise(document)
    return (
        redact_secrets(_wrap_documents(docs)).select(row.alias("row")).select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, up to three copies each. Rows without words are dropped."""
    return mix_sources(docs, recipe.source_weights, carry=["*"]).whole_documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return each chunk's placement.

    A null text contributes only its end-of-document token.
    """
    return recipe.pack_documents(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_copy),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs = recipe.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, to avoid name collisions with added columns."""
    return docs.select("text", struct("*").alias("document"))
