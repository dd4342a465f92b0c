"""Production settings and helpers shared by the corpus queries and the pipeline."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cargolink.llm.language import fit_language_model
from cargolink.llm.language_model import LanguageModel
from cargolink.llm.mixing import Source
from cargolink.llm.packing import pack_best_fit
from cargolink.llm.tokens import tokenize_documents

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language model on labelled documents, excluding the holdout split."""
    return fit_language_model(docs.where(~held_out()))


def source_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [index % 3 + 1 for index in range(len(sources))]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's placement and token id checksum.

    The tokenizer is loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
