"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Null, empty and whitespace-only texts, plus unusual characters that are not ASCII whitespace.
EDGE_CASE_TEXTS = [None, "", " \t\r\n\v\f ", "İ x ß\x1c😀 é\0"]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """anchor block component count digest document ids kept language length n_words node
    offset personal piece rank row Score secrets sequence_id size start tokens version""".split()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame with up to three partitions and extra conflicting columns."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS`` with the literal value ``"extra"``."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, alphabet: str = "aeinrst"
) -> list[str]:
    """Generate random words of three to seven letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]
