"""Read and write text extracts of the input tables, as exported by a source database.

An extract is a folder of tab-separated files, each with a header, in the text format of
PostgreSQL's ``COPY``: ``\\N`` is null, and a backslash escapes itself and control characters.
A record is therefore always one line, so Spark can split large files, which it can't do with
quoted line breaks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    raise_error,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, StructField

from cargolink.sources.schemas import DATE, INPUT_SCHEMAS, TEXT, TIMESTAMP, schema

NULL_MARKER = r"\N"
ESCAPES = {
    "\0": r"\000",
    "\b": r"\b",
    "\t": r"\t",
    "\n": r"\n",
    "\v": r"\v",
    "\f": r"\f",
    "\r": r"\r",
}

# Spark's casts accept partial dates and ignore trailing text, so enforce these formats.
ISO_PATTERNS = {
    DATE: r"^\d{4}-\d\d-\d\d$",
    TIMESTAMP: r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?$",
}

# Disable quoting and whitespace trimming.
_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as an extract to a new folder."""
    fields = (_escape(F.col(name).cast("string")).alias(name) for name in df.columns)
    # The writer quotes lines that start with its comment character, so use one we always escape.
    df.select(*fields).write.options(**_CSV_OPTIONS, comment="\b").csv(folder)


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract of the input table ``name`` and cast it to the declared schema.

    The read fails on a header mismatch, a wrong field count or a value that can't be cast
    losslessly, regardless of the session's ANSI setting.
    """
    input_schema = INPUT_SCHEMAS[name]
    raw_df = (
        spark.read.schema(schema(**dict.fromkeys(input_schema.names, TEXT)))
        .options(
            **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", columnPruning=False
        )
        .csv(folder)
    )
    unescaped_df = raw_df.select(
        *(_unescape(F.col(col)).alias(col) for col in input_schema.names)
    )
    return unescaped_df.select(*(_cast_field(name, field) for field in input_schema))


def load_extract(
    spark: SparkSession, folder: str, name: str, table_path: str
) -> DataFrame:
    """Load an extract into a new typed Parquet table and return that table."""
    read_extract(spark, folder, name).write.parquet(table_path)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path)


def _escape(text: Column) -> Column:
    for character, escape in {"\\": "\\\\", **ESCAPES}.items():
        text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit(NULL_MARKER))


def _unescape(field: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    # Split on escaped backslashes first so they can't be read as the start of another escape.
    unescaped = array_join(transform(split(field, r"\\\\"), unescape_segment), "\\")
    return (
        when(field.isNull(), "")
        .when(~field.contains("\\"), field)
        .when(field != NULL_MARKER, unescaped)
    )


def _cast_field(table_name: str, field: StructField) -> Column:
    text = F.col(field.name)
    if field.dataType == TEXT:
        return text
    value = text.try_cast(field.dataType)
    is_valid = value.isNotNull()
    if isinstance(field.dataType, DecimalType):
        is_valid &= value == text.try_cast("decimal(38,20)")
    elif field.dataType in ISO_PATTERNS:
        is_valid &= text.rlike(ISO_PATTERNS[field.dataType])
    error_prefix = f"{table_name}.{field.name}: not a {field.dataType.simpleString()}: "
    cast_error = raise_error(concat(lit(error_prefix), text))
    return when(text.isNull() | is_valid, value).otherwise(cast_error).alias(field.name)
