"""Load the twelve input tables and validate them against their declared schemas."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cargolink.functions.time import timestamp_ntz_literal
from cargolink.session import run_concurrently
from cargolink.sources.schemas import INPUT_SCHEMAS

BILL_TABLES = ("raw_bills", "filings", "overrides", "aliases", "cargo_catalog")
MOVEMENT_TABLES = tuple(name for name in INPUT_SCHEMAS if name not in BILL_TABLES)

# The column recording when each row became available. The other tables have no history.
EVENT_TIME_COLUMNS = {
    "raw_bills": "update_time",
    "port_calls": "date_arrive",
    "encounters": "date_start",
    "filings": "filing_date",
}


class SchemaError(ValueError):
    """Raised when a declared input column is missing or has the wrong type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate and select an input's declared columns by name, dropping any extra columns."""
    expected_schema = INPUT_SCHEMAS[name]
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{name}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{name}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return (
        df
        if list(actual_types) == expected_schema.names
        else df.select(*expected_schema.names)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and validate ``<folder>/<name>.parquet``, which may be a single file or a folder."""
    return conform_to_schema(spark.read.parquet(f"{folder}/{name}.parquet"), name)


def filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Filter ``aliases``, ``overrides`` or ``cargo_catalog`` to the given ``kind`` values."""
    return df.where(col("kind").isin(*kinds))


class Inputs:
    """The input tables as attributes, each lazily loaded and validated on first access.

    ``source`` maps a table name to a DataFrame, so ``Inputs(spark, spark.table)`` reads from a
    catalog, and ``Inputs.from_folder`` from Parquet files.
    """

    raw_bills: DataFrame
    filings: DataFrame
    overrides: DataFrame
    aliases: DataFrame
    cargo_catalog: DataFrame
    port_calls: DataFrame
    encounters: DataFrame
    vessels: DataFrame
    tankers: DataFrame
    sites: DataFrame
    ports: DataFrame
    site_commodities: DataFrame

    def __init__(self, spark: SparkSession, source: Callable[[str], DataFrame]):
        self.spark = spark
        self._source = source

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Create inputs that read each table from ``<folder>/<name>.parquet``."""
        return cls(spark, partial(read_table, spark, folder))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        df = conform_to_schema(self._source(name), name)
        setattr(self, name, df)
        return df

    def check(self, *names: str) -> "Inputs":
        """Load and validate the named tables (all by default) to fail fast on invalid input."""
        unloaded_names = [
            name for name in names or INPUT_SCHEMAS if name not in vars(self)
        ]
        run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in unloaded_names)
        )
        return self

    def replace(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables replaced."""
        return Inputs(
            self.spark,
            lambda name: tables[name] if name in tables else getattr(self, name),
        )

    def known_before(self, cutoff_time: datetime) -> "Inputs":
        """Return a point-in-time view, keeping only events strictly before ``cutoff_time``."""
        cutoff = timestamp_ntz_literal(cutoff_time)
        return self.replace(
            **{
                name: getattr(self, name).where(
                    col(column).cast("timestamp_ntz") < cutoff
                )
                for name, column in EVENT_TIME_COLUMNS.items()
            }
        )
