"""Input profiling: null counts, duplicate rows and referential integrity."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from cargolink.sources.inputs import Inputs
from cargolink.sources.schemas import INPUT_SCHEMAS

# Maps each key column to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "vessels.vessel": ["port_calls.vessel", "encounters.vessel1", "encounters.vessel2"],
    "sites.poi": ["port_calls.poi", "overrides.poi"],
    "tankers.imo": ["vessels.imo"],
    "ports.code": ["sites.port"],
    "raw_bills.file": ["overrides.file"],
}


def profile_inputs(inputs: Inputs) -> DataFrame:
    """Validate input schemas and compute exact row, duplicate, null and distinct counts."""
    inputs.check()
    cells = [_cells(getattr(inputs, name), name) for name in INPUT_SCHEMAS]
    # Add a zero-count placeholder per column so that empty tables still appear in the profile.
    schema_columns = array(
        *(
            struct(lit(table), lit(column))
            for table, schema in INPUT_SCHEMAS.items()
            for column in schema.names
        )
    )
    placeholders = inputs.spark.range(0, 1, 1, 1).select(inline(schema_columns))
    value_counts = (
        reduce(DataFrame.unionByName, cells)
        .unionByName(
            placeholders.toDF("table_name", "column_name"), allowMissingColumns=True
        )
        .groupBy("table_name", "column_name", "value")
        .agg(
            F.sum(zeroifnull("copies")).alias("rows"),
            count("copies").alias("distinct_rows"),
        )
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.sum(when(isnull("value"), col("rows")).otherwise(0)).alias("null_count"),
        count("value").alias("distinct_count"),
    )


def find_broken_references(inputs: Inputs) -> DataFrame:
    """Find foreign keys with no matching ship, site, port or bill, which joins silently drop.

    Foreign keys and referenced keys are unioned and aggregated together. This avoids a join, and
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """

    def select_key_values(
        qualified_column: str, foreign_keys: list[str], is_parent: bool
    ) -> DataFrame:
        table_name, column_name = qualified_column.split(".")
        return (
            getattr(inputs, table_name)
            .where(isnotnull(column_name))
            .select(
                explode(lit(foreign_keys)).alias("link"),
                col(column_name).cast("string").alias("missing_value"),
                lit(is_parent).alias("defined"),
            )
        )

    parent_keys = [
        select_key_values(parent, fks, True) for parent, fks in FOREIGN_KEYS.items()
    ]
    child_keys = [
        select_key_values(fk, [fk], False)
        for fks in FOREIGN_KEYS.values()
        for fk in fks
    ]
    return (
        reduce(DataFrame.unionByName, parent_keys + child_keys)
        .groupBy("link", "missing_value")
        .agg(count("*").alias("row_count"), bool_or("defined").alias("defined"))
        .where(~col("defined"))
        .drop("defined")
    )


def _cells(df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot each distinct row to one row per column, with its occurrence count in ``copies``."""
    distinct_rows = df.groupBy(df.columns).agg(count("*").alias("copies"))
    string_columns = [col(column).cast("string").alias(column) for column in df.columns]
    cells = distinct_rows.unpivot("copies", string_columns, "column_name", "value")
    return cells.withColumn("table_name", lit(table_name))
