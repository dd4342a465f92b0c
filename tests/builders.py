"""Helpers for building small test tables from inline rows."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cargolink import Inputs
from cargolink.sources.schemas import INPUT_SCHEMAS

at = datetime.fromisoformat
day = date.fromisoformat

# Terminals 1 and 2 share a port, 3 is in the same state, 4 is in another; 8 and 9 are non-US.
PLACES = {
    "ports": [
        (10, "NORTH BAY", "UNITED STATES", "TX"),
        (20, "SOUTH BAY", "UNITED STATES", "TX"),
        (30, "EAST BAY", "UNITED STATES", "LA"),
        (90, "FAR BAY", "FARLAND", None),
    ],
    "sites": [
        (1, 10, "Terminal", "D", "AAA", "US"),
        (2, 10, "Terminal", "D", "BBB", "US"),
        (3, 20, "Terminal", "D", "CCC", "US"),
        (4, 30, "Terminal", "D", "DDD", "US"),
        (8, 90, "Lightering Zone", "D", "ZZZ", "FL"),
        (9, 90, "Terminal", "D", "ZZZ", "FL"),
    ],
    "site_commodities": [(poi, "D", "B") for poi in (1, 2, 3, 4, 8, 9)],
}
LOOKUPS = {
    "aliases": [
        ("diesel", "product", "DS01"),
        ("xylene", "product", "pc01"),
        ("north bay", "port", None, 10, "AAA", "US"),
    ],
    "cargo_catalog": [
        ("DS01", "product", "7.5", None, "DISTILLATE"),
        ("DISTILLATE", "report", None, None, None, "D"),
    ],
}


def make_fleet(size: int) -> dict[str, list]:
    """Build rows for vessels named ``SHIP n``, with n as both tracking ID and IMO number."""
    vessel_ids = range(1, size + 1)
    return {
        "vessels": [(n, n) for n in vessel_ids],
        "filings": [(f"SHIP {n}", n, "111", "2024-01-01") for n in vessel_ids],
    }


def make_bill(
    file: str | None, ship: int, bill_date: str | None = "2024-06-15", **overrides
) -> dict:
    """Build a raw bill record, defaulting to diesel from North Bay."""
    defaults = {
        "vessel": f"ship {ship}",
        "grade": "diesel",
        "port": "north bay",
        "bbls": 750,
    }
    return {"file": file, "bill_date": bill_date, **defaults, **overrides}


def make_port_call(
    ship: int, poi: int, timestamp: str | datetime, rise: int = 1
) -> tuple:
    """Build a port call row that starts and ends at ``timestamp``."""
    return (ship, poi, timestamp, timestamp, 8, 8 + rise)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Omitted columns are null. Dates, timestamps and decimals may be given as strings.
    """
    arrow_schema = to_arrow_schema(schema)
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    typed_records = [
        {
            name: _coerce_value(value, arrow_schema.field(name).type)
            for name, value in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, arrow_schema)


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Build a DataFrame from rows in any format accepted by ``make_arrow_table``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_inputs(spark: SparkSession, **tables) -> Inputs:
    """Build ``Inputs`` from the given rows. Omitted tables are empty."""
    return Inputs(
        spark, lambda name: make_df(spark, INPUT_SCHEMAS[name], tables.get(name, []))
    )


def write_inputs(input_dir: Path, tables: dict[str, list]) -> str:
    """Write all twelve input tables as Parquet. Omitted tables are empty."""
    input_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return at(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return day(value)
    return value
