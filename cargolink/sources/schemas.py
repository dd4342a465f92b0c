"""Schemas for all input and output tables.

No not-null or uniqueness constraints are assumed: any column may be null, and any row duplicated.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
QUANTITY = DecimalType(18, 6)
FACTOR = DecimalType(12, 6)
READING = DecimalType(5, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "raw_bills": schema(
        file=TEXT,
        bill_date=DATE,
        vessel=TEXT,
        flag=TEXT,
        grade=TEXT,
        shipper=TEXT,
        consignee=TEXT,
        notification=TEXT,
        port=TEXT,
        destination=TEXT,
        bbls=QUANTITY,
        weight_mt=QUANTITY,
        update_time=TIMESTAMP,
    ),
    "filings": schema(vessel_name=TEXT, imo=LONG, vessel_type=TEXT, filing_date=DATE),
    "overrides": schema(file=TEXT, kind=TEXT, imo=LONG, poi=LONG, event_time=TIMESTAMP),
    "aliases": schema(
        spelling=TEXT,
        kind=TEXT,
        code=TEXT,
        port_code=LONG,
        lo_city_code=TEXT,
        lo_country_code=TEXT,
    ),
    "cargo_catalog": schema(
        code=TEXT, kind=TEXT, t_to_b=FACTOR, api=READING, cd_report=TEXT, cmdty=TEXT
    ),
    "port_calls": schema(
        vessel=LONG,
        poi=LONG,
        date_arrive=TIMESTAMP,
        date_depart=TIMESTAMP,
        draught_arrive=READING,
        draught_depart=READING,
    ),
    "encounters": schema(vessel1=LONG, vessel2=LONG, date_start=TIMESTAMP),
    "vessels": schema(vessel=LONG, imo=LONG),
    "tankers": schema(imo=LONG, ship_type=TEXT, status=TEXT),
    "sites": schema(
        poi=LONG,
        port=LONG,
        site_type=TEXT,
        cmdty=TEXT,
        lo_city_code=TEXT,
        lo_country_code=TEXT,
    ),
    "ports": schema(code=LONG, port_name=TEXT, country=TEXT, state=TEXT),
    "site_commodities": schema(poi=LONG, cmdty=TEXT, loadunl=TEXT),
}

BILLS = schema(
    bill_date=DATE,
    imo=LONG,
    grade=TEXT,
    description=TEXT,
    shipper=TEXT,
    consignee=TEXT,
    notification=TEXT,
    ld_city_decl=TEXT,
    ld_country_decl=TEXT,
    port_custom=LONG,
    dis_city_decl=TEXT,
    dis_country_decl=TEXT,
    bbls=LONG,
    weight_mt=QUANTITY,
    update_time=TIMESTAMP,
    file=TEXT,
)

VOYAGE = schema(
    poi_depart=LONG, date_depart=TIMESTAMP, poi_arrive=LONG, date_arrive=TIMESTAMP
)

# Timestamp of the run that wrote the row. This is the only column ignored when comparing runs.
AUDIT_COLUMN = "update_time_arr"

SHIPMENTS = StructType([*BILLS, *VOYAGE, StructField(AUDIT_COLUMN, TimestampType())])
SHIPMENT_FACTS = [*BILLS.names, *VOYAGE.names]
SHIPMENT_VERSIONS = StructType([*SHIPMENTS, StructField("retired_at", TimestampType())])

VESSEL_ALERTS = schema(
    file=TEXT, vessel=TEXT, flag=TEXT, grade=TEXT, port=TEXT, update_time=TIMESTAMP
)
