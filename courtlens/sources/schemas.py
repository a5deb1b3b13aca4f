"""Schema definitions for the source tables."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
BIGINT = LongType()
TIMESTAMP_NTZ = TimestampNTZType()


def table_schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    """Build a schema of nullable columns: string columns first, then explicitly typed columns."""
    column_types = {**dict.fromkeys(string_columns, TEXT), **typed_columns}
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "ic_card": table_schema(
        "rowkey",
        "cardtype",
        "owneruuid",
        "ownertypetext",
        "courtid",
        "cardstatustext",
        "updatetime",
    ),
    "car_parking": table_schema(
        "rowkey",
        "carnum",
        "stoptime",
        "intime",
        "outtime",
        "courtid",
        "entermodetext",
        "exitmodetext",
        "carporttypetext",
        "consumemoney",
        "payedmoney",
    ),
    "car_stream": table_schema(
        msg_offset=BIGINT,
        msg_partition=INTEGER,
        msg_time=TIMESTAMP_NTZ,
        msg_key=TEXT,
        msg_value=TEXT,
    ),
    "device_auth": table_schema(
        "rowkey",
        "usertype",
        "devicename",
        "subdevicename",
        "credencetype",
        "courtuuid",
        "updatetime",
    ),
    "device_access": table_schema(
        "rowkey",
        "courtuuid",
        "userid",
        "usertype",
        "devicename",
        "updatetime",
        "description",
    ),
    "payment_record": table_schema(
        "out_trade_no", pay_time=TIMESTAMP_NTZ, total_amount=TEXT
    ),
    "payment_order": table_schema(
        "out_trade_no", payment_type=INTEGER, court_uuid=TEXT
    ),
    "base_court": table_schema(
        "uuid", "name", "province", "city", "district", update_time=TIMESTAMP_NTZ
    ),
    "erp_org": table_schema(
        "uuid",
        "name",
        "parent_uuid",
        "description",
        "court_uuid",
        "court_name",
        "org_type",
        update_time=TIMESTAMP_NTZ,
        delete_flag=INTEGER,
    ),
}

# Each event table has a variant that also records when each row arrived at the source.
ARRIVAL_TABLES = {
    table: f"{table}_arrivals"
    for table in (
        "ic_card",
        "car_parking",
        "device_auth",
        "device_access",
        "payment_record",
        "payment_order",
    )
}
SCHEMAS |= {
    name: StructType([*SCHEMAS[table], *table_schema(arrival_time=TIMESTAMP_NTZ)])
    for table, name in ARRIVAL_TABLES.items()
}
