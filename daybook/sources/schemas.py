"""Declared schemas of the shop's tables.

Jobs read with these schemas instead of inferring them, so a file written with a
drifted type fails loudly at the scan instead of silently changing a report.
Local wall-clock values are TIMESTAMP_NTZ; stored instants are TIMESTAMP.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("product_id", LongType()), ("name", StringType()), ("price", MONEY),
    ("category", StringType()), ("active", BooleanType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

TICKETS = _schema(
    ("sale_id", LongType()), ("product_id", LongType()), ("quantity", IntegerType()),
    ("unit_price", MONEY), ("total", MONEY), ("sale_date", DateType()),
    ("sale_ts", TimestampNTZType()), ("created_at", TimestampType()),
    ("recorded_by", StringType()), ("notes", StringType()),
)

EXPENSES = _schema(
    ("expense_id", LongType()), ("concept", StringType()), ("amount", MONEY),
    ("description", StringType()), ("category", StringType()),
    ("expense_date", DateType()), ("expense_ts", TimestampNTZType()),
    ("active", BooleanType()), ("created_at", TimestampType()),
    ("recorded_by", StringType()),
)

SALE_REQUESTS = _schema(
    ("request_id", LongType()), ("product_id", LongType()), ("quantity", IntegerType()),
    ("requested_at", TimestampType()), ("received_at", TimestampType()),
    ("recorded_by", StringType()), ("notes", StringType()),
)

PRODUCT_CHANGES = _schema(
    ("change_id", LongType()), ("op", StringType()), ("product_id", LongType()),
    ("name", StringType()), ("price", StringType()), ("category", StringType()),
    ("requested_at", TimestampType()),
)

EXPENSE_CHANGES = _schema(
    ("change_id", LongType()), ("op", StringType()), ("expense_id", LongType()),
    ("concept", StringType()), ("amount", StringType()), ("description", StringType()),
    ("category", StringType()), ("requested_at", TimestampType()),
    ("recorded_by", StringType()),
)

SALE_VOIDS = _schema(
    ("void_id", LongType()), ("sale_id", LongType()), ("reason", StringType()),
    ("requested_at", TimestampType()), ("recorded_by", StringType()),
)

SCHEMAS = {
    "products": PRODUCTS,
    "tickets": TICKETS,
    "expenses": EXPENSES,
    "sale_requests": SALE_REQUESTS,
    "product_changes": PRODUCT_CHANGES,
    "expense_changes": EXPENSE_CHANGES,
    "sale_voids": SALE_VOIDS,
}

# Submissions as intake judges them.
ASSESSED_REQUESTS = _schema(
    ("request_id", LongType()), ("product_id", LongType()), ("quantity", IntegerType()),
    ("status", StringType()), ("reason", StringType()), ("unit_price", MONEY), ("total", MONEY),
    ("sale_date", DateType()), ("sale_ts", TimestampNTZType()),
)

# Submissions that intake refused, as it stores them.
REJECTED_REQUESTS = _schema(
    ("request_id", LongType()), ("product_id", LongType()), ("quantity", IntegerType()),
    ("reason", StringType()), ("unit_price", MONEY), ("total", MONEY),
    ("requested_at", TimestampType()), ("received_at", TimestampType()),
    ("recorded_by", StringType()), ("notes", StringType()), ("sale_date", DateType()),
)
