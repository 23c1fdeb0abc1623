"""Declared schemas of the order-line table and its neighbours."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SALES_TYPE = DecimalType(18, 4)

# The 18 order-line columns in their stored order.
ORDER_LINE_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
]

_TYPED = {
    "row_id": LongType(),
    "order_date": DateType(),
    "ship_date": DateType(),
    "sales": SALES_TYPE,
}

ORDER_LINE_SCHEMA = StructType(
    [StructField(name, _TYPED.get(name, StringType()), True) for name in ORDER_LINE_COLUMNS]
)

# The raw export feed: every order-line column as received text, plus the
# file it came in and when it arrived.
FEED_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), True),
        StructField("received_at", TimestampType(), True),
    ]
    + [StructField(name, StringType(), True) for name in ORDER_LINE_COLUMNS]
)

CORRECTION_SCHEMA = StructType(
    [
        StructField("change_id", LongType(), True),
        StructField("row_id", LongType(), True),
        StructField("changed_at", TimestampType(), True),
        StructField("change_type", StringType(), True),
        StructField("new_sales", SALES_TYPE, True),
        StructField("new_ship_date", DateType(), True),
        StructField("new_ship_mode", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)

GROWTH_TARGET_SCHEMA = StructType(
    [
        StructField("target_year", IntegerType(), True),
        StructField("region", StringType(), True),
        StructField("target_growth_pct", DecimalType(6, 2), True),
        StructField("set_on", DateType(), True),
    ]
)

# Descriptive text columns whose stored variants are profiled.
DIMENSION_COLUMNS = [
    "ship_mode",
    "segment",
    "country",
    "state",
    "region",
    "category",
    "sub_category",
]
