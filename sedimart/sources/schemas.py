"""Fixed schemas of the source extracts and of every stored table.

Nothing is inferred: each input is bound to one of these before use, and the
stored tables' DDL is derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

TS = TimestampNTZType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One delivered customer version, as extracted at the source.
CUSTOMER_SOURCE = _struct(
    ("id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("state_id", StringType()), ("datetime_created", TS), ("datetime_updated", TS))

# One delivered order record, as extracted at the source.
ORDER_SOURCE = _struct(
    ("order_id", StringType()), ("customer_id", LongType()), ("item_id", StringType()),
    ("item_name", StringType()), ("delivered_on", TS), ("datetime_order_placed", TS))

# Landing metadata carried by both feeds.
LANDING = _struct(("run_id", StringType()), ("landed_at", TS))

CUSTOMER_FEED = StructType(CUSTOMER_SOURCE.fields + LANDING.fields)
ORDER_FEED = StructType(ORDER_SOURCE.fields + LANDING.fields)

# A version of the type-2 customer dimension, without its run stamp.
DIM_VERSION = StructType(CUSTOMER_SOURCE.fields[:1] + [StructField("customer_sur_id", StringType(), True)]
                         + CUSTOMER_SOURCE.fields[1:] + _struct(
                             ("current", BooleanType()), ("valid_from", TS), ("valid_to", TS)).fields)

PARTITION = StructField("partition", StringType(), True)
ETL_INSERTED = StructField("etl_inserted", TimestampType(), True)

# The stored dimension: unpartitioned, stamped with the run that last wrote a row.
DIMENSION = StructType(DIM_VERSION.fields + [PARTITION])

# The fact: each order with the surrogate key of its customer's version.
FACT = StructType(ORDER_SOURCE.fields + [StructField("customer_sur_id", StringType(), True)])

# Gold rows: orders per delivery date and customer state.
MART = _struct(("deliver_date", DateType()), ("state_id", StringType()), ("num_orders", LongType()))

# Stored, run-partitioned layouts: data columns, load time, run id.
BRONZE_CUSTOMER = StructType(CUSTOMER_SOURCE.fields + [ETL_INSERTED, PARTITION])
BRONZE_ORDERS = StructType(ORDER_SOURCE.fields + [ETL_INSERTED, PARTITION])
FCT_ORDERS = StructType(FACT.fields + [ETL_INSERTED, PARTITION])
SALES_MART = StructType(MART.fields + [ETL_INSERTED, PARTITION])

# One evaluated quality rule.
VALIDATION_RESULT = _struct(
    ("run_id", StringType()), ("layer", StringType()), ("dataset", StringType()),
    ("rule", StringType()), ("column_name", StringType()), ("element_count", LongType()),
    ("missing_count", LongType()), ("unexpected_count", LongType()),
    ("success", BooleanType()), ("validated_at", TimestampType()))


def bind(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: its columns, in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def ddl(schema: StructType) -> str:
    """Column list for CREATE TABLE, identifiers quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
