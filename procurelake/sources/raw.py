"""The three landing inputs: declared schemas and loaders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SUPPLIER_SCHEMA = StructType(
    [
        StructField("supplier_id", LongType()),
        StructField("supplier_name", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("country_code", StringType()),
        StructField("phone_number", StringType()),
        StructField("contact_email", StringType()),
        StructField("created_at", StringType()),
        StructField("updated_at", StringType()),
        StructField("contact_name", StringType()),
        StructField("contact_surname", StringType()),
    ]
)

ORDER_LINE_SCHEMA = StructType(
    [
        StructField("item_id", LongType()),
        StructField("product_id", LongType()),
        StructField("product_category", StringType()),
        StructField("quantity", DoubleType()),
        StructField("unit_price", DoubleType()),
    ]
)

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("supplier_id", StringType()),
        StructField("order_date", StringType()),
        StructField("delivery_date_expected", StringType()),
        StructField("delivery_date_actual", StringType()),
        StructField("items", ArrayType(ORDER_LINE_SCHEMA)),
    ]
)

INCIDENT_SCHEMA = StructType(
    [
        StructField("incident_id", LongType()),
        StructField("incident_type", StringType()),
        StructField("severity", StringType()),
        StructField("incident_date", StringType()),
        StructField("order_id", StringType()),
        StructField("description", StringType()),
    ]
)

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]
INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]
SUPPLIER_COLUMNS = [f.name for f in SUPPLIER_SCHEMA.fields]

# Name of the per-row identity column added by ``with_row_id``.
ROW_ID = "_rid"


def with_row_id(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Tag each row with a unique id that is stable when a task is recomputed.

    Call it directly on a file scan (before any shuffle): the id is derived
    from the input split and the row's position in it, so a lost executor
    recomputes the same ids. It lets duplicate rules pick exactly one copy of
    identical rows without routing a whole group through one task.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


@dataclass(frozen=True)
class RawInputs:
    """The three raw inputs of one run."""

    suppliers: DataFrame
    orders: DataFrame
    incidents: DataFrame


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, folder: str, row_ids: bool = True) -> RawInputs:
    """Read suppliers, purchase_orders and incidents from a landing folder."""
    tables = [read_input(spark, folder, n) for n in ("suppliers", "purchase_orders", "incidents")]
    if row_ids:
        tables = [with_row_id(t) for t in tables]
    return RawInputs(*tables)
