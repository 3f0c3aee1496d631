"""Clean orders and monthly supplier KPIs, kept current while purchase orders arrive.

Each micro-batch is checked by the same rules as a full refresh and stored below its own
``batch_id``, so a batch that is repeated after a restart replaces its own output. A batch
looks only at earlier ones:

* an order that already arrived, equal in ids, dates and lines, is a copy and is rejected;
  so is a line that its order already has;
* the supplier-months of the new orders, and of earlier versions of the same orders, are
  computed anew from the stored orders and lines. All other months stay as they are.

Incidents wait: they count from the batch on that brings a valid order with their number.
The current KPIs are the newest rows of each supplier-month and don't depend on how the
orders were cut into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procurelake.functions.dates import month_start
from procurelake.operators import marts
from procurelake.operators.grouping import null_safe_join
from procurelake.operators.rules import start_rules, still_valid
from procurelake.plans import cleaning
from procurelake.sources.raw import ORDER_COLUMNS, ORDER_SCHEMA, ROW_ID, with_row_id
from procurelake.sources.staging import Stages
from procurelake.streaming.batches import BATCH, BatchTables

#: Stored beside the rounded quantity, as copies of a line agree in what was delivered.
RAW_QUANTITY = "raw_quantity"


def fingerprint(columns: list[str]) -> Column:
    """A hash that is equal for rows equal in ``columns``, NULLs included."""
    return F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def monthly_kpis(headers: DataFrame, items: DataFrame, incident_counts: DataFrame, months: DataFrame, stages: Stages) -> DataFrame:
    """The KPIs of the supplier-months in ``months`` (``supplier_id, month_date``)."""
    month = month_start("order_date")
    touched = months.select(F.col("supplier_id").alias("_s"), F.col("month_date").alias("_m"))
    inside = headers.join(touched, (F.col("supplier_id") == F.col("_s")) & month.eqNullSafe(F.col("_m")), "left_semi")
    inside = stages.store(inside)
    orders = inside.select("order_id")
    # Lines and incidents count once for each version of their order, wherever it lies.
    versions = headers.join(orders, "order_id", "left_semi").groupBy("order_id").agg(F.count(F.lit(1)).alias("_versions"))
    versions = stages.store(versions)
    lines = items.join(versions, "order_id").groupBy("order_id", "product_category").agg(
        F.sum(F.col("quantity") * F.col("unit_price") * F.col("_versions")).alias("order_value"),
        F.sum(F.col("quantity") * F.col("_versions")).alias("total_quantity"),
    )
    counted = [(F.col(c) * F.col("_versions")).alias(c) for c in incident_counts.columns if c != "order_id"]
    counts = incident_counts.join(versions, "order_id").select("order_id", *counted)
    summary = marts.order_summary(inside, lines, counts)
    kpis = marts.supplier_kpis(summary, [F.col("supplier_id"), month.alias("month_date")])
    dated = kpis.withColumns({"year": F.year("month_date"), "month": F.month("month_date")})
    return dated.select("supplier_id", "month_date", *marts.KPI_COLUMNS, "year", "month")


class OrderRefresh:
    """The stored tables of one stream of purchase orders, below ``folder``.

    ``suppliers`` and ``incidents`` are the raw tables; they don't change while it runs.
    """

    def __init__(self, spark: SparkSession, folder: str, suppliers: DataFrame, incidents: DataFrame):
        self.spark, self.tables = spark, BatchTables(spark, folder)
        self.stages = Stages(spark, "order_refresh")
        self.suppliers = self.stages.store(suppliers.select("supplier_id").distinct())
        # Which orders exist is known only later, so any readable number passes here.
        clean = cleaning.clean_incident_rows(cleaning.check_incidents(incidents, None, self.stages.store))
        self.incident_counts = self.stages.store(marts.order_incident_counts(clean))

    def _arrived_orders(self, parsed: DataFrame, batch_id: int) -> DataFrame:
        """Row ids of readable orders that an earlier batch already brought."""
        readable = parsed.where(still_valid()).select("_order_id", "fingerprint", ROW_ID)
        known = self.tables.earlier(readable.drop(ROW_ID), "order_prints", batch_id)
        return readable.join(known, ["_order_id", "fingerprint"], "left_semi").select(ROW_ID)

    def _arrived_lines(self, checked: DataFrame, stored: DataFrame, stages: Stages) -> DataFrame:
        """Row id and index of lines that are already in ``stored``; only a repeated order has any."""
        lines = cleaning.order_lines(checked)
        orders = cleaning.order_headers(checked).select("order_id")
        repeated = stages.store(stored.select("order_id").distinct().join(orders, "order_id", "left_semi"))
        before = stored.join(repeated, "order_id", "left_semi").drop("quantity").withColumnRenamed(RAW_QUANTITY, "quantity")
        again = lines.join(repeated, "order_id", "left_semi")
        return null_safe_join(again, before.select(*cleaning.ITEM_COLUMNS), cleaning.ITEM_COLUMNS, "left_semi").select(ROW_ID, "item_index")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Check one batch of raw orders and bring all tables up to date."""
        now = dt.datetime.now(dt.timezone.utc)
        stages, put = Stages(self.spark, "order_batch"), self.tables.put
        parsed = cleaning.parse_orders(with_row_id(batch.select(*ORDER_COLUMNS)))
        parsed = stages.store(parsed.withColumn("fingerprint", fingerprint(cleaning.ORDER_KEYS)))
        arrived = stages.store(self._arrived_orders(parsed, batch_id))
        put(parsed.where(still_valid()).select("_order_id", "fingerprint"), "order_prints", batch_id)
        checked = cleaning.check_parsed_orders(parsed.drop("fingerprint"), self.suppliers, stage=stages.store, arrived=arrived)
        checked = stages.store(checked)
        put(cleaning.order_quarantine(checked, now), "quarantine_silver_orders", batch_id)
        put(cleaning.order_headers(checked), "silver_orders", batch_id)

        raw_quantity = F.col("quantity").alias(RAW_QUANTITY)
        like = cleaning.clean_items(start_rules(cleaning.order_lines(checked)), raw_quantity)
        stored = self.tables.earlier(like, "silver_items", batch_id)
        lines = cleaning.check_items(checked, stages.store, stages.store(self._arrived_lines(checked, stored, stages)))
        put(cleaning.item_quarantine(lines, now), "quarantine_silver_items", batch_id)
        put(cleaning.clean_items(lines, raw_quantity), "silver_items", batch_id)

        new = cleaning.order_headers(checked)
        headers = self.tables.earlier(new, "silver_orders", batch_id + 1)
        items = self.tables.earlier(like, "silver_items", batch_id + 1)
        versions = headers.join(new.select("order_id"), "order_id", "left_semi")
        months = stages.store(versions.select("supplier_id", month_start("order_date").alias("month_date")).distinct())
        put(monthly_kpis(headers, items, self.incident_counts, months, stages), "gold_supplier_monthly", batch_id)
        stages.drop_all()

    def start(self, landing: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Process the Parquet files below ``landing``; progress is kept in ``checkpoint``."""
        reader = self.spark.readStream.schema(ORDER_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(landing).writeStream.foreachBatch(self.write_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows that the stream's batches have added to a clean table or quarantine."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}").drop(BATCH, RAW_QUANTITY)


def current_supplier_months(spark: SparkSession, folder: str) -> DataFrame:
    """The newest KPIs of each supplier-month."""
    stored = spark.read.parquet(f"{folder.rstrip('/')}/gold_supplier_monthly")
    columns = [c for c in stored.columns if c != BATCH]
    newest = stored.groupBy("supplier_id", "month_date").agg(F.max_by(F.struct(*columns), BATCH).alias("row"))
    return newest.select("row.*")
