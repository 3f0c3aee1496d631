"""Continuous incident cleaning with withdrawals, and monthly counts kept current.

Incident reports arrive as files. A report is clean only if its incident_id is unique over
everything received so far, so a later copy must withdraw an earlier clean row. Each
micro-batch therefore adds signed rows to the table ``changes``:

* a report whose id is new is judged by the order id rules: clean or quarantine (+1);
* when an id comes again, all its reports of this batch go to quarantine as
  duplicate_incident_id. If it had come once before, that row is withdrawn (-1) and goes
  to quarantine for the same reason.

``seen`` holds how many reports each batch brought for each id. A batch reads from it, and
from the static order headers, only what its own ids and orders need, by joins against its
own small tables. The current clean table, quarantine and monthly counts are sums of the
signed rows. They equal the result of cleaning everything at once, whatever the batch
boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procurelake.functions.dates import parse_date
from procurelake.functions.numbers import integer_reason, to_integer
from procurelake.functions.text import normalize_text
from procurelake.sources.raw import INCIDENT_SCHEMA
from procurelake.sources.staging import Stages
from procurelake.streaming.batches import BatchTables

RAW_FIELDS = ["incident_type", "severity", "incident_date", "order_id", "description"]
CLEAN_COLUMNS = ["incident_id", "order_id", "incident_type", "severity", "incident_date", "description"]
CHANGE_SCHEMA = (
    "kind string, sign int, incident_id long, clean_order_id long, clean_incident_type string, "
    "clean_severity string, clean_incident_date date, clean_description string, incident_type string, "
    "severity string, incident_date string, order_id string, description string, quarantine_reason string"
)
MONTH_SCHEMA = "supplier_id long, year int, month int, delta long"


def judge(reports: DataFrame, known_orders: DataFrame) -> DataFrame:
    """One row (+1) for each report, judged as if its id came only once.

    ``known_orders`` has one row per ``order_id``. Clean rows carry the cleaned columns;
    all rows keep the raw text.
    """
    known = known_orders.select(F.col("order_id").alias("_known"))
    numbered = reports.withColumn("_order", to_integer("order_id"))
    joined = numbered.join(known, F.col("_order") == F.col("_known"), "left")
    reason = F.coalesce(
        F.when(F.col("incident_id").isNull(), "missing_incident_id"),
        integer_reason("order_id", "_order", "order_id"),
        F.when(F.col("_known").isNull(), "order_id_not_in_reference"),
    )
    joined = joined.withColumn("quarantine_reason", reason)
    clean = F.col("quarantine_reason").isNull()
    return joined.select(
        F.when(clean, "clean").otherwise("quarantine").alias("kind"),
        F.lit(1).alias("sign"),
        "incident_id",
        F.when(clean, F.col("_order")).alias("clean_order_id"),
        F.when(clean, normalize_text("incident_type")).alias("clean_incident_type"),
        F.when(clean, normalize_text("severity")).alias("clean_severity"),
        F.when(clean, parse_date("incident_date")).alias("clean_incident_date"),
        F.when(clean, F.trim("description")).alias("clean_description"),
        *RAW_FIELDS,
        "quarantine_reason",
    )


def reject_repeated(changes: DataFrame, repeated: Column) -> DataFrame:
    """Send the rows for which ``repeated`` is true to quarantine as duplicates."""
    cleaned = [c for c in changes.columns if c.startswith("clean_")]
    return changes.withColumns(
        {
            "kind": F.when(repeated, "quarantine").otherwise(F.col("kind")),
            "quarantine_reason": F.when(repeated, "duplicate_incident_id").otherwise(F.col("quarantine_reason")),
            **{c: F.when(~repeated, F.col(c)) for c in cleaned},
        }
    )


def monthly_deltas(changes: DataFrame, headers: DataFrame, stages: Stages) -> DataFrame:
    """Signed incident counts per supplier, year and month of the incident date."""
    month = [F.year("clean_incident_date").alias("year"), F.month("clean_incident_date").alias("month")]
    clean = changes.where("kind = 'clean'").groupBy(F.col("clean_order_id").alias("order_id"), *month)
    # Summed and stored first: the headers then meet a small table and need no shuffle.
    per_order = stages.store(clean.agg(F.sum("sign").alias("delta")))
    counted = headers.select("order_id", "supplier_id").join(per_order, "order_id")
    return counted.groupBy("supplier_id", "year", "month").agg(F.sum("delta").alias("delta"))


class IncidentRefresh:
    """The stored tables of one stream of incident reports, below ``folder``.

    ``headers`` are the clean order headers. They don't change while the stream runs.
    """

    def __init__(self, spark: SparkSession, folder: str, headers: DataFrame):
        self.spark, self.headers, self.tables = spark, headers, BatchTables(spark, folder)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Clean one batch of raw reports and withdraw earlier rows that it repeats."""
        stages = Stages(self.spark, "incident_batch")
        reports = stages.store(batch.select("incident_id", *RAW_FIELDS))
        wanted = stages.store(reports.select(to_integer("order_id").alias("order_id")).distinct())
        known = stages.store(self.headers.select("order_id").join(wanted, "order_id", "left_semi").distinct())
        arrived = stages.store(judge(reports, known))

        counts = stages.store(arrived.where("incident_id is not null").groupBy("incident_id").agg(F.count("*").alias("reports")))
        # New reports mostly have new, higher ids: older files are then skipped by their range.
        lowest, highest = counts.agg(F.min("incident_id"), F.max("incident_id")).first()
        in_range = F.col("incident_id").between(F.lit(lowest), F.lit(highest))
        seen = self.tables.earlier(counts, "seen", batch_id).where(in_range)
        before = seen.join(counts, "incident_id", "left_semi").groupBy("incident_id").agg(F.sum("reports").alias("before"))
        total = counts.join(before, "incident_id", "left").select("incident_id", "reports", F.coalesce("before", F.lit(0)).alias("before"))
        repeated = stages.store(total.where("reports + before > 1").select(F.col("incident_id").alias("_id"), "before"))

        marked = arrived.join(repeated, F.col("incident_id") == F.col("_id"), "left")
        marked = reject_repeated(marked, F.col("_id").isNotNull()).drop("_id", "before")
        # An id that came once before has exactly one row in the earlier changes.
        stored = self.tables.earlier(arrived, "changes", batch_id).where(in_range)
        single = stages.store(stored.join(repeated.where("before = 1"), F.col("incident_id") == F.col("_id"), "left_semi"))
        changes = marked.union(single.withColumn("sign", F.lit(-1))).union(reject_repeated(single, F.lit(True)))
        changes = stages.store(changes)

        self.tables.put(changes, "changes", batch_id)
        self.tables.put(monthly_deltas(changes, self.headers, stages), "monthly", batch_id)
        self.tables.put(counts, "seen", batch_id)
        stages.drop_all()

    def start(self, landing: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Process the Parquet files below ``landing``; progress is kept in ``checkpoint``."""
        reader = self.spark.readStream.schema(INCIDENT_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(landing).writeStream.foreachBatch(self.write_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _changes(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{folder.rstrip('/')}/changes").where(F.col("kind") == kind)


def _expand(df: DataFrame, count: str) -> DataFrame:
    return df.where(F.col(count) > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(count)))).drop("_copy", count)


def current_clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents as of the last completed batch."""
    names = [F.col("incident_id"), *[F.col(f"clean_{c}").alias(c) for c in CLEAN_COLUMNS[1:]]]
    summed = _changes(spark, folder, "clean").groupBy(*names).agg(F.sum("sign").alias("_n"))
    return _expand(summed, "_n").select(*CLEAN_COLUMNS)


def current_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined incidents (raw text and reason) as of the last completed batch."""
    summed = _changes(spark, folder, "quarantine").groupBy("incident_id", *RAW_FIELDS, "quarantine_reason").agg(F.sum("sign").alias("_n"))
    return _expand(summed, "_n").select(F.col("incident_id").cast("string").alias("incident_id"), *RAW_FIELDS, "quarantine_reason")


def current_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per supplier and incident month as of the last completed batch."""
    deltas = spark.read.schema(MONTH_SCHEMA).parquet(f"{folder.rstrip('/')}/monthly")
    counts = deltas.groupBy("supplier_id", "year", "month").agg(F.sum("delta").alias("incident_count"))
    return counts.where("incident_count != 0")
