"""Orders that wait in quarantine for their supplier, taken up once the supplier is known.

Orders are often placed before the supplier reaches the master data. The order check rejects
them as ``supplier_id_not_in_reference``, and they would stay lost when the supplier is added.
A replay checks only these quarantined orders again. It doesn't read the raw orders, and it
adds to the clean tables without rewriting them.

Each load and each replay stores its tables in a folder of its own. They count only from the
moment when that folder joins the list of runs, which is replaced in one step. A run that is
stopped therefore changes nothing, and an order is never both clean and in quarantine.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from procurelake.functions.numbers import to_integer, to_rounded_integer
from procurelake.operators.grouping import mark_first
from procurelake.operators.rules import REASON, STAMP, still_valid, tag
from procurelake.plans import cleaning
from procurelake.sources.raw import ORDER_COLUMNS, ORDER_LINE_SCHEMA, ROW_ID, with_row_id
from procurelake.sources.staging import Stages
from procurelake.sources.tables import TableStore

UNKNOWN_SUPPLIER = "supplier_id_not_in_reference"
ORDERS, ITEMS = "silver_orders", "silver_items"
ORDER_QUARANTINE, ITEM_QUARANTINE = "quarantine_silver_orders", "quarantine_silver_items"
RUNS = "runs"


class OrderTables:
    """Clean orders and lines with their quarantines, below ``folder``.

    * ``silver_orders``: typed ids and dates, ``item_count``, and ``replayed``, true if a
      replay took the order out of the quarantine.
    * ``silver_items``: clean lines, with the quantity before rounding as ``raw_quantity``.
    * ``quarantine_silver_orders``: text as received, lines as JSON, with reason and time.
    * ``quarantine_silver_items``: repeated lines of clean orders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.store = TableStore(spark, self.folder)

    def _runs(self) -> list[str]:
        """Folders of the finished runs, oldest first: one short row for each run."""
        if not self.store.exists(RUNS):
            return []
        return [r.path for r in self.store.read(RUNS).orderBy("number").collect()]

    def read(self, name: str) -> DataFrame:
        """A table as of the last finished run."""
        runs = self._runs()
        if not runs:
            raise FileNotFoundError(f"no orders have been loaded below {self.folder}")
        # Each run stores the whole order quarantine anew; the other tables only grow.
        current = runs[-1:] if name == ORDER_QUARANTINE else runs
        return self.spark.read.parquet(*[f"{path}/{name}" for path in current])

    def _commit(self, tables: dict[str, DataFrame]) -> None:
        runs = self._runs()
        path = f"{self.folder}/run-{len(runs) + 1:06d}-{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")
        self.store.write(self.spark.createDataFrame(list(enumerate([*runs, path])), "number int, path string"), RUNS)

    def load(self, orders: DataFrame, suppliers: DataFrame) -> None:
        """Check raw orders against the supplier master and store the first run."""
        if self._runs():
            raise ValueError(f"orders have already been loaded below {self.folder}")
        stages = Stages(self.spark, "order_load")
        checked = stages.store(cleaning.check_orders(with_row_id(orders), suppliers, stage=stages.store))
        lines = stages.store(cleaning.check_items(checked, stages.store))
        rejected = checked.withColumn("items", F.to_json("items")).where(~still_valid())
        now = dt.datetime.now(dt.timezone.utc)
        self._commit(
            {
                ORDERS: _headers(checked, replayed=False),
                ITEMS: _items(lines),
                ORDER_QUARANTINE: cleaning.order_quarantine(rejected, now),
                ITEM_QUARANTINE: cleaning.item_quarantine(lines, now),
            }
        )
        stages.drop_all()

    def replay(self, suppliers: DataFrame) -> int:
        """Move the orders whose supplier is now in ``suppliers`` to the clean tables.

        Orders that still fail keep their reason and time. Returns the number of orders moved;
        when there are none, nothing is written. The other rules look only at the order itself
        and at its copies, of which the quarantine marks all but one, so they hold as before.
        """
        stages = Stages(self.spark, "order_replay")
        known = stages.store(suppliers.select(F.col("supplier_id").cast("bigint").alias("_known")).distinct())
        waiting = self.read(ORDER_QUARANTINE).withColumn("_supplier_id", to_integer("supplier_id"))
        unblocked = (F.col(REASON) == UNKNOWN_SUPPLIER) & F.col("_known").isNotNull()
        judged = waiting.join(known, F.col("_supplier_id") == F.col("_known"), "left").withColumn("_unblocked", unblocked)
        judged = stages.store(judged.drop("_known", "_supplier_id"))
        accepted = judged.where("_unblocked").select(*ORDER_COLUMNS)
        moved = accepted.count()
        if moved:
            accepted = with_row_id(accepted).withColumn("items", F.from_json("items", ArrayType(ORDER_LINE_SCHEMA)))
            typed = cleaning.parse_order_date_columns(cleaning.parse_order_ids(accepted))
            typed = stages.store(typed.withColumn(REASON, F.lit(None).cast("string")))
            lines = stages.store(self._new_lines(typed, stages))
            self._commit(
                {
                    ORDERS: _headers(typed, replayed=True),
                    ITEMS: _items(lines),
                    ORDER_QUARANTINE: judged.where(~F.coalesce("_unblocked", F.lit(False))).select(*ORDER_COLUMNS, REASON, STAMP),
                    ITEM_QUARANTINE: cleaning.item_quarantine(lines, dt.datetime.now(dt.timezone.utc)),
                }
            )
        stages.drop_all()
        return moved

    def _new_lines(self, accepted: DataFrame, stages: Stages) -> DataFrame:
        """Lines of ``accepted`` orders, tagged if they repeat each other or a clean line."""
        lines = cleaning.check_items(accepted, stages.store)
        numbers = stages.store(accepted.select(F.col("_order_id").alias("order_id")).distinct())
        clean = self.read(ITEMS).join(numbers, "order_id", "left_semi").withColumn("quantity", F.col("raw_quantity"))
        clean = clean.select(F.lit(None).cast("bigint").alias(ROW_ID), *cleaning.ITEM_COLUMNS, F.lit(None).cast("string").alias(REASON))
        both = lines.withColumn("_new", F.lit(True)).unionByName(clean.withColumn("_new", F.lit(False)))
        # A clean line sorts before a new one, so a new line that it equals is never first.
        first = mark_first(both, cleaning.ITEM_COLUMNS, [ROW_ID, "item_index"], [F.col("_new")], subset=still_valid())
        return tag(first.where("_new"), ~F.col("_first"), "full_duplicated_line").drop("_new", "_first")


def _headers(checked: DataFrame, replayed: bool) -> DataFrame:
    valid = cleaning.order_check_report(checked).where(still_valid())
    return valid.select(*cleaning.HEADER_COLUMNS, "item_count", F.lit(replayed).alias("replayed"))


def _items(lines: DataFrame) -> DataFrame:
    rounded = to_rounded_integer("quantity", lines.schema["quantity"].dataType)
    clean = lines.where(still_valid()).withColumn("raw_quantity", F.col("quantity"))
    return clean.withColumn("quantity", rounded).select(*cleaning.ITEM_COLUMNS, "raw_quantity")
