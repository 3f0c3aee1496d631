"""Dating lasting changes of a rate, month by month."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.dates import month_start

_CLOSE = 1e-9


def cut_into_periods(counts: list[int], hits: list[int], penalty: float) -> list[int]:
    """Where the periods of least total cost start.

    ``hits`` of ``counts`` observations are 1 in each month, the others 0. A period costs
    ``penalty`` and the squared distances of its observations from their mean. Of equal costs,
    fewer periods win, then the earlier start where two cuts first differ.
    """
    months = len(counts)
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)] * (months + 1)  # cost, periods, next start
    for start in range(months - 1, -1, -1):
        n = ones = 0
        chosen = None
        for stop in range(start + 1, months + 1):
            n, ones = n + counts[stop - 1], ones + hits[stop - 1]
            cost = penalty + ones - ones * ones / n + best[stop][0]
            periods = 1 + best[stop][1]
            if chosen is None or cost < chosen[0] - _CLOSE or (cost < chosen[0] + _CLOSE and periods < chosen[1]):
                chosen = (cost, periods, stop)
        best[start] = chosen
    starts, at = [], 0
    while at < months:
        starts.append(at)
        at = best[at][2]
    return starts


def _periods(penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for supplier, months in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts, hits = [m["n"] for m in months], [m["ones"] for m in months]
                starts = cut_into_periods(counts, hits, penalty)
                for a, b in zip(starts, [*starts[1:], len(months)]):
                    rows.append((supplier, months[a]["month"], months[b - 1]["month"], sum(counts[a:b]), sum(hits[a:b])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.date32(), pa.date32(), pa.int64(), pa.int64()]
            names = ["supplier_id", "first_month", "last_month", "order_count", "ones"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def delivery_periods(orders: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Periods in which a supplier delivered equally reliably, with the change between them.

    ``orders`` has ``supplier_id, order_date`` and ``on_time_delivery`` (0 or 1); those without
    a date don't count. Months without orders are skipped. A higher ``penalty`` asks for
    stronger evidence of a change. Only one row per month leaves Spark's aggregation, so a
    supplier's history fits into one row whatever its number of orders.
    """
    dated = orders.where("order_date is not null").groupBy("supplier_id", month_start("order_date").alias("month"))
    months = dated.agg(F.count("*").alias("n"), F.sum("on_time_delivery").cast("long").alias("ones"))
    history = months.groupBy("supplier_id").agg(F.array_sort(F.collect_list(F.struct("month", "n", "ones"))).alias("months"))
    found = history.mapInArrow(_periods(penalty), "supplier_id long, first_month date, last_month date, order_count long, ones long")
    rate = F.col("ones") / F.col("order_count")
    before = F.lag("on_time_rate").over(Window.partitionBy("supplier_id").orderBy("first_month"))
    found = found.withColumn("on_time_rate", rate).withColumn("rate_change", F.col("on_time_rate") - before)
    return found.drop("ones")
