"""The clean and gold layers of one run, built lazily from the raw inputs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from procurelake.operators import marts, scoring, timeseries
from procurelake.plans import cleaning
from procurelake.sources.raw import RawInputs, read_inputs
from procurelake.sources.staging import Stages


class Layers:
    """Every table of one run as a DataFrame, built on first use and shared.

    Tables that several others read (checked orders, normalised suppliers, yearly
    KPIs) are stored as Parquet when first needed, which starts Spark jobs; the
    readers then scan only their own columns. All others are lazy. ``run_ts`` is the single quarantine timestamp of the run.
    """

    def __init__(self, raw: RawInputs, run_ts: dt.datetime | None = None):
        self.raw = raw
        self.run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
        self.stages = Stages(raw.orders.sparkSession, "layers")
        self._stored: set[str] = set()

    def stored(self, name: str) -> DataFrame:
        """Store table ``name`` once for all later readers and return it."""
        if name not in self._stored:
            self.replace(name, self.stages.store(getattr(self, name)))
        return self.__dict__[name]

    def replace(self, name: str, table: DataFrame) -> None:
        """Let all later readers of ``name`` read ``table``, its stored copy."""
        self.__dict__[name] = table
        self._stored.add(name)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> "Layers":
        return cls(read_inputs(spark, folder), run_ts)

    # ---------------------------------------------------------------- clean layer
    @cached_property
    def supplier_cleaning(self) -> cleaning.SupplierCleaning:
        # The normalised suppliers feed self-joins (spelling correction,
        # survivorship, id map); storing them once keeps the text rules from
        # running, and being planned, per branch.
        return cleaning.clean_suppliers(self.raw.suppliers, self.run_ts, stage=self.stages.store)

    @cached_property
    def clean_suppliers(self) -> DataFrame:
        return self.supplier_cleaning.clean

    @cached_property
    def checked_orders(self) -> DataFrame:
        # Headers, lines, incident checks and quarantine all read the checked
        # orders; storing them once runs the order rules a single time.
        return self.stages.store(cleaning.check_orders(self.raw.orders, self.raw.suppliers, stage=self.stages.store))

    @cached_property
    def order_checks(self) -> DataFrame:
        return cleaning.order_check_report(self.checked_orders)

    @cached_property
    def headers(self) -> DataFrame:
        return cleaning.order_headers(self.checked_orders)

    @cached_property
    def order_quarantine(self) -> DataFrame:
        return cleaning.order_quarantine(self.checked_orders, self.run_ts)

    @cached_property
    def checked_items(self) -> DataFrame:
        return cleaning.check_items(self.checked_orders, self.stages.store)

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_items(self.checked_items)

    @cached_property
    def item_quarantine(self) -> DataFrame:
        return cleaning.item_quarantine(self.checked_items, self.run_ts)

    @cached_property
    def checked_incidents(self) -> DataFrame:
        return cleaning.check_incidents(self.raw.incidents, self.headers.select("order_id"), stage=self.stages.store)

    @cached_property
    def incident_checks(self) -> DataFrame:
        return cleaning.incident_check_report(self.checked_incidents)

    @cached_property
    def incidents(self) -> DataFrame:
        return cleaning.clean_incident_rows(self.checked_incidents)

    @cached_property
    def incident_quarantine(self) -> DataFrame:
        return cleaning.incident_quarantine(self.checked_incidents, self.run_ts)

    # ---------------------------------------------------------------- gold layer
    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return marts.dim_suppliers(self.clean_suppliers)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return marts.fact_order_items(self.items, self.headers)

    @cached_property
    def fact_incidents(self) -> DataFrame:
        return marts.fact_incidents(self.incidents, self.headers)

    @cached_property
    def incidents_monthly(self) -> DataFrame:
        return marts.incidents_monthly(self.fact_incidents)

    @cached_property
    def order_line_totals(self) -> DataFrame:
        return marts.order_line_totals(self.fact_order_items)

    @cached_property
    def order_incident_counts(self) -> DataFrame:
        return marts.order_incident_counts(self.fact_incidents)

    @cached_property
    def order_summary(self) -> DataFrame:
        # A task holds memory for every sort and hash table of its stage, and all of these
        # joins and sums go by order number, so they would run in a single stage.
        totals, counts = self.stored("order_line_totals"), self.stored("order_incident_counts")
        return marts.order_summary(self.headers, totals, counts)

    @cached_property
    def supplier_monthly(self) -> DataFrame:
        return marts.supplier_monthly(self.stored("order_summary"), self.dim_suppliers)

    @cached_property
    def supplier_yearly(self) -> DataFrame:
        return marts.supplier_yearly(self.stored("order_summary"), self.dim_suppliers)

    @cached_property
    def supplier_yearly_category(self) -> DataFrame:
        return marts.supplier_yearly_category(self.stored("order_summary"), self.dim_suppliers)

    @cached_property
    def supplier_category_scores(self) -> DataFrame:
        return scoring.add_scores(self.stored("supplier_yearly_category"))

    @cached_property
    def supplier_scores(self) -> DataFrame:
        return scoring.rank_suppliers(scoring.add_scores(self.stored("supplier_yearly")))

    @cached_property
    def supplier_scores_long(self) -> DataFrame:
        return scoring.scores_long(self.supplier_scores)

    @cached_property
    def category_metrics(self) -> DataFrame:
        return marts.category_metrics(self.fact_order_items)

    @cached_property
    def calendar_months(self) -> DataFrame:
        return timeseries.calendar_months(self.supplier_monthly)

    @cached_property
    def dense_supplier_months(self) -> DataFrame:
        return timeseries.dense_supplier_months(self.supplier_monthly)

    @cached_property
    def dense_supplier_years(self) -> DataFrame:
        return timeseries.dense_supplier_years(self.supplier_yearly)

    @cached_property
    def rolling_supplier_kpis(self) -> DataFrame:
        return timeseries.rolling_kpis(self.dense_supplier_months)
