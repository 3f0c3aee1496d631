"""One job per published report: ``job(spark, data_dir, ...) -> DataFrame``.

``data_dir`` holds the three landing inputs as ``suppliers.parquet``,
``purchase_orders.parquet`` and ``incidents.parquet``. Jobs that publish a
table write it below ``warehouse`` (by default a fresh folder under the
cluster's shared checkpoint folder) and return the stored table, which also
cuts the lineage of the heavy plan behind it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.dates import parse_date
from procurelake.functions.numbers import integer_reason, to_integer, to_rounded_integer
from procurelake.functions.text import is_missing, normalize_email, normalize_text
from procurelake.operators import marts, profiling, purchasing, scoring, survivorship
from procurelake.operators.dependencies import dependency_conflicts
from procurelake.operators.grouping import with_group_size
from procurelake.operators.rules import REASON, stringify
from procurelake.operators.similarity import correct_by_frequency, frequent_values
from procurelake.plans import cleaning
from procurelake.plans.layers import Layers
from procurelake.plans.refresh import PUBLISHED, refresh, write_gold
from procurelake.session import run_folder
from procurelake.sources import files
from procurelake.sources.raw import (
    INCIDENT_SCHEMA,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    SUPPLIER_COLUMNS,
    read_input,
    read_inputs,
    with_row_id,
)
from procurelake.sources.staging import Stages
from procurelake.sources.tables import TableStore


def _store(spark: SparkSession, warehouse: str | None, purpose: str = "warehouse") -> TableStore:
    return TableStore(spark, warehouse or run_folder(spark, purpose))


def _layers(spark: SparkSession, data_dir: str, *materialize: str) -> Layers:
    layers = Layers.from_folder(spark, data_dir)
    for name in materialize:
        # Read by several branches of one job, so the plan behind it runs once.
        layers.stored(name)
    return layers


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "purchase_orders")


def _suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "suppliers")


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "incidents")


def table_counts(store: TableStore, names: list[str]) -> DataFrame:
    """``table_name, row_count`` for stored tables (lazy counts of the stored files)."""
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


# ============================================================== landing and sources


def orders_json_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land purchase orders as a multi-line JSON array and read them back typed."""
    path = folder or run_folder(spark, "landing/orders_json")
    files.write_json_array(_orders(spark, data_dir).select(*ORDER_COLUMNS), path)
    return files.read_json_array(spark, path, ORDER_SCHEMA)


def incidents_csv_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land incidents as CSV with a header and read them back with the declared schema."""
    path = folder or run_folder(spark, "landing/incidents_csv")
    files.write_csv(_incidents(spark, data_dir).select(*INCIDENT_SCHEMA.fieldNames()), path)
    return files.read_csv(spark, path, INCIDENT_SCHEMA)


RAW_TABLES = {"raw_suppliers": "suppliers", "raw_purchase_orders": "purchase_orders", "raw_incidents": "incidents"}


def ingest_raw_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, database: str = "procurement_raw"
) -> DataFrame:
    """Store the three inputs unchanged as raw tables; report rows and columns stored."""
    store = TableStore(spark, warehouse or run_folder(spark, "raw"), database)
    parts = []
    for table, source in RAW_TABLES.items():
        stored = store.write(read_input(spark, data_dir, source), table)
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count", F.lit(len(stored.columns)).alias("column_count")
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ============================================================== raw order checks


def order_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order ids read as bigints, tagged missing_order_id or invalid_order_id."""
    o = _orders(spark, data_dir)
    parsed = to_integer("order_id", o.schema["order_id"].dataType)
    return o.select(
        F.col("order_id").alias("raw_order_id"),
        parsed.alias("order_id"),
        integer_reason("order_id", parsed, "order_id").alias(REASON),
    )


def order_supplier_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier references of raw orders read as bigints and tagged when unusable."""
    o = _orders(spark, data_dir)
    parsed = to_integer("supplier_id", o.schema["supplier_id"].dataType)
    return o.select(
        "order_id",
        F.col("supplier_id").alias("raw_supplier_id"),
        parsed.alias("supplier_id"),
        integer_reason("supplier_id", parsed, "supplier_id").alias(REASON),
    )


def missing_values_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw order with the list of its missing columns and a missing_values tag."""
    o = profiling.missing_columns(_orders(spark, data_dir), ORDER_COLUMNS, array_columns=("items",))
    return o.select(
        "order_id",
        "supplier_id",
        "missing_columns",
        F.when(F.size("missing_columns") > 0, F.lit("missing_values")).alias(REASON),
    )


def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw order feed (one scan)."""
    return profiling.missing_report(_orders(spark, data_dir), ORDER_COLUMNS, array_columns=("items",))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three mixed-style order dates read as calendar dates."""
    o = _orders(spark, data_dir)
    return o.select("order_id", *[parse_date(c).alias(c) for c in cleaning.ORDER_DATES])


def delivery_date_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders promised or delivered before they were placed, judged row by row."""
    o = cleaning.parse_order_date_columns(_orders(spark, data_dir))
    expected = F.coalesce(F.col("_delivery_date_expected") < F.col("_order_date"), F.lit(False))
    actual = F.coalesce(F.col("_delivery_date_actual") < F.col("_order_date"), F.lit(False))
    return o.select(
        "order_id",
        F.col("_order_date").alias("order_date"),
        expected.alias("expected_before_order"),
        actual.alias("actual_before_order"),
        F.when(expected, F.lit("delivery_date_expected_before_order_date"))
        .when(actual, F.lit("delivery_date_actual_before_order_date"))
        .alias(REASON),
    )


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders with a non-blank id and three valid dates, delivered after the promise."""
    o = cleaning.parse_order_date_columns(_orders(spark, data_dir))
    has_id = F.col("order_id").isNotNull() & (F.trim("order_id") != "")
    late = o.where(has_id & (F.col("_delivery_date_actual") > F.col("_delivery_date_expected")) & F.col("_order_date").isNotNull())
    return late.select(
        "order_id",
        *[F.col(f"_{c}").alias(c) for c in cleaning.ORDER_DATES],
        F.datediff("_delivery_date_actual", "_delivery_date_expected").alias("delay_days"),
    )


def exact_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of fully identical raw orders with their size and rejected copies.

    One partial aggregate over the raw values: identical rows, however many,
    are combined map-side before the shuffle.
    """
    groups = _orders(spark, data_dir).groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.select(
        "order_id",
        "supplier_id",
        "order_date",
        "delivery_date_actual",
        F.when(F.col("items").isNotNull(), F.size("items")).cast("int").alias("item_count"),
        "copies",
        (F.col("copies") - 1).alias("rejected"),
    )


def unknown_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders whose parsed supplier is missing from the supplier master."""
    o = _orders(spark, data_dir)
    o = o.withColumn("_sid", to_integer("supplier_id", o.schema["supplier_id"].dataType))
    known = _store_once(_suppliers(spark, data_dir).select(F.col("supplier_id").alias("_known")).distinct())
    unknown = o.join(known, o["_sid"] == known["_known"], "left_anti")
    return unknown.select(
        "order_id",
        F.col("supplier_id").alias("raw_supplier_id"),
        F.col("_sid").alias("supplier_id"),
        F.lit("supplier_id_not_in_reference").alias(REASON),
    )


def explode_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of every raw order, fields unchanged."""
    return cleaning.explode_lines(_orders(spark, data_dir), ["order_id", "supplier_id"])


def round_line_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's quantity rounded half up to a non-negative whole number."""
    lines = cleaning.explode_lines(_orders(spark, data_dir), ["order_id"])
    return lines.select(
        "order_id",
        "item_index",
        "item_id",
        F.col("quantity").alias("raw_quantity"),
        to_rounded_integer("quantity", lines.schema["quantity"].dataType).alias("quantity"),
    )


# ============================================================== raw incident checks


def incident_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident row with its id's row count; missing and shared ids are rejected."""
    i = with_group_size(_incidents(spark, data_dir), ["incident_id"], "_n", _store_once)
    occurrences = F.when(F.col("incident_id").isNotNull(), F.col("_n"))
    return i.select(
        "incident_id",
        "order_id",
        occurrences.alias("occurrences"),
        F.when(F.col("incident_id").isNull(), F.lit("missing_incident_id"))
        .when(occurrences >= 2, F.lit("duplicate_incident_id"))
        .alias(REASON),
    )


def orphan_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose parsed order id matches no raw order's parsed id."""
    i = _incidents(spark, data_dir)
    i = i.withColumn("_oid", to_integer("order_id", i.schema["order_id"].dataType)).where(F.col("_oid").isNotNull())
    o = _orders(spark, data_dir)
    ids = o.select(to_integer("order_id", o.schema["order_id"].dataType).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    ids = _store_once(ids)
    return i.join(ids, i["_oid"] == ids["_known"], "left_anti").select(
        "incident_id", F.col("order_id").alias("raw_order_id"), F.col("_oid").alias("order_id")
    )


def incidents_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident column as text, as quarantine tables store rows."""
    return stringify(_incidents(spark, data_dir), INCIDENT_SCHEMA.fieldNames())


# ============================================================== supplier profiling and normalisation


def supplier_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or blank values per supplier column, before cleaning."""
    return profiling.null_profile(_suppliers(spark, data_dir), SUPPLIER_COLUMNS)


def supplier_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw business-attribute groups found on more than one supplier row."""
    return profiling.duplicate_groups(_suppliers(spark, data_dir), cleaning.BUSINESS_KEYS, "supplier_id")


def repeated_supplier_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier ids on two or more rows, with their distinct versions."""
    s = _suppliers(spark, data_dir)
    return profiling.repeated_keys(s, "supplier_id", [c for c in SUPPLIER_COLUMNS if c != "supplier_id"])


def normalize_supplier_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier names, places and contact names in plain ASCII title case."""
    s = _suppliers(spark, data_dir)
    return s.select("supplier_id", *[normalize_text(c).alias(c) for c in cleaning.TEXT_COLUMNS])


def normalize_contact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact e-mails lower-cased, malformed ones NULL."""
    s = _suppliers(spark, data_dir)
    return s.select("supplier_id", F.col("contact_email").alias("raw_email"), normalize_email("contact_email").alias("contact_email"))


def resolve_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's ISO alpha-2 code derived from its country name."""
    from procurelake.functions.countries import resolve_country_code

    s = _suppliers(spark, data_dir).select("supplier_id", "country", "country_code")
    return resolve_country_code(s, "country", "resolved_code")


def normalize_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier phones in E.164 form, with the resolved country as default region."""
    from procurelake.functions.countries import resolve_country_code
    from procurelake.functions.phones import normalize_phone

    s = resolve_country_code(_suppliers(spark, data_dir), "country", "region")
    return s.select(
        "supplier_id",
        F.col("phone_number").alias("raw_phone_number"),
        "region",
        normalize_phone("phone_number", "region").alias("phone_number"),
    )


def parse_supplier_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier created and updated dates parsed, with the last change date."""
    s = _suppliers(spark, data_dir)
    created, updated = parse_date("created_at"), parse_date("updated_at")
    return s.select(
        "supplier_id",
        created.alias("created_at"),
        updated.alias("updated_at"),
        F.coalesce(updated, created).alias("last_change_date"),
    )


def frequent_city_values(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Normalised cities seen on more than ``min_count`` rows."""
    s = _suppliers(spark, data_dir).select(normalize_text("city").alias("city"))
    return frequent_values(s, "city", min_count)


def correct_city_spelling(
    spark: SparkSession, data_dir: str, min_count: int = 2, threshold: float = 85
) -> DataFrame:
    """Rare normalised cities replaced by the most similar frequent one (> threshold)."""
    s = _suppliers(spark, data_dir).select("supplier_id", F.col("city").alias("raw_city"), normalize_text("city").alias("city"))
    corrected = correct_by_frequency(s, "city", min_count, threshold, out="corrected_city", stage=_store_once)
    return corrected.withColumn("corrected", ~F.col("city").eqNullSafe(F.col("corrected_city")))


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardize_suppliers(
        with_row_id(_suppliers(spark, data_dir)), correct_spelling=False, stage=_store_once
    )


def _store_once(df: DataFrame) -> DataFrame:
    return Stages(df.sparkSession, "jobs").store(df)


def supplier_survivors(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One survivor per normalised business identity; losers stored in quarantine."""
    ranked = _store_once(cleaning.supplier_survivorship(_standardized(spark, data_dir), _store_once))
    losers = ranked.where(~F.col(survivorship.SURVIVOR_FLAG)).select(
        *SUPPLIER_COLUMNS,
        "last_change_date",
        F.lit(survivorship.DUPLICATE_REASON).alias(REASON),
        F.current_timestamp().alias("quarantine_timestamp"),
    )
    _store(spark, warehouse).write(losers, "quarantine_suppliers")
    return ranked.select(
        "supplier_id",
        survivorship.SURVIVOR_ID,
        survivorship.SURVIVOR_FLAG,
        F.when(~F.col(survivorship.SURVIVOR_FLAG), F.lit(survivorship.DUPLICATE_REASON)).alias(REASON),
    )


def supplier_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losing duplicate supplier ids mapped to their survivor's id."""
    return survivorship.survivor_map(_store_once(cleaning.supplier_survivorship(_standardized(spark, data_dir), _store_once)))


def remap_order_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order supplier references rewritten from losing duplicate ids to survivors."""
    mapping = _store_once(supplier_id_map(spark, data_dir))
    o = _orders(spark, data_dir).select("order_id", F.col("supplier_id").alias("raw_supplier_id"), "supplier_id")
    return survivorship.remap_keys(o, mapping, "supplier_id").select("order_id", "raw_supplier_id", "supplier_id", "remapped")


def nullified_supplier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact values that cleaning turned into NULL, per raw row."""
    s = _suppliers(spark, data_dir)
    pairs = profiling.audit_changes(
        s.select(
            "supplier_id",
            "contact_email",
            "contact_name",
            normalize_email("contact_email").alias("_email"),
            normalize_text("contact_name").alias("_name"),
        ),
        "supplier_id",
        {"contact_email": ("contact_email", "_email"), "contact_name": ("contact_name", "_name")},
    )
    return pairs.where(F.col("change_type") == "TO_NULL").select(
        "supplier_id",
        "column_name",
        F.col("before_value").alias("value_before"),
        F.col("after_value").alias("value_after"),
    )


AUDITED_COLUMNS = ["supplier_name", "city", "country", "contact_name", "country_code", "contact_email", "created_at", "updated_at"]


def supplier_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supplier cell changed by standard normalisation, as before/after text."""
    std = _standardized(spark, data_dir)
    return profiling.audit_changes(std, "supplier_id", {c: (f"raw_{c}", c) for c in AUDITED_COLUMNS})


def clean_suppliers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean supplier master; quarantine and id map are stored beside it."""
    result = cleaning.clean_suppliers(with_row_id(_suppliers(spark, data_dir)), stage=_store_once)
    store = _store(spark, warehouse)
    store.write(result.quarantine, "quarantine_suppliers")
    store.write(result.id_map, "supplier_id_map")
    return store.write(result.clean, "silver_suppliers")


def dim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean supplier: id, name, city, country, country code."""
    return Layers.from_folder(spark, data_dir).dim_suppliers


# ============================================================== order, line and incident cleaning


def clean_orders(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every raw order tagged with its first failed rule; headers and quarantine stored."""
    layers = Layers.from_folder(spark, data_dir)
    store = _store(spark, warehouse)
    store.write(layers.headers, "silver_orders")
    store.write(layers.order_quarantine, "quarantine_silver_orders")
    return layers.order_checks


def clean_order_items(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Lines of valid orders, repeated lines quarantined, quantities rounded."""
    layers = _layers(spark, data_dir, "checked_items")
    store = _store(spark, warehouse)
    store.write(layers.item_quarantine, "quarantine_silver_items")
    store.write(cleaning.item_missing_report(layers.checked_items), "silver_items_missing_report")
    return store.write(layers.items, "silver_items")


def clean_incidents(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every raw incident tagged with its first failed rule; clean rows and quarantine stored."""
    layers = _layers(spark, data_dir, "checked_incidents")
    store = _store(spark, warehouse)
    store.write(layers.incidents, "silver_incidents")
    store.write(layers.incident_quarantine, "incidents_quarantine")
    return layers.incident_checks


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per source and reason, with their share of the source's input."""
    layers = _layers(spark, data_dir, "checked_items", "checked_incidents")
    parts = []
    for source, checked in (
        ("orders", layers.checked_orders),
        ("items", layers.checked_items),
        ("incidents", layers.checked_incidents),
    ):
        per_reason = checked.groupBy(REASON).agg(F.count(F.lit(1)).alias("rows"))
        total = per_reason.agg(F.sum("rows")).scalar()
        parts.append(
            per_reason.where(F.col(REASON).isNotNull()).select(
                F.lit(source).alias("source"),
                REASON,
                F.col("rows").alias("rejected_rows"),
                (F.col("rows") / total).alias("share"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ============================================================== gold marts


def order_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time flag and delay of every clean order header."""
    return marts.order_delivery_performance(Layers.from_folder(spark, data_dir).headers)


def fact_order_items(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean lines with their header, order month and spend; stored."""
    return _store(spark, warehouse).write(Layers.from_folder(spark, data_dir).fact_order_items, "gold_fact_order_items")


def fact_incidents(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean incidents with supplier, order date, incident month and year; stored."""
    return _store(spark, warehouse).write(Layers.from_folder(spark, data_dir).fact_incidents, "gold_fact_incidents")


def incidents_monthly(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Incidents per supplier and month of the incident date; stored."""
    return _store(spark, warehouse).write(
        Layers.from_folder(spark, data_dir).incidents_monthly, "gold_fact_incidents_monthly"
    )


def order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, quantity and line count per order and category."""
    return Layers.from_folder(spark, data_dir).order_line_totals


def order_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per order, in total and per severity."""
    return Layers.from_folder(spark, data_dir).order_incident_counts


def order_summary(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One row per clean order and category with value, delivery and incidents; stored."""
    return _store(spark, warehouse).write(Layers.from_folder(spark, data_dir).order_summary, "gold_orders")


def supplier_yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly KPIs per supplier."""
    return Layers.from_folder(spark, data_dir).supplier_yearly


def supplier_monthly_kpis(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Monthly KPIs per supplier; stored."""
    return _store(spark, warehouse).write(Layers.from_folder(spark, data_dir).supplier_monthly, "gold_supplier_monthly")


def supplier_category_yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly KPIs per supplier and product category."""
    return Layers.from_folder(spark, data_dir).supplier_yearly_category


def calendar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month between the first and last order month."""
    return Layers.from_folder(spark, data_dir).calendar_months


def dense_supplier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete supplier x month panel."""
    return _layers(spark, data_dir, "supplier_monthly").dense_supplier_months


def dense_supplier_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete supplier x year panel."""
    return _layers(spark, data_dir, "supplier_yearly").dense_supplier_years


def rolling_supplier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month rolling orders, spend and rates per supplier."""
    return _layers(spark, data_dir, "supplier_monthly").rolling_supplier_kpis


def category_metrics_yearly(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Yearly metrics per product category; stored."""
    return _store(spark, warehouse).write(
        Layers.from_folder(spark, data_dir).category_metrics, "gold_category_metrics_yearly"
    )


def category_series(spark: SparkSession, data_dir: str, measure: str = "total_spend") -> DataFrame:
    """Category x year series of one measure."""
    return marts.category_series(Layers.from_folder(spark, data_dir).category_metrics, measure)


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend at every spend-bearing level, and its gap to the line facts."""
    layers = _layers(spark, data_dir, "fact_order_items", "order_summary")
    levels = [
        ("fact_order_items", layers.fact_order_items, "spend"),
        ("order_line_totals", layers.order_line_totals, "order_value"),
        ("order_summary", layers.order_summary, "order_value"),
        ("supplier_monthly_kpis", layers.supplier_monthly, "total_spend"),
        ("supplier_yearly_kpis", layers.supplier_yearly, "total_spend"),
        ("supplier_category_yearly_kpis", layers.supplier_yearly_category, "total_spend"),
        ("category_metrics_yearly", layers.category_metrics, "total_spend"),
    ]
    base = layers.fact_order_items.agg(F.sum("spend")).scalar()
    parts = [
        df.agg(F.sum(col).alias("total_spend")).select(F.lit(name).alias("level"), "total_spend")
        for name, df, col in levels
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("difference", F.col("total_spend") - base)


# ============================================================== scores


def supplier_yearly_scores(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Weighted yearly supplier scores ranked across all years; stored."""
    return _store(spark, warehouse).write(Layers.from_folder(spark, data_dir).supplier_scores, "gold_supplier_scores_yearly")


def supplier_category_scores(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Weighted scores per supplier, year and category, unranked; stored."""
    return _store(spark, warehouse).write(
        Layers.from_folder(spark, data_dir).supplier_category_scores, "gold_supplier_score_yearly_cat"
    )


def supplier_scores_long(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Yearly scores with one row per score type; stored."""
    return _store(spark, warehouse).write(
        Layers.from_folder(spark, data_dir).supplier_scores_long, "gold_supplier_score_yearly_long"
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Scored supplier-years in equal bins from 0 to 100."""
    return scoring.score_histogram(scoring.add_scores(_layers(spark, data_dir).stored("supplier_yearly")), bins)


def top_suppliers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k best supplier-years."""
    return scoring.top_suppliers(Layers.from_folder(spark, data_dir).supplier_scores, k)


def top_score_breakdown(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best supplier-years with their four scores."""
    return scoring.top_score_breakdown(Layers.from_folder(spark, data_dir).supplier_scores, k)


def rank_suppliers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide scores ranked within each year."""
    scores = Layers.from_folder(spark, data_dir).supplier_scores
    ranked = scoring.rank_suppliers(scores, by=["year"], out="rank_in_year")
    return ranked.select("supplier_id", "year", "supplier_score", "rank_in_year")


def supplier_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each supplier's score and rank within the year.

    Flags suppliers whose score fell since their previous scored year.
    """
    scores = Layers.from_folder(spark, data_dir).supplier_scores
    ranked = scoring.rank_suppliers(scores, by=["year"], out="rank_in_year")
    return scoring.score_trend(ranked)


def within_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with spend normalised and ranks taken within each year."""
    yearly = _layers(spark, data_dir).stored("supplier_yearly")
    ranked = scoring.rank_suppliers(scoring.add_scores(yearly, by=["year"]), by=["year"])
    return ranked.select("supplier_id", "year", "activity_score", "supplier_score", "supplier_rank")


def supplier_scores_lookup(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    supplier_id: int | None = None,
    limit: int = 1000,
) -> DataFrame:
    """Yearly scores filtered by optional year and supplier id, best first, capped."""
    return scoring.lookup_scores(Layers.from_folder(spark, data_dir).supplier_scores, year, supplier_id, limit)


def incident_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each severity among a supplier's incidents of a year, beside its score."""
    scores = Layers.from_folder(spark, data_dir).supplier_scores
    shares = [
        F.try_divide(F.col(f"nb_{s}_incidents"), F.col("incident_count")).alias(f"{s}_share")
        for s in ("critical", "high", "medium", "low")
    ]
    return scores.select("supplier_id", "year", "incident_count", *shares, "supplier_score")


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buying above or below a product's average price of the year costs per supplier."""
    return purchasing.price_variance(Layers.from_folder(spark, data_dir).fact_order_items)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers by their share of each year's spend, duplicate registrations merged."""
    layers = Layers.from_folder(spark, data_dir)
    return purchasing.spend_concentration(layers.fact_order_items, supplier_id_map(spark, data_dir))


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and near-worst days to delivery per supplier, beside the days promised."""
    return purchasing.lead_times(Layers.from_folder(spark, data_dir).headers)


def overdue_open_orders(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """Orders still undelivered after their promised date, which cleaning rejects."""
    orders = cleaning.parse_order_date_columns(cleaning.parse_order_ids(_orders(spark, data_dir)))
    return purchasing.overdue_orders(orders, as_of)


def delivery_time_curves(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """How likely an order is still undelivered after so many days, open orders included."""
    orders = cleaning.parse_order_date_columns(cleaning.parse_order_ids(_orders(spark, data_dir)))
    return purchasing.delivery_curves(
        orders.select(
            F.col("_order_id").alias("order_id"),
            F.col("_supplier_id").alias("supplier_id"),
            F.col("_order_date").alias("order_date"),
            F.col("_delivery_date_actual").alias("delivery_date"),
            (~is_missing("delivery_date_actual")).alias("written"),
        ),
        as_of,
    )


def split_orders(spark: SparkSession, data_dir: str, limit: float = 5000, gap_days: int = 3) -> DataFrame:
    """Purchases cut into several orders that stay below the approval limit one by one."""
    layers = Layers.from_folder(spark, data_dir)
    return purchasing.split_purchases(layers.items, layers.headers, limit, gap_days)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines priced far outside what their product usually costs."""
    return purchasing.price_outliers(Layers.from_folder(spark, data_dir).items)


def order_line_conflicts(spark: SparkSession, data_dir: str, min_share: float = 0.95) -> DataFrame:
    """Order line values that contradict what another column nearly always implies."""
    lines = explode_order_lines(spark, data_dir)
    columns = ["order_id", "supplier_id", "product_id", "product_category"]
    return dependency_conflicts(lines.select(*(F.col(c).cast("string") for c in columns)), columns, min_share)


SNAPSHOT_COLUMNS = ["supplier_id", "year", "supplier_rank", "supplier_score", "total_spend"]


def export_scores_snapshot(
    spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 7, 1), base: str | None = None
) -> DataFrame:
    """Publish yearly scores as a dated CSV snapshot and read that snapshot back."""
    scores = Layers.from_folder(spark, data_dir).supplier_scores
    folder = base or run_folder(spark, "exports/supplier_scores")
    files.export_dated_csv(scores, folder, run_date)
    snapshot = files.read_dated_csv(spark, folder, scores.schema, run_date)
    return snapshot.select(*SNAPSHOT_COLUMNS, "run_date")


def merge_schema_overwrite(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the score table, then overwrite it with KPI rows keeping the score columns."""
    layers = Layers.from_folder(spark, data_dir)
    store = _store(spark, warehouse)
    store.write(layers.supplier_scores, "gold_supplier_scores_yearly")
    return store.write_keeping_columns(layers.supplier_yearly, "gold_supplier_scores_yearly")


# ============================================================== whole layers


GOLD_TABLES = [
    "gold_dim_suppliers",
    "gold_fact_order_items",
    "gold_fact_incidents",
    "gold_fact_incidents_monthly",
    "gold_orders",
    "gold_supplier_monthly",
    "gold_supplier_score_yearly_cat",
    "gold_supplier_scores_yearly",
    "gold_supplier_score_yearly_long",
    "gold_category_metrics_yearly",
]


def build_gold_marts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the ten reporting tables; report their row counts."""
    store = _store(spark, warehouse)
    write_gold(store, Layers(read_inputs(spark, data_dir)))
    return table_counts(store, GOLD_TABLES)


def refresh_all_layers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run every stage from raw inputs to ranked scores; report stored row counts."""
    return refresh(spark, data_dir, _store(spark, warehouse))


def publish_named_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, database: str = "procurement"
) -> DataFrame:
    """Run the full refresh and publish clean and gold tables by name in ``database``."""
    refresh(spark, data_dir, TableStore(spark, warehouse or run_folder(spark, "warehouse"), database))
    parts = []
    for name in PUBLISHED:
        table = spark.table(f"`{database}`.`{name}`")
        counted = table.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
