"""Cleaning chains: raw suppliers, orders, order lines and incidents -> clean layer.

Each chain keeps one row per input row and tags the first rule a row fails, so
valid rows plus quarantined rows always equal the input. Frames stay lazy;
callers decide what to store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.countries import resolve_country_code
from procurelake.functions.dates import parse_date
from procurelake.functions.numbers import integer_reason, to_integer, to_rounded_integer
from procurelake.functions.phones import normalize_phone
from procurelake.functions.text import is_missing, normalize_email, normalize_text
from procurelake.operators.grouping import later_copies, mark_first, tag_copies, with_group_size
from procurelake.operators.profiling import missing_report
from procurelake.operators.rules import (
    REASON,
    quarantine_rows,
    start_rules,
    still_valid,
    tag,
    tag_reason,
)
from procurelake.operators.similarity import correct_by_frequency
from procurelake.operators.survivorship import (
    DUPLICATE_REASON,
    SURVIVOR_FLAG,
    pick_survivors,
    survivor_map,
)
from procurelake.sources.raw import INCIDENT_COLUMNS, ORDER_COLUMNS, ROW_ID, SUPPLIER_COLUMNS

ORDER_DATES = ["order_date", "delivery_date_expected", "delivery_date_actual"]
HEADER_COLUMNS = ["order_id", "supplier_id", *ORDER_DATES]
#: Parsed orders that are equal in these columns are copies.
ORDER_KEYS = ["_order_id", "_supplier_id", *[f"_{c}" for c in ORDER_DATES], "items"]
ITEM_COLUMNS = ["item_id", "order_id", "item_index", "product_id", "product_category", "quantity", "unit_price"]
TEXT_COLUMNS = ["supplier_name", "city", "country", "contact_name", "contact_surname"]
BUSINESS_KEYS = ["supplier_name", "city", "country", "country_code"]


# --------------------------------------------------------------------------- orders


def parse_order_ids(orders: DataFrame) -> DataFrame:
    """Add ``_order_id`` and ``_supplier_id``: the raw ids read by the integer rule."""
    return orders.withColumn("_order_id", to_integer("order_id", orders.schema["order_id"].dataType)).withColumn(
        "_supplier_id", to_integer("supplier_id", orders.schema["supplier_id"].dataType)
    )


def parse_order_date_columns(orders: DataFrame) -> DataFrame:
    """Add ``_order_date``, ``_delivery_date_expected`` and ``_delivery_date_actual``."""
    for c in ORDER_DATES:
        orders = orders.withColumn(f"_{c}", parse_date(c))
    return orders


def order_missing_condition(orders: DataFrame):
    """Any of the six order columns missing (items only when NULL)."""
    return reduce(lambda a, b: a | b, [is_missing(c, text=(c != "items")) for c in ORDER_COLUMNS])


Stage = Callable[[DataFrame], DataFrame]


def parse_orders(orders: DataFrame) -> DataFrame:
    """Ids and dates of every raw order, read and tagged by the rules that need no other row."""
    df = start_rules(orders)
    df = tag(df, order_missing_condition(orders), "missing_values")
    df = parse_order_ids(df)
    df = tag(df, F.col("_order_id").isNull(), "invalid_order_id")
    df = tag(df, F.col("_supplier_id").isNull(), "invalid_supplier_id")
    return parse_order_date_columns(df)


def check_orders(
    orders: DataFrame, supplier_ids: DataFrame, id_col: str = "supplier_id", stage: Stage | None = None
) -> DataFrame:
    """Tag every raw order with the first rule it fails.

    Rules in order: missing_values; invalid_order_id; invalid_supplier_id;
    full_duplicated_line (among still-valid rows, equal parsed ids, dates and
    items keep one copy); delivery_date_expected_before_order_date;
    delivery_date_actual_before_order_date; supplier_id_not_in_reference.
    Unparseable dates become NULL and pass. ``orders`` must carry a row id.
    ``stage`` stores the parsed orders, the copies found among them and the distinct
    supplier ids: adaptive execution splits the orders of a hot supplier only if no
    aggregate feeds the join.
    """
    df = parse_orders(orders)
    # Stored once, so that the search for copies doesn't read the ids and dates again.
    return check_parsed_orders(stage(df) if stage else df, supplier_ids, id_col, stage)


def check_parsed_orders(
    df: DataFrame,
    supplier_ids: DataFrame,
    id_col: str = "supplier_id",
    stage: Stage | None = None,
    arrived: DataFrame | None = None,
) -> DataFrame:
    """The rules of :func:`check_orders` that compare an order with other rows.

    ``arrived`` lists the row ids of orders that are copies of orders outside ``df``.
    """
    copies = later_copies(df.where(still_valid()), ORDER_KEYS, [ROW_ID], stage)
    df = tag_copies(df, copies if arrived is None else copies.union(arrived).distinct(), [ROW_ID])
    df = tag(df, F.col("_copy"), "full_duplicated_line").drop("_copy")
    df = tag(df, F.col("_delivery_date_expected") < F.col("_order_date"), "delivery_date_expected_before_order_date")
    df = tag(df, F.col("_delivery_date_actual") < F.col("_order_date"), "delivery_date_actual_before_order_date")
    known = supplier_ids.select(F.col(id_col).cast("bigint").alias("_known_supplier")).distinct()
    known = stage(known) if stage else known
    df = df.join(known, df["_supplier_id"] == known["_known_supplier"], "left")
    df = tag(df, F.col("_known_supplier").isNull(), "supplier_id_not_in_reference").drop("_known_supplier")
    return df


def order_check_report(checked: DataFrame) -> DataFrame:
    """One row per raw order: raw ids, reason, typed columns (NULL when rejected)."""
    ok = still_valid()
    return checked.select(
        F.col("order_id").alias("raw_order_id"),
        F.col("supplier_id").alias("raw_supplier_id"),
        F.col(REASON),
        F.when(ok, F.col("_order_id")).alias("order_id"),
        F.when(ok, F.col("_supplier_id")).alias("supplier_id"),
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in ORDER_DATES],
        F.when(F.col("items").isNotNull(), F.size("items")).cast("int").alias("item_count"),
    )


def order_headers(checked: DataFrame) -> DataFrame:
    """Valid orders as typed headers: ids and the three dates."""
    return checked.where(still_valid()).select(
        F.col("_order_id").alias("order_id"),
        F.col("_supplier_id").alias("supplier_id"),
        *[F.col(f"_{c}").alias(c) for c in ORDER_DATES],
    )


def order_quarantine(checked: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rejected orders as text with their reason and the run timestamp."""
    return quarantine_rows(checked.where(~still_valid()), ORDER_COLUMNS, run_ts)


# --------------------------------------------------------------------------- order lines


def explode_lines(orders: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``items`` with its 0-based ``item_index``.

    NULL and empty arrays give no rows. ``keep`` columns are carried along.
    """
    exploded = orders.select(*keep, F.posexplode("items").alias("item_index", "_line"))
    return exploded.select(
        *keep,
        F.col("item_index").cast("int").alias("item_index"),
        *[F.col(f"_line.{f}").alias(f) for f in ("item_id", "product_id", "product_category", "quantity", "unit_price")],
    )


def order_lines(checked_orders: DataFrame) -> DataFrame:
    """The lines of valid orders, each with the row id of its order."""
    valid = checked_orders.where(still_valid()).select(
        F.col(ROW_ID), F.col("_order_id").alias("order_id"), "items"
    )
    return explode_lines(valid, [ROW_ID, "order_id"])


def check_items(checked_orders: DataFrame, stage: Stage | None = None, arrived: DataFrame | None = None) -> DataFrame:
    """Lines of valid orders, tagged full_duplicated_line when they repeat.

    Lines equal in all seven columns (raw quantity, NULL equal to NULL) keep one
    copy. Lines of repeated valid headers of one order collapse this way. ``arrived``
    lists lines (row id and index) that are copies of lines of other tables.
    """
    lines = start_rules(order_lines(checked_orders))
    line_id = [ROW_ID, "item_index"]
    copies = later_copies(lines, ITEM_COLUMNS, line_id, stage)
    lines = tag_copies(lines, copies if arrived is None else copies.union(arrived).distinct(), line_id)
    return tag(lines, F.col("_copy"), "full_duplicated_line").drop("_copy")


def clean_items(checked_items: DataFrame, *more: Column) -> DataFrame:
    """Kept lines with quantity rounded half up to a whole, non-negative bigint, and ``more`` columns."""
    dtype = checked_items.schema["quantity"].dataType
    return checked_items.where(still_valid()).select(
        "item_id",
        "order_id",
        "item_index",
        "product_id",
        "product_category",
        to_rounded_integer("quantity", dtype).alias("quantity"),
        "unit_price",
        *more,
    )


def item_quarantine(checked_items: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Repeated lines as text with their reason and the run timestamp."""
    return quarantine_rows(checked_items.where(~still_valid()), ITEM_COLUMNS, run_ts)


def item_missing_report(checked_items: DataFrame) -> DataFrame:
    """Missing values per column of the kept lines (a report; nothing is removed)."""
    return missing_report(checked_items.where(still_valid()), ITEM_COLUMNS)


# --------------------------------------------------------------------------- incidents


def check_incidents(incidents: DataFrame, valid_order_ids: DataFrame | None, stage: Stage | None = None) -> DataFrame:
    """Tag every raw incident with the first rule it fails.

    missing_incident_id / duplicate_incident_id (every row of an id seen twice
    or more, exact copies included); missing_order_id / invalid_order_id;
    order_id_not_in_reference (no valid clean order has the parsed id; not checked
    without ``valid_order_ids``). ``stage`` stores the lookups before they
    are joined, as in :func:`check_orders`.
    """
    df = with_group_size(start_rules(incidents), ["incident_id"], "_occurrences", stage)
    df = df.withColumn("_occurrences", F.when(F.col("incident_id").isNotNull(), F.col("_occurrences")))
    df = tag(df, F.col("incident_id").isNull(), "missing_incident_id")
    df = tag(df, F.col("_occurrences") >= 2, "duplicate_incident_id")
    df = df.withColumn("_order_id", to_integer("order_id", incidents.schema["order_id"].dataType))
    df = tag_reason(df, integer_reason("order_id", "_order_id", "order_id"))
    if valid_order_ids is None:
        return df
    known = valid_order_ids.select(F.col("order_id").alias("_known_order")).distinct()
    known = stage(known) if stage else known
    df = df.join(known, df["_order_id"] == known["_known_order"], "left")
    return tag(df, F.col("_known_order").isNull(), "order_id_not_in_reference").drop("_known_order")


def incident_check_report(checked: DataFrame) -> DataFrame:
    """One row per raw incident: ids, reason and the cleaned columns of valid rows."""
    ok = still_valid()
    return checked.select(
        "incident_id",
        F.col("order_id").alias("raw_order_id"),
        F.col(REASON),
        F.when(ok, F.col("_order_id")).alias("order_id"),
        F.when(ok, normalize_text("incident_type")).alias("incident_type"),
        F.when(ok, normalize_text("severity")).alias("severity"),
        F.when(ok, parse_date("incident_date")).alias("incident_date"),
        F.when(ok, F.trim(F.col("description"))).alias("description"),
    )


def clean_incident_rows(checked: DataFrame) -> DataFrame:
    """Valid incidents with normalised type and severity, parsed date, trimmed text."""
    return (
        incident_check_report(checked)
        .where(still_valid())
        .select("incident_id", "order_id", "incident_type", "severity", "incident_date", "description")
    )


def incident_quarantine(checked: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rejected incidents as text with their reason and the run timestamp."""
    return quarantine_rows(checked.where(~still_valid()), INCIDENT_COLUMNS, run_ts)


# --------------------------------------------------------------------------- suppliers


def normalize_supplier_fields(suppliers: DataFrame) -> DataFrame:
    """Row-by-row normalisation; raw values stay in ``raw_<column>``.

    Text -> ASCII title case, dates parsed, e-mail lower-cased or NULL and
    ``last_change_date`` = updated_at, else created_at. Needs no other row.
    """
    df = suppliers.select(
        *[F.col(c) for c in suppliers.columns],
        *[F.col(c).alias(f"raw_{c}") for c in SUPPLIER_COLUMNS if c != "supplier_id"],
    )
    for c in TEXT_COLUMNS:
        df = df.withColumn(c, normalize_text(c))
    for c in ("created_at", "updated_at"):
        df = df.withColumn(c, parse_date(c))
    df = df.withColumn("contact_email", normalize_email("contact_email"))
    return df.withColumn("last_change_date", F.coalesce("updated_at", "created_at"))


def standardize_suppliers(
    suppliers: DataFrame,
    correct_spelling: bool = True,
    stage: Stage | None = None,
) -> DataFrame:
    """Normalise every supplier column; raw values stay in ``raw_<column>``.

    Row-by-row normalisation first (:func:`normalize_supplier_fields`), then
    optionally rare city and country spellings corrected against frequent ones
    (counted over all rows), the country code resolved from the country and the
    phone put in E.164 with that region.

    ``stage`` is applied to the row-normalised frame before the spelling
    correction reads it several times; passing ``Stages.store`` stores
    it once instead of recomputing (and re-planning) the text rules per branch.
    """
    df = normalize_supplier_fields(suppliers)
    if stage is not None:
        df = stage(df)
    if correct_spelling:
        df = correct_by_frequency(df, "city", stage=stage)
        df = correct_by_frequency(df, "country", stage=stage)
    df = resolve_country_code(df, "country", "_code").withColumn("country_code", F.col("_code")).drop("_code")
    return df.withColumn("phone_number", normalize_phone("phone_number", "country_code"))


def supplier_survivorship(standardized: DataFrame, stage: Stage | None = None) -> DataFrame:
    """Every standardised supplier row with ``survivor_id`` and ``is_survivor``."""
    ties = [c for c in SUPPLIER_COLUMNS if c not in BUSINESS_KEYS and c != "supplier_id"]
    return pick_survivors(
        standardized, BUSINESS_KEYS, "last_change_date", "supplier_id", ROW_ID, ties, SUPPLIER_COLUMNS, stage
    )


@dataclass(frozen=True)
class SupplierCleaning:
    """Clean suppliers, the quarantine of losing duplicates and the id map."""

    clean: DataFrame
    quarantine: DataFrame
    id_map: DataFrame
    ranked: DataFrame


def clean_suppliers(
    suppliers: DataFrame,
    run_ts: dt.datetime | None = None,
    correct_spelling: bool = True,
    stage: Stage | None = None,
) -> SupplierCleaning:
    """Normalise, correct, deduplicate and map the supplier master.

    ``stage`` (for example ``Stages.store``) is applied to the
    row-normalised and to the standardised frame, each of which is read by
    several branches (self-joins for correction, survivorship and the id map).
    """
    standardized = standardize_suppliers(suppliers, correct_spelling, stage)
    if stage is not None:
        standardized = stage(standardized)
    ranked = supplier_survivorship(standardized, stage)
    clean = ranked.where(F.col(SURVIVOR_FLAG)).select(*SUPPLIER_COLUMNS)
    stamp = F.lit(run_ts).cast("timestamp") if run_ts else F.current_timestamp()
    quarantine = ranked.where(~F.col(SURVIVOR_FLAG)).select(
        *SUPPLIER_COLUMNS,
        "last_change_date",
        F.lit(DUPLICATE_REASON).alias(REASON),
        stamp.alias("quarantine_timestamp"),
    )
    return SupplierCleaning(clean, quarantine, survivor_map(ranked), ranked)
