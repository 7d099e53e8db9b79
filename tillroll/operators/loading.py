"""Insert-only incremental loading: deltas, validation and the multi-batch load plan.

New rows are those the warehouse does not hold yet: customers and products
by key, order lines by (invoice, code), and order headers by a high-water
mark — headers dated strictly after the latest stored order time. Stored
rows never change.

``plan_load`` decides, for any number of batches at once (for example one
per arrival day), which new rows each batch inserts and which it sets aside,
exactly as loading the batches one after another would. Dimensions and order
lines resolve with one grouped minimum per key ("first batch in which the row
is valid"). Only the order watermark is sequential: it is found by
fixed-point iteration over a vector holding one timestamp per batch. Each
pass is one Spark job over the order events and settles at least one more
batch, so it ends after at most as many passes as there are batches, and in
practice after two or three.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.modeling import (
    BUILD_CUSTOMERS_SQL,
    BUILD_ORDER_ITEMS_SQL,
    BUILD_ORDERS_SQL,
    BUILD_PRODUCTS_SQL,
    MODELLED_TABLES_SQL,
)
from tillroll.operators.spreading import parts_for
from tillroll.specs import SPECS_BY_NAME, TABLE_NAMES, WarehouseTables

log = logging.getLogger(__name__)

BATCH = "batch"
# Ends the scope in the id of a batch that belongs to one.
SCOPE_END = "/"
# Watermark of a warehouse that holds no dated order.
FLOOR_WATERMARK = dt.datetime(1900, 1, 1)

# Columns of the rows that a load sets aside.
QUARANTINE_DDL = f"{BATCH} string, table_name string, rule string, rules array<string>, row_key string, row string"

# Rule names of load validation.
ORDER_KEY_EXISTS = "order_key_exists"
ORDER_CUSTOMER_MISSING = "order_customer_missing"
ITEM_ORDER_MISSING = "item_order_missing"
ITEM_PRODUCT_MISSING = "item_product_missing"
KEY_TOO_LONG = "key_too_long"
COUNTRY_TOO_LONG = "country_too_long"
DESCRIPTION_TOO_LONG = "description_too_long"


# ---------------------------------------------------------------------------
# Watermark and single-batch deltas
# ---------------------------------------------------------------------------


def high_water_mark(orders: DataFrame) -> DataFrame:
    """One row: the latest stored order time, or 1900-01-01 00:00 if there is none."""
    floor = F.lit(FLOOR_WATERMARK).cast("timestamp_ntz")
    return orders.agg(F.coalesce(F.max("invoice_date"), floor).alias("watermark"))


def scoped_batch(scope: str, batch: Column | str) -> Column:
    """The id of a batch within its scope; ids of one scope sort as its batches do."""
    return F.concat(F.col(scope), F.lit(SCOPE_END), batch)


def _stored_keys(df: DataFrame, *key: str, deal: Callable[[DataFrame], DataFrame] = lambda keys: keys) -> DataFrame:
    """Distinct stored keys; a key with a null part matches nothing, so it is left out.

    ``deal`` may spread them over tasks before they are made distinct.
    """
    cond = None
    for k in key:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return deal(df.select(*key).where(cond)).distinct()


def without_stored_keys(rows: DataFrame, stored: DataFrame, *key: str) -> DataFrame:
    """The rows whose key ``stored`` does not hold."""
    return rows.join(_stored_keys(stored, *key), list(key), "left_anti")


def new_customers_delta(batch_customers: DataFrame, stored_customers: DataFrame) -> DataFrame:
    """Batch customers whose id the warehouse does not hold."""
    return without_stored_keys(batch_customers, stored_customers, "customer_id")


def new_products_delta(batch_products: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Batch products whose exact code the warehouse does not hold."""
    return without_stored_keys(batch_products, stored_products, "stock_code")


def new_orders_delta(batch_orders: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Batch headers dated strictly after the watermark; no key check."""
    mark = high_water_mark(stored_orders)
    return batch_orders.where(F.col("invoice_date") > mark.scalar())


def new_order_items_delta(batch_items: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Batch lines whose (invoice, code) pair the warehouse does not hold; the watermark plays no part."""
    return without_stored_keys(batch_items, stored_items, "invoice_no", "stock_code")


def late_orders_skipped(batch: WarehouseTables, stored_orders: DataFrame) -> DataFrame:
    """Batch headers at or before the watermark that the warehouse has never seen.

    The watermark drops them silently; ``items_left`` counts their order
    lines, which would then point at a missing header.
    """
    mark = high_water_mark(stored_orders)
    late = batch.orders.where(F.col("invoice_date") <= mark.scalar()).join(
        _stored_keys(stored_orders, "invoice_no"), "invoice_no", "left_anti"
    )
    items = batch.order_items.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("items_left"))
    return late.join(items, "invoice_no", "left").select(
        "invoice_no", "customer_id", "invoice_date", F.coalesce("items_left", F.lit(0)).alias("items_left")
    )


# ---------------------------------------------------------------------------
# The load plan
# ---------------------------------------------------------------------------


@dataclass
class LoadPlan:
    """New rows per table with ``batch``, ``inserted`` and the ``rules`` they break."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(TABLE_NAMES, (self.customers, self.products, self.orders, self.order_items)))

    def release(self) -> None:
        """Drop intermediate data kept in memory while planning."""
        for df in self.cached:
            df.unpersist()


def _rules(*checks: tuple[str, Column]) -> Column:
    """Names of the failing checks, in order; empty when the row is valid."""
    fails = [F.coalesce(cond, F.lit(False)) for _, cond in checks]
    flagged = F.array(*[F.when(fail, F.lit(name)) for fail, (name, _) in zip(fails, checks)])
    # Most rows break no rule; only the others need their list of names filtered.
    return F.when(reduce(Column.__or__, fails), F.filter(flagged, lambda x: x.isNotNull())).otherwise(F.array().cast("array<string>"))


def _too_long(column: str, limit: int) -> Column:
    return F.length(column) > limit


def _with_parent(events: DataFrame, new_rows: DataFrame, stored: DataFrame, key: str, prefix: str, cascade: bool, scope: list[str], deal: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The events with the first batch from which their parent is there; for a stored parent it is empty text.

    With ``cascade`` a new parent only counts once it is valid (it will be
    inserted); otherwise any new parent row counts.
    """
    ready = f"{prefix}_ready"
    new = new_rows.select(*scope, key, F.when(F.col("inserted") if cascade else F.lit(True), F.col(BATCH)).alias(ready))
    held = stored.select(key, F.lit("").alias(ready)).dropna()
    first = lambda parents, *by: deal(parents).groupBy(*by, key).agg(F.min(ready).alias(ready))
    if not scope:
        return events.join(first(new.unionAll(held)), key, "left")
    # Stored parents are there in every scope.
    held = first(held).withColumnRenamed(ready, "_held")
    return events.join(first(new, *scope), [*scope, key], "left").join(held, key, "left").withColumn(ready, F.coalesce("_held", ready)).drop("_held")


def _available(prefix: str) -> Column:
    """Whether the parent is there when the batch is loaded; empty text sorts before every batch."""
    return F.coalesce(F.col(f"{prefix}_ready") <= F.col(BATCH), F.lit(False))


def _first_valid(events: DataFrame, key: list[str]) -> DataFrame:
    """Mark which events are new and inserted: the first batch where the row is valid inserts it.

    Earlier appearances are set aside; later ones are no longer new.
    """
    w = Window.partitionBy(*key)
    first_ok = F.min(F.when(F.size("rules") == 0, F.col(BATCH))).over(w)
    return (
        events.withColumn("_first_ok", first_ok)
        .where(F.col("_first_ok").isNull() | (F.col(BATCH) <= F.col("_first_ok")))
        .withColumn("inserted", F.coalesce(F.col(BATCH) == F.col("_first_ok"), F.lit(False)))
        .drop("_first_ok")
    )


def _plan_customers(batch: DataFrame, stored: DataFrame, scope: list[str]) -> DataFrame:
    events = batch.join(_stored_keys(stored, "customer_id"), "customer_id", "left_anti")
    events = events.withColumn("rules", _rules((COUNTRY_TOO_LONG, _too_long("country", 100))))
    return _first_valid(events, [*scope, "customer_id"])


def _plan_products(batch: DataFrame, stored: DataFrame, scope: list[str]) -> DataFrame:
    events = batch.join(_stored_keys(stored, "stock_code"), "stock_code", "left_anti")
    events = events.withColumn(
        "rules",
        _rules(
            (KEY_TOO_LONG, _too_long("stock_code", 50)),
            (DESCRIPTION_TOO_LONG, _too_long("description", 255)),
        ),
    )
    return _first_valid(events, [*scope, "stock_code"])


def _watermark_frame(spark: SparkSession, marks: dict[str, dt.datetime]) -> DataFrame:
    # One row per batch, so Spark sees that it is small and sends it to every task.
    return spark.createDataFrame(sorted(marks.items()), f"{BATCH} string, watermark timestamp_ntz")


def _running_marks(batches: list[str], start: dt.datetime, inserted_max: dict[str, dt.datetime]) -> dict[str, dt.datetime]:
    """Watermark before each batch: the start mark raised by the latest order inserted by earlier batches of its scope."""
    marks, current = {}, {}
    for b in batches:
        scope = b.rpartition(SCOPE_END)[0]
        marks[b] = current.get(scope, start)
        current[scope] = max(marks[b], inserted_max.get(b) or start)
    return marks


def _plan_orders(
    spark: SparkSession,
    batch: DataFrame,
    stored: DataFrame,
    new_customers: DataFrame,
    stored_customers: DataFrame,
    batches: list[str],
    cascade: bool,
    past_watermark: bool,
    scope: list[str],
) -> tuple[DataFrame, DataFrame]:
    start = dt.datetime.min if past_watermark else high_water_mark(stored).first()["watermark"]
    stored_inv = _stored_keys(stored, "invoice_no").withColumn("in_target", F.lit(True))
    cust_ok = F.col("customer_id").isNull() | _available("c")
    events = (
        _with_parent(batch.join(stored_inv, "invoice_no", "left"), new_customers, stored_customers, "customer_id", "c", cascade, scope)
        .withColumn("in_target", F.coalesce("in_target", F.lit(False)))
        .withColumn("cust_ok", cust_ok)
        .withColumn("len_ok", ~F.coalesce(_too_long("invoice_no", 50), F.lit(False)))
        .withColumn("valid_other", ~F.col("in_target") & F.col("cust_ok") & F.col("len_ok"))
        .drop("c_ready")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def insertions(marks: dict[str, dt.datetime]) -> DataFrame:
        cand = events.join(_watermark_frame(spark, marks), BATCH).where(
            F.col("valid_other") & (F.col("invoice_date") > F.col("watermark"))
        )
        return cand.groupBy(*scope, "invoice_no").agg(
            F.min(BATCH).alias("ins_batch"), F.min_by("invoice_date", F.col(BATCH)).alias("ins_date")
        )

    marks = {b: start for b in batches}
    # The first batch always sees the stored mark, so one batch needs no pass.
    for step in range(len(batches) + 1 if len(batches) > 1 else 0):
        per_batch = insertions(marks).groupBy("ins_batch").agg(F.max("ins_date").alias("m")).collect()
        updated = _running_marks(batches, start, {r["ins_batch"]: r["m"] for r in per_batch})
        if updated == marks:
            log.info("order watermarks settled after %d passes", step + 1)
            break
        marks = updated

    ins = insertions(marks)
    planned = (
        events.join(_watermark_frame(spark, marks), BATCH)
        .where(F.col("invoice_date") > F.col("watermark"))
        .join(ins.drop("ins_date"), [*scope, "invoice_no"], "left")
        .withColumn(
            "rules",
            _rules(
                (ORDER_KEY_EXISTS, F.col("in_target") | (F.col("ins_batch") < F.col(BATCH))),
                (ORDER_CUSTOMER_MISSING, ~F.col("cust_ok")),
                (KEY_TOO_LONG, ~F.col("len_ok")),
            ),
        )
        .withColumn("inserted", F.coalesce(F.col("ins_batch") == F.col(BATCH), F.lit(False)))
    )
    return planned.select(*scope, BATCH, *SPECS_BY_NAME["orders"].columns, "inserted", "rules"), events


def _item_rules(order_there: Column, product_there: Column) -> Column:
    too_long = _too_long("invoice_no", 50) | _too_long("stock_code", 50)
    return _rules((ITEM_ORDER_MISSING, ~order_there), (ITEM_PRODUCT_MISSING, ~product_there), (KEY_TOO_LONG, too_long))


def _plan_items_of_one_batch(batch: DataFrame, target: WarehouseTables, orders: DataFrame, products: DataFrame, cascade: bool, batch_id: str) -> DataFrame:
    """The new order lines of a single batch, which has one row per key.

    New and stored lines of an invoice meet in one task of bounded size, where grouping
    them by key finds those not stored yet: one shuffle and no sort.
    """
    parts, key = parts_for(batch, target.order_items), ["invoice_no", "stock_code"]
    deal = lambda rows: rows.repartition(parts, "invoice_no")

    def parents(new: DataFrame, stored: DataFrame, column: str, there: str) -> DataFrame:
        ready = new.where("inserted") if cascade else new
        return stored.select(column).unionAll(ready.select(column)).dropna().withColumn(there, F.lit(True))

    held = target.order_items.select(*key, F.lit(None).cast("int").alias("quantity"), F.lit(True).alias("_held")).dropna(subset=key)
    rows = deal(batch.select(*key, "quantity", F.lit(False).alias("_held")).unionAll(held))
    events = rows.groupBy(*key).agg(F.max("quantity").alias("quantity"), F.bool_or("_held").alias("_held")).where("NOT _held")
    # A task holds the few order numbers that it looks up, so order lines aren't sorted for it.
    known = deal(parents(orders, target.orders, "invoice_no", "_order")).distinct().hint("shuffle_hash")
    events = events.join(known, "invoice_no", "left").join(parents(products, target.products, "stock_code", "_product").distinct(), "stock_code", "left")
    rules = _item_rules(F.col("_order").isNotNull(), F.col("_product").isNotNull())
    # Rows with one key break the same rules, so no other row has a say in whether one is inserted.
    return events.select(F.lit(batch_id).alias(BATCH), *key, "quantity", rules.alias("rules")).withColumn("inserted", F.size("rules") == 0)


def _plan_items(batch: DataFrame, target: WarehouseTables, orders: DataFrame, products: DataFrame, cascade: bool, scope: list[str]) -> DataFrame:
    """The new order lines; all that concerns one invoice meets in one task, which has a bounded number of rows."""
    parts, key = parts_for(batch, target.order_items), ["invoice_no", "stock_code"]
    deal = lambda rows: rows.repartition(parts, "invoice_no")
    events = deal(batch).join(_stored_keys(target.order_items, *key, deal=deal), key, "left_anti")
    events = _with_parent(events, orders, target.orders, "invoice_no", "o", cascade, scope, deal)
    events = _with_parent(events, products, target.products, "stock_code", "p", cascade, scope)
    events = events.withColumn("rules", _item_rules(_available("o"), _available("p"))).drop("o_ready", "p_ready")
    return _first_valid(deal(events), [*scope, *key])


def plan_load(
    spark: SparkSession,
    batch: WarehouseTables,
    target: WarehouseTables,
    batches: list[str],
    cascade: bool = True,
    materialize=None,
    past_watermark: bool = False,
    scope: str | None = None,
) -> LoadPlan:
    """Decide the new rows of every batch and whether each is inserted or set aside.

    ``batch`` holds the modelled tables with a string ``batch`` column whose
    order is the load order; ``batches`` lists those ids. With ``cascade`` a
    row whose parent exists only among set-aside rows is set aside too
    (quarantining load); without it, any new parent satisfies a reference
    (validation before an all-or-nothing load).

    ``materialize(name, df)``, when given, stores each table's plan (for
    example as a written table) before the tables that depend on it use it,
    so no part of the plan is computed twice. With ``past_watermark`` the first
    batch takes orders whatever their date.

    With ``scope``, a column of ``batch``, the batches of each of its values are
    loaded into a warehouse of their own that starts as ``target``: no scope's
    rows or watermark affect another's. Batch ids are then made by ``scoped_batch``.
    """
    by = [scope] if scope else []

    def shape(df: DataFrame, name: str) -> DataFrame:
        out = df.select(*by, BATCH, *SPECS_BY_NAME[name].columns, "inserted", "rules")
        return materialize(name, out) if materialize else out

    customers = shape(_plan_customers(batch.customers, target.customers, by), "customers")
    products = shape(_plan_products(batch.products, target.products, by), "products")
    orders_plan, order_events = _plan_orders(
        spark, batch.orders, target.orders, customers, target.customers, batches, cascade, past_watermark, by
    )
    orders = shape(orders_plan, "orders")
    if len(batches) == 1 and not scope:
        items = _plan_items_of_one_batch(batch.order_items, target, orders, products, cascade, batches[0])
    else:
        items = _plan_items(batch.order_items, target, orders, products, cascade, by)
    items = shape(items, "order_items")
    return LoadPlan(customers, products, orders, items, (order_events,))


def row_key(name: str) -> Column:
    """A row's key as text; the two parts of an order-line key are joined by ``|``."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in SPECS_BY_NAME[name].key])


def plan_violations(plan: LoadPlan) -> DataFrame:
    """One row per new row and rule it breaks: ``(batch, table_name, rule, row_key)``."""
    parts = []
    for name, df in plan.by_name().items():
        parts.append(
            df.select(BATCH, F.lit(name).alias("table_name"), F.explode("rules").alias("rule"), row_key(name).alias("row_key"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rows(plan: LoadPlan) -> DataFrame:
    """Rows set aside, with their table, first rule, all rules, key and the row as JSON."""
    parts = []
    for name, df in plan.by_name().items():
        cols = SPECS_BY_NAME[name].columns
        parts.append(
            df.where(~F.col("inserted")).select(
                BATCH,
                F.lit(name).alias("table_name"),
                F.coalesce(F.get("rules", 0), F.lit("parent_quarantined")).alias("rule"),
                "rules",
                row_key(name).alias("row_key"),
                F.to_json(F.struct(*cols)).alias("row"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_counts(plan: LoadPlan) -> DataFrame:
    """``(batch, table_name, inserted_rows, quarantined_rows)`` for batches with new rows."""
    parts = [
        df.groupBy(BATCH).agg(
            F.lit(name).alias("table_name"),
            F.count_if(F.col("inserted")).alias("inserted_rows"),
            F.count_if(~F.col("inserted")).alias("quarantined_rows"),
        )
        for name, df in plan.by_name().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the watermark and the single-batch deltas.
# ---------------------------------------------------------------------------

HIGH_WATER_MARK_SQL = "SELECT coalesce(max(invoice_date), TIMESTAMP '1900-01-01 00:00:00') AS watermark FROM wh_orders"

NEW_CUSTOMERS_DELTA_SQL = f"""
SELECT b.* FROM ({BUILD_CUSTOMERS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM wh_customers w WHERE w.customer_id = b.customer_id)
"""

NEW_PRODUCTS_DELTA_SQL = f"""
SELECT b.* FROM ({BUILD_PRODUCTS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM wh_products w WHERE w.stock_code = b.stock_code)
"""

NEW_ORDERS_DELTA_SQL = f"""
SELECT b.* FROM ({BUILD_ORDERS_SQL}) b WHERE b.invoice_date > ({HIGH_WATER_MARK_SQL})
"""

NEW_ORDER_ITEMS_DELTA_SQL = f"""
SELECT b.* FROM ({BUILD_ORDER_ITEMS_SQL}) b
WHERE NOT EXISTS (
  SELECT 1 FROM wh_order_items w WHERE w.invoice_no = b.invoice_no AND w.stock_code = b.stock_code
)
"""

LATE_ORDERS_SKIPPED_SQL = f"""
WITH items AS ({BUILD_ORDER_ITEMS_SQL})
SELECT b.invoice_no, b.customer_id, b.invoice_date,
       (SELECT COUNT(*) FROM items i WHERE i.invoice_no = b.invoice_no) AS items_left
FROM ({BUILD_ORDERS_SQL}) b
WHERE b.invoice_date <= ({HIGH_WATER_MARK_SQL})
  AND NOT EXISTS (SELECT 1 FROM wh_orders w WHERE w.invoice_no = b.invoice_no)
"""

# The modelled batch, the watermark and the four deltas, as DuckDB CTEs.
LOAD_BATCH_CTES_SQL = f"""
{MODELLED_TABLES_SQL},
wm AS ({HIGH_WATER_MARK_SQL}),
nc AS (SELECT * FROM customers b WHERE NOT EXISTS (SELECT 1 FROM wh_customers w WHERE w.customer_id = b.customer_id)),
np AS (SELECT * FROM products b WHERE NOT EXISTS (SELECT 1 FROM wh_products w WHERE w.stock_code = b.stock_code)),
no AS (SELECT * FROM orders b WHERE b.invoice_date > (SELECT watermark FROM wm)),
ni AS (SELECT * FROM order_items b WHERE NOT EXISTS (
  SELECT 1 FROM wh_order_items w WHERE w.invoice_no = b.invoice_no AND w.stock_code = b.stock_code))
"""

LOAD_VIOLATIONS_SQL = f"""
{LOAD_BATCH_CTES_SQL},
v AS (
  SELECT 'customers' AS table_name, 'country_too_long' AS rule, CAST(customer_id AS VARCHAR) AS row_key
  FROM nc WHERE length(country) > 100
  UNION ALL SELECT 'products', 'key_too_long', stock_code FROM np WHERE length(stock_code) > 50
  UNION ALL SELECT 'products', 'description_too_long', stock_code FROM np WHERE length(description) > 255
  UNION ALL SELECT 'orders', 'order_key_exists', invoice_no FROM no
    WHERE EXISTS (SELECT 1 FROM wh_orders w WHERE w.invoice_no = no.invoice_no)
  UNION ALL SELECT 'orders', 'order_customer_missing', invoice_no FROM no
    WHERE customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM wh_customers w WHERE w.customer_id = no.customer_id)
      AND NOT EXISTS (SELECT 1 FROM nc WHERE nc.customer_id = no.customer_id)
  UNION ALL SELECT 'orders', 'key_too_long', invoice_no FROM no WHERE length(invoice_no) > 50
  UNION ALL SELECT 'order_items', 'item_order_missing', invoice_no || '|' || stock_code FROM ni
    WHERE NOT EXISTS (SELECT 1 FROM wh_orders w WHERE w.invoice_no = ni.invoice_no)
      AND NOT EXISTS (SELECT 1 FROM no WHERE no.invoice_no = ni.invoice_no)
  UNION ALL SELECT 'order_items', 'item_product_missing', invoice_no || '|' || stock_code FROM ni
    WHERE NOT EXISTS (SELECT 1 FROM wh_products w WHERE w.stock_code = ni.stock_code)
      AND NOT EXISTS (SELECT 1 FROM np WHERE np.stock_code = ni.stock_code)
  UNION ALL SELECT 'order_items', 'key_too_long', invoice_no || '|' || stock_code FROM ni
    WHERE length(invoice_no) > 50 OR length(stock_code) > 50
)
SELECT table_name, rule, row_key FROM v
"""
