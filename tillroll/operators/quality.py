"""Data quality: the gate on modelled tables and the audits of the stored warehouse.

The gate enforces the primary and foreign keys the warehouse cannot enforce
on plain files; the audits report the same kinds of problems on what is
stored and never fail. Each report is one Spark job: the per-rule aggregates
are unioned, and only their counts reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.modeling import MODELLED_TABLES_SQL
from tillroll.operators.spreading import parts_for
from tillroll.specs import SPECS_BY_NAME, TABLE_NAMES, WarehouseTables


class QualityGateError(AssertionError):
    """A modelled table breaks a key or reference rule."""


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_key_rows(df: DataFrame, key) -> DataFrame:
    """One-row count of rows with a null in any key column."""
    return df.agg(F.count_if(_any_null(key)).alias("violations"))


def repeated_key_rows(df: DataFrame, key) -> DataFrame:
    """One-row count of rows whose key occurs more than once; ``df`` is a stored table.

    Hardly any key repeats, so keys are dealt over tasks of bounded size before they are grouped.
    """
    groups = df.select(*key).repartition(parts_for(df), *key).groupBy(*key).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)
    return groups.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("violations"))


def orphan_rows(child: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    """One-row count of child rows whose key has no equal parent key; a null child key counts."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.join(keys, column, "left_anti").agg(F.count(F.lit(1)).alias("violations"))


def gate_rules(tables: WarehouseTables) -> list[tuple[str, DataFrame]]:
    """The eleven gate rules, in the order they are checked."""
    frames = tables.by_name()
    rules: list[tuple[str, DataFrame]] = []
    for name in TABLE_NAMES:
        key = SPECS_BY_NAME[name].key
        rules.append((f"{name}_key_not_null", null_key_rows(frames[name], key)))
        rules.append((f"{name}_key_unique", repeated_key_rows(frames[name], key)))
    rules.append(("orders_customer_exists", orphan_rows(tables.orders, tables.customers, "customer_id", "customer_id")))
    rules.append(("order_items_order_exists", orphan_rows(tables.order_items, tables.orders, "invoice_no", "invoice_no")))
    rules.append(
        ("order_items_product_exists", orphan_rows(tables.order_items, tables.products, "stock_code", "stock_code"))
    )
    return rules


def quality_gate_report(tables: WarehouseTables) -> DataFrame:
    """``(position, rule, violations)`` for the eleven rules, as one job."""
    parts = [
        df.select(F.lit(i).alias("position"), F.lit(rule).alias("rule"), F.col("violations").cast("bigint"))
        for i, (rule, df) in enumerate(gate_rules(tables), start=1)
    ]
    return reduce(DataFrame.unionByName, parts)


def run_quality_gate(spark: SparkSession, tables: WarehouseTables) -> DataFrame:
    """Evaluate the gate and raise on the first rule with violations; return the report.

    Only the eleven counts are collected.
    """
    rows = sorted(quality_gate_report(tables).collect(), key=lambda r: r["position"])
    for r in rows:
        if r["violations"] > 0:
            raise QualityGateError(f"quality gate failed: {r['rule']} has {r['violations']} violations")
    return spark.createDataFrame(rows, "position int, rule string, violations bigint")


# ---------------------------------------------------------------------------
# Audits of the stored warehouse
# ---------------------------------------------------------------------------


def _count(df: DataFrame, name: str, predicate: Column | None = None) -> DataFrame:
    if predicate is None:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count_if(predicate).alias(name))


def null_customer_id(customers: DataFrame) -> DataFrame:
    return _count(customers, "null_customer_id", F.col("customer_id").isNull())


def null_stock_code(products: DataFrame) -> DataFrame:
    return _count(products, "null_stock_code", F.col("stock_code").isNull())


def null_invoice_no(orders: DataFrame) -> DataFrame:
    return _count(orders, "null_invoice_no", F.col("invoice_no").isNull())


def duplicate_keys(df: DataFrame, key) -> DataFrame:
    """Key values held by more than one row, with their row counts; null keys group together."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def duplicate_customers(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers, ["customer_id"])


def duplicate_products(products: DataFrame) -> DataFrame:
    return duplicate_keys(products, ["stock_code"])


def duplicate_orders(orders: DataFrame) -> DataFrame:
    return duplicate_keys(orders, ["invoice_no"])


def duplicate_order_items(order_items: DataFrame) -> DataFrame:
    return duplicate_keys(order_items, ["invoice_no", "stock_code"])


def orphan_orders_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Headers with a non-null customer that is not stored; a null customer is exempt."""
    keys = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    orphans = orders.where(F.col("customer_id").isNotNull()).join(keys, "customer_id", "left_anti")
    return _count(orphans, "orphan_orders_customers")


def orphan_items_orders(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose invoice has no header; a null invoice counts."""
    keys = orders.select("invoice_no").where(F.col("invoice_no").isNotNull())
    return _count(order_items.join(keys, "invoice_no", "left_anti"), "orphan_items_orders")


def orphan_items_products(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose code is not a stored product; a null code counts."""
    keys = products.select("stock_code").where(F.col("stock_code").isNotNull())
    return _count(order_items.join(keys, "stock_code", "left_anti"), "orphan_items_products")


def non_positive_qty(order_items: DataFrame) -> DataFrame:
    return _count(order_items, "non_positive_qty", F.col("quantity") <= 0)


def non_positive_price(products: DataFrame) -> DataFrame:
    return _count(products, "non_positive_price", F.col("unit_price") <= 0)


def audit_checks(wh: WarehouseTables) -> list[tuple[str, DataFrame]]:
    """The twelve audits as one-row ``violations`` frames, in report order."""

    def figure(df: DataFrame) -> DataFrame:
        return df.select(F.col(df.columns[0]).cast("bigint").alias("violations"))

    def groups(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))

    return [
        ("null_customer_id", figure(null_customer_id(wh.customers))),
        ("null_stock_code", figure(null_stock_code(wh.products))),
        ("null_invoice_no", figure(null_invoice_no(wh.orders))),
        ("duplicate_customers", groups(duplicate_customers(wh.customers))),
        ("duplicate_products", groups(duplicate_products(wh.products))),
        ("duplicate_orders", groups(duplicate_orders(wh.orders))),
        ("duplicate_order_items", groups(duplicate_order_items(wh.order_items))),
        ("orphan_orders_customers", figure(orphan_orders_customers(wh.orders, wh.customers))),
        ("orphan_items_orders", figure(orphan_items_orders(wh.order_items, wh.orders))),
        ("orphan_items_products", figure(orphan_items_products(wh.order_items, wh.products))),
        ("non_positive_qty", figure(non_positive_qty(wh.order_items))),
        ("non_positive_price", figure(non_positive_price(wh.products))),
    ]


def warehouse_audit_report(wh: WarehouseTables) -> DataFrame:
    """All twelve audits in one job, ``(check, violations)``; never raises on a figure."""
    parts = [df.select(F.lit(name).alias("check"), "violations") for name, df in audit_checks(wh)]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the audits; the tests compare against it.
# ---------------------------------------------------------------------------

NULL_CUSTOMER_ID_SQL = "SELECT COUNT(*) AS null_customer_id FROM wh_customers WHERE customer_id IS NULL"
NULL_STOCK_CODE_SQL = "SELECT COUNT(*) AS null_stock_code FROM wh_products WHERE stock_code IS NULL"
NULL_INVOICE_NO_SQL = "SELECT COUNT(*) AS null_invoice_no FROM wh_orders WHERE invoice_no IS NULL"
DUPLICATE_CUSTOMERS_SQL = (
    "SELECT customer_id, COUNT(*) AS cnt FROM wh_customers GROUP BY customer_id HAVING COUNT(*) > 1"
)
DUPLICATE_PRODUCTS_SQL = "SELECT stock_code, COUNT(*) AS cnt FROM wh_products GROUP BY stock_code HAVING COUNT(*) > 1"
DUPLICATE_ORDERS_SQL = "SELECT invoice_no, COUNT(*) AS cnt FROM wh_orders GROUP BY invoice_no HAVING COUNT(*) > 1"
DUPLICATE_ORDER_ITEMS_SQL = (
    "SELECT invoice_no, stock_code, COUNT(*) AS cnt FROM wh_order_items "
    "GROUP BY invoice_no, stock_code HAVING COUNT(*) > 1"
)
ORPHAN_ORDERS_CUSTOMERS_SQL = """
SELECT COUNT(*) AS orphan_orders_customers FROM wh_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_customers c WHERE c.customer_id = o.customer_id)
"""
ORPHAN_ITEMS_ORDERS_SQL = """
SELECT COUNT(*) AS orphan_items_orders FROM wh_order_items oi
WHERE NOT EXISTS (SELECT 1 FROM wh_orders o WHERE o.invoice_no = oi.invoice_no)
"""
ORPHAN_ITEMS_PRODUCTS_SQL = """
SELECT COUNT(*) AS orphan_items_products FROM wh_order_items oi
WHERE NOT EXISTS (SELECT 1 FROM wh_products p WHERE p.stock_code = oi.stock_code)
"""
NON_POSITIVE_QTY_SQL = "SELECT COUNT(*) AS non_positive_qty FROM wh_order_items WHERE quantity <= 0"
NON_POSITIVE_PRICE_SQL = "SELECT COUNT(*) AS non_positive_price FROM wh_products WHERE unit_price <= 0"

WAREHOUSE_AUDIT_REPORT_SQL = f"""
SELECT 'null_customer_id' AS "check", ({NULL_CUSTOMER_ID_SQL}) AS violations
UNION ALL SELECT 'null_stock_code', ({NULL_STOCK_CODE_SQL})
UNION ALL SELECT 'null_invoice_no', ({NULL_INVOICE_NO_SQL})
UNION ALL SELECT 'duplicate_customers', (SELECT COUNT(*) FROM ({DUPLICATE_CUSTOMERS_SQL}))
UNION ALL SELECT 'duplicate_products', (SELECT COUNT(*) FROM ({DUPLICATE_PRODUCTS_SQL}))
UNION ALL SELECT 'duplicate_orders', (SELECT COUNT(*) FROM ({DUPLICATE_ORDERS_SQL}))
UNION ALL SELECT 'duplicate_order_items', (SELECT COUNT(*) FROM ({DUPLICATE_ORDER_ITEMS_SQL}))
UNION ALL SELECT 'orphan_orders_customers', ({ORPHAN_ORDERS_CUSTOMERS_SQL})
UNION ALL SELECT 'orphan_items_orders', ({ORPHAN_ITEMS_ORDERS_SQL})
UNION ALL SELECT 'orphan_items_products', ({ORPHAN_ITEMS_PRODUCTS_SQL})
UNION ALL SELECT 'non_positive_qty', ({NON_POSITIVE_QTY_SQL})
UNION ALL SELECT 'non_positive_price', ({NON_POSITIVE_PRICE_SQL})
"""

QUALITY_GATE_SQL = f"""
{MODELLED_TABLES_SQL}
SELECT 1 AS position, 'customers_key_not_null' AS rule, (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL) AS violations
UNION ALL SELECT 2, 'customers_key_unique',
  (SELECT coalesce(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM customers GROUP BY customer_id HAVING COUNT(*) > 1))
UNION ALL SELECT 3, 'products_key_not_null', (SELECT COUNT(*) FROM products WHERE stock_code IS NULL)
UNION ALL SELECT 4, 'products_key_unique',
  (SELECT coalesce(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM products GROUP BY stock_code HAVING COUNT(*) > 1))
UNION ALL SELECT 5, 'orders_key_not_null', (SELECT COUNT(*) FROM orders WHERE invoice_no IS NULL)
UNION ALL SELECT 6, 'orders_key_unique',
  (SELECT coalesce(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM orders GROUP BY invoice_no HAVING COUNT(*) > 1))
UNION ALL SELECT 7, 'order_items_key_not_null',
  (SELECT COUNT(*) FROM order_items WHERE invoice_no IS NULL OR stock_code IS NULL)
UNION ALL SELECT 8, 'order_items_key_unique',
  (SELECT coalesce(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM order_items GROUP BY invoice_no, stock_code HAVING COUNT(*) > 1))
UNION ALL SELECT 9, 'orders_customer_exists',
  (SELECT COUNT(*) FROM orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
UNION ALL SELECT 10, 'order_items_order_exists',
  (SELECT COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.invoice_no = i.invoice_no))
UNION ALL SELECT 11, 'order_items_product_exists',
  (SELECT COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.stock_code = i.stock_code))
"""
