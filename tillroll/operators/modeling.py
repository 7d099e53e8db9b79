"""Dimensional modelling: clean sale lines to customers, products, orders and order items.

"Latest" and "first" follow the line order (sale time, source file, line
number), which is total: lines equal in file and line number are copies, so
repeated raw rows never change a dimension. Each builder is one grouped
aggregation; Spark combines partial aggregates on the map side, so a hot key
(a stock code on a tenth of all lines) is reduced before it is shuffled.

Every builder accepts extra grouping columns (``by``) so that many batches,
for example one per arrival day, are modelled by the same single job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEAN_INVOICE_LINES_SQL
from tillroll.specs import LINE_ORDER, WarehouseTables


def line_order() -> Column:
    return F.struct(*[F.col(c) for c in LINE_ORDER])


def _last_non_null(value: str) -> Column:
    """Value of the latest line among those where it is not null."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), line_order()))


def build_customers(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per customer with the country of its latest line that names one."""
    return lines.groupBy(*by, "customer_id").agg(_last_non_null("country").alias("country"))


def build_products(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per stock code: latest non-null description and the latest line's price.

    The two may come from different lines. An empty description counts as a
    value and is returned as null.
    """
    coded = lines.where(F.col("stock_code").isNotNull())
    return coded.groupBy(*by, "stock_code").agg(
        F.nullif(_last_non_null("description"), F.lit("")).alias("description"),
        F.max_by("unit_price", line_order()).alias("unit_price"),
    )


def build_orders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One header per invoice: the first line's customer and the earliest time."""
    return lines.groupBy(*by, "invoice_no").agg(
        F.min_by("customer_id", line_order()).alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
    )


def build_order_items(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Units per invoice and stock code; repeated lines are added, not removed."""
    coded = lines.where(F.col("stock_code").isNotNull())
    return coded.groupBy(*by, "invoice_no", "stock_code").agg(
        F.sum("quantity").cast("int").alias("quantity")
    )


def model_sales(lines: DataFrame, by: Sequence[str] = ()) -> WarehouseTables:
    """All four tables from the same clean lines, as four separate aggregations."""
    return WarehouseTables(
        build_customers(lines, by),
        build_products(lines, by),
        build_orders(lines, by),
        build_order_items(lines, by),
    )


def sale_heads(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What the lines of a sale have in common, once, with its first and last line number.

    Customers and orders depend on nothing else of a line. Only numbers are
    aggregated here, which takes Spark no sort.
    """
    return lines.groupBy(*by, "invoice_no", "customer_id", "country", "invoice_date", "src_file").agg(
        F.min("src_line").alias("first_line"), F.max("src_line").alias("last_line")
    )


def model_by_parts(lines: DataFrame, heads: DataFrame, parts: int, by: Sequence[str] = ()) -> WarehouseTables:
    """The same tables as ``model_sales``, from lines and their ``sale_heads``.

    Lines are dealt over ``parts`` tasks before they are grouped, so that no
    task has to hold all lines that one task of a scan reads, which may be many
    million in compressed files. A hot stock code is still reduced in each part
    first. The lines of an invoice stay together, so that later sums per invoice
    find them in one task, and so do its heads.
    """
    heads = heads.repartition(parts, "invoice_no")
    coded = lines.where(F.col("stock_code").isNotNull())
    dealt = coded.select(*by, "stock_code", "description", "unit_price", *LINE_ORDER).repartition(parts, "src_file", "src_line")
    items = coded.select(*by, "invoice_no", "stock_code", "quantity").repartition(parts, *by, "invoice_no")
    return WarehouseTables(
        build_customers(heads.withColumnRenamed("last_line", "src_line"), by),
        build_products(dealt, by),
        build_orders(heads.withColumnRenamed("first_line", "src_line"), by),
        build_order_items(items, by),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect over ``invoice_lines``) for the four builders.
# ---------------------------------------------------------------------------

_ORDER_SQL = "ORDER BY invoice_date, src_file, src_line"

BUILD_CUSTOMERS_SQL = f"""
SELECT customer_id, last(country {_ORDER_SQL}) FILTER (WHERE country IS NOT NULL) AS country
FROM ({CLEAN_INVOICE_LINES_SQL}) GROUP BY customer_id
"""

BUILD_PRODUCTS_SQL = f"""
SELECT stock_code,
       nullif(last(description {_ORDER_SQL}) FILTER (WHERE description IS NOT NULL), '') AS description,
       last(unit_price {_ORDER_SQL}) AS unit_price
FROM ({CLEAN_INVOICE_LINES_SQL}) WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

BUILD_ORDERS_SQL = f"""
SELECT invoice_no, first(customer_id {_ORDER_SQL}) AS customer_id, min(invoice_date) AS invoice_date
FROM ({CLEAN_INVOICE_LINES_SQL}) GROUP BY invoice_no
"""

BUILD_ORDER_ITEMS_SQL = f"""
SELECT invoice_no, stock_code, CAST(sum(quantity) AS INTEGER) AS quantity
FROM ({CLEAN_INVOICE_LINES_SQL}) WHERE stock_code IS NOT NULL GROUP BY invoice_no, stock_code
"""

# The modelled tables as views, for reference SQL that builds on them.
MODELLED_TABLES_SQL = f"""
WITH customers AS ({BUILD_CUSTOMERS_SQL}), products AS ({BUILD_PRODUCTS_SQL}),
     orders AS ({BUILD_ORDERS_SQL}), order_items AS ({BUILD_ORDER_ITEMS_SQL})
"""
