"""Reports computed from the clean extract lines rather than the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions import file_day, month_start
from tillroll.operators.cleaning import ANNOTATED_LINES_SQL, CANCELLED_OR_NO_INVOICE, CLEAN_INVOICE_LINES_SQL
from tillroll.operators.modeling import BUILD_CUSTOMERS_SQL, BUILD_PRODUCTS_SQL, build_customers, build_products
from tillroll.specs import LINE_ORDER, WarehouseTables

MONEY = "decimal(18,2)"


def catalog_vs_line_price_revenue(lines: DataFrame) -> DataFrame:
    """Per month: sales valued at each line's own price and at the latest catalogue price.

    The gap shows how valuing history at the current catalogue price restates it.
    Repeated raw rows count each time.
    """
    coded = lines.where(F.col("stock_code").isNotNull())
    catalog = build_products(coded).select("stock_code", F.col("unit_price").alias("catalog_price"))
    return (
        coded.join(catalog, "stock_code")
        .groupBy(month_start("invoice_date").alias("month_start"))
        .agg(
            F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("line_value"),
            F.sum(F.col("quantity") * F.col("catalog_price")).cast(MONEY).alias("catalog_value"),
        )
    )


def late_arrivals_by_file(lines: DataFrame) -> DataFrame:
    """Per extract file: clean lines, lines sold before the file's arrival day, and the worst lag in days."""
    lag = F.datediff(file_day("src_file"), F.to_date("invoice_date"))
    return lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > 0).alias("late_lines"),
        F.coalesce(F.max(F.greatest(lag, F.lit(0))), F.lit(0)).cast("int").alias("max_days_late"),
    )


def stale_customer_countries(stored_customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored customers whose country differs from the latest one in the extracts.

    Insert-only loading never updates a stored country; this lists where that
    matters. Comparison is exact and null-safe.
    """
    latest = build_customers(lines).select("customer_id", F.col("country").alias("latest_country"))
    stored = (
        stored_customers.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.col("country").alias("stored_country"))
        .distinct()
    )
    return (
        stored.join(latest, "customer_id")
        .where(~F.col("stored_country").eqNullSafe(F.col("latest_country")))
        .select("customer_id", "stored_country", "latest_country")
    )


def price_change_history(lines: DataFrame) -> DataFrame:
    """Per product, each period of unbroken sales at one price, numbered from 1.

    Lines follow each other by sale time, file and line. They are first reduced
    to runs of one price within each hour, then runs are joined across hours; so
    the lines of a product that sells all the time never meet in one task.
    """
    hour = F.date_trunc("hour", "invoice_date").alias("hour")
    sales = lines.where(F.col("stock_code").isNotNull()).select("stock_code", hour, "unit_price", "invoice_date", *LINE_ORDER[1:])
    within = Window.partitionBy("stock_code", "hour").orderBy(*LINE_ORDER)
    across = Window.partitionBy("stock_code").orderBy("hour", "run")

    def numbered(rows: DataFrame, order: WindowSpec, number: str) -> DataFrame:
        begins = ~F.col("unit_price").eqNullSafe(F.lag("unit_price").over(order))
        return rows.withColumn("begins", begins.cast("int")).withColumn(number, F.sum("begins").over(order).cast("int"))

    runs = numbered(sales, within, "run").groupBy("stock_code", "hour", "run")
    runs = runs.agg(F.first("unit_price").alias("unit_price"), F.min("invoice_date").alias("first_sale"), F.max("invoice_date").alias("last_sale"))
    periods = numbered(runs, across, "period").groupBy("stock_code", "period")
    periods = periods.agg(F.first("unit_price").alias("unit_price"), F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"))
    before = F.lag("unit_price").over(Window.partitionBy("stock_code").orderBy("period"))
    return periods.select("stock_code", "period", "unit_price", before.alias("previous_price"), "first_sale", "last_sale")


def _returned() -> Column:
    """Whether an annotated raw line is a return: a cancellation with a negative whole quantity that is otherwise fit."""
    return (F.col("reason") == CANCELLED_OR_NO_INVOICE) & F.col("InvoiceNo").startswith("C") & (F.col("_quantity") < 0) & (F.col("_unit_price") > 0)


def product_returns(annotated: DataFrame) -> DataFrame:
    """Per product: units sold, units on cancelled invoices, and their ratio, from annotated raw lines.

    Returns aren't matched to sales, so the rate may exceed 1.
    """
    sold = F.col("reason").isNull()
    returned = _returned()
    units = annotated.where(F.col("StockCode").isNotNull() & (sold | returned)).groupBy(F.col("StockCode").alias("stock_code"))
    total = lambda which, quantity: F.sum(F.when(which, quantity).otherwise(0)).cast("bigint")
    summed = units.agg(total(sold, F.col("_quantity")).alias("sold_units"), total(returned, -F.col("_quantity")).alias("returned_units"))
    return summed.withColumn("return_rate", F.try_divide(F.col("returned_units").cast("double"), F.col("sold_units").cast("double")))


def match_returns_to_purchases(annotated: DataFrame, stored: WarehouseTables) -> DataFrame:
    """Per customer, product and return time: units returned, and how many of them an earlier purchase explains.

    Purchases are the clean lines and the stored order lines. Returns are served in time
    order, each from the units bought by then that no earlier return took. Units taken so
    far are therefore the units returned so far, less the largest shortage met on the way,
    which two running totals give without following single units.
    """
    key = ["customer_id", "stock_code"]
    line = annotated.where(F.col("StockCode").isNotNull() & (F.col("reason").isNull() | _returned()))
    lines = line.select(F.col("_customer_id").alias("customer_id"), F.col("StockCode").alias("stock_code"), F.col("_invoice_date").alias("at"), F.col("_quantity").alias("units"))
    held = stored.orders.dropna().join(stored.order_items.where("quantity > 0").dropna(), "invoice_no")
    moves = lines.unionAll(held.select(*key, F.col("invoice_date").alias("at"), F.col("quantity").alias("units")))
    total = lambda units: F.sum(F.greatest(units, F.lit(0)).cast("bigint"))
    moments = moves.groupBy(*key, "at").agg(total(F.col("units")).alias("bought"), total(-F.col("units")).alias("returned_units"))
    so_far = Window.partitionBy(*key).orderBy("at")
    spare = moments.withColumn("spare", F.sum(F.col("bought") - F.col("returned_units")).over(so_far))
    short = spare.withColumn("short", F.greatest(F.lit(0), -F.min("spare").over(so_far)))
    unmatched = F.col("short") - F.coalesce(F.lag("short").over(so_far), F.lit(0))
    matched = short.withColumn("matched_units", F.col("returned_units") - unmatched).where("returned_units > 0")
    return matched.select(*key, F.col("at").alias("returned_at"), "returned_units", "matched_units")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the line reports.
# ---------------------------------------------------------------------------

CATALOG_VS_LINE_PRICE_REVENUE_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL}), products AS ({BUILD_PRODUCTS_SQL})
SELECT CAST(date_trunc('month', l.invoice_date) AS DATE) AS month_start,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(18,2)) AS line_value,
       CAST(SUM(l.quantity * p.unit_price) AS DECIMAL(18,2)) AS catalog_value
FROM clean l JOIN products p ON p.stock_code = l.stock_code
GROUP BY 1
"""

LATE_ARRIVALS_BY_FILE_SQL = f"""
WITH lagged AS (
  SELECT src_file,
         date_diff('day', CAST(invoice_date AS DATE),
                   CAST(try_strptime(regexp_extract(src_file, '(\\d{{8}})\\.csv$', 1), '%Y%m%d') AS DATE)) AS lag
  FROM ({CLEAN_INVOICE_LINES_SQL})
)
SELECT src_file, COUNT(*) AS lines, COUNT(*) FILTER (WHERE lag > 0) AS late_lines,
       CAST(coalesce(max(greatest(lag, 0)), 0) AS INTEGER) AS max_days_late
FROM lagged GROUP BY src_file
"""

STALE_CUSTOMER_COUNTRIES_SQL = f"""
SELECT DISTINCT w.customer_id, w.country AS stored_country, b.country AS latest_country
FROM wh_customers w JOIN ({BUILD_CUSTOMERS_SQL}) b ON b.customer_id = w.customer_id
WHERE w.country IS DISTINCT FROM b.country
"""

PRICE_CHANGE_HISTORY_SQL = f"""
WITH sales AS (
  SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER w AS begins
  FROM ({CLEAN_INVOICE_LINES_SQL}) WHERE stock_code IS NOT NULL
  WINDOW w AS (PARTITION BY stock_code ORDER BY invoice_date, src_file, src_line)
), numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE begins) OVER w AS INTEGER) AS period FROM sales
  WINDOW w AS (PARTITION BY stock_code ORDER BY invoice_date, src_file, src_line)
), periods AS (
  SELECT stock_code, period, any_value(unit_price) AS unit_price, min(invoice_date) AS first_sale, max(invoice_date) AS last_sale
  FROM numbered GROUP BY stock_code, period
)
SELECT stock_code, period, unit_price, lag(unit_price) OVER (PARTITION BY stock_code ORDER BY period) AS previous_price, first_sale, last_sale
FROM periods
"""

PRODUCT_RETURNS_SQL = f"""
WITH units AS (
  SELECT code AS stock_code, CASE WHEN reason IS NULL THEN quantity ELSE 0 END AS sold, CASE WHEN reason IS NULL THEN 0 ELSE -quantity END AS returned
  FROM ({ANNOTATED_LINES_SQL})
  WHERE code IS NOT NULL AND (reason IS NULL OR (reason = 'cancelled_or_no_invoice' AND starts_with(inv, 'C') AND quantity < 0 AND unit_price > 0))
)
SELECT stock_code, CAST(sum(sold) AS BIGINT) AS sold_units, CAST(sum(returned) AS BIGINT) AS returned_units,
       CASE WHEN sum(sold) > 0 THEN CAST(sum(returned) AS DOUBLE) / CAST(sum(sold) AS DOUBLE) END AS return_rate
FROM units GROUP BY stock_code
"""
